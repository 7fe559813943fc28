"""Running totals over arrays and many cuts from one text, as Spark expressions.

An aggregate that appends to an array copies the array at every step, and
taking a part of a string counts its characters from the first. Here both work
on short blocks, so that the work for a long row stays nearly in proportion to
its length.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK = 64
#: Characters of one piece of a text.
PIECE = 4096


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is read."""
    return F.element_at(F.transform(F.array(value), use), 1)


def in_blocks(values: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of each block of neighbouring values of an array that isn't empty."""
    last = ((F.size(values) - 1) / BLOCK).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda b: bound(F.slice(values, b * BLOCK + 1, BLOCK), use))


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each value of an array combined with all before it, by a sum or another associative function."""
    def total(part: Column) -> Column:
        return F.aggregate(F.slice(part, 2, F.size(part)), F.element_at(part, 1), combine)

    def totals(blocks: Column) -> Column:
        return F.aggregate(F.slice(blocks, 2, F.size(blocks)), F.slice(blocks, 1, 1),
                           lambda s, x: F.concat(s, F.array(combine(F.element_at(s, -1), x))))

    def places(v: Column, before: Column) -> Column:
        def place(x: Column, i: Column) -> Column:
            own = total(F.slice(v, i - i % BLOCK + 1, i % BLOCK + 1))
            return F.when(i < BLOCK, own).otherwise(combine(F.element_at(before, (i / BLOCK).cast("int")), own))
        return F.transform(v, place)

    return bound(values, lambda v: F.when(F.size(v) == 0, v).otherwise(
        bound(bound(in_blocks(v, total), totals), lambda before: places(v, before))))


def pieces(text: Column) -> Column:
    """The text in pieces for ``cut``."""
    return F.when(F.length(text) <= PIECE, F.array(text)).otherwise(
        F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0)))


def cut(parts: Column, start: Column, end: Column) -> Column:
    """The characters from ``start`` to ``end`` of a text in pieces."""
    first, last = (start / PIECE).cast("int"), ((end - 1) / PIECE).cast("int")
    whole = F.array_join(F.slice(parts, first + 1, F.greatest(last - first + 1, F.lit(0))), "")
    return whole.substr(start % PIECE + 1, end - start)
