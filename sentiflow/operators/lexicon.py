"""Lexicon polarity with intensifiers and negation.

A lexicon row is ``(word, polarity, intensity, negation)`` in hundredths.
A token scores if its word has ordinary intensity (100) and is not a
negator. The word before it may scale it (an intensifier: any other
intensity) and may negate it (a negator, or an intensifier that itself
follows a negator). With ``b = clamp(polarity * prior intensity, ±10000)``
a match adds ``-b`` when negated and ``2b`` otherwise; the polarity of a
text is that sum over ``20000 * matches``.

A lexicon is a fixed dictionary, whatever the size of the comments. It is
shipped inside the expression as hashed membership sets, and each text is
scored inside its own row: no shuffle, no aggregation, and the same on a
stream.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentiflow.functions.labels import polarity_label, polarity_value
from sentiflow.functions.text import whitespace_words


@dataclass(frozen=True)
class Lexicon:
    """Scoring words, intensifiers and negators of a polarity lexicon."""

    polarity: dict
    intensity: dict
    negators: frozenset

    @classmethod
    def from_table(cls, lexicon: DataFrame) -> "Lexicon":
        """Collect a lexicon table."""
        rows = lexicon.select("word", "polarity", "intensity", "negation").collect()
        polarity, intensity, negators = {}, {}, set()
        for r in rows:
            if r.word is None:
                continue
            if r.negation:
                negators.add(r.word)
            if r.intensity != 100:
                intensity[r.word] = int(r.intensity)
            elif not r.negation:
                polarity[r.word] = int(r.polarity)
        return cls(polarity, intensity, frozenset(negators))

    def token_arrays(self, tokens: str) -> dict[str, Column]:
        """Per-token lookups of a token-array column, one pass each.

        ``_pol``: polarity of scoring words, ``_int``: intensity of
        intensifiers, ``_neg``: whether the token is a negator (nulls
        elsewhere). Built as one SQL expression each so that a lexicon of
        thousands of words costs a single parse, not one call per word.
        """
        t = f"coalesce(`{tokens}`, array())"
        neg = f"x IN ({_sql_list(sorted(self.negators))})" if self.negators else "false"
        return {
            "_pol": F.expr(f"transform({t}, x -> {_sql_lookup('x', self.polarity)})"),
            "_int": F.expr(f"transform({t}, x -> {_sql_lookup('x', self.intensity)})"),
            "_neg": F.expr(f"transform({t}, x -> coalesce({neg}, false))"),
        }


HITS_SQL = """filter(transform(_pol, (p, i) -> CASE WHEN p IS NULL THEN NULL ELSE
    CAST(CASE WHEN coalesce(get(_neg, i - 1), false)
                   OR (get(_int, i - 1) IS NOT NULL AND coalesce(get(_neg, i - 2), false))
              THEN -1 ELSE 2 END
         * greatest(-10000, least(10000, p * coalesce(get(_int, i - 1), 100))) AS BIGINT) END),
  v -> v IS NOT NULL)"""


def _sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _sql_list(words: list[str]) -> str:
    return ", ".join(_sql_string(w) for w in words)


def _sql_lookup(word: str, mapping: dict) -> str:
    """SQL for the integer value of ``word`` in ``mapping``, null when absent.

    Set membership compiles to a hash lookup while a map literal is searched
    linearly, so the value is found by descending a balanced tree of
    membership tests over the sorted distinct values: one probe rejects an
    absent word, and a present word needs about log2(values) more.
    """
    if not mapping:
        return "CAST(NULL AS INT)"
    groups: dict[int, list[str]] = {}
    for w, v in mapping.items():
        groups.setdefault(int(v), []).append(w)
    values = sorted(groups)

    def node(lo: int, hi: int) -> str:
        if hi - lo == 1:
            return str(values[lo])
        mid = (lo + hi) // 2
        left = sorted(w for v in values[lo:mid] for w in groups[v])
        return f"CASE WHEN {word} IN ({_sql_list(left)}) THEN {node(lo, mid)} ELSE {node(mid, hi)} END"

    return f"CAST(CASE WHEN {word} IN ({_sql_list(sorted(mapping))}) THEN {node(0, len(values))} END AS INT)"


def text_tokens(text) -> Column:
    """Lexicon tokens: the text split at whitespace runs (none for null)."""
    return whitespace_words(text)


def lexicon_scores(df: DataFrame, lexicon: Lexicon, text_col: str) -> DataFrame:
    """Add ``score_sum`` and ``matches`` for ``text_col``.

    Tokens, per-token lookups and hits are bound
    to columns in turn, so each is computed once per row however often the
    next step reads it.
    """
    scored = df.withColumn("_tokens", text_tokens(F.col(text_col)))
    for name, value in lexicon.token_arrays("_tokens").items():
        scored = scored.withColumn(name, value)
    scored = scored.withColumn("_hits", F.expr(HITS_SQL))
    return (scored.withColumn("score_sum", F.aggregate("_hits", F.lit(0).cast("long"), lambda a, v: a + v))
            .withColumn("matches", F.size("_hits"))
            .drop("_tokens", "_pol", "_int", "_neg", "_hits"))


def lexicon_polarity(df: DataFrame, lexicon: Lexicon, text_col: str = "cleaned_comment") -> DataFrame:
    """Add ``polarity`` in [-1, 1] and the number of lexicon ``matches``."""
    scored = lexicon_scores(df, lexicon, text_col)
    return (scored.withColumn("polarity", polarity_value("score_sum", "matches"))
            .drop("score_sum"))


def label_by_lexicon(df: DataFrame, lexicon: Lexicon, text_col: str = "cleaned_comment",
                     out_col: str = "sentiment") -> DataFrame:
    """Add a positive, negative or neutral label from lexicon polarity."""
    scored = lexicon_scores(df, lexicon, text_col)
    return (scored.withColumn(out_col, polarity_label("score_sum", "matches"))
            .drop("score_sum", "matches"))
