"""Documents packed into training sequences of a fixed length, with few gaps.

Packing is hierarchical. Each task encodes its documents, cuts those longer
than a sequence, and puts the pieces into sequences by best fit, the longest
first. Sequences that are nearly full leave the job there. The rest move up as
items themselves: fewer tasks pack them again, round by round, until one task
suffices or a round gains nothing. The token ids of a full sequence therefore
never cross the network.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from sentiflow.llm.tables import stored
from sentiflow.llm.tokens import TextEncoder, default_tokenizer

#: Tokens that a task packs at once.
BLOCK_TOKENS = 4_000_000
#: A sequence with at most this share free is nearly full and isn't opened again.
NEARLY_FULL = 1 / 256

PIECE = T.StructType([T.StructField("piece", T.IntegerType()), T.StructField("start", T.LongType()),
                      T.StructField("length", T.LongType()), T.StructField("offset", T.LongType())])


def best_fit(sizes: np.ndarray, capacity: int) -> list[list[int]]:
    """Items by bin: each, the largest first, goes where it leaves the least space."""
    bins: list[list[int]] = []
    by_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    filled = 0  # bit n: there is a bin with n free
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        fitting = filled >> size
        if fitting:
            space = size + (fitting & -fitting).bit_length() - 1
            chosen = by_space[space].pop()
            if not by_space[space]:
                filled ^= 1 << space
        else:
            chosen, space = len(bins), capacity
            bins.append([])
        bins[chosen].append(i)
        by_space[space - size].append(chosen)
        filled |= 1 << (space - size)
    return bins


class _Items:
    """Pieces or sequences that wait for packing: ids as bytes, and their members."""

    def __init__(self, capacity: int, schema: pa.Schema):
        self.capacity, self.schema = capacity, schema
        self.ids: list[bytes] = []
        self.members: list[list[dict]] = []
        self.tokens = 0

    def add(self, ids: bytes, members: list[dict]) -> None:
        self.ids.append(ids)
        self.members.append(members)
        self.tokens += len(ids) // 4

    def packed(self, last: bool) -> Iterator[pa.RecordBatch]:
        """Sequences of what waits. Until the last call, those with room wait on."""
        ids, members, self.ids, self.members, self.tokens = self.ids, self.members, [], [], 0
        rows: list[tuple[bytes, list[dict], int, bool]] = []
        for chosen in best_fit(np.array([len(x) // 4 for x in ids], np.int64), self.capacity):
            offset, inside = 0, []
            for i in chosen:
                inside += [m | {"offset": m["offset"] + offset} for m in members[i]]
                offset += len(ids[i]) // 4
            joined = b"".join(ids[i] for i in chosen)
            full = self.capacity - offset <= self.capacity * NEARLY_FULL
            if full or last:
                rows.append((joined, inside, offset, full))
            else:
                self.add(joined, inside)
        for at in range(0, len(rows), 1000):
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows[at:at + 1000]), self.schema.types)],
                                  schema=self.schema)


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", capacity: int = 2048,
                   end_id: int = 0, tokenizer: str | None = None) -> DataFrame:
    """Sequences of at most ``capacity`` tokens that together hold every document once.

    Returns ``sequence_id``, ``ids`` (little-endian unsigned 32-bit numbers),
    ``length`` and ``members``: for each piece its document's id, ``piece``
    (from 0), ``start`` in the document, ``length`` and ``offset`` in the
    sequence. A document is its ids and then ``end_id``; only one that is
    longer than a sequence is cut. Null and empty texts are the end id alone.
    Repeated rows are packed as often as they occur. An empty table gives no
    sequences.
    """
    path = tokenizer or default_tokenizer()
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    member = T.StructType([rows.schema["id"], *PIECE])
    schema = T.StructType([T.StructField("ids", T.BinaryType()), T.StructField("members", T.ArrayType(member)),
                           T.StructField("length", T.LongType()), T.StructField("full", T.BooleanType())])
    arrow = to_arrow_schema(schema)

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, items = TextEncoder.shared(path), _Items(capacity, arrow)
        for batch in batches:
            keys = iter(batch.column("id").to_pylist())
            for ids, a, b in ((ids, a, b) for ids, bounds in encoder.encode_column(batch.column("text"), end_id)
                              for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())):
                key = next(keys)
                for piece, start in enumerate(range(a, b, capacity)):
                    part = ids[start:min(b, start + capacity)].tobytes()
                    items.add(part, [{"id": key, "piece": piece, "start": start - a, "length": len(part) // 4,
                                      "offset": 0}])
                if items.tokens >= BLOCK_TOKENS:
                    yield from items.packed(False)
                    # Where short texts run out, most of it waits on and would be packed anew for every text.
                    if items.tokens > BLOCK_TOKENS // 2:
                        yield from items.packed(True)
        yield from items.packed(True)

    def again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = _Items(capacity, arrow)
        for batch in batches:
            for ids, members in zip(batch.column("ids"), batch.column("members")):
                items.add(ids.as_py(), members.as_py())
        yield from items.packed(True)

    done = stored(rows.mapInArrow(first, schema), "sequences")
    out, open_ones = done.where("full"), done.where("not full")
    count, tokens = open_ones.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    while count > 1:
        tasks = -(-tokens // BLOCK_TOKENS)
        # Dealt in turn and not by a key, so that equal sequences spread over all tasks.
        packed = stored(open_ones.repartition(tasks).mapInArrow(again, schema), "sequences")
        out, open_ones, before = out.unionByName(packed.where("full")), packed.where("not full"), count
        count, tokens = open_ones.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
        if tasks == 1 or packed.count() > 0.99 * before:
            break
    return out.unionByName(open_ones).select(F.monotonically_increasing_id().alias("sequence_id"),
                                             "ids", "length", "members")

