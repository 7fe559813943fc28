"""An interpolated modified Kneser-Ney model of a corpus, of any order.

Tasks count the runs of ``order`` words in their texts, Spark brings equal ones
together, and the model is stored as sorted arrays in the shared folder. Shorter
runs count by how many different words precede them, so each level follows from
the longer one: the tasks that write a level send its runs without their first
word on to the next. Workers map the arrays into memory and look runs up by
binary search.

The arrays come in shards of a few million characters, so every task that writes
one is of bounded size. Runs are dealt out by all words but the last, and where
those are all very frequent, by the last one too. The end of a text is a word,
and also what precedes the first one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentiflow.llm.shared_arrays import map_array, write_array
from sentiflow.llm.tables import append_columns, sorted_groups
from sentiflow.llm.words import BLOCK_BYTES, SPACED, mix, text_blocks, word_hashes
from sentiflow.session import fresh_dir

END = np.uint64(0x5BD1E9955BD1E995)
#: Characters of training text for each shard.
SHARD_CHARS = 4_000_000
#: Words or runs counted together before they leave a task.
TASK_TOKENS = 1_000_000
#: Text bytes scored together: the more, the fewer times the same run is looked up.
SCORED_BYTES = 4 << 20
#: A word is very frequent if it makes up more than this share of the tokens.
FREQUENT = 1 / 2000
#: Number of a word that training lacks.
UNKNOWN = 0xFFFFFFFF
#: What tasks send one another: runs with counts, what follows runs, and how many counts are 1, 2, 3 and 4, with their sum.
RUNS, FOLLOWED, TALLY = range(3)
SENT = "shard int, kind int, size long, data binary"


def text_tokens(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of texts as word hashes, each text closed by END, with the texts' offsets."""
    for _, data, offsets in text_blocks(column, block_bytes):
        words, ends = word_hashes(data, offsets, SPACED)
        yield np.insert(words, ends[1:], END), ends + np.arange(len(ends))


def previous(values: np.ndarray, offsets: np.ndarray, end) -> np.ndarray:
    """What belongs to the token before each, which is an end before the first of a text."""
    out = np.roll(values, 1, axis=0)
    out[offsets[:-1]] = end
    return out


def runs_of(tokens: np.ndarray, offsets: np.ndarray, end: int, order: int) -> np.ndarray:
    """A row for each token: those before it, and itself last."""
    columns = [tokens]
    for _ in range(order - 1):
        columns.append(previous(columns[-1], offsets, end))
    return np.column_stack(columns[::-1])


def keys_of(runs: np.ndarray, shards: int, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each run, and its shard."""
    key, often = np.zeros(len(runs), np.uint64), np.ones(len(runs), bool)
    for k, column in enumerate(runs.T):
        before, key = key, mix(key * np.uint64(0x9E3779B97F4A7C15) + column + np.uint64(1))
        if k < runs.shape[1] - 1:
            often &= is_frequent(column, frequent)
    return key, (np.where(often, key, before) % np.uint64(shards)).astype(np.int64)


def is_frequent(numbers: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    if not len(frequent):
        return np.zeros(len(numbers), bool)
    return frequent[np.minimum(np.searchsorted(frequent, numbers), len(frequent) - 1)] == numbers


def merged(keys: np.ndarray, runs: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in order, with their runs and the sums of their values."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    values = values[order]
    return keys[first], runs[order[first]], (np.add.reduceat(values, first, axis=0) if len(first) else values)


def sent(kind: int, shard: np.ndarray, runs: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
    """Rows of small numbers, compressed in one piece for each shard."""
    # In the order of their first two words, as far as the bits go.
    first, second = (np.minimum(runs[:, k], 0xFFFFFF).astype(np.uint64) for k in (0, min(1, runs.shape[1] - 1)))
    order = np.argsort(shard.astype(np.uint64) << np.uint64(48) | first << np.uint64(24) | second)
    shard, table = shard[order], np.column_stack([runs, values]).astype("<u4")[order]
    begin = np.flatnonzero(np.append(True, shard[1:] != shard[:-1])[:len(shard)])
    pieces = [table[a:b] for a, b in zip(begin, [*begin[1:], len(shard)])]
    # Equal bytes of all numbers of a column lie together.
    data = [pa.compress(np.ascontiguousarray(x.view(np.uint8).T), codec="zstd", asbytes=True) for x in pieces]
    return pa.record_batch([pa.array(shard[begin], pa.int32()), pa.array([kind] * len(pieces), pa.int32()),
                            pa.array([len(x) for x in pieces], pa.int64()), pa.array(data, pa.binary())],
                           names=["shard", "kind", "size", "data"])


def received(group: pa.Table, kind: int, width: int) -> np.ndarray:
    """All rows of a kind that reached a shard."""
    out = [np.zeros((0, width), "<u4")]
    for found, size, data in zip(*(group.column(c) for c in ("kind", "size", "data"))):
        if found.as_py() == kind:
            plain = pa.decompress(data.as_buffer(), size.as_py() * width * 4, codec="zstd")
            out.append(np.ascontiguousarray(np.frombuffer(plain, np.uint8).reshape(4 * width, -1).T).view("<u4"))
    return np.concatenate(out)


def packed(keys: np.ndarray) -> list[np.ndarray]:
    """Sorted keys in about half their size: how many have which first bits, and the 32 bits that follow."""
    bits = np.uint64(max(1, len(keys) // 8).bit_length())
    begins = np.searchsorted(keys >> (np.uint64(64) - bits), np.arange((1 << int(bits)) + 1, dtype=np.uint64))
    return [begins, keys >> (np.uint64(32) - bits) & np.uint64(0xFFFFFFFF)]


def packed_places(begins: np.ndarray, rest: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As ``places``, for packed keys. All keys with equal first bits are searched side by side."""
    if not len(rest):
        return np.zeros(len(wanted), bool), np.zeros(0, np.int64)
    bits = np.uint64((len(begins) - 1).bit_length() - 1)
    group = (wanted >> (np.uint64(64) - bits)).astype(np.int64)
    wanted = (wanted >> (np.uint64(32) - bits)).astype(np.uint32)
    low, end = begins[group].astype(np.int64), begins[group + 1].astype(np.int64)
    high, last = end, len(rest) - 1
    for _ in range(int((high - low).max(initial=0)).bit_length()):
        middle = (low + high) >> 1
        less = (low < high) & (rest[np.minimum(middle, last)] < wanted)
        low, high = np.where(less, middle + 1, low), np.where(less, high, middle)
    hit = (low < end) & (rest[np.minimum(low, last)] == wanted)
    return hit, low[hit]


def short(values: np.ndarray) -> list[np.ndarray]:
    """Rows of counts as bytes; where the first is 255 or more, the row is listed apart with its place."""
    large = np.flatnonzero(values[:, 0] >= 255)
    small = values.astype(np.uint8)
    small[large, 0] = 255
    return [np.append(small.ravel(), np.zeros(-small.size % 4, np.uint8)).view(np.uint32), large, values[large].ravel()]


def short_rows(small: np.ndarray, large: np.ndarray, rows: np.ndarray, place: np.ndarray, width: int) -> np.ndarray:
    """The rows of counts at some places."""
    out = small.view(np.uint8)[:small.size * 4 // width * width].reshape(-1, width)[place].astype(np.int64)
    apart = np.flatnonzero(out[:, 0] == 255)
    out[apart] = rows.reshape(-1, width)[np.searchsorted(large, place[apart])]
    return out


def write_level(folder: str, name: str, keys: np.ndarray, counts: np.ndarray, heads: np.ndarray, after: np.ndarray) -> None:
    """One file: runs that occur once, other runs with their counts, and runs with what follows them."""
    more = counts > 1
    parts = [*packed(keys[~more]), *packed(keys[more]), *short(counts[more, None]), *packed(heads), *short(after)]
    write_array(folder, name, np.concatenate([[len(p) for p in parts], *parts]).astype(np.uint32))


def read_level(folder: str, name: str) -> list[np.ndarray]:
    data = np.asarray(map_array(folder, name, np.uint32))
    if not len(data):
        data = np.zeros(12, np.uint32)
    return np.split(data[12:], np.cumsum(data[:12])[:-1])


def places(known: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which sorted keys are known, and where those are."""
    if not len(known):
        return np.zeros(len(wanted), bool), np.zeros(0, np.int64)
    place = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
    hit = known[place] == wanted
    return hit, place[hit]


def range_of(words: np.ndarray, shards: int) -> np.ndarray:
    return ((words >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sums of their counts."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    return keys[first], (np.add.reduceat(counts, first) if len(first) else counts)


class Words:
    """The numbers and counts of all training words."""

    def __init__(self, folder: str, shards: int):
        self.hashes, self.numbers, self.counts = ([map_array(folder, f"{name}-{k}", kind) for k in range(shards)] for name, kind in (
            ("words", np.uint64), ("numbers", np.uint32), ("counts", np.int64)))

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and counts of sorted hashes; UNKNOWN and 0 for words that training lacks."""
        numbers, counts = np.full(len(hashes), UNKNOWN, np.uint32), np.zeros(len(hashes), np.int64)
        bounds = np.searchsorted(range_of(hashes, len(self.hashes)), np.arange(len(self.hashes) + 1))
        for k, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
            if b > a:
                hit, place = places(self.hashes[k], hashes[a:b])
                numbers[a:b][hit], counts[a:b][hit] = self.numbers[k][place], self.counts[k][place]
        return numbers, counts


@dataclass(frozen=True)
class LanguageModel:
    """Where the arrays lie, and what holds for the whole corpus."""

    folder: str
    sizes: tuple[int, ...]  # words of each shard
    frequent: np.ndarray  # numbers of the very frequent words
    tokens: int
    unseen: float  # probability of a word that training lacks
    pairs: int  # sum of the counts of single words
    discounts: tuple[tuple[float, ...], ...]  # for runs of 1, 2, ... words: taken from counts of 1, 2 and more

    @property
    def vocabulary(self) -> int:
        return sum(self.sizes)


def discounts(n: list[int]) -> tuple[float, float, float]:
    """Modified Kneser-Ney discounts from how many counts are 1, 2, 3 and 4, with their sum."""
    share = n[0] / max(1, n[0] + 2 * n[1])
    return tuple(min(k - 0.1, max(0.1, k - (k + 1) * share * n[k] / max(1, n[k - 1]))) for k in (1, 2, 3))


def fit_language_model(docs: DataFrame, text_col: str = "text", order: int = 3) -> LanguageModel:
    """Count all texts and store the model in the cluster's shared folder.

    A word's probability depends on the ``order`` - 1 words before it.

    Words are separated by white space and compared without the case of A-Z.
    Null texts count as empty: an end alone. Without rows, every word is
    unseen and has probability 1.
    """
    folder = fresh_dir(docs.sparkSession, "language-model")
    rows = docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    chars = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    shards = max(1, -(-chars // SHARD_CHARS))

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, size = [], 0
        for batch in batches:
            for tokens, _ in text_tokens(batch.column("text")):
                kept.append(np.unique(tokens, return_counts=True))
                size += len(kept[-1][0])
                if size > TASK_TOKENS:
                    yield rows_of(kept)
                    kept, size = [], 0
        if kept:
            yield rows_of(kept)

    def rows_of(kept: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        words, counts = summed(*(np.concatenate(x) for x in zip(*kept)))
        return pa.record_batch([pa.array(range_of(words, shards)), pa.array(words.view(np.int64)), pa.array(counts)],
                               names=["shard", "word", "n"])

    def write_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, "shard"):
            words, counts = summed(group.column("word").to_numpy().view(np.uint64), group.column("n").to_numpy())
            shard = group.column("shard")[0].as_py()
            # Frequent words get small numbers in every shard, so that runs of them compress well.
            numbers = np.zeros(len(words), np.uint32)
            numbers[np.argsort(-counts, kind="stable")] = np.arange(len(words)) * shards + shard
            write_array(folder, f"words-{shard}", words)
            write_array(folder, f"numbers-{shard}", numbers)
            write_array(folder, f"counts-{shard}", counts)
            often = np.flatnonzero(counts > counts.sum() * FREQUENT)
            yield pa.record_batch([pa.array([x]) for x in (shard, len(words), int(counts.sum()), numbers[often].tolist(),
                                                           counts[often].tolist())],
                                  names=["shard", "size", "tokens", "often", "counts"])

    words = rows.mapInArrow(count_words, "shard long, word long, n long")
    written = (words.repartition(shards, "shard").sortWithinPartitions("shard")
               .mapInArrow(write_words, "shard long, size long, tokens long, often array<long>, counts array<long>"))
    found = {r["shard"]: r for r in written.collect()}
    for k in set(range(shards)) - set(found):
        for name in ("words", "numbers", "counts"):
            write_array(folder, f"{name}-{k}", np.zeros(0, np.uint64))
    sizes = [found[k]["size"] if k in found else 0 for k in range(shards)]
    tokens, vocabulary = sum(r["tokens"] for r in found.values()), sum(sizes)
    frequent = np.array(sorted(number for r in found.values() for number, n in zip(r["often"], r["counts"])
                               if n > tokens * FREQUENT), np.uint32)
    if not tokens:
        return LanguageModel(folder, tuple(sizes), frequent, 0, 1.0, 1, ((0.5, 1.0, 1.5),) * order)

    def count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, kept, size = Words(folder, shards), [], 0
        for batch in batches:
            for tokens, offsets in text_tokens(batch.column("text")):
                known, place = np.unique(np.append(tokens, END), return_inverse=True)
                numbers = table.find(known)[0][place]
                kept.append(runs_of(numbers[:-1], offsets, numbers[-1], order))
                size += len(tokens)
                if size > TASK_TOKENS:
                    yield counted(np.concatenate(kept))
                    kept, size = [], 0
        if kept:
            yield counted(np.concatenate(kept))

    def counted(runs: np.ndarray) -> pa.RecordBatch:
        _, runs, counts = merged(keys_of(runs, shards, frequent)[0], runs, np.ones(len(runs), np.int64))
        return sent(RUNS, keys_of(runs, shards, frequent)[1], runs, counts)

    def writer(n: int):
        def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for group in sorted_groups(batches, "shard"):
                shard = group.column("shard")[0].as_py()
                runs, after = received(group, RUNS, n + 1), received(group, FOLLOWED, n + 4)
                keys, runs, counts = merged(keys_of(runs[:, :n], shards, frequent)[0], runs[:, :n], runs[:, n].astype(np.int64))
                heads, _, after = merged(keys_of(after[:, :n], shards, frequent)[0], after[:, :n], after[:, n:].astype(np.int64))
                write_level(folder, f"runs-{n}-{shard}", keys, counts, heads, after)
                yield from group.filter(pc.equal(group.column("kind"), TALLY)).to_batches()
                tally = np.array([[*(np.sum(counts == k) for k in (1, 2, 3, 4)), counts.sum()]])
                yield sent(TALLY, np.array([shard]), np.array([[n]]), tally)
                if n > 1 and len(runs):
                    ends = keys_of(runs[:, 1:], shards, frequent)[0]
                    _, ends, before = merged(ends, runs[:, 1:], np.ones(len(runs), np.int64))
                    yield sent(RUNS, keys_of(ends, shards, frequent)[1], ends, before)
                    facts = np.column_stack([counts, *(np.minimum(counts, 3) == k for k in (1, 2, 3))])
                    _, begins, facts = merged(keys_of(runs[:, :-1], shards, frequent)[0], runs[:, :-1], facts)
                    # A run that one word follows once is left out, unless other shards have more of it.
                    several = (facts[:, 0] > 1) | np.all([is_frequent(c, frequent) for c in begins.T], axis=0)
                    if several.any():
                        begins = begins[several]
                        yield sent(FOLLOWED, keys_of(begins, shards, frequent)[1], begins, facts[several])

        return write

    found = rows.mapInArrow(count_runs, SENT)
    for n in range(order, 0, -1):
        found = found.repartition(shards, "shard").sortWithinPartitions("shard").mapInArrow(writer(n), SENT)
    tallies = np.zeros((order, 5), np.int64)
    for n, *tally in received(found.toArrow(), TALLY, 6).tolist():
        tallies[n - 1] += tally
    taken = tuple(discounts(t[:4].tolist()) for t in tallies)
    once, twice, pairs = (int(tallies[0, k]) for k in (0, 1, 4))
    rest = np.dot(taken[0], [once, twice, vocabulary - once - twice]) / pairs
    return LanguageModel(folder, tuple(sizes), frequent, tokens, float(rest / (vocabulary + 1)), pairs, taken)


class _Scorer:
    """The mapped arrays of a model, for one task."""

    def __init__(self, model: LanguageModel):
        self.model, self.words = model, Words(model.folder, len(model.sizes))
        self.levels: dict[tuple[int, int], list[np.ndarray]] = {}

    def look_up(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The count of each run, and of what follows it: all, and how many counts are 1, 2 and more."""
        n, shards = runs.shape[1], len(self.model.sizes)
        keys, shard = keys_of(runs, shards, self.model.frequent)
        keys, first, where = np.unique(keys, return_index=True, return_inverse=True)
        shard = shard[first]
        counts, after = np.zeros(len(keys), np.int64), np.zeros((len(keys), 4), np.int64)
        order = np.argsort(shard, kind="stable")
        bounds = np.searchsorted(shard[order], np.arange(shards + 1))
        for k in np.flatnonzero(np.diff(bounds)).tolist():
            part = order[bounds[k]:bounds[k + 1]]
            if (n, k) not in self.levels:
                self.levels[n, k] = read_level(self.model.folder, f"runs-{n}-{k}")
            level, wanted = self.levels[n, k], keys[part]
            counts[part[packed_places(*level[:2], wanted)[0]]] = 1
            hit, place = packed_places(*level[2:4], wanted)
            counts[part[hit]] = short_rows(*level[4:7], place, 1)[:, 0]
            hit, place = packed_places(*level[7:9], wanted)
            after[part[hit]] = short_rows(*level[9:], place, 4)
        return counts[where], after[where]

    def score(self, tokens: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        """For each text: tokens, known tokens, and log10 probabilities by unigrams and by the model."""
        model, words = self.model, self.words
        hashes, place = np.unique(np.append(tokens, END), return_inverse=True)
        numbers, counts = words.find(hashes)
        known, numbers = counts > 0, numbers[place]
        place, end, order = place[:-1], numbers[-1], len(model.discounts)
        runs = runs_of(numbers[:-1], offsets, end, order)
        chance, before = np.full(len(place), model.unseen), None
        for n, taken in enumerate(model.discounts if model.tokens else (), 1):
            # The last run is made of ends alone, which precede every text.
            times, after = self.look_up(np.vstack([runs[:, order - n:], np.full((1, n), end, np.uint32)]))
            own = times[:-1] - np.array([0, *taken])[np.minimum(times[:-1], 3)]
            if before is None:
                chance += own / model.pairs
            else:
                total = np.maximum(1, before[:, 0])
                chance = own / total + np.where(before[:, 0] > 0, before[:, 1:] @ np.array(taken) / total, 1) * chance
            # What one word follows once is not stored.
            times[-1] = max(1, times[-1])
            after[(times > 0) & (after[:, 0] == 0)] = 1, 1, 0, 0
            before = previous(after[:-1], offsets, after[-1])
        base = (counts[place] + 1) / (model.tokens + model.vocabulary + 1)
        sums = lambda x: np.add.reduceat(x, offsets[:-1])
        return [np.diff(offsets), sums(known[place].astype(np.int64)), sums(np.log10(base)), sums(np.log10(chance))]


def score_texts(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``n_tokens``, ``n_known``, ``base_score`` and ``score``; all columns and rows stay.

    Scores are log10 probabilities of the whole text with its end, by add-one
    unigrams and by the model; ``10 ** (-score / n_tokens)`` is the perplexity.
    Null texts count as empty: an end alone.
    """
    # Plain values, which any worker can load.
    shared = docs.sparkSession.sparkContext.broadcast(tuple(getattr(model, f.name) for f in fields(model)))

    def compute(columns: Iterator[pa.Array]) -> Iterator[list[pa.Array]]:
        scorer = _Scorer(LanguageModel(*shared.value))
        for column in columns:
            parts = [scorer.score(*block) for block in text_tokens(column, SCORED_BYTES)]
            yield [pa.array(np.concatenate(x)) for x in zip(*parts)] if parts else [pa.array([], t) for t in kinds]

    kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64()]
    return append_columns(docs, text_col, [
        T.StructField("n_tokens", T.LongType()), T.StructField("n_known", T.LongType()),
        T.StructField("base_score", T.DoubleType()), T.StructField("score", T.DoubleType())], compute)
