"""Personal data in texts, found by patterns and by labelers that vote.

E-mail addresses, IP addresses, card numbers and phone numbers have exact
forms and are found by pattern and checksum. Other identifiers, such as keys,
tokens and account numbers, have none. For them, labelers of three sorts vote
on every span that looks like an identifier: shapes (regular expressions), a
gazetteer of issuers' prefixes, and the words before the span. Expectation
maximisation estimates from their agreement how reliable each labeler is; the
resulting probabilities train a logistic regression over the span's features,
which then decides alone, except that a key in its issuer's published form is
always private: a table may have too few of them to learn from.

Everything runs in Spark expressions. The estimates need only counts of equal
votes and features, a table whose size the number of labelers and features
bounds.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentiflow.llm.running import bound, cut, in_blocks, pieces, running
from sentiflow.llm.tables import stored

#: Kinds with an exact form, in the order in which spans of the same start are listed. A pattern
#: begins only where an earlier match ended or no character of its first run precedes: the same
#: matches, found in one pass over runs of any length.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Prefixes of access keys and tokens that their issuers publish.
KEY_PREFIXES = ["AKIA", "ASIA", "AIza", "eyJ", "ghp_", "gho_", "glpat-", "sk-", "sk_", "pk_", "xox"]
#: What other identifiers look like: a whole run of nine characters or more with a digit or an issuer's
#: prefix. Decimals aren't runs of their own, and web tokens (eyJ) go on after their dots.
OTHER = "identifier"
CANDIDATE = (r"(?<![A-Za-z0-9_-])(?:eyJ[A-Za-z0-9_-]{6,}+(?:\.[A-Za-z0-9_-]{9,}+)*+"
             rf"|(?=(?:{'|'.join(KEY_PREFIXES)})|(?<![0-9]\.)[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{{9,}}+)")
#: Keys in their issuers' form. Words such as ASIA-Pacific only share the prefix.
ISSUED = (r"^(?:A[KS]IA[A-Z0-9]{16}$"
          rf"|(?!A[KS]IA)(?:{'|'.join(KEY_PREFIXES)})(?=.*(?:[0-9]|[a-z][A-Z]))[A-Za-z0-9._-]{{16,}}$)")

#: Words before personal or secret identifiers, and before public ones.
PRIVATE_WORDS = ["account", "apikey", "card", "iban", "key", "passport", "password", "secret", "ssn", "token", "user"]
PUBLIC_WORDS = ["chapter", "doi", "figure", "isbn", "issn", "page", "release", "section", "version"]
CONTEXT = 24

SPAN = "struct<start:int,rank:int,end:int,kind:string>"


def _valid(kind: str, hit: Column) -> Column:
    digits = F.regexp_replace(hit, "[^0-9]", "")
    if kind == "ip":
        part = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2}|)"
        return hit.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def _spans(text: str, hits: str, pattern: str, kind: str, rank: int) -> Column:
    """Places of a pattern's matches: they lie between the pieces that it splits the text into."""
    none = F.from_json(F.lit("[]"), f"array<{SPAN}>")
    gaps = F.slice(F.transform(F.split(F.col(text), pattern), lambda x: F.length(x)), 1, F.size(hits))
    ends = running(F.zip_with(gaps, hits, lambda gap, hit: gap + F.length(hit)), lambda a, b: a + b)
    found = F.zip_with(ends, hits, lambda end, hit: F.when(_valid(kind, hit), F.struct(
        (end - F.length(hit)).alias("start"), F.lit(rank).alias("rank"), end.alias("end"),
        F.lit(kind).alias("kind")).cast(SPAN)))
    return F.when(F.size(hits) == 0, none).otherwise(F.filter(found, lambda s: s.isNotNull()))


def _apart(spans: str, others: str) -> Column:
    """The spans that overlap none of the others, which are sorted by start."""
    def overlap(a: Column, b: Column) -> Column:
        return (a["start"] < b["end"]) & (b["start"] < a["end"])

    blocks = in_blocks(F.col(others), lambda part: F.struct(
        F.element_at(part, 1)["start"].alias("start"), F.array_max(part["end"]).alias("end"), part.alias("spans")))
    free = bound(blocks, lambda all_blocks: F.filter(spans, lambda c: ~F.exists(
        all_blocks, lambda block: overlap(block, c) & F.exists(block["spans"], lambda b: overlap(b, c)))))
    return F.when((F.size(spans) == 0) | (F.size(others) == 0), F.col(spans)).otherwise(free)


def _located(df: DataFrame, text: str) -> DataFrame:
    """Add __base, the spans of exact forms by start, and __others, the further candidates."""
    kinds = {**PATTERNS, OTHER: CANDIDATE}
    df = df.withColumns({f"__{k}": F.regexp_extract_all(text, F.lit(p), F.lit(0)) for k, p in kinds.items()})
    df = df.withColumns({f"__{k}": _spans(text, f"__{k}", p, k, i) for i, (k, p) in enumerate(kinds.items())})
    df = df.withColumn("__base", F.array_sort(F.concat(*[f"__{k}" for k in PATTERNS])))
    return df.withColumn("__others", _apart(f"__{OTHER}", "__base")).drop(*[f"__{k}" for k in kinds])


def _described(parts: Column, span: Column) -> Column:
    """A candidate's text and the words before it, from a text in pieces."""
    start = F.greatest(F.lit(0), span["start"] - CONTEXT)
    return F.struct(cut(parts, span["start"], span["end"]).alias("value"),
                    F.lower(cut(parts, start, span["start"])).alias("before"))


def _votes(x: Column) -> dict[str, Column]:
    """1 for private, 0 for public, -1 for no opinion."""
    def vote(yes: Column, no: Column) -> Column:
        return F.when(yes, 1).when(no, 0).otherwise(-1)

    value, before = x["value"], x["before"]
    return {
        "shape": vote(value.rlike("^(?:[0-9a-f]{24,}|[0-9A-F]{24,}|[0-9]{12,19})$"),
                      value.rlike("^(?:[0-9]{4}-[0-9]{2}-[0-9]{2}.*|[A-Za-z]+-?[0-9]{1,4}-.*)$")),
        "variety": vote((F.length(value) >= 20) & value.rlike("[0-9].*[A-Za-z].*[0-9]"),
                        value.rlike(r"^(.)\1+$") | (F.length(F.regexp_replace(value, "[^0-9]", "")) < 4)),
        "gazetteer": vote(value.rlike(f"^(?:{'|'.join(KEY_PREFIXES)})"), F.lit(False)),
        "context": vote(before.rlike(rf"\b(?:{'|'.join(PRIVATE_WORDS)})\b[^a-z]*$"),
                        before.rlike(rf"\b(?:{'|'.join(PUBLIC_WORDS)})\b[^a-z]*$")),
    }


def _features(x: Column) -> dict[str, Column]:
    value, before = x["value"], x["before"]
    return {
        "long": F.length(value) >= 16,
        "very_long": F.length(value) >= 30,
        "digits": value.rlike("^[0-9]+$"),
        "mixed": value.rlike("[0-9].*[A-Za-z].*[0-9]"),
        "parted": value.rlike("[_-]"),
        "assigned": before.rlike(r"[=:]\s*[\x22']?$"),
        "private_word": before.rlike(rf"\b(?:{'|'.join(PRIVATE_WORDS)})\b"),
        "public_word": before.rlike(rf"\b(?:{'|'.join(PUBLIC_WORDS)})\b"),
    }


#: Shares of a labeler's answers on private spans, and on public ones.
Rates = tuple[dict[int, float], dict[int, float]]


@dataclass(frozen=True)
class SpanClassifier:
    """Decides which candidates are private; ``reliability`` is what the labelers were found to be worth."""

    bias: float = -1.0
    weights: dict[str, float] = field(default_factory=dict)
    reliability: dict[str, Rates] = field(default_factory=dict)

    def accepts(self, x: Column) -> Column:
        total = F.lit(self.bias)
        for name, feature in _features(x).items():
            total = total + F.when(feature, F.lit(self.weights.get(name, 0.0))).otherwise(0.0)
        return (total >= 0) | x["value"].rlike(ISSUED)


def estimate_reliability(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 100) -> tuple[float, list[Rates]]:
    """Share of private spans and, for each labeler, how often it gives each answer on private and on public ones.

    ``patterns`` has the combinations of votes with their counts. Having no
    opinion is an answer too: a labeler that only ever votes for private says
    something by voting, and a little by not voting. Labelers are taken to err
    independently. The start, four fifths of the votes right, decides which of
    the two classes is the private one; one answer of each kind is added to
    all counts, so that no estimate becomes certain.
    """
    labelers = range(len(patterns[0][0]) if patterns else 0)
    prior, rates = 0.5, [({1: 0.8, 0: 0.2, -1: 0.5}, {1: 0.2, 0: 0.8, -1: 0.5}) for _ in labelers]
    for _ in range(rounds):
        mass, seen = [1.0, 1.0], [({1: 1.0, 0: 1.0, -1: 1.0}, {1: 1.0, 0: 1.0, -1: 1.0}) for _ in labelers]
        for votes, count in patterns:
            odds = math.log(prior / (1 - prior)) + sum(log_odds(v, r) for v, r in zip(votes, rates))
            private = 1 / (1 + math.exp(-odds))
            for side, share in enumerate((private, 1 - private)):
                mass[side] += share * count
                for k, v in enumerate(votes):
                    seen[k][side][v] += share * count
        prior = mass[0] / sum(mass)
        rates = [tuple({v: n / sum(side.values()) for v, n in side.items()} for side in labeler) for labeler in seen]
    return prior, rates


def log_odds(vote: int, rates: Rates) -> float:
    """What an answer adds to the log odds that a span is private."""
    return math.log(rates[0][vote] / rates[1][vote])


def fit_spans(docs: DataFrame, text_col: str = "text") -> SpanClassifier:
    """Learn from all candidates of a table which are private; without candidates, none is."""
    found = _located(docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("text")), "text")
    spans = (found.where(F.size("__others") > 0)
             .select(F.explode(bound(pieces(F.col("text")), lambda parts: F.transform(
                 "__others", lambda s: _described(parts, s)))).alias("x")))
    votes, features = _votes(F.col("x")), _features(F.col("x"))
    summary = stored(spans.select(*[v.alias(f"v_{k}") for k, v in votes.items()],
                                  *[v.cast("double").alias(k) for k, v in features.items()])
                     .groupBy(*[f"v_{k}" for k in votes], *features).agg(F.count("*").alias("n")), "votes")
    patterns = summary.groupBy(*[f"v_{k}" for k in votes]).agg(F.sum("n").alias("n")).collect()
    prior, rates = estimate_reliability(sorted((tuple(r[:-1]), r[-1]) for r in patterns))
    if not patterns:
        return SpanClassifier()
    odds = F.lit(math.log(prior / (1 - prior)))
    for name, rate in zip(votes, rates):
        vote = F.col(f"v_{name}")
        odds = odds + F.when(vote == 1, log_odds(1, rate)).when(vote == 0, log_odds(0, rate)).otherwise(log_odds(-1, rate))
    private = 1 / (1 + F.exp(-odds))
    rows = (summary.withColumn("private", private)
            .withColumn("side", F.explode(F.array(F.lit(1.0), F.lit(0.0))))
            .select(array_to_vector(F.array(*features)).alias("features"), F.col("side").alias("label"),
                    (F.col("n") * F.when(F.col("side") == 1, F.col("private")).otherwise(1 - F.col("private")))
                    .alias("weight")))
    model = LogisticRegression(weightCol="weight", regParam=1e-3, standardization=False, maxIter=50).fit(rows)
    return SpanClassifier(model.intercept, dict(zip(features, model.coefficients.toArray().tolist())), dict(zip(votes, rates)))


def find_personal_data(docs: DataFrame, classifier: SpanClassifier, text_col: str = "text",
                       into: str = "spans") -> DataFrame:
    """Add the spans of personal data, as (start, end, kind) in characters; all columns and rows stay.

    A column named ``into`` is replaced.

    Spans are sorted by start, then in the order of the kinds. Spans of exact
    forms may overlap one another; others don't. Null texts count as empty and
    have none.
    """
    df = _located(docs.withColumn("__text", F.coalesce(F.col(text_col), F.lit(""))), "__text")
    more = bound(pieces(F.col("__text")), lambda parts: F.filter(
        "__others", lambda s: bound(_described(parts, s), classifier.accepts)))
    more = F.when(F.size("__others") == 0, F.col("__others")).otherwise(more)
    spans = F.transform(F.array_sort(F.concat("__base", more)), lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    return df.withColumn(into, spans).drop("__text", "__base", "__others")


def redact(text: Column, spans: str) -> Column:
    """The text with each span replaced by its kind in brackets; overlapping spans leave one mark."""
    def marked(reach: Column, parts: Column) -> Column:
        def piece(x: Column, i: Column) -> Column:
            at = F.when(i == 0, 0).otherwise(F.element_at(reach, F.greatest(i, F.lit(1))))
            return F.when(x["start"] >= at, F.concat(cut(parts, at, x["start"]), F.lit("["), x["kind"], F.lit("]"))).otherwise("")

        rest = text.substr(F.element_at(reach, -1) + 1, F.length(text))
        return F.concat(F.array_join(F.transform(spans, piece), ""), rest)

    # How far the spans up to each one reach.
    reach = running(F.col(spans)["end"], lambda a, b: F.greatest(a, b))
    return F.when(F.size(spans) == 0, text).otherwise(
        bound(reach, lambda r: bound(pieces(text), lambda parts: marked(r, parts))))
