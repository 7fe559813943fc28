"""Label rules as Column expressions: polarity cuts, model-label mapping,
class ids and decision rules over class probabilities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sentiflow.functions.text import SPACE, _col

# Exact labels of a 1-to-5-star model and their sentiment.
STAR_LABELS = {
    "1 star": "negative",
    "2 stars": "negative",
    "3 stars": "neutral",
    "4 stars": "positive",
    "5 stars": "positive",
}
# Short labels some models emit, compared after lower-casing.
SHORT_POSITIVE = ["p", "pos", "positive"]
SHORT_NEGATIVE = ["n", "neg", "negative"]


def polarity_label(score_sum, matches, cut_hundredths: int = 10) -> Column:
    """Sentiment from a lexicon score kept as an exact integer sum.

    The polarity is ``score_sum / (20000 * matches)``; it is positive above
    ``cut`` and negative below ``-cut`` (cut = 0.1 by default). Comparing
    integers keeps the bounds themselves neutral without rounding doubt.
    """
    s, m = _col(score_sum).cast("long"), _col(matches).cast("long")
    bound = m * (200 * cut_hundredths)
    return (F.when(s > bound, F.lit("positive"))
            .when(s < -bound, F.lit("negative"))
            .otherwise(F.lit("neutral")))


def polarity_value(score_sum, matches) -> Column:
    """Mean polarity in [-1, 1]; 0 when no lexicon word matched."""
    s, m = _col(score_sum), _col(matches)
    return F.when(m > 0, s.cast("double") / (m.cast("double") * 20000.0)).otherwise(F.lit(0.0))


def normalize_model_label(c) -> Column:
    """Map a star-rating or short model label to negative, neutral or positive.

    Exact star labels are mapped first; otherwise the lower-cased label is
    compared with the short forms. Everything else, null included, is
    neutral.
    """
    c = _col(c)
    expr = F.when(F.lit(False), F.lit(None))
    for label, sentiment in STAR_LABELS.items():
        expr = expr.when(c == label, F.lit(sentiment))
    low = F.lower(c)
    return (expr.when(low.isin(SHORT_POSITIVE), F.lit("positive"))
            .when(low.isin(SHORT_NEGATIVE), F.lit("negative"))
            .otherwise(F.lit("neutral")))


def encode_label(c) -> Column:
    """Training class id: negative 0, positive 1, neutral 2, anything else null."""
    c = _col(c)
    return (F.when(c == "negative", F.lit(0)).when(c == "positive", F.lit(1))
            .when(c == "neutral", F.lit(2)).otherwise(F.lit(None).cast("int")))


def decode_label(c) -> Column:
    """Upper-case display name of a class id."""
    c = _col(c)
    return (F.when(c == 0, F.lit("NEGATIVE")).when(c == 1, F.lit("POSITIVE"))
            .when(c == 2, F.lit("NEUTRAL")).otherwise(F.lit(None).cast("string")))


def argmax_class(probs) -> Column:
    """Zero-based index of the largest probability; the lowest index wins a tie."""
    p = _col(probs)
    return F.when(p.isNotNull(), (F.array_position(p, F.array_max(p)) - 1).cast("int"))


def threshold_class(probs, threshold: float = 0.70, neutral: int = 2) -> Column:
    """Neutral when the top probability is strictly below ``threshold``."""
    p = _col(probs)
    return (F.when(p.isNull(), F.lit(None).cast("int"))
            .when(F.array_max(p) < F.lit(threshold), F.lit(neutral))
            .otherwise(argmax_class(p)))


def strip_spaces(c) -> Column:
    """Remove whitespace (as the cleaners define it) at both ends."""
    return F.regexp_replace(_col(c), f"^[{SPACE}]+|[{SPACE}]+$", "")


def binary_sentiment(text, prob, cut: float = 0.5) -> Column:
    """Decision rule of a single-output model.

    Null text or text under two characters once trimmed is NEUTRAL, a null
    probability (failed scoring) is ERROR, above ``cut`` is POSITIVE and
    anything else NEGATIVE.
    """
    t, p = _col(text), _col(prob)
    return (F.when(t.isNull() | (F.length(strip_spaces(t)) < 2), F.lit("NEUTRAL"))
            .when(p.isNull(), F.lit("ERROR"))
            .when(p > F.lit(cut), F.lit("POSITIVE"))
            .otherwise(F.lit("NEGATIVE")))
