"""Native text cleaners, tokenizers and truncation as Column expressions.

All regexes run in the JVM. Character classes are spelled out so that the
results do not depend on the regex flavour's idea of a word or a space:

* ``WORD``: a Unicode letter, a Unicode number or the underscore.
* ``SPACE``: tab to carriage return, U+001C to U+001F, U+0085 and the
  Unicode separators, the characters a Python ``\\s`` matches.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"\p{L}\p{N}_"
SPACE = r"\t-\r\x1c-\x1f\x85\p{Z}"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def extract_all(c, pattern: str) -> Column:
    """Every match of ``pattern`` in ``c``, in order (null for null text)."""
    return F.regexp_extract_all(_col(c), F.lit(pattern), F.lit(0))


def squeeze_spaces(c) -> Column:
    """Replace every whitespace run by one space and trim both ends."""
    return F.trim(F.regexp_replace(_col(c), f"[{SPACE}]+", " "))


def is_blank(c) -> Column:
    """True for null, empty or whitespace-only text."""
    c = _col(c)
    return c.isNull() | c.rlike(f"^[{SPACE}]*$")


def word_tokens(c, min_len: int = 3) -> Column:
    """Maximal runs of ``min_len`` or more word characters, case kept."""
    return extract_all(c, f"[{WORD}]{{{min_len},}}")


def clean_corpus_text(c) -> Column:
    """Cleaner used before lexicon labelling and training.

    Strips http(s) links, e-mail-like runs, digits and symbols (in that
    order), lower-cases, and keeps words of three or more word characters
    joined by single spaces. Null or blank text gives "".
    """
    c = _col(c)
    text = F.regexp_replace(c, f"https?://[^{SPACE}]+", "")
    text = F.regexp_replace(text, f"[^{SPACE}]+@[^{SPACE}]+", "")
    text = F.regexp_replace(text, r"\p{Nd}+", "")
    text = F.regexp_replace(text, f"[^{WORD}{SPACE}#@/-]", "")
    words = word_tokens(F.lower(text), 3)
    return F.when(is_blank(c), F.lit("")).otherwise(F.array_join(words, " "))


def clean_light_text(c) -> Column:
    """Light cleaner for pretrained models: drops http links, squeezes spaces.

    Case, punctuation, digits and emoji are kept; null stays null.
    """
    return squeeze_spaces(F.regexp_replace(_col(c), f"http[^{SPACE}]+", ""))


def clean_stream_text(c) -> Column:
    """Cleaner applied to streamed comments.

    Lower-cases, removes runs starting with ``https`` or ``www``, keeps only
    ASCII letters, digits and whitespace, then squeezes spaces. Plain
    ``http://`` links are not removed. Null gives "".
    """
    c = _col(c)
    text = F.regexp_replace(F.lower(c), f"(?:https|www)[^{SPACE}]+", "")
    text = F.regexp_replace(text, f"[^a-z0-9{SPACE}]", "")
    return F.coalesce(squeeze_spaces(text), F.lit(""))


def whitespace_words(c) -> Column:
    """Maximal runs of non-whitespace characters."""
    return extract_all(c, f"[^{SPACE}]+")


def truncate_tokens(c, max_tokens: int = 512, special_tokens: int = 2) -> Column:
    """Cut text to a model's token budget, counting whitespace words as tokens.

    ``special_tokens`` of the budget are taken by the model's own markers.
    Text within budget is returned unchanged; longer text becomes its first
    words joined by single spaces. Null stays null.
    """
    keep = max_tokens - special_tokens
    words = whitespace_words(c)
    return F.when(F.size(words) > keep, F.array_join(F.slice(words, 1, keep), " ")).otherwise(_col(c))
