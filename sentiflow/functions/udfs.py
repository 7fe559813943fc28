"""Python on the executors: user string functions and user-supplied models.

Native expressions cover the library's own cleaners; these wrappers are for
functions and models the library cannot express natively. Models are
loaded once per Python worker and applied to Arrow batches.
"""

from __future__ import annotations

from typing import Callable, Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

_MODELS: dict = {}


def apply_text_function(df, fn: Callable[[str], str], src: str, dst: str):
    """Derive ``dst`` from ``src`` with a Python string function (Arrow-batched).

    Null input gives null without calling ``fn``.
    """
    wrapped = F.udf(lambda s: None if s is None else fn(s), "string", useArrow=True)
    return df.withColumn(dst, wrapped(F.col(src)))


def _model(loader):
    """The loader's model: kept by its ``cache_key`` for later tasks of the worker, else loaded for this one."""
    key = getattr(loader, "cache_key", None)
    if key is None:
        return loader()
    if key not in _MODELS:
        _MODELS[key] = loader()
    return _MODELS[key]


def _answer(result) -> tuple:
    score = result.get("score")
    return result.get("label"), None if score is None else float(score)


def score_with_model(text, loader, batch_size: int = 32, min_chars: int = 0) -> Column:
    """Score text with a model loaded on the workers.

    ``loader()`` returns ``model(texts: list[str]) -> list[dict]`` with keys
    ``label`` and ``score``. Texts are sent in batches of ``batch_size``; if
    a batch fails or has answers missing, its rows are retried one by one and a row that still
    fails gets ``error`` set instead of failing the job. Text shorter than
    ``min_chars`` (and null) is not sent to the model.
    Returns ``struct<label string, score double, error string>``.
    """

    @F.pandas_udf("label string, score double, error string")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = _model(loader)
        for texts in batches:
            out = {"label": [None] * len(texts), "score": [None] * len(texts), "error": [None] * len(texts)}
            todo = [i for i, t in enumerate(texts) if t is not None and len(t) >= min_chars]
            for start in range(0, len(todo), batch_size):
                idx = todo[start:start + batch_size]
                try:
                    answers = [_answer(r) for r in model([texts.iloc[i] for i in idx])]
                    pairs = list(zip(idx, answers, strict=True))
                except Exception:
                    pairs = []
                    for i in idx:
                        try:
                            pairs.append((i, _answer(model([texts.iloc[i]])[0])))
                        except Exception as exc:
                            out["error"][i] = type(exc).__name__
                for i, answer in pairs:
                    out["label"][i], out["score"][i] = answer
            yield pd.DataFrame(out)

    return run(text if isinstance(text, Column) else F.col(text))


def score_sequences(padded, loader, batch_size: int = 256) -> Column:
    """Class probabilities from a user-supplied sequence model.

    ``loader()`` returns ``model(ids: numpy array n x length) -> n x k``
    probabilities, such as an exported recurrent network behind an ONNX
    session. A failing batch is retried row by row; rows that still fail
    get null probabilities.
    """

    @F.pandas_udf("array<double>")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        import numpy as np

        model = _model(loader)
        for seqs in batches:
            out = [None] * len(seqs)
            for start in range(0, len(seqs), batch_size):
                part = seqs.iloc[start:start + batch_size]
                try:
                    probs = model(np.stack([np.asarray(s, dtype=np.int64) for s in part]))
                    for j, p in enumerate(probs):
                        out[start + j] = [float(x) for x in p]
                except Exception:
                    for j, s in enumerate(part):
                        try:
                            out[start + j] = [float(x) for x in model(np.asarray([s], dtype=np.int64))[0]]
                        except Exception:
                            out[start + j] = None
            yield pd.Series(out)

    return run(padded if isinstance(padded, Column) else F.col(padded))


def truncate_with_tokenizer(text, loader, max_tokens: int = 512, special_tokens: int = 2,
                            batch_size: int = 256) -> Column:
    """Cut text to a subword model's token budget with its own tokenizer.

    ``loader()`` returns an object with ``encode_batch(texts)`` giving
    encodings with ``.ids`` and ``decode(ids)`` (as the ``tokenizers``
    library's ``Tokenizer`` does). ``special_tokens`` of the budget are the
    model's own markers. Text within budget is returned unchanged; longer
    text becomes the decoding of its first tokens. Null stays null.
    """
    keep = max_tokens - special_tokens

    @F.pandas_udf("string")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokenizer = _model(loader)
        for texts in batches:
            out = list(texts)
            present = [i for i, t in enumerate(texts) if t is not None]
            for start in range(0, len(present), batch_size):
                idx = present[start:start + batch_size]
                encodings = tokenizer.encode_batch([texts.iloc[i] for i in idx])
                for i, enc in zip(idx, encodings):
                    if len(enc.ids) > keep:
                        out[i] = tokenizer.decode(enc.ids[:keep])
            yield pd.Series(out, dtype=object)

    return run(text if isinstance(text, Column) else F.col(text))
