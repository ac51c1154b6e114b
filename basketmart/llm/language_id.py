"""Language identification from averaged hashed subword embeddings.

A text is the average of the embeddings of its letter n-grams, and a linear
softmax on top gives the languages.  Both are trained by stochastic gradient
descent in numpy on a bounded sample.  Since averaging and the softmax layer are
linear, prediction needs only one small table: each n-gram bucket's score per
language.  Texts are read whole, in slices of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
LONGEST = 4
SLICE = 1 << 20


@lru_cache(maxsize=1)
def _is_letter() -> np.ndarray:
    return np.array([chr(code).isalpha() for code in range(0x110000)])


def _codes(text: str) -> np.ndarray:
    """Lower-cased letters as code points; every run of other characters is one 0, also at both ends."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), dtype="<u4")
    codes = np.where(_is_letter()[codes], codes, np.uint32(0))
    return codes[(codes > 0) | np.append(True, codes[:-1] > 0)]


def _ngrams(codes: np.ndarray, bits: int) -> Iterable[np.ndarray]:
    """Buckets of all n-grams within a word, its edges included, for each length up to LONGEST."""
    mixed = np.zeros(len(codes), dtype=np.uint32)
    inner = np.ones(len(codes), dtype=bool)
    for length in range(1, LONGEST + 1):
        n = len(codes) - length + 1
        if n < 1:
            return
        mixed = (mixed[:n] ^ codes[length - 1 :]) * np.uint32(0x9E3779B1)
        mixed ^= mixed >> np.uint32(15)
        if length == 1:
            whole = codes > 0
        else:
            inner = inner[:n] if length == 2 else inner[:n] & (codes[length - 2 : length - 2 + n] > 0)
            whole = inner if length > 2 else (codes[:n] > 0) | (codes[1:] > 0)
        yield mixed[whole] >> np.uint32(32 - bits)


@dataclass(frozen=True)
class LanguageModel:
    """What a prediction needs: each language's score per bucket, and where to reject."""

    languages: tuple[str, ...]
    table: np.ndarray
    bias: np.ndarray
    sharpness: float
    least_score: float

    @property
    def bits(self) -> int:
        return self.table.shape[1].bit_length() - 1

    def logits(self, text: str) -> np.ndarray | None:
        """Average score per language, or None for a text without letters."""
        total, count, slice_ = np.zeros(len(self.languages)), 0, max(LONGEST, SLICE // len(self.languages))
        for start in range(0, len(text), slice_):
            for buckets in _ngrams(_codes(text[start : start + slice_]), self.bits):
                total += [row[buckets].sum() for row in self.table]
                count += len(buckets)
        return total / count + self.bias if count else None

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, its probability and whether that is enough to accept it."""
        logits = self.logits(text or "")
        if logits is None:
            return UNDETERMINED, 0.0, False
        chances = _softmax(logits * self.sharpness)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best]), bool(chances[best] >= self.least_score)


def _softmax(logits: np.ndarray) -> np.ndarray:
    raised = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


def fit(
    texts: list[str],
    langs: list[str],
    bits: int = 16,
    dimensions: int = 16,
    epochs: int = 6,
    rate: float = 4.0,
    max_rejected: float = 0.002,
    seed: int = 1,
) -> LanguageModel:
    """Train on four fifths of the texts and calibrate on the rest.

    Calibration picks the softmax sharpness with the best likelihood, and then
    the score below which at most ``max_rejected`` of the rightly recognised
    texts fall (at most 0.5).
    """
    languages = tuple(sorted(set(langs)))
    random = np.random.default_rng(seed)
    bags = [np.unique(np.concatenate([*_ngrams(_codes(t), bits)] or [np.zeros(0, np.uint32)]), return_counts=True) for t in texts]
    targets = np.searchsorted(languages, langs)
    usable = np.array([i for i, (buckets, _) in enumerate(bags) if len(buckets)], dtype=int)
    random.shuffle(usable)
    held, train = np.split(usable, [len(usable) // 5])
    embeddings = random.normal(0, 0.1, (1 << bits, dimensions))
    layer, bias = random.normal(0, 0.1, (dimensions, len(languages))), np.zeros(len(languages))
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in random.permutation(train):
            buckets, counts = bags[i]
            shares = counts / counts.sum()
            hidden = shares @ embeddings[buckets]
            error = _softmax(hidden @ layer + bias)
            error[targets[i]] -= 1
            back = layer @ error
            layer -= step * 0.1 * np.outer(hidden, error)
            bias -= step * 0.01 * error
            embeddings[buckets] -= step * shares[:, None] * back
    model = LanguageModel(languages, np.ascontiguousarray((embeddings @ layer).T, dtype=np.float32), bias, 1.0, 0.0)
    if not len(held):
        return model
    logits = np.stack([model.logits(texts[i]) for i in held])
    right = np.arange(len(held)), targets[held]
    grid = np.geomspace(0.25, 16, 25)
    sharpness = max(grid, key=lambda s: np.log(np.maximum(_softmax(logits * s)[right], 1e-12)).sum())
    scores = _softmax(logits * sharpness)
    sure = scores.max(axis=1)[scores.argmax(axis=1) == targets[held]]
    least = min(0.5, float(np.quantile(sure, max_rejected))) if len(sure) else 0.0
    return LanguageModel(languages, model.table, bias, float(sharpness), least)


def train_language_model(labelled: DataFrame, per_language: int = 1_000, max_chars: int = 20_000) -> LanguageModel:
    """Fit on ``per_language`` rows of each ``lang``, picked by a hash of ``doc_id``.

    Rows with a null ``lang`` or ``text``, or with more than ``max_chars``
    characters, are not picked.  This bounds what the driver holds.  With no usable
    row, every prediction is undetermined.
    """
    usable = labelled.select("doc_id", "lang", "text").where(
        F.col("lang").isNotNull() & (F.length("text") <= max_chars)
    )
    # One row per language is broadcast.  A first cut by hash leaves about twice the rows needed, so no frequent language is shuffled whole.
    counts = usable.groupBy("lang").agg(F.count("*").alias("rows"))
    share = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    picked = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id", "lang"), "doc_id")
    sample = (
        usable.join(F.broadcast(counts), "lang")
        .where(share * F.col("rows") < 2 * per_language)
        .withColumn("place", F.row_number().over(picked))
        .where(F.col("place") <= per_language)
        .orderBy("lang", "place")
        .toPandas()
    )
    if sample.empty:
        return LanguageModel((UNDETERMINED,), np.zeros((1, 2), np.float32), np.zeros(1), 1.0, 2.0)
    return fit(sample["text"].to_list(), sample["lang"].to_list())


def language_of(model: LanguageModel) -> Callable[[str | Column], Column]:
    """A column function from text to ``lang_pred, score, accepted``.

    A null text or one without letters is ``und`` with score 0 and not accepted.
    """

    @F.pandas_udf("lang_pred string, score double, accepted boolean")
    def identify(text: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in text], columns=["lang_pred", "score", "accepted"])

    return identify
