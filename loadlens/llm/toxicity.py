"""Toxicity scores from a logistic regression on hashed word patterns.

A text's features are its words, pairs of neighbouring words and pairs with one
word between them, each hashed to one of ``2 ** BITS`` coordinates and counted
once per text. The model is fitted by FTRL-proximal: every coordinate has its
own learning rate, which falls with the gradients it has seen, and an L1
penalty keeps coordinates without clear evidence at exactly zero. The weights
left are few enough to travel with each task, which scores whole texts.

Null and empty texts have no features and get the model's base score. Documents
labelled more than once count as toxic if any label says so; of rows that share
an id, the model learns from one. Without labelled documents every score is 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

BITS = 20
TRAINING_ROWS = 20_000
#: Four bytes each in the task that fits the model.
TRAINING_FEATURES = 50_000_000
PASSES = 3
MOST_WORDS = 300_000

_PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype=np.uint64)


class _WordHashes(dict):
    """64-bit hashes of words, remembered up to a bound."""

    def __missing__(self, word: bytes) -> int:
        from xxhash import xxh64_intdigest

        if len(self) >= MOST_WORDS:
            self.clear()
        self[word] = found = xxh64_intdigest(word)
        return found


_HASHES = _WordHashes()


def features(text: str | None) -> np.ndarray:
    """Distinct coordinates of a text's words, word pairs and skip pairs, ascending."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(_PLAIN).split()
    h = np.fromiter(map(_HASHES.__getitem__, words), dtype=np.uint64, count=len(words))
    every = np.concatenate([h, (h[:-1] * _MIX[0]) ^ h[1:], (h[:-2] * _MIX[1]) ^ h[2:]])
    return np.unique((every * _MIX[2]) >> np.uint64(64 - BITS)).astype(np.int64)


@dataclass(frozen=True)
class ToxicityModel:
    """Non-zero weights by ascending coordinate, and the base score's log-odds."""

    coordinates: np.ndarray
    weights: np.ndarray
    bias: float

    def dense(self) -> np.ndarray:
        out = np.zeros(1 << BITS, dtype=np.float64)
        out[self.coordinates] = self.weights
        return out


def fit_ftrl(rows: list[np.ndarray], labels: np.ndarray, passes: int = PASSES, alpha: float = 2.0,
             beta: float = 1.0, l1: float = 4.0, l2: float = 0.0) -> ToxicityModel:
    """Fit on feature rows in the given order, several times over."""
    z, n = np.zeros(1 << BITS), np.zeros(1 << BITS)
    bias, bias_n = 0.0, 0.0
    for _ in range(passes):
        for at, label in zip(rows, labels):
            za, na = z[at], n[at]
            w = -np.sign(za) * np.maximum(np.abs(za) - l1, 0) / ((beta + np.sqrt(na)) / alpha + l2)
            error = 1 / (1 + np.exp(-np.clip(w.sum() + bias, -35, 35))) - label
            z[at] = za + error - (np.sqrt(na + error * error) - np.sqrt(na)) / alpha * w
            n[at] = na + error * error
            bias_n += error * error
            bias -= alpha / (beta + np.sqrt(bias_n)) * error
    w = -np.sign(z) * np.maximum(np.abs(z) - l1, 0) / ((beta + np.sqrt(n)) / alpha + l2)
    kept = np.flatnonzero(w)
    return ToxicityModel(kept, w[kept], float(bias))


def fit_toxicity(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS,
                 training_features: int = TRAINING_FEATURES) -> ToxicityModel:
    """Fit on ``labels`` (``doc_id``, ``toxic`` 0 or 1) and the texts of ``docs``.

    At most ``training_rows`` labelled documents are used, those first in the
    order of their hashed ids, and of these only as many as have
    ``training_features`` features together. One task can hold them, however
    long the texts are.
    """
    known = (labels.where("doc_id is not null and toxic is not null")
             .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
             .withColumn("_order", F.xxhash64("doc_id")).orderBy("_order", "doc_id").limit(training_rows))

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(at=[features(t).astype(np.int32) for t in batch["text"]]).drop(columns="text")

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["_order", "doc_id"])
        model = fit_ftrl(rows["at"].tolist(), rows["toxic"].to_numpy())
        return pd.DataFrame({"coordinates": [model.coordinates], "weights": [model.weights],
                             "bias": [model.bias]})

    so_far = F.sum(F.size("at")).over(Window.orderBy("_order", "doc_id").rowsBetween(Window.unboundedPreceding, 0))
    # ``known`` has at most ``training_rows`` rows of three numbers.
    model = (docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")
             .select("_order", "doc_id", "toxic", "text")
             .mapInPandas(extract, "_order long, doc_id long, toxic int, at array<int>")
             .groupBy("_order", "doc_id", "toxic").agg(F.min("at").alias("at"))
             .withColumn("so_far", so_far).where(F.col("so_far") <= training_features).drop("so_far")
             .groupBy().applyInPandas(fit, "coordinates array<long>, weights array<double>, bias double")
             .first())
    if model is None:
        return ToxicityModel(np.array([], dtype=np.int64), np.array([]), -np.inf)
    return ToxicityModel(np.array(model.coordinates, dtype=np.int64), np.array(model.weights), model.bias)


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Probability, 0 to 1, that a text is toxic."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        weights = model.dense()
        for batch in batches:
            odds = np.array([weights[features(t)].sum() for t in batch], dtype=np.float64) + model.bias
            yield pd.Series(np.exp(-np.logaddexp(0, -odds)))

    return score(text)
