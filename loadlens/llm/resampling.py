"""Draws the documents that resemble a target text collection most, with some chance.

A text's features are its words and its runs of two and three words, hashed into
``BUCKETS`` buckets. How much more frequent a bucket is in the target than in the
documents, as a logarithm, is the bucket's gain. A document's weight is the sum of
the gains of its features. Adding Gumbel noise to the weights and drawing the
highest sums equals drawing without replacement by importance. The noise comes
from a hash of the document's id, so reruns draw the same documents.

The gains are one small array, which travels with the tasks. The highest scores
are found without sorting all: random rows serve as pivots, all rows above and
between them are counted, and the search goes on between the two pivots that
enclose the last row to draw. Only the drawn rows are sorted and ranked.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import floor, log
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from loadlens.llm.ranks import numbered
from loadlens.session import stored

BUCKETS = 10_000
LONGEST_RUN = 3
SEED = 42
LEAST_WORDS = 20
PIVOTS = 16
BYTES_AT_ONCE = 1 << 20

# Lower-cases A-Z; every other ASCII character but digits and letters separates words.
_PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def feature_buckets(text: str | None) -> Iterator[tuple[int, np.ndarray]]:
    """Number of words and their features' buckets, for one stretch of the text after another."""
    plain = (text or "").encode("utf-8", "surrogatepass").translate(_PLAIN)
    before, at = [], 0
    while at < len(plain):
        end = plain.find(b" ", at + BYTES_AT_ONCE)
        end = len(plain) if end < 0 else end
        new = plain[at:end].split()
        words, at = before + new, end
        hashes = list(map(crc32, words))
        found = [hashes[len(before):]]
        spaced = [b" " + w for w in words]
        for length in range(1, LONGEST_RUN):
            hashes = list(map(crc32, spaced[length:], hashes))
            found.append(hashes[max(0, len(before) - length):])
        before = words[1 - LONGEST_RUN:]
        yield len(new), np.concatenate([np.array(f, dtype=np.int64) for f in found]) % BUCKETS


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """Features per bucket over all rows' ``text``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for text in batch["text"]:
                for _, buckets in feature_buckets(text):
                    total += np.bincount(buckets, minlength=BUCKETS)
        kept = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": kept, "n": total[kept]})

    sums = (texts.select("text").mapInPandas(count, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).collect())
    out = np.zeros(BUCKETS, dtype=np.int64)
    for row in sums:
        out[row.bucket] = row.n
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, 1000 times the log-ratio of its smoothed shares in target and source, rounded down."""
    all_source, all_target = float(source.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([floor(1000 * log((t + 1.0) * all_source / ((s + 1.0) * all_target)))
                     for s, t in zip(source.tolist(), target.tolist())], dtype=np.int64)


def _noise(doc_id: Column, seed: int) -> Column:
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    return F.floor(-1000 * F.log(-F.log(share)))


def _above(pivot) -> Column:
    """Whether a row comes before ``pivot``: by higher score, then by id, then by place in the input."""
    later = F.col("_row") < pivot._row
    if pivot.doc_id is None:
        by_id = F.col("doc_id").isNotNull() | later
    else:
        by_id = F.coalesce((F.col("doc_id") < pivot.doc_id) | ((F.col("doc_id") == pivot.doc_id) & later), F.lit(False))
    return (F.col("score") > pivot.score) | ((F.col("score") == pivot.score) & by_id)


def highest(rows: DataFrame, many: int, seed: int = SEED) -> DataFrame:
    """The ``many`` rows that come first by falling ``score``, then ``doc_id`` and ``_row``.

    ``rows`` must be stored and ``_row`` unique. Every round counts the rows before
    each of some random pivots; the next round looks only between the two pivots that the last
    wanted row lies between. A round leaves about one in ``PIVOTS`` candidates.
    """
    if many <= 0:
        return rows.where("false")
    between, passed, rounds = rows, 0, 0
    while True:
        pivots = between.orderBy(F.xxhash64(F.lit(seed + rounds), "_row"), "_row").limit(PIVOTS).collect()
        counts = between.agg(F.count("*"), *(F.count_if(_above(p)) for p in pivots)).first()
        order = sorted(zip(counts[1:], pivots), key=lambda x: x[0])
        for before, pivot in order:
            if passed + before == many - 1:
                return rows.where(_above(pivot) | (F.col("_row") == pivot._row))
        low = [(n, p) for n, p in order if passed + n < many - 1]
        high = [p for n, p in order if passed + n > many - 1]
        if high:
            between = between.where(_above(high[0]))
        if low:
            before, pivot = low[-1]
            between = between.where(~_above(pivot) & (F.col("_row") != pivot._row))
            passed += before + 1
        rounds += 1


def resample(docs: DataFrame, target: DataFrame, percent: int, least_words: int = LEAST_WORDS,
             seed: int = SEED) -> DataFrame:
    """``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` of every row of ``docs``.

    ``percent`` of the documents with at least ``least_words`` words are drawn and
    ranked from 1; the others' rank is null. Null and empty texts have no features,
    weight 0 and are never drawn. A null id counts as empty in the noise and comes
    last among equal scores. Rows that share an id are drawn and ranked one by one.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sums = []
            for text in batch["text"]:
                words = features = weight = 0
                for new, buckets in feature_buckets(text):
                    words, features = words + new, features + len(buckets)
                    weight += int(gains[buckets].sum())
                sums.append((words, features, weight))
            found = pd.DataFrame(sums, columns=["n_words", "n_features", "weight"], dtype="int64")
            yield found.assign(doc_id=batch["doc_id"].astype("Int64").to_numpy())

    scored = stored(docs.select(F.col("doc_id").cast("long"), "text")
                    .mapInPandas(weigh, "n_words long, n_features long, weight long, doc_id long")
                    .withColumn("score", F.col("weight") + _noise(F.col("doc_id"), seed))
                    .withColumn("_row", F.monotonically_increasing_id()))
    enough = scored.where(F.col("n_words") >= least_words)
    drawn = highest(enough, enough.count() * percent // 100, seed)
    ranked = numbered(drawn.select("_row", F.lit(0).alias("all"), (-F.col("score")).alias("down"),
                                   F.col("doc_id").isNull().alias("without"), "doc_id"),
                      "all", ["down", "without", "doc_id", "_row"])
    return (scored.join(ranked.select("_row", (F.col("place") + 1).alias("rank")), "_row", "left")
            .select("doc_id", "n_features", "weight", "score", "rank"))
