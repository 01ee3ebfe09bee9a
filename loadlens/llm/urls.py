"""URL verdicts from a list of sites and paths.

A listed entry is a host and the start of a path, and holds for the host's
subdomains too. Each URL therefore asks first for its host and the domains above
it. Where one is listed, it asks for that host's entries: the start of its path, at the
lengths that the list has for this host. Blocked Bloom filters, which keep each
entry's bits in one 64-bit word, answer most questions with no. The rest may be
false hits, so exact joins with the list decide.

A filter grows with the list up to ``MOST_WORDS`` words (64 MB), which bounds
what each task holds. A larger list only lets more false hits through to the
join. Null URLs and those without ``://`` have an empty host and path. Repeated
rows are judged each; an empty table gives no rows, and an empty list allows
every URL.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from loadlens.session import stored

BITS_PER_ENTRY = 16
BITS_SET = 5
MOST_WORDS = 1 << 23
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and the path of a URL; both empty if it has no ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    return (F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def _word_and_mask(hashes: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The word of each hash, and the bits it sets there."""
    hashes = hashes.view(np.uint64)
    mask = np.zeros(len(hashes), dtype=np.uint64)
    for i in range(BITS_SET):
        mask |= np.uint64(1) << (hashes >> np.uint64(6 * i) & np.uint64(63))
    return ((hashes >> np.uint64(32)) % np.uint64(words)).astype(np.int64), mask


def bloom_filter(keys: DataFrame) -> np.ndarray:
    """Blocked Bloom filter of the ``key`` column, as 64-bit words."""
    words = min(MOST_WORDS, max(1, keys.count() * BITS_PER_ENTRY // 64))

    def masks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            word, mask = _word_and_mask(batch["hash"].to_numpy(), words)
            yield pd.DataFrame({"word": word, "mask": mask.view(np.int64)})

    found = (keys.select(F.xxhash64("key").alias("hash")).mapInPandas(masks, "word long, mask long")
             .groupBy("word").agg(F.bit_or("mask").alias("mask")).toPandas())
    bits = np.zeros(words, dtype=np.uint64)
    bits[found["word"].to_numpy(dtype=np.int64)] = found["mask"].to_numpy(dtype=np.int64).view(np.uint64)
    return bits


def may_contain(key: Column, bits: np.ndarray) -> Column:
    """False only if the filter's list lacks the key."""

    @F.pandas_udf("boolean")
    def test(hashes: pd.Series) -> pd.Series:
        word, mask = _word_and_mask(hashes.to_numpy(), len(bits))
        return pd.Series(bits[word] & mask == mask)

    return test(F.xxhash64(key))


def judge_urls(pages: DataFrame, listed: DataFrame, otherwise: str = "allow") -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages``.

    ``listed`` has ``host``, ``path`` and ``verdict``; paths start with ``/``.
    Of several entries that fit, the longest wins. URLs that none fits have a
    null ``rule`` and the verdict ``otherwise``.
    """
    listed = listed.withColumn("key", F.concat("host", "path"))
    sites = (listed.groupBy(F.col("host").alias("site"))
             .agg(F.collect_set(F.length("path")).alias("lengths")).withColumn("key", F.col("site")))
    # Host names have few labels, so these are few numbers, however long the list is.
    sizes = [r.n for r in listed.select(F.size(F.split("host", r"\.")).alias("n")).distinct().collect()]
    host, path = host_and_path(F.col("url"))
    rows = stored(pages.select("page_id", host.alias("host"), path.alias("path"),
                               F.monotonically_increasing_id().alias("row")))
    labels = F.split("host", r"\.")
    above = F.array(*(F.when(F.size(labels) >= n, F.array_join(F.slice(labels, -n, n), ".")) for n in sizes or [1]))
    known = (rows.select("row", "path", F.explode(F.array_compact(above)).alias("site"))
             .where(may_contain(F.col("site"), bloom_filter(sites))).join(sites.select("site", "lengths"), "site"))
    possible = (known.select("row", "site", "path", F.explode(F.filter("lengths", lambda n: n <= F.length("path"))).alias("length"))
                .select("row", F.concat("site", F.substring("path", F.lit(1), F.col("length"))).alias("key"))
                .where(may_contain(F.col("key"), bloom_filter(listed))))
    hits = (possible.join(listed.select("key", "verdict").distinct(), "key")
            .groupBy("row").agg(F.max_by(F.struct("key", "verdict"), F.struct(F.length("key"), "key")).alias("hit")))
    return rows.join(hits, "row", "left").select(
        "page_id", "host", "path", F.col("hit.key").alias("rule"),
        F.coalesce("hit.verdict", F.lit(otherwise)).alias("verdict"))
