"""Documents that share most of their word shingles, by a join in Jaccard's metric.

Two documents are linked if at least ``LEAST_PERCENT`` of their distinct shingles
are in both. One minus that share is a metric, so distances to a few pivots
bound the distance between any two documents. Documents with nothing in common are all
equally far apart, where such bounds say nothing; hence two steps:

* **First regions.** Of a document's shingles, the ``FIRST`` lowest hashes are
  looked at. Linked documents have at least ``SHARED`` of them in common. (They are
  a random draw from both; the chance of fewer is below that of two shingles having
  the same 64-bit hash.) A document without so many that others have too is linked
  to nothing and is left out. The others go, for each of these shingles but the
  ``SHARED - 1`` most frequent ones, to the region of the pivot document that has
  the shingle. Linked documents meet in at least one region, and a passage that
  countless documents quote does not bring them together.
* **Joins within a region.** Whole shingle sets are compared with one pivot after
  another. What is linked to a pivot forms a group, and pairs within a group need
  no comparison. Crowded regions are first cut up around several pivots: each
  document belongs to its nearest pivot's region and is also given to all others
  whose documents it may be linked to by the triangle inequality. Cut regions are joined
  likewise. Equal shingle sets take part once, whatever the number of their documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from loadlens.llm.components import connected_components
from loadlens.session import stored

SHINGLE_WORDS = 4
LEAST_PERCENT = 85
SEED = 42
FIRST = 48
SHARED = 12
MOST_SHINGLES = 4_000_000
PIVOTS = 8
SETS = "set_id long, shingles array<long>"
LINKS = "a long, b long"


def shingle_set(text: str | None, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Hashes of a text's distinct shingles, ascending. Only A-Z are lower-cased."""
    from xxhash import xxh64_intdigest

    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return np.array([], dtype=np.uint64)
    ends = np.cumsum([len(w) + 1 for w in found]).tolist()
    joined, last = b" ".join(found), ends[words - 1:] or ends[-1:]
    hashes = (xxh64_intdigest(joined[a:b - 1], SEED) for a, b in zip([0, *ends], last))
    return np.unique(np.fromiter(hashes, dtype=np.uint64, count=len(last)))


def _set_id(shingles: np.ndarray) -> int | None:
    from xxhash import xxh64_intdigest

    return xxh64_intdigest(shingles.tobytes(), SEED) - (1 << 63) if len(shingles) else None


def _summaries(words: int) -> Callable:
    def of_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(t, words) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "n_shingles": list(map(len, sets)),
                                "set_id": pd.array(list(map(_set_id, sets)), dtype="Int64"),
                                "first": [s[:FIRST].view(np.int64) for s in sets]})

    return of_batches


def _whole_sets(words: int) -> Callable:
    def of_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for text in batch["text"]:
                found = shingle_set(text, words)
                if len(found):
                    yield pd.DataFrame({"set_id": [_set_id(found)], "shingles": [found.view(np.int64)]})

    return of_batches


def first_regions(kinds: DataFrame) -> DataFrame:
    """``region`` and ``set_id`` of the sets that may have links, from ``set_id``, ``n_shingles`` and ``first``."""
    shown = kinds.select("set_id", "n_shingles", F.explode("first").alias("shingle"))
    pivots = (shown.groupBy("shingle").agg(F.min("set_id").alias("pivot"), F.max("set_id").alias("_other"),
                                           F.count("*").alias("many"))
              .where("pivot <> _other").drop("_other"))
    least = F.least(F.lit(SHARED), F.ceil(F.col("n_shingles") * LEAST_PERCENT / 100).cast("int"))
    return (shown.join(pivots, "shingle").groupBy("set_id", "n_shingles")
            .agg(F.array_sort(F.collect_list(F.struct("many", "shingle", "pivot"))).alias("known"))
            .withColumn("taken", F.size("known") - least + 1).where("taken > 0")
            .select("set_id", "n_shingles", F.explode(F.array_distinct(
                F.slice("known", F.lit(1), F.col("taken"))["pivot"])).alias("region")))


def common_counts(one: np.ndarray, flat: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """How many elements ``one`` has in common with each of the sets that ``flat`` holds one after another."""
    at = np.minimum(np.searchsorted(one, flat), len(one) - 1)
    return np.add.reduceat((one[at] == flat).astype(np.int64), starts)


def similar(common: np.ndarray, size: int, sizes: np.ndarray) -> np.ndarray:
    return 100 * common >= LEAST_PERCENT * (size + sizes - common)


def link_sets(ids: np.ndarray, sets: list[np.ndarray], group: np.ndarray) -> list[tuple[int, int]]:
    """Links that join all linked sets; sets of the same ``group`` are joined already.

    Every set outside the largest group serves as pivot for all others once, so no
    link that could join two groups is missed.
    """
    sizes = np.array([len(s) for s in sets])
    flat, starts = np.concatenate(sets), np.concatenate([[0], np.cumsum(sizes)[:-1]])
    group, tried, links = np.unique(group, return_inverse=True)[1], np.zeros(len(sets), dtype=bool), []
    while True:
        open_ = np.flatnonzero(~tried & (group != np.bincount(group).argmax()))
        if not len(open_):
            return links
        pivot = open_[0]
        tried[pivot] = True
        close = similar(common_counts(sets[pivot], flat, starts), sizes[pivot], sizes) & (group != group[pivot])
        joined, first = np.unique(group[close], return_index=True)
        links += [(ids[pivot], other) for other in ids[close][first]]
        group[np.isin(group, joined)] = group[pivot]


def _join_task(rows: pd.DataFrame) -> pd.DataFrame:
    ids, sets = rows["set_id"].to_numpy(), [s.view(np.uint64) for s in rows["shingles"]]
    links = link_sets(ids, sets, rows["group"].to_numpy()) if len(ids) > 1 else []
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def _join_regions(places: DataFrame, sets: DataFrame, most: int) -> DataFrame:
    """Links within regions, in tasks that hold at most about twice ``most`` shingles.

    Settled members of a region are in one group, so a task needs no two blocks of them.
    """
    size = F.sum(F.when(F.col("settled"), 0).otherwise(F.col("n_shingles")))
    blocks = places.groupBy("region").agg(F.ceil(size / most).alias("_open"),
                                          F.ceil((F.sum("n_shingles") - size) / most).alias("_settled"))
    own = F.pmod(F.xxhash64("set_id"), F.when(F.col("settled"), F.col("_settled")).otherwise(F.col("_open")))
    others = F.when(F.col("settled"), F.col("_open")).otherwise(F.col("_open") + F.col("_settled"))
    tasks = (places.join(blocks, "region").where("_open > 0")
             .withColumn("_own", own + F.when(F.col("settled"), F.col("_open")).otherwise(0))
             .withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), others - 1)))
             .select("set_id", "group", "region", F.least("_own", "_other").alias("_low"),
                     F.greatest("_own", "_other").alias("_high")))
    return tasks.join(sets, "set_id").groupBy("region", "_low", "_high").applyInPandas(_join_task, LINKS)


def _cut_regions(places: DataFrame, sets: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """Smaller regions around pivots, and the links to these pivots.

    The members linked to the pivot with most links are settled. Any other belongs
    to its nearest pivot's region, which also takes every member no farther from the
    pivot than its farthest own member and the distance of a link.
    """
    chosen = places.where("not settled").groupBy("region").agg(F.array_distinct(F.array(*(
        F.min_by("set_id", F.xxhash64("set_id", F.lit(seed + i))) for i in range(PIVOTS)))).alias("pivots"))
    pivots = (chosen.select("region", F.explode("pivots").alias("set_id")).join(sets, "set_id")
              .select("region", F.col("set_id").alias("pivot"), F.col("shingles").alias("_of_pivot")))
    common = F.size(F.array_intersect("shingles", "_of_pivot"))
    either = F.size("shingles") + F.size("_of_pivot") - common
    measured = stored(places.join(sets, "set_id").join(pivots, "region")
                      .select(*places.columns, "pivot", (1 - common / either).alias("distance"),
                              (100 * common >= LEAST_PERCENT * either).alias("linked")))
    links = measured.where("linked and set_id <> pivot").select(F.col("set_id").alias("a"), F.col("pivot").alias("b"))
    leading = (measured.where("linked").groupBy("region", "pivot").agg(F.count("*").alias("n"))
               .groupBy("region").agg(F.max_by("pivot", F.struct("n", "pivot")).alias("_main")))
    nearest = (measured.join(leading, "region").groupBy("region", "set_id")
               .agg(F.min_by("pivot", F.struct("distance", "pivot")).alias("_home"), F.min("distance").alias("_near"),
                    F.max(F.col("linked") & (F.col("pivot") == F.col("_main"))).alias("_settles"), F.first("_main").alias("_main")))
    reach = (nearest.where("not _settles").groupBy("region", F.col("_home").alias("pivot"))
             .agg((F.max("_near") + (1 - LEAST_PERCENT / 100) + 1e-9).alias("_reach")))
    cut = (measured.join(reach, ["region", "pivot"]).where("distance <= _reach").join(nearest, ["region", "set_id"])
           .select(F.xxhash64("region", "pivot").alias("region"), "set_id", "n_shingles",
                   F.when(F.col("_settles"), F.col("_main")).otherwise(F.col("group")).alias("group"),
                   F.col("_settles").alias("settled")))
    return cut, links


def all_links(places: DataFrame, sets: DataFrame, most: int = MOST_SHINGLES, cuts: int = 3) -> DataFrame:
    """Links that connect all sets that are linked within a region.

    A region whose open members have more than ``most`` shingles is cut, and its parts
    again, up to ``cuts`` times. What is still crowded then is compared block by block.
    """
    places = places.withColumns({"group": F.col("set_id"), "settled": F.lit(False)})
    found = []
    for seed in range(cuts):
        places = stored(places)
        crowded = (places.where("not settled").groupBy("region").agg(F.sum("n_shingles").alias("n"))
                   .where(F.col("n") > most).select("region"))
        if crowded.isEmpty():
            break
        found.append(_join_regions(places.join(crowded, "region", "left_anti"), sets, most))
        places, links = _cut_regions(places.join(crowded, "region", "left_semi"), sets, seed * PIVOTS)
        found.append(links)
    links = _join_regions(places, sets, most)
    for more in found:
        links = links.unionByName(more)
    return links


def similar_documents(docs: DataFrame, words: int = SHINGLE_WORDS, most: int = MOST_SHINGLES) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs``.

    ``component_id`` is the least ``doc_id`` that links reach, over any number of
    steps. A text of fewer than ``words`` words is one shingle. Null and empty texts
    have none and are linked with nothing, so each keeps its own id. Null ids take
    part but name a component only if it has no other. Repeated rows come back as
    often as they occur; an empty table gives no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    summaries = stored(texts.mapInPandas(_summaries(words), "doc_id long, n_shingles long, set_id long, first array<long>"))
    kinds = stored(summaries.where("set_id is not null").groupBy("set_id", "n_shingles")
                   .agg(F.min("doc_id").alias("least_id"), F.any_value("first").alias("first")))
    places = first_regions(kinds)
    lonely = places.groupBy("region").agg(F.count("*").alias("n")).where("n = 1").select("region")
    places = stored(places.join(lonely, "region", "left_anti"))
    needed = (kinds.join(places.select("set_id").distinct(), "set_id", "left_semi")
              .select(F.col("least_id").alias("_needed")).distinct())
    sets = stored(texts.join(needed, F.col("doc_id").eqNullSafe(F.col("_needed")), "left_semi")
                  .mapInPandas(_whole_sets(words), SETS).dropDuplicates(["set_id"]))
    roots = connected_components(all_links(places, sets, most))
    member = (kinds.join(roots, kinds.set_id == roots.node, "left")
              .select("set_id", "least_id", F.coalesce("root", "set_id").alias("root")))
    least = member.groupBy("root").agg(F.min("least_id").alias("component_id"))
    named = member.join(least, "root").select("set_id", "component_id")
    return (summaries.select("doc_id", "n_shingles", "set_id").join(named, "set_id", "left")
            .select("doc_id", "n_shingles", F.when(F.col("set_id").isNull(), F.col("doc_id"))
                    .otherwise(F.col("component_id")).alias("component_id")))
