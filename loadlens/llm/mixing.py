"""Mixes sources to target weights, repeating documents as little as possible.

A document may belong to several sources. Documents are summed by membership
pattern, and a min-cost flow routes each pattern's words to the quotas of its
sources. A pattern's second pass over its documents costs more than the first
and the third more than the second, so repetition starts only where single
passes cannot fill the quotas. Within a pattern, a seeded order decides which
documents make up the last, partial pass.

The driver solves the flow over sums alone: one row per pattern and source. The
cut inside a pattern is found from sums over hash ranges and the rows of one
range, so a pattern that holds most of the corpus is never ordered as a whole.

Null and empty texts have size 0. A null source is a source of its own. Rows
alike in id and text get the same number of copies. An empty table gives no
rows.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Hashable

from pyspark.sql import Column, DataFrame, Window, functions as F, types as T

from loadlens.session import stored

MOST_PASSES = 3
RANGES = 4096
SPACE = r"[\x20\x09-\x0D]+"


def capped_targets(sizes: list[int], weights: list[float], most: float = MOST_PASSES,
                   total: int | None = None) -> list[float]:
    """Split the total size by weight; no share exceeds ``most`` times its own size.

    What a share would have above its limit goes to the others by weight. Where
    shares overlap, ``total`` is less than the sum of their sizes.
    """
    left = float(sum(sizes) if total is None else total)
    targets, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    while open_:
        weight = sum(weights[i] for i in open_)
        full = {i for i in open_ if left * weights[i] / weight > most * sizes[i]}
        for i in full or open_:
            targets[i] = most * sizes[i] if full else left * weights[i] / weight
        if not full:
            break
        left -= sum(targets[i] for i in full)
        open_ -= full
    return targets


def route_words(patterns: dict[Hashable, tuple[int, list]], quotas: dict[Hashable, int],
                most: int = MOST_PASSES) -> dict[Hashable, int]:
    """Words to take from each pattern: the cheapest flow that fills the quotas.

    ``patterns`` gives a pattern's size and its sources. Only entering a pattern
    costs anything, the more the later the pass, so adding passes one by one and
    augmenting along shortest paths yields a flow of least cost.
    """
    flow = {p: dict.fromkeys(sources, 0) for p, (_, sources) in patterns.items()}
    room, users = dict(quotas), {s: [] for s in quotas}
    for p, (_, sources) in patterns.items():
        for s in sources:
            users[s].append(p)
    for _ in range(most):
        for start, (size, _) in patterns.items():
            while size > 0 and (path := _augmenting_path(start, flow, room, users)):
                back = [flow[p][s] for s, p in zip(path[1::2], path[2::2])]
                step = min([size, room[path[-1]], *back])
                for p, s in zip(path[::2], path[1::2]):
                    flow[p][s] += step
                for s, p in zip(path[1::2], path[2::2]):
                    flow[p][s] -= step
                room[path[-1]] -= step
                size -= step
    return {p: sum(to.values()) for p, to in flow.items()}


def _augmenting_path(start, flow: dict, room: dict, users: dict) -> list | None:
    """pattern, source, pattern, ..., source with room left; None if there is none."""
    came, queue = {("pattern", start): None}, deque([("pattern", start)])
    while queue:
        node = kind, name = queue.popleft()
        if kind == "source" and room[name] > 0:
            path = []
            while node:
                path.append(node[1])
                node = came[node]
            return path[::-1]
        following = ([("source", s) for s in flow[name]] if kind == "pattern"
                     else [("pattern", p) for p in users[name] if flow[p][name] > 0])
        for step in following:
            if step not in came:
                came[step] = node
                queue.append(step)
    return None


def seeded_order(seed: int) -> Column:
    """A document's place in the order; its text tells rows without an id apart."""
    return F.xxhash64(F.lit(seed), "doc_id", "text")


def pattern_of(sources: Column | str) -> Column:
    """Membership pattern: the same for the same sources in any order."""
    return F.to_json(F.array_sort(F.array_distinct(sources)), {"ignoreNullFields": "false"})


def measured(docs: DataFrame, sources: str, seed: int) -> DataFrame:
    """``docs`` with each row's size in words, membership pattern and place in the seeded order."""
    return docs.withColumns({
        # A word on either side, so that white space at the ends makes no empty ones.
        "size": (F.size(F.split(F.concat(F.lit("x "), F.coalesce("text", F.lit("")), F.lit(" x")), SPACE)) - 2)
        .cast("long"),
        "pattern": pattern_of(sources),
        "order": seeded_order(seed)})


def plan_mix(rows: DataFrame, sources: str, weights: tuple[float, ...]) -> tuple[DataFrame, DataFrame]:
    """Targets per source, and per pattern how often to take its documents.

    ``rows`` come from ``measured``. Sources in code point order, null last,
    take ``weights`` in turn. The first table has ``source, source_size,
    target``; the second ``pattern, passes, cut``: every document is taken
    ``passes`` times, and once more if its ``order`` is at most ``cut``.
    """
    spark = rows.sparkSession
    sums = rows.groupBy("pattern").agg(F.sum("size").alias("size"), F.first(sources).alias("sources")).collect()
    sizes: dict[str | None, int] = {}
    patterns = {}
    for row in sums:
        names = sorted(set(row.sources), key=lambda s: (s is None, s or ""))
        patterns[row.pattern] = (row["size"], names)
        for name in names:
            sizes[name] = sizes.get(name, 0) + row["size"]
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    targets = capped_targets([sizes[n] for n in names],
                             [weights[i % len(weights)] for i in range(len(names))],
                             total=sum(size for size, _ in patterns.values()))
    taken = route_words(dict(sorted(patterns.items())), {n: round(t) for n, t in zip(names, targets)})
    quotas = spark.createDataFrame([(n, sizes[n], float(t)) for n, t in zip(names, targets)],
                                   "source string, source_size long, target double")
    passes = spark.createDataFrame(
        [(p, *(divmod(taken[p], size) if size else (1, 0))) for p, (size, _) in patterns.items()],
        "pattern string, passes int, rest long")

    part = F.shiftrightunsigned("order", 64 - RANGES.bit_length() + 1)
    order = F.shiftrightunsigned("order", 1)
    before = Window.partitionBy("pattern").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    edge = (rows.groupBy("pattern", part.alias("part")).agg(F.sum("size").alias("size"))
            .withColumn("before", F.coalesce(F.sum("size").over(before), F.lit(0)))
            .join(passes, "pattern").where("before < rest and before + size >= rest")
            .select("pattern", "part", "before", "rest"))
    so_far = Window.partitionBy("pattern").orderBy("order").rowsBetween(Window.unboundedPreceding, 0)
    # Rows at one place in the order are summed first, however often they repeat.
    inside = (rows.select("pattern", part.alias("part"), order.alias("order"), "size").join(edge, ["pattern", "part"])
              .groupBy("pattern", "part", "before", "rest", "order").agg(F.sum("size").alias("size"))
              .withColumn("middle", F.col("before") + F.sum("size").over(so_far) - F.col("size") / 2)
              .groupBy("pattern", "part").agg(F.max(F.when(F.col("middle") <= F.col("rest"), F.col("order"))).alias("last")))
    # Without a document of the range inside the cut, all earlier ranges are.
    low = F.shiftleft("part", 64 - RANGES.bit_length()) - 1
    cuts = inside.select("pattern", F.coalesce("last", low).alias("cut"))
    return quotas, passes.join(cuts, "pattern", "left").select(
        "pattern", "passes", F.coalesce("cut", F.lit(-1)).alias("cut"))


def copies(rows: DataFrame, passes: DataFrame) -> DataFrame:
    """``rows`` from ``measured`` with ``copies``, how often the mix takes each.

    ``passes`` has a row per pattern, all of which the driver has held already,
    so it is small enough to go to every task.
    """
    extra = (F.shiftrightunsigned("order", 1) <= F.col("cut")).cast("int")
    return (rows.join(F.broadcast(passes), "pattern").withColumn("copies", F.col("passes") + extra)
            .drop("passes", "cut", "pattern", "order"))


def mix_report(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), seed: int = 42) -> DataFrame:
    """Per document of one source: ``doc_id, size, source_size, target, taken``."""
    rows = stored(measured(docs.select("doc_id", "text", F.col("source").cast("string").alias("source"))
                           .withColumn("sources", F.array("source")), "sources", seed).drop("text"))
    quotas, passes = plan_mix(rows, "sources", weights)
    taken, quotas = copies(rows, passes).alias("r"), quotas.alias("q")
    return (taken.join(quotas, F.col("r.source").eqNullSafe(F.col("q.source")))
            .select("doc_id", "size", "source_size", "target",
                    (F.col("copies") * F.col("size")).alias("taken")))


def _sources(docs: DataFrame) -> Column:
    """Each row's sources as an array; a row without any belongs to the null source."""
    source = F.col("source")
    if not isinstance(docs.schema["source"].dataType, T.ArrayType):
        return F.array(source.cast("string"))
    source = source.cast("array<string>")
    return F.when(F.size(source) > 0, source).otherwise(F.array(F.lit(None).cast("string")))


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), seed: int = 42) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, in its columns.

    ``source`` holds a document's source, or an array of all its sources. Each
    copy counts towards one of them. Sources that share too few documents to
    reach their targets together get all passes of these and stay below.
    """
    rows = stored(measured(docs.select("doc_id", "text", _sources(docs).alias("_sources")),
                           "_sources", seed).drop("text"))
    _, passes = plan_mix(rows, "_sources", weights)
    named = docs.select(F.struct(*docs.columns).alias("_doc"), pattern_of(_sources(docs)).alias("pattern"),
                        seeded_order(seed).alias("order"))
    return (copies(named, passes).select("_doc", F.explode(F.expr("array_repeat(0, copies)")))
            .select("_doc.*"))
