"""A manifest of hashes that proves which documents a dataset holds.

Every document has a leaf, the SHA-256 of its columns. Within a source, leaves
stand in the order of their ids, and 16 neighbours at a time are hashed into a
node of the next level until one node, the source's subroot, is left. Subroots
are hashed likewise into the root. A document's proof is the siblings of its leaf
and of every node above it: with them, anyone can compute the root again from the
document alone.

Digests are hex strings of 64 characters, so a level of a tree is kept as one
string of them. Leaves are cut into aligned blocks of 256. In a block, a level's
string falls into pieces of 16 digests whose hashes make up the next string, and
a node's siblings are what stands before and after it in its piece. The blocks'
topmost nodes form a tree 256 times smaller, which is treated the same way. No
task ever holds more than a block, however large a source is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from loadlens.llm.ranks import numbered
from loadlens.session import stored

WIDTH = 16
BLOCK = WIDTH * WIDTH
HEX = 64
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
SIBLINGS = "array<struct<before string, after string>>"


def leaf_digest(*fields: str | Column) -> Column:
    """SHA-256 of fields that are each written as ``<UTF-8 bytes>:<value>``, or ``-`` if null."""
    def written(field) -> Column:
        value = (F.col(field) if isinstance(field, str) else field).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(written, fields)), 256)


def folded(digest: Column, siblings: Column) -> Column:
    """The root that a leaf and its siblings, level by level, lead to."""
    return F.aggregate(siblings, digest, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def proof_digest(siblings: Column) -> Column:
    """SHA-256 of all siblings from left to right, level by level."""
    return F.sha2(F.array_join(F.transform(siblings, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def _piece(level: Column, number: Column) -> Column:
    return F.substring(level, number * (WIDTH * HEX) + 1, F.lit(WIDTH * HEX))


def _next_level(level: Column) -> Column:
    pieces = F.sequence(F.lit(0), F.ceil(F.length(level) / (WIDTH * HEX)).cast("int") - 1)
    return F.array_join(F.transform(pieces, lambda i: F.sha2(_piece(level, i), 256)), "")


def _flanks(level: Column, at: Column) -> Column:
    """What stands before and after the node numbered ``at`` in its piece of a level."""
    piece, inside = _piece(level, F.floor(at / WIDTH).cast("int")), at % WIDTH * HEX
    return F.struct(F.substring(piece, F.lit(1), inside).alias("before"),
                    F.substring(piece, inside + HEX + 1, F.lit(WIDTH * HEX)).alias("after"))


def _with_roots(nodes: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """Adds ``top``, the root of each node's tree, and ``siblings`` up to it.

    ``nodes`` has its digests in ``node``. Trees are told apart by the column ``tree``.
    """
    own = [c for c in nodes.columns if c != tree]
    placed = numbered(nodes, tree, order).withColumn("block", F.floor(F.col("place") / BLOCK))
    inside = (F.col("place") % BLOCK).cast("int")
    blocks = (placed.groupBy(tree, "block", "members")
              .agg(F.array_sort(F.collect_list(F.struct(inside.alias("at"), *own))).alias("rows"))
              .withColumn("low", F.array_join(F.col("rows.node"), ""))
              .withColumn("middle", F.when(F.col("members") > 1, _next_level(F.col("low"))))
              .withColumn("high", F.when(F.col("members") > WIDTH, _next_level(F.col("middle"))))
              .withColumn("peak", F.coalesce("high", "middle", "low")))
    blocks = stored(blocks)
    peaks = blocks.select(tree, F.col("block").alias("_at"), F.col("peak").alias("node"))
    if blocks.where(F.col("members") > BLOCK).isEmpty():
        above = peaks.select(F.col(tree).alias("_tree"), F.col("_at").alias("_block"),
                             F.col("node").alias("top"), F.array().cast(SIBLINGS).alias("higher"))
    else:
        above = _with_roots(peaks, tree, ["_at"]).select(
            F.col(tree).alias("_tree"), F.col("_at").alias("_block"), "top", F.col("siblings").alias("higher"))
    at = F.col("row.at")
    levels = F.array(F.when(F.col("members") > 1, _flanks(F.col("low"), at)),
                     F.when(F.col("members") > WIDTH, _flanks(F.col("middle"), F.floor(at / WIDTH).cast("int"))))
    return (blocks.join(above, (F.col("block") == F.col("_block")) & F.col(tree).eqNullSafe(F.col("_tree")))
            .select(tree, "members", "low", "middle", "top", "higher", F.explode("rows").alias("row"))
            .select(tree, *(F.col(f"row.{c}").alias(c) for c in own), "top",
                    F.concat(F.array_compact(levels), "higher").alias("siblings")))


def manifest(docs: DataFrame, carried: tuple[str, ...] = (), fields: tuple[str, ...] = FIELDS) -> DataFrame:
    """``doc_id``, ``leaf``, ``subroot``, ``root`` and ``siblings`` of every row, and the ``carried`` columns.

    ``siblings`` lists per level what stands before and after the document's
    node. Documents without a source form a source of their own, which comes
    first; null ids come first in their source. Rows that share an id are all
    leaves, in the order of their digests. An empty table has no rows and no root.
    """
    leaves = stored(docs.select(F.col("source").alias("_source"), F.col("doc_id").alias("_id"),
                                leaf_digest(*fields).alias("node"),
                                F.struct(F.lit(0).alias("_"), *carried).alias("carried")))
    in_sources = _with_roots(leaves, "_source", ["_id", "node"]).withColumnRenamed("top", "subroot")
    subroots = in_sources.groupBy("_source").agg(F.first("subroot").alias("node")).withColumn("_all", F.lit(0))
    above = _with_roots(subroots, "_all", ["_source"]).select(
        F.col("_source").alias("_of"), F.col("top").alias("root"), F.col("siblings").alias("_higher"))
    return (in_sources.join(above, F.col("_source").eqNullSafe(F.col("_of")))
            .select(F.col("_id").alias("doc_id"), F.col("node").alias("leaf"), "subroot", "root",
                    F.concat("siblings", "_higher").alias("siblings"), *(F.col(f"carried.{c}") for c in carried)))
