"""Cuts a corpus into contiguous shards of nearly equal bytes.

Documents keep the order of their ids. They are range-partitioned once, as
narrow rows without their text; every partition's total gives the bytes and
rows before it, and a running sum inside the partition completes the global
prefix sum of each document. The shard follows from where the document's
middle byte falls between equal targets, so two shards differ by less than the
largest document.

A null text has no bytes; one byte per document stands for its separator. Null
ids come first. Rows that agree in id, size and checksum are interchangeable;
they are told apart by their place in the input, so a row that repeats
millions of times still spreads over partitions. An empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from loadlens.session import stored

ORDER = ["doc_id", "size", "text_crc32", "_row"]


def shard_by_bytes(docs: DataFrame, shards: int) -> DataFrame:
    """One row per document: ``doc_id, size, text_crc32, shard, slot``.

    ``slot`` numbers a shard's documents from 0 in id order.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stored(docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                              F.crc32(text).alias("text_crc32"),
                              F.monotonically_increasing_id().alias("_row"))
                  .repartitionByRange(*ORDER).withColumn("_part", F.spark_partition_id()))

    # One row per partition, so the window without a key and the broadcast
    # hold at most as many rows as the shuffle has partitions.
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (rows.groupBy("_part").agg(F.sum("size").alias("_bytes"), F.count("*").alias("_rows"))
             .select("_part", F.sum("_bytes").over(Window.partitionBy()).alias("_total"),
                     F.coalesce(F.sum("_bytes").over(earlier), F.lit(0)).alias("_bytes_before"),
                     F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_rows_before")))

    inside = Window.partitionBy("_part").orderBy(*ORDER)
    ends = F.col("_bytes_before") + F.sum("size").over(
        inside.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    middle = 2 * ends - F.col("size")
    placed = (rows.join(F.broadcast(parts), "_part")
              .withColumn("_place", F.col("_rows_before") + F.row_number().over(inside) - 1)
              .withColumn("_middle", middle)
              .withColumn("shard", F.expr(f"cast(_middle * {shards} div (2 * _total) as int)")))
    first = placed.groupBy("shard").agg(F.min("_place").alias("_first"))
    return (placed.join(F.broadcast(first), "shard")
            .select("doc_id", "size", "text_crc32", "shard",
                    (F.col("_place") - F.col("_first")).alias("slot")))


def write_shards(docs: DataFrame, placed: DataFrame, path: str) -> None:
    """Write the documents as Parquet under ``path``, one folder per shard.

    ``placed`` comes from ``shard_by_bytes`` over the same documents, whose ids
    must be unique; one may be null. Files hold consecutive slots in order. The
    columns ``shard`` and ``slot`` replace any of the documents with these names.
    """
    places = placed.select(F.col("doc_id").alias("_id"), "shard", "slot")
    (docs.drop("shard", "slot").join(places, F.col("doc_id").eqNullSafe(F.col("_id"))).drop("_id")
     .repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
