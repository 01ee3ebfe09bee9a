"""Places of rows in the order of some columns, without one task that sees all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from loadlens.session import stored


def numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Adds ``place``, a row's number from 0 in its group, and ``members``, the group's size.

    Rows are range-partitioned by ``group`` and ``order``, so a large group spreads
    over partitions. Counts per partition and group give the rows before each
    part. Nulls come first, in groups and in order. Rows equal in all these
    columns are numbered in any order.
    """
    keys = [F.col(c).asc_nulls_first() for c in [group, *order]]
    placed = stored(rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
                    .withColumn("_number", F.monotonically_increasing_id())
                    .withColumn("_part", F.shiftright("_number", 33)))
    earlier = Window.partitionBy("_group").orderBy("_of")
    parts = (placed.groupBy(F.col(group).alias("_group"), F.col("_part").alias("_of"))
             .agg(F.min("_number").alias("_first"), F.count("*").alias("_rows"))
             .withColumn("_before", F.sum("_rows").over(earlier) - F.col("_rows"))
             .withColumn("members", F.sum("_rows").over(Window.partitionBy("_group"))))
    return (placed.join(parts, (F.col("_part") == F.col("_of")) & F.col(group).eqNullSafe(F.col("_group")))
            .withColumn("place", F.col("_before") + F.col("_number") - F.col("_first"))
            .select(*rows.columns, "place", "members"))
