"""Keeps typed tables of a growing folder of archived CSV files.

Every load reads only files that are new or have changed since. It adds its rows and then,
as its last step, a report of its files. Rows count from the moment their file is reported and until a later load
reports that file again, so a load that was cut off leaves no trace and none is ever half visible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadlens.sources import archive as A
from loadlens.sources.files import list_files, numbered_lines
from loadlens.sources.sinks import path_exists

REPORT = ["path", "run_id", "run_ts", "sequence", "kind", "repetition", "n_bytes", "n_rows", "n_rejected"]


def discover_runs(spark: SparkSession, root: str) -> DataFrame:
    """Run, start time, sequence, kind and repetition of all archived files in a folder, without reading them."""
    files = list_files(spark, root, ".csv").filter(F.col("path").rlike(A.CATALOGUE_PATH))
    return files.select("path", *A.catalogue_columns("path"), "n_bytes", "modified_ms")


class ResultsFolder:
    """Tables under ``target`` that follow the files under ``root``."""

    def __init__(self, spark: SparkSession, root: str, target: str):
        self.spark, self.root, self.target = spark, root, target.rstrip("/")

    def _reports(self) -> DataFrame | None:
        path = f"{self.target}/files"
        return self.spark.read.parquet(path) if path_exists(self.spark, path) else None

    def _latest(self) -> DataFrame:
        newest = Window.partitionBy("path").orderBy(F.col("load").desc())
        return self._reports().withColumn("_n", F.row_number().over(newest)).filter("_n = 1").drop("_n")

    def load(self) -> int:
        """Take in new and changed files; returns how many there were."""
        fresh, number = discover_runs(self.spark, self.root), 0
        if (reports := self._reports()) is not None:
            number = reports.agg(F.max("load")).first()[0] + 1
            fresh = fresh.join(self._latest(), ["path", "n_bytes", "modified_ms"], "left_anti")
        files = [r.path for r in fresh.select("path").collect()]
        if not files:
            return 0
        lines = numbered_lines(self.spark, self.root, files)
        fields = F.size(F.split("line", ",", -1))
        fits = fields == F.when(F.col("path").rlike(A.RESULTS_PATH), A.RESULT_WIDTH).otherwise(A.LIVE_WIDTH)
        counts = (lines.filter("line_no > 1").groupBy("path")
                  .agg(F.count_if(fits).alias("n_rows"), F.count_if(~fits).alias("n_rejected")))
        (results, bad_results), (live, bad_live) = A.import_results(lines, ("path",)), A.import_live(lines, ("path",))
        for name, rows in (("results", results), ("live", live), ("rejected", bad_results.unionByName(bad_live))):
            rows.write.mode("overwrite").parquet(f"{self.target}/{name}/load={number}")
        (fresh.join(counts, "path", "left").fillna(0, ["n_rows", "n_rejected"]).select(*REPORT, "modified_ms")
         .write.mode("overwrite").parquet(f"{self.target}/files/load={number}"))
        return len(files)

    def report(self) -> DataFrame:
        """One row per file: what it is and how many of its lines were taken and rejected."""
        return self._latest().select(*REPORT)

    def table(self, name: str) -> DataFrame:
        """The current rows of ``results``, ``live`` or ``rejected``."""
        rows = self.spark.read.parquet(f"{self.target}/{name}")
        return rows.join(self._latest().select("path", "load"), ["path", "load"], "left_semi").drop("load")
