"""Client logs kept as files, one text file per pod."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_client_logs(spark: SparkSession, path: str, suffix: str = ".log") -> DataFrame:
    """One row per non-empty log file: ``pod_name`` (the file name without
    ``suffix``) and the whole text as ``log_text``.

    File sources skip zero-byte files, so a pod whose log is empty has no
    row here; :func:`for_pods` left-joins the pod list to keep a row (of NULL
    figures once parsed) for every pod."""
    files = (spark.read.format("binaryFile")
             .option("recursiveFileLookup", "true")
             .option("pathGlobFilter", f"*{suffix}")
             .load(path))
    name = F.element_at(F.split("path", "/"), -1)
    return files.select(
        "path",
        F.regexp_replace(name, F.lit(suffix.replace(".", r"\.") + "$"), F.lit("")).alias("pod_name"),
        F.col("content").cast("string").alias("log_text"),
        F.col("modificationTime").alias("collected_at"))


def for_pods(logs: DataFrame, pods: DataFrame) -> DataFrame:
    """Every pod of ``pods`` (a ``pod_name`` column) with its log text, NULL when absent."""
    return pods.select("pod_name").distinct().join(logs, "pod_name", "left")
