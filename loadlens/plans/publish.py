"""Jobs that write tables: results, live metrics, curated samples, imports.

Each writer replaces only the partitions its input touches (dynamic
partition overwrite), so rerunning a job over the same input leaves its
tables unchanged and loading one run again replaces that run's rows
instead of adding to them. Quarantine tables keep rows that cannot be
used, with enough context (path, line number, text or status) to inspect
them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadlens.operators import logs as G
from loadlens.operators import series as S
from loadlens.operators import steps as T
from loadlens.plans import queries as Q
from loadlens.plans.workload import Workload
from loadlens.session import stored
from loadlens.sources import archive as A
from loadlens.sources import sinks as K
from loadlens.sources.tables import Tables

REP_PARTITIONS = ["run_id", "sequence", "repetition"]


def publish_results(spark: SparkSession, root: str, out: str, fmt: str = "parquet") -> DataFrame:
    """Parse client logs into the results table at ``out``."""
    df = Workload(spark, root).results
    K.write_results(df, out, fmt)
    return df


def publish_live_metrics(spark: SparkSession, root: str, out: str,
                         fmt: str = "parquet") -> DataFrame:
    """Write the gated live table at ``out``."""
    df = Workload(spark, root).live
    K.write_live_metrics(df, out, fmt)
    return df


def publish_curated_samples(spark: SparkSession, root: str, curated: str,
                            quarantine: str) -> None:
    """Curated samples partitioned by run and metric, unusable rows set aside."""
    good, bad = S.curate_samples(Tables(spark, root).metric_samples)
    K.write_partitioned(good, curated, ["run_id", "metric"])
    K.write_partitioned(bad, quarantine, ["run_id", "metric"])


def publish_downsampled(spark: SparkSession, root: str, out: str) -> None:
    """Five-minute points of all series, partitioned by run and metric."""
    K.write_partitioned(Q.downsample_samples(spark, root), out, ["run_id", "metric"])


def publish_screened_steps(spark: SparkSession, root: str, accepted: str, rejected: str) -> None:
    """Steps fit for comparison in one table, the others with their reasons in another."""
    steps = stored(Q.screen_steps(spark, root))
    K.write_partitioned(steps.filter("accepted").drop("reasons", "accepted"), accepted, ["run_id"])
    K.write_partitioned(steps.filter("not accepted").drop("accepted"), rejected, ["run_id"])


def publish_archive(spark: SparkSession, root: str, results: str, live: str,
                    quarantine: str) -> None:
    """Typed archived results and live rows; lines of the wrong width quarantined."""
    lines = Tables(spark, root).archive_lines
    res, bad_res = A.import_results(lines)
    lv, bad_lv = A.import_live(lines)
    K.write_partitioned(res, results, REP_PARTITIONS)
    K.write_partitioned(lv, live, REP_PARTITIONS)
    bad = (bad_res.withColumn("kind", F.lit("results"))
           .unionByName(bad_lv.withColumn("kind", F.lit("live_metrics"))))
    K.write_partitioned(bad, quarantine, ["kind", "run_id"])


def publish_merged_results(spark: SparkSession, root: str, out: str) -> DataFrame:
    """One results table over archived and parsed runs.

    The source is the innermost partition, so reloading a run from one
    source replaces exactly its rows of that source.
    """
    df = Q.merge_results(spark, root)
    K.write_partitioned(df, out, REP_PARTITIONS + ["source"])
    return df


def quarantine_client_logs(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write every log whose status is not ``ok`` with its status."""
    bad = (G.classify_logs(Tables(spark, root).client_logs).filter(F.col("status") != "ok")
           .dropDuplicates(["log_id"]))
    K.write_partitioned(bad, out, ["run_id", "status"])
    return bad


def report_invalid_plans(spark: SparkSession, root: str) -> DataFrame:
    """Plan rows holding a step whose mode is unknown (the run stops there)."""
    return T.invalid_plan_rows(Tables(spark, root).experiment_plans)


def resume_points(spark: SparkSession, root: str) -> DataFrame:
    """Per run and sequence, the first repetition that still has steps to run."""
    return T.first_incomplete_repetition(Q.remaining_steps(spark, root))
