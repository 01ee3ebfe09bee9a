"""Live metrics: what the poller records every 5 s while a step runs.

Each step tick is joined to the run's signals at the same evaluation time and
to the latest pod snapshot; both sides are keyed by ``(run_id, t)`` so the
joins are plain equi-joins sized by ticks, not by samples.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadlens.operators.steps import STEP

LIVE_COLUMNS = STEP + ["mode", "timestamp", "running_clients", "running_servers",
                       "envoy_overhead", "gpu_util", "total_latency"]


def tick_measures(ticks_with_pods: DataFrame, signals: DataFrame) -> DataFrame:
    """Every step tick with its five measures, before gating."""
    out = ticks_with_pods.join(signals, ["run_id", "t"], "left")
    return out.select(*STEP, "mode", F.col("t").alias("timestamp"),
                      F.col("running_clients").cast("bigint").alias("running_clients"),
                      F.col("running_servers").cast("bigint").alias("running_servers"),
                      "envoy_overhead", "gpu_util", "total_latency")


def gate_live_rows(live: DataFrame, autoscaled: str = "autoscaled") -> DataFrame:
    """Autoscaled rows are kept only when all five measures are present."""
    complete = (F.col("running_clients").isNotNull() & F.col("running_servers").isNotNull()
                & F.col("envoy_overhead").isNotNull() & F.col("gpu_util").isNotNull()
                & F.col("total_latency").isNotNull())
    return live.filter(F.coalesce(F.col("mode") != autoscaled, F.lit(True)) | complete)


def step_stats(steps: DataFrame, ticks: DataFrame, signals: DataFrame) -> DataFrame:
    """Mean and population spread of overhead and GPU utilization per step.

    Uses every tick, before gating; NULL and zero samples are excluded from
    each measure separately. Steps too short for a tick have counts of 0.
    """
    j = ticks.select(*STEP, "t").join(
        signals.select("run_id", "t", "envoy_overhead", "gpu_util"), ["run_id", "t"], "left")
    over = F.when(F.col("envoy_overhead") != 0, F.col("envoy_overhead"))
    gpu = F.when(F.col("gpu_util") != 0, F.col("gpu_util"))
    stats = (j.groupBy(*STEP)
             .agg(F.count(over).alias("n_overhead"), F.avg(over).alias("envoy_overhead_avg"),
                 F.stddev_pop(over).alias("envoy_overhead_std"),
                 F.count(gpu).alias("n_gpu"), F.avg(gpu).alias("gpu_util_avg"),
                 F.stddev_pop(gpu).alias("gpu_util_std")))
    return (steps.select(*STEP).distinct().join(stats, STEP, "left")
            .fillna(0, ["n_overhead", "n_gpu"]))
