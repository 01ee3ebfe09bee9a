"""How fleets of servers carry their load: by server, by client load, and against what was needed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadlens.functions.columns import label, labels_from_key
from loadlens.operators.steps import STEP, interval_join

REQUESTS = "nv_inference_request_success"
QUEUE_US = "nv_inference_queue_duration_us"
COMPUTE_US = "nv_inference_compute_infer_duration_us"


def server_load(ended: DataFrame, growth: DataFrame) -> DataFrame:
    """Requests of each server in each step, their share of the step, and time per request.

    ``growth`` is the increase of the three server counters at each sample.
    """
    times = ended.select(*STEP, F.col("started_at").alias("_lo"), F.col("ended_at").alias("_hi"))
    server = F.coalesce(label(labels_from_key("series_key"), "pod"), F.lit(""))
    inside = interval_join(growth.select("run_id", "metric", "ts", "increase", server.alias("server")), times, ["run_id"],
                           "ts", "_lo", "_hi", False, True)

    def total(metric: str) -> Column:
        return F.sum(F.when(F.col("metric") == metric, F.col("increase")))

    servers = (inside.groupBy(*STEP, "server")
               .agg(total(REQUESTS).alias("requests"), total(QUEUE_US).alias("_queue"), total(COMPUTE_US).alias("_compute"))
               .filter(F.col("requests").isNotNull()))
    steps = servers.groupBy(*STEP).agg(F.sum("requests").alias("_all"))
    return servers.join(steps, STEP).select(
        *STEP, "server", "requests", F.try_divide("requests", "_all").alias("share"),
        *((F.try_divide(f"_{part}", "requests") / 1000.0).alias(f"{part}_ms") for part in ("queue", "compute")))


def load_curve(steps: DataFrame, screened: DataFrame, warmup: DataFrame, profile: DataFrame, measures: DataFrame) -> DataFrame:
    """Latency, throughput and steady utilization per fleet and client load, each accepted step weighing equally.

    Steps whose latency never settled are only counted.
    """
    accepted = screened.filter("accepted").select(*STEP).join(warmup.select(*STEP, "settled_at"), STEP)
    steady = (measures.join(accepted, STEP).filter(F.col("timestamp") >= F.col("settled_at")).groupBy(*STEP)
              .agg(F.avg("gpu_util").alias("gpu_util"), F.avg("running_servers").alias("running_servers")))
    means = ["avg_latency_ms", "p99_latency_ms", "total_throughput_ips", "gpu_util", "running_servers"]
    settled = F.col("settled_at").isNotNull()
    figures = (accepted.join(steps.select(*STEP, "mode", "n_servers", "n_clients"), STEP)
               .join(profile.drop("mode", "n_servers", "n_clients"), STEP, "left").join(steady, STEP, "left"))
    return (figures.groupBy("mode", "n_servers", "n_clients")
            .agg(F.count_distinct(F.when(settled, F.col("run_id"))).alias("n_runs"), F.count_if(settled).alias("n_steps"),
                 F.count_if(~settled).alias("n_unsettled"), *(F.avg(F.when(settled, F.col(c))).alias(c) for c in means),
                 F.stddev_samp(F.when(settled, F.col("avg_latency_ms"))).alias("avg_latency_ms_std"))
            .select("mode", "n_servers", "n_clients", "n_runs", "n_steps", "n_unsettled", "avg_latency_ms",
                    "avg_latency_ms_std", *means[1:]))


def provisioning_accuracy(pod_ticks: DataFrame, model: DataFrame, target_ms: float = 50.0,
                          max_servers: int = 10) -> DataFrame:
    """How often, and by how many servers, the autoscaler ran too few or too many for a latency target.

    What a client load needs follows from the latency model of fixed fleets.
    """
    fixed = model.filter(F.col("mode") == "fixed")
    line = {name: fixed.select(name).scalar() for name in ("intercept_ms", "slope_ms")}
    polls = (pod_ticks.filter((F.col("mode") == "autoscaled") & (F.col("running_clients") >= 1) & F.col("running_servers").isNotNull())
             .withColumns(line).filter(F.col("intercept_ms").isNotNull()))
    fits = F.filter(F.sequence(F.lit(1), F.lit(max_servers)), lambda s: F.col("intercept_ms") + F.col("slope_ms")
                    * F.col("running_clients") / s <= F.lit(target_ms))
    missing = F.coalesce(F.get(fits, 0), F.lit(max_servers)) - F.col("running_servers")
    return (polls.withColumn("_missing", missing).groupBy(*STEP)
            .agg(F.count("*").alias("n_ticks"), F.avg((F.col("_missing") > 0).cast("int")).alias("under_share"),
                 F.avg((F.col("_missing") < 0).cast("int")).alias("over_share"),
                 F.avg(F.greatest("_missing", F.lit(0))).alias("missing_servers"),
                 F.avg(F.greatest(-F.col("_missing"), F.lit(0))).alias("excess_servers")))


def compare_recorded(recorded: DataFrame, signals: DataFrame, tolerance: float = 0.1) -> DataFrame:
    """Per run and live query, how the figures recorded by the poller agree with those recomputed from samples."""
    of_query = {"total_latency": "total_latency", "envoy_overhead": "envoy_overhead", "gpu_utilization": "gpu_util"}

    def finite(c: Column) -> Column:
        return F.when(F.abs(c) < F.lit(float("inf")), c)

    figure = F.coalesce(*(F.when(F.col("query") == query, F.col(name)) for query, name in of_query.items()))
    both = (recorded.filter(F.col("query").isin(*of_query))
            .withColumn("t", F.timestamp_seconds(F.floor(F.unix_seconds("eval_ts") / 5) * 5))
            .join(signals, ["run_id", "t"], "left")
            .select("run_id", "query", finite(F.col("value")).alias("old"), finite(figure).alias("new")))
    old, new, difference = F.col("old"), F.col("new"), F.col("new") - F.col("old")
    return both.groupBy("run_id", "query").agg(
        F.count("*").alias("n_polls"), F.count(difference).alias("n_both"),
        F.count_if(old.isNotNull() & new.isNull()).alias("n_recorded_only"),
        F.count_if(old.isNull() & new.isNotNull()).alias("n_recomputed_only"),
        F.avg(difference).alias("mean_diff"), F.count_if(F.abs(difference) <= tolerance * F.abs(old)).alias("n_close"))
