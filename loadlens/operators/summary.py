"""Per-repetition and per-sequence summaries: the fixed-versus-autoscaled report.

Every summary aggregates each input to the repetition grain before any join,
so joins see one row per repetition whatever the number of pods or polls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadlens.functions.columns import MICROS, micros, sequence_family, sequence_servers

REP = ["run_id", "sequence", "repetition"]
TRADEOFF_COLUMNS = ["run_id", "sequence", "family", "n_servers", "label", "n_repetitions",
                    "avg_latency_ms_mean", "avg_latency_ms_std",
                    "gpu_util_percent_mean", "gpu_util_percent_std"]


def _result_side(results: DataFrame, latency_col: str) -> DataFrame:
    return results.groupBy(*REP).agg(
        F.count("*").alias("n_result_rows"),
        (F.avg(latency_col) / 1000.0).alias("avg_latency_ms"))


def _live_side(live: DataFrame) -> DataFrame:
    return live.groupBy(*REP).agg(
        F.count("*").alias("n_live_rows"),
        (F.avg("gpu_util") * 100.0).alias("gpu_util_percent"))


def repetition_summary(results: DataFrame, live: DataFrame,
                       latency_col: str = "avg_latency_us") -> DataFrame:
    """Mean client latency (ms) and live GPU utilization (%) per paired repetition."""
    r = _result_side(results, latency_col)
    lv = _live_side(live)
    return r.join(lv, REP).select(*REP, "n_result_rows", "n_live_rows",
                                  "avg_latency_ms", "gpu_util_percent")


def pair_repetitions(results: DataFrame, live: DataFrame) -> DataFrame:
    """Repetitions present in either input, matched by number, and whether paired."""
    r = results.groupBy(*REP).agg(F.count("*").alias("n_result_rows"))
    lv = live.groupBy(*REP).agg(F.count("*").alias("n_live_rows"))
    out = r.join(lv, REP, "full").fillna(0, ["n_result_rows", "n_live_rows"])
    return out.withColumn("paired", (F.col("n_result_rows") > 0) & (F.col("n_live_rows") > 0))


def sequence_summary(reps: DataFrame) -> DataFrame:
    """Mean and sample standard deviation across repetitions per run and sequence."""
    return reps.groupBy("run_id", "sequence").agg(
        F.count("*").alias("n_repetitions"),
        F.avg("avg_latency_ms").alias("avg_latency_ms_mean"),
        F.stddev_samp("avg_latency_ms").alias("avg_latency_ms_std"),
        F.avg("gpu_util_percent").alias("gpu_util_percent_mean"),
        F.stddev_samp("gpu_util_percent").alias("gpu_util_percent_std"))


def sequence_summary_all_runs(reps: DataFrame) -> DataFrame:
    """The same across all runs, per sequence."""
    return reps.groupBy("sequence").agg(
        F.count_distinct("run_id").alias("n_runs"),
        F.count("*").alias("n_repetitions"),
        F.avg("avg_latency_ms").alias("avg_latency_ms_mean"),
        F.stddev_samp("avg_latency_ms").alias("avg_latency_ms_std"),
        F.avg("gpu_util_percent").alias("gpu_util_percent_mean"),
        F.stddev_samp("gpu_util_percent").alias("gpu_util_percent_std"))


def classify(df: DataFrame, labels: DataFrame, fixed_prefix: str = "fixed_",
             autoscaled_key: str = "autoscaled") -> DataFrame:
    """Adds family, server count and display label to rows with a ``sequence``."""
    seq = F.col("sequence")
    lab = labels.select("sequence", F.col("label").alias("_label"))
    out = df.join(lab, "sequence", "left")
    return (out.withColumn("family", sequence_family(seq, fixed_prefix, autoscaled_key))
            .withColumn("n_servers", sequence_servers(seq, fixed_prefix))
            .withColumn("label", F.coalesce(F.col("_label"), seq)).drop("_label"))


def classify_sequences(plans: DataFrame, labels: DataFrame, fixed_prefix: str = "fixed_",
                       autoscaled_key: str = "autoscaled") -> DataFrame:
    seqs = plans.select("sequence").distinct()
    return classify(seqs, labels, fixed_prefix, autoscaled_key).select(
        "sequence", "family", "n_servers", "label")


def tradeoff(reps: DataFrame, labels: DataFrame) -> DataFrame:
    """One point per run and sequence: the latency versus utilization trade-off."""
    return classify(sequence_summary(reps), labels).select(*TRADEOFF_COLUMNS)


def timeline(live: DataFrame) -> DataFrame:
    """Four series per live row: clients, servers, latency (ms), GPU (%)."""
    stacked = F.expr(
        "stack(4, 'clients', cast(running_clients as double), "
        "'servers', cast(running_servers as double), "
        "'latency_ms', total_latency, "
        "'gpu_percent', gpu_util * 100.0) as (series, value)")
    return live.select("run_id", "sequence", "repetition", "timestamp", stacked)


def time_extent(live: DataFrame, padding_minutes: int = 7) -> DataFrame:
    """Earliest and latest repetition start per sequence, and the padded left edge."""
    starts = live.groupBy(*REP).agg(F.min("timestamp").alias("start"))
    return (starts.groupBy("run_id", "sequence")
            .agg(F.count("*").alias("n_repetitions"), F.min("start").alias("first_start"),
                 F.max("start").alias("last_start"))
            .withColumn("padded_start", F.timestamp_micros(
                micros("first_start") - F.lit(padding_minutes * 60 * MICROS))))


def series_peaks(tl: DataFrame) -> DataFrame:
    """Peak per timeline series and the chart axis bound derived from it."""
    peaks = tl.groupBy("run_id", "sequence", "series").agg(F.max("value").alias("peak"))
    bound = (F.when(F.col("series") == "gpu_percent", F.lit(100.0))
             .when(F.col("peak") > 0, F.col("peak") * 1.2).otherwise(F.lit(1.0)))
    return peaks.withColumn("bound", bound)


def timeline_rollup(tl: DataFrame) -> DataFrame:
    """Per-minute count, mean and max of each timeline series."""
    minute = F.timestamp_micros(F.floor(micros("timestamp") / F.lit(60 * MICROS)).cast("bigint")
                                * F.lit(60 * MICROS))
    return (tl.filter(F.col("value").isNotNull()).withColumn("minute", minute)
            .groupBy("run_id", "sequence", "repetition", "minute", "series")
            .agg(F.count("*").alias("n_points"), F.avg("value").alias("mean_value"),
                 F.max("value").alias("max_value")))


def order_report(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keep the requested sequences and order them as requested."""
    pos = F.array_position(F.array(*[F.lit(k) for k in keys]), F.col("sequence")).cast("int")
    return df.withColumn("position", pos).filter(F.col("position") > 0).orderBy("position")


def archived_steps(results: DataFrame) -> DataFrame:
    """Steps of archived runs, recovered from what their rows repeat.

    Archived files carry no step number. Successive rows with the same
    configuration and step statistics make up a step; a configuration that
    returns later is a new one. Windows hold one repetition's file each.
    """
    repeated = ["n_clients", "mode", "n_servers", "envoy_overhead_avg", "envoy_overhead_std", "gpu_util_avg", "gpu_util_std"]
    file = Window.partitionBy(*REP).orderBy("line_no")
    step = F.struct(*repeated)
    begins = (~F.lag(step).over(file).eqNullSafe(step)).cast("int")
    return (results.withColumn("_begins", begins)
            .withColumn("step_no", (F.sum("_begins").over(file.rowsBetween(Window.unboundedPreceding, 0)) - 1).cast("int"))
            .groupBy(*REP, "step_no")
            .agg(*(F.first(c).alias(c) for c in repeated), F.count("*").alias("n_rows"),
                 (F.avg("avg_latency_us") / 1000).alias("avg_latency_ms"),
                 (F.avg("p99_latency_us") / 1000).alias("p99_latency_ms"),
                 F.sum("throughput_ips").alias("total_throughput_ips"))
            .select(*REP, "step_no", "mode", "n_clients", "n_servers", "n_rows", "avg_latency_ms", "p99_latency_ms",
                    "total_throughput_ips", "envoy_overhead_avg", "gpu_util_avg"))
