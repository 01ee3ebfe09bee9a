"""Complete jobs: each takes ``(spark, root)`` and returns a DataFrame.

``root`` is a folder holding the telemetry tables as ``<name>.parquet``.
Every job reads whole tables; nothing is sampled or capped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadlens.operators import analysis as N
from loadlens.operators import fleet as V
from loadlens.operators import logs as G
from loadlens.operators import series as S
from loadlens.operators import steps as T
from loadlens.operators import summary as M
from loadlens.functions.columns import seconds_between
from loadlens.operators.steps import STEP
from loadlens.plans.workload import Workload
from loadlens.sources import archive as A
from loadlens.sources.tables import Tables

DEFAULT_REPORT_KEYS = [f"fixed_{i}" for i in range(1, 11)] + ["autoscaled"]


# ------------------------------------------------------------------ series


def counter_increase(spark: SparkSession, root: str) -> DataFrame:
    """Reset-aware growth of every counter series over 30 s windows every 5 s."""
    return S.counter_increase_table(Tables(spark, root).metric_samples)


def request_time_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Mean request time per proxy series and evaluation time."""
    r = S.request_time_ratio(Tables(spark, root).metric_samples)
    return r.select("run_id", "family", "labels", "t", "mean_ms")


def pod_request_time(spark: SparkSession, root: str) -> DataFrame:
    """Summed mean request time of each proxy pod's series under test."""
    return Workload(spark, root).pod_times


def total_latency_signal(spark: SparkSession, root: str) -> DataFrame:
    """Client-facing latency at the proxies per run and evaluation time."""
    return Workload(spark, root).total_latency


def proxy_overhead(spark: SparkSession, root: str) -> DataFrame:
    """Time the proxy adds per run and evaluation time."""
    return Workload(spark, root).overhead


def gpu_avg_over_time(spark: SparkSession, root: str) -> DataFrame:
    """Windowed mean of each GPU utilization series."""
    return Workload(spark, root).gpu_avgs.select("run_id", "labels", "t", "n_samples",
                                                 "avg_value")


def gpu_by_label(spark: SparkSession, root: str) -> DataFrame:
    """Windowed GPU utilization averaged per gpu label value."""
    return Workload(spark, root).gpu_groups.select("run_id", "gpu", "t", "n_series", "gpu_value")


def gpu_utilization(spark: SparkSession, root: str) -> DataFrame:
    """Fleet GPU utilization per run and evaluation time."""
    return Workload(spark, root).gpu


def curate_metric_samples(spark: SparkSession, root: str) -> DataFrame:
    """De-duplicated samples with usable values."""
    return S.curate_samples(Tables(spark, root).metric_samples)[0]


def downsample_samples(spark: SparkSession, root: str) -> DataFrame:
    """Five-minute points per series that keep peaks and counter growth."""
    return S.downsample_samples(Tables(spark, root).metric_samples)


def counter_resets(spark: SparkSession, root: str) -> DataFrame:
    """Every counter reset in the scraped series."""
    return S.counter_resets(Tables(spark, root).metric_samples)


def scrape_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Stretches longer than 30 s without a scrape of a series."""
    return S.scrape_gaps(Tables(spark, root).metric_samples)


def approx_distinct_series(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct series and pods per run."""
    return S.approx_distinct_series(Tables(spark, root).metric_samples)


# ------------------------------------------------------------------ responses


# ------------------------------------------------------------------ plans and steps


def expand_plan(spark: SparkSession, root: str) -> DataFrame:
    """One row per planned sequence, repetition and step."""
    return Workload(spark, root).expanded_plan


def job_completion(spark: SparkSession, root: str) -> DataFrame:
    """When and how each step's client job finished."""
    c = Workload(spark, root).completion
    return c.select(*STEP, "job_name", "n_clients", "started_at", "completed_at", "outcome",
                    seconds_between("completed_at", "started_at").alias("duration_s"))


def barrier_release(spark: SparkSession, root: str) -> DataFrame:
    """When all client pods of each step were running."""
    return Workload(spark, root).release_times.select(
        *STEP, "job_name", "n_clients", "released_at", "wait_s")


def replica_readiness(spark: SparkSession, root: str) -> DataFrame:
    """When the server fleet reached its target size before each step."""
    return Workload(spark, root).readiness.select(
        *STEP, "n_servers", "restart_servers", "window_start", "ready_at")


def poll_ticks(spark: SparkSession, root: str) -> DataFrame:
    """The 5 s evaluation times of each running step."""
    return Workload(spark, root).ticks.select(*STEP, "t")


def running_clients(spark: SparkSession, root: str) -> DataFrame:
    """Running pods per status snapshot and client job."""
    return T.running_clients(Tables(spark, root).pod_status)


def running_servers(spark: SparkSession, root: str) -> DataFrame:
    """Running inference-server pods per status snapshot."""
    return T.running_servers(Tables(spark, root).pod_status)


def assign_samples_to_steps(spark: SparkSession, root: str) -> DataFrame:
    """Every metric sample tagged with the step running when it was taken."""
    w = Workload(spark, root)
    return T.assign_samples_to_steps(w.samples, w.ended)


def remaining_steps(spark: SparkSession, root: str) -> DataFrame:
    """Planned steps of each run that never started."""
    w = Workload(spark, root)
    return T.remaining_steps(w.expanded_plan, w.tables.step_log)


def run_health(spark: SparkSession, root: str) -> DataFrame:
    """Planned, started and completed steps per run."""
    w = Workload(spark, root)
    return T.run_health(w.expanded_plan, w.tables.step_log, w.completion)


def pod_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    """First seen, first running, last seen and last phase of every pod."""
    return T.pod_lifecycle(Tables(spark, root).pod_status)


def step_timing(spark: SparkSession, root: str) -> DataFrame:
    """Scaling wait, barrier wait and load duration per step."""
    w = Workload(spark, root)
    return N.step_timing(w.readiness, w.release_times, w.completion)


# ------------------------------------------------------------------ live


def step_stats(spark: SparkSession, root: str) -> DataFrame:
    """Mean and population spread of overhead and GPU utilization per step."""
    return Workload(spark, root).step_stats


def live_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The live table: five measures at every 5 s tick of each step, gated."""
    return Workload(spark, root).live


def logs_to_results(spark: SparkSession, root: str) -> DataFrame:
    """The results table parsed from client logs, with step statistics."""
    return Workload(spark, root).results


def validate_client_logs(spark: SparkSession, root: str) -> DataFrame:
    """Every collected log classified as usable or not."""
    return G.validate_client_logs(Tables(spark, root).client_logs)


# ------------------------------------------------------------------ summaries


def repetition_summary(spark: SparkSession, root: str) -> DataFrame:
    """Mean latency and live GPU utilization per paired repetition."""
    return Workload(spark, root).repetitions()


def sequence_summary(spark: SparkSession, root: str) -> DataFrame:
    """Mean and spread across repetitions per run and sequence."""
    return M.sequence_summary(Workload(spark, root).repetitions())


def tradeoff(spark: SparkSession, root: str) -> DataFrame:
    """The latency versus GPU-utilization trade-off per run and sequence."""
    w = Workload(spark, root)
    return M.tradeoff(w.repetitions(), w.tables.sequence_labels)


def pair_repetitions(spark: SparkSession, root: str) -> DataFrame:
    """Which repetitions have both results and live rows."""
    w = Workload(spark, root)
    return M.pair_repetitions(w.figures, w.live)


def classify_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Family, server count and label of every planned sequence."""
    t = Tables(spark, root)
    return M.classify_sequences(t.experiment_plans, t.sequence_labels)


def timeline(spark: SparkSession, root: str) -> DataFrame:
    """Four chart series per live row."""
    return M.timeline(Workload(spark, root).live)


def time_extent(spark: SparkSession, root: str) -> DataFrame:
    """First and last repetition start per sequence, with the chart's left edge."""
    return M.time_extent(Workload(spark, root).live)


def series_peaks(spark: SparkSession, root: str) -> DataFrame:
    """Peak and axis bound per timeline series."""
    return M.series_peaks(M.timeline(Workload(spark, root).live))


def timeline_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per-minute rollup of the timeline series."""
    return M.timeline_rollup(M.timeline(Workload(spark, root).live))


def sequence_summary_all_runs(spark: SparkSession, root: str) -> DataFrame:
    """Mean and spread per sequence across all runs."""
    return M.sequence_summary_all_runs(Workload(spark, root).repetitions())


# ------------------------------------------------------------------ archive


def import_archived_results(spark: SparkSession, root: str) -> DataFrame:
    """Typed results rows from archived results files."""
    return Workload(spark, root).archived_results


def import_archived_live(spark: SparkSession, root: str) -> DataFrame:
    """Typed live rows from archived live-metrics files."""
    return Workload(spark, root).archived_live


def run_catalogue(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue of archived files from their paths."""
    return A.run_catalogue(Tables(spark, root).archive_lines)


def archived_tradeoff(spark: SparkSession, root: str) -> DataFrame:
    """Trade-off report over archived runs."""
    w = Workload(spark, root)
    return M.tradeoff(w.archived_repetitions(), w.tables.sequence_labels)


def archived_tradeoff_as_plotted(spark: SparkSession, root: str) -> DataFrame:
    """The archived report as originally plotted: median latency under the mean's name."""
    w = Workload(spark, root)
    return M.tradeoff(w.archived_repetitions("p50_latency_us"), w.tables.sequence_labels)


def latest_run_report(spark: SparkSession, root: str,
                      keys: list[str] | None = None) -> DataFrame:
    """Archived trade-off of the newest run, for the requested sequences in order."""
    tables = Tables(spark, root)
    lines = A.lines_of_newest_run(tables.archive_lines)
    reps = M.repetition_summary(A.import_results(lines)[0], A.import_live(lines)[0], "avg_latency_us")
    report = M.tradeoff(reps, tables.sequence_labels)
    return M.order_report(report, keys or DEFAULT_REPORT_KEYS)


def merge_results(spark: SparkSession, root: str) -> DataFrame:
    """Archived and freshly parsed results in one table."""
    w = Workload(spark, root)
    cols = G.RESULT_COLUMNS
    archived = (w.archived_results.withColumn("source", F.lit("archive"))
                .withColumn("step_idx", F.lit(None).cast("int")))
    fresh = w.results.withColumn("source", F.lit("logs"))
    return archived.select("source", *cols).unionByName(fresh.select("source", *cols))


# ------------------------------------------------------------------ analyses


def latency_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Server queue and compute time against time outside the server, per step."""
    return N.latency_breakdown(Workload(spark, root).figures)


def throughput_scaling(spark: SparkSession, root: str) -> DataFrame:
    """Aggregate throughput per step and per configured server."""
    return N.throughput_scaling(Workload(spark, root).figures)


def scaling_efficiency(spark: SparkSession, root: str) -> DataFrame:
    """Peak throughput of fixed fleets relative to linear scaling of one server."""
    return N.scaling_efficiency(N.throughput_scaling(Workload(spark, root).figures))


def autoscaler_lag(spark: SparkSession, root: str) -> DataFrame:
    """Delay from load start to the autoscaled fleet's peak size."""
    w = Workload(spark, root)
    return N.autoscaler_lag(w.pod_ticks.select(*STEP, "mode", F.col("t").alias("timestamp"),
                                                "running_servers"), w.release_times)


def server_cost_per_request(spark: SparkSession, root: str) -> DataFrame:
    """Server time per thousand requests per step."""
    w = Workload(spark, root)
    return N.server_cost_per_request(w.pod_ticks, w.ended).select(
        *STEP, "server_seconds", "requests", "server_seconds_per_1k")


def overhead_share(spark: SparkSession, root: str) -> DataFrame:
    """Proxy share of total latency per step."""
    w = Workload(spark, root)
    return N.overhead_share(w.step_stats, w.ticks, w.signals)


def slo_attainment(spark: SparkSession, root: str) -> DataFrame:
    """Share of live polls meeting a 50 ms latency objective."""
    return N.slo_attainment(Workload(spark, root).live)


def client_fairness(spark: SparkSession, root: str) -> DataFrame:
    """Spread of per-pod latency within each step."""
    return N.client_fairness(Workload(spark, root).figures)


def failed_clients(spark: SparkSession, root: str) -> DataFrame:
    """Client pods without figures or with errors, and the job outcome, per step."""
    w = Workload(spark, root)
    return N.failed_clients(w.figures, G.error_log_pods(w.tables.client_logs), w.completion,
                            w.plan_steps)


def step_profile(spark: SparkSession, root: str) -> DataFrame:
    """One fact row per step: configuration, latency, throughput, GPU."""
    w = Workload(spark, root)
    return N.step_profile(w.figures, N.throughput_scaling(w.figures), w.step_stats)


def approx_latency_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quantiles of per-pod client latency per run and sequence."""
    return N.approx_quantiles(Workload(spark, root).figures, ["run_id", "sequence"],
                              "avg_latency_us")


def approx_tick_latency_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quantiles of live total latency per sequence."""
    return N.approx_quantiles(Workload(spark, root).live, ["sequence"], "total_latency")


def latency_model(spark: SparkSession, root: str) -> DataFrame:
    """Linear latency model per fleet mode."""
    w = Workload(spark, root)
    return N.latency_model(N.step_profile(w.figures, N.throughput_scaling(w.figures),
                                          w.step_stats))


def capacity_plan(spark: SparkSession, root: str) -> DataFrame:
    """Smallest fixed fleet meeting 50 ms per client count."""
    return N.capacity_plan(latency_model(spark, root))


def latency_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Live polls far from their step's typical latency."""
    return N.latency_anomalies(Workload(spark, root).live)


def slo_breaches(spark: SparkSession, root: str) -> DataFrame:
    """Unbroken stretches of a step above a 50 ms latency objective."""
    return N.slo_breaches(Workload(spark, root).live)


def autoscaling_benefit(spark: SparkSession, root: str) -> DataFrame:
    """Server time that autoscaling saves against the smallest fixed fleet as fast."""
    w = Workload(spark, root)
    profile = N.step_profile(w.figures, N.throughput_scaling(w.figures), w.step_stats)
    return N.autoscaling_benefit(profile, N.server_cost_per_request(w.pod_ticks, w.ended))


def screen_steps(spark: SparkSession, root: str) -> DataFrame:
    """Steps accepted or rejected for comparison, with reasons."""
    w = Workload(spark, root)
    return N.screen_steps(w.completion, w.figures, w.release_times, w.ticks, w.signals)


def reconcile_requests(spark: SparkSession, root: str) -> DataFrame:
    """Requests planned, reported by the clients and counted at the proxies, per step."""
    w = Workload(spark, root)
    requests = (F.col("metric") == f"{S.DOWNSTREAM}_count") & S.proxy_filter(w.release, w.listener_prefix)
    return N.reconcile_requests(w.ended, G.reported_requests(w.tables.client_logs),
                                S.counter_growth(w.samples.filter(requests)))


def archived_steps(spark: SparkSession, root: str) -> DataFrame:
    """Steps of archived runs with configuration, latency, throughput and utilization."""
    return M.archived_steps(Workload(spark, root).archived_results)


def log_patterns(spark: SparkSession, root: str) -> DataFrame:
    """Message patterns of the client logs and how many lines and pods of each run have them."""
    return G.log_patterns(Tables(spark, root).client_logs)


# ------------------------------------------------------------------ fleets


def server_load(spark: SparkSession, root: str) -> DataFrame:
    """Requests, queue and compute time of every server in every step."""
    w = Workload(spark, root)
    counters = w.samples.filter(F.col("metric").isin(V.REQUESTS, V.QUEUE_US, V.COMPUTE_US) & (F.abs("value") < F.lit(float("inf"))))
    return V.server_load(w.ended, S.counter_growth(counters))


def load_curve(spark: SparkSession, root: str) -> DataFrame:
    """Latency, throughput and steady utilization of every fleet at every client load."""
    w = Workload(spark, root)
    return V.load_curve(w.steps, N.screen_steps(w.completion, w.figures, w.release_times, w.ticks, w.signals),
                        N.warmup_duration(w.ended, w.release_times, w.ticks, w.total_latency),
                        N.step_profile(w.figures, N.throughput_scaling(w.figures), w.step_stats), w.measures)


def provisioning_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Too few or too many servers under the autoscaler, for a target of 50 ms."""
    return V.provisioning_accuracy(Workload(spark, root).pod_ticks, latency_model(spark, root))


# ------------------------------------------------------------------ models


# ------------------------------------------------------------------ cross-run checks


def run_regressions(spark: SparkSession, root: str) -> DataFrame:
    """Whether each sequence's newest run is slower than its earlier runs."""
    return N.run_regressions(Workload(spark, root).repetitions())


def proxy_balance(spark: SparkSession, root: str) -> DataFrame:
    """Spread of mean request time across the proxy pods under test."""
    return N.proxy_balance(Workload(spark, root).pod_times)


def counter_health(spark: SparkSession, root: str) -> DataFrame:
    """How trustworthy each counter series is, hour by hour."""
    return S.counter_health(Tables(spark, root).metric_samples)


def warmup_duration(spark: SparkSession, root: str) -> DataFrame:
    """How long each step's latency takes to settle after load starts."""
    w = Workload(spark, root)
    return N.warmup_duration(w.ended, w.release_times, w.ticks, w.total_latency)
