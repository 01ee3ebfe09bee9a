"""Reports and writers on small hand-built tables: ties, missing values and empty inputs."""

import datetime as dt

import numpy as np

from loadlens.operators import analysis as N
from loadlens.operators import live as L
from loadlens.operators import series as S
from loadlens.operators import steps as T
from loadlens.plans import publish as P
from loadlens.plans import queries as Q
from loadlens.sources.tables import SCHEMAS

T0 = dt.datetime(2025, 4, 1, 12, 0, 0)
STEP = "run_id string, sequence string, repetition int, step_idx int"
SAMPLES = SCHEMAS["metric_samples"]


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def archive(spark, tmp_path, files):
    """``archive_lines`` and ``sequence_labels`` tables from a map of path to lines."""
    lines = [(path, i, line) for path, text in files.items() for i, line in enumerate(text, 1)]
    spark.createDataFrame(lines, SCHEMAS["archive_lines"]).write.parquet(f"{tmp_path}/archive_lines.parquet")
    spark.createDataFrame([("fixed_1", "One")], SCHEMAS["sequence_labels"]).write.parquet(f"{tmp_path}/sequence_labels.parquet")
    return str(tmp_path)


ROW = "1,p,100,2500.0,40000,1,1,1,1,1,1,1,1,1,1,0.1,0.1,0.5,0.1,fixed,1,1"


def test_newest_run_report_is_empty_if_that_run_has_only_headers(spark, tmp_path):
    root = archive(spark, tmp_path, {"results/multiseq_20250401_000000/fixed_1/results_rep1.csv": ["header", ROW],
                                     "results/multiseq_20250402_000000/fixed_1/results_rep1.csv": ["header"]})
    assert Q.latest_run_report(spark, root).count() == 0


def test_newest_run_report(spark, tmp_path):
    live = ["header", "2025-04-01T00:00:00,1,1,0.1,0.5,3.0"]
    root = archive(spark, tmp_path, {"results/multiseq_20250401_000000/fixed_1/results_rep1.csv": ["header", ROW],
                                     "results/multiseq_20250402_000000/fixed_1/results_rep1.csv": ["header", ROW],
                                     "results/multiseq_20250402_000000/fixed_1/live_metrics_rep1.csv": live,
                                     "results/multiseq_20250402_000000/other/results_rep1.csv": ["header", ROW]})
    rows = Q.latest_run_report(spark, root).collect()
    assert [(r.run_id, r.sequence, r.label, r.position) for r in rows] == [("multiseq_20250402_000000", "fixed_1", "One", 1)]
    assert rows[0].avg_latency_ms_mean == 40.0


def test_step_without_a_tick_keeps_its_row(spark):
    steps = spark.createDataFrame([("r", "s", 1, 0), ("r", "s", 1, 1), ("r", "s", 1, 1)], STEP)
    ticks = spark.createDataFrame([("r", "s", 1, 0, at(0)), ("r", "s", 1, 0, at(5))], f"{STEP}, t timestamp")
    signals = spark.createDataFrame([("r", at(0), 2.0, 0.0, 8.0), ("r", at(5), 4.0, None, 0.0)],
                                    "run_id string, t timestamp, envoy_overhead double, gpu_util double, total_latency double")
    stats = L.step_stats(steps, ticks, signals)
    rows = {r.step_idx: tuple(r)[4:] for r in stats.collect()}
    assert rows == {0: (2, 3.0, 1.0, 0, None, None), 1: (0, None, None, 0, None, None)}
    share = {r.step_idx: r.overhead_share for r in N.overhead_share(stats, ticks, signals).collect()}
    assert share == {0: 3.0 / 8.0, 1: None}


def test_quantiles_of_a_group_without_values(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", None), ("b", None)], "k string, v double")
    rows = {r.k: (r.n, r.q50) for r in N.approx_quantiles(df, ["k"], "v").collect()}
    assert rows == {"a": (1, 1.0), "b": (0, None)}


def test_barrier_counts_only_running_pods_from_the_start_on(spark):
    steps = spark.createDataFrame([("r", "s", 1, 0, "j", at(10), 2), ("r", "s", 1, 1, "k", at(10), 1)],
                                  f"{STEP}, job_name string, started_at timestamp, n_clients int")
    pods = [(at(5), "a", "Running"), (at(5), "b", "Running"), (at(10), "a", "Running"), (at(10), "b", None),
            (at(15), "a", "Running"), (at(15), "b", "Running"), (at(20), "a", "Running"), (at(20), "b", "Running")]
    status = spark.createDataFrame([("r", ts, pod, {"job-name": "j"}, phase) for ts, pod, phase in pods],
                                   SCHEMAS["pod_status"])
    rows = {r.step_idx: r.wait_s for r in T.barrier_release(steps, status).collect()}
    assert rows == {0: 5.0, 1: None}


def counter(name, *points):
    return [("r", name, "i", {"pod": "p"}, at(s), v) for s, v in points]


def test_gaps_and_resets_across_hours(spark):
    """The gap starts in the first hour and the reset lies in the second; 30 s exactly is no gap."""
    rows = counter("x_sum", (0, 5.0), (30, 6.0), (30, 6.0), (30, float("nan")), (3610, 2.0), (3620, None), (3641, 3.0))
    samples = spark.createDataFrame(rows, SAMPLES)
    assert [(r.gap_start, r.gap_s) for r in S.scrape_gaps(samples).collect()] == [(at(30), 3580.0)]
    assert [(r.ts, r.prev_ts, r.prev_value) for r in S.counter_resets(samples).collect()] == [(at(3610), at(30), 6.0)]
    health = {r.hour: tuple(r)[4:] for r in S.counter_health(samples).collect()}
    assert health == {at(0): (2, 1, 0, 1, 3580.0), at(3600): (3, 0, 1, 0, 0.0)}


def test_curated_sample_prefers_the_largest_value_then_the_smallest_instance(spark):
    rows = [("r", "m", inst, {"pod": "p"}, at(0), v) for inst, v in [("c", 2.0), ("b", 2.0), ("a", 1.0), ("a", None)]]
    good, bad = S.curate_samples(spark.createDataFrame(rows, SAMPLES))
    assert [(r.instance, r.value) for r in good.collect()] == [("b", 2.0)] and bad.count() == 1


def test_warmup_ends_where_latency_stays_in_band(spark):
    ended = spark.createDataFrame([("r", "s", 1, 0, at(100)), ("r", "s", 1, 1, at(100))], f"{STEP}, ended_at timestamp")
    release = spark.createDataFrame([("r", "s", 1, 0, at(0))], f"{STEP}, released_at timestamp")
    times = range(0, 100, 5)
    ticks = spark.createDataFrame([("r", "s", 1, 0, at(t)) for t in times], f"{STEP}, t timestamp")
    level = {0: 50.0, 5: 11.0, 10: 30.0, 15: 11.0, 95: 40.0}
    latency = spark.createDataFrame([("r", at(t), level.get(t, 10.0)) for t in times],
                                    "run_id string, t timestamp, total_latency double")
    rows = {r.step_idx: (r.steady_latency, r.warmup_s) for r in N.warmup_duration(ended, release, ticks, latency).collect()}
    assert rows == {0: (10.0, 15.0), 1: (None, None)}


def test_published_tables_hold_the_queries_rows_once(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    for _ in range(2):
        P.publish_results(spark, root, f"{tmp_path}/results")
        P.publish_live_metrics(spark, root, f"{tmp_path}/live")
    results, live = spark.read.parquet(f"{tmp_path}/results"), spark.read.parquet(f"{tmp_path}/live")
    assert results.count() == Q.logs_to_results(spark, root).count() > 0
    assert live.count() == Q.live_metrics(spark, root).count() > 0
    folders = results.select("run_id", "sequence", "repetition").distinct().count()
    assert len(results.inputFiles()) == folders


def test_log_texts_are_parsed_where_they_are_read(spark, data_dir):
    plan = Q.validate_client_logs(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    above, _, below = plan.partition("Exchange")
    assert "log_text" not in above and "log_text" in below
