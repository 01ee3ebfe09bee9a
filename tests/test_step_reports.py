"""Step, fleet and long-term reports on small hand-built tables."""

import datetime as dt

import pytest

from loadlens.operators import analysis as N
from loadlens.operators import logs as G
from loadlens.operators import series as S
from loadlens.operators import summary as M
from loadlens.plans import publish as P
from loadlens.sources.tables import SCHEMAS

T0 = dt.datetime(2025, 4, 1, 12, 0, 0)
STEP = "run_id string, sequence string, repetition int, step_idx int"
SAMPLES = SCHEMAS["metric_samples"]


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def test_a_breach_ends_at_the_objective_at_a_missing_poll_and_at_the_step(spark):
    polls = [(0, 0, 51.0), (0, 5, 70.0), (0, 10, 50.0), (0, 15, 60.0), (0, 25, 60.0), (0, 30, None), (1, 30, 80.0)]
    live = spark.createDataFrame([("r", "s", 1, step, at(t), v) for step, t, v in polls],
                                 f"{STEP}, timestamp timestamp, total_latency double")
    rows = sorted(tuple(r)[3:] for r in N.slo_breaches(live).collect())
    assert rows == [(0, at(0), at(5), 2, 70.0, 60.5), (0, at(15), at(15), 1, 60.0, 60.0),
                    (0, at(25), at(25), 1, 60.0, 60.0), (1, at(30), at(30), 1, 80.0, 80.0)]


def test_smallest_fixed_fleet_as_fast_as_the_autoscaled_one(spark):
    steps = [("autoscaled", 4, 9, 20.0, 50.0, 1000), ("autoscaled", 4, None, 40.0, 70.0, 2000), ("fixed", 4, 1, 90.0, 9.0, 1000),
             ("fixed", 4, 2, 30.0, 60.0, 1000), ("fixed", 4, 3, 10.0, 90.0, 1000), ("fixed", 4, 0, 1.0, 1.0, 1000),
             ("autoscaled", 5, 1, 10.0, None, None), ("fixed", 5, 1, 11.0, 5.0, 1000), ("fixed", 6, 1, 1.0, 1.0, 1)]
    profile = spark.createDataFrame([("r", "s", 1, i, *s[:4]) for i, s in enumerate(steps)],
                                    f"{STEP}, mode string, n_clients int, n_servers int, avg_latency_ms double")
    cost = spark.createDataFrame([("r", "s", 1, i, *s[4:]) for i, s in enumerate(steps)],
                                 f"{STEP}, server_seconds double, requests long")
    rows = {r.n_clients: tuple(r)[1:] for r in N.autoscaling_benefit(profile, cost).collect()}
    assert rows == {4: (2, 30.0, 40.0, 2, 30.0, 60.0, pytest.approx(1 / 3)), 5: (1, 10.0, None, None, None, None, None)}


def test_steps_are_rejected_with_every_reason(spark):
    completion = spark.createDataFrame([("r", "s", 1, 0, 1, "succeeded"), ("r", "s", 1, 1, None, None)],
                                       f"{STEP}, n_clients int, outcome string")
    figures = spark.createDataFrame([("r", "s", 1, 0, 5), ("r", "s", 1, 0, None)], f"{STEP}, avg_latency_us long")
    release = spark.createDataFrame([("r", "s", 1, 0, at(5)), ("r", "s", 1, 1, None)], f"{STEP}, released_at timestamp")
    ticks = spark.createDataFrame([("r", "s", 1, step, at(5 * i)) for step in (0, 1) for i in range(11)], f"{STEP}, t timestamp")
    signals = spark.createDataFrame([("r", at(5 * i), 1.0 if i < 10 else None, 0.5 if i < 9 else None) for i in range(11)],
                                    "run_id string, t timestamp, total_latency double, gpu_util double")
    rows = {r.step_idx: tuple(r)[6:] for r in N.screen_steps(completion, figures, release, ticks, signals).collect()}
    assert rows == {0: (1, 10, 9, 8, ["gpu_gaps"], False),
                    1: (0, 0, 0, 0, ["not_succeeded", "missing_logs", "latency_gaps", "gpu_gaps"], False)}


def test_requests_planned_reported_and_counted(spark):
    """The log texts are made up for the test."""
    ended = spark.createDataFrame([("r", "s", 1, 0, 2, None, at(10), at(30)), ("r", "s", 1, 1, 1, 7, at(50), at(60))],
                                  f"{STEP}, n_clients int, request_count int, started_at timestamp, ended_at timestamp")
    logs = [(1, "p", at(40), "Request count: 9"), (2, "p", at(41), "x\nRequest count:\t4000\nRequest count: 1"),
            (3, "q", at(40), "request count: 5"), (4, "q", at(39), "Request count: 5")]
    logs = spark.createDataFrame([(i, "r", "s", 1, 0, "j", pod, ts, text) for i, pod, ts, text in logs],
                                 "log_id long, run_id string, sequence string, repetition int, step_idx int, job_name string, "
                                 "pod_name string, collected_at timestamp, log_text string")
    values = [(5, 100.0), (10, 150.0), (20, 250.0), (20, 240.0), (25, float("nan")), (30, 40.0), (35, 90.0)]
    samples = spark.createDataFrame([("r", "x_count", "i", {"pod": "p"}, at(t), v) for t, v in values], SAMPLES)
    found = N.reconcile_requests(ended, G.reported_requests(logs), S.counter_growth(samples))
    rows = {r.step_idx: tuple(r)[4:] for r in found.collect()}
    assert rows == {0: (10000, 1, 4000, 140.0, 0.035), 1: (7, 0, None, None, None)}


def test_a_configuration_that_returns_is_a_new_archived_step(spark):
    rows = [(2, 1, None, 1000, 1.0), (3, 1, None, None, None), (5, 2, 0.5, 3000, 2.0), (6, 1, None, 4000, 4.0)]
    results = spark.createDataFrame(
        [("r", "s", 1, line, n, "fixed", 1, gpu, gpu, gpu, gpu, lat, lat, thr) for line, n, gpu, lat, thr in rows],
        "run_id string, sequence string, repetition int, line_no int, n_clients int, mode string, n_servers int, "
        "envoy_overhead_avg double, envoy_overhead_std double, gpu_util_avg double, gpu_util_std double, "
        "avg_latency_us long, p99_latency_us long, throughput_ips double").repartition(3)
    found = [(r.step_no, r.n_clients, r.n_rows, r.avg_latency_ms, r.total_throughput_ips)
             for r in M.archived_steps(results).orderBy("step_no").collect()]
    assert found == [(0, 1, 2, 1.0, 1.0), (1, 2, 1, 3.0, 2.0), (2, 1, 1, 4.0, 4.0)]


def test_points_add_up_to_the_growth_of_the_counter(spark):
    values = [(0, 10.0), (299, 30.0), (299, 20.0), (300, 35.0), (310, float("inf")), (320, 5.0), (330, None), (1200, 2.0)]
    samples = spark.createDataFrame([("r", name, "i", {"pod": "p"}, at(t), v) for name in ("x_sum", "gauge") for t, v in values], SAMPLES)
    rows = {(r.metric, r.start): tuple(r)[4:] for r in S.downsample_samples(samples).collect()}
    points = {at(0): (2, 10.0, 30.0, 20.0, 30.0), at(300): (2, 5.0, 35.0, 20.0, 5.0), at(1200): (1, 2.0, 2.0, 2.0, 2.0)}
    growth = {at(0): 20.0, at(300): 10.0, at(1200): 2.0}
    assert rows == ({("x_sum", t): (*p, growth[t]) for t, p in points.items()} | {("gauge", t): (*p, None) for t, p in points.items()})


def test_screened_steps_lie_in_one_of_two_tables(spark, data_dir, tmp_path):
    for _ in range(2):
        P.publish_screened_steps(spark, f"{data_dir}/sf0.001", f"{tmp_path}/accepted", f"{tmp_path}/rejected")
        P.publish_downsampled(spark, f"{data_dir}/sf0.001", f"{tmp_path}/points")
    good, bad = (spark.read.parquet(f"{tmp_path}/{name}") for name in ("accepted", "rejected"))
    steps = spark.read.parquet(f"{data_dir}/sf0.001/step_log.parquet").select("run_id", "sequence", "repetition", "step_idx").distinct()
    assert good.count() + bad.count() == steps.count() and bad.where("size(reasons) = 0").count() == 0
    points = spark.read.parquet(f"{tmp_path}/points")
    assert points.count() == points.select("run_id", "metric", S.label_key("labels"), "start").distinct().count() > 0
