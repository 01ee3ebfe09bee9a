"""Small hand-built inputs with answers worked out by hand."""

import datetime as dt
import math

from pyspark.sql import functions as F

from loadlens.operators import live as L
from loadlens.operators import logs as G
from loadlens.operators import series as S
from loadlens.operators import steps as T
from loadlens.operators import summary as M
from loadlens.plans.workload import Workload
from loadlens.sources import archive as A

UTC = dt.timezone.utc
T0 = dt.datetime(2025, 4, 1, 12, 0, 0, tzinfo=UTC)

# A load-generator log written for the tests, not captured from a real client.
LOG = """Batch size: 100
Throughput: 2512.5 infer/sec
Avg latency: 39800 usec
p50 latency: 39100 usec
p90 latency: 41200 usec
p95 latency: 42600 usec
p99 latency: 47300 usec
Avg request latency: 36000 usec (overhead 200 usec + queue 9000 usec + compute input 500 usec + compute infer 26000 usec + compute output 300 usec)
"""

SAMPLE_SCHEMA = "run_id string, metric string, instance string, labels map<string,string>, ts timestamp, value double"


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def samples(spark, rows):
    return spark.createDataFrame(rows, SAMPLE_SCHEMA)


def test_log_figures_first_match_and_bad_numbers(spark):
    logs = spark.createDataFrame(
        [(1, LOG + "Avg latency: 1 usec\n"), (2, "Throughput: 1.2.3 infer/sec\n"), (3, ""),
         (4, None), (5, "Avg latency:\t 7 usec")], "log_id long, log_text string")
    got = {r["log_id"]: r for r in G.parse_log_figures(logs).collect()}
    assert got[1]["avg_latency_us"] == 39800
    assert got[1]["throughput_ips"] == 2512.5
    assert got[1]["overhead_us"] == 200 and got[1]["compute_output_us"] == 300
    assert got[2]["throughput_ips"] is None
    assert all(got[3][c] is None for c in G.FIGURE_COLUMNS)
    assert all(got[4][c] is None for c in G.FIGURE_COLUMNS)
    assert got[5]["avg_latency_us"] == 7


def test_validate_client_logs_statuses(spark):
    logs = spark.createDataFrame(
        [(1, "r", "p1", LOG), (2, "r", "p2", None), (3, "r", "p3", "  \n"),
         (4, "r", "p4", "Throughput: 1.2.3 infer/sec"), (5, "r", "p5", "error: failed\n"),
         (6, "r", "p6", "nothing here"), (7, "r", "p7", "Batch size: 100"),
         (7, "r", "p7", "Batch size: 100")],
        "log_id long, run_id string, pod_name string, log_text string")
    got = {r["log_id"]: (r["status"], r["n_figures"])
           for r in G.validate_client_logs(logs).collect()}
    assert got == {1: ("ok", 13), 2: ("null_text", 0), 3: ("empty", 0), 4: ("bad_number", 0),
                   5: ("error_only", 0), 6: ("no_figures", 0), 7: ("partial", 1)}


def test_counter_increase_reset_and_extrapolation(spark):
    base = dt.datetime(2025, 4, 1, 12, 0, 0, tzinfo=UTC)
    rows = [("r", "c_count", "i", {"pod": "a"}, base + dt.timedelta(seconds=s), v)
            for s, v in [(10, 100.0), (20, 130.0), (30, 20.0)]]
    out = {r["t"].replace(tzinfo=None): r for r in
           S.counter_increase_table(samples(spark, rows)).collect()}
    t30 = (base + dt.timedelta(seconds=30)).replace(tzinfo=None)
    t40 = (base + dt.timedelta(seconds=40)).replace(tzinfo=None)
    t50 = (base + dt.timedelta(seconds=50)).replace(tzinfo=None)
    assert out[t30]["raw_increase"] == 50 and math.isclose(out[t30]["increase"], 75)
    assert out[t40]["raw_increase"] == 20 and math.isclose(out[t40]["increase"], 60)
    assert t50 not in out


def test_counter_increase_nan_spreads_only_to_its_windows(spark):
    rows = [("r", "c_sum", "i", {}, at(s), v)
            for s, v in [(0, 1.0), (5, float("nan")), (10, 3.0), (40, 4.0), (45, 6.0)]]
    out = {(r["t"] - at(0).replace(tzinfo=None)).total_seconds(): r for r in
           S.counter_increase_table(samples(spark, rows)).collect()}
    assert math.isnan(out[10]["raw_increase"]) and math.isnan(out[10]["increase"])
    assert out[45]["raw_increase"] == 2.0


def test_counter_increase_after_an_infinite_sample(spark):
    """The counter drops back from infinity, which counts as a reset; windows past it are as before."""
    values = [float("inf") if s == 20 else 10.0 + s for s in range(0, 80, 10)]
    rows = [("r", "c_count", "i", {}, at(10 * i), v) for i, v in enumerate(values)]
    got = {(r["t"].replace(tzinfo=UTC) - T0).seconds: r["raw_increase"] for r in S.counter_increase_table(samples(spark, rows)).collect()}
    assert {t: got[t] for t in (10, 20, 35, 40, 50, 60)} == {10: 10, 20: math.inf, 35: math.inf, 40: 50, 50: 20, 60: 20}


def _proxy_rows(pod, family, prefix, pairs):
    rows = []
    for s, (sum_v, count_v) in pairs:
        labels = {"pod": pod, "release": "infer-fleet"}
        if prefix:
            labels["envoy_http_conn_manager_prefix"] = prefix
        rows.append(("r", f"{family}_sum", pod, labels, at(s), sum_v))
        rows.append(("r", f"{family}_count", pod, labels, at(s), count_v))
    return rows


def test_pod_undefined_ratio_drops_the_pod(spark):
    down = S.DOWNSTREAM
    rows = (_proxy_rows("a", down, "ingress_grpc", [(20, (0.0, 0.0)), (30, (8.0, 2.0))])
            + [("r", f"{down}_sum", "a", {"pod": "a", "release": "infer-fleet",
                                           "envoy_http_conn_manager_prefix": "admin"}, at(s), v)
               for s, v in [(20, 0.0), (30, 0.0)]]
            + [("r", f"{down}_count", "a", {"pod": "a", "release": "infer-fleet",
                                             "envoy_http_conn_manager_prefix": "ingress_grpc",
                                             "x": "1"}, at(s), v) for s, v in [(20, 0.0), (30, 0.0)]]
            + [("r", f"{down}_sum", "a", {"pod": "a", "release": "infer-fleet",
                                           "envoy_http_conn_manager_prefix": "ingress_grpc",
                                           "x": "1"}, at(s), v) for s, v in [(20, 0.0), (30, 0.0)]])
    pods = S.pod_request_time(samples(spark, rows))
    got = pods.filter(F.col("t") == at(30)).collect()
    assert len(got) == 1 and got[0]["n_series"] == 2 and got[0]["pod_ms"] is None
    total = S.total_latency_signal(pods).filter(F.col("t") == at(30)).collect()
    assert total[0]["n_pods"] == 0 and total[0]["total_latency"] is None


def test_overhead_is_per_pod_difference_summed(spark):
    rows = []
    for pod, d in [("a", 10.0), ("b", 20.0), ("c", 30.0)]:
        rows += _proxy_rows(pod, S.DOWNSTREAM, "ingress_grpc", [(20, (0.0, 0.0)), (30, (d, 1.0))])
    for pod, u in [("a", 7.0), ("b", 21.0)]:
        rows += _proxy_rows(pod, S.UPSTREAM, None, [(20, (0.0, 0.0)), (30, (u, 1.0))])
    pods = S.pod_request_time(samples(spark, rows))
    sig = S.live_signals(pods, spark.createDataFrame([], "run_id string, t timestamp, gpu_util double"))
    r = sig.filter(F.col("t") == at(30)).collect()[0]
    assert math.isclose(r["envoy_overhead"], 2.0) and math.isclose(r["total_latency"], 60.0)


def test_gpu_utilization_ignores_idle_groups(spark):
    rows = [("r", S.GPU_METRIC, f"s{g}", {"gpu": str(g), "pod": f"s{g}"}, at(5), v)
            for g, v in [(0, 0.8), (1, 0.4), (2, 0.0)]]
    rows += [("r", S.GPU_METRIC, f"s{g}", {"gpu": str(g), "pod": f"s{g}"}, at(100), 0.0)
             for g in range(3)]
    gpu = {r["t"]: r for r in S.gpu_utilization(S.gpu_by_label(
        S.gauge_avg_over_time(samples(spark, rows)))).collect()}
    assert math.isclose(gpu[at(5).replace(tzinfo=None)]["gpu_util"], 0.6)
    assert gpu[at(100).replace(tzinfo=None)]["gpu_util"] is None


def test_step_stats_excludes_zero_and_missing(spark):
    ticks = spark.createDataFrame([("r", "s", 1, 0, at(i * 5)) for i in range(4)],
                                  "run_id string, sequence string, repetition int, step_idx int, t timestamp")
    sig = spark.createDataFrame([("r", at(i * 5), None, v, v) for i, v in enumerate([2.0, 4.0, 0.0, None])],
                                "run_id string, t timestamp, total_latency double, envoy_overhead double, gpu_util double")
    r = L.step_stats(ticks, ticks, sig).collect()[0]
    assert r["n_overhead"] == 2 and r["envoy_overhead_avg"] == 3.0 and r["envoy_overhead_std"] == 1.0


def test_sequence_summary_sample_std(spark):
    reps = spark.createDataFrame([("r", "a", 1, 10.0, 1.0), ("r", "a", 2, 20.0, 1.0), ("r", "b", 1, 10.0, 1.0)],
                                 "run_id string, sequence string, repetition int, avg_latency_ms double, gpu_util_percent double")
    got = {r["sequence"]: r for r in M.sequence_summary(reps).collect()}
    assert got["a"]["avg_latency_ms_mean"] == 15 and math.isclose(got["a"]["avg_latency_ms_std"], 7.0710678, rel_tol=1e-6)
    assert got["b"]["avg_latency_ms_std"] is None


def test_pairing_matches_repetition_numbers(spark):
    res = spark.createDataFrame([("r", "s", n, 1000.0) for n in (1, 2, 10)],
                                "run_id string, sequence string, repetition int, avg_latency_us double")
    live = spark.createDataFrame([("r", "s", n, 0.5) for n in (2, 10)],
                                 "run_id string, sequence string, repetition int, gpu_util double")
    reps = sorted(r["repetition"] for r in M.repetition_summary(res, live).collect())
    assert reps == [2, 10]


def test_gating_only_autoscaled(spark):
    live = spark.createDataFrame([("autoscaled", 1, 1, None, 0.5, 10.0), ("fixed", 1, 1, None, 0.5, 10.0)],
                                 "mode string, running_clients long, running_servers long, envoy_overhead double, gpu_util double, total_latency double")
    assert [r["mode"] for r in L.gate_live_rows(live).collect()] == ["fixed"]


def test_classify_sequences(spark):
    plans = spark.createDataFrame([(s,) for s in ["fixed_10", "fixed_x", "autoscaled", "canary", "fixed_4b"]], "sequence string")
    labels = spark.createDataFrame([("fixed_10", "Ten")], "sequence string, label string")
    got = {r["sequence"]: (r["family"], r["n_servers"], r["label"]) for r in M.classify_sequences(plans, labels).collect()}
    assert got == {"fixed_10": ("fixed", 10, "Ten"), "fixed_x": ("fixed", 0, "fixed_x"),
                   "autoscaled": ("autoscaled", None, "autoscaled"), "canary": ("other", None, "canary"),
                   "fixed_4b": ("fixed", 4, "fixed_4b")}


PLAN_SCHEMA = ("run_id string, sequence string, repetitions int, start_rep int, steps array<struct<mode:string, "
               "n_clients:int, n_servers:int, request_count:int, restart_servers:boolean>>")


def test_expand_plan_defaults_and_repetitions(spark):
    steps = [("fixed", 1, 2, None, None), ("autoscaled", 3, 1, 100, False), ("Fixed", 1, 1, None, None)]
    plans = spark.createDataFrame([("r", "s", 2, 1, steps), ("r", "s", 2, 1, steps)], PLAN_SCHEMA)
    rows = T.expand_plan(plans).orderBy("repetition", "step_idx").collect()
    assert len(rows) == 6 and {r["repetition"] for r in rows} == {1, 2}
    first = rows[0]
    assert (first["request_count"], first["restart_servers"], first["min_replicas"], first["max_replicas"]) == (5000, True, 2, 2)
    assert (rows[1]["min_replicas"], rows[1]["max_replicas"], rows[1]["restart_servers"]) == (1, 10, False)
    assert rows[2]["valid"] is False and rows[2]["min_replicas"] is None
    bad = T.invalid_plan_rows(plans).collect()
    assert bad[0]["first_invalid_step"] == 2


def _steps_df(spark, n_clients=2, n_servers=2, restart=True):
    return spark.createDataFrame([("r", "s", 1, 0, "job-1", at(0), "fixed", n_clients, n_servers, 5000, restart)],
                                 "run_id string, sequence string, repetition int, step_idx int, job_name string, "
                                 "started_at timestamp, mode string, n_clients int, n_servers int, request_count int, restart_servers boolean")


def test_job_completion_first_qualifying_snapshot(spark):
    jobs = spark.createDataFrame([("r", "job-1", at(5), None, None), ("r", "job-1", at(10), 1, None),
                                  ("r", "job-1", at(15), 2, None), ("r", "job-1", at(15), 2, None)],
                                 "run_id string, job_name string, ts timestamp, succeeded int, failed int")
    r = T.job_completion(_steps_df(spark), jobs).collect()[0]
    assert r["completed_at"] == at(15).replace(tzinfo=None) and r["outcome"] == "succeeded"


def test_replica_readiness_requires_drain_on_restart(spark):
    dep = spark.createDataFrame([("r", "infer-fleet", at(-40 + 10 * i), 2, a) for i, a in enumerate([2, None, 1, 2])],
                                "run_id string, deployment string, ts timestamp, replicas int, available_replicas int")
    for restart, expected in [(True, at(-10)), (False, at(-40))]:
        ended = T.step_ends(T.job_completion(_steps_df(spark, restart=restart),
                                             spark.createDataFrame([], "run_id string, job_name string, ts timestamp, succeeded int, failed int")))
        r = T.replica_readiness(ended, dep).collect()[0]
        assert r["ready_at"] == expected.replace(tzinfo=None)


def test_series_peaks_bounds(spark):
    tl = spark.createDataFrame([("r", "s", "latency_ms", None), ("r", "s", "latency_ms", 5.0),
                                ("r", "s", "clients", 0.0), ("r", "s", "clients", 0.0),
                                ("r", "s", "gpu_percent", 50.0)],
                               "run_id string, sequence string, series string, value double")
    got = {r["series"]: (r["peak"], r["bound"]) for r in M.series_peaks(tl).collect()}
    assert got["latency_ms"] == (5.0, 6.0) and got["clients"] == (0.0, 1.0) and got["gpu_percent"] == (50.0, 100.0)


def test_archive_reads_by_position(spark):
    header = "n_clients,pod_name,batch_size,throughput_ips,avg_latency_us,p50_latency_us,p90_latency_us,p95_latency_us,p99_latency_us,avg_request_latency_us,overhead_us,queue_us,compute_input_us,compute_infer_us,compute_output_us,envoy_overhead_avg,envoy_overhead_std,gpu_util_avg,gpu_util_std,mode,n_servers"
    row = "1,pod-a,100.0,2512.5,39800,39100,41200,42600,47300,36000,200,9000,500,26000,300,1.5,0.1,0.5,0.1,fixed,1,1"
    path = "results/multiseq_20250101_000000/fixed_1/results_rep1.csv"
    lines = spark.createDataFrame([(path, 1, header), (path, 2, row), (path, 3, "garbled"),
                                   ("results/multiseq_20250101_000000/fixed_2/results_rep1.csv", 1, header)],
                                  "path string, line_no int, line string")
    typed, bad = A.import_results(lines)
    r = typed.collect()
    assert len(r) == 1 and r[0]["avg_latency_us"] == 39800 and r[0]["batch_size"] == 100 and r[0]["n_servers"] == 1
    assert r[0]["run_id"] == "multiseq_20250101_000000" and r[0]["sequence"] == "fixed_1" and r[0]["repetition"] == 1
    assert [b["line_no"] for b in bad.collect()] == [3]


def test_poll_ticks_stop_before_completion(spark):
    ended = spark.createDataFrame([("r", "s", 1, 0, at(1), at(16))],
                                  "run_id string, sequence string, repetition int, step_idx int, started_at timestamp, ended_at timestamp")
    got = [r["t"] for r in T.poll_ticks(ended).orderBy("t").collect()]
    assert got == [at(5).replace(tzinfo=None), at(10).replace(tzinfo=None), at(15).replace(tzinfo=None)]


def test_chunk_edges_do_not_change_series_results(spark, data_dir):
    """Cutting series into 40 s chunks (most windows straddle an edge) gives
    the same windows and resets as hour-long chunks."""
    import os
    s = spark.read.parquet(os.path.join(data_dir, "sf0.001", "metric_samples.parquet"))
    cols = ["run_id", "metric", "t", "n_samples", "raw_increase", "increase"]
    a = S.counter_increase(s, chunk_s=40.0).select(*cols, "series_key")
    b = S.counter_increase(s).select(*cols, "series_key")
    assert a.count() == b.count() > 0
    diff = (a.join(b, ["run_id", "metric", "series_key", "t"])
            .filter(~((a.raw_increase == b.raw_increase) | (F.isnan(a.raw_increase) & F.isnan(b.raw_increase)))
                    | (a.n_samples != b.n_samples)))
    assert diff.count() == 0
    ra = S.counter_resets(s, chunk_s=40.0).select("run_id", "metric", "ts", "prev_ts", "prev_value")
    rb = S.counter_resets(s).select("run_id", "metric", "ts", "prev_ts", "prev_value")
    assert ra.count() == rb.count() and ra.subtract(rb).count() == 0


def test_samples_are_dealt_out_by_rows(spark, monkeypatch):
    """Few bytes hold many samples, so small partitions must not be merged by their bytes."""
    monkeypatch.setattr(S, "SAMPLES_PER_TASK", 50)
    rows = [("r", "nv_gpu_utilization", "i", {"pod": str(i % 100)}, at(i), float(i)) for i in range(1000)]
    found = S.shared_windows(samples(spark, rows)).groupBy(F.spark_partition_id()).count().collect()
    assert len(found) > 10 and max(r["count"] for r in found) < 300


def test_signals_are_dealt_out_by_rows(spark, monkeypatch):
    """Per-pod times and GPU groups take few bytes a row too, so they keep the samples' number of tasks."""
    monkeypatch.setattr(S, "SAMPLES_PER_TASK", 50)
    rows = [("r", S.GPU_METRIC, "i", {"gpu": "0"}, at(5 * i), 0.5) for i in range(400)]
    rows += _proxy_rows("a", S.DOWNSTREAM, "ingress_grpc", [(5 * i, (2.0 * i, 1.0 * i)) for i in range(400)])
    w = Workload(spark, "unused")
    w.samples = samples(spark, rows)
    for signal in (w.pod_times, w.gpu_groups, w.signals):
        found = signal.groupBy(F.spark_partition_id()).count().collect()
        assert len(found) > 10 and max(r["count"] for r in found) < 100
    whole = w.signals.filter(F.col("t").between(at(30), at(1995))).collect()
    assert len(whole) == 394 and all(math.isclose(r["total_latency"], 2.0) for r in whole)
