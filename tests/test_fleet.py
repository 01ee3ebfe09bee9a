"""Fleet reports and log patterns on small inputs with answers worked out by hand."""

import datetime as dt

from loadlens.operators import fleet as V
from loadlens.operators import logs as G
from loadlens.operators import series as S

T0 = dt.datetime(2025, 4, 1, 12)
STEP = "run_id string, sequence string, repetition int, step_idx int"


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def test_server_load_counts_growth_inside_the_step(spark):
    """Server a restarts at 30 s; server b only has samples before the step ends, server c none with a predecessor."""
    counts = {"a": [(0, 10), (10, 30), (20, 50), (30, 5), (40, 25)], "b": [(10, 0), (20, 15)], "c": [(20, 9)]}
    rows = [("r", V.REQUESTS, "i", {"pod": pod}, at(s), float(v)) for pod, values in counts.items() for s, v in values]
    rows += [("r", V.QUEUE_US, "i", {"pod": "a"}, at(s), 1000.0 * s) for s in (0, 10, 20, 30, 40)]
    samples = spark.createDataFrame(rows, "run_id string, metric string, instance string, labels map<string,string>, ts timestamp, value double")
    ended = spark.createDataFrame([("r", "s", 1, 0, at(5), at(30))], f"{STEP}, started_at timestamp, ended_at timestamp")
    got = {r.server: tuple(r)[5:] for r in V.server_load(ended, S.counter_growth(samples)).collect()}
    assert got == {"a": (45.0, 0.75, 30_000 / 45 / 1000, None), "b": (15.0, 0.25, None, None)}


def test_provisioning_against_the_latency_line(spark):
    """At 10 ms plus 40 ms per client and server, a load of c clients needs c servers."""
    ticks = [(2, 1), (2, 2), (2, 4), (0, 3), (None, 3), (30, 10)]
    rows = [("r", "autoscaled", 1, 0, "autoscaled", c, n) for c, n in ticks] + [("r", "fixed_1", 1, 0, "fixed", 9, 1)]
    polls = spark.createDataFrame(rows, f"{STEP}, mode string, running_clients long, running_servers long")
    model = spark.createDataFrame([("fixed", 10.0, 40.0), ("autoscaled", 0.0, 0.0)], "mode string, intercept_ms double, slope_ms double")
    assert [tuple(r)[4:] for r in V.provisioning_accuracy(polls, model).collect()] == [(4, 0.25, 0.25, 0.25, 0.5)]
    assert V.provisioning_accuracy(polls, model.filter("mode <> 'fixed'")).count() == 0


def test_log_patterns_of_the_latest_logs(spark):
    """Log texts made up for the test."""
    logs = [(1, "a", at(0), "old line 1"), (2, "a", at(9), "retry 12 of 30\r\n\n  retry 2 of 30\nready"),
            (3, "b", at(0), "\tready "), (3, "b", at(0), "\tready "), (4, "c", at(0), None)]
    df = spark.createDataFrame([("r", "s", 1, 0, pod, i, t, text) for i, pod, t, text in logs],
                               f"{STEP}, pod_name string, log_id long, collected_at timestamp, log_text string")
    got = {r.pattern: (r.n_lines, r.n_pods, round(r.pod_share, 3), r.example) for r in G.log_patterns(df).collect()}
    assert got == {"retry # of #": (2, 1, 0.333, "retry 12 of 30"), "ready": (2, 2, 0.667, "ready")}
