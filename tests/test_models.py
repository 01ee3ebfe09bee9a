"""Models checked against known structure in small built data."""

import datetime as dt

import numpy as np
from loadlens.operators import analysis as N


def test_latency_model_and_capacity_plan(spark):
    rows = [("r", "s", i, 0, "fixed", c, s, c / s, 10.0 + 20.0 * c / s, None, 1.0, None)
            for i, (c, s) in enumerate([(1, 1), (2, 1), (4, 2), (8, 2), (10, 5)])]
    prof = spark.createDataFrame(rows, "run_id string, sequence string, repetition int, step_idx int, mode string, n_clients int, n_servers int, clients_per_server double, avg_latency_ms double, p99_latency_ms double, total_throughput_ips double, gpu_util_avg double")
    m = N.latency_model(prof).collect()[0]
    assert abs(m["intercept_ms"] - 10) < 1e-9 and abs(m["slope_ms"] - 20) < 1e-9 and abs(m["r2"] - 1) < 1e-9
    plan = {r["n_clients"]: (r["min_servers"], r["predicted_latency_ms"]) for r in N.capacity_plan(N.latency_model(prof)).collect()}
    assert plan[2] == (1, 50.0) and plan[3] == (2, 40.0) and plan[10] == (5, 50.0)
