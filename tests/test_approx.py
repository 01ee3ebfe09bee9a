"""Approximate queries stay within their stated error bounds."""

import math
import os

from pyspark.sql import functions as F

from loadlens.functions.columns import label_key
from loadlens.plans import queries as Q
from loadlens.plans.workload import Workload


def _check_quantiles(approx_rows, exact_values, keys):
    for r in approx_rows:
        vals = sorted(exact_values[tuple(r[k] for k in keys)])
        n = len(vals)
        assert r["n"] == n
        for q, col in [(0.5, "q50"), (0.9, "q90"), (0.99, "q99")]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == r[col]]
            assert ranks, (col, r[col])
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_latency_quantiles_within_rank_bound(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    got = Q.approx_latency_quantiles(spark, root).collect()
    fig = Workload(spark, root).figures.filter(F.col("avg_latency_us").isNotNull())
    exact = {}
    for r in fig.select("run_id", "sequence", F.col("avg_latency_us").cast("double")).collect():
        exact.setdefault((r[0], r[1]), []).append(r[2])
    assert got
    _check_quantiles(got, exact, ["run_id", "sequence"])


def test_tick_quantiles_within_rank_bound(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    got = Q.approx_tick_latency_quantiles(spark, root).collect()
    live = Workload(spark, root).live.filter(F.col("total_latency").isNotNull())
    exact = {}
    for r in live.select("sequence", "total_latency").collect():
        exact.setdefault((r[0],), []).append(r[1])
    assert got
    _check_quantiles(got, exact, ["sequence"])


def test_distinct_series_within_five_percent(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    got = {r["run_id"]: r for r in Q.approx_distinct_series(spark, root).collect()}
    s = spark.read.parquet(os.path.join(root, "metric_samples.parquet"))
    exact_series = {r[0]: r[1] for r in s.groupBy("run_id").agg(
        F.count_distinct(F.col("metric"), label_key("labels"))).collect()}
    exact_pods = {r[0]: r[1] for r in s.groupBy("run_id").agg(
        F.count_distinct(F.try_element_at("labels", F.lit("pod")))).collect()}
    for run, r in got.items():
        assert abs(r["approx_series"] - exact_series[run]) <= 0.05 * exact_series[run]
        assert abs(r["approx_pods"] - exact_pods[run]) <= 0.05 * exact_pods[run]
