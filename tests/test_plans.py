"""Physical plans stay in the JVM and never fall back to nested loops."""

import os

import pytest

from loadlens.plans import queries as Q

HEADLINE = ["tradeoff", "live_metrics", "logs_to_results", "counter_increase",
            "assign_samples_to_steps", "replica_readiness", "step_timing"]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", HEADLINE)
def test_no_python_or_cartesian(spark, data_dir, name):
    plan = _plan(getattr(Q, name)(spark, os.path.join(data_dir, "sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_counter_windows_shuffle_raw_samples_once(spark, data_dir):
    df = Q.counter_increase(spark, os.path.join(data_dir, "sf0.001"))
    text = df._jdf.queryExecution().executedPlan().toString()
    # Raw samples are scanned once and shuffled by series and time chunk; the
    # other exchanges move partially aggregated windows only.
    assert text.count("FileScan parquet") == 1
    assert "hashpartitioning(run_id" in text and "_chunk" in text
    assert "partial_min_by" in text


def test_scan_prunes_columns_and_pushes_metric_filter(spark, data_dir):
    df = Q.gpu_utilization(spark, os.path.join(data_dir, "sf0.001"))
    text = _plan(df)
    pushed = text.split("PushedFilters: [")[1]
    assert "In(metric," in pushed
    assert "instance" not in text.split("ReadSchema:")[1].split("\n")[0]


@pytest.mark.parametrize("name", ["live_metrics", "tradeoff", "slo_attainment", "slo_breaches", "latency_anomalies", "counter_health"])
def test_samples_are_scanned_once(spark, data_dir, name):
    df = getattr(Q, name)(spark, os.path.join(data_dir, "sf0.001"))
    df.collect()
    ran = _plan(df).split("== Initial Plan ==")[0]
    assert sum("FileScan parquet" in line and "metric_samples" in line for line in ran.split("\n")) == 1
