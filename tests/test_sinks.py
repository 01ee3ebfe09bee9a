"""Sinks and file sources: round trips through new scratch folders."""

import os
import tempfile

from loadlens.sources import archive as A


def test_csv_tree_round_trip(spark):
    root = tempfile.mkdtemp(prefix="tree-")
    folder = os.path.join(root, "multiseq_20250101_000000", "fixed_1")
    os.makedirs(folder)
    with open(os.path.join(folder, "live_metrics_rep1.csv"), "w") as f:
        f.write("timestamp,running_clients,running_servers,envoy_overhead,gpu_util,total_latency\n")
        f.write("2025-01-01T00:00:05.5,1,1,2.5,,30.0\n")
    open(os.path.join(folder, "live_metrics_rep2.csv"), "w").close()
    lines = A.read_csv_tree(spark, root, "live_metrics")
    typed, bad = A.import_live(lines)
    rows = typed.collect()
    assert len(rows) == 1 and bad.count() == 0
    r = rows[0]
    assert r["gpu_util"] is None and r["total_latency"] == 30.0 and r["running_clients"] == 1
    assert r["timestamp"].isoformat() == "2025-01-01T00:00:05.500000"


def test_published_tables_are_stable_on_rerun(spark, data_dir):
    from loadlens.plans import publish as P
    root = os.path.join(data_dir, "odd")
    out = tempfile.mkdtemp(prefix="pub-")
    for _ in range(2):
        P.publish_curated_samples(spark, root, f"{out}/curated", f"{out}/quarantine")
        P.publish_archive(spark, root, f"{out}/ar", f"{out}/al", f"{out}/aq")
        P.quarantine_client_logs(spark, root, f"{out}/logs_q")
    from loadlens.functions.columns import label_key
    curated = spark.read.parquet(f"{out}/curated")
    keys = curated.select("run_id", "metric", label_key("labels").alias("k"), "ts")
    assert curated.count() == keys.distinct().count() > 0
    q = spark.read.parquet(f"{out}/quarantine")
    assert q.filter("value IS NOT NULL AND NOT isnan(value)").count() == 0
    src = spark.read.parquet(f"{root}/metric_samples.parquet")
    assert q.count() == src.filter("value IS NULL OR isnan(value)").count()
    lines = spark.read.parquet(f"{root}/archive_lines.parquet")
    n_bad = A.import_results(lines)[1].count() + A.import_live(lines)[1].count()
    if n_bad:
        assert spark.read.parquet(f"{out}/aq").count() == n_bad
    n_good = A.import_results(lines)[0].count()
    assert spark.read.parquet(f"{out}/ar").count() == n_good
    statuses = {r[0] for r in spark.read.parquet(f"{out}/logs_q").select("status").distinct().collect()}
    assert "ok" not in statuses and statuses


def test_log_files_keep_empty_logs(spark):
    from loadlens.operators import logs as G
    from loadlens.sources.logfiles import for_pods, read_client_logs
    root = tempfile.mkdtemp(prefix="logs-")
    # Log text written for the test, not captured from a real client.
    with open(os.path.join(root, "client-a.log"), "w") as f:
        f.write("Avg latency: 120 usec\n")
    open(os.path.join(root, "client-b.log"), "w").close()
    logs = read_client_logs(spark, root)
    assert {r["pod_name"] for r in logs.collect()} == {"client-a"}
    pods = spark.createDataFrame([("client-a",), ("client-b",)], "pod_name string")
    got = {r["pod_name"]: r["avg_latency_us"]
           for r in G.parse_log_figures(for_pods(logs, pods)).collect()}
    assert got == {"client-a": 120, "client-b": None}


def test_merged_results_replace_on_reload(spark, data_dir):
    from loadlens.plans import publish as P
    root = os.path.join(data_dir, "sf0.001")
    out = os.path.join(tempfile.mkdtemp(prefix="merge-"), "results")
    first = P.publish_merged_results(spark, root, out).count()
    P.publish_merged_results(spark, root, out)
    table = spark.read.parquet(out)
    assert table.count() == first
    assert {r[0] for r in table.select("source").distinct().collect()} <= {"archive", "logs"}
