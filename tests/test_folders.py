"""Files that land in folders: listings, numbered lines, loads and log streams."""

import os
import tempfile
from loadlens.sources.folder import ResultsFolder, discover_runs

HEADER = "timestamp,running_clients,running_servers,envoy_overhead,gpu_util,total_latency\n"


def put(root, path, text):
    os.makedirs(os.path.dirname(f"{root}/{path}"), exist_ok=True)
    with open(f"{root}/{path}", "w", newline="") as file:
        file.write(text)


def test_runs_are_found_without_reading_files(spark):
    root = tempfile.mkdtemp(prefix="runs-")
    put(root, "multiseq_20250102_030405/fixed_1/live_metrics_rep2.csv", HEADER)
    put(root, "multiseq_20250102_030405/fixed_1/results_rep1.csv", "")
    put(root, "multiseq_20250102_030405/notes.csv", "x")
    os.chmod(f"{root}/multiseq_20250102_030405/fixed_1/live_metrics_rep2.csv", 0)
    got = sorted((r.kind, r.run_id, str(r.run_ts), r.sequence, r.repetition, r.n_bytes) for r in discover_runs(spark, root).collect())
    run = ("multiseq_20250102_030405", "2025-01-02 03:04:05", "fixed_1")
    assert got == [("live_metrics", *run, 2, len(HEADER)), ("results", *run, 1, 0)]


def test_loads_read_only_new_and_changed_files(spark):
    root, target = tempfile.mkdtemp(prefix="archive-"), tempfile.mkdtemp(prefix="tables-")
    run = "multiseq_20250102_030405/fixed_1"
    row = "2025-01-01T00:00:05,1,1,2.5,,{}\n"
    put(root, f"{run}/live_metrics_rep1.csv", HEADER + row.format(1) + "broken,line\n\n")
    put(root, f"{run}/live_metrics_rep2.csv", HEADER + row.format(2) + row.format(3))
    put(root, f"{run}/results_rep1.csv", "")
    folder = ResultsFolder(spark, root, target)
    assert [folder.load(), folder.load()] == [3, 0]
    put(root, f"{run}/live_metrics_rep2.csv", HEADER)
    put(root, f"{run}/live_metrics_rep3.csv", HEADER + row.format(4))
    assert folder.load() == 2
    report = {os.path.basename(r.path): (r.n_bytes > 0, r.n_rows, r.n_rejected) for r in folder.report().collect()}
    assert report == {"live_metrics_rep1.csv": (True, 1, 2), "live_metrics_rep2.csv": (True, 0, 0),
                      "live_metrics_rep3.csv": (True, 1, 0), "results_rep1.csv": (False, 0, 0)}
    assert sorted((r.repetition, r.total_latency) for r in folder.table("live").collect()) == [(1, 1.0), (3, 4.0)]
    assert sorted((r.line_no, r.line) for r in folder.table("rejected").collect()) == [(3, "broken,line"), (4, "")]
    assert folder.table("results").count() == 0
