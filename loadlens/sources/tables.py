"""Readers for the recorded telemetry tables.

Each table is one Parquet dataset ``<root>/<name>.parquet``. Reads are lazy;
Catalyst prunes columns and pushes filters on plain columns (``run_id``,
``metric``, ``ts``) into the scan, which is why ``metric`` stays a top-level
column rather than a label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Declared schemas: reads never infer them from file footers on the driver,
# and a file with a drifting schema fails loudly instead of silently.
SCHEMAS = {
    "experiment_plans": "run_id string, sequence string, repetitions int, start_rep int, "
                        "steps array<struct<mode:string, n_clients:int, n_servers:int, "
                        "request_count:int, restart_servers:boolean>>",
    "step_log": "run_id string, sequence string, repetition int, step_idx int, "
                "job_name string, started_at timestamp",
    "client_logs": "log_id bigint, run_id string, sequence string, repetition int, "
                   "step_idx int, job_name string, pod_name string, collected_at timestamp, "
                   "log_text string",
    "metric_samples": "run_id string, metric string, instance string, "
                      "labels map<string,string>, ts timestamp, value double",
    "metric_responses": "run_id string, query string, eval_ts timestamp, http_status int, "
                        "body string",
    "pod_status": "run_id string, ts timestamp, pod_name string, labels map<string,string>, "
                  "phase string",
    "job_status": "run_id string, job_name string, ts timestamp, active int, succeeded int, "
                  "failed int",
    "deployment_status": "run_id string, deployment string, ts timestamp, replicas int, "
                         "available_replicas int",
    "archive_lines": "path string, line_no int, line string",
    "sequence_labels": "sequence string, label string",
}
TABLES = tuple(SCHEMAS)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy accessors for the tables under one root folder, one reader each."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]
