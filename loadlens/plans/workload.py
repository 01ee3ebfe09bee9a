"""Wiring of the operators over the tables under one root folder.

``Workload`` builds each intermediate DataFrame once per job (lazily), so a
job that needs, say, both the live table and the step statistics plans the
signal computation once; Spark's exchange reuse then shares the shuffle of
the samples between the branches of one physical plan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from loadlens.operators import live as L
from loadlens.operators import logs as G
from loadlens.operators import series as S
from loadlens.operators import steps as T
from loadlens.operators import summary as M
from loadlens.sources import archive as A
from loadlens.sources.tables import Tables


class Workload:
    """Parameters of the live queries and the derived tables they feed."""

    def __init__(self, spark: SparkSession, root: str, release: str = "infer-fleet",
                 listener_prefix: str = "ingress_grpc", deployment: str = "infer-fleet",
                 range_s: float = 30.0, every_s: float = 5.0):
        self.spark = spark
        self.tables = Tables(spark, root)
        self.release = release
        self.listener_prefix = listener_prefix
        self.deployment = deployment
        self.range_s = range_s
        self.every_s = every_s

    # ---------------------------------------------------------- steps

    @cached_property
    def plan_steps(self) -> DataFrame:
        return T.plan_step_lookup(self.tables.experiment_plans)

    @cached_property
    def expanded_plan(self) -> DataFrame:
        return T.expand_plan(self.tables.experiment_plans)

    @cached_property
    def steps(self) -> DataFrame:
        return T.steps(self.tables.step_log, self.tables.experiment_plans)

    @cached_property
    def completion(self) -> DataFrame:
        return T.job_completion(self.steps, self.tables.job_status)

    @cached_property
    def ended(self) -> DataFrame:
        return T.step_ends(self.completion)

    @cached_property
    def ticks(self) -> DataFrame:
        return T.poll_ticks(self.ended, self.every_s)

    @cached_property
    def release_times(self) -> DataFrame:
        return T.barrier_release(self.steps, self.tables.pod_status)

    @cached_property
    def readiness(self) -> DataFrame:
        return T.replica_readiness(self.ended, self.tables.deployment_status, self.deployment)

    # ---------------------------------------------------------- signals

    @cached_property
    def samples(self) -> DataFrame:
        return self.tables.metric_samples

    @cached_property
    def signal_tasks(self) -> int:
        """How many tasks share the work on the samples and on the signals made of them."""
        return S.tasks_for(self.samples)

    @cached_property
    def windowed_samples(self) -> DataFrame:
        """Samples of every live signal, scanned and shuffled once for all of them."""
        return S.shared_windows(self.samples, self.release, self.listener_prefix,
                                S.GPU_METRIC, self.range_s, self.signal_tasks)

    @cached_property
    def pod_times(self) -> DataFrame:
        return S.pod_request_time(self.samples, self.release, self.listener_prefix,
                                  self.range_s, self.every_s, deduped=self.windowed_samples,
                                  tasks=self.signal_tasks)

    @cached_property
    def gpu_avgs(self) -> DataFrame:
        return S.gauge_avg_over_time(self.samples, S.GPU_METRIC, self.range_s, self.every_s,
                                     deduped=self.windowed_samples)

    @cached_property
    def gpu_groups(self) -> DataFrame:
        return S.gpu_by_label(self.gpu_avgs, tasks=self.signal_tasks)

    @cached_property
    def total_latency(self) -> DataFrame:
        return S.total_latency_signal(self.pod_times)

    @cached_property
    def overhead(self) -> DataFrame:
        return S.proxy_overhead(self.pod_times)

    @cached_property
    def gpu(self) -> DataFrame:
        return S.gpu_utilization(self.gpu_groups)

    @cached_property
    def signals(self) -> DataFrame:
        return S.live_signals(self.pod_times, self.gpu)

    # ---------------------------------------------------------- live

    @cached_property
    def pod_ticks(self) -> DataFrame:
        return T.pod_counts_at_ticks(self.ticks, self.tables.pod_status, self.range_s,
                                     self.every_s)

    @cached_property
    def measures(self) -> DataFrame:
        """Every step tick with its five measures, before gating."""
        return L.tick_measures(self.pod_ticks, self.signals)

    @cached_property
    def live(self) -> DataFrame:
        return L.gate_live_rows(self.measures).select(*L.LIVE_COLUMNS)

    @cached_property
    def step_stats(self) -> DataFrame:
        return L.step_stats(self.steps, self.ticks, self.signals)

    # ---------------------------------------------------------- results

    @cached_property
    def results(self) -> DataFrame:
        return G.logs_to_results(self.tables.client_logs, self.plan_steps, self.step_stats)

    @cached_property
    def figures(self) -> DataFrame:
        """Results without step statistics: needs only logs and plans."""
        return G.logs_to_results(self.tables.client_logs, self.plan_steps, None)

    def repetitions(self, latency_col: str = "avg_latency_us") -> DataFrame:
        return M.repetition_summary(self.figures, self.live, latency_col)

    # ---------------------------------------------------------- archive

    @cached_property
    def archived_results(self) -> DataFrame:
        return A.import_results(self.tables.archive_lines)[0]

    @cached_property
    def archived_live(self) -> DataFrame:
        return A.import_live(self.tables.archive_lines)[0]

    def archived_repetitions(self, latency_col: str = "avg_latency_us") -> DataFrame:
        return M.repetition_summary(self.archived_results, self.archived_live, latency_col)
