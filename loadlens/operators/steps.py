"""Experiment plans, steps and cluster status.

A step is ``(run_id, sequence, repetition, step_idx)``: one client job. Its
configuration comes from the plan, its start from the step log, its end from
job status snapshots, and its readiness from pod and deployment snapshots.

Status tables are joined to steps on equi-keys (``run_id`` and ``job_name``)
or, for time ranges, through :func:`interval_join`, which buckets time so a
range predicate never degenerates into a nested-loop join over a whole run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadlens.functions.columns import (MICROS, ceil_to_grid, label, micros,
                                        seconds_between)

STEP = ["run_id", "sequence", "repetition", "step_idx"]
MODES = ("fixed", "autoscaled")


# ---------------------------------------------------------------- plans


def dedupe_plans(plans: DataFrame) -> DataFrame:
    """Plan rows equal in run_id and sequence are copies: keep one."""
    return plans.dropDuplicates(["run_id", "sequence"])


def plan_step_lookup(plans: DataFrame) -> DataFrame:
    """One row per planned step position: the configuration of step ``step_idx``.

    Defaults are not applied except ``restart_servers`` (NULL means true).
    """
    p = dedupe_plans(plans).select("run_id", "sequence",
                                   F.posexplode("steps").alias("step_idx", "step"))
    return p.select("run_id", "sequence", F.col("step_idx").cast("int").alias("step_idx"),
                    F.col("step.mode").alias("mode"),
                    F.col("step.n_clients").alias("n_clients"),
                    F.col("step.n_servers").alias("n_servers"),
                    F.col("step.request_count").alias("request_count"),
                    F.coalesce(F.col("step.restart_servers"), F.lit(True)).alias("restart_servers"))


def expand_plan(plans: DataFrame, default_requests: int = 5000,
                autoscaled_bounds: tuple[int, int] = (1, 10)) -> DataFrame:
    """One row per plan row, repetition and step, with defaults and replica bounds."""
    p = dedupe_plans(plans)
    start = F.coalesce(F.col("start_rep"), F.lit(0))
    reps = F.coalesce(F.col("repetitions"), F.lit(1))
    rep_list = F.when(reps >= 1, F.sequence(start, start + reps - 1)).otherwise(
        F.array().cast("array<int>"))
    p = (p.select("run_id", "sequence", "steps", F.explode(rep_list).alias("repetition"))
         .select("run_id", "sequence", "repetition",
                 F.posexplode("steps").alias("step_idx", "step")))
    mode = F.col("step.mode")
    valid = F.coalesce(mode.isin(*MODES), F.lit(False))
    n_servers = F.col("step.n_servers")
    lo, hi = autoscaled_bounds
    return p.select(
        "run_id", "sequence", F.col("repetition").cast("int").alias("repetition"),
        F.col("step_idx").cast("int").alias("step_idx"), mode.alias("mode"),
        F.col("step.n_clients").alias("n_clients"), n_servers.alias("n_servers"),
        F.coalesce(F.col("step.request_count"), F.lit(default_requests)).alias("request_count"),
        F.coalesce(F.col("step.restart_servers"), F.lit(True)).alias("restart_servers"),
        F.when(mode == "autoscaled", F.lit(lo)).when(mode == "fixed", n_servers)
        .alias("min_replicas"),
        F.when(mode == "autoscaled", F.lit(hi)).when(mode == "fixed", n_servers)
        .alias("max_replicas"),
        valid.alias("valid"))


def invalid_plan_rows(plans: DataFrame) -> DataFrame:
    """Plan rows holding a step whose mode is unknown, with the offending steps."""
    steps = plan_step_lookup(plans)
    bad = steps.filter(~F.coalesce(F.col("mode").isin(*MODES), F.lit(False)))
    return (bad.groupBy("run_id", "sequence")
            .agg(F.min("step_idx").alias("first_invalid_step"),
                 F.collect_set("mode").alias("unknown_modes")))


# ---------------------------------------------------------------- steps


def steps(step_log: DataFrame, plans: DataFrame) -> DataFrame:
    """Distinct started steps with their plan configuration."""
    log = step_log.dropDuplicates(["run_id", "sequence", "repetition", "step_idx", "job_name"])
    return log.join(plan_step_lookup(plans), ["run_id", "sequence", "step_idx"], "left").select(
        *STEP, "job_name", "started_at", "mode", "n_clients", "n_servers", "request_count",
        "restart_servers")


def _outcome():
    """How a job ended, by one snapshot and its step's ``n_clients``; NULL while it runs."""
    ok = F.coalesce(F.col("succeeded"), F.lit(0)) == F.col("n_clients")
    bad = F.coalesce(F.col("failed"), F.lit(0)) >= F.col("n_clients")
    return F.when(ok, F.lit("succeeded")).when(bad, F.lit("failed"))


def finished_snapshots(step_snapshots: DataFrame) -> DataFrame:
    """Job snapshots, joined to their steps, that show the job's end; adds ``outcome``."""
    return step_snapshots.withColumn("outcome", _outcome()).filter(F.col("outcome").isNotNull())


def job_completion(step_df: DataFrame, job_status: DataFrame) -> DataFrame:
    """When each step's job completed, how, and its last snapshot.

    Completion is the earliest snapshot where ``succeeded == n_clients`` or
    ``failed >= n_clients`` (NULL counts read as 0).
    """
    js = job_status.select("run_id", "job_name", "ts", "succeeded", "failed")
    j = step_df.join(js, ["run_id", "job_name"], "left")
    outcome = _outcome()
    done_ts = F.when(outcome.isNotNull(), F.col("ts"))
    keep = [c for c in step_df.columns if c not in STEP]
    agg = (j.groupBy(*STEP)
           .agg(*[F.first(c).alias(c) for c in keep],
                F.min(done_ts).alias("completed_at"),
                F.min_by(outcome, done_ts).alias("outcome"),
                F.max("ts").alias("last_snapshot")))
    return agg.withColumn("outcome", F.when(F.col("completed_at").isNotNull(), F.col("outcome")))


def step_ends(completion: DataFrame) -> DataFrame:
    """Adds ``ended_at``: completion, else the last snapshot, else the start."""
    return completion.withColumn(
        "ended_at", F.coalesce("completed_at", "last_snapshot", "started_at"))


def poll_ticks(ended: DataFrame, every_s: float = 5.0) -> DataFrame:
    """Epoch-aligned evaluation times ``t`` with ``started_at <= t < ended_at``."""
    every = int(round(every_s * MICROS))
    first = ceil_to_grid("started_at", every)
    end = micros("ended_at")
    n = F.when(end > first, F.floor((end - first - 1) / F.lit(every)).cast("bigint") + 1)
    ks = F.when(n > 0, F.sequence(F.lit(0).cast("bigint"), n - 1)).otherwise(
        F.array().cast("array<bigint>"))
    return (ended.withColumn("_first", first)
            .withColumn("_k", F.explode(ks))
            .withColumn("t", F.timestamp_micros(F.col("_first") + F.col("_k") * F.lit(every)))
            .drop("_first", "_k"))


# ---------------------------------------------------------------- pods


def running_clients(pod_status: DataFrame) -> DataFrame:
    """Per snapshot and client job: its pods and how many are ``Running``."""
    job = label("labels", "job-name")
    return (pod_status.withColumn("job_name", job).filter(F.col("job_name").isNotNull())
            .groupBy("run_id", "ts", "job_name")
            .agg(F.count("*").alias("n_pods"),
                 F.count_if(F.col("phase") == "Running").alias("running")))


def server_pod(key: str = "app.kubernetes.io/component", value: str = "inference-server") -> Column:
    return F.coalesce(label("labels", key) == F.lit(value), F.lit(False))


def running_servers(pod_status: DataFrame, key: str = "app.kubernetes.io/component",
                    value: str = "inference-server") -> DataFrame:
    """Per snapshot: inference-server pods and how many are ``Running``."""
    is_server = server_pod(key, value)
    return (pod_status.groupBy("run_id", "ts")
            .agg(F.count_if(is_server).alias("n_server_pods"),
                 F.count_if(is_server & (F.col("phase") == "Running")).alias("running")))


def pod_counts_at_ticks(ticks: DataFrame, pod_status: DataFrame, range_s: float = 30.0,
                        every_s: float = 5.0) -> DataFrame:
    """Running client and server pods at each step tick, from the run's latest
    snapshot in ``(t - range, t]``; NULL without one.

    Each snapshot is offered to the grid points it can serve and the latest
    one per (run_id, t) wins, an as-of join done as an aggregation.
    """
    every, rng = int(round(every_s * MICROS)), int(round(range_s * MICROS))
    servers = running_servers(pod_status).select("run_id", "ts", F.col("running").alias("srv"))
    n = -(-rng // every)
    offered = (servers.withColumn("_k", F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
               .withColumn("t", F.timestamp_micros(ceil_to_grid("ts", every) + F.col("_k") * every))
               .filter(micros("t") < micros("ts") + F.lit(rng)))
    latest = (offered.groupBy("run_id", "t")
              .agg(F.max("ts").alias("snapshot_ts"), F.max_by("srv", "ts").alias("running_servers")))
    clients = running_clients(pod_status).select(
        "run_id", F.col("ts").alias("snapshot_ts"), "job_name",
        F.col("running").alias("_rc"))
    out = ticks.join(latest, ["run_id", "t"], "left")
    out = out.join(clients, ["run_id", "snapshot_ts", "job_name"], "left")
    return out.withColumn(
        "running_clients",
        F.when(F.col("snapshot_ts").isNotNull(), F.coalesce(F.col("_rc"), F.lit(0)))).drop("_rc")


def barrier_release(step_df: DataFrame, pod_status: DataFrame) -> DataFrame:
    """Earliest snapshot at or after the start with ``n_clients`` pods running."""
    rc = running_clients(pod_status).select("run_id", "job_name", "ts", "running")
    cand = (step_df.select(*STEP, "job_name", "started_at", "n_clients")
            .join(rc, ["run_id", "job_name"])
            .filter((F.col("ts") >= F.col("started_at")) & (F.col("running") >= F.col("n_clients")))
            .groupBy(*STEP).agg(F.min("ts").alias("released_at")))
    out = step_df.select(*STEP, "job_name", "n_clients", "started_at").join(cand, STEP, "left")
    return out.withColumn("wait_s", seconds_between("released_at", "started_at"))


# ---------------------------------------------------------------- time ranges


def interval_join(points: DataFrame, intervals: DataFrame, keys: list[str], ts: str,
                  start: str, end: str, start_inclusive: bool = True,
                  end_inclusive: bool = False, bucket_s: float = 60.0) -> DataFrame:
    """Join each point to the intervals of its keys that contain its time.

    Intervals are expanded into fixed time buckets and joined on
    ``keys + bucket`` before the exact range test, so a point is compared only
    with intervals overlapping its bucket rather than with every interval of
    its key. Intervals with a NULL bound match nothing.
    """
    b = int(round(bucket_s * MICROS))
    lo_b = F.floor(micros(start) / F.lit(b)).cast("bigint")
    hi_b = F.floor(micros(end) / F.lit(b)).cast("bigint")
    iv = (intervals.filter(F.col(start).isNotNull() & F.col(end).isNotNull())
          .withColumn("_bucket", F.explode(F.sequence(lo_b, F.greatest(lo_b, hi_b)))))
    pt = points.withColumn("_bucket", F.floor(micros(ts) / F.lit(b)).cast("bigint"))
    lower = (F.col(ts) >= F.col(start)) if start_inclusive else (F.col(ts) > F.col(start))
    upper = (F.col(ts) <= F.col(end)) if end_inclusive else (F.col(ts) < F.col(end))
    return pt.join(iv, keys + ["_bucket"]).filter(lower & upper).drop("_bucket")


def assign_samples_to_steps(samples: DataFrame, ended: DataFrame,
                            bucket_s: float = 60.0) -> DataFrame:
    """Attribute each sample to the step running at its time, if any."""
    iv = ended.select(*STEP, F.col("started_at").alias("_lo"), F.col("ended_at").alias("_hi"))
    j = interval_join(samples, iv, ["run_id"], "ts", "_lo", "_hi", True, False, bucket_s)
    return j.select(*STEP, "metric", "instance", "labels", "ts", "value")


def replica_readiness(ended: DataFrame, deployment_status: DataFrame,
                      deployment: str = "infer-fleet", bucket_s: float = 60.0) -> DataFrame:
    """When the fleet reached ``n_servers`` available replicas before each step.

    The step's window runs from the previous step's completion (else its
    start) to this step's start; restarting steps first need a snapshot with
    no replica available.
    """
    w = Window.partitionBy("run_id").orderBy("started_at", "sequence", "repetition", "step_idx")
    prev_end = F.lag(F.coalesce("completed_at", "started_at")).over(w)
    st = ended.withColumn("window_start", prev_end)
    snaps = (deployment_status.filter(F.col("deployment") == deployment)
             .select("run_id", "ts", F.coalesce("available_replicas", F.lit(0)).alias("avail")))
    first_snap = snaps.groupBy("run_id").agg(F.min("ts").alias("_first_snap"))
    iv = (st.join(first_snap, "run_id", "left")
          .select(*STEP, "n_servers", "restart_servers",
                  F.coalesce("window_start",
                             F.col("_first_snap") - F.expr("INTERVAL 1 MICROSECOND")).alias("_lo"),
                  F.col("started_at").alias("_hi")))
    j = interval_join(snaps, iv, ["run_id"], "ts", "_lo", "_hi", False, True, bucket_s)
    drain = F.min(F.when(F.col("avail") == 0, F.col("ts"))).over(Window.partitionBy(*STEP))
    j = j.withColumn("_drained_at", drain)
    ok = (F.col("avail") >= F.col("n_servers")) & (
        ~F.col("restart_servers") | (F.col("ts") >= F.col("_drained_at")))
    ready = j.filter(ok).groupBy(*STEP).agg(F.min("ts").alias("ready_at"))
    return (st.select(*STEP, "n_servers", "restart_servers", "window_start", "started_at",
                      "completed_at")
            .join(ready, STEP, "left"))


# ---------------------------------------------------------------- runs and pods


def remaining_steps(expanded: DataFrame, step_log: DataFrame) -> DataFrame:
    """Planned steps that never started."""
    started = step_log.select(*STEP).dropDuplicates()
    return expanded.join(started, STEP, "left_anti").select(
        *STEP, "mode", "n_clients", "n_servers", "request_count", "restart_servers", "valid")


def first_incomplete_repetition(remaining: DataFrame) -> DataFrame:
    """Per run and sequence, the first repetition that still has steps to run."""
    return remaining.groupBy("run_id", "sequence").agg(
        F.min("repetition").alias("first_incomplete_repetition"),
        F.count("*").alias("n_remaining_steps"))


def run_health(expanded: DataFrame, step_log: DataFrame, completion: DataFrame) -> DataFrame:
    """Per run: planned, started and completed steps and whether it stopped early."""
    planned = expanded.groupBy("run_id").agg(
        F.count("*").alias("planned_steps"),
        F.count_if(~F.col("valid")).alias("invalid_steps"))
    started = step_log.select(*STEP).dropDuplicates().groupBy("run_id").agg(
        F.count("*").alias("started_steps"))
    done = completion.groupBy("run_id").agg(
        F.count("completed_at").alias("completed_steps"))
    out = planned.join(started, "run_id", "left").join(done, "run_id", "left")
    return out.select(
        "run_id", "planned_steps",
        F.coalesce("started_steps", F.lit(0)).alias("started_steps"),
        F.coalesce("completed_steps", F.lit(0)).alias("completed_steps"),
        "invalid_steps",
        (F.coalesce("started_steps", F.lit(0)) < F.col("planned_steps")).alias("aborted"))


def pod_lifecycle(pod_status: DataFrame) -> DataFrame:
    """Per pod: snapshots seen, first and last seen, first running, last phase."""
    return (pod_status.groupBy("run_id", "pod_name")
            .agg(F.count_distinct("ts").alias("n_snapshots"),
                 F.min("ts").alias("first_seen"),
                 F.min(F.when(F.col("phase") == "Running", F.col("ts"))).alias("first_running"),
                 F.max("ts").alias("last_seen"),
                 F.max(F.struct("ts", "phase")).alias("_last"))
            .select("run_id", "pod_name", "n_snapshots", "first_seen", "first_running",
                    "last_seen", F.col("_last.phase").alias("last_phase")))
