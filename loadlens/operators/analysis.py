"""Derived analyses over results, live rows and step statistics.

All of these are grouped aggregations at the step or sequence grain; the
inputs are already reduced to one row per pod or per poll, so every group is
bounded by a step's pods or a step's duration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadlens.functions.columns import MICROS, FIGURE_COLUMNS, micros, seconds_between, sequence_family
from loadlens.operators.steps import STEP, interval_join


def latency_breakdown(results: DataFrame) -> DataFrame:
    """Where client latency goes: inside the server versus outside it."""
    outside = F.col("avg_latency_us") - F.col("avg_request_latency_us")
    return results.groupBy(*STEP).agg(
        F.count("*").alias("n_pods"),
        F.avg("avg_latency_us").alias("avg_latency_us"),
        F.avg("avg_request_latency_us").alias("avg_request_latency_us"),
        F.avg("queue_us").alias("queue_us"),
        F.avg("compute_infer_us").alias("compute_infer_us"),
        F.avg(outside).alias("outside_server_us"))


def throughput_scaling(results: DataFrame) -> DataFrame:
    """Aggregate client throughput per step and per configured server."""
    return (results.groupBy(*STEP)
            .agg(F.first("mode").alias("mode"), F.first("n_clients").alias("n_clients"),
                 F.first("n_servers").alias("n_servers"),
                 F.count("throughput_ips").alias("n_reporting"),
                 F.sum("throughput_ips").alias("total_throughput_ips"))
            .withColumn("throughput_per_server",
                        F.try_divide(F.col("total_throughput_ips"), F.col("n_servers"))))


def scaling_efficiency(scaling: DataFrame, fixed_prefix: str = "fixed_",
                       baseline_sequence: str = "fixed_1") -> DataFrame:
    """Peak throughput of each fixed fleet relative to n_servers x the one-server peak."""
    from loadlens.functions.columns import sequence_servers
    fixed = scaling.filter(sequence_family(F.col("sequence"), fixed_prefix) == "fixed")
    peaks = (fixed.groupBy("run_id", "sequence")
             .agg(F.max("total_throughput_ips").alias("peak_throughput_ips"))
             .filter(F.col("peak_throughput_ips").isNotNull())
             .withColumn("n_servers", sequence_servers(F.col("sequence"), fixed_prefix)))
    base = (peaks.filter(F.col("sequence") == baseline_sequence)
            .select("run_id", F.col("peak_throughput_ips").alias("baseline_ips")))
    out = peaks.join(base, "run_id", "left")
    denom = F.col("n_servers") * F.col("baseline_ips")
    eff = F.when((F.col("n_servers") != 0) & (F.col("baseline_ips") != 0),
                 F.col("peak_throughput_ips") / denom)
    return out.select("run_id", "sequence", "n_servers", "peak_throughput_ips", "baseline_ips",
                      eff.alias("efficiency"))


def client_fairness(results: DataFrame) -> DataFrame:
    """Spread of per-pod mean latency across a step's client pods."""
    lat = results.filter(F.col("avg_latency_us").isNotNull())
    return (lat.groupBy(*STEP)
            .agg(F.count("*").alias("n_pods"), F.min("avg_latency_us").alias("min_latency_us"),
                 F.max("avg_latency_us").alias("max_latency_us"),
                 F.stddev_pop("avg_latency_us").alias("_sd"), F.avg("avg_latency_us").alias("_m"))
            .withColumn("spread_ratio", F.when(F.col("min_latency_us") != 0,
                                               F.col("max_latency_us") / F.col("min_latency_us")))
            .withColumn("cv", F.try_divide(F.col("_sd"), F.col("_m")))
            .drop("_sd", "_m"))


def failed_clients(results: DataFrame, error_pods: DataFrame,
                   completion: DataFrame, plan_steps: DataFrame) -> DataFrame:
    """Per step: pods without figures, pods that logged errors, and the job outcome."""
    no_fig = F.lit(True)
    for c in FIGURE_COLUMNS:
        no_fig = no_fig & F.col(c).isNull()
    r = results.join(error_pods, STEP + ["pod_name"], "left")
    agg = r.groupBy(*STEP).agg(
        F.count_distinct("pod_name").alias("n_pods"),
        F.count_if(no_fig).alias("n_without_figures"),
        F.count_if(F.coalesce(F.col("has_error"), F.lit(False))).alias("n_error_logs"))
    cfg = plan_steps.select("run_id", "sequence", "step_idx", "n_clients")
    out = (agg.join(cfg, ["run_id", "sequence", "step_idx"], "left")
           .join(completion.select(*STEP, "outcome"), STEP, "left"))
    return out.select(*STEP, "n_clients", "n_pods", "n_without_figures", "n_error_logs", "outcome")


def step_profile(results: DataFrame, scaling: DataFrame, stats: DataFrame) -> DataFrame:
    """One fact row per step with results: configuration, latency, throughput, GPU."""
    lat = results.groupBy(*STEP).agg(
        (F.avg("avg_latency_us") / 1000.0).alias("avg_latency_ms"),
        (F.avg("p99_latency_us") / 1000.0).alias("p99_latency_ms"))
    out = (scaling.select(*STEP, "mode", "n_clients", "n_servers", "total_throughput_ips")
           .join(lat, STEP).join(stats.select(*STEP, "gpu_util_avg"), STEP, "left"))
    cps = F.when(F.col("n_servers") != 0, F.col("n_clients") / F.col("n_servers"))
    return out.select(*STEP, "mode", "n_clients", "n_servers", cps.alias("clients_per_server"),
                      "avg_latency_ms", "p99_latency_ms", "total_throughput_ips", "gpu_util_avg")


def overhead_share(stats: DataFrame, ticks: DataFrame, signals: DataFrame) -> DataFrame:
    """Proxy share of total latency per step."""
    tl = F.when(F.col("total_latency") != 0, F.col("total_latency"))
    tot = (ticks.select(*STEP, "t").join(signals.select("run_id", "t", "total_latency"),
                                         ["run_id", "t"], "left")
           .groupBy(*STEP).agg(F.avg(tl).alias("total_latency_avg")))
    out = stats.select(*STEP, "envoy_overhead_avg").join(tot, STEP, "left")
    share = F.when(F.col("total_latency_avg") != 0,
                   F.col("envoy_overhead_avg") / F.col("total_latency_avg"))
    return out.withColumn("overhead_share", share)


def slo_attainment(live: DataFrame, threshold_ms: float = 50.0) -> DataFrame:
    """Share of live polls per run and sequence whose total latency met the objective."""
    return (live.filter(F.col("total_latency").isNotNull())
            .groupBy("run_id", "sequence")
            .agg(F.count("*").alias("n_ticks"),
                 F.count_if(F.col("total_latency") <= threshold_ms).alias("n_within"))
            .withColumn("attainment", F.col("n_within") / F.col("n_ticks")))


def server_cost_per_request(measures: DataFrame, ended: DataFrame, every_s: float = 5.0,
                            default_requests: int = 5000) -> DataFrame:
    """Server-seconds spent per thousand requests in each step."""
    secs = measures.groupBy(*STEP).agg(
        (F.lit(every_s) * F.sum(F.coalesce(F.col("running_servers"), F.lit(0)))).cast("double")
        .alias("server_seconds"))
    req = ended.select(*STEP, (F.col("n_clients").cast("bigint")
                               * F.coalesce(F.col("request_count"), F.lit(default_requests)))
                       .alias("requests"))
    out = secs.join(req, STEP, "left")
    return out.withColumn("server_seconds_per_1k",
                          F.try_divide(F.col("server_seconds"), F.col("requests")) * 1000.0)


def autoscaler_lag(measures: DataFrame, release: DataFrame,
                   autoscaled: str = "autoscaled") -> DataFrame:
    """How long after load started an autoscaled fleet reached its peak size."""
    m = measures.filter((F.col("mode") == autoscaled) & F.col("running_servers").isNotNull())
    peak = m.groupBy(*STEP).agg(
        F.max("running_servers").alias("peak_servers"),
        F.min_by("timestamp", F.struct(-F.col("running_servers"), F.col("timestamp")))
        .alias("peak_at"))
    out = peak.join(release.select(*STEP, "released_at"), STEP, "left")
    return out.select(*STEP, "released_at", "peak_servers", "peak_at",
                      seconds_between("peak_at", "released_at").alias("lag_s"))


def step_timing(readiness: DataFrame, release: DataFrame, completion: DataFrame) -> DataFrame:
    """Fleet scaling wait, client barrier wait and load duration per step."""
    out = (completion.select(*STEP, "started_at", "completed_at")
           .join(readiness.select(*STEP, "window_start", "ready_at"), STEP, "left")
           .join(release.select(*STEP, "released_at"), STEP, "left"))
    return out.select(*STEP, "started_at", "ready_at", "released_at", "completed_at",
                      seconds_between("ready_at", "window_start").alias("scale_wait_s"),
                      seconds_between("released_at", "started_at").alias("barrier_wait_s"),
                      seconds_between("completed_at", "released_at").alias("load_s"))


def approx_quantiles(df: DataFrame, keys: list[str], value: str,
                     probs=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate quantiles (rank error about n / accuracy).

    NULL values do not count; a group without others has NULL quantiles.
    """
    q = F.percentile_approx(F.col(value).cast("double"), list(probs), accuracy)
    names = ["q" + str(int(round(p * 100))) for p in probs]
    out = df.groupBy(*keys).agg(F.count(value).alias("n"), q.alias("_q"))
    return out.select(*keys, "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def latency_model(profile: DataFrame) -> DataFrame:
    """Least-squares line of step latency on clients per server, per fleet mode."""
    x, y = F.col("clients_per_server"), F.col("avg_latency_ms")
    rows = profile.filter(x.isNotNull() & y.isNotNull())
    fit = (rows.groupBy("mode")
           .agg(F.count("*").alias("n_steps"), F.count_distinct(x).alias("_nx"),
                F.covar_pop(x, y).alias("_cxy"), F.var_pop(x).alias("_vx"),
                F.var_pop(y).alias("_vy"), F.avg(x).alias("_mx"), F.avg(y).alias("_my"),
                F.corr(x, y).alias("_r"))
           .filter((F.col("n_steps") >= 2) & (F.col("_nx") >= 2)))
    slope = F.col("_cxy") / F.col("_vx")
    return fit.select("mode", "n_steps",
                      (F.col("_my") - slope * F.col("_mx")).alias("intercept_ms"),
                      slope.alias("slope_ms"),
                      F.when(F.col("_vy") > 0, F.pow(F.col("_r"), 2)).alias("r2"))


def capacity_plan(model: DataFrame, target_ms: float = 50.0, max_clients: int = 10,
                  max_servers: int = 10, mode: str = "fixed") -> DataFrame:
    """Smallest fixed fleet whose predicted latency meets the target, per client count.

    The model row is folded into a single-row aggregate (which exists even
    when the mode has no model), so the grid is built without any join.
    """
    one = model.filter(F.col("mode") == mode).agg(
        F.max("intercept_ms").alias("a"), F.max("slope_ms").alias("b"))
    grid = one.select("a", "b", F.explode(F.sequence(F.lit(1), F.lit(max_clients)))
                      .alias("n_clients"))
    servers = F.sequence(F.lit(1), F.lit(max_servers))
    fits = F.filter(servers, lambda s: F.col("a") + F.col("b") * F.col("n_clients") / s
                    <= F.lit(target_ms))
    best = F.get(fits, 0)
    return grid.select(
        F.col("n_clients").cast("int").alias("n_clients"),
        best.cast("int").alias("min_servers"),
        F.when(best.isNotNull(), F.col("a") + F.col("b") * F.col("n_clients") / best)
        .alias("predicted_latency_ms"))


def latency_anomalies(live: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Polls whose total latency departs from their step by a robust z-score.

    Median and MAD are exact per step; a step holds one value per 5 s poll,
    so each group is bounded by the step's duration.
    """
    v = live.filter(F.col("total_latency").isNotNull()).select(
        *STEP, "timestamp", "total_latency")
    w = Window.partitionBy(*STEP)
    v = v.withColumn("step_median", F.percentile(F.col("total_latency"), 0.5).over(w))
    v = v.withColumn("_dev", F.abs(F.col("total_latency") - F.col("step_median")))
    v = v.withColumn("_mad", F.percentile(F.col("_dev"), 0.5).over(w))
    z = (F.col("total_latency") - F.col("step_median")) / (F.lit(1.4826) * F.col("_mad"))
    return (v.filter(F.col("_mad") > 0).withColumn("robust_z", z)
            .filter(F.abs(F.col("robust_z")) > threshold)
            .select(*STEP, "timestamp", "total_latency", "step_median", "robust_z"))


def run_regressions(reps: DataFrame, z_threshold: float = 3.0) -> DataFrame:
    """Newest run of each sequence against all earlier runs of it.

    The newest run is the greatest run id (run ids carry their start time).
    Its latency is the mean of its repetition latencies; earlier runs give
    the mean and sample spread over their repetitions, each weighing
    equally. ``z_score`` is the newest latency's distance from that mean in
    spreads; ``regressed`` marks a slowdown beyond ``z_threshold``.
    """
    lat = reps.filter(F.col("avg_latency_ms").isNotNull())
    newest = lat.groupBy("sequence").agg(F.max("run_id").alias("newest_run"))
    tagged = lat.join(newest, "sequence")
    is_new = F.col("run_id") == F.col("newest_run")
    agg = tagged.groupBy("sequence", "newest_run").agg(
        F.avg(F.when(is_new, F.col("avg_latency_ms"))).alias("newest_latency_ms"),
        F.count_distinct(F.when(~is_new, F.col("run_id"))).alias("n_prior_runs"),
        F.count_if(~is_new).alias("n_prior_repetitions"),
        F.avg(F.when(~is_new, F.col("avg_latency_ms"))).alias("prior_mean_ms"),
        F.stddev_samp(F.when(~is_new, F.col("avg_latency_ms"))).alias("prior_std_ms"))
    z = F.when(F.col("prior_std_ms") > 0,
               (F.col("newest_latency_ms") - F.col("prior_mean_ms")) / F.col("prior_std_ms"))
    return (agg.withColumn("z_score", z)
            .withColumn("regressed", F.coalesce(F.col("z_score") > z_threshold, F.lit(False))))


def proxy_balance(pod_times: DataFrame, family: str = "envoy_http_downstream_rq_time") -> DataFrame:
    """How evenly the proxy pods under test serve, per run and evaluation time."""
    p = pod_times.filter((F.col("family") == family) & F.col("pod_ms").isNotNull())
    return (p.groupBy("run_id", "t")
            .agg(F.count("*").alias("n_pods"), F.min("pod_ms").alias("min_ms"),
                 F.max("pod_ms").alias("max_ms"), F.avg("pod_ms").alias("mean_ms"),
                 F.stddev_pop("pod_ms").alias("_sd"))
            .withColumn("cv", F.when(F.col("mean_ms") != 0, F.col("_sd") / F.col("mean_ms")))
            .drop("_sd"))


def warmup_duration(ended: DataFrame, release: DataFrame, ticks: DataFrame, latency: DataFrame,
                    band: float = 0.1, hold_s: float = 30.0) -> DataFrame:
    """Seconds from load start until each step's total latency settles.

    Latency has settled at the first poll from which it stays within ``band``
    of the step's steady state for ``hold_s``. The steady state is the median
    over the later half of the load. What is undefined is NULL.
    """
    hold = int(round(hold_s * MICROS))
    steps = ended.select(*STEP, "ended_at").join(release.select(*STEP, "released_at"), STEP, "left")
    start, end, at = micros("released_at"), micros("ended_at"), micros("t")
    points = (ticks.select(*STEP, "t").join(steps, STEP).join(latency.select("run_id", "t", "total_latency"), ["run_id", "t"])
              .filter(F.col("total_latency").isNotNull() & (F.col("t") >= F.col("released_at"))))
    step = Window.partitionBy(*STEP)
    steady = F.median(F.when(2 * (at - start) >= end - start, F.col("total_latency"))).over(step)
    off = F.abs(F.col("total_latency") - F.col("steady_latency")) > F.lit(band) * F.col("steady_latency")
    ahead = step.orderBy(at).rangeBetween(0, hold - 1)
    settled = (points.withColumn("steady_latency", steady)
               .withColumn("_off", F.max(off).over(ahead))
               .groupBy(*STEP).agg(F.first("steady_latency").alias("steady_latency"),
                                   F.min(F.when(~F.col("_off") & (at + hold <= end), F.col("t"))).alias("settled_at")))
    return (steps.join(settled, STEP, "left")
            .select(*STEP, "released_at", "steady_latency", "settled_at",
                    seconds_between("settled_at", "released_at").alias("warmup_s")))


def slo_breaches(live: DataFrame, threshold_ms: float = 50.0, every_s: float = 5.0) -> DataFrame:
    """Unbroken stretches of polls whose total latency exceeds the objective.

    Polls ``every_s`` apart belong together. Within a breach, a poll's time less
    its number of intervals is constant, which gives the stretch its key.
    """
    every = int(round(every_s * MICROS))
    above = live.filter(F.col("total_latency") > threshold_ms)
    number = F.row_number().over(Window.partitionBy(*STEP).orderBy("timestamp"))
    return (above.withColumn("_stretch", micros("timestamp") - number * F.lit(every))
            .groupBy(*STEP, "_stretch")
            .agg(F.min("timestamp").alias("started_at"), F.max("timestamp").alias("ended_at"),
                 F.count("*").alias("n_ticks"), F.max("total_latency").alias("peak_latency"),
                 F.avg("total_latency").alias("mean_latency"))
            .drop("_stretch"))


def autoscaling_benefit(profile: DataFrame, cost: DataFrame) -> DataFrame:
    """Per client load, the smallest fixed fleet as fast as the autoscaled one, and what scaling saves.

    ``profile`` has a row per step, ``cost`` its ``server_seconds`` and
    ``requests``. Costs are server seconds per thousand requests.
    """
    auto = F.col("mode") == "autoscaled"
    fixed = (F.col("mode") == "fixed") & (F.col("n_servers") >= 1)
    priced = F.col("server_seconds").isNotNull() & F.col("requests").isNotNull()
    requests = F.sum(F.when(priced, F.col("requests")))
    fleets = (profile.filter(F.col("n_clients").isNotNull() & F.col("avg_latency_ms").isNotNull() & (auto | fixed))
              .withColumn("servers", F.when(fixed, F.col("n_servers")))
              .join(cost.select(*STEP, "server_seconds", "requests"), STEP, "left")
              .groupBy("n_clients", "servers")
              .agg(F.count("*").alias("n_steps"), F.avg("avg_latency_ms").alias("latency"),
                   (F.try_divide(F.sum(F.when(priced, F.col("server_seconds"))), requests) * 1000).alias("cost")))
    scaled = F.col("servers").isNull()
    reached = F.max(F.when(scaled, F.col("latency"))).over(Window.partitionBy("n_clients"))
    fleet = F.struct("servers", "latency", "cost")
    loads = (fleets.withColumn("reached", reached).groupBy("n_clients")
             .agg(F.max(F.when(scaled, F.col("n_steps"))).alias("n_steps"),
                  F.max(F.when(scaled, F.col("latency"))).alias("autoscaled_latency_ms"),
                  F.max(F.when(scaled, F.col("cost"))).alias("autoscaled_cost"),
                  F.min(F.when(~scaled & (F.col("latency") <= F.col("reached")), fleet)).alias("match"))
             .filter(F.col("n_steps").isNotNull()))
    return loads.select("n_clients", "n_steps", "autoscaled_latency_ms", "autoscaled_cost",
                        F.col("match.servers").alias("match_servers"), F.col("match.latency").alias("match_latency_ms"),
                        F.col("match.cost").alias("match_cost"),
                        (1 - F.try_divide("autoscaled_cost", "match.cost")).alias("saving"))


def screen_steps(completion: DataFrame, figures: DataFrame, release: DataFrame, ticks: DataFrame,
                 signals: DataFrame, min_coverage: float = 0.9) -> DataFrame:
    """Whether each step's logs and telemetry are complete enough to compare it, and why not."""
    logs = figures.groupBy(*STEP).agg(F.count("avg_latency_us").alias("n_usable_logs"))
    covered = (ticks.select(*STEP, "t").join(release.select(*STEP, "released_at"), STEP)
               .filter(F.col("t") >= F.col("released_at"))
               .join(signals.select("run_id", "t", "total_latency", "gpu_util"), ["run_id", "t"], "left")
               .groupBy(*STEP).agg(F.count("*").alias("n_ticks"), F.count("total_latency").alias("n_latency_ticks"),
                                   F.count("gpu_util").alias("n_gpu_ticks")))
    counts = ["n_usable_logs", "n_ticks", "n_latency_ticks", "n_gpu_ticks"]
    enough = F.lit(min_coverage) * F.col("n_ticks")
    holds = {"not_succeeded": F.col("outcome") == "succeeded",
             "missing_logs": F.col("n_usable_logs") >= F.col("n_clients"),
             "latency_gaps": (F.col("n_ticks") > 0) & (F.col("n_latency_ticks") >= enough),
             "gpu_gaps": (F.col("n_ticks") > 0) & (F.col("n_gpu_ticks") >= enough)}
    reasons = F.array_compact(F.array(*(F.when(~F.coalesce(ok, F.lit(False)), reason) for reason, ok in holds.items())))
    return (completion.select(*STEP, "n_clients", "outcome").join(logs, STEP, "left").join(covered, STEP, "left")
            .fillna(0, counts).withColumn("reasons", reasons).withColumn("accepted", F.size("reasons") == 0))


def reconcile_requests(ended: DataFrame, reported: DataFrame, growth: DataFrame,
                       default_requests: int = 5000) -> DataFrame:
    """Requests planned, reported by the client pods and counted at the proxies, per step.

    ``reported`` has ``requests`` per pod, ``growth`` the increase of the proxies'
    request counters at each sample.
    """
    planned = F.col("n_clients").cast("bigint") * F.coalesce("request_count", F.lit(default_requests))
    pods = reported.groupBy(*STEP).agg(F.count("requests").alias("n_reporting"), F.sum("requests").alias("client_requests"))
    times = ended.select(*STEP, F.col("started_at").alias("_lo"), F.col("ended_at").alias("_hi"))
    counted = (interval_join(growth.select("run_id", "ts", "increase"), times, ["run_id"], "ts", "_lo", "_hi", False, True)
               .groupBy(*STEP).agg(F.sum("increase").alias("proxy_requests")))
    return (ended.select(*STEP, planned.alias("planned_requests")).join(pods, STEP, "left").join(counted, STEP, "left")
            .fillna(0, ["n_reporting"])
            .withColumn("proxy_ratio", F.try_divide("proxy_requests", "client_requests")))
