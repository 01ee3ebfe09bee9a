"""Time-series operators over scraped samples.

A series is ``(run_id, metric, labels)``. Evaluation times ``t`` are
epoch-aligned multiples of ``every`` and a sample belongs to every ``t`` with
``t - range < ts <= t`` (right-closed, as a range-vector selector).

Scale notes. ``metric_samples`` is the largest table and is shuffled once, by
series and hour-long chunk of time, so no task ever holds more than an hour of
one series, however long a run or hot a scrape target (the front proxy in
every run) is. De-duplication, previous-sample lookups and running sums work
inside those partitions; chunk edges are stitched through a summary with one
row per chunk. Per-window aggregation combines partially before its exchange,
so only about one row per series and evaluation time moves again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadlens.functions.columns import (MICROS, ceil_to_grid, label, label_key,
                                        labels_from_key, micros)


DOWNSTREAM = "envoy_http_downstream_rq_time"
UPSTREAM = "envoy_cluster_upstream_rq_time"
GPU_METRIC = "nv_gpu_utilization"


def _us(seconds: float) -> int:
    return int(round(seconds * MICROS))


def counter_family(metric: Column) -> Column:
    """Counter name without its ``_sum`` or ``_count`` suffix."""
    n = F.length(metric)
    return (F.when(metric.endswith("_sum"), metric.substr(F.lit(1), n - 4))
            .when(metric.endswith("_count"), metric.substr(F.lit(1), n - 6))
            .otherwise(metric))


def with_series_key(samples: DataFrame) -> DataFrame:
    return samples.withColumn("series_key", label_key("labels"))


CHUNK_S = 3600.0
# A sample with its labels takes kilobytes in a task that sorts and aggregates it, though few bytes in
# a shuffle. Partitions are therefore sized by rows.
SAMPLES_PER_TASK = 100_000


def tasks_for(samples: DataFrame) -> int:
    """How many tasks share the work on ``samples``; counting a stored table reads no column of it.

    At least two, so that small tables are dealt out by their keys as large ones are.
    """
    return max(2, 1 + samples.count() // SAMPLES_PER_TASK)


def dealt_by_time(rows: DataFrame, tasks: int | None) -> DataFrame:
    """``rows`` dealt to ``tasks`` tasks by run and ``t``; left as they are without a number.

    Signals have nearly as many rows as samples, each a few bytes in a shuffle but a hundred in an
    aggregation. All later steps per run and ``t`` stay in these partitions.
    """
    return rows if tasks is None else rows.repartition(tasks, "run_id", "t")


def dedupe_series_samples(samples: DataFrame, tasks: int, drop_nan: bool = False,
                          by_family: bool = False, chunk_s: float = CHUNK_S,
                          keep_null: bool = False, halo_s: float = 0.0,
                          tag: Column | None = None) -> DataFrame:
    """One sample per series and ts, the largest value winning; NULL values dropped.

    Rows are hash-partitioned by series and hour-long time chunk (``_chunk``),
    so no task holds more than one chunk of one series, however large a
    series grows; later per-series work stays inside those partitions and
    crosses chunk edges through small per-chunk summaries. ``tasks`` is the
    number of partitions, from :func:`tasks_for`. With
    ``by_family`` the counter family (the metric name without
    ``_sum``/``_count``) is a key and replaces the metric in the
    partitioning, so a sum counter and its count counter land together.

    With ``halo_s`` a sample within ``halo_s`` of the next chunk's start is
    also given to that chunk, so a trailing window of length ``halo_s`` that
    ends in a chunk finds all its samples in the chunk's own partition.

    ``tag`` (a column constant per series) is carried as ``_kind``.
    Consumers that split one shuffled frame into branches filter on
    ``_kind``: it is not a window partition key, so the filter stays above
    the shared exchange, while a filter on ``metric`` would be pushed into
    each branch's scan and the branches would no longer share it.
    """
    s = samples if keep_null else samples.filter(F.col("value").isNotNull())
    if drop_nan:
        s = s.filter(~F.isnan("value"))
    chunk_us = _us(chunk_s)
    s = with_series_key(s).select("run_id", "metric", "series_key", "ts", "value",
                                  *([tag.alias("_tag")] if tag is not None else []))
    s = (s.withColumn("family", counter_family(F.col("metric")) if by_family else F.col("metric"))
         .withColumn("_chunk", F.floor(micros("ts") / F.lit(chunk_us)).cast("bigint")))
    if halo_s > 0:
        if halo_s > chunk_s:
            raise ValueError("halo_s must not exceed chunk_s")
        next_start = (F.col("_chunk") + 1) * F.lit(chunk_us)
        in_halo = micros("ts") > next_start - F.lit(_us(halo_s))
        s = s.withColumn("_chunk", F.explode(
            F.when(in_halo, F.array(F.col("_chunk"), F.col("_chunk") + 1))
            .otherwise(F.array(F.col("_chunk")))))
    # De-duplicate with a window partitioned by (series, chunk). Within a timestamp the
    # largest value sorts first (NaN counts as largest) and is kept.
    keys = ["run_id", "family", "series_key", "_chunk"]
    s = s.repartition(tasks, *keys)
    order = Window.partitionBy(*keys).orderBy("metric", "ts", F.col("value").desc_nulls_last())
    same = ((F.lag("ts").over(order) == F.col("ts"))
            & (F.lag("metric").over(order) == F.col("metric")))
    s = s.withColumn("_repeat", F.coalesce(same, F.lit(False)))
    cols = ["run_id", "family", "metric", "series_key", "_chunk", "ts", "value"]
    if tag is not None:
        cols.append(F.col("_tag").alias("_kind"))
    return s.filter(~F.col("_repeat")).select(*cols)


SERIES_KEYS = ["run_id", "family", "metric", "series_key"]


def consecutive_samples(df: DataFrame, cols: list[str]) -> DataFrame:
    """Each sample that has a predecessor in its series, with ``prev_ts`` and ``prev_<c>``.

    ``df`` comes from :func:`dedupe_series_samples`. Pairs inside a chunk come
    from a window; those across chunks from a summary with one row per chunk,
    its first and last sample.
    """
    chunk = SERIES_KEYS + ["_chunk"]
    names = ["ts"] + cols
    sample = F.struct(*names)

    def pairs(rows: DataFrame) -> DataFrame:
        return rows.filter(F.col("_prev").isNotNull()).select(
            *SERIES_KEYS, *(F.col("_now." + c).alias(c) for c in names),
            *(F.col("_prev." + c).alias("prev_" + c) for c in names))

    local = Window.partitionBy(*chunk).orderBy("metric", "ts")
    inside = df.select(*SERIES_KEYS, sample.alias("_now"), F.lag(sample).over(local).alias("_prev"))
    ends = df.groupBy(*chunk).agg(F.min_by(sample, "ts").alias("_now"), F.max_by(sample, "ts").alias("_last"))
    series = Window.partitionBy(*SERIES_KEYS).orderBy("_chunk")
    across = ends.select(*SERIES_KEYS, "_now", F.lag("_last").over(series).alias("_prev"))
    return pairs(inside).unionByName(pairs(across))


def _reset_delta(prev: Column, value: Column) -> Column:
    """Growth from ``prev`` to ``value``: the difference, or ``value`` after a drop.

    0 without a previous sample or when either is NaN (NaN windows are
    marked separately). To or from an infinite sample it is not finite.
    """
    return (F.when(prev.isNull() | F.isnan(value) | F.isnan(prev), F.lit(0.0))
            .when(value < prev, value)
            .otherwise(value - prev))


def _owned(ticks: DataFrame, chunk_us: int) -> DataFrame:
    """Keep each evaluation time only in the chunk that contains it."""
    return ticks.filter(F.floor(F.col("t_us") / F.lit(chunk_us)).cast("bigint") == F.col("_chunk"))


def explode_to_ticks(df: DataFrame, ts_col: str = "ts", range_s: float = 30.0,
                     every_s: float = 5.0) -> DataFrame:
    """Repeat each row once per evaluation time whose window holds it.

    Adds ``t_us``: the ``range / every`` grid points in ``[ts, ts + range)``.
    """
    every, rng = _us(every_s), _us(range_s)
    first = ceil_to_grid(ts_col, every)
    n = -(-rng // every)
    offsets = F.sequence(F.lit(0), F.lit(n - 1))
    return (df.withColumn("_first_t", first)
            .withColumn("_k", F.explode(offsets))
            .withColumn("t_us", F.col("_first_t") + F.col("_k") * F.lit(every))
            .filter(F.col("t_us") < micros(ts_col) + F.lit(rng))
            .drop("_first_t", "_k"))


def counter_increase(samples: DataFrame, range_s: float = 30.0, every_s: float = 5.0,
                     counters: Column | None = None, chunk_s: float = CHUNK_S,
                     deduped: DataFrame | None = None) -> DataFrame:
    """Reset-aware growth of each counter series over the trailing range.

    ``raw_increase`` sums, over consecutive sample pairs in the window, the
    difference, or the new value where the counter dropped (a reset).
    ``increase`` extrapolates it to the window edges. A NaN sample in the
    window makes both NaN; fewer than two samples give no row. ``deduped``
    may carry samples already prepared by :func:`shared_windows` (whose
    range and chunk must match); its counters are used.

    The pairwise sum over a window equals the difference of a running sum
    of the pair deltas between the window's last and first samples, so each
    window reduces to ``min_by``/``max_by`` aggregates. Running sums restart
    in every chunk partition, which is exact: a window only differences sums
    of samples inside it, and its chunk holds them all (with the halo).
    Deltas that are not finite stay out of the running sum, which they would
    spoil for good, and are added to the windows that hold both their samples.
    """
    if counters is None:
        counters = F.col("metric").endswith("_sum") | F.col("metric").endswith("_count")
    chunk_us = _us(chunk_s)
    if deduped is not None:
        # Samples already shuffled by :func:`shared_windows`: keep the counters.
        s = deduped.filter(F.col("_kind") == "counter")
    else:
        s = dedupe_series_samples(samples.filter(counters), tasks_for(samples), by_family=True, chunk_s=chunk_s,
                                  halo_s=range_s)
    local = Window.partitionBy(*SERIES_KEYS, "_chunk").orderBy("ts")
    s = s.withColumn("_delta", _reset_delta(F.lag("value").over(local), F.col("value")))
    finite = F.abs("_delta") < F.lit(float("inf"))
    s = s.withColumn("_cum", F.sum(F.when(finite, F.col("_delta")).otherwise(0.0)).over(
        local.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    s = s.withColumn("_jump", F.when(~finite, F.struct(micros(F.lag("ts").over(local)).alias("since"),
                                                       F.col("_delta").alias("by"))))
    s = s.withColumn("_ts_us", micros("ts"))
    ticks = _owned(explode_to_ticks(s, range_s=range_s, every_s=every_s), chunk_us)
    agg = (ticks.groupBy(*SERIES_KEYS, "_chunk", "t_us")
           .agg(F.count("*").alias("n_samples"),
                F.min("_ts_us").alias("first_us"),
                F.max("_ts_us").alias("last_us"),
                F.min_by("value", "_ts_us").alias("first_value"),
                F.min_by("_cum", "_ts_us").alias("first_cum"),
                F.max_by("_cum", "_ts_us").alias("last_cum"),
                F.sum(F.when(F.col("_jump.since") > F.col("t_us") - F.lit(_us(range_s)), F.col("_jump.by")))
                .alias("jumps"),
                F.count_if(F.isnan("value")).alias("n_nan"))
           .filter(F.col("n_samples") >= 2))
    return _extrapolate(agg, _us(range_s))


def with_extrapolated(df: DataFrame, name: str, raw: Column, n_samples: Column, first_us: Column, last_us: Column,
                      first_value: Column, t_us: Column, range_us: int) -> DataFrame:
    """Adds a counter's growth over the window ``(t - range, t]``, from the growth ``raw`` between its samples.

    A window edge farther from the samples than their usual gap counts as half a
    gap away, and a counter is not followed back beyond zero.
    """
    span, gap, head, tail, cap = (F.col(c) for c in ("_span", "_gap", "_head", "_tail", "_cap"))
    second = F.lit(float(MICROS))
    return (df.withColumns({"_raw": raw, "_span": (last_us - first_us) / second,
                            "_head": (first_us - (t_us - F.lit(range_us))) / second, "_tail": (t_us - last_us) / second})
            .withColumns({"_gap": F.try_divide(span, n_samples - 1), "_cap": F.try_divide(span * first_value, F.col("_raw"))})
            .withColumns({c: F.when(F.col(c) >= gap * 1.1, gap / 2).otherwise(F.col(c)) for c in ("_head", "_tail")})
            .withColumn("_head", F.when((F.col("_raw") > 0) & (cap < head), cap).otherwise(head))
            .withColumn(name, F.try_divide(F.col("_raw") * (span + head + tail), span))
            .drop("_raw", "_span", "_gap", "_head", "_tail", "_cap"))


def _extrapolate(agg: DataFrame, range_us: int) -> DataFrame:
    raw = (F.when(F.col("n_nan") > 0, F.lit(float("nan")))
           .otherwise(F.col("last_cum") - F.col("first_cum") + F.coalesce("jumps", F.lit(0.0))))
    out = with_extrapolated(agg.withColumn("raw_increase", raw), "increase", F.col("raw_increase"), F.col("n_samples"),
                            F.col("first_us"), F.col("last_us"), F.col("first_value"), F.col("t_us"), range_us)
    return out.select("run_id", "family", "metric", "series_key", "_chunk",
                      labels_from_key("series_key").alias("labels"),
                      F.timestamp_micros("t_us").alias("t"), "n_samples", "raw_increase", "increase")


def counter_increase_table(samples: DataFrame, range_s: float = 30.0,
                           every_s: float = 5.0) -> DataFrame:
    """Public shape of :func:`counter_increase`."""
    return counter_increase(samples, range_s, every_s).select(
        "run_id", "metric", "labels", "t", "n_samples", "raw_increase", "increase")


def request_time_ratio(samples: DataFrame, families=(DOWNSTREAM, UPSTREAM),
                       range_s: float = 30.0, every_s: float = 5.0,
                       label_filter: Column | None = None,
                       deduped: DataFrame | None = None) -> DataFrame:
    """Mean request time per proxy series: increase(sum) / increase(count).

    The sum and count counters of one family and label set are matched at
    each ``t``; a counter without its partner gives no row. A zero count
    increase or a NaN input leaves the ratio undefined (NULL).
    """
    names = [f"{f}_{k}" for f in families for k in ("sum", "count")]
    wanted = F.col("metric").isin(names)
    if label_filter is not None and deduped is None:
        wanted = wanted & label_filter
    inc = counter_increase(samples, range_s, every_s, counters=wanted, deduped=deduped)
    is_sum = F.col("metric").endswith("_sum")
    paired = (inc.groupBy("run_id", "family", "series_key", "_chunk", "t")
              .agg(F.count_if(is_sum).alias("_n_sum"),
                   F.count_if(~is_sum).alias("_n_count"),
                   F.max(F.when(is_sum, F.col("increase"))).alias("_sum"),
                   F.max(F.when(~is_sum, F.col("increase"))).alias("_count"))
              .filter((F.col("_n_sum") > 0) & (F.col("_n_count") > 0))
              .withColumn("labels", labels_from_key("series_key")))
    undefined = (F.isnan("_sum") | F.isnan("_count") | (F.col("_count") == 0))
    return paired.select("run_id", "family", "labels", "series_key", "t",
                         F.when(undefined, None).otherwise(F.col("_sum") / F.col("_count"))
                         .alias("mean_ms"))


def proxy_filter(release: str = "infer-fleet", prefix: str = "ingress_grpc") -> Column:
    """Series under test: the release, and the client listener on downstream series."""
    on_release = label("labels", "release") == F.lit(release)
    listener = label("labels", "envoy_http_conn_manager_prefix") == F.lit(prefix)
    return on_release & (F.col("metric").startswith(UPSTREAM) | listener)


def pod_request_time(samples: DataFrame, release: str = "infer-fleet",
                     prefix: str = "ingress_grpc", range_s: float = 30.0,
                     every_s: float = 5.0, deduped: DataFrame | None = None,
                     tasks: int | None = None) -> DataFrame:
    """Per proxy pod and ``t``: summed mean request time of its series under test.

    One undefined series makes the whole pod undefined. The label filter is
    applied to the samples, before any window is built. With ``tasks`` (from
    :func:`tasks_for`) the result is dealt out by :func:`dealt_by_time`.
    """
    ratio = request_time_ratio(samples, range_s=range_s, every_s=every_s,
                               label_filter=proxy_filter(release, prefix), deduped=deduped)
    pod = F.coalesce(label("labels", "pod"), F.lit(""))
    return (dealt_by_time(ratio.select("run_id", "family", pod.alias("pod"), "t", "mean_ms"), tasks)
            .groupBy("run_id", "family", "pod", "t")
            .agg(F.count("*").alias("n_series"),
                 F.when(F.count("mean_ms") == F.count("*"), F.sum("mean_ms")).alias("pod_ms")))


def total_latency_signal(pod_times: DataFrame) -> DataFrame:
    """Sum over proxy pods of the downstream mean request time (ms)."""
    down = pod_times.filter(F.col("family") == DOWNSTREAM)
    keep = F.col("pod_ms").isNotNull() & (F.col("pod_ms") != 0)
    return (down.groupBy("run_id", "t")
            .agg(F.count_if(keep).alias("n_pods"),
                 F.sum(F.when(keep, F.col("pod_ms"))).alias("total_latency")))


def proxy_overhead(pod_times: DataFrame) -> DataFrame:
    """Per pod, downstream minus upstream time, summed over pods (ms)."""
    is_down = F.col("family") == DOWNSTREAM
    is_up = F.col("family") == UPSTREAM
    per_pod = (pod_times.groupBy("run_id", "t", "pod")
               .agg(F.count_if(is_down).alias("_nd"), F.count_if(is_up).alias("_nu"),
                    F.max(F.when(is_down, F.col("pod_ms"))).alias("_d"),
                    F.max(F.when(is_up, F.col("pod_ms"))).alias("_u"))
               .filter((F.col("_nd") > 0) & (F.col("_nu") > 0))
               .withColumn("diff", F.col("_d") - F.col("_u")))
    keep = F.col("diff").isNotNull() & (F.col("diff") != 0)
    return (per_pod.groupBy("run_id", "t")
            .agg(F.count_if(keep).alias("n_pods"),
                 F.sum(F.when(keep, F.col("diff"))).alias("envoy_overhead")))


def gauge_avg_over_time(samples: DataFrame, metric: str = GPU_METRIC, range_s: float = 30.0,
                        every_s: float = 5.0, deduped: DataFrame | None = None) -> DataFrame:
    """Plain mean of each gauge series over the trailing range at every ``t``."""
    if deduped is not None:
        s = deduped.filter(F.col("_kind") == "gauge")
    else:
        s = dedupe_series_samples(samples.filter(F.col("metric") == metric), tasks_for(samples), halo_s=range_s)
    ticks = _owned(explode_to_ticks(s, range_s=range_s, every_s=every_s), _us(CHUNK_S))
    return (ticks.groupBy(*SERIES_KEYS, "_chunk", "t_us")
            .agg(F.count("*").alias("n_samples"), F.avg("value").alias("avg_value"))
            .select("run_id", "metric", "series_key",
                    labels_from_key("series_key").alias("labels"),
                    F.timestamp_micros("t_us").alias("t"), "n_samples", "avg_value"))


def gpu_by_label(gauge_avgs: DataFrame, key: str = "gpu", tasks: int | None = None) -> DataFrame:
    """Mean windowed utilization per value of the ``gpu`` label (NaN spreads).

    With ``tasks`` (from :func:`tasks_for`) the result is dealt out by :func:`dealt_by_time`.
    """
    value = F.coalesce(label("labels", key), F.lit("")).alias(key)
    return (dealt_by_time(gauge_avgs.select("run_id", value, "t", "avg_value"), tasks)
            .groupBy("run_id", key, "t")
            .agg(F.count("*").alias("n_series"), F.avg("avg_value").alias("gpu_value")))


def gpu_utilization(by_label: DataFrame) -> DataFrame:
    """Fleet utilization: mean over GPU groups, idle (0) and NaN groups left out."""
    keep = ~F.isnan("gpu_value") & (F.col("gpu_value") != 0)
    return (by_label.groupBy("run_id", "t")
            .agg(F.count_if(keep).alias("n_groups"),
                 F.avg(F.when(keep, F.col("gpu_value"))).alias("gpu_util")))


def shared_windows(samples: DataFrame, release: str = "infer-fleet",
                   prefix: str = "ingress_grpc", gpu_metric: str = GPU_METRIC,
                   range_s: float = 30.0, tasks: int | None = None) -> DataFrame:
    """The samples every live signal needs, scanned and shuffled once.

    Proxy counters of the release under test and the GPU gauge are filtered
    in the scan, then de-duplicated and partitioned by series and hour chunk
    with a trailing halo; :func:`pod_request_time` and
    :func:`gauge_avg_over_time` take the result as ``deduped`` and split it
    after the exchange. ``tasks`` is counted by :func:`tasks_for` unless given.
    """
    names = [f"{f}_{k}" for f in (DOWNSTREAM, UPSTREAM) for k in ("sum", "count")]
    proxy = F.col("metric").isin(names) & proxy_filter(release, prefix)
    # The metric list alone is pushed into the scan (the label test cannot be).
    wanted = F.col("metric").isin(names + [gpu_metric]) & (proxy | (F.col("metric") == gpu_metric))
    # Joins on the signals ask for run and time. Asked for here, they are asked for in every
    # branch, which keeps the branches alike wherever a join is narrowed to one side.
    wanted = wanted & F.col("run_id").isNotNull() & F.col("ts").isNotNull()
    kind = F.when(F.col("metric") == gpu_metric, F.lit("gauge")).otherwise(F.lit("counter"))
    return dedupe_series_samples(samples.filter(wanted), tasks or tasks_for(samples), by_family=True, halo_s=range_s,
                                 tag=kind)


def proxy_signals(pod_times: DataFrame) -> DataFrame:
    """Total latency and proxy overhead per (run_id, t) in one aggregation.

    Same results as :func:`total_latency_signal` and :func:`proxy_overhead`,
    but both come from one pass over the per-pod rows, so the proxy counters
    are windowed once. ``total_latency`` rows exist where a downstream pod
    row exists, ``envoy_overhead`` rows where a pod has both families; the
    flags ``has_total`` and ``has_overhead`` say which.
    """
    is_down = F.col("family") == DOWNSTREAM
    is_up = F.col("family") == UPSTREAM
    per_pod = (pod_times.groupBy("run_id", "t", "pod")
               .agg(F.count_if(is_down).alias("_nd"), F.count_if(is_up).alias("_nu"),
                    F.max(F.when(is_down, F.col("pod_ms"))).alias("_d"),
                    F.max(F.when(is_up, F.col("pod_ms"))).alias("_u")))
    down_ok = (F.col("_nd") > 0) & F.col("_d").isNotNull() & (F.col("_d") != 0)
    both = (F.col("_nd") > 0) & (F.col("_nu") > 0)
    diff = F.col("_d") - F.col("_u")
    diff_ok = both & diff.isNotNull() & (diff != 0)
    return (per_pod.groupBy("run_id", "t")
            .agg(F.max(F.col("_nd") > 0).alias("has_total"),
                 F.count_if(down_ok).alias("n_total_pods"),
                 F.sum(F.when(down_ok, F.col("_d"))).alias("total_latency"),
                 F.max(both).alias("has_overhead"),
                 F.count_if(diff_ok).alias("n_overhead_pods"),
                 F.sum(F.when(diff_ok, diff)).alias("envoy_overhead")))


def live_signals(pod_times: DataFrame, gpu: DataFrame) -> DataFrame:
    """Total latency, proxy overhead and GPU utilization per (run_id, t).

    One row per (run_id, t) where any of the three has a row.
    """
    proxy = (proxy_signals(pod_times).filter(F.col("has_total") | F.col("has_overhead"))
             .select("run_id", "t", "total_latency", "envoy_overhead"))
    return (proxy.join(gpu.select("run_id", "t", "gpu_util"), ["run_id", "t"], "full")
            .select("run_id", "t", "total_latency", "envoy_overhead", "gpu_util"))


def curate_samples(samples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split samples into a curated table and a quarantine of unusable values.

    Curated: one row per (run_id, metric, labels, ts) among rows with a usable
    value, the largest value winning, then the smallest instance.
    Quarantine: rows whose value is NULL or NaN, unchanged.
    """
    usable = F.col("value").isNotNull() & ~F.isnan("value")
    good = (with_series_key(samples.filter(usable))
            .withColumn("_chunk", F.floor(micros("ts") / F.lit(_us(CHUNK_S))).cast("bigint")))
    # Repeats are rare, so a sort-based pass beats a partial hash aggregation
    # over nearly unique keys; partitions are (series, hour) like the other
    # series operators, so a hot series spreads over many tasks.
    order = Window.partitionBy("run_id", "metric", "series_key", "_chunk").orderBy(
        "ts", F.col("value").desc(), "instance")
    repeat = F.coalesce(F.lag("ts").over(order) == F.col("ts"), F.lit(False))
    curated = (good.withColumn("_repeat", repeat).filter(~F.col("_repeat"))
               .select("run_id", "metric", "instance", "labels", "ts", "value"))
    quarantine = samples.filter(F.col("value").isNull() | F.isnan("value"))
    return curated, quarantine


def counter_resets(samples: DataFrame, chunk_s: float = CHUNK_S) -> DataFrame:
    """Every drop of a cumulative counter, with the sample before it."""
    counters = F.col("metric").endswith("_sum") | F.col("metric").endswith("_count")
    s = consecutive_samples(dedupe_series_samples(samples.filter(counters), tasks_for(samples), drop_nan=True,
                                                  chunk_s=chunk_s), ["value"])
    return (s.filter(F.col("value") < F.col("prev_value"))
            .select("run_id", "metric", labels_from_key("series_key").alias("labels"), "ts",
                    "prev_ts", "prev_value", "value"))


def scrape_gaps(samples: DataFrame, max_gap_s: float = 30.0) -> DataFrame:
    """Stretches longer than ``max_gap_s`` between consecutive scrapes of a series."""
    s = consecutive_samples(dedupe_series_samples(samples, tasks_for(samples), keep_null=True), [])
    gap_s = (micros("ts") - micros("prev_ts")) / F.lit(float(MICROS))
    return (s.withColumn("gap_s", gap_s)
            .filter(F.col("gap_s") > F.lit(float(max_gap_s)))
            .select("run_id", "metric", labels_from_key("series_key").alias("labels"),
                    F.col("prev_ts").alias("gap_start"), F.col("ts").alias("gap_end"), "gap_s"))


def counter_health(samples: DataFrame, max_gap_s: float = 30.0) -> DataFrame:
    """Samples, NaN samples, resets and scrape gaps per counter series and UTC hour.

    Resets and gaps are found along whole series and count in the hour of the
    reset and of the gap's start. Samples are shuffled once, by series and hour; what happens
    between hours follows from each hour's first and last samples.
    """
    hour = ["run_id", "metric", "series_key", "_chunk"]
    counters = (with_series_key(samples.filter(F.col("metric").endswith("_sum") | F.col("metric").endswith("_count")))
                .withColumn("_chunk", F.floor(micros("ts") / F.lit(_us(CHUNK_S))).cast("bigint"))
                .select(*hour, "ts", "value").repartition(*hour))
    is_nan = F.coalesce(F.isnan("value"), F.lit(False))
    scraped = counters.groupBy(*hour, "ts").agg(F.max(is_nan.cast("int")).alias("nan"),
                                                F.max(F.when(~is_nan, F.col("value"))).alias("value"))
    inside = Window.partitionBy(*hour).orderBy("ts")
    before = F.last("value", ignorenulls=True).over(inside.rowsBetween(Window.unboundedPreceding, -1))

    def gap(since: Column, until: Column) -> Column:
        seconds = (micros(until) - micros(since)) / F.lit(float(MICROS))
        return F.when(seconds > F.lit(max_gap_s), seconds)

    def is_reset(previous: Column, value: Column) -> Column:
        return F.coalesce((value < previous).cast("int"), F.lit(0))

    valued = F.when(F.col("value").isNotNull(), F.col("ts"))
    hours = (scraped.withColumns({"_gap": gap(F.lag("ts").over(inside), F.col("ts")), "_reset": is_reset(before, F.col("value"))})
             .groupBy(*hour)
             .agg(F.count("*").alias("n_samples"), F.sum("nan").alias("n_nan"), F.sum("_reset").alias("_resets"),
                  F.count("_gap").alias("_gaps"), F.coalesce(F.sum("_gap"), F.lit(0.0)).alias("_gap_s"),
                  F.min("ts").alias("_from"), F.max("ts").alias("_to"),
                  F.min_by("value", valued).alias("_first"), F.max_by("value", valued).alias("_last")))
    series = Window.partitionBy("run_id", "metric", "series_key").orderBy("_chunk")
    earlier = F.last("_last", ignorenulls=True).over(series.rowsBetween(Window.unboundedPreceding, -1))
    return (hours.withColumns({"_next_gap": gap(F.col("_to"), F.lead("_from").over(series)),
                               "_first_reset": is_reset(earlier, F.col("_first"))})
            .select("run_id", "metric", labels_from_key("series_key").alias("labels"),
                    F.timestamp_micros(F.col("_chunk") * F.lit(_us(CHUNK_S))).alias("hour"), "n_samples", "n_nan",
                    (F.col("_resets") + F.col("_first_reset")).alias("n_resets"),
                    (F.col("_gaps") + F.col("_next_gap").isNotNull().cast("int")).alias("n_gaps"),
                    (F.col("_gap_s") + F.coalesce("_next_gap", F.lit(0.0))).alias("gap_s")))


def approx_distinct_series(samples: DataFrame, lg_size: int = 14) -> DataFrame:
    """Estimates of distinct series and distinct pods per run.

    One HyperLogLog sketch of 2 ** ``lg_size`` buckets per run and estimate
    (about 1% error); it counts the first few hundred values almost exactly.
    """
    def distinct(value):
        return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(value, lg_size)), F.lit(0)).cast("double")

    series_hash = F.xxhash64(F.col("metric"), label_key("labels"))
    return samples.groupBy("run_id").agg(distinct(series_hash).alias("approx_series"),
                                         distinct(label("labels", "pod")).alias("approx_pods"))


def downsample_samples(samples: DataFrame, every_s: float = 300.0) -> DataFrame:
    """One point per series and interval: count, extremes, mean, last value and counter growth.

    Samples are shuffled once, by series and interval. Growth between intervals
    follows from the points alone, so a counter's increases add up to its whole
    growth, resets included.
    """
    usable = samples.filter(F.abs("value") < F.lit(float("inf")))
    s = dedupe_series_samples(usable, tasks_for(samples), drop_nan=True, chunk_s=every_s)
    inside = Window.partitionBy(*SERIES_KEYS, "_chunk").orderBy("metric", "ts")
    points = (s.withColumn("_delta", _reset_delta(F.lag("value").over(inside), F.col("value")))
              .groupBy(*SERIES_KEYS, "_chunk")
              .agg(F.count("*").alias("n_samples"), F.min("value").alias("min_value"), F.max("value").alias("max_value"),
                   F.avg("value").alias("avg_value"), F.min_by("value", "ts").alias("_first"),
                   F.max_by("value", "ts").alias("last_value"), F.sum("_delta").alias("_growth")))
    before = F.lag("last_value").over(Window.partitionBy(*SERIES_KEYS).orderBy("_chunk"))
    is_counter = F.col("metric").endswith("_sum") | F.col("metric").endswith("_count")
    return (points.withColumn("_growth", F.col("_growth") + _reset_delta(before, F.col("_first")))
            .select("run_id", "metric", labels_from_key("series_key").alias("labels"),
                    F.timestamp_micros(F.col("_chunk") * F.lit(_us(every_s))).alias("start"), "n_samples",
                    "min_value", "max_value", "avg_value", "last_value",
                    F.when(is_counter, F.col("_growth")).alias("increase")))


def counter_growth(samples: DataFrame) -> DataFrame:
    """``increase`` of each counter sample over the one before it in its series, resets included."""
    s = consecutive_samples(dedupe_series_samples(samples, tasks_for(samples), drop_nan=True), ["value"])
    return s.select("run_id", "metric", "series_key", "ts", _reset_delta(F.col("prev_value"), F.col("value")).alias("increase"))
