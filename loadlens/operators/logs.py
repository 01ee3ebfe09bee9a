"""Client logs: parse load-generator figures and build the results table.

Parsing is a projection of 13 ``regexp_extract`` calls evaluated on the
executors inside the scan stage; only the narrow parsed figures are shuffled
when the latest collection of each pod is chosen, never the log text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadlens.functions.columns import FIGURE_COLUMNS, LOG_FIGURES, figure_regex
from loadlens.operators.steps import STEP

POD = STEP + ["pod_name"]
STAT_COLUMNS = ["envoy_overhead_avg", "envoy_overhead_std", "gpu_util_avg", "gpu_util_std"]
RESULT_COLUMNS = (POD + ["n_clients", "mode", "n_servers"] + FIGURE_COLUMNS + STAT_COLUMNS)


def parse_log_figures(logs: DataFrame, text: str = "log_text",
                      keep_matches: bool = False) -> DataFrame:
    """Adds one column per figure: the first match in the log, typed.

    No match, NULL text or an unparsable number (``1.2.3``) gives NULL. With
    ``keep_matches`` the raw matched text of each figure is kept as
    ``<figure>_text`` so callers can tell "absent" from "unparsable".
    """
    cols = []
    for name, lab, number, unit, type_ in LOG_FIGURES:
        raw = F.regexp_extract(F.col(text), figure_regex(lab, number, unit), 1)
        cols.append(raw.try_cast(type_).alias(name))
        if keep_matches:
            cols.append(F.when(F.col(text).isNotNull() & (raw != ""), raw).alias(name + "_text"))
    return logs.select("*", *cols)


def latest_collection(parsed: DataFrame, keep: list[str]) -> DataFrame:
    """Per step and pod, the columns ``keep`` of the latest collected log.

    Records delivered twice share ``log_id`` and are identical, so ties on
    ``collected_at`` resolve by ``log_id`` without changing the answer.
    """
    order = F.struct("collected_at", "log_id")
    best = F.max_by(F.struct(*keep), order).alias("_best")
    return parsed.groupBy(*POD).agg(best).select(*POD, *[F.col("_best." + c).alias(c) for c in keep])


def client_results(logs: DataFrame) -> DataFrame:
    """Parsed figures of the latest log of each pod and step."""
    parsed = parse_log_figures(logs.select(*POD, "log_id", "collected_at", "log_text"))
    return latest_collection(parsed, FIGURE_COLUMNS)


def logs_to_results(logs: DataFrame, plan_steps: DataFrame,
                    stats: DataFrame | None = None) -> DataFrame:
    """The results table: figures, step configuration and step statistics.

    ``plan_steps`` is :func:`loadlens.operators.steps.plan_step_lookup`;
    ``stats`` is step statistics keyed by step (NULL columns when omitted).
    """
    res = client_results(logs)
    cfg = plan_steps.select("run_id", "sequence", "step_idx", "n_clients", "mode", "n_servers")
    out = res.join(cfg, ["run_id", "sequence", "step_idx"], "left")
    if stats is not None:
        out = out.join(stats.select(*STEP, *STAT_COLUMNS), STEP, "left")
    else:
        for c in STAT_COLUMNS:
            out = out.withColumn(c, F.lit(None).cast("double"))
    return out.select(*RESULT_COLUMNS)


def classify_logs(logs: DataFrame) -> DataFrame:
    """``logs`` with ``status``, whether each is usable or why not, and ``n_figures``."""
    parsed = parse_log_figures(logs, keep_matches=True)
    n_fig = sum((F.col(c).isNotNull().cast("int") for c in FIGURE_COLUMNS), F.lit(0))
    bad_number = F.lit(False)
    for c in FIGURE_COLUMNS:
        bad_number = bad_number | (F.col(c + "_text").isNotNull() & F.col(c).isNull())
    has_error = F.coalesce(F.col("log_text").rlike(r"(?m)^error:"), F.lit(False))
    status = (F.when(F.col("log_text").isNull(), "null_text")
              .when(~F.col("log_text").rlike(r"\S"), "empty")
              .when(bad_number, "bad_number")
              .when((F.col("n_figures") == 0) & has_error, "error_only")
              .when(F.col("n_figures") == 0, "no_figures")
              .when(F.col("n_figures") < len(FIGURE_COLUMNS), "partial")
              .otherwise("ok"))
    return (parsed.withColumn("n_figures", n_fig.cast("int"))
            .select(*logs.columns, status.alias("status"), "n_figures"))


def validate_client_logs(logs: DataFrame) -> DataFrame:
    """Classify each collected log as usable or not, and why.

    Texts are parsed where they are read; only the verdicts are compared to
    drop logs delivered twice.
    """
    return (classify_logs(logs).select("log_id", "run_id", "pod_name", "status", "n_figures")
            .dropDuplicates(["log_id"]))


def error_log_pods(logs: DataFrame) -> DataFrame:
    """Per step and pod: whether its latest log has a line starting ``error:``."""
    flagged = logs.select(*POD, "log_id", "collected_at",
                          F.coalesce(F.col("log_text").rlike(r"(?m)^error:"), F.lit(False))
                          .alias("has_error"))
    return latest_collection(flagged, ["has_error"])


def reported_requests(logs: DataFrame) -> DataFrame:
    """Requests that each pod's latest log says it sent; NULL if it does not say."""
    count = F.regexp_extract("log_text", r"Request count:\s+(\d+)", 1).try_cast("bigint")
    return latest_collection(logs.select(*POD, "log_id", "collected_at", count.alias("requests")), ["requests"])


def log_patterns(logs: DataFrame) -> DataFrame:
    """Lines of each pod's latest log by pattern and run: the lines with ``#`` for every number.

    Lines are counted per pod before anything else, so that only patterns move.
    """
    latest = latest_collection(logs, ["log_text"])
    pods = logs.select(*POD).distinct().groupBy("run_id").agg(F.count("*").alias("_pods"))
    line = F.explode(F.transform(F.split("log_text", "\n"), lambda text: F.btrim(text, F.lit(" \t\r"))))
    per_pod = (latest.select(*POD, line.alias("example")).filter("example <> ''")
               .withColumn("pattern", F.regexp_replace("example", "[0-9]+", "#"))
               .groupBy(*POD, "pattern").agg(F.count("*").alias("n"), F.min("example").alias("example")))
    return (per_pod.groupBy("run_id", "pattern")
            .agg(F.sum("n").alias("n_lines"), F.count("*").alias("n_pods"), F.min("example").alias("example"))
            .join(pods, "run_id")
            .select("run_id", "pattern", "n_lines", "n_pods", (F.col("n_pods") / F.col("_pods")).alias("pod_share"), "example"))
