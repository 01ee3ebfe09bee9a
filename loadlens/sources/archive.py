"""Archived result files: CSV text kept one row per line.

Older runs survive only as the CSV files the load-test harness wrote:
``.../<run_id>/<sequence>/results_rep<N>.csv`` and
``.../<run_id>/<sequence>/live_metrics_rep<N>.csv``. Lines are parsed by
position, independently of each other, so the import is a single map-side
projection; run, sequence and repetition come from the path.

Results files carry a 21-name header over 22 fields per row (the repetition
was appended without a header name); reading by position keeps every field
under its real name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadlens.functions.columns import to_integer_value
from loadlens.sources.files import list_files, numbered_lines

# Results file fields 1 to 21, in file order, with their types.
RESULT_FIELDS = [
    ("n_clients", "int"), ("pod_name", "string"), ("batch_size", "bigint"),
    ("throughput_ips", "double"), ("avg_latency_us", "bigint"), ("p50_latency_us", "bigint"),
    ("p90_latency_us", "bigint"), ("p95_latency_us", "bigint"), ("p99_latency_us", "bigint"),
    ("avg_request_latency_us", "bigint"), ("overhead_us", "bigint"), ("queue_us", "bigint"),
    ("compute_input_us", "bigint"), ("compute_infer_us", "bigint"),
    ("compute_output_us", "bigint"), ("envoy_overhead_avg", "double"),
    ("envoy_overhead_std", "double"), ("gpu_util_avg", "double"), ("gpu_util_std", "double"),
    ("mode", "string"), ("n_servers", "int"),
]
RESULT_WIDTH = 22

# Live-metrics file fields, in file order, with their types.
LIVE_FIELDS = [
    ("timestamp", "timestamp"), ("running_clients", "bigint"), ("running_servers", "bigint"),
    ("envoy_overhead", "double"), ("gpu_util", "double"), ("total_latency", "double"),
]
LIVE_WIDTH = 6

RESULTS_PATH = r"([^/]+)/([^/]+)/results_rep(\d+)\.csv$"
LIVE_PATH = r"([^/]+)/([^/]+)/live_metrics_rep(\d+)\.csv$"
ANY_PATH = r"([^/]+)/[^/]+/(?:results|live_metrics)_rep\d+\.csv$"
CATALOGUE_PATH = r"(?:^|/)(multiseq_(\d{8})_(\d{6}))/([^/]+)/(results|live_metrics)_rep(\d+)\.csv$"


def parse_utc(text: Column) -> Column:
    """ISO-8601 text without a zone, read as UTC."""
    return F.try_to_timestamp(F.concat(F.regexp_replace(text, " ", "T"), F.lit("Z")),
                              F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"))


def typed_field(text: Column, type_: str) -> Column:
    if type_ == "string":
        return text
    if type_ == "timestamp":
        return parse_utc(text)
    if type_ == "double":
        return text.try_cast("double")
    return to_integer_value(text, type_)


def _files(lines: DataFrame, path_regex: str) -> DataFrame:
    return (lines.withColumn("_m", F.regexp_extract("path", path_regex, 3))
            .filter(F.col("_m") != "")
            .select("path", "line_no", "line",
                    F.regexp_extract("path", path_regex, 1).alias("run_id"),
                    F.regexp_extract("path", path_regex, 2).alias("sequence"),
                    F.regexp_extract("path", path_regex, 3).try_cast("int").alias("repetition")))


def split_archive(lines: DataFrame, path_regex: str, width: int, fields: list[tuple[str, str]],
                  keep: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Typed rows, with the columns ``keep`` of their lines, and quarantined lines of the files matching ``path_regex``."""
    f = _files(lines, path_regex).filter(F.col("line_no") > 1)
    f = f.withColumn("_f", F.split(F.col("line"), ",", -1))
    fits = F.size("_f") == width
    typed = f.filter(fits).select(
        *keep, "run_id", "sequence", "repetition", "line_no",
        *[typed_field(F.col("_f")[i], t).alias(n) for i, (n, t) in enumerate(fields)])
    bad = f.filter(~fits).select("path", "line_no", "line", "run_id", "sequence", "repetition",
                                 F.size("_f").alias("n_fields"))
    return typed, bad


def import_results(lines: DataFrame, keep: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Archived results lines as a typed results table, plus quarantined lines."""
    return split_archive(lines, RESULTS_PATH, RESULT_WIDTH, RESULT_FIELDS, keep)


def import_live(lines: DataFrame, keep: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Archived live-metrics lines as a typed live table, plus quarantined lines."""
    return split_archive(lines, LIVE_PATH, LIVE_WIDTH, LIVE_FIELDS, keep)


def catalogue_columns(path: str) -> list[Column]:
    """Run, its start time, sequence, kind and repetition, from the column that holds a file's path."""
    part = [F.regexp_extract(path, CATALOGUE_PATH, i) for i in range(7)]
    run_ts = F.try_to_timestamp(F.concat(part[2], part[3], F.lit("Z")), F.lit("yyyyMMddHHmmssX"))
    return [part[1].alias("run_id"), run_ts.alias("run_ts"), part[4].alias("sequence"), part[5].alias("kind"),
            part[6].try_cast("int").alias("repetition")]


def run_catalogue(lines: DataFrame) -> DataFrame:
    """One row per archived file: run, run start, sequence, kind, repetition, line counts."""
    per_path = (lines.filter(F.col("path").rlike(CATALOGUE_PATH)).groupBy("path")
                .agg(F.count("*").alias("n_lines"), F.count_if(F.col("line_no") > 1).alias("n_data_lines")))
    return per_path.select("path", *catalogue_columns("path"), "n_lines", "n_data_lines")


def lines_of_newest_run(lines: DataFrame) -> DataFrame:
    """Lines of the run with the greatest id among the archived paths.

    Run ids carry their start time. A newest run whose files hold only headers
    is still the newest.
    """
    run_id = F.regexp_extract("path", ANY_PATH, 1)
    newest = lines.filter(F.col("path").rlike(ANY_PATH)).agg(F.max(run_id)).first()[0]
    # The first condition can skip files and row groups, the second is exact.
    return lines.filter(F.col("path").contains(newest or "") & (run_id == F.lit(newest)))


def read_csv_tree(spark, root: str, kind: str) -> DataFrame:
    """The lines of all archived files of one ``kind`` under ``root``, ``results`` or ``live_metrics``.

    Each line has its file's path and its number from 1, so the same parsers serve
    files on disk and lines already loaded into a table.
    """
    files = list_files(spark, root, ".csv").filter(F.col("path").rlike(rf"(^|/){kind}_rep\d+\.csv$") & (F.col("n_bytes") > 0))
    return numbered_lines(spark, root, [r.path for r in files.select("path").collect()])
