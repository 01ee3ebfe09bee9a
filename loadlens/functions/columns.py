"""Column expressions shared by the operators.

Everything here is a built-in Spark expression, so it runs inside
whole-stage code generation; time arithmetic is done on epoch microseconds so
results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1_000_000

# Load-generator log figures: column, text before the number, number pattern,
# unit after the number (None when no unit follows), Spark type.
LOG_FIGURES = [
    ("batch_size", "Batch size:", r"\d+", None, "bigint"),
    ("throughput_ips", "Throughput:", r"[\d.]+", "infer/sec", "double"),
    ("avg_latency_us", "Avg latency:", r"\d+", "usec", "bigint"),
    ("p50_latency_us", "p50 latency:", r"\d+", "usec", "bigint"),
    ("p90_latency_us", "p90 latency:", r"\d+", "usec", "bigint"),
    ("p95_latency_us", "p95 latency:", r"\d+", "usec", "bigint"),
    ("p99_latency_us", "p99 latency:", r"\d+", "usec", "bigint"),
    ("avg_request_latency_us", "Avg request latency:", r"\d+", "usec", "bigint"),
    ("overhead_us", "overhead", r"\d+", "usec", "bigint"),
    ("queue_us", "queue", r"\d+", "usec", "bigint"),
    ("compute_input_us", "compute input", r"\d+", "usec", "bigint"),
    ("compute_infer_us", "compute infer", r"\d+", "usec", "bigint"),
    ("compute_output_us", "compute output", r"\d+", "usec", "bigint"),
]

FIGURE_COLUMNS = [name for name, *_ in LOG_FIGURES]


def figure_regex(label: str, number: str, unit: str | None) -> str:
    """Regex whose first group is the number printed after ``label``."""
    pattern = label + r"\s+(" + number + ")"
    if unit:
        pattern += r"\s+" + unit
    return pattern


def micros(ts: Column | str) -> Column:
    """Timestamp as epoch microseconds."""
    return F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)


def ceil_to_grid(ts: Column | str, every_us: int) -> Column:
    """Smallest epoch-aligned multiple of ``every_us`` at or after ``ts``, in micros."""
    us = micros(ts)
    return F.ceil(us / F.lit(every_us)).cast("bigint") * F.lit(every_us)


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in seconds (double); NULL when either is NULL."""
    return (micros(later) - micros(earlier)) / F.lit(float(MICROS))


def label_key(labels: Column | str = "labels") -> Column:
    """Canonical form of a label map: its entries sorted by key.

    Maps cannot be grouped, sorted or joined on; the sorted entry array can.
    It is built with the native ``sort_array`` (no lambda), so identical
    plans stay identical after canonicalization and Spark can reuse a shared
    exchange; :func:`labels_from_key` turns it back into the map.
    """
    col = F.col(labels) if isinstance(labels, str) else labels
    return F.sort_array(F.map_entries(col))


def labels_from_key(key: Column | str = "series_key") -> Column:
    """The label map encoded by :func:`label_key`."""
    col = F.col(key) if isinstance(key, str) else key
    return F.map_from_entries(col)


def label(labels: Column | str, key: str) -> Column:
    """Value of one label, NULL when absent."""
    col = F.col(labels) if isinstance(labels, str) else labels
    return F.try_element_at(col, F.lit(key))


def nan_to_null(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


def to_integer_value(text: Column, type_: str = "bigint") -> Column:
    """Integer field that may be written with a decimal point (``100.0``)."""
    as_double = text.try_cast("double")
    return F.when(F.isnan(as_double), None).otherwise(as_double.try_cast(type_))


def sequence_family(sequence: Column, fixed_prefix: str = "fixed_",
                    autoscaled_key: str = "autoscaled") -> Column:
    """``fixed`` by prefix, ``autoscaled`` by exact key, else ``other``."""
    return (F.when(sequence.startswith(fixed_prefix), F.lit("fixed"))
            .when(sequence == F.lit(autoscaled_key), F.lit("autoscaled"))
            .otherwise(F.lit("other")))


def sequence_servers(sequence: Column, fixed_prefix: str = "fixed_") -> Column:
    """Server count in a fixed key: digits right after the prefix, 0 if none."""
    digits = F.regexp_extract(F.substring(sequence, len(fixed_prefix) + 1, 1 << 30),
                              r"^(\d+)", 1)
    return F.when(sequence.startswith(fixed_prefix),
                  F.coalesce(digits.try_cast("int"), F.lit(0)))
