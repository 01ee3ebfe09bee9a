"""Session helpers: a tuned SparkSession and the shared checkpoint folder."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings for streams. Their state is kept on disk, with bounded memory: a first batch may hold months of
# samples, and so as many open windows.
STREAM_CONF = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}

# Settings every job relies on. Timestamps are compared as UTC instants, and
# AQE re-plans joins and coalesces shuffle partitions from runtime sizes.
# Settings for folders of many small files: a task lists and reads hundreds of them instead of a few.
SMALL_FILES_CONF = {
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    "spark.sql.files.openCostInBytes": "64k",
}

DEFAULT_CONF = STREAM_CONF | {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app: str = "loadlens",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the package defaults applied.

    ``shuffle_partitions`` defaults to 8 in local mode. Elsewhere the
    cluster's own setting stands: adaptive execution merges partitions but
    never adds any, so a small number would bound every shuffle.
    """
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions is None and master.startswith("local"):
        shuffle_partitions = 8
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    # Windowed series work is compute-heavy per shuffled byte (each sample
    # serves six windows), so AQE must not merge small shuffles into a few
    # large tasks: keep partitions down to 256 KiB when coalescing.
    conf.setdefault("spark.sql.adaptive.coalescePartitions.minPartitionSize", "256k")
    if master.startswith("local"):
        # In local mode the driver JVM runs every task; 1 GiB is too small.
        conf["spark.driver.memory"] = "8g"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def with_settings(spark: SparkSession, conf: dict[str, str]) -> Iterator[None]:
    """Has ``conf`` hold in a session for a while, such as ``STREAM_CONF`` while streams run in one built elsewhere."""
    before = {key: spark.conf.get(key, None) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to a path on shared storage. Only in local
    mode, where one process does everything, a fresh scratch folder stands in
    for it; later calls in the same session reuse that folder.
    """
    sc = spark.sparkContext
    current = sc.getConf().get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    if not re.match(r"local(\[|$)", sc.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if _LOCAL_ROOT.get(id(sc)) is None:
        _LOCAL_ROOT[id(sc)] = tempfile.mkdtemp(prefix="loadlens-ckpt-")
        sc.setCheckpointDir(_LOCAL_ROOT[id(sc)])
    return _LOCAL_ROOT[id(sc)]


_LOCAL_ROOT: dict[int, str] = {}


def stored(df: DataFrame) -> DataFrame:
    """The rows, computed once and written to the session's checkpoint folder.

    Later steps read those files, so neither a second use nor a lost executor
    computes the rows again.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()
