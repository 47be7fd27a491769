"""Spark session helpers shared by jobs, tests and command-line runs."""

from __future__ import annotations

import os
import tempfile
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC wall clock, adaptive execution (runtime
# coalescing, skew-join splitting and size-checked broadcast conversion), a
# RocksDB state store so streaming state (replay dedup, live standings) lives
# off-heap and spills to local disk instead of filling executor memory, and no
# web UI.
DEFAULT_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.json.enablePartialResults": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "feedloom",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library defaults."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession, fallback_parent: str | None = None) -> str:
    """Return the shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Only when the setting is missing (local runs and tests) a fresh folder is made
    under ``fallback_parent`` and registered, so jobs that cut lineage with
    ``checkpoint()`` work the same everywhere.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if fallback_parent is None:
            raise RuntimeError("spark.checkpoint.dir is not set; pass fallback_parent for local runs")
        os.makedirs(fallback_parent, exist_ok=True)
        configured = tempfile.mkdtemp(prefix="ckpt-", dir=fallback_parent)
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir() or configured


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables: ``spark.checkpoint.dir``.

    On a cluster the setting names storage every executor can reach and is
    required. A local session without it (a laptop, a test) gets a fresh
    folder of its own, registered as the checkpoint folder.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="feedloom-")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir() or configured


def fresh_subdir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under :func:`shared_dir` for one job's output (not created yet)."""
    import uuid

    return f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a folder or file exists in the storage that ``path`` names; storage errors are raised."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(found)


def materialize(df: DataFrame, name: str, rows_per_file: int = 0) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and return it read back (lineage cut).

    Unlike a reliable ``checkpoint()``, which computes the plan once for its
    eager count and again for the write, this computes it once; the result is
    columnar, survives lost executors and prunes columns on read. Give
    ``rows_per_file`` for rows of several megabytes: Parquet files are written
    and read by thousands of rows at a time otherwise. 0 sets no limit.
    """
    spark = df.sparkSession
    path = fresh_subdir(spark, name)
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    return spark.read.schema(df.schema).parquet(path)  # an empty table has no files to infer it from


def side_by_side(spark: SparkSession, tasks: Sequence[Callable[[], object]]) -> None:
    """Run several small jobs at the same time: one alone keeps few cores busy. The first error is raised."""
    run = inheritable_thread_target(spark)(lambda task: task())
    with ThreadPoolExecutor(max(1, len(tasks))) as pool:
        list(pool.map(run, tasks))
