"""Spark session configuration, checkpointing, and concurrent execution of actions."""

from __future__ import annotations

import math
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

# The initial core count does not reflect data volume, so start with many shuffle partitions and let AQE coalesce them.
_WIDE_SHUFFLE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": 8192
}

ROWS_PER_TASK_SETTING = "spark.linehouse.rowsPerTask"
_DEFAULT_ROWS_PER_TASK = 500_000

# Upper bounds for the minimum file split size and the target size of coalesced shuffle partitions.
_MAX_BYTE_SETTINGS = {
    "spark.sql.files.openCostInBytes": 256 << 10,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 8 << 20,
}


def build_session(app_name: str = "linehouse") -> SparkSession:
    """Create a Spark session for the CLI. The master and resources are configured through spark-submit."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    return tune_session(builder.getOrCreate())


def tune_session(spark: SparkSession) -> SparkSession:
    """Apply performance defaults for settings that are not already configured. Query results are unaffected."""
    cores = max(spark.sparkContext.defaultParallelism, 8)
    defaults = {
        **(
            {"spark.sql.shuffle.partitions": cores}
            if _is_local(spark)
            else _WIDE_SHUFFLE_SETTINGS
        ),
        # Quotes compress to a few bytes per row, so even a file of a few megabytes is worth splitting across tasks.
        "spark.sql.files.openCostInBytes": 256 * 1024,
        # Incremental runs skip most of a file, and the remaining splits should still use all cores.
        "spark.sql.files.minPartitionNum": 4 * cores,
        # Split skewed join partitions even if that adds a shuffle downstream.
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        # Many aggregations follow a window function, so their input is already sorted.
        "spark.sql.execution.replaceHashWithSortAgg": "true",
        # Listing a single date partition is too cheap to justify a separate task.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": cores,
        # Each stream start clones the session. With isolation, each clone recompiles code and starts new Python workers.
        "spark.sql.artifact.isolation.enabled": "false",
    }
    for name, value in defaults.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, str(value))
    return spark


def tune_task_sizes(scan_df: DataFrame) -> DataFrame:
    """Scale the session's scan and shuffle parallelism to the row count of ``scan_df`` and return it unchanged.

    Spark sizes tasks by compressed bytes. Quotes take four bytes per row on disk but hundreds in memory, so a task
    would otherwise sort or aggregate tens of millions of rows. The row count comes from the file footers. Settings
    only ever reduce task size and are not restored, because queries are planned lazily. Query results are unaffected.
    """
    spark = scan_df.sparkSession
    sc, conf = spark.sparkContext, spark.conf
    num_tasks = math.ceil(
        scan_df.count()
        / int(conf.get(ROWS_PER_TASK_SETTING, str(_DEFAULT_ROWS_PER_TASK)))
    )
    if num_tasks > 1:
        for name in ("spark.sql.files.minPartitionNum", "spark.sql.shuffle.partitions"):
            if int(conf.get(name) or sc.defaultParallelism) < num_tasks:
                conf.set(name, str(num_tasks))
        parse_bytes = sc._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
        for name, max_bytes in _MAX_BYTE_SETTINGS.items():
            conf.set(
                name,
                str(
                    min(parse_bytes(conf.get(name, None) or str(max_bytes)), max_bytes)
                ),
            )
    return scan_df


@contextmanager
def setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    """Temporarily override a session setting for actions that run inside the ``with`` block."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def task_count(spark: SparkSession) -> int:
    """Return a partition count for small but expensive-to-process rows, which AQE would otherwise coalesce."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None and not _is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="linehouse-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory for a job that starts from empty stores."""
    return f"{get_shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_metrics(
    df: DataFrame, *aggregates: Column
) -> tuple[DataFrame, list]:
    """Checkpoint ``df`` and return it with aggregate metrics collected in the same pass."""
    observation = Observation()
    checkpointed_df = checkpoint(
        df.observe(
            observation, *(agg.alias(f"_{n}") for n, agg in enumerate(aggregates))
        )
    )
    return checkpointed_df, [observation.get[f"_{n}"] for n in range(len(aggregates))]


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> None:
    """Run independent Spark actions concurrently so small jobs can use cores left idle by large ones.

    Waits for all actions to finish, then re-raises the first error in argument order, if any.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    for future in futures:
        future.result()


def _is_local(spark: SparkSession) -> bool:
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None
