"""Spark session setup, the cluster's shared directory, and helpers that depend on them."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, octet_length, struct, to_json

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
BROADCAST_BYTES = 16 * 2**20

# Config keys for the partition size of file scans and of coalesced shuffle partitions.
_PARTITION_SIZE_KEYS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)

# Per session and option: the original value, then the override from each active `session_options`.
_ACTIVE_OVERRIDES: dict[tuple[SparkSession, str], dict[object, str | int | None]] = {}
_OPTIONS_LOCK = Lock()


def get_session(name: str = "holdfast") -> SparkSession:
    """Get or create the Spark session. Master and resource sizing are left to `spark-submit`."""
    return (
        SparkSession.builder.appName(name)
        .config("spark.ui.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder shared by all executors"
            )
        shared_dir = tempfile.mkdtemp(prefix="holdfast-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_by_key(df: DataFrame, key: str) -> DataFrame:
    """Checkpoint a DataFrame partitioned by `key`, so joins on it shuffle only the other side.

    A checkpoint preserves its partitioning only if adaptive query execution (AQE) is disabled.
    """
    with session_options(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        return materialize(df.repartition(key).sortWithinPartitions(key))


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Materialize one side of a join and add a broadcast hint if it fits in `max_bytes`.

    A larger DataFrame falls back to a shuffle join, where AQE handles skewed keys.
    """
    materialized_df = materialize(df)
    size_bytes = materialized_df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[
        0
    ]
    return (
        broadcast(materialized_df)
        if (size_bytes or 0) <= max_bytes
        else materialized_df
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def session_options(
    spark: SparkSession, options: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily override Spark SQL options, restoring the previous values on exit.

    Contexts in different threads may overlap and exit in any order. An option takes its value from
    the most recent active context, and reverts to its original value once all have exited.
    """
    token = object()
    with _OPTIONS_LOCK:
        for key, value in options.items():
            _ACTIVE_OVERRIDES.setdefault(
                (spark, key), {None: spark.conf.get(key, None)}
            )[token] = value
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _OPTIONS_LOCK:
            for key in options:
                _release_override(spark, key, token)


def _release_override(spark: SparkSession, key: str, token: object) -> None:
    del _ACTIVE_OVERRIDES[spark, key][token]
    *previous_values, value = _ACTIVE_OVERRIDES[spark, key].values()
    if not previous_values:
        del _ACTIVE_OVERRIDES[spark, key]
    if value is None:
        spark.conf.unset(key)
    else:
        spark.conf.set(key, value)


@contextmanager
def small_tasks(
    spark: SparkSession, tables: Iterable[DataFrame], max_bytes: int
) -> Iterator[None]:
    """Temporarily cap the scan and shuffle partition size settings at `max_bytes`.

    Shuffles get at least as many partitions as the largest of the stored `tables` has input splits
    under that cap.
    """
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    size_options = {
        key: min(parse_bytes(spark.conf.get(key)), max_bytes)
        for key in _PARTITION_SIZE_KEYS
    }
    with session_options(spark, size_options):
        split_counts = [table.rdd.getNumPartitions() for table in tables]
        num_partitions = max([shuffle_partitions(spark), *split_counts])
        with session_options(spark, {"spark.sql.shuffle.partitions": num_partitions}):
            yield


def run_in_parallel[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]], max_workers: int = 8
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
