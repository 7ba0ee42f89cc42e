"""Spark session configuration and shared storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import atexit
import os
import re
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

_BYTE_UNITS = {"": 1, "k": 2**10, "m": 2**20, "g": 2**30, "t": 2**40, "p": 2**50}


class Metric(NamedTuple):
    """An ``aggregate`` expression with small, bounded state, and a ``read`` function that parses its result."""

    aggregate: Column
    read: Callable[[Any], Any]


class IntermediateTables:
    """Intermediate tables of an iterative algorithm, stored in the shared folder and deleted once superseded.

    Checkpoints are avoided because they retain the joins' size estimate, which is cubed on every iteration.
    """

    def __init__(self, spark: SparkSession, parent: str):
        self._spark, self._parent = spark, parent
        self._made: list[str] = []

    @classmethod
    def new(cls, spark: SparkSession, label: str) -> IntermediateTables:
        """Create an instance backed by its own :func:`work_folder`."""
        return cls(spark, work_folder(spark, label))

    def nested(self) -> IntermediateTables:
        """Create a child instance for an inner loop. Its remaining tables are deleted along with the parent's."""
        return IntermediateTables(self._spark, self._new_folder())

    def add(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as a new table and read it back, keeping the previous tables."""
        return write_table(df, self._new_folder())

    def replace(self, df: DataFrame) -> DataFrame:
        """Like :meth:`add`, but then delete all previous tables, which must not be read again."""
        previous_folders, self._made = self._made, []
        table = self.add(df)
        for folder in previous_folders:
            fs, path = resolve_hadoop_path(self._spark, folder)
            fs.delete(path, True)
        return table

    def _new_folder(self) -> str:
        self._made.append(f"{self._parent}/{generate_unique_name()}")
        return self._made[-1]


def start_session(app_name: str) -> SparkSession:
    """Start a session for a command-line job; master and resource settings come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a session that runs on one machine may leave it unset; it then gets a temporary folder,
    which is removed when the process ends.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not _is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="spate-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def work_folder(spark: SparkSession, label: str) -> str:
    """Return a new, unique path under the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/{label}-{generate_unique_name()}"


def generate_unique_name() -> str:
    """Generate a folder name that is unique across runs and retries."""
    return uuid.uuid4().hex[:16]


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder, to reuse it without recomputation or to truncate a long lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def measured(df: DataFrame, *metrics: Metric) -> tuple:
    """:func:`materialize` ``df`` and return it followed by each metric's value, without running an extra job.

    The write tasks collect the metrics, so each row is counted once even if a task is retried.
    """
    if not metrics:
        return (materialize(df),)
    observation = Observation()
    metrics_by_name = {f"measure_{i}": metric for i, metric in enumerate(metrics)}
    result_df = materialize(
        df.observe(
            observation,
            *[m.aggregate.alias(name) for name, m in metrics_by_name.items()],
        )
    )
    observed = observation.get
    return result_df, *(
        metric.read(observed[name]) for name, metric in metrics_by_name.items()
    )


def observe(df: DataFrame, aggregate: Column) -> Any:
    """Compute an aggregate over ``df`` in a single job without a shuffle."""
    observation = Observation()
    df.observe(observation, aggregate.alias("value")).write.mode("append").format(
        "noop"
    ).save()
    return observation.get["value"]


def write_table(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder and read it back."""
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently, so that one can execute while another is being planned.

    Returns the results in input order. All actions finish before the first error, if any, is raised. They
    inherit the caller's job group, so cancelling the group cancels them too.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions.

    If unset, use one per core, with Spark's default as the minimum on a cluster.
    """
    sc = spark.sparkContext
    conf_key = "spark.sql.shuffle.partitions"
    if configured := spark.conf.get(conf_key, None):
        return int(configured)
    return max(
        sc.defaultParallelism, 1 if _is_local(spark) else int(spark.conf.get(conf_key))
    )


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: dict[str, object]
) -> Iterator[None]:
    """Override session settings inside a ``with`` block and restore them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast join threshold in bytes; negative if broadcasting is disabled."""
    return _get_conf_bytes(spark, "spark.sql.autoBroadcastJoinThreshold")


def limit_arrow_batches(spark: SparkSession, size: int) -> None:
    """Cap the Arrow batches sent to Python at ``size`` bytes, unless the current limit is already lower.

    The previous limit is not restored, because Spark reads it when a DataFrame is executed, not when it is defined.
    """
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if _get_conf_bytes(spark, conf_key) > size:
        spark.conf.set(conf_key, size)


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` that Spark would use for ``path``."""
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(os.fspath(path))
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def _get_conf_bytes(spark: SparkSession, key: str) -> int:
    number, unit = re.fullmatch(
        r"(-?\d+)\s*([kmgtp]?)b?", spark.conf.get(key).strip().lower()
    ).groups()
    return int(number) * _BYTE_UNITS[unit]


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")
