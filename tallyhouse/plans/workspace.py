"""Persist intermediate results in the cluster's shared folder so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

SHARED_FOLDER_CONF_KEY = "spark.checkpoint.dir"

_scratch_scope: ContextVar[str | None] = ContextVar("scratch scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_CONF_KEY, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"set {SHARED_FOLDER_CONF_KEY} to a folder that every executor can reach"
        )
    return _get_local_folder()


@cache
def _get_local_folder() -> str:
    return tempfile.mkdtemp(prefix="tallyhouse-")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the active scratch scope, or else under the shared folder."""
    return f"{_scratch_scope.get() or get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Place scratch tables created in this context under a new folder that is deleted on exit.

    Checkpoint cleanup is left to Spark: see ``spark.cleaner.referenceTracking.cleanCheckpoints``.
    """
    scope_path = spark._jvm.org.apache.hadoop.fs.Path(
        new_scratch_path(spark, "scratch")
    )
    token = _scratch_scope.set(scope_path.toString())
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        scope_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            scope_path, True
        )


def materialize(rows: DataFrame) -> DataFrame:
    """Write a reliable checkpoint, which truncates lineage more cheaply than :func:`store`."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(rows.sparkSession))
    return rows.checkpoint()


def store(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write the rows to Parquet and read them back, using the ``reader`` session if given.

    More expensive to write than a checkpoint, but later scans prune columns and the optimizer
    sees the actual size. Required for loops that join their own output: a checkpoint retains the
    size estimate, which such joins square on every iteration.
    """
    path = new_scratch_path(rows.sparkSession, "rows")
    rows.write.parquet(path)
    return (reader or rows.sparkSession).read.schema(rows.schema).parquet(path)


class ScratchTable:
    """An append-only scratch table that is always read in a single scan.

    A loop that reads it has the same query plan on every iteration, whereas a growing union would
    have to be replanned and recompiled.
    """

    def __init__(self, spark: SparkSession, schema: str) -> None:
        self._spark, self._schema = spark, schema
        self._folder = new_scratch_path(spark, "pile")

    def add(self, rows: DataFrame) -> DataFrame:
        """Append a batch and read it back. The batch may have missing or extra columns."""
        path = f"{self._folder}/{uuid.uuid4().hex}"
        rows.write.parquet(path)
        return self._spark.read.schema(rows.schema).parquet(path)

    def read(self) -> DataFrame:
        """Read all batches appended so far."""
        return self._spark.read.schema(self._schema).parquet(
            self._folder, recursiveFileLookup=True
        )


def measured(
    rows: DataFrame, *metrics: str, keep: Callable[[DataFrame], DataFrame] = materialize
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize the rows with ``keep`` and compute named aggregates in the same pass."""
    observation = Observation()
    materialized_df = keep(rows.observe(observation, *map(expr, metrics)))
    return materialized_df, observation.get


def counted(
    rows: DataFrame,
    where: str = "true",
    keep: Callable[[DataFrame], DataFrame] = materialize,
) -> tuple[DataFrame, int]:
    """Materialize the rows with ``keep`` and count those matching ``where`` in the same pass."""
    materialized_df, metrics = measured(
        rows, f"count_if({where}) AS matches", keep=keep
    )
    return materialized_df, metrics["matches"]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    if len(actions) < 2:
        return [action() for action in actions]
    # Each thread gets its own copy of the job group and of the scratch scope.
    targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [pool.submit(copy_context().run, target) for target in targets]
        return [future.result() for future in futures]
