"""Materialized intermediate results that survive executor loss.

Results are written as Parquet under the shared directory set by `spark.checkpoint.dir`. Unlike a checkpoint,
Parquet supports column pruning and has a known size, so Spark can plan downstream joins from real statistics.
"""

import tempfile
import uuid
from collections import deque
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from fanpulse.folders import Folder

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_DIR_CONFIG_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="fanpulse-"))
    return sc.getCheckpointDir()


@cache
def _get_application_dir(shared: str, application_id: str) -> str:
    path = f"{shared.rstrip('/')}/fanpulse-{application_id}-{uuid.uuid4().hex[:8]}"
    Folder(SparkSession.active(), path).create_temporary()
    return path


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the application's scratch directory, which is deleted when the application exits."""
    app_dir = _get_application_dir(
        get_shared_dir(spark), spark.sparkContext.applicationId
    )
    return f"{app_dir}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute the DataFrame once and truncate its lineage."""
    return materialize_with_metrics(rows)[0]


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize the DataFrame and collect aggregate metrics in the same pass."""
    return _write_and_reload(rows, new_scratch_path(rows.sparkSession, "rows"), metrics)


def _write_and_reload(
    rows: DataFrame, path: str, metrics: dict[str, Column]
) -> tuple[DataFrame, dict]:
    observation = Observation()
    if metrics:
        rows = rows.observe(
            observation, *(expr.alias(name) for name, expr in metrics.items())
        )
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path), (
        observation.get if metrics else {}
    )


class RollingCheckpoints:
    """Checkpoints for iterative jobs. Only the latest `keep` are retained, so storage does not grow with iterations."""

    def __init__(self, keep: int = 1):
        self._keep = keep
        self._folders: deque[Folder] = deque()

    def save(self, rows: DataFrame, /, **metrics: Column) -> tuple[DataFrame, dict]:
        """Like `materialize_with_metrics`. Evict the oldest checkpoint only after the write, which may read from it."""
        path = new_scratch_path(rows.sparkSession, "generation")
        folder = Folder(rows.sparkSession, path)
        folder.create_temporary()
        result = _write_and_reload(rows, f"{path}/rows", metrics)
        self._folders.append(folder)
        if len(self._folders) > self._keep:
            self._folders.popleft().remove_temporary()
        return result


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame within a `with` block. Best for short lineages, since lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
