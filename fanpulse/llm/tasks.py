"""Run vectorised functions in Spark tasks. Each function takes Arrow data and returns a sequence per output column."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fanpulse.folders import Folder
from fanpulse.scratch import new_scratch_path

# Sized so that the arrays built from one batch of text fit in the CPU cache.
BATCH_BYTES = 1 << 19
# Lower Spark's 64 MiB default, since each task holds several copies of a batch, off-heap and in Python.
TRANSFER_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
TRANSFER_BYTES = "2m"
Columns = Sequence[Sequence]


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each partition, streamed as batches of about `BATCH_BYTES` of text. Rows are never split."""
    arrow_schema = _prepare_arrow_task(df, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(
            chunk for batch in batches for chunk in _split_batch(batch)
        ):
            yield from _to_arrow_table(columns, arrow_schema).to_batches()
        # Release unused memory, since the Python worker is reused by other tasks.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply a stateless `func` to each batch using `map_partitions`."""
    return map_partitions(df, lambda batches: map(func, batches), schema)


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply `func` to each group as a single Arrow table. The caller must bound the group size."""
    arrow_schema = _prepare_arrow_task(df, schema)

    def process_group(group: pa.Table) -> pa.Table:
        return _to_arrow_table(func(group), arrow_schema)

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Cogroup two DataFrames by `keys` and apply `func` to each pair, as in `map_groups`. Either side may be empty."""
    arrow_schema = _prepare_arrow_task(left, schema)

    def process_cogroup(left_group: pa.Table, right_group: pa.Table) -> pa.Table:
        return _to_arrow_table(func(left_group, right_group), arrow_schema)

    return (
        left.groupBy(*keys)
        .cogroup(right.groupBy(*keys))
        .applyInArrow(process_cogroup, schema)
    )


def as_columns(rows: Iterable[Sequence]) -> Columns:
    """Transpose output rows into output columns."""
    return list(zip(*rows))


def as_rows(batch: pa.RecordBatch | pa.Table) -> Iterator[tuple]:
    """Iterate over the rows of a batch as tuples of Python values."""
    return zip(*(column.to_pylist() for column in batch.columns))


def prepare_session(spark: SparkSession) -> None:
    """Ship this package to the executors, and limit the Arrow batch size unless the session already configures it."""
    _ship_package(spark.sparkContext.applicationId)
    if spark.conf.get(TRANSFER_SETTING, None) is None:
        spark.conf.set(TRANSFER_SETTING, TRANSFER_BYTES)


@cache
def _ship_package(application_id: str) -> None:
    spark = SparkSession.active()
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        # The package was imported from an archive, which spark-submit has already distributed.
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    parent, _, name = f"{new_scratch_path(spark, package_dir.name)}.zip".rpartition("/")
    folder = Folder(spark, parent)
    folder.write_new_bytes(name, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.uri()}/{name}")


def _prepare_arrow_task(df: DataFrame, schema: str) -> pa.Schema:
    prepare_session(df.sparkSession)
    return to_arrow_schema(StructType.fromDDL(schema))


def _to_arrow_table(columns: Columns, schema: pa.Schema) -> pa.Table:
    return (
        pa.table(dict(zip(schema.names, columns, strict=True)), schema)
        if columns
        else schema.empty_table()
    )


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    row_bytes = np.zeros(batch.num_rows, np.int64)
    for column in batch.columns:
        if column.type in (
            pa.binary(),
            pa.large_binary(),
            pa.string(),
            pa.large_string(),
        ):
            row_bytes += pc.binary_length(column).fill_null(0).to_numpy()
    chunk_starts = np.flatnonzero(
        np.diff((row_bytes.cumsum() - row_bytes) // BATCH_BYTES, prepend=-1)
    )
    return (
        batch.slice(start, end - start)
        for start, end in pairwise([*chunk_starts, batch.num_rows])
    )
