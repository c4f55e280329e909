"""Versioned Parquet tables with atomic commits.

Spark's overwrite mode deletes before it writes, and its append mode duplicates rows when a job is rerun.
Here each change is written to a hidden staging folder, along with a manifest listing the folders of the
new table version, and a single rename commits both:

    0000000001-add/part=2025-06-01/*.parquet
    0000000002-edit/part=2025-06-01/*.parquet
    0000000002-edit/_contents.json

Files are never deleted, so readers get snapshot isolation. A table supports one writer at a time and
requires a file system with atomic folder renames.
"""

import json
import logging
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    lit,
    pmod,
    shiftright,
    spark_partition_id,
    trunc,
    xxhash64,
)
from pyspark.sql.types import StructType

from fanpulse.folders import Folder
from fanpulse.functions.times import parse_iso_date

log = logging.getLogger(__name__)

PARTITION_COLUMN = "part"
# The single partition value of a table with no partition expression.
UNPARTITIONED = "all"
UNDATED = "undated"
MANIFEST_FILE = "_contents.json"
COMMITTED_DIR_GLOB = "[0-9]*-{add,edit}"
# A shuffle pays off if the output file count would otherwise exceed this factor times (tasks + partitions).
MAX_SCATTER = 4


class LoadId(NamedTuple):
    """Idempotency key for a write. Steps increase monotonically per name, like streaming batch ids."""

    name: str
    step: int = 0


@dataclass(frozen=True)
class Manifest:
    """Metadata for one table version: its active folders, the last step of each load, and the maximum serial."""

    version: int = 0
    folders: list[str] = field(default_factory=list)
    steps: dict[str, int] = field(default_factory=dict)
    last_serial: int = 0
    # The last version that deleted or replaced rows, as opposed to appending or compacting them.
    last_removal: int = 0

    def last_step(self, name: str) -> int:
        return self.steps.get(name, -1)

    def has(self, load_id: LoadId | None) -> bool:
        return load_id is not None and load_id.step <= self.last_step(load_id.name)

    def partitions(self, written_after: int = 0) -> set[str]:
        return {
            _parse_partition(folder)
            for folder in self.folders
            if _parse_version(folder) > written_after
        }

    def folders_of(self, partitions: Collection[str] | None) -> list[str]:
        return [
            folder
            for folder in self.folders
            if partitions is None or _parse_partition(folder) in partitions
        ]

    def without(self, folders: Collection[str]) -> Self:
        return replace(self, folders=sorted(set(self.folders) - set(folders)))


def _parse_version(folder: str) -> int:
    return int(folder.partition("-")[0])


def _parse_partition(folder: str) -> str:
    return folder.partition("=")[2]


def _was_appended(folder: str) -> bool:
    return folder.partition("/")[0].endswith("-add")


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame. `limit(0)` tells the optimizer it is empty, so reading it triggers no job."""
    return spark.createDataFrame([], schema).limit(0)


def partition_by_day(day: Column | str) -> Column:
    """Partition by a `yyyy-MM-dd` string. Null and invalid dates share one partition."""
    return coalesce(parse_iso_date(day).cast("string"), lit(UNDATED))


def partition_by_month(day: Column | str) -> Column:
    """Partition by the month of a `yyyy-MM-dd` string. Null and invalid dates share one partition."""
    return partition_by_day(trunc(parse_iso_date(day), "month").cast("string"))


def partition_by_id_range(id_column: str, num_partitions: int = 64) -> Column:
    """Partition by the high bits of a tweet id to co-locate tweets of similar age.

    Those bits encode time in steps of about 19 hours. Partition values wrap around, which bounds their cardinality.
    """
    time_bucket = shiftright(col(id_column).try_cast("long"), 48)
    return coalesce(pmod(time_bucket, lit(num_partitions)).cast("string"), lit("other"))


class Table:
    """A versioned table at `path`, which reads as empty until its first write.

    `partition` must map each row to a short, non-null value that is safe in a folder name. Partition values
    are listed in memory, so they must have low cardinality, as dates do. `serial` names a column whose
    maximum is tracked, so that new rows can be numbered without a scan. For tables with few partitions,
    `spread_by` names extra shuffle keys that increase write parallelism.

    Instead of `partition`, `day` may name a `yyyy-MM-dd` column. Filters on that column then prune partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition: Column | None = None,
        serial: str | None = None,
        spread_by: Sequence[str] = (),
        day: str | None = None,
    ):
        partition = partition_by_day(day) if day else partition
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        ).toNullable()
        self.partition = (
            lit(UNPARTITIONED) if partition is None else partition.cast("string")
        )
        self._serial = lit(0) if serial is None else col(serial)
        self._spread_by, self._day = spread_by, day
        self._folder = Folder(spark, self.path)
        self._last_read: Manifest | None = None
        self._last_seen: str | None = None

    def contents(self, version: int | None = None) -> Manifest:
        """Return the manifest of the given version, or of the current version by default."""
        commit_dir = self._newest() if version is None else self._published(version)
        if commit_dir is None:
            return Manifest()
        return Manifest(
            **json.loads(self._folder.read_text(f"{commit_dir}/{MANIFEST_FILE}"))
        )

    def _newest(self) -> str | None:
        """Return the latest commit folder. The history is listed once; later versions are looked up by number."""
        if self._last_seen is None or not self._folder.holds(self._last_seen):
            self._last_seen = self._folder.find_last(COMMITTED_DIR_GLOB)
        while self._last_seen and (
            next_commit_dir := self._published(_parse_version(self._last_seen) + 1)
        ):
            self._last_seen = next_commit_dir
        return self._last_seen

    def _published(self, version: int) -> str | None:
        return next(
            filter(
                self._folder.holds,
                (f"{version:010d}-{operation}" for operation in ("add", "edit")),
            ),
            None,
        )

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._newest() is not None

    def existing(self) -> Self:
        """Return this table, or raise if it does not exist, so that a mistyped path is not read as an empty table."""
        if not self.exists():
            raise FileNotFoundError(f"no table at {self.path}")
        return self

    def has(self, load_id: LoadId | None) -> bool:
        """Return whether the load has already been committed."""
        return self.contents().has(load_id)

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current version, optionally restricted to the given partitions."""
        self._last_read = self.contents()
        return self.read_folders(self._last_read.folders_of(partitions))

    def read_folders(self, folders: Collection[str]) -> DataFrame:
        """Read the given data folders, which may belong to any version."""
        dated_folders = [
            folder
            for folder in folders
            if self._day and _parse_partition(folder) != UNDATED
        ]
        scans = []
        if dated_folders:
            # Partition discovery takes the day from the folder names, which are nested under several commit folders.
            reader = self.spark.read.options(
                basePath=self.path, ignoreInvalidPartitionPaths=True
            )
            dated_df = reader.schema(
                StructType([*self.schema]).add(PARTITION_COLUMN, "string")
            ).parquet(*self._paths(dated_folders))
            scans.append(
                dated_df.withColumn(self._day, col(PARTITION_COLUMN)).drop(
                    PARTITION_COLUMN
                )
            )
        if other_folders := sorted(set(folders) - set(dated_folders)):
            scans.append(
                self.spark.read.schema(self.schema).parquet(*self._paths(other_folders))
            )
        return (
            reduce(DataFrame.union, scans)
            if scans
            else empty_dataframe(self.spark, self.schema)
        )

    def _paths(self, folders: Collection[str]) -> list[str]:
        return [f"{self.path}/{folder}" for folder in folders]

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values of the rows in `df`."""
        return set(df.agg(collect_set(self.partition)).first()[0])

    def is_arranged(self, df: DataFrame) -> bool:
        """Return whether writing `df` without a shuffle would produce few enough files. Scans `df` once."""
        output_files = df.select(
            spark_partition_id().alias("task"), self.partition.alias(PARTITION_COLUMN)
        ).distinct()
        max_files = MAX_SCATTER * (
            count_distinct("task") + count_distinct(PARTITION_COLUMN)
        )
        return output_files.agg(count("*") <= max_files).first()[0]

    def append(self, df: DataFrame, load_id: LoadId | None = None) -> None:
        """Append rows, unless the load has already been committed."""
        manifest = self.contents()
        if not manifest.has(load_id):
            self._publish("add", manifest, df, load_id)

    def rewrite(
        self,
        partitions: Collection[str],
        df: DataFrame,
        load_id: LoadId | None = None,
        arranged: DataFrame | None = None,
    ) -> None:
        """Drop the given partitions and write new rows, which may belong to any partition.

        The new rows may be derived from the old. Raises if another job has committed since the table was read.
        `arranged` holds extra rows already clustered by partition, such as filtered existing rows. They skip the shuffle.
        """
        manifest = self._last_read or self.contents()
        if not manifest.has(load_id):
            base_manifest = manifest.without(manifest.folders_of(partitions))
            self._publish(
                "edit",
                replace(base_manifest, last_removal=manifest.version + 1),
                df,
                load_id,
                arranged,
            )

    def replace(self, df: DataFrame, is_arranged: bool = False) -> None:
        """Overwrite the table and reset its load history. If `is_arranged` is set, write without a shuffle."""
        manifest = self.contents()
        base_manifest = Manifest(
            manifest.version,
            last_serial=manifest.last_serial,
            last_removal=manifest.version + 1,
        )
        unclustered_df, clustered_df = (None, df) if is_arranged else (df, None)
        self._publish(
            "edit" if manifest.version else "add",
            base_manifest,
            unclustered_df,
            None,
            clustered_df,
        )

    def compact(
        self,
        max_folders: int = 32,
        condense: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Compact the appends of each partition that has more than `max_folders` of them. No row is compacted twice.

        `condense` may reduce the compacted rows to a smaller equivalent set, for example by summing counts.
        """
        manifest = self.contents()
        appended_folders = list(filter(_was_appended, manifest.folders))
        append_counts = Counter(map(_parse_partition, appended_folders))
        if folders_to_compact := [
            folder
            for folder in appended_folders
            if append_counts[_parse_partition(folder)] > max_folders
        ]:
            self._publish(
                "edit",
                manifest.without(folders_to_compact),
                condense(self.read_folders(folders_to_compact)),
                None,
            )

    def unused_paths(self) -> list[str]:
        """List unreferenced folders from old versions and uncommitted writes. Safe to delete while the table is idle."""
        all_folders = self._folder.find(
            f"{COMMITTED_DIR_GLOB}/{PARTITION_COLUMN}=*"
        ) + self._folder.find("_pending-*")
        return [
            f"{self.path}/{folder}"
            for folder in sorted(set(all_folders) - set(self.contents().folders))
        ]

    def _balanced(self, df: DataFrame) -> DataFrame:
        """Rebalance rows so that small partitions produce few files and large ones are split across tasks."""
        if df.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() == "true":
            return df.hint("rebalance", PARTITION_COLUMN, *self._spread_by)
        return df.repartitionByRange(PARTITION_COLUMN, xxhash64(*df.columns))

    def _labelled(self, df: DataFrame) -> DataFrame:
        return (
            df.select(*self.schema.names)
            .to(self.schema)
            .withColumn(PARTITION_COLUMN, self.partition)
        )

    def _publish(
        self,
        operation: str,
        base_manifest: Manifest,
        df: DataFrame | None,
        load_id: LoadId | None,
        arranged: DataFrame | None = None,
    ) -> None:
        staging_dir = f"_pending-{uuid.uuid4().hex}"
        observation = Observation()
        shuffled_dfs = [] if df is None else [self._balanced(self._labelled(df))]
        unshuffled_dfs = [] if arranged is None else [self._labelled(arranged)]
        metrics = F.max(self._serial).alias("serial"), count("*").alias("rows")
        observed_df = reduce(DataFrame.union, shuffled_dfs + unshuffled_dfs).observe(
            observation, *metrics
        )
        observed_df.write.partitionBy(PARTITION_COLUMN).parquet(
            f"{self.path}/{staging_dir}"
        )

        commit_dir = f"{base_manifest.version + 1:010d}-{operation}"
        new_folders = [
            folder.replace(staging_dir, commit_dir)
            for folder in self._folder.find(f"{staging_dir}/{PARTITION_COLUMN}=*")
        ]
        new_manifest = Manifest(
            version=base_manifest.version + 1,
            folders=base_manifest.folders + new_folders,
            steps=base_manifest.steps
            | ({load_id.name: load_id.step} if load_id else {}),
            last_serial=max(base_manifest.last_serial, observation.get["serial"] or 0),
            last_removal=base_manifest.last_removal,
        )
        self._folder.write_new_text(
            f"{staging_dir}/{MANIFEST_FILE}", json.dumps(asdict(new_manifest))
        )
        if self.contents().version != base_manifest.version:
            raise RuntimeError(
                f"another job changed {self.path} during this write; nothing was published"
            )
        self._folder.rename(staging_dir, commit_dir)
        self._last_read, self._last_seen = None, commit_dir
        log.info(
            "wrote %d rows to %s/%s", observation.get["rows"], self.path, commit_dir
        )
