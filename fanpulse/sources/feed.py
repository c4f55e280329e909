"""Readers for the raw feed: a directory of JSON Lines files whose names sort naturally in capture order.

Files are read as text and then parsed, so malformed lines can be counted and quarantined. Spark skips files
whose names start with an underscore as metadata, so those are read from prefixed copies.
"""

import re
from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    monotonically_increasing_id,
    raise_error,
    replace,
    rtrim,
    substr,
    substring_index,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from fanpulse.folders import Folder
from fanpulse.operators.cleaning import file_sort_keys, is_input_file, parse_lines
from fanpulse.operators.ranking import bucket_by_range, with_running_agg
from fanpulse.operators.skew import fits_in_task_memory
from fanpulse.schemas import RAW_TWEET
from fanpulse.scratch import new_scratch_path

# Upper bound on lines per task: a task reads 128 MiB by default, and each line takes at least one byte.
MAX_LINES_PER_TASK = 1 << 27
# monotonically_increasing_id stores the row index within each partition in the lower 33 bits.
ROW_IN_TASK_MASK = (1 << 33) - 1
# Scanned lines must retain these columns, `file_name` and their row order until line IDs are assigned.
FILE_METADATA_COLUMNS = ("file_size", "file_block_start")
COPY_PREFIX = "copy"


class Feed:
    """Reader for a feed directory. Underscore-prefixed files are copied to `copies`, or to scratch space if unset."""

    def __init__(self, spark: SparkSession, folder: str, copies: str | None = None):
        self._spark = spark
        self._root = Folder(spark, folder)
        if not self._root.is_folder():
            raise FileNotFoundError(f"no feed folder at {folder}")
        self._copies = None
        if copies or self._root.find_last("_*.json"):
            self._copies = Folder(spark, copies or new_scratch_path(spark, "feed"))
            self._copies.create()
            self.copy_new_files()

    def copy_new_files(self) -> None:
        """Copy any underscore-prefixed files that have not been copied yet."""
        copied_names = {
            name.removeprefix(COPY_PREFIX)
            for name in self._copies.find(f"{COPY_PREFIX}*")
        }
        for name in self._root.sizes("_*.json").keys() - copied_names:
            self._root.copy_to(name, self._copies, COPY_PREFIX + name)

    def files(self) -> DataFrame:
        """Return the `file_name` and `file_size` of each non-empty input file without reading its contents."""
        # Spark partitions the scan by file size, which creates far too many tasks for a metadata-only read.
        return self._scan(self._spark.read.format("binaryFile")).coalesce(
            self._spark.sparkContext.defaultParallelism
        )

    def all_files(self) -> DataFrame:
        """Like `files`, but include empty files. Scans return no rows for them, so they come from `inputFiles()`."""

        def list_folder(folder: Folder) -> DataFrame:
            scan = (
                self._spark.read.format("binaryFile")
                .option("recursiveFileLookup", True)
                .load(folder.uri())
            )
            paths = self._spark.createDataFrame(
                [(path,) for path in scan.inputFiles()], "path string"
            )
            return self._input_files(
                folder, paths, col("path"), substring_index("path", "/", -1)
            )

        return (
            self._of_each_folder(list_folder)
            .join(self.files(), "file_name", "left")
            .fillna({"file_size": 0})
        )

    def lines(
        self, reader: DataStreamReader | None = None, names: Sequence[str] | None = None
    ) -> DataFrame:
        """Read lines, without IDs, from all input files or only `names`. Pass a stream reader for a streaming read."""
        text_reader = (
            (reader or self._spark.read).format("text").option("lineSep", "\n")
        )
        return self._scan(
            text_reader,
            "_metadata.file_block_start",
            _strip_carriage_return("value"),
            names=names,
        )

    def _scan(
        self,
        reader: DataFrameReader | DataStreamReader,
        *columns: Column | str,
        names: Sequence[str] | None = None,
    ) -> DataFrame:
        def scan_folder(folder: Folder) -> DataFrame | None:
            paths = folder.uri() if names is None else self._paths(folder, names)
            if not paths:
                return None
            # Recursive lookup disables partition discovery for subdirectories named like `a=b`. The filters
            # use only file metadata, so Spark pushes them down to the file listing and opens only matching files.
            files = reader.option("recursiveFileLookup", True).load(paths)
            path = col("_metadata.file_path")
            name = col("_metadata.file_name")
            return self._input_files(
                folder, files, path, name, "_metadata.file_size", *columns
            )

        return self._of_each_folder(scan_folder)

    def _of_each_folder(
        self, read_folder: Callable[[Folder], DataFrame | None]
    ) -> DataFrame:
        dfs = (read_folder(folder) for folder in (self._root, self._copies) if folder)
        return reduce(DataFrame.union, (df for df in dfs if df is not None))

    def _paths(self, folder: Folder, names: Sequence[str]) -> list[str]:
        prefix = COPY_PREFIX if folder is self._copies else ""
        path_prefix = f"{folder.uri()}/{prefix}"
        escape_glob = partial(re.sub, r"[\\*?\[\]{}]", r"\\\g<0>")
        return [
            path_prefix + escape_glob(name)
            for name in names
            if name.startswith("_") == bool(prefix)
        ]

    def _input_files(
        self, folder: Folder, df: DataFrame, path: Column, name: Column, *columns
    ) -> DataFrame:
        is_top_level = path.rlike(
            rf"^[^:/]+:(?://[^/]*)?+(?:/[^/]++){{{folder.depth() + 1}}}\z"
        )
        name = url_decode(replace(name, lit("+"), lit("%2B")))
        is_copy = folder is self._copies
        original_name = substr(name, lit(len(COPY_PREFIX) + 1)) if is_copy else name
        top_level_df = df.filter(is_top_level).select(
            original_name.alias("file_name"), *columns
        )
        return top_level_df.filter(
            is_input_file("file_name") & (col("file_name").startswith("_") == is_copy)
        )


def list_input_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `file_name` and `file_size` of each input file without reading its contents."""
    return Feed(spark, folder).all_files()


def _strip_carriage_return(line_col: str) -> Column:
    return (
        when(col(line_col).endswith("\r"), rtrim(line_col, lit("\r")))
        .otherwise(col(line_col))
        .alias("raw_line")
    )


def _compute_line_id_offsets(files: DataFrame, max_files: int | None) -> DataFrame:
    """Compute the `start` of each file's line ID range. Listings too large to broadcast are summed in range buckets."""
    range_size = col("file_size") + MAX_LINES_PER_TASK
    start = (col("end") - range_size).alias("start")
    if fits_in_task_memory(max_files or files.count()):
        ranges = files.withColumn(
            "end", F.sum(range_size).over(Window.orderBy(*file_sort_keys()))
        )
        return broadcast(ranges.select("file_name", start))
    return with_running_agg(
        bucket_by_range(files, file_sort_keys()), file_sort_keys(), end=range_size
    ).select("file_name", start)


def assign_line_ids(
    lines: DataFrame, files: DataFrame, max_files: int | None = None
) -> DataFrame:
    """Assign each scanned line of `files` a `line_id` that increases in capture order but is not consecutive.

    Each file gets an ID range that covers its size in bytes. IDs within a file split start at the split's
    byte offset, so large files stay splittable and the lines do not need to be sorted or counted.
    """
    overflow_error = raise_error(
        "a task reads too many lines to number them; lower spark.sql.files.maxPartitionBytes"
    )
    position = col("file_block_start") + when(
        col("row") < MAX_LINES_PER_TASK, col("row")
    ).otherwise(overflow_error)
    return (
        lines.withColumn(
            "row", monotonically_increasing_id().bitwiseAND(ROW_IN_TASK_MASK)
        )
        .withColumn("position", position)
        .join(_compute_line_id_offsets(files, max_files), "file_name")
        .select(
            (col("start") + col("position")).alias("line_id"),
            *lines.drop(*FILE_METADATA_COLUMNS).columns,
        )
    )


def list_earliest_files(files: DataFrame, limit: int) -> list[str]:
    """Return up to `limit` file names, earliest first."""
    if limit < 1:
        raise ValueError(f"the number of files must be at least 1, not {limit}")
    return [
        row.file_name
        for row in files.select("file_name").orderBy(*file_sort_keys()).take(limit)
    ]


def read_lines(
    spark: SparkSession, folder: str, max_files: int | None = None
) -> DataFrame:
    """Read a feed directory as `line_id, file_name, raw_line`, limited to the earliest `max_files` files if set."""
    feed = Feed(spark, folder)
    lines, files = feed.lines(), feed.files()
    if max_files is not None:
        is_selected = col("file_name").isin(
            list_earliest_files(feed.all_files(), max_files)
        )
        lines = lines.filter(is_selected)
        files = files.filter(is_selected)
    return assign_line_ids(lines, files, max_files)


def read_raw_tweets(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each line in a feed directory as a nested raw tweet. Non-tweet lines produce all-null rows."""
    return parse_lines(Feed(spark, folder).lines()).select(*RAW_TWEET.names)


def union_batches(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read raw tweets from feed directories, files or glob patterns in a single pass, without deduplicating."""
    folders = [path for path in paths if Folder(spark, path).is_folder()]
    scans = [Feed(spark, folder).lines().select("raw_line") for folder in folders]
    if file_patterns := [path for path in paths if path not in folders]:
        scans.append(
            spark.read.text(file_patterns, lineSep="\n").select(
                _strip_carriage_return("value")
            )
        )
    return parse_lines(reduce(DataFrame.union, scans)).select(*RAW_TWEET.names)
