"""Helpers for streaming from the store and running `foreachBatch` jobs."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from fanpulse.folders import Folder
from fanpulse.schemas import STORED_TWEET
from fanpulse.sources.table import LoadId, Table

FILES_PER_BATCH = 10_000
# By default Spark ignores a file that is a week older than the newest, such as one restored from a backup.
ANY_FILE_AGE = "36500d"
SECONDS_BETWEEN_CHECKS = 5


def build_file_stream_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    """Build a stream reader that processes every file once, regardless of its age."""
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=ANY_FILE_AGE
    )


def read_tweet_stream(
    spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream stored tweets from Parquet files as they arrive under `path`."""
    return (
        build_file_stream_reader(spark, files_per_batch)
        .schema(STORED_TWEET)
        .option("recursiveFileLookup", True)
        .parquet(path)
    )


def run_store_stream(
    store: Table, path: str, start: Callable[[DataFrame, str], StreamingQuery]
) -> str:
    """Run a job on the store's snapshot and later appends until it terminates, and return its `live_table_path`.

    `start` takes the stream and the output table path. A stream cannot retract rows, so when rows in the store are
    deleted, merged or replaced, the job restarts from scratch in a new subfolder of `path`, even mid-run.
    """
    while True:
        manifest = store.existing().contents()
        last_run_dir = Folder(store.spark, path).find_last("from-*")
        version = (
            int(last_run_dir.removeprefix("from-"))
            if last_run_dir
            else manifest.version
        )
        version = version if version >= manifest.last_removal else manifest.version
        target_path = f"{path}/from-{version:010d}"
        query = start(_stream_from_version(store, version), target_path)
        try:
            while (
                not query.awaitTermination(SECONDS_BETWEEN_CHECKS)
                and store.contents().last_removal <= version
            ):
                continue
        finally:
            query.stop()
        if store.contents().last_removal <= version:
            return target_path


def live_table_path(spark: SparkSession, path: str) -> str:
    """Return the current location of the table that `run_store_stream` maintains under `path`."""
    last_run_dir = Folder(spark, path).find_last("from-*")
    return f"{path}/{last_run_dir}" if last_run_dir else path


def _stream_from_version(store: Table, version: int) -> DataFrame:
    """Stream the store's snapshot at `version` and all later appends."""
    commit_version = regexp_extract(
        "_metadata.file_path", r"/(\d+)-add/[^/]+/[^/]+$", 1
    ).cast("long")
    appended_df = read_tweet_stream(store.spark, f"{store.path}/[0-9]*-add").filter(
        commit_version > version
    )
    if folders := store.contents(version).folders:
        return read_tweet_stream(
            store.spark, f"{store.path}/{{{','.join(folders)}}}"
        ).union(appended_df)
    return appended_df


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, LoadId], None],
    table_path: str,
    every: str | None = None,
    name: str = "stream",
) -> StreamingQuery:
    """Call `process_batch` on each micro-batch of new or updated rows, with a `LoadId` for idempotent writes.

    With a trigger interval such as `1 minute`, the query keeps running. Otherwise it processes available data and stops.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{table_path}/_checkpoints/{name}")
        .foreachBatch(
            lambda batch_df, batch_id: process_batch(batch_df, LoadId(name, batch_id))
        )
        .trigger(**trigger)
        .start()
    )
