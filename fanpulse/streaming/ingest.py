"""Streaming ingestion of raw files into the store."""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fanpulse.folders import Folder
from fanpulse.operators.cleaning import clean_tweets, parse_lines
from fanpulse.scratch import cached
from fanpulse.sources.feed import FILE_METADATA_COLUMNS, Feed, assign_line_ids
from fanpulse.sources.store import append_tweets, open_store
from fanpulse.sources.table import LoadId
from fanpulse.streaming.runner import (
    FILES_PER_BATCH,
    build_file_stream_reader,
    start_foreach_batch,
)


def stream_ingest_tweets(
    spark: SparkSession,
    feed_path: str,
    store_path: str,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Append each input file in a feed folder to the store exactly once. Files must be placed there atomically.

    Files whose names start with an underscore are discovered at startup and after each batch.
    """
    store = open_store(spark, store_path)
    # Each feed folder has its own checkpoint and batch id sequence.
    load_name = f"feed-{hashlib.sha256(Folder(spark, feed_path).uri().encode()).hexdigest()[:16]}"
    feed = Feed(spark, feed_path, copies=f"{store.path}/copies/{load_name}")

    def process_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        with cached(batch_df):
            files = batch_df.select("file_name", "file_size").distinct()
            append_tweets(
                assign_line_ids(batch_df, files, 2 * files_per_batch), store, load_id
            )
        store.compact()
        feed.copy_new_files()

    lines = feed.lines(build_file_stream_reader(spark, files_per_batch))
    tweets = clean_tweets(
        parse_lines(lines), keep=["file_name", *FILE_METADATA_COLUMNS]
    )
    return start_foreach_batch(tweets, process_batch, store.path, every, load_name)
