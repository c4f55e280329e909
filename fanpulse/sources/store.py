"""The tweet store: cleaned tweets, partitioned by day, with IDs assigned in arrival order."""

from collections.abc import Collection, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, raise_error, try_add, when
from pyspark.sql.types import StructField, StructType

from fanpulse.folders import Folder
from fanpulse.schemas import STORED_TWEET, TEXT
from fanpulse.sources.table import LoadId, Table

# Each row records its raw source file.
STORE_ROW = StructType([*STORED_TWEET, StructField("file_name", TEXT)])


def open_store(spark: SparkSession, path: str) -> Table:
    """Return the store at `path`. The table is created on first write."""
    return Table(spark, path, STORE_ROW, serial="store_id", day="date_only")


def import_store(stored_tweets: DataFrame, path: str) -> Table:
    """Create a store from rows that already have a `store_id`, such as an export of another store."""
    store = open_store(stored_tweets.sparkSession, path)
    df = stored_tweets.withColumn("file_name", lit(None).cast(TEXT))
    store.replace(df, store.is_arranged(df))
    return store


def with_store_ids(tweets: DataFrame, store: Table) -> DataFrame:
    """Assign new tweets a `store_id` above all existing IDs, ordered by `line_id`, which must be non-negative."""
    store_id = when(
        col("line_id") >= 0, try_add("line_id", lit(store.contents().last_serial + 1))
    )
    invalid_id_error = raise_error(
        "a line_id is negative, or too large to follow the stored ids"
    )
    return tweets.withColumn("store_id", coalesce(store_id, invalid_id_error)).drop(
        "line_id"
    )


def append_tweets(
    tweets: DataFrame, store: Table, load_id: LoadId | None = None
) -> None:
    """Append cleaned tweets without deduplicating. Passing a `load_id` makes retries idempotent."""
    store.append(with_store_ids(tweets, store), load_id)


def replace_tweets(tweets: DataFrame, store: Table) -> None:
    """Overwrite the store with cleaned tweets. A failed write raises and leaves the store unchanged."""
    store.replace(with_store_ids(tweets, store))


def load_tweets(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = tuple(STORED_TWEET.names),
    days: Collection[str] | None = None,
) -> DataFrame:
    """Read a store, or a plain Parquet export of one, with the declared types.

    Columns missing from an export are omitted, so reports can distinguish them from all-null columns.
    """
    if not Folder(spark, path).exists():
        raise FileNotFoundError(f"no tweet store at {path}")
    store = open_store(spark, path)
    if store.exists():
        return store.read(days).select(*columns)

    tweets = spark.read.schema(STORED_TWEET).parquet(path)
    available_columns = _physical_columns(spark, path)
    if days is not None:
        tweets = tweets.filter(col("date_only").isin(*days))
    return tweets.select(*(name for name in columns if name in available_columns))


def _physical_columns(spark: SparkSession, path: str) -> list[str]:
    try:
        return spark.read.parquet(path).columns
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return STORED_TWEET.names
