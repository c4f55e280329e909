"""Upserts and deletes for stored tweets. Both scan a few columns to find the affected day partitions and rewrite only those.

Unchanged rows are copied from the old files to the new ones without a shuffle.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from fanpulse.operators.cleaning import extract_deleted_ids, parse_tweets
from fanpulse.operators.figures import align_counts
from fanpulse.operators.selection import filter_not_null
from fanpulse.operators.skew import SkewedKeys, split_join_candidates, skew_join
from fanpulse.scratch import materialize
from fanpulse.sources.store import STORE_ROW, with_store_ids
from fanpulse.sources.table import LoadId, Table


def open_tweet_quarantine(store: Table) -> Table:
    """Open the quarantine table for rows that `upsert_tweets` cannot merge because `tweet_id` is null."""
    return Table(store.spark, f"{store.path}/without_id", STORE_ROW)


def upsert_tweets(lines: DataFrame, store: Table, load: LoadId) -> DataFrame:
    """Upsert tweets from feed lines into the store, keeping only the latest version of each tweet.

    Returns the store's rows with their `outcome`: inserted, updated or kept. An interrupted upsert can be
    retried with the same load id.
    """
    existing = store.read()
    max_existing_id = store.contents().last_serial
    incoming = materialize(with_store_ids(parse_tweets(lines), store))
    combined = existing.unionByName(incoming)
    open_tweet_quarantine(store).append(combined.filter(col("tweet_id").isNull()), load)

    # Track only duplicated tweet ids. After the first upsert there are few enough to broadcast.
    id_range_aggs = F.min("store_id").alias("first_id"), F.max("store_id").alias(
        "last_id"
    )
    id_ranges = (
        filter_not_null(combined, "tweet_id").groupBy("tweet_id").agg(*id_range_aggs)
    )
    duplicates = materialize(id_ranges.filter(col("first_id") < col("last_id")))
    hot_keys = SkewedKeys(combined, ["tweet_id"])
    version_key = ["tweet_id", "store_id"]
    is_existing = col("store_id") <= max_existing_id
    _, duplicate_candidates = split_join_candidates(
        combined.select(*version_key, "date_only"), duplicates, ["tweet_id"]
    )
    duplicate_versions = skew_join(
        duplicate_candidates, duplicates, ["tweet_id"], heavy=hot_keys
    )
    superseded = materialize(
        duplicate_versions.filter(col("store_id") < col("last_id")).select(
            *version_key, "date_only"
        )
    )

    null_id_rows = existing.filter(col("tweet_id").isNull()).select(*superseded.columns)
    affected_days = store.partitions_of(
        superseded.filter(is_existing).union(null_id_rows)
    )
    unchanged, existing_candidates = split_join_candidates(
        filter_not_null(store.read(affected_days), *version_key),
        superseded,
        version_key,
    )
    latest_incoming, incoming_candidates = split_join_candidates(
        filter_not_null(incoming, *version_key), superseded, version_key
    )
    false_positives = existing_candidates.unionByName(incoming_candidates).join(
        superseded, version_key, "left_anti"
    )
    store.rewrite(
        affected_days,
        latest_incoming.unionByName(false_positives),
        load,
        arranged=unchanged,
    )

    merged = store.read()
    outcome = when(col("first_id") <= max_existing_id, "updated").otherwise("inserted")
    inserts, update_candidates = split_join_candidates(
        merged.filter(~is_existing), duplicates, ["tweet_id"]
    )
    outcomes = (
        (merged.filter(is_existing), lit("kept")),
        (inserts, lit("inserted")),
        (update_candidates.join(duplicates, "tweet_id", "left"), outcome),
    )
    return reduce(
        DataFrame.union,
        (df.select(*STORE_ROW.names, label.alias("outcome")) for df, label in outcomes),
    )


def apply_delete_notices(lines: DataFrame, store: Table) -> DataFrame:
    """Delete all versions of the tweets that the feed lines report as deleted, and reconcile row counts per day.

    The old files remain on disk until they are vacuumed; see `Table.unused_paths`.
    """
    existing = store.read()
    deleted_ids = materialize(extract_deleted_ids(lines))
    hot_keys = SkewedKeys(existing, ["tweet_id"])

    def count_per_day(df: DataFrame, alias: str) -> DataFrame:
        return df.groupBy("date_only").agg(count("*").alias(alias))

    _, candidate_keys = split_join_candidates(
        existing.select("store_id", "tweet_id", "date_only"), deleted_ids, ["tweet_id"]
    )
    deleted_counts = materialize(
        count_per_day(
            skew_join(candidate_keys, deleted_ids, ["tweet_id"], "left_semi", hot_keys),
            "rows_deleted",
        )
    )
    if affected_days := store.partitions_of(deleted_counts):
        unchanged, candidates = split_join_candidates(
            store.read(affected_days), deleted_ids, ["tweet_id"]
        )
        store.rewrite(
            affected_days,
            skew_join(candidates, deleted_ids, ["tweet_id"], "left_anti", hot_keys),
            arranged=unchanged,
        )
    return align_counts(
        ["date_only"],
        count_per_day(existing, "rows_before"),
        deleted_counts,
        count_per_day(store.read(), "rows_after"),
    )
