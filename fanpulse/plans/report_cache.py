"""Pre-aggregated cache that serves both dashboards for any filter combination without rescanning tweets.

Changing a language filter should not trigger a full scan of the store, so each day partition is aggregated into label
counts and top tweets per cell, where a cell is a (language, is_retweet) combination. Every filter selects a subset
of cells, so the results are exact.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from fanpulse.operators.authors import TOP_TWEETS, retweet_sort_order, top_retweeted
from fanpulse.operators.figures import sums
from fanpulse.operators.panels import count_labels
from fanpulse.operators.ranking import top_k_per_group
from fanpulse.operators.selection import is_retweet, select_languages, select_tweets
from fanpulse.plans.reports import (
    EngagementReport,
    engagement_from_counts,
    overview_from_counts,
)
from fanpulse.schemas import STORED_TWEET
from fanpulse.sources.table import LoadId, Table, partition_by_day

CACHE_DIMENSIONS = ["store_day", "lang", "is_retweet"]
COUNT_SCHEMA = "store_day string, lang string, is_retweet boolean, kind string, label string, n bigint, retweets bigint"
STORE_SOURCE = "store"


class ReportCache:
    """A report cache stored at a path. Populate it either from one store with `catch_up`, or per load with `add`."""

    def __init__(self, spark: SparkSession, path: str):
        self.counts = Table(spark, f"{path}/counts", COUNT_SCHEMA, col("store_day"))
        self.top_tweets = Table(
            spark, f"{path}/top_tweets", STORED_TWEET, partition_by_day("date_only")
        )

    def add(self, tweets: DataFrame, load_id: LoadId) -> None:
        """Add a load of stored tweets idempotently. Safe to retry after an interruption."""
        self.counts.append(_count_labels_per_cell(tweets), load_id)
        self.top_tweets.append(_get_top_tweets_per_cell(tweets), load_id)
        self._compact()

    def catch_up(self, store: Table) -> None:
        """Sync the cache with all changes to the store. Safe to retry after an interruption.

        Appended rows are aggregated incrementally. Only day partitions that had rows removed are recomputed.
        """
        version = store.existing().contents().version
        _sync_from_store(store, version, self.counts, _count_labels_per_cell)
        _sync_from_store(store, version, self.top_tweets, _get_top_tweets_per_cell)
        self._compact()

    def _compact(self) -> None:
        self.counts.compact(
            condense=lambda counts: _sum_counts(counts, by=CACHE_DIMENSIONS)
        )
        self.top_tweets.compact(condense=_get_top_tweets_per_cell)

    def overview_report(self, langs: Sequence[str] | None = None) -> DataFrame:
        """Return the equivalent of `reports.overview_report` over all cached loads."""
        return overview_from_counts(self._chosen_counts(langs, include_retweets=True))

    def engagement_report(
        self, langs: Sequence[str] | None = None, include_retweets: bool = True
    ) -> EngagementReport:
        """Return the equivalent of `reports.engagement_report` over all cached loads."""
        candidates = select_tweets(
            self.top_tweets.existing().read(), langs, include_retweets
        )
        return engagement_from_counts(
            self._chosen_counts(langs, include_retweets), top_retweeted(candidates)
        )

    def _chosen_counts(
        self, langs: Sequence[str] | None, include_retweets: bool
    ) -> DataFrame:
        cell_counts = select_languages(self.counts.existing().read(), langs)
        return _sum_counts(
            cell_counts if include_retweets else cell_counts.filter(~col("is_retweet"))
        )


def _sync_from_store(
    store: Table,
    version: int,
    cache_table: Table,
    aggregate: Callable[[DataFrame], DataFrame],
) -> None:
    synced_version = cache_table.contents().last_step(STORE_SOURCE)
    if synced_version >= version:
        return
    old_snapshot = store.contents(max(synced_version, 0))
    new_snapshot = store.contents(version)
    load_id = LoadId(STORE_SOURCE, version)
    stale_days = old_snapshot.without(new_snapshot.folders).partitions()
    aggregated = aggregate(
        store.read_folders(
            {
                *new_snapshot.without(old_snapshot.folders).folders,
                *new_snapshot.folders_of(stale_days),
            }
        )
    )
    if stale_days:
        cache_table.rewrite(stale_days, aggregated, load_id)
    else:
        cache_table.append(aggregated, load_id)


def _with_cache_dimensions(tweets: DataFrame) -> DataFrame:
    return tweets.withColumns(
        {"store_day": partition_by_day("date_only"), "is_retweet": is_retweet()}
    )


def _count_labels_per_cell(tweets: DataFrame) -> DataFrame:
    # Sorting improves shuffle and file compression, as adjacent rows then differ mostly in their label suffix.
    return count_labels(
        _with_cache_dimensions(tweets), by=CACHE_DIMENSIONS
    ).sortWithinPartitions(*CACHE_DIMENSIONS, "kind", "label")


def _get_top_tweets_per_cell(tweets: DataFrame) -> DataFrame:
    # Select the top ids first to avoid sorting rows with tweet text. The date range bounds the broadcast size.
    top_ids = top_k_per_group(
        _with_cache_dimensions(tweets),
        CACHE_DIMENSIONS,
        retweet_sort_order(),
        TOP_TWEETS,
    ).select("store_id")
    return tweets.join(broadcast(top_ids), "store_id", "left_semi")


def _sum_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return counts.groupBy(*by, "kind", "label").agg(*sums("n", "retweets"))
