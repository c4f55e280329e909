"""Summary tables that are refreshed incrementally, without rereading tweets from earlier loads."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from fanpulse.functions.labels import total
from fanpulse.operators.estimates import build_daily_user_sketches, merge_user_sketches
from fanpulse.operators.figures import kpi_agg, sums
from fanpulse.operators.selection import is_retweet
from fanpulse.sources.table import UNPARTITIONED, LoadId, Table, partition_by_day

Transform = Callable[[DataFrame], DataFrame]
FACTS_SOURCE = "facts"

ROLLUP_KEY_SCHEMA = "date_only string, lang string, is_retweet boolean"
ROLLUP_FACT_SCHEMA = f"{ROLLUP_KEY_SCHEMA}, user_handle string, tweets bigint, retweets bigint, favorites bigint"
ROLLUP_SCHEMA = f"{ROLLUP_KEY_SCHEMA}, tweets bigint, users bigint, retweets bigint, favorites bigint"
USER_SKETCH_SCHEMA = "tweet_day date, tweets bigint, sketch binary"


@dataclass(frozen=True)
class IncrementalSummary:
    """A result table and the fact table it is computed from.

    Exact distinct counts are not additive across loads, so `condense` pre-aggregates each load into facts, such
    as one row per user and day, and `finish` recomputes the result for partitions with new facts. `finish` must
    process each partition independently.
    """

    facts: Table
    result: Table
    condense: Transform
    finish: Transform

    def refresh(self, df: DataFrame, load_id: LoadId) -> None:
        """Apply a load idempotently, and complete any work left by an interrupted refresh."""
        self.facts.append(self.condense(df), load_id)
        self.facts.compact()
        facts_snapshot = self.facts.contents()
        if stale_partitions := facts_snapshot.partitions(
            written_after=self.result.contents().last_step(FACTS_SOURCE)
        ):
            unchanged = self.result.read([UNPARTITIONED]).filter(
                ~self.facts.partition.isin(*stale_partitions)
            )
            refreshed = self.finish(self.facts.read(stale_partitions)).unionByName(
                unchanged
            )
            self.result.rewrite(
                {*stale_partitions, UNPARTITIONED},
                refreshed,
                LoadId(FACTS_SOURCE, facts_snapshot.version),
            )

    def existing(self) -> Self:
        """Return this summary after checking that it exists, so a mistyped path is not treated as an empty summary."""
        self.facts.existing()
        return self

    def read(self) -> DataFrame:
        """Read the current result table."""
        return self.result.read()


def daily_rollup(spark: SparkSession, path: str) -> IncrementalSummary:
    """Open the rollup of tweets, users, retweets and favourites by day, language and retweet flag."""
    group_keys = ["date_only", "lang", "is_retweet"]

    def aggregate_by_user(tweets: DataFrame) -> DataFrame:
        grouped = tweets.withColumn("is_retweet", is_retweet()).groupBy(
            *group_keys, "user_handle"
        )
        return grouped.agg(
            kpi_agg("tweets"),
            kpi_agg("retweets"),
            total("favorite_count").alias("favorites"),
        )

    def aggregate_by_group(facts: DataFrame) -> DataFrame:
        return facts.groupBy(*group_keys).agg(
            kpi_agg("users"), *sums("tweets", "retweets", "favorites")
        )

    fact_table = Table(
        spark, f"{path}/facts", ROLLUP_FACT_SCHEMA, partition_by_day("date_only")
    )
    return IncrementalSummary(
        fact_table,
        Table(spark, f"{path}/result", ROLLUP_SCHEMA),
        aggregate_by_user,
        aggregate_by_group,
    )


def refresh_user_sketches(tweets: DataFrame, path: str, load_id: LoadId) -> Table:
    """Merge a load into the daily user sketch table, which `estimate_rolling_users` uses for date range queries."""
    table = Table(tweets.sparkSession, path, USER_SKETCH_SCHEMA)
    table.rewrite(
        [UNPARTITIONED],
        merge_user_sketches(
            table.read().unionByName(build_daily_user_sketches(tweets))
        ),
        load_id,
    )
    return table
