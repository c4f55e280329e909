"""Report tables for the overview and engagement dashboards.

Each dashboard is a single table of `panel, label, n, pct` in display order. Building it takes one scan of the store,
plus a second scan for the most retweeted tweets.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from fanpulse.functions.labels import language_label
from fanpulse.functions.text import split_keywords, word_keywords
from fanpulse.operators.authors import top_retweeted
from fanpulse.operators.clients import PIE_SOURCES, TOP_SOURCES
from fanpulse.operators.hashtags import TOP_HASHTAGS
from fanpulse.operators.keywords import TOP_KEYWORDS
from fanpulse.operators.panels import (
    LABEL_COLUMNS,
    Panel,
    count_labels,
    aggregate_panels,
    build_label_entries,
    build_top_tweet_entries,
)
from fanpulse.operators.places import TOP_LOCATIONS
from fanpulse.operators.selection import select_tweets

COMMON_PANELS = (
    Panel("day", "day"),
    Panel("language", "language", share_of="tweets"),
    Panel("hashtag", "hashtag", TOP_HASHTAGS, share_of="tweets"),
    Panel("keyword", "keyword", TOP_KEYWORDS),
)

OVERVIEW_KPIS = ("tweets", "users")
OVERVIEW_PANELS = (
    Panel("kpi", "kpi"),
    Panel("dominant", "language", 1),
    *COMMON_PANELS,
    Panel("source", "source", TOP_SOURCES, share_of="tweets"),
    Panel("source_pie", "source", PIE_SOURCES, share_of="panel"),
)

ENGAGEMENT_KPIS = ("tweets", "users", "retweets", "locations")
ENGAGEMENT_PANELS = (
    Panel("kpi", "kpi"),
    *COMMON_PANELS,
    Panel("source", "source", PIE_SOURCES, share_of="panel"),
    Panel("top_tweet", "top_tweet"),
    Panel("impact", "impact"),
    Panel("location", "location", TOP_LOCATIONS),
    Panel("leading_location", "location", 1),
)


class EngagementReport(NamedTuple):
    """The engagement dashboard: its panels, and its top tweets with author, text, day, language and client."""

    panels: DataFrame
    top_tweets: DataFrame


def overview_report(tweets: DataFrame, langs: Sequence[str] | None = None) -> DataFrame:
    """Build the KPI, daily volume, language, hashtag, keyword and client panels for the selected languages."""
    return overview_from_counts(
        _count_present_labels(select_tweets(tweets, langs).drop("user_location"))
    )


def engagement_report(
    tweets: DataFrame, langs: Sequence[str] | None = None, include_retweets: bool = True
) -> EngagementReport:
    """Build a report like the overview, adding a retweet filter, top tweets, their authors' impact and top locations."""
    filtered_tweets = select_tweets(tweets, langs, include_retweets)
    return engagement_from_counts(
        _count_present_labels(filtered_tweets), top_retweeted(filtered_tweets)
    )


def _count_present_labels(tweets: DataFrame) -> DataFrame:
    """Count labels for the available columns. If an export lacks a column, such as `source`, its panels are omitted."""
    return count_labels(
        tweets,
        [kind for kind, column in LABEL_COLUMNS.items() if column in tweets.columns],
    )


def overview_from_counts(counts: DataFrame) -> DataFrame:
    """Build the overview dashboard from the output of `count_labels`."""
    panels = aggregate_panels(
        build_label_entries(counts, split_keywords), OVERVIEW_PANELS, OVERVIEW_KPIS
    )
    label = when(col("panel") == "dominant", language_label("label")).otherwise(
        col("label")
    )
    return panels.withColumn("label", label)


def engagement_from_counts(
    counts: DataFrame, top_tweets: DataFrame
) -> EngagementReport:
    """Build the engagement dashboard from the outputs of `count_labels` and `top_retweeted`."""
    entries = build_label_entries(counts, word_keywords).union(
        build_top_tweet_entries(top_tweets)
    )
    return EngagementReport(
        aggregate_panels(entries, ENGAGEMENT_PANELS, ENGAGEMENT_KPIS), top_tweets
    )
