"""Compute all dashboard panels in a single pass over the tweets.

Nearly every panel counts labels of some kind: days, hashtags, words or clients. The scan unpivots each tweet's
labels so that one aggregation can count them all. Later steps operate on one row per distinct label.
"""

from collections.abc import Collection, Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count,
    desc,
    explode,
    inline,
    lit,
    row_number,
    struct,
    transform,
    when,
)

from fanpulse.functions.labels import percent, source_label, total
from fanpulse.functions.text import Tokenizer, may_contain_keyword, split_on_spaces

# Source column for each label kind.
LABEL_COLUMNS = {
    "language": "lang",
    "day": "date_only",
    "user": "user_handle",
    "location": "user_location",
    "source": "source",
    "hashtag": "hashtags",
    "keyword": "text",
}


class Panel(NamedTuple):
    """A dashboard panel showing labels of one `kind`, optionally restricted to the `limit` most frequent."""

    name: str
    kind: str
    limit: int | None = None
    share_of: Literal["tweets", "panel"] | None = None


def _label_array(kind: str) -> Column:
    column = LABEL_COLUMNS[kind]
    if kind == "keyword":
        return split_on_spaces(column)
    return col(column) if kind == "hashtag" else array(column)


def count_labels(
    tweets: DataFrame,
    kinds: Collection[str] = tuple(LABEL_COLUMNS),
    by: Sequence[str] = (),
) -> DataFrame:
    """Count each `label` of the given kinds as `n`, optionally per group. Also sum `retweets` for languages.

    Labels are not yet normalized: keywords are raw tokens and clients are HTML anchors. Counts are additive
    across groups and loads.
    """
    id_cols = [*by, "retweet_count"]
    kind = col("kind")
    return (
        tweets.select(*id_cols, *(_label_array(name).alias(name) for name in kinds))
        .unpivot(id_cols, list(kinds), "kind", "labels")
        .withColumn("label", explode("labels"))
        .filter(may_contain_keyword("label") | (kind != "keyword"))
        .groupBy(*by, "kind", "label")
        .agg(
            count("*").alias("n"),
            total(when(kind == "language", col("retweet_count"))).alias("retweets"),
        )
    )


def _entry(kind: Column | str, label: Column | str, n: Column | int) -> Column:
    return struct(lit(kind).alias("kind"), lit(label).alias("label"), lit(n).alias("n"))


def build_label_entries(counts: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Convert `count_labels` output to panel and KPI entries with columns `kind, label, n`."""
    kind = col("kind")
    label = col("label")
    n = col("n")
    label_entry = _entry(kind, label, n)
    non_null_flag = label.isNotNull().cast("long")
    kpi_entries = _entry("kpi", "tweets", n), _entry("kpi", "retweets", col("retweets"))
    entries = (
        when(
            kind == "keyword",
            transform(tokenizer("label"), lambda word: _entry(kind, word, n)),
        )
        .when(kind == "source", array(_entry(kind, source_label(label), n)))
        .when(kind == "user", array(_entry("kpi", "users", non_null_flag)))
        .when(
            kind == "location",
            array(label_entry, _entry("kpi", "locations", non_null_flag)),
        )
        .when(kind == "language", array(label_entry, *kpi_entries))
        .otherwise(array(label_entry))
    )
    return counts.select(inline(entries))


def build_top_tweet_entries(top_tweets: DataFrame) -> DataFrame:
    """Convert each `top_retweeted` row to panel entries for its retweet count and contribution to author impact."""
    retweets = col("retweet_count")
    tweet_entry = _entry("top_tweet", col("place").cast("string"), retweets)
    impact_entry = _entry("impact", col("user_handle"), coalesce(retweets, lit(0)))
    return top_tweets.select(inline(array(tweet_entry, impact_entry)))


def aggregate_panels(
    entries: DataFrame, panels: Sequence[Panel], kpi_names: Sequence[str]
) -> DataFrame:
    """Aggregate entries into one table of `panel, label, n, pct` in display order. Missing KPIs default to 0."""
    kind = col("kind")
    label = col("label")
    n = col("n")
    kpi_defaults = entries.sparkSession.range(1, numPartitions=1).select(
        lit("kpi"), explode(lit([*kpi_names])), lit(0)
    )
    label_totals = (
        entries.union(kpi_defaults)
        .filter(
            when(kind == "kpi", label.isin(*kpi_names)).otherwise(label.isNotNull())
        )
        .groupBy("kind", "label")
        .agg(F.sum("n").alias("n"))
    )
    # Only a few top-k lists, the languages and the dates remain, so a single partition is enough.
    candidates = _filter_top_labels(label_totals, panels).repartition(1)
    panel_rows = candidates.select("*", inline(_panel_layout(panels))).filter(
        kind == col("shows")
    )

    sort_key = (
        when(kind == "kpi", array_position(lit([*kpi_names]), label))
        .when(kind == "day", 0)
        .when(kind == "top_tweet", label.try_cast("long"))
        .when(kind == "impact", n)
        .otherwise(-n)
    )
    panel_window = Window.partitionBy("position")
    ranked_rows = panel_rows.withColumn(
        "place", row_number().over(panel_window.orderBy(sort_key, label))
    )
    visible_rows = ranked_rows.filter(col("place") <= coalesce("limit", "place"))

    total_tweets = F.max(when((kind == "kpi") & (label == "tweets"), n)).over(
        Window.partitionBy()
    )
    share_of = col("share_of")
    denominator = when(share_of == "tweets", total_tweets).when(
        share_of == "panel", F.sum(n).over(panel_window)
    )
    return (
        visible_rows.withColumn("pct", percent(n, denominator))
        .orderBy("position", "place")
        .select("panel", "label", "n", "pct")
    )


def _filter_top_labels(label_totals: DataFrame, panels: Sequence[Panel]) -> DataFrame:
    """Drop labels ranked outside every top-k limit. Each map task shuffles only its local top labels."""
    is_unlimited = col("kind").isin(
        *(panel.kind for panel in panels if panel.limit is None)
    )
    rank_window = Window.partitionBy("kind", when(is_unlimited, col("label"))).orderBy(
        desc("n"), "label"
    )
    max_limit = max(panel.limit or 1 for panel in panels)
    return (
        label_totals.withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= max_limit)
        .drop("place")
    )


def _panel_layout(panels: Sequence[Panel]) -> Column:
    rows = (
        struct(*map(lit, (position, *panel))) for position, panel in enumerate(panels)
    )
    row_type = "struct<position: int, panel: string, shows: string, limit: int, share_of: string>"
    return array(*(row.cast(row_type) for row in rows))
