"""Enrich each match with its goals and both teams' ranks. Supports both typed and all-string tables.

Data quality issues in the input are passed through unchanged; `audits` detects them.
"""

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, flatten, sort_array, struct

from fanpulse.functions.goals import goal_time_sort_key, goal_struct
from fanpulse.functions.ordering import nulls_last_fields
from fanpulse.operators.skew import SkewedKeys, many_to_many_join, skew_join
from fanpulse.schemas import MATCH_KEY, SIDES

LEADING_COLUMNS = ["away", "home", "match_date"]


def nest_goals(goals: DataFrame) -> DataFrame:
    """Collect goals into one `goals_detail` array per match key, sorted by goal time, scorer and team.

    Goals are first collected and sorted per goal time, which spreads a skewed match across tasks. The final
    aggregation only concatenates the sorted arrays in time order.
    """
    keyed_by_scorer = struct(
        *nulls_last_fields("player_scored"), *nulls_last_fields("team_scored"), "goal"
    )
    keyed_by_time = struct(goal_time_sort_key("goal_time"), "goals")
    return (
        goals.withColumn("goal", goal_struct())
        .groupBy(*MATCH_KEY, "goal_time")
        .agg(sort_array(collect_list(keyed_by_scorer)).getField("goal").alias("goals"))
        .groupBy(*MATCH_KEY)
        .agg(
            flatten(sort_array(collect_list(keyed_by_time)).getField("goals")).alias(
                "goals_detail"
            )
        )
    )


def attach_goals(matches: DataFrame, nested_goals: DataFrame) -> DataFrame:
    """Add `goals_detail` from `nest_goals`. It is null, never empty, for a match without goal rows."""
    return skew_join(matches, nested_goals, MATCH_KEY, "left")


def country_role(countries: DataFrame, side: Literal["home", "away"]) -> DataFrame:
    """Alias the country columns for the home or away side. Only the home side includes the group."""
    home_group_cols = [col("group_name").alias("home_group")] if side == "home" else []
    return countries.select(
        col("country").alias(side),
        col("world_ranking").alias(f"{side}_rank"),
        *home_group_cols,
    )


def attach_home_country(
    matches: DataFrame, countries: DataFrame, skewed_keys: SkewedKeys | None = None
) -> DataFrame:
    """Add `home_rank` and `home_group`, null for unmatched teams. Emits one row per matching country row."""
    return many_to_many_join(
        matches, country_role(countries, "home"), ["home"], skewed_keys
    )


def attach_away_country(
    matches: DataFrame, countries: DataFrame, skewed_keys: SkewedKeys | None = None
) -> DataFrame:
    """Add `away_rank`, null for unmatched teams. Emits one row per matching country row."""
    return many_to_many_join(
        matches, country_role(countries, "away"), ["away"], skewed_keys
    )


def enrich_matches(
    matches: DataFrame, goals: DataFrame, countries: DataFrame
) -> DataFrame:
    """Enrich every match with its goals, the home team's rank and group, and the away team's rank."""
    skewed_home_keys = SkewedKeys(matches, ["home"])
    # Duplicate country rows fan out the home join and can skew the away keys, so detect those after that join.
    skewed_away_keys = SkewedKeys(
        attach_home_country(matches.select(*SIDES), countries, skewed_home_keys),
        ["away"],
    )
    with_goals = attach_goals(matches, nest_goals(goals))
    enriched = attach_away_country(
        attach_home_country(with_goals, countries, skewed_home_keys),
        countries,
        skewed_away_keys,
    )
    return enriched.select(
        *LEADING_COLUMNS,
        *(name for name in enriched.columns if name not in LEADING_COLUMNS),
    )
