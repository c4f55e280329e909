"""Column expressions for goals. A goal time is a minute with optional added time: `7`, `45+2`, `113`."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    regexp_substr,
    struct,
    substring_index,
    when,
)

from fanpulse.functions.ordering import nulls_last_fields, numeric_sort_key

GOAL_TIME_PATTERN = r"^([0-9]+)(?:\+([0-9]+))?\z"
PLAUSIBLE_GOAL_TIME_PATTERN = r"^([0-9]{1,3})(?:\+([0-9]{1,2}))?\z"


def goal_struct() -> Column:
    """Build a struct of a goal's scorer, time and credited team."""
    return struct("player_scored", "goal_time", "team_scored")


def goal_time_sort_key(time: str) -> Column:
    """Build a chronological sort key. Unparseable times sort last, in code point order, followed by nulls."""
    minute, added = (
        regexp_extract(coalesce(time, lit("")), GOAL_TIME_PATTERN, group)
        for group in (1, 2)
    )
    return struct(
        (minute == "").alias("unreadable"),
        numeric_sort_key(minute).alias("minute"),
        numeric_sort_key(added).alias("added"),
        *nulls_last_fields(time),
    )


def goal_minute(time: Column | str) -> Column:
    """Extract the minute from a plausible goal time, or return null for any other value."""
    return substring_index(
        regexp_substr(time, lit(PLAUSIBLE_GOAL_TIME_PATTERN)), "+", 1
    ).cast("long")


def added_minutes(time: Column | str) -> Column:
    """Extract the added minutes from a plausible goal time, defaulting to 0."""
    return concat(lit("0"), regexp_extract(time, PLAUSIBLE_GOAL_TIME_PATTERN, 2)).cast(
        "long"
    )


def scoring_side() -> Column:
    """Return the side credited with a goal: `home`, `away` or `other`."""
    team = col("team_scored")
    return (
        when(team == col("home"), "home")
        .when(team == col("away"), "away")
        .otherwise("other")
    )
