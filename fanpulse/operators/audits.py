"""Consistency checks and repairs for the manually entered match, goal and country tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    get,
    inline,
    lit,
    stack,
    struct,
    trim,
    upper,
    when,
)

from fanpulse.functions.goals import scoring_side
from fanpulse.functions.times import parse_iso_date
from fanpulse.operators.football import (
    compute_group_records,
    home_margin,
    filter_scored_matches,
)
from fanpulse.operators.skew import skew_join
from fanpulse.schemas import MATCH_KEY, SIDES
from fanpulse.scratch import materialize

# Maps each flag column in the country table to its knock-out stage.
STAGE_FLAGS = {
    "last16": "Last-16",
    "qfinals": "QFinals",
    "sfinals": "SFinals",
    "finals": "Final",
}
# Match key variants that goal rows may use, most likely first: (cause, sides swapped, date offset in days).
MATCH_KEY_VARIANTS = (
    (None, False, 0),
    ("sides_swapped", True, 0),
    ("day_off", False, 1),
    ("day_off", False, -1),
)


def _shift_match_date(days: int) -> Column:
    return (
        date_add(parse_iso_date("match_date"), days).cast("string")
        if days
        else col("match_date")
    )


def find_orphan_goals(goals: DataFrame, matches: DataFrame) -> DataFrame:
    """Return match keys found only in the goal table, with the likely data entry error and match date.

    Each match is expanded into its candidate keys, so that the lookup is an equi-join.
    """
    keys, explanations = [], []
    for rank, (cause, swapped, day_offset) in enumerate(MATCH_KEY_VARIANTS):
        home, away = map(col, reversed(SIDES) if swapped else SIDES)
        key = (
            _shift_match_date(day_offset).alias("match_date"),
            home.alias("home"),
            away.alias("away"),
        )
        keys.append(struct(*key, lit(rank).alias("rank")))
        explanations.append(
            struct(
                lit(cause).alias("cause"),
                _shift_match_date(-day_offset).alias("likely_date"),
            )
        )

    candidate_keys = (
        matches.select(inline(array(*keys)))
        .groupBy(*MATCH_KEY)
        .agg(F.min("rank").alias("rank"))
    )
    return (
        goals.groupBy(*MATCH_KEY)
        .agg(count("*").alias("goals"))
        .join(candidate_keys, MATCH_KEY, "left")
        .filter(~col("rank").eqNullSafe(0))
        .withColumn("why", get(array(*explanations), col("rank")))
        .select(*MATCH_KEY, "goals", "why.*")
        .fillna({"cause": "unknown"})
    )


def repair_goals(goals: DataFrame, matches: DataFrame) -> DataFrame:
    """Return all goal rows, correcting data entry errors that would exclude them from the match join or the score.

    Orphan rows are reassigned to their likely match, with the cause in `refiled`. A `team_scored` value that differs
    from a side only in case or padding is normalized to that side's spelling and flagged in `respelled`.
    """
    repairable = find_orphan_goals(goals, matches).filter(col("cause") != "unknown")
    raw_team = col("team_scored")
    is_swapped = col("cause") == "sides_swapped"
    matching_sides = (
        when(upper(trim(raw_team)) == upper(trim(side)), col(side)) for side in SIDES
    )
    team = coalesce(
        when(scoring_side() != "other", raw_team), *matching_sides, raw_team
    )
    repairs = {
        "match_date": coalesce("likely_date", "match_date"),
        "home": when(is_swapped, col("away")).otherwise(col("home")),
        "away": when(is_swapped, col("home")).otherwise(col("away")),
        "team_scored": team,
        "refiled": col("cause"),
        "respelled": ~team.eqNullSafe(raw_team),
    }
    repaired = skew_join(goals, materialize(repairable), MATCH_KEY, "left").withColumns(
        repairs
    )
    return repaired.select(*goals.columns, "refiled", "respelled")


def audit_scores(matches: DataFrame, goals: DataFrame) -> DataFrame:
    """Return matches whose declared score does not reconcile with their goal rows."""
    declared = (
        filter_scored_matches(matches)
        .select(*MATCH_KEY, "home_goals", "away_goals")
        .distinct()
    )
    goal_counts = goals.groupBy(*MATCH_KEY).agg(
        *(
            count_if(scoring_side() == side).alias(f"counted_{side}")
            for side in ("home", "away", "other")
        )
    )

    def counts_equal(home: Column | int, away: Column | int) -> Column:
        return (
            (col("counted_home") == home)
            & (col("counted_away") == away)
            & (col("counted_other") == 0)
        )

    home = col("home_goals")
    away = col("away_goals")
    problem = (
        when(counts_equal(0, 0), "no_goal_rows")
        .when(counts_equal(away, home), "swapped")
        .otherwise("different")
    )
    joined = declared.join(goal_counts, MATCH_KEY, "left").fillna(0)
    return joined.filter(~counts_equal(home, away)).withColumn("problem", problem)


def audit_group_points(matches: DataFrame, countries: DataFrame) -> DataFrame:
    """Return teams whose declared group points are null or incorrect, and teams missing from the country table."""
    computed = compute_group_records(matches).withColumnRenamed(
        "points", "computed_points"
    )
    declared = countries.select(
        "country",
        col("group_score").alias("declared_points"),
        lit(True).alias("listed"),
    )
    problem = (
        when(col("listed").isNull(), "not_listed")
        .when(col("declared_points").isNull(), "no_points")
        .when(col("declared_points") != col("computed_points"), "wrong_points")
    )
    return (
        declared.distinct()
        .join(computed, "country", "full")
        .fillna(0, ["computed_points", "games"])
        .select(
            "country",
            "declared_points",
            "computed_points",
            "games",
            problem.alias("problem"),
        )
        .filter(col("problem").isNotNull())
    )


def audit_stage_flags(matches: DataFrame, countries: DataFrame) -> DataFrame:
    """Return stage and winner flags in the country table that are inconsistent with the team's matches."""
    margin = when(
        col("home_goals").isNotNull() & col("away_goals").isNotNull(), home_margin()
    )
    sides = stack(lit(2), "home", margin > 0, "away", margin < 0).alias(
        "country", "won"
    )
    conditions = {flag: col("stage") == stage for flag, stage in STAGE_FLAGS.items()}
    conditions["winner"] = conditions["finals"] & col("won")
    flags = array_compact(
        array(
            *(when(bool_or(condition), flag) for flag, condition in conditions.items())
        )
    )
    expected_flags = (
        matches.select("stage", sides).groupBy("country").agg(flags.alias("earned"))
    )

    declared = countries.unpivot(
        "country", list(conditions), "flag", "declared"
    ).distinct()
    computed = when(array_contains("earned", col("flag")), "Y").otherwise("N")
    joined = declared.join(expected_flags, "country", "left").select(
        *declared.columns, computed.alias("computed")
    )
    return joined.filter(~col("declared").eqNullSafe(col("computed")))
