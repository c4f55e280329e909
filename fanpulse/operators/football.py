"""Team, scorer and goal statistics. Fully identical rows are treated as duplicate entries and counted once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    inline,
    lit,
    nullif,
    signum,
    struct,
    when,
)

from fanpulse.functions.goals import added_minutes, goal_minute, scoring_side
from fanpulse.functions.labels import percent, total
from fanpulse.operators.ranking import (
    bucket_by_range,
    with_row_number,
    with_running_agg,
    with_rank,
)
from fanpulse.operators.selection import filter_not_null
from fanpulse.operators.skew import SkewedKeys, skew_join
from fanpulse.schemas import MATCH_KEY, SIDE_STATS, SIDES

RANK_GAP_BUCKET_SIZE = 10
POINTS_FOR_WIN = 3
POINTS_FOR_DRAW = 1


def is_group_game() -> Column:
    """Return whether a match is in the group stage, or false if its stage is null."""
    return coalesce(col("stage").startswith("Group"), lit(False))


def home_margin() -> Column:
    """Return a scored match's margin: positive for a home win, negative for a loss, else 0. Shoot-outs decide draws."""
    goal_difference = nullif(col("home_goals") - col("away_goals"), lit(0))
    return coalesce(goal_difference, col("home_pk_made") - col("away_pk_made"), lit(0))


def filter_scored_matches(matches: DataFrame) -> DataFrame:
    """Keep matches where both scores are non-null."""
    return filter_not_null(matches, "home_goals", "away_goals")


def unpivot_team_games(matches: DataFrame, stat_names: Sequence[str] = ()) -> DataFrame:
    """Unpivot each match to one row per `team`, with `goals_for`, `goals_against`, `margin` and the given stats."""

    def build_team_struct(side: str, opponent: str) -> Column:
        return struct(
            col(side).alias("team"),
            col(f"{side}_goals").alias("goals_for"),
            col(f"{opponent}_goals").alias("goals_against"),
            *(col(f"{side}_{name}").alias(name) for name in stat_names),
        )

    games = matches.select(
        "match_date",
        inline(
            array(build_team_struct("home", "away"), build_team_struct("away", "home"))
        ),
    )
    return games.withColumn("margin", col("goals_for") - col("goals_against"))


def get_best_rankings(countries: DataFrame) -> DataFrame:
    """Return one row per `team` with its best world and tournament rankings."""
    ranking_aggs = (
        F.min(name).alias(name) for name in ("world_ranking", "tournament_ranking")
    )
    return countries.groupBy(col("country").alias("team")).agg(*ranking_aggs)


def attach_teams(
    matches: DataFrame, teams: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Left join a table with one row per `team` to both sides, prefixing its columns with `home_` and `away_`.

    Skewed team keys are detected from `like`, which defaults to `matches`.
    """
    like = matches if like is None else like
    for side in SIDES:
        prefixed_teams = teams.toDF(
            *(side if name == "team" else f"{side}_{name}" for name in teams.columns)
        )
        matches = skew_join(
            matches, prefixed_teams, [side], "left", SkewedKeys(like, [side])
        )
    return matches


def compute_team_statistics(matches: DataFrame) -> DataFrame:
    """Aggregate each team's results and match statistics over home and away games, ignoring shoot-outs."""
    margin = col("margin")
    sum_cols = (
        "goals_for",
        "goals_against",
        "shots",
        "shots_on_target",
        "fouls",
        "yellow",
        "red",
    )
    return (
        unpivot_team_games(filter_scored_matches(matches).distinct(), SIDE_STATS)
        .groupBy("team")
        .agg(
            count("*").alias("games"),
            count_if(margin > 0).alias("wins"),
            count_if(margin == 0).alias("draws"),
            count_if(margin < 0).alias("losses"),
            *(total(name).alias(name) for name in sum_cols),
            avg("possession").alias("mean_possession"),
        )
    )


def compute_group_records(matches: DataFrame) -> DataFrame:
    """Compute `games`, `points`, `goal_difference` and `goals_for` per `country` from scored group games."""
    points = (
        when(col("margin") > 0, POINTS_FOR_WIN)
        .when(col("margin") == 0, POINTS_FOR_DRAW)
        .otherwise(0)
    )
    games = unpivot_team_games(
        filter_scored_matches(matches).filter(is_group_game()).distinct()
    )
    return games.groupBy(col("team").alias("country")).agg(
        count("*").alias("games"),
        F.sum(points).alias("points"),
        F.sum("margin").alias("goal_difference"),
        F.sum("goals_for").alias("goals_for"),
    )


def compute_group_standings(matches: DataFrame, countries: DataFrame) -> DataFrame:
    """Compute group standings from match results, alongside each team's best declared place in `countries`.

    Teams are ordered by points, goal difference and goals scored, and then by name.
    """
    grouped_countries = filter_not_null(countries, "group_name").groupBy(
        "group_name", "country"
    )
    ranking_cols = ["points", "goal_difference", "goals_for"]
    teams = grouped_countries.agg(F.min("group_ranking").alias("declared_place")).join(
        compute_group_records(matches), "country", "left"
    )
    order = [*map(desc, ranking_cols), "country"]
    standings = with_row_number(
        teams.fillna(0, ["games", *ranking_cols]), order, ["group_name"]
    )
    return standings.select(
        "group_name", "place", "country", "games", *ranking_cols, "declared_place"
    )


def rank_scorers(goals: DataFrame) -> DataFrame:
    """Rank scorers by goals, excluding own goals. Players with the same name in different teams are kept separate."""
    scorer_key = ["team_scored", "player_scored"]
    credited_goals = (
        filter_not_null(goals, *scorer_key)
        .filter(~col("own_goal").eqNullSafe("Y"))
        .distinct()
    )
    scorers = credited_goals.groupBy(*scorer_key).agg(
        count("*").alias("goals"),
        count_if(col("penalty") == "Y").alias("penalty_goals"),
        count_distinct(*MATCH_KEY).alias("games_scored_in"),
    )
    return with_rank(scorers, "goals")


def build_goal_timeline(goals: DataFrame) -> DataFrame:
    """Number each match's goals and add the running score and `effect`. Goals with unparseable times are dropped."""
    goal_cols = ["goal_minute", "added_minutes", "player_scored", "team_scored"]
    parsed_goals = goals.withColumns(
        {
            "goal_minute": goal_minute("goal_time"),
            "added_minutes": added_minutes("goal_time"),
        }
    )
    distinct_goals = (
        filter_not_null(parsed_goals, "goal_minute")
        .select(*MATCH_KEY, *goal_cols)
        .distinct()
    )
    order = [asc_nulls_last(name) for name in goal_cols]
    side = scoring_side()
    running_scores = with_running_agg(
        bucket_by_range(distinct_goals, [*MATCH_KEY, *order]),
        order,
        MATCH_KEY,
        goal_no=lit(1),
        home_score=(side == "home").cast("int"),
        away_score=(side == "away").cast("int"),
    )
    lead = (col("home_score") - col("away_score")) * when(side == "home", 1).when(
        side == "away", -1
    )
    effect = (
        when(lead < 0, "pulls_back")
        .when(lead == 0, "equalises")
        .when(lead == 1, "takes_lead")
        .when(lead > 1, "extends_lead")
    )
    return running_scores.select(
        *MATCH_KEY,
        "goal_no",
        *goal_cols,
        "home_score",
        "away_score",
        effect.alias("effect"),
    )


def compute_ranking_upsets(matches: DataFrame, countries: DataFrame) -> DataFrame:
    """Compute how often the lower-ranked team wins, by stage and world ranking gap. Shoot-outs decide draws."""
    ranks = get_best_rankings(countries).select(
        "team", col("world_ranking").alias("rank")
    )
    games = attach_teams(filter_scored_matches(matches).distinct(), ranks, like=matches)
    rank_gap = col("away_rank") - col("home_rank")
    favourite_result = signum(home_margin()) * signum(rank_gap)
    return (
        games.filter(rank_gap != 0)
        .groupBy(
            "stage",
            (F.abs(rank_gap) - F.abs(rank_gap) % RANK_GAP_BUCKET_SIZE).alias(
                "gap_band"
            ),
        )
        .agg(
            count("*").alias("games"),
            count_if(favourite_result > 0).alias("favourite_wins"),
            count_if(favourite_result == 0).alias("draws"),
            count_if(favourite_result < 0).alias("upsets"),
        )
        .withColumn("upset_pct", percent("upsets", "games"))
    )
