"""Predict home win probability in knock-out matches using only group games and rankings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from fanpulse.models.training import (
    ModelResult,
    area_under_roc,
    fit_logistic_regression,
    report,
)
from fanpulse.operators.football import (
    attach_teams,
    get_best_rankings,
    is_group_game,
    filter_scored_matches,
    unpivot_team_games,
)
from fanpulse.schemas import MATCH_KEY
from fanpulse.scratch import materialize

# Smooth each team's mean goal margin with a prior of this many draws, so that one outlier cannot dominate it.
PRIOR_GAMES = 2


def _mean_goal_margin(side: str, current_margin: Column) -> Column:
    """Return a side's smoothed mean goal margin in group games, excluding the current game to avoid target leakage."""
    exclude_current = is_group_game() & current_margin.isNotNull()
    margin = col(f"{side}_margin") - when(exclude_current, current_margin).otherwise(0)
    games = col(f"{side}_games") - exclude_current.cast("int")
    return coalesce(margin / (games + PRIOR_GAMES), lit(0.0))


def predict_match_outcomes(matches: DataFrame, countries: DataFrame) -> ModelResult:
    """Predict `home_win_chance` for each knock-out match. Knock-out scores are used only for evaluation."""
    results = matches.select(*MATCH_KEY, "stage", "home_goals", "away_goals")
    group_games = filter_scored_matches(results).filter(is_group_game()).distinct()
    team_stats = (
        unpivot_team_games(group_games)
        .groupBy("team")
        .agg(F.sum("margin").alias("margin"), count("*").alias("games"))
    )
    teams = get_best_rankings(countries).join(team_stats, "team", "full")
    games = materialize(
        attach_teams(
            group_games.union(results.filter(~is_group_game())), teams, like=matches
        )
    )

    home_margin = col("home_goals") - col("away_goals")
    features = [
        col("away_world_ranking") - col("home_world_ranking"),
        col("away_tournament_ranking") - col("home_tournament_ranking"),
        _mean_goal_margin("home", home_margin)
        - _mean_goal_margin("away", -home_margin),
    ]
    probability = fit_logistic_regression(
        games.filter(is_group_game()), features, home_margin > 0
    )
    knockout_games = games.filter(~is_group_game())
    predictions = knockout_games.select(
        *MATCH_KEY, probability.alias("home_win_chance")
    ).distinct()
    auc = area_under_roc(knockout_games, probability, home_margin > 0)
    return report(
        predictions, "home win area under the curve on the knock-out matches", auc
    )
