"""Queries that join tweets with football results."""

from pyspark.sql import DataFrame, SparkSession

from fanpulse.operators import buzz
from fanpulse.queries.sql import STORED_CTE, parse_iso_date, team_tag, words
from fanpulse.sources.datasets import read_tables


def match_buzz(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tweets and users that tagged each match's teams on match day."""
    return buzz.compute_match_buzz(
        *read_tables(spark, data_dir, "match_results", "stored_tweets")
    )


MATCH_BUZZ_SQL = f"""
WITH {STORED_CTE},
sides AS (
    SELECT DISTINCT match_date, home, away, unnest([true, false]) AS at_home,
        unnest([{team_tag("home")}, {team_tag("away")}]) AS team
    FROM match_results)
SELECT match_date, home, away, count(DISTINCT store_id) AS tweets, count(store_id) FILTER (at_home) AS home_tweets,
    count(store_id) FILTER (NOT at_home) AS away_tweets, count(DISTINCT user_handle) AS users
FROM sides LEFT JOIN tagged ON date_only = match_date AND tag = team GROUP BY ALL"""


def buzz_after_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate team mentions by match outcome and days since the team's latest match."""
    return buzz.compute_buzz_after_match(
        *read_tables(spark, data_dir, "match_results", "stored_tweets")
    )


BUZZ_AFTER_MATCH_SQL = f"""
WITH {STORED_CTE},
games AS (
    SELECT team, played, max(margin) AS margin
    FROM (SELECT {parse_iso_date("match_date")} AS played, unnest([home, away]) AS team,
            unnest([home_goals - away_goals, away_goals - home_goals]) AS margin FROM match_results)
    WHERE played IS NOT NULL AND margin IS NOT NULL GROUP BY ALL),
mentions AS (
    FROM tagged JOIN games ON tag = {team_tag("team")} AND played <= created_ts::DATE
    QUALIFY played = max(played) OVER (PARTITION BY store_id, team))
SELECT CASE sign(margin) WHEN 1 THEN 'win' WHEN 0 THEN 'draw' ELSE 'loss' END AS outcome,
    created_ts::DATE - played AS days_after, count(*) AS mentions, count(DISTINCT team) AS teams,
    count(DISTINCT user_handle) AS users
FROM mentions GROUP BY ALL"""


def fan_bases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fans per team, assigning each user to the team they tag most often."""
    return buzz.compute_fan_bases(
        *read_tables(spark, data_dir, "countries", "stored_tweets")
    )


FAN_BASES_SQL = f"""
WITH {STORED_CTE},
teams AS (SELECT {team_tag("country")} AS tag, min(country) AS country FROM countries GROUP BY ALL),
fans AS (
    SELECT country, count(*) AS n, count(*) OVER (PARTITION BY user_handle) AS teams_tagged
    FROM tagged JOIN teams USING (tag) WHERE user_handle IS NOT NULL GROUP BY user_handle, tag, country
    QUALIFY row_number() OVER (PARTITION BY user_handle ORDER BY n DESC, tag) = 1)
SELECT country, count(*) AS fans, count(*) FILTER (teams_tagged = 1) AS devoted_fans, sum(n)::BIGINT AS fan_tweets
FROM fans GROUP BY country"""


def scorer_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tweets that mention each scorer on the day they scored."""
    return buzz.count_scorer_mentions(
        *read_tables(spark, data_dir, "match_goals", "stored_tweets")
    )


SCORER_MENTIONS_SQL = f"""
WITH scorers AS (
    SELECT match_date, player_scored, count(*) AS goals, array_to_string({words("player_scored")}, ' ') AS spelled
    FROM match_goals WHERE player_scored IS NOT NULL GROUP BY match_date, player_scored),
texts AS MATERIALIZED (
    SELECT date_only, user_handle, ' ' || array_to_string({words("text")}, ' ') || ' ' AS said FROM stored_tweets)
SELECT match_date, player_scored, goals, count(*) AS tweets, count(DISTINCT user_handle) AS users
FROM scorers JOIN texts ON date_only = match_date AND contains(said, ' ' || spelled || ' ')
WHERE spelled <> '' GROUP BY ALL"""
