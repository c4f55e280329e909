"""Football statistics and data quality audits of the manually entered result tables."""

from pyspark.sql import DataFrame, SparkSession

from fanpulse.operators import audits, football
from fanpulse.queries.sql import parse_iso_date
from fanpulse.schemas import SIDE_STATS
from fanpulse.sources.datasets import read_table, read_tables


def _side_sql(side: str, opponent: str) -> str:
    stat_cols = ", ".join(f"{side}_{stat} AS {stat}" for stat in SIDE_STATS)
    return f"SELECT stage, {side} AS team, {side}_goals AS scored, {opponent}_goals AS conceded, {stat_cols} FROM played"


_GAMES_CTE = f"""
played AS (SELECT DISTINCT * FROM match_results WHERE home_goals IS NOT NULL AND away_goals IS NOT NULL),
games AS ({_side_sql("home", "away")} UNION ALL {_side_sql("away", "home")})"""


def team_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate results and match statistics per team."""
    return football.compute_team_statistics(
        read_table(spark, data_dir, "match_results")
    )


TEAM_STATISTICS_SQL = f"""
WITH {_GAMES_CTE}
SELECT team, count(*) AS games,
    count(*) FILTER (scored > conceded) AS wins, count(*) FILTER (scored = conceded) AS draws,
    count(*) FILTER (scored < conceded) AS losses,
    sum(scored)::BIGINT AS goals_for, sum(conceded)::BIGINT AS goals_against,
    coalesce(sum(COLUMNS(['shots', 'shots_on_target', 'fouls', 'yellow', 'red'])), 0)::BIGINT,
    avg(possession) AS mean_possession
FROM games GROUP BY team"""


def group_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute group standings from match results, alongside each team's declared position."""
    return football.compute_group_standings(
        *read_tables(spark, data_dir, "match_results", "countries")
    )


GROUP_STANDINGS_SQL = f"""
WITH {_GAMES_CTE},
listed AS (
    SELECT group_name, country, min(group_ranking) AS declared_place
    FROM countries WHERE group_name IS NOT NULL GROUP BY ALL),
records AS (
    SELECT group_name, country, count(team) AS games,
        3 * count(*) FILTER (scored > conceded) + count(*) FILTER (scored = conceded) AS points,
        coalesce(sum(scored - conceded), 0)::BIGINT AS goal_difference, coalesce(sum(scored), 0)::BIGINT AS goals_for,
        declared_place
    FROM listed LEFT JOIN games ON team = country AND stage LIKE 'Group%' GROUP BY ALL)
SELECT group_name,
    row_number() OVER (PARTITION BY group_name ORDER BY [points, goal_difference, goals_for] DESC, country) AS place,
    * EXCLUDE (group_name)
FROM records"""


def top_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all scorers by goal count, excluding own goals."""
    return football.rank_scorers(read_table(spark, data_dir, "match_goals"))


TOP_SCORERS_SQL = """
SELECT team_scored, player_scored, count(*) AS goals, count(*) FILTER (penalty = 'Y') AS penalty_goals,
    count(DISTINCT (match_date, home, away)) AS games_scored_in, rank() OVER (ORDER BY goals DESC) AS place
FROM (SELECT DISTINCT * FROM match_goals)
WHERE team_scored IS NOT NULL AND player_scored IS NOT NULL AND own_goal IS DISTINCT FROM 'Y'
GROUP BY team_scored, player_scored"""


def goal_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each match's goal timeline, with the running score and each goal's effect on the lead."""
    return football.build_goal_timeline(read_table(spark, data_dir, "match_goals"))


GOAL_TIMELINE_SQL = r"""
WITH goals AS (
    SELECT DISTINCT match_date, home, away, split_part(goal_time, '+', 1)::BIGINT AS goal_minute,
        split_part(goal_time || '+0', '+', 2)::BIGINT AS added_minutes, player_scored, team_scored,
        CASE team_scored WHEN home THEN 1 WHEN away THEN -1 END AS side
    FROM match_goals WHERE regexp_full_match(goal_time, '[0-9]{1,3}(\+[0-9]{1,2})?')),
scores AS (
    SELECT *, row_number() OVER so_far AS goal_no, count(*) FILTER (side = 1) OVER so_far AS home_score,
        count(*) FILTER (side = -1) OVER so_far AS away_score, side * sum(side) OVER so_far AS ahead
    FROM goals WINDOW so_far AS (PARTITION BY match_date, home, away
        ORDER BY goal_minute, added_minutes, player_scored NULLS LAST, team_scored NULLS LAST))
SELECT match_date, home, away, goal_no, goal_minute, added_minutes, player_scored, team_scored, home_score, away_score,
    CASE WHEN ahead < 0 THEN 'pulls_back' WHEN ahead = 0 THEN 'equalises' WHEN ahead = 1 THEN 'takes_lead'
        WHEN ahead > 1 THEN 'extends_lead' END AS effect
FROM scores"""


def ranking_upsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often the lower-ranked team wins, by stage and world ranking gap."""
    return football.compute_ranking_upsets(
        *read_tables(spark, data_dir, "match_results", "countries")
    )


RANKING_UPSETS_SQL = f"""
WITH {_GAMES_CTE},
ranks AS (SELECT country, min(world_ranking) AS place FROM countries GROUP BY ALL),
decided AS (
    SELECT stage, abs(h.place - a.place) // 10 * 10 AS gap_band, sign(a.place - h.place)
        * if(home_goals <> away_goals, home_goals - away_goals, coalesce(home_pk_made - away_pk_made, 0))
        AS favourite_lead
    FROM played JOIN ranks h ON h.country = home JOIN ranks a ON a.country = away WHERE h.place <> a.place)
SELECT stage, gap_band, count(*) AS games, count(*) FILTER (favourite_lead > 0) AS favourite_wins,
    count(*) FILTER (favourite_lead = 0) AS draws, count(*) FILTER (favourite_lead < 0) AS upsets,
    100 * upsets / count(*) AS upset_pct
FROM decided GROUP BY stage, gap_band"""


def orphan_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find goals that do not join to any match, with the likely cause."""
    return audits.find_orphan_goals(
        *read_tables(spark, data_dir, "match_goals", "match_results")
    )


ORPHAN_GOALS_SQL = f"""
WITH orphans AS (
    SELECT match_date, home, away, count(*) AS goals
    FROM match_goals ANTI JOIN match_results USING (match_date, home, away) GROUP BY ALL),
searched AS (
    SELECT *,
        (SELECT min(m.match_date) FROM match_results m
            WHERE m.match_date = o.match_date AND m.home = o.away AND m.away = o.home) AS swapped,
        (SELECT min(m.match_date) FROM match_results m WHERE m.home = o.home AND m.away = o.away
            AND abs({parse_iso_date("m.match_date")} - {parse_iso_date("o.match_date")}) = 1) AS nearby
    FROM orphans o)
SELECT match_date, home, away, goals,
    CASE WHEN swapped IS NOT NULL THEN 'sides_swapped' WHEN nearby IS NOT NULL THEN 'day_off'
        ELSE 'unknown' END AS cause,
    coalesce(swapped, nearby) AS likely_date
FROM searched"""


def repair_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all goals, reassigning orphans to their likely match and normalising the scoring team's name."""
    return audits.repair_goals(
        *read_tables(spark, data_dir, "match_goals", "match_results")
    )


REPAIR_GOALS_SQL = f"""
WITH read_as AS (
    SELECT *, CASE WHEN team_scored IN (home, away) THEN team_scored
        WHEN upper(trim(team_scored, ' ')) = upper(trim(home, ' ')) THEN home
        WHEN upper(trim(team_scored, ' ')) = upper(trim(away, ' ')) THEN away ELSE team_scored END AS team
    FROM match_goals LEFT JOIN ({ORPHAN_GOALS_SQL}) USING (match_date, home, away))
SELECT coalesce(likely_date, match_date) AS match_date, stage, if(cause = 'sides_swapped', away, home) AS home,
    if(cause = 'sides_swapped', home, away) AS away, team AS team_scored, player_scored, goal_time, own_goal, penalty,
    nullif(cause, 'unknown') AS refiled, team IS DISTINCT FROM team_scored AS respelled
FROM read_as"""


def score_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find matches whose declared score is inconsistent with their goal rows."""
    return audits.audit_scores(
        *read_tables(spark, data_dir, "match_results", "match_goals")
    )


SCORE_AUDIT_SQL = f"""
WITH {_GAMES_CTE},
goals AS (SELECT *, CASE team_scored WHEN home THEN 'h' WHEN away THEN 'a' ELSE 'o' END AS side FROM match_goals),
counted AS (
    SELECT match_date, home, away, home_goals, away_goals, count(*) FILTER (side = 'h') AS counted_home,
        count(*) FILTER (side = 'a') AS counted_away, count(*) FILTER (side = 'o') AS counted_other
    FROM (SELECT DISTINCT match_date, home, away, home_goals, away_goals FROM played)
    LEFT JOIN goals USING (match_date, home, away) GROUP BY ALL)
SELECT *, CASE [counted_home, counted_away, counted_other] WHEN [0, 0, 0] THEN 'no_goal_rows'
    WHEN [away_goals, home_goals, 0] THEN 'swapped' ELSE 'different' END AS problem
FROM counted WHERE [counted_home, counted_away, counted_other] <> [home_goals, away_goals, 0]"""


def group_points_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find teams whose declared and computed group points differ, and teams missing from the countries table."""
    return audits.audit_group_points(
        *read_tables(spark, data_dir, "match_results", "countries")
    )


GROUP_POINTS_AUDIT_SQL = f"""
WITH {_GAMES_CTE},
earned AS (
    SELECT team AS country, sum(if(scored > conceded, 3, if(scored = conceded, 1, 0)))::BIGINT AS points, count(*) AS n
    FROM games WHERE stage LIKE 'Group%' GROUP BY ALL)
SELECT DISTINCT country, group_score AS declared_points,
    coalesce(points, 0) AS computed_points, coalesce(n, 0) AS games,
    if(group_score IS NULL, 'no_points', 'wrong_points') AS problem
FROM countries LEFT JOIN earned USING (country) WHERE group_score IS DISTINCT FROM computed_points
UNION ALL SELECT country, NULL, points, n, 'not_listed' FROM earned ANTI JOIN countries USING (country)"""


def progress_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find teams whose knockout stage flags are inconsistent with their match results."""
    return audits.audit_stage_flags(
        *read_tables(spark, data_dir, "match_results", "countries")
    )


PROGRESS_AUDIT_SQL = """
WITH earned AS (
    SELECT unnest([home, away]) AS country, CASE stage WHEN 'Last-16' THEN 'last16' WHEN 'QFinals' THEN 'qfinals'
        WHEN 'SFinals' THEN 'sfinals' WHEN 'Final' THEN 'finals' END AS flag
    FROM match_results
    UNION SELECT CASE WHEN home_goals > away_goals THEN home WHEN home_goals < away_goals THEN away
        WHEN home_pk_made > away_pk_made THEN home WHEN home_pk_made < away_pk_made THEN away END, 'winner'
    FROM match_results WHERE stage = 'Final' AND home_goals + away_goals IS NOT NULL),
listed AS (
    SELECT DISTINCT country, unnest(['last16', 'qfinals', 'sfinals', 'finals', 'winner']) AS flag,
        unnest([last16, qfinals, sfinals, finals, winner]) AS declared
    FROM countries)
SELECT listed.*, if(earned.flag IS NULL, 'N', 'Y') AS computed
FROM listed LEFT JOIN earned USING (country, flag) WHERE declared IS DISTINCT FROM computed"""
