"""Queries for loading and merging football results: individual merge steps and job dry runs on the source files."""

from pyspark.sql import DataFrame, SparkSession

from fanpulse.functions import goals
from fanpulse.operators import matches
from fanpulse.plans import results
from fanpulse.queries.sql import delivered_rows_sql
from fanpulse.schemas import MATCH_KEY, NUMBER, RESULT_SCHEMAS
from fanpulse.scratch import new_scratch_path
from fanpulse.sources.datasets import read_table, read_tables
from fanpulse.sources.table import LoadId


def _nested_goals_sql(goals_table: str) -> str:
    return rf"""
    SELECT match_date, home, away, list(struct_pack(player_scored, goal_time, team_scored)
        ORDER BY clock NULLS LAST, goal_time NULLS LAST, player_scored NULLS LAST, team_scored NULLS LAST
    ) AS goals_detail
    FROM (SELECT *, CASE WHEN regexp_full_match(goal_time, '[0-9]+(\+[0-9]+)?')
            THEN string_split(goal_time || '+0', '+')[:2]::HUGEINT[] END AS clock FROM {goals_table})
    GROUP BY ALL"""


def _enriched_matches_sql(
    matches_table: str, goals_table: str, countries_table: str
) -> str:
    return f"""
    SELECT away, home, match_date, m.* EXCLUDE (away, home, match_date), goals_detail,
        h.world_ranking AS home_rank, h.group_name AS home_group, a.world_ranking AS away_rank
    FROM {matches_table} m LEFT JOIN ({_nested_goals_sql(goals_table)}) USING (match_date, home, away)
    LEFT JOIN {countries_table} h ON h.country = m.home LEFT JOIN {countries_table} a ON a.country = m.away"""


def nest_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each match's goals into an array in chronological order."""
    return matches.nest_goals(read_table(spark, data_dir, "match_goals"))


NEST_GOALS_SQL = _nested_goals_sql("match_goals")


def attach_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each match to its array of goals."""
    return matches.attach_goals(
        read_table(spark, data_dir, "match_results"), nest_goals(spark, data_dir)
    )


ATTACH_GOALS_SQL = f"""
SELECT match_date, home, away, * EXCLUDE (match_date, home, away)
FROM match_results LEFT JOIN ({NEST_GOALS_SQL}) USING (match_date, home, away)"""


def goal_struct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each goal's match key and a struct of its scorer, time and team."""
    return read_table(spark, data_dir, "match_goals").select(
        *MATCH_KEY, goals.goal_struct().alias("goal")
    )


GOAL_STRUCT_SQL = """
SELECT match_date, home, away, struct_pack(player_scored, goal_time, team_scored) AS goal FROM match_goals"""


def country_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the countries table with columns aliased for the home team join."""
    return matches.country_role(read_table(spark, data_dir, "countries"), "home")


COUNTRY_ROLE_SQL = "SELECT country AS home, world_ranking AS home_rank, group_name AS home_group FROM countries"


def attach_home_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the home team's world ranking and group to each match."""
    return matches.attach_home_country(
        *read_tables(spark, data_dir, "match_results", "countries")
    )


ATTACH_HOME_COUNTRY_SQL = f"""
SELECT home, * EXCLUDE (home) FROM match_results LEFT JOIN ({COUNTRY_ROLE_SQL}) USING (home)"""


def attach_away_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the away team's world ranking to each match."""
    return matches.attach_away_country(
        *read_tables(spark, data_dir, "match_results", "countries")
    )


ATTACH_AWAY_COUNTRY_SQL = """
SELECT away, m.* EXCLUDE (away), world_ranking AS away_rank
FROM match_results m LEFT JOIN countries ON country = away"""


def enrich_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each match from the typed tables with its goals in chronological order and both teams' rankings."""
    return matches.enrich_matches(
        *read_tables(spark, data_dir, "match_results", "match_goals", "countries")
    )


ENRICH_MATCHES_SQL = _enriched_matches_sql("match_results", "match_goals", "countries")


def merge_result_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join matches, goals and team rankings from the source CSV files, keeping all values as strings."""
    return results.merge_deliveries(read_table(spark, data_dir, "result_files"))


MERGE_RESULT_FILES_SQL = _enriched_matches_sql(
    *(
        f"(SELECT * EXCLUDE (file_id, line_no) FROM {delivered_rows_sql(kind, typed=False)})"
        for kind in RESULT_SCHEMAS
    )
)


def load_result_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the source CSV files into the three typed tables and return a profile of each column."""
    return results.load_deliveries(
        read_table(spark, data_dir, "result_files"), new_scratch_path(spark, "results")
    )


def _profile_sql(kind: str) -> str:
    column_profiles_sql = " UNION ALL ".join(
        f"""SELECT '{kind}' AS kind, '{field.name}' AS column_name, count(*) AS row_count,
            count(*) - count({field.name}) AS null_count, count(DISTINCT {field.name}) AS distinct_count,
            coalesce(sum({"" if field.dataType == NUMBER else "length"}({field.name})), 0)::BIGINT AS total
        FROM typed"""
        for field in RESULT_SCHEMAS[kind]
    )
    return f"(WITH typed AS MATERIALIZED {delivered_rows_sql(kind, typed=True)} {column_profiles_sql})"


LOAD_RESULT_FILES_SQL = " UNION ALL ".join(map(_profile_sql, RESULT_SCHEMAS))


def upsert_match_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the source match files into a scratch copy of the match table and return each row with its outcome."""
    scratch_table = results.open_results(
        spark, new_scratch_path(spark, "results"), "matches"
    )
    scratch_table.replace(read_table(spark, data_dir, "match_results"))
    return results.upsert_matches(
        read_table(spark, data_dir, "result_files"),
        scratch_table,
        LoadId("result_files"),
    )


UPSERT_MATCH_RESULTS_SQL = f"""
WITH winners AS (
    SELECT * EXCLUDE (file_id, line_no) FROM {delivered_rows_sql("matches", typed=True)}
    WHERE match_date || home || away IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY match_date, home, away ORDER BY file_id DESC, line_no DESC) = 1)
SELECT *, 'kept' AS outcome FROM match_results ANTI JOIN winners USING (match_date, home, away)
UNION ALL SELECT *, 'updated' FROM winners SEMI JOIN match_results USING (match_date, home, away)
UNION ALL SELECT *, 'inserted' FROM winners ANTI JOIN match_results USING (match_date, home, away)"""


def publish_match_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the latest record for each match in the source CSV files, with its goals and rankings."""
    files = read_table(spark, data_dir, "result_files")
    return results.publish_deliveries(files, new_scratch_path(spark, "matches")).read()


def _latest_per_key_sql(kind: str, keys: str, order_by: str) -> str:
    return f"""(
    SELECT * EXCLUDE (line_no) FROM {delivered_rows_sql(kind, typed=True, by_header=True)}
    WHERE {keys.replace(",", " ||")} IS NOT NULL QUALIFY rank() OVER (PARTITION BY {keys} ORDER BY {order_by}) = 1)"""


_PUBLISHED_MATCHES_SELECT = _enriched_matches_sql(
    _latest_per_key_sql(
        "matches", "match_date, home, away", "file_id DESC, line_no DESC"
    ),
    _latest_per_key_sql("goals", "match_date, home, away", "file_id DESC"),
    _latest_per_key_sql("countries", "country", "file_id DESC, line_no DESC"),
)
PUBLISH_MATCH_TABLE_SQL = (
    f"SELECT * EXCLUDE (file_id), file_id FROM ({_PUBLISHED_MATCHES_SELECT})"
)
