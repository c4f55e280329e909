"""Tweet store queries: extracts, data quality checks, and dry runs of the jobs that modify the store."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fanpulse.functions import times
from fanpulse.operators import quality, selection
from fanpulse.operators.cleaning import rebase_line_ids, parse_tweets
from fanpulse.plans import maintenance
from fanpulse.plans.ingest import append_load
from fanpulse.plans.report_cache import ReportCache
from fanpulse.plans.summaries import daily_rollup
from fanpulse.queries.dashboards import ENGAGEMENT_PANELS_SELECT
from fanpulse.queries.feed import IN_LOAD_ORDER
from fanpulse.queries.sql import (
    DELETED_IDS_SUBQUERY,
    LOADED_CTE,
    STORED_CTE,
    TWEET_COLUMNS,
    parse_created_ts,
)
from fanpulse.schemas import TWEET
from fanpulse.scratch import new_scratch_path
from fanpulse.sources import store
from fanpulse.sources.datasets import read_table, read_tweets, table_path
from fanpulse.sources.table import LoadId, Table

# The row ID, followed by the columns that the dashboards read.
REPORT_COLUMNS = (
    "store_id",
    "user_handle",
    "text",
    "lang",
    "retweet_count",
    "date_only",
    "hashtags",
    "source",
    "user_location",
    "is_retweet_id",
)
PENDING_LOAD = LoadId("tweet_lines")


def _create_scratch_store(spark: SparkSession, data_dir: str) -> Table:
    return store.import_store(
        read_tweets(spark, data_dir), new_scratch_path(spark, "store")
    )


def _read_pending_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return rebase_line_ids(read_table(spark, data_dir, "tweet_lines"))


def load_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report columns for all stored rows."""
    return store.load_tweets(
        spark, table_path(data_dir, "stored_tweets"), REPORT_COLUMNS
    )


LOAD_TWEETS_SQL = f"SELECT {', '.join(REPORT_COLUMNS)} FROM stored_tweets"


def select_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report columns for English and French tweets."""
    return selection.select_languages(load_tweets(spark, data_dir), ["en", "fr"])


SELECT_LANGUAGES_SQL = f"{LOAD_TWEETS_SQL} WHERE lang IN ('en', 'fr')"


def filter_retweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report columns, excluding retweets."""
    return selection.filter_retweets(load_tweets(spark, data_dir), include=False)


FILTER_RETWEETS_SQL = f"{LOAD_TWEETS_SQL} WHERE is_retweet_id IS NULL"


def select_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report columns for French and Portuguese tweets, excluding retweets."""
    return selection.select_tweets(
        load_tweets(spark, data_dir), ["fr", "pt"], include_retweets=False
    )


SELECT_TWEETS_SQL = f"{FILTER_RETWEETS_SQL} AND lang IN ('fr', 'pt')"


def with_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report columns for rows with a non-null hashtag array."""
    return selection.filter_has_hashtags(load_tweets(spark, data_dir))


WITH_HASHTAGS_SQL = f"{LOAD_TWEETS_SQL} WHERE hashtags IS NOT NULL"


def with_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report columns for rows with a non-null user location."""
    return selection.filter_has_location(load_tweets(spark, data_dir))


WITH_LOCATION_SQL = f"{LOAD_TWEETS_SQL} WHERE user_location IS NOT NULL"


def parse_created_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reparse each stored row's timestamp from the raw `created_at` string."""
    parsed_ts = times.parse_created_at("created_at").alias("parsed_ts")
    return read_tweets(spark, data_dir).select("store_id", "created_at", parsed_ts)


PARSE_CREATED_AT_SQL = f"SELECT store_id, created_at, {parse_created_ts('created_at')} AS parsed_ts FROM stored_tweets"


def day_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each stored row's UTC date string from `created_ts`."""
    return read_tweets(spark, data_dir).select(
        "store_id", times.format_utc_date("created_ts").alias("utc_day")
    )


DAY_STRING_SQL = f"WITH {STORED_CTE} SELECT store_id, strftime(created_ts, '%Y-%m-%d') AS utc_day FROM stored"


def store_quality_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing IDs and authors, duplicates, timestamp mismatches and late-arriving rows per day."""
    return quality.store_quality_by_day(read_tweets(spark, data_dir))


STORE_QUALITY_BY_DAY_SQL = f"""
WITH {STORED_CTE},
arrivals AS (
    SELECT *, min(store_id) OVER (PARTITION BY tweet_id) AS first_id,
        max(created_ts) OVER (ORDER BY store_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest,
        CASE WHEN regexp_full_match(timestamp_ms, '[0-9]{{1,18}}') THEN timestamp_ms::BIGINT END AS millis
    FROM stored)
SELECT date_only, count(*) AS row_count, count(*) - count(tweet_id) AS no_id, count(*) - count(user_handle) AS no_user,
    count(tweet_id) FILTER (store_id > first_id) AS repeats,
    count(*) FILTER (millis // 1000 <> floor(epoch(created_ts))) AS clock_conflicts,
    count(*) FILTER (created_ts < newest - INTERVAL 600 SECOND) AS late_rows
FROM arrivals GROUP BY ALL"""


def replace_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a scratch copy of the store with the pending feed lines and return its rows."""
    scratch_store = _create_scratch_store(spark, data_dir)
    store.replace_tweets(
        parse_tweets(_read_pending_lines(spark, data_dir)), scratch_store
    )
    return scratch_store.read().select(*TWEET.names)


REPLACE_TWEETS_SQL = f"WITH {LOADED_CTE} SELECT {TWEET_COLUMNS} FROM loaded"


def append_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts per day and language before and after appending the pending feed lines."""
    return append_load(
        _read_pending_lines(spark, data_dir),
        _create_scratch_store(spark, data_dir),
        PENDING_LOAD,
    )


_STORED_AND_NEW_CTES = f"""{STORED_CTE}, {LOADED_CTE},
together AS (
    SELECT {TWEET_COLUMNS}, false AS is_new, store_id AS arrival FROM stored
    UNION ALL SELECT {TWEET_COLUMNS}, true, line_id FROM loaded)"""

APPEND_TWEETS_SQL = f"""
WITH {_STORED_AND_NEW_CTES}
SELECT date_only, lang, count(*) FILTER (NOT is_new) AS rows_before, count(*) FILTER (is_new) AS rows_added,
    count(*) AS rows_after, count(DISTINCT tweet_id) AS distinct_tweets
FROM together GROUP BY ALL"""


def upsert_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the pending feed lines into a scratch copy of the store and return one row per tweet with its outcome."""
    merged = maintenance.upsert_tweets(
        _read_pending_lines(spark, data_dir),
        _create_scratch_store(spark, data_dir),
        PENDING_LOAD,
    )
    return merged.select(*TWEET.names, "outcome")


UPSERT_TWEETS_SQL = f"""
WITH {_STORED_AND_NEW_CTES}
SELECT {TWEET_COLUMNS},
    CASE WHEN NOT is_new THEN 'kept' WHEN bool_and(is_new) OVER (PARTITION BY tweet_id) THEN 'inserted'
        ELSE 'updated' END AS outcome
FROM together WHERE tweet_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY is_new DESC, arrival DESC) = 1"""


def apply_delete_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts per day before and after applying the delete notices in the pending feed lines."""
    return maintenance.apply_delete_notices(
        _read_pending_lines(spark, data_dir), _create_scratch_store(spark, data_dir)
    )


APPLY_DELETE_NOTICES_SQL = f"""
WITH {LOADED_CTE},
notices AS (
    SELECT DISTINCT doc ->> '$.delete.status.id_str' AS deleted_id
    FROM lines WHERE json_type(doc, '$.delete.status.id_str') = 'VARCHAR')
SELECT date_only, count(*) AS rows_before, count(deleted_id) AS rows_deleted, count(*) - count(deleted_id) AS rows_after
FROM stored_tweets LEFT JOIN notices ON tweet_id = deleted_id GROUP BY ALL"""


def refresh_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily rollup from the store, then refresh it incrementally with the pending feed lines."""
    rollup = daily_rollup(spark, new_scratch_path(spark, "rollup"))
    rollup.refresh(read_tweets(spark, data_dir), LoadId("stored_tweets"))
    rollup.refresh(parse_tweets(_read_pending_lines(spark, data_dir)), PENDING_LOAD)
    return rollup.read()


REFRESH_DAILY_ROLLUP_SQL = f"""
WITH {_STORED_AND_NEW_CTES}
SELECT date_only, lang, is_retweet_id IS NOT NULL AS is_retweet,
    count(*) AS tweets, count(DISTINCT user_handle) AS users,
    coalesce(sum(retweet_count), 0)::BIGINT AS retweets, coalesce(sum(favorite_count), 0)::BIGINT AS favorites
FROM together GROUP BY ALL"""


def track_store_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cached engagement dashboard after each store change: initial load, append, delete and rebuild."""
    scratch_store = _create_scratch_store(spark, data_dir)
    cache = ReportCache(spark, new_scratch_path(spark, "report-cache"))
    lines = quality.renumber_in_load_order(read_table(spark, data_dir, "tweet_lines"))

    def refresh_report(phase: str) -> DataFrame:
        cache.catch_up(scratch_store)
        return cache.engagement_report().panels.select(lit(phase).alias("phase"), "*")

    reports = [refresh_report("initial")]
    store.append_tweets(parse_tweets(lines), scratch_store, PENDING_LOAD)
    reports.append(refresh_report("appended"))
    maintenance.apply_delete_notices(lines, scratch_store)
    reports.append(refresh_report("deleted"))
    store.replace_tweets(parse_tweets(lines), scratch_store)
    reports.append(refresh_report("rebuilt"))
    return reduce(DataFrame.union, reports)


_PHASE_PANELS_SQL = " UNION ALL ".join(
    f"SELECT '{phase}' AS phase, * FROM (WITH chosen AS (FROM rows_{phase}) {ENGAGEMENT_PANELS_SELECT})"
    for phase in ("initial", "appended", "deleted", "rebuilt")
)

FOLLOW_STORE_CHANGES_SQL = f"""
WITH {STORED_CTE}, {LOADED_CTE},
rows_initial AS (SELECT {TWEET_COLUMNS}, [0, store_id] AS store_id FROM stored),
rows_rebuilt AS MATERIALIZED (SELECT * REPLACE ([1, store_id] AS store_id) FROM {IN_LOAD_ORDER}),
rows_appended AS (FROM rows_initial UNION ALL FROM rows_rebuilt),
rows_deleted AS MATERIALIZED (FROM rows_appended ANTI JOIN {DELETED_IDS_SUBQUERY} USING (tweet_id))
{_PHASE_PANELS_SQL}"""
