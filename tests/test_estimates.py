"""Test that approximate results are within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from fanpulse.operators.estimates import (
    QUANTILES,
    estimate_engagement_quantiles,
    dashboard_sample,
    estimate_rolling_users,
)
from fanpulse.plans.summaries import refresh_user_sketches
from fanpulse.queries import estimates
from fanpulse.queries.sql import STORED_CTE, WORD_KEYWORDS_EXPR
from fanpulse.sources.datasets import read_tweets
from fanpulse.sources.table import LoadId
from tests.support import (
    at,
    collect_records,
    sample_dir,
    sql_records,
    stored,
    collect_sorted_tuples,
)


@pytest.fixture(params=["sample", "odd_dir", "empty_dir"])
def data_dir(request):
    return (
        sample_dir("sf0.1")
        if request.param == "sample"
        else request.getfixturevalue(request.param)
    )


def index_by_key(rows: list[dict], *keys: str) -> dict[tuple, dict]:
    rows_by_key = {tuple(row[key] for key in keys): row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def assert_distinct_counts_are_close(
    estimated: dict, exact: dict, columns: list[str]
) -> None:
    assert estimated.keys() == exact.keys()
    for key, row in exact.items():
        assert estimated[key]["tweets"] == row["tweets"]
        for name in columns:
            assert abs(estimated[key][name] - row[name]) <= 0.05 * row[name], (
                key,
                name,
            )


def test_daily_audience(spark, data_dir):
    exact_sql = """
        SELECT date_only, lang, count(*) AS tweets, count(DISTINCT user_handle) AS users,
            count(DISTINCT user_location) AS locations
        FROM stored_tweets WHERE date_only IS NOT NULL GROUP BY CUBE (date_only, lang) HAVING tweets > 0"""
    assert_distinct_counts_are_close(
        index_by_key(
            collect_records(estimates.approx_daily_audience(spark, data_dir)),
            "date_only",
            "lang",
        ),
        index_by_key(sql_records(data_dir, exact_sql), "date_only", "lang"),
        ["users", "locations"],
    )


def test_rolling_users(spark, data_dir):
    exact_sql = f"""
        WITH {STORED_CTE},
        seen AS (SELECT created_ts::DATE AS active, user_handle FROM stored WHERE user_handle IS NOT NULL)
        SELECT tweet_day, count(*) FILTER (active = tweet_day) AS tweets,
            count(DISTINCT user_handle) FILTER (active = tweet_day) AS users_day,
            count(DISTINCT user_handle) FILTER (active > tweet_day - 7) AS users_7d,
            count(DISTINCT user_handle) AS users_so_far
        FROM (SELECT DISTINCT active AS tweet_day FROM seen) JOIN seen ON active <= tweet_day GROUP BY ALL"""
    assert_distinct_counts_are_close(
        index_by_key(
            collect_records(estimates.approx_rolling_users(spark, data_dir)),
            "tweet_day",
        ),
        index_by_key(sql_records(data_dir, exact_sql), "tweet_day"),
        ["users_day", "users_7d", "users_so_far"],
    )


def test_stored_sketches_merge_across_loads(spark, tmp_path):
    first_batch = stored(spark, {}, {"user_handle": ""})
    second_batch = stored(
        spark, {}, {"user_handle": "bia", "created_ts": at(7 * 86_400)}
    )
    for tweets, load_name in (
        (first_batch, "first"),
        (second_batch, "second"),
        (second_batch, "second"),
    ):
        table = refresh_user_sketches(tweets, str(tmp_path), LoadId(load_name))
    assert [
        row[1:] for row in collect_sorted_tuples(estimate_rolling_users(table.read()))
    ] == [(3, 2, 2, 2), (1, 1, 1, 3)]


def test_frequent_keywords(spark, data_dir):
    exact_sql = f"""
        SELECT lang, word, count(*) AS n, sum(n) OVER (PARTITION BY lang)::BIGINT AS total_words
        FROM (SELECT lang, unnest({WORD_KEYWORDS_EXPR}) AS word FROM stored_tweets) GROUP BY lang, word"""
    exact = index_by_key(sql_records(data_dir, exact_sql), "lang", "word")
    estimated = index_by_key(
        collect_records(estimates.approx_frequent_keywords(spark, data_dir)),
        "lang",
        "word",
    )
    assert {
        key for key, row in exact.items() if row["n"] >= 0.002 * row["total_words"]
    } <= estimated.keys()
    for key, row in estimated.items():
        assert row["total_words"] == exact[key]["total_words"]
        assert (
            abs(row["n"] - exact[key]["n"])
            <= 0.001 * row["total_words"]
            <= exact[key]["n"]
        )


def test_engagement_quantiles(spark, data_dir):
    exact_sql = """
        SELECT lang, metric, list(value ORDER BY value) AS in_order
        FROM (UNPIVOT stored_tweets ON retweet_count, favorite_count, followers INTO NAME metric VALUE value)
        GROUP BY ALL"""
    exact = index_by_key(sql_records(data_dir, exact_sql), "lang", "metric")
    estimated = index_by_key(
        collect_records(estimates.approx_engagement_quantiles(spark, data_dir)),
        "lang",
        "metric",
    )
    assert estimated.keys() == exact.keys()
    for key, row in estimated.items():
        values = exact[key]["in_order"]
        assert (row["n"], row["max_value"]) == (len(values), values[-1])
        for name, quantile in QUANTILES.items():
            min_rank = bisect_left(values, row[name]) + 1
            max_rank = bisect_right(values, row[name])
            tolerance = 0.002 * len(values) + 1
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance
            )


def test_quantiles_preserve_integers_beyond_double_precision(spark):
    base = 2**62
    tweets = stored(
        spark, *({"followers": base + offset} for offset in range(1, 10))
    ).repartition(3)
    assert collect_sorted_tuples(estimate_engagement_quantiles(tweets)) == [
        ("en", "followers", 9, base + 5, *[base + 9] * 3)
    ]


def test_stratified_sample_is_uniform_weighted_and_deterministic(spark, data_dir):
    population_sql = """
        SELECT store_id, date_only, lang, user_handle, text, count(*) OVER (PARTITION BY date_only, lang) AS size,
            (row_number() OVER (PARTITION BY date_only, lang ORDER BY store_id) - 0.5) / size AS position
        FROM stored_tweets"""
    population = {row["store_id"]: row for row in sql_records(data_dir, population_sql)}
    sample = collect_sorted_tuples(estimates.dashboard_sample(spark, data_dir))
    assert sample == collect_sorted_tuples(
        dashboard_sample(read_tweets(spark, data_dir).repartition(5))
    )

    expected_counts = {
        (row["date_only"], row["lang"]): min(row["size"], 100)
        for row in population.values()
    }
    assert Counter(row[1:3] for row in sample) == expected_counts
    assert all(row[:5] == tuple(population[row[0]].values())[:5] for row in sample)
    assert sum(row[-1] for row in sample) == pytest.approx(len(population))
    assert abs(
        sum(population[row[0]]["position"] - 0.5 for row in sample)
    ) <= 1.5 * math.sqrt(len(sample))
