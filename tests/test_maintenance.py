"""Tests for store upserts, deletes and rollups. All tweets are synthetic."""

import pytest

from fanpulse.operators import skew
from fanpulse.operators.quality import renumber_in_load_order
from fanpulse.plans import maintenance, summaries
from fanpulse.sources.store import import_store
from fanpulse.sources.table import LoadId
from tests.support import (
    Crash,
    at,
    crash,
    make_feed_lines,
    make_dataframe,
    measure_shuffle_bytes,
    stored,
    collect_sorted_tuples,
    tweet_line,
)

DAY = 86_400
QUIET_DAY = "2025-06-09"
LONG_TEXT = "goal " * 1_000


@pytest.fixture
def store(spark, tmp_path):
    tweets = stored(
        spark,
        {"tweet_id": "a", "retweet_count": 9},
        {"tweet_id": "b", "retweet_count": 1},
        {"tweet_id": "b", "retweet_count": 2, "created_ts": at(DAY)},
        {"tweet_id": None, "created_ts": at(2 * DAY)},
        {"tweet_id": "c", "is_retweet_id": "b", "created_ts": at(7 * DAY)},
    )
    return import_store(tweets, str(tmp_path / "store"))


@pytest.fixture
def long_tweets(spark):
    return stored(
        spark,
        *({"text": LONG_TEXT, "created_ts": at(i // 50 * DAY)} for i in range(200)),
    )


def test_upsert_is_retryable_and_skips_unaffected_partitions(spark, store, monkeypatch):
    lines = make_feed_lines(
        spark,
        tweet_line("a", retweet_count=5),
        tweet_line("a", 5, retweet_count=3),
        tweet_line("d"),
        tweet_line(None),
    )
    unaffected_files = store.read([QUIET_DAY]).inputFiles()
    with monkeypatch.context() as patch:
        patch.setattr(store, "rewrite", crash)
        with pytest.raises(Crash):
            maintenance.upsert_tweets(lines, store, LoadId("night"))

    merged = maintenance.upsert_tweets(lines, store, LoadId("night"))
    assert collect_sorted_tuples(
        merged, "tweet_id", "retweet_count", "date_only", "outcome"
    ) == [
        ("a", 3, "2025-06-05", "updated"),
        ("b", 2, "2025-06-03", "kept"),
        ("c", None, QUIET_DAY, "kept"),
        ("d", None, "2025-06-02", "inserted"),
    ]
    assert maintenance.open_tweet_quarantine(store).read().count() == 2
    assert store.read([QUIET_DAY]).inputFiles() == unaffected_files

    before_rerun = collect_sorted_tuples(store.read().drop("store_id"))
    maintenance.upsert_tweets(lines, store, LoadId("the same lines again"))
    assert collect_sorted_tuples(store.read().drop("store_id")) == before_rerun


def test_upsert_does_not_shuffle_text_of_unchanged_rows(
    spark, as_if_large, long_tweets, tmp_path, shuffles_of
):
    store = import_store(long_tweets, str(tmp_path))
    lines = make_feed_lines(spark, *map(tweet_line, ("t1", "t99", "t200")))
    shuffle_bytes = shuffles_of(
        maintenance.upsert_tweets, lines, store, LoadId("night")
    )
    assert sum(shuffle_bytes.values()) < 20 * len(LONG_TEXT)
    assert collect_sorted_tuples(store.read().groupBy("text").count()) == [
        ("goal", 3),
        (LONG_TEXT, 197),
    ]


def test_upsert_is_correct_when_key_prefilter_is_saturated(
    spark, as_if_large, tmp_path, monkeypatch
):
    monkeypatch.setattr(skew, "SIEVE_SLOTS", 2)
    store = import_store(stored(spark, *[{}] * 100), str(tmp_path))
    lines = make_feed_lines(
        spark, *(tweet_line(f"t{i}", text="new") for i in range(51, 151))
    )
    outcomes = (
        [("", "kept")] * 50 + [("new", "updated")] * 50 + [("new", "inserted")] * 50
    )
    merged = collect_sorted_tuples(
        maintenance.upsert_tweets(lines, store, LoadId("night")),
        "tweet_id",
        "text",
        "outcome",
    )
    assert merged == sorted(
        (f"t{i}", *outcome) for i, outcome in enumerate(outcomes, start=1)
    )


def test_import_shuffles_only_when_input_is_not_clustered_by_date(
    spark, long_tweets, tmp_path, shuffles_of
):
    assert list(
        shuffles_of(import_store, long_tweets, str(tmp_path / "ordered")).values()
    ) == [0]
    unclustered = stored(
        spark, *({"created_ts": at(i % 20 * DAY)} for i in range(1_000))
    ).repartition(20)
    assert (
        len(import_store(unclustered, str(tmp_path / "scattered")).read().inputFiles())
        == 20
    )


def test_delete_removes_all_tweet_versions_and_can_empty_a_partition(spark, store):
    notices = make_feed_lines(
        spark,
        *(
            f'{{"delete":{{"status":{{"id_str":"{tweet_id}"}}}}}}'
            for tweet_id in ("b", "b", "new")
        ),
    )
    unaffected_files = store.read([QUIET_DAY]).inputFiles()
    assert collect_sorted_tuples(maintenance.apply_delete_notices(notices, store)) == [
        ("2025-06-02", 2, 1, 1),
        ("2025-06-03", 1, 1, 0),
        ("2025-06-04", 1, 0, 1),
        (QUIET_DAY, 1, 0, 1),
    ]
    assert store.read([QUIET_DAY]).inputFiles() == unaffected_files

    before_rerun = store.contents()
    maintenance.apply_delete_notices(notices, store)
    assert store.contents() == before_rerun


def test_delete_does_not_shuffle_text_of_retained_rows(
    spark, as_if_large, long_tweets, tmp_path, shuffles_of
):
    store = import_store(long_tweets, str(tmp_path))
    notices = make_feed_lines(
        spark, *(f'{{"delete":{{"status":{{"id_str":"t{i}"}}}}}}' for i in (1, 99, 200))
    )
    assert sum(
        shuffles_of(maintenance.apply_delete_notices, notices, store).values()
    ) < 20 * len(LONG_TEXT)
    assert store.read().count() == 197


def test_renumber_in_load_order_shuffles_lines_once(spark, as_if_large, shuffles_of):
    file_names = ["p1.json", "P2.json", "p10.json"]
    results = []
    rows = [
        {
            "line_id": (i - 30) * 10**17,
            "file_name": file_names[-i % 3],
            "raw_line": f"{i} {LONG_TEXT}",
        }
        for i in range(60)
    ]
    shuffle_bytes = shuffles_of(
        lambda: results.append(
            renumber_in_load_order(make_dataframe(spark, "tweet_lines", rows[::-1]))
        )
    )
    assert sum(shuffle_bytes.values()) + measure_shuffle_bytes(results[0]) < 1.5 * len(
        rows
    ) * len(LONG_TEXT)
    expected = [
        row["raw_line"]
        for name in file_names
        for row in rows
        if row["file_name"] == name
    ]
    assert collect_sorted_tuples(results[0], "line_id", "raw_line") == list(
        enumerate(expected, start=1)
    )


def test_rollup_counts_each_load_and_user_once_despite_crashes(
    spark, tmp_path, monkeypatch
):
    rollup = summaries.daily_rollup(spark, str(tmp_path))
    rollup.refresh(stored(spark, {"retweet_count": 4}), LoadId("first"))
    late_batch = stored(spark, {"retweet_count": 1}, {"user_handle": "bia"})
    with monkeypatch.context() as patch:
        patch.setattr(rollup.result, "rewrite", crash)
        with pytest.raises(Crash):
            rollup.refresh(late_batch, LoadId("late"))

    rollup.refresh(stored(spark, {"created_ts": None}), LoadId("undated"))
    expected = [
        (None, "en", False, 1, 1, 0, 0),
        ("2025-06-02", "en", False, 3, 2, 5, 0),
    ]
    assert collect_sorted_tuples(rollup.read()) == expected
    rollup.refresh(late_batch, LoadId("late"))
    assert collect_sorted_tuples(rollup.read()) == expected
