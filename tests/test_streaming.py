"""Tests for streaming late data handling, restart recovery and batch replay. All tweets are synthetic."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from fanpulse.plans.maintenance import apply_delete_notices, upsert_tweets
from fanpulse.plans.reports import engagement_report
from fanpulse.sources.store import import_store, open_store
from fanpulse.sources.table import LoadId, Table
from fanpulse.streaming import merges, runner, windows
from fanpulse.streaming.ingest import stream_ingest_tweets
from fanpulse.streaming.runner import (
    run_store_stream,
    read_tweet_stream,
    live_table_path,
)
from tests.support import (
    at,
    crash,
    make_dataframe,
    stored,
    collect_sorted_tuples,
    tweet_line,
    write_feed,
)


@pytest.fixture(autouse=True)
def few_state_partitions(configure):
    configure({"spark.sql.shuffle.partitions": "2"})


def run_and_crash_after(method_name: str, start_query) -> None:
    """Run a streaming query that crashes after writing to its table, but before Spark commits the batch."""
    original_write = getattr(Table, method_name)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, method_name, lambda *args: crash(original_write(*args)))
        with pytest.raises(StreamingQueryException, match="Crash"):
            start_query().awaitTermination()


def run_with_crash_replay(
    spark, base_dir: Path, job, batch1: list[dict], batch2: list[dict], **options
) -> str:
    """Process two batches, replaying the first after a crash, and return the output table path."""
    input_dir = str(base_dir / "inbox")
    path = str(base_dir / "live")

    def start_query():
        return job(read_tweet_stream(spark, input_dir), path=path, **options)

    stored(spark, *batch1).write.parquet(f"{input_dir}/1")
    run_and_crash_after("append", start_query)
    start_query().awaitTermination()
    stored(spark, *batch2).write.parquet(f"{input_dir}/2")
    start_query().awaitTermination()
    return path


def test_raw_files_reach_store_and_downstream_tables_exactly_once(spark, tmp_path):
    files = {
        "p1.json": [tweet_line("a"), '{"cut'],
        "p2.json": [tweet_line("a")],
        "old/p3.json": [tweet_line("never")],
    }
    feed_dir = write_feed(tmp_path / "feed", files)
    store = open_store(spark, str(tmp_path / "store"))
    live_path = str(tmp_path / "live")

    def start_ingest():
        return stream_ingest_tweets(spark, feed_dir, store.path, files_per_batch=1)

    def refresh_latest_tweets():
        return merges.open_latest_tweets(
            spark, run_store_stream(store, live_path, merges.stream_latest_tweets)
        ).read()

    run_and_crash_after("append", start_ingest)
    start_ingest().awaitTermination()
    refresh_latest_tweets()
    write_feed(
        tmp_path / "feed",
        {"p0.json": [tweet_line("late", day=1)], "_p.json": [tweet_line("late")]},
    )
    os.utime(tmp_path / "feed" / "p0.json", (1e9, 1e9))
    start_ingest().awaitTermination()
    store.compact(max_folders=1)

    assert [
        tweet_id
        for _, tweet_id in collect_sorted_tuples(store.read(), "store_id", "tweet_id")
    ] == ["a", "a", "late", "late"]
    assert collect_sorted_tuples(refresh_latest_tweets(), "tweet_id", "deliveries") == [
        ("a", 2),
        ("late", 2),
    ]


def test_ingest_reads_split_and_packed_files_once_and_preserves_order(
    spark, configure, tmp_path
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "4000",
            "spark.sql.files.openCostInBytes": "10",
        }
    )
    lines = [tweet_line(str(n), lang="en" if n % 4 else "de") for n in range(200)]
    feed_dir = write_feed(
        tmp_path / "feed",
        {"p1.json": lines[:3], "p2.json": lines[3:120], "p10.json": lines[120:]},
    )
    store = open_store(spark, str(tmp_path / "store"))
    query = stream_ingest_tweets(spark, feed_dir, store.path)
    query.awaitTermination()
    assert [
        int(tweet_id)
        for _, tweet_id in collect_sorted_tuples(store.read(), "store_id", "tweet_id")
    ] == [n for n in range(200) if n % 4]
    assert query.lastProgress["numInputRows"] == len(lines)


def test_latest_tweets_keeps_highest_store_id_regardless_of_arrival_order(
    spark, tmp_path
):
    def make_row(store_id, tweet_id, retweet_count):
        return {
            "store_id": store_id,
            "tweet_id": tweet_id,
            "retweet_count": retweet_count,
        }

    batch1 = [make_row(9, "7", None), make_row(3, "x", 8)]
    batch2 = [make_row(2, "7", 5), make_row(4, "x", 1)]
    table = merges.open_latest_tweets(
        spark,
        run_with_crash_replay(
            spark, tmp_path, merges.stream_latest_tweets, batch1, batch2
        ),
    )
    columns = (
        "tweet_id",
        "deliveries",
        "first_store_id",
        "last_store_id",
        "retweet_count",
    )
    assert collect_sorted_tuples(table.read(), *columns) == [
        ("7", 2, 2, 9, None),
        ("x", 2, 3, 4, 1),
    ]


def test_dashboard_counts_deduplicate_users_across_batches(spark, tmp_path):
    batch1 = [{"user_location": "Bamo", "retweet_count": 2}, {"created_ts": None}]
    batch2 = [
        {"user_location": "bamo", "is_retweet_id": "x"},
        {"user_handle": None, "user_location": "Bamo"},
    ]
    summary = merges.open_dashboard_counts(
        spark,
        run_with_crash_replay(
            spark, tmp_path, merges.stream_dashboard_counts, batch1, batch2
        ),
    )
    assert collect_sorted_tuples(summary.read()) == [
        ("2025-06-02", "en", 3, 2, 1, 2, 2)
    ]


def test_late_row_merges_two_sessions_across_midnight(spark, tmp_path):
    midnight = 12 * 3_600
    batch1 = [
        {"created_ts": at(midnight + offset)} for offset in (-1_800, 1_800, 3_601)
    ]
    batch2 = [{"created_ts": at(midnight), "is_retweet_id": "x"}]
    table = merges.open_user_sessions(
        spark,
        run_with_crash_replay(
            spark, tmp_path, merges.stream_user_sessions, batch1, batch2
        ),
    )
    assert collect_sorted_tuples(table.read()) == [
        ("ana", at(midnight - 1_800), at(midnight + 1_800), 3, 1),
        ("ana", at(midnight + 3_601), at(midnight + 3_601), 1, 0),
    ]
    merged_sessions = collect_sorted_tuples(table.read())
    table.settle()
    assert collect_sorted_tuples(table.parts.read()) == merged_sessions
    assert table.parts.has(LoadId("stream", 1))


def test_retweet_can_arrive_before_its_original(spark, tmp_path):
    retweet = {"tweet_id": "r", "is_retweet_id": "o", "created_ts": at(3_600)}
    path = run_with_crash_replay(
        spark,
        tmp_path,
        merges.stream_early_retweets,
        [retweet],
        [{"tweet_id": "o"}, retweet],
    )
    assert collect_sorted_tuples(merges.open_early_retweets(spark, path).read()) == [
        ("o", 1, 1, at(3_600))
    ]


def test_retweets_join_across_midnight_and_late_retweets_preserve_existing_results(
    spark, tmp_path
):
    midnight = 12 * 3_600
    week = 7 * 86_400
    old_tweet_id = str(1 << 50)
    batch1 = [
        {"tweet_id": old_tweet_id, "created_ts": at(-week)},
        {"is_retweet_id": old_tweet_id, "created_ts": at(-week)},
    ]
    batch1 += [{"tweet_id": "o", "created_ts": at(midnight - 3_600)}]
    batch2 = [
        {"is_retweet_id": "o", "created_ts": at(midnight)},
        {"is_retweet_id": old_tweet_id, "created_ts": at(week)},
    ]
    summary = merges.open_early_retweets(
        spark,
        run_with_crash_replay(
            spark, tmp_path, merges.stream_early_retweets, batch1, batch2
        ),
    )
    assert collect_sorted_tuples(summary.read()) == [
        (old_tweet_id, 1, 1, at(-week)),
        ("o", 1, 1, at(midnight)),
    ]
    assert collect_sorted_tuples(summary.parts.read(), "original_id") == [
        (old_tweet_id,),
        ("o",),
    ]


def test_top_hashtag_can_change_in_later_batch(spark, tmp_path):
    batch1 = [{"hashtags": ["a", "a", "a", "b", "b", None]}]
    path = run_with_crash_replay(
        spark,
        tmp_path,
        windows.stream_hashtag_windows,
        batch1,
        [{"hashtags": ["b", "b"]}],
        k=1,
    )
    expected = [(at(start), 1, "b", 4) for start in range(-3_000, 1, 600)]
    assert (
        collect_sorted_tuples(windows.open_hashtag_windows(spark, path, k=1).read())
        == expected
    )


@pytest.mark.parametrize(("lateness", "counted"), [(None, 2), ("1 day", 1)])
def test_hashtag_windows_count_late_rows_unless_lateness_is_set(
    spark, tmp_path, lateness, counted
):
    tagged_tweet = {"hashtags": ["a"]}
    batch1 = [tagged_tweet, {**tagged_tweet, "created_ts": at(7 * 86_400)}]
    path = run_with_crash_replay(
        spark,
        tmp_path,
        windows.stream_hashtag_windows,
        batch1,
        [tagged_tweet],
        lateness=lateness,
    )
    counts = collect_sorted_tuples(
        windows.open_hashtag_windows(spark, path).read(), "window_start", "n"
    )
    assert [n for _, n in counts] == [counted] * 6 + [1] * 6


def test_team_buzz_counts_late_rows_and_deduplicates_teams(spark, tmp_path):
    countries = make_dataframe(
        spark,
        "countries",
        [{"country": "North Velia", "world_ranking": rank} for rank in (9, 4, None)],
    )
    mention = {"hashtags": ["NorthVelia", "northvelia", "other"]}
    next_week = at(7 * 86_400)
    batch1 = [mention, {**mention, "created_ts": next_week}]
    path = run_with_crash_replay(
        spark,
        tmp_path,
        windows.stream_team_buzz,
        batch1,
        [mention],
        countries=countries,
    )
    expected = [("North Velia", at(0), 2, 4), ("North Velia", next_week, 1, 4)]
    assert collect_sorted_tuples(windows.open_team_buzz(spark, path).read()) == expected


def team_buzz_of_one_team(tweets, path):
    return windows.stream_team_buzz(
        tweets,
        make_dataframe(tweets.sparkSession, "countries", [{"country": "Tag1"}]),
        path,
    )


@pytest.mark.parametrize(
    ("job", "rows_per_tweet"),
    [
        (merges.stream_latest_tweets, 1),
        (merges.stream_user_sessions, 1),
        (merges.stream_dashboard_counts, 1),
        (merges.stream_early_retweets, 3),
        (windows.stream_hashtag_windows, 12),
        (team_buzz_of_one_team, 1),
    ],
)
def test_small_late_batch_has_bounded_io_after_large_history(
    spark, tmp_path, monkeypatch, job, rows_per_tweet
):
    history = [
        {
            "user_handle": f"user{n % 3_001}",
            "created_ts": at(60 * n),
            "hashtags": [f"tag{n % 23}"],
            "is_retweet_id": f"t{n}" if n % 2 else None,
        }
        for n in range(20_000)
    ]
    input_dir = tmp_path / "inbox"
    live_path = tmp_path / "live"
    scanned_partitions = set()

    def process_batch(batch_name: str, rows: list[dict]) -> int:
        stored(spark, *rows).write.parquet(str(input_dir / batch_name))
        job(read_tweet_stream(spark, str(input_dir)), str(live_path)).awaitTermination()
        return sum(
            pq.read_metadata(file).num_rows
            for file in live_path.rglob("part-*.parquet")
        )

    def read_folders_spy(table, folders, original_read=Table.read_folders):
        scanned_partitions.update(
            (Path(table.path).name, folder.partition("=")[2]) for folder in folders
        )
        return original_read(table, folders)

    initial_row_count = process_batch("history", history)
    monkeypatch.setattr(Table, "read_folders", read_folders_spy)
    assert (
        0
        < process_batch("late", history[:200]) - initial_row_count
        <= 200 * rows_per_tweet
    )
    assert scanned_partitions <= {("events", "2025-06-02"), ("pairs", "other")}


def test_running_stream_resets_after_store_rebuild(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(runner, "SECONDS_BETWEEN_CHECKS", 0.2)
    store = import_store(stored(spark, {"tweet_id": "old"}), str(tmp_path / "store"))
    live_path = str(tmp_path / "live")

    def start_query(tweets, path):
        if store.contents().version > 1:
            return merges.stream_latest_tweets(tweets, path)
        running_query = merges.stream_latest_tweets(tweets, path, every="1 second")
        running_query.processAllAvailable()
        import_store(stored(spark, {"tweet_id": "new"}), store.path)
        return running_query

    assert run_store_stream(store, live_path, start_query) == live_table_path(
        spark, live_path
    )
    assert collect_sorted_tuples(
        merges.open_latest_tweets(spark, live_table_path(spark, live_path)).read(),
        "tweet_id",
    ) == [("new",)]
