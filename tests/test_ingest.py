"""Tests for ingesting feed directories. All tweets and malformed lines are synthetic."""

import json
import re

import pytest

from fanpulse.operators.cleaning import (
    get_rejected_lines,
    filter_input_lines,
    parse_tweets,
)
from fanpulse.sources import feed
from fanpulse.sources.datasets import read_table
from fanpulse.sources.store import import_store, load_tweets
from tests.support import (
    at,
    make_feed_lines,
    physical_plan,
    stored,
    collect_sorted_tuples,
    tweet_line,
    write_feed,
)

FILES = {
    "p10.json": [tweet_line("e", day=4), tweet_line("a"), tweet_line("x", lang="de")],
    "P2.json": [
        tweet_line("c", day=3) + "\r",
        "",
        '{"cut',
        tweet_line("d", created_at="junk"),
    ],
    "p1 [a]+%41.json": [
        tweet_line("a"),
        tweet_line("b", lang="fr", retweeted_status={"id_str": "a"}),
    ],
    "p11.json": ['{"limit":{"track":1}}'],
    **{
        name: [tweet_line("never")]
        for name in (
            ".p3.json",
            "p4.JSON",
            "p5.json.tmp",
            "old/p6.json",
            "day=1/p7.json",
        )
    },
}
EXPECTED_ID_ORDER = ["a", "b", "c", "d", "e", "a"]


@pytest.fixture
def folder(tmp_path):
    return write_feed(tmp_path / "raw feed", FILES)


@pytest.fixture
def store_path(tmp_path):
    return str(tmp_path / "store")


def stored_ids(spark, store_path):
    return [
        tweet_id
        for _, tweet_id in collect_sorted_tuples(
            load_tweets(spark, store_path), "store_id", "tweet_id"
        )
    ]


def test_lists_only_visible_top_level_json_files(spark, folder):
    names = feed.list_earliest_files(feed.list_input_files(spark, folder), 10)
    assert names == ["p1 [a]+%41.json", "P2.json", "p10.json", "p11.json"]


def test_rejects_malformed_json_and_nulls_only_mistyped_fields(spark):
    prefix = '{"text":"x","lang":"en"'
    lines = make_feed_lines(
        spark,
        prefix + ',"a":1,"a":2,"retweet_count":"100+","favorite_count":3}',
        prefix
        + ',"entities":{"hashtags":[{"text":"A"},"b",[1],null,{"text":"C"}]},"retweet_count":4}',
        prefix
        + ',"user":[{"screen_name":"bo"}],"entities":{"hashtags":7},"favorite_count":5}',
        prefix + '}],"closed":true} junk',
        prefix + '}],"seal":0} junk',
        prefix + ',"retweet_count":"100+"} junk',
        json.dumps(prefix + "}"),
    )
    columns = "line_id", "hashtags", "retweet_count", "favorite_count", "user_handle"
    assert collect_sorted_tuples(parse_tweets(lines), *columns) == [
        (0, None, None, 3, None),
        (1, ["A", None, None, None, "C"], 4, None, None),
        (2, None, None, 5, None),
    ]
    assert collect_sorted_tuples(get_rejected_lines(lines), "line_id", "reason") == [
        (line_id, "malformed") for line_id in range(3, 7)
    ]


def test_date_filter_prunes_store_partitions(spark, store_path):
    days = [None, "", "2025-06-02", "2025-06-03", "2025-6-3", "undated"]
    import_store(stored(spark, *({"date_only": day} for day in days)), store_path)
    tweets = load_tweets(spark, store_path, ["store_id", "date_only"])
    assert collect_sorted_tuples(tweets) == list(enumerate(days, start=1))
    assert re.search(
        r"PartitionFilters: \[[^]]* = 2025-06-03",
        physical_plan(tweets.filter("date_only = '2025-06-03'")),
    )
    assert collect_sorted_tuples(
        tweets.filter("date_only >= '2025-06-03'"), "store_id"
    ) == [(4,), (5,), (6,)]


def test_raw_readers_return_one_row_per_line(spark, folder):
    assert feed.read_raw_tweets(spark, folder).count() == 10
    combined_batches = feed.union_batches(
        spark, [f"{folder}/P2.json", f"{folder}/old/*.json"]
    )
    assert collect_sorted_tuples(combined_batches, "id_str") == [
        (None,),
        (None,),
        ("c",),
        ("d",),
        ("never",),
    ]


def test_line_ids_preserve_order_across_input_partitions(
    spark, configure, as_if_large, tmp_path
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "10",
        }
    )
    lines = [str(number) for number in range(1_500)]
    feed_dir = write_feed(
        tmp_path,
        {"p1.json": lines[:3], "p2.json": lines[3:900], "p10.json": lines[900:]},
    )
    numbered_lines = collect_sorted_tuples(
        feed.read_lines(spark, feed_dir), "line_id", "raw_line"
    )
    assert [line for _, line in numbered_lines] == lines
    assert len({line_id for line_id, _ in numbered_lines}) == len(lines)


def test_every_input_line_is_either_loaded_or_quarantined(spark, odd_dir):
    lines = read_table(spark, odd_dir, "tweet_lines")
    processed_ids = collect_sorted_tuples(
        parse_tweets(lines), "line_id"
    ) + collect_sorted_tuples(get_rejected_lines(lines), "line_id")
    assert sorted(processed_ids) == collect_sorted_tuples(
        filter_input_lines(lines), "line_id"
    )
