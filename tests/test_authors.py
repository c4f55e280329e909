"""Boundary tests for author summaries and burst detection. All tweets are synthetic."""

import pytest

from fanpulse.operators import authors, bursts, retweets
from fanpulse.sources.datasets import read_tweets
from tests.support import at, collect_records, stored, collect_sorted_tuples

pytestmark = pytest.mark.usefixtures("as_if_large")


def test_user_summary_pagination_limits_page_size_and_preserves_order(spark, odd_dir):
    tweets = read_tweets(spark, odd_dir)
    rows = collect_records(tweets.orderBy("store_id"))
    pages = collect_records(
        authors.user_summary_pages(tweets, page_rows=25).orderBy("page")
    )
    for user in {row["user_handle"] for row in rows}:
        user_rows, user_pages = (
            [row for row in table if row["user_handle"] == user]
            for table in (rows, pages)
        )
        all_hashtags = [tags for page in user_pages for tags in page["all_hashtags"]]
        assert all_hashtags == [
            row["hashtags"] for row in user_rows if row["hashtags"] is not None
        ]
        assert sum(page["nb_tweets"] for page in user_pages) == sum(
            row["tweet_id"] is not None for row in user_rows
        )
        assert [page["page"] for page in user_pages] == list(
            range(1, (len(user_rows) + 24) // 25 + 1)
        )
        assert user_pages[0]["followers_count"] == user_rows[0]["followers"]
    assert max(len(page["all_hashtags"]) for page in pages) <= 25


def test_hyperactive_user_window_excludes_tweets_exactly_one_hour_old(spark):
    times = {
        "just inside": [1_000.5, 3_000, 4_600],
        "just outside": [1_000, 3_000, 4_600],
        "at once": [7, 7, 7],
    }
    tweets = stored(
        spark,
        *(
            {"user_handle": user, "created_ts": at(s)}
            for user in times
            for s in times[user]
        ),
    )
    flagged = bursts.find_hyperactive_users(tweets, min_tweets=3)
    assert collect_sorted_tuples(flagged, "user_handle", "peak_ts") == [
        ("at once", at(7)),
        ("just inside", at(4_600)),
    ]


def test_burst_allows_gap_of_exactly_ten_minutes(spark):
    posts = [
        ("b", 0),
        ("a", 0),
        ("c", 600),
        ("a", 1_200),
        ("d", 1_800.5),
        ("e", 1_801),
        ("d", 1_802),
    ]
    tweets = stored(
        spark,
        *(
            {"user_handle": user, "created_ts": at(s), "text": "vote"}
            for user, s in posts
        ),
    )
    assert collect_sorted_tuples(
        bursts.find_coordinated_posts(tweets, min_users=3)
    ) == [("vote", at(0), at(1_200), 4, 3, "a")]


def test_early_retweets_match_any_duplicate_of_original_tweet(spark):
    original_rows = [{"tweet_id": "o", "created_ts": at(s)} for s in (100, 20_000)]
    retweet_rows = [
        {"is_retweet_id": "o", "created_ts": at(s)}
        for s in (99, 100, 3_700, 3_700.5, 19_999, 23_600)
    ]
    early_retweets = retweets.early_retweets(
        retweets.extract_retweet_events(stored(spark, *original_rows, *retweet_rows))
    )
    assert collect_sorted_tuples(early_retweets) == [("o", 3, 1, at(100))]
