"""Check the overview and engagement reports against hand-calculated results for five synthetic tweets."""

import pytest

from fanpulse.plans.report_cache import ReportCache
from fanpulse.plans.reports import engagement_report, overview_report
from fanpulse.sources.datasets import read_tweets
from fanpulse.sources.store import load_tweets
from fanpulse.sources.table import LoadId
from tests.support import Crash, at, crash, collect_records, stored

PHONE = '<a href="u">Phone</a>'
NEXT_DAY = at(86_400)
COLUMNS = (
    "user_handle",
    "user_location",
    "lang",
    "text",
    "source",
    "hashtags",
    "retweet_count",
    "created_ts",
)
ROWS = [
    (
        "ana",
        "Paris",
        "fr",
        "Allez équipe! #Foot #Foot",
        PHONE,
        ["Foot", "Foot"],
        5,
        at(0),
    ),
    ("bia", None, "pt", "RT @ana_fr: seleção 2018", "web", [], 5, NEXT_DAY),
    (
        "ana",
        "paris",
        "en",
        "this this, goal .... #foot",
        None,
        ["foot"],
        1_007,
        NEXT_DAY,
    ),
    ("cid", "Paris", "en", "", "<a></a>", None, None, None),
    (None, None, "fr", "GOAL from", PHONE, [], 0, NEXT_DAY),
]


@pytest.fixture
def tweets(spark):
    rows = [dict(zip(COLUMNS, row)) for row in ROWS]
    rows[1]["is_retweet_id"] = "t1"
    return stored(spark, *rows)


def panels(report) -> dict[str, list[tuple]]:
    rows_by_panel = {}
    for row in collect_records(getattr(report, "panels", report)):
        pct = () if row["pct"] is None else (pytest.approx(row["pct"]),)
        rows_by_panel.setdefault(row["panel"], []).append(
            (row["label"], row["n"], *pct)
        )
    return rows_by_panel


def test_overview_panels_are_in_display_order(tweets):
    expected_sources = [
        ("Phone", 2, 40),
        ("", 1, 20),
        ("Unknown", 1, 20),
        ("web", 1, 20),
    ]
    assert list(panels(overview_report(tweets)).items()) == [
        ("kpi", [("tweets", 5), ("users", 3)]),
        ("dominant", [("EN", 2)]),
        ("day", [("2025-06-02", 1), ("2025-06-03", 3)]),
        ("language", [("en", 2, 40), ("fr", 2, 40), ("pt", 1, 20)]),
        ("hashtag", [("Foot", 2, 40), ("foot", 1, 20)]),
        (
            "keyword",
            [
                ("goal", 2),
                *(
                    (word, 1)
                    for word in (
                        "",
                        "2018",
                        "allez",
                        "from",
                        "seleção",
                        "this",
                        "équipe",
                    )
                ),
            ],
        ),
        ("source", expected_sources),
        ("source_pie", expected_sources),
    ]


def test_engagement_panels(tweets):
    actual = panels(engagement_report(tweets))
    assert actual["kpi"] == [
        ("tweets", 5),
        ("users", 3),
        ("retweets", 1_017),
        ("locations", 2),
    ]
    assert actual["keyword"] == [
        ("foot", 3),
        ("goal", 2),
        ("allez", 1),
        ("ana_fr", 1),
        ("seleção", 1),
        ("équipe", 1),
    ]
    assert actual["top_tweet"] == [
        ("1", 1_007),
        ("2", 5),
        ("3", 5),
        ("4", 0),
        ("5", None),
    ]
    assert actual["impact"] == [("cid", 0), ("bia", 5), ("ana", 1_012)]
    assert actual["location"] == [("Paris", 2), ("paris", 1)]
    assert actual["leading_location"] == [("Paris", 2)]


def test_top_tweets_include_details(tweets):
    top_tweet, *_ = collect_records(engagement_report(tweets).top_tweets)
    assert list(top_tweet.values()) == [
        1,
        "ana",
        1_007,
        "1,007",
        ROWS[2][3],
        "2025-06-03",
        "EN",
        "Unknown",
    ]


def test_percentages_are_relative_to_filtered_tweets(tweets):
    actual = panels(engagement_report(tweets, ["fr", "pt"], include_retweets=False))
    assert actual["language"] == [("fr", 2, 100)]
    assert actual["hashtag"] == [("Foot", 2, 100)]


def test_empty_language_filter_returns_only_zero_kpis(tweets):
    assert panels(overview_report(tweets, [])) == {"kpi": [("tweets", 0), ("users", 0)]}
    zero_kpis = [("tweets", 0), ("users", 0), ("retweets", 0), ("locations", 0)]
    assert panels(engagement_report(tweets, [])) == {"kpi": zero_kpis}


def test_source_panels_are_omitted_when_source_column_is_missing(
    spark, tweets, tmp_path
):
    path = str(tmp_path / "export")
    tweets.drop("source").write.partitionBy("date_only").parquet(path)
    export = load_tweets(spark, path)
    assert not {"source", "source_pie"} & {
        *panels(overview_report(export)),
        *panels(engagement_report(export)),
    }
    assert {
        row["source_clean"]
        for row in collect_records(engagement_report(export).top_tweets)
    } == {"N/A"}


def test_empty_directory_loads_no_rows_and_missing_directory_raises(spark, tmp_path):
    assert load_tweets(spark, str(tmp_path)).count() == 0
    with pytest.raises(FileNotFoundError):
        load_tweets(spark, str(tmp_path / "missing"))


def test_report_includes_all_days_and_sorts_top_ten_tweets_numerically(spark):
    tweets = stored(
        spark,
        *(
            {"created_ts": at(day * 86_400), "retweet_count": 1}
            for day in range(30, 0, -1)
        ),
    )
    actual = panels(engagement_report(tweets))
    assert actual["day"] == [
        (at(day * 86_400).date().isoformat(), 1) for day in range(1, 31)
    ]
    assert actual["top_tweet"] == [(str(rank), 1) for rank in range(1, 11)]


def test_cache_matches_uncached_reports_and_counts_each_load_once(
    spark, odd_dir, tmp_path, monkeypatch
):
    tweets = read_tweets(spark, odd_dir)
    cache = ReportCache(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        cache.overview_report()

    early_batch = tweets.filter("store_id < 4e11")
    late_batch = tweets.filter("store_id >= 4e11")
    with monkeypatch.context() as patch:
        patch.setattr(cache.top_tweets, "append", crash)
        with pytest.raises(Crash):
            cache.add(early_batch, LoadId("early"))
    cache.add(early_batch, LoadId("early"))
    cache.add(late_batch, LoadId("late"))

    assert collect_records(cache.overview_report(["en", "pt"])) == collect_records(
        overview_report(tweets, ["en", "pt"])
    )
    for filters in ((None, True), (["fr"], False), ([], True)):
        for cached, computed in zip(
            cache.engagement_report(*filters), engagement_report(tweets, *filters)
        ):
            assert collect_records(cached) == collect_records(computed)
