"""End-to-end CLI tests. All input is synthetic."""

import pytest

from fanpulse.cli import main
from fanpulse.sources.datasets import table_path
from tests.support import at, sample_dir, collect_sorted_tuples, tweet_line, write_feed


@pytest.fixture
def run(spark, tmp_path_factory):
    def run_command(*args):
        output = str(tmp_path_factory.mktemp("cli") / "output")
        main([*map(str, args), "--output", output])
        return collect_sorted_tuples(spark.read.parquet(output))

    return run_command


def test_store_lifecycle_from_ingest_to_dashboard(run, tmp_path, capsys):
    store = table_path(str(tmp_path), "stored_tweets")
    monday_feed = write_feed(
        tmp_path / "monday", {"p1.json": [tweet_line("a"), tweet_line("b", lang="fr")]}
    )
    delete_notice = '{"delete":{"status":{"id_str":"b"}}}'
    tuesday_feed = write_feed(
        tmp_path / "tuesday",
        {"p1.json": [tweet_line("a", retweet_count=4), delete_notice]},
    )

    assert run("ingest", monday_feed, store) == [(2,)]
    assert run("upsert", tuesday_feed, store, "--name", "tuesday") == [
        ("kept", 1),
        ("updated", 1),
    ]
    assert run(
        "quarantine", tuesday_feed, tmp_path / "dropped", "--name", "tuesday"
    ) == [("notice", 1)]
    assert ("kpi", "tweets", 1, None) in run("overview", store, "--langs", "fr")
    assert run("delete", tuesday_feed, store) == [("2025-06-02", 2, 1, 1)]
    assert ("kpi", "retweets", 4, None) in run("engagement", store, "--no-retweets")
    assert run("engagement", store, "--top-tweets") == [
        (1, None, 4, "4", "goal", "2025-06-02", "EN", "Unknown")
    ]
    assert run("query", "daily_volume", tmp_path) == [("2025-06-02", 1)]

    main(["unused", store])
    superseded = [
        f"{store}/{version}/part=2025-06-02"
        for version in ("0000000001-add", "0000000002-edit")
    ]
    assert capsys.readouterr().out.splitlines() == superseded


def test_export_must_be_imported_before_modification(run, tmp_path):
    export = table_path(sample_dir("sf0.001"), "stored_tweets")
    feed_dir = write_feed(tmp_path / "feed", {})
    with pytest.raises(FileNotFoundError, match="no table"):
        run("delete", feed_dir, tmp_path / "store")
    [(imported_count,)] = run("import", export, tmp_path / "store")
    assert (
        sum(row[-1] for row in run("delete", feed_dir, tmp_path / "store"))
        == imported_count
        > 0
    )


def test_match_result_and_streaming_commands(spark, run, tmp_path):
    files = {
        "m.csv": ["header", "2025-06-02,Final,Ostia,Quell"],
        "g.csv": ["header"],
        "c.csv": ["header", "Ostia,4"],
    }
    csv_files = [f"{write_feed(tmp_path / 'csv', files)}/{name}" for name in files]
    assert len(run("load-results", *csv_files, tmp_path / "results")) == 50
    assert [row[-3] for row in run("merge-results", *csv_files)] == ["4"]
    assert [
        row[-4] for row in run("publish-matches", *csv_files, tmp_path / "published")
    ] == [4]

    feed_dir = write_feed(
        tmp_path / "feed",
        {"p1.json": [tweet_line("a", entities={"hashtags": [{"text": "Ostia"}]})]},
    )
    store, counts, teams = (
        str(tmp_path / name) for name in ("store", "counts", "teams")
    )
    main(["watch", feed_dir, store])
    main(["follow", "dashboard-counts", store, counts])
    main(["follow-teams", store, str(tmp_path / "results"), teams])
    assert run("show", "dashboard-counts", counts) == [
        ("2025-06-02", "en", 1, 1, 0, 0, 0)
    ]
    assert run("show", "teams", teams) == [("Ostia", at(0), 1, 4)]
    assert run("query", "country_role", tmp_path / "results") == [("Ostia", 4, None)]

    main(["follow", "daily-rollup", store, str(tmp_path / "rollup")])
    main(["follow-hashtags", store, str(tmp_path / "hashtags"), "--lateness", "4 days"])
    assert run("show", "daily-rollup", tmp_path / "rollup") == [
        ("2025-06-02", "en", False, 1, 0, 0, 0)
    ]
    assert [row[1:] for row in run("show", "hashtags", tmp_path / "hashtags")] == [
        (1, "Ostia", 1)
    ] * 6
    with pytest.raises(FileNotFoundError, match="no table"):
        run("show", "daily-rollup", tmp_path / "mistyped")

    main(["refresh-cache", store, str(tmp_path / "cache")])
    assert ("hashtag", "Ostia", 1, 100) in run(
        "overview", tmp_path / "cache", "--cached"
    )


def test_queries_are_listed_and_run_by_name(run, capsys):
    main(["queries"])
    assert "top_hashtags" in capsys.readouterr().out
    assert len(run("query", "top_hashtags", sample_dir("sf0.001"))) == 15
    with pytest.raises(SystemExit):
        main(["query", "no_such_query", "anywhere"])
