"""Tests for reading, merging and upserting match result files. Teams, players and data errors are synthetic."""

import pytest

from fanpulse.plans import results
from fanpulse.sources import result_files
from fanpulse.sources.datasets import read_table
from fanpulse.sources.table import LoadId
from tests.support import (
    make_dataframe,
    collect_records,
    collect_sorted_tuples,
    write_feed,
)

MATCHES = "header\r\n2025-06-02,Final,Ostia,Pelmar,3,n/a\r\n\n2025-06-03,Final,Quell,Ostia,0,0\n2025-06-04,Final,Rovia"
GOALS = "header\n" + "".join(
    f'2025-06-02,Final,Ostia,Pelmar,Ostia,"Bo, ""Ace"" Ada",{time},N,N\r\n'
    for time in ("100", "?", "45+2", "9", "46")
)
COUNTRIES = "header\nOstia,4,1,A-1\nQuell,7,2,B-1\nQuell,8,2,B-1\n"


@pytest.mark.parametrize("kind", ["matches", "goals", "countries"])
def test_csv_reader_matches_delivery_parser(spark, odd_dir, tmp_path, kind):
    files = read_table(spark, odd_dir, "result_files")
    for row in collect_records(files.filter(files.kind == kind)):
        (tmp_path / f"{row['file_id']}.csv").write_bytes(row["csv_text"].encode())
    expected = result_files.parse_delivery_typed(files, kind).drop("file_id", "line_no")
    assert collect_sorted_tuples(
        result_files.read_csv_typed(spark, str(tmp_path), kind)
    ) == collect_sorted_tuples(expected)


def test_merge_csv_files_preserves_raw_values_and_all_matches(spark, tmp_path):
    paths = [tmp_path / name for name in ("matches.csv", "goals.csv", "countries.csv")]
    for path, text in zip(paths, (MATCHES, GOALS, COUNTRIES)):
        path.write_bytes(text.encode())
    merged = results.merge_csv_files(spark, *map(str, paths))

    assert merged.columns[:4] == ["away", "home", "match_date", "stage"]
    assert collect_sorted_tuples(
        merged, "home", "away", "away_goals", "home_rank", "home_group", "away_rank"
    ) == [
        ("Ostia", "Pelmar", "n/a", "4", "A-1", None),
        ("Quell", "Ostia", "0", "7", "B-1", "4"),
        ("Quell", "Ostia", "0", "8", "B-1", "4"),
        ("Rovia", None, None, None, None, None),
    ]
    goal_details = dict(collect_sorted_tuples(merged, "home", "goals_detail"))
    assert goal_details["Quell"] is None
    assert [goal["goal_time"] for goal in goal_details["Ostia"]] == [
        "9",
        "45+2",
        "46",
        "100",
        "?",
    ]
    assert goal_details["Ostia"][0]["player_scored"] == 'Bo, "Ace" Ada'


def test_csv_headers_are_resolved_per_file_and_later_files_take_precedence(
    spark, configure, tmp_path
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "100",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    files = {
        "matches/m2.csv": [
            "Date,Home,Away,Home_goals",
            "d,Ostia,Quell,1",
            "d,Rovia,Ostia,2",
        ],
        "matches/m10.csv": [
            "\ufeffhome_GOALS,Referee,Away,Home,Date",
            *(f"{n},Bo,Quell,Ostia,d" for n in range(40)),
        ],
        "goals/g.csv": ["Time,Away,Home,Date"],
        "countries/c.csv": ["World_ranking,Country", "4,Ostia"],
    }
    paths = [
        f"{write_feed(tmp_path, files)}/{kind}"
        for kind in ("matches", "goals", "countries")
    ]
    assert (
        result_files.read_csv_typed(spark, paths[0], "matches")
        .filter("home = 'Ostia'")
        .count()
        == 41
    )
    published = results.publish_csv_files(spark, *paths, str(tmp_path / "table")).read()
    expected = [("Ostia", 39, 4, 2), ("Rovia", 2, None, 1)]
    assert (
        collect_sorted_tuples(published, "home", "home_goals", "home_rank", "file_id")
        == expected
    )


def test_upsert_matches_replaces_entire_rows_and_is_idempotent(spark, tmp_path):
    final_match = {
        "match_date": "2025-06-02",
        "home": "Ostia",
        "away": "Pelmar",
        "home_goals": 1,
        "away_goals": 1,
    }
    may_match = {**final_match, "match_date": "2025-05-30"}
    table = results.open_results(spark, str(tmp_path), "matches")
    table.replace(
        make_dataframe(
            spark, "match_results", [final_match, final_match, may_match, may_match]
        )
    )
    may_files = table.read(["2025-05-01"]).inputFiles()
    files = make_dataframe(
        spark,
        "result_files",
        [{"file_id": 1, "file_name": "m.csv", "kind": "matches", "csv_text": MATCHES}],
    )

    merged = results.upsert_matches(files, table, LoadId("first"))
    assert collect_sorted_tuples(
        merged, "match_date", "home_goals", "away_goals", "outcome"
    ) == [
        ("2025-05-30", 1, 1, "kept"),
        ("2025-05-30", 1, 1, "kept"),
        ("2025-06-02", 3, None, "updated"),
        ("2025-06-03", 0, 0, "inserted"),
    ]
    assert collect_sorted_tuples(
        results.open_match_quarantine(table).read(), "home"
    ) == [("Rovia",)]
    assert may_files and table.read(["2025-05-01"]).inputFiles() == may_files
    rerun = results.upsert_matches(files, table, LoadId("second"))
    assert collect_sorted_tuples(rerun.drop("outcome")) == collect_sorted_tuples(
        merged.drop("outcome")
    )
