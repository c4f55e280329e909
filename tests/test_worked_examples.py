"""Query tests on small synthetic datasets with hand-computed results, covering ties, nulls, boundaries and duplicates."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from fanpulse.operators.cleaning import FEED_COLUMNS
from fanpulse.queries import catalogue
from tests.conftest import MAX_CONCURRENT_QUERIES
from tests.support import (
    at,
    in_order,
    make_stored_rows,
    collect_sorted_tuples,
    tweet_line,
    write_dataset,
)

HOUR, DAY = 3_600, 86_400
SUN, MON, TUE, WED = (f"2025-06-0{day}" for day in range(1, 5))
NOON_MILLIS = 1_748_865_600_000
EXAMPLES = {}


def example(build):
    """Register a test case builder, named after its query, that returns input tables, expected rows and optional columns."""
    EXAMPLES[build.__name__] = build
    return build


def store(*rows: dict) -> dict:
    return {"stored_tweets": make_stored_rows(*rows)}


def tweet(user="ana", offset_seconds=0, *tags, **fields) -> dict:
    created_ts = None if offset_seconds is None else at(offset_seconds)
    return {
        "user_handle": user,
        "created_ts": created_ts,
        "hashtags": list(tags),
        **fields,
    }


def match(home, away, home_goals=None, away_goals=None, day=MON, **fields) -> dict:
    return {
        "match_date": day,
        "home": home,
        "away": away,
        "home_goals": home_goals,
        "away_goals": away_goals,
        **fields,
    }


def goal(home, away, team=None, player=None, time=None, day=MON, **fields) -> dict:
    return match(
        home,
        away,
        day=day,
        team_scored=team,
        player_scored=player,
        goal_time=time,
        **fields,
    )


def lines(*pairs: tuple[str, str]) -> dict:
    rows = [
        {"line_id": n, "file_name": name, "raw_line": line}
        for n, (name, line) in enumerate(pairs)
    ]
    return {"tweet_lines": rows}


@example
def filter_kpi_cube():
    tables = store(
        tweet(user_location="Bamo", retweet_count=2, is_retweet_id="x"),
        tweet(lang="fr", user_location="bamo"),
        tweet(lang="de", retweet_count=50),
    )
    empty = (0, 0, 0, 0, None)
    english = (1, 1, 1, 2, "EN")
    french = (1, 1, 1, 0, "FR")
    combined = (2, 1, 2, 2, "EN")
    kpis_by_langs = {
        "en": (english, empty),
        "fr": (french, french),
        "en,fr": (combined, french),
    }
    kpis_by_langs |= {f"{langs},pt": kpis for langs, kpis in kpis_by_langs.items()} | {
        "pt": (empty, empty)
    }
    return tables, [
        (langs, with_retweets, *kpis[not with_retweets])
        for langs, kpis in kpis_by_langs.items()
        for with_retweets in (True, False)
    ]


@example
def file_field_coverage():
    sparse_line = tweet_line(
        "a", lang="de", retweet_count="100+", entities={"hashtags": [{"text": None}]}
    )
    tables = lines(
        ("a.json", sparse_line),
        ("a.json", '{"source":""}'),
        ("b.json", "[]"),
        (".c.json", sparse_line),
    )
    missing_columns = sorted(
        {*FEED_COLUMNS} - {"tweet_id", "created_at", "text", "lang", "source"}
    )
    return tables, [
        ("a.json", 2, missing_columns, False),
        ("b.json", 0, sorted(FEED_COLUMNS), False),
    ]


@example
def store_quality_by_day():
    tables = store(
        tweet(tweet_id="a", timestamp_ms=str(NOON_MILLIS + 999)),
        tweet(None, -600, tweet_id=None, timestamp_ms="junk"),
        tweet("bo", -601, tweet_id=None, timestamp_ms=str(NOON_MILLIS)),
        tweet("bo", None, tweet_id="a", timestamp_ms="1"),
    )
    return tables, [(MON, 3, 2, 1, 0, 1, 1), (None, 1, 0, 0, 1, 0, 0)]


@example
def hourly_volume():
    tables = store(
        tweet("ana", 0),
        tweet("ana", HOUR - 1),
        tweet("ana", DAY),
        tweet("ana", None, lang="fr"),
    )
    hour_ranges = [(range(-12, 0), 0, 0, 0), ([0], 2, 2, 2), (range(1, 24), 0, 2, 2)]
    hour_ranges += [([24], 1, 1, 3), (range(25, 36), 0, 1, 3)]
    return tables, [
        ("en", at(hour * HOUR), *counts)
        for hours, *counts in hour_ranges
        for hour in hours
    ]


@example
def volume_spikes():
    first_spike = [tweet("ana", 599, "b", "B")] * 10
    second_spike = [tweet("ana", HOUR)] * 5
    low_volume = [tweet("ana", DAY)] * 4
    spike_then_drop = [tweet("ana", 2 * DAY)] * 11 + [tweet("ana", 2 * DAY + 600)] * 5
    expected = [
        (at(0), 10, 0, "B"),
        (at(HOUR), 5, 10, None),
        (at(2 * DAY), 11, 0, None),
    ]
    return store(*first_spike, *second_spike, *low_volume, *spike_then_drop), expected


@example
def daily_top_hashtags():
    tagged_tweet = tweet("ana", 0, "z", "z", None, *"abcdefghijklmno")
    tables = store(tagged_tweet, tweet(), tweet(lang="fr"), tweet("ana", None, "a"))
    tied_rows = [
        (MON, "en", rank, tag, 1, 50.0)
        for rank, tag in enumerate("abcdefghijklmn", start=2)
    ]
    return tables, [(MON, "en", 1, "z", 2, 100.0), *tied_rows]


@example
def hashtag_spellings():
    duplicates = [
        tweet("ana", 0, "old", tweet_id="a"),
        tweet("ana", 0, "été", "été", "Été", tweet_id="a"),
    ]
    tables = store(
        *duplicates,
        tweet("bo", 0, "ÉTÉ", None),
        tweet(),
        tweet(),
        tweet("bo", 0, "lost", tweet_id=None),
    )
    return tables, [("été", 2, 3, "ÉTÉ", 50.0)]


@example
def trending_hashtags():
    monday = [tweet("ana", 0, "Flat", "flat")] * 3 + [tweet("ana", 0, "up")]
    tuesday = [tweet("ana", DAY, "flat", "new", "up")] * 3 + [
        tweet("ana", DAY, "UP")
    ] * 4
    return store(*monday, *tuesday, *[tweet("ana", 3 * DAY, "up")] * 3), [
        (date(2025, 6, 2), 1, "flat", 3, 0, 4.0),
        (date(2025, 6, 3), 1, "up", 7, 1, 4.0),
        (date(2025, 6, 3), 2, "new", 3, 0, 4.0),
        (date(2025, 6, 5), 1, "up", 3, 0, 4.0),
    ]


@example
def hashtag_pairs():
    tables = store(
        tweet("ana", 0, "b", "A", "a", None),
        tweet("ana", 0, "a", "é"),
        tweet("ana", 0, "b"),
        tweet(),
    )
    return tables, [("a", "b", 1, 2, 2, 1.0), ("a", "é", 1, 2, 1, 2.0)]


@example
def daily_distinctive_keywords():
    monday, tuesday = tweet(text="Goal goal #rain this 2025 cup"), tweet(
        "ana", DAY, text="goal, goal!"
    )
    tables = store(
        monday, tuesday, tweet("ana", None, text="rain"), tweet(text="rain", lang="fr")
    )
    english_rows = [
        (MON, "en", 1, "goal", 2, 4, 1.0),
        (MON, "en", 2, "rain", 1, 1, 1.0),
        (TUE, "en", 1, "goal", 2, 4, 1.0),
    ]
    return tables, [*english_rows, (MON, "fr", 1, "rain", 1, 1, 1.0)]


@example
def source_mix_by_language():
    web_tweets = [
        tweet(source="<a>Web</a>", is_retweet_id="x"),
        tweet("Ana", source="Web", lang="de"),
    ]
    return store(*web_tweets, tweet(None, lang="pt")), [
        ("Web", 1, 0, 0, 2, 2, 50.0),
        ("Unknown", 0, 0, 1, 1, 0, 0.0),
    ]


def make_location_tables(*locations: str | None) -> dict:
    return store(
        *(tweet(user_location=location) for location in locations),
        tweet(None, user_location="são vel"),
    )


@example
def town_counts():
    return make_location_tables("São Vel", " SÃO VEL , North", "São Vel", " ", None), [
        ("são vel", 4, 1, 3, "São Vel")
    ]


@example
def host_city_activity():
    city_tables = {"host_cities": [{"city": "São Vel"}, {"city": "Bamo"}]}
    return make_location_tables(" SÃO VEL , Bamo", "Sao Vel", "", None) | city_tables, [
        ("São Vel", 2, 1, 50.0),
        ("Bamo", 0, 0, 0.0),
    ]


@example
def author_impact():
    ana_tweets = [
        tweet(tweet_id=tweet_id, retweet_count=count)
        for tweet_id, count in [("9", 99), ("9", 2), ("10", 2)]
    ]
    other_tweets = [
        tweet("bo", tweet_id="b", retweet_count=4, favorite_count=1),
        tweet("cy", tweet_id="c"),
    ]
    excluded = [
        tweet("cy", retweet_count=50, is_retweet_id="b"),
        tweet(None, retweet_count=50),
    ]
    return store(*ana_tweets, *other_tweets, *excluded), [
        ("ana", 2, 4, 0, "10", 1),
        ("bo", 1, 4, 1, "b", 1),
        ("cy", 1, 0, 0, "c", 3),
    ]


@example
def user_retention():
    midnight_tweets = tweet("bo", 12 * HOUR - 1), tweet("cy", 12 * HOUR)
    tables = store(
        tweet("ana", 2 * DAY), tweet(), tweet(), *midnight_tweets, tweet(None)
    )
    monday = date(2025, 6, 2)
    tuesday = date(2025, 6, 3)
    return tables, [
        (monday, 0, 2, 2, 100.0),
        (monday, 2, 1, 2, 50.0),
        (tuesday, 0, 1, 1, 100.0),
    ]


@example
def user_profile_history():
    initial_tweets = [
        tweet("ana", second, user_location="Bamo", followers=n)
        for second, n in enumerate([None, 5, 4, None])
    ]
    location_changes = [
        tweet("ana", 9, tweet_id="x", user_location="old"),
        tweet("ana", 9, tweet_id="x"),
    ]
    tables = store(
        *location_changes,
        tweet("ana", 9, user_location="Bamo", followers=7),
        *initial_tweets,
        tweet("bo"),
        tweet("bo", None),
    )
    return tables, [
        ("ana", 1, "Bamo", at(0), at(9), 4, 5, 4),
        ("ana", 2, None, at(9), at(9), 1, None, None),
        ("ana", 3, "Bamo", at(9), None, 1, 7, 7),
        ("bo", 1, None, at(0), None, 1, None, None),
    ]


@example
def retweet_spread():
    delays = [("bo", -4), ("bo", 1), (None, 2.9), ("cy", 50), ("cy", None)]
    retweets = [tweet(user, delay, is_retweet_id="o") for user, delay in delays]
    duplicates = [tweet("bo", 7, tweet_id="r", is_retweet_id="gone")] * 2
    expected = [
        ("o", True, "ana", 5, 2, at(-4), at(50), 1.5),
        ("gone", False, None, 1, 1, at(7), at(7), None),
    ]
    return store(*retweets, tweet(tweet_id="o"), *duplicates), expected


@example
def retweet_edges():
    valid_retweets = [
        tweet("bo", 5, tweet_id="r", is_retweet_id="o"),
        tweet("bo", 3, is_retweet_id="o"),
    ]
    valid_retweets += [
        tweet("ana", None, is_retweet_id="r"),
        tweet("cy", 8, is_retweet_id="r"),
    ]
    excluded = [
        tweet("ana", is_retweet_id="o"),
        tweet(None, is_retweet_id="o"),
        tweet("cy", is_retweet_id="gone"),
    ]
    expected = [
        ("bo", "ana", 2, at(3), True),
        ("ana", "bo", 1, None, True),
        ("cy", "bo", 1, at(8), False),
    ]
    return store(tweet(tweet_id="o"), *valid_retweets, *excluded), expected


@example
def recover_originals():
    def make_retweet(original_id, day=2, lang="en", **original_fields):
        retweeted_status = {"id_str": original_id, **original_fields}
        return "a.json", tweet_line(
            None, day, lang=lang, retweet_count=9, retweeted_status=retweeted_status
        )

    orphan_retweets = [
        make_retweet("lost", 1, retweet_count=3),
        make_retweet("lost", 3, text="last", retweet_count="100+"),
    ]
    unsupported_lang_lines = [
        make_retweet("lost", lang="de"),
        ("a.json", tweet_line("lost", lang="de")),
    ]
    known_id_lines = [
        *map(make_retweet, ("t1", "loaded", "deleted")),
        ("a.json", tweet_line("loaded")),
    ]
    delete_notice = "b.json", '{"delete":{"status":{"id_str":"deleted"}}}'
    return lines(
        *orphan_retweets, *unsupported_lang_lines, *known_id_lines, delete_notice
    ) | store(tweet()), [("lost", None, "last", None, 2, at(-DAY))]


@example
def team_statistics():
    home_win = match("A", "B", 2, 0, home_shots=7, home_possession=60, away_red=1)
    draw = match("B", "A", 1, 1, away_possession=45, home_pk_made=5, away_pk_made=4)
    expected = [
        ("A", 2, 1, 1, 0, 3, 1, 7, 0, 0, 0, 0, 52.5),
        ("B", 2, 0, 1, 1, 1, 3, 0, 0, 0, 0, 1, None),
    ]
    return {
        "match_results": [home_win, home_win, draw, match("A", "C", 3, None)]
    }, expected


def make_group_matches() -> list[dict]:
    scores = [
        ("A", "B", 1, 0),
        ("A", "B", 1, 0),
        ("C", "B", 3, 2),
        ("A", "C", 0, 0),
        ("B", "C", None, 9),
    ]
    return [
        *(match(*score, stage="Group-1") for score in scores),
        match("B", "A", 9, 0, stage="group-2"),
    ]


@example
def group_standings():
    rankings = [("A", 1), ("A", 2), ("B", 3), ("C", 2), ("D", None)]
    countries = [
        {"country": name, "group_name": "G", "group_ranking": rank}
        for name, rank in rankings
    ]
    standings = [
        (1, "C", 2, 4, 1, 3, 2),
        (2, "A", 2, 4, 1, 1, 1),
        (3, "D", 0, 0, 0, 0, None),
        (4, "B", 2, 0, -2, 2, 3),
    ]
    return {"match_results": make_group_matches(), "countries": countries}, [
        ("G", *row) for row in standings
    ]


@example
def group_points_audit():
    reported_points = [("A", 4), ("A", 7), ("A", 7), ("B", None), ("D", 0), ("E", 1)]
    tables = {
        "match_results": make_group_matches(),
        "countries": [{"country": c, "group_score": n} for c, n in reported_points],
    }
    mismatches = [("A", 7, 4, 2, "wrong_points"), ("E", 1, 0, 0, "wrong_points")]
    return tables, [
        *mismatches,
        ("B", None, 0, 2, "no_points"),
        ("C", None, 4, 2, "not_listed"),
    ]


@example
def progress_audit():
    final = match("A", "B", 1, 1, stage="Final", home_pk_made=3, away_pk_made=4)
    flags = {
        "last16": "N",
        "qfinals": "N",
        "sfinals": "N",
        "finals": "Y",
        "winner": "Y",
    }
    countries = [
        {"country": "A", **flags},
        {"country": "B", **flags},
        {"country": "C", **flags, "winner": None},
    ]
    expected = [
        ("A", "winner", "Y", "N"),
        ("C", "finals", "Y", "N"),
        ("C", "winner", None, "N"),
    ]
    return {"match_results": [final], "countries": countries * 2}, expected


@example
def top_scorers():
    penalty_goal = goal("A", "B", "A", "Bo", "5", penalty="Y")
    valid_goals = [
        penalty_goal,
        penalty_goal,
        goal("A", "B", "A", "Bo", "9"),
        goal("A", "B", "B", "Cy", "1", own_goal="y"),
    ]
    valid_goals += [
        goal("A", "B", "B", "Bo", "7"),
        goal("A", "B", "B", "Bo", "7", day=TUE),
    ]
    excluded = [
        goal("A", "B", "B", "Cy", "2", own_goal="Y"),
        goal("A", "B", None, "Cy"),
    ]
    expected = [
        ("A", "Bo", 2, 1, 1, 1),
        ("B", "Bo", 2, 0, 2, 1),
        ("B", "Cy", 1, 0, 1, 3),
    ]
    return {"match_goals": valid_goals + excluded}, expected


@example
def goal_timeline():
    goal_events = [
        ("B", "100"),
        ("A", "45+2"),
        ("A", "9"),
        ("A", "009"),
        ("B", "46"),
        ("a", "45+2"),
    ]
    goal_events += [("A", "90+"), ("A", None)]
    return {
        "match_goals": [goal("A", "B", team, None, time) for team, time in goal_events]
    }, [
        (MON, "A", "B", 1, 9, 0, None, "A", 1, 0, "takes_lead"),
        (MON, "A", "B", 2, 45, 2, None, "A", 2, 0, "extends_lead"),
        (MON, "A", "B", 3, 45, 2, None, "a", 2, 0, None),
        (MON, "A", "B", 4, 46, 0, None, "B", 2, 1, "pulls_back"),
        (MON, "A", "B", 5, 100, 0, None, "B", 2, 2, "equalises"),
    ]


@example
def ranking_upsets():
    countries = [
        {"country": c, "world_ranking": n}
        for c, n in [("A", 1), ("A", 50), ("B", 10), ("C", 11), ("D", 1)]
    ]
    shoot_out = match("A", "B", 0, 0, home_pk_made=2, away_pk_made=3)
    matches = [
        shoot_out,
        shoot_out,
        match("B", "A", 0, 1),
        match("C", "A", 2, 2, stage="Final", home_pk_made=1),
    ]
    matches += [match("A", "D", 0, 1), match("A", "E", 0, 1), match("A", "B", None, 1)]
    expected = [(None, 0, 2, 1, 0, 1, 50.0), ("Final", 10, 1, 0, 1, 0, 0.0)]
    return {"match_results": matches, "countries": countries}, expected


def make_mismatched_goal_tables() -> dict:
    matches = [
        match("A", "B", day=SUN),
        match("A", "B", day=TUE),
        match("C", "D"),
        match("D", "C", day=SUN),
    ] * 2
    goals = [goal("A", "B", " b"), goal("A", "B", "A"), goal("D", "C", "C")]
    goals += [goal("C", "D", "X", day=WED), goal("C", "D")]
    return {"match_results": matches, "match_goals": goals}


@example
def orphan_goals():
    known_cause_rows = [
        (MON, "A", "B", 2, "day_off", SUN),
        (MON, "D", "C", 1, "sides_swapped", MON),
    ]
    return make_mismatched_goal_tables(), [
        *known_cause_rows,
        (WED, "C", "D", 1, "unknown", None),
    ]


@example
def repair_goals():
    expected = [
        (SUN, "A", "B", "B", "day_off", True),
        (SUN, "A", "B", "A", "day_off", False),
        (MON, "C", "D", "C", "sides_swapped", False),
        (WED, "C", "D", "X", None, False),
        (MON, "C", "D", None, None, False),
    ]
    return (
        make_mismatched_goal_tables(),
        expected,
        "match_date",
        "home",
        "away",
        "team_scored",
        "refiled",
        "respelled",
    )


@example
def score_audit():
    matches = [
        match("A", "B", 2, 0),
        *[match("A", "B", 0, 2)] * 2,
        match("A", "B", 1, None),
        match("C", "D", 1, 0),
    ]
    matches += [match("E", "F", 0, 0), match("E", "F", 1, 0)]
    goals = [goal("A", "B", "A", own_goal="Y")] * 2 + [
        goal("C", "D", team) for team in ("C", "c", None)
    ]
    return {"match_results": matches, "match_goals": goals}, [
        (MON, "A", "B", 0, 2, 2, 0, 0, "swapped"),
        (MON, "C", "D", 1, 0, 1, 0, 2, "different"),
        (MON, "E", "F", 1, 0, 0, 0, 0, "no_goal_rows"),
    ]


@example
def publish_match_table():
    files = [
        ("matches", "Date,Home,Away,Home_goals\nd,A,B,1\nd,C,D,2\nd,,D,3"),
        ("matches", 'x,AWAY,home,"date",Home\r\n"1,2",B,A,d,Z\n\n'),
        ("goals", "Date,Home,Away,Time\nd,A,B,5\nd,C,D,7"),
        ("goals", "Time,Date,Home,Away\n9,d,A,B\n9,d,A,B"),
        ("countries", "Group,Country,World_ranking\nG,A,4\nH,A,n/a\n,D,8"),
        ("matches", "no,known,columns,here\nd,s,E,F"),
    ]
    minute_9_goal, minute_7_goal = (
        {"player_scored": None, "goal_time": time, "team_scored": None} for time in "97"
    )
    tables = {
        "result_files": [
            {"file_id": n, "kind": kind, "csv_text": text}
            for n, (kind, text) in enumerate(files)
        ]
    }
    expected = [
        ("A", None, [minute_9_goal, minute_9_goal], None, "H", None, 1),
        ("C", 2, [minute_7_goal], None, None, 8, 0),
    ]
    return (
        tables,
        expected,
        "home",
        "home_goals",
        "goals_detail",
        "home_rank",
        "home_group",
        "away_rank",
        "file_id",
    )


@example
def match_buzz():
    match_tables = {
        "match_results": [match("New A", "B")] * 2
        + [match("B", "C"), match("B", "C", day="02/06/2025")]
    }
    tweet_tables = store(
        tweet("ana", 0, "NEWA", "newa", "b"),
        tweet("bo", 0, "newa"),
        tweet("bo", 0, "B"),
        tweet(None, 0, "b"),
    )
    no_mentions_row = ("02/06/2025", "B", "C", 0, 0, 0, 0)
    return match_tables | tweet_tables, [
        (MON, "New A", "B", 4, 2, 3, 2),
        (MON, "B", "C", 3, 3, 0, 2),
        no_mentions_row,
    ]


@example
def buzz_after_match():
    match_tables = {
        "match_results": [
            match("A", "B", 1, 0),
            match("A", "C", 0, 2),
            match("B", "A", 1, 1, day=WED),
        ]
    }
    pre_match_tweet = tweet("ana", -DAY, "a")
    post_match_tweet = tweet(None, 3 * DAY, "a", "b")
    tweet_tables = store(
        pre_match_tweet,
        tweet("ana", 0, "a", "A", "c"),
        tweet("bo", DAY, "b"),
        post_match_tweet,
    )
    return match_tables | tweet_tables, [
        ("win", 0, 2, 2, 1),
        ("loss", 1, 1, 1, 1),
        ("draw", 1, 2, 2, 0),
    ]


@example
def scorer_mentions():
    other_scorers = [f"Bo Name{number}" for number in range(20_000)]
    goal_tables = {
        "match_goals": [
            goal("A", "B", "A", name)
            for name in ("Bo Ré", "Bo Ré", "Ré", "?", "Cy", *other_scorers)
        ]
    }
    tweets = [tweet(text="#BO-RÉ! bo ré"), tweet(None, text="Ré, Bo")]
    tweets += [tweet(text="bo rés cyan ?"), tweet("bo", DAY, text="Cy")]
    return goal_tables | store(*tweets), [(MON, "Bo Ré", 2, 1, 1), (MON, "Ré", 1, 2, 1)]


@pytest.fixture(scope="module")
def outcomes(spark, tmp_path_factory):
    """Map each example to a future of (actual, expected) rows. Queries run concurrently, as each leaves cores idle."""

    def run_example(name, data_dir):
        tables, expected, *columns = EXAMPLES[name]()
        return collect_sorted_tuples(
            catalogue()[name](spark, write_dataset(data_dir, **tables)), *columns
        ), in_order(expected)

    with ThreadPoolExecutor(MAX_CONCURRENT_QUERIES) as pool:
        return {
            name: pool.submit(run_example, name, tmp_path_factory.mktemp(name))
            for name in EXAMPLES
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(outcomes, name):
    actual, expected = outcomes[name].result()
    assert actual == expected
