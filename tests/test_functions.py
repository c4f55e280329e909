"""Test column functions against Python's built-in string handling on generated text."""

import re
from datetime import datetime
from itertools import groupby

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from fanpulse.functions import labels, ordering, text, times
from tests.support import collect_records

EDGE_CASE_CHARS = "aZé\u0301_7٢² \t\n\r\x1c\x85\u00a0\u2028\u200b#@.,!?:;'😀𝐠İßノ"
texts = st.lists(st.text(EDGE_CASE_CHARS, max_size=30), min_size=20, max_size=60)
hypothesis_settings = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def evaluate(spark, column_fn, values):
    df = spark.createDataFrame(pa.table({"value": values}))
    return [
        row["result"]
        for row in collect_records(df.select(column_fn(df["value"]).alias("result")))
    ]


@hypothesis_settings
@given(values=texts)
@example(values=["İSTANBUL", "ΟΔΟΣ ΟΔΟΣΑ", "STRAẞE"])
def test_lower_text_uses_full_unicode_case_mapping(spark, values):
    assert evaluate(spark, text.lower_text, values) == [
        value.lower() for value in values
    ]


@hypothesis_settings
@given(values=texts)
def test_split_tokens_splits_on_unicode_whitespace(spark, values):
    assert evaluate(spark, text.split_tokens, values) == [
        value.split() for value in values
    ]


@hypothesis_settings
@given(values=texts)
def test_word_tokens_are_runs_of_word_characters(spark, values):
    def tokenize(value):
        return [
            "".join(run)
            for is_word, run in groupby(value, lambda c: c.isalnum() or c == "_")
            if is_word
        ]

    assert evaluate(spark, text.word_tokens, values) == [
        tokenize(value) for value in values
    ]


def test_split_keywords_filters_before_stripping_punctuation(spark):
    tweet_text = "this this, the, .... #tag @name GOAL! 2025 https://z.example/a 😀😀😀"
    assert evaluate(spark, text.split_keywords, [tweet_text]) == [
        ["this", "the", "", "goal", "2025", "https://z.example/a"]
    ]


def test_word_keywords_include_hashtag_bodies_but_not_numbers(spark):
    tweet_text = "From #Équipe @ana_fr 2025 ٢٠٢٥ 3rd1 https://z.example/a the"
    assert evaluate(spark, text.word_keywords, [tweet_text]) == [
        ["équipe", "ana_fr", "3rd1", "example"]
    ]


def test_tokenizers_do_not_truncate_long_text(spark):
    long_word = "a𝐠" * 50_000
    for tokenizer in (text.split_keywords, text.word_keywords):
        assert evaluate(spark, tokenizer, [f"{long_word} {'a ' * 50_000}last"]) == [
            [long_word, "last"]
        ]


@hypothesis_settings
@given(
    values=st.lists(
        st.lists(st.sampled_from([">", "</a>", "</A>", "\n", "\r", "x"])).map("".join),
        min_size=40,
    )
)
def test_source_label_extracts_first_single_line_anchor_text(spark, values):
    def extract_label(source):
        for line in source.split("\n"):
            anchor_text, closing_tag, _ = line.partition(">")[2].partition("</a>")
            if closing_tag:
                return anchor_text
        return source

    assert evaluate(spark, labels.source_label, [None, *values]) == [
        "Unknown",
        *map(extract_label, values),
    ]


@hypothesis_settings
@given(
    values=st.lists(
        st.floats(0, 1e6) | st.integers(0, 4000).map(lambda n: n / 20), min_size=40
    )
)
@example(values=[6.25, 0.35, 0.05, 0.25, 1234.45])
def test_percent_labels_round_half_to_even(spark, values):
    formatted = evaluate(
        spark, lambda value: labels.number_label(value, "percent"), values
    )
    assert formatted == [f"{value:.1f}%" for value in values]


def test_count_labels_use_thousands_separators(spark):
    formatted = evaluate(
        spark,
        lambda value: labels.number_label(value, "count"),
        [0, 999, -1234, 2**63 - 1, None],
    )
    assert formatted == ["0", "999", "-1,234", "9,223,372,036,854,775,807", None]
    with pytest.raises(ValueError, match=re.escape("'money'")):
        labels.number_label("value", "money")


@pytest.mark.parametrize("policy", ["CORRECTED", "EXCEPTION", "LEGACY"])
def test_parse_created_at_returns_null_for_invalid_timestamp_or_format(
    spark, configure, policy
):
    configure({"spark.sql.legacy.timeParserPolicy": policy})
    expected = {
        "Mon Jun 02 23:30:00 -0300 2025": datetime(2025, 6, 3, 2, 30),
        "Fri Jun 02 00:10:00 +0530 2025": datetime(2025, 6, 1, 18, 40),
        "Thu Feb 29 12:00:00 +0000 2024": datetime(2024, 2, 29, 12),
        "Sat Feb 29 12:00:00 +0000 2025": None,
        "Mon Jun 02 24:00:00 +0000 2025": None,
        "Mon Jun 02 12:00:60 +0000 2025": None,
        "Mon Jun 02 12:00:00 +0000 2025\n": None,
        "Mon Jun 2 12:00:00 +0000 2025": None,
        "Mon Foo 02 12:00:00 +0000 2025": None,
        "2025-06-02T12:00:00Z": None,
        None: None,
    }
    assert evaluate(spark, times.parse_created_at, list(expected)) == list(
        expected.values()
    )


def test_dates_use_utc_before_and_after_epoch(spark):
    timestamps = [
        "Mon Jun 02 23:59:59 +0000 2025",
        "Mon Jun 02 23:30:00 -0300 2025",
        "Wed Dec 31 23:59:59 +0000 1969",
    ]
    dates = evaluate(
        spark,
        lambda value: times.format_utc_date(times.parse_created_at(value)),
        timestamps,
    )
    assert dates == ["2025-06-02", "2025-06-03", "1969-12-31"]


def test_natural_sort_compares_numbers_by_value_and_ignores_case(spark):
    names = [
        "7",
        "p",
        "p0",
        "p1",
        "p1a",
        "P2.json",
        "p02.json",
        "p2.json",
        "p10",
        f"p{'9' * 30}",
        "p.json",
        "pa1",
    ]
    df = spark.createDataFrame(pa.table({"name": names[::-1]}))
    assert [
        row.name
        for row in df.orderBy(ordering.natural_sort_key("name"), "name").collect()
    ] == names
