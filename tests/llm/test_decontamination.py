"""Tests that the suffix automaton finds exactly the same n-grams as a brute-force search."""

import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from fanpulse.llm import decontamination
from fanpulse.llm.decontamination import decontaminate
from fanpulse.llm.suffix_automaton import SearchItem, SuffixAutomaton
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_random_words,
    has_shuffle_or_broadcast,
    with_duplicate_rows,
)
from tests.support import collect_sorted_tuples

SMALL_VOCAB_STRATEGY = st.sampled_from([b"a", b"b", b"c"])


def brute_force(words: list, items: list[SearchItem]) -> tuple[set[int], set]:
    matched_positions, matched_ids = set(), set()
    for item_id, item_words, ngram_size in items:
        ngrams = {
            tuple(item_words[pos : pos + ngram_size])
            for pos in range(len(item_words) - ngram_size + 1)
        }
        for pos in range(len(words) - ngram_size + 1):
            if ngram_size and tuple(words[pos : pos + ngram_size]) in ngrams:
                matched_positions.update(range(pos, pos + ngram_size))
                matched_ids.add(item_id)
    return matched_positions, matched_ids


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.tuples(st.lists(SMALL_VOCAB_STRATEGY, min_size=1), st.integers(1, 6))),
    st.lists(SMALL_VOCAB_STRATEGY | st.just(b"d")),
)
def test_automaton_matches_brute_force(item_specs, words):
    items = [
        SearchItem(item_id, item_words, min(ngram_size, len(item_words)))
        for item_id, (item_words, ngram_size) in enumerate(item_specs)
    ]
    spans, matched_ids = SuffixAutomaton(items).search(words)
    assert (
        {pos for span in spans for pos in range(*span)},
        matched_ids,
    ) == brute_force(words, items)
    assert all(left[1] < right[0] for left, right in zip(spans, spans[1:]))


def test_multiple_automata_match_brute_force(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(decontamination, "AUTOMATON_WORDS", 120)
    rng = random.Random(3)
    word_lists = [
        generate_random_words(rng, size) for size in (1, 4, 9, 10, 11, 30, 300)
    ]
    items = [
        *enumerate(map(" ".join, word_lists), start=5),
        (100, " ".join(word_lists[5]).upper()),
    ]
    items += [(1, None), (2, "?!"), (3, "語")]
    texts = [*EDGE_CASE_TEXTS, "語", ", ".join(word_lists[6])]
    texts += [
        "_".join(
            apply_random_edits(rng, rng.choice(word_lists) + rng.choice(word_lists), 2)
        )
        for _ in range(60)
    ]

    def tokenize(text):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    search_items = [
        SearchItem(str(item_id), tokenize(text), min(len(tokenize(text)), 10))
        for item_id, text in items
    ]
    reference_results = [
        (tokenize(text), *brute_force(tokenize(text), search_items)) for text in texts
    ]
    expected = [
        (doc_id, len(words), len(matched_positions), sorted(matched_ids))
        for doc_id, (words, matched_positions, matched_ids) in enumerate(
            reference_results
        )
    ]
    docs = with_duplicate_rows(documents(spark, texts), "doc_id = 10")
    result_df = decontaminate(docs, benchmark(spark, [*items, items[0], (None, "x")]))
    assert collect_sorted_tuples(
        result_df, "doc_id", "n_words", "n_hit", "item_ids"
    ) == sorted([*expected, expected[10]])


def test_removes_spans_meeting_length_or_coverage_threshold(spark):
    items = benchmark(spark, [(1, "a b c d e f g h i j k l"), (2, "p q r s")])
    docs = documents(
        spark, ["Keep: B, c-d e! This", "b c d", "so Q R it is", "s r q p", None]
    )
    result_df = decontaminate(docs, items, min_words=4, min_coverage=0.5)
    assert [text for _, text in collect_sorted_tuples(result_df, "doc_id", "text")] == [
        "Keep: This",
        "b c d",
        "so it is",
        "s r q p",
        None,
    ]
    assert set(collect_sorted_tuples(result_df, "hits", "Cut")) == {("mine", "mine")}


def test_single_automaton_decontaminates_each_row_without_shuffle(spark):
    docs = documents(spark, ["so a b c", "x y z too"]).withColumn(
        "doc_id", col("doc_id") * 0
    )
    result_df = decontaminate(docs, benchmark(spark, [(1, "a b c")]))
    assert collect_sorted_tuples(result_df, "text", "n_hit", "item_ids") == [
        ("so ", 3, ["1"]),
        ("x y z too", 0, []),
    ]
    assert not has_shuffle_or_broadcast(result_df)
