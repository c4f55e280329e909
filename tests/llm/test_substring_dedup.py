"""Test seed-and-extend substring deduplication against a brute-force sliding-window comparison."""

import random

import pytest

from fanpulse.llm.substring_dedup import (
    find_duplicate_passages,
    remove_duplicate_passages,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_random_words,
    with_duplicate_rows,
)
from tests.support import collect_sorted_tuples


def brute_force(texts: list, length: int) -> list[tuple]:
    seen, rows = set(), []
    for doc_id, text in enumerate(texts):
        words = (text or "").encode().split()
        windows = [tuple(words[i : i + length]) for i in range(len(words) - length + 1)]
        removed = {
            i + offset
            for i, window in enumerate(windows)
            if window in seen
            for offset in range(length)
        }
        rows.append(
            (
                doc_id,
                len(words),
                len(removed),
                [word for i, word in enumerate(words) if i not in removed],
            )
        )
        seen.update(windows)
    return rows


@pytest.mark.parametrize("length", [1, 13, 50])
def test_removed_words_match_brute_force(spark, as_if_large, length):
    rng = random.Random(length)
    passage = generate_random_words(rng, 300)
    word_lists = []
    for _ in range(80):
        start = rng.randrange(100)
        word_lists.append(
            generate_random_words(rng, rng.randrange(70))
            + apply_random_edits(rng, passage[start : start + 200], 3)
        )
        word_lists.append(apply_random_edits(rng, rng.choice(word_lists), 2))
    # A two-word vocabulary makes the same anchors recur in many different contexts.
    word_lists += [generate_random_words(rng, 150, vocabulary=2) for _ in range(30)]
    texts = [*EDGE_CASE_TEXTS, *map(" ".join, word_lists), *EDGE_CASE_TEXTS]

    deduped_df = remove_duplicate_passages(
        with_duplicate_rows(documents(spark, texts), "doc_id in (9, 20)"), length
    )
    rows = collect_sorted_tuples(deduped_df, "doc_id", "n_words", "n_removed", "text")
    actual = [(*counts, (text or "").encode().split()) for *counts, text in rows]
    expected = brute_force(texts, length)
    assert actual == sorted([*expected, expected[9], expected[20]])


def test_reports_long_duplicate_once_and_ignores_short_duplicate(spark):
    words = [f"w{i}" for i in range(1_000)]
    texts = {
        -7: words,
        3: ["new", *words[100:900], "end"],
        4: words[:49],
        5: ["own"] * 200,
    }
    docs = documents(spark, {doc_id: " ".join(text) for doc_id, text in texts.items()})
    assert collect_sorted_tuples(find_duplicate_passages(docs)) == [
        (3, 1, 801, -7, 100)
    ]


def test_preserves_whitespace_case_and_other_columns(spark):
    docs = documents(spark, ["a b c", " x\n\ny a\tb  c z\n", "A b c", None])
    deduped_df = remove_duplicate_passages(docs, min_words=3)
    assert collect_sorted_tuples(deduped_df, "doc_id", "text") == [
        (0, "a b c"),
        (1, " x\n\ny z\n"),
        (2, "A b c"),
        (3, None),
    ]
    assert deduped_df.columns == [*docs.columns, "n_removed"]
    assert set(collect_sorted_tuples(deduped_df, "spans", "Cut")) == {("mine", "mine")}
