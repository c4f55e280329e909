"""Test near-duplicate clustering against a brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from fanpulse.llm import components, jaccard_join, postings
from fanpulse.llm.jaccard_join import (
    PartEnum,
    drop_near_duplicates,
    near_duplicate_classes,
    similar_pairs,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_random_words,
    with_duplicate_rows,
)
from tests.support import collect_sorted_tuples


def shingles(text: str | None, length: int) -> set:
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[i : i + length]) for i in range(max(len(words) - length + 1, 1))}
        if words
        else set()
    )


def label_connected_components(nodes, edges) -> dict[int, int]:
    labels = {node: node for node in nodes}
    for a, b in edges:
        min_label, max_label = sorted((labels[a], labels[b]))
        if min_label != max_label:
            labels = {
                node: min_label if label == max_label else label
                for node, label in labels.items()
            }
    return labels


def brute_force(texts: list, length: int = 5, threshold: float = 0.75) -> list[tuple]:
    sets = dict(enumerate(shingles(text, length) for text in texts))
    pairs = combinations((doc_id for doc_id in sets if sets[doc_id]), 2)
    edges = (
        (a, b)
        for a, b in pairs
        if len(sets[a] & sets[b]) >= Fraction(str(threshold)) * len(sets[a] | sets[b])
    )
    return [
        (doc_id, len(sets[doc_id]), label)
        for doc_id, label in label_connected_components(sets, edges).items()
    ]


def generate_near_duplicate_texts(rng: random.Random) -> list[str]:
    """Generate texts of varied length with variants around the threshold, one large cluster and shared boilerplate."""
    texts, boilerplate, cluster_base = (
        [],
        generate_random_words(rng, 40),
        generate_random_words(rng, 90),
    )
    for size in (1, 3, 5, 6, 8, 12, 20, 33, 36, 60, 68, 130, 260, 520):
        base = generate_random_words(rng, size)
        texts += [
            apply_random_edits(rng, base, rng.randrange(2 + size // 20))
            for _ in range(5)
        ]
        texts += [
            base + generate_random_words(rng, size // 3 + extra)
            for extra in (-2, -1, 0)
        ]
    texts += [
        apply_random_edits(rng, cluster_base, rng.randrange(6)) for _ in range(150)
    ]
    texts += [
        boilerplate + generate_random_words(rng, rng.randrange(25)) for _ in range(60)
    ]
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


@pytest.mark.parametrize(("length", "threshold"), [(5, 0.75), (2, 0.4)])
def test_classes_match_brute_force(spark, as_if_large, monkeypatch, length, threshold):
    monkeypatch.setattr(jaccard_join, "MEMBERS_PER_LANE", 16)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Two  WORDS",
        "two\nwords",
        "ÉTÉ",
        "été",
        *generate_near_duplicate_texts(random.Random(length)),
    ]
    expected = brute_force(texts, length, threshold)
    classes_df = near_duplicate_classes(
        with_duplicate_rows(documents(spark, texts), "doc_id = 30"), length, threshold
    )
    assert collect_sorted_tuples(classes_df) == sorted([*expected, expected[30]])


def test_join_finds_all_similar_pairs_of_distinct_sets(spark):
    texts = generate_near_duplicate_texts(random.Random(7))
    sets = [shingles(text, 5) for text in texts]
    representatives = [sets.index(shingle_set) for shingle_set in sets]
    pairs = combinations(
        sorted({doc_id for doc_id in representatives if sets[doc_id]}), 2
    )
    scored_pairs = [
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b])) for a, b in pairs
    ]
    result = similar_pairs(documents(spark, texts))
    assert collect_sorted_tuples(result.links) == [
        pair for pair in scored_pairs if pair[2] >= 0.75
    ]
    members = collect_sorted_tuples(
        result.members.filter("n_shingles > 0"), "doc_id", "representative"
    )
    assert members == [pair for pair in enumerate(representatives) if sets[pair[0]]]


@pytest.mark.parametrize(
    "threshold", [Fraction(3, 4), Fraction(9, 10), Fraction(1, 3), Fraction(1)]
)
def test_shared_signatures_exceed_drop_budget_at_threshold(threshold):
    scheme = PartEnum(1, threshold)
    rng = random.Random(0)
    for n_common in [*range(1, 140), 500, 1_023, 1_024, 1_025] * 3:
        n_different = int(n_common / threshold) - n_common
        n_left_only = rng.choice([0, n_different // 2, rng.randint(0, n_different)])
        words = [
            str(word).encode()
            for word in rng.sample(range(10**9), n_common + n_different)
        ]
        pair = [
            b" ".join(words[: n_common + n_left_only]),
            b" ".join(words[:n_common] + words[n_common + n_left_only :]),
        ]
        keys, doc_ids, metadata = scheme.sign(
            pa.record_batch({"doc_id": [0, 1], "text": pair})
        )
        shared_keys = np.intersect1d(keys[doc_ids == 0], keys[doc_ids == 1])
        assert len(shared_keys) > (metadata[np.isin(keys, shared_keys)] >> 1).max()


def test_min_differences_table_matches_subsets():
    cells = range(jaccard_join.CELLS)
    for n_invalidated, min_differences in enumerate(jaccard_join.DIFFERENCES_TO_SPOIL):
        candidates = (
            set(changed)
            for count in range(len(cells) + 1)
            for changed in combinations(cells, count)
        )
        hitting_sets = (
            changed
            for changed in candidates
            if sum(bool(changed & set(subset)) for subset in jaccard_join.SUBSETS)
            >= n_invalidated
        )
        assert min_differences == len(next(hitting_sets))


def test_hot_key_is_distributed_evenly_across_buckets():
    buckets, blocks = postings._pack_postings(
        np.full(9_000, 7, np.uint64), np.arange(9_000), np.zeros(9_000), 30
    )
    assert len(buckets) == 30
    assert max(map(len, blocks)) < 1.5 * sum(map(len, blocks)) / 30


def test_finds_connected_components_across_groups(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(components, "LINKS_PER_GROUP", 60)
    chain = random.Random(1).sample(range(-50, 150), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 600)),
        (700, 701),
        (701, 700),
    ]
    labels = label_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = components.find_component_ids(
        spark.createDataFrame(edges, "a long, b long")
    )
    assert collect_sorted_tuples(components_df) == sorted(
        pair for pair in labels.items() if pair[0] != pair[1]
    )


def test_dedup_keeps_lowest_doc_id_per_class_and_preserves_columns(spark):
    docs = documents(spark, {9: "a b c d e f", -4: "A b c d e F", 5: None, 6: None})
    assert collect_sorted_tuples(drop_near_duplicates(docs)) == collect_sorted_tuples(
        docs.filter("doc_id != 9")
    )
