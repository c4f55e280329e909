"""Test that sequence packing assigns every token exactly once with little padding."""

import random
from collections import defaultdict

from fanpulse.llm.packing import (
    DEFAULT_COSTS,
    build_sequences,
    pack_documents,
    pack_lengths,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, reference_token_ids
from tests.support import collect_sorted_tuples


def lengths(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, n_tokens long")


def validate_and_collect_bins(packed_df) -> list[tuple[int, list[int]]]:
    """Return each bin's capacity and chunk sizes, asserting that its chunks are contiguous."""
    bins = defaultdict(list)
    for bin_id, capacity, offset, size in collect_sorted_tuples(
        packed_df, "bin_id", "bin_capacity", "bin_offset", "n_tokens"
    ):
        assert offset == sum(bins[bin_id, capacity])
        bins[bin_id, capacity].append(size)
    return [(capacity, sizes) for (_, capacity), sizes in bins.items()]


def test_uses_best_fit_and_shrinks_last_bin(spark):
    packed_df = pack_lengths(
        lengths(spark, enumerate([8, 7, 2, 3, 2, 3])), {5: 6, 10: 10}
    )
    assert validate_and_collect_bins(packed_df) == [
        (10, [8, 2]),
        (10, [7, 3]),
        (5, [3, 2]),
    ]
    # The larger bin has the lowest estimated cost for 7 + 2, but best fit assigns the 2 to another bin.
    assert validate_and_collect_bins(
        pack_lengths(lengths(spark, enumerate([8, 7, 2])), {7: 9, 10: 10})
    ) == [(10, [8, 2]), (7, [7])]


def test_costs_determine_bin_capacity(spark):
    lengths_df = lengths(spark, enumerate([4] * 4))
    assert validate_and_collect_bins(pack_lengths(lengths_df, {4: 4, 16: 10})) == [
        (16, [4] * 4)
    ]
    assert (
        validate_and_collect_bins(pack_lengths(lengths_df, {4: 4, 16: 40}))
        == [(4, [4])] * 4
    )


def test_sharded_packing_assigns_each_token_once_regardless_of_partitioning(
    spark, as_if_large
):
    rng = random.Random(0)
    max_capacity = max(DEFAULT_COSTS)
    sizes = [
        max_capacity,
        max_capacity + 1,
        40 * max_capacity,
        *(int(rng.lognormvariate(6.5, 1.2)) + 1 for _ in range(3_000)),
    ]
    rows = [*enumerate(sizes), (5, sizes[5])]
    lengths_df = lengths(spark, [*rows, (-1, 0), (-2, None), (None, 9)])
    packed_df = pack_lengths(lengths_df, share_pieces=1_000)

    expected_chunks = [
        (doc_id, start, min(size - start, max_capacity))
        for doc_id, size in rows
        for start in range(0, size, max_capacity)
    ]
    assert collect_sorted_tuples(
        packed_df, "doc_id", "token_start", "n_tokens"
    ) == sorted(expected_chunks)
    bin_usage = [
        (capacity, sum(chunk_sizes))
        for capacity, chunk_sizes in validate_and_collect_bins(packed_df)
    ]
    assert all(
        capacity == min(length for length in DEFAULT_COSTS if length >= used)
        for capacity, used in bin_usage
    )
    assert sum(used for _, used in bin_usage) > 0.99 * sum(
        capacity for capacity, _ in bin_usage
    )
    assert collect_sorted_tuples(
        pack_lengths(lengths_df.repartition(5), share_pieces=1_000)
    ) == collect_sorted_tuples(packed_df)


def test_packed_document_length_includes_eos_token(spark):
    totals_df = (
        pack_documents(documents(spark, EDGE_CASE_TEXTS))
        .groupBy("doc_id")
        .sum("n_tokens")
    )
    assert collect_sorted_tuples(totals_df) == [
        (doc_id, len(reference_token_ids(text)) + 1)
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]


def test_sequences_preserve_chunk_order_and_are_padded(spark):
    tokens_df = spark.createDataFrame(
        [(1, [1, 2, 3, 4, 5, 6]), (2, [7, 8])], "doc_id long, ids array<int>"
    )
    sequences_df = build_sequences(
        pack_lengths(lengths(spark, [(1, 6), (2, 2)]), {4: 4, 5: 5}),
        tokens_df,
        pad_id=-1,
    )
    assert collect_sorted_tuples(sequences_df) == [
        (0, [1, 2, 3, 4, 5], [1], [5]),
        (1, [7, 8, 6, -1], [2, 1], [2, 1]),
    ]
