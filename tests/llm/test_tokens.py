"""Test cached encoding and chunked token counts against the reference tokenizers' output for full texts."""

import random
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fanpulse.llm import token_counts, tokenizer
from fanpulse.llm.token_counts import count_tokens
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    tokenizer_file,
    with_duplicate_rows,
)
from tests.support import collect_sorted_tuples

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x00\x85   　.,'!<1²aZé語😀",
    *(
        "  ",
        "\n\n",
        "'s",
        "'ll",
        "the",
        " the",
        "<|endoftext|>",
        "<|endof",
        "internationalisation",
        "....",
    ),
]


def read_tokenizer_definition() -> bytes:
    return Path(tokenizer_file()).read_bytes()


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_caching_encoder_matches_reference_tokenizer(texts):
    encoder = tokenizer.load_encoder(read_tokenizer_definition())
    ids, lengths = encoder.encode([text.encode() for text in texts])
    assert isinstance(encoder, tokenizer.CachingEncoder)
    assert ids.tolist() == [
        token_id for text in texts for token_id in reference_token_ids(text)
    ]
    assert lengths.tolist() == [len(reference_token_ids(text)) for text in texts]


def test_encoding_is_correct_under_frequent_cache_overflow():
    encoder = tokenizer.CachingEncoder(read_tokenizer_definition(), slot_bits=5)
    rng = random.Random(0)
    for _ in range(200):
        text = "".join(rng.choices(FRAGMENTS, k=rng.randrange(150)))
        assert encoder.encode([text.encode()])[0].tolist() == reference_token_ids(text)


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_chunked_counts_match_full_text_counts(spark, as_if_large, name):
    rng = random.Random(1)
    texts = [text and text[:3_000] for text in EDGE_CASE_TEXTS] + [
        "a" + " " * 900 + "b",
        "x" + "=" * 1_500,
    ]
    texts += [
        "".join(rng.choices(rng.sample(FRAGMENTS, 6), k=rng.randrange(1_000)))
        for _ in range(300)
    ]
    expected = [
        (doc_id, len((text or "").encode()), len(reference_token_ids(text, name)))
        for doc_id, text in enumerate(texts)
    ]
    docs = with_duplicate_rows(documents(spark, texts), "doc_id in (3, 8)")
    counts_df = count_tokens(
        docs, tokenizer_file(name), chunk_chars=101, overlap_chars=60
    )
    assert collect_sorted_tuples(counts_df) == sorted(
        [*expected, expected[3], expected[8]]
    )


def test_retries_only_documents_with_chunk_boundary_mismatches(spark, monkeypatch):
    attempts = []
    count_in_chunks = token_counts._count_in_chunks

    def spy_count_in_chunks(docs, tokenizer_broadcast, stride, overlap):
        attempts.append((overlap, collect_sorted_tuples(docs, "doc_id")))
        return count_in_chunks(docs, tokenizer_broadcast, stride, overlap)

    monkeypatch.setattr(token_counts, "_count_in_chunks", spy_count_in_chunks)
    texts = ["plain words " * 90, "so " * 50 + "-" * 150 + " on" * 200]
    counts_df = count_tokens(documents(spark, texts), chunk_chars=201, overlap_chars=64)
    assert attempts == [(64, [(0,), (1,)]), (256, [(1,)])]
    assert collect_sorted_tuples(counts_df, "doc_id", "n_tokens") == [
        (doc_id, len(reference_token_ids(text))) for doc_id, text in enumerate(texts)
    ]


def test_counts_very_long_texts_with_default_settings(spark):
    expected = [
        (doc_id, len(reference_token_ids(text)))
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    assert (
        collect_sorted_tuples(
            count_tokens(documents(spark, EDGE_CASE_TEXTS)), "doc_id", "n_tokens"
        )
        == expected
    )
