"""Test token ID round trips and corruption detection in the range coder and shard files."""

import random
import struct
import zlib

import numpy as np
import pytest
from pyspark.errors import PythonException

from fanpulse.llm import range_coder, token_shards
from fanpulse.llm.range_coder import (
    BLOCK_IDS,
    CorruptBlockError,
    decode_blocks,
    encode_blocks,
    split_blocks,
)
from fanpulse.llm.token_shards import read_token_shards, write_token_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_words,
    reference_token_ids,
    with_duplicate_rows,
)
from tests.support import physical_plan, collect_sorted_tuples

RNG = np.random.default_rng(0)
STREAMS = {
    "nothing": np.zeros(0, np.uint32),
    "one id": np.array([254]),
    "gaps of 255": np.array([0, 255, 510, 1_020, 255]),
    "constant": np.full(BLOCK_IDS + 1, 7),
    "all different": RNG.permutation(200_000)[: 2 * BLOCK_IDS],
    "skewed": RNG.zipf(1.3, 3 * BLOCK_IDS + 5) % 50_257,
    "surprise after long calm": np.append(
        np.zeros(BLOCK_IDS - 500, int), RNG.integers(0, 60_000, 500)
    ),
}


def bits_per_id(ids: np.ndarray) -> float:
    return 8 * sum(map(len, encode_blocks(ids))) / len(ids)


@pytest.mark.parametrize("ids", STREAMS.values(), ids=STREAMS)
def test_token_ids_round_trip(ids, monkeypatch):
    monkeypatch.setattr(range_coder, "LANES", 3)
    monkeypatch.setattr(range_coder, "ENCODER_LANES", 2)
    decoded = decode_blocks(split_blocks(b"".join(encode_blocks(ids))))
    assert [
        token_id for block in decoded for token_id in block.tolist()
    ] == ids.tolist()


def test_blocks_decode_independently():
    ids = STREAMS["skewed"]
    blocks = list(encode_blocks(ids))
    for block_index in (1, 3):
        (decoded,) = decode_blocks([blocks[block_index]])
        assert decoded.tolist() == ids[block_index * BLOCK_IDS :][:BLOCK_IDS].tolist()


def test_each_context_order_compresses_predictable_input():
    uniform_bits = bits_per_id(RNG.integers(0, 16, BLOCK_IDS))
    # This needs an order-2 context: each ID follows many others, but each pair of IDs has one successor.
    pairs = [
        token_id
        for first in range(16)
        for second in range(first + 1, 16)
        for token_id in (first, second)
    ]
    assert 4 < uniform_bits < 4.3
    assert bits_per_id(np.minimum(RNG.geometric(0.7, BLOCK_IDS), 16)) < 1.6
    assert bits_per_id(np.arange(BLOCK_IDS) % 16) < 0.3
    assert bits_per_id(np.resize(pairs, BLOCK_IDS)) < 1.2


def test_detects_bit_flip_at_any_block_offset():
    (block,) = encode_blocks(STREAMS["skewed"][:60])
    for offset in range(len(block)):
        # Deliberately corrupt the block by flipping one bit.
        with pytest.raises(CorruptBlockError):
            list(
                decode_blocks(
                    split_blocks(
                        block[:offset]
                        + bytes([block[offset] ^ 4])
                        + block[offset + 1 :]
                    )
                )
            )


def test_documents_round_trip_in_doc_id_order(spark, as_if_large, tmp_path):
    rng = random.Random(0)
    values = [
        *EDGE_CASE_TEXTS,
        "a <|endoftext|> b",
        *(" ".join(generate_random_words(rng, 40)) for _ in range(50)),
    ]
    texts = dict(
        zip(
            [
                7,
                -(2**63),
                2**63 - 1,
                *rng.sample(range(-(10**12), 10**12), len(values)),
            ],
            values,
        )
    )
    path = str(tmp_path / "token shards")
    expected = []
    start = 0
    write_token_shards(
        with_duplicate_rows(documents(spark, texts), "doc_id = 7"),
        path,
        shard_ids=1_000,
    )
    for doc_id in sorted([*texts, 7]):
        ids = [*reference_token_ids(texts[doc_id]), 0]
        expected.append(
            (
                doc_id,
                start,
                len(ids),
                zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)),
                ids,
            )
        )
        start += len(ids)
    assert collect_sorted_tuples(read_token_shards(spark, path)) == expected


@pytest.mark.parametrize(
    ("doc_id", "shuffles"), [("-id", False), ("id * 37 % 1000", True)]
)
def test_shuffles_only_when_partition_id_ranges_overlap(
    spark, tmp_path, doc_id, shuffles
):
    docs = spark.range(1_000).selectExpr(f"{doc_id} as doc_id", "'word' as text")
    assert (
        "Exchange" in physical_plan(token_shards._range_partition_by_id(docs))
    ) == shuffles
    write_token_shards(docs, str(tmp_path / "out"))
    starts = collect_sorted_tuples(
        read_token_shards(spark, str(tmp_path / "out")), "doc_id", "start"
    )
    assert [start for _, start in starts] == list(range(0, 2_000, 2))


def test_corrupt_shard_raises_checksum_error(spark, tmp_path):
    write_token_shards(
        documents(spark, ["some words"]), str(tmp_path / "out"), end_id=70_000
    )
    assert collect_sorted_tuples(
        read_token_shards(spark, str(tmp_path / "out")), "ids"
    ) == [([*reference_token_ids("some words"), 70_000],)]
    (shard,) = (tmp_path / "out" / "shards").glob("part-*.tokens")
    # Simulate corruption by writing a copy of the shard with a modified doc_id.
    content = shard.read_bytes()
    shard.with_name("copy.tokens").write_bytes(content[:39] + b"\x01" + content[40:])
    with pytest.raises(PythonException, match="checksum"):
        read_token_shards(spark, str(tmp_path / "out")).collect()
