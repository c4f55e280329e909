"""Find the hashed keys that occur more than once in a corpus, in a single shuffle.

A posting records that a document contains a key. There are about as many postings as words and nearly all have a
unique key, so they are shuffled in packed blocks and become rows only once their key is known to be shared.

A key that is hot within one block of a map task is already known to be shared. Its postings are distributed by
document id, and only one marker goes to the key's own bucket. This limits skew: no key sends more than
`HOT_KEY_THRESHOLD` of every `BLOCK_POSTINGS` postings to one task, however many documents contain it.
"""

import math
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from fanpulse.llm.arrays import distinct, run_starts, mix64
from fanpulse.llm.tasks import Columns, map_groups, map_partitions
from fanpulse.operators.skew import PIECES_PER_PARTITION, get_shuffle_partitions

BLOCK_POSTINGS = 1 << 18
BUCKET_POSTINGS = 1 << 19
HOT_KEY_THRESHOLD = 16
# Keys are identified by their bucket and this many bits. Bucket size is bounded, so fewer than one posting in a
# million has a hash collision at any scale. A collision costs an extra check and never loses a match.
KEY_BITS = 40

_POSTING_DTYPE = np.dtype(
    [("key", "<u8"), ("doc_id", "<i8"), ("note", "<i8"), ("kind", "u1")]
)
_PLAIN, _CROWDED, _MARKER = range(3)
PostingExtractor = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray, np.ndarray]]


class SharedPostings(NamedTuple):
    """Postings whose keys occur more than once, sorted by `key`, `doc_id` and `note`."""

    keys: np.ndarray
    doc_ids: np.ndarray
    notes: np.ndarray
    # One entry per key: its start offset, its posting count, and whether it is a hot key spread across buckets.
    starts: np.ndarray
    sizes: np.ndarray
    is_crowded: np.ndarray


def aggregate_shared_keys(
    docs: DataFrame,
    extract_postings: PostingExtractor,
    expected_postings: float,
    aggregate: Callable[[SharedPostings], Columns],
    schema: str,
) -> DataFrame:
    """Apply `aggregate` to the postings in each bucket whose keys occur more than once.

    `extract_postings` turns a batch of documents into arrays of keys, doc_ids and notes (arbitrary integer payloads).
    """
    target_buckets = max(
        math.ceil(expected_postings / BUCKET_POSTINGS),
        get_shuffle_partitions(docs) * PIECES_PER_PARTITION,
    )
    n_buckets = min(target_buckets, 1 << (64 - KEY_BITS))

    def emit_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer, count = [], 0
        for batch in batches:
            buffer.append(extract_postings(batch))
            count += len(buffer[-1][0])
            if count >= BLOCK_POSTINGS:
                yield _pack_postings(*map(np.concatenate, zip(*buffer)), n_buckets)
                buffer, count = [], 0
        if count:
            yield _pack_postings(*map(np.concatenate, zip(*buffer)), n_buckets)

    # A posting's bucket depends on its block, so a retried task must read its rows in the same order.
    blocks = map_partitions(
        docs.sortWithinPartitions("doc_id"), emit_blocks, "bucket int, postings binary"
    )
    return map_groups(
        blocks,
        ["bucket"],
        lambda bucket: aggregate(_group_shared_postings(bucket["postings"])),
        schema,
    )


def _pack_postings(
    keys: np.ndarray, doc_ids: np.ndarray, notes: np.ndarray, n_buckets: int
) -> Columns:
    keys = (keys >> KEY_BITS) * n_buckets >> (64 - KEY_BITS) << KEY_BITS | keys & (
        (1 << KEY_BITS) - 1
    )
    sorted_keys = np.sort(keys)
    shifted_keys = sorted_keys[HOT_KEY_THRESHOLD:]
    hot_keys = distinct(shifted_keys[shifted_keys == sorted_keys[: len(shifted_keys)]])
    hot_idx = np.flatnonzero(
        pc.is_in(keys, pa.array(hot_keys)).to_numpy(zero_copy_only=False)
    )

    postings = np.zeros(len(keys) + len(hot_keys), _POSTING_DTYPE)
    records = postings[: len(keys)]
    markers = postings[len(keys) :]
    records["key"], records["doc_id"], records["note"] = keys, doc_ids, notes
    records["kind"][hot_idx] = _CROWDED
    markers["key"], markers["kind"] = hot_keys, _MARKER
    bucket_ids = (postings["key"] >> KEY_BITS).astype(np.min_scalar_type(n_buckets))
    bucket_ids[hot_idx] = mix64(doc_ids[hot_idx]) % n_buckets

    order = np.argsort(bucket_ids, kind="stable")
    bucket_ids, byte_matrix = bucket_ids[order], postings.view(np.uint8).reshape(
        len(postings), -1
    ).take(order, axis=0)
    starts = run_starts(bucket_ids)
    # Transpose the postings into byte planes, so that near-constant bytes compress well in the shuffle.
    return bucket_ids[starts].astype(np.int32), [
        byte_matrix[start:end].T.tobytes()
        for start, end in pairwise([*starts, len(bucket_ids)])
    ]


def _group_shared_postings(blocks: pa.ChunkedArray) -> SharedPostings:
    planes = [
        np.frombuffer(block.as_buffer(), np.uint8).reshape(_POSTING_DTYPE.itemsize, -1)
        for block in blocks
    ]
    postings = np.frombuffer(
        b"".join(plane.T.tobytes() for plane in planes), _POSTING_DTYPE
    )
    keys = np.ascontiguousarray(postings["key"])
    order = np.argsort(keys)
    duplicate_idx = np.flatnonzero(np.diff(keys[order]) == 0)
    is_shared = postings["kind"] == _CROWDED
    is_shared[order[duplicate_idx]] = is_shared[order[duplicate_idx + 1]] = True
    hot_keys = distinct(keys[postings["kind"] != _PLAIN])

    shared = postings[is_shared & (postings["kind"] != _MARKER)]
    order = np.lexsort((shared["note"], shared["doc_id"], shared["key"]))
    keys, doc_ids, notes = (shared[field][order] for field in ("key", "doc_id", "note"))
    starts = run_starts(keys)
    sizes = np.diff(starts, append=len(keys))
    return SharedPostings(
        keys.view(np.int64),
        doc_ids,
        notes,
        starts,
        sizes,
        np.isin(keys[starts], hot_keys),
    )
