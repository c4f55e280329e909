"""Exact token counts, with large documents split into overlapping chunks and encoded across executors.

Tokens near a chunk boundary may be incorrect, so adjacent chunks are spliced inside their overlap. The splice point
is a token that both chunks have at the same offset, away from both boundaries, where the encoder guarantees that
splicing matches encoding the full text. If any overlap has no such token, the document is retried with larger overlaps.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    col,
    count,
    count_if,
    every,
    explode,
    first,
    lead,
    length,
    lit,
    map_keys,
    sequence,
    when,
    xxhash64,
)

from fanpulse.llm.documents import materialize_lookup, texts
from fanpulse.llm.tasks import Columns, as_columns, as_rows, map_batches
from fanpulse.llm.tokenizer import broadcast_tokenizer, load_encoder
from fanpulse.scratch import materialize_with_metrics

WIDENING = 4
# Maximum number of candidate splice tokens per chunk and overlap, starting from the middle of the overlap.
OFFERED_TOKENS = 32


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    chunk_chars: int = 16_384,
    overlap_chars: int = 256,
) -> DataFrame:
    """Return each document's `doc_id`, UTF-8 size `n_bytes` and exact full-text token count `n_tokens`.

    Special tokens in the text are counted, but none are added. Null and empty texts have zero tokens. Chunk and
    overlap sizes only affect how work is distributed. In the worst case, a document is encoded as a single chunk.
    """
    if not 0 < overlap_chars <= chunk_chars:
        raise ValueError(
            "overlap_chars must be positive and no greater than chunk_chars"
        )
    definition = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    docs = texts(docs)
    is_large = length("text") > chunk_chars + overlap_chars
    small_doc_counts = map_batches(
        docs.filter(~is_large),
        partial(_count_batch_tokens, definition),
        "doc_id long, n_bytes long, n_tokens long",
    )
    results = [small_doc_counts]
    pending_docs = docs.filter(is_large)
    while True:
        large_doc_counts, metrics = materialize_with_metrics(
            _count_in_chunks(pending_docs, definition, chunk_chars, overlap_chars),
            failures=count_if(~col("aligned")),
        )
        aligned_counts = large_doc_counts.filter("aligned").withColumn(
            "row", explode(sequence(lit(1), "rows"))
        )
        results.append(aligned_counts.select(*small_doc_counts.columns))
        if not metrics["failures"]:
            return reduce(DataFrame.union, results)
        failed_keys = materialize_lookup(
            large_doc_counts.filter("not aligned").select("doc_id", "text_hash")
        )
        hashed_docs = docs.filter(is_large).withColumn("text_hash", xxhash64("text"))
        pending_docs = hashed_docs.join(
            failed_keys, ["doc_id", "text_hash"], "left_semi"
        ).select("doc_id", "text")
        overlap_chars *= WIDENING
        chunk_chars = max(chunk_chars, overlap_chars)


def _count_batch_tokens(definition: Broadcast, docs: pa.RecordBatch) -> Columns:
    batch_texts = docs["text"].to_pylist()
    return (
        docs["doc_id"],
        [len(text) for text in batch_texts],
        load_encoder(definition.value).encode(batch_texts)[1],
    )


def _count_in_chunks(
    docs: DataFrame, definition: Broadcast, stride: int, overlap: int
) -> DataFrame:
    """Return counts per distinct document, with its number of input `rows` and whether all overlaps `aligned`."""
    doc_keys = ["doc_id", "text_hash", "n_bytes"]
    key_schema = (
        "doc_id long, text_hash long, n_bytes long, number int, is_last boolean"
    )
    chunks = map_batches(
        docs.select("doc_id", xxhash64("text"), "text"),
        lambda batch: as_columns(
            chunk
            for doc in as_rows(batch)
            for chunk in _split_into_chunks(*doc, stride, overlap)
        ),
        f"{key_schema}, text string",
    )
    encoded = map_batches(
        chunks.repartition("doc_id", "number"),
        partial(_encode_chunks, definition, stride, overlap),
        f"{key_schema}, n_tokens long, head map<long, long>, tail map<long, long>",
    )
    grouped = encoded.repartition(*doc_keys).groupBy(
        *doc_keys, "number", "is_last", "n_tokens"
    )
    chunks = grouped.agg(
        first("head").alias("head"),
        first("tail").alias("tail"),
        count("*").alias("rows"),
    )
    chunk_pairs = chunks.withColumn(
        "next_head", lead("head").over(Window.partitionBy(*doc_keys).orderBy("number"))
    )
    splice_key = array_min(array_intersect(map_keys("tail"), map_keys("next_head")))
    # Each chunk contributes its tokens before the splice point, minus the next chunk's tokens before that point.
    net_tokens = when(col("is_last"), col("n_tokens")).otherwise(
        col("tail")[splice_key] - col("next_head")[splice_key]
    )
    return chunk_pairs.groupBy(*doc_keys).agg(
        F.sum(net_tokens).alias("n_tokens"),
        every(net_tokens.isNotNull()).alias("aligned"),
        F.max("rows").alias("rows"),
    )


def _split_into_chunks(
    doc_id: int, text_hash: int, data: bytes, stride: int, overlap: int
) -> Iterator[tuple]:
    text = data.decode()
    starts = range(0, max(len(text) - overlap, 1), stride)
    for chunk_index, start in enumerate(starts):
        yield doc_id, text_hash, len(data), chunk_index, start == starts[-1], text[
            start : start + stride + overlap
        ]


def _encode_chunks(
    definition: Broadcast, stride: int, overlap: int, chunks: pa.RecordBatch
) -> Columns:
    """Return each chunk's token count and, per overlap, a map from (offset in overlap, token id) to token index."""
    encoder, rows = load_encoder(definition.value), []
    for *keys, text in as_rows(chunks):
        points = encoder.splice_points(text)
        candidate_maps = []
        for overlap_start in (0, stride):
            search_range = [
                overlap_start + max(overlap // 2, encoder.margin),
                overlap_start + overlap - encoder.margin,
            ]
            start, stop = np.searchsorted(points.char_offsets, search_range)
            # Exclude the last point in the range because its token may extend into the margin.
            selected = np.arange(start, min(start + OFFERED_TOKENS, stop - 1))
            splice_keys = (
                points.char_offsets[selected] - overlap_start
            ) << 32 | points.ids[selected]
            candidate_maps.append(
                list(
                    dict(
                        zip(splice_keys.tolist(), points.numbers[selected].tolist())
                    ).items()
                )
            )
        rows.append((*keys, points.n_tokens, *candidate_maps))
    return as_columns(rows)
