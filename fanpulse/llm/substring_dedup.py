"""Exact substring deduplication: remove passages that occur in an earlier document, using seed-and-extend.

1. Winnowing selects anchors (short word n-grams) so that identical windows of `min_words` words share an anchor
   (Schleimer, Wilkerson and Aiken, "Winnowing", 2003).
2. Each occurrence of an anchor is joined to its first occurrence in the corpus to form a seed. A passage in a million
   documents therefore produces a million seeds rather than one per pair of documents.
3. Seeds are extended word by word in both directions. Only the surrounding blocks of text are fetched.
4. A window that differs from the text around its anchor's first occurrence may still be duplicated among later ones.
   All its occurrences are then unmatched, so matching the unmatched windows with each other makes the result exact.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    floor,
    length,
    struct,
    when,
)

from fanpulse.llm.arrays import concat_ranges, mix64
from fanpulse.llm.documents import (
    drop_null_doc_ids,
    materialize_lookup,
    texts,
    unique_column_name,
)
from fanpulse.llm.postings import SharedPostings, aggregate_shared_keys
from fanpulse.llm.tasks import Columns, as_columns, as_rows, map_batches
from fanpulse.llm.words import EXACT_WORDS, remove_spans, hash_ngrams
from fanpulse.operators.skew import skew_join
from fanpulse.scratch import materialize

BLOCK_WORDS = 64
BYTES_PER_WORD = 4
SEED_SCHEMA = "doc_id long, position int, source_id long, source_position int, has_rivals boolean, crowded_anchor long"
MATCH_SCHEMA = "doc_id long, start int, end int, source_id long, source_start int, failed_window binary"


@dataclass(frozen=True)
class Winnowing:
    """Anchor selection, excerpt extraction and seed extension for a given `min_words` threshold."""

    min_words: int

    @property
    def anchor_words(self) -> int:
        return (self.min_words + 1) // 2

    @property
    def reach(self) -> int:
        """The maximum offset of an anchor from the start of its window, in words."""
        return self.min_words - self.anchor_words

    def anchors(
        self, docs: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the hash, document id and position of each n-gram that has the minimum hash in some window."""
        word_hashes, doc_offsets = EXACT_WORDS.hashes(docs["text"].to_pylist())
        ngram_hashes = hash_ngrams(word_hashes, self.anchor_words)
        window_starts = concat_ranges(
            doc_offsets[:-1], np.maximum(np.diff(doc_offsets) - self.min_words + 1, 0)
        )
        min_hashes = np.zeros(len(ngram_hashes) + self.reach, np.uint64)
        min_hashes[window_starts + self.reach] = self._sliding(
            np.minimum, ngram_hashes
        )[window_starts]
        anchor_idx = np.flatnonzero(
            self._sliding(np.maximum, min_hashes) == ngram_hashes
        )
        doc_idx = np.searchsorted(doc_offsets, anchor_idx, side="right") - 1
        # Rehash to avoid skew: minimum hashes are small values that would all fall into the first buckets.
        return (
            mix64(ngram_hashes[anchor_idx]),
            docs["doc_id"].to_numpy()[doc_idx],
            anchor_idx - doc_offsets[doc_idx],
        )

    def excerpts(self, docs: pa.RecordBatch) -> Columns:
        """Extract each document's requested blocks, with enough context to cover every window of their anchors."""
        rows = []
        for doc_id, text, copy_blocks, source_blocks in as_rows(docs):
            words = text.split()
            copy_blocks = set(copy_blocks)
            source_blocks = set(source_blocks)
            for block in copy_blocks | source_blocks:
                excerpt = words[
                    self._excerpt_start(block) : (block + 1) * BLOCK_WORDS
                    + self.min_words
                    - 1
                ]
                rows.append(
                    (
                        doc_id,
                        block,
                        b" ".join(excerpt),
                        block in copy_blocks,
                        block in source_blocks,
                    )
                )
        return as_columns(rows)

    def extend(self, block_pairs: pa.RecordBatch) -> Columns:
        """Extend the seeds of each block pair and return the resulting matches and unmatched windows."""
        blocks = groupby(as_rows(block_pairs), key=lambda pair: pair[:3])
        results = (
            self._extend_block(*block_key, (row[3:] for row in rows))
            for block_key, rows in blocks
        )
        return as_columns(chain.from_iterable(results))

    def _extend_block(
        self, doc_id: int, block: int, excerpt: bytes, sources: Iterable[tuple]
    ) -> Iterator[tuple]:
        words = excerpt.split()
        base = self._excerpt_start(block)
        unmatched = set()
        matched = set()
        is_removed = bytearray(len(words))
        for source_id, source_block, source_excerpt, seeds in sources:
            source_base = self._excerpt_start(source_block)
            local_seeds = [
                (pos - base, source_pos - source_base, ambiguous)
                for pos, source_pos, ambiguous in seeds
            ]
            for start, end, shift in self._extend_seeds(
                words, source_excerpt.split(), local_seeds, unmatched
            ):
                if source_id < doc_id:
                    matched.update(range(start, end - self.min_words + 1))
                    is_removed[start:end] = b"\1" * (end - start)
                    yield doc_id, base + start, base + end, source_id, source_base + start + shift, None
        for start in unmatched - matched:
            end = start + self.min_words
            digest = xxhash.xxh3_128_digest(b" ".join(words[start:end]))
            # A window that is already fully removed gets a null end, so it can only be a source for other windows.
            yield doc_id, base + start, (
                None if all(is_removed[start:end]) else base + end
            ), None, None, digest

    def _extend_seeds(
        self, words: list, source_words: list, seeds: list, unmatched: set[int]
    ) -> Iterator[tuple[int, int, int]]:
        """Yield `(start, end, shift)` for matches of at least `min_words`; add uncovered windows to `unmatched`."""
        match_by_shift = {}
        for pos, source_pos, ambiguous in sorted(seeds):
            shift = source_pos - pos
            start, end = match_by_shift.get(shift, (0, 0))
            if end <= pos:
                start, end = match_by_shift[shift] = _extend_match(
                    words, source_words, pos, shift
                )
                if end - start >= self.min_words:
                    yield start, end, shift
            if ambiguous and not start + self.reach <= pos <= end - self.min_words:
                window_starts = range(
                    max(pos - self.reach, 0), min(pos, len(words) - self.min_words) + 1
                )
                unmatched.update(
                    window
                    for window in window_starts
                    if not start <= window <= end - self.min_words
                )

    def _excerpt_start(self, block: int) -> int:
        return max(block * BLOCK_WORDS - self.reach, 0)

    def _sliding(self, reducer: np.ufunc, values: np.ndarray) -> np.ndarray:
        num_windows = max(len(values) - self.reach, 0)
        return reduce(
            reducer,
            (values[offset : offset + num_windows] for offset in range(self.reach + 1)),
        )


def find_duplicate_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Find passages of at least `min_words` words that also occur in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalisation. In each row, words `[start, end)` of
    `doc_id` match those of `source_id` from `source_start`. Together the rows cover exactly the words in windows that
    occur in an earlier document; rows with different sources may overlap. Duplicates within a document are ignored.
    """
    matches = _find_matches(texts(docs), min_words).withColumn(
        "shift", col("source_start") - col("start")
    )
    duplicates = _merge_overlapping_spans(matches, "doc_id", "source_id", "shift")
    source_start = (col("start") + col("shift")).alias("source_start")
    return duplicates.select("doc_id", "start", "end", "source_id", source_start)


def remove_duplicate_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove the passages found by `find_duplicate_passages` from `text`, keeping each only in its first document.

    Adds `n_words` (input word count) and `n_removed` (removed word count), overwriting any columns with those names.
    Null texts and texts without duplicates are returned unchanged. A fully duplicated document is left with no words.
    """
    spans_col = unique_column_name(docs, "spans")
    result_col = unique_column_name(docs, "cut")
    merged_spans = _merge_overlapping_spans(
        _find_matches(texts(docs), min_words), "doc_id"
    )
    spans_by_doc = merged_spans.groupBy("doc_id").agg(
        collect_list(struct("start", "end")).alias(spans_col)
    )
    joined = drop_null_doc_ids(docs).join(
        materialize_lookup(spans_by_doc, 32 * F.size(spans_col)), "doc_id", "left"
    )
    outputs = {
        "text": coalesce(col(result_col)["rest"].cast("string"), "text"),
        "n_words": col(result_col)["n_words"],
        "n_removed": col(result_col)["n_removed"],
    }
    return (
        joined.withColumn(result_col, remove_spans(col(spans_col), EXACT_WORDS))
        .withColumns(outputs)
        .drop(spans_col, result_col)
    )


def _find_matches(docs: DataFrame, min_words: int) -> DataFrame:
    if min_words < 1:
        raise ValueError("min_words must be positive")
    winnowing = Winnowing(min_words)
    block_keys = ["doc_id", "block"]
    source_keys = ["source_id", "source_block"]
    seeds = _find_seeds(docs, winnowing).repartition("doc_id")
    seed = array("position", "source_position", col("has_rivals").cast("int"))
    blocks = seeds.withColumns(
        {
            "block": _block_index("position"),
            "source_block": _block_index("source_position"),
        }
    )
    block_pairs = materialize(
        blocks.groupBy(*block_keys, *source_keys).agg(collect_list(seed).alias("seeds"))
    )

    excerpts = _extract_excerpts(docs, block_pairs, winnowing)
    sources = (
        excerpts.filter("is_source")
        .select(*block_keys, "excerpt")
        .toDF(*source_keys, "source_excerpt")
    )
    excerpt_pairs = skew_join(block_pairs, sources, source_keys).join(
        excerpts.filter("is_copy"), block_keys
    )
    excerpt_pairs = excerpt_pairs.select(
        *block_keys, "excerpt", *source_keys, "source_excerpt", "seeds"
    )
    extensions = materialize(map_batches(excerpt_pairs, winnowing.extend, MATCH_SCHEMA))

    unmatched = extensions.filter(col("failed_window").isNotNull()).select(
        "doc_id", "start", "end", "failed_window"
    )
    fallback_matches = _with_first_occurrence(
        unmatched, "failed_window", "start", "source_start"
    ).filter("source_id < doc_id and `end` > start")
    return (
        extensions.filter(col("source_id").isNotNull())
        .unionByName(fallback_matches)
        .drop("failed_window")
    )


def _find_seeds(docs: DataFrame, winnowing: Winnowing) -> DataFrame:
    """Pair each later occurrence of an anchor with its first occurrence as the source."""
    total_bytes = docs.agg(F.sum(length("text"))).first()[0] or 0
    estimated_anchors = total_bytes / BYTES_PER_WORD * 2 / (winnowing.reach + 2)
    seeds = materialize(
        aggregate_shared_keys(
            docs, winnowing.anchors, estimated_anchors, _find_bucket_seeds, SEED_SCHEMA
        )
    )
    is_hot_key = col("crowded_anchor").isNotNull()
    hot_occurrences = seeds.filter(is_hot_key).drop("source_id", "source_position")
    hot_seeds = _with_first_occurrence(
        hot_occurrences, "crowded_anchor", "position", "source_position"
    )
    return seeds.filter(~is_hot_key).unionByName(hot_seeds).drop("crowded_anchor")


def _find_bucket_seeds(company: SharedPostings) -> Columns:
    doc_ids = company.doc_ids
    positions = company.notes.astype(np.int32)
    key_stats = company.starts, company.sizes, company.is_crowded
    first, size, is_hot_key = (np.repeat(values, company.sizes) for values in key_stats)
    spans_documents = doc_ids[first] != doc_ids[first + size - 1]
    idx = np.flatnonzero(
        is_hot_key | spans_documents & (first != np.arange(len(first)))
    )
    first, is_hot_key = first[idx], is_hot_key[idx]
    hot_anchors = pa.array(company.keys[idx], mask=~is_hot_key)
    return (
        doc_ids[idx],
        positions[idx],
        doc_ids[first],
        positions[first],
        is_hot_key | (size[idx] > 2),
        hot_anchors,
    )


def _with_first_occurrence(
    occurrences: DataFrame, key: str, pos_col: str, source_pos_col: str
) -> DataFrame:
    """For keys that occur in multiple documents, join each later occurrence to the location of the first."""
    first = F.min(
        struct(col("doc_id").alias("source_id"), col(pos_col).alias(source_pos_col))
    )
    first_by_key = occurrences.groupBy(key).agg(
        first.alias("first"), F.max("doc_id").alias("last_id")
    )
    joined = skew_join(
        occurrences,
        first_by_key.filter("first.source_id < last_id").select(key, "first.*"),
        [key],
    )
    return joined.filter(
        (col("doc_id") != col("source_id")) | (col(pos_col) != col(source_pos_col))
    )


def _extract_excerpts(
    docs: DataFrame, block_pairs: DataFrame, winnowing: Winnowing
) -> DataFrame:
    copies = block_pairs.select("doc_id", "block")
    sources = block_pairs.select(col("source_id").alias("doc_id"), "source_block")
    blocks = copies.unionByName(sources, allowMissingColumns=True).groupBy("doc_id")
    blocks = blocks.agg(
        collect_set("block").alias("as_copy"),
        collect_set("source_block").alias("as_source"),
    )
    joined = docs.join(
        materialize_lookup(blocks, 32 + 4 * (F.size("as_copy") + F.size("as_source"))),
        "doc_id",
    )
    schema = (
        "doc_id long, block int, excerpt binary, is_copy boolean, is_source boolean"
    )
    return materialize(map_batches(joined, winnowing.excerpts, schema))


def _block_index(pos_col: str) -> Column:
    return floor(col(pos_col) / BLOCK_WORDS).cast("int")


def _extend_match(
    words: list[bytes], source_words: list[bytes], pos: int, shift: int
) -> tuple[int, int]:
    """Return the longest span around `pos` in which `words[i]` equals `source_words[i + shift]`."""
    start = end = pos
    min_start = max(0, -shift)
    max_end = min(len(words), len(source_words) - shift)
    while start > min_start and words[start - 1] == source_words[start - 1 + shift]:
        start -= 1
    while end < max_end and words[end] == source_words[end + shift]:
        end += 1
    return start, end


def _merge_overlapping_spans(spans: DataFrame, *keys: str) -> DataFrame:
    """Merge overlapping or adjacent spans within each group."""
    window = Window.partitionBy(*keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged = spans.withColumn(
        "opens", when(col("start") <= prev_max_end, 0).otherwise(1)
    )
    runs = flagged.withColumn("run", F.sum("opens").over(window))
    return (
        runs.groupBy(*keys, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("run")
    )
