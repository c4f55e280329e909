"""Exact near-duplicate clustering by Jaccard similarity of word shingles, using PartEnum signatures.

Similar sets differ in few shingles. The shingle domain is hashed into parts and each part into `CELLS` cells, and
a set gets one signature for every choice of all but `TOLERATED` cells of a part. Changing all the signatures of a
part takes more than `TOLERATED` differences, so with enough parts two similar sets must share a signature
(Arasu, Ganti and Kaushik, "Efficient exact set-similarity joins", 2006). The number of parts depends on the size
band, and a pair is matched in the band of its smaller set.

More parts are used than this guarantee requires. The slack lets each set drop its most frequent signatures (prefix
filtering), which keeps boilerplate from generating candidates. No matches are lost: all sets rank signatures in the
same order, so the rarest signature that two similar sets share is kept by both.

The documents that share a key form a candidate group, identified by the `circle` column.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import combinations, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    log2,
    pmod,
    sequence,
    shiftright,
    struct,
    xxhash64,
)

from fanpulse.llm.arrays import distinct, offsets, concat_ranges, mix64
from fanpulse.llm.components import find_component_ids
from fanpulse.llm.documents import join_lookup, materialize_lookup, texts, without
from fanpulse.llm.postings import SharedPostings, aggregate_shared_keys
from fanpulse.llm.tasks import Columns, as_columns, as_rows, map_batches
from fanpulse.llm.words import CASE_FOLDED_WORDS, hash_ngrams
from fanpulse.operators.skew import SkewedKeys, skew_join
from fanpulse.scratch import materialize, materialize_with_metrics

CELLS = 3
TOLERATED = 1
SUBSETS = list(combinations(range(CELLS), CELLS - TOLERATED))
# Entry n is the minimum number of differences needed to change n signatures of one part.
DIFFERENCES_TO_SPOIL = np.array([0, 1, 1, 2])
# The part count is sized for this multiple of a band's allowed differences, plus a margin in standard deviations.
HEADROOM = 1.25
HEADROOM_DEVIATIONS = 4
# An estimate, used only to size the buckets.
SIGNATURES_PER_SHINGLE = 1.5
CROWDED_HOLDERS = 2**31 - 1
MEMBERS_PER_LANE = 256
CIRCLES = "doc_id long, note long, circle long, holders int"


class SimilarPairs(NamedTuple):
    """`links` has `doc_id`, `other_id` and `similarity`; `members` has `doc_id`, `n_shingles` and `representative`."""

    links: DataFrame
    members: DataFrame


@dataclass(frozen=True)
class PartEnum:
    """Computes shingle sets and signatures for a given shingle length and similarity threshold."""

    shingle_words: int
    threshold: Fraction

    def shingle_sets(self, batch: list[bytes]) -> list[np.ndarray]:
        """Return the sorted, distinct 64-bit shingle hashes of each text."""
        word_hashes, doc_offsets = CASE_FOLDED_WORDS.hashes(batch)
        shingles = hash_ngrams(word_hashes, self.shingle_words)
        return [
            (
                distinct(shingles[start : end - self.shingle_words + 1])
                if end - start >= self.shingle_words
                else hash_ngrams(word_hashes[start:end], max(end - start, 1))
            )
            for start, end in pairwise(doc_offsets.tolist())
        ]

    def describe(self, docs: pa.RecordBatch) -> Columns:
        """Return each document's id, shingle count and shingle set digest."""
        sets = self.shingle_sets(docs["text"].to_pylist())
        return (
            docs["doc_id"],
            [len(s) for s in sets],
            [xxhash.xxh3_128_digest(s.tobytes()) for s in sets],
        )

    def sign(self, docs: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return signature postings. `note` is twice the set's droppable signature count, plus 1 in the lower band."""
        sets = self.shingle_sets(docs["text"].to_pylist())
        shingles = np.concatenate(sets)
        sizes = np.array([len(s) for s in sets])
        bands = np.searchsorted(self._band_tops, sizes)
        min_match_size = -(
            -sizes * self.threshold.numerator // self.threshold.denominator
        )
        postings = []
        for band_offset, in_band in enumerate(
            (sizes > 0, np.searchsorted(self._band_tops, min_match_size) < bands)
        ):
            band_shingles = shingles[np.repeat(in_band, sizes)]
            keys, counts, n_droppable = self._signatures(
                band_shingles, sizes[in_band], bands[in_band] - band_offset
            )
            doc_ids = docs["doc_id"].to_numpy()[in_band]
            postings.append(
                (
                    keys,
                    np.repeat(doc_ids, counts),
                    np.repeat(2 * n_droppable + band_offset, counts),
                )
            )
        return tuple(map(np.concatenate, zip(*postings)))

    def post_shingles(
        self, docs: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return postings keyed by shingle hash, with each document's `label` as the `note`."""
        sets = self.shingle_sets(docs["text"].to_pylist())
        sizes = [len(s) for s in sets]
        return np.concatenate(sets), *(
            np.repeat(docs[name].to_numpy(), sizes) for name in ("doc_id", "label")
        )

    def verify(self, pairs: pa.RecordBatch) -> Columns:
        """Return both ids and the similarity for each (id, text, other id, other text) row that meets the threshold."""
        rows, links = list(as_rows(pairs)), []
        unique_texts = list({text for row in rows for text in row[1::2]})
        sets = dict(zip(unique_texts, self.shingle_sets(unique_texts)))
        for doc_id, text, other_id, other_text in rows:
            overlap = len(
                np.intersect1d(sets[text], sets[other_text], assume_unique=True)
            )
            union_size = len(sets[text]) + len(sets[other_text]) - overlap
            if overlap and overlap >= self.threshold * union_size:
                links.append((doc_id, other_id, overlap / union_size))
        return as_columns(links)

    def reaches_threshold(self, overlap: Column, total_size: Column) -> Column:
        """Check whether two sets that share `overlap` shingles, with sizes summing to `total_size`, are a match."""
        return (
            overlap * self.threshold.denominator
            >= (total_size - overlap) * self.threshold.numerator
        )

    @cached_property
    def _band_tops(self) -> np.ndarray:
        # Bands are wide enough that any smaller match of a set falls in the same band or the one below.
        upper_bounds = [1]
        while upper_bounds[-1] < 2**31:
            upper_bounds.append(
                math.ceil(upper_bounds[-1] * max(2, 1 / self.threshold))
            )
        return np.array(upper_bounds)

    def _most_differences(self, smaller_size: np.ndarray) -> np.ndarray:
        return (
            smaller_size
            * (self.threshold.denominator - self.threshold.numerator)
            // self.threshold.numerator
        )

    def _signatures(
        self, shingles: np.ndarray, sizes: np.ndarray, bands: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the concatenated signatures, their count per set, and how many each set can safely drop."""
        max_diffs = self._most_differences(self._band_tops[bands]) + 1
        n_parts = np.ceil(
            (HEADROOM * max_diffs + HEADROOM_DEVIATIONS * np.sqrt(max_diffs))
            / (TOLERATED + 1)
        ).astype(int)
        part_offsets = offsets(n_parts)[:-1]
        high_bits = (shingles >> 33).view(np.int64)
        cells = np.zeros(n_parts.sum() * CELLS, np.uint64)
        np.add.at(
            cells,
            np.repeat(part_offsets * CELLS, sizes)
            + (high_bits * np.repeat(n_parts * CELLS, sizes) >> 31),
            shingles,
        )
        subset_sums = np.column_stack(
            [sum(cells[cell::CELLS] for cell in subset) for subset in SUBSETS]
        )

        # Signatures of empty cells are not selective, so they rank last and are emitted only when a set needs them.
        should_emit = subset_sums != 0
        n_nonempty = sum(should_emit.T.astype(np.int64))
        required_diffs = (
            self._most_differences(np.minimum(sizes, self._band_tops[bands])) + 1
        )
        slack = (
            np.add.reduceat(DIFFERENCES_TO_SPOIL[n_nonempty], part_offsets)
            - required_diffs
        )
        counts = np.where(
            slack < 0, n_parts * len(SUBSETS), np.add.reduceat(n_nonempty, part_offsets)
        )
        should_emit[np.repeat(slack < 0, n_parts)] = True
        # Dropping a signature costs at most one difference, and one difference changes at most two signatures.
        n_droppable = np.where(
            slack < 0, 0, np.maximum(slack, counts - (2 * required_diffs - 1))
        )

        positions = concat_ranges(bands << 40, n_parts * len(SUBSETS))
        return (
            mix64(subset_sums.ravel() + mix64(positions))[should_emit.ravel()],
            counts,
            n_droppable,
        )


def near_duplicate_classes(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Return each document's `doc_id`, `n_shingles` and `component_id`, the smallest id in its connected component.

    Words are split on ASCII whitespace, with A-Z lowercased. Two documents are linked if the Jaccard similarity
    of their shingle sets is at least `threshold`. A text with fewer words than a shingle counts as one shingle; a
    text with no words has no shingles and matches nothing. Shingles are compared by 64-bit hash.

    Identical sets are deduplicated to one representative. Documents that share a signature are first compared with
    one member of their group, so a cluster of near duplicates takes linear work. If a group still spans several
    classes, an exact check of those documents finds the remaining links without generating all their pairs.
    """
    scheme = _build_signature_scheme(shingle_words, threshold)
    members, candidates, docs = _generate_candidates(texts(docs), scheme)
    classes = find_component_ids(
        _links(_pair_with_centres(candidates, scheme), docs, scheme).drop("similarity")
    )
    unresolved = _find_unresolved_members(
        candidates.filter("holders > 2"), classes, docs, scheme
    )
    extra_links = _links(
        _generate_cross_class_pairs(unresolved, scheme), docs, scheme
    ).drop("similarity")
    if not extra_links.isEmpty():
        classes = find_component_ids(extra_links.union(classes))
    labelled = join_lookup(
        members,
        classes.toDF("representative", "component_id"),
        "representative",
        "left",
    )
    return labelled.select(
        "doc_id",
        "n_shingles",
        coalesce("component_id", "representative").alias("component_id"),
    )


def similar_pairs(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.75
) -> SimilarPairs:
    """Return all links, as defined in `near_duplicate_classes`, between representatives of distinct shingle sets.

    A cluster of near duplicates has links between nearly all its members, so prefer the classes where they suffice.
    """
    scheme = _build_signature_scheme(shingle_words, threshold)
    members, candidates, docs = _generate_candidates(texts(docs), scheme)
    empty_classes = members.select("doc_id", col("doc_id").alias("component_id")).limit(
        0
    )
    links = _links(
        _generate_cross_class_pairs(
            _find_unresolved_members(candidates, empty_classes, docs, scheme), scheme
        ),
        docs,
        scheme,
    )
    ordered_ids = {
        "doc_id": least("doc_id", "other_id"),
        "other_id": greatest("doc_id", "other_id"),
    }
    return SimilarPairs(links.withColumns(ordered_ids).distinct(), members)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate class, preserving all columns."""
    return without(
        docs,
        near_duplicate_classes(docs, shingle_words, threshold).filter(
            "doc_id != component_id"
        ),
    )


def _build_signature_scheme(shingle_words: int, threshold: float) -> PartEnum:
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be positive, and threshold above 0 and at most 1"
        )
    return PartEnum(shingle_words, Fraction(threshold).limit_denominator(10**6))


def _generate_candidates(
    docs: DataFrame, scheme: PartEnum
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each document's representative, the groups of representatives sharing a signature, and their texts."""
    digests = materialize(
        map_batches(
            docs, scheme.describe, "doc_id long, n_shingles long, digest binary"
        )
    )
    digest_groups = (
        digests.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first"), count("*").alias("n"))
    )
    members = join_lookup(
        digests, digest_groups.filter("n > 1"), "digest", "left", further_bytes=48
    )
    members, metrics = materialize_with_metrics(
        members.select(
            "doc_id", "n_shingles", coalesce("first", "doc_id").alias("representative")
        ),
        shingles=F.sum("n_shingles"),
    )
    representatives = without(docs, members.filter("doc_id != representative"))

    expected_signatures = SIGNATURES_PER_SHINGLE * (metrics["shingles"] or 0)
    ranked = _rank_group_members(
        aggregate_shared_keys(
            representatives,
            scheme.sign,
            expected_signatures,
            _assign_candidate_groups,
            CIRCLES,
        )
    )
    rarest_groups = ranked.filter(col("reached") > shiftright("note", 1)).drop(
        "note", "reached"
    )
    candidates = materialize(
        rarest_groups.join(members.select("doc_id", "n_shingles").distinct(), "doc_id")
    )
    candidate_docs = docs.join(
        materialize_lookup(candidates.select("doc_id").distinct()),
        "doc_id",
        "left_semi",
    )
    return members, candidates, materialize(candidate_docs)


def _assign_candidate_groups(company: SharedPostings) -> Columns:
    """Derive group ids from document ids, so keys with the same documents share a group. Hot keys use the key."""
    member_hashes = np.add.reduceat(mix64(company.doc_ids), company.starts).view(
        np.int64
    )
    group_ids = np.where(
        company.is_crowded, company.keys[company.starts], member_hashes
    )
    group_sizes = np.where(company.is_crowded, CROWDED_HOLDERS, company.sizes).astype(
        np.int32
    )
    return (
        company.doc_ids,
        company.notes,
        np.repeat(group_ids, company.sizes),
        np.repeat(group_sizes, company.sizes),
    )


def _assign_cross_class_groups(company: SharedPostings) -> Columns:
    is_multi_class = np.minimum.reduceat(
        company.notes, company.starts
    ) < np.maximum.reduceat(company.notes, company.starts)
    return [
        column[np.repeat(is_multi_class | company.is_crowded, company.sizes)]
        for column in _assign_candidate_groups(company)
    ]


def _rank_group_members(memberships: DataFrame) -> DataFrame:
    """Rank each set's candidate groups from most to least frequent.

    `reached` is the set's cumulative key count in that order, and `typical` scores how common its keys are overall.
    """
    set_window = Window.partitionBy("doc_id", "note")
    key_counts = (
        memberships.repartition("doc_id")
        .groupBy("doc_id", "note", "holders", "circle")
        .count()
    )
    return key_counts.withColumns(
        {
            "reached": F.sum("count").over(
                set_window.orderBy(desc("holders"), "circle")
            ),
            "typical": F.sum(col("count") * ceil(log2("holders"))).over(set_window),
        }
    ).drop("count")


def _pair_with_centres(candidates: DataFrame, scheme: PartEnum) -> DataFrame:
    """Pair each document with the most typical member of each of its groups, if their set sizes allow a match."""
    centre = F.max(
        struct(
            "typical",
            col("doc_id").alias("other_id"),
            col("n_shingles").alias("other_size"),
        )
    )
    centres = candidates.groupBy("circle").agg(centre.alias("centre"))
    pairs = join_lookup(
        candidates,
        centres.select("circle", "centre.other_id", "centre.other_size"),
        "circle",
    )
    sizes = col("n_shingles"), col("other_size")
    return pairs.filter(
        scheme.reaches_threshold(least(*sizes), sum(sizes))
        & (col("doc_id") != col("other_id"))
    )


def _find_unresolved_members(
    candidates: DataFrame, classes: DataFrame, docs: DataFrame, scheme: PartEnum
) -> DataFrame:
    """Find the documents that share a signature with another class, and regroup them by their rarest shingles.

    The overlap of two sets is at most either set's `reached` count at their rarest shared shingle. Without generating
    pairs, this bound prunes documents that share only boilerplate or that narrowly fail to match a large class.
    """
    members = candidates.join(materialize_lookup(classes), "doc_id", "left")
    members = members.select(
        "circle",
        "doc_id",
        "n_shingles",
        coalesce("component_id", "doc_id").alias("label"),
    )
    members = join_lookup(
        members, _find_multi_class_groups(members), "circle", "left_semi"
    )
    unresolved = materialize_lookup(members.drop("circle").distinct())
    total_shingles = unresolved.agg(F.sum("n_shingles")).first()[0] or 0
    memberships = aggregate_shared_keys(
        docs.join(unresolved, "doc_id"),
        scheme.post_shingles,
        total_shingles,
        _assign_cross_class_groups,
        CIRCLES,
    )
    ranked = (
        _rank_group_members(memberships)
        .select("doc_id", "circle", "reached")
        .join(unresolved, "doc_id")
    )
    return materialize(
        ranked.filter(
            scheme.reaches_threshold(col("reached"), expr("n_shingles + reached"))
        )
    )


def _find_multi_class_groups(members: DataFrame) -> DataFrame:
    """Find the candidate groups that span several classes.

    Each has the label of its `largest` class, its minimum set size (`least_size`) and its salt count (`lanes`).
    """
    class_stats = members.groupBy("circle", "label").agg(
        count("*").alias("n"), F.min("n_shingles").alias("least_size")
    )
    group_stats = class_stats.groupBy("circle").agg(
        F.max(struct("n", "label")).getField("label").alias("largest"),
        F.min("least_size").alias("least_size"),
        ceil(F.sum("n") / MEMBERS_PER_LANE).alias("lanes"),
        count("*").alias("classes"),
    )
    return group_stats.filter("classes > 1").drop("classes")


def _generate_cross_class_pairs(members: DataFrame, scheme: PartEnum) -> DataFrame:
    """Generate the pairs in each group that could merge two classes. The largest class is never joined to itself."""
    members = join_lookup(members, _find_multi_class_groups(members), "circle")
    members = members.filter(
        scheme.reaches_threshold(col("reached"), expr("n_shingles + least_size"))
    )
    salted_others = members.filter("label != largest").select(
        "circle",
        explode(sequence(lit(0), col("lanes") - 1)).alias("lane"),
        col("doc_id").alias("other_id"),
        struct("n_shingles", "reached", "label").alias("other"),
    )
    pairs = members.withColumn("lane", pmod(xxhash64("doc_id"), "lanes")).join(
        salted_others, ["circle", "lane"]
    )
    can_match = scheme.reaches_threshold(
        least("reached", "other.reached"), expr("n_shingles + other.n_shingles")
    )
    return pairs.filter("label = largest or label < other.label").filter(can_match)


def _links(pairs: DataFrame, docs: DataFrame, scheme: PartEnum) -> DataFrame:
    """Return the (`doc_id`, `other_id`) pairs whose texts meet the similarity threshold."""
    pairs, metrics = materialize_with_metrics(
        pairs.select("doc_id", "other_id").distinct(), count=count("*")
    )
    if not metrics["count"]:
        return pairs.withColumn("similarity", lit(None).cast("double"))
    with_text = skew_join(pairs, docs, ["doc_id"])
    with_both_texts = skew_join(
        with_text,
        docs.toDF("other_id", "other_text"),
        ["other_id"],
        heavy=SkewedKeys(pairs, ["other_id"]),
    )
    text_pairs = with_both_texts.select("doc_id", "text", "other_id", "other_text")
    return materialize(
        map_batches(
            text_pairs, scheme.verify, "doc_id long, other_id long, similarity double"
        )
    )
