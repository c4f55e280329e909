"""Topic modelling for tweets.

Tweets are too short to mix topics, so the model is a mixture of unigrams (Nigam et al., 2000): each text has one
topic, and each topic has its own prior and word distribution. Expectation-maximisation (EM) fits all languages at
once. The vocabulary stays in a DataFrame, so there is no limit on its size.

Texts are packed once into blocks of bounded size and cached on the executors. Each iteration sends every block the
counts for its own words and aggregates the partial counts it returns. A word is therefore shuffled once per block,
regardless of its frequency.
"""

import logging
import math
from collections.abc import Callable
from functools import partial
from itertools import combinations, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from fanpulse.functions.labels import percent
from fanpulse.functions.text import strip_markup, word_keywords
from fanpulse.llm.arrays import to_list_array, offsets, run_starts
from fanpulse.llm.tasks import Columns, map_cogroups, map_groups
from fanpulse.operators.ranking import top_k_per_group
from fanpulse.operators.selection import filter_not_null, latest_tweets
from fanpulse.scratch import (
    RollingCheckpoints,
    cached,
    materialize,
    materialize_with_metrics,
)

log = logging.getLogger(__name__)

SMOOTHING = 0.02
# Cap each text's weight at this many words, so that a few long texts cannot dominate the topics.
FULL_WEIGHT_WORDS = 10
TYPICAL_WORDS = 8
# Approximate maximum word count of a block. Each block holds texts of a single language.
WORDS_PER_BLOCK = 4_000_000
BLOCK = ["lang", "block"]
# Blocks are hash-partitioned. Using more partitions than blocks reduces collisions.
TASKS_PER_BLOCK = 2
# Row kinds in the counts table: a single word's count, a language's word total, or its text total.
WORD, ALL_WORDS, TEXTS = range(3)
# Merge two topics when the cosine similarity of their word counts reaches this threshold.
TWIN_SIMILARITY = 0.8
# Topic id for tweets with no informative words.
NO_TOPIC = 0


def tweet_topics(
    stored: DataFrame,
    topic_count: int = 10,
    tolerance: float = 0.002,
    max_word_share: float = 0.04,
    seed: int = 0,
) -> DataFrame:
    """Return `typical_words`, the `tweets` count and the daily share (`pct`) per language, topic and day.

    Every dated tweet counts once, under its most likely topic, so `pct` sums to 100 per day and language. Words in
    more than `max_word_share` of a language's texts are treated as stop words. Fitting stops when an iteration improves
    the per-word log-likelihood by less than `tolerance`. Similar topics are merged, so there may be fewer than
    `topic_count`.
    """
    if topic_count < 2 or tolerance <= 0:
        raise ValueError(
            "there must be at least two topics, and the tolerance must be positive"
        )
    topic_cols = [f"topic_{number}" for number in range(1, topic_count + 1)]
    texts = _deduplicate_texts(stored)
    lang_stats = texts.groupBy("lang").agg(
        F.count("*").alias("texts"), F.sum(size("words")).alias("uses")
    )
    lang_stats, metrics = materialize_with_metrics(lang_stats, uses=F.sum("uses"))
    vocabulary = materialize(_build_vocabulary(texts, lang_stats, max_word_share))

    token_count = metrics["uses"] or 1
    block_count = max(
        stored.sparkSession.sparkContext.defaultParallelism,
        math.ceil(token_count / WORDS_PER_BLOCK),
    )
    blocks_per_lang = lang_stats.select(
        "lang",
        ceil(col("uses") / token_count * block_count).cast("int").alias("blocks"),
    )

    def partition_by_block(df: DataFrame) -> DataFrame:
        return df.repartition(
            block_count * TASKS_PER_BLOCK, *BLOCK
        ).sortWithinPartitions(*BLOCK)

    with cached(
        partition_by_block(_build_blocks(texts, vocabulary, blocks_per_lang))
    ) as blocks:
        counts, assignments = _fit_topic_model(
            blocks, partition_by_block, topic_cols, tolerance, seed
        )

    topic_mapping = broadcast(_merge_similar_topics(counts, topic_cols))
    daily_counts = (
        texts.join(assignments, "text_id", "left")
        .join(topic_mapping, ["lang", "found"], "left")
        .select("lang", coalesce("topic", lit(NO_TOPIC)).alias("topic"), inline("days"))
        .groupBy("lang", "topic", "date_only")
        .agg(F.sum("tweets").alias("tweets"))
    )
    top_words = _get_top_topic_words(
        vocabulary.join(counts, ["lang", "word_id"]), topic_mapping, topic_cols
    )
    return daily_counts.join(top_words, ["lang", "topic"], "left").select(
        "lang",
        "topic",
        coalesce("typical_words", array()).alias("typical_words"),
        "date_only",
        "tweets",
        percent(
            "tweets", F.sum("tweets").over(Window.partitionBy("lang", "date_only"))
        ).alias("pct"),
    )


def _deduplicate_texts(stored: DataFrame) -> DataFrame:
    """Return one row per language and word set, with daily tweet counts. Duplicates add no training signal."""
    # Shuffle the words as a single string, which is more compact than an array.
    words = array_join(
        sort_array(array_distinct(word_keywords(strip_markup("text")))), " "
    )
    tweets = filter_not_null(
        latest_tweets(stored, "lang", "date_only", "text"), "date_only"
    )
    texts = materialize(
        tweets.groupBy("lang", words.alias("words"), "date_only")
        .agg(F.count("*").alias("tweets"))
        .groupBy("lang", "words")
        .agg(collect_list(struct("date_only", "tweets")).alias("days"))
        .withColumn("text_id", monotonically_increasing_id())
    )
    return texts.withColumn(
        "words", array_remove(split(coalesce("words", lit("")), " "), "")
    )


def _word_id(word: Column) -> Column:
    return xxhash64("lang", word)


def _build_vocabulary(
    texts: DataFrame, lang_stats: DataFrame, max_share: float
) -> DataFrame:
    """Build each language's vocabulary. `is_telling` flags informative words: those with a low document frequency."""
    doc_freqs = (
        texts.select("lang", explode("words").alias("word"))
        .groupBy("lang", "word")
        .count()
    )
    is_informative = col("count") <= greatest(col("texts") * max_share, lit(1))
    joined = doc_freqs.join(broadcast(lang_stats), "lang")
    return joined.select(
        "lang",
        "word",
        _word_id(col("word")).alias("word_id"),
        is_informative.alias("is_telling"),
    )


class _TextBlock(NamedTuple):
    """A batch of texts in one language. `uses` concatenates their informative words as indices into `word_ids`."""

    lang: str
    block: int
    text_ids: np.ndarray
    lengths: np.ndarray
    uses: np.ndarray
    # Sorted in ascending order.
    word_ids: np.ndarray
    # Number of distinct informative words across all blocks of the language.
    vocabulary_size: int


def _build_blocks(
    texts: DataFrame, vocabulary: DataFrame, blocks_per_lang: DataFrame
) -> DataFrame:
    """Pack texts into one row per `_TextBlock`. `blocks_per_lang` holds each language's number of `blocks`."""
    blocks_per_lang = broadcast(blocks_per_lang)
    block_id = pmod(F.hash("words"), col("blocks")).alias("block")
    block_texts = texts.filter(size("words") > 0).join(blocks_per_lang, "lang")
    block_texts = block_texts.select(
        "lang", block_id, "text_id", transform("words", _word_id).alias("word_ids")
    )
    common = vocabulary.filter(~col("is_telling")).join(blocks_per_lang, "lang")
    common = common.select(
        "lang", explode(sequence(lit(0), col("blocks") - 1)).alias("block"), "word_id"
    )
    array_fields = "text_ids array<bigint>, lengths array<int>, uses array<int>, word_ids array<bigint>"
    vocabulary_sizes = vocabulary.groupBy("lang").agg(
        count_if("is_telling").alias("vocabulary_size")
    )
    packed = map_cogroups(
        block_texts,
        common,
        BLOCK,
        _pack_block,
        f"lang string, block int, {array_fields}",
    )
    return packed.join(broadcast(vocabulary_sizes), "lang")


def _pack_block(texts: pa.Table, common: pa.Table) -> Columns:
    """Pack texts into a single block row, dropping the stop words in `common` and any texts left empty."""
    words = pc.list_flatten(texts["word_ids"]).to_numpy()
    is_informative = ~np.isin(words, common["word_id"].to_numpy())
    if not is_informative.any():
        return []
    text_ids = np.repeat(
        texts["text_id"].to_numpy(), pc.list_value_length(texts["word_ids"]).to_numpy()
    )[is_informative]
    starts = run_starts(text_ids)
    word_ids, word_indices = np.unique(words[is_informative], return_inverse=True)
    arrays = (
        text_ids[starts],
        np.diff(starts, append=len(text_ids)),
        word_indices,
        word_ids,
    )
    return [
        *(texts[name][:1] for name in BLOCK),
        *(to_list_array(values, [len(values)]) for values in arrays),
    ]


def _unpack_block(row: pa.Table) -> _TextBlock:
    cells = (row[name][0] for name in _TextBlock._fields)
    return _TextBlock(
        *(
            cell.values.to_numpy() if isinstance(cell, pa.ListScalar) else cell.as_py()
            for cell in cells
        )
    )


def _fit_topic_model(
    blocks: DataFrame,
    partition_by_block: Callable[[DataFrame], DataFrame],
    topic_cols: list[str],
    tolerance: float,
    seed: int,
) -> tuple[DataFrame, DataFrame]:
    """Run EM and return the expected word counts per topic, and each text's most likely topic as `found`."""
    sum_cols = ["fit", "n", *topic_cols]
    schema = "lang string, block int, kind int, word_id bigint, " + ", ".join(
        f"{name} double" for name in sum_cols
    )
    seeded_hashes = transform("word_ids", lambda word_id: xxhash64(lit(seed), word_id))
    partial_counts = map_groups(
        blocks.withColumn("draws", seeded_hashes),
        BLOCK,
        partial(_init_topic_counts, len(topic_cols)),
        schema,
    )
    checkpoints = RollingCheckpoints()
    log_likelihood = -math.inf
    for iteration in count():
        # Each block emits a word only once, so map-side aggregation would not reduce the shuffle.
        by_word = partial_counts.repartition("lang", "word_id").groupBy(
            "lang", "word_id", "kind"
        )
        totals = by_word.agg(
            collect_list("block").alias("blocks"),
            *(F.sum(name).alias(name) for name in sum_cols),
        )
        counts, metrics = checkpoints.save(totals, fit=F.sum("fit"), n=F.sum("n"))
        counts_by_block = partition_by_block(
            counts.select(
                "lang", explode("blocks").alias("block"), "kind", "word_id", *topic_cols
            )
        )
        prev_log_likelihood = log_likelihood
        log_likelihood = metrics["fit"] / metrics["n"] if metrics["n"] else 0.0
        # Ignore the tolerance in early iterations: gains are small until the topics start to separate.
        if (
            not metrics["n"]
            or iteration > 3
            and log_likelihood - prev_log_likelihood < tolerance
        ):
            log.info(
                "topics converged after %d passes, at a log-likelihood of %.3f per word",
                iteration,
                log_likelihood,
            )
            assignments = map_cogroups(
                blocks,
                counts_by_block,
                BLOCK,
                _assign_topics,
                "text_id bigint, found bigint",
            )
            return counts.filter(col("kind") == WORD), materialize(assignments)
        partial_counts = map_cogroups(
            blocks, counts_by_block, BLOCK, _update_topic_counts, schema
        )


def _init_topic_counts(topic_count: int, row: pa.Table) -> Columns:
    # Pick each text's initial topic by its minimum word hash. Unlike a random pick, this separates topics at any scale.
    block = _unpack_block(row)
    seeded_hashes = row["draws"][0].values.to_numpy()
    initial_topics = (
        np.minimum.reduceat(seeded_hashes[block.uses], offsets(block.lengths)[:-1])
        % topic_count
    )
    return _counts(
        block,
        (initial_topics == np.arange(topic_count)[:, None]).astype(float),
        -math.inf,
    )


def _update_topic_counts(row: pa.Table, counts: pa.Table) -> Columns:
    block = _unpack_block(row)
    return _counts(block, *_compute_posteriors(block, counts))


def _assign_topics(row: pa.Table, counts: pa.Table) -> Columns:
    block = _unpack_block(row)
    posteriors, _ = _compute_posteriors(block, counts)
    return [block.text_ids, posteriors.argmax(axis=0) + 1]


def _counts(block: _TextBlock, posteriors: np.ndarray, fit: float) -> Columns:
    """Compute a block's partial expected counts for each topic.

    The `TEXTS` row also carries the block's log-likelihood (`fit`) and token count (`n`).
    """
    weights = np.minimum(1, FULL_WEIGHT_WORDS / block.lengths)

    def compute_topic_counts(probabilities: np.ndarray) -> np.ndarray:
        expected = np.bincount(
            block.uses, np.repeat(probabilities * weights, block.lengths)
        )
        return np.append(expected, [expected.sum(), probabilities.sum()])

    kinds = np.append(np.full(len(block.word_ids), WORD), [ALL_WORDS, TEXTS])
    block_keys = (pa.repeat(value, len(kinds)) for value in (block.lang, block.block))
    totals = (np.where(kinds == TEXTS, value, 0.0) for value in (fit, len(block.uses)))
    return [
        *block_keys,
        kinds,
        np.append(block.word_ids, [0, 0]),
        *totals,
        *map(compute_topic_counts, posteriors),
    ]


def _compute_posteriors(
    block: _TextBlock, counts: pa.Table
) -> tuple[np.ndarray, float]:
    """Return a block's posterior probabilities, with shape (topics, texts), and its total log-likelihood."""
    ordered = counts.sort_by([("kind", "ascending"), ("word_id", "ascending")])
    by_topic = np.array(
        [
            topic.to_numpy()
            for topic in ordered.drop_columns([*BLOCK, "kind", "word_id"]).columns
        ]
    )
    word_counts = by_topic[:, :-2]
    word_totals = by_topic[:, [-2]]
    text_counts = by_topic[:, [-1]] + 1
    starts = offsets(block.lengths)[:-1]
    scores = np.array(
        [
            np.add.reduceat(weights[block.uses], starts)
            for weights in np.log(word_counts + SMOOTHING)
        ]
    )
    scores -= block.lengths * np.log(word_totals + SMOOTHING * block.vocabulary_size)
    scores += np.log(text_counts / text_counts.sum())
    max_scores = scores.max(axis=0)
    exp_scores = np.exp(scores - max_scores, out=scores)
    normalizer = exp_scores.sum(axis=0)
    return exp_scores / normalizer, (max_scores + np.log(normalizer)).sum()


def _merge_similar_topics(counts: DataFrame, topic_cols: list[str]) -> DataFrame:
    """Per language, map each fitted topic (`found`) to the lowest `topic` id among transitively similar topics."""
    pairs = list(combinations(range(len(topic_cols)), 2))
    cosine_sql = "try_divide(sum({0} * {1}), sqrt(sum({0} * {0}) * sum({1} * {1})))"
    cosines = expr(
        f"array({', '.join(cosine_sql.format(topic_cols[a], topic_cols[b]) for a, b in pairs)})"
    )
    rows = []
    for lang, similarities in counts.groupBy("lang").agg(cosines).collect():
        labels = list(range(1, len(topic_cols) + 1))
        for (a, b), similarity in zip(pairs, similarities):
            if (similarity or 0) >= TWIN_SIMILARITY:
                target_label, source_label = sorted((labels[a], labels[b]))
                labels = [
                    target_label if label == source_label else label for label in labels
                ]
        rows += [
            (lang, fitted_topic, label)
            for fitted_topic, label in enumerate(labels, start=1)
        ]
    return counts.sparkSession.createDataFrame(
        rows, "lang string, found bigint, topic bigint"
    )


def _get_top_topic_words(
    counts: DataFrame, topic_mapping: DataFrame, topic_cols: list[str]
) -> DataFrame:
    exploded = counts.select(
        "lang", "word", posexplode(array(*topic_cols)).alias("index", "uses")
    )
    word_counts = exploded.withColumn("found", col("index") + 1).join(
        topic_mapping, ["lang", "found"]
    )
    word_counts = word_counts.groupBy("lang", "topic", "word").agg(
        F.round(F.sum("uses"), 6).alias("uses")
    )
    top_words = top_k_per_group(
        word_counts, ["lang", "topic"], [desc("uses"), "word"], TYPICAL_WORDS
    )
    words_by_rank = sort_array(collect_list(struct("place", "word"))).getField("word")
    return top_words.groupBy("lang", "topic").agg(words_by_rank.alias("typical_words"))
