"""Find and remove benchmark passages from training documents.

Benchmark items are compiled into a suffix automaton. Each document's words are streamed through it once, and matches
are removed in the same pass, without a shuffle. A benchmark too large for one automaton is split across several.
Each additional automaton runs in its own pass beforehand, and only its hits are joined to the documents.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial, reduce

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    flatten,
    lit,
    octet_length,
    sort_array,
    struct,
    to_json,
)
from pyspark.sql.pandas.types import from_arrow_type

from fanpulse.llm.documents import (
    drop_null_doc_ids,
    materialize_lookup,
    texts,
    unique_column_name,
    sanitize_text,
)
from fanpulse.llm.suffix_automaton import SearchItem, SuffixAutomaton
from fanpulse.llm.tasks import (
    Columns,
    as_columns,
    as_rows,
    map_batches,
    prepare_session,
)
from fanpulse.llm.words import ALPHANUMERIC_WORDS
from fanpulse.scratch import materialize

# An automaton uses about half a kilobyte of memory per word.
AUTOMATON_WORDS = 250_000
HITS = "spans array<struct<start: int, end: int>>, item_ids array<string>"
CUT = pa.struct(
    {
        "rest": pa.binary(),
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "item_ids": pa.list_(pa.string()),
    }
)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    min_words: int = 10,
    min_coverage: float = 1.0,
) -> DataFrame:
    """Return the documents with all passages matching `benchmark` (`item_id`, `text`) removed from `text`.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A matching span is removed
    if it has at least `min_words` words or covers at least the fraction `min_coverage` of the item's words. Items
    with no words or no id never match. Texts without a match, including nulls, are returned unchanged. Matching runs
    on the original text, not on what remains after removal.

    Adds three columns, replacing any with the same names: `n_words` (input word count), `n_hit` (removed word count)
    and `item_ids` (ids of the matched items, as sorted strings).
    """
    if min_words < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_words must be positive, and min_coverage above 0 and at most 1"
        )
    prepare_session(docs.sparkSession)
    item_groups = _iter_item_groups(benchmark, min_words, min_coverage)
    automaton = docs.sparkSession.sparkContext.broadcast(
        SuffixAutomaton(next(item_groups))
    )
    hits_col = unique_column_name(docs, "hits")
    result_col = unique_column_name(docs, "cut")
    with_results = _with_benchmark_hits(
        drop_null_doc_ids(docs), item_groups, hits_col
    ).withColumn(result_col, _search_and_remove(automaton, col(hits_col)))
    output_columns = {
        "text": coalesce(col(result_col)["rest"].cast("string"), "text"),
        "n_words": col(result_col)["n_words"],
        "n_hit": col(result_col)["n_hit"],
        "item_ids": sort_array(col(result_col)["item_ids"]),
    }
    return with_results.withColumns(output_columns).drop(hits_col, result_col)


def _with_benchmark_hits(
    docs: DataFrame, item_groups: Iterable[list[SearchItem]], name: str
) -> DataFrame:
    """Add a `HITS` struct column with the matches from all item groups, or null if there are none."""
    hits_per_group = []
    for items in item_groups:
        automaton = docs.sparkSession.sparkContext.broadcast(SuffixAutomaton(items))
        hits_per_group.append(
            materialize(
                map_batches(
                    texts(docs), partial(_search, automaton), f"doc_id long, {HITS}"
                )
            )
        )
        automaton.unpersist()
    if not hits_per_group:
        return docs.withColumn(name, lit(None).cast(f"struct<{HITS}>"))
    merged_fields = (
        array_distinct(flatten(collect_list(field))).alias(field)
        for field in ("spans", "item_ids")
    )
    hits_per_doc = (
        reduce(DataFrame.union, hits_per_group)
        .groupBy("doc_id")
        .agg(struct(*merged_fields).alias(name))
    )
    return docs.join(
        materialize_lookup(hits_per_doc, 2 * octet_length(to_json(name))),
        "doc_id",
        "left",
    )


def _search_and_remove(automaton: Broadcast, known_hits: Column) -> Column:
    """Remove the automaton's matches and `known_hits` from the text.

    Returns a `CUT` struct whose `rest` field is null if nothing was removed.
    """

    def decontaminate_text(text: bytes, doc_hits: dict | None) -> tuple:
        words = ALPHANUMERIC_WORDS.split(text)
        spans, item_ids = automaton.value.search(words)
        if doc_hits:
            spans = [
                *spans,
                *((span["start"], span["end"]) for span in doc_hits["spans"]),
            ]
            item_ids = {*item_ids, *doc_hits["item_ids"]}
        return (
            (*ALPHANUMERIC_WORDS.cut(text, spans), list(item_ids))
            if spans
            else (None, len(words), 0, [])
        )

    @arrow_udf(from_arrow_type(CUT))
    def decontaminate_batch(text_batch: pa.Array, hits_batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                decontaminate_text(text.as_py(), doc_hits.as_py())
                for text, doc_hits in zip(text_batch, hits_batch)
            ],
            CUT,
        )

    # Mark the UDF nondeterministic, or Spark would rerun it in a second worker to evaluate a filter on its result.
    return decontaminate_batch.asNondeterministic()(
        sanitize_text().cast("binary"), known_hits
    )


def _iter_item_groups(
    benchmark: DataFrame, min_words: int, min_coverage: float
) -> Iterator[list[SearchItem]]:
    """Yield normalised items in groups of about `AUTOMATON_WORDS` words.

    Longer items are split into overlapping chunks.
    """
    items = benchmark.select(
        col("item_id").cast("string"), sanitize_text().cast("binary").alias("text")
    ).dropna()
    group, word_count = [], 0
    # Rebalance to bound partition size, since the driver fetches one partition at a time.
    for item_id, text in items.hint("rebalance").toLocalIterator():
        words = ALPHANUMERIC_WORDS.split(bytes(text))
        window = max(min(min_words, math.ceil(min_coverage * len(words))), 1)
        for start in range(0, len(words) - window + 1, AUTOMATON_WORDS):
            chunk = words[start : start + AUTOMATON_WORDS + window - 1]
            if group and word_count + len(chunk) > AUTOMATON_WORDS:
                yield group
                group, word_count = [], 0
            group.append(SearchItem(item_id, chunk, window))
            word_count += len(chunk)
    yield group


def _search(automaton: Broadcast, docs: pa.RecordBatch) -> Columns:
    matches = (
        (doc_id, *automaton.value.search(ALPHANUMERIC_WORDS.split(text)))
        for doc_id, text in as_rows(docs)
    )
    return as_columns(
        (doc_id, spans, list(item_ids)) for doc_id, spans, item_ids in matches if spans
    )
