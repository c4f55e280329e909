"""Queries that run each operator on a full corpus table with production settings.

A corpus directory contains `documents`, `labels`, `benchmark`, `pages` and `embeddings` as `<table>.parquet`. It is
never modified: archives and shards are written to scratch space and read back. The `_SQL` constants are brute-force
reference implementations in DuckDB SQL, which the tests compare the query results against.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
)

from fanpulse.llm.decontamination import decontaminate
from fanpulse.llm.jaccard_join import near_duplicate_classes
from fanpulse.llm.language_id import fit_language_model, identify_languages
from fanpulse.llm.neighbours import build_index, search
from fanpulse.llm.packing import pack_documents
from fanpulse.llm.substring_dedup import remove_duplicate_passages
from fanpulse.llm.token_counts import count_tokens
from fanpulse.llm.token_shards import read_token_shards, write_token_shards
from fanpulse.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from fanpulse.llm.warc import read_archives, write_archives
from fanpulse.scratch import new_scratch_path
from fanpulse.sources.datasets import table_path

CONTEXT_TOKENS = 1024


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(table_path(data_dir, table_name))


def fold(num_folds: int) -> Column:
    """Assign each document to one of `num_folds` folds by hashing its id."""
    return crc32(col("doc_id").cast("string")) % num_folds


def train_corpus_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on `docs` using the corpus labels, holding out fold 0 of 5."""
    return fit_toxicity(
        docs,
        read_corpus_table(docs.sparkSession, data_dir, "labels").filter(fold(5) != 0),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and flag whether its label was held out of training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = score_toxicity(docs, train_corpus_toxicity_model(docs, data_dir))
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        (fold(5) == 0).alias("held_out"),
        "score",
        predicted,
        "n_clauses",
        "worst_clause",
    )


WARC_REVISITS_SQL = """
with payloads as (select page_id, coalesce(html, '') as html from pages),
judged as (
    select *, case when strlen(html) >= 1000 then nullif(max(page_id) over (partition by html), page_id) end as original
    from payloads
)
select page_id, strlen(html) as payload_bytes, sha1(html) as payload_digest,
    if(original is null, 'response', 'revisit') as record_type, original as refers_to
from judged
"""


def warc_revisits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to deduplicated WARC archives and read back each page's record metadata."""
    path = new_scratch_path(spark, "archives")
    write_archives(read_corpus_table(spark, data_dir, "pages"), path)
    records = read_archives(spark, path, with_payloads=False)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


_LOWER_ASCII_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_ALPHANUMERIC_WORDS_SQL = (
    rf"regexp_extract_all({_LOWER_ASCII_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_CONTAMINATION_SQL = f"""
with docs as (select doc_id, {_ALPHANUMERIC_WORDS_SQL} as words from documents),
items as (
    select item_id::varchar as item, {_ALPHANUMERIC_WORDS_SQL} as words, least(len(words), 10) as n from benchmark
),
item_windows as (
    select item, n, unnest([array_to_string(words[i:i + n - 1], ' ') for i in range(1, len(words) - n + 2)]) as phrase
    from items where n > 0
),
doc_windows as (
    select doc_id, unnest(range(1, len(words) - n + 2)) as place,
        unnest([array_to_string(words[i:i + n - 1], ' ') for i in range(1, len(words) - n + 2)]) as phrase
    from docs, (select distinct n from item_windows)
),
hits as (
    select doc_id, count(distinct word) as n_hit, list_sort(list(distinct item)) as found
    from (
        select doc_id, item, unnest(range(place, place + n)) as word from doc_windows join item_windows using (phrase)
    )
    group by doc_id
)
select doc_id, len(words) as n_words, coalesce(n_hit, 0) as n_hit, coalesce(len(found), 0) as n_items,
    sha256(coalesce(array_to_string(found, ','), '')) as items_sha256, found is not null as contaminated
from docs left join hits using (doc_id)
"""


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words matching benchmark items, and a digest of the matched item ids."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontaminate(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


SUBSTRING_DEDUP_SQL = r"""
with docs as (select doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') as words from documents),
windows as (
    select doc_id, unnest(range(1, len(words) - 11)) as place,
        unnest([array_to_string(words[i:i + 12], ' ') for i in range(1, len(words) - 11)]) as phrase
    from docs
),
repeated as (select doc_id, place from windows qualify doc_id > min(doc_id) over (partition by phrase)),
removed as (select doc_id, unnest(range(place, place + 13)) as place from repeated),
kept as (
    select doc_id, count(*) as n_kept, string_agg(word, ' ' order by place) as rest
    from (select doc_id, unnest(words) as word, unnest(range(1, len(words) + 1)) as place from docs)
    anti join removed using (doc_id, place)
    group by doc_id
)
select doc_id, len(words) as n_words, len(words) - coalesce(n_kept, 0) as n_removed,
    sha256(coalesce(rest, '')) as kept_sha256
from docs left join kept using (doc_id)
"""


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 13+ words seen in earlier documents; return word counts and a digest of the remaining text."""
    deduped = remove_duplicate_passages(
        read_corpus_table(spark, data_dir, "documents"), min_words=13
    )
    normalized_text = regexp_replace(
        coalesce("text", lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
    )
    return deduped.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(trim(normalized_text), 256).alias("kept_sha256"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search for the 20 nearest neighbours of each vector whose id is a multiple of 20."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return search(build_index(vectors), vectors.filter(col("vec_id") % 20 == 0), k=20)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the context length."""
    counts = count_tokens(read_corpus_table(spark, data_dir, "documents"))
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into training sequences and return the position of each document chunk."""
    return pack_documents(read_corpus_table(spark, data_dir, "documents"))


JACCARD_CLASSES_SQL = rf"""
with recursive docs as (
    select doc_id, regexp_extract_all({_LOWER_ASCII_SQL}, '[^\x20\x09-\x0D]+') as words from documents
),
shingles as (
    select distinct doc_id,
        unnest([array_to_string(words[i:i + 4], ' ') for i in range(1, greatest(len(words) - 3, 2))]) as shingle
    from docs where len(words) > 0
),
sizes as (select doc_id, count(shingle) as n_shingles from docs left join shingles using (doc_id) group by doc_id),
sized as (select * from shingles join sizes using (doc_id)),
links as (
    select a.doc_id, b.doc_id as other_id
    from sized a join sized b on a.shingle = b.shingle and a.doc_id != b.doc_id
    group by a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    having 100 * count(*) >= 75 * (a.n_shingles + b.n_shingles - count(*))
),
reached(doc_id, other_id) as (
    select doc_id, doc_id from docs
    union
    select reached.doc_id, links.other_id from reached join links on reached.other_id = links.doc_id
)
select doc_id, n_shingles, min(other_id) as component_id from sizes join reached using (doc_id) group by all
"""


def jaccard_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster."""
    return near_duplicate_classes(read_corpus_table(spark, data_dir, "documents"))


def token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to token shards and read back each document's position, length and checksum."""
    path = new_scratch_path(spark, "tokens")
    write_token_shards(read_corpus_table(spark, data_dir, "documents"), path)
    return read_token_shards(spark, path, with_ids=False)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag whether the document was held out of training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(fold(3) != 1))
    )
    return predictions.select(
        "doc_id", (fold(3) == 1).alias("held_out"), "lang_pred", "score"
    )
