"""Preprocess raw documents into packed training sequences.

Run with `spark-submit corpus_pipeline.py CORPUS OUTPUT`. Each stage reads the output of the previous one.
All stages but the last preserve the input columns and pass unaffected documents through unchanged, including
null or empty ones. Rows with a null `doc_id` are dropped in the first stage.
"""

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from fanpulse.llm.decontamination import decontaminate
from fanpulse.llm.jaccard_join import drop_near_duplicates
from fanpulse.llm.packing import pack_documents
from fanpulse.llm.queries import read_corpus_table, train_corpus_toxicity_model
from fanpulse.llm.substring_dedup import remove_duplicate_passages
from fanpulse.llm.toxicity import drop_toxic
from fanpulse.scratch import new_scratch_path
from fanpulse.session import build_session

# Shorter duplicate passages are mostly common phrases, which should stay in the training data.
REPEAT_WORDS = 50
MAX_BENCHMARK_SHARE = 0.5


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by the toxicity model."""
    return drop_toxic(docs, train_corpus_toxicity_model(docs, sf_dir))


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long passages that appear in an earlier document, dropping documents that lose all their words."""
    deduped = remove_duplicate_passages(_wrap_columns(docs), REPEAT_WORDS)
    return _unwrap_columns(
        deduped.filter("n_removed = 0 or n_removed < n_words"),
        docs,
        col("n_removed") > 0,
    )


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that match benchmark items, dropping documents that are mostly contaminated."""
    df = decontaminate(
        _wrap_columns(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return _unwrap_columns(
        df.filter(col("n_hit") <= MAX_BENCHMARK_SHARE * col("n_words")),
        docs,
        col("n_hit") > 0,
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", filter_toxic),
    ("jaccard_join", keep_one_of_each_class),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", cut_benchmark_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table of a corpus folder and return the final output.

    Each stage is written to `<output_dir>/<stage>`, by default in scratch space, and read back for the next.
    """
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


def _wrap_columns(docs: DataFrame) -> DataFrame:
    """Nest the original columns in a struct to avoid name collisions with columns added by an operator."""
    return docs.select("doc_id", "text", struct("*").alias("original"))


def _unwrap_columns(
    cleaned: DataFrame, docs: DataFrame, is_changed: Column
) -> DataFrame:
    columns = {name: col("original")[name] for name in docs.columns} | {
        "text": col("text")
    }
    if "n_chars" in columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = when(is_changed, length).otherwise(columns["n_chars"])
    return cleaned.select(*(column.alias(name) for name, column in columns.items()))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "corpus",
        help="a folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "output", help="a new folder, which gets a table for each stage"
    )
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.corpus, arguments.output)
