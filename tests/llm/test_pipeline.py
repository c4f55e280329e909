"""Test on a synthetic corpus that each pipeline stage drops or modifies only the expected documents."""

import random

from pyspark.sql.functions import length

import corpus_pipeline
from fanpulse.sources.datasets import table_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_random_words,
    reference_token_ids,
)
from tests.support import collect_sorted_tuples


def test_each_stage_drops_or_modifies_only_expected_documents(spark, tmp_path):
    rng = random.Random(0)
    base, benchmark_item, unique_words, clean_words = (
        generate_random_words(rng, size) for size in (400, 30, 100, 120)
    )
    cases = {
        100: base,
        101: ["You", "stupid", "moron!"],
        102: base,
        103: apply_random_edits(rng, base, 3),
        104: unique_words + base[50:110],
        105: base[200:260],
        106: clean_words + benchmark_item + base[300:320],
        107: benchmark_item + ["Answer"],
    }
    texts = dict(enumerate(EDGE_CASE_TEXTS)) | {
        doc_id: " ".join(words) for doc_id, words in cases.items()
    }
    docs = documents(spark, texts).withColumn("n_chars", length("text").cast("long"))
    tables = {
        "documents": docs,
        "labels": spark.createDataFrame([], "doc_id long, toxic int"),
        "benchmark": spark.createDataFrame(
            [(1, " ".join(benchmark_item))], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(table_path(str(tmp_path), name))

    packed_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))

    expected_changes = [
        ([101], {}),
        ([102, 103], {}),
        ([105], {104: [*unique_words, ""]}),
        ([107], {106: clean_words + base[300:320]}),
    ]
    for (stage, _), (dropped_ids, updates) in zip(
        corpus_pipeline.STAGES, expected_changes
    ):
        texts = {
            doc_id: " ".join(updates[doc_id]) if doc_id in updates else text
            for doc_id, text in texts.items()
            if doc_id not in dropped_ids
        }
        stage_df = spark.read.parquet(str(tmp_path / "out" / stage))
        assert stage_df.dtypes == docs.dtypes
        expected = [
            (doc_id, text, None if text is None else len(text), "mine", "mine")
            for doc_id, text in sorted(texts.items())
        ]
        assert (
            collect_sorted_tuples(
                stage_df, "doc_id", "text", "n_chars", "n_words", "original"
            )
            == expected
        )
    expected_token_counts = [
        (doc_id, len(reference_token_ids(text)) + 1)
        for doc_id, text in sorted(texts.items())
    ]
    assert (
        collect_sorted_tuples(packed_df.groupBy("doc_id").sum("n_tokens"))
        == expected_token_counts
    )
