"""Test the string kernel against a reference implementation and the language classifier on held-out texts."""

import math
import re

import pytest
from pyspark.sql.functions import lit

from fanpulse.llm import language_id
from fanpulse.llm.language_id import (
    LONGEST_GRAM,
    StringKernel,
    fit_language_model,
    identify_languages,
)
from fanpulse.llm.queries import document_languages, read_corpus_table
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_duplicate_rows
from tests.support import sample_dir, collect_sorted_tuples

TRAINING_SAMPLES = [
    ("en", "The weather is fine and the children are playing in the garden"),
    ("en", "Nothing is known about the things that they have brought"),
    ("de", "Das Wetter ist schön und die Kinder spielen im Garten"),
    ("de", "Über die Sachen, die sie mitgebracht haben, ist nichts bekannt"),
    ("ru", "Погода хорошая, и дети играют в саду"),
    (None, "unlabelled"),
    ("xx", "1234"),
    ("xx", None),
]


def test_kernel_matches_normalised_ngram_overlap(monkeypatch):
    monkeypatch.setattr(language_id, "TILE_GRAMS", 50)
    monkeypatch.setattr(language_id, "TILE_TEXTS", 2)

    def get_ngrams(text):
        normalised = re.sub(r"[\W\d_]+", " ", f" {text.lower()} ")
        return {
            normalised[i : i + n]
            for n in range(1, LONGEST_GRAM + 1)
            for i in range(len(normalised) - n + 1)
        }

    texts = [text or "" for _, text in TRAINING_SAMPLES]
    expected = [
        len(get_ngrams(a) & get_ngrams(b))
        / math.sqrt(len(get_ngrams(a)) * len(get_ngrams(b)))
        for a in texts
        for b in texts[1:5]
    ]
    assert StringKernel(texts[1:5])(texts).ravel().tolist() == pytest.approx(expected)


def test_classifies_edge_cases_and_long_text_without_truncation(spark, as_if_large):
    train_df = spark.createDataFrame(
        [(doc_id, *row) for doc_id, row in enumerate(TRAINING_SAMPLES)],
        "doc_id long, lang string, text string",
    )
    model = fit_language_model(with_duplicate_rows(train_df, "doc_id = 0"))
    assert model.languages == ["de", "en", "ru"]

    texts = [
        "they are in the garden",
        "die Kinder sind nicht im Garten",
        "1 " * 99_000 + "дети в саду",
        *EDGE_CASE_TEXTS,
    ]
    rows = collect_sorted_tuples(identify_languages(documents(spark, texts), model))
    assert [lang for _, lang, _ in rows[:3]] == ["en", "de", "ru"]
    for text, (_, lang, score) in zip(texts, rows, strict=True):
        if re.search(r"[^\W\d]", text or ""):
            assert lang in model.languages and 0 <= score <= 1
        else:
            assert (lang, score) == ("und", 0)


def test_language_is_undetermined_without_training_labels(spark):
    docs = documents(spark, ["words"]).withColumn("lang", lit(None))
    assert collect_sorted_tuples(
        identify_languages(docs, fit_language_model(docs))
    ) == [(0, "und", 0)]


def test_accuracy_on_held_out_documents(spark):
    data_dir = sample_dir("sf0.01")
    held_out_df = document_languages(spark, data_dir).filter("held_out")
    pairs = collect_sorted_tuples(
        held_out_df.join(read_corpus_table(spark, data_dir, "documents"), "doc_id"),
        "lang",
        "lang_pred",
    )
    assert sum(lang == predicted for lang, predicted in pairs) > 0.99 * len(pairs) > 300
