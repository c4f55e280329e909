"""Test rule-based toxicity scoring and training on labels. All insults and threats are synthetic test data."""

import random

from pyspark.sql.functions import col

from fanpulse.llm.queries import read_corpus_table, toxicity_scores
from fanpulse.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_words,
    has_shuffle_or_broadcast,
    with_duplicate_rows,
)
from tests.support import sample_dir, collect_sorted_tuples

TOXIC = [
    "You are an idiot.",
    "I will kill you!",
    "It is not fair. You moron!",
    "I am not sure but you are stupid",
    'The "expert" is an idiot',
    "Je vais te tuer",
]
HARMLESS = [
    "You are not an idiot.",
    "I will never hurt you.",
    "Frost can kill the seedlings.",
    "She said that he was an idiot.",
    'The word "moron" has an ugly history.',
    "Thank you.",
]


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


def test_toxicity_depends_on_clause_context(spark):
    docs = documents(spark, TOXIC + HARMLESS)
    assert collect_sorted_tuples(
        drop_toxic(docs, ToxicityModel())
    ) == collect_sorted_tuples(docs.filter(col("text").isin(HARMLESS)))


def test_rule_weights_combine_multiplicatively(spark):
    clauses = [
        "idiot",
        "idiot you",
        "stupid idiot",
        "not idiot",
        "said you will kill",
        "idiot. fine. idiot. moron",
    ]
    scored_df = score_toxicity(documents(spark, clauses), ToxicityModel())
    assert [
        round(weight, 9)
        for _, weight in collect_sorted_tuples(scored_df, "doc_id", "clause_weight")
    ] == [1, 2, 2.25, 0.1, 0.6, 2]


def test_edge_cases_score_low_and_long_text_is_not_truncated(spark):
    docs = with_duplicate_rows(
        documents(spark, [*EDGE_CASE_TEXTS, "Fine. " * 50_000 + "You moron"]),
        "doc_id = 0",
    )
    *edge_case_rows, long_text_row = collect_sorted_tuples(
        score_toxicity(docs, ToxicityModel()), "doc_id", "score", "worst_clause"
    )
    assert len(edge_case_rows) == len(EDGE_CASE_TEXTS) + 1
    assert {row[1:] for row in edge_case_rows} == {
        (edge_case_rows[0][1], None)
    } and 0 < edge_case_rows[0][1] < long_text_row[1]
    assert long_text_row[2] == "you moron"


def test_learns_new_insults_without_overfitting_to_duplicate_texts(spark, as_if_large):
    rng = random.Random(0)
    word_lists = [
        generate_random_words(rng, 60, vocabulary=200) + ["zorgle"] * (doc_id < 20)
        for doc_id in range(200)
    ]
    texts = [" ".join(words) for words in word_lists] + [
        "a bystander saw the zorgle"
    ] * 30
    label_rows = [(doc_id, int("zorgle" in text)) for doc_id, text in enumerate(texts)]
    model = fit_toxicity(
        documents(spark, [*texts, None]),
        labels(spark, [*label_rows, (230, 1), (999, 1), (5, None)]),
    )
    assert list(model.insults) == ["zorgle"]
    unseen_df = documents(spark, ["what a zorgle", "what a bystander", ""])
    assert collect_sorted_tuples(drop_toxic(unseen_df, model), "doc_id") == [(1,), (2,)]


def test_fit_on_single_class_returns_default_model(spark):
    assert (
        fit_toxicity(documents(spark, ["a", "b"]), labels(spark, [(0, 1), (1, 1)]))
        == ToxicityModel()
    )


def test_precision_and_recall_on_held_out_documents(spark):
    data_dir = sample_dir("sf0.1")
    held_out_df = toxicity_scores(spark, data_dir).filter("held_out")
    labelled_df = held_out_df.join(
        read_corpus_table(spark, data_dir, "labels"), "doc_id"
    )
    outcomes = collect_sorted_tuples(labelled_df, "toxic", "predicted")
    true_positives, false_negatives, false_positives = map(
        outcomes.count, [(1, 1), (1, 0), (0, 1)]
    )
    # Six of the 97 texts labelled toxic are so garbled that they no longer contain an insult.
    assert (
        true_positives > 9 * false_negatives and true_positives > 19 * false_positives
    )


def test_filters_rows_independently_without_shuffle_or_broadcast(spark):
    docs = documents(spark, ["You moron", "Thank you", None]).withColumn(
        "doc_id", col("doc_id") * 0
    )
    filtered_df = drop_toxic(docs, ToxicityModel())
    assert (
        set(collect_sorted_tuples(filtered_df, "text")) == {("Thank you",), (None,)}
        and filtered_df.columns == docs.columns
    )
    assert not has_shuffle_or_broadcast(filtered_df)
