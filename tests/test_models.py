"""Tests for model quality on held-out data, data leakage and edge-case input."""

import random
from collections import Counter, defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, pmod, reverse, when, xxhash64

from fanpulse.models import bots, outcomes, popularity, rumours, sentiment, topics
from fanpulse.operators.football import is_group_game
from fanpulse.queries import models as queries
from fanpulse.queries.retweets import RETWEET_CASCADES_SQL
from fanpulse.queries.sql import STORED_CTE
from fanpulse.sources.datasets import read_tables, read_tweets
from tests.support import (
    at,
    make_dataframe,
    collect_records,
    run_sql,
    sample_dir,
    stored,
    collect_sorted_tuples,
)


def exact(sql: str, data_dir: str | None = None) -> pd.DataFrame:
    return run_sql(
        data_dir or sample_dir("sf0.1"), f"WITH {STORED_CTE} {sql}"
    ).to_pandas()


def exact_rows(sql: str, data_dir: str) -> list[tuple]:
    return sorted(exact(sql, data_dir).itertuples(index=False, name=None))


def area(scores: pd.Series, labels: pd.Series) -> float:
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    return (scores.rank()[labels].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )


def assert_same_scores(left, right) -> None:
    left_rows = collect_sorted_tuples(left.predictions)
    right_rows = collect_sorted_tuples(right.predictions)
    assert len({row[-1] for row in left_rows}) > 1
    assert [row[:-1] for row in left_rows] == [row[:-1] for row in right_rows]
    assert [row[-1] for row in left_rows] == pytest.approx(
        [row[-1] for row in right_rows], abs=1e-9
    )


def test_sentiment_beats_majority_baseline_and_aggregates_by_city(spark):
    tweets, labels, cities = read_tables(
        spark, sample_dir("sf0.1"), "stored_tweets", "sentiment_labels", "host_cities"
    )
    scored = sentiment.predict_tweet_sentiment(tweets, labels)
    ground_truth = exact(
        """
        SELECT tweet_id, lang, text, sentiment, fold, if(is_retweet_id IS NULL, city, NULL) AS city
        FROM tweets LEFT JOIN sentiment_labels USING (tweet_id)
        LEFT JOIN host_cities ON lower(trim(split_part(user_location, ',', 1), ' ')) = lower(city)"""
    )
    joined = ground_truth.merge(
        scored.predictions.toArrow().to_pandas(),
        on=["tweet_id", "lang"],
        validate="1:1",
    )
    assert len(joined) == len(ground_truth)
    assert joined.groupby(["text", "lang"]).predicted.nunique().max() == 1

    train = joined[joined.fold == "train"]
    test = joined[joined.fold == "test"]
    assert scored.quality == pytest.approx((test.predicted == test.sentiment).mean())
    assert scored.quality > (test.sentiment == train.sentiment.mode()[0]).mean() + 0.15

    polarity = {"negative": -1, "neutral": 0, "positive": 1}
    for city in collect_records(
        sentiment.host_city_sentiment(tweets, labels, cities).predictions
    ):
        city_tweets = joined[joined.city == city["city"]]
        assert Counter({label: city[label] for label in polarity}) == Counter(
            city_tweets.predicted
        )
        assert city["mood"] == pytest.approx(city_tweets.predicted.map(polarity).mean())
        if city_tweets.sentiment.count() >= 200:
            assert abs(city["mood"] - city_tweets.sentiment.map(polarity).mean()) < 0.2


def test_sentiment_ignores_test_labels(spark):
    tweets, labels = read_tables(
        spark, sample_dir("sf0.01"), "stored_tweets", "sentiment_labels"
    )
    corrupted_labels = labels.withColumn(
        "sentiment",
        when(labels.fold == "train", labels.sentiment).otherwise("negative"),
    )
    expected, actual = (
        collect_sorted_tuples(
            sentiment.predict_tweet_sentiment(tweets, labels_df).predictions
        )
        for labels_df in (labels, corrupted_labels)
    )
    assert expected == actual


@pytest.mark.parametrize(
    ("taught", "expected"),
    [
        ({}, ["neutral", "neutral"]),
        ({"awful": "negative", "great": "ecstatic"}, ["negative", "negative"]),
        ({"awful": "negative", "great": "positive"}, ["negative", "positive"]),
    ],
)
def test_sentiment_with_missing_classes(spark, taught, expected):
    rows = [
        {"tweet_id": f"{text} {n}", "text": text}
        for text in ("awful", "great")
        for n in range(12)
    ]
    labels = [
        {**row, "sentiment": taught[row["text"]], "fold": "train"}
        for row in rows
        if taught
    ]
    scored = sentiment.predict_tweet_sentiment(
        stored(spark, *rows), make_dataframe(spark, "sentiment_labels", labels)
    )
    predictions = dict(
        collect_sorted_tuples(scored.predictions, "tweet_id", "predicted")
    )
    assert [predictions["awful 0"], predictions["great 0"]] == expected
    assert scored.quality is None


def test_sentiment_keeps_all_predictive_words_in_large_vocabulary(spark):
    # Synthetic texts with 30,000 words, each more predictive than the two keywords used at inference.
    keywords = {"negative": "awful", "positive": "great"}
    predictive_text = {
        label: " ".join(f"{word}{k}" for k in range(15_000))
        for label, word in keywords.items()
    }
    rows = [
        {
            "tweet_id": f"{label} {n}",
            "sentiment": label,
            "text": f"{word} " * (n < 6) + predictive_text[label],
        }
        for label, word in keywords.items()
        for n in range(8)
    ]
    labels = make_dataframe(
        spark, "sentiment_labels", [{**row, "fold": "train"} for row in rows]
    )
    predict, _ = sentiment.train_sentiment(stored(spark, *rows), labels)
    test_tweets = stored(
        spark, *({"tweet_id": label, "text": word} for label, word in keywords.items())
    )
    assert collect_sorted_tuples(predict(test_tweets), "tweet_id", "predicted") == [
        (label, label) for label in keywords
    ]


def test_bot_scores_meet_auc_threshold_on_test_fold(spark):
    scored = bots.score_bots(
        *read_tables(spark, sample_dir("sf0.1"), "stored_tweets", "account_labels")
    )
    test = (
        scored.predictions.toArrow()
        .to_pandas()
        .merge(exact("FROM account_labels WHERE fold = 'test'"))
    )
    assert scored.quality == pytest.approx(area(test.bot_score, test.is_bot))
    assert scored.quality > 0.78


def test_bot_scores_ignore_test_labels_and_handle_spelling(spark, as_if_large):
    tweets, labels = read_tables(
        spark, sample_dir("sf0.01"), "stored_tweets", "account_labels"
    )
    corrupted_labels = labels.withColumn(
        "is_bot", labels.is_bot == (labels.fold == "train")
    )

    def reverse_handles(df):
        return df.withColumn("user_handle", reverse("user_handle"))

    perturbed = bots.score_bots(
        reverse_handles(tweets), reverse_handles(corrupted_labels)
    )
    assert_same_scores(
        bots.score_bots(tweets, labels),
        perturbed._replace(predictions=reverse_handles(perturbed.predictions)),
    )


def test_bot_scores_are_constant_with_single_class_labels(spark, odd_dir):
    tweets, labels = read_tables(spark, odd_dir, "stored_tweets", "account_labels")
    assert (
        len(
            set(
                collect_sorted_tuples(
                    bots.score_bots(tweets, labels.where("is_bot")).predictions,
                    "bot_score",
                )
            )
        )
        == 1
    )


def test_popularity_is_predicted_for_last_seven_days(spark):
    scored = popularity.predict_retweet_popularity(
        read_tweets(spark, sample_dir("sf0.1"))
    )
    recent_tweets = exact("""
        SELECT tweet_id, date_only, retweet_count FROM tweets WHERE is_retweet_id IS NULL AND date_only IS NOT NULL
        QUALIFY dense_rank() OVER (ORDER BY date_only DESC) <= 7""")
    predictions = scored.predictions.toArrow().to_pandas()
    assert (
        len(predictions) == len(recent_tweets) == len(predictions.merge(recent_tweets))
    )
    labelled = predictions.merge(recent_tweets).dropna()
    assert scored.quality == pytest.approx(
        area(labelled.chance, labelled.retweet_count >= 10)
    )
    assert scored.quality > 0.78


def test_popularity_does_not_leak_future_engagement(spark):
    tweets = read_tweets(spark, sample_dir("sf0.001"))
    is_train = col("date_only") < "2025-06-28"
    masked = tweets.withColumns(
        {
            name: when(is_train, col(name))
            for name in ("retweet_count", "favorite_count")
        }
    )
    masked = masked.where(col("is_retweet_id").isNull())
    assert_same_scores(
        popularity.predict_retweet_popularity(tweets),
        popularity.predict_retweet_popularity(masked),
    )


def test_match_predictions_meet_auc_threshold_on_knockout_matches(spark):
    scored = outcomes.predict_match_outcomes(
        *read_tables(spark, sample_dir("sf0.1"), "match_results", "countries")
    )
    ground_truth = exact("""
        SELECT match_date, home, away, home_goals > away_goals AS won FROM match_results
        WHERE coalesce(stage, '') NOT LIKE 'Group%' AND won IS NOT NULL""")
    joined = ground_truth.merge(
        scored.predictions.toArrow().to_pandas(), validate="m:1"
    )
    assert len(joined) == len(ground_truth)
    assert scored.quality == pytest.approx(area(joined.home_win_chance, joined.won))
    assert scored.quality > 0.63


def test_match_predictions_ignore_knockout_scores_and_tournament_progress(
    spark, as_if_large
):
    matches, countries = read_tables(
        spark, sample_dir("sf0.001"), "match_results", "countries"
    )
    masked = matches.withColumn(
        "home_goals", when(is_group_game(), matches.home_goals).otherwise(9)
    )
    rankings = countries.select("country", "world_ranking", "tournament_ranking")
    assert_same_scores(
        outcomes.predict_match_outcomes(matches, countries),
        outcomes.predict_match_outcomes(masked, rankings),
    )


SCORED_ROWS_SQL = {
    queries.bot_classifier: "SELECT user_handle, count(*) FROM stored WHERE user_handle IS NOT NULL GROUP BY ALL",
    queries.retweet_prediction: """
        SELECT tweet_id, date_only FROM tweets WHERE is_retweet_id IS NULL AND date_only IS NOT NULL
        QUALIFY dense_rank() OVER (ORDER BY date_only DESC) <= 7""",
    queries.match_outcome_model: """
        SELECT DISTINCT match_date, home, away FROM match_results WHERE coalesce(stage, '') NOT LIKE 'Group%'""",
}


@pytest.mark.parametrize("query", SCORED_ROWS_SQL)
def test_all_edge_case_rows_get_a_probability(spark, odd_dir, query):
    rows = collect_sorted_tuples(query(spark, odd_dir))
    assert [row[:-1] for row in rows] == exact_rows(SCORED_ROWS_SQL[query], odd_dir)
    assert all(0 <= row[-1] <= 1 for row in rows)


def test_all_edge_case_rows_get_a_sentiment(spark, as_if_large, odd_dir):
    rows = collect_sorted_tuples(queries.tweet_sentiment(spark, odd_dir))
    assert [row[:-1] for row in rows] == exact_rows(
        "SELECT tweet_id, lang FROM tweets", odd_dir
    )
    assert {row[-1] for row in rows} <= set(sentiment.SENTIMENTS)

    cities = collect_sorted_tuples(queries.host_city_sentiment(spark, odd_dir))
    originals_by_city_sql = """
        SELECT city, count(tweet_id) FROM host_cities LEFT JOIN tweets
        ON is_retweet_id IS NULL AND lower(trim(split_part(user_location, ',', 1), ' ')) = lower(city) GROUP BY city"""
    assert [row[:2] for row in cities] == exact_rows(originals_by_city_sql, odd_dir)
    for _, tweet_count, negative, neutral, positive, mean_polarity in cities:
        assert negative + neutral + positive == tweet_count
        assert mean_polarity == (
            (positive - negative) / tweet_count if tweet_count else None
        )


def test_all_edge_case_rows_get_a_topic(spark, as_if_large, odd_dir):
    daily_topics = topics.tweet_topics(read_tweets(spark, odd_dir), max_word_share=0.5)
    daily_counts_sql = "SELECT lang, date_only, count(*) FROM tweets WHERE date_only IS NOT NULL GROUP BY ALL"
    assert collect_sorted_tuples(
        daily_topics.groupBy("lang", "date_only").sum("tweets")
    ) == exact_rows(daily_counts_sql, odd_dir)


def test_edge_case_claims_include_full_retweet_cascades(spark, as_if_large, odd_dir):
    claims = rumours.detect_rumours(
        *read_tables(spark, odd_dir, "stored_tweets", "rumour_labels"), 1
    ).predictions
    cascade_stats_sql = f"SELECT root_id, count(*), max(depth) FROM ({RETWEET_CASCADES_SQL}) WHERE root_stored GROUP BY root_id"
    assert (
        collect_sorted_tuples(claims, "tweet_id", "retweets", "max_depth")
        == exact_rows(cascade_stats_sql, odd_dir)
        != []
    )
    assert all(
        0 <= score <= 1 for (score,) in collect_sorted_tuples(claims, "rumour_score")
    )


@pytest.mark.parametrize(
    "query",
    [
        *SCORED_ROWS_SQL,
        queries.tweet_sentiment,
        queries.tweet_topics,
        queries.rumour_detection,
    ],
)
def test_empty_tables_give_no_predictions(spark, empty_dir, query):
    assert query(spark, empty_dir).count() == 0


def test_topic_model_recovers_synthetic_topics(spark):
    # Synthetic tweets: one topic per day, with a distinct vocabulary for each topic and language.
    rng = random.Random(2)
    true_topics = ["tickets", "weather", "referee"]
    rows = [
        {
            "lang": lang,
            "created_ts": at(day * 86_400),
            "text": "match "
            + " ".join(f"{true_topic}_{lang}_{n}" for n in rng.sample(range(12), 5)),
        }
        for lang in ("en", "fr")
        for day, true_topic in enumerate(true_topics)
        for _ in range(80)
    ]
    edge_cases = [
        {"text": ""},
        {"text": "#only https://z.example/a"},
        {**rows[0], "created_ts": None},
        {"tweet_id": None},
    ]
    daily_topics = collect_records(
        topics.tweet_topics(
            stored(spark, *rows, *edge_cases), topic_count=5, max_word_share=0.5
        )
    )

    tweet_counts = Counter()
    pct_totals = defaultdict(float)
    for row in daily_topics:
        true_topic = true_topics[int(row["date_only"][-2:]) - 2]
        assert all(
            word.startswith(f"{true_topic}_{row['lang']}")
            for word in row["typical_words"]
        )
        tweet_counts[row["topic"] == topics.NO_TOPIC, len(row["typical_words"])] += row[
            "tweets"
        ]
        pct_totals[row["lang"], row["date_only"]] += row["pct"]
    assert tweet_counts == {(False, topics.TYPICAL_WORDS): len(rows), (True, 0): 2}
    assert list(pct_totals.values()) == pytest.approx([100] * 6)


def test_topic_purity_with_overlapping_vocabularies_and_rare_words(spark):
    # Synthetic tweets: 2,100 filler words are each more frequent than any topic word. Each day has one topic,
    # which shares a third of its vocabulary with the next.
    rng = random.Random(3)

    def sample_text(prefix, word_ids, count):
        return " ".join(f"{prefix}{word_id}" for word_id in rng.sample(word_ids, count))

    rows = [
        {"created_ts": at(-86_400), "text": sample_text("filler", range(2_100), 300)}
        for _ in range(400)
    ]
    for day in range(3):
        topic_word_ids = range(40 * day, 40 * day + 60)
        rows += [
            {
                "created_ts": at(day * 86_400),
                "text": sample_text("word", topic_word_ids, 10),
            }
            for _ in range(100)
        ]
    daily_counts_by_topic = defaultdict(list)
    for topic, tweet_count in collect_sorted_tuples(
        topics.tweet_topics(stored(spark, *rows), max_word_share=0.5), "topic", "tweets"
    ):
        daily_counts_by_topic[topic].append(tweet_count)
    assert topics.NO_TOPIC not in daily_counts_by_topic
    assert sum(map(max, daily_counts_by_topic.values())) > 0.95 * len(rows)


def test_topic_model_shuffle_per_iteration_does_not_grow_with_corpus_size(
    spark, as_if_large, shuffles_of
):
    # Synthetic tweets, all sampled from the same 30-word vocabulary.
    rng = random.Random(4)
    vocabulary = [f"word{i}" for i in range(30)]

    def measure_max_iteration_shuffle(tweet_count):
        tweets = stored(
            spark,
            *(
                {"text": " ".join(rng.sample(vocabulary, 8))}
                for _ in range(tweet_count)
            ),
        )
        shuffle_bytes = shuffles_of(
            topics.tweet_topics, tweets, topic_count=3, tolerance=1, max_word_share=0.5
        )
        return max(
            size for path, size in shuffle_bytes.items() if "/generation-" in path
        )

    assert (
        0
        < measure_max_iteration_shuffle(10_000)
        < 1.5 * measure_max_iteration_shuffle(1_000)
    )


def test_topics_do_not_depend_on_block_size(spark, monkeypatch):
    # Synthetic tweets of fewer than 20 words from a skewed vocabulary: low word IDs are frequent, high ones rare.
    rng = random.Random(5)
    texts = (
        " ".join(f"word{int(500 ** rng.random())}" for _ in range(rng.randrange(20)))
        for _ in range(600)
    )
    tweets = stored(
        spark, *({"lang": rng.choice(["en", "fr"]), "text": text} for text in texts)
    )
    expected = collect_sorted_tuples(
        topics.tweet_topics(tweets, topic_count=3, tolerance=1)
    )
    monkeypatch.setattr(topics, "WORDS_PER_BLOCK", 300)
    assert (
        collect_sorted_tuples(topics.tweet_topics(tweets, topic_count=3, tolerance=1))
        == expected
    )


def test_rumour_detection_meets_auc_precision_and_recall_thresholds_on_test_fold(spark):
    scored = rumours.detect_rumours(
        *read_tables(spark, sample_dir("sf0.1"), "stored_tweets", "rumour_labels")
    )
    test = (
        scored.predictions.toArrow()
        .to_pandas()
        .merge(exact("FROM rumour_labels WHERE fold = 'test'"))
    )
    assert scored.quality == pytest.approx(area(test.rumour_score, test.is_rumour))
    assert scored.quality > 0.75
    assert test[test.is_likely_rumour].is_rumour.mean() > 0.6
    assert test[test.is_rumour].is_likely_rumour.mean() > 0.4


def test_rumour_detection_learns_injected_token_and_ignores_test_labels(spark):
    # Inject a synthetic token, without punctuation, into a fifth of the sample's claims. Test labels are inverted.
    tweets = read_tweets(spark, sample_dir("sf0.1"))
    has_token = pmod(F.hash("tweet_id"), 5) == 0
    is_test = pmod(xxhash64("tweet_id"), 4) == 0
    marked_tweets = tweets.withColumn(
        "text", concat(when(has_token, "psst ").otherwise(""), "text")
    )
    labels = tweets.select(
        "tweet_id", has_token != is_test, when(is_test, "test").otherwise("train")
    ).distinct()
    claims = rumours.detect_rumours(
        marked_tweets, labels.toDF("tweet_id", "is_rumour", "fold")
    ).predictions.where(is_test)
    confusion_matrix = Counter(
        collect_sorted_tuples(claims.select(has_token, "is_likely_rumour"))
    )
    assert confusion_matrix[True, True] > 10 * (
        confusion_matrix[True, False] + confusion_matrix[False, True]
    )


def test_rumour_detection_flags_nothing_without_positive_labels(spark):
    tweets, labels = read_tables(
        spark, sample_dir("sf0.001"), "stored_tweets", "rumour_labels"
    )
    claims = rumours.detect_rumours(tweets, labels.where("not is_rumour")).predictions
    assert set(collect_sorted_tuples(claims, "is_likely_rumour")) == {(False,)}
