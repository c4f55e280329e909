"""Toxicity scoring based on clauses matched by the abuse grammar.

Labels are used to learn additional insult words and stems, and to calibrate the weight of a text's matched clauses
into a probability. Scoring uses only the document text.
"""

import math
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    concat,
    count,
    count_if,
    exp,
    explode,
    get,
    left,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    when,
    xxhash64,
)

from fanpulse.llm.abuse_grammar import SEED_WORDS, Grammar, Symbol
from fanpulse.llm.documents import (
    drop_null_doc_ids,
    materialize_lookup,
    texts,
    sanitize_text,
)
from fanpulse.llm.tasks import Columns, map_partitions, prepare_session
from fanpulse.scratch import materialize, materialize_with_metrics

# Matches words, clause terminators and quotation marks. A straight quote after whitespace is an opening quote.
TOKEN_PATTERN = re.compile(r"""\w+(?:'\w+)*|[.!?;\n]| "|["“”„«»]""")
PUNCTUATION_BY_SYMBOL = {
    Symbol.CLAUSE_END: list(".!?;\n"),
    Symbol.OPEN_QUOTE: [' "', *"“„«"],
    Symbol.CLOSE_QUOTE: list('"”»'),
}
STEM_LENGTHS = (7, 6, 5, 4)
# Prior probability that a word is an insult.
INSULT_PRIOR = 0.001
# Assumed ratio of an insult's frequency in toxic texts to its frequency in non-toxic texts.
INSULT_ENRICHMENT = 100
COEFFICIENT_PRIOR_STRENGTH = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity model parameters. The defaults use the grammar with only its seed words."""

    # Probability that each word or stem is an insult. Stems end in "*".
    insults: Mapping[str, float] = field(default_factory=dict)
    # Logistic regression coefficients: intercept, total weight of matched clauses, and their density.
    coefficients: tuple[float, float, float] = (-4.0, 2.0, 1.0)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, training_rows: int = 12_000
) -> ToxicityModel:
    """Fit a model on at most `training_rows` rows of `labels` (`doc_id`, and `toxic` as 0 or 1), sampled by hash.

    Null labels are skipped. If the sample does not contain both classes, return the default seed-word model.
    """
    valid_labels = labels.select("doc_id", col("toxic").cast("boolean")).dropna()
    sampled_labels = valid_labels.orderBy(xxhash64("doc_id"), "toxic").limit(
        training_rows
    )
    sample = materialize(
        texts(docs, "string")
        .join(materialize_lookup(sampled_labels), "doc_id")
        .hint("rebalance")
    )
    if sample.select("toxic").distinct().count() < 2:
        return ToxicityModel()
    insults = dict(_learn_insults(sample).collect())
    scored = score_toxicity(sample, ToxicityModel(insults)).join(
        sample.select("doc_id", "toxic").distinct(), "doc_id"
    )
    weights, word_counts, targets = np.array(
        sorted(scored.select("clause_weight", "n_words", "toxic").collect()), float
    ).T
    return ToxicityModel(
        insults, _calibrate(_build_features(weights, word_counts), targets)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each document's `doc_id`, toxicity `score` from 0 to 1, and supporting evidence.

    `n_clauses` counts distinct matched clauses in the full text, `clause_weight` is their total weight, and
    `worst_clause` is the highest-weighted one, lowercased. Texts with no matches, including null and empty texts,
    all get the same low score.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        matcher = _ClauseMatcher(broadcast_model.value)
        for batch in batches:
            yield batch["doc_id"], *matcher.judge(batch["text"])

    schema = "doc_id long, score double, n_words long, n_clauses long, clause_weight double, worst_clause string"
    return map_partitions(texts(docs, "string"), score_batches, schema)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the documents that score below `threshold`, preserving all columns.

    Each row is scored on its own text as it is read, so no text is shuffled regardless of how many rows are dropped.
    """
    prepare_session(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("double")
    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = _ClauseMatcher(broadcast_model.value)
        for batch in batches:
            yield pa.array(matcher.judge(batch)[0])

    return drop_null_doc_ids(docs).filter(score_batches(sanitize_text()) < threshold)


class _ClauseMatcher:
    """Maps tokens to symbols and runs the grammar on each clause that contains an insult or violence term."""

    def __init__(self, model: ToxicityModel):
        self._grammar = Grammar()
        self._coefficients = model.coefficients
        self._lexicon = {
            entry: (Symbol.INSULT, weight) for entry, weight in model.insults.items()
        }
        self._lexicon |= {
            word: (symbol, 1.0)
            for symbol, words in SEED_WORDS.items()
            for word in words.split()
        }
        self._lexicon |= {
            mark: (symbol, 1.0)
            for symbol, marks in PUNCTUATION_BY_SYMBOL.items()
            for mark in marks
        }
        self._symbol = lru_cache(maxsize=1 << 17)(
            lambda token: int(self._entry(token)[0])
        )
        self._possible_hit = re.compile(b"[%c%c]" % (Symbol.INSULT, Symbol.VIOLENCE))

    def judge(self, batch: pa.Array) -> Columns:
        """Return each text's score, word count, matched clause count, total weight and highest-weighted clause."""
        word_counts, clause_counts, weights, worst_clauses = zip(
            *map(self._evidence, batch.to_pylist())
        )
        scores = _sigmoid(
            _build_features(np.array(weights), np.array(word_counts))
            @ self._coefficients
        )
        return scores, word_counts, clause_counts, weights, worst_clauses

    def _evidence(self, text: str) -> tuple[int, int, float, str | None]:
        tokens = TOKEN_PATTERN.findall(
            f" {text.lower()}".replace("’", "'").replace('\n"', '\n "')
        )
        symbols = bytes(map(self._symbol, tokens)) + bytes([Symbol.CLAUSE_END])
        clause_weights, end = {}, 0
        while match := self._possible_hit.search(symbols, end):
            start = symbols.rfind(Symbol.CLAUSE_END, 0, match.start()) + 1
            end = symbols.find(Symbol.CLAUSE_END, match.end())
            clause_weights[" ".join(tokens[start:end])] = self._grammar.score(
                map(self._entry, tokens[start:end])
            )
        word_count = len(symbols) - sum(map(symbols.count, PUNCTUATION_BY_SYMBOL))
        return (
            word_count,
            len(clause_weights),
            math.fsum(clause_weights.values()),
            max(clause_weights, key=clause_weights.get, default=None),
        )

    def _entry(self, token: str) -> tuple[Symbol, float]:
        if entry := self._lexicon.get(token):
            return entry
        for length in STEM_LENGTHS:
            if entry := self._lexicon.get(token[:length] + "*"):
                return entry
        return Symbol.WORD, 1.0


def _learn_insults(sample: DataFrame) -> DataFrame:
    """Return the words and stems whose insult probability exceeds 0.5, along with that probability.

    Occurrences of a word are deduplicated per label by the two preceding words, so that copies of a toxic text or
    line do not inflate the insult probability of all its rare words.
    """
    words = regexp_extract_all(
        lower("text"), lit(r"[\p{L}\p{N}_]+(?:'[\p{L}\p{N}_]+)*"), 0
    )
    occurrences = sample.select("toxic", words.alias("words")).select(
        "*", posexplode("words").alias("at", "word")
    )
    context_hash = F.hash(get("words", col("at") - 1), get("words", col("at") - 2))
    contexts_by_word = (
        occurrences.select("word", "toxic", context_hash).distinct().groupBy("word")
    )
    counts, totals = materialize_with_metrics(
        contexts_by_word.agg(
            count_if("toxic").alias("in_toxic"),
            count_if(~col("toxic")).alias("in_clean"),
        ),
        toxic=F.sum("in_toxic"),
        clean=F.sum("in_clean"),
    )
    stems = (
        when(F.length("word") >= n, concat(left("word", lit(n)), lit("*")))
        for n in STEM_LENGTHS
    )
    entries = counts.withColumn("entry", explode(array("word", *stems))).filter(
        "entry is not null"
    )

    # Each occurrence adds its log-likelihood ratio to the insult log odds: positive in toxic texts, negative otherwise.
    toxic_fraction = (1 + (totals["toxic"] or 0)) / (
        2 + (totals["toxic"] or 0) + (totals["clean"] or 0)
    )
    log_normalizer = math.log(toxic_fraction * INSULT_ENRICHMENT + 1 - toxic_fraction)
    log_likelihood_ratio = (
        F.sum("in_toxic") * (math.log(INSULT_ENRICHMENT) - log_normalizer)
        - F.sum("in_clean") * log_normalizer
    )
    log_odds = (log_likelihood_ratio + math.log(INSULT_PRIOR)).alias("log_odds")
    scored_entries = entries.groupBy("entry").agg(log_odds, count("*").alias("n"))
    likely_insults = scored_entries.filter(
        (col("log_odds") > 0) & (~col("entry").endswith("*") | (col("n") > 2))
    )
    return likely_insults.select("entry", 1 / (1 + exp(-col("log_odds"))))


def _build_features(weights: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [
            np.ones(len(word_counts)),
            np.log1p(weights),
            np.log1p(100 * weights / np.maximum(word_counts, 1)),
        ]
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _calibrate(features: np.ndarray, targets: np.ndarray) -> tuple[float, ...]:
    """Fit a logistic regression with damped Newton steps, L2-regularized toward the default model's coefficients."""
    prior = coefficients = np.array(ToxicityModel().coefficients)
    for _ in range(200):
        predicted = _sigmoid(features @ coefficients)
        gradient = features.T @ (predicted - targets) + COEFFICIENT_PRIOR_STRENGTH * (
            coefficients - prior
        )
        hessian = features.T * (
            predicted * (1 - predicted)
        ) @ features + COEFFICIENT_PRIOR_STRENGTH * np.eye(3)
        step = np.linalg.solve(hessian, gradient)
        coefficients = coefficients - step / max(1.0, 2 * np.linalg.norm(step))
        if np.linalg.norm(step) < 1e-9:
            break
    return tuple(coefficients.tolist())
