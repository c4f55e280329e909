"""Language identification by kernel ridge regression with a string kernel.

The kernel counts the distinct character n-grams, of all lengths up to `LONGEST_GRAM`, that two texts share,
normalised to 1 for identical texts: the blended-spectrum presence kernel (Ionescu, Popescu and Cahill, 2014). With
the Nystroem approximation, a text is compared only with a set of landmark passages. Languages are fitted one-vs-rest.
"""

import math
import sys
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, octet_length, substring, xxhash64

from fanpulse.llm.arrays import distinct
from fanpulse.llm.documents import (
    drop_null_doc_ids,
    join_lookup,
    materialize_lookup,
    texts,
)
from fanpulse.llm.tasks import Columns, map_batches, map_partitions
from fanpulse.operators.ranking import top_k_per_group
from fanpulse.scratch import materialize

UNDETERMINED = "und"
LONGEST_GRAM = 4
LANDMARK_CHARS = 1_000
# Presence matrices are multiplied in tiles of this many texts and n-grams.
TILE_TEXTS = 256
TILE_GRAMS = 4_096
# Each fitting task returns one matrix, with a row per landmark, to the driver.
FITTING_TASKS = 8


class StringKernel:
    """Computes the kernel between input texts and a fixed list of landmarks."""

    def __init__(self, landmarks: Sequence[str]):
        spectra = [ngram_spectrum(text) for text in landmarks]
        self._grams = distinct(np.concatenate(spectra))
        self._norms = np.sqrt([max(len(ngrams), 1) for ngrams in spectra])
        # Bit-packed presence matrix, with one bit per n-gram and landmark.
        self._presence = np.zeros(
            (len(self._grams), math.ceil(len(spectra) / 8)), np.uint8
        )
        for landmark_idx, ngrams in enumerate(spectra):
            self._presence[np.searchsorted(self._grams, ngrams), landmark_idx // 8] |= (
                0x80 >> landmark_idx % 8
            )

    def __call__(self, batch: Sequence[str]) -> np.ndarray:
        """Return the kernel matrix, with one row per text and one column per landmark."""
        return np.concatenate(
            [
                self._tile([ngram_spectrum(text) for text in chunk])
                for chunk in batched(batch, TILE_TEXTS)
            ]
        )

    def _tile(self, spectra: list[np.ndarray]) -> np.ndarray:
        ngrams = np.concatenate(spectra)
        sizes = [len(spectrum) for spectrum in spectra]
        vocab_idx = np.searchsorted(self._grams, ngrams)
        in_vocab = vocab_idx < len(self._grams)
        in_vocab[in_vocab] = self._grams[vocab_idx[in_vocab]] == ngrams[in_vocab]
        rows = np.repeat(np.arange(len(spectra)), sizes)[in_vocab]
        vocab_idx = vocab_idx[in_vocab]
        in_tile = np.bincount(vocab_idx, minlength=len(self._grams)) > 0
        text_presence = np.zeros((len(spectra), in_tile.sum()), bool)
        text_presence[rows, in_tile.cumsum()[vocab_idx] - 1] = True

        overlap = np.zeros((len(spectra), len(self._norms)))
        landmark_bits = self._presence[in_tile]
        for start in range(0, len(landmark_bits), TILE_GRAMS):
            landmark_presence = np.unpackbits(
                landmark_bits[start : start + TILE_GRAMS],
                axis=1,
                count=len(self._norms),
            )
            overlap += text_presence[:, start : start + TILE_GRAMS].astype(
                np.float32
            ) @ landmark_presence.astype(np.float32)
        return overlap / np.outer(np.sqrt(np.maximum(sizes, 1)), self._norms)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted classifier. `weights` has a row for each landmark and a column for each of the sorted `languages`."""

    languages: Sequence[str]
    kernel: StringKernel
    weights: np.ndarray


def ngram_spectrum(text: str) -> np.ndarray:
    """Return the sorted, distinct 32-bit n-gram hashes of a text, lowercased and with one space around each word."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    in_word = _build_word_char_mask().take(code_points)
    code_points = np.where(in_word, code_points, ord(" "))[
        in_word | np.append(True, in_word[:-1])
    ]
    ngrams = [code_points]
    for length in range(1, LONGEST_GRAM):
        ngrams.append(ngrams[-1][:-1] * 0x9E3779B1 + code_points[length:])
    return distinct(np.concatenate(ngrams))


def fit_language_model(
    docs: DataFrame,
    rows_per_language: int = 3_000,
    landmarks: int = 384,
    ridge: float = 0.01,
) -> LanguageModel:
    """Fit a model on the full texts of at most `rows_per_language` documents per non-null `lang`, sampled by hash.

    Texts with no letters are ignored. Landmarks are passages from the middle of sampled texts, selected round-robin
    across languages. With no training data, the model predicts `und` for every text.
    """
    labels = (
        drop_null_doc_ids(docs).select("doc_id", col("lang").cast("string")).dropna()
    )
    # Downsample by language size first, so that one task does not have to rank all rows of a dominant language.
    with_counts = join_lookup(
        labels,
        labels.groupBy("lang").count(),
        "lang",
        further_bytes=octet_length("lang"),
    )
    sample_key = xxhash64("doc_id") / 2.0**64 + 0.5
    candidates = with_counts.filter(
        sample_key * col("count") <= 1.1 * rows_per_language + 100
    )
    sampled_labels = top_k_per_group(
        candidates.drop("count"), ["lang"], [sample_key, "doc_id"], rows_per_language
    )
    sample = texts(docs, "string").join(
        materialize_lookup(sampled_labels, octet_length("lang")), "doc_id"
    )
    sample = materialize(sample.filter(col("text").rlike(r"\p{L}")).hint("rebalance"))
    start = greatest((F.length("text") - LANDMARK_CHARS) / 2, lit(1)).cast("int")
    passage = substring("text", start, LANDMARK_CHARS)
    passages = (
        sample.select("place", "lang", passage.alias("text"))
        .orderBy("place", "lang", "text")
        .take(landmarks)
    )
    if not passages:
        return LanguageModel([UNDETERMINED], StringKernel([""]), np.zeros((1, 1)))

    languages = sorted(row.lang for row in sample.select("lang").distinct().collect())
    kernel = StringKernel([row.text for row in passages])
    moments = _compute_moments(sample, kernel, languages)
    # In the landmarks' eigenbasis the problem reduces to ordinary ridge regression; duplicate landmarks drop out.
    eigvals, eigvecs = np.linalg.eigh(kernel([row.text for row in passages]))
    basis = eigvecs[:, eigvals > 1e-8] / np.sqrt(eigvals[eigvals > 1e-8])
    gram = basis.T @ moments[:, : len(passages)] @ basis
    targets = basis.T @ moments[:, len(passages) :]
    return LanguageModel(
        languages,
        kernel,
        basis @ np.linalg.solve(gram + ridge * np.eye(len(gram)), targets),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each document's `doc_id`, `lang_pred` and `score`, that language's regression output clipped to [0, 1].

    Predictions use only the full text. Ties resolve to the first language. A text that is null or has no letters is
    labelled `und`, with score 0.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict(docs: pa.RecordBatch) -> Columns:
        batch = docs["text"].to_pylist()
        fitted_model = broadcast_model.value
        scores = fitted_model.kernel(batch) @ fitted_model.weights
        has_letter = np.array([any(map(str.isalpha, text)) for text in batch])
        labels = np.where(
            has_letter,
            np.array(fitted_model.languages, object)[scores.argmax(axis=1)],
            UNDETERMINED,
        )
        return docs["doc_id"], labels, scores.max(axis=1).clip(0, 1) * has_letter

    return map_batches(
        texts(docs, "string"), predict, "doc_id long, lang_pred string, score double"
    )


def _compute_moments(
    sample: DataFrame, kernel: StringKernel, languages: Sequence[str]
) -> np.ndarray:
    """Return K'K and K'Y stacked horizontally, for the sample's kernel matrix K and one-hot language labels Y."""
    broadcast_kernel = sample.sparkSession.sparkContext.broadcast(kernel)

    def accumulate_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        total = None
        for batch in batches:
            features = broadcast_kernel.value(batch["text"].to_pylist())
            targets = [
                [lang == language for language in languages]
                for lang in batch["lang"].to_pylist()
            ]
            product = features.T @ np.hstack([features, targets])
            total = product if total is None else total + product
        if total is not None:
            yield [len(total)], [total.tobytes()]

    partial_sums = map_partitions(
        sample.select("text", "lang").repartition(FITTING_TASKS),
        accumulate_moments,
        "rows int, sums binary",
    )
    return sum(
        np.frombuffer(row.sums).reshape(row.rows, -1) for row in partial_sums.collect()
    )


@cache
def _build_word_char_mask() -> np.ndarray:
    """Build a mask, indexed by code point, that is true for letters and combining marks."""
    return np.array(
        [
            unicodedata.category(chr(code))[0] in "LM"
            for code in range(sys.maxunicode + 1)
        ]
    )
