"""Tokenize UTF-8 text, hash words and n-grams, and remove word spans."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from fanpulse.llm.arrays import read_uint64_prefixes, offsets, concat_ranges, mix64
from fanpulse.llm.documents import sanitize_text

WHITESPACE_BYTES = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


class WordSplitter:
    """Byte-level tokenizer that splits on a set of ASCII separators, which must include whitespace."""

    def __init__(self, separators: bytes, fold_case: bool):
        uppercase, lowercase = (
            (ascii_uppercase.encode(), ascii_lowercase.encode())
            if fold_case
            else (b"", b"")
        )
        self._normal_form = bytes.maketrans(
            separators + uppercase, b" " * len(separators) + lowercase
        )

    def split(self, text: bytes) -> list[bytes]:
        """Split a text into normalized words."""
        return text.translate(self._normal_form).split()

    def hashes(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of 64-bit word hashes and each text's offset into that array."""
        data, starts, ends = self._locate(b" ".join(texts))
        hashes = mix64(read_uint64_prefixes(data, starts, ends - starts))
        long_words = np.flatnonzero(ends - starts > 8)
        extra_chunks = (ends[long_words] - starts[long_words] - 1) // 8
        word_idx = np.repeat(long_words, extra_chunks)
        chunk_idx = concat_ranges(1, extra_chunks)
        pos = starts[word_idx] + 8 * chunk_idx
        np.add.at(
            hashes,
            word_idx,
            mix64(
                read_uint64_prefixes(data, pos, ends[word_idx] - pos) ^ mix64(chunk_idx)
            ),
        )
        return hashes, np.searchsorted(
            starts, offsets([len(text) + 1 for text in texts])
        )

    def cut(
        self, text: bytes, spans: Sequence[tuple[int, int]]
    ) -> tuple[bytes, int, int]:
        """Remove word spans and return the remaining text, the original word count and the removed word count.

        Spans are half-open `(start, end)` ranges of word indices and may overlap. Each word is removed along with
        its trailing separators; all other bytes are preserved.
        """
        _, starts, _ = self._locate(text)
        span_starts, span_ends = (
            np.minimum(np.reshape(spans, (-1, 2)), len(starts)).astype(np.int64).T
        )
        deltas = np.bincount(span_starts, minlength=len(starts) + 1) - np.bincount(
            span_ends, minlength=len(starts) + 1
        )
        keep_word = deltas.cumsum()[:-1] == 0
        keep_byte = np.repeat(
            np.append(True, keep_word), np.diff(starts, prepend=0, append=len(text))
        )
        return (
            np.frombuffer(text, np.uint8)[keep_byte].tobytes(),
            len(starts),
            len(starts) - int(keep_word.sum()),
        )

    def _locate(self, text: bytes) -> tuple[bytes, np.ndarray, np.ndarray]:
        data = text.translate(self._normal_form) + b" " * 8
        boundaries = np.flatnonzero(
            np.diff(np.frombuffer(data, np.uint8) != ord(" "), prepend=False)
        )
        return data, boundaries[0::2].copy(), boundaries[1::2].copy()


EXACT_WORDS = WordSplitter(WHITESPACE_BYTES, fold_case=False)
CASE_FOLDED_WORDS = WordSplitter(WHITESPACE_BYTES, fold_case=True)
ALPHANUMERIC_WORDS = WordSplitter(NOT_ALPHANUMERIC, fold_case=True)


def hash_ngrams(word_hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash each n-gram of `length` words. The caller must skip n-grams that cross text boundaries."""
    count = max(len(word_hashes) - length + 1, 0)
    ngram_hashes = word_hashes[:count].copy()
    for offset in range(1, length):
        ngram_hashes *= 0xD1342543DE82EF95
        ngram_hashes += word_hashes[offset : offset + count]
    return mix64(ngram_hashes)


def remove_spans(spans: Column, splitter: WordSplitter) -> Column:
    """Remove word spans and return a struct of `rest` (the remaining text), `n_words` and `n_removed`.

    `spans` is an array of `(start, end)` structs, as in `WordSplitter.cut`. If it is null or empty, `rest` is null.
    """
    result_type = pa.struct(
        [("rest", pa.binary()), ("n_words", pa.int64()), ("n_removed", pa.int64())]
    )

    def process_row(text: bytes, row_spans: list[dict] | None) -> tuple:
        if not row_spans:
            return None, len(splitter.split(text)), 0
        return splitter.cut(text, [(span["start"], span["end"]) for span in row_spans])

    @arrow_udf("rest binary, n_words long, n_removed long")
    def remove_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        return pa.array(
            [process_row(t.as_py(), s.as_py()) for t, s in zip(texts, span_lists)],
            result_type,
        )

    # Mark the UDF nondeterministic, or Spark would re-evaluate it in a second worker when filtering on its result.
    return remove_spans_udf.asNondeterministic()(sanitize_text().cast("binary"), spans)
