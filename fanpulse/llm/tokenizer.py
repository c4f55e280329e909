"""Encode text with a `tokenizers` or `sentencepiece` vocabulary file, without adding BOS or EOS tokens."""

import json
import os
import re
from collections.abc import Iterable, Sequence
from functools import lru_cache
from itertools import batched, chain, pairwise
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from fanpulse.folders import Folder
from fanpulse.llm.arrays import read_uint64_prefixes, offsets, concat_ranges

DEFAULT_FILE = "byte_bpe_50k.json"
# A cache of 2**20 slots uses 40 MiB per Python worker.
CACHE_SLOT_BITS = 20
IDS_PER_SLOT = 8
LONGEST_CACHED_PIECE = 16
# Maximum pre-tokenizer lookahead past the end of a word, in characters.
LOOK_AHEAD = 4
# Latin, Greek and Cyrillic words, which the byte-level pre-tokenizer never splits, regardless of Unicode version.
SINGLE_WORD_PATTERN = r"\A ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-ҁ]+\z"

# Bytes that are visible in Latin-1 map to themselves; the rest map to code points starting at U+0100.
_IS_VISIBLE = np.isin(
    np.arange(256), [ord(character) for character in ByteLevel.alphabet()]
)
_BYTE_ALPHABET = np.where(
    _IS_VISIBLE, np.arange(256), 255 + np.cumsum(~_IS_VISIBLE)
).astype("<u2")


class SplicePoints(NamedTuple):
    """Token positions where a text's encoding can be spliced with another that has the same token at that position."""

    n_tokens: int
    numbers: np.ndarray
    char_offsets: np.ndarray
    ids: np.ndarray


class Encoder:
    """Encoder for any Hugging Face tokenizer that encodes each word independently."""

    def __init__(self, definition: bytes):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_buffer(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.added = {
            token_id: token.content
            for token_id, token in self.tokenizer.get_added_tokens_decoder().items()
        }
        # Splitting a text can only change word boundaries within this many characters of the split.
        self.margin = max(map(len, self.added.values()), default=0) + LOOK_AHEAD

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 texts and return the concatenated token ids and the token count per text."""
        encodings = self.tokenizer.encode_batch_fast(
            [text.decode() for text in texts], add_special_tokens=False
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
        )
        return ids, np.array([len(encoding) for encoding in encodings], np.int64)

    def splice_points(self, text: str) -> SplicePoints:
        """Return the tokens that start a word, where the encoding becomes independent of the preceding text."""
        encoding = self.tokenizer.encode(text, add_special_tokens=False)
        token_indices = np.flatnonzero(np.diff(encoding.word_ids, prepend=0))
        starts = np.array([start for start, _ in encoding.offsets], np.int64)
        return SplicePoints(
            len(encoding),
            token_indices,
            starts[token_indices],
            np.array(encoding.ids, np.int64)[token_indices],
        )


class SentencePieceEncoder:
    """Encoder for SentencePiece models whose pieces do not cross word boundaries, as is usually the case."""

    margin = LOOK_AHEAD

    def __init__(self, definition: bytes):
        self._model = SentencePieceProcessor(model_proto=definition)

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """See `Encoder.encode`."""
        encodings = self._model.encode([text.decode() for text in texts], num_threads=1)
        return np.fromiter(chain.from_iterable(encodings), np.uint32), np.array(
            list(map(len, encodings)), np.int64
        )

    def splice_points(self, text: str) -> SplicePoints:
        """Return the tokens that start at a single space between two alphanumeric characters."""
        space_offsets = np.array(
            [match.start() for match in re.finditer(r"(?<=[^\W_]) (?=[^\W_])", text)],
            np.int64,
        )
        # Prefix each segment after the first with a dummy word so it is not encoded as the start of a text.
        first, *rest = (
            text[start:end] for start, end in pairwise([0, *space_offsets, len(text)])
        )
        _, (prefix_length, *lengths) = self.encode(
            [
                segment.encode()
                for segment in ("a", first, *("a" + segment for segment in rest))
            ]
        )
        ends = np.cumsum(lengths) - prefix_length * np.arange(len(lengths))
        return SplicePoints(
            int(ends[-1]), ends[:-1], space_offsets, np.zeros_like(space_offsets)
        )


class CachingEncoder(Encoder):
    """Byte-level BPE encoder that caches encoded pieces of text and only calls the tokenizer on cache misses.

    Texts are split only at guaranteed pre-tokenizer boundaries, so the ids match the tokenizer's exactly. The cache
    is a fixed-size hash table keyed by each piece's raw bytes, with lookups vectorized over the whole batch.
    """

    def __init__(self, definition: bytes, slot_bits: int):
        super().__init__(definition)
        vocabulary = self.tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._token_bytes[list(self.added)] = [
            len(token.encode()) for token in self.added.values()
        ]
        self._special = [
            re.compile(re.escape(token.encode())) for token in self.added.values()
        ]
        # A slot stores a 16-byte key and the pool offset and count of its ids. Empty slots use -1, which no text yields.
        self._slots = np.full((1 << slot_bits, 3), -1, np.int64)
        self._slot_bits = slot_bits
        self._pool = np.empty(
            IDS_PER_SLOT << slot_bits, np.min_scalar_type(len(self._token_bytes))
        )
        self._used = 0

    @staticmethod
    def suits(definition: dict) -> bool:
        pre_tokenizer = definition["pre_tokenizer"] or {}
        model = definition["model"]
        return (
            (pre_tokenizer.get("type"), model.get("type"), definition["normalizer"])
            == ("ByteLevel", "BPE", None)
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and not any(
                model.get(key)
                for key in (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                )
            )
            and not any(
                token["lstrip"] or token["rstrip"] or token["single_word"]
                for token in definition["added_tokens"]
            )
            and model["vocab"].keys() >= set(ByteLevel.alphabet())
        )

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        text_offsets = offsets([len(text) for text in texts])
        data = b"".join([*texts, b" " * LONGEST_CACHED_PIECE])
        split_offsets = self._safe_cuts(data, text_offsets)
        starts = split_offsets[:-1]
        lengths = np.diff(split_offsets)
        head, tail = read_uint64_prefixes(data, starts, lengths), read_uint64_prefixes(
            data, starts + 8, lengths - 8
        )
        hashes = (head ^ head >> 29) * 0xBF58476D1CE4E5B9 + (
            tail ^ tail >> 29
        ) * 0x94D049BB133111EB
        slots, head, tail = (
            part.view(np.int64)
            for part in (hashes >> (64 - self._slot_bits), head, tail)
        )

        self._make_room(len(data))
        cached_head, cached_tail, entries = self._slots.take(slots, axis=0).T
        misses = np.flatnonzero(
            (cached_head != head)
            | (cached_tail != tail)
            | (lengths > LONGEST_CACHED_PIECE)
        )
        pieces = pa.LargeStringArray.from_buffers(
            len(starts), pa.py_buffer(split_offsets), pa.py_buffer(data)
        )
        entries[misses] = self._learn(pieces.take(misses).dictionary_encode())
        cacheable = misses[lengths[misses] <= LONGEST_CACHED_PIECE]
        to_insert = cacheable[np.unique(slots[cacheable], return_index=True)[1]]
        self._slots[slots[to_insert]] = np.column_stack(
            [head[to_insert], tail[to_insert], entries[to_insert]]
        )

        counts = entries & 0xFFFFFFFF
        ids = self._pool.take(concat_ranges(entries >> 32, counts))
        return ids, np.diff(
            offsets(counts)[np.searchsorted(split_offsets, text_offsets)]
        )

    def splice_points(self, text: str) -> SplicePoints:
        """Return all tokens that start on a character boundary, including those inside words.

        A BPE token sequence is the encoding of its word if and only if each adjacent pair is the encoding of its own
        text (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023). Splicing two encodings at a shared
        token creates no new adjacent pairs.
        """
        data = text.encode()
        ids, _ = self.encode([data])
        is_char_start = np.frombuffer(data, np.uint8) & 0xC0 != 0x80
        starts = offsets(self._token_bytes[ids])[:-1]
        token_indices = np.flatnonzero(is_char_start[starts])
        return SplicePoints(
            len(ids),
            token_indices,
            is_char_start.cumsum()[starts[token_indices]] - 1,
            ids[token_indices],
        )

    def _safe_cuts(self, data: bytes, text_offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets where the text can be split without changing its encoding."""
        codes = np.frombuffer(data, np.uint8)
        # Non-ASCII whitespace has a UTF-8 lead byte of C2, E1, E2 or E3.
        is_visible = (codes > ord(" ")) & (codes != 0xC2) & (codes - 0xE1 > 2)
        is_last_space, is_last_newline = (
            (codes[:-1] == ord(space)) & is_visible[1:] for space in " \n"
        )
        is_letter = (codes | 0x20) - ord("a") < 26
        is_punctuation = (codes == ord(".")) | (codes == ord(","))
        is_split = np.append(is_last_space | is_last_newline, False)
        is_split[1:] |= is_last_newline | is_letter[:-1] & is_punctuation[1:]
        # Do not split whitespace before a special token or at the end of a text.
        for match in chain.from_iterable(
            pattern.finditer(data) for pattern in self._special
        ):
            is_split[max(match.start() - 1, 0) : match.end()] = False
        is_split[text_offsets - 1] = False
        is_split[text_offsets] = True
        return np.flatnonzero(is_split[: text_offsets[-1] + 1])

    def _make_room(self, n_ids: int) -> None:
        if self._used + n_ids > len(self._pool):
            self._slots.fill(-1)
            self._pool, self._used = (
                np.empty(max(IDS_PER_SLOT << self._slot_bits, n_ids), self._pool.dtype),
                0,
            )

    def _learn(self, pieces: pa.DictionaryArray) -> np.ndarray:
        """Tokenize the pieces and append their ids to the pool. Return `pool_offset << 32 | count` for each piece."""
        is_word = pc.match_substring_regex(
            pieces.dictionary, SINGLE_WORD_PATTERN
        ).to_numpy(zero_copy_only=False)
        words = pieces.dictionary.filter(is_word)
        other_pieces = pieces.dictionary.filter(~is_word)
        # Pass single words directly to the BPE model, which takes less than half the time of the full pipeline.
        tokens = chain.from_iterable(
            map(self.tokenizer.model.tokenize, _to_byte_alphabet(words.to_pylist()))
        )
        batches = list(batched(other_pieces.to_pylist(), 256))
        encodings = self.tokenizer.encode_batch_fast(
            batches, is_pretokenized=True, add_special_tokens=False
        )
        entries = np.empty(len(is_word), np.int64)
        entries[is_word] = self._store(words, map(attrgetter("id"), tokens))
        entries[~is_word] = self._store(
            other_pieces, chain.from_iterable(encoding.ids for encoding in encodings)
        )
        return entries[pieces.indices.to_numpy()]

    def _store(self, pieces: pa.Array, token_ids: Iterable[int]) -> np.ndarray:
        ids = np.fromiter(token_ids, np.int64)
        byte_lengths = pc.binary_length(pieces).to_numpy()
        pool_offsets = self._used + np.searchsorted(
            offsets(self._token_bytes[ids]), offsets(byte_lengths)
        )
        self._pool[self._used : pool_offsets[-1]], self._used = ids, pool_offsets[-1]
        return pool_offsets[:-1] << 32 | np.diff(pool_offsets)


def _to_byte_alphabet(words: list[str]) -> list[str]:
    """Convert words to the byte-level vocabulary alphabet, which uses one visible character per byte."""
    code_points = _BYTE_ALPHABET[np.frombuffer("|".join(words).encode(), np.uint8)]
    return code_points.tobytes().decode("utf-16-le").split("|")


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a `.json` or `.model` file from a local path or URI. Defaults to `DEFAULT_FILE` in `$TOKENIZER_DIR`."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    if not path.endswith((".json", ".model")):
        raise ValueError(f"{path} is no vocabulary file of tokenizers or sentencepiece")
    directory, _, file_name = (
        path if ":/" in path else f"file://{os.path.abspath(path)}"
    ).rpartition("/")
    return spark.sparkContext.broadcast(Folder(spark, directory).read_bytes(file_name))


@lru_cache(maxsize=1)
def load_encoder(
    definition: bytes, slot_bits: int = CACHE_SLOT_BITS
) -> Encoder | SentencePieceEncoder:
    """Load an encoder from a vocabulary file's contents. Each worker reuses the encoder and its cache across tasks."""
    if not definition.lstrip().startswith(b"{"):
        return SentencePieceEncoder(definition)
    if CachingEncoder.suits(json.loads(definition)):
        return CachingEncoder(definition, slot_bits)
    return Encoder(definition)
