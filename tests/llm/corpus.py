"""Helpers for building small test corpora. All texts are synthetic."""

import os
import random
from collections.abc import Callable, Iterable
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "x",
    "\x00",
    "?!",
    "ÉTÉ İ ß 😀 日本語  語",
    "z" * 70_000,
    "la " * 9_000,
]
# Names that collide with the operators' temporary and output columns.
CLASHING_COLUMNS = (
    "spans",
    "Cut",
    "hits",
    "score",
    "count",
    "digest",
    "block",
    "n_words",
    "n_tokens",
    "original",
)


def documents(
    spark: SparkSession, texts: Iterable[str | None] | dict[int, str | None]
) -> DataFrame:
    """Build a documents DataFrame with an extra null-id row and colliding columns. Ids start at 0 unless given."""
    rows = [
        *(texts.items() if isinstance(texts, dict) else enumerate(texts)),
        (None, "no id"),
    ]
    ids, values = zip(*rows)
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(values, pa.string())}
    )
    return (
        spark.createDataFrame(table)
        .coalesce(3)
        .withColumns({name: lit("mine") for name in CLASHING_COLUMNS})
    )


def with_duplicate_rows(df: DataFrame, condition: str) -> DataFrame:
    """Return `df` with the rows matching `condition` duplicated."""
    return df.union(df.filter(condition))


def has_shuffle_or_broadcast(df: DataFrame) -> bool:
    """Return whether the physical plan contains a shuffle or broadcast exchange."""
    return "Exchange" in df._jdf.queryExecution().executedPlan().toString()


def generate_random_words(
    rng: random.Random, count: int, vocabulary: int = 5_000
) -> list[str]:
    """Generate random words of varying length."""
    return [
        f"w{word_id}" + "o" * (word_id % 11)
        for word_id in rng.choices(range(vocabulary), k=count)
    ]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of `words` with random substitutions, deletions and insertions."""
    words = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randrange(2)] = generate_random_words(
            rng, rng.randrange(3)
        )
    return words


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def _load_encoder(name: str) -> Callable[[str], list[int]]:
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=tokenizer_file(name)).encode
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def reference_token_ids(text: str | None, name: str = "byte_bpe_50k.json") -> list[int]:
    """Return the token ids from encoding the full text directly with the tokenizer library."""
    return _load_encoder(name)(text or "")
