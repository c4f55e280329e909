"""Tokenizers and keyword rules.

The overview dashboard splits on whitespace, while the engagement dashboard matches sequences of word
characters. Both tokenizers are kept so that each dashboard's metrics stay comparable over time.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    btrim,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    rlike,
    split,
    transform,
)

# Java's \s and \w match ASCII only, so the Unicode classes are listed explicitly.
WHITESPACE_PATTERN = r"[\p{Z}\x09-\x0D\x1C-\x1F\x85]+"
WORD_CHAR_PATTERN = r"[\p{L}\p{N}_]"
WORD = f"{WORD_CHAR_PATTERN}+"

# Keyword filters. Shorter stop words are omitted because the minimum length already excludes them.
MIN_KEYWORD_LENGTH = 4
EDGE_PUNCTUATION = ".,!?:;"
SPLIT_STOP_WORDS = ("with", "http", "https", "this", "that")
WORD_STOP_WORDS = (*SPLIT_STOP_WORDS, "have", "your", "here", "will", "from")

URL_PREFIX_PATTERN = r"https?://"
MARKUP_PATTERN = rf"(?U){URL_PREFIX_PATTERN}\S+|[@#]{WORD}"

# Maps a text column name to an array of keywords, e.g. `split_keywords` or `word_keywords`.
Tokenizer = Callable[[str], Column]


def lower_text(text: Column | str) -> Column:
    """Lowercase text using full Unicode case mapping, without normalisation."""
    return lower(text)


def split_tokens(text: Column | str) -> Column:
    """Split text on Unicode whitespace, dropping empty tokens."""
    return array_remove(split(text, WHITESPACE_PATTERN), "")


def word_tokens(text: Column | str, min_length: int = 1) -> Column:
    """Extract maximal sequences of Unicode letters, numbers and underscores of at least `min_length` characters."""
    return regexp_extract_all(text, lit(f"{WORD_CHAR_PATTERN}{{{min_length},}}"), 0)


def _is_content_word(token: Column, stop_words: Sequence[str]) -> Column:
    return (length(token) >= MIN_KEYWORD_LENGTH) & ~token.isin(*stop_words)


def clean_split_tokens(
    tokens: Column, stop_words: Sequence[str] = SPLIT_STOP_WORDS
) -> Column:
    """Drop short tokens, stop words, hashtags and mentions, then trim punctuation.

    The order is intentional: `this,` passes the filters and counts as `this`.
    """
    filtered = F.filter(
        tokens,
        lambda t: _is_content_word(t, stop_words)
        & ~t.startswith("#")
        & ~t.startswith("@"),
    )
    return transform(filtered, lambda t: btrim(t, lit(EDGE_PUNCTUATION)))


def is_word_keyword(
    token: Column, stop_words: Sequence[str] = WORD_STOP_WORDS
) -> Column:
    """Check that a lowercase token meets the minimum length and is neither a stop word nor all decimal digits."""
    return _is_content_word(token, stop_words) & token.rlike(r"\P{Nd}")


def clean_word_tokens(
    tokens: Column, stop_words: Sequence[str] = WORD_STOP_WORDS
) -> Column:
    """Drop short tokens, stop words and tokens containing only decimal digits."""
    return F.filter(tokens, lambda token: is_word_keyword(token, stop_words))


def split_keywords(text: Column | str) -> Column:
    """Extract keywords using the overview dashboard's rules."""
    return clean_split_tokens(split_tokens(lower_text(text)))


def word_keywords(text: Column | str) -> Column:
    """Extract keywords using the engagement dashboard's rules."""
    return clean_word_tokens(word_tokens(lower_text(text), MIN_KEYWORD_LENGTH))


def split_on_spaces(text: Column | str) -> Column:
    """Split text into raw tokens on ASCII spaces.

    This split is cheap and never breaks a keyword. Counting raw tokens first lets the expensive Unicode
    rules run once per distinct token instead of once per occurrence.
    """
    return split(text, " ")


def may_contain_keyword(raw_token: Column | str) -> Column:
    """Cheaply prefilter raw tokens, rejecting most that contain no keyword, with no false negatives."""
    return octet_length(raw_token) >= MIN_KEYWORD_LENGTH


def strip_markup(text: Column | str) -> Column:
    """Replace URLs, mentions and hashtags with spaces."""
    return regexp_replace(text, MARKUP_PATTERN, " ")


def has_link(text: Column | str) -> Column:
    """Check whether the text contains a URL."""
    return rlike(text, lit(URL_PREFIX_PATTERN))
