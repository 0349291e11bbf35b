"""Tokenisation and simple token-based text metrics."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    array_size,
    greatest,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    replace,
    try_divide,
)

WORD = r"[\p{L}\p{N}]+"

# The words that the built-in toxicity score counts as offensive.
OFFENSIVE_WORDS = ("idiot", "moron", "rubbish", "stupid", "useless")


def words(text: Column) -> Column:
    """Extract the runs of Unicode letters and numbers, in order."""
    return regexp_extract_all(text, lit(WORD), 0)


def tokens(text: Column) -> Column:
    """Split a text into lowercase words."""
    return words(lower(text))


def token_count(text: Column) -> Column:
    return array_size(tokens(text)).cast("long")


def normalized(text: Column) -> Column:
    """Normalise case and punctuation by joining the tokens with single spaces."""
    return array_join(tokens(text), " ")


def token_pairs(text: Column) -> Column:
    """Extract the token bigrams of a text."""
    return regexp_extract_all(normalized(text), lit(r"\G(?=([^ ]++ [^ ]++))[^ ]++ "), 1)


def is_blank_text(text: Column) -> Column:
    """Check whether a text is empty or contains only Unicode whitespace."""
    return ~text.rlike(r"\P{IsWhite_Space}")


def offensive_share(text: Column, offensive: Iterable[str] = OFFENSIVE_WORDS) -> Column:
    """Return the fraction of tokens that are offensive words, or 0 if there are no tokens."""
    pattern = "|".join(rf"\Q{word.lower()}\E" for word in offensive) or "(?!)"
    match_count = regexp_count(normalized(text), lit(f"(?:^| )(?:{pattern})(?![^ ])"))
    return match_count / greatest(token_count(text), lit(1))


def contains_dont_know(text: Column) -> Column:
    """Check whether a text contains "don't know" (with any apostrophe) or "do not know"."""
    return normalized(text).rlike("(^| )(don t|do not) know( |$)")


def intersection_size(left: Column, right: Column) -> Column:
    """Count the distinct elements that two arrays have in common."""
    return array_size(array_intersect(left, right))


def coverage_ratio(expected: Column, actual: Column) -> Column:
    """Return the fraction of distinct ``expected`` items in ``actual``; null if there are none."""
    return try_divide(
        intersection_size(expected, actual), array_size(array_distinct(expected))
    )


def normalize_quotes(text: Column) -> Column:
    """Replace ASCII double quotes with apostrophes."""
    return replace(text, lit('"'), lit("'"))
