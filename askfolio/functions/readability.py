"""Readability grades based on Kincaid et al. (1975). The counts use heuristics for English."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_size,
    length,
    lit,
    lower,
    regexp_count,
    try_divide,
)

from askfolio.functions.text import words

# Matches a run of vowels, or a whole word without vowels. Assumes space-separated words.
_SYLLABLE = "[aeiouy]+|(?:^| )[^aeiouy ]++(?![^ ])"


def sentence_count(text: Column) -> Column:
    """Count the segments delimited by ``.``, ``!`` or ``?`` that contain a word."""
    return regexp_count(text, lit(r"[\p{L}\p{N}][^.!?]*")).cast("long")


def reading_counts(text: Column) -> dict[str, Column]:
    """Count the words, in-word characters, sentences and syllables of a text."""
    word_array = words(text)
    normalized_text = lower(array_join(word_array, " "))
    return {
        "words": array_size(word_array).cast("long"),
        "characters": length(array_join(word_array, "")).cast("long"),
        "sentences": sentence_count(text),
        "syllables": regexp_count(normalized_text, lit(_SYLLABLE)).cast("long"),
    }


def reading_grades(
    words: Column, characters: Column, sentences: Column, syllables: Column
) -> dict[str, Column]:
    """Compute the Flesch-Kincaid grade and Automated Readability Index; null without words."""
    words_per_sentence = try_divide(words, sentences)
    syllables_per_word = try_divide(syllables, words)
    chars_per_word = try_divide(characters, words)
    return {
        "flesch_kincaid_grade": 0.39 * words_per_sentence
        + 11.8 * syllables_per_word
        - 15.59,
        "ari_grade": 4.71 * chars_per_word + 0.5 * words_per_sentence - 21.43,
    }
