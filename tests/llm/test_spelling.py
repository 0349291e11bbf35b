"""Spelling variant tests. All words and misspellings are synthetic."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import explode, lit, sequence

from askfolio.llm import spelling
from askfolio.llm.edit_scan import SortedWordLists
from askfolio.llm.spelling import (
    SpellingSettings,
    find_spelling_variants,
    group_variants,
)
from tests.compare import assert_same_rows, collect_rows
from tests.llm import variants
from tests.llm.documents import make_numbered_documents


def make_occurrences(spark, counts):
    counts_df = spark.createDataFrame(list(counts.items()), "word string, n int")
    return counts_df.withColumn("root", explode(sequence(lit(1), "n")))


def scan(word_lists):
    words = [word for word_list in word_lists for word in sorted(word_list)]
    is_list_start = np.array(
        [i == 0 for word_list in word_lists for i in range(len(word_list))]
    )
    scanner = SortedWordLists(words, is_list_start)
    pair_batches = scanner.near_pairs(np.arange(len(words)), np.ones(len(words), bool))
    return [
        (words[a], words[b])
        for left, right in pair_batches
        for a, b in zip(left, right)
    ], scanner


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sets(st.text("ab\0é🙂", min_size=1, max_size=5), min_size=1), min_size=1
    )
)
def test_scan_finds_each_equal_length_or_longer_neighbor_once(word_lists):
    pairs = (pair for word_list in word_lists for pair in product(word_list, word_list))
    expected = [
        (a, b)
        for a, b in pairs
        if len(a) <= len(b) and variants.is_one_edit_apart(a, b)
    ]
    assert sorted(scan(word_lists)[0]) == sorted(expected)


def test_scan_reuses_edit_distance_rows_and_prunes_ranges():
    rng = random.Random(0)
    words = {"".join(rng.choices("abcdefghij", k=8)) for _ in range(20_000)}
    assert scan([words])[1].rows_computed < 0.01 * 8 * len(words) ** 2


@pytest.mark.parametrize("list_letters", [1 << 19, 60])
def test_dense_vocabulary_matches_brute_force(spark, list_letters):
    rng = random.Random(1)
    words = ("".join(rng.choices("abÉ", k=rng.randint(3, 8))) for _ in range(2500))
    counts = {word: rng.choice([1, 3, 3, 6, 6, 13, 26, 60]) for word in words}
    result_df = group_variants(
        make_occurrences(spark, counts), SpellingSettings(list_letters=list_letters)
    )
    assert_same_rows(collect_rows(result_df), variants.grouped(counts))


def test_words_with_common_prefix_and_suffix_are_partitioned_into_small_lists(spark):
    infixes = ("".join(letters) for letters in product("abcdef", repeat=4))
    words_df = spark.createDataFrame(
        [(f"un{infix}ing", 3) for infix in infixes], "word string, n long"
    )
    candidate_dfs = spelling._build_candidate_lists(
        words_df, SpellingSettings(list_letters=500)
    )
    sizes = Counter(
        row["list"] for df in candidate_dfs for row in collect_rows(df.select("list"))
    )
    assert 0 < max(sizes.values()) < 500


def test_resolves_ties_and_long_chains_without_broadcasts(spark, without_broadcasts):
    chain = {"chain" + "s" * step: 3 << step for step in range(7)}
    counts = chain | {
        "tiedb": 3,
        "tiedÉ": 6,
        "tiedz": 6,
        "close": 3,
        "clone": 5,
        None: 9,
    }
    rows_by_word = {
        row["word"]: row
        for row in collect_rows(group_variants(make_occurrences(spark, counts)))
    }
    assert {rows_by_word[word]["root"] for word in chain} == {"chainssssss"}
    assert (rows_by_word["tiedb"]["form"], rows_by_word["close"]["form"]) == (
        "tiedz",
        None,
    )
    del counts[None]
    assert_same_rows(rows_by_word.values(), variants.grouped(counts))


def test_lowercases_only_ascii_and_compares_long_words_in_full(spark):
    long_word = "ab" * 3000
    texts = [
        f"ÉCOLE école Ecole9ecole {long_word} {long_word}c {long_word}c {long_word[:-3]}xab"
    ] * 3
    expected = variants.grouped(Counter(variants.tokenize_words(" ".join(texts))))
    assert_same_rows(
        collect_rows(find_spelling_variants(make_numbered_documents(spark, texts))),
        expected,
    )


def test_handles_edge_case_rows(docs, rows):
    counts = Counter(word for _, text in rows for word in variants.tokenize_words(text))
    assert_same_rows(
        collect_rows(find_spelling_variants(docs)), variants.grouped(counts)
    )
