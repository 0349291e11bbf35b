"""Group the spelling variants in a corpus under their canonical forms.

Two words are *neighbours* if their edit distance is 1: one code point inserted, deleted or
substituted. The vocabulary is split into sorted candidate lists, which
:mod:`askfolio.llm.edit_scan` searches:

* Initially there is one list per ``size``, holding the words of length ``size`` and ``size + 1``.
* A list covers the pairs whose first difference is in its *middle*, from ``start`` up to ``end``.
  Its words share the prefix and suffix around that range, so only middles are sorted and scanned.
* A list that is too large for one task is split into lists for each half of its middle.

Each pair of neighbours is therefore found in exactly one list, even with skewed prefixes or
suffixes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    isnotnull,
    length,
    lit,
    regexp_extract_all,
    struct,
    when,
    zeroifnull,
)

from askfolio.llm.batches import prepare_workers, whole_groups
from askfolio.llm.corpus import repartition_small_input
from askfolio.llm.edit_scan import SortedWordLists
from askfolio.llm.skew import SkewSafeLookup, task_count
from askfolio.llm.urls import ascii_lower
from askfolio.workspace import materialize

# ASCII letters, plus the Latin-1 range that contains letters.
LETTERS = r"A-Za-zÀ-ÿ"

_LIST_COLUMNS = {
    "list": "concat_ws(':', size, start, end, left(word, start), right(word, size - end))",
    "middle": "substring(word, start + 1, length(word) - size + end - start)",
}


@dataclass(frozen=True)
class SpellingSettings:
    """Thresholds for grouping spelling variants.

    Attributes:
        min_length: Minimum word length, in code points.
        min_count: Minimum number of occurrences of a word in the whole corpus.
        form_ratio: Minimum ratio of a canonical form's count to its variant's count.
        list_letters: Maximum number of letters per candidate list. Does not affect the result.
    """

    min_length: int = 5
    min_count: int = 3
    form_ratio: float = 2
    list_letters: int = 1 << 19

    def __post_init__(self):
        if min(self.min_length, self.list_letters) < 1 or self.form_ratio <= 1:
            raise ValueError("sizes must be positive, and the form ratio above 1")


def find_spelling_variants(
    docs: DataFrame, settings: SpellingSettings = SpellingSettings()
) -> DataFrame:
    """Extract words with :func:`word_occurrences` and group them with :func:`group_variants`."""
    return group_variants(word_occurrences(docs, settings.min_length), settings)


def word_occurrences(
    docs: DataFrame, min_length: int = 1, letters: str = LETTERS
) -> DataFrame:
    """Return a ``doc_id``, ``word`` row for each maximal run of letters, with A to Z lower-cased.

    Texts are never truncated, null and empty texts produce no rows, and duplicate rows are not
    deduplicated. Other columns are ignored.
    """
    word_pattern = lit(f"[{letters}]{{{min_length},}}")
    words = explode(regexp_extract_all(ascii_lower(col("text")), word_pattern, 0))
    return repartition_small_input(docs.select("doc_id", "text")).select(
        "doc_id", words.alias("word")
    )


def group_variants(
    occurrences: DataFrame, settings: SpellingSettings = SpellingSettings()
) -> DataFrame:
    """Map each distinct ``word`` that meets the length and count thresholds to its canonical form.

    ``n`` is the word's count and ``n_near`` its number of neighbours. ``form`` is the most frequent
    neighbour, with ties broken by code-point order, provided it meets ``form_ratio``; otherwise
    ``form`` and ``form_n`` are null. ``root`` is the last word in the chain of forms, or the word
    itself if it has no form.

    Null words are skipped, words are never truncated, other columns are ignored, and empty input
    produces an empty result.
    """
    word_counts = (
        occurrences.filter(length("word") >= settings.min_length)
        .groupBy("word")
        .agg(count("*").alias("n"))
        .filter(col("n") >= settings.min_count)
    )
    word_counts = materialize(word_counts, "vocabulary")
    best_neighbour = F.min(
        when(isnotnull("best"), struct(-col("best_n"), "best", "best_n"))
    )
    meets_form_ratio = best_neighbour["best_n"] >= F.max("n") * settings.form_ratio
    forms = (
        word_counts.unionByName(
            _aggregate_neighbours(word_counts, settings), allowMissingColumns=True
        )
        .groupBy("word")
        .agg(
            when(meets_form_ratio, best_neighbour["best"]).alias("form"),
            F.max("n").alias("n"),
            zeroifnull(F.sum("n_near")).alias("n_near"),
            when(meets_form_ratio, best_neighbour["best_n"]).alias("form_n"),
        )
    )
    forms_with_roots = _with_roots(materialize(forms, "forms"))
    return forms_with_roots.select("word", "form", "root", "n", "n_near", "form_n")


def _aggregate_neighbours(
    word_counts: DataFrame, settings: SpellingSettings
) -> DataFrame:
    """Return the neighbour count and most frequent neighbour per word and candidate list."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entries in whole_groups(batches, "list"):
            yield from _scan_lists(entries).to_batches()

    spark = word_counts.sparkSession
    prepare_workers(spark)
    select_exprs = [
        "list",
        "middle",
        "word",
        "n",
        "length(word) = size AS asks",
        "end = size AS is_last",
    ]
    entries = reduce(
        DataFrame.union,
        (
            df.selectExpr(*select_exprs)
            for df in _build_candidate_lists(word_counts, settings)
        ),
    )
    sorted_entries = entries.repartition(
        task_count(spark), "list"
    ).sortWithinPartitions("list", "middle")
    return sorted_entries.mapInArrow(
        scan_partition, "word string, n_near long, best string, best_n long"
    )


def _build_candidate_lists(
    word_counts: DataFrame, settings: SpellingSettings
) -> Iterator[DataFrame]:
    """Yield candidate list entries, splitting oversized lists until each fits in one task.

    A list with a one-letter middle always fits.
    """
    entries = word_counts.selectExpr(
        "*", "explode(array(length(word), length(word) - 1)) AS size"
    )
    entries = entries.filter(col("size") >= settings.min_length)
    entries = entries.withColumns({"start": lit(0), "end": col("size")})
    midpoint = "int((start + end) div 2)"
    split_expr = f"stack(2, start, {midpoint}, {midpoint}, end) AS (start, end)"
    while True:
        keyed_entries = entries.withColumns(
            {name: expr(sql) for name, sql in _LIST_COLUMNS.items()}
        )
        list_stats = keyed_entries.filter("end - start > 1").groupBy("list")
        list_stats = list_stats.agg(
            expr("sum(length(middle)) AS letters"),
            expr("count(*) > 1 AND bool_or(length(word) = size) AS has_pairs"),
        )
        oversized_lists = SkewSafeLookup(
            list_stats.filter(col("letters") > settings.list_letters), "list", "crowded"
        )
        if oversized_lists.is_empty:
            yield keyed_entries
            return
        flagged_entries = materialize(
            oversized_lists.join(keyed_entries, "word", "left"), "lists"
        )
        yield flagged_entries.filter("has_pairs IS NULL")
        entries = flagged_entries.filter("has_pairs").selectExpr(
            "word", "n", "size", split_expr
        )


def _scan_lists(entries: pa.Table) -> pa.Table:
    """Find neighbour pairs and aggregate them within the task, so pairs are never shuffled."""
    list_ids = entries["list"].combine_chunks().dictionary_encode().indices.to_numpy()
    word_lists = SortedWordLists(
        entries["middle"].to_pylist(), np.diff(list_ids, prepend=-1) != 0
    )
    frequency_order = pc.sort_indices(
        entries, [("n", "descending"), ("word", "ascending")]
    ).to_numpy()
    ranks = np.argsort(frequency_order)
    n_near = np.zeros(len(entries), np.int64)
    best_rank = np.full(len(entries), len(entries))

    query_indices = np.flatnonzero(entries["asks"].to_numpy())
    is_last = entries["is_last"].to_numpy()
    for queries, matches in word_lists.near_pairs(query_indices, is_last):
        # Equal-length pairs are found in both directions. Longer words are not queries in this
        # list, so add the reverse direction for them.
        is_longer = word_lists.lengths[matches] > word_lists.lengths[queries]
        word_indices = np.concatenate([queries, matches[is_longer]])
        np.add.at(n_near, word_indices, 1)
        np.minimum.at(
            best_rank,
            word_indices,
            ranks[np.concatenate([matches, queries[is_longer]])],
        )

    matched_indices = np.flatnonzero(n_near)
    best_neighbours = entries.select(["word", "n"]).take(
        frequency_order[best_rank[matched_indices]]
    )
    columns = [
        entries["word"].take(matched_indices),
        n_near[matched_indices],
        *best_neighbours.columns,
    ]
    return pa.table(columns, ["word", "n_near", "best", "best_n"])


def _with_roots(forms: DataFrame) -> DataFrame:
    """Add each word's ``root`` by pointer jumping. Counts grow at each hop, so chains are short."""
    edges = forms.filter("form IS NOT NULL").selectExpr("word", "form AS root")
    result = forms.withColumn("root", coalesce("form", "word"))
    while True:
        # Only current roots that have a form of their own need another hop.
        unresolved_roots = edges.join(
            edges.selectExpr("root AS word").distinct(), "word"
        )
        next_hops = SkewSafeLookup(
            unresolved_roots.selectExpr("word AS root", "root AS further"),
            "root",
            "onward",
        )
        if next_hops.is_empty:
            return result
        updated = next_hops.join(result, "word", "left").withColumn(
            "root", coalesce("further", "root")
        )
        result = materialize(updated.drop("further"), "roots")
        edges = result.filter("form IS NOT NULL").select("word", "root")
