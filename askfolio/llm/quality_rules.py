"""Heuristic quality filtering with threshold rules compiled into a single projection."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    lower,
    octet_length,
    regexp_count,
    regexp_extract_all,
    replace,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from askfolio.llm.corpus import (
    let,
    repartition_small_input,
    text_or_empty,
    with_struct_fields,
)

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"

_BULLET_LINE = r"^\s*[-*•‣◦▪]\s"
_ELLIPSES = ("...", "…")
_REPEAT_WINDOW = 3

# Very common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    the be to of and that have with a in is it for on as was are this by from or at
    der die das und zu den von mit ist nicht ein eine auf für sich des dem als im
    le la les de du et un une en que qui est pour dans sur au avec par
    el los las y del se por con no es para una su al
    """.split())


@dataclass(frozen=True)
class QualityRule:
    """Inclusive bounds on a :func:`text_counts` field, or on its ratio to the ``per`` field."""

    name: str
    count: str
    per: str | None = None
    low: float | None = None
    high: float | None = None

    def is_broken(self, counts: Column) -> Column:
        """Check whether the value is out of bounds. A zero denominator yields null, which passes."""
        value = counts[self.count]
        if self.per:
            value = try_divide(value, counts[self.per])
        return (value < lit(self.low)) | (value > lit(self.high))


BASE_RULES = (
    QualityRule("length", "n_words", low=50),
    QualityRule("repeated_phrases", "n_repeat_words", per="n_words", high=0.5),
)

# The rule types follow Rae et al. (2021), "Scaling Language Models", appendix A.1.
DEFAULT_RULES = (
    *BASE_RULES,
    QualityRule("word_length", "word_chars", per="n_words", low=3, high=12),
    QualityRule("symbols", "n_symbols", per="n_words", high=0.1),
    QualityRule("exclamations", "n_exclamations", per="n_words", high=0.3),
    QualityRule("stop_words", "n_stop_words", per="n_words", low=0.03),
    QualityRule("duplicate_lines", "n_dup_lines", per="n_lines", high=0.5),
    QualityRule("bullet_lines", "n_bullet_lines", per="n_lines", high=0.9),
    QualityRule("ellipsis_lines", "n_ellipsis_lines", per="n_lines", high=0.3),
)


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add the :func:`text_counts` fields, ``failed_rules`` names, and ``kept`` (no rule failed).

    Each row is evaluated on its full text alone, using built-in functions and no grouping, so
    duplicate rows get the same result and other columns have no effect. Existing columns with the
    same names are replaced. Null text is treated as empty: its counts are 0 and its ratios are
    undefined. Bounds are inclusive. Empty input returns an empty result.
    """

    def evaluate_rules(counts: Column) -> Column:
        violations = array(*(when(rule.is_broken(counts), rule.name) for rule in rules))
        failed_rules = array_compact(violations.cast("array<string>"))
        return counts.withField("failed_rules", failed_rules).withField(
            "kept", size(failed_rules) == 0
        )

    return with_struct_fields(
        repartition_small_input(docs),
        let(text_counts(text_or_empty(), stop_words), evaluate_rules),
    )


def text_counts(text: Column, stop_words: Collection[str] = STOP_WORDS) -> Column:
    """Return a struct of all counts that rules can reference. Blank lines are ignored.

    ``n_dup_lines`` counts lines that duplicate an earlier line. ``n_repeat_words`` counts words
    covered by any trigram that occurs more than once, including its first occurrence.
    """

    def ends_in_ellipsis(line: Column) -> Column:
        return greatest(
            *(rtrim(line, lit(" \t\r")).endswith(suffix) for suffix in _ELLIPSES)
        )

    def compute_counts(parsed: Column) -> Column:
        words, lines = parsed["words"], parsed["lines"]
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(SYMBOL)),
            "n_exclamations": octet_length(text)
            - octet_length(replace(text, lit("!"))),
            "n_stop_words": size(
                F.filter(words, lambda w: lower(w).isin(sorted(stop_words)))
            ),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_bullet_lines": size(
                F.filter(lines, lambda line: line.rlike(_BULLET_LINE))
            ),
            "n_ellipsis_lines": size(F.filter(lines, ends_in_ellipsis)),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    words = regexp_extract_all(text, lit(WORD), 0)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    return let(struct(words.alias("words"), lines.alias("lines")), compute_counts)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Sorting makes duplicate n-grams adjacent, so the cost is O(n log n) in the number of words.
    """

    def build_ngram(start: Column) -> Column:
        phrase = concat_ws(
            " ", *(get(words, start + offset) for offset in range(_REPEAT_WINDOW))
        )
        return struct(phrase.alias("phrase"), start.alias("start"))

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            prev_ngram = get(sorted_ngrams, index - 1)
            next_ngram = get(sorted_ngrams, index + 1)
            return (ngram["phrase"] == prev_ngram["phrase"]) | (
                ngram["phrase"] == next_ngram["phrase"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, index: Column) -> Column:
            return least(start - get(starts, index - 1), lit(_REPEAT_WINDOW))

        return aggregate(
            transform(starts, count_new_words), lit(0), lambda acc, n: acc + n
        )

    n_ngrams = size(words) - (_REPEAT_WINDOW - 1)
    sorted_ngrams = sort_array(transform(sequence(lit(0), n_ngrams - 1), build_ngram))
    return when(
        n_ngrams > 1,
        let(let(sorted_ngrams, find_duplicate_starts), count_covered_words),
    ).otherwise(0)
