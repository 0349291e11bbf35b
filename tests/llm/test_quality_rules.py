import re
from collections import Counter

import pytest

from askfolio.llm import queries
from askfolio.llm.quality_rules import QualityRule, apply_quality_rules
from askfolio.llm.queries_sql import QUALITY_RULE_VERDICTS
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    collect_rows,
)
from tests.llm.documents import make_numbered_documents, make_prose
from tests.plain import table

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def reference_counts(text):
    words = re.findall("[^ \t-\r]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search("[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + n
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def collect_failed_rules(spark, texts, *rules):
    results = (
        apply_quality_rules(make_numbered_documents(spark, texts), *rules)
        .orderBy("doc_id")
        .collect()
    )
    assert all(row.kept == (not row.failed_rules) for row in results)
    return [row.failed_rules for row in results]


def test_query_matches_reference_sql(spark, sample_dir):
    result_df = queries.quality_rule_verdicts(spark, sample_dir)
    assert_matches_sql(result_df, QUALITY_RULE_VERDICTS, sample_dir)


def test_rules_match_labels_for_texts_meeting_min_length(spark, sample_dir):
    quality_labels = {
        row["doc_id"]: row["quality"] for row in table(sample_dir, "labels")
    }
    results = (
        queries.quality_rule_verdicts(spark, sample_dir)
        .filter("n_words >= 50")
        .collect()
    )
    assert all(
        row.kept == quality_labels[row.doc_id]
        for row in results
        if row.doc_id in quality_labels
    )


def test_handles_edge_case_rows(docs, rows):
    result_df = apply_quality_rules(docs)
    expected = [
        (doc_id, text, "mine", *reference_counts(text)) for doc_id, text in rows
    ]
    assert_same_rows(
        collect_rows(result_df.select("doc_id", "text", "row_key", *COUNT_COLUMNS)),
        expected,
    )
    assert len(set(result_df.columns)) == len(result_df.columns)


def test_overlapping_repeats_and_duplicate_lines_are_counted_once(spark):
    texts = [
        "a a a",
        "a a a a",
        "a b c x a b c",
        "a b a b a b a",
        "a\n \na\n \na \na\r\n",
        "a b",
    ]
    result_df = apply_quality_rules(make_numbered_documents(spark, texts)).select(
        "text", *COUNT_COLUMNS
    )
    assert_same_rows(
        collect_rows(result_df), [(text, *reference_counts(text)) for text in texts]
    )


def test_each_default_rule_flags_only_its_target_violation(spark):
    clean_text = make_prose(0, 200)
    words = clean_text.split()
    lines = clean_text.splitlines()
    failing_text_by_rule = {
        "length": make_prose(0, 49),
        "repeated_phrases": " ".join(words * 2),
        "word_length": " ".join(word if len(word) < 4 else word * 3 for word in words),
        "symbols": clean_text + "#" * 21,
        "exclamations": clean_text + "!" * 61,
        "stop_words": re.sub(r"\b(the|of)\b", "", clean_text),
        "duplicate_lines": "Menu\n" * 30 + clean_text,
        "bullet_lines": "\n".join(f"• {line}" for line in lines),
        "ellipsis_lines": "\n".join(f"{line}… " for line in lines),
    }
    assert collect_failed_rules(
        spark, [clean_text, *failing_text_by_rule.values()]
    ) == [[], *([name] for name in failing_text_by_rule)]


def test_bounds_are_inclusive_and_undefined_ratios_pass(spark):
    rules = [QualityRule("symbols", "n_symbols", per="n_words", low=0.25, high=0.5)]
    texts = ["a# b", "a# b c d", "a#", "a", "", None]
    assert collect_failed_rules(spark, texts, rules) == [
        [],
        [],
        ["symbols"],
        ["symbols"],
        [],
        [],
    ]
    assert collect_failed_rules(spark, ["a"], []) == [[]]


@pytest.mark.parametrize("condition", ["true", "kept AND n_words > 70"])
def test_metrics_are_computed_once_without_python_udfs(spark, sample_dir, condition):
    plan = get_physical_plan(
        queries.quality_rule_verdicts(spark, sample_dir).filter(condition)
    )
    assert not re.search("Python|Arrow|Aggregate|Join", plan)
    assert plan.count("split(") == 1
