import numpy as np
import pytest
from hypothesis import settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from askfolio.functions import numbers, templates, text
from askfolio.operators.judging import parse_replies
from askfolio.operators.scoring import Evaluator
from tests import plain
from tests.compare import assert_same_rows, collect_rows
from tests.odd_tables import JUDGE_REPLIES

TEXT_FRAGMENTS = [
    "idiot",
    "Idiot",
    "rhythm",
    "Tsk",
    "İ",
    "ß",
    "é",
    "𠮟",
    "²",
    "🙂",
    "_",
    " ",
    ".",
    "!",
    "\n",
]
TEXT_STRATEGY = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join)


def apply_column_function(spark, function, values, data_type="string"):
    df = spark.createDataFrame(
        list(enumerate(values)), f"position int, value {data_type}"
    )
    return [
        row[1]
        for row in sorted(df.select("position", function(col("value"))).collect())
    ]


def test_readability_grades_match_known_values(spark):
    df = spark.createDataFrame([("The cat sat. The dog ran.",)], "text string")
    scored = Evaluator().score_texts(df, "text").first()
    assert (scored.flesch_kincaid_grade, scored.ari_grade) == pytest.approx(
        (-2.62, -5.80)
    )


def test_offensive_word_list_is_configurable(spark):
    texts = ["Darn darn, darned idiot", ""]
    assert apply_column_function(
        spark, lambda t: text.offensive_share(t, ["DARN", ".*"]), texts
    ) == [0.5, 0]
    assert apply_column_function(
        spark, lambda t: text.offensive_share(t, []), texts
    ) == [0, 0]


def test_token_pairs_overlap(spark):
    assert apply_column_function(
        spark, text.token_pairs, ["One, two three", "one", ""]
    ) == [
        ["one two", "two three"],
        [],
        [],
    ]


def test_braces_in_values_are_not_expanded(spark):
    def render(value):
        return templates.render_template("{{{a}}} 100% {{a}} {a}", {"a": value})

    assert apply_column_function(spark, render, ["{a}}", None]) == [
        "{{a}}} 100% {a} {a}}",
        None,
    ]


@pytest.mark.parametrize(
    "template", ["{b}", "{a", "a}", "{a}}", "{}", "{a!r}", "{a.b}", "{ a }"]
)
def test_invalid_templates_fail_both_driver_and_row_level_validation(spark, template):
    with pytest.raises(ValueError, match="template"):
        templates.validate_template(template, ["a"])

    def is_valid(column):
        return templates.is_valid_template(templates.tokenize_template(column), ["a"])

    assert apply_column_function(spark, is_valid, [template, "{a}"]) == [False, True]


def test_parse_replies_accepts_only_a_single_strict_json_object(spark):
    # Synthetic replies, including malformed ones that resemble JSON.
    replies = [
        *JUDGE_REPLIES,
        "null",
        "4",
        "{}",
        '{"score": 4}]',
        '{"score": 4},{"_seal": "0"}]',
        '{"score": 4, "_seal": [1, {}]}',
        '{"score": 04}',
        '{"score": 4e0}',
        '{"score": 40000000000000000000004}',
        '{"score": [4]}',
        '{"Score": 4}',
        '{"sc\\u006fre": 4}',
        '{"score": 4, "note": "raw\ttab"}',
        '{"score": 4, "note": "\\q"}',
        '{"score": 4 /* sure */}',
        '{"score": 4, "justification": {"a": 1, "a": 2}}',
        '{"score": 4, "justification": ""}',
    ]
    df = spark.createDataFrame([(reply,) for reply in replies], "reply string")
    expected = [(reply, *plain.parse_verdict(reply)) for reply in replies]
    assert_same_rows(collect_rows(parse_replies(df, "reply")), expected)


def test_doubles_are_formatted_without_scientific_notation(spark):
    values = [
        0.8,
        0.25,
        1.0,
        0.0,
        -1.5,
        0.001,
        1e-4,
        -1.25e-7,
        1e7,
        12345678.5,
        1.05e12,
        0.1 + 0.2,
    ]
    expected = [np.format_float_positional(value, trim="0") for value in values]
    assert apply_column_function(
        spark, numbers.plain_decimal, [*values, None], "double"
    ) == [*expected, None]


def test_magnitude_bands_preserve_sort_order(spark):
    values = [-1e308, -2.0, -1.99, -5e-324, 0.0, 5e-324, 1e-9, 0.5, 0.51, 3.0, 1e308]
    bands = apply_column_function(spark, numbers.magnitude_band, values, "double")
    assert bands == sorted(set(bands))
