"""PII pseudonymization tests. All personal data and keys are synthetic or well-known test values."""

import ipaddress
import re
import unicodedata
from datetime import datetime
from itertools import product

import pytest

from askfolio.llm import queries
from askfolio.llm.feistel import FeistelPermutation
from askfolio.llm.pii import (
    Pseudonymizer,
    pseudonymize,
    pseudonymize_text,
    restore_text,
)
from tests.compare import assert_same_rows, collect_rows
from tests.llm.documents import make_numbered_documents
from tests.plain import table

KEY = b"made-up key"
PII_TYPE_BY_VALUE = {
    "Jo.Doe+1@mail.example.com": "email",
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "DE89 3704 0044 0532 0130 00": "iban",
    "GB82WEST12345698765432": "iban",
    "078-05-1120": "ssn",
    "192.0.2.17": "ipv4",
    "+1 (212) 555-0100": "phone",
    "212.555.0100": "phone",
    "+44 20 7946 0958": "phone",
    "2024-02-29": "date",
    "29.02.2024": "date",
    "02/29/2024": "date",
    "29/02/2024": "date",
    "February 29, 2024": "date",
    "+49 30 123456": "phone",
    "+33 1 23 45 67 89": "phone",
    "ES91 2100 0418 4502 0005 1332": "iban",
    "de89 3704 0044 0532 0130 00": "iban",
}
NON_ASCII_EMAILS = (
    "иван.Петров@почта.рф θοδωρής@example.gr 張偉@example.cn राम@example.in".split()
)
OTHER_PII_VALUES = [
    "17. Mai 1990",
    "1er août 1990",
    "17 de mayo de 1990",
    "2001:db8::8a2e:370:7334",
]
INVALID_PII_TEXT = "4111111111111112 DE88370400440532013000 666-05-1120 192.0.2.256 1.2.3.4.5 2023-02-29"


def rewritten(text, key=KEY, steps=1):
    return Pseudonymizer(key, steps=steps).rewrite(text)[0]


def layout(text):
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub("[0-9]", "0", text)))


@pytest.mark.parametrize("size", [1, 2, 3, 10, 257, 1000])
def test_permutation_is_bijective_and_shift_has_no_fixed_points(size):
    permutation = FeistelPermutation(KEY, "tweak", size)
    numbers = list(range(size))
    assert [
        permutation.backward(permutation.forward(number)) for number in numbers
    ] == numbers
    shifted = [permutation.shift(number, 1) for number in numbers]
    assert sorted(shifted) == numbers
    assert size == 1 or all(new != old for new, old in zip(shifted, numbers))


@pytest.mark.parametrize(("value", "kind"), PII_TYPE_BY_VALUE.items())
def test_pseudonym_is_a_different_valid_value_in_the_same_format(value, kind):
    text, spans = Pseudonymizer(KEY).rewrite(f"🙂 ({value}).")
    pseudonym = text[3:-2]
    assert spans == [(kind, 3, len(pseudonym))]
    assert pseudonym not in (value, rewritten(value, b"another key"))
    assert layout(pseudonym) == layout(value) or value.startswith("February")
    assert rewritten(pseudonym, steps=-1) == value


def test_pseudonyms_are_consistent_across_formats():
    def pseudonym_digits(text):
        return re.sub("[^0-9]", "", rewritten(text))

    assert pseudonym_digits("4111111111111111") == pseudonym_digits(
        "4111-1111-1111-1111"
    )
    assert (
        pseudonym_digits("+1 (212) 555-0100")
        == pseudonym_digits("+12125550100")
        == "1" + pseudonym_digits("212.555.0100")
    )
    assert rewritten("JO@EXAMPLE.COM").lower() == rewritten("jo@example.com")
    date_formats = ["%Y-%m-%d", "%d.%m.%Y", "%m/%d/%Y", "%B %d, %Y", "%d %B %Y"]
    date = datetime(1990, 5, 17)
    assert (
        len(
            {
                datetime.strptime(rewritten(date.strftime(fmt)), fmt)
                for fmt in date_formats
            }
        )
        == 1
    )


def test_invalid_values_are_unchanged():
    assert Pseudonymizer(KEY).rewrite(INVALID_PII_TEXT) == (INVALID_PII_TEXT, [])


def test_detects_all_adjacent_values():
    text, spans = Pseudonymizer(KEY).rewrite(", ".join(PII_TYPE_BY_VALUE))
    assert [text[start : start + length] for _, start, length in spans] == [
        *map(rewritten, PII_TYPE_BY_VALUE)
    ]


def test_space_separated_values_are_pseudonymized_independently():
    rewrite = Pseudonymizer(KEY).rewrite
    pseudonyms = {
        value: rewritten(value)
        for value in [*PII_TYPE_BY_VALUE, *NON_ASCII_EMAILS, *OTHER_PII_VALUES]
    }
    assert all(value != pseudonym for value, pseudonym in pseudonyms.items())
    for first, second in product(pseudonyms, repeat=2):
        assert (
            rewrite(f"{first} {second}")[0]
            == f"{pseudonyms[first]} {pseudonyms[second]}"
        )


@pytest.mark.parametrize("address", NON_ASCII_EMAILS)
def test_email_pseudonym_preserves_unicode_script(address):
    def scripts_and_categories(text):
        return [(unicodedata.name(c).split()[0], unicodedata.category(c)) for c in text]

    pseudonym = rewritten(address)
    assert pseudonym.split("@")[0] != address.split("@")[0]
    assert scripts_and_categories(pseudonym) == scripts_and_categories(address)
    assert rewritten(pseudonym, steps=-1) == address


def test_date_iban_and_ipv6_pseudonyms_are_consistent_across_locales_and_formats():
    dates = ["17. Mai 1990", "17 mai 1990", "17 de mayo de 1990", "17 May 1990"]
    assert len({tuple(re.findall("[0-9]+", rewritten(date))) for date in dates}) == 1
    assert [rewritten(rewritten(date), steps=-1) for date in dates] == dates
    assert rewritten("gb82west12345698765432").upper() == rewritten(
        "GB82WEST12345698765432"
    )
    ip = ipaddress.ip_address("2001:db8::8a2e:370:7334")
    [pseudonymized_ip] = {
        ipaddress.ip_address(rewritten(notation)) for notation in (str(ip), ip.exploded)
    }
    assert pseudonymized_ip != ip


def test_key_is_required_and_omitted_from_repr():
    assert "made-up" not in repr(Pseudonymizer(KEY))
    with pytest.raises(ValueError, match="key"):
        Pseudonymizer(b"")


def test_pseudonyms_are_consistent_across_documents_and_partitions(spark):
    docs = make_numbered_documents(
        spark, [f"Call 212-555-{number % 50:04d}" for number in range(200)]
    )
    counts = pseudonymize(docs.repartition(4), KEY).groupBy("text").count().collect()
    assert [count for _, count in counts] == [4] * 50


def test_handles_edge_case_rows(docs, rows):
    result_df = pseudonymize(docs, KEY).selectExpr("doc_id", "text", "size(pii_spans)")
    expected = [
        (doc_id, text and rewritten(text), 2 * (doc_id == 14)) for doc_id, text in rows
    ]
    assert_same_rows(collect_rows(result_df), expected)
    assert_same_rows(
        collect_rows(restore_text(pseudonymize_text(docs, KEY), KEY)),
        collect_rows(docs),
    )


def test_query_replaces_all_contact_details_and_is_reversible(
    spark, sample_dir, configure
):
    configure({queries.PSEUDONYM_KEY_SETTING: KEY.decode()})
    originals = {row["doc_id"]: row["text"] for row in table(sample_dir, "documents")}
    pii_pattern = r"[\w.]+@[\w.]+\w|\+1 \(\d+\) [\d-]+|\d+\.\d+\.\d+\.\d+"
    n_matches = 0
    for row in collect_rows(queries.pseudonymized_documents(spark, sample_dir)):
        original = originals.pop(row["doc_id"])
        values = re.findall(pii_pattern, original)
        n_matches += len(values)
        assert not any(value in row["text"] for value in values)
        assert rewritten(row["text"], steps=-1) == original
    assert n_matches > 20 and not originals


def reference_pii_values(text):
    """Yield ``(type, value)`` for valid PII in the text, independently of the library's detector."""
    for i, word in enumerate(words := text.split()):
        value = word.strip(".,;:!?")
        digits = [int(digit) for digit in reversed(value) if digit in "0123456789"]
        luhn_sum = sum(digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        if re.fullmatch(r"[\w.]+@[\w.]+\.[a-z]+", value):
            yield "email", value
        elif (
            value.isdigit()
            and len(value) == 16
            and value[0] in "23456"
            and luhn_sum % 10 == 0
        ):
            yield "card", value
        elif phone := re.match(
            r"\+1 \(\d{3}\) \d{3}-\d{4}", " ".join(words[i : i + 3])
        ):
            yield "phone", phone[0]
        elif value.count(".") == 3 and value.replace(".", "").isdigit():
            yield "ipv4", str(ipaddress.IPv4Address(value))


def test_query_maps_reference_pii_one_to_one_to_valid_values(spark, sample_dir):
    originals = {r["doc_id"]: r["text"] for r in table(sample_dir, "documents")}
    mapping = set()
    for row in collect_rows(queries.pseudonymized_documents(spark, sample_dir)):
        before = originals[row["doc_id"]]
        after = row["text"]
        mapping.update(
            zip(reference_pii_values(before), reference_pii_values(after), strict=True)
        )
    assert all(old[0] == new[0] and old != new for old, new in mapping)
    assert len(mapping) == len(dict(mapping)) == len({new for _, new in mapping}) > 20
