"""PII formats: detection patterns, validation and format-preserving pseudonymization.

Each format's rewrite function takes the matched text and a ``permute(number, size, tweak)``
callable. It returns another valid value with the same layout, or None if the text is invalid.
"""

import ipaddress
import math
import re
import string
import unicodedata
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cache, partial

Permute = Callable[[int, int, str], int]

MIN_DATE = date(1900, 1, 1)
MAX_DATE = date(2099, 12, 31)

# Month names in English, German, French and Spanish.
MONTHS = {
    "en": "January February March April May June July August September October November December",
    "de": "Januar Februar März April Mai Juni Juli August September Oktober November Dezember",
    "fr": "janvier février mars avril mai juin juillet août septembre octobre novembre décembre",
    "es": """enero febrero marzo abril mayo junio julio agosto septiembre octubre noviembre
        diciembre""",
}
# Per-language pattern templates for dates that spell out the month name.
_NAMED_DATE_LAYOUTS = (
    ("en", "{month} {day},? {year}"),
    ("en", "{day} {month} {year}"),
    ("de", r"{day}\.? {month} {year}"),
    ("fr", "(?:1er|{day}) {month} {year}"),
    ("es", "{day} de {month} de {year}"),
)

_DATE_FIELD = r"1er|[0-9]+|[^\W0-9]{3,}"
_MAX_LETTER_CODE_POINT = 0x323AF
_COMBINING_MARKS = "".join(
    c for c in map(chr, range(0x3100)) if unicodedata.category(c).startswith("M")
)
_OCTETS_BY_DIGITS = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
_SSN_AREAS = [area for area in range(1, 900) if area != 666]


@dataclass(frozen=True)
class PiiFormat:
    """A PII format. Every value must contain a digit, an ``@`` or an interior colon.

    When matches overlap, formats with ``is_validated`` set take precedence.
    """

    kind: str
    pattern: str
    rewrite: Callable[[str, Permute], str | None]
    is_validated: bool = True


def _permute_mixed_radix(
    values: Sequence, domains: Sequence[Sequence], permute: Permute, tweak: str
) -> list:
    """Encode values as a mixed-radix number over their domains, permute it and decode the result."""
    number = 0
    for value, domain in zip(values, domains):
        number = number * len(domain) + domain.index(value)
    number = permute(number, math.prod(map(len, domains)), tweak)
    result = []
    for domain in reversed(domains):
        number, index = divmod(number, len(domain))
        result.append(domain[index])
    return result[::-1]


def _permute_characters(text: str, permute: Permute, tweak: str) -> str:
    """Substitute digits and letters within their script, preserving case and other characters."""
    lowercased = [_reversible_lower(character) for character in text]
    alphabets = [_get_alphabet(character) for character in lowercased]
    shape = "".join(alphabet[0] for alphabet in alphabets)
    permuted = _permute_mixed_radix(lowercased, alphabets, permute, f"{tweak}:{shape}")
    return "".join(
        new if old == _reversible_lower(old) else new.upper()
        for old, new in zip(text, permuted)
    )


def _reversible_lower(character: str) -> str:
    """Lowercase a character only if uppercasing the result restores the original."""
    return character.lower() if character.lower().upper() == character else character


def _get_alphabet(character: str) -> str:
    """Return the substitution alphabet for a non-uppercase character."""
    if not character.isascii():
        return _unicode_alphabets().get(character, character)
    ascii_alphabets = (string.digits, string.ascii_lowercase)
    return next(
        (alphabet for alphabet in ascii_alphabets if character in alphabet), character
    )


@cache
def _unicode_alphabets() -> dict[str, str]:
    """Map non-ASCII letters, digits and marks to alphabets grouped by script and category.

    The script is the first word of the character's Unicode name. Characters added after Unicode
    3.2 get separate alphabets, so a Unicode upgrade never changes the pseudonyms of older ones.
    """
    scripts = defaultdict(list)
    alphabets = defaultdict(list)
    for character in map(chr, range(0x80, _MAX_LETTER_CODE_POINT + 1)):
        if (character.isalnum() or character in _COMBINING_MARKS) and _reversible_lower(
            character
        ) == character:
            in_unicode_3_2 = bool(unicodedata.ucd_3_2_0.name(character, ""))
            uppercase = character.upper()
            has_uppercase = uppercase != character == _reversible_lower(uppercase)
            char_class = (
                unicodedata.category(character),
                has_uppercase,
                in_unicode_3_2,
                character > "\uffff",
            )
            scripts[
                unicodedata.name(character, "").partition(" ")[0], char_class
            ].append(character)
    for (script, char_class), chars in scripts.items():
        alphabets[script if len(chars) > 1 else "", char_class] += chars
    return {
        char: alphabet
        for alphabet in map("".join, alphabets.values())
        for char in alphabet
    }


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _apply_layout(
    text: str, replacements: Iterable[str], pattern: str = "[0-9]"
) -> str:
    replacement_iter = iter(replacements)
    return re.sub(pattern, lambda _: next(replacement_iter), text)


def luhn_check_digit(digits: str) -> str:
    """Compute the Luhn check digit to append to the given card digits."""
    weighted = (
        int(digit) * (2 - index % 2) for index, digit in enumerate(reversed(digits))
    )
    return str(-sum(value // 10 + value % 10 for value in weighted) % 10)


def iban_check_digits(country: str, account: str) -> str:
    number = int(
        "".join(str(int(character, 36)) for character in f"{account}{country}00")
    )
    return f"{98 - number % 97:02d}"


def _pseudonymize_email(text: str, permute: Permute) -> str:
    """Pseudonymize an email address, preserving the TLD and mapping each domain consistently."""
    mailbox, _, domain = text.partition("@")
    *labels, tld = domain.split(".")
    new_labels = [_permute_characters(label, permute, "domain") for label in labels]
    return f"{_permute_characters(mailbox, permute, 'mailbox')}@{'.'.join([*new_labels, tld])}"


def _pseudonymize_card(text: str, permute: Permute) -> str | None:
    """Pseudonymize a card number, preserving the first digit, which identifies the network."""
    digits = _extract_digits(text)
    if luhn_check_digit(digits[:-1]) != digits[-1]:
        return None
    payload = digits[0] + _permute_characters(
        digits[1:-1], permute, f"card:{digits[0]}"
    )
    return _apply_layout(text, payload + luhn_check_digit(payload))


def _pseudonymize_iban(text: str, permute: Permute) -> str | None:
    compact = text.replace(" ", "")
    country = compact[:2]
    check_digits = compact[2:4]
    account = compact[4:]
    # Exclude lowercase hex digests, since 1 in 97 would pass the checksum by chance.
    is_plausible = text.isupper() or (
        text.islower() and not re.fullmatch("[0-9a-f]{32}", text)
    )
    if (
        len(account) < 11
        or not is_plausible
        or iban_check_digits(country, account) != check_digits
    ):
        return None
    account = _permute_characters(account, permute, f"iban:{country.upper()}")
    return _apply_layout(
        text, country + iban_check_digits(country, account) + account, "[^ ]"
    )


def _pseudonymize_north_american_phone(text: str, permute: Permute) -> str | None:
    digits = _extract_digits(text)
    national = int(digits[-10:])
    valid_range = range(2 * 10**9, 10**10)
    if national not in valid_range:
        return None
    return _apply_layout(
        text,
        f"{digits[:-10]}{_permute_mixed_radix([national], [valid_range], permute, 'phone')[0]}",
    )


def _pseudonymize_international_phone(text: str, permute: Permute) -> str:
    """Pseudonymize a phone number, preserving the first two digits (the country or region)."""
    digits = _extract_digits(text)
    region = digits[:2]
    return _apply_layout(
        text, region + _permute_characters(digits[2:], permute, f"phone:{region}")
    )


def _pseudonymize_ssn(text: str, permute: Permute) -> str | None:
    parts = list(map(int, text.split("-")))
    domains = [_SSN_AREAS, range(1, 100), range(1, 10_000)]
    if not all(part in domain for part, domain in zip(parts, domains)):
        return None
    return "{:03d}-{:02d}-{:04d}".format(
        *_permute_mixed_radix(parts, domains, permute, "ssn")
    )


def _pseudonymize_ipv4(text: str, permute: Permute) -> str | None:
    """Pseudonymize an IPv4 address, preserving the number of digits in each octet."""
    octets = text.split(".")
    values = list(map(int, octets))
    domains = [_OCTETS_BY_DIGITS[len(octet)] for octet in octets]
    if not all(value in domain for value, domain in zip(values, domains)):
        return None
    tweak = f"ipv4:{[len(octet) for octet in octets]}"
    return ".".join(map(str, _permute_mixed_radix(values, domains, permute, tweak)))


def _pseudonymize_ipv6(text: str, permute: Permute) -> str | None:
    """Pseudonymize an IPv6 address, preserving the first group.

    Every other group keeps its number of significant digits.
    """
    try:
        ipaddress.IPv6Address(text)
    except ValueError:
        return None
    prefix = text[:4]
    suffix = text[4:]
    group_pattern = "[1-9a-fA-F][0-9a-fA-F]*"
    groups = re.findall(group_pattern, suffix)
    domains = [range(16 ** (len(digits) - 1), 16 ** len(digits)) for digits in groups]
    tweak = f"ipv6:{prefix.lower()}:{[len(digits) for digits in groups]}"
    values = _permute_mixed_radix(
        [int(digits, 16) for digits in groups], domains, permute, tweak
    )
    hex_format = "X" if text.isupper() else "x"
    return prefix + _apply_layout(
        suffix, (format(value, hex_format) for value in values), group_pattern
    )


def _pseudonymize_date(
    text: str, permute: Permute, months: Sequence[str] = ()
) -> str | None:
    """Pseudonymize a date consistently across formats and languages, with one exception.

    Slash-separated dates are parsed month first, unless the first number is above 12. Those dates
    are permuted only among days above 12, so the pseudonym also parses as day first.
    """
    fields = re.findall(_DATE_FIELD, text)
    has_month_name = not all(field.isdigit() for field in fields)
    needs_day_above_12 = "/" in text and len(fields[0]) == 2 and int(fields[0]) > 12
    if fields[0].isalpha() or (
        "/" in text and len(fields[0]) <= 2 and not needs_day_above_12
    ):
        order = "mdy"
    else:
        order = "ymd" if len(fields[0]) == 4 else "dmy"

    old_fields = dict(zip(order, fields))
    try:
        month = (
            months.index(old_fields["m"]) + 1
            if has_month_name
            else int(old_fields["m"])
        )
        value = date(
            int(old_fields["y"]), month, int(old_fields["d"].removesuffix("er"))
        )
    except ValueError:
        return None
    if not MIN_DATE <= value <= MAX_DATE:
        return None

    ordinals = range(MIN_DATE.toordinal(), MAX_DATE.toordinal() + 1)
    while True:
        value = date.fromordinal(
            _permute_mixed_radix([value.toordinal()], [ordinals], permute, "date")[0]
        )
        if value.day > 12 or not needs_day_above_12:
            break
    width = 1 if has_month_name else min(len(old_fields["m"]), len(old_fields["d"]))
    month_text = (
        months[value.month - 1] if has_month_name else f"{value.month:0{width}d}"
    )
    new_fields = {"y": str(value.year), "m": month_text, "d": f"{value.day:0{width}d}"}
    return _apply_layout(text, (new_fields[field] for field in order), _DATE_FIELD)


def _build_named_date_format(language: str, layout: str) -> PiiFormat:
    months = MONTHS[language].split()
    pattern = layout.format(
        day="[0-9]{1,2}", month=f"(?:{'|'.join(months)})", year="[0-9]{4}"
    )
    return PiiFormat("date", pattern, partial(_pseudonymize_date, months=months))


_MAILBOX = rf"\w[\w{_COMBINING_MARKS}.%+-]{{0,63}}+"
_DOMAIN = rf"(?:[\w{_COMBINING_MARKS}-]{{1,63}}\.){{1,8}}(?:[A-Za-z]{{2,24}}|[^\W\d_]{{2,24}})"
_IBAN_START = "[A-Za-z]{2}[0-9]{2}"
_IBAN_CHARACTER = "[A-Za-z0-9]"
_IBAN_GROUP = f"(?: {_IBAN_CHARACTER}{{4}})"
_PHONE_DIGIT = "(?:[ .()-]{0,2}[0-9])"

PII_FORMATS = (
    PiiFormat("email", f"{_MAILBOX}@{_DOMAIN}", _pseudonymize_email),
    PiiFormat("iban", f"{_IBAN_START}{_IBAN_CHARACTER}{{11,30}}", _pseudonymize_iban),
    PiiFormat(
        "iban",
        f"{_IBAN_START}{_IBAN_GROUP}{{2,7}}(?: {_IBAN_CHARACTER}{{1,3}})?",
        _pseudonymize_iban,
    ),
    PiiFormat(
        "card",
        r"[2-6][0-9]{12,18}|[2-6][0-9]{3}(?:[ -][0-9]{4}){3}",
        _pseudonymize_card,
    ),
    PiiFormat("card", r"3[0-9]{3}[ -][0-9]{6}[ -][0-9]{4,5}", _pseudonymize_card),
    PiiFormat("ssn", r"[0-9]{3}-[0-9]{2}-[0-9]{4}", _pseudonymize_ssn),
    PiiFormat(
        "ipv4",
        r"(?<![0-9]\.)[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?!\.[0-9])",
        _pseudonymize_ipv4,
    ),
    PiiFormat(
        "ipv6", r"[0-9a-fA-F]{4}(?:::?[0-9a-fA-F]{1,4}){1,7}", _pseudonymize_ipv6
    ),
    PiiFormat(
        "phone",
        r"(?:\+1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}|\+1 ?[0-9]{10}",
        _pseudonymize_north_american_phone,
    ),
    PiiFormat(
        "phone",
        rf"\+(?:1{_PHONE_DIGIT}{{7,10}}|[2-9]{_PHONE_DIGIT}{{7,14}})",
        _pseudonymize_international_phone,
        is_validated=False,
    ),
    PiiFormat(
        "date",
        r"[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2}",
        _pseudonymize_date,
    ),
    PiiFormat(
        "date",
        r"[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}|[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}",
        _pseudonymize_date,
    ),
    *(
        _build_named_date_format(language, layout)
        for language, layout in _NAMED_DATE_LAYOUTS
    ),
)
