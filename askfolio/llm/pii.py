"""Replace PII with keyed, format-preserving pseudonyms.

A pseudonym depends only on the key and the value. Equal values therefore map to the same pseudonym
across documents, tasks and runs without a lookup table or a shuffle, and distinct values do not
collide. Anyone with the key can restore the values, and value frequencies remain visible: this is
pseudonymization, not anonymization.
"""

import re
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, struct, when
from pyspark.sql.pandas.types import from_arrow_type

from askfolio.llm.batches import prepare_workers
from askfolio.llm.corpus import repartition_small_input, with_struct_fields
from askfolio.llm.feistel import FeistelPermutation
from askfolio.llm.pii_formats import PII_FORMATS, PiiFormat

# Every supported PII value contains a match for this pattern; other texts never leave the JVM.
_PII_PREFILTER_PATTERN = "[0-9@]|:[a-fA-F]"
_SEPARATOR = re.compile(r"\W")
# A value cannot start or end inside a word or number, except that a time may follow a date.
_BEFORE = r"(?<![A-Za-z0-9])"
_AFTER = r"(?:(?![A-Za-z0-9])|(?=T[0-9]{2}:))"

_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "length": pa.int64()})
_RESULT_TYPE = pa.struct({"text": pa.string(), "pii_spans": pa.list_(_SPAN_TYPE)})


class _Candidate(NamedTuple):
    start: int
    value: str
    form: PiiFormat

    @property
    def end(self) -> int:
        return self.start + len(self.value)


@dataclass(frozen=True)
class Pseudonymizer:
    """Replaces valid values of the given PII formats in text; ``steps=-1`` reverses ``steps=1``."""

    key: bytes = field(repr=False)
    formats: Sequence[PiiFormat] = PII_FORMATS
    steps: int = 1

    def __post_init__(self):
        if not self.key:
            raise ValueError("pseudonyms need a key")

    def rewrite(self, text: str) -> tuple[str, list[tuple[str, int, int]]]:
        """Return the rewritten text and the kind, start and length of each replacement in it."""
        parts, spans, last_end, offset = [], [], 0, 0
        for match in _resolve_overlaps(list(self._candidates(text))):
            if (
                replacement := match.form.rewrite(match.value, self._permute)
            ) != match.value:
                parts += text[last_end : match.start], replacement
                spans.append((match.form.kind, match.start + offset, len(replacement)))
                last_end = match.end
                offset = offset + len(replacement) - len(match.value)
        return "".join([*parts, text[last_end:]]), spans

    def _candidates(self, text: str) -> Iterator[_Candidate]:
        """Yield all valid matches in start order, including overlaps and valid shorter prefixes."""
        position = 0
        while any_match := self._any_format.search(text, position):
            position = any_match.start() + 1
            for pii_format, pattern in self._patterns:
                if match := pattern.match(text, any_match.start()):
                    prefixes = (
                        match[0][: sep.start()] for sep in _SEPARATOR.finditer(match[0])
                    )
                    for value in (match[0], *filter(pattern.fullmatch, prefixes)):
                        if pii_format.rewrite(
                            value, lambda number, size, tweak: number
                        ):
                            yield _Candidate(any_match.start(), value, pii_format)

    def _permute(self, number: int, size: int, tweak: str) -> int:
        return FeistelPermutation(self.key, tweak, size).shift(number, self.steps)

    @cached_property
    def _patterns(self) -> list[tuple[PiiFormat, re.Pattern]]:
        return [
            (pii_format, _compile_with_boundaries(pii_format.pattern))
            for pii_format in self.formats
        ]

    @cached_property
    def _any_format(self) -> re.Pattern:
        return _compile_with_boundaries(
            "|".join(pii_format.pattern for pii_format in self.formats) or "(?!)"
        )


def pseudonymize(
    docs: DataFrame, key: bytes, formats: Sequence[PiiFormat] = PII_FORMATS
) -> DataFrame:
    """Replace the PII in ``text`` and add ``pii_spans`` with each span's kind, start and length.

    Card numbers, IBANs, social security numbers, phone numbers, IP addresses, dates and email
    addresses in any script are replaced with valid values of the same format; no value maps to
    itself. Month names are recognized in English, German, French and Spanish. Values that fail
    validation, such as those with a wrong check digit, are left unchanged. Spans use zero-based
    code point offsets into the rewritten text.

    Each text is processed independently and in full, so duplicate rows remain identical. Null and
    empty texts are unchanged and have no spans. Other columns are passed through, except that an
    existing ``pii_spans`` column is overwritten. Empty input produces an empty result.
    """
    prepare_workers(docs.sparkSession)
    return with_struct_fields(
        repartition_small_input(docs), _rewrite_text(Pseudonymizer(key, formats))
    )


def pseudonymize_text(
    docs: DataFrame, key: bytes, formats: Sequence[PiiFormat] = PII_FORMATS
) -> DataFrame:
    """Like :func:`pseudonymize`, but only update ``text`` and add no columns."""
    return _with_rewritten_text(docs, Pseudonymizer(key, formats))


def restore_text(
    docs: DataFrame, key: bytes, formats: Sequence[PiiFormat] = PII_FORMATS
) -> DataFrame:
    """Reverse :func:`pseudonymize_text`. Restored dates may have different zero padding."""
    return _with_rewritten_text(docs, Pseudonymizer(key, formats, steps=-1))


def _with_rewritten_text(docs: DataFrame, pseudonymizer: Pseudonymizer) -> DataFrame:
    prepare_workers(docs.sparkSession)
    return repartition_small_input(docs).withColumn(
        "text", _rewrite_text(pseudonymizer)["text"]
    )


def _rewrite_text(pseudonymizer: Pseudonymizer) -> Column:
    @arrow_udf(from_arrow_type(_RESULT_TYPE))
    def rewrite(texts: pa.Array) -> pa.Array:
        results = [
            pseudonymizer.rewrite(t) if t else (None, []) for t in texts.to_pylist()
        ]
        return pa.array(results, _RESULT_TYPE)

    text = col("text")
    result = rewrite(when(text.rlike(_PII_PREFILTER_PATTERN), text))
    return struct(
        coalesce(result["text"], text).alias("text"),
        result["pii_spans"].alias("pii_spans"),
    )


def _resolve_overlaps(candidates: Sequence[_Candidate]) -> Iterator[_Candidate]:
    """Select the non-overlapping candidates that cover the most alphanumeric characters.

    Ties prefer validated formats, then fewer matches, then earlier ones. As a result, a
    variable-length phone number ends where the next value begins.
    """
    starts = [candidate.start for candidate in candidates]
    next_indices = [bisect_left(starts, candidate.end) for candidate in candidates]
    best_scores = [(0, 0, 0)] * (len(starts) + 1)
    is_selected = [False] * len(starts)
    for i, candidate in reversed(list(enumerate(candidates))):
        n_alnum = sum(map(str.isalnum, candidate.value))
        score = n_alnum, n_alnum * candidate.form.is_validated, -1
        score_if_selected = tuple(map(sum, zip(score, best_scores[next_indices[i]])))
        best_scores[i], is_selected[i] = max(
            (score_if_selected, True), (best_scores[i + 1], False)
        )
    i = 0
    while i < len(starts):
        if is_selected[i]:
            yield candidates[i]
        i = next_indices[i] if is_selected[i] else i + 1


def _compile_with_boundaries(pattern: str) -> re.Pattern:
    return re.compile(f"{_BEFORE}(?:{pattern}){_AFTER}")
