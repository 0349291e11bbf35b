"""Prompt templates with ``{name}`` placeholders.

``{{`` and ``}}`` are escapes for single braces, and any other brace is an error. Braces inside
substituted values are treated as literal text.
"""

import re
from collections.abc import Collection, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    forall,
    lit,
    regexp_extract_all,
    transform,
    when,
)

_TOKEN_PATTERN = r"\{\{|\}\}|\{[A-Za-z_0-9]+\}|[^{}]+|[{}]"
_ESCAPED_BRACES = {"{{": "{", "}}": "}"}


def validate_template(template: str, names: Collection[str]) -> None:
    """Raise ``ValueError`` for an unescaped brace or a placeholder that is not in ``names``."""
    allowed = _allowed_markers(names)
    for token in re.findall(_TOKEN_PATTERN, template):
        if token[0] in "{}" and token not in allowed:
            raise ValueError(
                f"the template holds {token!r}, but may only hold {allowed}"
            )


def render_template(template: str, values: Mapping[str, Column]) -> Column:
    """Render the same template for every row. A null value makes the result null."""
    validate_template(template, values)
    replacements = _replacements(values)
    parts = [
        replacements[t] if t in replacements else lit(t)
        for t in re.findall(_TOKEN_PATTERN, template)
    ]
    return concat(lit(""), *parts)


def tokenize_template(template: Column) -> Column:
    """Split a column of templates into placeholder, brace and literal text tokens."""
    return regexp_extract_all(template, lit(_TOKEN_PATTERN), 0)


def is_valid_template(tokens: Column, names: Collection[str]) -> Column:
    """Check the output of :func:`tokenize_template` by the rules of :func:`validate_template`."""
    return forall(
        tokens,
        lambda token: token.isin(_allowed_markers(names)) | ~token.rlike("^[{}]"),
    )


def render_template_tokens(tokens: Column, values: Mapping[str, Column]) -> Column:
    """Render a per-row template from the output of :func:`tokenize_template`."""

    def resolve_token(token: Column) -> Column:
        resolved = token
        for marker, value in _replacements(values).items():
            resolved = when(token == marker, value).otherwise(resolved)
        return resolved

    return array_join(transform(tokens, resolve_token), "")


def _allowed_markers(names: Collection[str]) -> list[str]:
    return [*(f"{{{name}}}" for name in names), *_ESCAPED_BRACES]


def _replacements(values: Mapping[str, Column]) -> dict[str, Column]:
    braces = {escaped: lit(literal) for escaped, literal in _ESCAPED_BRACES.items()}
    return {f"{{{name}}}": value for name, value in values.items()} | braces
