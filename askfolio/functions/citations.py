"""Formatting of titles, context text and source citations for retrieved passages."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    get,
    lit,
    regexp_extract,
    replace,
    substring_index,
    transform,
    when,
    zip_with,
)

from askfolio.functions.templates import render_template

# The Markdown block that the chat app shows for one source. Whitespace is significant.
SOURCE_BLOCK = (
    "\n  ### Source {number}:\n\n  **Document: {title}**\n\n  > ...{quote}...\n\n\n  \n\n  "
    + "=" * 112
    + "\n    "
)


def file_name(path: Column) -> Column:
    return substring_index(path, "/", -1)


def top_level_folder(path: Column) -> Column:
    """Return the first folder of a relative path, or an empty string if it has no slash."""
    return regexp_extract(path, "^([^/]*)/", 1)


def display_title(title: Column, path: Column) -> Column:
    """Return the title, falling back to the file name and then to ``unknown``."""
    return coalesce(when(title != "", title), file_name(path), lit("unknown"))


def context_text(texts: Column) -> Column:
    """Join the non-null passage texts with blank lines; empty if there are none."""
    return concat_ws("\n\n", texts)


def source_names(paths: Column, chunk_numbers: Column) -> Column:
    """Label each passage as ``<path>#<chunk number>``."""
    return zip_with(
        paths, chunk_numbers, lambda path, number: concat_ws("#", path, number)
    )


def format_sources(titles: Column, texts: Column) -> Column:
    """Render passages as numbered, titled Markdown quotes; empty if there are none."""

    def render_source(text: Column, index: Column) -> Column:
        quote = replace(coalesce(text, lit("")), lit("\n"), lit("\n > "))
        number = (index + 1).cast("string")
        return render_template(
            SOURCE_BLOCK,
            {"number": number, "title": get(titles, index), "quote": quote},
        )

    return concat_ws("", transform(texts, render_source))
