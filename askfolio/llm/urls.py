"""Column expressions to parse, normalise and resolve URLs, and to extract them from HTML."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    coalesce,
    concat,
    concat_ws,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    substr,
    transform,
    translate,
    when,
)

from askfolio.llm.corpus import let

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(\?[^#]*)?"

_MIRROR_PREFIX = r"^(?:www|m|amp)\.(?=[^/]+\.)"
_INDEX_SUFFIX = r"(?:/index\.(?:html?|php)|/)$"
_TRACKING_PARAMETER = r"^(?:utm_[a-z]+|gclid|fbclid|msclkid)="

_HIDDEN_MARKUP = r"(?is)<!--.*?(?:-->|\z)|<(script|style)\b.*?(?:</\1\s*>|\z)"
_CANONICAL_TAG = r"""(?i)<link\b[^<>]*\srel\s*=\s*["']?canonical\b[^<>]*>"""
_REFRESH_TAG = r"""(?i)<meta\b[^<>]*\shttp-equiv\s*=\s*["']?refresh\b[^<>]*>"""
_HREF = r"""(?i)\shref\s*=\s*["']?\s*([^\s"'>]+)"""
_REFRESH_URL = r"""(?i)[;,]\s*url\s*=\s*["']?([^\s"'>]+)"""


def ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lower-casing A to Z."""
    return ascii_lower(_extract_url_part(url, 1))


def url_path(url: Column) -> Column:
    """Extract the path, up to ``?`` or ``#``. Like the host, it is empty if ``://`` is missing."""
    return _extract_url_part(url, 2)


def address(url: Column) -> Column:
    """Normalise a URL to ``host/path?query``, dropping scheme and fragment; null without a host."""
    host = regexp_replace(url_host(url), r":(?:80|443)$", "")
    path = coalesce(nullif(url_path(url), lit("")), lit("/"))
    return when(host != "", concat(host, path, _extract_url_part(url, 3)))


def guess_redirect_target(url: Column) -> Column:
    """Guess where a URL redirects, based on common site conventions.

    Strips the mirror prefix, index file, trailing slash and tracking parameters.
    """
    query_params = F.filter(
        split(substr(_extract_url_part(url, 3), lit(2)), "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAMETER),
    )
    base_url = concat(
        lit("https://"),
        regexp_replace(url_host(url), _MIRROR_PREFIX, ""),
        regexp_replace(url_path(url), _INDEX_SUFFIX, ""),
    )
    return concat_ws("?", base_url, nullif(array_join(query_params, "&"), lit("")))


def extract_declared_targets(url: Column, html: Column) -> Column:
    """Extract the absolute URLs of a page's canonical link and meta refresh redirect, if present.

    Tags inside comments, scripts and styles are ignored.
    """

    def extract_targets(markup: Column) -> Column:
        references = array(
            regexp_extract(regexp_extract(markup, _CANONICAL_TAG, 0), _HREF, 1),
            regexp_extract(regexp_extract(markup, _REFRESH_TAG, 0), _REFRESH_URL, 1),
        )
        return transform(
            array_remove(references, ""),
            lambda reference: resolve_url(
                url, replace(reference, lit("&amp;"), lit("&"))
            ),
        )

    has_tag = html.rlike(f"{_CANONICAL_TAG}|{_REFRESH_TAG}")
    cleaned_html = regexp_replace(html, _HIDDEN_MARKUP, "")
    return when(has_tag, let(cleaned_html, extract_targets)).otherwise(array())


def resolve_url(base: Column, reference: Column) -> Column:
    """Resolve a reference against a base URL, following RFC 3986, section 5."""
    scheme = regexp_extract(base, r"^[^:/?#]*:", 0)
    path = regexp_extract(reference, r"^[^?#]*", 0)
    query = regexp_extract(reference, r"^[^?#]*(\?[^#]*)?", 1)
    base_dir = regexp_replace(url_path(base), r"/[^/]*$", "")
    path_and_query = (
        when(path.startswith("/"), concat(_remove_dot_segments(path), query))
        .when(
            path != "",
            concat(_remove_dot_segments(concat_ws("/", base_dir, path)), query),
        )
        .when(query != "", concat(url_path(base), query))
        .otherwise(concat(url_path(base), _extract_url_part(base, 3)))
    )
    return (
        when(reference.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), reference)
        .when(reference.startswith("//"), concat(scheme, reference))
        .otherwise(concat(scheme, lit("//"), url_host(base), path_and_query))
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, group)


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            when(segment == "..", regexp_replace(acc, r"/[^/]*$", ""))
            .when(segment == ".", acc)
            .otherwise(concat_ws("/", acc, segment))
        )

    terminated_path = regexp_replace(path, r"(/\.\.?)$", "$1/")
    return aggregate(
        split(substr(terminated_path, lit(2)), "/"), lit(""), apply_segment
    )
