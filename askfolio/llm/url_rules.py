"""Allow and block rules for URLs, resolved by longest match.

A list of rules is compiled into the query plan, which avoids a shuffle and scales to a few thousand
rules. A DataFrame of rules, such as a blocklist of millions of sites, is joined instead. Both
strategies give the same result.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    least,
    left,
    length,
    lit,
    regexp_count,
    sequence,
    struct,
    transform,
    when,
)

from askfolio.llm.corpus import let
from askfolio.llm.skew import SkewSafeLookup
from askfolio.llm.urls import ascii_lower
from askfolio.workspace import materialize

ALLOW = "allow"
BLOCK = "block"

_INCOMPLETE_RULE_MESSAGE = f"a rule needs a host and the verdict {ALLOW} or {BLOCK}"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK) or not self.host:
            raise ValueError(_INCOMPLETE_RULE_MESSAGE)

    @property
    def name(self) -> str:
        return self.host + self.path


Rules = Sequence[UrlRule] | DataFrame
"""A DataFrame has the columns of :class:`UrlRule`. Duplicates are allowed; a null path is ``/``."""


def with_best_rules(urls_df: DataFrame, rules: Rules) -> DataFrame:
    """Add ``fit`` and ``served`` columns to rows with ``host``, ``path`` and a unique ``row_no``.

    ``fit`` holds the ``name`` and ``verdict`` of the longest matching rule, or null if none match.
    Allow rules win ties. ``served`` is the same, except that an empty path is treated as ``/``.
    """
    if isinstance(rules, DataFrame):
        return _with_joined_rules(
            materialize(urls_df, "unjudged-urls"), _build_rule_lookup(rules)
        )
    paths = {"fit": col("path"), "served": _path_or_root()}
    return urls_df.withColumns(
        {name: _compile_rules(path, rules) for name, path in paths.items()}
    )


def _path_or_root() -> Column:
    return when(col("path") == "", "/").otherwise(col("path"))


def _compile_rules(path: Column, rules: Sequence[UrlRule]) -> Column:
    def find_first_match(dotted_host: Column) -> Column:
        matches = [
            when(
                dotted_host.endswith(ascii_lower(lit(f".{rule.host}")))
                & path.startswith(rule.path),
                struct(
                    lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")
                ),
            )
            for rule in sorted(
                rules, key=lambda r: (-len(r.name), r.verdict != ALLOW, r.name)
            )
        ]
        return coalesce(
            *matches, lit(None).cast("struct<name: string, verdict: string>")
        )

    return let(concat(lit("."), "host"), find_first_match)


def _build_rule_lookup(rules: DataFrame) -> SkewSafeLookup:
    """Build a lookup of the highest-priority ``rule`` per ``target`` (site and path prefix).

    The ``rule`` struct is ordered so that higher-priority rules sort first.
    """
    is_valid = col("verdict").isin(ALLOW, BLOCK) & (col("host") != "")
    if not rules.filter(~is_valid.eqNullSafe(True)).isEmpty():
        raise ValueError(_INCOMPLETE_RULE_MESSAGE)
    prefix = coalesce("path", lit("/"))
    name = concat("host", prefix)
    rule = struct(
        (-length(name)).alias("shortness"),
        (col("verdict") != ALLOW).alias("loses_ties"),
        name.alias("name"),
        "verdict",
    )
    join_key = struct(ascii_lower(col("host")).alias("site"), prefix.alias("prefix"))
    best_rules = rules.groupBy(join_key.alias("target")).agg(F.min(rule).alias("rule"))
    return SkewSafeLookup(best_rules, "target", "url-rules")


def _with_joined_rules(urls_df: DataFrame, rule_lookup: SkewSafeLookup) -> DataFrame:
    """Join URLs to rules on site and path prefix, using only the prefix lengths that have rules.

    This limits fan-out to one rule per site and prefix length, even for a site with a million rules.
    """
    prefix_lengths = collect_set(length("target.prefix")).alias("lengths")
    site_lookup = SkewSafeLookup(
        rule_lookup.rows.groupBy("target.site").agg(prefix_lengths),
        "site",
        "ruled-sites",
    )
    max_dots = site_lookup.rows.agg(F.max(_count_dots("site"))).first()[0] or 0
    host_suffixes = transform(
        sequence(lit(0), least(_count_dots("host"), lit(max_dots))),
        lambda n_dots: call_function(
            "substring_index", col("host"), lit("."), -1 - n_dots
        ),
    )
    candidate_sites = urls_df.select(
        "row_no", "path", explode(host_suffixes).alias("site")
    )
    prefix_length = col("length")
    candidate_keys = (
        site_lookup.join(candidate_sites, "row_no")
        .withColumn("length", explode("lengths"))
        .filter(prefix_length <= length(_path_or_root()))
        .select(
            "row_no",
            (prefix_length <= length("path")).alias("is_written"),
            struct("site", left(_path_or_root(), prefix_length).alias("prefix")).alias(
                "target"
            ),
        )
    )
    matches_by_url = rule_lookup.join(candidate_keys, "row_no").groupBy("row_no")
    rule_exprs = {"fit": when(col("is_written"), col("rule")), "served": col("rule")}
    best_rules = matches_by_url.agg(
        *(F.min(rule).alias(name) for name, rule in rule_exprs.items())
    )
    return urls_df.join(best_rules, "row_no", "left")


def _count_dots(host_col: str) -> Column:
    return regexp_count(host_col, lit(r"\."))
