"""Filter URLs by rule, propagating blocks across redirects and canonical links without UDFs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    lit,
    monotonically_increasing_id,
    posexplode,
    when,
)

from askfolio.llm import urls
from askfolio.llm.components import connected_components, with_component
from askfolio.llm.corpus import let, repartition_small_input
from askfolio.llm.skew import with_group_aggregates
from askfolio.llm.url_rules import ALLOW, BLOCK, Rules, with_best_rules
from askfolio.workspace import materialize


def filter_urls(
    pages: DataFrame,
    rules: Rules,
    redirects: DataFrame | None = None,
    *,
    allow_shields_aliases: bool = False,
    guess_redirects: bool = True,
) -> DataFrame:
    """Assign each page an allow or block verdict based on its URL and its aliases.

    Aliases are the URLs in the same connected component of the undirected graph of canonical links,
    meta refresh tags, the given redirects and :func:`urls.guess_redirect_target`. They need not
    have been crawled. A page that matches a rule gets that rule's verdict, so an explicit allow
    overrides any blocked alias. Any other page is blocked if an alias is, and allowed otherwise.

    Returns one row per input row, including duplicates: ``page_id``, ``host``, ``path``, ``rule``,
    ``verdict``, ``alias_group`` (the smallest normalised URL among the aliases) and
    ``inherited_rule`` (the rule that blocks the page through an alias). A null or malformed URL has
    an empty host and path, has no aliases and is allowed. Null HTML contributes no links, and HTML
    is never truncated. Other columns are ignored, and empty input produces an empty result.

    Args:
        pages: Rows of ``page_id``, ``url`` and ``html``.
        rules: A list of ``UrlRule``, or a DataFrame of any size with the same columns.
        redirects: Rows of ``url`` and ``location``, for example from a crawler log.
        allow_shields_aliases: Whether an explicitly allowed URL also stops blocks from propagating
            to its aliases. Off by default, because any page can declare itself such an alias.
        guess_redirects: Whether to include :func:`urls.guess_redirect_target` edges. If false,
            blocks propagate only through declared links and logged redirects.
    """
    references = _extract_url_references(
        repartition_small_input(pages.select("page_id", "url", "html")), redirects
    )
    parsed_urls = references.select(
        "page_id",
        "is_page",
        urls.url_host(col("url")).alias("host"),
        urls.url_path(col("url")).alias("path"),
        urls.address(col("url")).alias("node"),
        urls.address(col("source")).alias("source"),
        let(urls.guess_redirect_target(col("url")), urls.address).alias("usual"),
        monotonically_increasing_id().alias("row_no"),
    )
    urls_with_rules = materialize(with_best_rules(parsed_urls, rules), "urls")

    neighbours = array("source", "usual") if guess_redirects else array("source")
    edges = urls_with_rules.select("node", explode(neighbours).alias("neighbour"))
    grouped = with_component(urls_with_rules, connected_components(edges), "row_no")
    direct_verdict = col("fit.verdict")
    grouped = with_group_aggregates(
        grouped.withColumn(
            "component", coalesce("component", col("row_no").cast("string"))
        ),
        "component",
        "row_no",
        alias_group=(F.min, "node"),
        blocked_by=(F.min, when(col("served.verdict") == BLOCK, col("served.name"))),
        has_allow=(F.max, col("served.verdict").eqNullSafe(ALLOW)),
    )

    is_exempt = col("has_allow") & lit(allow_shields_aliases)
    inherited_rule = when(direct_verdict.isNull() & ~is_exempt, col("blocked_by"))
    verdict = coalesce(
        direct_verdict, when(inherited_rule.isNull(), ALLOW).otherwise(BLOCK)
    )
    return grouped.filter("is_page").select(
        "page_id",
        "host",
        "path",
        col("fit.name").alias("rule"),
        verdict.alias("verdict"),
        "alias_group",
        inherited_rule.alias("inherited_rule"),
    )


def _extract_url_references(pages: DataFrame, redirects: DataFrame | None) -> DataFrame:
    """Return one ``source``, ``url`` row for each page or redirect URL and each of its targets."""
    source = col("source")
    source_and_targets = concat(
        array(source), urls.extract_declared_targets(source, col("html"))
    )
    page_references = (
        pages.withColumnRenamed("url", "source")
        .select("page_id", source, posexplode(source_and_targets).alias("place", "url"))
        .select("page_id", (col("place") == 0).alias("is_page"), source, "url")
    )
    if redirects is None:
        return page_references
    endpoints = explode(array(source, urls.resolve_url(source, col("location"))))
    redirect_references = (
        redirects.select(col("url").alias("source"), "location")
        .dropna()
        .select(lit(False).alias("is_page"), source, endpoints.alias("url"))
    )
    return page_references.unionByName(redirect_references, allowMissingColumns=True)
