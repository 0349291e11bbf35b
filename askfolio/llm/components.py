"""Connected components for graphs of any size, using only DataFrame operations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from askfolio.llm.skew import SkewSafeLookup
from askfolio.workspace import materialize


def connected_components(edges: DataFrame) -> SkewSafeLookup:
    """Map each ``node`` that has an edge to its ``component``, identified by a member node.

    ``edges`` has the columns ``node`` and ``neighbour``. Edge direction, duplicates, self-loops and
    edges with a null endpoint are ignored.

    In each iteration, every node points to the lowest-ranked of itself and its neighbours, then
    merges into its grandparent (pointer jumping). The graph is contracted until no edges remain.
    It shrinks geometrically, so the iteration count is logarithmic even for long chains. Each
    iteration is materialised to truncate the lineage.
    """
    links = edges.filter(col("node") != col("neighbour")).select("node", "neighbour")
    links = materialize(links, "links")
    parent_lookups = [_choose_parents(links, 0)]
    while not (
        links := materialize(_contract(links, parent_lookups[-1]), "links")
    ).isEmpty():
        parent_lookups.append(_choose_parents(links, len(parent_lookups)))

    components = parent_lookups.pop()
    for parents in reversed(parent_lookups):
        components = SkewSafeLookup(
            _relabel_components(parents, components), "node", "components"
        )
    return components


def merge_components(components: SkewSafeLookup, edges: DataFrame) -> SkewSafeLookup:
    """Update components with new edges between component ids or previously isolated nodes."""
    merges = connected_components(edges)
    if merges.is_empty:
        return components
    new_nodes = merges.rows.join(components.rows, "node", "left_anti")
    return SkewSafeLookup(
        _relabel_components(components, merges).unionByName(new_nodes),
        "node",
        "components",
    )


def with_component(
    rows: DataFrame, components: SkewSafeLookup, salt_col: str
) -> DataFrame:
    """Add the ``component`` of each row's ``node``. An isolated node is its own component."""
    joined = components.join(rows, salt_col, "left")
    return joined.withColumn("component", coalesce("component", "node"))


def _choose_parents(links: DataFrame, iteration: int) -> SkewSafeLookup:
    """Choose the node that each node merges into.

    The first two iterations rank nodes in natural order, which collapses star graphs immediately.
    Later ones use a pseudorandom order that is reseeded every two iterations.
    """

    def rank_key(column: str) -> Column:
        priority = xxhash64(column, lit(iteration // 2)) if iteration > 1 else lit(0)
        return struct(priority.alias("draw"), col(column).alias("name"))

    min_endpoint = least(rank_key("node"), rank_key("neighbour")).alias("first")
    endpoints = links.select(
        explode(array("node", "neighbour")).alias("end"), min_endpoint
    )
    parent = F.min("first")["name"].alias("component")
    pointers = SkewSafeLookup(
        endpoints.groupBy(col("end").alias("node")).agg(parent), "node", "pointers"
    )
    return SkewSafeLookup(_relabel_components(pointers, pointers), "node", "parents")


def _contract(links: DataFrame, parents: SkewSafeLookup) -> DataFrame:
    for _ in range(2):
        links = parents.join(links, "neighbour").select(
            col("neighbour").alias("node"), col("component").alias("neighbour")
        )
    return (
        links.filter(col("node") != col("neighbour"))
        .select(
            least("node", "neighbour").alias("node"),
            greatest("node", "neighbour").alias("neighbour"),
        )
        .distinct()
    )


def _relabel_components(
    components: SkewSafeLookup, merges: SkewSafeLookup
) -> DataFrame:
    members = components.rows.selectExpr("node AS member", "component AS node")
    return with_component(members, merges, "member").selectExpr(
        "member AS node", "component"
    )
