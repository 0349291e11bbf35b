import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, spark_partition_id

from askfolio.llm import components
from askfolio.llm.components import connected_components
from askfolio.llm.skew import SkewSafeLookup, with_group_aggregates
from tests.plain import group_rows

NO_SKEW_HANDLING_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.enabled": "false",
}


def collect_components(spark, nodes, neighbours):
    edges_df = spark.createDataFrame(pa.table({"node": nodes, "neighbour": neighbours}))
    rows_by_component = group_rows(
        connected_components(edges_df).rows.collect(), "component"
    )
    assert all(
        component in {row.node for row in rows}
        for component, rows in rows_by_component.items()
    )
    return sorted(
        sorted(row.node for row in rows) for rows in rows_by_component.values()
    )


def largest_partition_fraction(df):
    sizes = df.groupBy(spark_partition_id()).count().collect()
    return max(size for _, size in sizes) / sum(size for _, size in sizes)


def test_random_graph_matches_brute_force(spark, without_broadcasts):
    endpoints = np.random.default_rng(0).integers(0, 300, (2, 130))
    groups = []
    for edge in (set(pair) for pair in endpoints.T.tolist() if pair[0] != pair[1]):
        overlapping = [group for group in groups if group & edge]
        groups = [group for group in groups if not group & edge] + [
            edge.union(*overlapping)
        ]
    assert collect_components(spark, *endpoints) == sorted(map(sorted, groups))


def test_ignores_self_loops_duplicate_edges_and_null_endpoints(spark):
    assert collect_components(
        spark, ["a", "b", "c", "d", None], ["b", "a", "c", None, "e"]
    ) == [["a", "b"]]


def test_long_ordered_chain_converges_in_few_iterations(spark, monkeypatch):
    contract, calls = components._contract, []
    monkeypatch.setattr(
        components, "_contract", lambda *args: calls.append(1) or contract(*args)
    )
    assert collect_components(spark, np.arange(999), np.arange(1, 1000)) == [
        list(range(1000))
    ]
    assert len(calls) <= 12


def test_group_aggregates_and_lookups_spread_hot_key_across_partitions(
    spark, configure, without_broadcasts
):
    configure(NO_SKEW_HANDLING_CONF)
    skewed_df = spark.range(10_000).withColumn("key", expr("IF(id % 10 = 0, id, 1)"))
    aggregated_df = with_group_aggregates(
        skewed_df, "key", "id", low=(F.min, "id"), n=(F.sum, lit(1))
    )
    assert (
        aggregated_df.filter("low = key AND n = IF(key = 1, 9000, 1)").count() == 10_000
    )
    lookup = SkewSafeLookup(
        spark.range(5000).selectExpr("id AS key", "-id AS name"), "key", "names"
    )
    joined_df = lookup.join(skewed_df, "id", "left")
    assert joined_df.filter("name <=> IF(key < 5000, -key, NULL)").count() == 10_000
    assert (
        max(
            largest_partition_fraction(aggregated_df),
            largest_partition_fraction(joined_df),
        )
        < 0.3
    )
