"""Skew-resistant running sums and maxima over groups of any size.

A plain window function sends each group to a single task. This module uses a parallel prefix scan
instead: each group is split into ordered buckets, each bucket is aggregated to one row, and those
rows are scanned. Each result is unioned back into its bucket as a leading row holding the aggregate
of all preceding buckets. Per group, a task processes at most one bucket or one row per bucket.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, desc, expr, lit


def time_buckets(column: str) -> list[Column]:
    """Return the 1-hour and 100 ms buckets of a timestamp column, for use as ``slices``."""
    since_epoch = f"({column} - TIMESTAMP_NTZ '1970-01-01')"
    return [
        expr(f"{since_epoch} div INTERVAL {interval}")
        for interval in ("'1' HOUR", "'0.1' SECOND")
    ]


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slices: Sequence[Column],
    *,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
    totals: Mapping[str, Column] | None = None,
    peaks: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add aggregates over the preceding rows of each row's group.

    Args:
        keys: The grouping columns.
        order: The columns to sort each group by, ascending.
        slices: Bucket expressions that are non-decreasing in the sort order, coarsest first. One
            is enough unless a group can have a very large number of buckets.
        sums: New columns with the sum over the preceding rows, or 0 if there are none.
        maxima: New columns with the maximum over the preceding rows, or null if there are none.
        totals: New columns with the sum over the whole group.
        peaks: New columns with the maximum over the whole group. If only ``totals`` and ``peaks``
            are requested, ``order`` can be empty and ``slices`` can be any bucket expressions.
    """
    sums, maxima, totals, peaks = sums or {}, maxima or {}, totals or {}, peaks or {}

    def prefix_scan(
        df: DataFrame, bucket_names: list[str], order_by: Sequence[Column | str]
    ) -> DataFrame:
        partition_keys = [*keys, *bucket_names]
        if bucket_names:
            summary_df = df.groupBy(*partition_keys).agg(
                *(F.sum(name).alias(name) for name in [*sums, *totals]),
                *(F.max(name).alias(name) for name in [*maxima, *peaks]),
            )
            prefix_df = prefix_scan(summary_df, bucket_names[:-1], bucket_names[-1:])
            leading_df = prefix_df.withColumn("_leading", lit(True))
            df = df.drop(*totals, *peaks).unionByName(
                leading_df, allowMissingColumns=True
            )
            order_by = [desc("_leading"), *order_by]
        window = Window.partitionBy(*partition_keys).orderBy(*order_by)
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        scanned_df = df.withColumns(
            {
                name: coalesce(F.sum(name).over(preceding_window), lit(0))
                for name in sums
            }
            | {name: F.max(name).over(preceding_window) for name in maxima}
            | {name: F.sum(name).over(full_window) for name in totals}
            | {name: F.max(name).over(full_window) for name in peaks}
        )
        return (
            scanned_df.filter("_leading IS NULL").drop("_leading")
            if bucket_names
            else scanned_df
        )

    bucket_columns = {f"_slice_{depth}": value for depth, value in enumerate(slices)}
    prepared_df = rows.withColumns(
        {**bucket_columns, **sums, **maxima, **totals, **peaks}
    )
    return prefix_scan(prepared_df, list(bucket_columns), order).drop(*bucket_columns)
