"""Row numbers and running aggregates over a total order, without a single-partition window.

Rows are range-partitioned and sorted. One summary row per partition is enough to compute each
partition's starting offset, so the data collected and broadcast grows with the number of
partitions, not with the number of rows.
"""

import operator
from collections import Counter
from collections.abc import Sequence
from itertools import accumulate
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from answergauge.frames import create_small_dataframe, union_by_name
from answergauge.scratch import checkpoint

# Per running aggregate: (within-partition aggregate, cross-partition merge, SQL combining the two).
_RUNNING_AGGREGATES = {
    "sum": (F.sum, operator.add, "_own + coalesce(_earlier, 0)"),
    "min": (F.min, min, "least(_own, _earlier)"),
}


def with_position(
    df: DataFrame, order_by: Sequence[Column | str], within: str | None = None
) -> DataFrame:
    """Sort the rows and prepend a consecutive, 1-based ``position`` column.

    ``order_by`` should leave no ties. ``within`` names a non-null string column with a small,
    fixed set of values, such as the sections of a report; numbering restarts for each value.
    """
    section = F.col(within) if within else F.lit("")
    sorted_df = _range_partition_and_sort(
        df.withColumn("_section", section), [within, *order_by] if within else order_by
    )
    partition_stats = (
        sorted_df.groupBy("_slice", "_section")
        .agg(F.min("_row"), F.count("*"))
        .collect()
    )

    offsets, section_counts = [], Counter()
    for partition_id, section_name, first_row_id, row_count in sorted(partition_stats):
        offsets.append(
            (
                partition_id,
                section_name,
                section_counts[section_name] + 1 - first_row_id,
            )
        )
        section_counts[section_name] += row_count
    schema = "_slice int, _section string, _shift bigint"
    joined_df = sorted_df.join(
        F.broadcast(create_small_dataframe(df.sparkSession, offsets, schema)),
        ["_slice", "_section"],
    )
    return joined_df.selectExpr("_row + _shift as position", *df.columns)


def top_rows(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top ``n`` rows with their ``position``. Each partition sends only its local top ``n``."""
    top_df = df.orderBy(*order_by).limit(n).coalesce(1).sortWithinPartitions(*order_by)
    return top_df.selectExpr("monotonically_increasing_id() + 1 as position", "*")


def with_running_aggregate(
    df: DataFrame,
    order_by: Sequence[Column | str],
    agg_type: Literal["sum", "min"],
    column: str,
    name: str,
) -> DataFrame:
    """Add the cumulative sum or minimum of a non-null ``column``, including the current row."""
    agg_fn, merge_fn, combine_expr = _RUNNING_AGGREGATES[agg_type]
    sorted_df = _range_partition_and_sort(df, order_by)
    partition_aggs = sorted(sorted_df.groupBy("_slice").agg(agg_fn(column)).collect())
    next_partition_ids = [partition_id for partition_id, _ in partition_aggs[1:]]
    prefix_aggs = list(
        zip(
            next_partition_ids,
            accumulate((value for _, value in partition_aggs), merge_fn),
        )
    )
    schema = f"_slice int, _earlier {dict(df.dtypes)[column]}"

    running_window = (
        Window.partitionBy("_slice")
        .orderBy("_row")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        sorted_df.withColumn("_own", agg_fn(column).over(running_window))
        .join(
            F.broadcast(create_small_dataframe(df.sparkSession, prefix_aggs, schema)),
            "_slice",
            "left",
        )
        .selectExpr(*df.columns, f"{combine_expr} as {name}")
    )


def with_later_count(
    df: DataFrame,
    time_col: str,
    reference_df: DataFrame,
    reference_time_col: str,
    key: str,
    name: str,
) -> DataFrame:
    """Add the count of ``reference_df`` rows with the same key and a strictly later timestamp.

    Joining on the key would produce a Cartesian product per key. Instead, both inputs are unioned
    and sorted latest first, and reference rows are counted with a running sum. A final row per key
    subtracts that key's total to reset the count, so one running sum covers all keys.
    """
    reference_times_df = reference_df.selectExpr(
        key, f"{reference_time_col} as _time"
    ).dropna()
    increments_df = union_by_name(
        [
            df.selectExpr("*", f"{time_col} as _time", "0L as _step"),
            reference_times_df.groupBy(key, "_time").agg(F.expr("count(*) as _step")),
            reference_times_df.groupBy(key).agg(F.expr("-count(*) as _step")),
        ]
    )
    # The hash lets rows with the same key and timestamp span several partitions.
    order_by = [key, F.desc_nulls_last("_time"), "_step", F.hash(*df.columns)]
    counted_df = with_running_aggregate(increments_df, order_by, "sum", "_step", name)
    return counted_df.where("_step = 0").drop("_time", "_step")


def _range_partition_and_sort(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Sort the rows and add a partition ID and a row ID that is consecutive within each partition.

    Range boundaries come from a sample, so the result is checkpointed to keep them fixed.
    """
    numbered_df = df.orderBy(*order_by).selectExpr(
        "*", "spark_partition_id() as _slice", "monotonically_increasing_id() as _row"
    )
    return checkpoint(numbered_df)
