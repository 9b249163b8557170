"""Join helpers shared across jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from answergauge.operators.skew import HotKeys, salted_lookup
from answergauge.scratch import checkpoint


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe equi-join. Each join key column appears once in the result."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " and ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    joined = left.join(right.withColumnsRenamed(aliases), condition, how)
    if how == "full":
        joined = joined.withColumns(
            {key: F.coalesce(key, alias) for key, alias in aliases.items()}
        )
    return joined.drop(*aliases.values())


def filter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key is null or appears in ``keys_df``, which must have unique keys.

    Unlike a null-safe join, this join can use bucketing on the key, so a bucketed ``df`` is not
    shuffled even if ``keys_df`` is too large to broadcast.
    """
    joined = df.join(keys_df.selectExpr(key, "true as _is_wanted"), key, "left")
    return joined.where(f"_is_wanted or {key} is null").select(df.columns)


def find_orphans(
    children: DataFrame, parents: DataFrame, key: str, hot_keys: HotKeys = ()
) -> DataFrame:
    """Return child rows whose key is null or matches no parent. The first column of ``children`` must be a row id."""
    return salted_lookup(
        children,
        parents.select(key).distinct(),
        key,
        children.columns[0],
        hot_keys,
        "left_anti",
    )


def find_orphan_groups(groups: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Return the rows of an aggregate by ``key`` that have no matching parent.

    Uses an outer join because Spark may push an anti-join below the aggregation, exposing it to key skew.
    """
    parent_keys = parents.select(key).distinct().selectExpr(key, "true as _has_parent")
    return (
        groups.join(parent_keys, key, "left")
        .where("_has_parent is null")
        .drop("_has_parent")
    )


def with_share(
    df: DataFrame, group_keys: Sequence[str], count_col: str, name: str
) -> DataFrame:
    """Add column ``name`` with each row's share of the ``count_col`` total for its ``group_keys``.

    Totals are aggregated and joined back, because a window would shuffle each group into a single task.
    """
    df = checkpoint(df)
    totals = df.groupBy(*group_keys).agg(F.sum(count_col).alias("_total"))
    with_totals = join_null_safe(df, totals, group_keys, "inner")
    return with_totals.withColumn(name, F.try_divide(count_col, "_total")).drop(
        "_total"
    )
