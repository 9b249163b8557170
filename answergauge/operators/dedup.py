"""Deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_first_order(time_col: str, tie_breakers: Sequence[str]) -> list[Column]:
    """Return a sort order of ``time_col`` descending, then ``tie_breakers`` ascending, with nulls always last."""
    return [F.desc_nulls_last(time_col), *map(F.asc_nulls_last, tie_breakers)]


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order_by``. Null keys are treated as equal.

    Spark plans a filter on ``row_number`` as a group limit on both sides of the shuffle, so even
    a heavily duplicated key shuffles only one row per input partition.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_rank", rank).where("_rank = 1").drop("_rank")
