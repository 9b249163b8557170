"""Intermediate tables and skew-safe lookups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from answergauge.operators.skew import find_hot_keys, salted_lookup
from answergauge.scratch import new_scratch_path

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write ``df`` to a new Parquet directory.

    Upstream shuffle files can be as large as the corpus and are never read again, so Spark is
    configured to clean them up immediately instead of at the next garbage collection.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path, partitionBy=partition_by, compression="zstd")
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def materialize(df: DataFrame, row_id_col: str | None = None) -> DataFrame:
    """Write ``df`` to the shared scratch directory and read it back, optionally adding a unique row id column."""
    if row_id_col:
        df = df.withColumn(row_id_col, F.monotonically_increasing_id())
    path = new_scratch_path(df.sparkSession, "table")
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def salted_join(
    df: DataFrame, lookup_df: DataFrame, key: str, row_id_col: str, how: str = "inner"
) -> DataFrame:
    """Join a materialized ``df`` to ``lookup_df`` on a possibly skewed key, salting hot keys by ``row_id_col``."""
    return salted_lookup(df, lookup_df, key, row_id_col, find_hot_keys(df, [key]), how)


def total(df: DataFrame, expr: str) -> int:
    """Return the sum of an integer SQL expression, or 0 if ``df`` is empty."""
    return df.selectExpr(f"coalesce(sum({expr}), 0)").first()[0]
