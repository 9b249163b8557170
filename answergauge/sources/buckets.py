"""Read and write bucketed Parquet, so grouping and joining on the bucket key avoid a shuffle.

Spark supports bucketing only through its catalog, so each read or write temporarily registers
the directory as an external table. Dropping an external table does not delete its files.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from answergauge.functions.text import sql_literal

# Table size is dominated by ids, which Snappy compresses poorly.
PARQUET_CODEC = "zstd"


def default_bucket_count(spark: SparkSession) -> int:
    """Return the shuffle partition count, capped at ``maxBuckets``, to avoid reshuffling rows grouped by the key."""
    config_keys = (
        "spark.sql.shuffle.partitions",
        "spark.sql.sources.bucketing.maxBuckets",
    )
    return min(int(spark.conf.get(config_key)) for config_key in config_keys)


def write_buckets(
    df: DataFrame, path: str, key: str, num_buckets: int, partition_by: str | None
) -> None:
    """Write Parquet to a new directory, with one file per bucket and partition."""
    with _temp_table_name(df.sparkSession) as table:
        writer = (
            df.repartition(num_buckets, key)
            .write.bucketBy(num_buckets, key)
            .sortBy(key)
        )
        writer.saveAsTable(
            table,
            format="parquet",
            partitionBy=partition_by,
            path=path,
            compression=PARQUET_CODEC,
        )


def read_buckets(
    spark: SparkSession,
    path: str,
    schema: StructType,
    key: str,
    num_buckets: int,
    partition_by: str | None,
) -> DataFrame:
    """Read a directory written by :func:`write_buckets`."""
    ddl_session, partition_clause = spark, ""
    if partition_by:
        # Discover partitions from the file system, because the table is dropped before they are read.
        ddl_session = spark.newSession()
        partition_clause = f"partitioned by ({partition_by})"
        ddl_session.conf.set("spark.sql.hive.manageFilesourcePartitions", "false")
    with _temp_table_name(spark) as table:
        ddl_session.sql(
            f"create table {table} ({schema.toDDL()}) using parquet {partition_clause} "
            f"clustered by ({key}) into {num_buckets} buckets location {sql_literal(path)}"
        )
        # A union preserves bucketing only if its inputs are not bare scans and their columns are unqualified.
        # The always-true filter ensures the former, and ``toDF`` strips the table qualifier.
        df = spark.table(table).where(f"{key} is null or {key} = {key}")
        return df.select(*schema.names).toDF(*schema.names)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    name = f"spark_catalog.default.answergauge_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"drop table if exists {name}")
