"""Persist intermediate results to shared storage so they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from answergauge.errors import ConfigurationError
from answergauge.sources import files
from answergauge.sources.buckets import (
    PARQUET_CODEC,
    read_buckets,
    default_bucket_count,
    write_buckets,
)

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, setting it on the SparkContext if needed.

    If none is configured, only local mode falls back to a temporary directory.
    """
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or active_dir
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise ConfigurationError(
                f"set {CHECKPOINT_SETTING} to a folder all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="answergauge-")
    if not active_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to truncate its lineage. Best for aggregates that are reread in full."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, so it is computed only once.

    Unlike a checkpoint, this supports column pruning and gives Spark accurate size statistics
    for choosing a join strategy.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "table")
    rows.write.parquet(path, compression=PARQUET_CODEC)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_by(rows: DataFrame, key: str) -> DataFrame:
    """Like :func:`materialize`, but bucketed by the unique ``key`` so grouping or joining on it avoids a shuffle."""
    spark = rows.sparkSession
    path = files.qualify_path(spark, new_scratch_path(spark, "table"))
    num_buckets = default_bucket_count(spark)
    write_buckets(rows, path, key, num_buckets, None)
    return read_buckets(spark, path, rows.schema.toNullable(), key, num_buckets, None)
