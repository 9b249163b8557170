"""Streaming readers for source tables."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from answergauge.sources.schemas import TABLE_COLUMNS, to_ddl
from answergauge.sources.store import Store
from answergauge.sources.tables import read_table, table_path

REPLAY_BATCHES = 3


def read_feed(
    spark: SparkSession,
    folder: str,
    table: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that land in a folder, using the table's declared schema."""
    columns = TABLE_COLUMNS[table]
    reader = spark.readStream.schema(to_ddl(columns))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder).selectExpr(*columns)


def replay(
    spark: SparkSession,
    data_dir: str,
    table: str,
    output: str,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay a stored table, without ``free_text``, as a stream of about ``batches`` micro-batches.

    Micro-batches read whole files, so a table with too few files is first sharded under ``output``.
    Each input file is sharded only once, so a stream restarted from there does not reprocess any rows.
    """
    df = read_table(spark, data_dir, table).drop("free_text")
    store = Store(spark, f"{output}/feeds/{table}")
    files = df.inputFiles()
    folder = table_path(data_dir, table)
    if store.release_no or len(files) < batches:
        shards = [f"hand_{index}" for index in range(batches)]
        _deal_new_files(df, store, shards)
        folders = [
            path.removeprefix(f"{store.root}/")
            for shard in shards
            for path in store.folders(shard)
        ]
        folder = f"{store.root}/{{{','.join(folders) or 'nothing'}}}"
        files = store.read_together(shards).inputFiles()
    return read_feed(spark, folder, table, math.ceil(len(files) / batches)).drop(
        "free_text"
    )


def _deal_new_files(df: DataFrame, store: Store, shards: list[str]) -> None:
    processed_files = store.notes.get("files", [])
    if store.release_no and set(df.inputFiles()) <= set(processed_files):
        return
    new_df = (
        df.where(~F.input_file_name().isin(processed_files)) if processed_files else df
    )
    shard = F.lit(shards)[F.monotonically_increasing_id() % len(shards)]
    store.write_split(
        "hands",
        new_df.withColumn("table", shard),
        dict.fromkeys(shards, df.columns),
        append=True,
    )
    store.notes["files"] = df.inputFiles()
    store.publish()
