"""Streaming sinks that write to incremental tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from answergauge.frames import create_small_dataframe, union_by_name
from answergauge.incremental.tables import Maintained
from answergauge.sources.tables import Tables


def with_trigger(
    writer: DataStreamWriter, trigger_interval: str | None
) -> DataStreamWriter:
    """Set a processing-time trigger, such as ``"5 minutes"``, or ``availableNow`` if no interval is given."""
    return (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )


def start_table_stream(
    table: Maintained,
    streams: Mapping[str, DataFrame],
    static_tables: Tables | None = None,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that updates a table from its streaming sources; ``static_tables`` supplies the rest.

    The streams run as one query, so the store has a single writer. Each micro-batch is published
    as one release before Spark commits it to the checkpoint. If the job stops between those steps,
    the batch is reprocessed, which is safe because updates are idempotent.
    """
    store = table.store

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        batch = {
            source: batch_df.where(f"source = '{source}'").selectExpr(*stream.columns)
            for source, stream in streams.items()
        }
        if table.resume():
            table.apply(batch)
        else:
            table.start({**(static_tables or {}), **batch})
        store.publish()

    combined_stream = union_by_name(
        stream.withColumn("source", F.lit(source)) for source, stream in streams.items()
    )
    writer = combined_stream.writeStream.foreachBatch(process_batch)
    return (
        with_trigger(writer, trigger_interval)
        .option("checkpointLocation", f"{store.root}/checkpoint")
        .start()
    )


def process_available(
    table: Maintained,
    streams: Mapping[str, DataFrame],
    static_tables: Tables | None = None,
) -> DataFrame:
    """Process all data currently available in the streams and return the resulting table."""
    start_table_stream(table, streams, static_tables).awaitTermination()
    if not table.resume():
        spark = table.store.spark
        empty_batch = {
            name: create_small_dataframe(spark, [], df.schema.toDDL())
            for name, df in streams.items()
        }
        table.start({**(static_tables or {}), **empty_batch})
        table.store.publish()
    return table.read()
