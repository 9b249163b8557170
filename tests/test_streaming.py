"""Test that restarted streams match an uninterrupted run, even after a failure mid-batch."""

import pytest
from pyspark.errors import StreamingQueryException

from answergauge.cli import INCREMENTAL_TABLES, main, discover_queries
from answergauge.plain_sql import SqlLibrary
from answergauge.plans.staging import stage_events
from answergauge.sources.store import Store
from answergauge.streaming.alerts import read_warning_log
from answergauge.streaming.queries import stream_source_warnings, stream_stage_events
from tests.messy import make_messy_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    table,
    write_data_dir,
    write_table,
)

TABLES = make_messy_tables(seed=11)


@pytest.mark.parametrize(
    ("name", "statement"),
    [("quality_weekly", "quality_weekly"), ("hourly_latency", "stream_hourly_latency")],
)
def test_batch_published_but_not_checkpointed_is_counted_once(
    spark, tmp_path, monkeypatch, name, statement
):
    feeds_dir = tmp_path / "feeds"
    output_dir = str(tmp_path / "output")
    command = [
        "stream",
        "--table",
        name,
        "--feeds",
        str(feeds_dir),
        "--output",
        output_dir,
    ]
    original_publish = Store.publish

    def write_feed_files(half: int) -> None:
        for source in ("events", "feedback"):
            write_table(
                feeds_dir / source / f"{half}.parquet",
                f"raw_{source}",
                TABLES[f"raw_{source}"][half::2],
            )

    def assert_output_matches_sql(ingested_tables: dict, label: str) -> None:
        stored_df = INCREMENTAL_TABLES[name](Store(spark, output_dir)).read()
        assert_matches_sql(
            stored_df,
            SqlLibrary().statement(statement),
            write_data_dir(tmp_path / label, **ingested_tables),
        )

    def publish_then_fail(store: Store) -> None:
        original_publish(store)
        raise InterruptedError("made-up failure")

    write_feed_files(0)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Store, "publish", publish_then_fail)
        main(command, spark)
    assert_output_matches_sql(
        {source: rows[::2] for source, rows in TABLES.items()}, "half"
    )

    write_feed_files(1)
    assert main(command, spark) == 0
    assert_output_matches_sql(TABLES, "all")


@pytest.mark.parametrize("name", ["stream_stage_events", "stream_enriched_events"])
@pytest.mark.parametrize("is_published", [False, True])
def test_interrupted_query_resumes_from_existing_output(
    spark, tmp_path, monkeypatch, name, is_published
):
    data_dir = write_data_dir(tmp_path / "data", **TABLES)
    output_dir = str(tmp_path / "output")
    original_publish = Store.publish

    def fail_on_second_batch(store: Store) -> None:
        should_fail = store.root == output_dir and store.release_no == 1
        if is_published or not should_fail:
            original_publish(store)
        if should_fail:
            raise InterruptedError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Store, "publish", fail_on_second_batch)
        discover_queries()[name](spark, data_dir, output_dir)
    assert_matches_sql(
        discover_queries()[name](spark, data_dir, output_dir),
        SqlLibrary().statement(name),
        data_dir,
    )
    assert Store(spark, output_dir).release_no == 3 + is_published


def test_warning_query_is_idempotent(spark, messy_dir, tmp_path):
    stream_source_warnings(spark, messy_dir, str(tmp_path))
    warnings_df = stream_source_warnings(spark, messy_dir, str(tmp_path))
    assert_matches_sql(
        warnings_df, SqlLibrary().statement("stream_source_warnings"), messy_dir
    )


def test_restarted_warning_stream_logs_only_new_deliveries(spark, tmp_path):
    data_dir = write_data_dir(tmp_path / "data", **TABLES)
    output_dir = str(tmp_path / "output")
    command = [
        "stream-warnings",
        "--feeds",
        str(tmp_path),
        "--data",
        data_dir,
        "--output",
        output_dir,
    ]
    for half in (0, 1):
        write_table(
            tmp_path / "events" / f"{half}.parquet",
            "incoming_events",
            TABLES["incoming_events"][half::2],
        )
        assert main(command, spark) == 0
    assert_matches_sql(
        read_warning_log(spark, output_dir),
        SqlLibrary().statement("stream_source_warnings"),
        data_dir,
    )


def test_multi_file_table_is_replayed_in_place(spark, tmp_path, monkeypatch):
    events_df = table(spark, "raw_events", TABLES["raw_events"])
    events_df.write.parquet(
        str(tmp_path / "raw_events.parquet"), partitionBy="is_cached"
    )
    monkeypatch.delattr("answergauge.streaming.feeds._deal_new_files")
    assert_same_rows(stream_stage_events(spark, str(tmp_path)), stage_events(events_df))
