"""Test the physical plan properties that the jobs need to scale to large, skewed data."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from answergauge.incremental.tables import CurrentMart, StagedSource
from answergauge.jobs.queries import load_sources
from answergauge.operators.joins import find_orphans
from answergauge.plans.models import Models
from answergauge.reports import answers
from answergauge.sources.store import Store
from answergauge.sources.tables import read_snapshot
from answergauge.streaming import latency
from tests.support import (
    days_after_monday,
    event,
    get_executed_plan,
    make_feedback,
    make_raw_tables,
)


@pytest.fixture
def as_if_large(configure):
    """Simulate large data by disabling auto-broadcast joins and lowering AQE partition size thresholds."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        }
    )


@pytest.fixture
def written_plans(configure, monkeypatch):
    """Capture the physical plan of every subsequent Parquet write."""
    configure({"spark.sql.maxMetadataStringLength": 5000})
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_and_write(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_and_write)
    return plans


def find_table_scans(table: str, plans: list[str]) -> list[str]:
    return [
        line
        for plan in plans
        for line in plan.splitlines()
        if "FileScan" in line and table in line
    ]


def test_weekly_score_shuffles_events_once_and_skips_free_text_and_dimensions(
    spark, small_dir, configure, as_if_large
):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    plan = get_executed_plan(Models.of(spark, small_dir).marts["quality_weekly"])
    shuffle_keys = sorted(re.findall(r"Exchange hashpartitioning\((\w+)", plan))
    assert shuffle_keys == ["event_id", "event_id", "feedback_id", "week_start"]
    assert "GreaterThanOrEqual(created_at" in plan
    assert len(re.findall(r"WindowGroupLimit .* Partial", plan)) == 2
    assert not re.search(
        "free_text|raw_users|raw_workspaces|Python|NestedLoop|Cartesian", plan
    )


def test_workspace_ranking_avoids_single_partition(spark, medium_dir, as_if_large):
    ranked_df = answers.workspace_risk(
        Models.of(spark, medium_dir).marts["workspace_health"]
    )
    assert "SinglePartition" not in get_executed_plan(ranked_df)
    assert ranked_df.selectExpr("spark_partition_id()").distinct().count() > 8


def test_aqe_skew_join_splits_hot_keys_missed_by_sampling(
    spark, medium_dir, as_if_large
):
    models = Models.of(spark, medium_dir)
    skewed_df = spark.range(30_000, numPartitions=8).selectExpr(
        "sha(string(id)) as event_id",
        "if(id % 3 = 0, 'keen', string(id)) as user_id",
        "if(id % 3 = 1, 'busy', string(id)) as workspace_id",
        "localtimestamp() as created_at",
        "current_date() as event_date",
    )
    assert (
        get_executed_plan(models.with_context(skewed_df)).count(
            "SortMergeJoin(skew=true)"
        )
        == 2
    )
    assert "skew=true" in get_executed_plan(
        find_orphans(skewed_df, models.workspaces, "workspace_id")
    )


def test_staged_merge_skips_table_scan_and_read_shuffles_only_changes(
    spark, small_dir, as_if_large, written_plans
):
    events = StagedSource(Store(spark), "events")
    events.start(read_snapshot(spark, small_dir))
    events.apply(make_raw_tables(spark, events=[event("new")]))
    assert written_plans and not find_table_scans("stage_events", written_plans)

    plan = get_executed_plan(events.read())
    assert plan.count("Exchange ") == 1 and "REPARTITION_BY_NUM" in plan
    assert "stage_events_base" not in plan.partition("Exchange ")[2]


def test_mart_update_scans_ids_once_and_prunes_unaffected_week_partitions(
    spark, configure, written_plans
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    mart = CurrentMart(Store(spark), "quality_weekly")
    history = [
        event(f"week{week}", created_at=days_after_monday(-7 * week))
        for week in range(4)
    ]
    mart.start(
        make_raw_tables(
            spark, events=history, feedback=[make_feedback("first", "week0")]
        )
    )
    written_plans.clear()
    mart.apply(make_raw_tables(spark, feedback=[make_feedback("second", "week2")]))

    id_scan, week_scan = find_table_scans("event_facts_base", written_plans)
    assert "ReadSchema: struct<event_id:string>" in id_scan
    assert re.search(
        r"PartitionFilters: .*unix_date\(week_start#\d+\) = 20157", week_scan
    )
    feedback_scans = find_table_scans(
        "stage_feedback_base", written_plans
    ) + find_table_scans("feedback_counts_base", written_plans)
    assert len(feedback_scans) == 2 and all(
        "Bucketed: true" in scan for scan in (id_scan, week_scan, *feedback_scans)
    )


def test_hourly_latency_bounds_folder_scans_and_preserves_unaffected_weeks(
    spark, monkeypatch, written_plans
):
    monkeypatch.setattr(latency, "MAX_WEEK_FOLDERS", 2)
    hourly_latency = latency.HourlyLatency(Store(spark))
    scan_counts = []
    hourly_latency.start(
        make_raw_tables(
            spark,
            events=[event("old", created_at=days_after_monday(-7)), event("again")],
        )
    )
    previous_week_folders = hourly_latency.store.folders("hours_2025-03-17")
    for batch_no in range(4):
        written_plans.clear()
        hourly_latency.apply(
            make_raw_tables(spark, events=[event("again"), event(str(batch_no))])
        )
        scan_counts.append(len(find_table_scans("", written_plans)))
        assert (
            not find_table_scans("2025-03-17", written_plans)
            and len(hourly_latency.store.folders("responses_2025-03-24")) <= 2
        )
    assert (
        scan_counts[2:] == scan_counts[:2]
        and hourly_latency.store.folders("hours_2025-03-17") == previous_week_folders
    )
    assert sorted(row.response_count for row in hourly_latency.read().collect()) == [
        1,
        5,
    ]
    assert get_executed_plan(hourly_latency.read()).count("FileScan") == 1


def test_load_scans_file_contents_once(spark, small_dir, written_plans):
    load_sources(spark, small_dir)
    assert len(find_table_scans("content:string", written_plans)) == 1
