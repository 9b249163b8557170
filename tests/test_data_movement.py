"""Tests for event shuffle and scan counts when the users table is too large to broadcast. All data is synthetic."""

import uuid

import pytest
from pyspark.sql import DataFrameWriter

from answergauge.incremental import keyed
from answergauge.incremental.stored import StagedModels
from answergauge.incremental.tables import EnrichedEvents, StagedSource
from answergauge.jobs import build
from answergauge.jobs.audit import Audit
from answergauge.jobs.refresh import Refresh
from answergauge.plans.links import ParentLinks
from answergauge.plans.models import HistoryModels, Models
from answergauge.quality import profile
from answergauge.sources.store import Store
from answergauge.sources.tables import read_snapshot
from tests.support import (
    assert_same_rows,
    days_after_monday,
    delivered,
    event,
    get_executed_plan,
    make_feedback,
    make_raw_tables,
    table,
    user,
    workspace,
    write_data_dir,
)

EVENT_COUNT = 40_000
USER_COUNT = 10_000


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write a skewed dataset in which a few users have many events and most have none."""
    return write_data_dir(
        tmp_path_factory.mktemp("crowded"),
        raw_events=[event(f"e{i}", user_id=f"u{i % 50}") for i in range(EVENT_COUNT)],
        raw_feedback=[make_feedback("f", "e0", reason_tag=" Slow")],
        raw_users=[
            user(f"u{i}", created_at=days_after_monday(-1 - i / 7))
            for i in range(USER_COUNT)
        ],
        raw_workspaces=[workspace("w1")],
    )


@pytest.fixture
def raw(spark, crowded_dir, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "16k"})
    return read_snapshot(spark, crowded_dir)


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every subsequent write, bucketed or not."""
    plans = []
    for name in ("parquet", "saveAsTable"):

        def capture_plan_and_write(
            writer, *args, original_write=getattr(DataFrameWriter, name), **kwargs
        ):
            plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
            original_write(writer, *args, **kwargs)

        monkeypatch.setattr(DataFrameWriter, name, capture_plan_and_write)
    return plans


def count_event_shuffles(spark, job) -> int:
    """Run the job and count the stages that shuffle at least EVENT_COUNT records."""
    return sum(
        stage.shuffleWriteRecords() >= EVENT_COUNT
        for stage in collect_stage_metrics(spark, job)
    )


def count_event_scans(spark, job) -> int:
    """Run the job and count full event scans, measured as multiples of EVENT_COUNT input records per stage."""
    return sum(
        stage.inputRecords() // EVENT_COUNT
        for stage in collect_stage_metrics(spark, job)
    )


def collect_stage_metrics(spark, job) -> list:
    """Run the job and return the Spark metrics for each of its stages."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        job()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty(60_000)
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    tracked_stage_ids = [
        stage_id for stage_id in stage_ids if tracker.getStageInfo(stage_id)
    ]
    assert tracked_stage_ids
    return [status_store.lastStageAttempt(stage_id) for stage_id in tracked_stage_ids]


def test_refresh_shuffles_events_only_for_staging_and_duplicate_id_count(
    spark, raw, tmp_path
):
    refresh = Refresh(spark, str(tmp_path), "unmoved")
    assert count_event_shuffles(spark, lambda: refresh.start(raw)) == 2
    assert refresh.runs[0]["served_event_count"] == EVENT_COUNT


def test_refresh_shares_event_scans(spark, raw, tmp_path):
    refresh = Refresh(spark, str(tmp_path), "scanned")
    raw_scans, staged_scans, window_scans = 2, 5, 3
    assert (
        count_event_scans(spark, lambda: refresh.start(raw))
        <= raw_scans + staged_scans + window_scans
    )


def test_parent_aggregates_provide_hot_keys_and_window(spark, raw):
    models = Models(raw)
    links = ParentLinks(models.events, models.users, models.workspaces)
    assert links.busy == [spark.sql("select hash('w1')").first()[0]]
    assert links.window() == models.window


def test_bucketed_changes_merge_with_base_without_shuffle(
    spark, configure, monkeypatch
):
    monkeypatch.setattr(keyed, "MAX_CHANGE_FOLDERS", 2)
    monkeypatch.setattr(keyed, "FOLD_AT_SHARE", 1000)
    events = StagedSource(Store(spark), "events", bucket_changes=True)
    event_ids = [*"abcdefgh", None]
    events.start(
        make_raw_tables(spark, events=[event(event_id) for event_id in event_ids])
    )
    configure({"spark.sql.shuffle.partitions": 3})
    for day in (1, 2, 3):
        events.apply(
            make_raw_tables(
                spark,
                events=[
                    event(event_id, created_at=days_after_monday(day))
                    for event_id in event_ids
                ],
            )
        )
        assert "Exchange" not in get_executed_plan(events.read())
        assert_same_rows(
            events.read().select("event_id", "created_at"),
            [(event_id, days_after_monday(day)) for event_id in event_ids],
        )
        assert len(events.read().collect()) == len(event_ids)


def test_enriched_events_shuffle_once_for_user_join_and_once_for_bucketing(spark, raw):
    enriched = EnrichedEvents(Store(spark))
    assert count_event_shuffles(spark, lambda: enriched.start(raw)) == 2
    enriched.apply(
        make_raw_tables(
            spark,
            events=[event("e0", user_id="unknown", created_at=days_after_monday(7))],
            users=[],
            workspaces=[],
        )
    )
    assert "Exchange" not in get_executed_plan(enriched.read().where("is_missing_user"))
    updated_event_df = (
        enriched.read()
        .where("event_id = 'e0'")
        .select("week_start", "is_missing_user", "valid_feedback_count")
    )
    assert_same_rows(updated_event_df, [(days_after_monday(7).date(), True, 1)])

    workspace_update = delivered(
        1, 1, workspace("w1", plan=None, signup_date=days_after_monday(1).date())
    )
    batch = {
        **make_raw_tables(spark, users=[]),
        "workspaces": table(spark, "incoming_workspaces", [workspace_update]),
    }
    assert count_event_shuffles(spark, lambda: enriched.apply(batch)) == 0
    counts_df = (
        enriched.read()
        .groupBy("plan", "is_before_workspace_signup", "user_role")
        .count()
    )
    assert_same_rows(
        counts_df, [(None, True, "associate", EVENT_COUNT - 1), (None, False, None, 1)]
    )


def test_batch_with_updated_user_scans_stored_ids_and_rows_once_each(spark, raw):
    enriched = EnrichedEvents(Store(spark))
    enriched.start(raw)
    batch = {
        **make_raw_tables(
            spark, events=[event("e0", created_at=days_after_monday(1))], workspaces=[]
        ),
        "users": table(
            spark, "incoming_users", [delivered(1, 1, user("u7", role="partner"))]
        ),
    }
    assert count_event_scans(spark, lambda: enriched.apply(batch)) <= 2
    assert enriched.read().where("user_role = 'partner'").count() == EVENT_COUNT // 50


def test_batch_of_new_events_shuffles_ids_once_and_rows_twice(spark, raw):
    enriched = EnrichedEvents(Store(spark))
    enriched.start({**raw, "events": raw["events"].limit(1)})
    batch = {source: raw[source] for source in ("events", "feedback")}
    assert count_event_shuffles(spark, lambda: enriched.apply(batch)) == 3
    assert_same_rows(
        enriched.read().selectExpr("count(*)", "sum(valid_feedback_count)"),
        [(EVENT_COUNT, 1)],
    )


def test_build_counts_duplicate_user_fanout_without_extra_shuffle(spark, raw):
    raw_with_duplicate = {
        **raw,
        "users": raw["users"].union(raw["users"].where("user_id = 'u0'")),
    }
    builds = []
    assert (
        count_event_shuffles(
            spark,
            lambda: builds.append(build.refresh(raw_with_duplicate, Store(spark))),
        )
        == 2
    )
    errors = {
        check.target: check.violation_count for check in builds[0].checks_with("error")
    }
    assert errors == {
        "stage_users.user_id": 1,
        "enrich_events.event_id": EVENT_COUNT // 50,
    }


def test_build_reuses_aggregates_for_window_hot_keys_and_weekly_score(spark, raw):
    raw_scans, staged_scans = 2, 6
    assert (
        count_event_scans(spark, lambda: build.refresh(raw, Store(spark)))
        <= raw_scans + staged_scans
    )


def test_profile_shuffles_only_event_ids_and_reuses_staged_feedback(spark, raw):
    models = HistoryModels.prepare(raw, needs_window=False)
    assert count_event_shuffles(spark, lambda: profile.source_profile(models)) == 1
    reasons_df = profile.value_counts(models).where("section = 'reason_tag_values'")
    assert "Window" not in get_executed_plan(reasons_df)
    assert_same_rows(reasons_df.drop("section"), [(" Slow", 1)])


def test_audit_shuffles_events_once_per_implementation_and_ids_twice(
    spark, raw, crowded_dir, tmp_path
):
    audit = Audit(spark, crowded_dir, str(tmp_path))
    results = []
    assert (
        count_event_shuffles(
            spark,
            lambda: results.extend([audit.profile(), audit.build(), audit.validate()]),
        )
        == 4
    )
    assert results == [(True, 0)] * 3


def test_enrichment_computes_derived_columns_after_shuffle(spark, raw, written_plans):
    staged = {source: StagedSource(Store(spark), source) for source in raw}
    for staged_source in staged.values():
        staged_source.start(raw)
    store = Store(spark)
    StagedModels(staged, raw).store_details(store)
    post_shuffle_plan, shuffle, pre_shuffle_plan = written_plans[-1].partition(
        "Exchange hashpartitioning(user_id"
    )
    assert (
        shuffle
        and "week_start" in post_shuffle_plan
        and "week_start" not in pre_shuffle_plan
    )
    enriched_df = store.read("enrich_events")
    expected_df = Models(raw).enriched
    assert (
        enriched_df.dtypes == expected_df.dtypes
        and enriched_df.count() == EVENT_COUNT
        and enriched_df.exceptAll(expected_df).isEmpty()
    )
