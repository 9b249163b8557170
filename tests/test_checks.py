"""Fault-injection tests for data quality checks, since passing on valid models does not show that a check works."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from answergauge.incremental.stored import StagedModels
from answergauge.incremental.tables import StagedSource
from answergauge.jobs.build import build_summary, refresh
from answergauge.plain_sql import SqlLibrary
from answergauge.plans.models import HistoryModels, Models
from answergauge.quality.checks import (
    results_to_dataframe,
    check_models,
    run_checks,
    get_session_rules,
    find_violations,
)
from answergauge.quality.queries import quarantine_deliveries
from answergauge.scratch import checkpoint
from answergauge.sources.schemas import SOURCES
from answergauge.sources.store import Store
from answergauge.sources.tables import read_deliveries, read_snapshot
from tests.messy import make_messy_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    days_after_monday,
    event,
    make_feedback,
    make_raw_tables,
    user,
    workspace,
    write_data_dir,
)

# Each case is (model, column, invalid value, check expected to fail, expected violation count).
CHECK_FAILURE_CASES = [
    ("module_weekly", "week_start", "date'2025-03-24'", "check_module_week_grain", 1),
    ("module_weekly", "latency_slo_rate", "1.01D", "check_metric_ranges", 2),
    ("quality_weekly", "quality_score", "100.5D", "check_metric_ranges", 2),
    ("workspace_health", "risk_score", "-1D", "check_metric_ranges", 1),
    ("module_weekly", "critical_issue_count", "5L", "check_signal_conservation", 2),
    ("enrich_events", "feedback_record_count", "-1L", "check_signal_conservation", 2),
    ("enrich_events", "valid_feedback_count", "2L", "check_signal_conservation", 2),
    ("enrich_events", "response_latency_ms", "-1L", "check_clean_latency", 2),
    (
        "quality_weekly",
        "quality_score",
        "quality_score - 1e-8",
        "check_quality_formula",
        2,
    ),
    ("quality_weekly", "latency_slo_rate", "double(null)", "check_quality_formula", 2),
    ("workspace_health", "risk_score", "double(null)", "check_risk_completeness", 1),
    ("workspace_health", "risk_score", "risk_score / 2", "check_risk_completeness", 1),
    (
        "workspace_health",
        "available_risk_components",
        "2",
        "check_risk_completeness",
        1,
    ),
    (
        "workspace_health",
        "available_risk_components",
        "4",
        "check_risk_completeness",
        1,
    ),
    ("workspace_health", "risk_confidence", "'High'", "check_accepted_values", 1),
    ("stage_feedback", "thumbs", "0", "check_accepted_values", 1),
    ("stage_events", "event_id", "'same'", "check_unique_keys", 1),
    ("quality_weekly", "week_start", "date(null)", "check_not_null", 2),
]


@pytest.fixture(scope="module")
def healthy(spark):
    raw = make_raw_tables(
        spark,
        events=[event("old", created_at=days_after_monday(-30)), event("new")],
        feedback=[make_feedback("up", "old"), make_feedback("down", "new", thumbs=-1)],
    )
    return {name: checkpoint(model) for name, model in Models(raw).for_checks().items()}


def test_healthy_models_pass_all_forty_checks(healthy):
    status_counts = Counter((row.severity, row.status) for row in run_checks(healthy))
    assert status_counts == {("error", "pass"): 32, ("warn", "pass"): 8}


@pytest.mark.parametrize(
    ("model", "column", "value", "check", "count"), CHECK_FAILURE_CASES
)
def test_injected_violations_are_listed_and_counted(
    healthy, model, column, value, check, count
):
    invalid_models = {
        **healthy,
        model: healthy[model].withColumn(column, F.expr(value)),
    }
    report = run_checks(
        invalid_models, [rule for rule in get_session_rules() if rule.check == check]
    )
    assert find_violations(check, invalid_models).count() == count
    assert [row.violation_count for row in report if row.status == "error"] == [count]


def test_build_with_join_fanout_matches_reference_sql(spark, tmp_path):
    tables = make_messy_tables(seed=5)
    for source in ("users", "workspaces"):
        tables[f"raw_{source}"] += tables[f"incoming_{source}"]
    data_dir = write_data_dir(tmp_path, **tables)
    store = Store(spark)
    build = refresh(read_snapshot(spark, data_dir), store)
    results = {
        "check_report": results_to_dataframe(spark, build.checks),
        "build_marts": build_summary(build, store),
    }
    for name, result in (results | build.models.marts).items():
        assert_matches_sql(result, SqlLibrary().statement(name), data_dir)


@pytest.mark.parametrize("repeats", [1, 2])
def test_shared_scan_checks_match_reference_models_on_invalid_rows(spark, repeats):
    # Synthetic defects: null and duplicate IDs, an ID shared by a user and a workspace, early and null timestamps.
    events = [
        event(None, user_id=None, workspace_id=None, module_tag=None),
        event("undated", created_at=None, module_tag="unheard of"),
        event("early", user_id="both", workspace_id="both", response_latency_ms=-1),
        event("corrected", user_id="unknown", response_latency_ms=-1),
    ]
    incoming_events = [
        event("corrected", workspace_id="unknown", created_at=days_after_monday(1)),
        event("new", user_id="unknown"),
    ]
    raw = make_raw_tables(
        spark,
        events=events + incoming_events,
        feedback=[
            make_feedback(None, None),
            make_feedback("a", "lost"),
            make_feedback("b", "lost"),
            make_feedback("c", "new"),
            make_feedback("c", "new"),
        ],
        users=[
            user("u1"),
            *[
                user("both", created_at=days_after_monday(0.5 - i))
                for i in range(repeats)
            ],
        ],
        workspaces=[
            workspace("w1"),
            *[
                workspace("both", signup_date=days_after_monday(i).date())
                for i in range(repeats)
            ],
        ],
    )
    staged = {
        source: StagedSource(Store(spark), source, bucket_changes=True)
        for source in SOURCES
    }
    for staged_source in staged.values():
        staged_source.start(
            {**raw, "events": make_raw_tables(spark, events=events)["events"]}
        )
    staged["events"].apply(make_raw_tables(spark, events=incoming_events))

    models = StagedModels(staged, raw).link()
    reference = Models(raw, repeated_keys=repeats > 1)
    assert models.window == reference.window
    assert check_models(models) == run_checks(reference.for_checks())


@pytest.mark.parametrize(
    "events",
    [
        [],
        [event("undated", created_at=None)],
        [
            event(
                None,
                workspace_id=None,
                module_tag=None,
                response_latency_ms=None,
                created_at=days_after_monday(8),
            ),
            event("twice", created_at=days_after_monday(-100)),
            event("twice", module_tag="penale"),
            event("slow", response_latency_ms=9000),
        ],
    ],
)
def test_build_window_and_weekly_score_match_reference_models_on_edge_cases(
    spark, events
):
    raw = make_raw_tables(
        spark,
        events=events,
        feedback=[make_feedback("f", "twice")],
        users=[user("u1"), user("u1")],
    )
    models = HistoryModels.prepare(raw)
    reference = Models(raw, repeated_keys=True)
    models.store_marts(Store(spark))
    assert models.window == reference.window
    assert (
        models.marts["quality_weekly"].dtypes
        == reference.marts["quality_weekly"].dtypes
    )
    assert_same_rows(models.marts["quality_weekly"], reference.marts["quality_weekly"])


def test_every_delivery_is_accepted_or_quarantined_after_rerun(
    spark, messy_dir, tmp_path
):
    for _ in range(2):
        quarantine_deliveries(spark, messy_dir, str(tmp_path))
    store = Store(spark, str(tmp_path))
    incoming = read_deliveries(spark, messy_dir)
    for source in SOURCES:
        quarantined_df = store.read(f"quarantined_{source}").drop("broken_rules")
        assert_same_rows(
            store.read(f"accepted_{source}").union(quarantined_df), incoming[source]
        )
