from datetime import date

import pytest

from answergauge.plans.models import Models
from answergauge.reports import answers
from tests.support import (
    assert_same_rows,
    days_after_monday,
    index_by_key,
    event,
    make_feedback,
    make_raw_tables,
    user,
    workspace,
)


def test_deduplication_keeps_latest_record_and_breaks_ties_by_smallest_raw_values(
    spark,
):
    events = [
        event("newest", user_id="a", created_at=days_after_monday(0)),
        event("newest", user_id="b", created_at=days_after_monday(1)),
        event("newest", user_id="c", created_at=None),
        event("tied", user_id=None),
        event("tied", user_id="b", module_tag="civile"),
        event("tied", user_id="b", module_tag="PENALE"),
        event(None, user_id="a"),
        event(None, user_id="b"),
    ]
    staged_df = Models(make_raw_tables(spark, events=events)).events.select(
        "event_id", "user_id", "module_tag"
    )
    assert_same_rows(
        staged_df,
        [("newest", "b", "civile"), ("tied", "b", "penale"), (None, "a", "civile")],
    )


def test_feedback_is_counted_without_join_fan_out(spark):
    feedback = [
        make_feedback("up but invented", "e", reason_tag=" Hallucination "),
        make_feedback("down", "e", thumbs=-1),
        make_feedback("invalid", "e", thumbs=0, reason_tag="wrong_answer"),
        make_feedback("orphan", "gone", thumbs=-1),
    ]
    enriched_df = Models(
        make_raw_tables(spark, events=[event("e")], feedback=feedback)
    ).enriched
    assert "free_text" not in enriched_df.columns
    counts_df = enriched_df.select(enriched_df.colRegex("`.*_count`"))
    assert_same_rows(counts_df, [(3, 2, 1, 1, 1, 0, 1)])


def test_integrity_flags_use_strict_comparison_and_are_null_for_orphans(spark):
    raw = make_raw_tables(
        spark,
        events=[
            event("same"),
            event("early", created_at=days_after_monday(-1)),
            event("lost", user_id=None, workspace_id="x"),
        ],
        users=[user("u1", created_at=days_after_monday(0))],
        workspaces=[workspace("w1", signup_date=days_after_monday(0).date())],
    )
    flags = {
        event_id: row[-4:]
        for event_id, row in index_by_key(Models(raw).enriched, "event_id").items()
    }
    assert flags == {
        "same": (False, False, False, False),
        "early": (False, False, True, True),
        "lost": (True, True, None, None),
    }


def test_latency_metrics_exclude_only_negative_and_null_values(spark):
    events = [
        event(str(ms), response_latency_ms=ms)
        for ms in (-1, 0, 5000, 5001, 900_000, None)
    ]
    (week,) = (
        Models(make_raw_tables(spark, events=events)).marts["module_weekly"].collect()
    )
    assert (week.event_count, week.valid_latency_count, week.latency_slo_rate) == (
        6,
        4,
        0.5,
    )
    assert week.p95_latency_ms == pytest.approx(5001 + 0.85 * (900_000 - 5001))
    assert week.positive_feedback_rate is None and not week.is_calendar_complete_week


def test_period_boundaries_and_null_risk_score_for_inactive_workspaces(spark):
    events = [
        event(str(day), created_at=days_after_monday(day))
        for day in (-50, -49, -22, -21, 0)
    ]
    events += [
        event("last words", workspace_id="silent", created_at=days_after_monday(-30))
    ]
    events += [
        event("moved", created_at=days_after_monday(-60)),
        event("moved", created_at=days_after_monday(-1), workspace_id=None),
    ]
    raw = make_raw_tables(
        spark,
        events=events,
        feedback=[
            make_feedback("before", "-22"),
            make_feedback("after", "0", thumbs=-1),
        ],
        workspaces=[workspace("w1"), workspace("silent"), workspace("idle")],
    )
    health_df = (
        Models(raw)
        .marts["workspace_health"]
        .select(
            "workspace_id",
            "previous_event_count",
            "recent_event_count",
            "recent_platform_activity_share",
            "relative_engagement_deterioration",
            "risk_score",
            "available_risk_components",
        )
    )
    assert_same_rows(
        health_df,
        [
            ("w1", 2, 2, 2 / 3, 0.0, 50.0, 3),
            ("silent", 1, 0, 0.0, 1.0, None, 1),
            ("idle", 0, 0, 0.0, None, None, 0),
        ],
    )


def test_explicit_anchor_date_excludes_future_events(spark):
    raw = make_raw_tables(
        spark,
        events=[event("now"), event("next year", created_at=days_after_monday(365))],
    )
    weekly_df = Models(raw, anchor_date=date(2025, 3, 30)).marts["quality_weekly"]
    assert_same_rows(
        weekly_df.select("week_start", "is_calendar_complete_week"),
        [(days_after_monday(0).date(), True)],
    )


def test_headline_metrics_do_not_fall_back_when_latest_week_is_unrated(spark):
    raw = make_raw_tables(
        spark,
        events=[event("rated", created_at=days_after_monday(-7)), event("new")],
        feedback=[make_feedback("f", "rated")],
    )
    (headline,) = answers.headline_metrics(
        Models(raw).marts["quality_weekly"]
    ).collect()
    assert (
        headline.quality_score,
        headline.score_change,
        headline.feedback_coverage,
    ) == (None, None, 0.0)


def test_empty_filter_list_matches_no_workspaces(spark, small_dir):
    health_df = Models.of(spark, small_dir).marts["workspace_health"]
    filters = {
        "none": answers.Selection(plan=[]),
        "pro": answers.Selection(plan=["pro"]),
    }
    queue_df = (
        answers.risk_queue(health_df, filters).select("selection", "plan").distinct()
    )
    assert_same_rows(queue_df, [("pro", "pro")])
