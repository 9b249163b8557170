"""Query tests on small datasets with hand-calculated expected results, covering boundary conditions.

Day 0 is the Monday of the anchor week, so the recent period starts on day -21 and the window on day -49.
"""

from datetime import timedelta

import pytest

from answergauge.cli import discover_queries
from tests.support import (
    assert_same_rows,
    days_after_monday,
    index_by_key,
    delivered,
    event,
    make_feedback,
    user,
    workspace,
    write_data_dir,
)

MICROSECOND = timedelta(microseconds=1)


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: discover_queries()[name](
        spark, write_data_dir(tmp_path, **tables)
    )


def day(offset: int):
    return days_after_monday(offset).date()


def test_delivery_is_late_only_when_lag_exceeds_one_day(run):
    times = [
        days_after_monday(0),
        days_after_monday(0) - MICROSECOND,
        days_after_monday(1),
        days_after_monday(1) + MICROSECOND,
        None,
    ]
    deliveries = [
        delivered(i, 1, event(f"e{i}", created_at=time)) for i, time in enumerate(times)
    ]
    profile_df = run(
        "late_arrival_profile",
        raw_events=[event("e0"), event("e0"), event(None)],
        incoming_events=deliveries,
    )
    # The valid lags are 0, 86,400 and 86,400.000001 seconds.
    assert_same_rows(
        profile_df,
        [
            (
                "events",
                day(1),
                5,
                1,
                1,
                1,
                1,
                86_400.0,
                86_400.0000009,
                days_after_monday(1),
            )
        ],
    )


def test_half_and_double_baseline_volume_are_normal(run):
    # For Monday to Thursday, the median over the previous four weeks is (3 + 5) / 2.
    volumes = {
        weekday - 7 * weeks: count
        for weekday in range(4)
        for weeks, count in enumerate((9, 3, 0, 5), 1)
    }
    volumes |= {0: 2, 1: 8, 2: 1, 3: 9}
    events = [
        event(f"{offset}/{i}", created_at=days_after_monday(offset))
        for offset, n in volumes.items()
        for i in range(n)
    ]
    rows_by_date = index_by_key(
        run("daily_volume_monitor", raw_events=events), "event_date"
    )
    assert len(rows_by_date) == 53
    assert [tuple(rows_by_date[day(offset)])[1:] for offset in range(-1, 4)] == [
        (0, 0.0, None, "no_baseline"),
        (2, 4.0, 0.5, "normal"),
        (8, 4.0, 2.0, "normal"),
        (1, 4.0, 0.25, "low"),
        (9, 4.0, 2.25, "high"),
    ]


def test_user_in_two_segments_is_counted_once_in_subtotal(run):
    workspaces = [
        workspace("w1"),
        workspace("w2", plan=None),
        workspace("w3", country="de"),
    ]
    events = [
        event("first_recent_moment", created_at=days_after_monday(-21)),
        event("same_user", workspace_id="w2"),
        event("anonymous", workspace_id="w2", user_id=None),
        event(
            "previous",
            workspace_id="w3",
            created_at=days_after_monday(-21) - MICROSECOND,
        ),
        event("nowhere", workspace_id="unknown", user_id="u2"),
    ]
    assert_same_rows(
        run("segment_adoption", raw_events=events, raw_workspaces=workspaces),
        [
            (0, None, None, None, 3, 2, 2 / 3, 3, 1),
            (1, "IT", None, None, 2, 2, 1.0, 3, 1),
            (1, "DE", None, None, 1, 0, 0.0, 0, 0),
            (2, "IT", "pro", None, 1, 1, 1.0, 1, 1),
            (2, "IT", None, None, 1, 1, 1.0, 2, 1),
            (2, "DE", "pro", None, 1, 0, 0.0, 0, 0),
            (3, "IT", "pro", "1-5", 1, 1, 1.0, 1, 1),
            (3, "IT", None, "1-5", 1, 1, 1.0, 2, 1),
            (3, "DE", "pro", "1-5", 1, 0, 0.0, 0, 0),
        ],
    )


def test_reason_share_uses_valid_ratings_in_event_period(run):
    events = [event("a"), event("b", workspace_id="w2")]
    events += [
        event("old", created_at=days_after_monday(-49)),
        event("out", created_at=days_after_monday(-50)),
    ]
    feedback = [
        make_feedback("1", "a", thumbs=-1, reason_tag=" Slow"),
        make_feedback("2", "a", reason_tag="slow"),
        make_feedback("3", "b", thumbs=-1, reason_tag="slow"),
        make_feedback("4", "b", reason_tag=""),
        make_feedback("invalid", "a", thumbs=0, reason_tag="slow"),
        make_feedback("5", "old", thumbs=-1, reason_tag="odd"),
        make_feedback("6", "out"),
    ]
    assert_same_rows(
        run("reason_breakdown", raw_events=events, raw_feedback=feedback),
        [
            ("recent_4w", "civile", "slow", 3, 2, 2, 0.75),
            ("recent_4w", "civile", None, 1, 0, 1, 0.25),
            ("previous_4w", "civile", "odd", 1, 1, 1, 1.0),
        ],
    )


def test_retrieval_groups_have_exact_medians_and_keep_nulls(run):
    events = [
        event(str(i), response_latency_ms=ms) for i, ms in enumerate((100, 301, -5))
    ]
    events.append(
        event(
            "unknown", retrieved_chunks=None, is_cached=None, response_latency_ms=None
        )
    )
    feedback = [
        make_feedback("a", "0", reason_tag="hallucination"),
        make_feedback("b", "1"),
        make_feedback("c", "1"),
    ]
    feedback.append(make_feedback("d", "2", thumbs=-1))
    assert_same_rows(
        run("retrieval_cache_diagnostics", raw_events=events, raw_feedback=feedback),
        [
            ("recent_4w", "civile", 5, False, 3, 0.75, 4, 0.75, 0.25, 200.5),
            ("recent_4w", "civile", None, None, 1, 0.25, 0, None, None, None),
        ],
    )


def test_latency_threshold_is_inclusive(run):
    events = [
        event(str(ms), response_latency_ms=ms) for ms in (2000, 3001, 8000, 10_001, -1)
    ]
    feedback = [
        make_feedback("up", "2000"),
        make_feedback("down", "2000", thumbs=-1, reason_tag="wrong_answer"),
    ]
    # Feedback contributes 50 * 1/2 + 30 * 1/2 points, and each response within the threshold adds 20 * 1/4.
    expected = [
        (2000, 1, 0.25, 45.0),
        (3000, 1, 0.25, 45.0),
        (5000, 2, 0.5, 50.0),
        (8000, 3, 0.75, 55.0),
    ]
    expected.append((10_000, 3, 0.75, 55.0))
    actual_df = run(
        "slo_threshold_sensitivity", raw_events=events, raw_feedback=feedback
    )
    assert_same_rows(actual_df, [(day(0), *row) for row in expected])


def test_country_decline_matches_published_newcombe_interval(run):
    # Newcombe (1998) gives an interval of 0.0524 to 0.3339 for 56/70 - 48/80.
    events = [
        event("then", created_at=days_after_monday(-22)),
        event("now"),
        event("blank", workspace_id="w2"),
    ]
    events.append(event("missing", workspace_id="w3"))
    feedback = [
        make_feedback(
            f"{event_id}{i}",
            event_id,
            thumbs=1 if i < positive_count else -1,
            reason_tag="wrong_answer" if i >= 72 else None,
        )
        for event_id, positive_count, total in (("then", 56, 70), ("now", 48, 80))
        for i in range(total)
    ]
    workspaces = [workspace("w1"), workspace("w2", country=" ")]
    comparison_df = run(
        "module_country_comparison",
        raw_events=events,
        raw_feedback=feedback,
        raw_workspaces=workspaces,
    )
    rows = index_by_key(comparison_df, "country")
    assert tuple(rows["IT"])[2:-1] == pytest.approx(
        (1, 1, 70, 80, 0.8, 0.6, -20, -33.39, -5.24, 10), abs=0.005
    )
    assert rows["IT"].evidence_interpretation == "supported deterioration"
    for country in ("UNKNOWN", None):
        assert tuple(rows[country])[2:] == (0, 1, 0, 0, *[None] * 6, "directional only")


def test_facets_list_every_tier_and_sort_values_by_code_point(run):
    # w1 exactly meets the medium tier's minimum of ten events and three ratings per period; w2 is one event short.
    events, feedback = [], []
    for workspace_id, offset, count in (
        ("w1", 0, 10),
        ("w1", -30, 10),
        ("w2", 0, 10),
        ("w2", -30, 9),
    ):
        events += [
            event(
                f"{workspace_id}{offset}/{i}",
                workspace_id=workspace_id,
                created_at=days_after_monday(offset),
            )
            for i in range(count)
        ]
        feedback += [
            make_feedback(row["event_id"], row["event_id"]) for row in events[-3:]
        ]
    workspaces = [
        workspace("w1"),
        workspace("w2", plan=" ", country=None),
        workspace("w3", plan=None, country="it "),
    ]
    assert_same_rows(
        run(
            "workspace_facets",
            raw_events=events,
            raw_feedback=feedback,
            raw_workspaces=workspaces,
        ),
        [
            ("risk_confidence", "high", 1, 0),
            ("risk_confidence", "medium", 2, 1),
            ("risk_confidence", "low", 3, 2),
            ("plan", "", 1, 1),
            ("plan", "pro", 2, 1),
            ("country", "IT", 1, 2),
            ("country", "UNKNOWN", 2, 1),
        ],
    )


def test_workspace_is_silent_when_last_event_is_just_before_recent_period(run):
    events = [
        event("first", created_at=days_after_monday(-49), user_id="u2"),
        event("anonymous", created_at=days_after_monday(-40), user_id=None),
        event("last", created_at=days_after_monday(-21) - MICROSECOND),
        event("before", workspace_id="active", created_at=days_after_monday(-30)),
        event("just_in", workspace_id="active", created_at=days_after_monday(-21)),
        event("long_ago", workspace_id="idle", created_at=days_after_monday(-50)),
        event("anchor", workspace_id=None, created_at=days_after_monday(2)),
    ]
    feedback = [make_feedback("up", "first"), make_feedback("down", "last", thumbs=-1)]
    workspaces = [workspace(name) for name in ("w1", "active", "idle")]
    silent_df = run(
        "silent_workspaces",
        raw_events=events,
        raw_feedback=feedback,
        raw_workspaces=workspaces,
    )
    assert_same_rows(silent_df, [("w1", "pro", "IT", 3, 2, 2, 0.5, day(-22), 24)])


def test_values_are_counted_after_deduplication_and_ordered_per_section(run):
    events = [
        event(str(i), module_tag=tag)
        for i, tag in enumerate(("civil", " Civile", None))
    ]
    events.append(event("0", module_tag="superseded", created_at=days_after_monday(-1)))
    ratings = ((-1, "slow"), (-2, "slow"), (10, None), (2, ""), (None, "slow"))
    feedback = [
        make_feedback(str(i), "0", thumbs=thumbs, reason_tag=tag)
        for i, (thumbs, tag) in enumerate(ratings)
    ]
    assert_same_rows(
        run("profile_value_counts", raw_events=events, raw_feedback=feedback),
        [
            ("raw_module_values", " Civile", 1, 1),
            ("raw_module_values", "civil", 1, 2),
            ("canonical_module_counts", "civile", 2, 1),
            *[
                ("thumbs_values", value, 1, position)
                for position, value in enumerate(("-2", "-1", "2", "10"), 1)
            ],
            ("reason_tag_values", "slow", 3, 1),
            ("reason_tag_values", "", 1, 2),
            ("reason_tag_values", "<null>", 1, 3),
        ],
    )


def test_daily_batches_restate_scores_and_can_advance_window(run):
    restatements_df = run(
        "quality_restatements",
        raw_events=[event("oldest", created_at=days_after_monday(-49)), event("rated")],
        raw_feedback=[make_feedback("vote", "rated")],
        incoming_events=[
            delivered(1, 1, event("late_and_slow", response_latency_ms=5001)),
            delivered(
                2,
                1,
                event("from_the_future", created_at=days_after_monday(2) + MICROSECOND),
            ),
            delivered(3, 7, event("next_week", created_at=days_after_monday(7))),
        ],
        incoming_feedback=[
            delivered(
                1,
                7,
                make_feedback(
                    "vote", "rated", thumbs=-1, created_at=days_after_monday(6)
                ),
            )
        ],
    )
    assert_same_rows(
        restatements_df,
        [
            (day(1), day(-49), 1, 0, None, 1, None),
            (day(1), day(0), 2, 1, 90.0, 1, 100.0),
            (day(7), day(0), 2, 1, 40.0, 2, 90.0),
            (day(7), day(7), 1, 0, None, None, None),
        ],
    )


def test_risk_score_updates_when_window_slides_and_event_changes_workspace(run):
    health_df = run(
        "incremental_workspace_health",
        raw_events=[
            event("slides", created_at=days_after_monday(-21)),
            event("stays", response_latency_ms=6000),
            event("moves"),
        ],
        raw_feedback=[make_feedback("a", "slides"), make_feedback("b", "stays")],
        raw_workspaces=[workspace("w1")],
        incoming_events=[
            delivered(
                1, 7, event("moves", workspace_id="w2", created_at=days_after_monday(7))
            )
        ],
        incoming_feedback=[delivered(1, 8, make_feedback("c", "stays", thumbs=-1))],
        incoming_workspaces=[delivered(1, 8, workspace("w2"))],
    )
    # Satisfaction drops by 1/2, the latency SLO rate by 1 and activity share by 1/2: 25 + 30 + 10 points.
    metrics_df = health_df.select(
        "workspace_id",
        "previous_event_count",
        "recent_platform_activity_share",
        "risk_score",
    )
    assert_same_rows(metrics_df, [("w1", 1, 0.5, 65.0), ("w2", 0, 0.5, None)])


def test_each_exclusion_filters_only_matching_events(run):
    scenarios_df = run(
        "exclusion_sensitivity",
        raw_events=[
            event("plain"),
            event("cached", is_cached=True),
            event("deleted", user_id="gone"),
            event("timeout", response_latency_ms=900_000),
        ],
        raw_feedback=[
            make_feedback("up", "plain"),
            make_feedback("down", "deleted", thumbs=-1),
        ],
        raw_users=[user("u1"), user("gone", is_deleted=True)],
        raw_workspaces=[workspace("w1")],
    )
    unaffected = (
        "nothing",
        "unknown_workspaces",
        "impossible_times",
        "repeatedly_rated",
    )
    assert_same_rows(
        scenarios_df.drop("week_start"),
        [
            *[(name, 4, 70.0, 0.0) for name in unaffected],
            ("timeouts", 3, 75.0, 5.0),
            ("cached_answers", 3, 55 + 40 / 3, -5 / 3),
            ("deleted_users", 3, 80 + 40 / 3, 70 / 3),
        ],
    )


def test_feedback_maturity_cutoff_is_inclusive(run):
    ratings = (
        (1, days_after_monday(1)),
        (-1, days_after_monday(1) + MICROSECOND),
        (1, days_after_monday(8)),
        (1, None),
        (0, days_after_monday(0)),
    )
    feedback = [
        make_feedback(str(i), "e", thumbs=thumbs, created_at=time)
        for i, (thumbs, time) in enumerate(ratings)
    ]
    assert_same_rows(
        run("feedback_maturity", raw_events=[event("e")], raw_feedback=feedback).drop(
            "week_start"
        ),
        [(1, 0, 0.0, None), (24, 1, 0.25, 1.0), (72, 2, 0.5, 0.5), (168, 2, 0.5, 0.5)],
    )
