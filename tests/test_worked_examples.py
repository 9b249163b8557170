"""Test formulas against independently computed reference values, given to three decimal places."""

from datetime import date

import pytest

from answergauge.frames import create_small_dataframe
from answergauge.plans.marts import MARTS, workspace_health
from answergauge.plans.periods import ReportingWindow
from answergauge.plans.staging import stage_workspaces
from answergauge.reports.comparisons import compare_modules
from tests.support import index_by_key, table, workspace

WINDOW = ReportingWindow(date(2026, 4, 19))
WEEKS = (date(2026, 3, 16), date(2026, 3, 23))

# (positive, valid) rating counts per period, then the change and its interval in percentage points. Largest drop first.
MODULE_CHANGES = {
    "amministrativo": ([(49, 72), (9, 18)], (-18.056, -41.125, 5.835)),
    "societario": ([(169, 228), (44, 74)], (-14.663, -27.200, -2.588)),
    "tributario": ([(93, 127), (31, 50)], (-11.228, -26.717, 3.475)),
    "civile": ([(434, 569), (134, 203)], (-10.264, -17.791, -3.093)),
    "lavoro": ([(206, 285), (48, 74)], (-7.416, -19.781, 3.891)),
    "penale": ([(121, 156), (41, 56)], (-4.350, -18.427, 7.812)),
}

# (event, valid rating, positive rating) counts per period, then the expected risk score and confidence.
WORKSPACE_RISKS = {
    "thin": ([(4, 1, 1), (1, 1, 0)], (55.201, "low")),
    "one rating short": ([(118, 28, 26), (34, 9, 3)], (32.705, "medium")),
    "growing share": ([(29, 10, 9), (13, 3, 1)], (28.333, "medium")),
    "everybody else": ([(5224, 0, 0), (1768, 0, 0)], (None, "low")),
}


def test_calendar_columns_for_window_ending_on_sunday(spark):
    calendar = spark.range(1).selectExpr(*WINDOW.calendar_columns()).first()
    assert (calendar.anchor_week_start, calendar.anchor_is_calendar_week_end) == (
        date(2026, 4, 13),
        True,
    )
    assert calendar[3:] == (
        date(2026, 2, 23),
        date(2026, 3, 22),
        date(2026, 3, 23),
        date(2026, 4, 19),
    )


def test_module_changes_and_intervals_match_reference_values(spark):
    rows = [
        (week, module, positive, valid)
        for module, (periods, _) in MODULE_CHANGES.items()
        for week, (positive, valid) in zip(WEEKS, periods)
    ]
    schema = "week_start date, module_tag string, positive_feedback_count int, valid_feedback_count int"
    weekly_df = create_small_dataframe(spark, rows, schema).selectExpr(
        "*", "1 as event_count", "0 as critical_issue_count"
    )
    comparisons = index_by_key(compare_modules(weekly_df, WINDOW), "module_tag")
    for position, (module, (_, expected)) in enumerate(MODULE_CHANGES.items(), start=1):
        row = comparisons[module]
        change = (row.positive_rate_change_pp, row.change_lower_pp, row.change_upper_pp)
        assert row.position == position and change == pytest.approx(expected, abs=5e-4)
        assert (row.evidence_interpretation == "supported deterioration") == (
            module in ("societario", "civile")
        )


def test_risk_scores_and_confidence_match_reference_values(spark):
    rows = [
        (week, name, events, valid, positive, events, events)
        for name, (periods, _) in WORKSPACE_RISKS.items()
        for week, (events, valid, positive) in zip(WEEKS, periods)
    ]
    measures_ddl = ", ".join(
        f"{name} int" for name in MARTS["workspace_health"].measures
    )
    counts_df = create_small_dataframe(
        spark, rows, f"week_start date, workspace_id string, {measures_ddl}"
    )
    workspaces_df = stage_workspaces(
        table(spark, "raw_workspaces", map(workspace, WORKSPACE_RISKS))
    )
    health = index_by_key(
        workspace_health(counts_df, WINDOW, workspaces_df), "workspace_id"
    )
    for name, (_, expected) in WORKSPACE_RISKS.items():
        assert (health[name].risk_score, health[name].risk_confidence) == pytest.approx(
            expected, abs=5e-4
        )
