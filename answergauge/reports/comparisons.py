"""Period-over-period comparisons with confidence intervals and significance tests.

The intervals describe only the feedback received. They do not correct for self-selection bias.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from answergauge.functions import proportions
from answergauge.operators.ranking import with_position, with_running_aggregate
from answergauge.plans.periods import ReportingWindow
from answergauge.plans.tallies import metric_expressions, pivot_periods, tally
from answergauge.reports.answers import TIE_DECIMALS

FALSE_DISCOVERY_RATE = 0.05

FEEDBACK_MEASURES = ("valid_feedback_count", "positive_feedback_count")
COMPARED_MEASURES = ("event_count", *FEEDBACK_MEASURES, "critical_issue_count")

_RECENT = ("recent_positive_feedback_count", "recent_valid_feedback_count")
_PREVIOUS = ("previous_positive_feedback_count", "previous_valid_feedback_count")


def compare_periods(
    weekly: DataFrame, keys: Sequence[str], window: ReportingWindow
) -> DataFrame:
    """Return both periods' metrics per key, with the percentage-point change, 95% interval and interpretation.

    ``weekly`` is any table with ``week_start`` and the ``COMPARED_MEASURES``, such as the module
    mart. A decline is ``supported`` only if the entire confidence interval is below zero.
    """
    counts = weekly.select("week_start", *keys, *COMPARED_MEASURES)
    lower, upper = proportions.newcombe_interval(_RECENT, _PREVIOUS)
    bounds = {"change_lower_pp": 100 * lower, "change_upper_pp": 100 * upper}
    interpretation_sql = (
        "if(change_upper_pp < 0, 'supported deterioration', 'directional only')"
    )
    return (
        pivot_periods(counts, keys, window.is_recent("week_start"))
        .withColumns(bounds)
        .selectExpr(
            *keys,
            "previous_event_count",
            "recent_event_count",
            "previous_valid_feedback_count",
            "recent_valid_feedback_count",
            f"{_rate_sql('previous', 'positive_feedback_count')} as previous_positive_feedback_rate",
            f"{_rate_sql('recent', 'positive_feedback_count')} as recent_positive_feedback_rate",
            f"{_change_in_points_sql('positive_feedback_count')} as positive_rate_change_pp",
            *bounds,
            f"{_change_in_points_sql('critical_issue_count')} as critical_issue_rate_change_pp",
            f"{interpretation_sql} as evidence_interpretation",
        )
    )


def compare_modules(weekly: DataFrame, window: ReportingWindow) -> DataFrame:
    """Compare periods for each module, ranked by largest decline in positive feedback rate."""
    rate_change_asc = F.round("positive_rate_change_pp", TIE_DECIMALS).asc_nulls_last()
    return with_position(
        compare_periods(weekly, ["module_tag"], window),
        [rate_change_asc, F.asc_nulls_last("module_tag")],
    )


def compare_countries(
    facts: DataFrame, workspaces: DataFrame, window: ReportingWindow
) -> DataFrame:
    """Compare periods for each module within each country, since laws differ between jurisdictions.

    Events are pre-aggregated by workspace before the country lookup to avoid join skew.
    """
    weekly = tally(
        facts, ["week_start", "workspace_id", "module_tag"], COMPARED_MEASURES
    )
    with_country = weekly.join(
        workspaces.select("workspace_id", "country"), "workspace_id", "left"
    )
    return compare_periods(with_country, ["country", "module_tag"], window)


def positive_rate_intervals(facts: DataFrame, window: ReportingWindow) -> DataFrame:
    """Compute the positive feedback rate per workspace and period, with its 95% Wilson interval."""
    lower, upper = proportions.wilson_interval(
        ("positive_feedback_count", "valid_feedback_count")
    )
    return (
        tally(facts, ["workspace_id", window.period()], FEEDBACK_MEASURES)
        .selectExpr("*", *metric_expressions("positive_feedback_rate"))
        .withColumns({"lower_bound": lower, "upper_bound": upper})
    )


def change_significance(
    facts: DataFrame, workspaces: DataFrame, window: ReportingWindow
) -> DataFrame:
    """Test each known workspace's change in positive rate, correcting for multiple comparisons.

    Among thousands of workspaces, many decline by chance alone. The q-value is the false discovery
    rate if this workspace and all those with stronger evidence are flagged as deteriorated.
    """
    feedback_counts = facts.select("workspace_id", "event_date", *FEEDBACK_MEASURES)
    test_results = (
        pivot_periods(feedback_counts, ["workspace_id"], window.is_recent("event_date"))
        .where("previous_valid_feedback_count > 0 and recent_valid_feedback_count > 0")
        .join(workspaces.select("workspace_id"), "workspace_id")
        .select(
            "workspace_id",
            F.expr(
                f"{_change_in_points_sql('positive_feedback_count')} as positive_rate_change_pp"
            ),
            proportions.pooled_z_score(_RECENT, _PREVIOUS).alias("z_score"),
        )
        .withColumn("p_value", proportions.two_sided_p_value("z_score"))
    )
    is_significant_decline = (
        f"positive_rate_change_pp < 0 and q_value <= {FALSE_DISCOVERY_RATE}D"
    )
    return with_q_values(test_results).selectExpr(
        "*", f"{is_significant_decline} as is_supported_deterioration"
    )


def with_q_values(test_results: DataFrame) -> DataFrame:
    """Add the Benjamini-Hochberg (1995) ``q_value`` of each ``p_value``."""
    ranked = with_position(test_results, ["p_value", *test_results.columns])
    scaled = ranked.selectExpr(
        "*", f"p_value * {ranked.count()} / position as scaled_p_value"
    )
    adjusted = with_running_aggregate(
        scaled, [F.desc("position")], "min", "scaled_p_value", "q_value"
    )
    return adjusted.select(*test_results.columns, "q_value")


def _rate_sql(period: str, count_col: str) -> str:
    return f"try_divide({period}_{count_col}, {period}_valid_feedback_count)"


def _change_in_points_sql(count_col: str) -> str:
    return (
        f"100 * ({_rate_sql('recent', count_col)} - {_rate_sql('previous', count_col)})"
    )
