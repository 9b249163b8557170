"""Drill-downs that explain quality changes, and sensitivity analyses of the score's assumptions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from answergauge.definitions import QUALITY_WEIGHTS, TIMEOUT_MS
from answergauge.functions.times import week_start
from answergauge.operators.joins import with_share
from answergauge.operators.percentiles import exact_percentiles
from answergauge.operators.skew import HotKeys, salted_lookup
from answergauge.plans.marts import with_quality_score
from answergauge.plans.periods import ReportingWindow
from answergauge.plans.tallies import (
    MEASURES,
    SCORE_COUNTS,
    metric_expressions,
    roll_up,
    pivot_periods,
    tally,
)
from answergauge.scratch import checkpoint

CANDIDATE_SLOS_MS = (2_000, 3_000, 5_000, 8_000, 10_000)

# Exclusion predicates by scenario name. Each matches questionable events that the marts retain.
EXCLUSIONS = {
    "nothing": "false",
    "deleted_users": "is_deleted_user",
    "unknown_workspaces": "is_missing_workspace",
    "impossible_times": "is_before_user_created_at or is_before_workspace_signup",
    "timeouts": f"response_latency_ms >= {TIMEOUT_MS}",
    "cached_answers": "is_cached",
    "repeatedly_rated": "feedback_record_count > 1",
}

# (sign, numerator, denominator) per score component, which rises (1) or falls (-1) with the ratio.
_COMPONENT_COUNTS = {
    "positive_feedback_rate": (1, "positive_feedback_count", "valid_feedback_count"),
    "critical_issue_avoidance_rate": (
        -1,
        "critical_issue_count",
        "valid_feedback_count",
    ),
    "latency_slo_rate": (1, "latency_slo_event_count", "valid_latency_count"),
}

# Cutoffs for cumulative rating counts, in hours since the answer.
RATING_AGES_HOURS = (1, 24, 72, 168)


def reason_breakdown(
    events: DataFrame, ratings: DataFrame, window: ReportingWindow
) -> DataFrame:
    """Count valid ratings of events in the reporting window by period, module and reason.

    The distinct workspace count shows whether an issue is widespread or driven by a single customer.
    """
    ratings_per_event = (
        ratings.where("is_valid_thumbs")
        .groupBy("event_id", "reason_tag")
        .agg(F.expr("count(*) as valid"), F.expr("count_if(thumbs = -1) as negative"))
    )
    reason_counts = (
        events.join(ratings_per_event, "event_id")
        .groupBy(window.period(), "module_tag", "reason_tag")
        .agg(
            F.expr("sum(valid) as valid_feedback_count"),
            F.expr("sum(negative) as negative_feedback_count"),
            F.expr("count(distinct workspace_id) as workspace_count"),
        )
    )
    return with_share(
        reason_counts, ["period", "module_tag"], "valid_feedback_count", "reason_share"
    )


def retrieval_cache_diagnostics(facts: DataFrame, window: ReportingWindow) -> DataFrame:
    """Compute feedback metrics and exact median latency by period, module, retrieved chunks and cache use."""
    keys = ["period", "module_tag", "retrieved_chunks", "is_cached"]
    histogram = tally(
        facts.select("*", window.period()),
        [*keys, "response_latency_ms"],
        [
            "event_count",
            "valid_feedback_count",
            "positive_feedback_count",
            "hallucination_count",
        ],
    )
    group_metrics = exact_percentiles(
        histogram,
        keys,
        "response_latency_ms",
        "event_count",
        {"median_latency_ms": 0.5},
    )
    return with_share(
        group_metrics, ["period", "module_tag"], "event_count", "event_share"
    ).selectExpr(
        *keys,
        "event_count",
        "event_share",
        "valid_feedback_count",
        *metric_expressions("positive_feedback_rate", "hallucination_rate"),
        "median_latency_ms",
    )


def slo_sensitivity(
    facts: DataFrame, slos_ms: Sequence[int] = CANDIDATE_SLOS_MS
) -> DataFrame:
    """Recompute the weekly score for each candidate latency SLO, since the five-second SLO is provisional."""
    shared_measures = [
        name for name in SCORE_COUNTS if name != "latency_slo_event_count"
    ]
    slo_counts_sql = ", ".join(
        f"{slo}, count_if(response_latency_ms <= {slo})" for slo in slos_ms
    )
    weekly = facts.groupBy("week_start").agg(
        *[F.expr(f"sum({MEASURES[name]}) as {name}") for name in shared_measures],
        F.expr(f"map({slo_counts_sql}) as within_slo"),
    )
    counts = weekly.selectExpr(
        "*", "explode(within_slo) as (slo_ms, latency_slo_event_count)"
    )
    return with_quality_score(counts).select(
        "week_start",
        "slo_ms",
        "latency_slo_event_count",
        "latency_slo_rate",
        "quality_score",
    )


def exclusion_sensitivity(enriched_events: DataFrame) -> DataFrame:
    """Recompute the weekly score under each exclusion scenario and compare it with the baseline.

    Events are aggregated once by their exclusion flags, and each scenario is rolled up from that result.
    """
    flags = [
        F.expr(f"({predicate}) is true as {name}")
        for name, predicate in EXCLUSIONS.items()
    ]
    measures = ["event_count", *SCORE_COUNTS]
    scenarios = tally(enriched_events, ["week_start", *flags], measures).unpivot(
        ["week_start", *measures], list(EXCLUSIONS), "excluded", "is_left_out"
    )
    weekly_scores = with_quality_score(
        roll_up(scenarios.where("not is_left_out"), ["week_start", "excluded"])
    )
    baseline_score = "max(if(excluded = 'nothing', quality_score, null)) over (partition by week_start)"
    return weekly_scores.selectExpr(
        "week_start",
        "excluded",
        "event_count",
        "quality_score",
        f"quality_score - {baseline_score} as score_change",
    )


def score_change_attribution(facts: DataFrame, window: ReportingWindow) -> DataFrame:
    """Decompose the score change between periods into rate and mix effects per module (Kitagawa 1955).

    ``rate_points`` is the effect of changes in the module's own rates. ``mix_points`` is the effect
    of changes in its weight, given how far its rates are from the platform's. Summed over all
    modules, the two equal the total score change. Both are null if either period has no score.
    """
    weekly = tally(facts, ["week_start", "module_tag"], ["event_count", *SCORE_COUNTS])
    modules = checkpoint(
        pivot_periods(weekly, ["module_tag"], window.is_recent("week_start"))
    )
    totals = modules.selectExpr(
        *[f"coalesce(sum({c}), 0) as {c}" for c in modules.columns[1:]]
    ).first()

    def period_ratios_sql(
        period: str, successes: str, trials: str
    ) -> tuple[str, str, str]:
        """Return SQL for the module weight, module rate and platform rate in a period."""
        successes = f"{period}_{successes}"
        trials = f"{period}_{trials}"
        ratios = (
            (trials, totals[trials]),
            (successes, trials),
            (totals[successes], totals[trials]),
        )
        return tuple(
            f"try_divide({numerator}, {denominator})"
            for numerator, denominator in ratios
        )

    rate_terms, mix_terms = [], []
    for component, (sign, successes, trials) in _COMPONENT_COUNTS.items():
        (old_weight, old_rate, old_platform_rate), (
            new_weight,
            new_rate,
            new_platform_rate,
        ) = (
            period_ratios_sql(period, successes, trials)
            for period in ("previous", "recent")
        )
        # A module that is absent from one period contributes only a mix effect.
        old_rate, new_rate = (
            f"coalesce({old_rate}, {new_rate}, 0)",
            f"coalesce({new_rate}, {old_rate}, 0)",
        )
        coefficient = f"{100 * sign * QUALITY_WEIGHTS[component]}D"
        mean_rate_gap = (
            f"({old_rate} + {new_rate} - {old_platform_rate} - {new_platform_rate}) / 2"
        )
        rate_terms.append(
            f"{coefficient} * ({old_weight} + {new_weight}) / 2 * ({new_rate} - {old_rate})"
        )
        mix_terms.append(
            f"{coefficient} * ({new_weight} - {old_weight}) * {mean_rate_gap}"
        )
    return modules.selectExpr(
        "module_tag",
        "previous_event_count",
        "recent_event_count",
        f"{' + '.join(rate_terms)} as rate_points",
        f"{' + '.join(mix_terms)} as mix_points",
    )


def feedback_maturity(
    events: DataFrame, ratings: DataFrame, hot_keys: HotKeys = ()
) -> DataFrame:
    """Count each week's valid ratings cumulatively at each cutoff in ``RATING_AGES_HOURS``.

    The latest week has had the least time to collect feedback. This shows how soon a week's feedback is complete,
    and whether early ratings are more positive than later ones. Ratings with no timestamp count only in the total.
    """
    event_times = events.select(
        "event_id", week_start("event_date").alias("week_start"), "created_at"
    )
    feedback = ratings.where("is_valid_thumbs").selectExpr(
        "feedback_id", "event_id", "thumbs", "created_at as rated_at"
    )

    def counts_sql(hours: int) -> str:
        within_cutoff = f"rated_at <= created_at + interval {hours} hours"
        return f"struct({hours}, count_if({within_cutoff}), count_if({within_cutoff} and thumbs = 1))"

    return (
        salted_lookup(
            feedback, event_times, "event_id", "feedback_id", hot_keys, "inner"
        )
        .groupBy("week_start")
        .agg(
            F.expr("count(*) as total"),
            F.expr(f"array({', '.join(map(counts_sql, RATING_AGES_HOURS))}) as ages"),
        )
        .selectExpr(
            "week_start",
            "total",
            "inline(ages) as (age_hours, valid_feedback_count, positive)",
        )
        .selectExpr(
            "week_start",
            "age_hours",
            "valid_feedback_count",
            "valid_feedback_count / total as share_of_feedback",
            "try_divide(positive, valid_feedback_count) as positive_feedback_rate",
        )
    )
