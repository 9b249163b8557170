"""Declarative rules for the forty data quality checks.

Source data issues are warnings (``warn_*``) because the models handle them. Model contract
violations are errors (``check_*``) and block publication.
"""

from dataclasses import dataclass

from answergauge.definitions import (
    CONFIDENCE_TIERS,
    QUALITY_WEIGHTS,
    RISK_WEIGHTS,
    THUMBS,
    TOLERANCE,
)
from answergauge.functions.scoring import weighted_score_sql
from answergauge.functions.text import sql_list
from answergauge.plans.enrichment import FEEDBACK_COUNTS, TIMING_FLAGS
from answergauge.settings import AcceptedValues


@dataclass(frozen=True)
class Rule:
    """A failure condition for a check. Violations are summed across rules sharing ``check`` and ``target``.

    A model row fails if it matches ``where`` and, when a ``parent`` model and join key are given,
    has no matching parent row. Each failing row is a violation, unless ``per`` lists grouping
    columns, in which case each group of at least ``min_rows`` failing rows is one violation.
    ``shows`` holds the SQL expressions for the columns reported with each violation.
    """

    check: str
    model: str
    shows: tuple[str, ...]
    where: str = "true"
    target: str = "all"
    parent: tuple[str, str] | None = None
    per: tuple[str, ...] = ()
    min_rows: int = 1

    @property
    def severity(self) -> str:
        """Return ``error`` or ``warn``, based on the check name's prefix."""
        return "warn" if self.check.startswith("warn_") else "error"


# The first column of each model. It is the primary key, except in the module mart.
_ID_COLUMNS = {
    "stage_events": "event_id",
    "stage_feedback": "feedback_id",
    "stage_users": "user_id",
    "stage_workspaces": "workspace_id",
    "enrich_events": "event_id",
    "module_weekly": "week_start",
    "workspace_health": "workspace_id",
    "quality_weekly": "week_start",
}
_OTHER_REQUIRED_COLUMNS = (
    ("stage_events", "user_id"),
    ("stage_events", "module_tag"),
    ("stage_feedback", "event_id"),
    ("stage_users", "workspace_id"),
    ("module_weekly", "module_tag"),
)
# (failure label, model, metric column, upper bound). The lower bound is always 0.
_RANGES = (
    ("module_positive_feedback_rate", "module_weekly", "positive_feedback_rate", 1),
    ("module_critical_issue_rate", "module_weekly", "critical_issue_rate", 1),
    ("module_latency_slo_rate", "module_weekly", "latency_slo_rate", 1),
    ("weekly_quality_score", "quality_weekly", "quality_score", 100),
    ("workspace_risk_score", "workspace_health", "risk_score", 100),
)

_COUNT_MISMATCH = """
    valid_feedback_count <> positive_feedback_count + negative_feedback_count
    or critical_issue_count <> wrong_answer_count + hallucination_count
    or critical_issue_count > valid_feedback_count
"""
_EXPECTED_QUALITY = weighted_score_sql(QUALITY_WEIGHTS)
_RISK_COMPONENT_COUNT = len(RISK_WEIGHTS)


def _column_rule(
    check: str, model: str, column: str, *select_exprs: str, **options
) -> Rule:
    """Build a column-level rule. Each target column counts as a separate check."""
    target = f"{model}.{column}"
    return Rule(
        check, model, (f"'{target}' as target", *select_exprs), target=target, **options
    )


def _grain_rule(check: str, failure_label: str, model: str, where: str) -> Rule:
    """Build a rule that reports a failure label and the failing row's key as strings."""
    module_expr = "module_tag" if model == "module_weekly" else "string(null)"
    grain_exprs = (
        f"string({_ID_COLUMNS[model]}) as grain_1",
        f"{module_expr} as grain_2",
    )
    return Rule(check, model, (f"'{failure_label}' as failure", *grain_exprs), where)


def _record_columns(record_type: str) -> tuple[str, str]:
    return f"'{record_type}' as record_type", f"{record_type}_id as record_id"


_COLUMN_RULES = (
    *(
        _column_rule(
            "check_unique_keys",
            model,
            column,
            f"string({column}) as key_value",
            "row_count",
            where=f"{column} is not null",
            per=(column,),
            min_rows=2,
        )
        for model, column in _ID_COLUMNS.items()
        if model != "module_weekly"
    ),
    *(
        _column_rule(
            "check_not_null",
            model,
            column,
            f"string({_ID_COLUMNS[model]}) as record_id",
            where=f"{column} is null",
        )
        for model, column in (*_ID_COLUMNS.items(), *_OTHER_REQUIRED_COLUMNS)
    ),
    _column_rule(
        "check_relationships",
        "stage_events",
        "user_id",
        "event_id",
        "user_id",
        where="user_id is not null",
        parent=("stage_users", "user_id"),
    ),
    _column_rule(
        "check_relationships",
        "enrich_events",
        "user_id",
        "event_id",
        "user_id",
        where="user_id is not null and is_missing_user",
    ),
)

_INVARIANTS = (
    Rule(
        "check_module_week_grain",
        "module_weekly",
        shows=("week_start", "module_tag", "row_count"),
        per=("week_start", "module_tag"),
        min_rows=2,
    ),
    *(
        _grain_rule(
            "check_metric_ranges",
            failure_label,
            model,
            f"{column} not between 0 and {upper_bound}",
        )
        for failure_label, model, column, upper_bound in _RANGES
    ),
    _grain_rule(
        "check_signal_conservation",
        "event_feedback_counts",
        "enrich_events",
        " or ".join(
            [_COUNT_MISMATCH, *(f"{count_col} < 0" for count_col in FEEDBACK_COUNTS)]
        ),
    ),
    _grain_rule(
        "check_signal_conservation",
        "module_week_feedback_counts",
        "module_weekly",
        _COUNT_MISMATCH,
    ),
    Rule(
        "check_clean_latency",
        "enrich_events",
        shows=("event_id", "response_latency_ms"),
        where="response_latency_ms < 0",
    ),
    # A week with a null score or component also fails, because it cannot be reported.
    Rule(
        "check_quality_formula",
        "quality_weekly",
        shows=(
            "week_start",
            "quality_score",
            f"{_EXPECTED_QUALITY} as expected_quality_score",
        ),
        where=f"(abs(quality_score - {_EXPECTED_QUALITY}) <= {TOLERANCE}) is not true",
    ),
    Rule(
        "check_risk_completeness",
        "workspace_health",
        shows=("workspace_id", "available_risk_components", "risk_score"),
        where=f"""
            available_risk_components not between 0 and {_RISK_COMPONENT_COUNT}
            or (available_risk_components = {_RISK_COMPONENT_COUNT}) = (risk_score is null)
            or abs(risk_score - {weighted_score_sql(RISK_WEIGHTS)}) > {TOLERANCE}
        """,
    ),
)

_WARNINGS = (
    *(
        Rule(
            "warn_duplicate_ids",
            model,
            shows=(*_record_columns(record_type), "row_count"),
            per=(f"{record_type}_id",),
            min_rows=2,
        )
        for record_type, model in (
            ("event", "raw_events"),
            ("feedback", "raw_feedback"),
        )
    ),
    Rule(
        "warn_invalid_thumbs",
        "stage_feedback",
        shows=("feedback_id", "thumbs_raw"),
        where="not is_valid_thumbs",
    ),
    Rule(
        "warn_missing_country",
        "source_workspaces",
        shows=("workspace_id",),
        where="coalesce(country_raw, '') = ''",
    ),
    *(
        Rule(
            "warn_missing_workspace",
            model,
            shows=(*_record_columns(record_type), "workspace_id"),
            parent=("stage_workspaces", "workspace_id"),
        )
        for record_type, model in (("user", "stage_users"), ("event", "stage_events"))
    ),
    Rule(
        "warn_negative_latency",
        "stage_events",
        shows=("event_id", "response_latency_ms_raw"),
        where="response_latency_ms_raw < 0",
    ),
    Rule(
        "warn_orphan_feedback",
        "stage_feedback",
        shows=("feedback_id", "event_id"),
        parent=("known_events", "event_id"),
    ),
    Rule(
        "warn_temporal",
        "event_timing",
        shows=("event_id", *TIMING_FLAGS),
        where=" or ".join(TIMING_FLAGS),
    ),
)


def all_rules(accepted: AcceptedValues) -> tuple[Rule, ...]:
    """Return the rules for all checks, using the configured accepted values."""
    accepted_value_specs = (
        ("stage_events", "module_tag", accepted.modules),
        ("stage_feedback", "thumbs", THUMBS),
        ("stage_workspaces", "country", accepted.countries),
        ("workspace_health", "risk_confidence", tuple(CONFIDENCE_TIERS)),
    )
    accepted_value_rules = [
        _column_rule(
            "check_accepted_values",
            model,
            column,
            f"string({column}) as value",
            "row_count",
            where=f"{column} not in {sql_list(values)}",
            per=(column,),
        )
        for model, column, values in accepted_value_specs
    ]
    reason_tag_rule = Rule(
        "warn_reason_tags",
        "stage_feedback",
        shows=("feedback_id", "reason_tag"),
        where=f"reason_tag not in {sql_list(accepted.reason_tags)}",
    )
    return (
        *_COLUMN_RULES,
        *accepted_value_rules,
        *_INVARIANTS,
        *_WARNINGS,
        reason_tag_rule,
    )


CHECKS = tuple(dict.fromkeys(rule.check for rule in all_rules(AcceptedValues())))
