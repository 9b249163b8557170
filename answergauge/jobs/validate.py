"""Validate published marts and stored receipts against the current data."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from answergauge.definitions import QUALITY_WEIGHTS
from answergauge.errors import MissingTableError
from answergauge.frames import union_by_name
from answergauge.jobs.recompute import RecomputedMarts
from answergauge.operators.compare import differences
from answergauge.operators.joins import join_null_safe
from answergauge.plans.marts import MARTS
from answergauge.plans.periods import ReportingWindow
from answergauge.reports.answers import top_risk_signals
from answergauge.reports.comparisons import compare_periods
from answergauge.scratch import checkpoint
from answergauge.session import run_in_parallel
from answergauge.sources.receipts import path_columns, write_receipt
from answergauge.sources.store import Store
from answergauge.sources.tables import Tables

RECEIPT_LEVELS = ("section", "item", "metric")

# Columns to compare in addition to all numeric columns.
COMPARED_LABELS = ("is_calendar_complete_week", "risk_confidence")


@dataclass(frozen=True)
class ValidationResult:
    """The differences found, their count, and the unrounded receipt if validation passed."""

    differences: DataFrame
    difference_count: int
    receipt: DataFrame | None


def read_marts(store: Store) -> Tables:
    """Read the three published marts, failing fast if any is missing."""
    return {name: store.read(name) for name in MARTS}


def read_stored_marts(store: Store) -> Tables:
    """Read the marts present in a store: all three after a build, or one if it is updated incrementally."""
    marts = {name: store.read(name) for name in MARTS if name in store}
    if not marts:
        raise MissingTableError(f"no mart has been published under {store.root}")
    return marts


def reconcile(actual: Tables, expected: Tables) -> DataFrame:
    """Return all differences between two sets of marts, with each mart's key as two string columns."""

    def diff_mart(name: str) -> DataFrame:
        key_columns = MARTS[name].key
        compared_columns = [
            field.name
            for field in actual[name].schema
            if isinstance(field.dataType, NumericType) or field.name in COMPARED_LABELS
        ]
        diff_df = differences(
            actual[name], expected[name], key_columns, compared_columns
        )
        grain_exprs = [
            f"string({column}) as grain_{index}"
            for index, column in zip((1, 2), (*key_columns, "null"))
        ]
        return diff_df.selectExpr(
            f"'{name}' as mart", *grain_exprs, *diff_df.columns[len(key_columns) :]
        )

    return union_by_name(
        run_in_parallel(*[partial(checkpoint, diff_mart(name)) for name in MARTS])
    )


def validate_marts(
    published: Tables, expected: RecomputedMarts, receipt_path: str
) -> ValidationResult:
    """Compare the published and recomputed marts, and write the receipt only if they match."""
    diff_df = reconcile(published, expected.marts)
    if difference_count := diff_df.count():
        return ValidationResult(diff_df, difference_count, None)

    receipt = build_validation_receipt(published, ReportingWindow(expected.anchor_date))
    is_low_precision = "metric = 'risk_score' or endswith(metric, '_pp')"
    rounded = F.expr(
        f"if({is_low_precision}, bround(number_value, 3), bround(number_value, 6))"
    )
    write_receipt(receipt.withColumn("number_value", rounded), receipt_path)
    return ValidationResult(diff_df, 0, receipt)


def build_validation_receipt(marts: Tables, window: ReportingWindow) -> DataFrame:
    """Build a receipt of metrics from the validated marts, so they need not be copied manually."""
    modules = marts["module_weekly"]
    quality = marts["quality_weekly"]
    health = marts["workspace_health"]
    calendar = quality.sparkSession.sql(
        f"select {', '.join(window.calendar_columns())}"
    )
    trend = quality.selectExpr(
        "week_start",
        "week_end",
        "quality_score",
        "event_count",
        "valid_feedback_count",
        "feedback_coverage",
        *QUALITY_WEIGHTS,
    )
    comparison = compare_periods(modules, ["module_tag"], window)
    tier_counts = health.groupBy("risk_confidence").agg(
        F.expr("count(*) as workspace_count")
    )
    check_summaries = [
        quality.selectExpr("'passed' as status", "count(*) as quality_weeks_checked"),
        modules.selectExpr("count(*) as module_week_rows_checked"),
        health.selectExpr(
            "count(*) as workspace_rows_checked",
            "count(risk_score) as workspace_scores_checked",
        ),
    ]
    sections = [
        _section("time_window", calendar),
        _section("quality_trend", trend, "week_start"),
        _section("product_window_comparison", comparison, "module_tag"),
        _section(
            "top_raw_risk_signals",
            top_risk_signals(health).drop("position"),
            "workspace_id",
        ),
        _section("risk_confidence_counts", tier_counts, "risk_confidence"),
        *[_section("checks", summary) for summary in check_summaries],
    ]
    return checkpoint(union_by_name(sections))


def detect_receipt_drift(stored: DataFrame, current: DataFrame) -> DataFrame:
    """Return the metrics ``added``, ``removed`` or ``changed`` since the stored receipt, using exact comparison."""
    join_keys = path_columns(current)

    def pack_values(receipt: DataFrame, alias: str) -> DataFrame:
        return receipt.selectExpr(
            *join_keys, f"struct(number_value, text_value) as {alias}"
        )

    joined = join_null_safe(
        pack_values(stored, "old"), pack_values(current, "new"), join_keys, "full"
    )
    return joined.where("not old <=> new").selectExpr(
        *join_keys,
        "case when old is null then 'added' when new is null then 'removed' else 'changed' end as change",
        "old.number_value as stored_number",
        "new.number_value as current_number",
        "old.text_value as stored_text",
        "new.text_value as current_text",
    )


def _section(section: str, df: DataFrame, item_column: str | None = None) -> DataFrame:
    """Unpivot ``df`` into one receipt row per value. ``item_column`` identifies each input row."""

    def metric_struct_sql(name: str, is_numeric: bool) -> str:
        number_expr, text_expr = (name, "null") if is_numeric else ("null", name)
        return f"struct('{name}' as metric, double({number_expr}) as number_value, string({text_expr}) as text_value)"

    metric_structs = [
        metric_struct_sql(field.name, isinstance(field.dataType, NumericType))
        for field in df.schema
        if field.name != item_column
    ]
    return df.selectExpr(
        f"'{section}' as section",
        f"string({item_column or repr('all')}) as item",
        f"inline(array({', '.join(metric_structs)}))",
    )
