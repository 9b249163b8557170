"""Data quality warnings for each delivered event as it arrives, without buffering or deduplication."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from answergauge.operators.skew import HotKeys
from answergauge.plans.enrichment import attach_context
from answergauge.plans.staging import clean_events
from answergauge.sources.schemas import DELIVERY_COLUMNS
from answergauge.streaming.sinks import with_trigger

WARNINGS = {
    "negative_latency": "not is_valid_latency",
    "missing_workspace": "is_missing_workspace",
    "before_user_created": "is_before_user_created_at",
    "before_workspace_signup": "is_before_workspace_signup",
}
LOG_SCHEMA = (
    "delivery_id bigint, warning string, event_id string, ingested_at timestamp_ntz"
)


def source_warnings(
    deliveries: DataFrame,
    users: DataFrame,
    workspaces: DataFrame,
    hot_keys: HotKeys = (),
) -> DataFrame:
    """Return one row per delivered event and applicable warning. ``deliveries`` may be a streaming DataFrame."""
    events = attach_context(
        clean_events(deliveries, *DELIVERY_COLUMNS), users, workspaces, hot_keys
    )
    checks_sql = ", ".join(
        f"if({condition}, '{name}', null)" for name, condition in WARNINGS.items()
    )
    warning_expr = f"explode(array({checks_sql})) as warning"
    return events.selectExpr(
        "delivery_id", warning_expr, "event_id", "ingested_at"
    ).where("warning is not null")


def log_warnings(
    warnings: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append a stream of warnings to a log. Spark's file sink commits each batch exactly once."""
    writer = warnings.writeStream.format("parquet").option(
        "checkpointLocation", f"{output_dir}/checkpoint"
    )
    return with_trigger(writer, trigger_interval).start(f"{output_dir}/log")


def read_warning_log(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read all warnings logged so far."""
    return spark.read.schema(LOG_SCHEMA).parquet(f"{output_dir}/log")
