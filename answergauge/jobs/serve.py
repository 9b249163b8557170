"""Serve published marts under stable catalog names, hiding storage paths and releases from consumers."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from answergauge.errors import MissingTableError
from answergauge.frames import union_by_name
from answergauge.plans.marts import MARTS
from answergauge.sources.store import Store, view_name

LISTING_SCHEMA = (
    "mart string, column_name string, position int, data_type string, "
    "row_count bigint, null_count bigint, dataset_anchor_date date"
)


def generate_database_name() -> str:
    """Generate a unique database name for a run that must not affect existing consumers."""
    return f"marts_{uuid.uuid4().hex}"


def register_marts(store: Store, database: str) -> None:
    """Register the latest published marts in the session catalog without rebuilding them or modifying the store.

    If any mart is missing, no views are registered.
    """
    store.register_views(database, list(MARTS))


def read_served_mart(spark: SparkSession, database: str, mart: str) -> DataFrame:
    """Read a mart from the catalog by name, as a consumer would."""
    if not spark.catalog.tableExists(view_name(database, mart)):
        raise MissingTableError(
            f"the catalog has no {database}.{mart}; register the published marts first"
        )
    return spark.table(view_name(database, mart))


def list_columns(spark: SparkSession, database: str) -> DataFrame:
    """List the columns of the three served marts with their types and null counts, scanning each mart once."""

    def profile_mart(mart: str) -> DataFrame:
        df = read_served_mart(spark, database, mart)
        column_stats_sql = ", ".join(
            f"struct('{name}' as column_name, {position} as position, '{data_type}' as data_type, "
            f"count(*) as row_count, count_if({name} is null) as null_count)"
            for position, (name, data_type) in enumerate(df.dtypes, start=1)
        )
        summary = df.selectExpr(
            f"array({column_stats_sql}) as found",
            "max(dataset_anchor_date) as dataset_anchor_date",
        )
        return summary.selectExpr(
            f"'{mart}' as mart", "inline(found)", "dataset_anchor_date"
        )

    return union_by_name(map(profile_mart, MARTS))


def summarize_served_metrics(spark: SparkSession, database: str) -> DataFrame:
    """Return one row that distinguishes releases: anchor date, event count, latest quality score and mean risk."""
    columns_by_mart = {
        "quality_weekly": ("dataset_anchor_date", "week_start", "quality_score"),
        "module_weekly": ("event_count",),
        "workspace_health": ("risk_score",),
    }
    return union_by_name(
        read_served_mart(spark, database, mart).select(*columns)
        for mart, columns in columns_by_mart.items()
    ).selectExpr(
        "max(dataset_anchor_date) as served_anchor_date",
        "sum(event_count) as served_event_count",
        "max_by(quality_score, week_start) as served_quality_score",
        "avg(risk_score) as served_mean_risk_score",
    )
