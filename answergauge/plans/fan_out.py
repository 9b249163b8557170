"""Compute the join fan-out caused by duplicate user or workspace keys from row counts.

Staging does not deduplicate the dimensions, so an event is enriched once per pair of matching
user and workspace rows. Data quality checks block such a build, but they must run before the join:
a hot key with many duplicates would make the join itself too expensive. These functions
track the fan-out in a ``copies`` column instead of producing the duplicate rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from answergauge.frames import union_by_name
from answergauge.operators.ranking import with_later_count
from answergauge.operators.skew import HotKeys, salted_lookup
from answergauge.plans.enrichment import TIMING_FLAGS
from answergauge.plans.tallies import COPIES_COLUMN
from answergauge.scratch import checkpoint


def has_duplicate_keys(users: DataFrame, workspaces: DataFrame) -> bool:
    """Return whether any user or workspace has more than one row."""
    keys_df = union_by_name(
        [users.select("user_id"), workspaces.select("workspace_id")]
    )
    return not keys_df.groupBy(*keys_df.columns).count().where("count > 1").isEmpty()


def with_copies(
    events: DataFrame, users: DataFrame, workspaces: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Add ``is_missing_user`` and the number of enriched rows each event fans out to."""
    columns = events.columns
    for key, dim_df in (("user_id", users), ("workspace_id", workspaces)):
        key_counts_df = dim_df.groupBy(key).agg(F.expr(f"count(*) as {key}_rows"))
        events = salted_lookup(events, key_counts_df, key, "event_id", hot_keys)
    return events.selectExpr(
        *columns,
        "user_id_rows is null as is_missing_user",
        f"coalesce(user_id_rows, 1) * coalesce(workspace_id_rows, 1) as {COPIES_COLUMN}",
    )


def count_early_event_copies(
    events: DataFrame, users: DataFrame, workspaces: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Count the fan-out of events that predate at least one matching user or workspace row.

    Returns one row per event and combination of the two timing flags, with the number of enriched
    rows for that combination.
    """
    df = events.selectExpr(
        "event_id",
        "user_id",
        "workspace_id",
        "created_at",
        "event_date",
        f"1L as {COPIES_COLUMN}",
    )
    dimensions = {
        "user_id": users.selectExpr("user_id", "created_at as since"),
        "workspace_id": workspaces.selectExpr("workspace_id", "signup_date as since"),
    }
    for key, dim_df in dimensions.items():
        key_stats_df = dim_df.groupBy(key).agg(
            F.expr(f"count(*) as {key}_rows"),
            F.expr(f"count(since) as {key}_dated_rows"),
            F.expr(f"max(since) as {key}_latest"),
        )
        df = salted_lookup(df, key_stats_df, key, "event_id", hot_keys)
    df = checkpoint(
        df.where("created_at < user_id_latest or event_date < workspace_id_latest")
    )

    for (key, dim_df), time_col, flag_col in zip(
        dimensions.items(), ("created_at", "event_date"), TIMING_FLAGS
    ):
        df = _split_copies_by_timing(
            with_later_count(df, time_col, dim_df, "since", key, "later"),
            key,
            time_col,
            flag_col,
        )
    return df


def _split_copies_by_timing(
    df: DataFrame, key: str, time_col: str, flag_col: str
) -> DataFrame:
    """Split each row's fan-out count by whether the parent rows postdate the event: true, false or null if unknown."""
    comparable_count = f"if({time_col} is null, 0, coalesce({key}_dated_rows, 0))"
    flag_counts = {
        "true": "later",
        "false": f"{comparable_count} - later",
        "boolean(null)": f"coalesce({key}_rows, 1) - {comparable_count}",
    }
    struct_exprs = ", ".join(
        f"struct({value} as {flag_col}, {COPIES_COLUMN} * ({count}) as {COPIES_COLUMN})"
        for value, count in flag_counts.items()
    )
    passthrough_columns = [
        column for column in df.columns if column not in ("later", COPIES_COLUMN)
    ]
    return df.selectExpr(*passthrough_columns, f"inline(array({struct_exprs}))").where(
        f"{COPIES_COLUMN} > 0"
    )
