"""Check referential integrity between events and their users and workspaces without shuffling the events.

Nearly every event matches exactly one user and one workspace, both created before the event. Events are
therefore aggregated per parent, and only the parents that violate this expectation are kept. These are usually
few enough for Spark to broadcast. Otherwise, the lookups below fall back to shuffle joins with the same result.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from answergauge.frames import union_by_name
from answergauge.operators.skew import salted_lookup
from answergauge.plans.enrichment import busy_parents
from answergauge.plans.periods import ReportingWindow
from answergauge.plans.tallies import COPIES_COLUMN
from answergauge.scratch import materialize
from answergauge.session import run_in_parallel

_KEYS = ("user_id", "workspace_id")
_IS_EARLY = "created_at < user_id_latest or event_date < workspace_id_latest"


class ParentLinks:
    """Find ``irregular`` parents of staged events: missing, duplicated, deleted, or created after one of their events.

    Each irregular parent includes its event count as ``row_count``. The same scan of the events identifies the
    skewed parent keys (``busy``) and the end of the reporting window. The methods accept any subset of these events.
    """

    def __init__(self, events: DataFrame, users: DataFrame, workspaces: DataFrame):
        self._sums = materialize(_aggregate_by_parent(events, users, workspaces))
        self.busy, *irregular_dfs = run_in_parallel(
            partial(busy_parents, self._sums, size="row_count"),
            partial(_find_irregular_parents, self._sums, "first_event_at", "user_id"),
            partial(
                _find_irregular_parents,
                self._sums,
                "date(first_event_at)",
                "workspace_id",
            ),
        )
        self.irregular = dict(zip(_KEYS, irregular_dfs))

    def window(self) -> ReportingWindow:
        """Return the reporting window that ends with the latest event."""
        return ReportingWindow.of(
            self._sums.selectExpr(
                "cast(last_event_date as timestamp_ntz) as created_at"
            )
        )

    def with_copies(self, events: DataFrame, early_or: str | None = None) -> DataFrame:
        """Add each event's join fan-out (its row count after enrichment) and an ``is_missing_user`` flag.

        If the SQL predicate ``early_or`` is given, keep only events that match it or are :meth:`early`.
        """
        fanout_df = self._marked(events).selectExpr(
            "*",
            "user_id_rows = 0 as is_missing_user",
            f"greatest(user_id_rows, 1) * greatest(workspace_id_rows, 1) as {COPIES_COLUMN}",
        )
        filtered_df = (
            fanout_df.where(f"{_IS_EARLY} or {early_or}") if early_or else fanout_df
        )
        return filtered_df.select(*events.columns, "is_missing_user", COPIES_COLUMN)

    def early(self, events: DataFrame) -> DataFrame:
        """Return events that predate at least one matching user or workspace record."""
        return self._marked(events).where(_IS_EARLY).select(events.columns)

    def noteworthy(self, events: DataFrame) -> DataFrame:
        """Return events that are :meth:`early`, have no matching workspace, or match a deleted user record."""
        is_anomalous = f"{_IS_EARLY} or workspace_id_rows = 0 or user_id_deleted"
        return self._marked(events).where(is_anomalous).select(events.columns)

    def _marked(self, events: DataFrame) -> DataFrame:
        for key, parents_df in self.irregular.items():
            events = salted_lookup(
                events, parents_df.drop("row_count"), key, "event_id", self.busy
            )
            events = events.withColumn(
                f"{key}_rows", F.expr(f"if({key} is null, 0, coalesce({key}_rows, 1))")
            )
        return events


def _aggregate_by_parent(
    events: DataFrame, users: DataFrame, workspaces: DataFrame
) -> DataFrame:
    """Aggregate events to one row per referenced user or workspace. The ``key`` column identifies the parent type."""
    unpivot_expr = (
        "stack(2, 'user_id', user_id, 'workspace_id', workspace_id) as (key, id)"
    )
    event_stats_df = (
        events.selectExpr(unpivot_expr, "created_at")
        .groupBy("key", "id")
        .agg(
            F.expr("count(*) as row_count"),
            F.expr("min(created_at) as first_event_at"),
            F.expr(
                "max(date(created_at)) filter (where key = 'workspace_id') as last_event_date"
            ),
        )
    )
    keyed_users_df = users.selectExpr(
        "'user_id' as key", "user_id as id", "created_at", "is_deleted"
    )
    keyed_workspaces_df = workspaces.selectExpr(
        "'workspace_id' as key",
        "workspace_id as id",
        "signup_date",
        "false as is_deleted",
    )
    parent_stats_df = (
        union_by_name([keyed_users_df, keyed_workspaces_df])
        .groupBy("key", "id")
        .agg(
            F.expr("count(*) as parent_rows"),
            F.expr("max(created_at) as user_id_latest"),
            F.expr("max(signup_date) as workspace_id_latest"),
            F.expr("bool_or(is_deleted) as is_deleted"),
        )
    )
    id_columns = {key: F.expr(f"if(key = '{key}', id, null)") for key in _KEYS}
    return (
        event_stats_df.join(parent_stats_df, ["key", "id"], "left")
        .withColumns(id_columns)
        .drop("id")
    )


def _find_irregular_parents(sums: DataFrame, earliest: str, key: str) -> DataFrame:
    has_early_event = f"{earliest} < {key}_latest"
    irregular_df = sums.where(f"key = '{key}'").where(
        f"not parent_rows <=> 1 or {has_early_event} or is_deleted"
    )
    return materialize(
        irregular_df.selectExpr(
            key,
            "row_count",
            f"coalesce(parent_rows, 0) as {key}_rows",
            f"if({has_early_event}, {key}_latest, null) as {key}_latest",
            f"is_deleted as {key}_deleted",
        )
    )
