"""Latency SLO metrics per module and hour, for detecting incidents as they happen."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from answergauge.definitions import SLO_MS
from answergauge.frames import union_by_name
from answergauge.functions.times import hour_start
from answergauge.incremental.tables import Maintained
from answergauge.operators.joins import join_null_safe
from answergauge.plans.staging import clean_events
from answergauge.scratch import materialize
from answergauge.sources.schemas import RAW_COLUMNS
from answergauge.sources.store import Store
from answergauge.sources.tables import Tables

RESPONSES = "responses"
HOURS = "hours"

# Compact a week's responses into one folder once they span more than this many folders.
MAX_WEEK_FOLDERS = 8


class HourlyLatency(Maintained):
    """Hourly response latency metrics. Exact duplicates count once; distinct versions count separately.

    The metrics and the responses seen so far are stored in weekly tables. Duplicates share a timestamp, so
    a batch reads and rewrites only the weeks it has rows in, with one scan each for metrics and responses.
    """

    def __init__(self, store: Store):
        super().__init__(store, "hourly_latency", ("events",))

    def start(self, raw: Tables) -> None:
        self.apply(raw)

    def apply(self, batch: Tables) -> DataFrame:
        columns = list(RAW_COLUMNS["events"])
        new_responses = materialize(
            batch["events"].where("created_at is not null").select(columns).distinct()
        )
        weeks = [
            row[0]
            for row in new_responses.selectExpr(_week_start_sql("created_at"))
            .distinct()
            .collect()
        ]
        if response_tables := self._stored(RESPONSES, weeks):
            duplicates = join_null_safe(
                self.store.read_together(response_tables),
                new_responses,
                columns,
                "left_semi",
            )
            new_responses = materialize(
                join_null_safe(new_responses, duplicates, columns, "left_anti")
            )

        metrics = _to_response_counts(new_responses)
        if metric_tables := self._stored(HOURS, weeks):
            metrics = union_by_name([metrics, self.store.read_together(metric_tables)])
        self._write_weeks(
            HOURS, _aggregate_hourly_metrics(metrics), "hour_start", weeks, append=False
        )
        self._write_weeks(RESPONSES, new_responses, "created_at", weeks, append=True)
        for name in self._stored(RESPONSES, weeks):
            if len(self.store.folders(name)) > MAX_WEEK_FOLDERS:
                self.store.write(name, self.store.read(name))
        return self.store.read_together([HOURS, *self._stored(HOURS, weeks)])

    def read(self) -> DataFrame:
        return self.store.read_together(
            [name for name in self.store.names() if name.startswith(HOURS)]
        )

    def _stored(self, kind: str, weeks: Sequence[str]) -> list[str]:
        return [name for week in weeks if (name := f"{kind}_{week}") in self.store]

    def _write_weeks(
        self,
        kind: str,
        df: DataFrame,
        time_col: str,
        weeks: Sequence[str],
        append: bool,
    ) -> None:
        """Write one table per week. The table named ``kind`` stays empty and supplies the schema if no weeks exist."""
        routed_df = df.selectExpr(
            "*", f"'{kind}_' || {_week_start_sql(time_col)} as table"
        ).hint("rebalance", "table")
        table_names = [kind, *(f"{kind}_{week}" for week in weeks)]
        self.store.write_split(
            kind, routed_df, dict.fromkeys(table_names, df.columns), append
        )


def _week_start_sql(time_col: str) -> str:
    return f"string(trunc(date({time_col}), 'week'))"


def _to_response_counts(responses: DataFrame) -> DataFrame:
    return clean_events(responses).select(
        hour_start("created_at").alias("hour_start"),
        "module_tag",
        F.expr("1L as response_count"),
        F.expr("if(is_valid_latency, 1L, 0L) as valid_latency_count"),
        F.expr(f"if(response_latency_ms <= {SLO_MS}, 1L, 0L) as latency_slo_count"),
        F.expr("response_latency_ms as max_latency_ms"),
    )


def _aggregate_hourly_metrics(hours: DataFrame) -> DataFrame:
    return hours.groupBy("hour_start", "module_tag").agg(
        F.expr("sum(response_count) as response_count"),
        F.expr("sum(valid_latency_count) as valid_latency_count"),
        F.expr("sum(latency_slo_count) as latency_slo_count"),
        F.expr(
            "try_divide(sum(latency_slo_count), sum(valid_latency_count)) as latency_slo_rate"
        ),
        F.expr("max(max_latency_ms) as max_latency_ms"),
    )
