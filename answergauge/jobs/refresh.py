"""Production refresh: validate new deliveries, apply valid ones, run checks, and publish marts to the catalog.

A refresh maintains two stores under its root directory::

    staged/   the four staged tables, quarantined deliveries, applied delivery IDs and the run log
    marts/    the latest marts that passed the checks

Only ``staged`` contains free text. A run first commits all its delivery changes there in a single release,
so every delivery is either applied, quarantined or not yet ingested. It then builds and checks the marts,
and finally logs the outcome. An interrupted run is resumed by the next call.
"""

from collections.abc import Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from answergauge.errors import MissingTableError
from answergauge.frames import create_small_dataframe, union_by_name
from answergauge.incremental.batches import ARRIVAL_DAY, compute_daily_fingerprints
from answergauge.incremental.stored import StagedModels
from answergauge.incremental.tables import StagedSource
from answergauge.jobs import build, serve
from answergauge.quality.quarantine import sort_out
from answergauge.quality.rules import all_rules
from answergauge.session import run_in_parallel
from answergauge.settings import AcceptedValues
from answergauge.sources.schemas import DELIVERY_COLUMNS, SOURCES, to_ddl
from answergauge.sources.store import Store
from answergauge.sources.tables import Tables, lazy_source_tables

# The run log is JSON, so the date is stored as a string.
RUN_COLUMNS = {
    "run_no": "int",
    "accepted_count": "bigint",
    "held_count": "bigint",
    "error_check_count": "bigint",
    "run_status": "string",
    "served_anchor_date": "string",
    "served_event_count": "bigint",
    "served_quality_score": "double",
    "served_mean_risk_score": "double",
}


class Refresh:
    """Incremental refresh of one root directory, serving its marts from the catalog ``database``.

    Delivery validation and checks both use ``accepted_values``, which defaults to the session's settings.
    """

    def __init__(
        self,
        spark: SparkSession,
        root_dir: str,
        database: str,
        accepted_values: AcceptedValues | None = None,
        keep_models: bool = False,
    ):
        self.spark = spark
        self.database = database
        self.accepted = accepted_values or AcceptedValues.of(spark)
        self.store = Store(spark, f"{root_dir}/staged")
        self.tables = {
            source: StagedSource(self.store, source, bucket_changes=True)
            for source in SOURCES
        }
        self._open_marts = partial(
            build.mart_store, spark, f"{root_dir}/marts", database, keep_models
        )

    @property
    def runs(self) -> list[dict[str, Any]]:
        """The run log, oldest first."""
        return self.store.notes.setdefault("runs", [])

    @property
    def is_blocked(self) -> bool:
        """Whether a check error prevented the latest run from publishing its marts."""
        return self.runs[-1]["run_status"] == "blocked"

    def start(self, raw: Tables) -> None:
        """Run the initial load (run 0): stage the snapshot and build the marts. No-op if already complete."""
        self.store.reload()
        if not self.runs:
            run_in_parallel(
                *[partial(table.start, raw) for table in self.tables.values()]
            )
            self._open_run(accepted_count=0, held_count=0)
        if "run_status" not in self.runs[0]:
            self._close_run(raw)

    def run(self, incoming: Tables, run_no: int | None = None) -> None:
        """Validate new and quarantined deliveries, apply those that pass, and attempt to publish.

        Deliveries stay applied even if the marts are blocked. Previously ingested deliveries are skipped, so
        ``incoming`` may be a single batch or cumulative. No new run starts if ``run_no`` is already in the log.
        """
        self.store.reload()
        if not self.runs or "run_status" not in self.runs[0]:
            raise MissingTableError(
                f"no snapshot has been staged and built under {self.store.root}"
            )
        if "run_status" not in self.runs[-1]:
            self._close_run(self._latest("accepted"))
        if run_no is None or run_no >= len(self.runs):
            self._take(incoming)
            self._close_run(self._latest("accepted"))

    def report(self) -> DataFrame:
        """Return one row per run with its delivery counts, check outcome and the metrics served afterwards."""
        rows = [[run.get(column) for column in RUN_COLUMNS] for run in self.runs]
        run_log = create_small_dataframe(self.spark, rows, to_ddl(RUN_COLUMNS))
        return run_log.withColumn("served_anchor_date", F.to_date("served_anchor_date"))

    def _take(self, incoming: Tables) -> None:
        daily_fingerprints = compute_daily_fingerprints(incoming, SOURCES)
        ingested_fingerprints = self.store.notes.setdefault("taken_days", {})
        pending_days = [
            day
            for day in daily_fingerprints
            if ingested_fingerprints.get(day) != daily_fingerprints[day]
        ]
        changed_days = [day for day in pending_days if day in ingested_fingerprints]

        def ingest(*sources: str) -> None:
            for source in sources:
                deliveries = incoming[source].where(
                    F.expr(ARRIVAL_DAY).isin(pending_days)
                )
                self._apply(source, self._waiting(source, deliveries, changed_days))

        # Ingest users before events, so an event can arrive in the same run as its user.
        run_in_parallel(
            partial(ingest, "users", "events"),
            partial(ingest, "feedback"),
            partial(ingest, "workspaces"),
        )
        ingested_fingerprints.update(daily_fingerprints)
        self._open_run(
            *run_in_parallel(
                partial(self._count, "accepted"), partial(self._count, "quarantined")
            )
        )

    def _waiting(
        self, source: str, deliveries: DataFrame, changed_days: Sequence[str]
    ) -> DataFrame:
        """Return new and quarantined deliveries. Only ``changed_days`` can contain already ingested rows."""
        if f"applied_{source}" not in self.store:
            return deliveries
        quarantined = self.store.read(f"quarantined_{source}").drop("broken_rules")
        if changed_days:
            ingested = union_by_name(
                [
                    self.store.read(f"applied_{source}"),
                    quarantined.select(*DELIVERY_COLUMNS),
                ]
            )
            deliveries = deliveries.join(
                ingested.where(F.expr(ARRIVAL_DAY).isin(changed_days)),
                "delivery_id",
                "left_anti",
            )
        return union_by_name([deliveries, quarantined])

    def _apply(self, source: str, deliveries: DataFrame) -> None:
        sort_out(
            source,
            deliveries,
            self.tables["users"].rows.versions,
            self.accepted,
            self.store,
        )
        accepted_df = self.store.read(f"accepted_{source}")
        run_in_parallel(
            lambda: self.tables[source].apply({source: accepted_df}),
            lambda: self.store.append(
                f"applied_{source}", accepted_df.select(*DELIVERY_COLUMNS)
            ),
        )

    def _latest(self, status: str) -> Tables:
        """Return the latest run's deliveries with the given status, ``accepted`` or ``quarantined``."""
        return lazy_source_tables(lambda source: self.store.read(f"{status}_{source}"))

    def _count(self, status: str) -> int:
        return union_by_name(
            df.select("delivery_id") for df in self._latest(status).values()
        ).count()

    def _open_run(self, accepted_count: int, held_count: int) -> None:
        self.runs.append(
            {
                "run_no": len(self.runs),
                "accepted_count": accepted_count,
                "held_count": held_count,
            }
        )
        self.store.publish()

    def _close_run(self, ingested: Tables) -> None:
        """Build, check and publish the marts. Source warnings cover the ``ingested`` rows."""
        run = self.runs[-1]
        mart_store = self._open_marts()
        models = StagedModels(self.tables, ingested).link()
        build_result = build.build_marts(
            models, mart_store, run["run_no"], all_rules(self.accepted)
        )
        if mart_store.release_no:
            if build_result.is_blocked:
                serve.register_marts(mart_store, self.database)
            metrics = serve.summarize_served_metrics(self.spark, self.database)
            run |= (
                metrics.select(
                    [F.col(name).cast(RUN_COLUMNS[name]) for name in metrics.columns]
                )
                .first()
                .asDict()
            )
        run |= {
            "error_check_count": len(build_result.checks_with("error")),
            "run_status": build_result.run_status,
        }
        self.store.publish()
