"""Incrementally maintained models: staged sources, enriched events and marts.

Version precedence never depends on the batch a record arrived in. Batches can therefore be split,
reordered or replayed safely, and the same classes support both daily batches and streaming.
"""

from abc import ABC, abstractmethod
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from answergauge.errors import ConfigurationError
from answergauge.frames import union_by_name
from answergauge.incremental.keyed import KeyedTable, Transform
from answergauge.operators.dedup import keep_first
from answergauge.operators.joins import filter_by_keys
from answergauge.operators.skew import MAX_HOT_KEYS, salted_lookup
from answergauge.plans import marts, staging
from answergauge.plans.deliveries import DIMENSIONS, arrival_order
from answergauge.plans.enrichment import (
    CONTEXT_COLUMNS,
    FEEDBACK_COUNTS,
    attach_feedback,
    busy_parents,
    feedback_by_event,
    flag_context,
    look_up_context,
    update_context,
    user_context,
    workspace_context,
)
from answergauge.plans.periods import PREVIOUS_START, ReportingWindow
from answergauge.plans.tallies import COPIES_COLUMN, roll_up
from answergauge.scratch import materialize, materialize_by
from answergauge.session import run_in_parallel
from answergauge.sources.schemas import DELIVERY_COLUMNS, SOURCE_KEYS, SOURCES
from answergauge.sources.store import Store
from answergauge.sources.tables import Tables

INCREMENTAL_TABLE_METADATA_KEY = "maintained_table"


class Maintained(ABC):
    """A stored table that is updated from batches of raw rows. The caller must publish the store."""

    holds_free_text = False

    def __init__(self, store: Store, name: str, sources: tuple[str, ...]):
        self.store = store
        self.name = name
        self.sources = sources

    def resume(self) -> bool:
        """Reload the latest release and return whether the table is already initialized in it.

        A store tracks the progress of a single table, so a store owned by another table is rejected.
        """
        self.store.reload()
        is_initialized = INCREMENTAL_TABLE_METADATA_KEY in self.store.notes
        owner = self.store.notes.setdefault(INCREMENTAL_TABLE_METADATA_KEY, self.name)
        if owner != self.name:
            raise ConfigurationError(
                f"{self.store.root} holds {owner}; {self.name} needs its own folder"
            )
        return is_initialized

    @abstractmethod
    def start(self, raw_tables: Tables) -> None:
        """Run the initial load of the table."""

    @abstractmethod
    def apply(self, batch: Tables) -> DataFrame:
        """Apply an incremental batch and return the rows written."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current state of the table."""


class StagedSource(Maintained):
    """The staging table for one source, stored with the ordering columns needed for deduplication.

    Each batch is deduplicated on its own and appended without reading the existing table.
    """

    def __init__(self, store: Store, source: str, bucket_changes: bool = False):
        super().__init__(store, f"stage_{source}", (source,))
        self.source = source
        self.holds_free_text = source == "feedback"
        self.rows = KeyedTable(
            store,
            self.name,
            SOURCE_KEYS[source],
            self._winners,
            bucket_changes=bucket_changes,
        )

    def start(self, raw_tables: Tables) -> None:
        df = raw_tables[self.source]
        self.rows.create(
            self._clean(df if self.source in DIMENSIONS else self._winners(df))
        )

    def apply(self, batch: Tables) -> DataFrame:
        return self.rows.add(self._winners(self._clean(batch[self.source])))

    def revise(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Upsert rows and return the affected records before and after the change."""
        return self.rows.revise(self._winners(self._clean(df)))

    def read(self, pushdown: Transform = lambda df: df) -> DataFrame:
        return self.rows.read(pushdown).drop("reason_tag_raw", *DELIVERY_COLUMNS)

    def _winners(self, df: DataFrame) -> DataFrame:
        if self.source in DIMENSIONS:
            return keep_first(df, [SOURCE_KEYS[self.source]], arrival_order())
        return staging.get_latest_versions(df, self.source)

    def _clean(self, df: DataFrame) -> DataFrame:
        if self.source == "events":
            return staging.clean_events(df)
        if self.source == "feedback":
            with_raw_tag = df.withColumn("reason_tag_raw", F.col("reason_tag"))
            return staging.clean_feedback(with_raw_tag, "reason_tag_raw")
        if "delivery_id" not in df.columns:
            df = df.withColumns(
                {
                    name: F.lit(None).cast(data_type)
                    for name, data_type in DELIVERY_COLUMNS.items()
                }
            )
        stage_dimension = (
            staging.stage_users if self.source == "users" else staging.stage_workspaces
        )
        return stage_dimension(df, *DELIVERY_COLUMNS)


class EventFacts(Maintained):
    """Staged events with their feedback counts, partitioned by week. No free text is stored.

    Counts are also stored separately as additive deltas keyed by event ID. This lets feedback arrive
    before its event and avoids a full recount for events with many ratings.
    """

    def __init__(
        self, store: Store, name: str = "event_facts", bucket_changes: bool = False
    ):
        super().__init__(store, name, ("events", "feedback"))
        self.ratings = StagedSource(store, "feedback", bucket_changes)
        self.counts = KeyedTable(
            store,
            "feedback_counts",
            "event_id",
            _sum_feedback_counts,
            bucket_changes=bucket_changes,
        )
        self.rows = KeyedTable(
            store, name, "event_id", _get_latest_revisions, "week_start", bucket_changes
        )
        self._keep_ids = (
            partial(materialize_by, key="event_id") if bucket_changes else materialize
        )

    def start(self, raw_tables: Tables) -> None:
        self.ratings.start({"feedback": raw_tables["feedback"].drop("free_text")})
        self.counts.create(feedback_by_event(self.ratings.read()))
        self.rows.create(
            self._revision(staging.raw_events(raw_tables["events"]), self.counts.read())
        )

    def apply(self, batch: Tables) -> DataFrame:
        return self.restate(batch)[1]

    def restate(
        self, batch: Tables, dimension_changes: Tables | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Recompute the events affected by a batch and return their rows before and after the change.

        An event is affected if it is in the batch, its feedback counts change, or it references a record in
        ``dimension_changes``, which maps join keys to changed dimension rows. Only the week partitions
        that contain affected events are read in full.
        """
        count_deltas = self._recount(batch["feedback"].drop("free_text"))
        event_ids = self._keep_ids(
            union_by_name(
                df.select("event_id") for df in (batch["events"], count_deltas)
            ).distinct()
        )
        affected = self._locate(event_ids, dimension_changes or {})
        weeks = [
            row[0] for row in affected.selectExpr("inline(weeks)").distinct().collect()
        ]
        week_epoch_day = F.unix_date("week_start")
        partition_filter = week_epoch_day.isin(
            [week for week in weeks if week is not None]
        ) | (week_epoch_day.isNull() & (None in weeks))

        before = self.rows.read(
            lambda df: filter_by_keys(df.where(partition_filter), affected, "event_id")
        )
        counts = self.counts.read(lambda df: filter_by_keys(df, event_ids, "event_id"))
        return self._supersede(
            before.drop("_revision"),
            batch["events"],
            counts,
            event_ids,
            dimension_changes or {},
        )

    def read(self) -> DataFrame:
        return self.rows.read().drop("_revision")

    def _recount(self, ratings: DataFrame) -> DataFrame:
        """Upsert ratings, then store and return the resulting feedback count deltas per event."""
        before, after = map(feedback_by_event, self.ratings.revise(ratings))
        retractions = before.withColumns(
            {name: -F.col(name) for name in FEEDBACK_COUNTS}
        )
        return self.counts.add(
            _sum_feedback_counts(union_by_name([retractions, after]))
        )

    def _locate(self, event_ids: DataFrame, dimension_changes: Tables) -> DataFrame:
        """Return each affected ``event_id`` in the table with its partitions (``weeks``), using one key scan."""
        index = self.rows.versions().join(
            event_ids.selectExpr("*", "true as by_id"), "event_id", "left"
        )
        for key, changed_rows in dimension_changes.items():
            changed_keys = changed_rows.selectExpr(key, f"true as by_{key}")
            index = salted_lookup(
                index, changed_keys, key, "event_id", self.store.notes["busy_parents"]
            )
        is_affected = " or ".join(
            ["event_id is null", "by_id", *(f"by_{key}" for key in dimension_changes)]
        )
        affected = index.where(is_affected).selectExpr(
            "event_id", "struct(unix_date(week_start)) as week"
        )
        return self._keep_ids(
            affected.groupBy("event_id").agg(F.expr("collect_set(week) as weeks"))
        )

    def _supersede(
        self,
        before: DataFrame,
        events: DataFrame,
        counts: DataFrame,
        event_ids: DataFrame,
        dimension_changes: Tables,
    ) -> tuple[DataFrame, DataFrame]:
        """Write new versions of the affected events and return the previous and new rows.

        The previous rows are materialized because a mart reads them again to retract them.
        """
        before = materialize(before)
        return before, self._add_versions(before, events, counts)

    def _add_versions(
        self, before: DataFrame, events: DataFrame, counts: DataFrame
    ) -> DataFrame:
        versions = union_by_name(map(staging.raw_events, (before, events)))
        return self.rows.add(self._revision(versions, counts)).drop("_revision")

    def _revision(self, versions: DataFrame, counts: DataFrame) -> DataFrame:
        """Derive table rows from raw events, with a new revision number that supersedes all earlier ones."""
        self.store.notes["revision"] = self.store.notes.get("revision", 0) + 1
        return self._derive(versions, counts).withColumn(
            "_revision", F.lit(self.store.notes["revision"])
        )

    def _derive(self, versions: DataFrame, counts: DataFrame) -> DataFrame:
        return attach_feedback(staging.stage_events(versions), counts)


class EnrichedEvents(EventFacts):
    """Enriched events, partitioned by week. User and workspace changes propagate to existing events."""

    def __init__(self, store: Store):
        super().__init__(store, "enrich_events", bucket_changes=True)
        self.sources = SOURCES
        self.dimensions = {source: StagedSource(store, source) for source in DIMENSIONS}

    def start(self, raw_tables: Tables) -> None:
        load_tasks = [
            partial(dimension.start, raw_tables)
            for dimension in self.dimensions.values()
        ]
        run_in_parallel(
            partial(self._note_busy_parents, raw_tables["events"]), *load_tasks
        )
        super().start(raw_tables)

    def apply(self, batch: Tables) -> DataFrame:
        """Apply a batch and return the rows written. Unchanged dimensions may be omitted from the batch."""
        batch_dimensions = [source for source in DIMENSIONS if source in batch]
        upsert_tasks = [
            partial(self._change, source, batch[source]) for source in batch_dimensions
        ]
        *changes, _ = run_in_parallel(
            *upsert_tasks, partial(self._note_busy_parents, batch["events"])
        )
        return self.restate(
            batch,
            {SOURCE_KEYS[source]: df for source, df in zip(batch_dimensions, changes)},
        )[1]

    def _change(self, source: str, updates: DataFrame) -> DataFrame:
        """Upsert dimension rows and return the context records that are new or changed."""
        select_context = user_context if source == "users" else workspace_context
        before, after = map(select_context, self.dimensions[source].revise(updates))
        return materialize(after.subtract(before))

    def _note_busy_parents(self, events: DataFrame) -> None:
        """Track the most recent hot user and workspace keys, since skew can appear in any batch."""
        hot_keys = dict.fromkeys(
            [*busy_parents(events), *self.store.notes.get("busy_parents", [])]
        )
        self.store.notes["busy_parents"] = list(hot_keys)[: 2 * MAX_HOT_KEYS]

    def _supersede(
        self,
        before: DataFrame,
        events: DataFrame,
        counts: DataFrame,
        event_ids: DataFrame,
        dimension_changes: Tables,
    ) -> tuple[DataFrame, DataFrame]:
        """Write new versions of the affected events and return the previous and new rows.

        Events affected only by a dimension change stay in their buckets and have their context updated.
        In that case the previous rows are materialized so that both update paths share one table scan.
        """
        if not dimension_changes:
            return before, self._add_versions(before, events, counts)
        before = materialize_by(before, "event_id")
        recomputed = self._add_versions(
            filter_by_keys(before, event_ids, "event_id"), events, counts
        )
        context_only = before.dropna(subset="event_id").join(
            event_ids, "event_id", "left_anti"
        )
        updated = update_context(
            context_only, dimension_changes, self.store.notes["busy_parents"]
        )
        stored = self.rows.add(
            updated.withColumn("_revision", F.lit(self.store.notes["revision"]))
        )
        return before, union_by_name([recomputed, stored.drop("_revision")])

    def _derive(self, versions: DataFrame, counts: DataFrame) -> DataFrame:
        """Join dimensions first so that deduplication, the feedback join and bucketing share one final shuffle."""
        users, workspaces = (dimension.read() for dimension in self.dimensions.values())
        joined = look_up_context(
            versions, users, workspaces, self.store.notes["busy_parents"]
        )
        return flag_context(
            attach_feedback(staging.stage_events(joined, *CONTEXT_COLUMNS), counts)
        )


class CurrentMart(Maintained):
    """A mart built from stored aggregates, which are updated by retracting and re-adding changed events.

    The latest version of an event takes precedence, so the anchor date never moves backward. Events
    and aggregate rows older than the reporting window can therefore be dropped.
    """

    def __init__(self, store: Store, name: str):
        dimensions = ["workspaces"] if name == "workspace_health" else []
        super().__init__(store, name, ("events", "feedback", *dimensions))
        self.facts = EventFacts(store)
        self.workspaces = StagedSource(store, "workspaces")

    def start(self, raw_tables: Tables) -> None:
        window = self._advance_window(raw_tables["events"])
        self.facts.start(
            {
                "events": window.since(raw_tables["events"]),
                "feedback": raw_tables["feedback"],
            }
        )
        if "workspaces" in self.sources:
            self.workspaces.start(raw_tables)
        self._write(marts.MARTS[self.name].tally(self.facts.read()), window)

    def apply(self, batch: Tables) -> DataFrame:
        window = self._advance_window(batch["events"])
        in_window = f"week_start >= {window.day(PREVIOUS_START)}"
        self.facts.rows.retention = in_window
        before, after = self.facts.restate(
            {"events": window.since(batch["events"]), "feedback": batch["feedback"]}
        )
        if "workspaces" in self.sources and "workspaces" in batch:
            self.workspaces.apply(batch)

        mart = marts.MARTS[self.name]
        deltas = union_by_name(
            [
                before.withColumn(COPIES_COLUMN, F.lit(-1)),
                after.withColumn(COPIES_COLUMN, F.lit(1)),
            ]
        )
        aggregates = union_by_name(
            [self.store.read(f"{self.name}_tally"), mart.tally(deltas)]
        )
        return self._write(roll_up(aggregates.where(in_window), mart.grain), window)

    def read(self) -> DataFrame:
        return self.store.read(self.name)

    def _advance_window(self, events: DataFrame) -> ReportingWindow:
        stored_anchor = self.store.notes.get("anchor_date")
        candidates = [
            stored_anchor and date.fromisoformat(stored_anchor),
            ReportingWindow.of(events).anchor_date,
        ]
        anchor = max(filter(None, candidates), default=None)
        self.store.notes["anchor_date"] = anchor and anchor.isoformat()
        return ReportingWindow(anchor)

    def _write(self, counts: DataFrame, window: ReportingWindow) -> DataFrame:
        stored_counts = self.store.write(f"{self.name}_tally", counts)
        mart = marts.build_mart(self.name, stored_counts, window, self.workspaces.read)
        return self.store.write(self.name, mart)


def _get_latest_revisions(events: DataFrame) -> DataFrame:
    return keep_first(events, ["event_id"], [F.desc("_revision")])


def _sum_feedback_counts(counts: DataFrame) -> DataFrame:
    totals = counts.groupBy("event_id").agg(
        *[F.sum(name).alias(name) for name in FEEDBACK_COUNTS]
    )
    return totals.where(" or ".join(f"{name} <> 0" for name in FEEDBACK_COUNTS))
