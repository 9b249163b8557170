"""Read stored models, whether written by a full build or maintained incrementally."""

from collections.abc import Callable, Mapping, Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame

from answergauge.errors import MissingTableError
from answergauge.functions.times import week_start
from answergauge.incremental.tables import (
    INCREMENTAL_TABLE_METADATA_KEY,
    EnrichedEvents,
    StagedSource,
)
from answergauge.operators.skew import HotKeys
from answergauge.plans import enrichment, fan_out, staging
from answergauge.plans.models import MODEL_LAYERS, LinkedModels
from answergauge.plans.periods import ReportingWindow
from answergauge.scratch import materialize, materialize_by
from answergauge.session import run_in_parallel
from answergauge.sources.schemas import SOURCES
from answergauge.sources.store import Store
from answergauge.sources.tables import Tables

# Incremental models that are stored as versioned rows per key.
KEYED_MODELS: dict[str, Callable[[Store], StagedSource | EnrichedEvents]] = {
    **{f"stage_{source}": partial(StagedSource, source=source) for source in SOURCES},
    "enrich_events": EnrichedEvents,
}


class StagedModels(LinkedModels):
    """Downstream models derived from the four stored staging tables, without restaging the sources.

    ``raw_tables`` is read only by the source-level warning checks.
    """

    def __init__(self, staged_sources: Mapping[str, StagedSource], raw_tables: Tables):
        super().__init__(raw_tables)
        self._event_versions = staged_sources["events"].rows
        self.events, self.feedback, self.users, self.workspaces = (
            staged_sources[source].read() for source in SOURCES
        )
        self.ratings = staged_sources["feedback"].read(lambda df: df.drop("free_text"))
        self.repeated_keys, _ = run_in_parallel(
            lambda: fan_out.has_duplicate_keys(self.users, self.workspaces),
            lambda: self.feedback_counts,
        )

    @cached_property
    def window(self) -> ReportingWindow:
        return ReportingWindow.of(self._event_versions.versions())

    @cached_property
    def busy(self) -> HotKeys:
        return enrichment.busy_parents(self._event_versions.versions())

    @cached_property
    def feedback_counts(self) -> DataFrame:
        return materialize_by(super().feedback_counts, "event_id")

    @cached_property
    def window_facts(self) -> DataFrame:
        """Materialize the window's facts once for all three marts, dropping columns that none of them uses."""
        unused_columns = (
            "event_id",
            "user_id",
            "created_at",
            "response_tokens",
            "module_tag_raw",
            "response_latency_ms_raw",
        )
        return materialize(super().window_facts.drop(*unused_columns))

    @cached_property
    def enriched(self) -> DataFrame:
        """Join events to their dimensions in raw form, then compute the derived columns after the join."""
        raw_events = staging.raw_events(self.facts, *enrichment.FEEDBACK_COUNTS)
        joined = enrichment.look_up_context(
            raw_events, self.users, self.workspaces, self.busy
        )
        cleaned = staging.clean_events(
            joined, *enrichment.FEEDBACK_COUNTS, *enrichment.CONTEXT_COLUMNS
        )
        with_week_start = cleaned.withColumn("week_start", week_start("event_date"))
        return enrichment.flag_context(
            with_week_start.select(*self.facts.columns, *enrichment.CONTEXT_COLUMNS)
        )

    def events_since(self, offset: int) -> DataFrame:
        """Return the events from ``offset`` through the anchor date.

        Older versions can be filtered at scan time because any retained version supersedes them.
        """
        recent_events = self._event_versions.read(
            lambda df: self.window.since(df, offset)
        )
        return recent_events.where(f"event_date <= {self.window.anchor}")

    def store_details(self, store: Store) -> None:
        """Write the enriched events; the staging models are already stored."""
        store.write("enrich_events", self.enriched)

    def _check_openers(self) -> dict[str, Callable[[], DataFrame]]:
        """Return loaders for the inputs of the quality checks.

        Feedback is already aggregated per event, and any stored version proves that an event exists.
        """
        return super()._check_openers() | {
            "source_workspaces": lambda: staging.stage_workspaces(
                self.raw["workspaces"]
            ),
            "known_events": self._event_versions.versions,
            "stage_feedback_per_event_id": lambda: self.feedback_counts.selectExpr(
                "event_id", "feedback_record_count as row_count"
            ),
        }


def read_models(stores: Sequence[Store]) -> Tables:
    """Read all eight stored models, failing fast with a list of any that are missing from every store.

    Each model is read from its dedicated incremental store, falling back to the first store that has it.
    """
    models = {name: _find_model(name, stores) for name in MODEL_LAYERS}
    if missing := [name for name, df in models.items() if df is None]:
        roots = ", ".join(store.root for store in stores)
        raise MissingTableError(
            f"these models are not stored under {roots}: {', '.join(missing)}"
        )
    return models


def _find_model(name: str, stores: Sequence[Store]) -> DataFrame | None:
    for store in sorted(
        stores,
        key=lambda store: store.notes.get(INCREMENTAL_TABLE_METADATA_KEY) != name,
    ):
        if name in store:
            return store.read(name)
        if name in KEYED_MODELS and (table := KEYED_MODELS[name](store)).rows.exists():
            return table.read()
    return None
