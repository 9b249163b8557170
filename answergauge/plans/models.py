"""Data models over one set of raw tables, each built lazily on first access."""

from collections.abc import Callable, Collection
from datetime import date
from functools import cache, cached_property, partial
from operator import getitem
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from answergauge.operators.skew import HotKeys, find_hot_keys
from answergauge.plans import enrichment, fan_out, marts, staging
from answergauge.plans.links import ParentLinks
from answergauge.plans.marts import MARTS
from answergauge.plans.periods import PREVIOUS_START, ReportingWindow
from answergauge.plans.tallies import COPIES_COLUMN, roll_up
from answergauge.scratch import materialize, materialize_by
from answergauge.session import run_in_parallel
from answergauge.sources.schemas import SOURCES
from answergauge.sources.store import Store
from answergauge.sources.tables import LazyTables, Tables, read_snapshot

MODEL_LAYERS = {
    "stage_events": "staging",
    "stage_feedback": "staging",
    "stage_users": "staging",
    "stage_workspaces": "staging",
    "enrich_events": "intermediate",
    **dict.fromkeys(MARTS, "mart"),
}


class Models:
    """Models as lazy query plans over the raw tables, for jobs that read them once.

    Reporting window metrics filter out older events before deduplicating, never read feedback
    text, and join only the dimensions they need.

    ``anchor_date`` overrides the window's end date, which defaults to the latest event date. Set
    ``repeated_keys`` if users or workspaces may have duplicate keys, which causes join fan-out.
    """

    def __init__(
        self, raw: Tables, anchor_date: date | None = None, repeated_keys: bool = False
    ):
        self.raw = raw
        self.repeated_keys = repeated_keys
        self._anchor_date = anchor_date
        self.marts: Tables = LazyTables(
            {name: partial(self._mart, name) for name in MARTS}
        )

    @classmethod
    def of(cls, spark: SparkSession, data_dir: str) -> Self:
        """Create the models from the snapshot in ``data_dir``."""
        return cls(read_snapshot(spark, data_dir))

    @cached_property
    def window(self) -> ReportingWindow:
        """The reporting window."""
        if self._anchor_date:
            return ReportingWindow(self._anchor_date)
        return ReportingWindow.of(self.raw["events"])

    @cached_property
    def busy(self) -> HotKeys:
        """Hot user and workspace keys to salt in the dimension joins."""
        return enrichment.busy_parents(self.raw["events"])

    @cached_property
    def much_rated(self) -> HotKeys:
        """Hot ``event_id`` keys to salt when joining feedback to events."""
        return find_hot_keys(self.raw["feedback"], ["event_id"])

    @cached_property
    def events(self) -> DataFrame:
        """Staged events."""
        return staging.stage_events(self.raw["events"])

    @cached_property
    def feedback(self) -> DataFrame:
        """Staged feedback, including the restricted free text."""
        return staging.stage_feedback(self.raw["feedback"])

    @cached_property
    def ratings(self) -> DataFrame:
        """Staged feedback without free text, used by all downstream models."""
        return staging.stage_feedback(self.raw["feedback"].drop("free_text"))

    @cached_property
    def audited_ratings(self) -> DataFrame:
        """Ratings with the original reason tag preserved as ``reason_tag_raw``."""
        latest_df = staging.get_latest_versions(
            self.raw["feedback"].drop("free_text"), "feedback"
        )
        return staging.clean_feedback(
            latest_df.selectExpr("*", "reason_tag as reason_tag_raw"), "reason_tag_raw"
        )

    @cached_property
    def users(self) -> DataFrame:
        """Staged users."""
        return staging.stage_users(self.raw["users"])

    @cached_property
    def workspaces(self) -> DataFrame:
        """Staged workspaces."""
        return staging.stage_workspaces(self.raw["workspaces"])

    @cached_property
    def feedback_counts(self) -> DataFrame:
        """Feedback counts per event ID."""
        return enrichment.feedback_by_event(self.ratings)

    @cached_property
    def facts(self) -> DataFrame:
        """Staged events with their week and feedback counts."""
        return enrichment.attach_feedback(self.events, self.feedback_counts)

    @cached_property
    def enriched(self) -> DataFrame:
        """Event-level facts enriched with user and workspace context."""
        return self.with_context(self.facts)

    @cached_property
    def events_in_context(self) -> DataFrame:
        """Enriched events for consumers that do not need feedback."""
        return self.with_context(self.events)

    @cached_property
    def window_facts(self) -> DataFrame:
        """Facts in the reporting window, used as the input to the marts."""
        facts = self._facts_in_window()
        return self.with_copies(facts) if self.repeated_keys else facts

    def events_since(self, day_offset: int) -> DataFrame:
        """Return staged events from the given day of the reporting window through the anchor date."""
        staged_df = staging.stage_events(
            self.window.since(self.raw["events"], day_offset)
        )
        return staged_df.where(f"event_date <= {self.window.anchor}")

    def with_workspace(self, events: DataFrame) -> DataFrame:
        """Add workspace context to the given events."""
        return enrichment.attach_workspace(events, self.workspaces, self.busy)

    def with_context(self, events: DataFrame) -> DataFrame:
        """Add user and workspace context to the given events."""
        return enrichment.attach_context(events, self.users, self.workspaces, self.busy)

    def with_copies(self, events: DataFrame) -> DataFrame:
        """Add the number of enriched rows each event fans out to."""
        return fan_out.with_copies(events, self.users, self.workspaces, self.busy)

    def store_marts(self, store: Store, prebuilt: Tables | None = None) -> None:
        """Write marts not in ``prebuilt`` in parallel, without publishing. Later reads use the stored tables."""
        prebuilt = prebuilt or {}
        facts = self.window_facts
        missing = [name for name in MARTS if name not in prebuilt]

        def write_mart(name: str) -> DataFrame:
            return store.write(name, self._mart(name, facts))

        self.marts = {
            **prebuilt,
            **dict(
                zip(
                    missing,
                    run_in_parallel(*[partial(write_mart, name) for name in missing]),
                )
            ),
        }

    def store_details(self, store: Store) -> None:
        """Write the staged and enriched models with all columns except free text, without publishing."""
        models = Models(self.raw)
        staged_tables = zip(
            SOURCES, (models.events, models.ratings, models.users, models.workspaces)
        )
        models.events, models.ratings, models.users, models.workspaces = (
            run_in_parallel(
                *[
                    partial(store.write, f"stage_{source}", df)
                    for source, df in staged_tables
                ]
            )
        )
        models.busy = self.busy
        store.write("enrich_events", models.enriched)

    def register_views(self) -> None:
        """Register the staged and enriched models as Spark SQL temp views."""
        views = {
            "stage_events": self.events,
            "stage_feedback": self.feedback,
            "stage_users": self.users,
            "stage_workspaces": self.workspaces,
            "enrich_events": self.enriched,
        }
        for name, model in views.items():
            model.createOrReplaceTempView(name)

    def for_checks(self) -> Tables:
        """Return the sources and models used by the data quality checks, keyed by name.

        With duplicate keys, events that would fan out appear once with a ``copies`` count.
        """
        return LazyTables(self._check_openers())

    def with_suspects(self, condition: str, columns: Collection[str]) -> Tables:
        """Like :meth:`for_checks`, for row-level rules that only events matching ``condition`` can fail.

        Where prefiltering helps, subclasses add these events as ``<model>_suspects``, with the ``columns`` the rules read.
        """
        return self.for_checks()

    def _check_openers(self) -> dict[str, Callable[[], DataFrame]]:
        loaders = {
            **{
                f"raw_{source}": partial(getitem, self.raw, source)
                for source in SOURCES
            },
            "stage_events": lambda: self.events,
            "stage_feedback": lambda: self.ratings,
            "stage_users": lambda: self.users,
            "stage_workspaces": lambda: self.workspaces,
            "enrich_events": lambda: self.enriched,
            "event_timing": lambda: self.events_in_context,
            "source_workspaces": lambda: self.workspaces,
            "known_events": lambda: self.raw["events"],
            **{name: partial(getitem, self.marts, name) for name in MARTS},
        }
        if self.repeated_keys:
            loaders["enrich_events"] = lambda: self.with_copies(self.facts)
            loaders["event_timing"] = lambda: fan_out.count_early_event_copies(
                self.events, self.users, self.workspaces, self.busy
            )
        return loaders

    def _facts_in_window(self) -> DataFrame:
        return enrichment.attach_feedback(
            self.events_since(PREVIOUS_START), self.feedback_counts
        )

    def _mart(self, name: str, facts: DataFrame | None = None) -> DataFrame:
        counts = MARTS[name].tally(self.window_facts if facts is None else facts)
        return marts.build_mart(name, counts, self.window, lambda: self.workspaces)


class WindowModels(Models):
    """Models that materialize the reporting window's facts once, for jobs that read them repeatedly."""

    @cached_property
    def window_facts(self) -> DataFrame:
        audit_columns = (
            "module_tag_raw",
            "response_latency_ms_raw",
            "is_valid_latency",
        )
        return materialize(super().window_facts.drop(*audit_columns))


class LinkedModels(Models):
    """Models whose events are cheap to rescan. Checks join only anomalous parents to avoid shuffling the events."""

    @cached_property
    def links(self) -> ParentLinks:
        """Anomalous users and workspaces whose events need further validation."""
        return ParentLinks(self.events, self.users, self.workspaces)

    def link(self, needs_window: bool = True) -> Self:
        """Compute ``links`` eagerly and reuse its scan for the window and hot keys, avoiding a scan for each."""
        self.busy = self.links.busy
        if needs_window and not self._anchor_date:
            self.window = self.links.window()
        return self

    def with_copies(self, events: DataFrame) -> DataFrame:
        return self.links.with_copies(events)

    def with_suspects(self, condition: str, columns: Collection[str]) -> Tables:
        """Find candidate failures for the staging, enrichment and timing checks in one scan. There are usually few."""
        timing_columns = (
            "event_id",
            "user_id",
            "workspace_id",
            "created_at",
            "event_date",
        )
        facts = self.facts.select(
            [name for name in self.facts.columns if name in (*timing_columns, *columns)]
        )
        candidates_df = materialize(self.links.with_copies(facts, early_or=condition))
        candidate_loaders = {
            "stage_events_suspects": lambda: candidates_df.drop(COPIES_COLUMN),
            "enrich_events_suspects": lambda: candidates_df,
            "event_timing": lambda: self._early_events(
                candidates_df.select(*timing_columns)
            ),
        }
        return LazyTables(self._check_openers() | candidate_loaders)

    def _check_openers(self) -> dict[str, Callable[[], DataFrame]]:
        get_facts_with_copies = cache(lambda: self.with_copies(self.facts))
        return super()._check_openers() | {
            "enrich_events": get_facts_with_copies,
            "stage_events_with_copies": get_facts_with_copies,
            "event_timing": lambda: self._early_events(self.events),
            "known_events": lambda: self.events,
            "stage_events_per_user_id": lambda: self.links.irregular["user_id"],
            "stage_events_per_workspace_id": lambda: self.links.irregular[
                "workspace_id"
            ],
        }

    def _early_events(self, events: DataFrame) -> DataFrame:
        early_events = self.links.early(events)
        if self.repeated_keys:
            return fan_out.count_early_event_copies(
                early_events, self.users, self.workspaces, self.busy
            )
        return self.with_context(early_events)


class HistoryModels(LinkedModels):
    """Models that materialize the required event and rating columns once, for jobs that reread the full history."""

    @classmethod
    def prepare(
        cls, raw: Tables, anchor_date: date | None = None, needs_window: bool = True
    ) -> Self:
        """Load all four sources, deduplicate, compute parent links, and check the dimensions for duplicate keys."""
        run_in_parallel(*[partial(getitem, raw, source) for source in SOURCES])
        models = cls(raw, anchor_date)
        models.repeated_keys, _ = run_in_parallel(
            lambda: fan_out.has_duplicate_keys(models.users, models.workspaces),
            lambda: models.link(needs_window),
        )
        return models

    @cached_property
    def audited_ratings(self) -> DataFrame:
        return materialize_by(
            super().audited_ratings.drop("user_id", "created_at"), "feedback_id"
        )

    @cached_property
    def ratings(self) -> DataFrame:
        return self.audited_ratings.drop("reason_tag_raw")

    @cached_property
    def facts(self) -> DataFrame:
        staged_df = staging.stage_events(self.raw["events"]).drop("response_tokens")
        return materialize_by(
            enrichment.attach_feedback(staged_df, self.feedback_counts), "event_id"
        )

    @cached_property
    def events(self) -> DataFrame:
        return self.facts.drop("week_start", *enrichment.FEEDBACK_COUNTS)

    @cached_property
    def events_in_context(self) -> DataFrame:
        return self.enriched

    def store_marts(self, store: Store, prebuilt: Tables | None = None) -> None:
        """Write the marts, rolling up ``quality_weekly`` from the module aggregate to avoid another event scan."""
        if not prebuilt:
            module_counts = materialize(MARTS["module_weekly"].tally(self.window_facts))
            aggregates = {
                "module_weekly": module_counts,
                "quality_weekly": roll_up(module_counts, MARTS["quality_weekly"].grain),
            }
            prebuilt = {
                name: store.write(
                    name,
                    marts.build_mart(
                        name, counts, self.window, lambda: self.workspaces
                    ),
                )
                for name, counts in aggregates.items()
            }
        super().store_marts(store, prebuilt)

    def register_views(self) -> None:
        """Register temp views built from the raw tables, since the views must expose all columns."""
        models = Models(self.raw)
        models.busy, models.users, models.workspaces = (
            self.busy,
            self.users,
            self.workspaces,
        )
        models.register_views()

    def _facts_in_window(self) -> DataFrame:
        start_date = self.window.day(PREVIOUS_START)
        return self.facts.where(
            f"event_date between {start_date} and {self.window.anchor}"
        )
