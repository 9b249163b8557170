"""Apply deliveries to an incremental table in batches of one or more ingestion days."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from answergauge.frames import union_by_name
from answergauge.functions.text import sql_list
from answergauge.incremental.tables import Maintained
from answergauge.plans.deliveries import IS_FUTURE_DATED, drop_future_events
from answergauge.session import run_in_parallel
from answergauge.sources.store import Store
from answergauge.sources.tables import Tables

FUTURE_EVENTS = "future_dated_events"

ARRIVAL_DAY = "string(date(ingested_at))"

# Groups pending ingestion days into batches, oldest first.
BatchSchedule = Callable[[list[str]], list[list[str]]]


def day_by_day(days: list[str]) -> list[list[str]]:
    """Schedule one batch per day."""
    return [[day] for day in days]


def backlog_then_latest(days: list[str]) -> list[list[str]]:
    """Schedule one catch-up batch for all earlier days, then one batch for the latest day."""
    return [group for group in (days[:-1], days[-1:]) if group]


def apply_deliveries(
    table: Maintained,
    snapshot: Tables,
    incoming: Tables,
    schedule: BatchSchedule = day_by_day,
) -> DataFrame:
    """Apply pending deliveries and return the table, initializing it from the snapshot if needed.

    Each batch is committed together with metadata recording its ingestion days, so an interrupted
    job resumes from the first uncommitted batch. A day that has received new deliveries since it
    was applied is reprocessed. This is safe because applying a delivery is idempotent.
    """
    store = table.store
    is_initialized = table.resume()
    applied_days = store.notes.setdefault("applied_days", {})

    def initialize_table() -> None:
        if not is_initialized:
            table.start(snapshot)
            store.publish()

    def prepare_pending_batches() -> list[tuple[dict[str, str], Tables]]:
        fingerprints = compute_daily_fingerprints(incoming, table.sources)
        day_groups = schedule(
            sorted(
                day
                for day in fingerprints
                if applied_days.get(day) != fingerprints[day]
            )
        )
        batches = (
            _split_into_batches(drop_future_events(incoming), table, day_groups)
            if day_groups
            else []
        )
        return [
            ({day: fingerprints[day] for day in days}, batch)
            for days, batch in zip(day_groups, batches)
        ]

    _, pending_batches = run_in_parallel(initialize_table, prepare_pending_batches)
    if pending_batches and "events" in table.sources:
        _quarantine_future_events(incoming["events"], store)
    for fingerprints, batch in pending_batches:
        table.apply(batch)
        applied_days.update(fingerprints)
        store.publish()
    return table.read()


def compute_daily_fingerprints(
    incoming: Tables, sources: Sequence[str]
) -> dict[str, str]:
    """Return a fingerprint of each ingestion day's delivery IDs for change detection."""
    hashes_df = union_by_name(
        incoming[source].selectExpr(
            f"{ARRIVAL_DAY} as day", f"xxhash64('{source}', delivery_id) as digest"
        )
        for source in sources
    )
    return dict(
        hashes_df.groupBy("day")
        .agg(F.expr("count(*) || ':' || bit_xor(digest)"))
        .collect()
    )


def _quarantine_future_events(deliveries_df: DataFrame, store: Store) -> None:
    future_events_df = deliveries_df.where(IS_FUTURE_DATED)
    if FUTURE_EVENTS in store:
        future_events_df = future_events_df.join(
            store.read(FUTURE_EVENTS), "delivery_id", "left_anti"
        )
    store.append(FUTURE_EVENTS, future_events_df)


def _split_into_batches(
    incoming: Tables, table: Maintained, day_groups: list[list[str]]
) -> list[Tables]:
    """Write deliveries to per-batch staging tables so that each batch scans only its own rows."""
    staging_store = table.store.workspace()

    def split_source(source: str) -> None:
        source_df = (
            incoming[source]
            if table.holds_free_text
            else incoming[source].drop("free_text")
        )
        names = [f"{source}_{i}" for i in range(len(day_groups))]
        when_clauses = " ".join(
            f"when {ARRIVAL_DAY} in {sql_list(days)} then '{name}'"
            for days, name in zip(day_groups, names)
        )
        routed_df = source_df.selectExpr(
            "*", f"case {when_clauses} end as table"
        ).dropna(subset="table")
        staging_store.write_split(
            f"inbox_{source}", routed_df, dict.fromkeys(names, source_df.columns)
        )

    run_in_parallel(*[partial(split_source, source) for source in table.sources])
    return [
        {source: staging_store.read(f"{source}_{i}") for source in table.sources}
        for i in range(len(day_groups))
    ]
