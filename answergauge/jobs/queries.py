"""Job entry points that read a data directory and return a report DataFrame.

Results are written under ``output``, which defaults to a new directory under ``spark.checkpoint.dir``.
Likewise, jobs that register marts in the catalog use a new database unless one is specified.
"""

from collections.abc import Iterable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from answergauge.errors import JobError
from answergauge.frames import create_small_dataframe
from answergauge.jobs import backfill, build, extracts, load, retention, serve, validate
from answergauge.jobs.audit import PROFILE_RECEIPT, VALIDATION_RECEIPT, Audit
from answergauge.jobs.recompute import recompute_marts
from answergauge.jobs.refresh import Refresh
from answergauge.plans.deliveries import (
    appended,
    split_backlog_and_latest,
    build_next_snapshot,
    drop_future_events,
)
from answergauge.plans.models import HistoryModels, Models, WindowModels
from answergauge.quality import checks, profile
from answergauge.scratch import new_scratch_path
from answergauge.session import run_in_parallel
from answergauge.settings import AcceptedValues
from answergauge.sources.csv_records import CsvFiles
from answergauge.sources.receipts import read_receipt, write_receipt
from answergauge.sources.store import Store
from answergauge.sources.tables import (
    Tables,
    read_deliveries,
    read_snapshot,
    read_table,
)


def load_sources(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load all delivered CSV files, quarantine malformed records, and return a per-file summary."""
    csv_files = CsvFiles.in_table(read_table(spark, data_dir, "source_files"))
    store = Store(spark, output)
    load.load_files(csv_files, store)
    return load.summarize_file_loads(csv_files.listing, store)


def load_event_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the event exports as typed rows in UTC, handling varying headers and timestamp formats."""
    return _load_source(spark, data_dir, "events", output)


def load_feedback_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the feedback exports as typed rows, preserving quoted multi-line comments."""
    return _load_source(spark, data_dir, "feedback", output)


def load_user_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the user exports as typed rows."""
    return _load_source(spark, data_dir, "users", output)


def load_workspace_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the workspace exports as typed rows."""
    return _load_source(spark, data_dir, "workspaces", output)


def rejected_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the file, line and error of each malformed CSV record, omitting its potentially sensitive text."""
    store = Store(spark, output)
    load.load_files(
        CsvFiles.in_table(read_table(spark, data_dir, "source_files")), store
    )
    return load.read_rejected_records(store).drop("record")


def check_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all models without publishing and return the results of the 40 data quality checks."""
    models = HistoryModels.prepare(read_snapshot(spark, data_dir))
    models.store_marts(Store(spark))
    return checks.results_to_dataframe(spark, checks.run_checks(models.for_checks()))


def build_marts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Run a full refresh from raw tables to published marts and return each model's row count."""
    store = build.mart_store(spark, output, database)
    return build.build_summary(
        build.refresh(read_snapshot(spark, data_dir), store), store
    )


def build_from_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build and publish the marts from delivered CSV files and return the weekly score with the run status."""
    csv_files = CsvFiles.in_table(read_table(spark, data_dir, "source_files"))
    build_result = build.refresh_from_files(
        csv_files, output or new_scratch_path(spark, "build")
    )
    return build_result.models.marts["quality_weekly"].withColumn(
        "run_status", F.lit(build_result.run_status)
    )


def publish_last_known_good(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh from the snapshot, then again with unvalidated deliveries appended, and report what is served."""
    raw = read_snapshot(spark, data_dir)
    snapshots = [raw, appended(raw, read_deliveries(spark, data_dir))]
    return build.refresh_sequentially(snapshots, Store(spark, output))


def serve_marts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Build and register the marts, then list their columns. The result is empty if the build is blocked."""
    database = database or serve.generate_database_name()
    if build.refresh(
        read_snapshot(spark, data_dir), build.mart_store(spark, output, database)
    ).is_blocked:
        return create_small_dataframe(spark, [], serve.LISTING_SCHEMA)
    return serve.list_columns(spark, database)


def refresh_from_deliveries(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    database: str | None = None,
    more_countries: Sequence[str] = ("PT", "NL"),
    more_modules: Sequence[str] = ("famiglia",),
) -> DataFrame:
    """Publish from the snapshot, the validated backlog and the latest day in order, and return the run log."""
    accepted_values = AcceptedValues.of(spark).plus(
        countries=more_countries, modules=more_modules
    )
    job = Refresh(
        spark,
        output or new_scratch_path(spark, "refresh"),
        database or serve.generate_database_name(),
        accepted_values,
    )
    job.start(read_snapshot(spark, data_dir))
    for run_no, deliveries in enumerate(
        split_backlog_and_latest(read_deliveries(spark, data_dir)), start=1
    ):
        job.run(deliveries, run_no)
    return job.report()


def apply_text_retention(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime = datetime(2025, 2, 1),
) -> DataFrame:
    """Store all feedback, erase comments from deleted users or older than ``cutoff``, and return the table."""
    raw = read_snapshot(spark, data_dir)
    incoming = read_deliveries(spark, data_dir)
    store = Store(spark, output)
    retention.store_feedback(raw["feedback"], incoming["feedback"], store)
    retention.enforce_retention(
        store, build_next_snapshot(raw, incoming)["users"], cutoff
    )
    return store.read(retention.FEEDBACK_TABLE)


def source_profile(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Profile the four raw tables, write the JSON receipt, and return its metrics."""
    receipt = _profile_sources(read_snapshot(spark, data_dir))
    write_receipt(
        receipt, f"{output or new_scratch_path(spark, 'receipts')}/{PROFILE_RECEIPT}"
    )
    return receipt


def receipt_drift(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the snapshot's profile receipt and return the drift that applying the deliveries would cause."""
    output_dir = output or new_scratch_path(spark, "receipts")
    next_snapshot = build_next_snapshot(
        read_snapshot(spark, data_dir), read_deliveries(spark, data_dir)
    )
    _, current = run_in_parallel(
        lambda: source_profile(spark, data_dir, output_dir),
        lambda: _profile_sources(next_snapshot),
    )
    stored = read_receipt(
        spark, f"{output_dir}/{PROFILE_RECEIPT}", profile.RECEIPT_LEVELS
    )
    return validate.detect_receipt_drift(stored, current)


def validate_marts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write trial marts, validate them against a recomputation, then write and return the receipt."""
    raw = read_snapshot(spark, data_dir)
    output_dir = output or new_scratch_path(spark, "validation")
    store, expected = run_in_parallel(
        lambda: _write_trial_marts(raw, output_dir), lambda: recompute_marts(raw)
    )
    validation = validate.validate_marts(
        validate.read_marts(store), expected, f"{output_dir}/{VALIDATION_RECEIPT}"
    )
    if validation.receipt is None:
        raise JobError(
            f"the marts differ from their recomputation in {validation.difference_count} places"
        )
    return validation.receipt


def reconcile_marts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write trial marts from the snapshot and list every value that changes once the deliveries are applied."""
    raw = read_snapshot(spark, data_dir)
    next_snapshot = build_next_snapshot(
        raw, drop_future_events(read_deliveries(spark, data_dir))
    )
    stores = run_in_parallel(
        lambda: _write_trial_marts(raw, output),
        lambda: _write_trial_marts(next_snapshot),
    )
    return validate.reconcile(*map(validate.read_marts, stores))


def publish_extracts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write trial marts, then publish and list the eight extracts derived from them."""
    mart_store = _write_trial_marts(read_snapshot(spark, data_dir))
    return extracts.publish_extracts(mart_store, Store(spark, output))


def audit_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the profiling, build, validation and receipt check stages, and report on each."""
    return Audit(spark, data_dir, output or new_scratch_path(spark, "audit")).run()


def workspace_risk_backfill(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    anchor_weeks: Iterable[date] | None = None,
) -> DataFrame:
    """Backfill the risk score history by scoring every workspace as of earlier anchor weeks."""
    models = Models.of(spark, data_dir)
    return backfill.backfill_risk(models, Store(spark, output), anchor_weeks)


def _load_source(
    spark: SparkSession, data_dir: str, source: str, output: str | None
) -> DataFrame:
    source_files = read_table(spark, data_dir, "source_files").where(
        f"source_name = '{source}'"
    )
    store = Store(spark, output)
    load.load_files(CsvFiles.in_table(source_files), store, [source])
    return store.read(f"raw_{source}")


def _profile_sources(raw: Tables) -> DataFrame:
    return profile.source_profile(HistoryModels.prepare(raw, needs_window=False))


def _write_trial_marts(raw: Tables, output: str | None = None) -> Store:
    """Write marts without running checks, using a subdirectory so they never overwrite the served marts."""
    store = Store(raw["events"].sparkSession, output and f"{output}/trial_marts")
    WindowModels(raw).store_marts(store)
    store.publish()
    return store
