"""Full refresh: build the models, run quality checks, and publish the marts only if there are no errors."""

import json
import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from answergauge.frames import create_small_dataframe, union_by_name
from answergauge.jobs.load import load_files, read_loaded_tables
from answergauge.plans.marts import MARTS
from answergauge.plans.models import MODEL_LAYERS, HistoryModels, Models
from answergauge.plans.tallies import COPIES_COLUMN
from answergauge.quality.checks import CheckResult, check_models
from answergauge.quality.rules import Rule
from answergauge.sources import files
from answergauge.sources.csv_records import CsvFiles
from answergauge.sources.store import Store
from answergauge.sources.tables import Tables

CHECK_REPORT_FILE = "latest_check_report.json"
KEEPS_MODELS_METADATA_KEY = "keeps_models"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BuildResult:
    """The models and check results of a completed build, whether or not it was published."""

    models: Models
    checks: list[CheckResult]

    def checks_with(self, status: str) -> list[CheckResult]:
        """Return the checks with the given status: ``pass``, ``warn`` or ``error``."""
        return [check for check in self.checks if check.status == status]

    @property
    def is_blocked(self) -> bool:
        """Whether a check error blocked publishing. Warnings never block."""
        return bool(self.checks_with("error"))

    @property
    def run_status(self) -> str:
        """The build outcome: ``published`` or ``blocked``."""
        return "blocked" if self.is_blocked else "published"


def mart_store(
    spark: SparkSession,
    folder: str | None,
    database: str | None = None,
    keep_models: bool = False,
) -> Store:
    """Open the mart store. Once ``database`` is set, the mart views in it are refreshed after every release.

    Once ``keep_models`` is enabled, every release also includes the upstream models of its marts.
    """
    store = Store(spark, folder)
    if database:
        store.expose(database, list(MARTS))
    if keep_models:
        store.notes[KEEPS_MODELS_METADATA_KEY] = True
    return store


def build_marts(
    models: Models,
    store: Store,
    run_no: int | None = None,
    rules: Sequence[Rule] | None = None,
) -> BuildResult:
    """Write the marts, check the unpublished output, then publish all three atomically (write-audit-publish).

    On return, ``store`` reflects what readers see: the new marts, or the last good release if blocked.
    The check report is saved alongside them either way. ``run_no`` is recorded in the release metadata.
    """
    models.register_views()
    models.store_marts(store)
    build = BuildResult(models, check_models(models, rules))

    report = json.dumps([check._asdict() for check in build.checks], indent=2)
    files.write_text(
        store.spark, f"{store.root}/{CHECK_REPORT_FILE}", [report], replace=True
    )
    for check in build.checks_with("error"):
        log.warning(
            "blocked by %s on %s: %d",
            check.check_name,
            check.target,
            check.violation_count,
        )

    if build.is_blocked:
        store.reload()
    else:
        if store.notes.get(KEEPS_MODELS_METADATA_KEY):
            models.store_details(store)
        store.notes["run_no"] = run_no
        store.publish()
    return build


def refresh(
    raw_tables: Tables, store: Store, anchor_date: date | None = None
) -> BuildResult:
    """Build, check and publish the marts from raw tables."""
    return build_marts(HistoryModels.prepare(raw_tables, anchor_date), store)


def refresh_from_files(
    csv_files: CsvFiles,
    folder: str,
    anchor_date: date | None = None,
    database: str | None = None,
) -> BuildResult:
    """Load CSV exports into ``raw`` and refresh ``marts`` from them. Only ``raw`` contains free text."""
    spark = csv_files.lines.sparkSession
    raw_store = Store(spark, f"{folder}/raw")
    load_files(csv_files, raw_store)
    return refresh(
        read_loaded_tables(raw_store),
        mart_store(spark, f"{folder}/marts", database),
        anchor_date,
    )


def build_summary(build: BuildResult, store: Store) -> DataFrame:
    """Return each model's built row count and, for published marts, the row count read from storage."""

    def count_rows(df: DataFrame, model: str, is_published: bool) -> DataFrame:
        count_expr = (
            f"coalesce(sum({COPIES_COLUMN}), 0)"
            if COPIES_COLUMN in df.columns
            else "count(*)"
        )
        return df.selectExpr(
            f"'{model}' as model",
            f"'{MODEL_LAYERS[model]}' as layer",
            f"{is_published} as is_published",
            f"{count_expr} as size",
        )

    built_tables = build.models.for_checks()
    counts = [count_rows(built_tables[model], model, False) for model in MODEL_LAYERS]
    if not build.is_blocked:
        counts += [count_rows(store.read(mart), mart, True) for mart in MARTS]
    per_model = union_by_name(counts).groupBy("model", "layer")
    return per_model.agg(
        F.expr("max(size) filter (where not is_published) as row_count"),
        F.expr("max(size) filter (where is_published) as published_row_count"),
        F.lit(build.run_status).alias("run_status"),
    )


def refresh_sequentially(snapshots: Iterable[Tables], store: Store) -> DataFrame:
    """Refresh from each snapshot in order and summarize the marts served after each refresh."""
    summaries = []
    for refresh_no, raw_tables in enumerate(snapshots, start=1):
        build = build_marts(HistoryModels.prepare(raw_tables), store, refresh_no)
        summaries += [
            _summarize_served_mart(store, mart).selectExpr(
                f"{refresh_no} as refresh_no",
                f"'{mart}' as mart",
                f"{len(build.checks_with('error'))}L as error_check_count",
                f"{len(build.checks_with('warn'))}L as warn_check_count",
                f"'{build.run_status}' as run_status",
                "*",
            )
            for mart in MARTS
        ]
    return union_by_name(summaries)


def _summarize_served_mart(store: Store, mart: str) -> DataFrame:
    if mart not in store:
        schema = (
            "served_refresh_no int, served_row_count bigint, served_anchor_date date"
        )
        return create_small_dataframe(store.spark, [(None, None, None)], schema)
    return store.read(mart).agg(
        F.lit(store.notes.get("run_no")).cast("int").alias("served_refresh_no"),
        F.expr("count(*) as served_row_count"),
        F.expr("max(dataset_anchor_date) as served_anchor_date"),
    )
