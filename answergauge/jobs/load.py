"""Load CSV exports into the four typed raw tables."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from answergauge.frames import union_by_name
from answergauge.functions.text import sql_list
from answergauge.session import run_in_parallel
from answergauge.sources.csv_cells import parse_records
from answergauge.sources.csv_records import CsvFiles
from answergauge.sources.schemas import RAW_COLUMNS, SOURCES
from answergauge.sources.store import Store
from answergauge.sources.tables import Tables, lazy_source_tables

REJECTED_COLUMNS = ("file_id", "file_name", "line_number", "problem", "record")
SKIPPED_FILES = "skipped_files"

log = logging.getLogger(__name__)


def load_files(
    csv_files: CsvFiles, store: Store, sources: Sequence[str] = SOURCES
) -> None:
    """Publish each source's typed rows as ``raw_*`` and its malformed records as ``rejected_*``.

    The tables from the previous load are replaced atomically, so reruns are idempotent.
    Files in the input folder that cannot be loaded are listed in ``skipped_files``, and a warning is logged.
    """
    if csv_files.skipped is not None and (
        skipped_count := store.write(SKIPPED_FILES, csv_files.skipped).count()
    ):
        log.warning(
            "%d files were not loaded; see the table %s under %s",
            skipped_count,
            SKIPPED_FILES,
            store.root,
        )
    scratch_store = _split_into_records(csv_files, sources, store.workspace())

    def load_source(source: str) -> None:
        raw_table = f"raw_{source}"
        rejected_table = f"rejected_{source}"
        parsed = parse_records(
            scratch_store.read(source),
            scratch_store.read("headers"),
            RAW_COLUMNS[source],
        )
        routed = parsed.withColumns(
            {
                "table": F.expr(f"nvl2(problem, '{rejected_table}', '{raw_table}')"),
                "record": F.expr("nvl2(problem, record, null)"),
            }
        )
        columns_by_table = {
            raw_table: ["file_id", *RAW_COLUMNS[source]],
            rejected_table: REJECTED_COLUMNS,
        }
        store.write_split(source, routed, columns_by_table)

    run_in_parallel(*[partial(load_source, source) for source in sources])
    store.publish()


def read_loaded_tables(store: Store) -> Tables:
    """Read the raw tables from the latest load."""
    return lazy_source_tables(
        lambda source: store.read(f"raw_{source}").drop("file_id")
    )


def read_rejected_records(store: Store) -> DataFrame:
    """Read the records rejected by the latest load, across all sources."""
    return union_by_name(
        store.read(f"rejected_{source}").selectExpr(f"'{source}' as source_name", "*")
        for source in SOURCES
    )


def summarize_file_loads(file_listing: DataFrame, store: Store) -> DataFrame:
    """Return the loaded and rejected record counts per file, computed from the stored tables."""
    loaded_file_ids = [
        store.read(f"raw_{source}").select("file_id") for source in SOURCES
    ]
    counts = (
        union_by_name(
            [
                *loaded_file_ids,
                read_rejected_records(store).select("file_id", "problem"),
            ]
        )
        .groupBy("file_id")
        .agg(
            F.expr("count_if(problem is null) as loaded"),
            F.expr("count(problem) as rejected"),
        )
    )
    return file_listing.join(counts, "file_id", "left").selectExpr(
        *file_listing.columns,
        "coalesce(loaded, 0) as loaded_count",
        "coalesce(rejected, 0) as rejected_count",
    )


def _split_into_records(
    csv_files: CsvFiles, sources: Sequence[str], scratch_store: Store
) -> Store:
    """Write a ``headers`` table and one table of data records per source to the scratch store."""
    records = csv_files.records(scratch_store).where(
        f"source_name in {sql_list(sources)}"
    )
    columns_by_table = {
        "headers": ("file_id", "file_name", "record"),
        **dict.fromkeys(sources, ("file_id", "line_number", "record")),
    }
    routed = records.selectExpr("*", "if(is_header, 'headers', source_name) as table")
    scratch_store.write_split("records", routed, columns_by_table)
    return scratch_store
