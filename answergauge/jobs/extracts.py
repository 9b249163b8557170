"""Publish business report and dashboard extracts using only the stored marts."""

from functools import partial

from pyspark.sql import DataFrame

from answergauge.frames import create_small_dataframe
from answergauge.jobs.validate import read_marts
from answergauge.reports import answers
from answergauge.session import run_in_parallel
from answergauge.sources.store import Store

# Extract name -> (source mart, transform function).
EXTRACTS = {
    "product_quality": ("module_weekly", answers.product_quality),
    "latest_week_evidence": ("module_weekly", answers.latest_week_evidence),
    "north_star": ("quality_weekly", answers.north_star),
    "headline_metrics": ("quality_weekly", answers.headline_metrics),
    "score_components": ("quality_weekly", answers.score_components),
    "workspace_risk": ("workspace_health", answers.workspace_risk),
    "risk_queue": ("workspace_health", answers.risk_queue),
    "workspace_facets": ("workspace_health", answers.workspace_facets),
}
LISTING_SCHEMA = (
    "extract_name string, mart string, row_count bigint, dataset_anchor_date date"
)


def publish_extracts(mart_store: Store, extract_store: Store) -> DataFrame:
    """Replace all extracts atomically and list each with its source mart, row count and anchor date."""
    marts = read_marts(mart_store)

    def write_extract(name: str) -> tuple:
        mart, transform = EXTRACTS[name]
        extract = extract_store.write(name, transform(marts[mart]))
        return (
            name,
            mart,
            extract.count(),
            marts[mart].selectExpr("max(dataset_anchor_date)").first()[0],
        )

    listing = run_in_parallel(*[partial(write_extract, name) for name in EXTRACTS])
    extract_store.publish()
    return create_small_dataframe(extract_store.spark, listing, LISTING_SCHEMA)
