"""Tests for serving marts through the catalog and validating stored models."""

from datetime import date

import pytest

from answergauge.incremental import queries as incremental
from answergauge.incremental.stored import read_models
from answergauge.jobs import queries, serve
from answergauge.plans.marts import MARTS
from answergauge.quality.checks import check_stored
from answergauge.sources.store import Store, publish_table
from answergauge.sources.tables import read_snapshot
from tests.support import (
    assert_same_rows,
    days_after_monday,
    delivered,
    event,
    run_plain_sql,
    make_feedback,
    user,
    workspace,
    write_data_dir,
)

SNAPSHOT = {
    "raw_events": [
        event("old", created_at=days_after_monday(-30)),
        event("new"),
        event("new"),
    ],
    "raw_feedback": [
        make_feedback("a", "old"),
        make_feedback("b", "new", thumbs=-1),
        make_feedback("c", "delivered"),
    ],
    "raw_users": [user("u1")],
    "raw_workspaces": [workspace("w1")],
}
TYPE_NAMES = {
    date: {"date"},
    bool: {"boolean"},
    str: {"string"},
    int: {"int", "bigint"},
    float: {"double"},
}


@pytest.fixture
def data(tmp_path):
    return write_data_dir(
        tmp_path / "data",
        **SNAPSHOT,
        incoming_events=[delivered(1, 1, event("delivered"))]
    )


def test_listing_describes_every_mart_column(spark, small_dir):
    listing_df = queries.serve_marts(spark, small_dir)
    column_types = {
        (row.mart, row.column_name): row.data_type for row in listing_df.collect()
    }
    expected = []
    for mart in MARTS:
        rows = run_plain_sql(mart, small_dir)
        anchor_date = rows[0]["dataset_anchor_date"]
        for position, column in enumerate(rows[0], start=1):
            values = [row[column] for row in rows if row[column] is not None]
            assert column_types[mart, column] in TYPE_NAMES[type(values[0])]
            expected.append(
                (
                    mart,
                    column,
                    position,
                    len(rows),
                    len(rows) - len(values),
                    anchor_date,
                )
            )
    assert len(expected) == 67
    assert_same_rows(listing_df.drop("data_type"), expected)


def test_listing_includes_empty_marts_and_excludes_blocked_builds(
    spark, empty_dir, tmp_path
):
    listing_df = queries.serve_marts(spark, empty_dir)
    assert_same_rows(
        listing_df.select("row_count", "null_count", "dataset_anchor_date"),
        [(0, 0, None)] * 67,
    )
    blocked_df = queries.serve_marts(
        spark, write_data_dir(tmp_path, raw_events=[event("stray")])
    )
    assert blocked_df.isEmpty() and blocked_df.dtypes == listing_df.dtypes


def test_registration_requires_all_marts_and_does_not_rebuild(
    spark, run, data, tmp_path, capsys
):
    marts_dir = tmp_path / "marts"
    queue_command = (
        "risk-queue",
        "--database",
        "named",
        "--plan",
        "pro",
        "--country",
        "IT",
    )
    assert run("build", "--data", data, "--output", marts_dir) == 0
    assert run(*queue_command) == 2
    assert run("register", "--marts", marts_dir, "--database", "named") == 0
    assert Store(spark, str(marts_dir)).release_no == 1
    assert run(*queue_command, "--save", tmp_path / "queue") == 0
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "queue")).select("position", "workspace_id"),
        [(1, "w1")],
    )

    publish_table(
        spark.table("named.module_weekly"), "module_weekly", str(tmp_path / "partial")
    )
    assert (
        run("register", "--marts", tmp_path / "partial", "--database", "partial") == 2
    )
    assert not spark.catalog.databaseExists("partial")
    assert run("check-stored", "--data", data, "--models", marts_dir) == 2
    assert "stage_workspaces, enrich_events" in capsys.readouterr().err


def test_stored_models_are_validated_without_rebuilding(spark, run, data, tmp_path):
    build_dir = str(tmp_path / "built")
    merge_dir = str(tmp_path / "merged")

    def get_violation_counts(*folders: str) -> dict:
        results = check_stored(
            read_models([Store(spark, folder) for folder in folders]),
            read_snapshot(spark, data),
        )
        assert len(results) == 40
        return {
            (r.check_name, r.target): r.violation_count
            for r in results
            if r.status != "pass"
        }

    assert run("build", "--data", data, "--output", build_dir, "--keep-models") == 0
    assert get_violation_counts(build_dir) == {
        ("warn_duplicate_ids", "all"): 1,
        ("warn_orphan_feedback", "all"): 1,
    }
    incremental.merge_events(spark, data, merge_dir)
    assert get_violation_counts(build_dir, merge_dir) == {
        ("warn_duplicate_ids", "all"): 1
    }

    publish_table(
        Store(spark, build_dir).read("stage_users").limit(0), "stage_users", build_dir
    )
    assert (
        get_violation_counts(build_dir)["check_relationships", "enrich_events.user_id"]
        == 2
    )
    assert run("check-stored", "--data", data, "--models", build_dir) == 1
    assert Store(spark, build_dir).release_no == 2
