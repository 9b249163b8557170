"""Tests for the refresh job: delivery validation, quarantine release, blocked runs, recovery and replays."""

from datetime import date
from statistics import mean

import pyarrow.parquet as pq
import pytest

from answergauge.errors import MissingTableError
from answergauge.jobs import build, queries
from answergauge.jobs.refresh import Refresh
from answergauge.settings import AcceptedValues
from answergauge.sources.schemas import SOURCES
from answergauge.sources.store import Store
from answergauge.sources.tables import read_deliveries, read_snapshot, table_path
from tests.support import (
    days_after_monday,
    delivered,
    event,
    folder_contains_text,
    run_plain_sql,
    make_feedback,
    stop,
    user,
    workspace,
    write_data_dir,
)

SNAPSHOT = {
    "raw_events": [event("first")],
    "raw_feedback": [make_feedback("a", "first", free_text="made-up secret")],
    "raw_users": [user("u1")],
    "raw_workspaces": [workspace("w1")],
}


def get_run_outcomes(job: Refresh) -> list[tuple]:
    job.store.reload()
    runs = job.report().orderBy("run_no").collect()
    return [
        (run.accepted_count, run.held_count, run.run_status, run.served_event_count)
        for run in runs
    ]


def test_last_run_matches_full_build_of_accepted_deliveries(spark, small_dir, tmp_path):
    quarantined_keys = {
        (row["source_name"], row["delivery_id"])
        for row in run_plain_sql("quarantine_deliveries", small_dir)
        if (row["raw_value"] or "").strip(" \N{NO-BREAK SPACE}").lower()
        not in ("pt", "nl", "famiglia")
    }
    tables = {
        f"raw_{source}": pq.read_table(
            table_path(small_dir, f"raw_{source}")
        ).to_pylist()
        for source in SOURCES
    }
    for source in SOURCES:
        rows = pq.read_table(table_path(small_dir, f"incoming_{source}")).to_pylist()
        tables[f"incoming_{source}"] = [
            row for row in rows if (source, row["delivery_id"]) not in quarantined_keys
        ]
    accepted_dir = write_data_dir(tmp_path, **tables)
    modules, health = (
        run_plain_sql(f"incremental_{mart}", accepted_dir)
        for mart in ("module_weekly", "workspace_health")
    )

    runs = queries.refresh_from_deliveries(spark, small_dir).orderBy("run_no").collect()
    assert [(run.run_no, run.run_status) for run in runs] == [
        (0, "published"),
        (1, "published"),
        (2, "published"),
    ]
    assert sum(run.accepted_count for run in runs) == sum(
        len(tables[f"incoming_{source}"]) for source in SOURCES
    )
    assert runs[2].held_count == len(quarantined_keys) > 0
    assert (
        runs[2].served_anchor_date
        == modules[0]["dataset_anchor_date"]
        > runs[0].served_anchor_date
    )
    assert runs[2].served_event_count == sum(row["event_count"] for row in modules)
    scores = [row["risk_score"] for row in health if row["risk_score"] is not None]
    assert runs[2].served_mean_risk_score == pytest.approx(mean(scores))


def test_quarantined_deliveries_are_released_exactly_once_when_valid(spark, tmp_path):
    events = [
        delivered(1, 1, event("fine")),
        delivered(2, 1, event("early", user_id="u2")),
        delivered(3, 1, event("family", module_tag="Famiglia")),
        delivered(4, 1, event("ahead", created_at=days_after_monday(400))),
    ]
    users = [delivered(1, 1, user("u2", workspace_id=None))]
    initial_dir = write_data_dir(
        tmp_path / "1", **SNAPSHOT, incoming_events=events, incoming_users=users
    )
    job = Refresh(spark, str(tmp_path / "out"), "released")
    with pytest.raises(MissingTableError):
        job.run(read_deliveries(spark, initial_dir))
    job.start(read_snapshot(spark, initial_dir))
    job.run(read_deliveries(spark, initial_dir))
    quarantined_df = job.store.read("quarantined_events").selectExpr(
        "event_id", "broken_rules.rule"
    )
    assert dict(quarantined_df.collect()) == {
        "early": ["unknown_user"],
        "family": ["unknown_module"],
        "ahead": ["future_event"],
    }

    # Add a late-arriving event for the same day and the previously missing user.
    updated_deliveries = {
        "incoming_events": [*events, delivered(5, 1, event("late"))],
        "incoming_users": [*users, delivered(2, 2, user("u2"))],
    }
    relaxed_job = Refresh(
        spark,
        str(tmp_path / "out"),
        "released",
        AcceptedValues().plus(modules=["FAMIGLIA"]),
    )
    for _ in range(2):
        relaxed_job.run(
            read_deliveries(
                spark, write_data_dir(tmp_path / "2", **SNAPSHOT, **updated_deliveries)
            ),
            run_no=2,
        )
    assert get_run_outcomes(relaxed_job) == [
        (0, 0, "published", 1),
        (1, 4, "published", 2),
        (4, 2, "published", 5),
    ]
    assert folder_contains_text(tmp_path / "out" / "staged", "made-up secret")
    assert not folder_contains_text(tmp_path / "out" / "marts", "made-up secret")


def test_interrupted_run_resumes_and_blocked_run_retains_deliveries(
    spark, run, tmp_path, monkeypatch
):
    # A week without a rating has no score, which is an error.
    unrated_event = delivered(1, 8, event("e", created_at=days_after_monday(8)))
    data_dir = write_data_dir(
        tmp_path / "data", **SNAPSHOT, incoming_events=[unrated_event]
    )
    job = Refresh(spark, str(tmp_path / "out"), "resumed", keep_models=True)
    job.start(read_snapshot(spark, data_dir))
    model_args = (
        "--models",
        tmp_path / "out" / "staged",
        "--models",
        tmp_path / "out" / "marts",
    )
    assert run("check-stored", "--data", data_dir, *model_args) == 0
    for target, attribute in ((Store, "publish"), (build, "build_marts")):
        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(target, attribute, stop)
            job.run(read_deliveries(spark, data_dir))

    assert (
        run(
            "refresh",
            "--data",
            data_dir,
            "--output",
            tmp_path / "out",
            "--database",
            "resumed",
        )
        == 1
    )
    assert get_run_outcomes(job) == [
        (0, 0, "published", 1),
        (1, 0, "blocked", 1),
        (0, 0, "blocked", 1),
    ]
    assert sorted(
        row.event_id for row in job.tables["events"].rows.versions().collect()
    ) == ["e", "first"]
    assert spark.newSession().table(
        "resumed.quality_weekly"
    ).first().dataset_anchor_date == date(2025, 3, 24)
