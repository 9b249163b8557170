"""End-to-end tests of the batch jobs through the CLI, including failures and restarts."""

import json
from datetime import date

import pytest

from answergauge.incremental.queries import incremental_module_weekly
from answergauge.jobs import build, queries
from answergauge.jobs.audit import Audit
from answergauge.jobs.backfill import read_risk_history
from answergauge.sources.store import Store, publish_table
from tests.support import (
    assert_same_rows,
    days_after_monday,
    delivered,
    event,
    folder_contains_text,
    make_feedback,
    stop,
    user,
    workspace,
    write_data_dir,
)

EVENTS = [
    event("old", created_at=days_after_monday(-30), response_latency_ms=7),
    event("new"),
    event("slow", response_latency_ms=-1),
]


def data_dir(folder, **overrides) -> str:
    """Write a small snapshot, with optional table overrides. The defaults trigger only check warnings."""
    tables = {
        "raw_events": EVENTS,
        "raw_feedback": [
            make_feedback("a", "old"),
            make_feedback("b", "new"),
            make_feedback("c", "new"),
            make_feedback("d", "new", thumbs=-1),
        ],
        "raw_users": [user("u1")],
        "raw_workspaces": [workspace("w1")],
        "incoming_feedback": [delivered(1, 1, make_feedback("e", "new"))],
    }
    return write_data_dir(folder, **{**tables, **overrides})


def count_served_events(spark, folder) -> int:
    return sum(
        week.event_count
        for week in Store(spark, str(folder)).read("quality_weekly").collect()
    )


def test_blocked_or_interrupted_build_preserves_published_marts(
    spark, run, tmp_path, monkeypatch
):
    marts = tmp_path / "marts"
    assert run("build", "--data", data_dir(tmp_path / "good"), "--output", marts) == 0
    assert (
        spark.table("enrich_events").count() == count_served_events(spark, marts) == 3
    )

    invalid_data = data_dir(
        tmp_path / "broken", raw_events=[*EVENTS, event("stray", user_id="nobody")]
    )
    assert run("build", "--data", invalid_data, "--output", marts) == 1
    report = json.loads((marts / build.CHECK_REPORT_FILE).read_text())
    assert {check["check_name"] for check in report if check["status"] == "error"} == {
        "check_relationships"
    }
    assert count_served_events(spark, marts) == 3

    monkeypatch.setattr(Store, "publish", stop)
    with pytest.raises(KeyboardInterrupt):
        run(
            "build",
            "--data",
            data_dir(tmp_path / "more", raw_events=[*EVENTS, event("x")]),
            "--output",
            marts,
        )
    assert count_served_events(spark, marts) == 3


def test_checks_fail_on_errors_but_not_warnings(run, tmp_path, capsys):
    assert (
        run(
            "check",
            "--data",
            data_dir(tmp_path / "good"),
            "--list",
            "warn_negative_latency",
        )
        == 0
    )
    assert "slow" in capsys.readouterr().out
    assert (
        run("check", "--data", data_dir(tmp_path / "twice", raw_users=[user("u1")] * 2))
        == 1
    )


def test_validation_writes_rounded_metrics_only_for_valid_marts(spark, run, tmp_path):
    data = data_dir(tmp_path / "data")
    marts = tmp_path / "marts"
    receipt = tmp_path / "receipt.json"
    assert run("extracts", "--marts", marts, "--output", tmp_path / "extracts") == 2
    run("build", "--data", data, "--output", marts)
    assert run("validate", "--data", data, "--marts", marts, "--receipt", receipt) == 0
    entries = [
        entry
        for section in json.loads(receipt.read_text()).values()
        for entry in section
    ]
    metrics = {
        (entry["section"], entry["item"], entry["metric"]): entry["value"]
        for entry in entries
    }
    assert (
        metrics["product_window_comparison", "civile", "positive_rate_change_pp"]
        == -33.333
    )
    assert metrics["quality_trend", "2025-03-24", "positive_feedback_rate"] == 0.666667
    assert metrics["top_raw_risk_signals", "w1", "risk_score"] == 16.667
    assert run("reconcile", "--data", data, "--marts", marts) == 0
    assert run("reconcile", "--data", data, "--marts", marts, "--with-deliveries") == 1
    assert Store(spark, str(marts)).release_no == 1

    tampered_df = (
        Store(spark, str(marts))
        .read("module_weekly")
        .replace(7.0, 8.0, "p95_latency_ms")
    )
    publish_table(tampered_df, "module_weekly", str(marts))
    assert (
        run(
            "validate",
            "--data",
            data,
            "--marts",
            marts,
            "--receipt",
            tmp_path / "second.json",
        )
        == 1
    )
    assert not (tmp_path / "second.json").exists()


def test_drift_fails_on_changed_data_without_modifying_baseline(run, tmp_path):
    data = data_dir(tmp_path / "data")
    receipt = tmp_path / "profile.json"
    assert run("drift", "--data", data, "--receipt", receipt) == 2
    assert run("profile", "--data", data, "--receipt", receipt) == 0
    baseline = receipt.read_bytes()
    assert run("drift", "--data", data, "--receipt", receipt) == 0
    assert run("drift", "--data", data, "--receipt", receipt, "--with-deliveries") == 1
    assert receipt.read_bytes() == baseline


def test_audit_resumes_after_interruption_and_detects_drift_on_rerun(
    spark, run, tmp_path, monkeypatch
):
    data = data_dir(tmp_path / "data")
    audit_dir = tmp_path / "audit"
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Audit, "validate", stop)
        run("audit", "--data", data, "--output", audit_dir)
    with monkeypatch.context() as patch:
        patch.setattr(
            Audit, "build", lambda _: pytest.fail("the build had already passed")
        )
        report_df = Audit(spark, data, str(audit_dir)).run()
    assert [(row.status, row.finding_count) for row in report_df.collect()] == [
        ("passed", 2),
        ("passed", 1),
        ("passed", 0),
        ("passed", 0),
    ]
    for receipt in (audit_dir / "receipts").glob("*.json"):
        assert (
            receipt.read_bytes()
            == (audit_dir / "kept_receipts" / receipt.name).read_bytes()
        )

    changed_data = data_dir(
        tmp_path / "changed", raw_users=[user("u1", is_deleted=True)]
    )
    audit_args = (
        "audit",
        "--data",
        changed_data,
        "--output",
        audit_dir,
        "--stage",
        "check_receipts",
    )
    assert run(*audit_args, "--stage", "profile") == 1
    assert run(*audit_args, "--accept") == 0


def test_backfill_overwrites_only_requested_weeks(spark, run, tmp_path):
    backfill_args = ("--output", tmp_path / "history", "--week", "2025-03-24")
    assert (
        run(
            "backfill",
            "--data",
            data_dir(tmp_path / "first"),
            *backfill_args,
            "--week",
            "2025-03-17",
        )
        == 0
    )
    assert (
        run(
            "backfill",
            "--data",
            data_dir(tmp_path / "second", raw_events=[]),
            *backfill_args,
        )
        == 0
    )
    assert (
        run(
            "backfill",
            "--data",
            tmp_path / "first",
            *backfill_args,
            "--week",
            "2025-03-18",
        )
        == 2
    )
    history_df = read_risk_history(Store(spark, str(tmp_path / "history")))
    expected = [(date(2025, 3, 17), 1), (date(2025, 3, 24), 0)]
    assert_same_rows(
        history_df.select("anchor_week_start", "previous_event_count"), expected
    )


def test_cli_runs_saves_and_shows_queries(spark, run, tmp_path, capsys):
    data = data_dir(tmp_path / "data")
    output = tmp_path / "out"
    assert (
        run("query", "--name", "merge_feedback", "--data", data, "--output", output)
        == 0
    )
    assert (
        run("update", "--table", "stage_feedback", "--data", data, "--output", output)
        == 0
    )
    assert (
        run(
            "show",
            "--store",
            output,
            "--name",
            "stage_feedback",
            "--save",
            tmp_path / "copy",
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "copy")).count() == 5
    assert run("query") == 0 and "north_star: " in capsys.readouterr().out
    assert run("query", "--name", "south_star", "--data", data) == 2


def test_pipeline_from_csv_exports_to_extracts_and_ad_hoc_sql(spark, run, tmp_path):
    exports = {
        "raw_events.csv": "event_id,user_id,module_tag,response_latency_ms,created_at\ne1,u1,Civil,9000,2025-03-24",
        "raw_feedback.csv": "feedback_id,event_id,thumbs\nf1,e1,1.0\nf2,e1,down",
        "raw_users.csv": "user_id,workspace_id\nu1,w1",
    }
    (tmp_path / "csv").mkdir()
    for name, content in exports.items():
        (tmp_path / "csv" / name).write_text(content)
    assert run("load", "--files", tmp_path / "csv", "--output", tmp_path / "raw") == 0
    assert (
        run("build-from-files", "--files", tmp_path / "csv", "--output", tmp_path) == 0
    )
    assert (
        Store(spark, str(tmp_path / "raw")).read("rejected_feedback").first().problem
        == "unreadable thumbs"
    )

    (tmp_path / "csv" / "ratings.csv").write_text(exports["raw_feedback.csv"])
    assert (
        run("build-from-files", "--files", tmp_path / "csv", "--output", tmp_path) == 1
    )

    marts_args = ("--marts", tmp_path / "marts")
    statement = "select module_tag, event_count from module_weekly"
    assert run("extracts", *marts_args, "--output", tmp_path / "extracts") == 0
    assert (
        Store(spark, str(tmp_path / "extracts"))
        .read("north_star")
        .first()
        .quality_score
        == 80
    )
    assert (
        run("sql", *marts_args, "--statement", statement, "--save", tmp_path / "answer")
        == 0
    )
    assert_same_rows(spark.read.parquet(str(tmp_path / "answer")), [("civile", 1)])


def test_audit_handles_long_label_without_truncation(spark, tmp_path):
    label = "tag" * 20_000
    data = data_dir(
        tmp_path / "data",
        raw_feedback=[
            make_feedback("a", "old"),
            make_feedback("b", "new", reason_tag=label),
        ],
    )
    assert [
        row.status for row in queries.audit_run(spark, data, str(tmp_path)).collect()
    ] == ["passed"] * 4
    assert (
        f'"{label}"' in (tmp_path / "kept_receipts" / "source_profile.json").read_text()
    )


def test_free_text_does_not_leak_to_shared_folder_or_marts(
    spark, tmp_path, monkeypatch
):
    export = 'feedback_id,event_id,thumbs,free_text\nf,new,1,"made-up secret"'
    data = data_dir(
        tmp_path / "data",
        raw_feedback=[make_feedback("a", "old", free_text="made-up secret")],
        incoming_feedback=[
            delivered(1, 1, make_feedback("e", "new", free_text="made-up secret"))
        ],
        source_files=[
            {
                "file_id": 1,
                "source_name": "feedback",
                "file_name": "f.csv",
                "content": export,
            }
        ],
    )
    monkeypatch.setattr(
        "answergauge.scratch.shared_folder", lambda _: str(tmp_path / "shared")
    )
    incremental_module_weekly(spark, data, str(tmp_path / "mart"))
    queries.build_from_files(spark, data, str(tmp_path / "build"))
    assert folder_contains_text(tmp_path / "build" / "raw", "made-up secret") and any(
        (tmp_path / "shared").iterdir()
    )
    assert not any(
        folder_contains_text(tmp_path / folder, "made-up secret")
        for folder in ("shared", "mart", "build/marts")
    )


def test_validation_and_reconciliation_do_not_replace_published_release(
    spark, run, tmp_path
):
    marts = tmp_path / "marts"
    other_data = data_dir(tmp_path / "other", raw_events=EVENTS[:2])
    run("build", "--data", data_dir(tmp_path / "data"), "--output", marts)
    queries.validate_marts(spark, other_data, str(marts))
    queries.reconcile_marts(spark, other_data, str(marts))
    assert (
        Store(spark, str(marts)).release_no == 1
        and count_served_events(spark, marts) == 3
    )


def test_catalog_views_track_releases_and_config_allows_extra_countries(
    spark, run, tmp_path
):
    marts = tmp_path / "the marts"
    assert (
        run(
            "build",
            "--data",
            data_dir(tmp_path / "data"),
            "--output",
            marts,
            "--database",
            "quality",
        )
        == 0
    )
    french_data = data_dir(
        tmp_path / "french", raw_workspaces=[workspace("w1", country="FR")]
    )
    assert run("build", "--data", french_data, "--output", marts) == 1
    assert spark.newSession().table("quality.workspace_health").first().country == "IT"

    spark.conf.set("spark.answergauge.more_countries", "at, fr")
    try:
        assert run("build", "--data", french_data, "--output", marts) == 0
    finally:
        spark.conf.unset("spark.answergauge.more_countries")
    assert spark.newSession().table("quality.workspace_health").first().country == "FR"

    for country, expected in (("FR", [(1, "w1")]), ("IT", [])):
        run(
            "risk-queue",
            "--marts",
            marts,
            "--tier",
            "low",
            "--country",
            country,
            "--save",
            tmp_path / country,
        )
        assert_same_rows(
            spark.read.parquet(str(tmp_path / country)).select(
                "position", "workspace_id"
            ),
            expected,
        )


def test_check_validates_stored_incremental_mart(spark, run, tmp_path):
    data = data_dir(tmp_path / "data")
    mart = tmp_path / "mart"
    check_args = ("check", "--data", data, "--marts", mart, "--with-deliveries")
    assert (
        run("update", "--table", "quality_weekly", "--data", data, "--output", mart)
        == 0
    )
    assert run("expose", "--marts", mart, "--database", "live") == 0
    assert run(*check_args) == 0

    stored_df = spark.table("live.quality_weekly")
    publish_table(
        stored_df.withColumn("quality_score", stored_df.quality_score - 1),
        "quality_weekly",
        str(mart),
    )
    assert run(*check_args) == 1
