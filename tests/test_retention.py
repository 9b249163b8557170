"""Tests for the free-text retention policy. All feedback comments are synthetic test data."""

from datetime import datetime, timedelta, timezone

import pytest

from answergauge.jobs import queries, retention
from answergauge.sources.store import Store
from tests.support import (
    assert_same_rows,
    delivered,
    folder_contains_text,
    make_feedback,
    stop,
    user,
    write_data_dir,
)

CUTOFF = datetime(2025, 2, 1)
JUST_BEFORE_CUTOFF = CUTOFF - timedelta(microseconds=1)

EXPECTED = [
    ("at_cutoff", " kept\n", None),
    ("old", None, "expired"),
    ("old", None, "expired"),
    ("undated", None, "expired"),
    ("wordless", None, "expired"),
    ("both", None, "deleted_user"),
    (None, None, "deleted_user"),
    ("restored", "kept", None),
    ("anonymous", "kept", None),
    ("other_case", "kept", None),
]


@pytest.fixture
def data(tmp_path):
    return write_data_dir(
        tmp_path / "data",
        raw_feedback=[
            make_feedback("at_cutoff", "e", free_text=" kept\n", created_at=CUTOFF),
            *[
                make_feedback(
                    "old", "e", free_text="doomed", created_at=JUST_BEFORE_CUTOFF
                )
            ]
            * 2,
            make_feedback("undated", "e", free_text="doomed", created_at=None),
            make_feedback("wordless", "e", created_at=JUST_BEFORE_CUTOFF),
            make_feedback(
                "both",
                "e",
                user_id="gone",
                free_text="doomed",
                created_at=JUST_BEFORE_CUTOFF,
            ),
            make_feedback("restored", "e", user_id="back", free_text="kept"),
            make_feedback("anonymous", "e", user_id=None, free_text="kept"),
            make_feedback("other_case", "e", user_id="GONE", free_text="kept"),
        ],
        incoming_feedback=[
            delivered(
                7, 1, make_feedback(None, None, user_id="gone", free_text="doomed")
            )
        ],
        raw_users=[
            user("u1", is_deleted=None),
            user("gone"),
            user("back", is_deleted=True),
        ],
        incoming_users=[
            delivered(1, 1, user("gone", is_deleted=True)),
            delivered(2, 1, user("back")),
        ],
    )


def select_erasure_results(feedback_df):
    return feedback_df.select("feedback_id", "free_text", "erasure_reason")


def test_erasure_removes_text_from_all_job_files_and_is_idempotent(
    spark, run, data, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "answergauge.scratch.shared_folder", lambda _: str(tmp_path / "job" / "shared")
    )
    output_dir = str(tmp_path / "job" / "feedback")
    assert_same_rows(
        select_erasure_results(queries.apply_text_retention(spark, data, output_dir)),
        EXPECTED,
    )
    assert not folder_contains_text(
        tmp_path / "job", "doomed"
    ) and folder_contains_text(tmp_path / "data", "doomed")

    equivalent_cutoff = (CUTOFF + timedelta(hours=2)).replace(
        tzinfo=timezone(timedelta(hours=2))
    )
    for cutoff in (equivalent_cutoff.isoformat(), "2020-01-01"):
        assert (
            run(
                "erase-comments",
                "--store",
                output_dir,
                "--data",
                data,
                "--cutoff",
                cutoff,
            )
            == 0
        )
    assert Store(spark, output_dir).release_no == 2


def test_interrupted_job_resumes_and_reports_versions_from_other_runs(
    spark, run, data, tmp_path, monkeypatch, capsys
):
    output_dir = str(tmp_path / "feedback")
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(retention, "erase_comments", stop)
        queries.apply_text_retention(spark, data, output_dir)
    (unerased_dir,) = Store(spark, output_dir).folders(retention.FEEDBACK_TABLE)

    assert_same_rows(
        select_erasure_results(queries.apply_text_retention(spark, data, output_dir)),
        EXPECTED,
    )
    assert (
        run(
            "erase-comments",
            "--store",
            output_dir,
            "--data",
            data,
            "--cutoff",
            "2030-01-01",
        )
        == 1
    )
    assert unerased_dir in capsys.readouterr().out and spark.read.parquet(
        unerased_dir
    ).count() == len(EXPECTED)
    stored_df = Store(spark, output_dir).read(retention.FEEDBACK_TABLE)
    assert_same_rows(stored_df.select("free_text"), [(None,)] * len(EXPECTED))
