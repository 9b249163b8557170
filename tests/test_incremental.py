import random

import pytest
from pyspark.sql import functions as F

from answergauge.errors import ConfigurationError
from answergauge.frames import create_small_dataframe
from answergauge.incremental import keyed
from answergauge.incremental.batches import FUTURE_EVENTS, apply_deliveries
from answergauge.incremental.keyed import KeyedTable
from answergauge.incremental.tables import CurrentMart, EnrichedEvents, StagedSource
from answergauge.operators.dedup import keep_first
from answergauge.plain_sql import SqlLibrary
from answergauge.sources.store import Store
from answergauge.sources.tables import read_deliveries, read_snapshot
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    days_after_monday,
    delivered,
    event,
    make_feedback,
    make_raw_tables,
    table,
    user,
)


@pytest.mark.parametrize(
    ("folders", "share"),
    [(9, 0), (2, 1000), (1, 0)],
    ids=["appended", "combined", "folded"],
)
def test_keyed_table_upserts_match_dict_semantics(spark, monkeypatch, folders, share):
    monkeypatch.setattr(keyed, "MAX_CHANGE_FOLDERS", folders)
    monkeypatch.setattr(keyed, "FOLD_AT_SHARE", share)

    def make_versioned_df(mapping, version):
        rows = [(*entry, version) for entry in mapping.items()]
        return create_small_dataframe(
            spark, rows, "key string, week int, version int"
        ).coalesce(1)

    def get_latest_records(df):
        return keep_first(df, ["key"], [F.desc("version")])

    rng, expected = random.Random(5), {"a": 0, "": 0, None: 0}
    keyed_table = KeyedTable(
        Store(spark), "things", "key", get_latest_records, partition_by="week"
    )
    keyed_table.create(make_versioned_df(expected, 0))
    for version, week in enumerate((1, None, 3, 4), 1):
        changes = dict.fromkeys(rng.sample([*"abcde", "", None], 3), week)
        before_df, after_df = keyed_table.revise(make_versioned_df(changes, version))
        assert_same_rows(
            before_df.drop("version"),
            [(key, expected[key]) for key in {*changes, None} & expected.keys()],
        )
        expected |= changes
        assert_same_rows(
            after_df.drop("version"), [(key, expected[key]) for key in {*changes, None}]
        )
        assert_same_rows(keyed_table.read().drop("version"), expected.items())
    keyed_table.add(make_versioned_df({"a": 9}, -1))
    assert_same_rows(keyed_table.read().drop("version"), expected.items())
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_merge_resumes_after_interruption_and_ignores_replays(
    spark, messy_dir, tmp_path, monkeypatch
):
    raw = read_snapshot(spark, messy_dir)
    incoming = read_deliveries(spark, messy_dir)
    original_publish = Store.publish

    def interrupt_second_batch(store):
        if store.release_no == 2:
            raise KeyboardInterrupt
        original_publish(store)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Store, "publish", interrupt_second_batch)
        apply_deliveries(
            StagedSource(Store(spark, str(tmp_path)), "events"), raw, incoming
        )

    events = StagedSource(Store(spark, str(tmp_path)), "events")
    assert len(events.store.notes["applied_days"]) == 1
    for _ in range(2):
        merged_df = apply_deliveries(events, raw, incoming)
    assert events.store.release_no == 4
    assert_matches_sql(merged_df, SqlLibrary().statement("merge_events"), messy_dir)
    future_events_df = incoming["events"].where(
        "created_at > ingested_at + interval 1 day"
    )
    assert not future_events_df.isEmpty()
    assert_same_rows(events.store.read(FUTURE_EVENTS), future_events_df)
    events.apply({"events": incoming["events"].exceptAll(future_events_df)})
    assert_same_rows(events.read(), merged_df)


def test_day_with_new_deliveries_is_reprocessed_without_reverting_later_days(spark):
    deliveries = [
        delivered(1, 1, user("u1", role="first")),
        delivered(2, 2, user("u1", role=None)),
    ]
    users = StagedSource(Store(spark), "users")
    raw = make_raw_tables(spark)
    apply_deliveries(users, raw, {"users": table(spark, "incoming_users", deliveries)})
    deliveries.append(delivered(3, 1.5, user("u2", role="Late")))
    current_df = apply_deliveries(
        users, raw, {"users": table(spark, "incoming_users", deliveries)}
    )
    assert_same_rows(
        current_df.select("user_id", "user_role"), [("u1", None), ("u2", "late")]
    )


def test_resume_rejects_store_of_another_table(spark, tmp_path):
    empty_deliveries = {"users": table(spark, "incoming_users", [])}
    apply_deliveries(
        StagedSource(Store(spark, str(tmp_path)), "users"),
        make_raw_tables(spark),
        empty_deliveries,
    )
    with pytest.raises(ConfigurationError):
        StagedSource(Store(spark, str(tmp_path)), "events").resume()


def test_feedback_deduplication_breaks_ties_on_raw_reason_tag(spark):
    feedback = StagedSource(Store(spark), "feedback")
    feedback.start(
        make_raw_tables(spark, feedback=[make_feedback("f", "e", reason_tag=" Slow")])
    )
    feedback.apply(
        make_raw_tables(spark, feedback=[make_feedback("f", "e", reason_tag="other")])
    )
    assert_same_rows(feedback.read().select("reason_tag"), [("slow",)])


def test_enriched_events_reflect_feedback_event_and_user_updates(spark, tmp_path):
    enriched = EnrichedEvents(Store(spark, str(tmp_path)))
    snapshot = make_raw_tables(
        spark,
        events=[
            event("rated", user_id=None),
            event("moves", user_id=None),
            event("untouched"),
        ],
        feedback=[make_feedback("wanders", "rated"), make_feedback("early", "late")],
    )
    enriched.start(snapshot)
    enriched.apply(
        {
            "events": table(
                spark,
                "raw_events",
                [event("late"), event("moves", created_at=days_after_monday(7))],
            ),
            "feedback": table(
                spark,
                "raw_feedback",
                [make_feedback("wanders", "moves", created_at=days_after_monday(1))],
            ),
            "users": table(
                spark, "incoming_users", [delivered(1, 1, user("u1", role="partner"))]
            ),
        }
    )
    assert_same_rows(
        enriched.read().select(
            "event_id", "week_start", "valid_feedback_count", "user_role"
        ),
        [
            ("rated", days_after_monday(0).date(), 0, None),
            ("moves", days_after_monday(7).date(), 1, "partner"),
            ("late", days_after_monday(0).date(), 1, "partner"),
            ("untouched", days_after_monday(0).date(), 0, "partner"),
        ],
    )
    assert list(tmp_path.glob("enrich_events_*/*/week_start=2025-03-31"))
    assert not any(
        "free_text" in enriched.store.read(name).columns
        for name in enriched.store.names()
    )

    redelivered_df = table(
        spark, "incoming_users", [delivered(2, 2, user("u1", role=" Partner"))]
    )
    assert enriched.apply({**make_raw_tables(spark), "users": redelivered_df}).isEmpty()


def test_user_update_preserves_feedback_counts_for_null_and_duplicate_ids(spark):
    enriched = EnrichedEvents(Store(spark))
    events = [
        event(None),
        event("undated", created_at=None),
        event("twice"),
        event("twice"),
    ]
    feedback = [
        make_feedback(None, None),
        make_feedback("a", "undated"),
        make_feedback("b", "twice"),
    ]
    enriched.start(make_raw_tables(spark, events=events, feedback=feedback))
    enriched.apply(
        {
            "events": table(
                spark,
                "raw_events",
                [event("twice", created_at=days_after_monday(7))] * 2,
            ),
            "feedback": table(spark, "raw_feedback", [make_feedback("c", None)] * 2),
            "users": table(
                spark, "incoming_users", [delivered(1, 1, user("u1", role="partner"))]
            ),
        }
    )
    assert_same_rows(
        enriched.read().select(
            "event_id", "week_start", "valid_feedback_count", "user_role"
        ),
        [
            (None, days_after_monday(0).date(), 0, "partner"),
            ("undated", None, 1, "partner"),
            ("twice", days_after_monday(7).date(), 1, "partner"),
        ],
    )


def test_mart_starts_without_anchor_and_drops_empty_and_expired_groups(spark):
    mart = CurrentMart(Store(spark), "module_weekly")
    mart.start(
        make_raw_tables(
            spark,
            events=[event("undated", created_at=None)],
            feedback=[make_feedback("f", "revived")],
        )
    )
    mart.apply(
        make_raw_tables(
            spark,
            events=[
                event("expires", created_at=days_after_monday(-49)),
                event("moves", module_tag="penale"),
            ],
        )
    )
    mart.apply(
        make_raw_tables(
            spark,
            events=[
                event("moves", created_at=days_after_monday(7)),
                event("revived", created_at=days_after_monday(-49)),
            ],
        )
    )
    mart.apply(
        make_raw_tables(
            spark,
            events=[
                event(
                    "revived", created_at=days_after_monday(8), response_latency_ms=2000
                )
            ],
        )
    )
    metrics_df = mart.read().select(
        "week_start", "event_count", "valid_feedback_count", "p95_latency_ms"
    )
    assert_same_rows(metrics_df, [(days_after_monday(7).date(), 2, 1, 1950.0)])
