"""Comment retention policy: erase expired comments and comments from deleted users.

Only ``free_text`` changes. No rows are dropped or merged, so metrics are unaffected.
"""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from answergauge.frames import union_by_name
from answergauge.operators.skew import HotKeys, find_hot_keys, salted_lookup
from answergauge.scratch import materialize
from answergauge.session import run_in_parallel
from answergauge.sources.store import Store

FEEDBACK_TABLE = "raw_feedback"

log = logging.getLogger(__name__)


def store_feedback(raw: DataFrame, incoming: DataFrame, store: Store) -> None:
    """Publish all raw feedback, including duplicates and superseded versions, unless the table already exists."""
    if FEEDBACK_TABLE not in store:
        store.write(FEEDBACK_TABLE, union_by_name([incoming.drop("ingested_at"), raw]))
        store.publish()


def enforce_retention(store: Store, users: DataFrame, cutoff: datetime) -> list[str]:
    """Apply the retention policy to stored feedback and return directories that may still contain erased text.

    ``users`` holds each user's current record, and a naive ``cutoff`` is treated as UTC. The table is replaced in
    a single release, and only if a row changes, so the job is idempotent and safe to interrupt. Earlier versions
    written through this ``store`` instance are deleted. The caller must delete versions from other runs:
    erasure is complete when the returned list is empty.
    """
    feedback = store.read(FEEDBACK_TABLE)
    deleted_users, hot_keys = run_in_parallel(
        lambda: materialize(users.where("is_deleted").select("user_id").distinct()),
        lambda: find_hot_keys(feedback, ["user_id"]),
    )
    if "erasure_reason" not in feedback.columns or _needs_erasure(
        feedback, deleted_users, cutoff, hot_keys
    ):
        store.write(
            FEEDBACK_TABLE, erase_comments(feedback, deleted_users, cutoff, hot_keys)
        )
        store.publish()
    store.remove_own_versions(FEEDBACK_TABLE)
    remaining_paths = store.other_versions(FEEDBACK_TABLE)
    for path in remaining_paths:
        log.warning("erased comments may remain until this folder is removed: %s", path)
    return remaining_paths


def erase_comments(
    feedback: DataFrame,
    deleted_users: DataFrame,
    cutoff: datetime,
    hot_keys: HotKeys = (),
) -> DataFrame:
    """Return all rows with an ``erasure_reason`` column, nulling the comment wherever a reason applies.

    The reason is ``deleted_user`` for IDs in ``deleted_users`` (which must be distinct), otherwise ``expired`` if
    ``created_at`` is null or before ``cutoff``. If neither applies, any existing reason is preserved, since that
    text is already erased. Expired text is dropped at scan time, so it never reaches a shuffle.
    """
    if "erasure_reason" not in feedback.columns:
        feedback = feedback.withColumn("erasure_reason", F.expr("string(null)"))
    cutoff_utc = (
        cutoff.astimezone(UTC).replace(tzinfo=None) if cutoff.tzinfo else cutoff
    )
    redacted = _erase_free_text(
        feedback, "expired", f"(created_at >= timestamp_ntz'{cutoff_utc}') is not true"
    )
    deletion_flags = deleted_users.selectExpr("user_id", "true as _is_deleted")
    joined = salted_lookup(
        redacted,
        deletion_flags,
        "user_id",
        "struct(feedback_id, event_id, created_at)",
        hot_keys,
    )
    return _erase_free_text(joined, "deleted_user", "_is_deleted").select(
        feedback.columns
    )


def _erase_free_text(feedback: DataFrame, reason: str, condition: str) -> DataFrame:
    return feedback.withColumns(
        {
            "free_text": F.expr(f"if({condition}, null, free_text)"),
            "erasure_reason": F.expr(f"if({condition}, '{reason}', erasure_reason)"),
        }
    )


def _needs_erasure(
    feedback: DataFrame, deleted_users: DataFrame, cutoff: datetime, hot_keys: HotKeys
) -> bool:
    state_sql = "struct(free_text is null as is_erased, erasure_reason)"
    redacted = erase_comments(
        feedback.selectExpr("*", f"{state_sql} as _before"),
        deleted_users,
        cutoff,
        hot_keys,
    )
    return not redacted.where(f"not {state_sql} <=> _before").isEmpty()
