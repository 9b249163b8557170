"""Schemas for the four sources. All columns are nullable and timestamps are in UTC."""

from collections.abc import Mapping

# The first column of each source is its key.
RAW_COLUMNS = {
    "events": {
        "event_id": "string",
        "user_id": "string",
        "workspace_id": "string",
        "module_tag": "string",
        "response_latency_ms": "bigint",
        "response_tokens": "bigint",
        "retrieved_chunks": "bigint",
        "is_cached": "boolean",
        "created_at": "timestamp_ntz",
    },
    "feedback": {
        "feedback_id": "string",
        "event_id": "string",
        "user_id": "string",
        "thumbs": "int",
        "reason_tag": "string",
        "free_text": "string",
        "created_at": "timestamp_ntz",
    },
    "users": {
        "user_id": "string",
        "workspace_id": "string",
        "role": "string",
        "created_at": "timestamp_ntz",
        "is_deleted": "boolean",
    },
    "workspaces": {
        "workspace_id": "string",
        "country": "string",
        "plan": "string",
        "firm_size_bucket": "string",
        "signup_date": "date",
    },
}
SOURCES = tuple(RAW_COLUMNS)
SOURCE_KEYS = {source: next(iter(columns)) for source, columns in RAW_COLUMNS.items()}

# Ingestion metadata that precedes the source columns in records arriving after the snapshot.
DELIVERY_COLUMNS = {"delivery_id": "bigint", "ingested_at": "timestamp_ntz"}

TABLE_COLUMNS = {
    **{f"raw_{source}": columns for source, columns in RAW_COLUMNS.items()},
    **{
        f"incoming_{source}": DELIVERY_COLUMNS | columns
        for source, columns in RAW_COLUMNS.items()
    },
    "source_files": {
        "file_id": "bigint",
        "source_name": "string",
        "file_name": "string",
        "content": "string",
    },
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format the columns as a DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())
