"""Helpers for building small inputs and comparing results. All people, firms and comments in the tests are fictional."""

import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from answergauge.frames import create_small_dataframe
from answergauge.plain_sql import SqlLibrary
from answergauge.sources.schemas import SOURCES, TABLE_COLUMNS, to_ddl

RowsLike = DataFrame | Iterable[Sequence]

MONDAY = datetime(2025, 3, 24)

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def days_after_monday(days: float) -> datetime:
    """Return the timestamp ``days`` days after the start of ``MONDAY``."""
    return MONDAY + timedelta(days=days)


def event(event_id, **values) -> dict:
    defaults = {
        "user_id": "u1",
        "workspace_id": "w1",
        "module_tag": "civile",
        "response_latency_ms": 1000,
        "response_tokens": 300,
        "retrieved_chunks": 5,
        "is_cached": False,
        "created_at": MONDAY,
    }
    return {"event_id": event_id, **defaults, **values}


def make_feedback(feedback_id, event_id, **values) -> dict:
    defaults = {
        "user_id": "u1",
        "thumbs": 1,
        "reason_tag": None,
        "free_text": None,
        "created_at": MONDAY,
    }
    return {"feedback_id": feedback_id, "event_id": event_id, **defaults, **values}


def user(user_id, **values) -> dict:
    defaults = {
        "workspace_id": "w1",
        "role": "associate",
        "created_at": days_after_monday(-400),
        "is_deleted": False,
    }
    return {"user_id": user_id, **defaults, **values}


def workspace(workspace_id, **values) -> dict:
    defaults = {
        "country": "IT",
        "plan": "pro",
        "firm_size_bucket": "1-5",
        "signup_date": date(2024, 1, 1),
    }
    return {"workspace_id": workspace_id, **defaults, **values}


def delivered(delivery_id: int, days: float, record: dict) -> dict:
    return {
        "delivery_id": delivery_id,
        "ingested_at": days_after_monday(days),
        **record,
    }


def table(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame from rows using the schema of the named input table."""
    columns = TABLE_COLUMNS[name]
    return create_small_dataframe(
        spark, [[row[column] for column in columns] for row in rows], to_ddl(columns)
    )


def make_raw_tables(
    spark: SparkSession, **rows_by_source: Sequence[Mapping]
) -> dict[str, DataFrame]:
    """Build the four raw tables. Defaults to one user in one workspace, with no events or feedback."""
    rows_by_source = {
        "users": [user("u1")],
        "workspaces": [workspace("w1")],
        **rows_by_source,
    }
    return {
        source: table(spark, f"raw_{source}", rows_by_source.get(source, []))
        for source in SOURCES
    }


def write_table(path: Path, name: str, rows: Sequence[Mapping]) -> None:
    """Write rows to a Parquet file using the schema of the named input table."""
    schema = pa.schema(
        [(column, ARROW_TYPES[dtype]) for column, dtype in TABLE_COLUMNS[name].items()]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_data_dir(data_dir: Path, **rows_by_table: Sequence[Mapping]) -> str:
    """Write all input tables to a directory and return its path. Omitted tables are written empty."""
    for name in TABLE_COLUMNS:
        write_table(data_dir / f"{name}.parquet", name, rows_by_table.get(name, []))
    return str(data_dir)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the input tables registered as views."""
    connection = duckdb.connect()
    for name in TABLE_COLUMNS:
        path = Path(data_dir, f"{name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def run_plain_sql(name: str, data_dir: str) -> list[dict]:
    """Run the named plain SQL statement in DuckDB and return its rows as dicts."""
    cursor = connect_duckdb(data_dir).execute(SqlLibrary().statement(name))
    columns = [column[0] for column in cursor.description]
    return [dict(zip(columns, row)) for row in cursor.fetchall()]


def assert_matches_sql(df: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same columns and rows as the result of a DuckDB statement."""
    cursor = connect_duckdb(data_dir).execute(statement)
    assert df.columns == [column[0] for column in cursor.description]
    assert_same_rows(df, cursor.fetchall())


def assert_same_rows(actual: RowsLike, expected: RowsLike) -> None:
    """Assert that both inputs contain the same rows, ignoring order. Floats are compared with a small tolerance."""
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    for got, wanted in zip(actual_rows, expected_rows):
        assert len(got) == len(wanted) and all(
            map(_is_close, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual_rows) == len(expected_rows)


def index_by_key(df: DataFrame, *key: str) -> dict:
    """Collect rows into a dict indexed by the key columns, asserting that keys are unique."""
    rows = df.collect()
    rows_by_key = {
        (row[key[0]] if len(key) == 1 else tuple(row[k] for k in key)): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def folder_contains_text(folder: Path, text: str) -> bool:
    """Return whether any file under the folder contains the text."""
    files = [path for path in folder.rglob("*") if path.is_file()]
    contents = (
        (
            pq.ParquetFile(f).read().to_pylist()
            if f.suffix == ".parquet"
            else f.read_bytes()
        )
        for f in files
    )
    return any(text in str(content) for content in contents)


def stop(*_):
    """Simulate a job interruption when patched in place of a step."""
    raise KeyboardInterrupt


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _sorted_rows(rows: RowsLike) -> list[tuple]:
    def sort_key(row: tuple):
        exact_values = [
            repr(None if isinstance(value, float) else value) for value in row
        ]
        return exact_values, [
            float(f"{value:.7g}") for value in row if isinstance(value, float)
        ]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-10)
    return type(got) is type(wanted) and got == wanted
