"""Tests for reading CSV exports. Inline file contents are synthetic, and many are deliberately malformed."""

import csv
import io
import random
import re
from collections import Counter
from datetime import UTC, date, datetime

import pyarrow.parquet as pq
import pytest

from answergauge.jobs import queries
from answergauge.jobs.load import (
    summarize_file_loads,
    load_files,
    read_loaded_tables,
    read_rejected_records,
)
from answergauge.sources.csv_records import BYTE_ORDER_MARK, CsvFiles
from answergauge.sources.schemas import RAW_COLUMNS, SOURCES
from answergauge.sources.store import Store
from tests.support import (
    assert_same_rows,
    index_by_key,
    run_plain_sql,
    table,
    write_data_dir,
)

REJECTED = object()

# Synthetic cell values, many deliberately malformed, mapped to their expected parse results.
CELL_PARSING_CASES = {
    "response_tokens": {
        "12.0": 12,
        "-007": -7,
        '"5"': 5,
        "9223372036854775807": 2**63 - 1,
        '""': None,
        **dict.fromkeys(
            ["9223372036854775808", "12.5", "12.00", "+1", " 1", "1e3", "٣", '"1\n"'],
            REJECTED,
        ),
    },
    "is_cached": {
        "TRUE": True,
        "fAlSe": False,
        **dict.fromkeys(["t", "1", "yes", "true "], REJECTED),
    },
    "created_at": {
        "2025-03-09": datetime(2025, 3, 9),
        "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
        "2025-03-09T02:30:00.5Z": datetime(2025, 3, 9, 2, 30, 0, 500_000),
        "2025-03-03T00:10:00.000001+05:45": datetime(2025, 3, 2, 18, 25, 0, 1),
        "2024-02-29 23:50:00-00:30": datetime(2024, 3, 1, 0, 20),
        **dict.fromkeys(
            ["2025-02-29", "2025-3-9", "2025-03-09Z", "2025-03-09 02:30", "today"],
            REJECTED,
        ),
        **dict.fromkeys(
            ["2025-03-09 24:00:00", "2025-03-09 01:00:00.1234567"], REJECTED
        ),
    },
    "module_tag": {
        "null": "null",
        " ": " ",
        '"a,""b""\r\n\r\nc\\"': 'a,"b"\r\n\r\nc\\',
        '""""': '"',
    },
}


def load(
    spark, *files: tuple[str, str], lines_per_block: int = 3
) -> tuple[CsvFiles, Store]:
    rows = [
        {
            "file_id": file_id,
            "source_name": source,
            "file_name": f"{file_id}.csv",
            "content": content,
        }
        for file_id, (source, content) in enumerate(files)
    ]
    csv_files = CsvFiles.in_table(table(spark, "source_files", rows), lines_per_block)
    store = Store(spark)
    load_files(csv_files, store)
    return csv_files, store


def parse_cell(cell: str | None, data_type: str):
    if not cell or data_type == "string":
        return cell or None
    if data_type == "boolean":
        return bool(["false", "true"].index(cell.lower()))
    if data_type in ("int", "bigint"):
        if not re.fullmatch(r"-?[0-9]+(\.0)?", cell) or abs(float(cell)) >= 2 ** (
            31 if data_type == "int" else 63
        ):
            raise ValueError(cell)
        return int(cell.removesuffix(".0"))
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?)?", cell
    ):
        raise ValueError(cell)
    if data_type == "date":
        return date.fromisoformat(cell)
    timestamp = datetime.fromisoformat(cell)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


@pytest.fixture(scope="module")
def exports(medium_dir):
    """Return the source files with reference records and counts, parsed with Python's csv module."""
    files = pq.read_table(f"{medium_dir}/source_files.parquet").to_pylist()
    for file in files:
        text = io.StringIO(file["content"].removeprefix(BYTE_ORDER_MARK), newline="")
        header, *records = [record for record in csv.reader(text) if record] or [[]]
        file["loaded"] = []
        for record in records:
            try:
                cells = dict(zip(header, record, strict=True))
                columns = RAW_COLUMNS[file["source_name"]]
                file["loaded"].append(
                    {
                        name: parse_cell(cells.get(name), data_type)
                        for name, data_type in columns.items()
                    }
                )
            except ValueError:
                continue
        file["counts"] = (len(file["loaded"]), len(records) - len(file["loaded"]))
    return files


def get_loaded_records(exports, source):
    return [
        (file, row)
        for file in exports
        if file["source_name"] == source
        for row in file["loaded"]
    ]


def test_per_file_counts_match_reference_reader(spark, medium_dir, exports):
    expected = [
        (f["file_id"], f["source_name"], f["file_name"], *f["counts"]) for f in exports
    ]
    assert_same_rows(queries.load_sources(spark, medium_dir), expected)


@pytest.mark.parametrize(
    ("query", "source"),
    [
        (queries.load_event_files, "events"),
        (queries.load_feedback_files, "feedback"),
        (queries.load_user_files, "users"),
        (queries.load_workspace_files, "workspaces"),
    ],
)
def test_typed_rows_match_reference_reader(spark, medium_dir, exports, query, source):
    expected = [
        (file["file_id"], *row.values())
        for file, row in get_loaded_records(exports, source)
    ]
    assert_same_rows(query(spark, medium_dir), expected)


def test_each_rejected_record_is_listed_once(spark, medium_dir, exports):
    rejected = index_by_key(
        queries.rejected_records(spark, medium_dir), "file_id", "line_number"
    )
    assert Counter(file_id for file_id, _ in rejected) == Counter(
        {f["file_id"]: f["counts"][1] for f in exports}
    )


def test_build_from_files_matches_build_from_parsed_rows(
    spark, medium_dir, exports, tmp_path
):
    raw = {
        f"raw_{source}": [row for _, row in get_loaded_records(exports, source)]
        for source in SOURCES
    }
    data_dir = write_data_dir(tmp_path, **raw)
    (outcome,) = run_plain_sql("check_outcome", data_dir)
    expected = [
        (*week.values(), outcome["run_status"])
        for week in run_plain_sql("quality_weekly", data_dir)
    ]
    assert_same_rows(queries.build_from_files(spark, medium_dir), expected)


def test_duplicate_workspace_file_causes_join_fanout_and_blocks_build(spark, tmp_path):
    contents = [
        (
            "events",
            "event_id,user_id,workspace_id,created_at\ne1,u1,w1,2025-03-24T00:30:00+01:00",
        ),
        ("users", "user_id,workspace_id\nu1,w1"),
        *[("workspaces", "workspace_id\nw1")] * 3,
    ]
    files = [
        {
            "file_id": file_id,
            "source_name": source,
            "file_name": source,
            "content": content,
        }
        for file_id, (source, content) in enumerate(contents)
    ]
    weekly_df = queries.build_from_files(
        spark, write_data_dir(tmp_path, source_files=files)
    )
    assert_same_rows(
        weekly_df.select("week_start", "event_count", "run_status"),
        [(date(2025, 3, 17), 3, "blocked")],
    )


def test_parses_valid_cell_formats_and_rejects_others(spark):
    files = [
        (
            "events",
            f"{column},event_id\n"
            + "".join(f"{cell},{column}{i}\n" for i, cell in enumerate(cells)),
        )
        for column, cells in CELL_PARSING_CASES.items()
    ]
    loaded = {
        row.event_id: row for row in load(spark, *files)[1].read("raw_events").collect()
    }
    for column, cells in CELL_PARSING_CASES.items():
        rows = [loaded.get(f"{column}{i}") for i in range(len(cells))]
        assert {
            cell: row[column] if row else REJECTED for cell, row in zip(cells, rows)
        } == cells


def test_accepts_varying_layouts_and_rejects_malformed_records_with_location(spark):
    csv_files, store = load(
        spark,
        (
            "users",
            f'{BYTE_ORDER_MARK}\r\n"odd\r\nname","role","user_id"\r\n\r\nx,partner,u1\r\n\r\n',
        ),
        ("users", 'user_id,role\nu2\nu3,a,b\nu4,"never closed\nu5,trainee'),
        ("users", "user_id,role\n"),
        ("users", ""),
        ("invoices", "user_id\nu6"),
    )
    assert_same_rows(
        read_loaded_tables(store)["users"].select("user_id", "role"),
        [("u1", "partner"), ("u5", "trainee")],
    )
    assert_same_rows(
        read_rejected_records(store).select(
            "file_name", "line_number", "problem", "record"
        ),
        [
            ("1.csv", 2, "wrong number of cells", "u2"),
            ("1.csv", 3, "wrong number of cells", "u3,a,b"),
            ("1.csv", 4, "broken quoting", 'u4,"never closed'),
        ],
    )
    summary_df = summarize_file_loads(csv_files.listing, store).drop(
        "source_name", "file_name"
    )
    assert_same_rows(
        summary_df, [(0, 1, 0), (1, 1, 3), (2, 0, 0), (3, 0, 0), (4, 0, 0)]
    )


def test_unescaped_quotes_invalidate_only_their_own_records(spark):
    _, store = load(
        spark,
        ("users", 'user_id,role\nu1,5" disk\nu2,"two\nlines"\nu3,plain\nu4,3" disk\n'),
    )
    assert_same_rows(
        read_loaded_tables(store)["users"].select("user_id", "role"),
        [("u2", "two\nlines"), ("u3", "plain")],
    )


def test_unclosed_quote_does_not_consume_records_before_next_quoted_field(spark):
    unquoted_records = "".join(f"u{i},associate\n" for i in range(5_000))
    content = f'user_id,role\nbad,"never closed\n{unquoted_records}long,"two\nlines"\nlast,partner\n'
    csv_files, store = load(spark, ("users", content), lines_per_block=700)
    assert_same_rows(
        summarize_file_loads(csv_files.listing, store).select(
            "loaded_count", "rejected_count"
        ),
        [(5_002, 1)],
    )


def test_malformed_files_split_identically_for_any_block_size_without_losing_lines(
    spark,
):
    rng = random.Random(8)
    contents = ["h\n" + "".join(rng.choices('a,""\n\n', k=80)) for _ in range(60)]
    files = [
        {"file_id": file_id, "source_name": "", "file_name": "", "content": text}
        for file_id, text in enumerate(contents)
    ]
    record_dfs = [
        CsvFiles.in_table(table(spark, "source_files", files), size).records(
            Store(spark)
        )
        for size in (1, 4, 999)
    ]
    records = sorted(record_dfs[0].collect())
    assert all(sorted(df.collect()) == records for df in record_dfs[1:])
    assert (
        "\n".join(row.record for row in records).split() == "\n".join(contents).split()
    )


def test_every_csv_file_in_folder_is_loaded_or_reported_as_skipped(
    spark, tmp_path, caplog
):
    readable = ("2025/events.csv", "Events.csv", "events/a.csv")
    for name in (*readable, "events/_b.csv", ".old/events.csv", "x.csv", "_SUCCESS"):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text("event_id\ne1\n")
    csv_files = CsvFiles.in_folder(spark, str(tmp_path))
    store = Store(spark)
    load_files(csv_files, store)
    skipped = {
        "events/_b.csv": "hidden name",
        ".old/events.csv": "hidden name",
        "x.csv": "no source in its path",
    }
    assert (
        dict(store.read("skipped_files").collect()) == skipped
        and "3 files were not loaded" in caplog.text
    )
    loaded = dict(
        summarize_file_loads(csv_files.listing, store)
        .select("file_name", "loaded_count")
        .collect()
    )
    assert loaded == dict.fromkeys(readable, 1) | dict.fromkeys(skipped, 0)


def test_folder_round_trips_when_files_are_split_into_many_blocks(
    spark, configure, tmp_path
):
    # Synthetic comments full of CSV special characters and multibyte Unicode, plus one very long comment.
    rng = random.Random(4)
    comments = [
        "".join(rng.choices('ab ,"\n\r\\é🙂', k=rng.randrange(1, 40)))
        for _ in range(400)
    ]
    comments.append('line "quoted"\n' * 3_000)
    rows = [(f"f{i}", comment) for i, comment in enumerate(comments)]
    folder = tmp_path / "exports 100%"
    (folder / "feedback").mkdir(parents=True)
    with open(
        folder / "feedback" / "a+b c.csv", "w", encoding="utf-8-sig", newline=""
    ) as file:
        csv.writer(file).writerows([("feedback_id", "free_text"), *rows])
    (folder / "raw_users.csv").write_text("user_id\nu1\n")
    (folder / "events.csv").touch()

    configure({"spark.sql.files.maxPartitionBytes": 1_500})
    csv_files = CsvFiles.in_folder(spark, str(folder))
    store = Store(spark)
    assert csv_files.lines.select("block").distinct().count() > 30
    for _ in range(2):
        load_files(csv_files, store)
    assert_same_rows(
        read_loaded_tables(store)["feedback"].select("feedback_id", "free_text"), rows
    )
    assert_same_rows(
        summarize_file_loads(csv_files.listing, store).drop("file_id"),
        [
            ("feedback", "feedback/a+b c.csv", 401, 0),
            ("users", "raw_users.csv", 1, 0),
            ("events", "events.csv", 0, 0),
        ],
    )
