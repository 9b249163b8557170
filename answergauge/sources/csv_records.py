"""Split CSV exports (RFC 4180) into records, in parallel within each file.

Quoted comments can span lines, and in multiline mode Spark's CSV reader uses one task per file. It
also maps columns by position, while column order varies between these exports. This module instead
reads each file once as blocks of lines, and derives each block's parsing context from one-row
summaries of the other blocks in the file.

The ``mark`` column holds a line's quote transition, or null if the line could be in the middle of a
record. A multiline record runs from a line that opens a quoted cell to the next transition, provided
that one closes it. Otherwise only the opening line is rejected, and later lines are parsed normally.
"""

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from answergauge.frames import union_by_name
from answergauge.scratch import new_scratch_path
from answergauge.sources import files
from answergauge.sources.schemas import SOURCES
from answergauge.sources.store import Store

LINES_PER_BLOCK = 200_000
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# The source is a case-insensitive file or directory name prefix, e.g. 2025/events/march.csv or raw_events_2025.csv.
SOURCE_PATH_PATTERN = rf"(?:^|/)(?:raw_)?({'|'.join(SOURCES)})(?![a-z])"
# Spark ignores files and directories that match this pattern.
_HIDDEN_PATH = r"(?:^|/)[._]|\._COPYING_$"
_CSV_NAME = r"(?i)\.csv(\.(gz|bz2|zst|deflate))?$"

# Patterns for a cell and for the first, middle and last lines of a multiline record.
_INSIDE_QUOTES = '(?:[^"]++|"")*+'
QUOTED_CELL = f'"{_INSIDE_QUOTES}"'
CELL = f'(?:{QUOTED_CELL}|[^,"]*+)'
_UNCLOSED_QUOTE = f'(?:{CELL},)*+"{_INSIDE_QUOTES}'
_OPENS_QUOTE = rf"^{_UNCLOSED_QUOTE}\z"
_CONTINUES_QUOTE = rf'^{_INSIDE_QUOTES}(?:",{_UNCLOSED_QUOTE})?\z'
_CLOSES_QUOTE = rf'^{_INSIDE_QUOTES}"(?:,{CELL})*+\r?\z'

_QUOTE_TRANSITION = f"""case
    when not contains(line, '"') or line rlike r'{_CONTINUES_QUOTE}' then null
    when line rlike r'{_OPENS_QUOTE}' then if(line rlike r'{_CLOSES_QUOTE}', 'either', 'opens')
    else if(line rlike r'{_CLOSES_QUOTE}', 'closes', 'neither')
end"""
_CLOSING_TRANSITIONS = "('closes', 'either')"

# An 'either' transition toggles the quote state. Any other transition sets it: 1 for open, 0 for closed.
_TOGGLE_QUOTE_STATE = "int(mark <=> 'either')"
_SET_QUOTE_STATE = "if(mark <> 'either', int(mark = 'opens'), null)"
_PRECEDING_ROWS_FRAME = "rows between unbounded preceding and 1 preceding"


@dataclass(frozen=True)
class CsvFiles:
    """A batch of CSV files to ingest.

    ``listing`` has ``file_id``, ``source_name`` and ``file_name``. ``lines`` has ``file_id``, ``line``,
    ``block`` (orders the splits of a file) and ``sequence`` (consecutive within a block).
    ``skipped`` has the ``file_name`` and reason (``problem``) for each file in a directory that cannot be loaded.
    """

    listing: DataFrame
    lines: DataFrame
    skipped: DataFrame | None = None

    @classmethod
    def in_folder(cls, spark: SparkSession, directory: str) -> "CsvFiles":
        """Read a directory recursively, ignoring hidden non-CSV files. ``file_id`` is a hash of the relative path."""
        text_df = spark.read.text(directory, lineSep="\n", recursiveFileLookup=True)
        root = files.url_path(spark, directory).rstrip("/") + "/"

        def to_relative_path(url: str) -> Column:
            return F.url_decode(
                F.replace(
                    F.substr(url, F.instr(url, root) + len(root)),
                    F.lit("+"),
                    F.lit("%2B"),
                )
            )

        lines = text_df.select(
            F.xxhash64(to_relative_path("_metadata.file_path")).alias("file_id"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("sequence"),
            F.col("value").alias("line"),
        )
        file_names = _list_files(spark, directory).select(
            to_relative_path("url").alias("file_name")
        )
        is_hidden = F.col("file_name").rlike(_HIDDEN_PATH)
        source = F.regexp_extract(F.lower("file_name"), SOURCE_PATH_PATTERN, 1)
        reason = F.when(is_hidden, "hidden name").when(
            source == "", "no source in its path"
        )
        listing = file_names.where(
            ~is_hidden | F.col("file_name").rlike(_CSV_NAME)
        ).select(
            F.xxhash64("file_name").alias("file_id"),
            F.when(reason.isNull(), source).alias("source_name"),
            "file_name",
        )
        return cls(
            listing,
            lines,
            listing.where("source_name is null").select(
                "file_name", reason.alias("problem")
            ),
        )

    @classmethod
    def in_table(
        cls, source_files: DataFrame, lines_per_block: int = LINES_PER_BLOCK
    ) -> "CsvFiles":
        """Read files from a table that stores each file's text in ``content``."""
        content_sql = (
            f"substr(content, if(startswith(content, '{BYTE_ORDER_MARK}'), 2, 1))"
        )
        lines = source_files.selectExpr(
            "file_id", rf"posexplode(split({content_sql}, '\n')) as (sequence, line)"
        )
        return cls(
            source_files.select("file_id", "source_name", "file_name"),
            lines.selectExpr("*", f"sequence div {lines_per_block} as block"),
        )

    def records(self, staging_store: Store) -> DataFrame:
        """Return one row per record with its file, starting ``line_number``, text and ``is_header`` flag.

        Empty lines between records are skipped. Raw lines, including free text, are written to ``staging_store``.
        """
        lines = staging_store.write(
            "lines", self.lines.selectExpr("*", f"{_QUOTE_TRANSITION} as mark")
        )
        enriched = lines.join(
            _compute_block_context(lines).join(self.listing, "file_id"),
            ["file_id", "block"],
        )
        enriched = enriched.selectExpr(
            "*", "sequence + shift as line_number", "line as record"
        )

        file_columns = [*self.listing.columns, "header_line"]
        with_spans = _with_multiline_spans(enriched.where("has_spans"))
        sorted_lines_sql = (
            "sort_array(collect_list(struct(sequence + shift, line))).line"
        )
        multiline_records = (
            with_spans.where("span is not null")
            .groupBy(*file_columns, F.col("span").alias("line_number"))
            .agg(F.expr(rf"array_join({sorted_lines_sql}, '\n') as record"))
        )
        parts = (
            enriched.where("not has_spans"),
            with_spans.where("span is null"),
            multiline_records,
        )
        records = union_by_name(
            part.select(*file_columns, "line_number", "record") for part in parts
        ).selectExpr(
            *self.listing.columns,
            "line_number",
            "line_number = header_line as is_header",
            r"if(endswith(record, '\r'), left(record, length(record) - 1), record) as record",
        )
        return records.where("record <> ''")


def _list_files(spark: SparkSession, directory: str) -> DataFrame:
    """Return the ``url`` of every file, streaming the listing through a scratch file."""
    path = f"{new_scratch_path(spark, 'listing')}/files.json"
    entries = (
        json.dumps({"url": url}) + "\n"
        for url in files.walk_url_paths(spark, directory)
    )
    files.write_text(spark, path, entries, replace=False)
    return spark.read.json(path, "url string")


def _with_quote_state(df: DataFrame, window: str, initial_state: str) -> DataFrame:
    """Add ``is_open``, which is 1 if a line or block starts inside a quoted cell.

    Each row first sets the quote state (``settles``, if not null), then toggles it ``flips`` times.
    """
    counted = df.selectExpr(
        "*",
        f"coalesce(sum(flips) over ({window} {_PRECEDING_ROWS_FRAME}), 0) as earlier_flips",
    )
    base_state = f"last(settles - earlier_flips) ignore nulls over ({window} {_PRECEDING_ROWS_FRAME})"
    return counted.selectExpr(
        "*", f"(coalesce({base_state}, {initial_state}) + earlier_flips) % 2 as is_open"
    )


def _compute_block_context(lines: DataFrame) -> DataFrame:
    """Compute each block's line offset, header line and surrounding quote state without shuffling line text."""
    summaries = lines.groupBy("file_id", "block").agg(
        F.expr("count(*) as n_lines"),
        F.expr("min(sequence) as first_sequence"),
        F.expr(r"min(sequence) filter (where line not in ('', '\r')) as first_filled"),
        F.expr("min_by(mark, sequence) filter (where mark is not null) as first_mark"),
        F.expr("max(sequence) filter (where mark is not null) as last_marked"),
        F.expr("any(mark in ('opens', 'either')) is true as may_open"),
        F.expr(
            f"max(struct(sequence, {_SET_QUOTE_STATE} as value)) filter (where mark <> 'either') as settled"
        ),
        F.expr("collect_list(sequence) filter (where mark = 'either') as flipping"),
    )
    window = "partition by file_id order by block"
    with_offsets = summaries.selectExpr(
        "*",
        "settled.value as settles",
        "size(filter(flipping, sequence -> sequence > coalesce(settled.sequence, -1))) as flips",
        f"coalesce(sum(n_lines) over ({window} {_PRECEDING_ROWS_FRAME}), 0) + 1 - first_sequence as shift",
    )
    return _with_quote_state(with_offsets.drop("flipping"), window, "0").selectExpr(
        "file_id",
        "block",
        "shift",
        "is_open as starts_open",
        "is_open = 1 or may_open as has_spans",
        f"min(first_filled + shift) over ({window}) as header_line",
        f"max(last_marked + shift) over ({window} {_PRECEDING_ROWS_FRAME}) as marked_before_block",
        f"lead(first_mark) ignore nulls over ({window}) as mark_after_block",
    )


def _with_multiline_spans(lines: DataFrame) -> DataFrame:
    """Add ``span``, the record's starting line number, to each line of a well-formed multiline record."""
    window = "partition by file_id, block order by sequence"
    next_transition = (
        f"coalesce(lead(mark) ignore nulls over ({window}), mark_after_block)"
    )
    start_line = f"coalesce(max(nvl2(mark, line_number, null)) over ({window} {_PRECEDING_ROWS_FRAME}), marked_before_block)"
    span_sql = f"""case
        when is_open = 1 and coalesce(mark, {next_transition}) in {_CLOSING_TRANSITIONS} then {start_line}
        when mark in ('opens', 'either') and {next_transition} in {_CLOSING_TRANSITIONS} then line_number
    end"""
    with_transitions = lines.selectExpr(
        "*", f"{_TOGGLE_QUOTE_STATE} as flips", f"{_SET_QUOTE_STATE} as settles"
    )
    return _with_quote_state(with_transitions, window, "starts_open").selectExpr(
        "*", f"{span_sql} as span"
    )
