"""Strict parsing of CSV records into typed rows.

Spark's casts accept values the export format does not allow (``yes``, padding, ``2025-1-5``) and
drop UTC offsets, so each cell is validated against the pattern for its type before casting.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from answergauge.sources.csv_records import CELL, QUOTED_CELL

_WELL_QUOTED_RECORD = rf"^(?:,{CELL})*+\z"

# Accepted patterns for each data type.
_INTEGER = r"-?[0-9]+(\.0)?"
_BOOLEAN = "(?i)true|false"
_DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_HOURS_MINUTES = "([01][0-9]|2[0-3]):[0-5][0-9]"
_TIMESTAMP = rf"{_DATE}([T ]{_HOURS_MINUTES}:[0-5][0-9](\.[0-9]{{1,6}})?(Z|[+-]{_HOURS_MINUTES})?)?"


def parse_records(
    records: DataFrame, headers: DataFrame, columns: Mapping[str, str]
) -> DataFrame:
    """Parse records into the declared columns, adding ``file_name`` and any rejection reason as ``problem``.

    Cells are mapped to columns by exact name from each file's header. Missing columns and empty
    cells become null; whitespace is not trimmed.
    """
    names_sql = f"transform({_split_cells_sql('record')}, cell -> {_text('cell')})"
    layouts = headers.selectExpr("*", f"{names_sql} as names").selectExpr(
        "file_id",
        "file_name",
        "size(names) as width",
        *[
            f"int(array_position(names, '{name}')) - 1 as {name}_index"
            for name in columns
        ],
    )
    parsed = (
        records.join(layouts, "file_id")
        .selectExpr("*", f"{_split_cells_sql('record')} as cells")
        .selectExpr(
            "*",
            *[
                f"{_text(f'get(cells, {name}_index)')} as {name}_text"
                for name in columns
            ],
        )
        .selectExpr(
            "*",
            *[
                f"{_cast_cell_sql(f'{name}_text', dtype)} as {name}"
                for name, dtype in columns.items()
            ],
        )
    )
    cast_error_cases = " ".join(
        f"when {name}_text is not null and {name} is null then 'unreadable {name}'"
        for name, dtype in columns.items()
        if dtype != "string"
    )
    reject_reason = f"""case
        when contains(record, '"') and not ',' || record rlike r'{_WELL_QUOTED_RECORD}'
            then 'broken quoting'
        when size(cells) <> width then 'wrong number of cells'
        {cast_error_cases}
    end"""
    return parsed.selectExpr(
        *records.columns, "file_name", *columns, f"{reject_reason} as problem"
    )


def _split_cells_sql(record: str) -> str:
    """Build SQL to split a record into cells, keeping quotes. Most records have none and use a plain split."""
    quote_aware_split = (
        f"regexp_extract_all(',' || {record}, r',({QUOTED_CELL}|[^,]*+)')"
    )
    return f"""if(contains({record}, '"'), {quote_aware_split}, split({record}, ','))"""


def _text(cell: str) -> str:
    """Build SQL to unquote a cell, returning null if it is empty."""
    unquoted = f"""replace(substr({cell}, 2, length({cell}) - 2), '""', '"')"""
    return f"""case
        when {cell} in ('', '""') then null
        when startswith({cell}, '"') then {unquoted}
        else {cell}
    end"""


def _cast_cell_sql(text: str, dtype: str) -> str:
    """Build SQL to cast a cell's text to ``dtype``, returning null if it is invalid for that type."""
    if dtype == "string":
        return text
    integer_cast = f"try_cast(substring_index({text}, '.', 1) as {dtype})"
    pattern, cast_sql = {
        "int": (_INTEGER, integer_cast),
        "bigint": (_INTEGER, integer_cast),
        "boolean": (_BOOLEAN, f"try_cast({text} as boolean)"),
        "date": (_DATE, f"try_cast({text} as date)"),
        "timestamp_ntz": (_TIMESTAMP, _utc_timestamp_sql(text)),
    }[dtype]
    return rf"if({text} rlike r'^(?:{pattern})\z', {cast_sql}, null)"


def _utc_timestamp_sql(text: str) -> str:
    """Build SQL to convert a well-formed timestamp to UTC. Subtracting the offset avoids using the session time zone."""
    sign = f"substr({text}, -6, 1)"
    offset = f"""make_dt_interval(
        0,
        try_cast({sign} || substr({text}, -5, 2) as int),
        try_cast({sign} || substr({text}, -2) as int)
    )"""
    return f"""if(
        length({text}) > length('yyyy-mm-dd') and {sign} in ('+', '-'),
        try_cast(left({text}, length({text}) - 6) as timestamp_ntz) - {offset},
        try_cast(trim(trailing 'Z' from {text}) as timestamp_ntz)
    )"""
