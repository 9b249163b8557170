"""Helpers for normalizing labels and formatting SQL literals."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from answergauge.definitions import PADDING


def trim_padding(column: str) -> Column:
    """Trim leading and trailing spaces and no-break spaces."""
    return F.btrim(column, F.lit(PADDING))


def normalize_label(column: str, synonyms: Mapping[str, str] | None = None) -> Column:
    """Trim and lowercase a label, then map synonyms to canonical values. Unknown labels pass through."""
    label = normalized = F.lower(trim_padding(column))
    for synonym, canonical in (synonyms or {}).items():
        normalized = F.when(label == synonym, canonical).otherwise(normalized)
    return normalized


def null_if_empty(column: Column) -> Column:
    """Replace empty strings with null."""
    return F.nullif(column, F.lit(""))


def sql_literal(value: str | int) -> str:
    """Format a value as a SQL literal, quoting and escaping strings."""
    return (
        str(value)
        if isinstance(value, int)
        else "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    )


def sql_list(values: Iterable[str | int]) -> str:
    """Format values as a parenthesized list for a SQL ``IN`` clause."""
    return f"({', '.join(map(sql_literal, values))})"
