"""Date and time expressions for UTC timestamps stored as ``TIMESTAMP_NTZ``.

``date_trunc``, ``date_format`` and ``timestamp_diff`` convert their input to the session time
zone, which shifts timestamps in a daylight-saving gap. These helpers are independent of that zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def week_start(date_col: str) -> Column:
    """Return the Monday on or before a date."""
    return F.trunc(date_col, "week")


def hour_start(ts_col: str) -> Column:
    """Truncate a timestamp to the hour."""
    return F.expr(
        f"make_timestamp_ntz(year({ts_col}), month({ts_col}), day({ts_col}), hour({ts_col}), 0, 0)"
    )


def microseconds_between(start: str, end: str) -> Column:
    """Return ``end`` minus ``start`` in whole microseconds."""
    return F.expr(f"cast(cast({end} - {start} as decimal(18, 6)) * 1000000 as bigint)")


def iso_utc(ts_col: str) -> Column:
    """Format a timestamp as ISO 8601 with microseconds and a +00:00 offset, preserving nulls."""
    fraction = f"lpad(cast(cast(extract(second from {ts_col}) % 1 * 1000000 as int) as string), 6, '0')"
    whole_seconds = (
        f"replace(substring_index(cast({ts_col} as string), '.', 1), ' ', 'T')"
    )
    return F.expr(f"concat({whole_seconds}, '.', {fraction}, '+00:00')")
