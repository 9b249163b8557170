"""The reporting window: eight Monday-start weeks, anchored on the latest event rather than the current date."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from answergauge.definitions import PERIOD_WEEKS, PREVIOUS_PERIOD, RECENT_PERIOD
from answergauge.plans.staging import event_dates

# Day offsets from the Monday of the anchor week to the start of each period and the end of the window.
PREVIOUS_START = -7 * (2 * PERIOD_WEEKS - 1)
RECENT_START = -7 * (PERIOD_WEEKS - 1)
RECENT_END = 6


@dataclass(frozen=True)
class ReportingWindow:
    """The week of ``anchor_date`` and the seven preceding weeks. Empty if there is no anchor date.

    Its expressions are constant-folded, so filters on them are pushed down to the scan.
    """

    anchor_date: date | None

    @classmethod
    def of(cls, events: DataFrame) -> "ReportingWindow":
        """Create a window anchored on the latest event date.

        Staging keeps the latest version of each event, so raw and staged events give the same
        anchor. Computing it reads one column and needs no deduplication.
        """
        return cls(events.selectExpr("date(max(created_at))").collect()[0][0])

    @property
    def anchor(self) -> str:
        """SQL expression for the anchor date."""
        return f"date'{self.anchor_date}'" if self.anchor_date else "cast(null as date)"

    def day(self, offset: int) -> str:
        """Return SQL for the date ``offset`` days after the Monday of the anchor week."""
        return f"date_add(trunc({self.anchor}, 'week'), {offset})"

    def since(self, events: DataFrame, offset: int = PREVIOUS_START) -> DataFrame:
        """Filter to events created on or after the date at ``offset``.

        Safe to apply before deduplication: if any version of an event passes the filter, so does
        the latest one. The same does not hold for an upper bound.
        """
        return events.where(f"created_at >= cast({self.day(offset)} as timestamp_ntz)")

    def is_recent(self, date_expr: str) -> str:
        """Return a SQL predicate for whether a date in the window falls in the recent period."""
        return f"{date_expr} >= {self.day(RECENT_START)}"

    def period(self, date_expr: str = "event_date") -> Column:
        """Return the ``period`` label for a date in the window."""
        return F.expr(
            f"if({self.is_recent(date_expr)}, '{RECENT_PERIOD}', '{PREVIOUS_PERIOD}') as period"
        )

    def week_columns(self) -> list[str]:
        """Return SQL for the calendar columns of a weekly row."""
        return [
            "week_start",
            "date_add(week_start, 6) as week_end",
            f"{self.anchor} as dataset_anchor_date",
            f"date_add(week_start, 6) <= {self.anchor} as is_calendar_complete_week",
        ]

    def bound_columns(self) -> list[str]:
        """Return SQL for the start and end dates of both periods."""
        return [
            f"{self.day(PREVIOUS_START)} as previous_period_start",
            f"{self.day(RECENT_START - 1)} as previous_period_end",
            f"{self.day(RECENT_START)} as recent_period_start",
            f"{self.day(RECENT_END)} as recent_period_end",
        ]

    def calendar_columns(self) -> list[str]:
        """Return SQL for the anchor columns and the bounds of both periods."""
        return [
            f"{self.anchor} as dataset_anchor_date",
            f"{self.day(0)} as anchor_week_start",
            f"{self.anchor} = {self.day(RECENT_END)} as anchor_is_calendar_week_end",
            *self.bound_columns(),
        ]


def reporting_periods(raw_events: DataFrame, window: ReportingWindow) -> DataFrame:
    """Return one row with the window's calendar columns and the event count for each period."""
    dates = event_dates(window.since(raw_events)).where(
        f"event_date <= {window.anchor}"
    )
    is_recent = window.is_recent("event_date")
    return dates.selectExpr(
        *window.calendar_columns(),
        f"count_if(not {is_recent}) as previous_platform_events",
        f"count_if({is_recent}) as recent_platform_events",
    )
