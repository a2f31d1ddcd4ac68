"""Helpers for epoch milliseconds and calendar dates, all independent of the session time zone."""

import heapq
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

from funnelmart.functions.values import isin_null_safe, any_of, as_column

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

_MAX_PUSHDOWN_RANGES = 8
_EPOCH = date(1970, 1, 1)
_DAY_SECONDS = DAY_MS // 1000
_FIRST_SECOND = (date.min - _EPOCH).days * _DAY_SECONDS
_LAST_SECOND = ((date.max - _EPOCH).days + 1) * _DAY_SECONDS - 1


def midnight_ms(day: date) -> int:
    """Return the start of a UTC day in epoch milliseconds."""
    return (day - _EPOCH).days * DAY_MS


@dataclass(frozen=True)
class Period:
    """An inclusive range of UTC dates."""

    first_day: date
    last_day: date

    def contains(self, day: Column | str) -> Column:
        """Return a predicate that matches dates within the range."""
        return as_column(day).between(self.first_day, self.last_day)

    def may_contain_ms(self, epoch_ms: Column | str) -> Column:
        """Return a coarse epoch-millisecond filter that covers the range and supports Parquet predicate pushdown."""
        return as_column(epoch_ms).between(
            midnight_ms(self.first_day) - 999, midnight_ms(self.last_day) + DAY_MS - 1
        )


def is_valid_epoch_ms(epoch_ms: Column | str) -> Column:
    """Check whether a timestamp falls in the years 1 to 9999. Other values are clock errors and have no date."""
    return as_column(epoch_ms).between(
        _FIRST_SECOND * 1000 - 999, _LAST_SECOND * 1000 + 999
    )


def _epoch_seconds(epoch_ms: Column | str) -> Column:
    """Convert epoch milliseconds to seconds, truncating toward zero. Out-of-range values become null."""
    return F.when(
        is_valid_epoch_ms(epoch_ms),
        F.call_function("div", as_column(epoch_ms), F.lit(1000)),
    )


def epoch_ms_to_timestamp(epoch_ms: Column | str) -> Column:
    """Convert epoch milliseconds to a UTC ``TIMESTAMP_NTZ`` with second precision."""
    return F.timestamp_add(
        "SECOND",
        _epoch_seconds(epoch_ms),
        F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"),
    )


def epoch_ms_to_date(epoch_ms: Column | str) -> Column:
    """Convert epoch milliseconds to a UTC date, consistent with ``epoch_ms_to_timestamp``."""
    return F.date_from_unix_date(
        F.floor(_epoch_seconds(epoch_ms) / _DAY_SECONDS).cast("int")
    )


def is_on_dates(epoch_ms: Column | str, dates: Collection[date | None]) -> Column:
    """Check whether a timestamp falls on one of ``dates``, where ``None`` matches null or invalid timestamps.

    The predicate includes a few millisecond ranges covering the dates to enable Parquet predicate pushdown.
    """
    sorted_dates = sorted(day for day in dates if day is not None)
    largest_gaps = sorted(
        heapq.nlargest(
            _MAX_PUSHDOWN_RANGES - 1,
            pairwise(sorted_dates),
            key=lambda gap: gap[1] - gap[0],
        )
    )
    bounds = [
        *sorted_dates[:1],
        *(day for gap in largest_gaps for day in gap),
        *sorted_dates[-1:],
    ]
    range_filters = [
        Period(first, last).may_contain_ms(epoch_ms)
        for first, last in zip(bounds[::2], bounds[1::2], strict=True)
    ]
    if None in dates:
        range_filters.append(
            as_column(epoch_ms).isNull() | ~is_valid_epoch_ms(epoch_ms)
        )
    return any_of(range_filters) & isin_null_safe(epoch_ms_to_date(epoch_ms), dates)


def time_bucket(epoch_ms: Column | str, width_ms: int) -> Column:
    """Return the index of the ``width_ms``-wide bucket containing a timestamp. Bucket 0 starts at the epoch."""
    epoch_ms = as_column(epoch_ms)
    return F.call_function("div", epoch_ms, F.lit(width_ms)) - (
        epoch_ms % width_ms < 0
    ).cast("long")


def date_to_time(day: Column | str) -> Column:
    """Cast a date to a midnight timestamp, aliased as the ``time`` column used in reports."""
    return as_column(day).cast("timestamp_ntz").alias("time")


def calendar_parts(day: Column | str) -> dict[str, Column]:
    """Return numeric calendar fields. The week is the ISO week, but the year is the calendar year."""
    parts = {
        "year": F.year(day),
        "quarter": F.quarter(day),
        "month": F.month(day),
        "week_of_year": F.weekofyear(day),
        "day_of_month": F.dayofmonth(day),
    }
    return {name: part.cast("smallint") for name, part in parts.items()}


def calendar_names(day: Column | str) -> dict[str, Column]:
    """Return the three-letter English month and weekday names."""
    return {"month_name": F.monthname(day), "day_name": F.dayname(day)}


def calendar_periods(day: Column | str, grains: tuple[str, ...]) -> Column:
    """Return an array of ``(grain, period_start)`` structs for the periods containing a date. Weeks start on Monday."""
    return F.array(
        *(
            F.struct(
                F.lit(grain).alias("grain"), F.trunc(day, grain).alias("period_start")
            )
            for grain in grains
        )
    )
