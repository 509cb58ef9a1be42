"""Time expressions on zone-less wall-clock order times.

Order times are local wall-clock values. Everything here stays in
``timestamp_ntz`` or in whole hours since 1970-01-01 so that neither the session
time zone nor daylight-saving changes can move a gap across the horizon edge.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column
from pyspark.sql import functions as F

HOURS_PER_DAY = 24
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000
EPOCH_DATE = "1970-01-01"


def order_time(date_col: str | Column = "order_date", hour_col: str | Column = "order_hour") -> Column:
    """Local order timestamp: the date at midnight plus the hour, as ``timestamp_ntz``."""
    date_c = F.col(date_col) if isinstance(date_col, str) else date_col
    hour_c = F.col(hour_col) if isinstance(hour_col, str) else hour_col
    return date_c.cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), hour_c)


def hour_index(date_col: str | Column = "order_date", hour_col: str | Column = "order_hour") -> Column:
    """Whole hours since 1970-01-01 00:00 of a date and hour, as a long.

    Differences of this index are the gaps in whole hours; it is cheaper to sort
    and subtract than timestamps and has no time zone.
    """
    date_c = F.col(date_col) if isinstance(date_col, str) else date_col
    hour_c = F.col(hour_col) if isinstance(hour_col, str) else hour_col
    days = F.datediff(date_c, F.lit(EPOCH_DATE).cast("date")).cast("long")
    return days * HOURS_PER_DAY + hour_c.cast("long")


def ntz_literal(value) -> Column:
    """A wall-clock value collected from a ``timestamp_ntz`` column, as a literal again.

    ``F.lit`` of a Python datetime makes a zoned timestamp; going through text
    keeps the wall clock whatever the session zone.
    """
    if isinstance(value, dt.datetime):
        return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
    return F.lit(value)


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a ``timestamp_ntz`` value.

    Built from the calendar fields, which for ``timestamp_ntz`` never consult
    the session zone (``timestamp_diff`` does, and skips a daylight-saving hour).
    """
    ts_c = F.col(ts) if isinstance(ts, str) else ts
    days = F.datediff(ts_c.cast("date"), F.lit(EPOCH_DATE).cast("date")).cast("long")
    seconds = F.date_part(F.lit("SECOND"), ts_c)
    return (
        days * F.lit(MICROS_PER_DAY)
        + F.hour(ts_c).cast("long") * F.lit(MICROS_PER_HOUR)
        + F.minute(ts_c).cast("long") * F.lit(60_000_000)
        + (seconds * F.lit(1_000_000)).cast("long")
    )


def hours_between(start: str | Column, end: str | Column) -> Column:
    """Whole hours from ``start`` to ``end``, rounded down (``timestamp_ntz`` inputs)."""
    micros = epoch_micros(end) - epoch_micros(start)
    return F.floor(micros / F.lit(MICROS_PER_HOUR)).cast("long")


def from_epoch_micros(micros: Column) -> Column:
    """The ``timestamp_ntz`` that lies ``micros`` microseconds after 1970-01-01 00:00."""
    days = F.floor(micros / F.lit(MICROS_PER_DAY)).cast("long")
    rest = micros - days * F.lit(MICROS_PER_DAY)
    return (
        F.date_add(F.lit(EPOCH_DATE).cast("date"), days.cast("int")).cast("timestamp_ntz")
        + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), rest.cast("decimal(20,0)") / F.lit(1_000_000))
    )


def add_hours(ts: str | Column, hours: str | Column) -> Column:
    """``ts`` plus a fractional number of hours, exact to the microsecond."""
    hours_c = F.col(hours) if isinstance(hours, str) else hours
    micros = F.round(hours_c * F.lit(float(MICROS_PER_HOUR))).cast("long")
    return from_epoch_micros(epoch_micros(ts) + micros)


def round_to_midnight(ts: str | Column) -> Column:
    """Round a ``timestamp_ntz`` to the nearest midnight; an exact noon goes to the even day.

    Integer arithmetic on microseconds keeps the half-to-even rule exact.
    """
    micros = epoch_micros(ts)
    day = F.floor(micros / F.lit(MICROS_PER_DAY)).cast("long")
    rest = micros - day * F.lit(MICROS_PER_DAY)
    twice = rest * 2
    rounded = (
        F.when(twice > MICROS_PER_DAY, day + 1)
        .when((twice == MICROS_PER_DAY) & (F.pmod(day, F.lit(2)) == 1), day + 1)
        .otherwise(day)
    )
    return F.date_add(F.lit(EPOCH_DATE).cast("date"), rounded.cast("int")).cast("timestamp_ntz")


def day_of_week(date_col: str | Column) -> Column:
    """Weekday with Monday 0 through Sunday 6."""
    date_c = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.weekday(date_c)


def calendar_columns(date_col: str | Column = "order_date") -> dict[str, Column]:
    """Day of month (1-31), weekday (Monday 0), month (1-12) and year of a date."""
    date_c = F.col(date_col) if isinstance(date_col, str) else date_col
    return {
        "day_of_month": F.dayofmonth(date_c),
        "day_of_week": F.weekday(date_c),
        "month": F.month(date_c),
        "year": F.year(date_c),
    }


# Period and offset of each cyclic part: hour 0-23 over 24, day of month
# 1-31 shifted to 0-30 over 30 (so the 31st meets the 1st), weekday 0-6 over 7,
# and month 1-12 shifted to 0-11 over 12.
CYCLIC_PARTS = {
    "hour": (24, 0),
    "day_of_month": (30, 1),
    "day_of_week": (7, 0),
    "month": (12, 1),
}


def cyclic_pair(value: Column, period: int, offset: int = 0) -> tuple[Column, Column]:
    """Sine and cosine of ``(value - offset) * 2*pi/period``."""
    angle = (value - F.lit(offset)).cast("double") * F.lit(2 * math.pi / period)
    return F.sin(angle), F.cos(angle)


def cyclic_columns(hour: Column, day_of_month: Column, day_of_week: Column, month: Column) -> dict[str, Column]:
    """The eight cyclic encodings, named ``<part>_sin`` and ``<part>_cos``."""
    parts = {"hour": hour, "day_of_month": day_of_month, "day_of_week": day_of_week, "month": month}
    out: dict[str, Column] = {}
    for name, value in parts.items():
        period, offset = CYCLIC_PARTS[name]
        sin_c, cos_c = cyclic_pair(value, period, offset)
        out[f"{name}_sin"] = sin_c
        out[f"{name}_cos"] = cos_c
    return out


def cyclic_encoding(value: Column, period: int, mode: str = "sin", offset: int = 0) -> Column:
    """One cyclic encoding; ``mode`` is ``'sin'`` or ``'cos'``."""
    sin_c, cos_c = cyclic_pair(value, period, offset)
    if mode == "sin":
        return sin_c
    if mode == "cos":
        return cos_c
    raise ValueError(f"unknown cyclic mode {mode!r}; use 'sin' or 'cos'")
