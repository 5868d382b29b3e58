"""Date and time arithmetic with the source schema's semantics.

Timestamps are wall-clock values without a zone (``timestamp_ntz``), so no
session time zone can change a result.  Date differences count unit
boundaries crossed, not whole elapsed units.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, functions as F, types as T

# Text forms a start date may take in the employee extract.
START_DATE_FORMATS = ("yyyy-M-d", "yyyyMMdd")

TimeLike = str | dt.datetime | dt.date


def to_datetime(value: TimeLike) -> dt.datetime:
    """Parse a parameter given as text, date or datetime."""
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value).strip())


def ts_lit(value: TimeLike) -> Column:
    """A ``timestamp_ntz`` literal; built from text so no zone is applied."""
    return F.lit(to_datetime(value).isoformat(sep=" ")).cast(T.TimestampNTZType())


def date_lit(value: TimeLike) -> Column:
    return F.lit(to_datetime(value).date().isoformat()).cast(T.DateType())


def one_year_before(value: TimeLike) -> dt.datetime:
    """Same clock time one calendar year earlier; 29 February maps to 28 February."""
    t = to_datetime(value)
    try:
        return t.replace(year=t.year - 1)
    except ValueError:
        return t.replace(year=t.year - 1, day=28)


def wall_clock_micros(col: str | Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a ``timestamp_ntz`` wall-clock value,
    built from its date and time fields so that no time zone (and no daylight
    saving shift) can enter."""
    c = F.col(col) if isinstance(col, str) else col
    days = F.datediff(F.to_date(c), F.lit("1970-01-01").cast(T.DateType())).cast(T.LongType())
    whole = days * 86400 + F.hour(c).cast(T.LongType()) * 3600 + F.minute(c).cast(T.LongType()) * 60
    return whole * 1_000_000 + (F.date_part(F.lit("SECOND"), c) * 1_000_000).cast(T.LongType())


def wall_clock_units(col: str | Column, unit_seconds: int) -> Column:
    """Whole ``unit_seconds`` units from 1970-01-01 00:00, rounded down."""
    return F.floor(wall_clock_micros(col) / (unit_seconds * 1_000_000)).cast(T.LongType())


def minute_boundaries(start: str | Column, end: str | Column) -> Column:
    """Minute boundaries crossed from ``start`` to ``end``: both truncated to the
    minute, then subtracted.  10:00:59 to 10:01:00 is 1; negative when ``end``
    is earlier.  Wall-clock arithmetic: no time zone applies."""
    return (wall_clock_units(end, 60) - wall_clock_units(start, 60)).cast(T.LongType())


def whole_minutes_between(start: str | Column, end: str | Column) -> Column:
    """Elapsed whole minutes from ``start`` to ``end``, rounded down."""
    return F.floor((wall_clock_micros(end) - wall_clock_micros(start)) / 60_000_000) \
        .cast(T.LongType())


def month_boundaries(start: str | Column, end: str | Column) -> Column:
    """Month boundaries crossed from ``start`` to ``end``, whatever the days:
    31 January to 1 February is 1."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return ((F.year(e) - F.year(s)) * 12 + F.month(e) - F.month(s)).cast(T.IntegerType())


def month_start(col: str | Column) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    c = F.col(col) if isinstance(col, str) else col
    return F.make_date(F.year(c), F.month(c), F.lit(1))


def parse_text_date(col: str | Column, what: str = "date") -> Column:
    """Read text in form yyyy-M-d, yyyy-MM-dd or yyyyMMdd as a date; any other
    non-null text fails the job."""
    c = F.col(col) if isinstance(col, str) else col
    parsed = F.coalesce(*[F.try_to_date(c, fmt) for fmt in START_DATE_FORMATS])
    return (F.when(c.isNull(), F.lit(None).cast(T.DateType()))
            .when(parsed.isNotNull(), parsed)
            .otherwise(F.raise_error(F.concat(F.lit(f"unreadable {what}: "), c))
                       .cast(T.DateType())))
