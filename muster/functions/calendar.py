"""Calendar columns.  Weeks are ISO weeks keyed by their Monday."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def week_monday(d: Column) -> Column:
    """Monday of the ISO week containing ``d``."""
    return F.trunc(d, "week")


def iso_dow(d: Column) -> Column:
    """ISO weekday, Monday = 1 ... Sunday = 7."""
    return F.weekday(d) + F.lit(1)


def iso_year(d: Column) -> Column:
    """ISO week-numbering year (2022-01-01 belongs to 2021)."""
    return F.extract(F.lit("YEAROFWEEK"), d).cast("int")


def day_name(d: Column) -> Column:
    """Full English weekday name."""
    return F.date_format(d, "EEEE")


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")


def quarter_start(d: Column) -> Column:
    return F.trunc(d, "quarter")


def year_start(d: Column) -> Column:
    return F.trunc(d, "year")


def with_calendar(df: DataFrame, col: str = "date") -> DataFrame:
    """Add the master's calendar columns for date column ``col``."""
    d = F.col(col)
    return df.withColumns({
        "month_name": F.date_format(d, "MMMM"),
        "day_of_week": day_name(d),
        "year_num": F.year(d),
        "month_num": F.month(d),
        "week_num": F.weekofyear(d),
        "day_num": F.dayofmonth(d),
        "iso_year": iso_year(d),
        "iso_dow": iso_dow(d),
        "week_monday": week_monday(d),
    })


def utc_midnight_seconds(d: Column) -> Column:
    """Epoch seconds of ``d`` at 00:00 UTC, independent of the session zone."""
    return F.unix_date(d).cast("long") * F.lit(86400)


def epoch_seconds(ts: Column) -> Column:
    """Epoch seconds of a timestamp, with microseconds as a fraction."""
    return F.unix_micros(ts) / F.lit(1_000_000.0)
