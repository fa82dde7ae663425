"""Calendar and clock parts for the date and time dimensions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstar.functions._cols import as_col

# Day periods by hour of the day: the first bound that the hour does not
# exceed wins, and a missing time falls through to the last period.
DAY_PERIODS = [(5, "Night"), (10, "Morning"), (15, "Afternoon")]
LAST_DAY_PERIOD = "Evening"


def truncate_to_day(ts) -> Column:
    """The calendar day of a wall-clock timestamp."""
    return as_col(ts).cast("date")


def date_key(d) -> Column:
    """The day as a ``yyyymmdd`` integer."""
    d = as_col(d)
    return F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)


def weekday_number(d) -> Column:
    """Sunday 0 to Saturday 6."""
    return F.dayofweek(as_col(d)) - 1


def padded_name(d, pattern: str) -> Column:
    """An English month or weekday name right-padded with spaces to nine characters."""
    return F.rpad(F.date_format(as_col(d), pattern), 9, " ")


def calendar_columns(d) -> list[Column]:
    """The date dimension's columns for a date column, in table order."""
    d = as_col(d)
    return [
        date_key(d).alias("date_key"),
        d.alias("date"),
        F.year(d).alias("year"),
        F.month(d).alias("month_number"),
        padded_name(d, "MMMM").alias("month_name"),
        F.dayofmonth(d).alias("day_of_month"),
        F.dayofyear(d).alias("day_of_year"),
        weekday_number(d).alias("day_of_week_number"),
        padded_name(d, "EEEE").alias("day_of_week_name"),
        F.quarter(d).alias("quarter"),
    ]


def time_key(ts) -> Column:
    """The whole-second time of day as an ``HHmmss`` integer (08:26:05 is 82605)."""
    ts = as_col(ts)
    return F.hour(ts) * 10000 + F.minute(ts) * 100 + F.second(ts)


def clock_text(ts) -> Column:
    """The whole-second time of day as ``HH:mm:ss``."""
    return F.date_format(as_col(ts), "HH:mm:ss")


def day_period(hour) -> Column:
    """Night, Morning, Afternoon or Evening for an hour; null gives Evening."""
    hour = as_col(hour)
    expr = None
    for bound, name in DAY_PERIODS:
        expr = (F.when if expr is None else expr.when)(hour <= bound, F.lit(name))
    return expr.otherwise(F.lit(LAST_DAY_PERIOD))


def clock_columns(ts) -> list[Column]:
    """The time dimension's columns for a timestamp column, in table order."""
    ts = as_col(ts)
    return [
        time_key(ts).alias("time_key"),
        clock_text(ts).alias("time"),
        F.hour(ts).alias("hour"),
        F.minute(ts).alias("minute"),
        F.second(ts).alias("second"),
        day_period(F.hour(ts)).alias("day_period"),
    ]


def return_flag(invoice) -> Column:
    """1 when the invoice number starts with a capital C, else 0 (null included)."""
    return F.when(as_col(invoice).startswith("C"), F.lit(1)).otherwise(F.lit(0))


def year_month(ts) -> Column:
    """``yyyymm`` of a timestamp, 0 when it is null: the ledger's storage month."""
    ts = as_col(ts)
    return F.coalesce(F.year(ts) * 100 + F.month(ts), F.lit(0))


def parse_timestamp(text, pattern: str) -> Column:
    """The wall-clock time that a text states in ``pattern``, such as ``M/d/yyyy H:mm``.

    A missing text gives null. Any other text must be exactly what the pattern writes for
    some time; one that is not stops the job with an error that names it.
    """
    text = as_col(text)
    time = F.try_to_timestamp(text, F.lit(pattern)).cast("timestamp_ntz")
    wrong = F.raise_error(F.concat(F.lit(f"not a time of the form {pattern}: '"), text, F.lit("'"))).cast("timestamp_ntz")
    return F.when(text.isNull(), F.lit(None)).when(F.coalesce(F.date_format(time, pattern) == text, F.lit(False)), time).otherwise(wrong)
