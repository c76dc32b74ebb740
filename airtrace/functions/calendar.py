"""Hour calendars: which GMT hours a batch run processes.

A calendar is a list of whole days; every hour of a listed day is in the
calendar. Restricting readings to it is a filter on the raw date text, which
Parquet scans push down, rather than a loop over hours.
"""

from __future__ import annotations

import calendar as _calendar
from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The standing calendar of the hourly job: days 1 and 2 of every month of
# 2019, except 1 January (552 hours).
STANDING_YEAR = 2019
STANDING_DAYS = (1, 2)
STANDING_SKIP = ("2019-01-01",)


def calendar_dates(year: int, days_of_month=None, skip_dates=()) -> list[str]:
    """The ``yyyy-MM-dd`` days of ``year`` whose day of month is listed, minus ``skip_dates``."""
    out = []
    for month in range(1, 13):
        last = _calendar.monthrange(year, month)[1]
        for day in range(1, last + 1):
            if days_of_month is not None and day not in days_of_month:
                continue
            text = date(year, month, day).isoformat()
            if text not in skip_dates:
                out.append(text)
    return out


def standing_calendar_dates() -> list[str]:
    return calendar_dates(STANDING_YEAR, STANDING_DAYS, STANDING_SKIP)


def utc_timestamp(value) -> Column:
    """A timestamp literal for a UTC instant, independent of the session time zone."""
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            value = value.astimezone(timezone.utc).replace(tzinfo=None)
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.to_timestamp(F.lit(f"{value} +00:00"), "yyyy-MM-dd HH:mm:ss[.SSSSSS] XXX")


def hour_calendar(spark: SparkSession, dates) -> DataFrame:
    """One row per whole UTC hour of the given days: column ``hour``."""
    days = spark.createDataFrame([(d,) for d in dates], "day string")
    return days.select(
        F.explode(F.sequence(F.lit(0), F.lit(23))).alias("h"), "day"
    ).select(
        F.try_to_timestamp(F.format_string("%s %02d:00 +00:00", "day", "h"),
                           F.lit("yyyy-MM-dd HH:mm XXX")).alias("hour")
    )


def calendar_predicate(dates, date_col: str = "date_gmt") -> Column:
    """Raw-text predicate keeping readings whose GMT date is one of ``dates``."""
    return F.col(date_col).isin(list(dates))
