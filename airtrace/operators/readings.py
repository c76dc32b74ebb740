"""Raw readings: parsing, quarantine, repeats, name conflicts and hour filters.

The raw table holds every reading line as text (one row per line of six
headered files, with the file name in ``source_file``).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtrace.catalog import SOURCE_FILES
from airtrace.functions.calendar import calendar_predicate, utc_timestamp
from airtrace.functions.parsing import (county_key, hour_raw_predicate, parse_hour,
                                        parse_number, pollutant_of_file)
from airtrace.operators.membership import possible_members

# The raw text columns of a reading line, in file order.
RAW_COLUMNS = (
    "source_file", "state_code", "county_code", "site_num", "parameter_code", "poc",
    "latitude", "longitude", "datum", "parameter_name", "date_local", "time_local",
    "date_gmt", "time_gmt", "sample_measurement", "units_of_measure", "method_code",
    "method_name", "state_name", "county_name",
)

READING_COLUMNS = ("pollutant", "hour", "county_id", "state", "county",
                   "latitude", "longitude", "value")


def normalize_readings(raw: DataFrame, keep=()) -> DataFrame:
    """One typed row per raw line: pollutant, UTC hour, county key, names, location, value.

    Unknown files give a NULL pollutant, off-hour or malformed times a NULL
    hour, and malformed, NaN or infinite numbers NULL values. Negatives,
    zeros and repeated lines are kept. ``keep`` names raw columns to carry along.
    """
    return raw.select(
        pollutant_of_file("source_file").alias("pollutant"),
        parse_hour("date_gmt", "time_gmt").alias("hour"),
        county_key("state_code", "county_code").alias("county_id"),
        F.col("state_name").alias("state"),
        F.col("county_name").alias("county"),
        parse_number("latitude").alias("latitude"),
        parse_number("longitude").alias("longitude"),
        parse_number("sample_measurement").alias("value"),
        *keep,
    )


def usable_readings(readings: DataFrame) -> DataFrame:
    """Readings that can enter a snapshot: hour, county key and pollutant all known."""
    return readings.where(F.col("hour").isNotNull() & F.col("county_id").isNotNull()
                          & F.col("pollutant").isNotNull())


def filter_hour(raw: DataFrame, hour: datetime, keep=()) -> DataFrame:
    """Parsed readings of one UTC hour, repeats included.

    The hour is matched on the raw date and time text first, so the scan only
    reads row groups that can hold that hour.
    """
    return normalize_readings(raw.where(hour_raw_predicate(hour)), keep).where(
        F.col("hour") == utc_timestamp(hour))


def restrict_to_calendar(raw: DataFrame, dates, keep=()) -> DataFrame:
    """Parsed readings whose hour lies on one of the calendar ``dates``; NULL hours dropped."""
    return normalize_readings(raw.where(calendar_predicate(dates)), keep).where(
        F.col("hour").isNotNull())


# Calendars up to this many hours (114 years) are broadcast to the semi-join.
CALENDAR_BROADCAST_MAX = 1_000_000


def restrict_to_hours(readings: DataFrame, hours: DataFrame) -> DataFrame:
    """Parsed readings whose hour is a row of ``hours`` (a calendar of any whole hours).

    The calendar's distinct hours are counted; under the bound they are
    broadcast to a semi-join, so the readings are never shuffled for it.
    """
    calendar = hours.select("hour").distinct()
    if calendar.count() <= CALENDAR_BROADCAST_MAX:
        calendar = F.broadcast(calendar)
    return readings.join(calendar, "hour", "left_semi")


def reject_reason():
    """The first reason a raw line cannot be used, or NULL if it is usable."""
    measurement = F.col("sample_measurement")
    empty = measurement.isNull() | (F.trim(measurement) == "")
    return (
        F.when(~F.coalesce(F.col("source_file").isin(list(SOURCE_FILES)), F.lit(False)), "unknown_file")
        .when(F.col("state_code").isNull() | F.col("county_code").isNull(), "no_county_id")
        .when(parse_hour("date_gmt", "time_gmt").isNull(), "bad_hour")
        .when(~empty & parse_number(measurement).isNull(), "bad_value")
    )


def reject_bad_readings(raw: DataFrame) -> DataFrame:
    """Raw lines that cannot be used, unchanged, with the first reason that applies."""
    return raw.withColumn("reason", reject_reason()).where(F.col("reason").isNotNull())


def accepted_readings(raw: DataFrame) -> DataFrame:
    """Raw lines with no reject reason; the rows the snapshot job keeps."""
    return raw.where(reject_reason().isNull())


def repeated_raw_readings(raw: DataFrame) -> DataFrame:
    """Raw lines sent more than once (equal in every text column), with copy count and landing times.

    Lines are counted by their hash first. Only lines whose hash repeats, and few others, are
    then grouped by their text, so a task never holds the text of all its different lines.
    Both counts are partial aggregates, so a line repeated in a third of all rows still
    reduces to one row per task before the shuffle.
    """
    line = F.xxhash64(*RAW_COLUMNS)
    repeated = raw.groupBy(line.alias("line")).count().where("count > 1")
    return (possible_members(raw, line, repeated, F.col("line")).groupBy(*RAW_COLUMNS)
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.min("loaded_at").alias("first_loaded_at"),
                 F.max("loaded_at").alias("last_loaded_at"))
            .where(F.col("copies") > 1))


def county_name_conflicts(readings: DataFrame) -> DataFrame:
    """County keys seen under more than one (state, county) spelling, with readings per spelling."""
    per_spelling = (readings.where(F.col("county_id").isNotNull())
                    .groupBy("county_id", "state", "county")
                    .agg(F.count(F.lit(1)).alias("readings")))
    spellings = F.count(F.lit(1)).over(Window.partitionBy("county_id"))
    return (per_spelling.withColumn("_spellings", spellings)
            .where(F.col("_spellings") > 1).drop("_spellings"))
