"""Hourly county snapshots: pollutant means per county and GMT hour, plus one location.

The hour is a grouping key rather than a loop: one scan, one aggregate with
six conditional means (in place of a chain of full outer joins between
per-pollutant aggregates), and a window over the aggregated rows to share
one location per (hour, county_id).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtrace.catalog import LOCATION_PRIORITY, POLLUTANTS
from airtrace.functions.parsing import NANO
from airtrace.functions.scores import overall_score
from airtrace.operators.readings import usable_readings

SNAPSHOT_KEYS = ("hour", "county_id", "state", "county")
SNAPSHOT_COLUMNS = SNAPSHOT_KEYS + POLLUTANTS + ("latitude", "longitude")


def exact_mean(value: Column) -> Column:
    """Unweighted mean of the non-NULL values; NULL when there are none.

    Values are summed exactly as whole nano-units in a long (a fixed-width
    buffer, so the aggregate stays a hash aggregate), which makes the mean
    the same bits whatever the row order or partitioning. A group with a
    value that whole nano-units can't express, or whose sum would overflow,
    is summed as doubles instead, so no value is ever rounded.
    """
    rounded = F.round(value * F.lit(NANO))
    nanos = F.when(rounded / F.lit(NANO) == value, rounded.try_cast("long"))
    n = F.count(value)
    exact_sum = F.try_sum(nanos)
    return F.when(
        n > 0,
        F.when((F.count(nanos) == n) & exact_sum.isNotNull(),
               exact_sum.cast("double") / F.lit(NANO) / n)
        .otherwise(F.sum(value) / n),
    )


def location_struct(with_priority: bool = True) -> Column:
    """Sort key of a reading's location: complete pairs first, then pollutant priority, latitude, longitude."""
    incomplete = F.col("latitude").isNull() | F.col("longitude").isNull()
    fields = [incomplete.alias("incomplete")]
    if with_priority:
        priority = F.array_position(F.array(*[F.lit(p) for p in LOCATION_PRIORITY]), F.col("pollutant"))
        fields.append(priority.alias("priority"))
    fields += [F.col("latitude"), F.col("longitude")]
    return F.struct(*fields)


def county_hour_means(readings: DataFrame) -> DataFrame:
    """Long form: one mean per (hour, county_id, state, county, pollutant)."""
    return (usable_readings(readings)
            .groupBy(*SNAPSHOT_KEYS, "pollutant")
            .agg(exact_mean(F.col("value")).alias("mean")))


def pollutant_locations(readings: DataFrame) -> DataFrame:
    """One location per (hour, county_id, pollutant), from that pollutant's readings."""
    best = F.min(location_struct(with_priority=False)).alias("loc")
    return (usable_readings(readings)
            .groupBy("hour", "county_id", "pollutant").agg(best)
            .select("hour", "county_id", "pollutant", "loc.latitude", "loc.longitude"))


def county_locations(readings: DataFrame) -> DataFrame:
    """One location per (hour, county_id) across all pollutants; names play no part."""
    best = F.min(location_struct()).alias("loc")
    return (usable_readings(readings)
            .groupBy("hour", "county_id").agg(best)
            .select("hour", "county_id", "loc.latitude", "loc.longitude"))


def _wide_means():
    return [exact_mean(F.when(F.col("pollutant") == p, F.col("value"))).alias(p) for p in POLLUTANTS]


def align_pollutants(readings: DataFrame) -> DataFrame:
    """Six pollutant means side by side per (hour, county_id, state, county); no location.

    A conditional aggregate replaces the chain of full outer joins: a county
    appears when any pollutant has a reading, and NULL names form one group.
    """
    return usable_readings(readings).groupBy(*SNAPSHOT_KEYS).agg(*_wide_means())


def hourly_snapshots(readings: DataFrame) -> DataFrame:
    """One row per (hour, county_id, state, county): six means and a shared location.

    The location is the least location key among all of the county-hour's
    readings, whatever their names; it is taken per name group in the
    aggregate and then shared across name groups with a window over the
    (already aggregated) rows.
    """
    grouped = (usable_readings(readings).groupBy(*SNAPSHOT_KEYS)
               .agg(*_wide_means(), F.min(location_struct()).alias("_loc")))
    shared = F.min("_loc").over(Window.partitionBy("hour", "county_id"))
    return (grouped.withColumn("_loc", shared)
            .select(*SNAPSHOT_KEYS, *POLLUTANTS,
                    F.col("_loc.latitude").alias("latitude"),
                    F.col("_loc.longitude").alias("longitude")))


def with_overall(snapshots: DataFrame, method: str = "sum_over_5", name: str = "overall") -> DataFrame:
    return snapshots.withColumn(name, overall_score(method))


def snapshot_coverage_by_hour(snapshots: DataFrame) -> DataFrame:
    """Per hour: county rows, complete rows, rows per pollutant and rows with a location."""
    complete = F.lit(True)
    for p in POLLUTANTS:
        complete = complete & F.col(p).isNotNull()
    return snapshots.groupBy("hour").agg(
        F.count(F.lit(1)).alias("county_rows"),
        F.count(F.when(complete, 1)).alias("complete_rows"),
        *[F.count(p).alias(f"{p}_rows") for p in POLLUTANTS],
        F.count(F.when(F.col("latitude").isNotNull() & F.col("longitude").isNotNull(), 1)).alias("located_rows"),
    )


def county_location_changes(locations: DataFrame) -> DataFrame:
    """Hours where a county's location differs from its previous hour with snapshots (NULL-safe)."""
    w = Window.partitionBy("county_id").orderBy("hour")
    prev = locations.select(
        "county_id", "hour", "latitude", "longitude",
        F.lag("hour").over(w).alias("prev_hour"),
        F.lag("latitude").over(w).alias("prev_latitude"),
        F.lag("longitude").over(w).alias("prev_longitude"),
    )
    moved = ~F.col("latitude").eqNullSafe(F.col("prev_latitude")) | ~F.col("longitude").eqNullSafe(F.col("prev_longitude"))
    return (prev.where(F.col("prev_hour").isNotNull() & moved)
            .select("county_id", "hour", "prev_hour", "latitude", "longitude",
                    "prev_latitude", "prev_longitude"))


def county_hourly_history(snapshots: DataFrame, county_id: str) -> DataFrame:
    """Every snapshot row of one county key, all hours and spellings, with its overall score.

    The key filter sits on a grouping and window partition column, so Catalyst
    applies it to the readings before they are aggregated.
    """
    return with_overall(snapshots.where(F.col("county_id") == F.lit(county_id)))


def latest_hour(readings: DataFrame) -> datetime | None:
    """The greatest hour that has a usable reading, as a naive UTC datetime (one scalar)."""
    return greatest_hour(usable_readings(readings))


def greatest_hour(rows: DataFrame) -> datetime | None:
    """The greatest ``hour`` of any table, as a naive UTC datetime (one scalar)."""
    text = (rows.agg(F.max("hour").alias("hour"))
            .select(F.date_format(F.to_utc_timestamp("hour", F.current_timezone()),
                                  "yyyy-MM-dd HH:mm:ss").alias("hour"))
            .first()["hour"])
    return None if text is None else datetime.strptime(text, "%Y-%m-%d %H:%M:%S")


def county_daily_means(readings: DataFrame) -> DataFrame:
    """Daily mean of each pollutant per county key and names, over all readings of the GMT day.

    Long form: day, county_id, state, county, pollutant, mean, the number of
    values averaged and the number of hours that had readings.
    """
    utc_day = F.to_date(F.to_utc_timestamp(F.col("hour"), F.current_timezone()))
    usable = usable_readings(readings).withColumn("day", utc_day)
    return (usable.groupBy("day", "county_id", "state", "county", "pollutant")
            .agg(exact_mean(F.col("value")).alias("mean"),
                 F.count("value").alias("values"),
                 F.count_distinct("hour").alias("hours")))


# An 8-hour ozone window counts when at least this many of its hours have a mean (three quarters).
OZONE_WINDOW_HOURS = 8
OZONE_MIN_HOURS = 6


def county_hourly_ozone(readings: DataFrame) -> DataFrame:
    """The mean ozone of each county key and hour, over its readings under all spellings of its name."""
    return (usable_readings(readings).where(F.col("pollutant") == "o3")
            .groupBy("county_id", "hour").agg(exact_mean(F.col("value")).alias("o3")))


def ozone_8h_daily_peak(hourly: DataFrame, min_hours: int = OZONE_MIN_HOURS) -> DataFrame:
    """Per county key and GMT day, the highest 8-hour running mean of hourly ozone.

    ``hourly`` has one row per ``county_id`` and ``hour`` with its mean ``o3``.

    Every hour with an ozone mean starts a window of that hour and the next
    seven; the window's value is the mean of the hourly means present in it,
    kept only when at least ``min_hours`` of the eight are present. A day's
    peak is the largest kept value among windows starting in that day;
    ``windows`` counts those windows. Windows reach into the next day, so a
    day's last windows use the following day's hours.

    The running mean is a range window over epoch seconds, partitioned by
    county, over one row per county and hour; the daily maximum groups by a
    superset of the window's keys, so it adds no shuffle.
    """
    span = (OZONE_WINDOW_HOURS - 1) * 3600
    w = Window.partitionBy("county_id").orderBy(F.unix_seconds("hour")).rangeBetween(0, span)
    utc_day = F.to_date(F.to_utc_timestamp(F.col("hour"), F.current_timezone()))
    windows = (hourly.where(F.col("o3").isNotNull())
               .select("county_id", "hour", F.avg("o3").over(w).alias("mean_8h"),
                       F.count("o3").over(w).alias("hours_8h"))
               .where(F.col("hours_8h") >= min_hours))
    return (windows.groupBy("county_id", utc_day.alias("day"))
            .agg(F.max("mean_8h").alias("peak_o3_8h"), F.count(F.lit(1)).alias("windows")))
