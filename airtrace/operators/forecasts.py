"""Hourly series per county and pollutant, and a forecast of their next hours."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtrace.functions.calendar import utc_timestamp
from airtrace.operators.readings import usable_readings
from airtrace.operators.snapshots import exact_mean

SERIES = ("county_id", "pollutant")


def hourly_series(readings: DataFrame) -> DataFrame:
    """The mean of each county key, pollutant and hour, over its readings under all spellings of its name."""
    measured = usable_readings(readings).where(F.col("value").isNotNull())
    return measured.groupBy(*SERIES, "hour").agg(exact_mean(F.col("value")).alias("mean"))


def hour_of_day(hour: Column) -> Column:
    """The UTC hour of the day, whatever the session's time zone."""
    return F.pmod(F.floor(F.unix_seconds(hour) / 3600), F.lit(24))


def forecast_next_day(series: DataFrame, origin: datetime, hours: int = 24, caution: float = 10) -> DataFrame:
    """A forecast for each series and each of the ``hours`` after ``origin``, with the ``actual`` mean where there is one.

    A forecast is the series' median plus what the same hour of the day usually differs from
    it. ``caution`` draws that difference towards zero: it counts as so many days without any,
    so that a short history does not pass for a pattern. Only means up to ``origin`` are used.
    """
    start = utc_timestamp(origin)
    level = F.median("mean").over(Window.partitionBy(*SERIES))
    past = series.where(F.col("hour") <= start).withColumn("level", level).withColumn("of_day", hour_of_day(F.col("hour")))
    swing = F.sum(F.col("mean") - F.col("level")) / (F.count("*") + caution)
    models = (past.groupBy(*SERIES, "level", "of_day").agg(swing.alias("swing"))
              .groupBy(*SERIES, "level").agg(F.map_from_entries(F.collect_list(F.struct("of_day", "swing"))).alias("swings")))
    ahead = models.withColumn("hour", F.explode(F.sequence(start + F.expr("INTERVAL 1 HOUR"), start + F.make_dt_interval(hours=F.lit(hours)), F.expr("INTERVAL 1 HOUR"))))
    forecasts = ahead.select(*SERIES, "hour", (F.col("level") + F.coalesce(F.try_element_at("swings", hour_of_day(F.col("hour"))), F.lit(0.0))).alias("forecast"))
    later = series.where(F.col("hour") > start).select(*SERIES, "hour", F.col("mean").alias("actual"))
    return forecasts.join(later, [*SERIES, "hour"], "left")
