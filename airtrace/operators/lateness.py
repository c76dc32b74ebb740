"""Late readings: what an event-time stream with a watermark drops, computed on the whole table.

Readings arrive in ``loaded_at`` order. Before a reading arrives, the stream
has seen hours up to M (the greatest hour among readings that landed
earlier). With allowed lateness L, a reading is late when its hour's window
has closed: ``hour + 1h <= M - L``. Closed hours are those with
``hour + 1h <= Mmax - L``.

So an hour closes when the first reading of a late enough hour lands, which
one row per hour tells. Only where M itself is asked for is it a running
maximum over landing times. It runs within each hour of landing, and the
maxima of the earlier landing hours (one row each) carry over, so nothing
orders all readings and no hour without readings costs anything.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtrace.operators.readings import usable_readings
from airtrace.operators.snapshots import hourly_snapshots


def seen_before(usable: DataFrame) -> DataFrame:
    """Per landing time, ``max_hour_seen``: the greatest hour that landed strictly earlier."""
    landed = usable.groupBy("loaded_at").agg(F.max("hour").alias("hour")).withColumn(
        "landing_hour", F.floor(F.unix_seconds("loaded_at") / 3600))
    before = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    earlier = (landed.groupBy("landing_hour").agg(F.max("hour").alias("hour"))
               .select("landing_hour", F.max("hour").over(before(Window.orderBy("landing_hour"))).alias("carried")))
    within = F.max("hour").over(before(Window.partitionBy("landing_hour").orderBy("loaded_at")))
    return (landed.withColumn("within", within).join(earlier, "landing_hour")
            .select("loaded_at", F.greatest("within", "carried").alias("max_hour_seen")))


def closing_time(lateness: timedelta) -> Column:
    """The greatest hour seen, in epoch seconds, from which a reading's own hour is closed."""
    return F.unix_seconds("hour") + 3600 + int(lateness.total_seconds())


def closings(usable: DataFrame, lateness: timedelta) -> DataFrame:
    """Per hour with readings, ``closed_at``: when the first reading landed that closes it (NULL if none did)."""
    landed = usable.groupBy("hour").agg(F.min("loaded_at").alias("landed"))
    # One row per hour: the window is bounded by the time span.
    closing = Window.orderBy(F.unix_seconds("hour")).rangeBetween(3600 + int(lateness.total_seconds()), Window.unboundedFollowing)
    return landed.select("hour", F.min("landed").over(closing).alias("closed_at"))


def flag_late(readings: DataFrame, lateness: timedelta = timedelta(hours=1), seen: int | None = None) -> DataFrame:
    """Usable readings (with ``loaded_at``) plus a ``late`` flag.

    ``seen`` is the greatest hour, in epoch seconds, that landed before all of these readings.
    The readings meet one row per hour, so they are not shuffled for it.
    """
    usable = usable_readings(readings).where(F.col("loaded_at").isNotNull())
    late = (F.col("closed_at") < F.col("loaded_at")) | (closing_time(lateness) <= F.lit(seen).cast("long"))
    return usable.join(F.broadcast(closings(usable, lateness)), "hour").withColumn("late", F.coalesce(late, F.lit(False))).drop("closed_at")


def late_readings_dropped(readings: DataFrame, lateness: timedelta = timedelta(hours=1)) -> DataFrame:
    """The readings an hourly event-time stream drops as too late, with the greatest hour seen before each."""
    late = flag_late(readings, lateness).where("late")
    return late.join(seen_before(usable_readings(readings)), "loaded_at").select(
        "pollutant", "hour", "county_id", "state", "county", "value", "loaded_at", "max_hour_seen")


def closed_hour_snapshots(readings: DataFrame, lateness: timedelta = timedelta(hours=1)) -> DataFrame:
    """Snapshots of the hours a watermarked stream has closed, over the readings it kept."""
    newest = usable_readings(readings).agg(F.unix_seconds(F.max("hour"))).first()[0] or 0
    kept = flag_late(readings, lateness).where(~F.col("late") & (closing_time(lateness) <= newest))
    return hourly_snapshots(kept.drop("late"))


def arrival_delay_by_hour(readings: DataFrame) -> DataFrame:
    """Per GMT hour: readings landed, the share landing over one and over six hours after the
    hour closed, and the greatest delay in hours. It shows which lateness a stream needs."""
    usable = usable_readings(readings)
    delay = (F.col("loaded_at").cast("double") - F.col("hour").cast("double") - 3600.0) / 3600.0
    return (usable.withColumn("delay", delay).groupBy("hour").agg(
        F.count(F.lit(1)).alias("readings"),
        (F.count(F.when(F.col("delay") > 1, 1)) / F.count(F.lit(1))).alias("over_1h"),
        (F.count(F.when(F.col("delay") > 6, 1)) / F.count(F.lit(1))).alias("over_6h"),
        F.max("delay").alias("max_delay_hours")))
