"""Live publishing: each trigger shows the newest hour whose readings are in."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtrace.functions.calendar import utc_timestamp
from airtrace.operators.asof import greatest_so_far
from airtrace.operators.lateness import closed_hour_snapshots, closing_time
from airtrace.operators.readings import usable_readings
from airtrace.operators.snapshots import greatest_hour
from airtrace.sources.tables import read_current, replace_table
from airtrace.sources.work_tables import stored


def hours_shown(triggers: DataFrame, readings: DataFrame, snapshots: DataFrame, lateness: timedelta = timedelta(hours=1)) -> DataFrame:
    """Per trigger message, the newest closed ``hour`` at its time and the number of its snapshot ``rows``.

    ``readings`` carry ``loaded_at``; those that land after a trigger change nothing for it. Repeated
    deliveries of a message count once.
    """
    messages = triggers.select("message_id", "publish_time").dropDuplicates(["message_id"])
    # An hour is known from its first reading on, so one row per hour answers for all readings.
    landed = usable_readings(readings).groupBy("hour").agg(F.min("loaded_at").alias("loaded_at"))
    seen = greatest_so_far(messages, "publish_time", landed, F.col("loaded_at"), F.col("hour"), "newest")
    hours = snapshots.groupBy("hour").agg(F.count("*").alias("rows"))
    # An hour is shown from the time on at which the newest reading's hour closes it.
    shown = greatest_so_far(seen, "newest", hours, F.timestamp_seconds(closing_time(lateness)), F.struct("hour", "rows"), "shown")
    return shown.select("message_id", "publish_time", "shown.hour", "shown.rows")


def publish_live_hours(triggers: DataFrame, readings: DataFrame, table: str, data_root: str, lateness: timedelta = timedelta(hours=1)) -> DataFrame:
    """Bring the current table ``table`` to the newest hour that these triggers show, and return what each of them shows.

    The table is replaced whole if that hour is newer than the one it holds, and left as it is otherwise.
    """
    spark = readings.sparkSession
    snapshots = stored(closed_hour_snapshots(readings, lateness), "closed-hours")
    log = stored(hours_shown(triggers, readings, snapshots, lateness), "hours-shown")
    newest = greatest_hour(log)
    held = greatest_hour(read_current(spark, table)) if spark.catalog.tableExists(table) else None
    if newest is not None and (held is None or newest > held):
        replace_table(snapshots.where(F.col("hour") == utc_timestamp(newest)), table, data_root)
    return log
