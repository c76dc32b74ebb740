"""Limit alerts from a stream of raw readings: one event when a county's air passes a limit, one when it no longer does.

An alert is a run of consecutive hours in which a county passes the same limit. Hours
count once they are closed, so an event never has to be taken back.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airtrace.operators.lateness import closing_time
from airtrace.operators.limits import pollutant_exceedances
from airtrace.streaming.snapshots import BatchFolders, start_closed_hours_stream

EVENT_SCHEMA = "limit_id bigint, county_id string, hour timestamp, event string, hours bigint, peak double"
_RUN_SCHEMA = ("limit_id bigint, county_id string, hour timestamp, hours bigint, peak double, "
               "first_hour timestamp, first_peak double, known int, over boolean")


def alert_runs(breaches: DataFrame, going_on: DataFrame) -> DataFrame:
    """Runs of consecutive hours, continuing the alerts that are ``going_on``.

    Both have the columns of an open alert: ``hour`` is its last hour, ``hours`` and ``peak`` cover all of it.
    """
    rows = breaches.withColumn("known", F.lit(0)).union(going_on.withColumn("known", F.lit(1)))
    by_hour = Window.partitionBy("limit_id", "county_id").orderBy("hour")
    follows = F.unix_seconds("hour") - F.unix_seconds(F.lag("hour").over(by_hour)) == 3600
    return (rows.withColumn("starts", F.when(follows, 0).otherwise(1)).withColumn("run", F.sum("starts").over(by_hour))
            .groupBy("limit_id", "county_id", "run")
            .agg(F.min("hour").alias("first_hour"), F.max("hour").alias("hour"), F.sum("hours").alias("hours"), F.max("peak").alias("peak"),
                 F.min_by("peak", "hour").alias("first_peak"), F.max("known").alias("known")))


def start_alert_stream(raw_stream: DataFrame, limits: DataFrame, events_root: str, checkpoint: str,
                       lateness: timedelta = timedelta(hours=1), trigger: dict | None = None) -> StreamingQuery:
    """Write an ``opened`` event at an alert's first hour and a ``closed`` event at the hour after its last.

    The alerts still open are kept under ``checkpoint`` from batch to batch. Each batch writes its
    events to a folder of its own, which a repeated batch replaces, so a restart neither loses nor repeats one.
    """
    alerts = BatchFolders(f"{checkpoint.rstrip('/')}/alerts", _RUN_SCHEMA)

    def write(closed: DataFrame, newest: int, batch_id: int) -> None:
        breaches = (pollutant_exceedances(closed, limits).groupBy("limit_id", "county_id", "hour")
                    .agg(F.lit(1).cast("long").alias("hours"), F.max("mean").alias("peak")))
        going_on = alerts.before(closed.sparkSession, batch_id).where("NOT over").select(*breaches.columns)
        # An alert is over once the hour after its last one is closed.
        runs = alert_runs(breaches, going_on).withColumn("over", closing_time(lateness) + 3600 <= newest)
        runs = alerts.write(runs.drop("run"), batch_id)
        event = lambda hour, name, hours, peak: ("limit_id", "county_id", hour.alias("hour"), F.lit(name).alias("event"), hours.alias("hours"), peak.alias("peak"))
        opened = runs.where("known = 0").select(*event(F.col("first_hour"), "opened", F.lit(1).cast("long"), F.col("first_peak")))
        ended = runs.where("over").select(*event(F.col("hour") + F.expr("INTERVAL 1 HOUR"), "closed", F.col("hours"), F.col("peak")))
        opened.union(ended).write.mode("overwrite").parquet(f"{events_root.rstrip('/')}/batch={batch_id}")

    return start_closed_hours_stream(raw_stream, checkpoint, write, lateness, trigger)


def read_events(spark: SparkSession, events_root: str) -> DataFrame:
    """All alert events written so far."""
    return spark.read.schema(EVENT_SCHEMA).parquet(events_root).drop("batch")
