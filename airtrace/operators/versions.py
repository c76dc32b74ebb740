"""The history of measurements that were sent again and corrected."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airtrace.operators.monitors import MONITOR
from airtrace.operators.readings import usable_readings
from airtrace.session import path_exists
from airtrace.sources.work_tables import stored

MEASUREMENT = (*MONITOR, "hour")
SCHEMA = ("pollutant string, county_id string, site_num string, poc string, hour timestamp, value double, "
          "valid_from timestamp, valid_to timestamp, day date")


def reading_versions(arrivals: DataFrame) -> DataFrame:
    """The values of each measurement and the time in which each was the one in force.

    ``arrivals`` have a ``value`` and the time ``valid_from`` at which it landed. Of values that land
    together the greatest counts, and a value that repeats the one in force changes nothing.
    """
    by_time = Window.partitionBy(*MEASUREMENT).orderBy("valid_from")
    # Few values land together, so grouping would only gather them all in memory; in order, the first of them is the greatest.
    in_order = Window.partitionBy(*MEASUREMENT).orderBy("valid_from", F.col("value").desc())
    landed = arrivals.withColumn("earlier", F.lag("valid_from").over(in_order)).where("NOT valid_from <=> earlier OR earlier IS NULL")
    changes = landed.withColumn("before", F.lag("value").over(by_time)).where("NOT value <=> before")
    return changes.select(*MEASUREMENT, "value", "valid_from", F.lead("valid_from").over(by_time).alias("valid_to"))


def fold_readings(readings: DataFrame, history: str) -> None:
    """Add readings that landed since the last time to the stored history.

    ``readings`` carry ``site_num``, ``poc`` and ``loaded_at``. The history is stored by UTC day, and only the days of
    these readings are written anew. Folding the same readings in again changes nothing.
    """
    spark = readings.sparkSession
    day = F.to_date(F.to_utc_timestamp("hour", F.current_timezone())).alias("day")
    columns = [*MEASUREMENT, "value", "valid_from", "day"]
    new = usable_readings(readings).where(F.col("value").isNotNull()).select(*MEASUREMENT, "value", F.col("loaded_at").alias("valid_from"), day)
    if path_exists(spark, history):
        new = stored(new, "landed-readings")
        earlier = spark.read.schema(SCHEMA).parquet(history)
        new = new.union(earlier.join(new.select("day").distinct(), "day", "left_semi").select(*columns))
    versions = stored(reading_versions(new), "reading-versions")
    (versions.select("*", day).hint("rebalance", "day").write.option("partitionOverwriteMode", "dynamic")
     .mode("overwrite").partitionBy("day").parquet(history))


def read_history(spark: SparkSession, history: str) -> DataFrame:
    """All versions stored so far."""
    return spark.read.schema(SCHEMA).parquet(history).drop("day")
