"""Percentiles per county and pollutant from stored summaries of single days.

A summary is a quantile sketch of a day's readings. Sketches merge, so new readings add
summaries of their own, and any range of days is answered without reading readings again.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtrace.operators.readings import usable_readings

PERCENTILES = (50, 95, 99)
# Ranks are off by well under one percent of the readings, also after many merges.
SKETCH_SIZE = 2000
SCHEMA = "county_id string, pollutant string, readings bigint, sketch binary, day date, load string"


def add_summaries(readings: DataFrame, store: str, load: str) -> None:
    """Summarise ``readings`` per UTC day, county and pollutant and add them to the store.

    ``load`` names this delivery of readings; if it is repeated, it replaces its own summaries only.
    """
    day = F.to_date(F.to_utc_timestamp("hour", F.current_timezone()))
    (usable_readings(readings).where(F.col("value").isNotNull())
     .groupBy("county_id", "pollutant", day.alias("day"))
     .agg(F.count("*").alias("readings"), F.kll_sketch_agg_double("value", SKETCH_SIZE).alias("sketch"))
     .withColumn("load", F.lit(load)).repartition("day")
     .write.option("partitionOverwriteMode", "dynamic").mode("overwrite").partitionBy("day", "load").parquet(store))


def county_percentiles(spark: SparkSession, store: str, first_day: date | None = None, last_day: date | None = None) -> DataFrame:
    """Number of readings and approximate percentiles of each county and pollutant over a range of days."""
    days = spark.read.schema(SCHEMA).parquet(store)
    if first_day:
        days = days.where(F.col("day") >= F.lit(first_day))
    if last_day:
        days = days.where(F.col("day") <= F.lit(last_day))
    merged = days.groupBy("county_id", "pollutant").agg(F.sum("readings").alias("readings"), F.kll_merge_agg_double("sketch").alias("sketch"))
    return merged.select("county_id", "pollutant", "readings", *[F.kll_sketch_get_quantile_double("sketch", F.lit(p / 100)).alias(f"p{p}") for p in PERCENTILES])
