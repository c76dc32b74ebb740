"""JSON documents the web pages consume, built per hour, county or state as one row each.

Arrays are collected per small group (k leaderboard rows, the ids sharing a
county name, the counties of a state) and sorted before serialising, so the
output does not depend on task order. NULL values stay as JSON ``null``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtrace.operators.rankings import top_per_hour

JSON_OPTIONS = {"ignoreNullFields": "false"}


def leaderboard_json(snapshots: DataFrame, metric: str = "overall", k: int = 10) -> DataFrame:
    """Per hour: ``{"cordinates": [{lat, lng, title, pol_value, state}, ...]}`` in rank order."""
    ranked = top_per_hour(snapshots, metric, k)
    entry = F.struct(
        F.col("rank"),
        F.struct(F.col("latitude").alias("lat"), F.col("longitude").alias("lng"),
                 F.col("county").alias("title"), F.col("value").alias("pol_value"),
                 F.col("state").alias("state")).alias("doc"),
    )
    docs = F.transform(F.array_sort(F.collect_list(entry)), lambda e: e["doc"])
    return (ranked.groupBy("hour")
            .agg(F.to_json(F.struct(docs.alias("cordinates")), JSON_OPTIONS).alias("json")))


def county_json(snapshots: DataFrame) -> DataFrame:
    """Per (hour, state, county): the county page document, one entry per county_id in id order."""
    entry = F.struct(
        F.col("county_id"),
        F.struct(F.col("latitude").alias("lat"), F.col("longitude").alias("lng"),
                 F.col("state"), F.col("county").alias("title"),
                 "co", "o3", "so2", "no2", "pm25", "pm10").alias("doc"),
    )
    docs = F.transform(F.array_sort(F.collect_list(entry)), lambda e: e["doc"])
    return (snapshots.groupBy("hour", "state", "county")
            .agg(F.to_json(F.struct(docs.alias("cordinates")), JSON_OPTIONS).alias("json")))


def county_list_json(current: DataFrame) -> DataFrame:
    """Per non-NULL state: ``{"county": [[name], ...]}``, names ascending and NULL last."""
    names = (current.where(F.col("state").isNotNull()).select("state", "county").distinct())
    entry = F.struct(F.col("county").isNull().alias("missing"), F.col("county").alias("name"))
    listed = F.transform(F.array_sort(F.collect_list(entry)), lambda e: F.array(e["name"]))
    return (names.groupBy("state")
            .agg(F.to_json(F.struct(listed.alias("county")), JSON_OPTIONS).alias("json")))
