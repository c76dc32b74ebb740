"""Counties and those around them: estimates for missing measures, regional episodes, and who follows whom."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtrace.catalog import POLLUTANTS
from airtrace.functions.geography import cell, cells_within, distance_km
from airtrace.operators.graphs import connected_components
from airtrace.operators.snapshots import SNAPSHOT_KEYS
from airtrace.sources.work_tables import stored


def estimate_missing_measures(snapshots: DataFrame, radius_km: float = 250) -> DataFrame:
    """An estimate for every measure that a snapshot row lacks, from rows of the same hour within the radius.

    Donors count with weight ``1 / (1 + distance)^2``. Rows without a location have no donors
    and are none; a measure without donors has a NULL estimate. A row meets only rows in
    the grid cells around it.
    """
    lacking = F.lit(False)
    for p in POLLUTANTS:
        lacking = lacking | F.col(p).isNull()
    rows = snapshots.where(lacking)
    at, there = ("latitude", "longitude"), ("donor_latitude", "donor_longitude")
    donors = snapshots.where("latitude IS NOT NULL AND longitude IS NOT NULL").select(
        F.col("hour").alias("donor_hour"), cell(*map(F.col, at), radius_km).alias("donor_cell"),
        *[F.col(a).alias(b) for a, b in zip(at, there)], *[F.col(p).alias(f"donor_{p}") for p in POLLUTANTS])
    # Every row has at least the cell NULL, in which there are no donors.
    around = F.coalesce(cells_within(*map(F.col, at), radius_km), F.array(F.lit(None).cast("struct<band: bigint, number: bigint>")))
    away = distance_km(*map(F.col, at + there))
    met = (rows.withColumn("cell", F.explode(around))
           .join(donors, (F.col("hour") == F.col("donor_hour")) & (F.col("cell") == F.col("donor_cell")) & (away <= radius_km), "left")
           .withColumn("weight", 1 / ((1 + away) * (1 + away))))
    sums = []
    for p in POLLUTANTS:
        weight = F.when(F.col(f"donor_{p}").isNotNull(), F.col("weight"))
        estimate = F.try_divide(F.sum(weight * F.col(f"donor_{p}")), F.sum(weight))
        sums.append(F.struct(F.lit(p).alias("pollutant"), F.max(p).alias("measured"), estimate.alias("estimate"), F.count(weight).alias("donors")))
    return (met.groupBy(*SNAPSHOT_KEYS).agg(F.array(*sums).alias("measures"))
            .select(*SNAPSHOT_KEYS, F.inline("measures")).where("measured IS NULL").drop("measured"))


def regional_episodes(exceedances: DataFrame, locations: DataFrame, reach_km: float = 200) -> DataFrame:
    """Exceedances of one limit that touch in space and time, joined into episodes.

    Counties that pass the limit touch if they lie within the reach and their hours differ by
    one at most; an episode holds all that are connected by touching. ``locations`` has one
    location per ``hour`` and ``county_id``; county-hours without one are left out. One row per
    episode: its first hour and the smallest county of that hour, last hour, number of
    counties and county-hours, and highest mean.
    """
    passed = exceedances.groupBy("limit_id", "hour", "county_id").agg(F.max("mean").alias("mean"))
    located = locations.where("latitude IS NOT NULL AND longitude IS NOT NULL")
    # Nodes sort by limit, hour and county, so the smallest node of an episode names it.
    cells = stored(passed.join(located, ["hour", "county_id"])
                   .select(F.struct("limit_id", "hour", "county_id").alias("node"), "mean", "latitude", "longitude"), "exceedance-cells")
    place = (F.col("latitude"), F.col("longitude"))
    at = lambda hours: F.struct("node.limit_id", (F.col("node.hour") + F.make_dt_interval(hours=F.lit(hours))).alias("hour"))
    seekers = cells.select(F.col("node").alias("a"), place[0].alias("from_latitude"), place[1].alias("from_longitude"),
                           F.explode(F.array(at(0), at(1))).alias("when"), cells_within(*place, reach_km).alias("around"))
    seekers = seekers.select("a", "from_latitude", "from_longitude", "when", F.explode("around").alias("cell"))
    found = cells.select(F.col("node").alias("b"), *place, at(0).alias("when"), cell(*place, reach_km).alias("cell"))
    away = distance_km(F.col("from_latitude"), F.col("from_longitude"), *place)
    touching = seekers.join(found, ["when", "cell"]).where((F.col("a") < F.col("b")) & (away <= reach_km)).select("a", "b")
    episodes = cells.join(connected_components(touching), "node", "left").withColumn("episode", F.coalesce("component", "node"))
    return (episodes.groupBy("episode", "node.county_id")
            .agg(F.max("node.hour").alias("last_hour"), F.count("*").alias("county_hours"), F.max("mean").alias("peak"))
            .groupBy("episode").agg(F.max("last_hour").alias("last_hour"), F.count("*").alias("counties"),
                                    F.sum("county_hours").alias("county_hours"), F.max("peak").alias("peak"))
            .select("episode.limit_id", F.col("episode.hour").alias("first_hour"), F.col("episode.county_id").alias("first_county_id"),
                    "last_hour", "counties", "county_hours", "peak"))


def county_lead_lag(series: DataFrame, locations: DataFrame, radius_km: float = 250, most_hours: int = 6, least_overlap: int = 24) -> DataFrame:
    """By how many hours each pair of near counties follow each other, per pollutant.

    ``series`` has hourly means. For every lag up to ``most_hours`` either way, the county's means are
    correlated with those of its neighbour that many hours later; the lag with the greatest
    correlation counts, of equal ones the shortest, then the negative one. A positive lag means
    that the neighbour follows. Lags with less than ``least_overlap`` common hours, or with
    constant means on one side, are left out.
    """
    places = (locations.where("latitude IS NOT NULL AND longitude IS NOT NULL").groupBy("county_id")
              .agg(F.max_by(F.struct("latitude", "longitude"), "hour").alias("at")))
    at = (F.col("at.latitude"), F.col("at.longitude"))
    around = places.select("county_id", F.col("at").alias("from"), F.explode(cells_within(*at, radius_km)).alias("cell"))
    neighbours = places.select(F.col("county_id").alias("neighbour_id"), "at", cell(*at, radius_km).alias("cell"))
    pairs = (around.join(neighbours, "cell").where("county_id < neighbour_id")
             .where(distance_km(F.col("from.latitude"), F.col("from.longitude"), *at) <= radius_km).select("county_id", "neighbour_id"))
    hour = F.floor(F.unix_seconds("hour") / 3600)
    own = series.select("county_id", "pollutant", hour.alias("at"), "mean")
    other = own.toDF("neighbour_id", "pollutant", "then", "other")
    lags = F.explode(F.sequence(F.lit(-most_hours), F.lit(most_hours)))
    met = (pairs.join(own, "county_id").withColumn("lag", lags).withColumn("then", F.col("at") + F.col("lag"))
           .join(other, ["neighbour_id", "pollutant", "then"]))
    pair = ["county_id", "neighbour_id", "pollutant"]
    # Constant means have no correlation.
    correlation = F.try_divide(F.covar_pop("mean", "other"), F.stddev_pop("mean") * F.stddev_pop("other"))
    by_lag = (met.groupBy(*pair, "lag").agg(F.count("*").alias("hours"), correlation.alias("correlation"),
                                            (F.min("mean") < F.max("mean")).alias("varies"), (F.min("other") < F.max("other")).alias("other_varies"))
              .where((F.col("hours") >= least_overlap) & F.col("varies") & F.col("other_varies")))
    best = F.max("correlation").over(Window.partitionBy(*pair))
    return (by_lag.withColumn("best", best).where(F.col("correlation") >= F.col("best") - F.abs("best") * 1e-9)
            .groupBy(*pair).agg(F.min(F.struct(F.abs("lag").alias("size"), "lag", "correlation", "hours")).alias("found"))
            .select(*pair, F.col("found.lag").cast("long").alias("lag"), "found.correlation", "found.hours"))
