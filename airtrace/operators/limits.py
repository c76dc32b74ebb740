"""Limits on hourly means: which counties pass them, and the alerts that follow."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtrace.functions.display import html_escape
from airtrace.operators.digests import county_rows_by_name
from airtrace.operators.readings import usable_readings
from airtrace.operators.snapshots import SNAPSHOT_KEYS, exact_mean

# Differences within this share of a bound are rounding, not an excess.
TOLERANCE = 1e-9


def exceeds(value: Column, bound: Column) -> Column:
    """Whether a value is greater than a bound by more than rounding."""
    return value - bound > F.abs(bound) * TOLERANCE


def limit_means(readings: DataFrame, limits: DataFrame) -> DataFrame:
    """The mean of each county and hour beside every limit that applies to it.

    ``readings`` carry ``units_of_measure``. A limit applies to readings in its own unit
    only, and nothing is converted, so the means are taken per unit. Readings shrink to
    means before they meet the limits.
    """
    means = (usable_readings(readings).groupBy(*SNAPSHOT_KEYS, "pollutant", "units_of_measure")
             .agg(exact_mean(F.col("value")).alias("mean")))
    return means.join(limits, ["pollutant", "units_of_measure"])


def pollutant_exceedances(readings: DataFrame, limits: DataFrame) -> DataFrame:
    """County-hours whose mean passes a limit, one row per limit passed."""
    return (limit_means(readings, limits)
            .where(exceeds(F.col("mean"), F.col("hourly_limit")))
            .select(*SNAPSHOT_KEYS, "limit_id", "pollutant", "level", "mean", "hourly_limit", "units_of_measure"))


def county_air_index(readings: DataFrame, limits: DataFrame, level: str = "elevated") -> DataFrame:
    """One figure for a county's air in an hour: the share of its worst pollutant in that pollutant's ``level`` limit.

    At 100, the worst ``pollutant`` is at its limit; of equal shares the first name counts.
    ``pollutants`` is the number of pollutants that the index rests on.
    """
    fitting = limits.where((F.col("level") == level) & (F.col("hourly_limit") > 0))
    shares = (limit_means(readings, fitting).where("mean IS NOT NULL").groupBy(*SNAPSHOT_KEYS, "pollutant")
              .agg(F.max(100 * F.col("mean") / F.col("hourly_limit")).alias("share")))
    rated = shares.groupBy(*SNAPSHOT_KEYS).agg(F.max("share").alias("index"), F.array_sort(F.collect_list(F.struct("pollutant", "share"))).alias("shares"))
    worst = F.filter("shares", lambda s: s["share"] >= F.col("index") - F.abs("index") * TOLERANCE)
    return rated.select(*SNAPSHOT_KEYS, "index", worst[0]["pollutant"].alias("pollutant"), F.size("shares").cast("long").alias("pollutants"))


def new_exceedances(exceedances: DataFrame) -> DataFrame:
    """The exceedances whose county did not pass the same limit one hour earlier."""
    series = Window.partitionBy("limit_id", "county_id", "state", "county").orderBy("hour")
    since = F.unix_seconds("hour") - F.unix_seconds(F.lag("hour").over(series))
    return exceedances.withColumn("_since", since).where("_since IS NULL OR _since > 3600").drop("_since")


def alert_text() -> Column:
    """The message of one alert: county, pollutant, mean and limit, with escaped names."""
    unit = F.concat(F.lit(" "), html_escape("units_of_measure"))
    # Limits of gases in parts per million differ in the third decimal.
    number = lambda name: F.regexp_replace(F.format_string("%.4f", F.col(name)), r"\.?0+$", "")
    return F.concat(
        F.lit("Hi "), html_escape("name"), F.lit(",<br>The air in "), html_escape("state"), F.lit("-"), html_escape("county"),
        F.lit(" county has passed a limit: "), F.upper("pollutant"), F.lit(" averaged "), number("mean"), unit,
        F.lit(" in the last hour; the limit is "), number("hourly_limit"), unit, F.lit("."))


def pollution_alerts(subscribers: DataFrame, snapshots: DataFrame, exceedances: DataFrame, sender: str,
                     level: str = "severe", subject: str = "Pollution Alert") -> DataFrame:
    """One message per subscription and new exceedance of a ``level`` limit in its county.

    A subscription belongs to the county that its digest of that hour shows: names match
    exactly, and of several counties the smallest key is used.
    """
    shown = county_rows_by_name(snapshots).select(*SNAPSHOT_KEYS)
    alerts = new_exceedances(exceedances.where(F.col("level") == level)).join(shown, list(SNAPSHOT_KEYS))
    return subscribers.join(alerts, ["state", "county"]).select(
        "hour", F.lit(sender).alias("sender"), F.col("email").alias("recipient"), F.lit(subject).alias("subject"),
        alert_text().alias("html"), "county_id", "limit_id", "pollutant", "mean", "hourly_limit")


def suspect_readings(readings: DataFrame, k: float = 10) -> DataFrame:
    """Readings more than ``k`` spreads away from what their monitor usually reports.

    ``readings`` carry ``site_num``, ``poc`` and ``loaded_at``. ``usual`` is the median of a
    monitor's values and ``spread`` the median distance from it. Both are exact and come
    from one row per monitor and distinct value, so a busy monitor shrinks before the
    shuffle. Monitors whose spread is zero give no rows.
    """
    monitor = ["pollutant", "county_id", "site_num", "poc"]
    measured = usable_readings(readings).where(F.col("value").isNotNull())
    values = measured.groupBy(*monitor, "value").agg(F.count("*").alias("n"))
    usual = F.percentile("value", 0.5, F.col("n")).over(Window.partitionBy(*monitor))
    usually = (values.withColumn("usual", usual).groupBy(*monitor, "usual")
               .agg(F.percentile(F.abs(F.col("value") - F.col("usual")), 0.5, F.col("n")).alias("spread"))
               .where("spread > 0"))
    rows, stats = measured.alias("r"), usually.alias("m")
    same = F.lit(True)
    for name in monitor:
        same = same & F.col(f"r.{name}").eqNullSafe(F.col(f"m.{name}"))
    return (rows.join(stats, same)
            .where(exceeds(F.abs(F.col("value") - F.col("usual")), k * F.col("spread")))
            .select("r.pollutant", "hour", "r.county_id", "r.site_num", "r.poc", "value", "loaded_at", "usual", "spread"))
