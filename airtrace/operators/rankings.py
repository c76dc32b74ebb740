"""Leaderboards: top counties by the overall score or by one pollutant.

Ties, and equal NULLs, are broken by county_id, state and county ascending
(binary text order, NULL first), so every ranking is deterministic. A
current-hour top-k is a ``TakeOrderedAndProject`` (k rows per task reach the
final merge); per-hour and per-metric leaderboards are windowed row numbers,
which Spark limits per partition before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtrace.catalog import POLLUTANTS, check_metric, check_pollutant
from airtrace.functions.display import display_value
from airtrace.functions.scores import metric_value, overall_score

TIE_BREAK = ("county_id", "state", "county")


def _order(value: str, nulls_first: bool) -> list[Column]:
    v = F.col(value)
    ties = [F.col(c).asc_nulls_first() for c in TIE_BREAK]
    return [v.desc_nulls_first() if nulls_first else v.desc_nulls_last(), *ties]


def rank_top(df: DataFrame, value: str, k: int = 10, nulls_first: bool = False) -> DataFrame:
    """The first ``k`` rows by ``value`` descending, with a 1-based ``rank`` column."""
    order = _order(value, nulls_first)
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def top_overall(current: DataFrame, k: int = 10, nulls_first: bool = False) -> DataFrame:
    """Top counties by overall score: rank, state, county, overall."""
    scored = current.withColumn("overall", overall_score())
    return rank_top(scored, "overall", k, nulls_first).select("rank", "state", "county", "overall")


def top_overall_located(current: DataFrame, k: int = 10) -> DataFrame:
    """The overall top ``k`` with keys and coordinates, as the leaderboard map receives it."""
    scored = current.withColumn("overall", overall_score())
    return rank_top(scored, "overall", k).select(
        "rank", "county_id", "state", "county", "latitude", "longitude", "overall")


def top_overall_reference_order(current: DataFrame, k: int = 10) -> DataFrame:
    """The overall top ``k`` with NULL scores first, as a descending SQL sort gives by default."""
    scored = current.withColumn("overall", overall_score())
    return rank_top(scored, "overall", k, nulls_first=True).select(
        "rank", "county_id", "state", "county", "overall")


def top_pollutant(current: DataFrame, pollutant: str, k: int = 10, nulls_first: bool = False) -> DataFrame:
    """Top counties by one pollutant: rank, keys, coordinates and value."""
    p = check_pollutant(pollutant)
    valued = current.withColumn("value", F.col(p))
    return rank_top(valued, "value", k, nulls_first).select(
        "rank", "county_id", "state", "county", "latitude", "longitude", "value")


def top_per_hour(snapshots: DataFrame, metric: str, k: int = 10, nulls_first: bool = False) -> DataFrame:
    """Every hour's leaderboard at once: the first ``k`` rows per hour by ``metric``."""
    check_metric(metric)
    w = Window.partitionBy("hour").orderBy(*_order("value", nulls_first))
    return (snapshots.withColumn("value", metric_value(metric))
            .withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("hour", "rank", "county_id", "state", "county", "latitude", "longitude", "value"))


def current_leaderboards(current: DataFrame, k: int = 10) -> DataFrame:
    """All seven leaderboards of one hour in one pass: overall and each pollutant."""
    metrics = F.array(*[F.struct(F.lit(m).alias("metric"), metric_value(m).alias("value"))
                        for m in ("overall",) + POLLUTANTS])
    long = current.select("county_id", "state", "county", "latitude", "longitude",
                          F.inline(metrics))
    w = Window.partitionBy("metric").orderBy(*_order("value", False))
    return (long.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("metric", "rank", "county_id", "state", "county", "latitude", "longitude", "value"))


def leaderboard_display(current: DataFrame, metric: str, k: int = 10) -> DataFrame:
    """The front page's table: rank, names and the value as displayed text."""
    check_metric(metric)
    if metric == "overall":
        top = top_overall(current, k).withColumnRenamed("overall", "value")
    else:
        top = top_pollutant(current, metric, k)
    return top.select("rank", "state", "county", display_value("value").alias("shown"))
