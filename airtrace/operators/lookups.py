"""Lookups on one hour's snapshots ("current" rows): projections, filters and name lists.

Names are matched exactly through column expressions; request text is never
pasted into SQL, so apostrophes are ordinary characters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtrace.catalog import check_pollutant
from airtrace.functions.scores import overall_score
from airtrace.operators.snapshots import SNAPSHOT_COLUMNS


def select_pollutant(current: DataFrame, pollutant: str) -> DataFrame:
    """Names, coordinates and one pollutant chosen at request time; unknown names raise."""
    p = check_pollutant(pollutant)
    return current.select("county_id", "state", "county", "latitude", "longitude",
                          F.col(p).alias("value"))


def filter_state(current: DataFrame, state: str) -> DataFrame:
    """Rows of one state, matched exactly; NULL matches nothing."""
    return current.where(F.col("state") == F.lit(state))


def county_detail(current: DataFrame, state: str, county: str) -> DataFrame:
    """Every row whose state and county equal the given names (several ids may share them)."""
    return (current.where((F.col("state") == F.lit(state)) & (F.col("county") == F.lit(county)))
            .select("county_id", "co", "o3", "so2", "no2", "pm25", "pm10",
                    "latitude", "longitude", "state", "county"))


def _positions(df: DataFrame, column: str) -> DataFrame:
    # The distinct names of one hour are few; numbering them needs one ordered pass.
    w = Window.orderBy(F.col(column).asc_nulls_last())
    return df.select(F.row_number().over(w).alias("position"), column)


def list_states(current: DataFrame) -> DataFrame:
    """Distinct state names in code-point order, NULL last, with 1-based positions."""
    return _positions(current.select("state").distinct(), "state")


def list_counties(current: DataFrame, state: str) -> DataFrame:
    """Distinct county names of one state, in code-point order, NULL last."""
    return _positions(filter_state(current, state).select("county").distinct(), "county")


def first_county_row(snapshots: DataFrame) -> DataFrame:
    """One row per (hour, state, county): the one with the smallest county_id."""
    w = Window.partitionBy("hour", "state", "county").orderBy(F.col("county_id").asc_nulls_first())
    return (snapshots.withColumn("_n", F.row_number().over(w))
            .where(F.col("_n") == 1).select(*SNAPSHOT_COLUMNS))


def scored(current: DataFrame, method: str = "sum_over_5") -> DataFrame:
    """Keys of each row with its overall score."""
    return current.select("hour", "county_id", "state", "county",
                          overall_score(method).alias("overall"))
