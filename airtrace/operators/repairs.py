"""Suggested counties for subscriptions whose typed names match none."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

cloudpickle.register_pickle_by_value(sys.modules[__name__])


@F.pandas_udf(StringType())
def name_key(names: pd.Series) -> pd.Series:
    """The same text for names that differ only in case, white space or composed characters.

    Spark has no function that composes characters.
    """
    return names.map(lambda n: None if n is None else " ".join(unicodedata.normalize("NFC", n.casefold()).split()))


def repair_subscriptions(subscribers: DataFrame, readings: DataFrame) -> DataFrame:
    """Every subscription that names no known county exactly, with the county it probably means.

    Of the counties whose names are alike, the smallest key is suggested, under its most
    frequent spelling. The suggestion is NULL if no county is alike or a name is missing.
    """
    known = (readings.where("county_id IS NOT NULL AND state IS NOT NULL AND county IS NOT NULL")
             .groupBy("county_id", "state", "county").agg(F.count("*").alias("n")))
    best = F.min(F.struct("county_id", (-F.col("n")).alias("rank"), "state", "county")).alias("best")
    alike = known.groupBy(name_key("state").alias("state_key"), name_key("county").alias("county_key")).agg(best)
    unmatched = subscribers.join(known.select("state", "county"), ["state", "county"], "left_anti")
    return (unmatched.withColumns({"state_key": name_key("state"), "county_key": name_key("county")})
            .join(alike, ["state_key", "county_key"], "left")
            .select("email", "name", "state", "county", F.col("best.county_id").alias("county_id"),
                    F.col("best.state").alias("suggested_state"), F.col("best.county").alias("suggested_county")))
