"""As-of lookups: what was the greatest value known by a given time?"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def greatest_so_far(asks: DataFrame, at: str, facts: DataFrame, when: Column, value: Column, name: str) -> DataFrame:
    """``asks`` with the greatest ``value`` among the ``facts`` whose time ``when`` is not after ``at``.

    Both meet in one table in time order and a running maximum answers, so there is no range
    join. The maximum runs within each day, and the maxima of the days before, one row each, carry over.
    """
    known = facts.groupBy(when.alias("time")).agg(F.max(value).alias("value")).select("time", "value", F.lit(None).alias("ask"))
    rows = known.union(asks.select(at, F.lit(None), F.struct(*asks.columns))).withColumn("day", F.floor(F.unix_seconds("time") / 86400))
    # Of equal times, facts come first.
    so_far = Window.partitionBy("day").orderBy("time", F.col("ask").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.orderBy("of_day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy(F.col("day").alias("of_day")).agg(F.max("value").alias("value")).select("of_day", F.max("value").over(earlier).alias("carried"))
    return (rows.withColumn("within", F.max("value").over(so_far)).where("ask IS NOT NULL")
            .join(days, F.col("day").eqNullSafe(F.col("of_day"))).select("ask.*", F.greatest("within", "carried").alias(name)))
