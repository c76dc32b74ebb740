"""Per-county scores computed from the six pollutant means."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from airtrace.catalog import POLLUTANTS


def overall_score(method: str = "sum_over_5") -> Column:
    """The county's overall score.

    ``sum_over_5`` is the leaderboard's published formula: the six means (mixed
    units) added in storage order and divided by five; NULL if any is NULL.
    ``mean_present`` averages whichever means are present; NULL if none are.
    """
    if method == "sum_over_5":
        total = F.col(POLLUTANTS[0])
        for p in POLLUTANTS[1:]:
            total = total + F.col(p)
        return total / F.lit(5.0)
    if method == "mean_present":
        total = F.coalesce(F.col(POLLUTANTS[0]), F.lit(0.0))
        present = F.col(POLLUTANTS[0]).isNotNull().cast("int")
        for p in POLLUTANTS[1:]:
            total = total + F.coalesce(F.col(p), F.lit(0.0))
            present = present + F.col(p).isNotNull().cast("int")
        return F.when(present > 0, total / present)
    raise ValueError(f"unknown overall score method {method!r}")


def metric_value(metric: str) -> Column:
    """The value a leaderboard ranks by: the overall score or one pollutant mean."""
    if metric == "overall":
        return overall_score()
    return F.col(metric)
