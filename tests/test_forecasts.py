"""Forecasts on made-up series and on the test tables."""

import math
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from airtrace import jobs
from airtrace.operators import forecasts
from tests.compare import data_dir

START = datetime(2019, 1, 2)


def _series(spark, hours, later=0.0):
    """Made-up means with a daily course; those after the fourth day are raised by ``later``."""
    draw = random.Random(3)
    rows = [(county, "o3", START + timedelta(hours=h), level + 5 * math.sin(h * math.pi / 12) + draw.gauss(0, 2) + (later if h > 95 else 0))
            for county, level in (("a", 20), ("b", 40)) for h in range(hours)]
    rows.append(("new", "co", START + timedelta(hours=95), 3.0))
    return spark.createDataFrame(rows, "county_id string, pollutant string, hour timestamp, mean double")


def _found(df):
    return {(r.county_id, r.pollutant, r.hour): (r.forecast, r.actual) for r in df.collect()}


def test_forecasts_follow_the_daily_course_and_ignore_what_comes_later(spark):
    origin = START + timedelta(hours=95)
    found = _found(forecasts.forecast_next_day(_series(spark, 120), origin))
    assert len(found) == 72 and {h for _, _, h in found} == {origin + timedelta(hours=k) for k in range(1, 25)}
    errors = [abs(f - a) for f, a in found.values() if a is not None]
    assert len(errors) == 48 and sum(errors) / 48 < 3.5
    assert {f for (county, _, _), (f, _) in found.items() if county == "new"} == {3.0}
    changed = _found(forecasts.forecast_next_day(_series(spark, 120, later=1000.0), origin))
    assert {k: f for k, (f, _) in changed.items()} == {k: f for k, (f, _) in found.items()}


@pytest.mark.parametrize("dataset", ["sf0.001", "sf0.01"])
def test_forecasts_beat_the_last_value(spark, dataset):
    root = data_dir(dataset)
    found = jobs.forecast_next_day(spark, root)
    series = forecasts.hourly_series(jobs.parsed_readings(spark, root))
    first = found.agg(F.min("hour")).first()[0]
    last = series.where(F.col("hour") < F.lit(first)).groupBy("county_id", "pollutant").agg(F.max_by("mean", "hour").alias("last"))
    judged = found.where("actual IS NOT NULL").join(last, ["county_id", "pollutant"])
    size = judged.groupBy("pollutant").agg(F.avg(F.abs("actual")).alias("size"))
    error = lambda column: F.avg(F.abs(F.col(column) - F.col("actual")) / F.col("size"))
    row = judged.join(size, "pollutant").agg(error("forecast").alias("own"), error("last").alias("last")).first()
    assert row.own < 0.85 * row.last
    assert found.where("forecast IS NULL OR isnan(forecast)").count() == 0
