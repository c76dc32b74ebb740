"""Neighbouring counties: the search grid, estimates and episodes against plain computations on made-up places."""

import math
import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from airtrace.catalog import POLLUTANTS
from airtrace.functions.geography import cell, cells_within, distance_km
from airtrace.operators import regions

START = datetime(2019, 1, 2)
SNAPSHOTS = ("hour timestamp, county_id string, state string, county string, "
             + ", ".join(f"{p} double" for p in POLLUTANTS) + ", latitude double, longitude double")


def distance(a, b):
    (p, q), (r, s) = a, b
    half = math.sin(math.radians(r - p) / 2) ** 2 + math.cos(math.radians(p)) * math.cos(math.radians(r)) * math.sin(math.radians(s - q) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(half)))


def places(draw, n):
    """Made-up places: some in one region, some across the date line, some near a pole."""
    near = lambda lat, lon: (lat + draw.uniform(-4, 4), (lon + draw.uniform(-4, 4) + 180) % 360 - 180)
    return [near(*draw.choice([(40, -90), (60, 180), (86, 20), (-2, 0)])) for _ in range(n)] + [(90.0, 0.0), (90.0, 170.0), (-90.0, 5.0)]


@pytest.mark.parametrize("reach", [30, 250, 3000, 25000])
def test_grid_finds_every_point_within_reach(spark, reach):
    spots = places(random.Random(reach), 80)
    table = spark.createDataFrame([(i, *p) for i, p in enumerate(spots)], "i int, lat double, lon double")
    around = table.select("i", "lat", "lon", F.explode(cells_within(F.col("lat"), F.col("lon"), reach)).alias("cell"))
    homes = table.select(F.col("i").alias("j"), F.col("lat").alias("to_lat"), F.col("lon").alias("to_lon"), cell(F.col("lat"), F.col("lon"), reach).alias("cell"))
    met = around.join(homes, "cell")
    found = [tuple(r) for r in met.where(distance_km(*map(F.col, ("lat", "lon", "to_lat", "to_lon"))) <= reach).select("i", "j").collect()]
    assert sorted(found) == sorted((i, j) for i, a in enumerate(spots) for j, b in enumerate(spots) if distance(a, b) <= reach)
    if reach == 30:
        assert met.count() < len(spots) ** 2 / 3


def test_estimates_equal_plain_computation(spark):
    draw = random.Random(1)
    rows = []
    for i, place in enumerate(places(draw, 60)):
        for hour in range(3):
            values = [draw.choice([None, draw.uniform(-1, 50)]) for _ in POLLUTANTS]
            rows.append((START + timedelta(hours=hour), f"c{i}", "S", draw.choice(["x", None]), *values, *(place if i % 9 else (None, place[1]))))
    got = {(r.hour, r.county_id, r.pollutant): (r.estimate, r.donors) for r in regions.estimate_missing_measures(spark.createDataFrame(rows, SNAPSHOTS), 250).collect()}
    expected = {}
    for row in rows:
        for k, pollutant in enumerate(POLLUTANTS, 4):
            if row[k] is None:
                donors = [] if row[-2] is None else [(1 / (1 + distance(row[-2:], o[-2:])) ** 2, o[k]) for o in rows
                                                     if o[0] == row[0] and o[k] is not None and o[-2] is not None and distance(row[-2:], o[-2:]) <= 250]
                expected[row[0], row[1], pollutant] = (sum(w * v for w, v in donors) / sum(w for w, _ in donors) if donors else None, len(donors))
    assert got.keys() == expected.keys()
    for key, (estimate, donors) in expected.items():
        assert got[key][1] == donors and got[key][0] == (None if estimate is None else pytest.approx(estimate))
    assert any(d for _, d in expected.values()) and not all(d for _, d in expected.values())


def test_episodes_equal_plain_computation(spark):
    draw = random.Random(2)
    spots = {f"c{i:02}": p for i, p in enumerate(places(draw, 40))}
    spots["c05"] = (None, 3.0)
    passed = [(limit, START + timedelta(hours=hour), county, name, draw.uniform(50, 90))
              for limit in (1, 2) for hour in range(8) for county in spots for name in ("a", "b")[:draw.choice([0, 0, 1, 2])]]
    exceedances = spark.createDataFrame(passed, "limit_id long, hour timestamp, county_id string, county string, mean double")
    locations = spark.createDataFrame([(START + timedelta(hours=h), c, *p) for h in range(8) for c, p in spots.items()],
                                      "hour timestamp, county_id string, latitude double, longitude double")
    means = defaultdict(float)
    for limit, hour, county, _, mean in passed:
        if county != "c05":
            means[limit, hour, county] = max(mean, means[limit, hour, county])
    expected, left = [], set(means)
    while left:
        episode = {min(left)}
        reached = list(episode)
        while reached:
            limit, hour, county = reached.pop()
            touching = {c for c in left - episode if c[0] == limit and abs(c[1] - hour) <= timedelta(hours=1) and distance(spots[county], spots[c[2]]) <= 200}
            episode |= touching
            reached += touching
        left -= episode
        expected.append((*min(episode), max(c[1] for c in episode), len({c[2] for c in episode}), len(episode), max(means[c] for c in episode)))
    assert sorted(map(tuple, regions.regional_episodes(exceedances, locations).collect())) == sorted(expected)
    assert len(expected) > 10 and max(e[5] for e in expected) > 10
    assert regions.regional_episodes(exceedances.limit(0), locations).count() == 0
