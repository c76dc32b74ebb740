"""Versions of measurements and live publishing against plain searches on made-up arrivals."""

import random
import uuid
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from airtrace.operators import lateness, versions
from airtrace.plans import live
from airtrace.sources import tables

START = datetime(2019, 1, 2)
READINGS = ("pollutant string, hour timestamp, county_id string, state string, county string, latitude double, longitude double, "
            "value double, site_num string, poc string, loaded_at timestamp")


def _readings(spark, rows):
    """Made-up readings from (site, hour, value, minutes after the start at which it landed)."""
    return spark.createDataFrame([("o3", START + timedelta(hours=h), "c", "S", "x", 1.0, 1.0, v, site, None, START + timedelta(minutes=m))
                                  for site, h, v, m in rows], READINGS)


def test_versions_equal_a_plain_loop_and_fold_in_steps(spark, workdir):
    draw = random.Random(1)
    rows = [(draw.choice(["a", None]), draw.randrange(40), draw.choice([1.0, 2.0, 3.0, None]), draw.randrange(200)) for _ in range(900)]
    expected = []
    for site, hour in {r[:2] for r in rows}:
        landed = {}
        for s, h, v, m in rows:
            if (s, h) == (site, hour) and v is not None:
                landed[m] = max(v, landed.get(m, v))
        changes = [(m, v) for k, (m, v) in enumerate(sorted(landed.items())) if not k or v != sorted(landed.items())[k - 1][1]]
        ends = [m for m, _ in changes[1:]] + [None]
        expected += [(site, START + timedelta(hours=hour), v, START + timedelta(minutes=m), None if end is None else START + timedelta(minutes=end))
                     for (m, v), end in zip(changes, ends)]
    history = workdir + "/history"
    for first, last in ((0, 90), (90, 200), (90, 200)):
        versions.fold_readings(_readings(spark, [r for r in rows if first <= r[3] < last]), history)
    found = [(r.site_num, r.hour, r.value, r.valid_from, r.valid_to) for r in versions.read_history(spark, history).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_versions_are_found_without_gathering_readings_in_groups(spark):
    arrivals = _readings(spark, [("a", 1, 1.0, 5), ("a", 1, 3.0, 5), ("a", 1, 3.0, 9), ("a", 1, 1.0, 12)]).withColumn("valid_from", F.col("loaded_at"))
    found = versions.reading_versions(arrivals)
    assert "Aggregate" not in found._jdf.queryExecution().executedPlan().toString()
    assert [(r.value, r.valid_from.minute) for r in found.orderBy("valid_from").collect()] == [(3.0, 5), (1.0, 12)]


def test_triggers_show_the_newest_closed_hour(spark, workdir):
    draw = random.Random(2)
    rows = [("a", h, 1.0, 60 * h + draw.randrange(60, 300)) for h in range(60) if h % 7 for _ in range(3)]
    readings = _readings(spark, rows)
    triggers = [(i, START + timedelta(minutes=61 * i)) for i in range(70)] + [(5, START + timedelta(minutes=305))]
    table, data = f"live_{uuid.uuid4().hex[:8]}", workdir + "/live"
    publish = lambda some: live.publish_live_hours(spark.createDataFrame(some, "message_id long, publish_time timestamp"), readings, table, data)
    found = {r.message_id: (r.hour, r.rows) for r in publish(triggers).collect()}
    counts = {r.hour: r["count"] for r in lateness.closed_hour_snapshots(readings).groupBy("hour").count().collect()}
    for message, time in triggers:
        newest = max((START + timedelta(hours=h) for _, h, _, m in rows if START + timedelta(minutes=m) <= time), default=None)
        closed = [h for h in counts if newest and h + timedelta(hours=1) <= newest - timedelta(hours=1)]
        assert found[message] == ((max(closed), counts[max(closed)]) if closed else (None, None))
    assert len(found) == 70 and found[0] == (None, None)
    shown = lambda: {r.hour for r in tables.read_current(spark, table).select("hour").collect()}
    last = max(h for h, _ in found.values() if h)
    assert shown() == {last}
    publish(triggers[:30])
    assert shown() == {last}
