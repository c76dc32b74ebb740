"""Limits, alerts, suspect readings and suggested counties on small made-up rows."""

from datetime import datetime

from pyspark.sql import functions as F

from airtrace.operators import limits, repairs
from airtrace.operators.readings import normalize_readings
from airtrace.operators.snapshots import hourly_snapshots
from tests.fixtures import raw_frame, subscribers_frame

LIMITS = [(1, "pm25", "severe", 50.0, "ug"), (2, "pm25", "high", 20.0, "ug"), (3, "pm25", "severe", 0.05, "mg")]


def _pm25(hour, value, county="Lake", code="001"):
    return ("pm25.csv", "01", code, "Alpha", county, "1", "1", "2019-01-02", f"{hour:02}:00", value)


def _readings(spark, rows, unit="ug"):
    raw = raw_frame(spark, rows).withColumn("units_of_measure", F.lit(unit))
    return normalize_readings(raw, keep=("units_of_measure", "site_num", "poc", "loaded_at"))


def _exceedances(spark, readings):
    table = spark.createDataFrame(LIMITS, "limit_id long, pollutant string, level string, hourly_limit double, units_of_measure string")
    return limits.pollutant_exceedances(readings, table)


def test_limits_apply_in_their_own_unit_and_must_be_passed(spark):
    rows = [_pm25(0, "40"), _pm25(0, "80"), _pm25(1, "50"), _pm25(2, "20"), _pm25(3, None)]
    got = {(r.hour.hour, r.limit_id, r.mean) for r in _exceedances(spark, _readings(spark, rows)).collect()}
    assert got == {(0, 1, 60.0), (0, 2, 60.0), (1, 2, 50.0)}
    assert _exceedances(spark, _readings(spark, rows, None)).count() == 0


def test_alerts_start_once_and_reach_every_subscription(spark):
    rows = [_pm25(h, "60") for h in (0, 1, 3)] + [_pm25(0, "70", code="002")]
    readings = _readings(spark, rows)
    people = subscribers_frame(spark, [("a@example.com", "<b>", "Alpha", "Lake"), ("a@example.com", "<b>", "Alpha", "Lake"),
                                       ("b@example.com", None, None, "Lake")])
    got = limits.pollution_alerts(people, hourly_snapshots(readings), _exceedances(spark, readings), "sender").collect()
    # Hour 1 continues hour 0, and the second county of that name has the greater key.
    assert sorted((r.hour.hour, r.recipient, r.county_id, r["mean"]) for r in got) == [
        (0, "a@example.com", "01-001", 60.0)] * 2 + [(3, "a@example.com", "01-001", 60.0)] * 2
    assert "&lt;b&gt;" in got[0].html and "60 ug" in got[0].html


def test_suspect_readings_lie_far_from_the_monitors_median(spark):
    rows = [_pm25(h, str(v)) for h, v in enumerate([10, 11, 12, 13, 14, 22, 22.5, 500, 500])]
    rows += [_pm25(h, v, code="002") for h, v in enumerate(["5", "5", "5", "900"])]
    got = limits.suspect_readings(_readings(spark, rows)).collect()
    # Usual 14; distances 0 1 2 3 4 8 8.5 486 486.
    assert [(r.value, r.usual, r.spread) for r in got] == [(500.0, 14.0, 4.0)] * 2
    assert limits.suspect_readings(_readings(spark, rows), k=2).count() == 3


def test_repairs_ignore_case_spaces_and_composition_only(spark):
    rows = [_pm25(0, "1", "Doña  Ana"), _pm25(1, "1", "Doña Ana"), _pm25(2, "1", "Doña Ana"), _pm25(0, "1", "Lake", "003")]
    typed = [("alpha", " doña ANA "), ("Alpha", "Dona Ana"), ("Alpha", "Lake"), (None, "lake"), ("ALPHA", "lake")]
    people = subscribers_frame(spark, [("a@example.com", "A", *names) for names in typed])
    got = {(r.state, r.county): (r.county_id, r.suggested_state, r.suggested_county)
           for r in repairs.repair_subscriptions(people, _readings(spark, rows)).collect()}
    assert got == {typed[0]: ("01-001", "Alpha", "Doña Ana"), typed[1]: (None,) * 3, typed[3]: (None,) * 3,
                   typed[4]: ("01-003", "Alpha", "Lake")}


def test_alert_hours_are_utc_hours(spark):
    got = _exceedances(spark, _readings(spark, [_pm25(5, "60")])).where("limit_id = 1").first()
    assert got.hour == datetime(2019, 1, 2, 5)
