"""The hand-written edge readings: every rule of the snapshot, ranking, lookup and digest jobs."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from airtrace.functions.calendar import standing_calendar_dates
from airtrace.operators import lookups, rankings, readings, reports
from airtrace.operators.readings import normalize_readings, restrict_to_calendar
from airtrace.operators.snapshots import align_pollutants, hourly_snapshots
from tests.fixtures import raw_frame

H0 = datetime(2019, 1, 2, 0, 0)

EXPECTED_CALENDAR_SNAPSHOTS = {
    (datetime(2019, 1, 2, 0), "01-001", "Alpha", "Lake"): (0.5, 10.0, 0.0625, -0.125, 20.0, 9.5625, 33.75, -86.25),
    (datetime(2019, 1, 2, 0), "02-001", "Beta", "Lake"): (None, None, 0.004, None, None, 30.0, 40.0, -100.0),
    (datetime(2019, 1, 2, 0), "02-003", "Beta", "O'Neil"): (0.0, None, None, None, None, 30.0, 41.5, -101.5),
    (datetime(2019, 1, 2, 0), "02-005", "Beta", "Quiet"): (None, None, None, None, None, None, 42.0, -102.0),
    (datetime(2019, 1, 2, 1), "01-001", "Alpha", "Lake"): (2.0, None, None, None, None, None, 33.5, -86.5),
}


def _as_dict(df):
    return {(r["hour"], r["county_id"], r["state"], r["county"]):
            tuple(r[c] for c in ("co", "no2", "o3", "so2", "pm10", "pm25", "latitude", "longitude"))
            for r in df.collect()}


@pytest.fixture(scope="module")
def current(spark):
    snaps = hourly_snapshots(restrict_to_calendar(raw_frame(spark), standing_calendar_dates()))
    return snaps.where(F.col("hour") == F.lit(H0)).cache()


def test_snapshots_with_reference_calendar(spark):
    snaps = hourly_snapshots(restrict_to_calendar(raw_frame(spark), standing_calendar_dates()))
    assert _as_dict(snaps) == EXPECTED_CALENDAR_SNAPSHOTS


def test_snapshots_of_every_hour_present(spark):
    snaps = _as_dict(hourly_snapshots(normalize_readings(raw_frame(spark))))
    assert len(snaps) == 7
    assert snaps[(datetime(2019, 1, 1, 0), "01-001", "Alpha", "Lake")][0] == 99.0
    assert snaps[(datetime(2019, 1, 3, 0), "01-001", "Alpha", "Lake")][0] == 99.0


def test_align_is_snapshots_without_location(spark):
    readings = normalize_readings(raw_frame(spark))
    aligned = {k: v for k, v in ((tuple(r[:4]), tuple(r[4:])) for r in align_pollutants(readings).collect())}
    snaps = {k: v[:6] for k, v in _as_dict(hourly_snapshots(readings)).items()}
    assert aligned == snaps


def test_overall_score(current):
    scores = {r["county_id"]: r["overall"] for r in lookups.scored(current).collect()}
    assert scores == {"01-001": 8.0, "02-001": None, "02-003": None, "02-005": None}


def test_top_pm25_both_null_orders(current):
    last = [r["county_id"] for r in rankings.top_pollutant(current, "pm25").orderBy("rank").collect()]
    assert last == ["02-001", "02-003", "01-001", "02-005"]
    first = rankings.rank_top(current.withColumn("value", F.col("pm25")), "value", nulls_first=True)
    assert [r["county_id"] for r in first.orderBy("rank").collect()] == ["02-005", "02-001", "02-003", "01-001"]


def test_unknown_pollutant_is_an_error(current):
    with pytest.raises(ValueError):
        rankings.top_pollutant(current, "pm25; drop table x")
    with pytest.raises(ValueError):
        lookups.select_pollutant(current, "CO")


def test_counties_of_beta(current):
    rows = lookups.list_counties(current, "Beta").orderBy("position").collect()
    assert [r["county"] for r in rows] == ["Lake", "O'Neil", "Quiet"]
    assert lookups.list_counties(current, "beta").count() == 0


def test_display_rules(current):
    rounded = {r["county_id"]: r for r in reports.display_rounded(current).collect()}
    assert rounded["01-001"]["so2"] == -0.12
    assert rounded["01-001"]["pm25"] == 9.56
    shown = {r["county_id"]: r for r in reports.display_text(current).collect()}
    assert shown["01-001"]["so2"] == "-0.12"
    assert shown["02-001"]["o3"] == "0"
    assert shown["02-003"]["co"] == "0"
    assert shown["02-005"]["co"] == "n/a"
    strict = {r["county_id"]: r for r in reports.display_text(current, zero_as_na=True).collect()}
    assert strict["02-001"]["o3"] == "n/a"
    assert strict["02-003"]["co"] == "n/a"


def test_county_detail_returns_every_id(spark):
    # Made-up: two county keys share both names in one hour.
    rows = [("co.csv", "05", "001", "Gamma", "Twin", "1", "1", "2019-01-02", "00:00", "1"),
            ("co.csv", "05", "002", "Gamma", "Twin", "2", "2", "2019-01-02", "00:00", "3")]
    snaps = hourly_snapshots(normalize_readings(raw_frame(spark, rows)))
    assert sorted(r["county_id"] for r in lookups.county_detail(snaps, "Gamma", "Twin").collect()) == ["05-001", "05-002"]
    firsts = lookups.first_county_row(snaps).collect()
    assert [r["county_id"] for r in firsts] == ["05-001"]


def test_null_names_form_one_group(spark):
    # Made-up: a county key whose name is missing in two pollutant files.
    rows = [("co.csv", "06", "001", "Delta", None, "1", "1", "2019-01-02", "00:00", "1"),
            ("no2.csv", "06", "001", "Delta", None, "1", "1", "2019-01-02", "00:00", "2")]
    snaps = hourly_snapshots(normalize_readings(raw_frame(spark, rows))).collect()
    assert len(snaps) == 1 and snaps[0]["co"] == 1.0 and snaps[0]["no2"] == 2.0


def test_nan_and_infinity_are_missing(spark):
    # Made-up measurements that are not finite numbers, and numbers padded with spaces.
    rows = [("co.csv", "07", "001", "Eps", "One", "1", "1", "2019-01-02", "00:00", v)
            for v in ("NaN", "Infinity", "-Infinity", "ERR", " 4 ", "1e999", "0x10")]
    values = [r["value"] for r in normalize_readings(raw_frame(spark, rows)).collect()]
    assert values == [None, None, None, None, 4.0, None, None]


def test_hour_parsing_rules(spark):
    # Made-up dates and times around the parsing rules.
    cases = [("2019-01-02", "00:00"), ("2019-1-2", "00:00"), ("2019-01-02", "00:30"),
             ("2019-02-30", "01:00"), ("2019-01-02", "24:00"), ("2019-01-02", "23:00")]
    rows = [("co.csv", "08", "001", "Z", "Z", "1", "1", d, t, "1") for d, t in cases]
    hours = [r["hour"] for r in normalize_readings(raw_frame(spark, rows)).collect()]
    assert hours == [datetime(2019, 1, 2, 0), None, None, None, None, datetime(2019, 1, 2, 23)]


def _significant_digits(text: str) -> str:
    mantissa = text.lstrip("-").lower().split("e")[0].replace(".", "")
    return mantissa.strip("0") or "0"


def _python_display(x):
    """The pages' rule in plain Python: floor((x + 2^-52) * 100 + 0.5) / 100, shown without trailing zeros."""
    import math
    if x is None:
        return None, "n/a"
    r = math.floor((x + 2.0 ** -52) * 100.0 + 0.5) / 100.0 if abs(x) < 1e15 else x
    text = ("%.2f" % r).rstrip("0").rstrip(".")
    return r, "0" if text == "-0" else text


def test_only_lines_that_may_repeat_are_grouped_by_their_text(spark):
    # Made-up lines: one comes three times, one twice without a site, the others once.
    lines = [str(i) for i in range(50)] + ["7", "7", None, None]
    raw = spark.range(1).select(F.explode(F.array(*[F.lit(line) for line in lines])).alias("site_num")).select(
        *[F.col("site_num") if c == "site_num" else F.lit("x").alias(c) for c in readings.RAW_COLUMNS],
        F.timestamp_seconds(F.lit(0)).alias("loaded_at"))
    found = readings.repeated_raw_readings(raw)
    assert {(r["site_num"], r["copies"]) for r in found.collect()} == {("7", 3), (None, 2)}
    assert "BroadcastHashJoin" in found._jdf.queryExecution().executedPlan().toString()
