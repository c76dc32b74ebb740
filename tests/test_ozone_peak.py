"""The daily 8-hour ozone peak against a brute-force count over every window."""

from datetime import datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airtrace.operators.readings import normalize_readings
from airtrace.operators.snapshots import county_hourly_ozone, ozone_8h_daily_peak
from tests.fixtures import raw_frame

SCHEMA = "hour timestamp, county_id string, o3 double"


def _rows():
    """Made-up hourly ozone means: gaps, a day boundary and NULL ozone."""
    start = datetime(2019, 3, 1, 14)
    rows = []
    # One county over 30 hours with a three-hour gap and a NULL ozone hour.
    for i in range(30):
        if i in (9, 10, 11):
            continue
        o3 = None if i == 20 else round(0.02 + 0.001 * ((i * 7) % 11), 3)
        rows.append((start + timedelta(hours=i), "01-001", o3))
    # Too sparse: never six hours in eight.
    for i in (0, 3, 6, 9, 12):
        rows.append((start + timedelta(hours=i), "02-002", 0.07))
    # Equal values in every hour: every window has the same mean.
    for i in range(10):
        rows.append((start + timedelta(hours=i), "03-003", 0.045))
    return rows


def test_hours_under_several_spellings_are_one_series(spark):
    # Made-up readings: eight hours in a row, the county's name spelled differently in every other one.
    rows = [("ozone.csv", "01", "001", "Alpha", ("Lake", "LAKE")[h % 2], "1", "1", "2019-01-02", f"0{h}:00", f"0.0{h + 1}")
            for h in range(8)]
    rows.append(("ozone.csv", "01", "001", "Alpha", None, "1", "1", "2019-01-02", "00:00", "0.03"))
    got = ozone_8h_daily_peak(county_hourly_ozone(normalize_readings(raw_frame(spark, rows)))).collect()
    # Hour 0 has the mean of 0.01 and 0.03. The windows from hours 0, 1 and 2 have eight, seven and six hours.
    assert [(r["county_id"], r["day"], r["windows"]) for r in got] == [("01-001", datetime(2019, 1, 2).date(), 3)]
    assert got[0]["peak_o3_8h"] == pytest.approx((0.03 + 0.04 + 0.05 + 0.06 + 0.07 + 0.08) / 6)


def _brute_force(rows, min_hours=6):
    series = {}
    for hour, county, o3 in rows:
        if o3 is not None:
            series.setdefault(county, []).append((hour, o3))
    out = {}
    for key, points in series.items():
        for h, _ in points:
            inside = [v for g, v in points if h <= g <= h + timedelta(hours=7)]
            if len(inside) >= min_hours:
                day_key = (key, h.date())
                mean = sum(inside) / len(inside)
                peak, n = out.get(day_key, (None, 0))
                out[day_key] = (mean if peak is None else max(peak, mean), n + 1)
    return out


@pytest.mark.parametrize("min_hours", [6, 8])
def test_daily_peak_equals_brute_force(spark, min_hours):
    rows = _rows()
    snaps = spark.createDataFrame(rows, SCHEMA)
    got = {(r["county_id"], r["day"]): (r["peak_o3_8h"], r["windows"])
           for r in ozone_8h_daily_peak(snaps, min_hours).collect()}
    want = _brute_force(rows, min_hours)
    assert got.keys() == want.keys()
    for k, (peak, n) in want.items():
        assert got[k][1] == n
        assert got[k][0] == pytest.approx(peak, rel=1e-12)
    assert not any(k[0] == "02-002" for k in got)


def test_daily_peak_adds_no_shuffle_after_the_window(spark):
    snaps = spark.createDataFrame(_rows(), SCHEMA)
    plan = ozone_8h_daily_peak(snaps)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


# Made-up series: up to three counties, hours within three days, values on a coarse grid so that
# equal window means (ties) are common.
_series = st.lists(
    st.tuples(st.sampled_from(["04-001", "04-002", "05-001"]),
              st.integers(min_value=0, max_value=71),
              st.one_of(st.none(), st.integers(min_value=0, max_value=60).map(lambda v: v / 1000))),
    max_size=80, unique_by=lambda t: (t[0], t[1]))


@settings(max_examples=15, deadline=None)
@given(series=_series, min_hours=st.sampled_from([1, 6, 8]))
def test_daily_peak_equals_brute_force_on_random_series(spark, series, min_hours):
    start = datetime(2019, 6, 30, 0)
    rows = [(start + timedelta(hours=h), key, o3) for key, h, o3 in series]
    snaps = spark.createDataFrame(rows, SCHEMA)
    got = {(r["county_id"], r["day"]): (r["peak_o3_8h"], r["windows"])
           for r in ozone_8h_daily_peak(snaps, min_hours).collect()}
    want = _brute_force(rows, min_hours)
    assert got.keys() == want.keys()
    for k, (peak, n) in want.items():
        assert got[k][1] == n
        assert got[k][0] == pytest.approx(peak, rel=1e-12)
