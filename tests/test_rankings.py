"""Per-hour leaderboards against a plain sort with the same tie rules, on random rows."""

from datetime import datetime, timedelta

from hypothesis import given, settings
from hypothesis import strategies as st

from airtrace.operators.rankings import top_per_hour
from airtrace.operators.snapshots import SNAPSHOT_COLUMNS

SCHEMA = ("hour timestamp, county_id string, state string, county string, co double, no2 double, "
          "o3 double, so2 double, pm10 double, pm25 double, latitude double, longitude double")


# Made-up snapshot rows for rankings: two hours, keys that share ids or names, coarse values (ties) and NULLs.
_keys = st.sampled_from([("01-001", "Ash", "Oak"), ("01-002", "Ash", "Oak"), ("01-002", "Ash", None),
                         ("02-001", None, "Elm"), ("02-001", "Birch", "Elm"), ("03-005", "Cedar", "Fir")])
_ranked_rows = st.lists(st.tuples(st.integers(min_value=0, max_value=1), _keys,
                                  st.one_of(st.none(), st.integers(min_value=0, max_value=3).map(float))),
                        max_size=12, unique_by=lambda t: (t[0], t[1]))


@settings(max_examples=15, deadline=None)
@given(rows=_ranked_rows, k=st.integers(min_value=1, max_value=4), nulls_first=st.booleans())
def test_per_hour_leaderboards_equal_a_plain_sort(spark, rows, k, nulls_first):
    start = datetime(2019, 5, 1, 0)
    data = [(start + timedelta(hours=h), *key, None, None, None, None, None, pm25, 1.0, 2.0)
            for h, key, pm25 in rows]
    snaps = spark.createDataFrame(data, SCHEMA).select(*SNAPSHOT_COLUMNS)
    got = sorted((r["hour"], r["rank"], r["county_id"], r["state"], r["county"], r["value"])
                 for r in top_per_hour(snaps, "pm25", k, nulls_first).collect())

    def text(v):
        return (v is not None, v or "")

    def order(row):
        v = row[9]
        missing = (v is not None) if nulls_first else (v is None)
        return (missing, -(v or 0.0), text(row[1]), text(row[2]), text(row[3]))

    want = []
    for hour in sorted({r[0] for r in data}):
        ranked = sorted((r for r in data if r[0] == hour), key=order)[:k]
        want += [(hour, i + 1, r[1], r[2], r[3], r[9]) for i, r in enumerate(ranked)]
    assert got == sorted(want, key=lambda t: (t[0], t[1]))
