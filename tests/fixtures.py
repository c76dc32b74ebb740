"""Small hand-written inputs with known answers (all rows are made up for the tests)."""

from __future__ import annotations

from datetime import datetime

from airtrace.operators.readings import RAW_COLUMNS

# Made-up readings: (file, state code, county code, state, county, lat, lon, date, time, measurement).
EDGE_READINGS = [
    ("co.csv", "01", "001", "Alpha", "Lake", "33.5", "-86.5", "2019-01-02", "00:00", "0.25"),
    ("co.csv", "01", "001", "Alpha", "Lake", "33.25", "-86.75", "2019-01-02", "00:00", "0.75"),
    ("no2.csv", "01", "001", "Alpha", "Lake", "33.75", "-86.25", "2019-01-02", "00:00", "10"),
    ("ozone.csv", "01", "001", "Alpha", "Lake", "33.5", "-86.5", "2019-01-02", "00:00", "0.0625"),
    ("so2.csv", "01", "001", "Alpha", "Lake", "33.5", "-86.5", "2019-01-02", "00:00", "-0.125"),
    ("pm10.csv", "01", "001", "Alpha", "Lake", "33.5", "-86.5", "2019-01-02", "00:00", "20"),
    ("pm25.csv", "01", "001", "Alpha", "Lake", "33.5", "-86.5", "2019-01-02", "00:00", "9.5625"),
    ("pm25.csv", "02", "001", "Beta", "Lake", "40.0", "-100.0", "2019-01-02", "00:00", "30"),
    ("pm25.csv", "02", "001", "Beta", "Lake", "40.0", "-100.0", "2019-01-02", "00:00", "abc"),
    ("ozone.csv", "02", "001", "Beta", "Lake", "", "", "2019-01-02", "00:00", "0.004"),
    ("pm25.csv", "02", "003", "Beta", "O'Neil", "41.0", "-101.0", "2019-01-02", "00:00", "30"),
    ("co.csv", "02", "003", "Beta", "O'Neil", "41.5", "-101.5", "2019-01-02", "00:00", "0"),
    ("co.csv", "02", "005", "Beta", "Quiet", "42.0", "-102.0", "2019-01-02", "00:00", ""),
    ("co.csv", None, "007", "Beta", "Keyless", "43.0", "-103.0", "2019-01-02", "00:00", "5"),
    ("co.csv", "01", "001", "Alpha", "Lake", "33.5", "-86.5", "2019-01-02", "00:30", "99"),
    ("co.csv", "01", "001", "Alpha", "Lake", "33.5", "-86.5", "2019-01-02", "01:00", "2"),
    ("co.csv", "01", "001", "Alpha", "Lake", "33.5", "-86.5", "2019-01-01", "00:00", "99"),
    ("co.csv", "01", "001", "Alpha", "Lake", "33.5", "-86.5", "2019-01-03", "00:00", "99"),
]

# Made-up subscriptions, including a repeat, markup in a name, lower case and an unknown county.
EDGE_SUBSCRIBERS = [
    ("a@example.com", "Ada", "Alpha", "Lake"),
    ("a@example.com", "Ada", "Alpha", "Lake"),
    ("b@example.com", "<b>Bo</b>", "Beta", "O'Neil"),
    ("c@example.com", "Cy", "beta", "lake"),
    ("d@example.com", "Di", "Beta", "Nowhere"),
]

RAW_SCHEMA = ", ".join(f"{c} string" for c in RAW_COLUMNS) + ", loaded_at timestamp"


def raw_rows(rows, loaded_at=datetime(2019, 1, 2, 3, 0)):
    """Expand short reading tuples to full raw rows (unused text columns NULL)."""
    out = []
    for i, (f, sc, cc, sn, cn, lat, lon, d, t, m) in enumerate(rows):
        values = dict.fromkeys(RAW_COLUMNS)
        values.update(source_file=f, state_code=sc, county_code=cc, state_name=sn, county_name=cn,
                      latitude=lat, longitude=lon, date_gmt=d, time_gmt=t, sample_measurement=m)
        stamp = loaded_at[i] if isinstance(loaded_at, list) else loaded_at
        out.append(tuple(values[c] for c in RAW_COLUMNS) + (stamp,))
    return out


def raw_frame(spark, rows=EDGE_READINGS, loaded_at=datetime(2019, 1, 2, 3, 0)):
    return spark.createDataFrame(raw_rows(rows, loaded_at), RAW_SCHEMA)


def subscribers_frame(spark, rows=EDGE_SUBSCRIBERS):
    return spark.createDataFrame(rows, "email string, name string, state string, county string")
