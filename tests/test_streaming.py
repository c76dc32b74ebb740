"""Streaming jobs: watermark semantics, restarts from checkpoints and idempotent per-hour sinks."""

import os
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from airtrace.operators.lateness import closed_hour_snapshots, flag_late, late_readings_dropped
from airtrace.operators.readings import RAW_COLUMNS, normalize_readings
from airtrace.operators.snapshots import hourly_snapshots
from airtrace.sources import tables
from airtrace.streaming.alerts import read_events, start_alert_stream
from airtrace.streaming.snapshots import read_raw_stream, start_snapshot_stream
from tests.fixtures import RAW_SCHEMA, raw_frame, raw_rows

T0 = datetime(2019, 1, 2, 6, 0)

# Made-up readings in landing order: (file, state code, county code, names, coordinates, date, time, value).
ARRIVALS = [
    ("co.csv", "01", "001", "Alpha", "Lake", "1.0", "1.0", "2019-01-02", "00:00", "1.0"),
    ("co.csv", "01", "001", "Alpha", "Lake", "1.0", "1.0", "2019-01-02", "03:00", "3.0"),
    ("co.csv", "01", "001", "Alpha", "Lake", "1.0", "1.0", "2019-01-02", "00:00", "5.0"),
    ("no2.csv", "01", "002", "Alpha", "Hill", "2.0", "2.0", "2019-01-02", "01:00", "7.0"),
    ("co.csv", "01", "001", "Alpha", "Lake", "1.5", "1.5", "2019-01-02", "02:00", "4.0"),
    ("pm25.csv", "01", "003", "Alpha", "Dale", "3.0", "3.0", "2019-01-02", "05:00", "9.0"),
    ("no2.csv", "01", "001", "Alpha", "Lake", "0.5", "0.5", "2019-01-02", "03:00", "2.0"),
]


def _stamps(n):
    return [T0 + timedelta(minutes=i) for i in range(n)]


def _write_arrival_files(folder, rows, start=0):
    """One Parquet file per landing time, with modification times in landing order."""
    os.makedirs(folder, exist_ok=True)
    full = raw_rows(rows, _stamps(len(rows) + start)[start:])
    names = list(RAW_COLUMNS) + ["loaded_at"]
    for i, row in enumerate(full, start=start):
        table = pa.table({n: [v] for n, v in zip(names, row)},
                         schema=pa.schema([(n, pa.string()) for n in RAW_COLUMNS] + [("loaded_at", pa.timestamp("us", tz="UTC"))]))
        path = os.path.join(folder, f"part-{i:05d}.parquet")
        pq.write_table(table, path)
        os.utime(path, (1_600_000_000 + i, 1_600_000_000 + i))


def _raw_schema(spark):
    return spark.createDataFrame([], RAW_SCHEMA).schema


def _run_snapshot_stream(spark, inbox, store, checkpoint, files=1):
    stream = read_raw_stream(spark, inbox, _raw_schema(spark), "parquet", max_files_per_trigger=files)
    query = start_snapshot_stream(stream, store, checkpoint, trigger={"availableNow": True})
    query.awaitTermination()


def _sorted(df):
    return sorted(df.collect(), key=str)


def test_late_readings_are_the_ones_left_out(spark):
    readings = normalize_readings(raw_frame(spark, ARRIVALS, _stamps(len(ARRIVALS))), keep=("loaded_at",))
    late = late_readings_dropped(readings).orderBy("loaded_at").collect()
    assert [(r["county_id"], r["hour"], r["max_hour_seen"]) for r in late] == [
        ("01-001", datetime(2019, 1, 2, 0), datetime(2019, 1, 2, 3)),
        ("01-002", datetime(2019, 1, 2, 1), datetime(2019, 1, 2, 3)),
        ("01-001", datetime(2019, 1, 2, 3), datetime(2019, 1, 2, 5)),
    ]


def test_finding_late_readings_does_not_shuffle_them(spark):
    readings = normalize_readings(raw_frame(spark, ARRIVALS, _stamps(len(ARRIVALS))), keep=("loaded_at",))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = flag_late(readings)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def _snapshot_hours(spark):
    # Made-up readings for three hours; hour 01 has a county the other hours lack.
    rows = [("co.csv", "01", "001", "Alpha", "Lake", "1", "1", "2019-01-02", f"0{h}:00", str(h)) for h in (0, 1, 2)]
    rows.append(("co.csv", "01", "002", "Alpha", "Hill", "1", "1", "2019-01-02", "01:00", "8"))
    return hourly_snapshots(normalize_readings(raw_frame(spark, rows)))


def test_replay_publishes_in_order_and_resumes(spark, workdir):
    from airtrace.plans.replay import ReplayPublisher
    from airtrace.sources import snapshot_csv
    snaps = _snapshot_hours(spark)
    store = os.path.join(workdir, "hours")
    snapshot_csv.write_hourly_csv(snaps, store)
    # Made-up manifest lines: two hours, a blank line, an hour without a folder.
    lines = spark.createDataFrame(
        [(0, "s://h/2019-01-02-01:00/"), (1, "s://h/2019-01-02-00:00\r"), (2, ""), (3, "s://h/2019-01-02-05:00/")],
        "line_no bigint, line string")
    log_root, data = os.path.join(workdir, "log"), os.path.join(workdir, "current")
    first = ReplayPublisher(spark, lines, store, "t_replay", data, log_root)
    first.on_delivery(11, datetime(2019, 1, 2, 1, 5))
    assert {r["hour"] for r in tables.read_current(spark, "t_replay").collect()} == {datetime(2019, 1, 2, 1)}
    # A new publisher (after a stop) resumes at the next entry.
    again = ReplayPublisher(spark, lines, store, "t_replay", data, log_root)
    for i, t in enumerate((12, 13, 14)):
        again.on_delivery(t, datetime(2019, 1, 2, 2 + i, 5))
    assert {r["hour"] for r in tables.read_current(spark, "t_replay").collect()} == set()
    got = [(r["seq"], r["message_id"], r["line_no"], r["hour"], r["rows"])
           for r in again.log().orderBy("seq").collect()]
    assert got == [(1, 11, 0, datetime(2019, 1, 2, 1), 2), (2, 12, 1, datetime(2019, 1, 2, 0), 1),
                   (3, 13, 3, datetime(2019, 1, 2, 5), 0), (4, 14, None, None, None)]


def test_replay_reads_ahead_but_shows_changed_hours_as_they_are(spark, workdir, monkeypatch):
    from airtrace.plans import replay
    from airtrace.sources import snapshot_csv
    snaps, store = _snapshot_hours(spark), os.path.join(workdir, "hours")
    snapshot_csv.write_hourly_csv(snaps, store)
    # Made-up manifest that goes through the three hours four times.
    lines = spark.createDataFrame([(i, f"s://h/2019-01-02-0{i % 3}:00/") for i in range(12)], "line_no bigint, line string")
    reads, real = [], replay.read_snapshot_folders
    monkeypatch.setattr(replay, "read_snapshot_folders", lambda spark, folders: reads.append(len(folders)) or real(spark, folders))
    publisher = replay.ReplayPublisher(spark, lines, store, "t_ahead", os.path.join(workdir, "current"), os.path.join(workdir, "log"))
    for i in range(12):
        if i == 10:
            snapshot_csv.write_hourly_csv(snaps.where("hour = '2019-01-02 01:00:00' AND county_id = '01-002'"), store, overwrite=True)
        publisher.on_delivery(i, datetime(2019, 1, 2, i, 5))
        assert {r["hour"].hour for r in tables.read_current(spark, "t_ahead").collect()} == {i % 3}
    assert [r["rows"] for r in publisher.log().orderBy("seq").collect()] == [1, 2, 1] * 3 + [1, 1, 1]
    assert reads == [1, 2, 3, 3, 1]


def test_failed_publish_is_retried(spark, workdir, monkeypatch):
    from airtrace.plans import replay
    from airtrace.sources import snapshot_csv
    snapshot_csv.write_hourly_csv(_snapshot_hours(spark), os.path.join(workdir, "hours"))
    lines = spark.createDataFrame([(0, "s://h/2019-01-02-00:00/"), (1, "s://h/2019-01-02-01:00/")],
                                  "line_no bigint, line string")
    publisher = replay.ReplayPublisher(spark, lines, os.path.join(workdir, "hours"), "t_retry",
                                       os.path.join(workdir, "current"), os.path.join(workdir, "log"))
    real = replay.replace_table

    def failing(*args, **kwargs):
        raise IOError("made-up write failure for the test")

    monkeypatch.setattr(replay, "replace_table", failing)
    try:
        publisher.on_delivery(1, datetime(2019, 1, 2, 0, 5))
    except IOError:
        pass
    assert publisher.published_count() == 0
    monkeypatch.setattr(replay, "replace_table", real)
    publisher.on_delivery(2, datetime(2019, 1, 2, 0, 6))
    assert [(r["seq"], r["message_id"], r["line_no"]) for r in publisher.log().collect()] == [(1, 2, 0)]


# Made-up CO values per hour in landing order; a limit of 5 is passed in hours 0 to 2, 4 (a late reading
# changes nothing) and 9, hour 3 has no reading, and the last hours are never closed.
ALERT_ARRIVALS = [("co.csv", "01", "001", "Alpha", "Lake", "1", "1", "2019-01-02", f"{hour:02}:00", value)
                  for hour, value in [(0, "6"), (1, "7"), (2, "9"), (4, "8"), (5, "1"), (8, "2"), (4, "-99"), (9, "6"), (10, "7"), (12, "1")]]


def test_alerts_open_and_close_once_however_batches_fall(spark, workdir):
    limits = spark.createDataFrame([(1, "co", "severe", 5.0, "ppm")], "limit_id long, pollutant string, level string, hourly_limit double, units_of_measure string")
    arrivals = raw_frame(spark, ALERT_ARRIVALS, _stamps(len(ALERT_ARRIVALS))).withColumn("units_of_measure", F.lit("ppm")).orderBy("loaded_at").collect()

    def run(name, parts, files):
        inbox, events, ckpt = (os.path.join(workdir, name, n) for n in ("inbox", "events", "ckpt"))
        done = 0
        for part in parts:
            for i in range(done, part):
                spark.createDataFrame([arrivals[i]], _raw_schema(spark)).coalesce(1).write.mode("append").parquet(inbox)
            done = part
            stream = read_raw_stream(spark, inbox, _raw_schema(spark), "parquet", max_files_per_trigger=files)
            start_alert_stream(stream, limits, events, ckpt, trigger={"availableNow": True}).awaitTermination()
        return sorted((r.hour.hour, r.event, r.hours, r.peak) for r in read_events(spark, events).collect())

    expected = [(0, "opened", 1, 6.0), (3, "closed", 3, 9.0), (4, "opened", 1, 8.0), (5, "closed", 1, 8.0), (9, "opened", 1, 6.0)]
    assert run("whole", [10], 100) == expected
    assert run("restarted", [2, 5, 6, 10], 1) == expected
