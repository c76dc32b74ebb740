"""Replay of stored hourly snapshots, one manifest entry per trigger delivery.

Each delivery of the hourly trigger runs ``ReplayPublisher.on_delivery``
once: it publishes the next unpublished manifest entry (replacing the
current table), and only then writes its progress record. The progress log
is one small JSON file per delivery, named by its sequence number and
written by the driver (as Spark's own streaming offset logs are); it is the
resume point: after a stop, the next delivery continues with the next entry.
Past the end of the manifest the current table is left unchanged.

A publisher that handles many deliveries reads ahead: one job stores the
hours of the next entries, twice as many each time, and a delivery then only
points the table at its hour. Hours that changed in between are read again.
"""

from __future__ import annotations

import json
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airtrace.catalog import POLLUTANTS
from airtrace.session import hadoop_fs, list_children
from airtrace.sources.manifest import manifest_paths
from airtrace.sources.snapshot_csv import FOLDER_FORMAT, folder_name, read_snapshot_folders
from airtrace.sources.tables import replace_table, store_hours

LOG_SCHEMA = ("seq bigint, message_id bigint, publish_time timestamp, line_no bigint, "
              "hour timestamp, rows bigint")
SNAPSHOT_SCHEMA = "hour timestamp, county_id string, state string, county string, " + ", ".join(
    f"{c} double" for c in (*POLLUTANTS, "latitude", "longitude"))
# Entries that one job reads ahead at most.
MOST_AHEAD = 512


def ordered_deliveries(messages: DataFrame) -> DataFrame:
    """Trigger deliveries in the order they are handled, numbered from 1; repeats count."""
    # One row per trigger message; the numbering is bounded by the number of triggers.
    w = Window.orderBy("publish_time", "message_id")
    return messages.select(F.row_number().over(w).cast("long").alias("seq"), "message_id", "publish_time")


def _iso_utc(value):
    """A timestamp as ISO-8601 text in UTC (naive values are in the local time zone, as collected)."""
    if value is None:
        return None
    if value.tzinfo is None:
        value = value.astimezone()
    return value.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ")


def _named_hour(folder: str) -> int | None:
    """The hour that a folder is named after, in epoch seconds; None for other names."""
    name = folder.rsplit("/", 1)[-1]
    try:
        hour = datetime.strptime(name, FOLDER_FORMAT)
    except ValueError:
        return None
    return int(hour.replace(tzinfo=timezone.utc).timestamp()) if folder_name(hour) == name else None


class ReplayPublisher:
    """Publishes manifest entries in order into a current table, logging each delivery."""

    def __init__(self, spark: SparkSession, manifest_lines: DataFrame, store_root: str,
                 table: str, data_root: str, log_root: str):
        self.spark = spark
        # One entry per manifest line (one per hour), looked up by position.
        self.entries = {r["seq"]: r for r in manifest_paths(manifest_lines)
                        .select("seq", "line_no", "path", "hour").collect()}
        self.store_root = store_root.rstrip("/")
        self.table = table
        self.data_root = data_root
        self.log_root = log_root
        self._published = None
        self._ahead = {}  # per folder read ahead: its files then, where its rows are stored, and their number
        self._ahead_until = 0
        self._ahead_next = 1

    def published_count(self) -> int:
        """Deliveries already handled: the number of progress records (one folder listing)."""
        if self._published is None:
            self._published = sum(1 for n in list_children(self.spark, self.log_root) if n.endswith(".json"))
        return self._published

    def log(self) -> DataFrame:
        """The progress log: one row per handled delivery."""
        if self.published_count() == 0:
            return self.spark.createDataFrame([], LOG_SCHEMA)
        return self.spark.read.schema(LOG_SCHEMA).json(self.log_root)

    def _record(self, seq, message_id, publish_time, line_no, hour, rows) -> None:
        record = {"seq": seq, "message_id": message_id, "publish_time": _iso_utc(publish_time),
                  "line_no": line_no, "hour": _iso_utc(hour), "rows": rows}
        fs, _ = hadoop_fs(self.spark, self.log_root)
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.log_root}/{seq:010d}.json")
        out = fs.create(path, True)
        try:
            out.write(bytearray((json.dumps(record) + "\n").encode("utf-8")))
        finally:
            out.close()

    def _folder(self, entry) -> str:
        return f"{self.store_root}/{entry['path'].rsplit('/', 1)[-1]}"

    def _files(self, folder: str) -> list | None:
        """Name, size and time of each file in ``folder``; None if there is no such folder."""
        fs, path = hadoop_fs(self.spark, folder)
        if not fs.exists(path):
            return None
        return sorted((s.getPath().getName(), s.getLen(), s.getModificationTime()) for s in fs.listStatus(path))

    def _read_ahead(self, seq: int) -> None:
        """Store the hours of the entries from ``seq`` on in one job, as Parquet folders of their own."""
        entries = [self.entries[n] for n in range(seq, seq + self._ahead_next) if n in self.entries]
        self._ahead, self._ahead_until = {}, seq + self._ahead_next
        self._ahead_next = min(2 * self._ahead_next, MOST_AHEAD)
        files = {folder: self._files(folder) for folder in {self._folder(e) for e in entries} if _named_hour(folder) is not None}
        found = [folder for folder in files if files[folder] is not None]
        if found:
            root = f"{self.data_root.rstrip('/')}/{self.table}-{uuid.uuid4().hex[:12]}"
            stored = store_hours(read_snapshot_folders(self.spark, found), root)
            rows = {r["at"]: r["count"] for r in self.spark.read.parquet(root).groupBy("at").count().collect()} if stored else {}
            self._ahead = {folder: (files[folder], stored[hour], rows[hour]) for folder in found
                           if (hour := _named_hour(folder)) in stored}

    def _publish(self, seq: int, folder: str) -> int:
        """Replace the current table with the rows of ``folder``, none if it is missing; return their number."""
        if seq >= self._ahead_until:
            self._read_ahead(seq)
        files = self._files(folder)
        known, location, rows = self._ahead.get(folder, (None, None, None))
        if files is not None and files == known:
            replace_table(self.spark.read.schema(SNAPSHOT_SCHEMA).parquet(location), self.table, self.data_root, location)
            return rows
        if files is not None:
            current = read_snapshot_folders(self.spark, [folder])
        elif self.spark.catalog.tableExists(self.table):
            current = self.spark.createDataFrame([], self.spark.table(self.table).schema)
        else:
            return 0
        return replace_table(current, self.table, self.data_root).count()

    def on_delivery(self, message_id: int, publish_time: datetime) -> None:
        """Handle one trigger delivery: publish the next entry, then advance the log."""
        seq = self.published_count() + 1
        entry = self.entries.get(seq)
        if entry is None:
            line_no, hour, rows = None, None, None
        else:
            line_no, hour, rows = entry["line_no"], entry["hour"], self._publish(seq, self._folder(entry))
        self._record(seq, message_id, publish_time, line_no, hour, rows)
        self._published = seq
