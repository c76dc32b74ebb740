"""Hourly snapshots from a stream of raw readings, written once their hour has closed.

Readings count in the order of their landing time ``loaded_at``. With M the
greatest hour that landed before a reading and L the allowed lateness, the
reading is late, and dropped, when ``hour + 1h <= M - L``. An hour closes when
the greatest hour seen makes every further reading of it late.

Each micro-batch applies the rule by landing time and carries the readings of
open hours over to the next one. How files are grouped into batches therefore
changes no row, as long as batches follow landing order and none splits a
landing time.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airtrace.operators.lateness import closing_time, flag_late
from airtrace.operators.readings import RAW_COLUMNS, READING_COLUMNS, normalize_readings, usable_readings
from airtrace.operators.snapshots import hourly_snapshots
from airtrace.session import hadoop_fs, list_children
from airtrace.sources.snapshot_store import write_store

RAW_SCHEMA = ", ".join(f"{c} string" for c in RAW_COLUMNS) + ", loaded_at timestamp"
KEPT_COLUMNS = READING_COLUMNS + ("units_of_measure",)
_READING_SCHEMA = ("pollutant string, hour timestamp, county_id string, state string, county string, "
                   "latitude double, longitude double, value double, units_of_measure string")
_KEPT_SCHEMA = f"{_READING_SCHEMA}, open int"


def last_before(spark: SparkSession, root: str, batch_id: int) -> str | None:
    """The folder that the latest earlier batch wrote under ``root``."""
    earlier = [int(n) for n in list_children(spark, root) if n.isdigit() and int(n) < batch_id]
    return f"{root}/{max(earlier)}" if earlier else None


class BatchFolders:
    """Folders that a stream writes under ``root``, one for each batch.

    A repeated batch needs the folder before its own; older ones have served and are removed.
    """

    def __init__(self, root: str, schema: str):
        self.root, self.schema, self.made = root, schema, []

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """What the batch before this one wrote; no rows if it is the first."""
        folder = last_before(spark, self.root, batch_id)
        return spark.read.schema(self.schema).parquet(folder) if folder else spark.createDataFrame([], self.schema)

    def write(self, rows: DataFrame, batch_id: int, *by: str) -> DataFrame:
        """Write this batch's rows, partitioned by columns if given, and read them back."""
        spark, folder = rows.sparkSession, f"{self.root}/{batch_id}"
        rows.write.mode("overwrite").partitionBy(*by).parquet(folder)
        if folder not in self.made:
            self.made.append(folder)
        while len(self.made) > 2:
            fs, path = hadoop_fs(spark, self.made.pop(0))
            fs.delete(path, True)
        return spark.read.schema(self.schema).parquet(folder)


def start_closed_hours_stream(raw_stream: DataFrame, checkpoint: str, use: Callable[[DataFrame, int, int], None],
                              lateness: timedelta = timedelta(hours=1), trigger: dict | None = None) -> StreamingQuery:
    """Call ``use(closed, newest, batch_id)`` for each batch of raw readings.

    ``closed`` has the kept readings of all hours that this batch closes, and ``newest`` is the
    greatest hour seen so far, in epoch seconds. A batch that runs again after a failure gets
    the same rows again.
    """
    root = checkpoint.rstrip("/")
    arrivals = BatchFolders(f"{root}/arrived_readings", f"{_READING_SCHEMA}, loaded_at timestamp")
    kept = BatchFolders(f"{root}/kept_readings", _KEPT_SCHEMA)
    greatest_hour = lambda df: df.agg(F.max(F.unix_seconds("hour"))).first()[0]

    def take(batch: DataFrame, batch_id: int) -> None:
        # Parsed once; the steps below read it several times.
        arrived = arrivals.write(usable_readings(normalize_readings(batch, keep=("units_of_measure", "loaded_at"))), batch_id)
        waiting = kept.before(batch.sparkSession, batch_id).where("open = 1")
        # The greatest hour is never closed, so the waiting readings always hold it.
        seen = greatest_hour(waiting)
        newest = max(seen or 0, greatest_hour(arrived) or 0)
        on_time = flag_late(arrived, lateness, seen).where("NOT late")
        held = waiting.select(*KEPT_COLUMNS).union(on_time.select(*KEPT_COLUMNS))
        still_open = (closing_time(lateness) > newest).cast("int")
        use(kept.write(held.withColumn("open", still_open), batch_id, "open").where("open = 0"), newest, batch_id)

    writer = raw_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(take)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def start_snapshot_stream(raw_stream: DataFrame, store_root: str, checkpoint: str,
                          lateness: timedelta = timedelta(hours=1), trigger: dict | None = None) -> StreamingQuery:
    """Append each closed hour's snapshots to the snapshot store; a repeated batch replaces the same hours."""
    def write(closed: DataFrame, newest: int, batch_id: int) -> None:
        write_store(hourly_snapshots(closed), store_root, mode="replace_hours")

    return start_closed_hours_stream(raw_stream, checkpoint, write, lateness, trigger)


def read_raw_stream(spark: SparkSession, path: str, schema=RAW_SCHEMA, fmt: str = "parquet",
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw readings as a file stream with a declared schema (streams cannot infer one safely).

    CSV headers are checked against the schema's names, so a file with
    reordered or different columns fails instead of binding by position.
    """
    reader = spark.readStream.schema(schema).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True).option("enforceSchema", False)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)
