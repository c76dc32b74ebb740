"""Hourly snapshot CSV folders: one headered CSV file per GMT hour, folder named ``yyyy-MM-dd-HH:mm``.

This is the publication layout the current-hour loader reads. All hours are
written by one Spark job (repartitioned by hour so each hour is one file)
into a staging folder of this run, then each hour folder is renamed into
place. Existing hour folders make the write fail unless an overwrite of
those hours is asked for; replaced folders are moved aside, never deleted.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtrace.catalog import POLLUTANTS
from airtrace.functions.parsing import hour_label
from airtrace.session import hadoop_fs, list_children, shared_dir

FOLDER_FORMAT = "%Y-%m-%d-%H:%M"
CSV_COLUMNS = ("county_id", "state", "county") + POLLUTANTS + ("latitude", "longitude")
# Read-side stand-in for "no value": an empty unquoted field becomes it (and then NULL), while a
# quoted empty field stays an empty string.
READ_NULL = "\u0000"
# An older header layout: State and County capitalised.
LEGACY_HEADER = {"state": "State", "county": "County"}

# Every column as text, in the order of the files; a declared schema lets quoted names hold line breaks.
TEXT_SCHEMA = ", ".join(f"{c} string" for c in CSV_COLUMNS)


def folder_name(hour: datetime) -> str:
    return hour.strftime(FOLDER_FORMAT)


def _csv_frame(snapshots: DataFrame, legacy_header: bool) -> DataFrame:
    names = {c: (LEGACY_HEADER.get(c, c) if legacy_header else c) for c in CSV_COLUMNS}
    return snapshots.select(hour_label("hour").alias("_folder"),
                            *[F.col(c).alias(names[c]) for c in CSV_COLUMNS])


def _writer(df: DataFrame):
    # Names keep leading and trailing spaces; an empty name is written quoted, NULL as an empty field.
    return (df.write.option("header", True).option("emptyValue", '""').option("encoding", "UTF-8")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))


def write_hourly_csv(snapshots: DataFrame, root: str, overwrite: bool = False,
                     legacy_header: bool = False) -> list[str]:
    """Write one CSV folder per hour that has rows; return the folder names written.

    Raises ``FileExistsError`` if a folder exists and ``overwrite`` is false.
    With ``overwrite``, a replaced hour folder is moved aside to
    ``root/_replaced-<run>/`` (nothing is deleted) and the new one renamed in.
    """
    spark = snapshots.sparkSession
    shared_dir(spark)
    # Materialized once: the hour list and the write both read it.
    frame = _csv_frame(snapshots, legacy_header).checkpoint(eager=True)
    # The hours are bounded by the time span, not by the data volume.
    folders = sorted(r["_folder"] for r in frame.select("_folder").distinct().collect())
    root = root.rstrip("/")
    existing = set(list_children(spark, root))
    clash = [f for f in folders if f in existing]
    if clash and not overwrite:
        raise FileExistsError(f"hour folders already exist under {root}: {clash[:5]}")
    if not folders:
        return folders
    run = uuid.uuid4().hex[:12]
    staging = f"{root}/_staging-{run}"
    _writer(frame.repartition("_folder")).partitionBy("_folder").csv(staging)
    fs, _ = hadoop_fs(spark, root)
    path = spark._jvm.org.apache.hadoop.fs.Path
    if clash:
        fs.mkdirs(path(f"{root}/_replaced-{run}"))
    for name in list_children(spark, staging):
        if not name.startswith("_folder="):
            continue
        label = unquote(name[len("_folder="):])
        if label in existing:
            fs.rename(path(f"{root}/{label}"), path(f"{root}/_replaced-{run}/{label}"))
        fs.rename(path(f"{staging}/{name}"), path(f"{root}/{label}"))
    # The staging folder was created by this call; only its empty shell remains.
    fs.delete(path(staging), True)
    return folders


def read_snapshot_folders(spark: SparkSession, folders) -> DataFrame:
    """Typed snapshot rows read from hour folders; the hour comes from each folder's name.

    Folders may be named ``yyyy-MM-dd-HH:mm`` or ``hour_key=yyyy-MM-dd-HH``.

    Folders are passed as paths (no glob through their names). Either header
    case is accepted, and ``county_id`` stays text so leading zeros survive.
    """
    df = (spark.read.option("header", True).option("inferSchema", False)
          .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
          .option("nullValue", READ_NULL).option("multiLine", True).schema(TEXT_SCHEMA).csv(list(folders)))
    folder = F.element_at(F.split(F.col("_metadata.file_path"), "/"), -2)
    folder = F.regexp_replace(folder, "%3A", ":")
    # Either layout: a folder named yyyy-MM-dd-HH:mm, or a partition folder hour_key=yyyy-MM-dd-HH.
    hour = F.coalesce(
        F.try_to_timestamp(F.concat(folder, F.lit(" +00:00")), F.lit("yyyy-MM-dd-HH:mm XXX")),
        F.try_to_timestamp(F.concat(F.regexp_extract(folder, "^hour_key=(.*)$", 1), F.lit(" +00:00")),
                           F.lit("yyyy-MM-dd-HH XXX")))
    cols = [hour.alias("hour")]
    for c in CSV_COLUMNS:
        src = F.col(c)
        cols.append(src.alias(c) if c in ("county_id", "state", "county") else src.cast("double").alias(c))
    return df.select(*cols)


def read_snapshot_hour(spark: SparkSession, root: str, hour: datetime) -> DataFrame:
    """The rows of one stored hour folder."""
    return read_snapshot_folders(spark, [f"{root.rstrip('/')}/{folder_name(hour)}"])


def folder_report(spark: SparkSession, root: str, folders) -> DataFrame:
    """Per folder: data files and data rows (header lines excluded)."""
    paths = [f"{root.rstrip('/')}/{f}" for f in folders]
    if not paths:
        return spark.createDataFrame([], "folder string, files bigint, rows bigint")
    df = spark.read.option("header", True).option("multiLine", True).schema(TEXT_SCHEMA).csv(paths)
    folder = F.regexp_replace(F.element_at(F.split(F.col("_metadata.file_path"), "/"), -2), "%3A", ":")
    rows = df.select(folder.alias("folder"), F.col("_metadata.file_path").alias("file")) \
        .groupBy("folder").agg(F.count(F.lit(1)).alias("rows"))
    fs, _ = hadoop_fs(spark, root)
    jvm = spark._jvm
    counts = []
    for f in folders:
        statuses = fs.listStatus(jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{f}"))
        counts.append((f, sum(1 for s in statuses
                              if s.isFile() and not s.getPath().getName().startswith(("_", ".")))))
    files = spark.createDataFrame(counts, "folder string, files bigint")
    return files.join(rows, "folder", "left").select(
        "folder", "files", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))
