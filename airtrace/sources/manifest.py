"""Replay manifests: text files listing one hourly snapshot folder per line, in replay order."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airtrace.functions.parsing import hour_label
from airtrace.session import hadoop_fs, list_children, path_exists

# Characters a manifest line may end with that are not part of the path.
TRAILING = r"[/\r]+$"


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a UTF-8 manifest file in file order: ``line_no`` (from 0) and ``line``.

    The file is read whole (one line per hour, so it stays small) to keep
    the line order exact; the split is done by Spark.
    """
    text = spark.read.text(path, wholetext=True)
    # A final line break ends the last line; it does not start an empty one.
    body = F.regexp_replace(F.col("value"), "\n$", "")
    return text.select(F.posexplode(F.split(body, "\n"))).select(
        F.col("pos").cast("long").alias("line_no"), F.col("col").alias("line"))


def manifest_paths(lines: DataFrame) -> DataFrame:
    """Clean snapshot paths in replay order.

    Trailing ``/`` and carriage returns are removed, lines empty after that are
    skipped, ``seq`` numbers the kept lines from 1, and ``hour`` is parsed from
    the last path segment (``yyyy-MM-dd-HH:mm``; NULL if it does not parse).
    """
    path = F.regexp_replace(F.col("line"), TRAILING, "")
    kept = lines.select("line_no", path.alias("path")).where(F.col("path") != "")
    last = F.element_at(F.split(F.col("path"), "/"), -1)
    hour = F.try_to_timestamp(F.concat(last, F.lit(" +00:00")), F.lit("yyyy-MM-dd-HH:mm XXX"))
    # One row per manifest line: the numbering window is bounded by the number of hours.
    seq = F.row_number().over(Window.orderBy("line_no")).cast("long")
    return kept.select("line_no", seq.alias("seq"), "path", hour.alias("hour"))


def manifest_lines(hours: DataFrame, root: str = "store://hourly-snapshots") -> DataFrame:
    """Manifest lines for the distinct hours of ``hours``, ascending: ``root/yyyy-MM-dd-HH:mm/``."""
    distinct = hours.select("hour").where(F.col("hour").isNotNull()).distinct()
    line_no = (F.row_number().over(Window.orderBy("hour")) - 1).cast("long")
    return distinct.select(line_no.alias("line_no"),
                           F.concat(F.lit(root.rstrip("/") + "/"), hour_label("hour"), F.lit("/")).alias("line"))


def write_manifest(lines: DataFrame, path: str) -> None:
    """Write the lines as one UTF-8 text file at ``path``, one line per row, in ``line_no`` order.

    One task writes the (small, one line per hour) manifest into a staging
    folder of this call; its single part file is then renamed to ``path``.
    """
    spark = lines.sparkSession
    if path_exists(spark, path):
        raise FileExistsError(f"manifest already exists: {path}")
    staging = f"{path}._staging-{uuid.uuid4().hex[:12]}"
    (lines.repartition(1).sortWithinPartitions("line_no").select("line")
     .write.option("lineSep", "\n").text(staging))
    fs, _ = hadoop_fs(spark, staging)
    jpath = spark._jvm.org.apache.hadoop.fs.Path
    parts = [n for n in list_children(spark, staging) if n.startswith("part-")]
    if parts:
        fs.rename(jpath(f"{staging}/{parts[0]}"), jpath(path))
    else:
        fs.create(jpath(path)).close()
    fs.delete(jpath(staging), True)
