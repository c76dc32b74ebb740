"""Catalog tables: the current-hour table replaced as one step, and append-only tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtrace.session import list_children


def _table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def replace_table(df: DataFrame, name: str, data_root: str, location: str | None = None) -> DataFrame:
    """Replace table ``name`` with ``df`` as one metadata step.

    The rows are first written to a new folder under ``data_root``, unless they are those of
    the Parquet folder ``location`` already; only then is the table pointed at the folder. If
    the write fails, the table still shows its previous rows. Earlier folders are left in
    place for the retention policy.
    """
    spark = df.sparkSession
    if location is None:
        location = f"{data_root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
        df.write.parquet(location)
    if _table_exists(spark, name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
        spark.sql(f"REFRESH TABLE {name}")
    else:
        spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{location}'")
    return spark.table(name)


def store_hours(df: DataFrame, root: str) -> dict[int, str]:
    """Write the rows of all hours in one job to the new folder ``root``; return each hour's own folder.

    Hours are in epoch seconds, ascending; rows without an hour are left out.
    """
    rows = df.where(F.col("hour").isNotNull()).withColumn("at", F.unix_seconds("hour"))
    rows.write.partitionBy("at").parquet(root)
    hours = sorted(int(name.split("=", 1)[1]) for name in list_children(df.sparkSession, root) if name.startswith("at="))
    return {hour: f"{root}/at={hour}" for hour in hours}


def create_empty_table(spark: SparkSession, name: str, schema: str, location: str) -> None:
    """Create a Parquet table with no rows at ``location`` (append target)."""
    spark.createDataFrame([], schema).write.parquet(location)
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{location}'")


def append_rows(rows: DataFrame, name: str) -> DataFrame:
    """Append rows to table ``name`` as new files; existing rows are never rewritten."""
    rows.write.insertInto(name)
    spark = rows.sparkSession
    spark.sql(f"REFRESH TABLE {name}")
    return spark.table(name)


def read_current(spark: SparkSession, name: str) -> DataFrame:
    """Read table ``name`` as it is now.

    The table may have been re-pointed by another session (a streaming
    query's ``foreachBatch`` runs in its own session), so the cached
    relation is refreshed first.
    """
    spark.catalog.refreshTable(name)
    return spark.table(name)
