"""Raw reading files: headered CSVs (one per pollutant) read as text, by column name."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtrace.operators.readings import RAW_COLUMNS


def header_to_column(header: str) -> str:
    """Raw header text to our column name: ``State Code`` -> ``state_code``."""
    return "_".join(header.strip().lower().split())


def read_reading_file(spark: SparkSession, path: str) -> DataFrame:
    """One headered reading file, every column as text, selected by header name.

    Each file is read on its own so that files with different column orders
    are never bound by position. Columns a file lacks are NULL; extra
    columns are dropped. ``source_file`` is the file's name.
    """
    df = spark.read.option("header", True).option("inferSchema", False).csv(path)
    by_name = {header_to_column(c): c for c in df.columns}
    cols = [F.lit(os.path.basename(path.rstrip("/"))).alias("source_file")]
    for name in RAW_COLUMNS[1:]:
        cols.append(F.col(f"`{by_name[name]}`").alias(name) if name in by_name
                    else F.lit(None).cast("string").alias(name))
    return df.select(*cols)


def read_reading_files(spark: SparkSession, paths) -> DataFrame:
    """The union, by name, of several reading files (typically the six pollutant files)."""
    frames = [read_reading_file(spark, p) for p in paths]
    return reduce(DataFrame.unionByName, frames)


def read_raw_readings(spark: SparkSession, path, fmt: str = "parquet") -> DataFrame:
    """Raw readings as text columns from a Parquet table or from CSV reading files."""
    if fmt == "parquet":
        df = spark.read.parquet(path)
        cols = [F.col(c).cast("string").alias(c) if c in df.columns else F.lit(None).cast("string").alias(c)
                for c in RAW_COLUMNS]
        extra = [c for c in ("loaded_at",) if c in df.columns]
        return df.select(*cols, *extra)
    if fmt == "csv":
        return read_reading_files(spark, [path] if isinstance(path, str) else list(path))
    raise ValueError(f"unsupported raw format {fmt!r}")
