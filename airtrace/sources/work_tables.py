"""Intermediate tables in the shared work folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from airtrace.session import hadoop_fs, new_work_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared work folder and read it back.

    Later steps then start from files that every executor can reach, so a lost
    executor costs no recomputation of what lies before.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def scratch(spark: SparkSession, purpose: str) -> Iterator:
    """Give a ``stored`` whose tables are removed when the block ends.

    For tables that nothing lazy refers to afterwards, such as those a model is fitted on.
    Inside the block, Spark removes a step's shuffle files as soon as the step is written.
    """
    made = []
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")

    def store(df: DataFrame) -> DataFrame:
        path = new_work_dir(spark, purpose)
        made.append(path)
        df.write.option("compression", "zstd").parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    try:
        yield store
    finally:
        spark.conf.set(setting, before)
        for path in made:
            fs, folder = hadoop_fs(spark, path)
            fs.delete(folder, True)
