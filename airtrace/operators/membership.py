"""Filtering a large table by the keys of another without shuffling it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITMAP_BITS, PAGE_BITS = 27, 1 << 15


def marked_members(rows: DataFrame, key: Column, members: DataFrame, member_key: Column) -> DataFrame:
    """The ``rows`` with ``possible``: true if the row's key is among the members' keys, and for few other rows.

    The members' keys mark bits in a bitmap of fixed size (16 MB), which every task gets in pages. The
    more members there are, the more other rows are marked; a join afterwards settles it.
    """
    place = lambda hashed: F.shiftrightunsigned(hashed, 64 - BITMAP_BITS)
    page = lambda at: F.floor(at / PAGE_BITS)
    # Keys meet by page first, or every task would send a bitmap of its own.
    places = members.select(place(member_key).alias("place")).withColumn("page", page(F.col("place"))).repartition("page")
    pages = (places.groupBy("page")
             .agg(F.bitmap_construct_agg(F.col("place") % PAGE_BITS).alias("bits")))
    marked = F.expr(f"getbit(CAST(conv(hex(substring(bits, CAST(place % {PAGE_BITS} DIV 8 AS INT) + 1, 1)), 16, 10) AS INT), CAST(place % 8 AS INT)) = 1")
    placed = rows.withColumn("place", place(key)).withColumn("page", page(F.col("place")))
    return placed.join(F.broadcast(pages), "page", "left").select(*rows.columns, F.coalesce(marked, F.lit(False)).alias("possible"))


def possible_members(rows: DataFrame, key: Column, members: DataFrame, member_key: Column) -> DataFrame:
    """The ``rows`` whose key is among the members' keys, and few others."""
    return marked_members(rows, key, members, member_key).where("possible").select(rows.columns)
