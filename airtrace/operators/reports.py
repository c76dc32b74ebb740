"""Display tables: rounded measures, page text and the six-row county report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtrace.catalog import COUNTY_PAGE_LABELS, POLLUTANTS
from airtrace.functions.display import display_round, display_value

KEYS = ("hour", "county_id", "state", "county")


def display_rounded(current: DataFrame) -> DataFrame:
    """Each of the six measures replaced by its displayed (rounded) value."""
    return current.select(*KEYS, *[display_round(p).alias(p) for p in POLLUTANTS])


def display_text(current: DataFrame, zero_as_na: bool = False) -> DataFrame:
    """Each of the six measures replaced by the text a county page shows."""
    return current.select(*KEYS, *[display_value(p, zero_as_na).alias(p) for p in POLLUTANTS])


def county_report(snapshots: DataFrame, labels=COUNTY_PAGE_LABELS) -> DataFrame:
    """Six ordered, labelled rows per snapshot row; missing measures stay as NULL rows."""
    entries = F.array(*[
        F.struct(F.lit(i).alias("position"), F.lit(label).alias("label"), F.col(code).alias("value"))
        for i, (code, label) in enumerate(labels, start=1)
    ])
    return snapshots.select(*KEYS, F.inline(entries))


def county_page_rows(current: DataFrame, zero_as_na: bool = False, labels=COUNTY_PAGE_LABELS) -> DataFrame:
    """The county page's six rows per county: label, unrounded value and shown text."""
    return (county_report(current, labels)
            .select("county_id", "state", "county", "position", "label", "value",
                    display_value("value", zero_as_na).alias("shown")))
