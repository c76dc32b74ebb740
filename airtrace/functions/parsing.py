"""Parsing raw reading text into typed columns, all as built-in Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from airtrace.catalog import SOURCE_FILES

# Characters a plain decimal number may be written with (sign, digits, point,
# exponent, surrounding white space). Text with any other character (NaN,
# Infinity, hex or suffixed forms) is not a number.
NUMBER_CHARS = "0123456789+-.eE \t\n\r"
DIGITS = "0123456789"

# Measurements that are whole nano-units (1e-9) are summed exactly in a long, so
# their means are the same bits whatever the row order or partitioning.
NANO = 1e9


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def county_key(state_code, county_code) -> Column:
    """``state_code-county_code`` exactly as written; NULL if either part is NULL."""
    return F.concat(_col(state_code), F.lit("-"), _col(county_code))


def _only_number_chars(t: Column) -> Column:
    return F.translate(t, NUMBER_CHARS, "") == ""


def parse_number(text) -> Column:
    """Text to a finite double; missing, empty, malformed, NaN or infinite give NULL.

    A cheap character check rules out the spellings the double cast would
    otherwise accept (NaN, Infinity, hex, type suffixes); the cast rejects
    everything else that is not a decimal number.
    """
    t = _col(text)
    value = t.try_cast("double")
    return F.when(_only_number_chars(t) & (F.abs(value) < F.lit(float("inf"))), value)


def pollutant_of_file(source_file) -> Column:
    """The pollutant code a raw file name stands for; NULL for any other name."""
    f = _col(source_file)
    expr = None
    for name, code in SOURCE_FILES.items():
        expr = (F.when(f == name, code) if expr is None else expr.when(f == name, code))
    return expr


def parse_hour(date_gmt, time_gmt) -> Column:
    """The UTC hour of a zero-padded ``yyyy-MM-dd`` date and an ``HH:00`` time.

    Times off the hour, unpadded or impossible dates give NULL. The instant is
    computed from the day number and the hour, so it does not depend on the
    session time zone.
    """
    d, t = _col(date_gmt), _col(time_gmt)
    date_shape = ((F.length(d) == 10) & (F.translate(d, DIGITS, "") == "--")
                  & (F.substring(d, 5, 1) == "-") & (F.substring(d, 8, 1) == "-"))
    time_shape = ((F.length(t) == 5) & (F.translate(t, DIGITS, "") == ":")
                  & (F.substring(t, 3, 3) == ":00"))
    day = d.try_cast("date")
    hh = F.substring(t, 1, 2).try_cast("int")
    seconds = F.unix_date(day).cast("long") * 86400 + hh.cast("long") * 3600
    return F.when(date_shape & time_shape & (hh <= 23), F.timestamp_seconds(seconds))


def hour_label(hour, pattern: str = "yyyy-MM-dd-HH:mm") -> Column:
    """Format an hour in UTC, by default as the snapshot folder name."""
    return F.date_format(F.to_utc_timestamp(_col(hour), F.current_timezone()), pattern)


def hour_raw_predicate(hour) -> Column:
    """Predicate on the raw ``date_gmt``/``time_gmt`` text that selects one UTC hour.

    It is implied by ``parse_hour(...) == hour`` and is plain string equality,
    so Parquet scans can push it down and skip row groups.
    """
    return (F.col("date_gmt") == hour.strftime("%Y-%m-%d")) & (F.col("time_gmt") == hour.strftime("%H:00"))
