"""airtrace: hourly air-quality analytics on Spark.

Raw pollutant readings become one row per county and GMT hour (six pollutant
means plus a location). Rankings, lookups, JSON exports, display tables and
subscriber digests are built on those hourly snapshots, in batch and as
Structured Streaming jobs.
"""

__version__ = "0.1.0"
