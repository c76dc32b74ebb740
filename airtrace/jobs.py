"""Ready-to-run jobs over a folder of tables: each takes ``(spark, root)`` and returns a DataFrame.

``root`` holds the Parquet tables ``aq_readings``, ``subscribers``,
``hour_manifest``, ``trigger_messages`` and ``pollutant_limits``. Jobs that need a parameter the
folder cannot supply (an hour, a state, a pollutant) use the documented
default or pick it from the data deterministically; the parameterised
library functions are in ``airtrace.operators``.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtrace.functions.calendar import standing_calendar_dates, utc_timestamp
from airtrace.operators import (digests, exports, forecasts, lateness, limits, lookups, monitors, percentiles, rankings,
                                readings, regions, repairs, reports, snapshots, versions)
from airtrace.plans import batch, live, outputs
from airtrace.session import new_work_dir, read_table
from airtrace.sources import database, manifest, snapshot_csv, snapshot_store, tables
from airtrace.sources.work_tables import stored
from airtrace.streaming import alerts, publishing
from airtrace.streaming import snapshots as stream_snapshots

DEFAULT_POLLUTANT = "pm25"
DEFAULT_SENDER = "alerts@airtrace.example"


def raw_readings(spark: SparkSession, root: str) -> DataFrame:
    """The raw readings table: every reading line as text."""
    return read_table(spark, root, "aq_readings")


def parsed_readings(spark: SparkSession, root: str) -> DataFrame:
    """The raw readings parsed into typed rows."""
    return readings.normalize_readings(raw_readings(spark, root))


def all_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Hourly snapshots of every hour present in the raw readings."""
    return snapshots.hourly_snapshots(parsed_readings(spark, root))


def current_hour(spark: SparkSession, root: str) -> datetime:
    """The latest hour with a usable reading: the hour the current table shows."""
    hour = snapshots.latest_hour(parsed_readings(spark, root))
    if hour is None:
        raise ValueError(f"no usable readings under {root}")
    return hour


def current_snapshots(spark: SparkSession, root: str, hour: datetime | None = None) -> DataFrame:
    """Snapshot rows of one hour, computed from that hour's readings only."""
    hour = hour or current_hour(spark, root)
    return snapshots.hourly_snapshots(readings.filter_hour(raw_readings(spark, root), hour))


# Readings ---------------------------------------------------------------------------------

def normalize_readings(spark, root):
    """Every raw line as a typed reading: pollutant, UTC hour, county key, names, location, value."""
    return parsed_readings(spark, root)


def reject_bad_readings(spark, root):
    """Write the quarantine table of unusable raw lines and return it."""
    quarantine = new_work_dir(spark, "quarantine")
    outputs.quarantine_bad_readings(raw_readings(spark, root), quarantine)
    return spark.read.parquet(quarantine)


def repeated_raw_readings(spark, root):
    """Raw lines sent more than once, with their copy count and first and last landing time."""
    return readings.repeated_raw_readings(raw_readings(spark, root))


def county_name_conflicts(spark, root):
    """County keys reported under more than one spelling, with readings per spelling."""
    return readings.county_name_conflicts(parsed_readings(spark, root))


def filter_hour(spark, root):
    """The parsed readings of the latest hour (the hour the current table shows)."""
    return readings.filter_hour(raw_readings(spark, root), current_hour(spark, root))


def restrict_to_calendar(spark, root):
    """Parsed readings on the standing calendar's days (days 1 and 2 of each month of 2019, not 1 January)."""
    return readings.restrict_to_calendar(raw_readings(spark, root), standing_calendar_dates())


# Snapshots --------------------------------------------------------------------------------

def county_hour_means(spark, root):
    """Long-form means per county, names, hour and pollutant."""
    return snapshots.county_hour_means(parsed_readings(spark, root))


def pollutant_locations(spark, root):
    """One coordinate pair per county key, pollutant and hour."""
    return snapshots.pollutant_locations(parsed_readings(spark, root))


def county_locations(spark, root):
    """The coordinate pair each county key shows in each hour."""
    return snapshots.county_locations(parsed_readings(spark, root))


def align_pollutants(spark, root):
    """Six pollutant means side by side per county, names and hour, without location."""
    return snapshots.align_pollutants(parsed_readings(spark, root))


def snapshot_coverage_by_hour(spark, root):
    """Per hour: county rows, complete rows, rows per pollutant and rows with a location."""
    return snapshots.snapshot_coverage_by_hour(all_snapshots(spark, root))


def county_location_changes(spark, root):
    """Hours where a county's chosen location differs from its previous hour."""
    return snapshots.county_location_changes(county_locations(spark, root))


def busiest_county_id(spark, root) -> str:
    """The county key with the most usable readings (ties: smallest key)."""
    row = (readings.usable_readings(parsed_readings(spark, root))
           .groupBy("county_id").count()
           .orderBy(F.col("count").desc(), F.col("county_id").asc()).first())
    return row["county_id"]


def county_hourly_history(spark, root):
    """Every hour of the busiest county key, with its overall score."""
    return snapshots.county_hourly_history(all_snapshots(spark, root), busiest_county_id(spark, root))


# Current hour -----------------------------------------------------------------------------

def current_hour_table(spark, root):
    """The current table: every county row of the latest hour."""
    return current_snapshots(spark, root)


def overall_score(spark, root):
    """The published overall score (six means over five) of each current county."""
    return lookups.scored(current_snapshots(spark, root), "sum_over_5")


def overall_score_mean_present(spark, root):
    """The mean of whichever pollutant means each current county has."""
    return lookups.scored(current_snapshots(spark, root), "mean_present")


def select_pollutant(spark, root):
    """PM2.5 with names and coordinates for every current county."""
    return lookups.select_pollutant(current_snapshots(spark, root), DEFAULT_POLLUTANT)


def busiest_state(current: DataFrame) -> str | None:
    """The state with the most current rows (ties: smallest name); a data-derived default."""
    row = (current.where(F.col("state").isNotNull()).groupBy("state").count()
           .orderBy(F.col("count").desc(), F.col("state").asc()).first())
    return None if row is None else row["state"]


def shared_county_name(current: DataFrame):
    """The (state, county) pair shared by the most county ids (ties: smallest names)."""
    row = (current.where(F.col("state").isNotNull() & F.col("county").isNotNull())
           .groupBy("state", "county").agg(F.count_distinct("county_id").alias("ids"))
           .orderBy(F.col("ids").desc(), "state", "county").first())
    return (None, None) if row is None else (row["state"], row["county"])


def filter_state(spark, root):
    """Current rows of the state with the most counties."""
    current = current_snapshots(spark, root)
    return lookups.filter_state(current, busiest_state(current))


def county_detail(spark, root):
    """Current values of the county name pair shared by the most county keys."""
    current = current_snapshots(spark, root)
    state, county = shared_county_name(current)
    return lookups.county_detail(current, state, county)


def list_states(spark, root):
    """Distinct state names of the current hour, in order."""
    return lookups.list_states(current_snapshots(spark, root))


def list_counties(spark, root):
    """Distinct county names of the busiest state in the current hour, in order."""
    current = current_snapshots(spark, root)
    return lookups.list_counties(current, busiest_state(current))


def first_county_row(spark, root):
    """One snapshot row per hour and name pair: the smallest county key."""
    return lookups.first_county_row(all_snapshots(spark, root))


# Rankings ---------------------------------------------------------------------------------

def top_overall(spark, root):
    """Top ten current counties by overall score, as the leaderboard page receives them."""
    return rankings.top_overall(current_snapshots(spark, root))


def top_overall_located(spark, root):
    """The overall top ten with keys and coordinates, for the leaderboard map."""
    return rankings.top_overall_located(current_snapshots(spark, root))


def top_overall_reference_order(spark, root):
    """The overall top ten with missing scores first."""
    return rankings.top_overall_reference_order(current_snapshots(spark, root))


def top_pollutant(spark, root):
    """Top ten current counties by PM2.5, with coordinates."""
    return rankings.top_pollutant(current_snapshots(spark, root), DEFAULT_POLLUTANT)


def top_per_hour(spark, root):
    """Every hour's PM2.5 top ten at once."""
    return rankings.top_per_hour(all_snapshots(spark, root), DEFAULT_POLLUTANT)


def current_leaderboards(spark, root):
    """All seven leaderboards of the current hour (overall and each pollutant) in one table."""
    return rankings.current_leaderboards(current_snapshots(spark, root))


def leaderboard_display(spark, root):
    """The front page's PM2.5 table with values shown as rounded text."""
    return rankings.leaderboard_display(current_snapshots(spark, root), DEFAULT_POLLUTANT)


# Exports and display ----------------------------------------------------------------------

def leaderboard_json(spark, root):
    """Each hour's PM2.5 leaderboard as the map page's JSON document."""
    return exports.leaderboard_json(all_snapshots(spark, root), DEFAULT_POLLUTANT)


def county_json(spark, root):
    """The county page's JSON document for every name pair and hour."""
    return exports.county_json(all_snapshots(spark, root))


def county_list_json(spark, root):
    """Per state of the current hour, the county dropdown's JSON list."""
    return exports.county_list_json(current_snapshots(spark, root))


def display_round(spark, root):
    """Current measures rounded by the pages' display rule."""
    return reports.display_rounded(current_snapshots(spark, root))


def display_value(spark, root):
    """Current measures as the text a county page shows."""
    return reports.display_text(current_snapshots(spark, root))


def county_report(spark, root):
    """Six ordered, labelled pollutant rows per snapshot row."""
    return reports.county_report(all_snapshots(spark, root))


def county_page_rows(spark, root):
    """The county page's six display rows for every current county."""
    return reports.county_page_rows(current_snapshots(spark, root))


# Subscribers and digests ------------------------------------------------------------------

def subscribers_table(spark, root):
    """The subscriptions table."""
    return read_table(spark, root, "subscribers")


def match_subscribers(spark, root):
    """Subscriptions paired with the current county row their names name."""
    return digests.match_subscribers(subscribers_table(spark, root), current_snapshots(spark, root))


def unmatched_subscribers(spark, root):
    """Subscriptions naming no current county; they get no digest."""
    return digests.unmatched_subscribers(subscribers_table(spark, root), current_snapshots(spark, root))


def subscription_match_report(spark, root):
    """Per typed name pair: subscriptions and whether the current hour has that county."""
    return digests.subscription_match_report(subscribers_table(spark, root), current_snapshots(spark, root))


def render_digest(spark, root):
    """The HTML digest of every matched subscription."""
    return digests.render_digest(subscribers_table(spark, root), current_snapshots(spark, root))


def subscriber_digest_outbox(spark, root):
    """Write the latest hour's outbox (and its unmatched side table) and return the outbox."""
    hour = current_hour(spark, root)
    store = new_work_dir(spark, "snapshot-store")
    snapshot_store.write_store(current_snapshots(spark, root, hour), store)
    return outputs.write_hour_outbox(subscribers_table(spark, root), snapshot_store.read_store(spark, store), hour,
                                     DEFAULT_SENDER, new_work_dir(spark, "outbox"), new_work_dir(spark, "unmatched"))


def digest_outbox_all_hours(spark, root):
    """Write every hour's outbox, partitioned by hour, and return it."""
    return outputs.write_all_hours_outbox(subscribers_table(spark, root), all_snapshots(spark, root),
                                          DEFAULT_SENDER, new_work_dir(spark, "outbox"))


# Batch writes, stores and tables ------------------------------------------------------------

def _raw_path(root: str) -> str:
    """Path of the raw readings table under ``root``."""
    return f"{root.rstrip('/')}/aq_readings.parquet"


def hourly_snapshots_job(spark, root, dates=None):
    """Run the hourly job into a fresh folder of the shared work area and read its output back."""
    out = new_work_dir(spark, "hourly-snapshots")
    folders = batch.run_hourly_snapshots(spark, _raw_path(root), out, dates=dates)
    if not folders:
        return spark.createDataFrame([], all_snapshots(spark, root).schema)
    return batch.read_hourly_output(spark, out, folders)


def hourly_snapshots(spark, root):
    """Run the hourly job (one CSV folder per hour) and return the rows it wrote."""
    return hourly_snapshots_job(spark, root)


def hourly_snapshots_reference_calendar(spark, root):
    """Run the hourly job on the standing calendar only and return the rows it wrote."""
    return hourly_snapshots_job(spark, root, dates=standing_calendar_dates())


def write_hourly_csv(spark, root):
    """Write every hour's snapshot folder and report files and rows per folder."""
    out = new_work_dir(spark, "hourly-csv")
    folders = snapshot_csv.write_hourly_csv(all_snapshots(spark, root), out)
    return snapshot_csv.folder_report(spark, out, folders)


def manifest_paths(spark, root):
    """The replay manifest as clean folder paths in replay order, with the hour each names."""
    return manifest.manifest_paths(read_table(spark, root, "hour_manifest"))


def build_replay_manifest(spark, root):
    """Write the manifest of every snapshot hour as one text file and read it back."""
    path = new_work_dir(spark, "manifest")
    manifest.write_manifest(manifest.manifest_lines(all_snapshots(spark, root)), path)
    return manifest.read_manifest(spark, path)


def previous_hour(spark, root, hour: datetime) -> datetime:
    """The latest snapshot hour before ``hour`` (one scalar)."""
    usable = readings.usable_readings(parsed_readings(spark, root))
    text = (usable.where(F.col("hour") < utc_timestamp(hour))
            .agg(F.date_format(F.to_utc_timestamp(F.max("hour"), F.current_timezone()),
                               "yyyy-MM-dd HH:mm:ss").alias("h")).first()["h"])
    return hour if text is None else datetime.strptime(text, "%Y-%m-%d %H:%M:%S")


def replace_current_table(spark, root):
    """Publish the previous hour, then the latest one; the table ends up with the latest only."""
    latest = current_hour(spark, root)
    earlier = previous_hour(spark, root, latest)
    name = f"current_hour_{uuid.uuid4().hex[:8]}"
    data_root = new_work_dir(spark, "current")
    tables.replace_table(current_snapshots(spark, root, earlier), name, data_root)
    return tables.replace_table(current_snapshots(spark, root, latest), name, data_root)


def subscribers_database_round_trip(spark, root):
    """Subscriptions stored in a database table through JDBC and read back."""
    return database.subscribers_round_trip(subscribers_table(spark, root))


def append_subscriptions(spark, root):
    """Append the submitted rows to an empty subscribers table and return the table."""
    name = f"subscribers_{uuid.uuid4().hex[:8]}"
    tables.create_empty_table(spark, name, "email string, name string, state string, county string",
                              new_work_dir(spark, "subscribers"))
    return tables.append_rows(subscribers_table(spark, root).select("email", "name", "state", "county"), name)


def rebuild_hour_range(spark, root):
    """Store all snapshots, then rebuild the last six hours of the span in place."""
    store = new_work_dir(spark, "store")
    raw = raw_readings(spark, root)
    batch.build_store(raw, store)
    latest = current_hour(spark, root)
    return batch.rebuild_hour_range(raw, store, latest - timedelta(hours=5), latest + timedelta(hours=1))


def merge_late_readings(spark, root):
    """Store snapshots of readings landed by a cutoff twelve hours before the latest hour, then merge the rest."""
    store = new_work_dir(spark, "store")
    raw = raw_readings(spark, root)
    cutoff = current_hour(spark, root) - timedelta(hours=12)
    batch.build_store(raw, store, cutoff)
    return batch.merge_late_readings(raw, store, cutoff)


def late_readings_dropped(spark, root):
    """Readings a one-hour-late watermarked stream drops, with the greatest hour seen before each."""
    return lateness.late_readings_dropped(readings.normalize_readings(raw_readings(spark, root), keep=("loaded_at",)))


def stream_hourly_snapshots(spark, root):
    """Stream the raw readings into a snapshot store that receives each hour once it has closed.

    The readings present are one batch, so the order of their files does not matter.
    """
    store = new_work_dir(spark, "snapshot-store")
    # A pattern, because the plain path of a stream must be a folder and the table may be one file.
    query = stream_snapshots.start_snapshot_stream(
        stream_snapshots.read_raw_stream(spark, _raw_path(root) + "*"), store,
        new_work_dir(spark, "checkpoint"), trigger={"availableNow": True})
    query.awaitTermination()
    return spark.read.schema(publishing.SNAPSHOT_FILE_SCHEMA).parquet(store).drop("hour_key")


def stream_limit_alerts(spark, root):
    """Stream the raw readings into alert events: when a county's air passes a limit, and when it no longer does."""
    events = new_work_dir(spark, "alert-events")
    query = alerts.start_alert_stream(
        stream_snapshots.read_raw_stream(spark, _raw_path(root) + "*"), read_table(spark, root, "pollutant_limits"), events,
        new_work_dir(spark, "checkpoint"), trigger={"availableNow": True})
    query.awaitTermination()
    return alerts.read_events(spark, events)


# Streams fed by stored hourly snapshots -----------------------------------------------------

def _snapshot_files(spark, root) -> str:
    """Store every hour's snapshots as one file per hour: the stream's input folder."""
    store = new_work_dir(spark, "snapshot-store")
    batch.build_store(raw_readings(spark, root), store)
    return store


def publish_current_hour(spark, root, max_files_per_trigger: int = 480):
    """Stream the stored hours into the current table, which shows each in turn and ends holding the latest."""
    store = _snapshot_files(spark, root)
    table = f"current_hour_{uuid.uuid4().hex[:8]}"
    query = publishing.start_current_hour_publisher(
        publishing.read_snapshot_stream(spark, store, max_files_per_trigger), table,
        new_work_dir(spark, "current"), new_work_dir(spark, "checkpoint"), trigger={"availableNow": True})
    query.awaitTermination()
    return tables.read_current(spark, table)


def stream_leaderboards(spark, root, max_files_per_trigger: int = 24):
    """Stream the stored hours into a PM2.5 leaderboard table, one leaderboard per hour."""
    store = _snapshot_files(spark, root)
    out = new_work_dir(spark, "leaderboards")
    query = publishing.start_leaderboard_stream(
        publishing.read_snapshot_stream(spark, store, max_files_per_trigger), out,
        new_work_dir(spark, "checkpoint"), metric=DEFAULT_POLLUTANT, trigger={"availableNow": True})
    query.awaitTermination()
    return publishing.read_hours(spark, out).select(
        "hour", "rank", "county_id", "state", "county", "latitude", "longitude", "value")


def stream_hourly_digests(spark, root, max_files_per_trigger: int = 24):
    """Stream the stored hours into the digest outbox, one partition per hour."""
    store = _snapshot_files(spark, root)
    out = new_work_dir(spark, "outbox")
    query = publishing.start_digest_stream(
        publishing.read_snapshot_stream(spark, store, max_files_per_trigger), subscribers_table(spark, root),
        out, new_work_dir(spark, "checkpoint"), DEFAULT_SENDER, trigger={"availableNow": True})
    query.awaitTermination()
    return outputs.read_by_hour(spark, out, schema=outputs.OUTBOX_SCHEMA).select("hour", "sender", "recipient", "subject", "html")


# Added reports ---------------------------------------------------------------------------------

def county_daily_means(spark, root):
    """Daily mean of each pollutant per county over all readings of the GMT day."""
    return snapshots.county_daily_means(parsed_readings(spark, root))


def county_ozone_8h_peak(spark, root):
    """Each county's daily peak of the 8-hour running ozone mean (windows with six or more hours)."""
    return snapshots.ozone_8h_daily_peak(snapshots.county_hourly_ozone(parsed_readings(spark, root)))


def arrival_delay_by_hour(spark, root):
    """How late each hour's readings land: shares over one and six hours, and the worst delay."""
    return lateness.arrival_delay_by_hour(
        readings.normalize_readings(raw_readings(spark, root), keep=("loaded_at",)))


# Limits and data care ---------------------------------------------------------------------------

def pollutant_exceedances(spark, root):
    """Every hour in which a county's mean passes a limit stated in the readings' own unit."""
    measured = readings.normalize_readings(raw_readings(spark, root), keep=("units_of_measure",))
    return limits.pollutant_exceedances(measured, read_table(spark, root, "pollutant_limits"))


def pollution_alert_outbox(spark, root):
    """Write the alerts of all hours to an outbox table and return it."""
    alerts = limits.pollution_alerts(subscribers_table(spark, root), all_snapshots(spark, root),
                                     pollutant_exceedances(spark, root), DEFAULT_SENDER)
    return outputs.write_alerts(alerts, new_work_dir(spark, "alerts"))


def suspect_readings(spark, root):
    """Readings more than ten spreads away from their monitor's median."""
    return limits.suspect_readings(
        readings.normalize_readings(raw_readings(spark, root), keep=("site_num", "poc", "loaded_at")))


def repair_subscriptions(spark, root):
    """Subscriptions that name no known county, with the county they probably mean."""
    return repairs.repair_subscriptions(subscribers_table(spark, root), parsed_readings(spark, root))


# Counties and their surroundings ----------------------------------------------------------------

def estimate_missing_measures(spark, root):
    """An estimate for every pollutant that a county did not report in an hour, from counties within 250 km."""
    return regions.estimate_missing_measures(stored(all_snapshots(spark, root), "snapshots"))


def regional_episodes(spark, root):
    """Exceedances joined into episodes where counties at most 200 km and one hour apart pass the same limit."""
    return regions.regional_episodes(pollutant_exceedances(spark, root), county_locations(spark, root))


def forecast_next_day(spark, root):
    """A forecast of each county's pollutants for the last 24 hours of the data, from what came before, beside the actual means."""
    series = stored(forecasts.hourly_series(parsed_readings(spark, root)), "hourly-series")
    latest = snapshots.greatest_hour(series)
    return forecasts.forecast_next_day(series, (latest or datetime(1970, 1, 1)) - timedelta(hours=24))


def county_lead_lag(spark, root):
    """By how many hours the pollution of counties within 250 km of each other follows or precedes."""
    series = stored(forecasts.hourly_series(parsed_readings(spark, root)), "hourly-series")
    return regions.county_lead_lag(series, county_locations(spark, root))


def county_air_index(spark, root):
    """Each county and hour rated by its worst pollutant, relative to that pollutant's limit for elevated air."""
    measured = readings.normalize_readings(raw_readings(spark, root), keep=("units_of_measure",))
    return limits.county_air_index(measured, read_table(spark, root, "pollutant_limits"))


def county_percentiles(spark, root):
    """Percentiles of each county and pollutant over all days, from summaries stored in two loads: early and late readings."""
    store = new_work_dir(spark, "day-summaries")
    landed = readings.normalize_readings(raw_readings(spark, root), keep=("loaded_at",))
    early = F.col("loaded_at") < utc_timestamp(current_hour(spark, root) - timedelta(hours=12))
    percentiles.add_summaries(landed.where(early), store, "early")
    percentiles.add_summaries(landed.where(~early), store, "late")
    return percentiles.county_percentiles(spark, store)


# Monitors ---------------------------------------------------------------------------------------

def monitor_readings(spark, root):
    """Parsed readings with the site and instrument that they come from."""
    return readings.normalize_readings(raw_readings(spark, root), keep=("site_num", "poc"))


def stuck_monitors(spark, root):
    """Monitors that report the same value for three reported hours or more."""
    return monitors.stuck_monitors(monitor_readings(spark, root))


def monitor_level_shifts(spark, root):
    """The hours at which a monitor's readings moved to a lasting new level."""
    return monitors.monitor_level_shifts(monitor_readings(spark, root))


def reading_versions(spark, root):
    """Every measurement's values and the time each was in force, from a history that takes in early readings, then late ones."""
    history = new_work_dir(spark, "reading-history")
    landed = readings.normalize_readings(raw_readings(spark, root), keep=("site_num", "poc", "loaded_at"))
    early = F.col("loaded_at") < utc_timestamp(current_hour(spark, root) - timedelta(hours=12))
    versions.fold_readings(landed.where(early), history)
    versions.fold_readings(landed.where(~early), history)
    return versions.read_history(spark, history)


def publish_live_hours(spark, root):
    """For each hourly trigger, the newest hour whose readings were in; the current table ends up holding the last of them."""
    landed = readings.normalize_readings(raw_readings(spark, root), keep=("loaded_at",))
    return live.publish_live_hours(read_table(spark, root, "trigger_messages"), landed, f"live_hour_{uuid.uuid4().hex[:8]}", new_work_dir(spark, "live"))
