"""Every batch job against its reference SQL in DuckDB, on the small and the odd data sets."""

import pytest

from airtrace import jobs
from airtrace import reference_sql as sql
from tests.compare import assert_same_bag, data_dir, duck, rows_of_duck, rows_of_spark

CASES = {
    "normalize_readings": (jobs.normalize_readings, sql.NORMALIZE_READINGS_SQL),
    "reject_bad_readings": (jobs.reject_bad_readings, sql.REJECT_BAD_READINGS_SQL),
    "repeated_raw_readings": (jobs.repeated_raw_readings, sql.REPEATED_RAW_READINGS_SQL),
    "county_name_conflicts": (jobs.county_name_conflicts, sql.COUNTY_NAME_CONFLICTS_SQL),
    "filter_hour": (jobs.filter_hour, sql.FILTER_HOUR_SQL),
    "restrict_to_calendar": (jobs.restrict_to_calendar, sql.RESTRICT_TO_CALENDAR_SQL),
    "county_hour_means": (jobs.county_hour_means, sql.COUNTY_HOUR_MEANS_SQL),
    "pollutant_locations": (jobs.pollutant_locations, sql.POLLUTANT_LOCATIONS_SQL),
    "county_locations": (jobs.county_locations, sql.COUNTY_LOCATIONS_SQL),
    "align_pollutants": (jobs.align_pollutants, sql.ALIGN_POLLUTANTS_SQL),
    "hourly_snapshots": (jobs.hourly_snapshots, sql.HOURLY_SNAPSHOTS_SQL),
    "hourly_snapshots_reference_calendar": (jobs.hourly_snapshots_reference_calendar,
                                            sql.HOURLY_SNAPSHOTS_REFERENCE_CALENDAR_SQL),
    "snapshot_coverage_by_hour": (jobs.snapshot_coverage_by_hour, sql.SNAPSHOT_COVERAGE_BY_HOUR_SQL),
    "county_location_changes": (jobs.county_location_changes, sql.COUNTY_LOCATION_CHANGES_SQL),
    "county_hourly_history": (jobs.county_hourly_history, sql.COUNTY_HOURLY_HISTORY_SQL),
    "current_hour_table": (jobs.current_hour_table, sql.CURRENT_HOUR_TABLE_SQL),
    "overall_score": (jobs.overall_score, sql.OVERALL_SCORE_SQL),
    "overall_score_mean_present": (jobs.overall_score_mean_present, sql.OVERALL_SCORE_MEAN_PRESENT_SQL),
    "select_pollutant": (jobs.select_pollutant, sql.SELECT_POLLUTANT_SQL),
    "filter_state": (jobs.filter_state, sql.FILTER_STATE_SQL),
    "county_detail": (jobs.county_detail, sql.COUNTY_DETAIL_SQL),
    "list_states": (jobs.list_states, sql.LIST_STATES_SQL),
    "list_counties": (jobs.list_counties, sql.LIST_COUNTIES_SQL),
    "first_county_row": (jobs.first_county_row, sql.FIRST_COUNTY_ROW_SQL),
    "top_overall": (jobs.top_overall, sql.TOP_OVERALL_SQL),
    "top_overall_located": (jobs.top_overall_located, sql.TOP_OVERALL_LOCATED_SQL),
    "top_overall_reference_order": (jobs.top_overall_reference_order, sql.TOP_OVERALL_REFERENCE_ORDER_SQL),
    "top_pollutant": (jobs.top_pollutant, sql.TOP_POLLUTANT_SQL),
    "top_per_hour": (jobs.top_per_hour, sql.TOP_PER_HOUR_SQL),
    "current_leaderboards": (jobs.current_leaderboards, sql.CURRENT_LEADERBOARDS_SQL),
    "leaderboard_display": (jobs.leaderboard_display, sql.LEADERBOARD_DISPLAY_SQL),
    "leaderboard_json": (jobs.leaderboard_json, sql.LEADERBOARD_JSON_SQL),
    "county_json": (jobs.county_json, sql.COUNTY_JSON_SQL),
    "county_list_json": (jobs.county_list_json, sql.COUNTY_LIST_JSON_SQL),
    "display_round": (jobs.display_round, sql.DISPLAY_ROUND_SQL),
    "display_value": (jobs.display_value, sql.DISPLAY_VALUE_SQL),
    "county_report": (jobs.county_report, sql.COUNTY_REPORT_SQL),
    "county_page_rows": (jobs.county_page_rows, sql.COUNTY_PAGE_ROWS_SQL),
    "match_subscribers": (jobs.match_subscribers, sql.MATCH_SUBSCRIBERS_SQL),
    "unmatched_subscribers": (jobs.unmatched_subscribers, sql.UNMATCHED_SUBSCRIBERS_SQL),
    "subscription_match_report": (jobs.subscription_match_report, sql.SUBSCRIPTION_MATCH_REPORT_SQL),
    "render_digest": (jobs.render_digest, sql.RENDER_DIGEST_SQL),
    "subscriber_digest_outbox": (jobs.subscriber_digest_outbox, sql.SUBSCRIBER_DIGEST_OUTBOX_SQL),
    "digest_outbox_all_hours": (jobs.digest_outbox_all_hours, sql.DIGEST_OUTBOX_ALL_HOURS_SQL),
    "write_hourly_csv": (jobs.write_hourly_csv, sql.WRITE_HOURLY_CSV_SQL),
    "manifest_paths": (jobs.manifest_paths, sql.MANIFEST_PATHS_SQL),
    "build_replay_manifest": (jobs.build_replay_manifest, sql.BUILD_REPLAY_MANIFEST_SQL),
    "replace_current_table": (jobs.replace_current_table, sql.REPLACE_CURRENT_TABLE_SQL),
    "subscribers_database_round_trip": (jobs.subscribers_database_round_trip,
                                        sql.SUBSCRIBERS_DATABASE_ROUND_TRIP_SQL),
    "append_subscriptions": (jobs.append_subscriptions, sql.APPEND_SUBSCRIPTIONS_SQL),
    "rebuild_hour_range": (jobs.rebuild_hour_range, sql.REBUILD_HOUR_RANGE_SQL),
    "merge_late_readings": (jobs.merge_late_readings, sql.MERGE_LATE_READINGS_SQL),
    "late_readings_dropped": (jobs.late_readings_dropped, sql.LATE_READINGS_DROPPED_SQL),
    "stream_hourly_snapshots": (jobs.stream_hourly_snapshots, sql.STREAM_HOURLY_SNAPSHOTS_SQL),
    "county_daily_means": (jobs.county_daily_means, sql.COUNTY_DAILY_MEANS_SQL),
    "arrival_delay_by_hour": (jobs.arrival_delay_by_hour, sql.ARRIVAL_DELAY_BY_HOUR_SQL),
    "county_ozone_8h_peak": (jobs.county_ozone_8h_peak, sql.COUNTY_OZONE_8H_PEAK_SQL),
    "pollutant_exceedances": (jobs.pollutant_exceedances, sql.POLLUTANT_EXCEEDANCES_SQL),
    "suspect_readings": (jobs.suspect_readings, sql.SUSPECT_READINGS_SQL),
    "repair_subscriptions": (jobs.repair_subscriptions, sql.REPAIR_SUBSCRIPTIONS_SQL),
    "estimate_missing_measures": (jobs.estimate_missing_measures, sql.ESTIMATE_MISSING_MEASURES_SQL),
    "stuck_monitors": (jobs.stuck_monitors, sql.STUCK_MONITORS_SQL),
    "county_air_index": (jobs.county_air_index, sql.COUNTY_AIR_INDEX_SQL),
}

# Stream-fed jobs run one micro-batch per hour; they are checked on the small set only.
STREAM_CASES = {
    "publish_current_hour": (jobs.publish_current_hour, sql.PUBLISH_CURRENT_HOUR_SQL),
    "stream_leaderboards": (jobs.stream_leaderboards, sql.STREAM_LEADERBOARDS_SQL),
    "stream_hourly_digests": (jobs.stream_hourly_digests, sql.STREAM_HOURLY_DIGESTS_SQL),
}


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, name, dataset):
    job, query = CASES[name]
    root = data_dir(dataset)
    df = job(spark, root)
    assert_same_bag(rows_of_spark(df), rows_of_duck(duck(root), query), df.columns)


@pytest.mark.parametrize("name", sorted(STREAM_CASES))
def test_stream_job_matches_reference_sql(spark, name):
    job, query = STREAM_CASES[name]
    root = data_dir("sf0.001")
    df = job(spark, root)
    assert_same_bag(rows_of_spark(df), rows_of_duck(duck(root), query), df.columns)
