"""Plan shapes and invariants that matter at scale: one scan, no UDF in the snapshot path,
no Cartesian or full outer join, filters pushed to the scan, results independent of partitioning."""

from datetime import datetime

from airtrace import jobs
from airtrace.functions.calendar import standing_calendar_dates
from airtrace.operators.readings import filter_hour, normalize_readings, restrict_to_calendar
from airtrace.operators.snapshots import align_pollutants, hourly_snapshots
from airtrace.session import read_table
from tests.compare import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_snapshot_plan_is_one_scan_without_udf_or_joins(spark):
    root = data_dir("sf0.001")
    plan = _plan(jobs.all_snapshots(spark, root))
    assert plan.count("FileScan parquet") == 1
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
                   "SortMergeJoin", "BroadcastHashJoin"):
        assert banned not in plan


def test_scan_reads_only_needed_columns(spark):
    root = data_dir("sf0.001")
    plan = _plan(jobs.all_snapshots(spark, root))
    read_schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    for unused in ("site_num", "parameter_code", "method_name", "units_of_measure", "loaded_at"):
        assert unused not in read_schema


def test_hour_filter_reaches_the_scan(spark):
    raw = read_table(spark, data_dir("sf0.001"), "aq_readings")
    plan = _plan(filter_hour(raw, datetime(2019, 1, 2, 0)))
    pushed = plan[plan.index("PushedFilters"):].split("\n")[0]
    assert "date_gmt" in pushed and "time_gmt" in pushed


def test_calendar_filter_reaches_the_scan(spark):
    raw = read_table(spark, data_dir("sf0.001"), "aq_readings")
    plan = _plan(restrict_to_calendar(raw, standing_calendar_dates()))
    pushed = plan[plan.index("PushedFilters"):].split("\n")[0]
    assert "In(date_gmt" in pushed


def test_snapshots_do_not_depend_on_partitioning(spark):
    raw = read_table(spark, data_dir("odd"), "aq_readings")
    base = hourly_snapshots(normalize_readings(raw)).collect()
    shuffled = hourly_snapshots(normalize_readings(raw.repartition(13).sortWithinPartitions("loaded_at"))).collect()
    assert sorted(base, key=str) == sorted(shuffled, key=str)


def test_align_equals_snapshots_without_location(spark):
    readings = normalize_readings(read_table(spark, data_dir("odd"), "aq_readings"))
    aligned = sorted(align_pollutants(readings).collect(), key=str)
    snaps = sorted((r[:10] for r in hourly_snapshots(readings).collect()), key=str)
    assert [tuple(r) for r in aligned] == [tuple(r) for r in snaps]


def test_per_hour_leaderboard_equals_current_one(spark):
    from pyspark.sql import functions as F
    from airtrace.operators.rankings import top_per_hour, top_pollutant
    root = data_dir("sf0.001")
    hour = jobs.current_hour(spark, root)
    per_hour = (top_per_hour(jobs.all_snapshots(spark, root), "pm25")
                .where(F.col("hour") == F.lit(hour)).drop("hour").orderBy("rank").collect())
    current = top_pollutant(jobs.current_snapshots(spark, root, hour), "pm25").orderBy("rank").collect()
    assert [tuple(r) for r in per_hour] == [tuple(r) for r in current]


def test_matched_plus_unmatched_is_everyone(spark):
    root = data_dir("odd")
    total = jobs.subscribers_table(spark, root).count()
    assert jobs.match_subscribers(spark, root).count() + jobs.unmatched_subscribers(spark, root).count() == total


def test_digest_values_are_rendered_before_they_meet_the_subscriptions(spark):
    plan = _plan(jobs.render_digest(spark, data_dir("sf0.001")))
    # A plan prints its last step first.
    assert 0 < plan.index("Join") < plan.index("EvalPython")


def test_results_do_not_depend_on_the_session_time_zone(spark):
    from airtrace import reference_sql as sql
    from tests.compare import assert_same_bag, duck, rows_of_duck, rows_of_spark
    root = data_dir("sf0.001")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        for job, query in ((jobs.hourly_snapshots, sql.HOURLY_SNAPSHOTS_SQL),
                           (jobs.county_daily_means, sql.COUNTY_DAILY_MEANS_SQL),
                           (jobs.county_ozone_8h_peak, sql.COUNTY_OZONE_8H_PEAK_SQL),
                           (jobs.late_readings_dropped, sql.LATE_READINGS_DROPPED_SQL),
                           (jobs.build_replay_manifest, sql.BUILD_REPLAY_MANIFEST_SQL)):
            df = job(spark, root)
            assert_same_bag(rows_of_spark(df), rows_of_duck(duck(root), query), df.columns)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_conditional_aggregate_equals_the_full_outer_join_form(spark):
    """Brute force: one aggregate per pollutant, chained with full outer joins on the keys."""
    from functools import reduce
    from pyspark.sql import functions as F
    from airtrace.catalog import POLLUTANTS
    from airtrace.operators.readings import usable_readings
    from airtrace.operators.snapshots import exact_mean
    readings = usable_readings(normalize_readings(read_table(spark, data_dir("odd"), "aq_readings")))
    named = readings.where(F.col("state").isNotNull() & F.col("county").isNotNull())
    keys = ["hour", "county_id", "state", "county"]
    per = [named.where(F.col("pollutant") == p).groupBy(*keys).agg(exact_mean(F.col("value")).alias(p))
           for p in POLLUTANTS]
    joined = reduce(lambda a, b: a.join(b, keys, "full"), per).select(*keys, *POLLUTANTS)
    assert sorted(joined.collect(), key=str) == sorted(align_pollutants(named).collect(), key=str)


def test_every_location_is_a_real_reading_pair(spark):
    from pyspark.sql import functions as F
    readings = normalize_readings(read_table(spark, data_dir("odd"), "aq_readings"))
    snaps = hourly_snapshots(readings).alias("s")
    pairs = readings.select("hour", "county_id", "latitude", "longitude").distinct().alias("p")
    same = [F.col(f"s.{c}").eqNullSafe(F.col(f"p.{c}")) for c in ("hour", "county_id", "latitude", "longitude")]
    assert snaps.join(pairs, same[0] & same[1] & same[2] & same[3], "left_anti").count() == 0
