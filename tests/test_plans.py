"""Physical plans: filters reach the scan, only needed columns are read, no Python or cartesian steps."""

import pytest

from playmart.operators import star
from playmart.plans import activity, analyses
from playmart.sources import tables
from tests.fixtures import events_df


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df):
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_play_filter_and_columns_reach_the_scan(spark, data_root):
    d = f"{data_root}/sf0.001"
    rows = star.songplay_rows(tables.listen_log(spark, d), tables.song_catalog(spark, d))
    text = _formatted(analyses.avg_time_between_plays(rows))
    assert "EqualTo(page,NextSong)" in text
    assert "ReadSchema: struct<artist:string,page:string,song:string,ts:bigint,userId:string>" in text
    assert "ReadSchema: struct<artist_name:string,title:string>" in text


def test_no_python_or_cartesian_steps_in_core_plans(spark, data_root):
    d = f"{data_root}/sf0.001"
    events, catalog = tables.listen_log(spark, d), tables.song_catalog(spark, d)
    rows = star.songplay_rows(events, catalog)
    for df in (analyses.analysis_report(rows, star.dim_time(rows)), star.dim_users(events),
               analyses.user_play_gaps(rows.withColumn("songplay_id", rows["session_id"].cast("long"))),
               activity.session_summary(events), activity.weekly_cohort_retention(events)):
        plan = _plan(df)
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_per_user_windows_are_split_by_time(spark, data_root):
    d = f"{data_root}/sf0.001"
    rows = star.songplay_rows(tables.listen_log(spark, d), tables.song_catalog(spark, d))
    gaps = analyses.user_play_gaps(rows.withColumn("songplay_id", rows["session_id"].cast("long")))
    text = _formatted(gaps)
    window_specs = [line for line in text.splitlines() if "Arguments:" in line and "windowspecdefinition" in line]
    assert window_specs
    assert any("__bucket" in line for line in window_specs)


def test_report_builds_its_plays_once(spark, data_root):
    """Every answer reads the same shuffled counts, so the play-catalog join runs once."""
    report = analyses.run_analysis_report(spark, f"{data_root}/sf0.001")
    report.collect()
    final = report._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final.count("song_catalog.parquet") == 1 and final.count("listen_log.parquet") == 1


def test_repeats_of_a_larger_log_are_looked_for_in_more_parts(spark):
    log = spark.range(0, 1000, 1, 5).selectExpr("id % 500 AS ts", "string(id % 5) AS page")
    for distinct in (activity.dedupe_events(log), activity.dedupe_events(log, "ts")):
        assert distinct.rdd.getNumPartitions() == 5 * activity.PARTS_PER_READ
        assert distinct.count() == 500


@pytest.mark.parametrize("columns", [(), ("ts", "length")])
def test_parts_of_a_log_are_not_merged_when_repeats_are_dropped(spark, columns):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        log = events_df(spark).coalesce(1)
        assert activity.dedupe_events(log, *columns).rdd.getNumPartitions() == activity.PARTS_PER_READ
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
