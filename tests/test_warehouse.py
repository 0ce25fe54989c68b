"""Warehouse tables: create and drop, guarded appends, reruns, empty input, layout."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from playmart import schemas
from playmart.operators import star
from playmart.plans import analyses, etl
from playmart.sources.warehouse import Warehouse
from tests.fixtures import catalog_df, events_df


def _warehouse(spark, scratch, name):
    wh = Warehouse(spark, database=name, location=scratch, buckets=4)
    etl.reset_warehouse(wh)
    return wh


def test_create_twice_keeps_rows_and_drop_twice_is_fine(spark, scratch):
    wh = _warehouse(spark, scratch, "wh_create")
    wh.append("staging_songs", catalog_df(spark))
    wh.create_tables()
    assert wh.table("staging_songs").count() == 7
    first = wh.drop_tables()
    second = wh.drop_tables()
    assert all(existed for _, existed in first)
    assert not any(existed for _, existed in second)


def test_failed_check_leaves_table_unchanged(spark, scratch):
    wh = _warehouse(spark, scratch, "wh_guard")
    wh.append("staging_songs", catalog_df(spark))
    bad = catalog_df(spark).withColumn("artist_name", F.lit("é" * 150))
    wh.append("staging_songs", bad)  # 300 bytes fit the 500-byte staging width
    with pytest.raises(PySparkException):
        wh.append("artists", star.dim_artists(bad))  # 300 bytes exceed the 256-byte width
    assert wh.table("artists").count() == 0
    missing = catalog_df(spark).withColumn("song_id", F.lit(None).cast("string"))
    with pytest.raises(PySparkException):
        wh.append("staging_songs", missing)
    assert wh.table("staging_songs").count() == 14


def test_matched_play_without_user_fails_the_fact(spark, scratch):
    events = events_df(spark, rows=[(1546210800999, None, "free", "NextSong", "Alpha", "Ann")])
    with pytest.raises(PySparkException):
        star.fact_songplays(events, catalog_df(spark)).collect()


def test_transform_twice_appends_and_continues_ids(spark, scratch):
    wh = _warehouse(spark, scratch, "wh_rerun")
    events, catalog = events_df(spark), catalog_df(spark)
    etl.transform_star_schema(wh, events, catalog)
    counts = {r.table_name: r.n_rows
              for r in etl.transform_star_schema(wh, events, catalog).collect()}
    assert counts == {"songplays": 12, "users": 10, "songs": 12, "artists": 10, "time": 8}
    ids = sorted(r.songplay_id for r in wh.table("songplays").collect())
    assert ids == list(range(12))
    peak = analyses.peak_listening_hour(wh.table("songplays"), wh.table("time")).collect()
    assert [(r.hour, r["count"]) for r in peak] == [(0, 12)]


def test_empty_staging_gives_zero_counts(spark, scratch):
    wh = _warehouse(spark, scratch, "wh_empty")
    etl.transform_star_schema(wh, wh.table("staging_events"), wh.table("staging_songs"))
    counts = analyses.table_row_counts({s.name: wh.table(s.name) for s in schemas.ALL_TABLES})
    assert all(r.n_rows == 0 and not r.non_empty for r in counts.collect())
    fact, time = wh.table("songplays"), wh.table("time")
    assert analyses.peak_listening_hour(fact, time).count() == 0
    assert analyses.avg_time_between_plays(fact).first()[0] is None
    assert analyses.new_song_percentage(fact).first()[0] is None


def test_fact_is_bucketed_by_artist_and_sorted_by_time(spark, scratch):
    wh = _warehouse(spark, scratch, "wh_layout")
    wh.append("songplays", star.fact_songplays(events_df(spark), catalog_df(spark)))
    detail = {r.col_name: r.data_type for r in
              spark.sql(f"DESCRIBE TABLE EXTENDED {wh.qualified('songplays')}").collect()}
    assert "artist_id" in detail.get("Bucket Columns", "")
    assert "start_time" in detail.get("Sort Columns", "")
    assert wh.table("songplays").count() == 6


def test_reset_without_load_spares_staging(spark, scratch):
    wh = _warehouse(spark, scratch, "wh_spare")
    wh.append("staging_events", events_df(spark))
    wh.append("songplays", star.fact_songplays(events_df(spark), catalog_df(spark)))
    etl.reset_warehouse(wh, include_staging=False)
    assert wh.table("staging_events").count() == 8
    assert wh.table("songplays").count() == 0
