"""Refreshing and erasing against warehouses built anew from the same records."""

import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from playmart import schemas
from playmart.plans import etl, upkeep
from playmart.sources import tables
from playmart.sources.warehouse import Warehouse
from tests.fixtures import catalog_df, events_df


def built(spark, name, location, events, catalog):
    wh = Warehouse(spark, database=name, location=f"{location}/{name}", buckets=4)
    etl.reset_warehouse(wh)
    wh.append("staging_events", events)
    wh.append("staging_songs", catalog)
    etl.transform_star_schema(wh, wh.table("staging_events"), wh.table("staging_songs"))
    return wh


def contents(wh):
    """All rows of each table in order, without songplay ids."""
    return {s.name: sorted(map(repr, wh.table(s.name).drop("songplay_id").collect())) for s in schemas.ALL_TABLES}


@pytest.fixture(scope="module")
def records(spark, data_root):
    """The stored log and catalog, without plays that lack a user."""
    folder = f"{data_root}/sf0.001"
    return tables.listen_log(spark, folder).filter("userId is not null"), tables.song_catalog(spark, folder)


def test_refresh_equals_a_fresh_build(spark, scratch, records):
    events, catalog = records
    old_event, old_song = F.col("ts") % 3 != 0, F.length("title") % 2 == 0
    wh = built(spark, "refresh_part", scratch, events.filter(old_event), catalog.filter(old_song))
    ids = {r.songplay_id: r for r in wh.table("songplays").collect()}
    # Some old records arrive a second time.
    again, songs_again = events.filter("ts % 30 = 1"), catalog.filter(old_song & (F.length("title") % 6 == 0))
    new_events, new_songs = events.filter(~old_event).unionByName(again), catalog.filter(~old_song).unionByName(songs_again)
    report = {r.table_name: (r.n_rows_before, r.n_rows_after) for r in upkeep.refresh_warehouse(wh, new_events, new_songs).collect()}
    fresh = built(spark, "refresh_whole", scratch, events.unionByName(again), catalog.unionByName(songs_again))
    found = contents(wh)
    assert found == contents(fresh)
    assert report["songplays"] == (len(ids), len(found["songplays"])) and report["songplays"][0] < report["songplays"][1]
    stored = {r.songplay_id: r for r in wh.table("songplays").collect()}
    assert sorted(stored) == list(range(len(stored))) and all(stored[i] == r for i, r in ids.items())
    unchanged = upkeep.refresh_warehouse(wh, events.limit(0), catalog.limit(0)).collect()
    assert all(r.n_rows_before == r.n_rows_after for r in unchanged) and contents(wh) == found


def test_refresh_with_a_bad_record_changes_nothing(spark, scratch):
    wh = built(spark, "refresh_bad", scratch, events_df(spark), catalog_df(spark))
    before = contents(wh)
    # A matched play without user, made up for the test, must not reach the fact.
    bad = events_df(spark, rows=[(1546210800999, "9", "free", "NextSong", "Alpha", "Ann"), (1546210800999, None, "free", "NextSong", "Alpha", "Ann")])
    with pytest.raises(PySparkException):
        upkeep.refresh_warehouse(wh, bad, catalog_df(spark))
    assert contents(wh) == before


def test_erased_users_leave_no_trace(spark, scratch, records):
    events, catalog = records
    gone = {r.user_id for r in upkeep.cancelled_users(events).collect()}
    assert gone and "" not in gone
    wh = built(spark, "erase_some", scratch, events, catalog)
    kept_ids = {r.songplay_id for r in wh.table("songplays").collect() if r.user_id not in gone}
    upkeep.erase_users(wh, upkeep.cancelled_users(wh.table("staging_events")))
    never = built(spark, "erase_never", scratch, events.filter(~F.col("userId").isin(*gone)), catalog)
    assert contents(wh) == contents(never)
    assert {r.songplay_id for r in wh.table("songplays").collect()} == kept_ids
    # Nothing of them is left in any file of the warehouse.
    files = [os.path.join(d, f) for d, _, names in os.walk(f"{scratch}/erase_some") for f in names if f.endswith(".parquet")]
    for path in files:
        rows = spark.read.parquet(path)
        for column in {"userId", "user_id"} & set(rows.columns):
            assert rows.filter(F.col(column).isin(*gone)).isEmpty()
    again = upkeep.erase_users(wh, spark.createDataFrame([(u,) for u in gone], "user_id string")).collect()
    assert all(r.n_rows_before == r.n_rows_after for r in again)
    assert files == [os.path.join(d, f) for d, _, names in os.walk(f"{scratch}/erase_some") for f in names if f.endswith(".parquet")]


def test_erasing_keeps_rows_without_user(spark, scratch):
    wh = built(spark, "erase_none", scratch, events_df(spark), catalog_df(spark))
    report = {r.table_name: r.n_rows_before - r.n_rows_after for r in upkeep.erase_users(wh, spark.createDataFrame([("1",), (None,)], "user_id string")).collect()}
    assert report == {"staging_events": 3, "staging_songs": 0, "songplays": 3, "users": 2, "songs": 0, "artists": 0, "time": 2}


def test_stopped_replacement_is_completed(spark, scratch):
    wh = built(spark, "erase_stopped", scratch, events_df(spark), catalog_df(spark))
    spark.sql(f"CREATE TABLE {wh.qualified('users_replacement')} ({schemas.USERS.ddl()}) USING parquet")
    wh.finish_replacements()
    assert not wh.exists("users_replacement") and wh.table("users").count() == 5
    spark.sql(f"ALTER TABLE {wh.qualified('users')} RENAME TO {wh.qualified('users_replacement')}")
    wh.finish_replacements()
    assert wh.table("users").count() == 5


def test_a_write_makes_few_files_a_bucket(spark, scratch, records):
    wh = built(spark, "few_files", scratch, records[0].repartition(24), records[1])
    for name in ("staging_events", "staging_songs", "songplays"):
        assert len(wh.table(name).inputFiles()) <= 4
