"""Keeping a filled warehouse right without building it anew.

* ``refresh_warehouse`` adds new log and song records.  New plays are joined with all
  songs and old plays with the new songs only, so the stored fact is neither read nor
  joined again.
* ``erase_users`` removes every trace of some users from the stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart import schemas
from playmart.operators import star
from playmart.operators.ids import assign_dense_ids
from playmart.plans import etl
from playmart.session import remove_scratch, scratch_path
from playmart.sources import json_load, tables
from playmart.sources.warehouse import Warehouse

CANCELLED_PAGE = "Cancellation Confirmation"


def row_counts(wh: Warehouse) -> dict[str, int]:
    """Rows of each of the seven tables."""
    return {spec.name: wh.table(spec.name).count() for spec in schemas.ALL_TABLES}


def _change_report(wh: Warehouse, before: dict[str, int]) -> DataFrame:
    after = row_counts(wh)
    return wh.spark.createDataFrame([(name, before[name], after[name]) for name in before],
                                    "table_name string, n_rows_before bigint, n_rows_after bigint")


def _missing(new: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Distinct rows of ``new`` that ``stored`` lacks; only stored rows with one of the new keys are compared."""
    alike = stored.join(new.select(key).distinct(), key, "left_semi").select(*new.columns)
    return new.distinct().subtract(alike)


def refresh_warehouse(wh: Warehouse, events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add new staged log and catalog rows; returns each table's row count before and after.

    The tables then hold what a build over old and new records gives.  Stored songplays
    keep their ids and new ones go on after the highest.  All new rows are made, checked
    and set aside before the first write, so a record that breaks a rule changes nothing.
    """
    before = row_counts(wh)
    spark = wh.spark
    old_events, old_catalog = wh.table("staging_events"), wh.table("staging_songs")

    aside = scratch_path(spark, "new_rows")

    def set_aside(name: str, rows: DataFrame) -> DataFrame:
        path = f"{aside}/{name}"
        wh.checked(schemas.BY_NAME[name], rows).write.parquet(path)
        return spark.read.schema(schemas.BY_NAME[name].schema).parquet(path)

    new = {"staging_events": set_aside("staging_events", events), "staging_songs": set_aside("staging_songs", catalog)}
    new_events, new_catalog = new["staging_events"], new["staging_songs"]
    plays = star.songplay_rows(new_events, old_catalog.unionByName(new_catalog)).unionByName(
        star.songplay_rows(old_events, new_catalog))
    start = wh.table("songplays").agg(F.coalesce(F.max("songplay_id") + 1, F.lit(0))).first()[0]
    new["songplays"] = set_aside("songplays", assign_dense_ids(plays, schemas.SONGPLAY_ORDER, "songplay_id", start=int(start)))
    new["users"] = set_aside("users", _missing(star.dim_users(new_events), wh.table("users"), "user_id"))
    # Songs and artists are told apart before their numbers are rounded, so they are compared as staged.
    for name, key, build in (("songs", "song_id", star.distinct_songs), ("artists", "artist_id", star.distinct_artists)):
        new[name] = set_aside(name, _missing(build(new_catalog), build(old_catalog), key))
    new["time"] = set_aside("time", star.dim_time(new["songplays"].join(wh.table("time"), "start_time", "left_anti")))
    for name, rows in new.items():
        if not rows.isEmpty():
            wh.append(name, rows)
    remove_scratch(spark, aside)
    return _change_report(wh, before)


def cancelled_users(events: DataFrame) -> DataFrame:
    """Ids of known users who confirmed a cancellation, as ``user_id``."""
    return (events.filter((F.col("page") == CANCELLED_PAGE) & (F.col("userId") != ""))
            .select(F.col("userId").alias("user_id")).distinct())


def erase_users(wh: Warehouse, users: DataFrame) -> DataFrame:
    """Remove all rows of ``users`` (user_id) from the stored tables; returns row counts before and after.

    Rows without a user id stay, as do all other rows with their ids; ``time`` keeps the
    start times that are still played.  A table that holds none of the users is left
    alone, any other is replaced by a copy of its kept rows, and its old files go with it.
    """
    wh.finish_replacements()
    before = row_counts(wh)
    path = scratch_path(wh.spark, "erased_ids")
    # Stored first, as the list may come from a table that is about to be replaced.
    users.select("user_id").filter(F.col("user_id").isNotNull()).distinct().write.parquet(path)
    erased = wh.spark.read.schema("user_id string").parquet(path)
    for name, column in (("songplays", "user_id"), ("users", "user_id"), ("staging_events", "userId")):
        rows = wh.table(name)
        if not rows.join(erased, rows[column] == erased["user_id"], "left_semi").isEmpty():
            wh.replace(name, rows.join(erased, rows[column] == erased["user_id"], "left_anti"))
    times, played = wh.table("time"), wh.table("songplays").select("start_time").distinct()
    if not times.join(played, "start_time", "left_anti").isEmpty():
        wh.replace("time", times.join(played, "start_time", "left_semi"))
    remove_scratch(wh.spark, path)
    return _change_report(wh, before)


# --- runners ----------------------------------------------------------------------

def run_refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """A warehouse of the raw log and the staged catalog, refreshed with the staged log and the raw song files."""
    wh = etl.fresh_warehouse(spark, "refresh")
    etl.reset_warehouse(wh)
    etl.load_staging_events(wh, tables.log_lines(spark, data_dir), tables.log_jsonpaths(spark, data_dir))
    wh.append("staging_songs", tables.song_catalog(spark, data_dir))
    etl.transform_star_schema(wh, wh.table("staging_events"), wh.table("staging_songs"))
    songs = json_load.staged_songs(json_load.parse_song_files(tables.song_files(spark, data_dir)))
    return refresh_warehouse(wh, tables.listen_log(spark, data_dir), songs)


def run_erase_cancelled_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """A warehouse of the staged log and catalog without the users who cancelled."""
    wh = etl.fresh_warehouse(spark, "erase")
    etl.reset_warehouse(wh)
    wh.append("staging_events", tables.listen_log(spark, data_dir))
    wh.append("staging_songs", tables.song_catalog(spark, data_dir))
    etl.transform_star_schema(wh, wh.table("staging_events"), wh.table("staging_songs"))
    return erase_users(wh, cancelled_users(wh.table("staging_events")))
