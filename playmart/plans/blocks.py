"""The warehouse's building blocks, each runnable on its own over the input tables.

These are the single steps the star-schema builds and analyses are made of:
renaming projections, the play and known-key filters, casts on insert, the
play-catalog and fact-time joins, row counts, per-play window values and
calendar functions.  Per-user values that SQL would compute with a window
over the user's rows are computed here with a grouped aggregate joined back,
so a heavy user does not end up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart import schemas
from playmart.functions import date_parts, epoch_ms_to_start_time
from playmart.operators import star
from playmart.operators.sequence import join_null_safe
from playmart.plans.analyses import SONGPLAYS_CTE_SQL
from playmart.plans.etl import fresh_warehouse
from playmart.sources import tables


def _inputs(spark: SparkSession, data_dir: str):
    return tables.listen_log(spark, data_dir), tables.song_catalog(spark, data_dir)


# --- projections and filters --------------------------------------------------------

PROJECT_RENAME_SQL = """
SELECT TIMESTAMP '1970-01-01 00:00:00' + to_seconds(ts // 1000) AS start_time, userId AS user_id,
       level, sessionId AS session_id, location, userAgent AS user_agent
FROM listen_log WHERE page = 'NextSong'"""


def project_rename(events: DataFrame) -> DataFrame:
    """Play rows under the fact's column names (the event side of the fact)."""
    return star.plays(events).select(
        epoch_ms_to_start_time("ts").alias("start_time"), F.col("userId").alias("user_id"), "level",
        F.col("sessionId").alias("session_id"), "location", F.col("userAgent").alias("user_agent"))


FILTER_PLAYS_SQL = "SELECT * FROM listen_log WHERE page = 'NextSong'"

FILTER_KNOWN_KEY_SQL = "SELECT * FROM listen_log WHERE page = 'NextSong' AND userId IS NOT NULL"


def filter_known_key(events: DataFrame) -> DataFrame:
    """Plays whose user id is not NULL; the empty id passes."""
    return star.plays(events).filter(F.col("userId").isNotNull())


CAST_ON_INSERT_SQL = """
SELECT song_id, duration AS stored, CAST(duration AS DECIMAL(18,0)) AS inserted FROM song_catalog
UNION ALL SELECT artist_id, artist_latitude, CAST(artist_latitude AS DECIMAL(18,0)) FROM song_catalog
UNION ALL SELECT artist_id, artist_longitude, CAST(artist_longitude AS DECIMAL(18,0)) FROM song_catalog"""


def cast_on_insert(catalog: DataFrame) -> DataFrame:
    """(key, stored, inserted): 32-bit float values and their DECIMAL(18,0) form, halves away from zero."""
    def pair(key: str, col: str) -> DataFrame:
        return catalog.select(F.col(key).alias("key"), F.col(col).alias("stored"),
                              F.col(col).cast("decimal(18,0)").alias("inserted"))
    return (pair("song_id", "duration").unionByName(pair("artist_id", "artist_latitude"))
            .unionByName(pair("artist_id", "artist_longitude")))


# --- joins ----------------------------------------------------------------------------------

JOIN_PLAYS_CATALOG_SQL = f"WITH {SONGPLAYS_CTE_SQL}\nSELECT * FROM songplays"

JOIN_PLAYS_TIME_SQL = f"""
WITH {SONGPLAYS_CTE_SQL}
SELECT s.*, t.hour, t.day, t.week, t.month, t.year, t.weekday
FROM songplays s JOIN time t ON s.start_time = t.start_time"""


def join_plays_time(songplays: DataFrame, time: DataFrame) -> DataFrame:
    """Fact rows with their calendar parts (an inner join on start_time)."""
    return songplays.join(time, "start_time").select(
        *songplays.columns, "hour", "day", "week", "month", "year", "weekday")


# --- counts and per-play window values ----------------------------------------------------

COUNT_ROWS_SQL = "SELECT COUNT(*) AS n_rows FROM listen_log"


def count_rows(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n_rows"))


WINDOW_USER_TOTALS_SQL = f"""
WITH {SONGPLAYS_CTE_SQL}
SELECT user_id, song_id, start_time,
       COUNT(DISTINCT song_id) OVER (PARTITION BY user_id) AS new_song_count,
       COUNT(*) OVER (PARTITION BY user_id) AS total_song_count
FROM songplays"""


def user_totals_per_play(songplays: DataFrame) -> DataFrame:
    """Every fact row with its user's first-play count and total play count.

    The totals come from a grouped aggregate joined back on user id: a
    window over each user's rows would put a heavy user in one task.
    """
    per_pair = songplays.groupBy("user_id", "song_id").agg(F.count(F.lit(1)).alias("n"))
    per_user = per_pair.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("new_song_count"), F.sum("n").cast("bigint").alias("total_song_count"))
    return join_null_safe(songplays.select("user_id", "song_id", "start_time"), per_user,
                          ["user_id"], "inner")


# --- scalar functions over the log ---------------------------------------------------------------

EPOCH_MS_TO_TIMESTAMP_SQL = """
SELECT ts, TIMESTAMP '1970-01-01 00:00:00' + to_seconds(ts // 1000) AS start_time FROM listen_log"""


def epoch_ms_to_timestamp(events: DataFrame) -> DataFrame:
    return events.select("ts", epoch_ms_to_start_time("ts").alias("start_time"))


EXTRACT_DATE_PARTS_SQL = """
WITH t AS (SELECT TIMESTAMP '1970-01-01 00:00:00' + to_seconds(ts // 1000) AS start_time FROM listen_log)
SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour, CAST(day(start_time) AS INTEGER) AS day,
       CAST(week(start_time) AS INTEGER) AS week, CAST(month(start_time) AS INTEGER) AS month,
       CAST(year(start_time) AS INTEGER) AS year, CAST(dayofweek(start_time) AS INTEGER) AS weekday
FROM t"""


def extract_date_parts(events: DataFrame) -> DataFrame:
    """Calendar parts, including the Sunday-0 weekday, of every log time."""
    start = epoch_ms_to_start_time("ts").alias("start_time")
    times = events.select(start)
    return times.select("start_time", *[c.alias(n) for n, c in date_parts("start_time").items()])


# --- appends -------------------------------------------------------------------------------------

INSERT_APPEND_SQL = "SELECT * FROM listen_log UNION ALL SELECT * FROM listen_log"


def insert_append_twice(spark: SparkSession, events: DataFrame) -> DataFrame:
    """The staging table after appending the same rows twice: appends never replace."""
    wh = fresh_warehouse(spark, "append")
    wh.create_tables([schemas.STAGING_EVENTS])
    wh.append("staging_events", events)
    wh.append("staging_events", events)
    return wh.table("staging_events")


# --- runners ------------------------------------------------------------------------------------

def run_project_rename(spark, data_dir):
    return project_rename(tables.listen_log(spark, data_dir))


def run_filter_plays(spark, data_dir):
    return star.plays(tables.listen_log(spark, data_dir))


def run_filter_known_key(spark, data_dir):
    return filter_known_key(tables.listen_log(spark, data_dir))


def run_cast_on_insert(spark, data_dir):
    return cast_on_insert(tables.song_catalog(spark, data_dir))


def run_join_plays_catalog(spark, data_dir):
    return star.songplay_rows(*_inputs(spark, data_dir))


def run_join_plays_time(spark, data_dir):
    rows = star.songplay_rows(*_inputs(spark, data_dir))
    return join_plays_time(rows, star.dim_time(rows))


def run_count_rows(spark, data_dir):
    return count_rows(tables.listen_log(spark, data_dir))


def run_user_totals_per_play(spark, data_dir):
    return user_totals_per_play(star.songplay_rows(*_inputs(spark, data_dir)))


def run_epoch_ms_to_timestamp(spark, data_dir):
    return epoch_ms_to_timestamp(tables.listen_log(spark, data_dir))


def run_extract_date_parts(spark, data_dir):
    return extract_date_parts(tables.listen_log(spark, data_dir))


def run_insert_append(spark, data_dir):
    return insert_append_twice(spark, tables.listen_log(spark, data_dir))
