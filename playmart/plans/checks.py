"""Data-quality reports over the staged inputs and the star tables they produce.

* declared-rule reports: NULLs in NOT NULL columns, text wider than its
  column, repeated primary keys;
* catalog reports: plays that match no catalog row (with near misses), text
  that matches several rows, and ids whose rows disagree;
* raw-log reports: events filed in a later day's file than they belong to, and what
  became of every line on its way into the fact.

Play texts are aggregated to one row per distinct (song, artist) before any
join with the catalog, so the joins move distinct texts, not plays.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playmart import schemas
from playmart.functions import utc_date
from playmart.operators import star
from playmart.operators.quality import not_null_report, repeated_keys, union_all, width_report
from playmart.sources import json_load, tables


# --- declared rules ---------------------------------------------------------------

def check_not_null(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """NULL counts of every NOT NULL column over the rows each table would receive."""
    rows = star.songplay_rows(events, catalog)
    return union_all([
        not_null_report(events, "staging_events", ["sessionId", "ts"]),
        not_null_report(catalog, "staging_songs", ["artist_id", "song_id"]),
        not_null_report(rows, "songplays", ["start_time", "user_id", "song_id", "artist_id"]),
    ])


def check_text_width(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per text column of six tables: values wider than the column in UTF-8 bytes."""
    frames = {
        "staging_events": events, "staging_songs": catalog,
        "songplays": star.songplay_rows(events, catalog), "users": star.dim_users(events),
        "songs": star.dim_songs(catalog), "artists": star.dim_artists(catalog),
    }
    return union_all([width_report(df, name, schemas.BY_NAME[name].widths)
                      for name, df in frames.items()])


def check_primary_key(songplays: DataFrame, users: DataFrame, songs: DataFrame,
                      artists: DataFrame, time: DataFrame) -> DataFrame:
    """Primary-key values found in two or more rows of the star tables."""
    return union_all([
        repeated_keys(songplays, "songplays", "songplay_id"),
        repeated_keys(users, "users", "user_id"),
        repeated_keys(songs, "songs", "song_id"),
        repeated_keys(artists, "artists", "artist_id"),
        repeated_keys(time, "time", "start_time",
                      key_text=F.date_format("start_time", "yyyy-MM-dd HH:mm:ss")),
    ])


# --- catalog matching ---------------------------------------------------------------

def _play_texts(events: DataFrame) -> DataFrame:
    """One row per distinct (song, artist) of plays with its number of play rows."""
    return star.plays(events).groupBy("song", "artist").agg(F.count(F.lit(1)).alias("n_plays"))


@F.pandas_udf(T.StringType())
def loose_text(s: pd.Series) -> pd.Series:
    """Text in Unicode NFC, stripped of surrounding white space, lower-cased."""
    return s.map(lambda v: None if v is None else unicodedata.normalize("NFC", v).strip().lower())


UNMATCHED_PLAYS_SQL = """
WITH p AS (SELECT song, artist, COUNT(*) AS n_plays FROM listen_log
           WHERE page = 'NextSong' GROUP BY song, artist),
u AS (SELECT * FROM p WHERE NOT EXISTS (
        SELECT 1 FROM song_catalog s WHERE s.title = p.song AND s.artist_name = p.artist))
SELECT song, artist, n_plays,
       COALESCE(song IS NOT NULL AND artist IS NOT NULL AND EXISTS (
           SELECT 1 FROM song_catalog s
           WHERE lower(trim(nfc_normalize(s.title))) = lower(trim(nfc_normalize(u.song)))
             AND lower(trim(nfc_normalize(s.artist_name))) = lower(trim(nfc_normalize(u.artist)))),
           false) AS loose_match
FROM u"""


def unmatched_plays(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct play texts matching no catalog row, with play counts and a near-miss flag.

    Unicode normalization has no Spark built-in, so it runs in a vectorized
    pandas UDF, applied only to distinct unmatched texts and distinct catalog
    keys.
    """
    texts = _play_texts(events)
    keys = catalog.select(F.col("title").alias("song"), F.col("artist_name").alias("artist")).distinct()
    exact = keys.select("song", "artist", F.lit(True).alias("_hit"))
    unmatched = (texts.join(exact, (texts["song"] == exact["song"])
                            & (texts["artist"] == exact["artist"]), "left_anti"))
    loose_keys = (keys.filter(F.col("song").isNotNull() & F.col("artist").isNotNull())
                  .select(loose_text("song").alias("ls"), loose_text("artist").alias("la"))
                  .distinct().withColumn("loose_match", F.lit(True)))
    probed = unmatched.withColumn("ls", F.when(F.col("artist").isNotNull(), loose_text("song"))) \
                      .withColumn("la", F.when(F.col("song").isNotNull(), loose_text("artist")))
    joined = probed.join(loose_keys, ["ls", "la"], "left")
    return joined.select("song", "artist", "n_plays",
                         F.coalesce("loose_match", F.lit(False)).alias("loose_match"))


MULTI_MATCH_PLAYS_SQL = """
WITH p AS (SELECT song, artist, COUNT(*) AS n_plays FROM listen_log
           WHERE page = 'NextSong' GROUP BY song, artist),
c AS (SELECT title, artist_name, COUNT(*) AS n_catalog_rows, COUNT(DISTINCT song_id) AS n_song_ids
      FROM song_catalog GROUP BY title, artist_name)
SELECT p.song, p.artist, p.n_plays, c.n_catalog_rows, c.n_song_ids,
       p.n_plays * c.n_catalog_rows AS n_fact_rows
FROM p JOIN c ON c.title = p.song AND c.artist_name = p.artist
WHERE c.n_catalog_rows >= 2"""


def multi_match_plays(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Play texts matching two or more catalog rows, and how many fact rows they make."""
    texts = _play_texts(events)
    per_key = (catalog.groupBy(F.col("title").alias("song"), F.col("artist_name").alias("artist"))
               .agg(F.count(F.lit(1)).alias("n_catalog_rows"),
                    F.countDistinct("song_id").alias("n_song_ids"))
               .filter(F.col("n_catalog_rows") >= 2))
    joined = texts.join(per_key, ["song", "artist"])
    return joined.select("song", "artist", "n_plays", "n_catalog_rows", "n_song_ids",
                         (F.col("n_plays") * F.col("n_catalog_rows")).alias("n_fact_rows"))


CATALOG_KEY_CONFLICTS_SQL = """
WITH s AS (SELECT song_id, title, artist_id, year, duration, COUNT(*) AS n
           FROM song_catalog GROUP BY ALL),
a AS (SELECT artist_id, artist_name, artist_location, artist_latitude, artist_longitude, COUNT(*) AS n
      FROM song_catalog GROUP BY ALL)
SELECT 'song' AS kind, song_id AS id, SUM(n) AS n_rows, COUNT(*) AS n_variants
FROM s GROUP BY song_id HAVING COUNT(*) >= 2
UNION ALL
SELECT 'artist', artist_id, SUM(n), COUNT(*) FROM a GROUP BY artist_id HAVING COUNT(*) >= 2"""


def _conflicts(catalog: DataFrame, kind: str, key: str, attributes: list[str]) -> DataFrame:
    variants = catalog.groupBy(key, *attributes).agg(F.count(F.lit(1)).alias("n"))
    return (variants.groupBy(key)
            .agg(F.sum("n").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("n_variants"))
            .filter(F.col("n_variants") >= 2)
            .select(F.lit(kind).alias("kind"), F.col(key).alias("id"), "n_rows", "n_variants"))


def catalog_key_conflicts(catalog: DataFrame) -> DataFrame:
    """Song and artist ids whose catalog rows disagree on their attributes (NULL equals NULL)."""
    return union_all([
        _conflicts(catalog, "song", "song_id", ["title", "artist_id", "year", "duration"]),
        _conflicts(catalog, "artist", "artist_id",
                   ["artist_name", "artist_location", "artist_latitude", "artist_longitude"]),
    ])


# --- raw log --------------------------------------------------------------------------

def file_date(path: Column) -> Column:
    """The YYYY-MM-DD date in the last part of a file path."""
    return F.to_date(F.regexp_extract(path, r"(\d{4}-\d{2}-\d{2})[^/]*$", 1), "yyyy-MM-dd")


def late_event_report(lines: DataFrame) -> DataFrame:
    """Per raw log file: events with an integer ts, how many belong to an earlier day, how late."""
    # As text, ts is given only where it is one in the JSON, and then it is no number.
    rules = [json_load.FieldRule(name, dt, "$['ts']") for name, dt in (("ts", T.LongType()), ("quoted", T.StringType()))]
    parsed = json_load.stage_records(lines, "line", rules, required=["ts"], keep=["file_path"])
    events = (parsed.filter(F.col("ts").isNotNull() & F.col("quoted").isNull()).select("file_path", "ts")
              .withColumn("file_date", file_date(F.col("file_path")))
              .withColumn("days_late", F.datediff("file_date", utc_date("ts"))))
    return events.groupBy("file_path", "file_date").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(F.col("days_late") > 0).alias("n_late"),
        F.coalesce(F.max(F.when(F.col("days_late") > 0, F.col("days_late"))), F.lit(0))
        .cast("int").alias("max_days_late"))


def trace_log_files(lines: DataFrame, mapping: DataFrame | Sequence[str], song_files: DataFrame) -> DataFrame:
    """Account for every raw log line on its way into the fact, per file.

    Every line is blank, bad or staged; staged plays may match catalog rows of the song
    files, and give one fact row for each.  Plays are counted by file, song and artist
    before they meet the catalog, so no pair of play and song is ever made.
    """
    parsed = json_load.parse_log_lines(lines, mapping)
    good = F.col("reason").isNull()
    play = good & F.coalesce(F.col("page") == star.PLAY_PAGE, F.lit(False))
    counted = parsed.groupBy("file_path", good.alias("good"), play.alias("play"), F.when(play, F.col("song")).alias("song"),
                             F.when(play, F.col("artist")).alias("artist")).agg(F.count("*").alias("n"))
    songs = json_load.staged_songs(json_load.parse_song_files(song_files))
    matches = songs.groupBy(F.col("title").alias("song"), F.col("artist_name").alias("artist")).agg(F.count("*").alias("matches"))

    def total(condition: Column, weight: Column = F.lit(1)) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n") * weight)), F.lit(0))

    matched = F.col("play") & F.col("matches").isNotNull()
    found = counted.join(matches, ["song", "artist"], "left").groupBy("file_path").agg(
        total(~F.col("good")).alias("n_bad"), total(F.col("good")).alias("n_staged"), total(F.col("play")).alias("n_plays"),
        total(matched).alias("n_matched"), total(matched, F.col("matches")).alias("n_fact_rows"))
    files = lines.groupBy("file_path").agg(F.count("*").alias("n_lines"), F.count_if(json_load.is_blank("line")).alias("n_blank"))
    return files.join(found, "file_path", "left").select(
        "file_path", "n_lines", "n_blank",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_bad", "n_staged", "n_plays", "n_matched", "n_fact_rows")])


# --- runners ----------------------------------------------------------------------------

def run_check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_not_null(tables.listen_log(spark, data_dir), tables.song_catalog(spark, data_dir))


def run_check_text_width(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_text_width(tables.listen_log(spark, data_dir), tables.song_catalog(spark, data_dir))


def run_check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    events, catalog = tables.listen_log(spark, data_dir), tables.song_catalog(spark, data_dir)
    fact = star.fact_songplays(events, catalog)
    return check_primary_key(fact, star.dim_users(events), star.dim_songs(catalog),
                             star.dim_artists(catalog), star.dim_time(fact))


def run_unmatched_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return unmatched_plays(tables.listen_log(spark, data_dir), tables.song_catalog(spark, data_dir))


def run_multi_match_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return multi_match_plays(tables.listen_log(spark, data_dir), tables.song_catalog(spark, data_dir))


def run_catalog_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_key_conflicts(tables.song_catalog(spark, data_dir))


def run_late_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_event_report(tables.log_lines(spark, data_dir))


def run_trace_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return trace_log_files(tables.log_lines(spark, data_dir), tables.log_jsonpaths(spark, data_dir), tables.song_files(spark, data_dir))
