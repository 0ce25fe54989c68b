"""Every play counted once, under the catalog song that fits it best, and what artists earn by it.

The ``songplays`` fact holds a row for every pair of a play and a catalog row, so plays are
lost and multiplied.  Here each play keeps exactly one row.  Songs are chosen once for each
distinct text and length that was played, and the choice is then joined to the plays.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmart.functions import epoch_ms_to_start_time
from playmart.operators.star import plays
from playmart.plans import etl
from playmart.plans.activity import dedupe_events
from playmart.plans.checks import loose_text
from playmart.sources import tables

RESOLVE_PLAYS_TO_SONGS_SQL = """
WITH p AS MATERIALIZED (SELECT row_number() OVER () AS play, * FROM (SELECT DISTINCT * FROM listen_log WHERE page = 'NextSong')),
pairs AS (
  SELECT play, song_id, artist_id, title = song AND artist_name = artist AS exact,
         CASE WHEN isfinite(length) AND isfinite(duration) THEN abs(CAST(duration AS DOUBLE) - length) ELSE 'inf'::DOUBLE END AS far
  FROM p JOIN song_catalog ON lower(trim(nfc_normalize(title))) = lower(trim(nfc_normalize(song)))
                          AND lower(trim(nfc_normalize(artist_name))) = lower(trim(nfc_normalize(artist)))),
best AS (SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY play ORDER BY exact DESC, coalesce(far, 'inf'::DOUBLE), song_id, artist_id) = 1)
SELECT TIMESTAMP '1970-01-01' + to_seconds(ts // 1000) AS start_time, userId AS user_id, level, sessionId AS session_id, location,
       userAgent AS user_agent, song, artist, song_id, artist_id,
       CASE WHEN exact THEN 'exact' WHEN NOT exact THEN 'loose' ELSE 'none' END AS match
FROM p LEFT JOIN best USING (play)"""

ARTIST_FEE_SHARES_SQL = f"""
WITH r AS (SELECT CAST(date_trunc('month', start_time) AS DATE) AS month, user_id, artist_id
           FROM ({RESOLVE_PLAYS_TO_SONGS_SQL}) WHERE level = 'paid' AND user_id <> ''),
parts AS (SELECT *, 1 / count(*) OVER (PARTITION BY month, user_id) AS part FROM r)
SELECT month, artist_id, count(*) AS n_plays, count(DISTINCT user_id) AS n_payers, sum(part) AS fee_share
FROM parts GROUP BY month, artist_id"""


def _finite(seconds: Column) -> Column:
    return F.when(F.abs(seconds) < float("inf"), seconds)


def _closest_songs(played: DataFrame, songs: DataFrame, texts: Sequence[str]) -> DataFrame:
    """The song of the same ``texts`` that is closest in length, for each played (song, artist, length) that has one.

    Lengths and durations are put in one order, in which the closest song is the last one
    before or the first one after a length, so plays and songs are never paired.  An unknown
    length or duration is infinitely far from all.
    """
    known = songs.groupBy(*texts, _finite(F.col("duration").cast("double")).alias("at")).agg(
        F.min(F.struct("song_id", "artist_id")).alias("id"))
    asked = played.select(*texts, _finite(F.col("length")).alias("at"), F.struct("song", "artist", "length").alias("play"))
    same_text = Window.partitionBy(*texts)
    candidate = F.when(F.col("id").isNotNull() & F.col("at").isNotNull(), F.struct("at", "id"))

    def neighbor(order: Column) -> Column:
        return F.last(candidate, ignorenulls=True).over(same_text.orderBy(order).rangeBetween(Window.unboundedPreceding, Window.currentRow))

    def distance(side: str) -> Column:
        return F.when(F.col(side).isNotNull() & F.col("at").isNotNull(),
                      F.struct(F.abs(F.col(side)["at"] - F.col("at")).alias("far"), F.col(side)["id"].alias("id")))

    placed = known.unionByName(asked, allowMissingColumns=True).select(
        "play", "at", neighbor(F.col("at").asc()).alias("below"), neighbor(F.col("at").desc()).alias("above"), F.min("id").over(same_text).alias("first"))
    nearest = F.least(distance("below"), distance("above"))
    return (placed.filter("play is not null and first is not null")
            .select("play.*", F.coalesce(nearest["id"], F.col("first")).alias("id")))


def resolve_plays_to_songs(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row for each distinct play, with its best catalog song or none.

    Songs of exactly the play's title and artist name come first (``match`` is ``exact``),
    then those that differ in case, outer white space or Unicode form only (``loose``).
    Among them the closest in length is taken, then the smallest ids.
    """
    texts = ["song", "artist"]
    played = plays(events).filter("song is not null and artist is not null").select(*texts, "length").distinct()
    songs = catalog.select(F.col("title").alias("song"), F.col("artist_name").alias("artist"), "duration", "song_id", "artist_id").distinct()
    loose = {"loose_song": loose_text("song"), "loose_artist": loose_text("artist")}
    found = _closest_songs(played, songs, texts).withColumn("match", F.lit("exact")).unionByName(
        _closest_songs(played.withColumns(loose), songs.filter("song is not null and artist is not null").withColumns(loose), list(loose))
        .withColumn("match", F.lit("loose")))
    # 'exact' sorts before 'loose'.
    best = found.groupBy(*texts, "length").agg(F.min(F.struct("match", "id")).alias("best"))
    kept = ["ts", "userId", "level", "sessionId", "location", "userAgent", *texts, "length"]
    p, b = dedupe_events(plays(events), *kept).alias("p"), best.alias("b")
    same = (F.col("p.song") == F.col("b.song")) & (F.col("p.artist") == F.col("b.artist")) & F.col("p.length").eqNullSafe(F.col("b.length"))
    return p.join(b, same, "left").select(
        epoch_ms_to_start_time("ts").alias("start_time"), F.col("userId").alias("user_id"), "level", F.col("sessionId").alias("session_id"),
        "location", F.col("userAgent").alias("user_agent"), "p.song", "p.artist", "best.id.song_id", "best.id.artist_id",
        F.coalesce("best.match", F.lit("none")).alias("match"))


def artist_fee_shares(resolved: DataFrame) -> DataFrame:
    """Per month and artist: plays by paying users, those users, and the artist's part of their fees.

    Each user's fee of a month, counted as 1, is divided evenly over the user's plays of that
    month.  Plays without a catalog song gather under a NULL artist.
    """
    month = F.trunc("start_time", "month").alias("month")
    heard = (resolved.filter("level = 'paid' and user_id <> ''").groupBy(month, "user_id", "artist_id").agg(F.count("*").alias("n")))
    fees = heard.groupBy("month", "user_id").agg(F.sum("n").alias("n_user"))
    return heard.join(fees, ["month", "user_id"]).groupBy("month", "artist_id").agg(
        F.sum("n").alias("n_plays"), F.count("*").alias("n_payers"), F.sum(F.col("n") / F.col("n_user")).alias("fee_share"))


# --- runners ----------------------------------------------------------------------

def run_resolve_plays_to_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    resolved = resolve_plays_to_songs(tables.listen_log(spark, data_dir), tables.song_catalog(spark, data_dir))
    return etl.fresh_warehouse(spark, "attribution").save_report("resolved_plays", resolved)


def run_artist_fee_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return artist_fee_shares(resolve_plays_to_songs(tables.listen_log(spark, data_dir), tables.song_catalog(spark, data_dir)))
