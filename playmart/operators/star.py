"""Star-schema builders: the ``songplays`` fact and its four dimensions.

Every builder is a pure function from staging DataFrames to a DataFrame.
Writing, and the checks that guard a write, live in ``sources.warehouse``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart import schemas
from playmart.functions import date_parts, epoch_ms_to_start_time
from playmart.llm.storage import stored
from playmart.operators.ids import assign_dense_ids
from playmart.operators.quality import require_not_null

PLAY_PAGE = "NextSong"


def plays(events: DataFrame) -> DataFrame:
    """Log events that are song plays: page exactly ``NextSong``."""
    return events.filter(F.col("page") == F.lit(PLAY_PAGE))


_PLAY_COLUMNS = ("ts", "userId", "level", "sessionId", "location", "userAgent", "song", "artist")


def match_plays_to_catalog(events: DataFrame, catalog: DataFrame, salt: bool = False,
                           salt_buckets: int = 32, hot_share: float = 0.001) -> DataFrame:
    """Pair every play with every catalog row of the same title and artist name.

    Text must match byte for byte and NULL matches nothing.  One output row per
    pair: repeated plays and repeated catalog rows multiply, unmatched plays
    vanish.  Only the columns the fact needs are read on either side.

    The catalog side is broadcast only when Spark measures it under
    ``spark.sql.autoBroadcastJoinThreshold``; otherwise a sort-merge join runs.
    A few hot titles can hold a large share of all plays.  Spark's adaptive skew
    handling splits their partitions at run time.  For sessions that run without
    it, ``salt=True`` salts the hot keys: keys holding at least
    ``hot_share`` of the plays (so at most ``1 / hot_share`` keys, a bounded
    broadcast) spread their plays over ``salt_buckets`` partitions and their
    few catalog rows are copied to each.
    """
    p = plays(events).select(*_PLAY_COLUMNS)
    c = catalog.select("title", "artist_name", "song_id", "artist_id")
    if not salt:
        return p.join(c, (p["song"] == c["title"]) & (p["artist"] == c["artist_name"]), "inner")
    keyed = p.filter(F.col("song").isNotNull() & F.col("artist").isNotNull())
    per_key = keyed.groupBy("song", "artist").agg(F.count(F.lit(1)).alias("n"))
    total = keyed.agg(F.count(F.lit(1))).scalar()
    hot = (per_key.filter(F.col("n") >= F.lit(hot_share) * total)
           .select("song", "artist", F.lit(True).alias("hot")))
    # Deterministic salt from the play itself, so a recomputed task sends rows to the same place.
    play_salt = F.pmod(F.xxhash64(*_PLAY_COLUMNS), F.lit(salt_buckets))
    salted_plays = (keyed.join(F.broadcast(hot), ["song", "artist"], "left")
                    .withColumn("salt", F.when(F.col("hot"), play_salt).otherwise(F.lit(0)))
                    .drop("hot"))
    hot_titles = hot.select(F.col("song").alias("title"), F.col("artist").alias("artist_name"), "hot")
    copies = F.when(F.col("hot"), F.sequence(F.lit(0), F.lit(salt_buckets - 1))).otherwise(F.array(F.lit(0)))
    salted_catalog = (c.join(F.broadcast(hot_titles), ["title", "artist_name"], "left")
                      .select("title", "artist_name", "song_id", "artist_id",
                              F.explode(copies).alias("c_salt")))
    joined = salted_plays.join(
        salted_catalog, (salted_plays["song"] == salted_catalog["title"])
        & (salted_plays["artist"] == salted_catalog["artist_name"])
        & (salted_plays["salt"] == salted_catalog["c_salt"]), "inner")
    return joined.select(*_PLAY_COLUMNS, "title", "artist_name", "song_id", "artist_id")


def songplay_rows(events: DataFrame, catalog: DataFrame, salt: bool = False) -> DataFrame:
    """The fact's rows without ``songplay_id`` (the shape analyses need)."""
    m = match_plays_to_catalog(events, catalog, salt=salt)
    return m.select(
        epoch_ms_to_start_time("ts").alias("start_time"),
        F.col("userId").alias("user_id"),
        F.col("level"),
        F.col("song_id"),
        F.col("artist_id"),
        F.col("sessionId").alias("session_id"),
        F.col("location"),
        F.col("userAgent").alias("user_agent"),
    )


def fact_songplays(events: DataFrame, catalog: DataFrame, start: int | Column = 0,
                   check: bool = True) -> DataFrame:
    """The ``songplays`` fact with dense ids ``start``..``start + n - 1``.

    Ids follow the order of the other eight columns, so a rebuild over the
    same input gives the same ids whatever the partitioning.  With ``check``
    a NULL start time, user, song or artist fails the job.
    """
    rows = songplay_rows(events, catalog)
    if check:
        rows = require_not_null(rows, ("start_time", "user_id", "song_id", "artist_id"),
                                "songplays")
    # Ordering rows for their ids reads them twice; stored first, the catalog is joined once.
    return assign_dense_ids(stored(rows, "songplay_rows"), schemas.SONGPLAY_ORDER, "songplay_id", start=start)


def dim_users(events: DataFrame) -> DataFrame:
    """Distinct user rows over all plays, matched to the catalog or not.

    A user seen as free and as paid keeps both rows; the empty user id is a
    user, a NULL one is not.
    """
    return (plays(events).filter(F.col("userId").isNotNull())
            .select(F.col("userId").alias("user_id"), F.col("firstName").alias("first_name"),
                    F.col("lastName").alias("last_name"), "gender", "level")
            .distinct())


def distinct_songs(catalog: DataFrame) -> DataFrame:
    """Distinct songs of the catalog, with their duration as staged."""
    return (catalog.filter(F.col("song_id").isNotNull())
            .select("song_id", "title", "artist_id", "year", "duration").distinct())


def dim_songs(catalog: DataFrame, scale: int = 0) -> DataFrame:
    """Distinct songs of the whole catalog; duration rounded to ``scale`` digits after DISTINCT."""
    return (distinct_songs(catalog)
            .withColumn("duration", F.col("duration").cast(f"decimal(18,{scale})")))


def distinct_artists(catalog: DataFrame) -> DataFrame:
    """Distinct artist rows of the catalog, with their coordinates as staged."""
    return (catalog.filter(F.col("artist_id").isNotNull())
            .select("artist_id", F.col("artist_name").alias("name"),
                    F.col("artist_location").alias("location"),
                    F.col("artist_latitude").alias("latitude"),
                    F.col("artist_longitude").alias("longitude"))
            .distinct())


def dim_artists(catalog: DataFrame, scale: int = 0) -> DataFrame:
    """Distinct artist rows of the whole catalog; coordinates rounded after DISTINCT."""
    return (distinct_artists(catalog)
            .withColumn("latitude", F.col("latitude").cast(f"decimal(18,{scale})"))
            .withColumn("longitude", F.col("longitude").cast(f"decimal(18,{scale})")))


def dim_time(songplays: DataFrame) -> DataFrame:
    """Calendar parts of each distinct ``start_time`` of the fact."""
    times = songplays.select("start_time").distinct()
    return times.select("start_time", *[c.alias(n) for n, c in date_parts("start_time").items()])
