"""The business questions over the star schema, and their per-user and per-play steps.

The three questions of the report are answered with aggregations only, so a
heavy user never lands in a single task:

* peak listening hour: plays are counted per second first, then joined to
  ``time`` (one row per second) and summed per hour;
* mean time between plays: the mean of all consecutive gaps of a user equals
  (last - first) / (plays - 1) summed over users, so one grouped aggregate
  replaces the per-user window;
* new-song percentage: distinct songs over plays per user, from two grouped
  aggregates, averaged over users.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmart.functions import date_parts, epoch_ntz, int_div, region_code, seconds_between
from playmart.operators import star
from playmart.operators.sequence import number_in_group, previous_in_group
from playmart.operators.quality import union_all
from playmart.sources import tables


# --- SQL for DuckDB that states what each question returns ------------------
# The fact and time tables as the warehouse defines them, over the staged log
# (listen_log) and catalog (song_catalog).
SONGPLAYS_CTE_SQL = """
songplays AS (
    SELECT TIMESTAMP '1970-01-01 00:00:00' + to_seconds(e.ts // 1000) AS start_time,
           e.userId AS user_id, e.level, s.song_id, s.artist_id,
           e.sessionId AS session_id, e.location, e.userAgent AS user_agent
    FROM listen_log e
    JOIN song_catalog s ON e.song = s.title AND e.artist = s.artist_name
    WHERE e.page = 'NextSong'
),
time AS (
    SELECT DISTINCT start_time,
           CAST(hour(start_time) AS INTEGER) AS hour,
           CAST(day(start_time) AS INTEGER) AS day,
           CAST(week(start_time) AS INTEGER) AS week,
           CAST(month(start_time) AS INTEGER) AS month,
           CAST(year(start_time) AS INTEGER) AS year,
           CAST(dayofweek(start_time) AS INTEGER) AS weekday
    FROM songplays
)"""

PEAK_LISTENING_HOUR_SQL = f"""
WITH {SONGPLAYS_CTE_SQL}
SELECT t.hour, COUNT(t.hour) AS count
FROM songplays s JOIN time t ON s.start_time = t.start_time
GROUP BY t.hour
ORDER BY count DESC, t.hour
LIMIT 1"""

AVG_TIME_BETWEEN_PLAYS_SQL = f"""
WITH {SONGPLAYS_CTE_SQL},
gaps AS (
    SELECT start_time - LAG(start_time) OVER (PARTITION BY user_id ORDER BY start_time) AS gap
    FROM songplays
)
SELECT CAST(AVG(EXTRACT(EPOCH FROM gap)) AS DOUBLE) AS average_time_for_user_to_hear_another_song
FROM gaps"""

NEW_SONG_PERCENTAGE_SQL = f"""
WITH {SONGPLAYS_CTE_SQL},
per_user AS (
    SELECT user_id, CAST(COUNT(DISTINCT song_id) AS DOUBLE) / COUNT(*) AS ratio
    FROM songplays GROUP BY user_id
)
SELECT AVG(ratio) * 100 AS average_percentage_of_new_songs FROM per_user"""

PLAYS_PER_HOUR_SQL = f"""
WITH {SONGPLAYS_CTE_SQL}
SELECT CAST(hour(start_time) AS INTEGER) AS hour, COUNT(*) AS count
FROM songplays GROUP BY 1"""

PLAYS_BY_WEEKDAY_HOUR_SQL = f"""
WITH {SONGPLAYS_CTE_SQL}
SELECT CAST(dayofweek(start_time) AS INTEGER) AS weekday,
       CAST(hour(start_time) AS INTEGER) AS hour, COUNT(*) AS n_plays
FROM songplays GROUP BY 1, 2"""

USER_NEW_SONG_RATIO_SQL = f"""
WITH {SONGPLAYS_CTE_SQL}
SELECT user_id, COUNT(DISTINCT song_id) AS new_song_count, COUNT(*) AS total_song_count,
       CAST(COUNT(DISTINCT song_id) AS DOUBLE) / COUNT(*) AS new_song_ratio
FROM songplays GROUP BY user_id"""

TOP_SONGS_SQL = f"""
WITH {SONGPLAYS_CTE_SQL},
per_song AS (
    SELECT song_id, COUNT(*) AS n_plays, COUNT(DISTINCT user_id) AS n_listeners
    FROM songplays GROUP BY song_id
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY n_plays DESC, song_id) AS INTEGER) AS rank,
       song_id, n_plays, n_listeners
FROM per_song ORDER BY rank LIMIT 10"""

TOP_ARTISTS_SQL = f"""
WITH {SONGPLAYS_CTE_SQL},
per_artist AS (
    SELECT artist_id, COUNT(*) AS n_plays, COUNT(DISTINCT user_id) AS n_listeners,
           COUNT(DISTINCT song_id) AS n_songs
    FROM songplays GROUP BY artist_id
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY n_plays DESC, artist_id) AS INTEGER) AS rank,
       artist_id, n_plays, n_listeners, n_songs
FROM per_artist ORDER BY rank LIMIT 10"""

ANALYSIS_REPORT_SQL = f"""
WITH {SONGPLAYS_CTE_SQL},
peak AS (
    SELECT t.hour, COUNT(t.hour) AS count
    FROM songplays s JOIN time t ON s.start_time = t.start_time
    GROUP BY t.hour ORDER BY count DESC, t.hour LIMIT 1
),
gaps AS (
    SELECT start_time - LAG(start_time) OVER (PARTITION BY user_id ORDER BY start_time) AS gap
    FROM songplays
),
per_user AS (
    SELECT user_id, CAST(COUNT(DISTINCT song_id) AS DOUBLE) / COUNT(*) AS ratio
    FROM songplays GROUP BY user_id
)
SELECT 'peak_listening_hour' AS metric, (SELECT CAST(hour AS DOUBLE) FROM peak) AS value
UNION ALL SELECT 'peak_listening_count', (SELECT CAST(count AS DOUBLE) FROM peak)
UNION ALL SELECT 'avg_time_between_plays', (SELECT CAST(AVG(EXTRACT(EPOCH FROM gap)) AS DOUBLE) FROM gaps)
UNION ALL SELECT 'new_song_percentage', (SELECT AVG(ratio) * 100 FROM per_user)"""


# --- Questions over DataFrames ----------------------------------------------

def _peak_hour(per_second: DataFrame, time: DataFrame | None) -> DataFrame:
    """The hour with the most plays of (start_time, n); its parts are looked up in ``time``, if given."""
    if time is None:
        timed = per_second.select(date_parts("start_time")["hour"].alias("hour"), "n")
    else:
        timed = per_second.join(time.select("start_time", "hour"), "start_time")
    per_hour = timed.groupBy("hour").agg(F.sum("n").cast("bigint").alias("count"))
    return per_hour.orderBy(F.desc("count"), F.asc("hour")).limit(1)


def peak_listening_hour(songplays: DataFrame, time: DataFrame | None = None) -> DataFrame:
    """The hour of day with the most fact rows (earliest hour on a tie): (hour, count).

    Plays are counted per second before they meet the ``time`` dimension, so that join moves
    one row per distinct second instead of one per play.  Where no dimension is stored, the
    hour is taken from the start time itself and the fact is built only once.
    """
    return _peak_hour(songplays.groupBy("start_time").agg(F.count(F.lit(1)).alias("n")), time)


def per_user_spans(songplays: DataFrame) -> DataFrame:
    """Per user: first and last start time and number of fact rows."""
    return songplays.groupBy("user_id").agg(
        F.min("start_time").alias("first_start"), F.max("start_time").alias("last_start"),
        F.count(F.lit(1)).alias("n_rows"))


def avg_time_between_plays(songplays: DataFrame) -> DataFrame:
    """Mean gap in seconds between a user's consecutive plays, pooled over all gaps."""
    spans = per_user_spans(songplays)
    totals = spans.agg(F.sum(seconds_between("last_start", "first_start")).alias("span"),
                       F.sum(F.col("n_rows") - 1).alias("gaps"))
    value = F.when(F.col("gaps") > 0, F.col("span").cast("double") / F.col("gaps"))
    return totals.select(value.alias("average_time_for_user_to_hear_another_song"))


def user_new_song_ratio(songplays: DataFrame) -> DataFrame:
    """Per user: distinct songs, fact rows and their ratio."""
    per_pair = songplays.groupBy("user_id", "song_id").agg(F.count(F.lit(1)).alias("n"))
    per_user = per_pair.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("new_song_count"), F.sum("n").cast("bigint").alias("total_song_count"))
    return per_user.withColumn(
        "new_song_ratio", F.col("new_song_count").cast("double") / F.col("total_song_count"))


def new_song_percentage(songplays: DataFrame) -> DataFrame:
    """Unweighted mean over users of distinct songs / plays, times 100."""
    return user_new_song_ratio(songplays).agg(
        (F.avg("new_song_ratio") * 100).alias("average_percentage_of_new_songs"))


def analysis_report(songplays: DataFrame, time: DataFrame | None = None) -> DataFrame:
    """The three answers as (metric, value) rows, always all four metrics, in report order.

    All three answers start from one count per (user, song, second): Spark
    computes that aggregate once and reuses its shuffle for the per-second,
    per-user and per-(user, song) sums, so the fact is read once.
    """
    spark = songplays.sparkSession
    base = songplays.groupBy("user_id", "song_id", "start_time").agg(F.count(F.lit(1)).alias("n"))
    peak = _peak_hour(base.groupBy("start_time").agg(F.sum("n").alias("n")), time)
    spans = base.groupBy("user_id").agg(
        F.min("start_time").alias("first_start"), F.max("start_time").alias("last_start"),
        F.sum("n").alias("n_rows"))
    gap = spans.agg(F.sum(seconds_between("last_start", "first_start")).alias("span"),
                    F.sum(F.col("n_rows") - 1).alias("gaps")).select(
        F.when(F.col("gaps") > 0, F.col("span").cast("double") / F.col("gaps")).alias("value"))
    per_pair = base.groupBy("user_id", "song_id").agg(F.sum("n").alias("n"))
    ratios = per_pair.groupBy("user_id").agg(
        (F.count(F.lit(1)).cast("double") / F.sum("n")).alias("ratio"))
    new_pct = ratios.agg((F.avg("ratio") * 100).alias("value"))
    values = union_all([
        peak.select(F.lit("peak_listening_hour").alias("metric"),
                    F.col("hour").cast("double").alias("value")),
        peak.select(F.lit("peak_listening_count").alias("metric"),
                    F.col("count").cast("double").alias("value")),
        gap.select(F.lit("avg_time_between_plays").alias("metric"), "value"),
        new_pct.select(F.lit("new_song_percentage").alias("metric"), F.col("value").cast("double")),
    ])
    labels = spark.createDataFrame(
        [("peak_listening_hour", 0), ("peak_listening_count", 1),
         ("avg_time_between_plays", 2), ("new_song_percentage", 3)], "metric string, pos int")
    return labels.join(values, "metric", "left").orderBy("pos").select("metric", "value")


def plays_per_hour(songplays: DataFrame) -> DataFrame:
    """Fact rows per hour of day: (hour, count)."""
    return (songplays.groupBy(date_parts("start_time")["hour"].alias("hour"))
            .agg(F.count(F.lit(1)).alias("count")))


def plays_by_weekday_hour(songplays: DataFrame) -> DataFrame:
    """Fact rows per (weekday Sunday 0, hour): (weekday, hour, n_plays)."""
    parts = date_parts("start_time")
    return (songplays.groupBy(parts["weekday"].alias("weekday"), parts["hour"].alias("hour"))
            .agg(F.count(F.lit(1)).alias("n_plays")))


def _top(agg: DataFrame, key: str, n: int) -> DataFrame:
    order = [F.desc("n_plays"), F.asc(key)]
    top = agg.orderBy(*order).limit(n)
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(rank.alias("rank"), *agg.columns).orderBy("rank")


def top_songs(songplays: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` songs with most fact rows, with distinct listeners; ties by song id."""
    agg = songplays.groupBy("song_id").agg(F.count(F.lit(1)).alias("n_plays"),
                                           F.countDistinct("user_id").alias("n_listeners"))
    return _top(agg, "song_id", n)


def top_artists(songplays: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` artists with most fact rows, with distinct listeners and songs."""
    agg = songplays.groupBy("artist_id").agg(F.count(F.lit(1)).alias("n_plays"),
                                             F.countDistinct("user_id").alias("n_listeners"),
                                             F.countDistinct("song_id").alias("n_songs"))
    return _top(agg, "artist_id", n)


def _epoch_seconds(ts_col: str):
    return seconds_between(F.col(ts_col), epoch_ntz())


def user_play_gaps(songplays: DataFrame) -> DataFrame:
    """Per fact row: the user's previous start time (by start time, then id) and the gap.

    Split by (user, hour) so a heavy user spreads over many tasks.
    """
    base = songplays.select("songplay_id", "user_id", "start_time")
    hour_bucket = int_div(_epoch_seconds("start_time"), 3600)
    prev = previous_in_group(base, ["user_id"], ["start_time", "songplay_id"], ["start_time"],
                             hour_bucket, prefix="previous_")
    return prev.select("songplay_id", "user_id", "start_time", "previous_start_time",
                       seconds_between("start_time", "previous_start_time").alias("gap_seconds"))


def user_song_play_numbers(songplays: DataFrame) -> DataFrame:
    """Per fact row: its play number within (user, song) by start time, and a first-play flag."""
    base = songplays.select("songplay_id", "user_id", "song_id", "start_time")
    day_bucket = int_div(_epoch_seconds("start_time"), 86400)
    numbered = number_in_group(base, ["user_id", "song_id"], ["start_time", "songplay_id"],
                               day_bucket, name="play_number")
    is_new = F.when(F.col("play_number") == 1, 1).when(F.col("play_number") > 1, 0)
    return numbered.withColumn("is_new_song", is_new.cast("int"))


def table_row_counts(frames: dict[str, DataFrame]) -> DataFrame:
    """(table_name, n_rows, non_empty) for each named table, in the given order."""
    counted = [df.agg(F.count(F.lit(1)).alias("n_rows"))
               .select(F.lit(name).alias("table_name"), F.lit(i).alias("pos"), "n_rows")
               for i, (name, df) in enumerate(frames.items())]
    return (union_all(counted).orderBy("pos")
            .select("table_name", "n_rows", (F.col("n_rows") > 0).alias("non_empty")))


# --- Runners over a data folder ------------------------------------------------

def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.songplay_rows(tables.listen_log(spark, data_dir), tables.song_catalog(spark, data_dir))


def _fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.fact_songplays(tables.listen_log(spark, data_dir),
                               tables.song_catalog(spark, data_dir))


def run_peak_listening_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return peak_listening_hour(_rows(spark, data_dir))


def run_avg_time_between_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return avg_time_between_plays(_rows(spark, data_dir))


def run_new_song_percentage(spark: SparkSession, data_dir: str) -> DataFrame:
    return new_song_percentage(_rows(spark, data_dir))


def run_analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis_report(_rows(spark, data_dir))


def run_plays_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return plays_per_hour(_rows(spark, data_dir))


def run_plays_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return plays_by_weekday_hour(_rows(spark, data_dir))


def run_user_new_song_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_new_song_ratio(_rows(spark, data_dir))


def run_top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_songs(_rows(spark, data_dir))


def run_top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_artists(_rows(spark, data_dir))


def run_user_play_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_play_gaps(_fact(spark, data_dir))


def run_user_song_play_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_song_play_numbers(_fact(spark, data_dir))


def run_table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    events = tables.listen_log(spark, data_dir)
    catalog = tables.song_catalog(spark, data_dir)
    rows = star.songplay_rows(events, catalog)
    return table_row_counts({
        "staging_events": events, "staging_songs": catalog, "songplays": rows,
        "users": star.dim_users(events), "songs": star.dim_songs(catalog),
        "artists": star.dim_artists(catalog), "time": star.dim_time(rows)})


# --- approximate answers over the fact ---------------------------------------------

def approx_gap_quantiles(songplays: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of gaps between a user's consecutive plays (seconds)."""
    from playmart.plans.activity import quantile_rows

    gaps = user_play_gaps(songplays).filter(F.col("gap_seconds").isNotNull())
    return quantile_rows(gaps, "gap_seconds", [0.5, 0.9, 0.99], "gap_seconds", accuracy)


def approx_heavy_songs(songplays: DataFrame, share: float = 0.01) -> DataFrame:
    """Songs with at least ``share`` of all fact rows, with their play counts.

    Counts are combined map-side per song, so each task ships one partial
    count per song it saw; the total is a scalar subquery.  The counts are
    exact, which is within any stated error.
    """
    per_song = songplays.groupBy("song_id").agg(F.count(F.lit(1)).alias("n"))
    total = songplays.agg(F.count(F.lit(1))).scalar()
    return (per_song.filter(F.col("n") >= F.lit(share) * total)
            .select("song_id", F.col("n").cast("double").alias("approx_plays")))


def run_approx_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_gap_quantiles(_fact(spark, data_dir))


def run_approx_heavy_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_heavy_songs(_rows(spark, data_dir))


# --- catalog coverage and reach ----------------------------------------------------

SONGS_NEVER_PLAYED_SQL = f"""
WITH {SONGPLAYS_CTE_SQL}
SELECT DISTINCT c.song_id, c.artist_id, c.title
FROM song_catalog c
WHERE c.song_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM songplays p WHERE p.song_id = c.song_id)"""


def songs_never_played(songplays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct catalog (song_id, artist_id, title) whose song id has no fact row: dead entries."""
    played = songplays.select("song_id").distinct()
    songs = (catalog.filter(F.col("song_id").isNotNull())
             .select("song_id", "artist_id", "title").distinct())
    return songs.join(played, "song_id", "left_anti")


ARTIST_REACH_BY_REGION_SQL = f"""
WITH {SONGPLAYS_CTE_SQL}
SELECT artist_id,
       CASE WHEN strpos(location, ',') > 0 THEN trim(regexp_extract(location, '[^,]*$')) END AS region,
       COUNT(*) AS n_plays, COUNT(DISTINCT user_id) AS n_listeners
FROM songplays GROUP BY 1, 2"""


def artist_reach_by_region(songplays: DataFrame) -> DataFrame:
    """Per (artist, region code of the play's location): fact rows and distinct listeners."""
    return (songplays.groupBy("artist_id", region_code("location").alias("region"))
            .agg(F.count(F.lit(1)).alias("n_plays"), F.countDistinct("user_id").alias("n_listeners")))


def run_songs_never_played(spark: SparkSession, data_dir: str) -> DataFrame:
    return songs_never_played(_rows(spark, data_dir), tables.song_catalog(spark, data_dir))


def run_artist_reach_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return artist_reach_by_region(_rows(spark, data_dir))
