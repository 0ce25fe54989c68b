"""How plays follow and overlap each other in time.

A play runs from its ``ts`` for its ``length``.  Overlaps are found by a sweep over the
moments at which plays start and end, never by comparing plays with each other: time is
cut into hours, each hour is swept by itself, and the number of plays running at its
start is carried over from the sums of the hours before.  The work of a task is bounded
by the moments of an hour, however many plays share them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmart.functions import utc_date
from playmart.functions.columns import MS_PER_DAY, MS_PER_HOUR
from playmart.operators.sequence import previous_in_group
from playmart.operators.star import plays
from playmart.plans.activity import dedupe_events, known_user
from playmart.sources import tables

# The last millisecond of the year 9999, the last that has a date.
LAST_MOMENT = 253_402_300_799_999

PEAK_CONCURRENT_PLAYS_SQL = """
WITH p AS (SELECT DISTINCT * FROM listen_log WHERE page = 'NextSong' AND length > 0 AND isfinite(length)),
runs AS (SELECT ts AS a, ts + CAST(ceil(length * 1000) AS BIGINT) AS b FROM p),
moments AS (
  SELECT a AS t, 1 AS change FROM runs UNION ALL SELECT b, -1 FROM runs
  UNION ALL SELECT m * 86400000, 0 FROM runs, range(a // 86400000 + 1, (b - 1) // 86400000 + 1) AS d(m)),
running AS (SELECT t, sum(sum(change)) OVER (ORDER BY t) AS n FROM moments GROUP BY t)
SELECT DATE '1970-01-01' + CAST(t // 86400000 AS INTEGER) AS day, CAST(max(n) AS BIGINT) AS peak_plays, arg_max(t, (n, -t)) AS peak_ts
FROM running WHERE n > 0 GROUP BY day"""

SONG_SKIP_RATES_SQL = """
WITH p AS (SELECT DISTINCT * FROM listen_log WHERE page = 'NextSong' AND userId <> ''),
t AS (SELECT userId, sessionId, ts, lead(ts) OVER (PARTITION BY userId, sessionId ORDER BY ts) AS next_ts
      FROM (SELECT DISTINCT userId, sessionId, ts FROM p)),
j AS (SELECT song, artist, next_ts - ts < length * 1000 AS skipped
      FROM p JOIN t USING (userId, sessionId, ts) WHERE next_ts IS NOT NULL AND length IS NOT NULL)
SELECT song, artist, count(*) AS n_plays, count(*) FILTER (skipped) AS n_skipped, count(*) FILTER (skipped) / count(*) AS skip_rate
FROM j GROUP BY song, artist"""


def _hour(ts: Column) -> Column:
    return F.floor(ts / MS_PER_HOUR)


def timed_plays(events: DataFrame, *columns: str) -> DataFrame:
    """Distinct plays of a finite length above 0: ``columns``, ``ts`` and ``until``, the first millisecond after them."""
    lasting = (F.col("length") > 0) & (F.col("length") < float("inf"))
    end = F.least(F.col("ts") + F.ceil(F.least(F.col("length") * 1000, F.lit(float(LAST_MOMENT)))), F.lit(LAST_MOMENT + 1))
    return dedupe_events(plays(events).filter(lasting), *columns, "ts", "length").select(*columns, "ts", end.alias("until"))


def peak_concurrent_plays(events: DataFrame) -> DataFrame:
    """Per UTC day with a running play: the most plays running at one moment, and the first such moment.

    A play that ends as another starts does not overlap it.  A play running past midnight
    counts on every day it touches; one that would outlast the year 9999 ends there.
    """
    runs = timed_plays(events)
    first, last = F.floor(F.col("ts") / MS_PER_DAY) + 1, F.floor((F.col("until") - 1) / MS_PER_DAY)
    # A day needs a moment of its own even if nothing starts or ends in it.
    midnights = F.when(last >= first, F.sequence(first, last)).otherwise(F.array().cast("array<bigint>"))

    def at(moment: Column, change: int) -> Column:
        return F.struct(moment.alias("moment"), F.lit(change).alias("change"))

    change = F.explode(F.concat(F.array(at(F.col("ts"), 1), at(F.col("until"), -1)), F.transform(midnights, lambda day: at(day * MS_PER_DAY, 0))))
    moments = (runs.select(change.alias("at")).groupBy("at.moment").agg(F.sum("at.change").alias("change"))
               .withColumn("hour", _hour(F.col("moment"))))
    # One row an hour, so the single task of this window stays small.
    before = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = (moments.groupBy("hour").agg(F.sum("change").alias("change"))
               .select("hour", F.coalesce(F.sum("change").over(before), F.lit(0)).alias("carried")))
    within = Window.partitionBy("hour").orderBy("moment").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = (moments.withColumn("since", F.sum("change").over(within)).join(carried, "hour")
               .select("moment", (F.col("carried") + F.col("since")).alias("running")).filter("running > 0"))
    peak = F.max(F.struct("running", (-F.col("moment")).alias("earliest")))
    return running.groupBy(utc_date("moment").alias("day")).agg(peak.alias("peak")).select(
        "day", F.col("peak.running").alias("peak_plays"), (-F.col("peak.earliest")).alias("peak_ts"))


def song_skip_rates(events: DataFrame) -> DataFrame:
    """Per logged song and artist: plays followed by another in their session, and how many were left before their end.

    Plays of one moment all last until the session's next later play.  The last play of a
    session and plays without a length are not judged.
    """
    played = dedupe_events(plays(events).filter(known_user()), "userId", "sessionId", "ts", "song", "artist", "length")
    session = ["userId", "sessionId"]
    moments = played.select(*session, "ts").distinct()
    # The step to a moment from the one before it tells when the earlier one was left.
    steps = (previous_in_group(moments, session, ["ts"], ["ts"], _hour(F.col("ts"))).filter("prev_ts is not null")
             .select(*session, F.col("ts").alias("next_ts"), F.col("prev_ts").alias("ts")))
    judged = played.filter("length is not null").join(steps, [*session, "ts"])
    skipped = F.count_if(F.col("next_ts") - F.col("ts") < F.col("length") * 1000)
    return (judged.groupBy("song", "artist").agg(F.count("*").alias("n_plays"), skipped.alias("n_skipped"))
            .withColumn("skip_rate", F.col("n_skipped") / F.col("n_plays")))


# --- runners ----------------------------------------------------------------------

def run_peak_concurrent_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return peak_concurrent_plays(tables.listen_log(spark, data_dir))


def run_song_skip_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return song_skip_rates(tables.listen_log(spark, data_dir))
