"""Gap-based listening sessions maintained while the log streams in.

Plays (exact repeats dropped within the lateness limit) are reduced to the sessions
they form inside each user's hours, and these are merged with the stored sessions that
can still change.  A play joins every session it is less than 30 minutes from.  A session
is final once no row that may still arrive can reach it, so only the last days' sessions
are read and written again by a batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmart.functions import epoch_ms_to_timestamp_ms
from playmart.functions.columns import MS_PER_DAY, MS_PER_HOUR
from playmart.operators import star
from playmart.plans.activity import known_user
from playmart.session import scratch_path
from playmart.streaming.jobs import LATENESS, _read_or_empty, log_stream, run_to_end

GAP_MS = 30 * 60 * 1000
LATENESS_MS = 4 * MS_PER_DAY
_SESSION = "user_id string, first_ts bigint, last_ts bigint, n_plays bigint"
_STORED = f"{_SESSION}, batch_id bigint, part string"


def merge_sessions(pieces: DataFrame, within: list[str]) -> DataFrame:
    """Join pieces of sessions (first_ts, last_ts, n_plays) that lie less than 30 minutes apart, in each group."""
    order = Window.partitionBy(*within).orderBy("first_ts", "last_ts")
    reached = F.max("last_ts").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(F.col("first_ts") - reached < GAP_MS, 0).otherwise(1)
    numbered = pieces.withColumn("starts", starts).withColumn("number", F.sum("starts").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*within, "number").agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"), F.sum("n_plays").alias("n_plays")).drop("number")


def play_sessions(plays: DataFrame) -> DataFrame:
    """Sessions of each user's plays (userId, ts): first inside every hour, so that a user with very many plays is divided."""
    moments = plays.groupBy(F.col("userId").alias("user_id"), F.col("ts").alias("first_ts"), F.col("ts").alias("last_ts")).agg(F.count("*").alias("n_plays"))
    hours = merge_sessions(moments.withColumn("hour", F.floor(F.col("first_ts") / MS_PER_HOUR)), ["user_id", "hour"])
    return merge_sessions(hours.drop("hour"), ["user_id"])


def stream_listening_sessions(stream: DataFrame, root: str) -> None:
    """Keep sessions under ``root`` up to date; final ones are written once.

    Open sessions alternate between two places: a batch reads those of the batch before and
    writes its own beside them, so it can be stopped and run again.
    """
    path = f"{root}/sessions"
    plays = (star.plays(stream).filter(known_user()).withWatermark("event_time", LATENESS)
             .dropDuplicatesWithinWatermark().select("userId", "ts"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        stored = _read_or_empty(batch.sparkSession, path, _STORED)
        open_before = stored.filter((F.col("part") == f"open-{(batch_id - 1) % 2}") & (F.col("batch_id") == batch_id - 1))
        columns = ["user_id", "first_ts", "last_ts", "n_plays"]
        sessions = merge_sessions(play_sessions(batch).select(columns).unionByName(open_before.select(columns)), ["user_id"]).checkpoint()
        latest = sessions.agg(F.max("last_ts")).first()[0]
        if latest is None:
            return
        final = F.col("last_ts") + GAP_MS <= latest - LATENESS_MS
        part = F.when(final, f"final-{batch_id}").otherwise(f"open-{batch_id % 2}")
        (sessions.select(*columns, F.lit(batch_id).cast("bigint").alias("batch_id"), part.alias("part")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("part").parquet(path))

    run_to_end(plays.writeStream.option("checkpointLocation", f"{root}/checkpoint").foreachBatch(merge))


def sessions_result(spark: SparkSession, root: str) -> DataFrame:
    """All final sessions and the open ones of the newest batch."""
    stored = _read_or_empty(spark, f"{root}/sessions", _STORED)
    newest = stored.agg(F.max("batch_id")).first()[0]
    current = stored.filter(F.startswith("part", F.lit("final")) | (F.col("batch_id") == F.lit(newest)))
    return current.select("user_id", epoch_ms_to_timestamp_ms("first_ts").alias("session_start"),
                          epoch_ms_to_timestamp_ms(F.col("last_ts") + GAP_MS).alias("session_end"), "n_plays")


STREAM_LISTENING_SESSIONS_SQL = """
WITH p AS (SELECT DISTINCT * FROM listen_log WHERE page = 'NextSong' AND userId <> ''),
g AS (SELECT userId, ts,
             CASE WHEN ts - LAG(ts) OVER (PARTITION BY userId ORDER BY ts) < 1800000 THEN 0 ELSE 1 END
             AS starts FROM p),
s AS (SELECT userId, ts, SUM(starts) OVER (PARTITION BY userId ORDER BY ts
                                          ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT userId AS user_id, make_timestamp(MIN(ts) * 1000) AS session_start,
       make_timestamp((MAX(ts) + 1800000) * 1000) AS session_end, COUNT(*) AS n_plays
FROM s GROUP BY userId, sid"""


def run_stream_listening_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    root = scratch_path(spark, "stream_sessions")
    stream_listening_sessions(log_stream(spark, data_dir, name_filter="listen_log.parquet"), root)
    return sessions_result(spark, root)
