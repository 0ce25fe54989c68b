"""What accounts looked like over time, and which of them several listeners seem to use.

Both reports follow each user's plays in order of time.  The steps are cut into hours, so a
user with a large share of the log still spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmart.functions.columns import MS_PER_HOUR
from playmart.operators.sequence import previous_in_group, state_before
from playmart.operators.star import plays
from playmart.plans import etl
from playmart.plans.activity import dedupe_events, known_user
from playmart.plans.playback import timed_plays
from playmart.session import scratch_path
from playmart.sources import tables

USERS_HISTORY_SQL = """
WITH p AS (SELECT DISTINCT * FROM listen_log WHERE page = 'NextSong' AND userId IS NOT NULL),
moments AS (SELECT *, count(*) OVER (PARTITION BY userId, ts) AS n FROM p QUALIFY row_number() OVER (
  PARTITION BY userId, ts ORDER BY level DESC NULLS LAST, firstName NULLS FIRST, lastName NULLS FIRST, gender NULLS FIRST) = 1),
filled AS (SELECT userId, ts, n, (last_value(firstName IGNORE NULLS) OVER w, last_value(lastName IGNORE NULLS) OVER w,
                                  last_value(gender IGNORE NULLS) OVER w, last_value(level IGNORE NULLS) OVER w) AS looks
           FROM moments WINDOW w AS (PARTITION BY userId ORDER BY ts)),
steps AS (SELECT *, row_number() OVER w = 1 OR looks IS DISTINCT FROM lag(looks) OVER w AS begins FROM filled WINDOW w AS (PARTITION BY userId ORDER BY ts)),
numbered AS (SELECT *, count(*) FILTER (begins) OVER (PARTITION BY userId ORDER BY ts) AS version FROM steps),
versions AS (SELECT userId, any_value(looks) AS looks, min(ts) AS valid_from, sum(n) AS n_plays FROM numbered GROUP BY userId, version)
SELECT userId AS user_id, looks[1] AS first_name, looks[2] AS last_name, looks[3] AS gender, looks[4] AS level, valid_from,
       lead(valid_from) OVER (PARTITION BY userId ORDER BY valid_from) AS valid_to, CAST(n_plays AS BIGINT) AS n_plays
FROM versions"""

SHARED_ACCOUNTS_SQL = """
WITH p AS (SELECT DISTINCT * FROM listen_log WHERE page = 'NextSong' AND userId <> '' AND length > 0 AND isfinite(length)),
runs AS MATERIALIZED (SELECT row_number() OVER () AS play, userId, sessionId, ts, ts + CAST(ceil(length * 1000) AS BIGINT) AS until FROM p),
clashing AS (SELECT x.play, x.userId, x.sessionId, min(greatest(x.ts, y.ts)) AS since
             FROM runs x JOIN runs y ON x.userId = y.userId AND x.sessionId <> y.sessionId AND x.ts < y.until AND y.ts < x.until
             GROUP BY x.play, x.userId, x.sessionId),
users AS (SELECT userId, count(*) AS n_plays FROM runs GROUP BY userId)
SELECT userId AS user_id, any_value(n_plays) AS n_plays, count(*) AS n_clashing, count(DISTINCT sessionId) AS n_sessions, min(since) AS first_clash_ts
FROM clashing JOIN users USING (userId) GROUP BY userId"""

# Column of the log -> column of the users table.
_ATTRIBUTES = {"firstName": "first_name", "lastName": "last_name", "gender": "gender", "level": "level"}


def _hour(ms: str) -> Column:
    return F.floor(F.col(ms) / MS_PER_HOUR)


def users_history(events: DataFrame) -> DataFrame:
    """Every version of each user's attributes, with the time it held and the plays in it.

    Of plays at one moment, the one with the greatest level and then the smallest names and
    gender counts.  An attribute that it lacks keeps its last known value.
    """
    played = dedupe_events(plays(events).filter("userId is not null"), "userId", "ts", *_ATTRIBUTES)
    smallest = F.min(F.struct("firstName", "lastName", "gender")).alias("names")
    moments = (played.groupBy("userId", "ts", "level").agg(smallest, F.count("*").alias("n"))
               .groupBy("userId", "ts").agg(F.max(F.struct("level", "names")).alias("looks"), F.sum("n").alias("n"))
               .select("userId", "ts", "n", "looks.names.*", "looks.level"))
    known = state_before(moments, ["userId"], "ts", _hour("ts"), sums=["n"], latest=list(_ATTRIBUTES))
    changed = F.col("before_n") == 0
    for c in _ATTRIBUTES:
        changed = changed | (F.col(c).isNotNull() & ~F.col(c).eqNullSafe(F.col(f"before_{c}")))
    versions = known.filter(changed).select(
        "userId", "ts", (-F.col("ts")).alias("back"), "before_n", *[F.coalesce(c, f"before_{c}").alias(name) for c, name in _ATTRIBUTES.items()])
    # Seen backwards in time, the version after this one is the previous row.
    followed = previous_in_group(versions, ["userId"], ["back"], ["ts", "before_n"], _hour("back"), prefix="next_")
    totals = moments.groupBy("userId").agg(F.sum("n").alias("n_all"))
    return followed.join(totals, "userId").select(
        F.col("userId").alias("user_id"), *_ATTRIBUTES.values(), F.col("ts").alias("valid_from"), F.col("next_ts").alias("valid_to"),
        (F.coalesce("next_before_n", "n_all") - F.col("before_n")).alias("n_plays"))


def shared_accounts(events: DataFrame) -> DataFrame:
    """Users whose plays of different sessions overlap in time, with how many do and since when.

    Plays are not compared with each other.  The other sessions' plays that overlap a play are
    those started before its end less those ended by its start, and both numbers are running
    totals of the user less those of the session.  Only sessions that share some time with
    another one of their user are looked at in this way.
    """
    session = ["userId", "sessionId"]
    timed = timed_plays(events.filter(known_user()), *session).groupBy(*session, "ts", "until").agg(F.count("*").alias("n"))
    # Stored, as the steps below read the plays again and again.
    path = scratch_path(events.sparkSession, "timed_plays")
    timed.write.parquet(path)
    stored = events.sparkSession.read.schema(timed.schema).parquet(path)
    spans = stored.groupBy(*session).agg(F.min("ts").alias("begins"), F.max("until").alias("ends"), F.sum("n").alias("n_plays"))
    in_time = Window.partitionBy("userId").orderBy("begins", "ends")
    earlier_end = F.max("ends").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    together = (spans.withColumn("together", (F.col("begins") < earlier_end) | (F.lead("begins").over(in_time) < F.col("ends")))
                .filter("together").select(*session))
    runs = stored.join(together, session, "left_semi")

    def at(moment: str, started: Column, ended: Column) -> Column:
        return F.struct(F.col(moment).alias("moment"), started.alias("started"), ended.alias("ended"))

    none = F.lit(0).cast("bigint")
    moments = (runs.select(*session, F.explode(F.array(at("ts", F.col("n"), none), at("until", none, F.col("n")))).alias("at"))
               .groupBy(*session, "at.moment").agg(F.sum("at.started").alias("started"), F.sum("at.ended").alias("ended")))
    counts = ["started", "ended"]
    of_session = state_before(moments, session, "moment", _hour("moment"), sums=counts).alias("s")
    of_user = state_before(moments.groupBy("userId", "moment").agg(*[F.sum(c).alias(c) for c in counts]),
                           ["userId"], "moment", _hour("moment"), sums=counts).alias("u")

    def others(column: str) -> Column:
        return F.col(f"u.{column}") - F.col(f"s.{column}")

    ended = others("before_ended") + others("ended")
    elsewhere = of_session.join(of_user, ["userId", "moment"]).select(
        *session, "moment", others("before_started").alias("started_before"), ended.alias("ended_by"),
        (others("before_started") + others("started") > ended).alias("running"))
    start = elsewhere.select(*session, F.col("moment").alias("ts"), "ended_by", "running")
    end = elsewhere.select(*session, F.col("moment").alias("until"), "started_before")
    clashing = F.col("started_before") > F.col("ended_by")
    # The later of two overlapping plays starts while the other runs, so the first overlap is a start.
    per_session = runs.join(start, [*session, "ts"]).join(end, [*session, "until"]).groupBy(*session).agg(
        F.sum(F.when(clashing, F.col("n")).otherwise(0)).alias("n_clashing"), F.min(F.when(F.col("running"), F.col("ts"))).alias("since"))
    per_user = per_session.groupBy("userId").agg(
        F.sum("n_clashing").alias("n_clashing"), F.count_if(F.col("n_clashing") > 0).alias("n_sessions"),
        F.min("since").alias("first_clash_ts")).filter("n_clashing > 0")
    totals = spans.groupBy("userId").agg(F.sum("n_plays").alias("n_plays"))
    return per_user.join(totals, "userId").select(F.col("userId").alias("user_id"), "n_plays", "n_clashing", "n_sessions", "first_clash_ts")


# --- runners ----------------------------------------------------------------------

def run_users_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return etl.fresh_warehouse(spark, "accounts").save_report("users_history", users_history(tables.listen_log(spark, data_dir)))


def run_shared_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return shared_accounts(tables.listen_log(spark, data_dir))
