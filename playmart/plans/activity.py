"""Analyses of the staged activity log itself: days, pages, sessions, users and levels.

Where a question counts rows "with exact repeats counted once", the log is
first reduced to its distinct rows.  They are told apart by all 18 columns, so
the work stays balanced even when one user dominates, but only the columns that
the question needs are moved.  Distinct counts of users or sessions are unaffected by
repeats and skip that step where nothing else needs it.

Per-user or per-session ordered steps (level changes, song transitions) use
``operators.sequence``, which splits each group by hour of event time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions import int_div, region_code, utc_date, utc_hour
from playmart.operators.sequence import previous_in_group
from playmart.operators.star import plays
from playmart.sources import tables

CANCEL_PAGE = "Cancellation Confirmation"
UPGRADE_PAGE = "Upgrade"
SUBMIT_UPGRADE_PAGE = "Submit Upgrade"

# Parts in which repeated rows are looked for, for each task that reads the log, and the most
# of them: with more parts, Spark sorts all rows that a task reads in memory to divide them.
PARTS_PER_READ = 32
MOST_PARTS = 200

# DuckDB expressions for the UTC day and hour of an epoch-millisecond ts.
_DAY_SQL = "DATE '1970-01-01' + CAST(floor(ts / 86400000) AS INTEGER)"
_HOUR_SQL = "CAST(CAST(floor(ts / 3600000) AS BIGINT) % 24 AS INTEGER)"


def known_user() -> Column:
    """A user id that is neither NULL nor empty."""
    return F.col("userId").isNotNull() & (F.col("userId") != F.lit(""))


def dedupe_events(events: DataFrame, *columns: str) -> DataFrame:
    """Each distinct log row once (all columns equal, NULL equal to NULL), whole or with the given columns only.

    In place of the columns left out, a row carries two 64-bit hashes of all its columns.
    Rows are brought together before repeats are dropped, so a task keeps track of its own
    part of the log and not of all that it has read.  A large log is divided into more parts.
    """
    # Always a number, as Spark may merge parts whose number it chose, however large their rows are in memory.
    parts = min(MOST_PARTS, PARTS_PER_READ * events.rdd.getNumPartitions())
    if not columns:
        # A hash of equal numbers may differ if they are fractions (0.0 and -0.0), so these do not place a row.
        return events.repartition(parts, *[c for c, kind in events.dtypes if kind not in ("double", "float")]).distinct()
    # A NULL leaves a hash as it was, so where the NULLs are is hashed as well.
    whole = [*events.columns, *[F.isnull(c) for c in events.columns]]
    marks = {f"__mark{seed}": F.xxhash64(F.lit(seed), *whole) for seed in (0, 1)}
    return events.withColumns(marks).select(*columns, *marks).repartition(parts, *marks).distinct().select(*columns)


def _hour_bucket(ts: str = "ts") -> Column:
    return int_div(F.col(ts), 3_600_000)


# --- per day / hour ---------------------------------------------------------------

DAILY_ACTIVE_USERS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM listen_log)
SELECT {_DAY_SQL} AS day,
       COUNT(DISTINCT CASE WHEN userId <> '' THEN userId END) AS n_active_users,
       COUNT(DISTINCT CASE WHEN userId <> '' AND page = 'NextSong' THEN userId END) AS n_listeners,
       COUNT(*) FILTER (WHERE page = 'NextSong') AS n_plays,
       COUNT(*) AS n_events
FROM d GROUP BY 1"""


def daily_active_users(events: DataFrame) -> DataFrame:
    """Per UTC day: active users, listeners, plays and events, repeats counted once."""
    d = dedupe_events(events, "ts", "userId", "page").withColumn("day", utc_date("ts"))
    is_play = F.col("page") == F.lit("NextSong")
    return d.groupBy("day").agg(
        F.countDistinct(F.when(known_user(), F.col("userId"))).alias("n_active_users"),
        F.countDistinct(F.when(known_user() & is_play, F.col("userId"))).alias("n_listeners"),
        F.count_if(is_play).alias("n_plays"),
        F.count(F.lit(1)).alias("n_events"))


PAGE_COUNTS_BY_DAY_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM listen_log)
SELECT {_DAY_SQL} AS day, page, COUNT(*) AS n_events, COUNT(DISTINCT userId) AS n_users
FROM d GROUP BY 1, 2"""


def page_counts_by_day(events: DataFrame) -> DataFrame:
    """Per (UTC day, page): events (repeats once) and distinct user ids."""
    d = dedupe_events(events, "ts", "userId", "page").withColumn("day", utc_date("ts"))
    return d.groupBy("day", "page").agg(F.count(F.lit(1)).alias("n_events"),
                                        F.countDistinct("userId").alias("n_users"))


PAID_FREE_PLAYS_BY_DAY_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM listen_log WHERE page = 'NextSong'),
c AS (
    SELECT {_DAY_SQL} AS day,
           COUNT(*) FILTER (WHERE level = 'free') AS n_free,
           COUNT(*) FILTER (WHERE level = 'paid') AS n_paid,
           COUNT(*) FILTER (WHERE level IS NULL OR level NOT IN ('free', 'paid')) AS n_other
    FROM d GROUP BY 1
)
SELECT day, n_free, n_paid, n_other,
       CASE WHEN n_free + n_paid > 0 THEN CAST(n_paid AS DOUBLE) / (n_free + n_paid) END AS paid_share
FROM c"""


def paid_free_plays_by_day(events: DataFrame) -> DataFrame:
    """Per UTC day: plays by free, paid and other levels, and the paid share."""
    d = dedupe_events(plays(events), "ts", "level").withColumn("day", utc_date("ts"))
    level = F.col("level")
    agg = d.groupBy("day").agg(
        F.count_if(level == F.lit("free")).alias("n_free"),
        F.count_if(level == F.lit("paid")).alias("n_paid"),
        F.count_if(level.isNull() | ~level.isin("free", "paid")).alias("n_other"))
    known = F.col("n_free") + F.col("n_paid")
    return agg.withColumn("paid_share",
                          F.when(known > 0, F.col("n_paid").cast("double") / known))


ERROR_RATE_BY_HOUR_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM listen_log)
SELECT {_HOUR_SQL} AS hour, COUNT(*) AS n_events, COUNT(*) FILTER (WHERE status = 404) AS n_errors,
       CAST(COUNT(*) FILTER (WHERE status = 404) AS DOUBLE) / COUNT(*) AS error_rate
FROM d GROUP BY 1"""


def error_rate_by_hour(events: DataFrame) -> DataFrame:
    """Per UTC hour of day: events, failed requests (status 404) and their share."""
    d = dedupe_events(events, "ts", "status").withColumn("hour", utc_hour("ts"))
    agg = d.groupBy("hour").agg(F.count(F.lit(1)).alias("n_events"),
                                F.count_if(F.col("status") == 404).alias("n_errors"))
    return agg.withColumn("error_rate", F.col("n_errors").cast("double") / F.col("n_events"))


# --- per user ---------------------------------------------------------------------

USER_ACTIVITY_SPAN_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM listen_log WHERE userId <> '')
SELECT userId AS user_id, MIN(ts) AS first_ts, MAX(ts) AS last_ts,
       COUNT(DISTINCT {_DAY_SQL}) AS n_days, COUNT(DISTINCT sessionId) AS n_sessions,
       COUNT(*) FILTER (WHERE page = 'NextSong') AS n_plays
FROM d GROUP BY userId"""


def user_activity_span(events: DataFrame) -> DataFrame:
    """Per known user: first and last event, active days, sessions and plays."""
    d = dedupe_events(events.filter(known_user()), "userId", "sessionId", "ts", "page")
    return d.groupBy(F.col("userId").alias("user_id")).agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.countDistinct(utc_date("ts")).alias("n_days"),
        F.countDistinct("sessionId").alias("n_sessions"),
        F.count_if(F.col("page") == F.lit("NextSong")).alias("n_plays"))


LISTENING_SECONDS_PER_USER_SQL = """
WITH d AS (SELECT DISTINCT * FROM listen_log WHERE page = 'NextSong' AND userId <> '')
SELECT userId AS user_id, COUNT(*) AS n_plays, COALESCE(SUM(length), 0.0) AS total_seconds,
       COUNT(DISTINCT sessionId) AS n_sessions
FROM d GROUP BY userId"""


def listening_seconds_per_user(events: DataFrame) -> DataFrame:
    """Per known user: plays (repeats once), seconds listened and sessions with plays."""
    d = dedupe_events(plays(events).filter(known_user()), "userId", "sessionId", "length")
    return d.groupBy(F.col("userId").alias("user_id")).agg(
        F.count(F.lit(1)).alias("n_plays"),
        F.coalesce(F.sum("length"), F.lit(0.0)).alias("total_seconds"),
        F.countDistinct("sessionId").alias("n_sessions"))


PLAYS_BY_REGION_SQL = """
WITH d AS (SELECT DISTINCT * FROM listen_log WHERE page = 'NextSong')
SELECT CASE WHEN strpos(location, ',') > 0
            THEN trim(regexp_extract(location, '[^,]*$')) END AS region,
       COUNT(*) AS n_plays, COUNT(DISTINCT userId) AS n_listeners
FROM d GROUP BY 1"""


def plays_by_region(events: DataFrame) -> DataFrame:
    """Plays and listeners by the region code after the last comma of the location."""
    d = dedupe_events(plays(events), "userId", "location").withColumn("region", region_code("location"))
    return d.groupBy("region").agg(F.count(F.lit(1)).alias("n_plays"),
                                   F.countDistinct("userId").alias("n_listeners"))


SESSION_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT * FROM listen_log WHERE userId IS NOT NULL)
SELECT userId AS user_id, sessionId AS session_id, COUNT(*) AS n_events,
       COUNT(*) FILTER (WHERE page = 'NextSong') AS n_plays,
       MIN(ts) AS first_ts, MAX(ts) AS last_ts, MAX(ts) - MIN(ts) AS duration_ms
FROM d GROUP BY userId, sessionId"""


def session_summary(events: DataFrame) -> DataFrame:
    """One row per (user, session id): events, plays, first and last event, duration."""
    d = dedupe_events(events.filter(F.col("userId").isNotNull()), "userId", "sessionId", "ts", "page")
    agg = d.groupBy(F.col("userId").alias("user_id"), F.col("sessionId").alias("session_id")).agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(F.col("page") == F.lit("NextSong")).alias("n_plays"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    return agg.withColumn("duration_ms", F.col("last_ts") - F.col("first_ts"))


CHURNED_USERS_SQL = """
WITH k AS (SELECT * FROM listen_log WHERE userId <> ''),
c AS (SELECT userId, MIN(ts) AS churn_ts FROM k WHERE page = 'Cancellation Confirmation' GROUP BY userId),
l AS (SELECT c.userId, MAX(k.level) AS level FROM c JOIN k ON k.userId = c.userId AND k.ts = c.churn_ts
      AND k.page = 'Cancellation Confirmation' GROUP BY c.userId),
p AS (SELECT c.userId, COUNT(*) AS n FROM (SELECT DISTINCT * FROM k WHERE page = 'NextSong') d
      JOIN c ON d.userId = c.userId AND d.ts < c.churn_ts GROUP BY c.userId)
SELECT c.userId AS user_id, c.churn_ts, l.level, COALESCE(p.n, 0) AS n_plays_before
FROM c JOIN l ON l.userId = c.userId LEFT JOIN p ON p.userId = c.userId"""


def churned_users(events: DataFrame) -> DataFrame:
    """Users who cancelled: when, their level then, and their plays before (repeats once)."""
    known = events.filter(known_user())
    cancels = known.filter(F.col("page") == F.lit(CANCEL_PAGE)).select("userId", "ts", "level")
    first = cancels.groupBy("userId").agg(F.min("ts").alias("churn_ts"))
    level = (cancels.join(first, "userId").filter(F.col("ts") == F.col("churn_ts"))
             .groupBy("userId").agg(F.max("level").alias("level")))
    churn = first.join(level, "userId")
    before = (dedupe_events(plays(known), "userId", "ts")
              .join(churn.select("userId", "churn_ts"), "userId")
              .filter(F.col("ts") < F.col("churn_ts"))
              .groupBy("userId").agg(F.count(F.lit(1)).alias("n_plays_before")))
    return (churn.join(before, "userId", "left")
            .select(F.col("userId").alias("user_id"), "churn_ts", "level",
                    F.coalesce("n_plays_before", F.lit(0)).cast("bigint").alias("n_plays_before")))


UPGRADE_CONVERSIONS_SQL = """
WITH k AS (SELECT * FROM listen_log WHERE userId <> ''),
v AS (SELECT userId, MIN(ts) AS first_view_ts FROM k WHERE page = 'Upgrade' GROUP BY userId),
s AS (SELECT v.userId, MIN(k.ts) AS submit_ts FROM v JOIN k ON k.userId = v.userId
      AND k.page = 'Submit Upgrade' AND k.ts >= v.first_view_ts GROUP BY v.userId)
SELECT v.userId AS user_id, v.first_view_ts, s.submit_ts, s.submit_ts IS NOT NULL AS converted
FROM v LEFT JOIN s ON s.userId = v.userId"""


def upgrade_conversions(events: DataFrame) -> DataFrame:
    """Per user who saw the upgrade page: first view, first submit at or after it, converted."""
    known = events.filter(known_user())
    views = (known.filter(F.col("page") == F.lit(UPGRADE_PAGE))
             .groupBy("userId").agg(F.min("ts").alias("first_view_ts")))
    submits = (known.filter(F.col("page") == F.lit(SUBMIT_UPGRADE_PAGE)).select("userId", "ts")
               .join(views, "userId").filter(F.col("ts") >= F.col("first_view_ts"))
               .groupBy("userId").agg(F.min("ts").alias("submit_ts")))
    return (views.join(submits, "userId", "left")
            .select(F.col("userId").alias("user_id"), "first_view_ts", "submit_ts",
                    F.col("submit_ts").isNotNull().alias("converted")))


LEVEL_CHANGE_HISTORY_SQL = """
WITH k AS (SELECT userId, ts, level FROM listen_log WHERE userId <> '' AND level IS NOT NULL),
o AS (SELECT userId, ts, level,
             LAG(level) OVER (PARTITION BY userId ORDER BY ts, level) AS prev FROM k)
SELECT userId AS user_id, ts AS changed_at, prev AS from_level, level AS to_level
FROM o WHERE prev IS NOT NULL AND prev <> level"""


def level_change_history(events: DataFrame) -> DataFrame:
    """Every change of a known user's level between consecutive events (by ts, then level)."""
    k = events.filter(known_user() & F.col("level").isNotNull()).select("userId", "ts", "level")
    prev = previous_in_group(k, ["userId"], ["ts", "level"], ["level"], _hour_bucket())
    return (prev.filter(F.col("prev_level").isNotNull() & (F.col("prev_level") != F.col("level")))
            .select(F.col("userId").alias("user_id"), F.col("ts").alias("changed_at"),
                    F.col("prev_level").alias("from_level"), F.col("level").alias("to_level")))


SONG_TRANSITIONS_SQL = """
WITH d AS (SELECT DISTINCT * FROM listen_log
           WHERE page = 'NextSong' AND userId <> '' AND song IS NOT NULL),
o AS (SELECT song, artist,
             LAG(song) OVER w AS from_song, LAG(artist) OVER w AS from_artist,
             ROW_NUMBER() OVER w AS rn
      FROM d WINDOW w AS (PARTITION BY userId, sessionId
                         ORDER BY ts, itemInSession NULLS FIRST, song, artist NULLS FIRST))
SELECT from_song, from_artist, song AS to_song, artist AS to_artist, COUNT(*) AS n_transitions
FROM o WHERE rn > 1 GROUP BY 1, 2, 3, 4"""


def song_transitions(events: DataFrame) -> DataFrame:
    """How often one logged song follows another directly within a (user, session)."""
    d = dedupe_events(plays(events).filter(known_user() & F.col("song").isNotNull()),
                      "userId", "sessionId", "ts", "itemInSession", "song", "artist")
    order = ["ts", "itemInSession", "song", "artist"]
    prev = previous_in_group(d, ["userId", "sessionId"], order, ["song", "artist", "ts"],
                             _hour_bucket(), prefix="from_")
    return (prev.filter(F.col("from_ts").isNotNull())
            .groupBy(F.col("from_song"), F.col("from_artist"),
                     F.col("song").alias("to_song"), F.col("artist").alias("to_artist"))
            .agg(F.count(F.lit(1)).alias("n_transitions")))


WEEKLY_COHORT_RETENTION_SQL = f"""
WITH p AS (SELECT DISTINCT userId, {_DAY_SQL} AS day FROM listen_log
           WHERE page = 'NextSong' AND userId <> ''),
w AS (SELECT DISTINCT userId, CAST(date_trunc('week', day) AS DATE) AS week FROM p),
c AS (SELECT userId, MIN(week) AS cohort_week FROM w GROUP BY userId),
sz AS (SELECT cohort_week, COUNT(*) AS cohort_size FROM c GROUP BY cohort_week),
last AS (SELECT MAX(week) AS max_week FROM w),
grid AS (SELECT sz.cohort_week, sz.cohort_size, CAST(o.off AS INTEGER) AS week_offset
         FROM sz, last, range(0, 1000) AS o(off)
         WHERE sz.cohort_week + CAST(7 * o.off AS INTEGER) <= last.max_week),
act AS (SELECT c.cohort_week, CAST((w.week - c.cohort_week) / 7 AS INTEGER) AS week_offset,
               COUNT(DISTINCT w.userId) AS n_active
        FROM w JOIN c ON c.userId = w.userId GROUP BY 1, 2)
SELECT g.cohort_week, g.week_offset, g.cohort_size, COALESCE(a.n_active, 0) AS n_active,
       CAST(COALESCE(a.n_active, 0) AS DOUBLE) / g.cohort_size AS retention
FROM grid g LEFT JOIN act a ON a.cohort_week = g.cohort_week AND a.week_offset = g.week_offset"""


def _monday(day: Column) -> Column:
    return F.date_sub(day, F.pmod(F.dayofweek(day) + 5, F.lit(7)))


def first_play_weeks(events: DataFrame) -> DataFrame:
    """Each listener's cohort: (userId, cohort_week), the Monday of the week of their first play."""
    return (plays(events).filter(known_user()).groupBy("userId").agg(F.min("ts").alias("first"))
            .select("userId", _monday(utc_date("first")).alias("cohort_week")))


def weekly_cohort_retention(events: DataFrame) -> DataFrame:
    """Per (first-play week, weeks since): cohort size, users playing that week, retention."""
    p = plays(events).filter(known_user())
    weeks = p.select("userId", _monday(utc_date("ts")).alias("week")).distinct()
    cohorts = weeks.groupBy("userId").agg(F.min("week").alias("cohort_week"))
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    last_week = weeks.agg(F.max("week")).scalar()
    grid = sizes.select(
        "cohort_week", "cohort_size",
        F.explode(F.sequence(F.lit(0), (F.datediff(last_week, F.col("cohort_week")) / 7)
                             .cast("int"))).alias("week_offset"))
    active = (weeks.join(cohorts, "userId")
              .select("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int")
                      .alias("week_offset"), "userId")
              .groupBy("cohort_week", "week_offset").agg(F.count(F.lit(1)).alias("n_active")))
    out = grid.join(active, ["cohort_week", "week_offset"], "left")
    return out.select("cohort_week", "week_offset", "cohort_size",
                      F.coalesce("n_active", F.lit(0)).cast("bigint").alias("n_active"),
                      (F.coalesce("n_active", F.lit(0)).cast("double") / F.col("cohort_size"))
                      .alias("retention"))


DEDUPE_LOG_EVENTS_SQL = "SELECT DISTINCT * FROM listen_log"


# --- approximate answers ------------------------------------------------------------

def approx_daily_listeners(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct known listeners per UTC day from a HyperLogLog++ sketch (relative error ``rsd``).

    Sketches merge map-side, so each task sends one small sketch per day no
    matter how many plays or repeats it holds.
    """
    p = plays(events).filter(known_user())
    return (p.groupBy(utc_date("ts").alias("day"))
            .agg(F.approx_count_distinct("userId", rsd=rsd).cast("double").alias("approx_listeners")))


def quantile_rows(values: DataFrame, column: str, qs: list[float], out: str,
                  accuracy: int = 10_000) -> DataFrame:
    """Rows (q, out) with approximate quantiles of ``column`` (rank error about 1/accuracy).

    The Greenwald-Khanna summaries are built per partition and merged, so no
    task sees all values; no row comes out when there are no values.
    """
    summary = values.agg(F.percentile_approx(column, qs, accuracy).alias("v"))
    rows = summary.select(F.posexplode("v").alias("i", "value"))
    q_map = F.create_map(*[x for i, q in enumerate(qs) for x in (F.lit(i), F.lit(float(q)))])
    return (rows.filter(F.col("value").isNotNull())
            .select(q_map[F.col("i")].alias("q"), F.col("value").cast("double").alias(out)))


def approx_session_duration_quantiles(events: DataFrame) -> DataFrame:
    """Quartiles and 99th percentile of session duration in milliseconds."""
    return quantile_rows(session_summary(events), "duration_ms", [0.25, 0.5, 0.75, 0.99],
                         "duration_ms")


# --- runners --------------------------------------------------------------------

def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.listen_log(spark, data_dir)


def run_daily_active_users(spark, data_dir):
    return daily_active_users(_events(spark, data_dir))


def run_page_counts_by_day(spark, data_dir):
    return page_counts_by_day(_events(spark, data_dir))


def run_paid_free_plays_by_day(spark, data_dir):
    return paid_free_plays_by_day(_events(spark, data_dir))


def run_error_rate_by_hour(spark, data_dir):
    return error_rate_by_hour(_events(spark, data_dir))


def run_user_activity_span(spark, data_dir):
    return user_activity_span(_events(spark, data_dir))


def run_listening_seconds_per_user(spark, data_dir):
    return listening_seconds_per_user(_events(spark, data_dir))


def run_plays_by_region(spark, data_dir):
    return plays_by_region(_events(spark, data_dir))


def run_session_summary(spark, data_dir):
    return session_summary(_events(spark, data_dir))


def run_churned_users(spark, data_dir):
    return churned_users(_events(spark, data_dir))


def run_upgrade_conversions(spark, data_dir):
    return upgrade_conversions(_events(spark, data_dir))


def run_level_change_history(spark, data_dir):
    return level_change_history(_events(spark, data_dir))


def run_song_transitions(spark, data_dir):
    return song_transitions(_events(spark, data_dir))


def run_weekly_cohort_retention(spark, data_dir):
    return weekly_cohort_retention(_events(spark, data_dir))


def run_dedupe_log_events(spark, data_dir):
    return dedupe_events(_events(spark, data_dir))


def run_approx_daily_listeners(spark, data_dir):
    return approx_daily_listeners(_events(spark, data_dir))


def run_approx_session_duration_quantiles(spark, data_dir):
    return approx_session_duration_quantiles(_events(spark, data_dir))


SESSION_LEVEL_MIX_SQL = """
WITH d AS (SELECT DISTINCT * FROM listen_log WHERE page = 'NextSong' AND userId <> '')
SELECT userId AS user_id, sessionId AS session_id,
       COUNT(*) FILTER (WHERE level = 'free') AS n_free_plays,
       COUNT(*) FILTER (WHERE level = 'paid') AS n_paid_plays,
       COUNT(*) FILTER (WHERE level = 'free') > 0 AND COUNT(*) FILTER (WHERE level = 'paid') > 0
           AS level_changed
FROM d GROUP BY userId, sessionId"""


def session_level_mix(events: DataFrame) -> DataFrame:
    """Per (known user, session): plays while free and while paid (repeats once), and whether both occur."""
    d = dedupe_events(plays(events).filter(known_user()), "userId", "sessionId", "level")
    agg = d.groupBy(F.col("userId").alias("user_id"), F.col("sessionId").alias("session_id")).agg(
        F.count_if(F.col("level") == F.lit("free")).alias("n_free_plays"),
        F.count_if(F.col("level") == F.lit("paid")).alias("n_paid_plays"))
    return agg.withColumn("level_changed", (F.col("n_free_plays") > 0) & (F.col("n_paid_plays") > 0))


def run_session_level_mix(spark, data_dir):
    return session_level_mix(_events(spark, data_dir))


UPGRADE_WINDOW_DAYS = 14

UPGRADE_LISTENING_CHANGE_SQL = f"""
WITH k AS (SELECT DISTINCT * FROM listen_log WHERE userId <> ''),
u AS (SELECT userId, MIN(ts) AS upgrade_ts FROM k WHERE page = 'Submit Upgrade' GROUP BY userId),
p AS (SELECT k.userId, k.ts, u.upgrade_ts, {_DAY_SQL.replace("ts", "k.ts")} AS day
      FROM k JOIN u ON k.userId = u.userId
      WHERE k.page = 'NextSong'
        AND k.ts >= u.upgrade_ts - {UPGRADE_WINDOW_DAYS} * 86400000
        AND k.ts < u.upgrade_ts + {UPGRADE_WINDOW_DAYS} * 86400000),
a AS (SELECT userId,
             COUNT(*) FILTER (WHERE ts < upgrade_ts) AS plays_before,
             COUNT(DISTINCT CASE WHEN ts < upgrade_ts THEN day END) AS days_before,
             COUNT(*) FILTER (WHERE ts >= upgrade_ts) AS plays_after,
             COUNT(DISTINCT CASE WHEN ts >= upgrade_ts THEN day END) AS days_after
      FROM p GROUP BY userId)
SELECT u.userId AS user_id, u.upgrade_ts,
       COALESCE(a.plays_before, 0) AS plays_before, COALESCE(a.days_before, 0) AS active_days_before,
       COALESCE(a.plays_after, 0) AS plays_after, COALESCE(a.days_after, 0) AS active_days_after,
       CAST(a.plays_before AS DOUBLE) / NULLIF(a.days_before, 0) AS plays_per_day_before,
       CAST(a.plays_after AS DOUBLE) / NULLIF(a.days_after, 0) AS plays_per_day_after
FROM u LEFT JOIN a ON a.userId = u.userId"""


def upgrade_listening_change(events: DataFrame, days: int = UPGRADE_WINDOW_DAYS) -> DataFrame:
    """Per user who upgraded: plays and active days in the ``days`` before and after the first upgrade.

    Plays are counted once per distinct log row; plays per active day are
    NULL when the user had no play in that window.
    """
    known = events.filter(known_user())
    upgrades = (known.filter(F.col("page") == F.lit(SUBMIT_UPGRADE_PAGE))
                .groupBy("userId").agg(F.min("ts").alias("upgrade_ts")))
    span = F.lit(days * 86_400_000)
    window_plays = (dedupe_events(plays(known), "userId", "ts")
                    .join(upgrades, "userId")
                    .filter((F.col("ts") >= F.col("upgrade_ts") - span)
                            & (F.col("ts") < F.col("upgrade_ts") + span))
                    .withColumn("after", F.col("ts") >= F.col("upgrade_ts"))
                    .withColumn("day", utc_date("ts")))
    agg = window_plays.groupBy("userId").agg(
        F.count_if(~F.col("after")).alias("plays_before"),
        F.countDistinct(F.when(~F.col("after"), F.col("day"))).alias("active_days_before"),
        F.count_if(F.col("after")).alias("plays_after"),
        F.countDistinct(F.when(F.col("after"), F.col("day"))).alias("active_days_after"))
    out = upgrades.join(agg, "userId", "left").na.fill(
        0, ["plays_before", "active_days_before", "plays_after", "active_days_after"])

    def per_day(plays_col: str, days_col: str):
        return F.when(F.col(days_col) > 0, F.col(plays_col).cast("double") / F.col(days_col))

    return out.select(F.col("userId").alias("user_id"), "upgrade_ts", "plays_before",
                      "active_days_before", "plays_after", "active_days_after",
                      per_day("plays_before", "active_days_before").alias("plays_per_day_before"),
                      per_day("plays_after", "active_days_after").alias("plays_per_day_after"))


def run_upgrade_listening_change(spark, data_dir):
    return upgrade_listening_change(_events(spark, data_dir))
