"""SQL for DuckDB stating what the warehouse builds, checks and counts.

Written over the staged log (``listen_log``) and catalog (``song_catalog``).
Fact ids are positions in the order of the fact's other columns, NULLs first,
text in byte order, so the SQL reproduces them with ``ROW_NUMBER``.
"""

from __future__ import annotations

from playmart import schemas

_ORDER = ", ".join(f"{c} NULLS FIRST" for c in schemas.SONGPLAY_ORDER)

_ROWS = """
rows AS (
    SELECT TIMESTAMP '1970-01-01 00:00:00' + to_seconds(e.ts // 1000) AS start_time,
           e.userId AS user_id, e.level, s.song_id, s.artist_id,
           e.sessionId AS session_id, e.location, e.userAgent AS user_agent
    FROM listen_log e
    JOIN song_catalog s ON e.song = s.title AND e.artist = s.artist_name
    WHERE e.page = 'NextSong'
)"""

_FACT = f"""{_ROWS},
fact AS (SELECT CAST(ROW_NUMBER() OVER (ORDER BY {_ORDER}) - 1 AS BIGINT) AS songplay_id, *
         FROM rows)"""

_USERS = """
users AS (SELECT DISTINCT userId AS user_id, firstName AS first_name, lastName AS last_name,
                 gender, level
          FROM listen_log WHERE page = 'NextSong' AND userId IS NOT NULL)"""

_SONGS = """
songs AS (SELECT song_id, title, artist_id, year, CAST(duration AS DECIMAL(18,0)) AS duration
          FROM (SELECT DISTINCT song_id, title, artist_id, year, duration
                FROM song_catalog WHERE song_id IS NOT NULL))"""

_ARTISTS = """
artists AS (SELECT artist_id, name, location, CAST(latitude AS DECIMAL(18,0)) AS latitude,
                   CAST(longitude AS DECIMAL(18,0)) AS longitude
            FROM (SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
                         artist_latitude AS latitude, artist_longitude AS longitude
                  FROM song_catalog WHERE artist_id IS NOT NULL))"""

_TIME = """
time AS (SELECT DISTINCT start_time,
                CAST(hour(start_time) AS INTEGER) AS hour, CAST(day(start_time) AS INTEGER) AS day,
                CAST(week(start_time) AS INTEGER) AS week, CAST(month(start_time) AS INTEGER) AS month,
                CAST(year(start_time) AS INTEGER) AS year,
                CAST(dayofweek(start_time) AS INTEGER) AS weekday
         FROM rows)"""

_ALL = f"WITH {_FACT},{_USERS},{_SONGS},{_ARTISTS},{_TIME}"

FACT_SONGPLAYS_SQL = f"WITH {_FACT}\nSELECT * FROM fact"
DIM_USERS_SQL = f"WITH {_USERS}\nSELECT * FROM users"
DIM_SONGS_SQL = f"WITH {_SONGS}\nSELECT * FROM songs"
DIM_ARTISTS_SQL = f"WITH {_ARTISTS}\nSELECT * FROM artists"
DIM_TIME_SQL = f"WITH {_ROWS},{_TIME}\nSELECT * FROM time"

MERGE_DAILY_FACT_LOAD_SQL = f"""WITH {_ROWS}
SELECT (CAST(date_diff('day', DATE '1970-01-01', CAST(start_time AS DATE)) AS BIGINT) << 34)
       + ROW_NUMBER() OVER (PARTITION BY CAST(start_time AS DATE) ORDER BY {_ORDER}) - 1
       AS songplay_id, *
FROM rows"""

USER_PLAY_GAPS_SQL = f"""WITH {_FACT},
o AS (SELECT songplay_id, user_id, start_time,
             LAG(start_time) OVER (PARTITION BY user_id ORDER BY start_time, songplay_id)
             AS previous_start_time
      FROM fact)
SELECT songplay_id, user_id, start_time, previous_start_time,
       CAST(EXTRACT(EPOCH FROM start_time - previous_start_time) AS BIGINT) AS gap_seconds
FROM o"""

USER_SONG_PLAY_NUMBERS_SQL = f"""WITH {_FACT},
o AS (SELECT songplay_id, user_id, song_id, start_time,
             ROW_NUMBER() OVER (PARTITION BY user_id, song_id ORDER BY start_time, songplay_id)
             AS play_number
      FROM fact)
SELECT *, CAST(CASE WHEN play_number = 1 THEN 1 ELSE 0 END AS INTEGER) AS is_new_song FROM o"""


def _counts(names: list[tuple[str, str]], factor: int = 1) -> str:
    parts = [f"SELECT '{name}' AS table_name, COUNT(*) * {factor} AS n_rows FROM {source}"
             for name, source in names]
    return "\nUNION ALL ".join(parts)


_STAR = [("songplays", "fact"), ("users", "users"), ("songs", "songs"),
         ("artists", "artists"), ("time", "time")]

TABLE_ROW_COUNTS_SQL = f"""{_ALL},
c AS ({_counts([("staging_events", "listen_log"), ("staging_songs", "song_catalog")] + _STAR)})
SELECT table_name, n_rows, n_rows > 0 AS non_empty FROM c"""

TRANSFORM_STAR_SCHEMA_SQL = f"{_ALL}\n{_counts(_STAR)}"
RERUN_TRANSFORM_APPEND_SQL = f"{_ALL}\n{_counts(_STAR, factor=2)}"

CHECK_NOT_NULL_SQL = f"""WITH {_ROWS}
SELECT 'staging_events' AS table_name, 'sessionId' AS column_name,
       COUNT(*) FILTER (WHERE sessionId IS NULL) AS n_violations FROM listen_log
UNION ALL SELECT 'staging_events', 'ts', COUNT(*) FILTER (WHERE ts IS NULL) FROM listen_log
UNION ALL SELECT 'staging_songs', 'artist_id', COUNT(*) FILTER (WHERE artist_id IS NULL) FROM song_catalog
UNION ALL SELECT 'staging_songs', 'song_id', COUNT(*) FILTER (WHERE song_id IS NULL) FROM song_catalog
UNION ALL SELECT 'songplays', 'start_time', COUNT(*) FILTER (WHERE start_time IS NULL) FROM rows
UNION ALL SELECT 'songplays', 'user_id', COUNT(*) FILTER (WHERE user_id IS NULL) FROM rows
UNION ALL SELECT 'songplays', 'song_id', COUNT(*) FILTER (WHERE song_id IS NULL) FROM rows
UNION ALL SELECT 'songplays', 'artist_id', COUNT(*) FILTER (WHERE artist_id IS NULL) FROM rows"""


def _width_sql() -> str:
    sources = {"staging_events": "listen_log", "staging_songs": "song_catalog", "songplays": "rows",
               "users": "users", "songs": "songs", "artists": "artists"}
    parts = []
    for table, source in sources.items():
        for column, width in schemas.BY_NAME[table].widths.items():
            parts.append(f"SELECT '{table}' AS table_name, '{column}' AS column_name, "
                         f"{width} AS width, COUNT(*) FILTER (WHERE strlen({column}) > {width}) "
                         f"AS n_violations FROM {source}")
    return "\nUNION ALL ".join(parts)


CHECK_TEXT_WIDTH_SQL = f"WITH {_ROWS},{_USERS},{_SONGS},{_ARTISTS}\n{_width_sql()}"

CHECK_PRIMARY_KEY_SQL = f"""{_ALL}
SELECT 'users' AS table_name, user_id AS key_value, COUNT(*) AS n_rows FROM users
GROUP BY user_id HAVING COUNT(*) > 1
UNION ALL SELECT 'songs', song_id, COUNT(*) FROM songs GROUP BY song_id HAVING COUNT(*) > 1
UNION ALL SELECT 'artists', artist_id, COUNT(*) FROM artists GROUP BY artist_id HAVING COUNT(*) > 1
UNION ALL SELECT 'songplays', CAST(songplay_id AS VARCHAR), COUNT(*) FROM fact
GROUP BY songplay_id HAVING COUNT(*) > 1
UNION ALL SELECT 'time', strftime(start_time, '%Y-%m-%d %H:%M:%S'), COUNT(*) FROM time
GROUP BY start_time HAVING COUNT(*) > 1"""
