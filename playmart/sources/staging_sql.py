"""SQL for DuckDB stating the staging rules, for the default key-name mapping.

A record is staged when it is exactly one JSON object, its required keys are
present and not null, every present value fits its column's type, and every
text value fits its width in UTF-8 bytes; otherwise it is quarantined with the
first reason that applies.
"""

from __future__ import annotations

from pyspark.sql import types as T

from playmart import schemas
from playmart.schemas import TableSpec
from playmart.plans import warehouse_sql

_INT_RANGE = {"INTEGER": (-(2 ** 31), 2 ** 31 - 1), "BIGINT": (-(2 ** 63), 2 ** 63 - 1)}


def _field(text: str, column: str, dt: T.DataType) -> tuple[str, str]:
    """(value, fits) expressions for one key of a JSON text."""
    path = f"'$.\"{column}\"'"
    kind = f"json_type({text}, {path})"
    if isinstance(dt, T.StringType):
        return (f"CASE WHEN {kind} = 'VARCHAR' THEN json_extract_string({text}, {path}) END",
                f"({kind} IS NULL OR {kind} = 'NULL' OR {kind} = 'VARCHAR')")
    if isinstance(dt, (T.IntegerType, T.LongType)):
        name = "INTEGER" if isinstance(dt, T.IntegerType) else "BIGINT"
        low, high = _INT_RANGE[name]
        raw = f"json_extract_string({text}, {path})"
        number = (f"CASE WHEN {kind} IN ('BIGINT', 'UBIGINT') AND TRY_CAST({raw} AS HUGEINT) "
                  f"BETWEEN {low} AND {high} THEN CAST({raw} AS {name}) END")
        from_text = (f"CASE WHEN {kind} = 'VARCHAR' AND regexp_full_match({raw}, '[+-]?[0-9]+') "
                     f"THEN TRY_CAST({raw} AS {name}) END")
        value = f"COALESCE({number}, {from_text})"
        return value, f"({kind} IS NULL OR {kind} = 'NULL' OR {value} IS NOT NULL)"
    name = "FLOAT" if isinstance(dt, T.FloatType) else "DOUBLE"
    value = (f"CASE WHEN {kind} IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
             f"THEN CAST(json_extract_string({text}, {path}) AS {name}) END")
    return value, f"({kind} IS NULL OR {kind} = 'NULL' OR {kind} IN ('BIGINT', 'UBIGINT', 'DOUBLE'))"


def parsed_sql(spec: TableSpec, source: str, text: str, keep: str, where: str = "TRUE") -> str:
    """A query giving ``keep`` columns, the staged columns and ``reason`` for each record."""
    j = "__j"
    values, fits, widths = [], [], []
    for f in spec.schema.fields:
        value, ok = _field(j, f.name, f.dataType)
        values.append(f'{value} AS "{f.name}"')
        fits.append(ok)
        if f.name in spec.widths:
            widths.append(f"COALESCE(strlen({value}) <= {spec.widths[f.name]}, TRUE)")
    present = " AND ".join(
        f"json_type({j}, '$.\"{c}\"') IS NOT NULL AND json_type({j}, '$.\"{c}\"') <> 'NULL'"
        for c in spec.required)
    reason = (f"CASE WHEN NOT __one THEN 'malformed' "
              f"WHEN NOT ({present}) THEN 'missing_required' "
              f"WHEN NOT ({' AND '.join(fits)}) THEN 'bad_type' "
              f"WHEN NOT ({' AND '.join(widths) or 'TRUE'}) THEN 'too_wide' END")
    checked = (f"SELECT *, CASE WHEN json_valid({text}) THEN json_type({text}) = 'OBJECT' "
               f"ELSE FALSE END AS __one "
               f"FROM {source} WHERE {where}")
    safe = f"SELECT *, CASE WHEN __one THEN {text} ELSE '{{}}' END AS {j} FROM ({checked})"
    return f"SELECT {keep}, {', '.join(values)}, {reason} AS reason FROM ({safe})"


_LOG = parsed_sql(schemas.STAGING_EVENTS, "log_lines", "line", "line_id, file_path, line_no",
                  where="NOT regexp_full_match(line, '\\s*')")
_SONGS = parsed_sql(schemas.STAGING_SONGS, "song_files", "body", "file_path")

LOAD_STAGING_EVENTS_SQL = (f"WITH p AS ({_LOG}) SELECT "
                           + ", ".join(f'"{c}"' for c in schemas.STAGING_EVENTS.columns)
                           + " FROM p WHERE reason IS NULL")
BAD_LOG_LINES_SQL = (f"WITH p AS ({_LOG}) SELECT line_id, file_path, line_no, reason "
                     f"FROM p WHERE reason IS NOT NULL")
LOAD_STAGING_SONGS_SQL = (f"WITH p AS ({_SONGS}) SELECT "
                          + ", ".join(f'"{c}"' for c in schemas.STAGING_SONGS.columns)
                          + " FROM p WHERE reason IS NULL")
BAD_SONG_FILES_SQL = f"WITH p AS ({_SONGS}) SELECT file_path, reason FROM p WHERE reason IS NOT NULL"

RESUME_LOG_LOAD_SQL = LOAD_STAGING_EVENTS_SQL
STREAM_LOG_INGEST_SQL = LOAD_STAGING_EVENTS_SQL

# The whole run: the seven counts over the tables staged from the raw JSON.
RUN_ETL_SQL = (f"WITH listen_log AS ({LOAD_STAGING_EVENTS_SQL}), "
               f"song_catalog AS ({LOAD_STAGING_SONGS_SQL}), "
               + warehouse_sql.TABLE_ROW_COUNTS_SQL.removeprefix("WITH "))

_TS_ONLY = TableSpec("ts_only", T.StructType([T.StructField("ts", T.LongType())]), required=("ts",))

LATE_EVENT_REPORT_SQL = f"""
WITH p AS ({parsed_sql(_TS_ONLY, "log_lines", "line", "file_path, line")}),
e AS (SELECT file_path,
             CAST(regexp_extract(file_path, '(\\d{{4}}-\\d{{2}}-\\d{{2}})[^/]*$', 1) AS DATE) AS file_date,
             DATE '1970-01-01' + CAST(floor(ts / 86400000) AS INTEGER) AS d
      FROM p WHERE reason IS NULL AND json_type(line, '$."ts"') <> 'VARCHAR')
SELECT file_path, file_date, COUNT(*) AS n_events, COUNT(*) FILTER (WHERE d < file_date) AS n_late,
       CAST(COALESCE(MAX(CASE WHEN d < file_date THEN file_date - d END), 0) AS INTEGER) AS max_days_late
FROM e GROUP BY file_path, file_date"""

TRACE_LOG_FILES_SQL = f"""
WITH p AS ({_LOG}), songs AS ({LOAD_STAGING_SONGS_SQL}),
s AS (SELECT file_path, reason, COALESCE(page = 'NextSong', FALSE) AND reason IS NULL AS play,
             CASE WHEN reason IS NULL AND page = 'NextSong'
                  THEN (SELECT COUNT(*) FROM songs WHERE title = song AND artist_name = artist) ELSE 0 END AS n FROM p),
f AS (SELECT file_path, COUNT(*) FILTER (reason IS NOT NULL) AS n_bad, COUNT(*) FILTER (reason IS NULL) AS n_staged,
             COUNT(*) FILTER (play) AS n_plays, COUNT(*) FILTER (n > 0) AS n_matched, CAST(SUM(n) AS BIGINT) AS n_fact_rows
      FROM s GROUP BY file_path)
SELECT file_path, COUNT(*) AS n_lines, COUNT(*) FILTER (regexp_full_match(line, '\\s*')) AS n_blank, COALESCE(ANY_VALUE(n_bad), 0),
       COALESCE(ANY_VALUE(n_staged), 0), COALESCE(ANY_VALUE(n_plays), 0), COALESCE(ANY_VALUE(n_matched), 0), COALESCE(ANY_VALUE(n_fact_rows), 0)
FROM log_lines LEFT JOIN f USING (file_path) GROUP BY file_path"""
