"""Warehouse jobs: reset, staging loads with quarantine, the star-schema transform, the whole run.

The order of a full run is: reset (drop and re-create the tables), load the
activity log and the song catalog into staging (bad records go to the two
quarantine tables and do not stop the run), then write ``songplays``,
``users``, ``songs``, ``artists`` and finally ``time``, which is built from
the stored fact.  Every write appends and checks its declared rules first;
a failed check fails that write, leaving earlier tables as written.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart import schemas
from playmart.llm.storage import stored
from playmart.operators import star
from playmart.plans.analyses import table_row_counts
from playmart.session import scratch_path
from playmart.sources import json_load, tables
from playmart.sources.warehouse import Warehouse

LOG_QUARANTINE = "staging_events_rejects"
SONG_QUARANTINE = "staging_songs_rejects"

_LOG_QUARANTINE_DDL = "`line_id` bigint, `file_path` string, `line_no` int, `reason` string"
_SONG_QUARANTINE_DDL = "`file_path` string, `reason` string"


def _create_quarantines(wh: Warehouse) -> None:
    wh.create_database()
    wh.spark.sql(f"CREATE TABLE IF NOT EXISTS {wh.qualified(LOG_QUARANTINE)} "
                 f"({_LOG_QUARANTINE_DDL}) USING parquet")
    wh.spark.sql(f"CREATE TABLE IF NOT EXISTS {wh.qualified(SONG_QUARANTINE)} "
                 f"({_SONG_QUARANTINE_DDL}) USING parquet")


def reset_warehouse(wh: Warehouse, include_staging: bool = True) -> None:
    """Drop and re-create the warehouse tables; staging and quarantines only if asked."""
    if include_staging:
        for name in (LOG_QUARANTINE, SONG_QUARANTINE):
            wh.spark.sql(f"DROP TABLE IF EXISTS {wh.qualified(name)}")
    wh.reset(include_staging=include_staging)
    _create_quarantines(wh)


def load_staging_events(wh: Warehouse, lines: DataFrame,
                        mapping: DataFrame | Sequence[str]) -> None:
    """Stage log lines by the field mapping; bad lines go to the log quarantine.

    The mapping is validated before any job starts, and the quarantine is written
    first: whichever write fails, ``staging_events`` is left as it was.
    """
    paths = json_load.mapping_paths(mapping)
    json_load.rules_for(schemas.STAGING_EVENTS, paths)
    # Parse once into the shared checkpoint folder; both writes read that copy.
    parsed = stored(json_load.parse_log_lines(lines, paths), "parsed_lines")
    json_load.bad_log_lines(parsed).write.insertInto(wh.qualified(LOG_QUARANTINE))
    wh.append("staging_events", json_load.staged_log(parsed))


def load_staging_songs(wh: Warehouse, files: DataFrame) -> None:
    """Stage song files by key name; bad files go to the song quarantine."""
    parsed = stored(json_load.parse_song_files(files), "parsed_songs")
    json_load.bad_song_files(parsed).write.insertInto(wh.qualified(SONG_QUARANTINE))
    wh.append("staging_songs", json_load.staged_songs(parsed))


def transform_star_schema(wh: Warehouse, events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Append the five star tables built from ``events`` and ``catalog``; report their row counts.

    New ``songplay_id`` values continue after the highest stored id.  ``time``
    is built from the whole stored fact after the fact is written.
    """
    start = int(wh.table("songplays").agg(F.coalesce(F.max("songplay_id") + 1, F.lit(0)))
                .first()[0])
    wh.append("songplays", star.fact_songplays(events, catalog, start=start))
    wh.append("users", star.dim_users(events))
    wh.append("songs", star.dim_songs(catalog))
    wh.append("artists", star.dim_artists(catalog))
    wh.append("time", star.dim_time(wh.table("songplays")))
    counts = table_row_counts({s.name: wh.table(s.name) for s in schemas.STAR_TABLES})
    return counts.select("table_name", "n_rows")


def run_etl(wh: Warehouse, lines: DataFrame, mapping: DataFrame | Sequence[str],
            song_files: DataFrame, reset: bool = True, load_staging: bool = True) -> DataFrame:
    """Reset, load both raw datasets, build the star schema, and count the seven tables.

    ``reset=False`` keeps existing rows; ``load_staging=False`` builds from the
    staging tables as they are, and its reset spares them.
    """
    if reset:
        reset_warehouse(wh, include_staging=load_staging)
    else:
        wh.create_tables()
        _create_quarantines(wh)
    if load_staging:
        load_staging_events(wh, lines, mapping)
        load_staging_songs(wh, song_files)
    transform_star_schema(wh, wh.table("staging_events"), wh.table("staging_songs"))
    return table_row_counts({s.name: wh.table(s.name) for s in schemas.ALL_TABLES})


def fresh_warehouse(spark: SparkSession, label: str, buckets: int = 8) -> Warehouse:
    """A new, empty database under the shared scratch folder."""
    name = f"{label}_{uuid.uuid4().hex[:10]}"
    return Warehouse(spark, database=name, location=scratch_path(spark, label), buckets=buckets)


# --- runners ----------------------------------------------------------------------

def _inputs(spark: SparkSession, data_dir: str):
    return tables.listen_log(spark, data_dir), tables.song_catalog(spark, data_dir)


def _built(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Build one star table into a fresh warehouse (with its write checks) and read it back."""
    events, catalog = _inputs(spark, data_dir)
    wh = fresh_warehouse(spark, table)
    wh.create_tables()
    if table == "songplays":
        wh.append("songplays", star.fact_songplays(events, catalog))
    elif table == "users":
        wh.append("users", star.dim_users(events))
    elif table == "songs":
        wh.append("songs", star.dim_songs(catalog))
    elif table == "artists":
        wh.append("artists", star.dim_artists(catalog))
    elif table == "time":
        wh.append("songplays", star.fact_songplays(events, catalog))
        wh.append("time", star.dim_time(wh.table("songplays")))
    return wh.table(table)


def run_fact_songplays(spark, data_dir):
    return _built(spark, data_dir, "songplays")


def run_dim_users(spark, data_dir):
    return _built(spark, data_dir, "users")


def run_dim_songs(spark, data_dir):
    return _built(spark, data_dir, "songs")


def run_dim_artists(spark, data_dir):
    return _built(spark, data_dir, "artists")


def run_dim_time(spark, data_dir):
    return _built(spark, data_dir, "time")


def run_dense_songplay_ids(spark, data_dir):
    events, catalog = _inputs(spark, data_dir)
    return star.fact_songplays(events, catalog)


def run_clustered_fact_write(spark, data_dir):
    """The fact written bucketed by artist_id and sorted by start_time, read back."""
    return _built(spark, data_dir, "songplays")


def run_transform_star_schema(spark, data_dir):
    events, catalog = _inputs(spark, data_dir)
    wh = fresh_warehouse(spark, "transform")
    reset_warehouse(wh)
    return transform_star_schema(wh, events, catalog)


def run_rerun_transform_append(spark, data_dir):
    events, catalog = _inputs(spark, data_dir)
    wh = fresh_warehouse(spark, "rerun")
    reset_warehouse(wh)
    transform_star_schema(wh, events, catalog)
    return transform_star_schema(wh, events, catalog)


def run_run_etl(spark, data_dir):
    wh = fresh_warehouse(spark, "etl")
    return run_etl(wh, tables.log_lines(spark, data_dir), tables.log_jsonpaths(spark, data_dir),
                   tables.song_files(spark, data_dir))


def run_load_staging_events(spark, data_dir):
    wh = fresh_warehouse(spark, "load_events")
    reset_warehouse(wh)
    load_staging_events(wh, tables.log_lines(spark, data_dir), tables.log_jsonpaths(spark, data_dir))
    return wh.table("staging_events")


def run_load_staging_songs(spark, data_dir):
    wh = fresh_warehouse(spark, "load_songs")
    reset_warehouse(wh)
    load_staging_songs(wh, tables.song_files(spark, data_dir))
    return wh.table("staging_songs")


def run_bad_log_lines(spark, data_dir):
    parsed = json_load.parse_log_lines(tables.log_lines(spark, data_dir),
                                       tables.log_jsonpaths(spark, data_dir))
    return json_load.bad_log_lines(parsed)


def run_bad_song_files(spark, data_dir):
    return json_load.bad_song_files(json_load.parse_song_files(tables.song_files(spark, data_dir)))

