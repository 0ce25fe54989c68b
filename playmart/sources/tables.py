"""Reading the input tables from a folder of Parquet files.

A data folder holds one ``<name>.parquet`` per table.  The staged activity
log and song catalog are read in their staging column order, so they can
stand in for ``staging_events`` and ``staging_songs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def listen_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staged activity log, as ``staging_events``."""
    return read_table(spark, data_dir, "listen_log").select(*schemas.STAGING_EVENTS.columns)


def song_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staged song catalog, as ``staging_songs``."""
    return read_table(spark, data_dir, "song_catalog").select(*schemas.STAGING_SONGS.columns)


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw activity-log lines: (line_id, file_path, line_no, line)."""
    return read_table(spark, data_dir, "log_lines").select("line_id", "file_path", "line_no", "line")


def log_jsonpaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log's field mapping: (position, json_path)."""
    return read_table(spark, data_dir, "log_jsonpaths").select("position", "json_path")


def song_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw song files: (file_path, body)."""
    return read_table(spark, data_dir, "song_files").select("file_path", "body")
