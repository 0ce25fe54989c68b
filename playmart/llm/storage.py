"""Tables and files in the shared folder of a session."""

from __future__ import annotations

from pyspark.sql import DataFrame

from playmart.session import scratch_path


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Write rows to the shared checkpoint folder as compressed Parquet and read them back.

    Later stages start from the files, so losing an executor repeats none of the
    work before them.
    """
    path = scratch_path(rows.sparkSession, label)
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
