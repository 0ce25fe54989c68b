"""Declared column rules: guards that fail a write, and reports that count violations.

Parquet tables accept NULLs and long text whatever the DDL says, so the
warehouse enforces its rules itself.  A guard is a projection that raises an
error inside the write's own tasks; the write then never commits and the
table is left as it was.  A report counts violations in one pass with
conditional aggregates.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions import utf8_width


def require_not_null(df: DataFrame, columns: Iterable[str], table: str) -> DataFrame:
    """Fail the job on a NULL in any of ``columns``; otherwise pass rows through unchanged."""
    guarded = {}
    for c in columns:
        msg = f"NOT NULL violated: {table}.{c} is NULL"
        guarded[c] = F.when(F.col(c).isNull(), F.raise_error(F.lit(msg))).otherwise(F.col(c))
    return df.withColumns(guarded) if guarded else df


def require_width(df: DataFrame, widths: Mapping[str, int], table: str) -> DataFrame:
    """Fail the job on a text value longer than its column's width in UTF-8 bytes."""
    guarded = {}
    for c, w in widths.items():
        msg = f"width violated: {table}.{c} is longer than {w} UTF-8 bytes"
        guarded[c] = F.when(utf8_width(c) > F.lit(w), F.raise_error(F.lit(msg))).otherwise(F.col(c))
    return df.withColumns(guarded) if guarded else df


def not_null_report(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """One row per column: (table_name, column_name, n_violations) counting NULLs."""
    aggs = [F.count_if(F.col(c).isNull()).alias(f"c{i}") for i, c in enumerate(columns)]
    wide = df.agg(*aggs)
    stack = ", ".join(f"'{c}', c{i}" for i, c in enumerate(columns))
    return wide.selectExpr(f"'{table}' AS table_name",
                           f"stack({len(columns)}, {stack}) AS (column_name, n_violations)")


def width_report(df: DataFrame, table: str, widths: Mapping[str, int]) -> DataFrame:
    """One row per text column: (table_name, column_name, width, n_violations)."""
    cols = list(widths.items())
    aggs = [F.count_if(utf8_width(c) > F.lit(w)).alias(f"c{i}") for i, (c, w) in enumerate(cols)]
    wide = df.agg(*aggs)
    stack = ", ".join(f"'{c}', {w}, c{i}" for i, (c, w) in enumerate(cols))
    return wide.selectExpr(
        f"'{table}' AS table_name",
        f"stack({len(cols)}, {stack}) AS (column_name, width, n_violations)")


def repeated_keys(df: DataFrame, table: str, key: str, key_text=None) -> DataFrame:
    """Key values found in two or more rows: (table_name, key_value, n_rows)."""
    text = key_text if key_text is not None else F.col(key).cast("string")
    return (df.groupBy(text.alias("key_value"))
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .filter(F.col("n_rows") > 1)
            .select(F.lit(table).alias("table_name"), "key_value", "n_rows"))


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)
