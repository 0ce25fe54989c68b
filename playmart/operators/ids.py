"""Dense surrogate keys.

``assign_dense_ids`` numbers rows 0..n-1 (plus a start offset) in a total
order of chosen columns, without ever moving all rows into one partition:

1. range-partition and sort by the order columns, so partition ``p`` holds
   only rows that sort before those of partition ``p + 1``;
2. record each row's partition and its position inside the partition, and
   store that in the shared checkpoint folder so that a re-run after a
   lost executor sees the very same numbering;
3. count rows per partition (one row per partition, so the table of offsets
   is bounded by the partition count, not by the data) and broadcast the
   running offsets back to the rows.

Rows equal in every order column get consecutive ids; which of them gets
which does not matter because they are alike.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.llm.storage import stored

_PART = "__part"
_POS = "__pos"


def _order_exprs(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order]


def assign_dense_ids(df: DataFrame, order: Sequence[str | Column], id_col: str,
                     start: int | Column = 0, num_partitions: int | None = None) -> DataFrame:
    """Add ``id_col`` = ``start`` + 0-based position in ``order`` (ascending, NULLs first).

    ``start`` may be a literal or a one-value column (for instance a scalar
    subquery giving the highest stored id plus one).
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = _order_exprs(order)
    positioned = stored(df.repartitionByRange(n, *keys)
                        .sortWithinPartitions(*keys)
                        .withColumn(_PART, F.spark_partition_id())
                        .withColumn(_POS, F.monotonically_increasing_id()
                                    - F.shiftleft(F.col(_PART).cast("bigint"), 33)), "ordered_rows")
    counts = positioned.groupBy(_PART).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PART, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    out = (positioned.join(F.broadcast(offsets), _PART)
           .withColumn(id_col, (start_col + F.col("__off") + F.col(_POS)).cast("bigint")))
    return out.select(id_col, *df.columns)
