"""Per-group ordered steps that stay balanced when one group is huge.

A plain ``Window.partitionBy(user)`` puts every row of a user into one task;
a single heavy user (a third of the log, say) then stalls the job.  These
operators split each group further by a time bucket that is monotone in the
first ordering column, do the ordered work inside each (group, bucket), and
carry the state across bucket borders with a small per-(group, bucket)
aggregate.  That aggregate has one row per bucket a group touches, so the
per-group window over it is bounded by the time span, not by the row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "__bucket"


def _ordered(order: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in order]


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    """Join on ``keys`` treating NULL as equal to NULL (a NULL group is a group too)."""
    renamed = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"__r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, how).drop(*[f"__r_{k}" for k in keys])


def previous_in_group(df: DataFrame, group: Sequence[str], order: Sequence[str],
                      values: Sequence[str], bucket: Column, prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + v`` for each ``v`` in ``values``: its value on the previous row.

    "Previous" is the row just before in ``order`` within ``group``; the first
    row of a group gets NULLs.  ``bucket`` must not decrease along ``order``
    (for example the hour of the first order column).
    """
    group, order, values = list(group), list(order), list(values)
    with_bucket = df.withColumn(_BUCKET, bucket)
    inner = Window.partitionBy(*group, _BUCKET).orderBy(*_ordered(order))
    carried = list(dict.fromkeys(order + values))
    row = F.struct(*[F.col(c) for c in carried])
    lagged = with_bucket.withColumn("__prev", F.lag(row, 1).over(inner))

    # Last row of each (group, bucket), then the previous bucket's last row.
    last = (with_bucket.groupBy(*group, _BUCKET)
            .agg(F.max(F.struct(*[F.col(c) for c in carried])).alias("__last")))
    across = Window.partitionBy(*group).orderBy(_BUCKET)
    carry = last.select(*group, _BUCKET, F.lag("__last", 1).over(across).alias("__carry"))

    joined = join_null_safe(lagged, carry, [*group, _BUCKET], "left")
    chosen = F.coalesce(F.col("__prev"), F.col("__carry"))
    out = joined.select(*df.columns, *[chosen[v].alias(prefix + v) for v in values])
    return out


def number_in_group(df: DataFrame, group: Sequence[str], order: Sequence[str],
                    bucket: Column, name: str = "row_number") -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order`` within ``group``."""
    group, order = list(group), list(order)
    with_bucket = df.withColumn(_BUCKET, bucket)
    inner = Window.partitionBy(*group, _BUCKET).orderBy(*_ordered(order))
    numbered = with_bucket.withColumn("__rn", F.row_number().over(inner))
    counts = with_bucket.groupBy(*group, _BUCKET).agg(F.count(F.lit(1)).alias("__n"))
    earlier = (Window.partitionBy(*group).orderBy(_BUCKET)
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select(*group, _BUCKET,
                            F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__off"))
    joined = join_null_safe(numbered, offsets, [*group, _BUCKET], "inner")
    return joined.select(*df.columns, (F.col("__off") + F.col("__rn")).cast("bigint").alias(name))


def state_before(df: DataFrame, group: Sequence[str], order: str, bucket: Column,
                 sums: Sequence[str] = (), latest: Sequence[str] = ()) -> DataFrame:
    """Add ``before_ + c``: what the rows before each row in ``order`` within ``group`` add up to.

    For ``sums`` that is their total (0 without any), for ``latest`` their last value that is
    not NULL.  ``order`` must differ between the rows of a group.
    """
    group = list(group)
    with_bucket = df.withColumn(_BUCKET, bucket)

    def earlier(*partition: str, by: str) -> Window:
        return Window.partitionBy(*partition).orderBy(by).rowsBetween(Window.unboundedPreceding, -1)

    inner, across = earlier(*group, _BUCKET, by=order), earlier(*group, by=_BUCKET)
    within = with_bucket.select("*", *[F.sum(c).over(inner).alias(f"__in_{c}") for c in sums],
                                *[F.last(c, ignorenulls=True).over(inner).alias(f"__in_{c}") for c in latest])
    totals = with_bucket.groupBy(*group, _BUCKET).agg(
        *[F.sum(c).alias(c) for c in sums], *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col(order))).alias(c) for c in latest])
    carried = totals.select(*group, _BUCKET, *[F.sum(c).over(across).alias(f"__carried_{c}") for c in sums],
                            *[F.last(c, ignorenulls=True).over(across).alias(f"__carried_{c}") for c in latest])
    joined = join_null_safe(within, carried, [*group, _BUCKET], "inner")
    none = F.lit(0)
    return joined.select(
        *df.columns,
        *[(F.coalesce(f"__in_{c}", none) + F.coalesce(f"__carried_{c}", none)).alias(f"before_{c}") for c in sums],
        *[F.coalesce(f"__in_{c}", f"__carried_{c}").alias(f"before_{c}") for c in latest])
