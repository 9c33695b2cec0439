"""Ordered scans within a key that stay balanced when one key is very large.

A plain window partitioned by the key sends every row of a key to one task,
so a key holding a third of the rows becomes a third of the job in one task.
These helpers split each key into time buckets: the window runs within
(key, bucket), which spreads a hot key over many tasks, and a small second
pass over one summary row per (key, bucket) carries values across bucket
boundaries. The summaries are bounded by the number of buckets, not by the
number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def time_bucket(ts: Column, unit: str = "hour") -> Column:
    """Start of the ``unit`` (hour by default) holding a timestamp; monotone in time."""
    return F.date_trunc(unit, ts)


def next_in_order(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    value: str,
    bucket: str,
    output: str,
) -> DataFrame:
    """Add ``output``: ``value`` of the next row of the same key in ``order``.

    ``bucket`` must be non-decreasing along ``order`` within a key (a time
    bucket of the leading order column). Null for a key's last row.
    """
    local = Window.partitionBy(*key, bucket).orderBy(*order)
    with_local = df.withColumn("_next_local", F.lead(value).over(local))

    firsts = df.groupBy(*key, bucket).agg(F.min(F.struct(*order, F.col(value).alias("_v"))).alias("_first"))
    across = Window.partitionBy(*key).orderBy(bucket)
    carry = firsts.select(*key, bucket, F.lead(F.col("_first._v")).over(across).alias("_next_bucket"))

    joined = with_local.join(carry, [*key, bucket], "left")
    return joined.withColumn(output, F.coalesce(F.col("_next_local"), F.col("_next_bucket"))).drop(
        "_next_local", "_next_bucket"
    )


def last_non_null_so_far(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    values: dict[str, Column],
    bucket: str,
) -> DataFrame:
    """For each named expression, add its last non-null value at or before each row of the key.

    ``values`` maps output names to nullable expressions (typically a struct
    that is non-null only on rows that carry a value). ``order`` must be
    unique within a key so that the carried value is deterministic.
    """
    tagged = df.withColumns({f"_{name}": expr for name, expr in values.items()})
    local = Window.partitionBy(*key, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    tagged = tagged.withColumns(
        {f"_{name}_local": F.last(f"_{name}", ignorenulls=True).over(local) for name in values}
    )

    # Last non-null value of each bucket, ordered by the scan order.
    order_struct = [F.col(c) for c in order]
    summaries = tagged.groupBy(*key, bucket).agg(
        *[
            F.max(F.when(F.col(f"_{name}").isNotNull(), F.struct(*order_struct, F.col(f"_{name}").alias("_v")))).alias(
                f"_{name}_bucket"
            )
            for name in values
        ]
    )
    before = Window.partitionBy(*key).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    carry = summaries.select(
        *key,
        bucket,
        *[F.last(F.col(f"_{name}_bucket._v"), ignorenulls=True).over(before).alias(f"_{name}_carry") for name in values],
    )
    joined = tagged.join(carry, [*key, bucket], "left")
    result = joined.withColumns(
        {name: F.coalesce(F.col(f"_{name}_local"), F.col(f"_{name}_carry")) for name in values}
    )
    helpers = [c for name in values for c in (f"_{name}", f"_{name}_local", f"_{name}_carry")]
    return result.drop(*helpers)
