"""Exact row positions without sorting any group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def add_position(df: DataFrame, groups: Sequence[str], slice_: Column, order: Sequence[Column],
                 position: str = "position", total: str = "total") -> DataFrame:
    """Number the rows of each group from 0 in the order ``(slice_, *order)``; add the group's size.

    ``slice_`` cuts a group into ranges of its order (a hash range, a range of a sort key). Rows
    are sorted only inside a slice, and start at the number of rows in earlier slices, so a group
    that holds most of the table spreads over as many tasks as it has slices. ``groups`` columns
    and ``slice_`` must not be null. An empty ``groups`` numbers the whole table.
    """
    sliced = df.withColumn("_slice", slice_)
    keys = [*groups, "_slice"]
    whole = Window.partitionBy(*groups)
    earlier = whole.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (sliced.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
              .select(*keys,
                      F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"),
                      F.sum("_rows").over(whole).alias(total)))
    inside = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (sliced.withColumn("_inside", inside).join(starts, keys)
            .withColumn(position, F.col("_start") + F.col("_inside") - 1)
            .drop("_slice", "_inside", "_start"))
