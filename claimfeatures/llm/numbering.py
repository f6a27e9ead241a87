"""Gapless numbers inside groups of any size, without one task per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def numbered(df: DataFrame, groups: list[str], spread: Column, order: list[str], name: str) -> DataFrame:
    """``df`` with ``name``: 0, 1, 2, ... inside each combination of ``groups``.

    Each group is split over as many parts as the session has shuffle
    partitions, by the hash of ``spread``. Rows are numbered inside their part
    and shifted by the sizes of the parts before it, so a group that holds a
    third of all rows is still numbered by many tasks.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [*groups, "_part"]
    split = df.withColumn("_part", F.pmod(F.xxhash64(spread), F.lit(parts)).cast("int"))
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (
        split.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_n"))
        .select(*keys, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_shift"))
    )
    inside = F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) - 1
    return (
        split.withColumn("_row", inside)
        .join(shifts, keys)
        .withColumn(name, (F.col("_row") + F.col("_shift")).cast("long"))
        .drop("_part", "_row", "_shift")
    )
