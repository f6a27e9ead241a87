"""Positions and running totals over a whole table, without one task that
sorts all of it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimfeatures.sources.tables import checkpointed


def in_ranges(df: DataFrame, *order: Column | str) -> DataFrame:
    """``df`` with ``part``: rows of a lower part come first in ``order``, and
    rows that are equal in it share a part. The parts are written once, so
    every reader sees the same."""
    return checkpointed(df.repartitionByRange(*order).withColumn("part", F.spark_partition_id()))


def totals_before(df: DataFrame, sums: dict[str, Column], *groups: str) -> DataFrame:
    """(*groups, part, *sums): what the lower parts of each group sum up to,
    from one row per group and part."""
    before = Window.partitionBy(*groups).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = df.groupBy(*groups, "part").agg(*[F.sum(c).alias(name) for name, c in sums.items()])
    return parts.select(*groups, "part", *[F.coalesce(F.sum(name).over(before), F.lit(0)).alias(name) for name in sums])


def with_position(df: DataFrame, name: str, *order: Column) -> DataFrame:
    """``df`` with its gapless position 1, 2, 3, ... in ``order``."""
    ranged = in_ranges(df, *order)
    inside = F.row_number().over(Window.partitionBy("part").orderBy(*order))
    return (
        ranged.withColumn("inside", inside)
        .join(totals_before(ranged, {"earlier": F.lit(1)}), "part")
        .withColumn(name, F.col("inside") + F.col("earlier"))
        .drop("part", "inside", "earlier")
    )
