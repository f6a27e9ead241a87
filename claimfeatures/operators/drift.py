"""How far the distributions of two tables' columns lie apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from claimfeatures.operators.ranges import in_ranges, totals_before


def value_counts(train: DataFrame, score: DataFrame, columns: list[str]) -> DataFrame:
    """(feature, kind, text, number, train, score): rows of each table that
    have a value in a column. Text columns fill ``text``, others ``number``.
    Each table is read once, and its rows are counted before the shuffle."""
    textual = {f.name for f in train.schema if isinstance(f.dataType, StringType)}

    def values(df: DataFrame, in_train: int) -> DataFrame:
        cells = [
            F.struct(
                F.lit(i).alias("column"),
                (F.col(c) if c in textual else F.lit(None).cast("string")).alias("text"),
                (F.lit(None) if c in textual else F.col(c)).cast("double").alias("number"),
            )
            for i, c in enumerate(columns)
        ]
        return df.select(F.inline(F.array(*cells)), F.lit(in_train).alias("in_train"))

    # Every cell is hashed, so columns go by number until the cells are counted.
    counts = values(train, 1).unionByName(values(score, 0)).groupBy("column", "text", "number").agg(
        F.sum("in_train").alias("train"), F.sum(1 - F.col("in_train")).alias("score")
    )
    named = lambda names: F.get(F.array(*[F.lit(n) for n in names]), F.col("column"))
    return counts.select(
        named(columns).alias("feature"),
        named(["text" if c in textual else "number" for c in columns]).alias("kind"),
        "text", "number", "train", "score",
    )


def feature_drift(train: DataFrame, score: DataFrame, columns: list[str]) -> DataFrame:
    """(feature, kind, train_nulls, score_nulls, distance) for each of ``columns``.

    distance, text: half the sum of the differences between each value's shares
        of the two tables; null is a value.
    distance, numbers: the largest difference between the shares of values up
        to any x; nulls are left out.
    Both are 0 for equal distributions and 1 for disjoint ones. An empty table
    makes its null share and every distance null.

    Running shares are taken inside ranges of values and shifted by what lies
    below, so no column is sorted by one task.
    """
    counts = in_ranges(value_counts(train, score, columns), "feature", "number", "text")
    present = F.col("number").isNotNull()
    missing = F.col("text").isNull() & ~present
    known = {side: F.when(present, F.col(side)).otherwise(0) for side in ("train", "score")}
    sizes = counts.groupBy("feature", "kind").agg(
        *[F.sum(side).alias(f"{side}_rows") for side in known],
        *[F.sum(F.when(missing, F.col(side)).otherwise(0)).alias(f"{side}_missing") for side in known],
        *[F.sum(c).alias(f"{side}_known") for side, c in known.items()],
    )
    share = lambda n, of: F.try_divide(F.col(n).cast("double"), F.col(of))
    up_to = Window.partitionBy("feature", "part").orderBy("number")
    below = totals_before(counts, {f"{side}_below": c for side, c in known.items()}, "feature")
    running = (
        counts.select("feature", "part", "text", "train", "score", *[F.sum(c).over(up_to).alias(f"{s}_inside") for s, c in known.items()])
        .join(below, ["feature", "part"])
        .select("feature", "train", "score", *[(F.col(f"{s}_inside") + F.col(f"{s}_below")).alias(f"{s}_up_to") for s in known])
        .join(F.broadcast(sizes), "feature")  # one row for each column
    )
    return running.groupBy("feature", "kind").agg(
        F.first(share("train_missing", "train_rows")).alias("train_nulls"),
        F.first(share("score_missing", "score_rows")).alias("score_nulls"),
        F.when(F.col("kind") == "text", F.sum(F.abs(share("train", "train_rows") - share("score", "score_rows"))) / 2)
        .otherwise(F.max(F.abs(share("train_up_to", "train_known") - share("score_up_to", "score_known"))))
        .alias("distance"),
    )
