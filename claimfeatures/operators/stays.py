"""Hospital stays of members: those that follow another one closely, and those
that overlap."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimfeatures.functions import expressions as X

READMISSION_DAYS = 30
# A member's stays are compared within periods of this many days, so one
# member with very many stays is spread over many tasks.
PERIOD_DAYS = 120
# Stays are looked up in cells of the shortest of these lengths that they fit
# in; the last one holds any stay between two dates.
CELL_NIGHTS = (8, 64, 512, 4096, 2**22)


def hospital_stays(lines: DataFrame) -> DataFrame:
    """(member_id, provider_id, admit_date, discharge_date, allowed): one row
    per member, provider and admission day, with the latest discharge and the
    greatest allowed amount of its lines.

    Lines without member or provider, without two real dates, or discharged
    before they were admitted tell of no stay.
    """
    admitted, left = (X.real_day(X.first8(F.col(c))) for c in ("admit_date", "discharge_date"))
    dated = lines.filter("member_id is not null and provider_id is not null").select(
        "member_id", "provider_id", admitted.alias("admit_date"), left.alias("discharge_date"), "claim_amount"
    )
    return (
        dated.filter("discharge_date >= admit_date")
        .groupBy("member_id", "provider_id", "admit_date")
        .agg(F.max("discharge_date").alias("discharge_date"), F.max("claim_amount").alias("allowed"))
    )


def _period(day: Column) -> Column:
    return F.floor(F.unix_date(day) / PERIOD_DAYS)


def readmissions(stays: DataFrame, within_days: int = READMISSION_DAYS) -> DataFrame:
    """Stays that began at most ``within_days`` days after the member's previous
    stay ended.

    The previous stay is the one discharged last among those admitted on an
    earlier day and discharged by this admission; a later admission, then a
    greater provider id decides ties. Stays still running do not count, so it
    need not be the last one admitted.

    Each stay enters the order of days twice, when it begins and when it can
    precede others, and a running maximum finds the previous one: no stays are
    paired. A discharge near the end of a period also enters the next one.
    """
    own = F.struct("discharge_date", "admit_date", "provider_id")
    # A stay of one day precedes only stays of later days.
    counts_from = F.date_add("discharge_date", (F.col("discharge_date") == F.col("admit_date")).cast("int"))
    ends = stays.select("member_id", own.alias("previous"), counts_from.alias("day"))
    ends = ends.withColumn("period", F.explode(F.sequence(_period(F.col("day")), _period(F.date_add("day", within_days)))))
    starts = stays.withColumn("day", F.col("admit_date")).withColumn("period", _period(F.col("day")))
    so_far = Window.partitionBy("member_id", "period").orderBy("day").rangeBetween(Window.unboundedPreceding, 0)
    rows = starts.unionByName(ends, allowMissingColumns=True).withColumn("day", F.unix_date("day"))
    found = rows.withColumn("before", F.max("previous").over(so_far)).filter("admit_date is not null")
    gap = F.datediff("admit_date", "before.discharge_date")
    return found.filter(gap.between(0, within_days)).select(
        "member_id", "provider_id", "admit_date", "discharge_date", "allowed",
        F.col("before.provider_id").alias("previous_provider_id"),
        F.col("before.admit_date").alias("previous_admit_date"),
        F.col("before.discharge_date").alias("previous_discharge_date"),
        gap.alias("gap_days"),
        (F.col("provider_id") == F.col("before.provider_id")).alias("same_provider"),
    )


def overlapping_stays(stays: DataFrame) -> DataFrame:
    """Pairs of stays that put one member in two hospitals on the same night.

    The first stay of a pair was admitted earlier, or on the same day at the
    smaller provider id. A stay that begins on the day the other one ends
    shares no night with it.

    A stay lies in one or two cells of about its own length. It meets only the
    stays that begin in those, so the pairs compared stay in proportion to the
    pairs found, for short stays and for those that never end.
    """
    nightly = stays.filter("discharge_date > admit_date")
    stay = F.struct("provider_id", "admit_date", "discharge_date", "allowed")
    admitted, last_night = F.unix_date("admit_date"), F.unix_date("discharge_date") - 1
    fits = F.coalesce(*[F.when(F.datediff("discharge_date", "admit_date") <= n, F.lit(n)) for n in CELL_NIGHTS])
    cells = F.array_distinct(F.array(*[F.floor(day / F.col("length")) for day in (admitted, last_night)]))
    first = nightly.withColumn("length", fits).select("member_id", "length", F.explode(cells).alias("cell"), stay.alias("first"))
    begins = nightly.withColumn("length", F.explode(F.array(*[F.lit(n) for n in CELL_NIGHTS])))
    second = begins.select("member_id", "length", F.floor(admitted / F.col("length")).alias("cell"), stay.alias("second"))
    pairs = first.join(second, ["member_id", "length", "cell"]).filter(
        "first.provider_id <> second.provider_id and second.admit_date < first.discharge_date and "
        "(first.admit_date < second.admit_date or first.admit_date = second.admit_date and first.provider_id < second.provider_id)"
    )
    ends = F.least("first.discharge_date", "second.discharge_date")
    return pairs.select(
        "member_id",
        *[F.col(f"{side}.{c}").alias(f"{side}_{c}") for side in ("first", "second") for c in ("provider_id", "admit_date", "discharge_date", "allowed")],
        F.datediff(ends, "second.admit_date").alias("nights"),
    )
