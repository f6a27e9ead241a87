"""What providers are paid beside their peers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimfeatures.config import RunConfig
from claimfeatures.functions import expressions as X
from claimfeatures.operators import cleaning
from claimfeatures.operators.ranges import in_ranges, totals_before
from claimfeatures.sources.tables import checkpointed


def priced_cases(lines: DataFrame, cfg: RunConfig) -> DataFrame:
    """(provider_id, admit_key, drg, price): the greatest allowed amount of
    each admission and DRG. Lines without provider, admission day, amount or a
    known DRG are left out."""
    priced = lines.filter("provider_id is not null and admit_date is not null and claim_amount is not null")
    keyed = cleaning.with_admission_key(priced, cfg).withColumn("drg", X.normalize_drg(F.col("allowed_drg")))
    return keyed.filter("drg <> '000'").groupBy("provider_id", "admit_key", "drg").agg(F.max("claim_amount").alias("price"))


def _ranked(cases: DataFrame) -> DataFrame:
    """``cases`` with their ``rank`` by price in their DRG and ``others``, how
    many cases of other providers come before them there."""
    order = ["price", "provider_id", "admit_key"]
    placed = in_ranges(cases, "drg", *order)
    inside = lambda *group: F.row_number().over(Window.partitionBy("part", *group).orderBy(*order))
    return (
        placed.withColumn("rank", inside("drg"))
        .withColumn("own", inside("drg", "provider_id"))
        .join(totals_before(placed, {"earlier": F.lit(1)}, "drg"), ["drg", "part"])
        .join(totals_before(placed, {"own_earlier": F.lit(1)}, "drg", "provider_id"), ["drg", "provider_id", "part"])
        .withColumn("rank", F.col("rank") + F.col("earlier"))
        .withColumn("others", F.col("rank") - F.col("own") - F.col("own_earlier"))
        .select("drg", "provider_id", "price", "rank", "others")
    )


def peer_prices(cases: DataFrame) -> DataFrame:
    """(drg, provider_id, n, paid, peer_price): the cases of a provider in a
    DRG, their prices' sum, and the exact median price of all other providers'
    cases; null if there are none.

    Cases are ranked by price once. The k-th case of the others stands k places
    plus the provider's own cheaper cases into that order, so no provider's
    peers are ever gathered.
    """
    ranked = checkpointed(_ranked(cases))
    own = ranked.groupBy("drg", "provider_id").agg(F.count(F.lit(1)).alias("n"), F.sum("price").alias("paid"))
    peers = F.col("all") - F.col("n")
    # The two middle places among the peers, one and the same if their number is odd.
    places = own.join(own.groupBy("drg").agg(F.sum("n").alias("all")), "drg").select(
        "drg", "provider_id", "n", "paid", F.ceil(peers / 2).alias("low"), (F.floor(peers / 2) + 1).alias("high")
    )
    middle = ranked.join(places, ["drg", "provider_id"]).groupBy(*places.columns).agg(
        F.array(*[F.col(k) + F.count_if(F.col("others") < F.col(k)) for k in ("low", "high")]).alias("ranks")
    )
    asked = middle.select("drg", "provider_id", "n", "paid", F.explode("ranks").alias("rank"))
    return (
        asked.join(ranked.select("drg", "rank", "price"), ["drg", "rank"], "left")
        .groupBy("drg", "provider_id", "n", "paid")
        .agg(F.avg("price").alias("peer_price"))
    )


def provider_peer_prices(cases: DataFrame) -> DataFrame:
    """One row per provider: how its prices compare with what other providers
    are paid for the same DRGs. Cases without peers, or whose peers are paid
    nothing, count as cases but are not compared."""
    compared = F.col("peer_price") > 0
    n_compared = F.coalesce(F.sum(F.when(compared, F.col("n"))), F.lit(0))
    return peer_prices(cases).groupBy("provider_id").agg(
        F.sum("n").alias("n_cases"),
        n_compared.alias("n_compared"),
        F.try_divide(F.sum(F.when(compared, F.col("paid") / F.col("peer_price"))), n_compared).alias("price_index"),
        F.sum(F.when(compared, F.col("paid") - F.col("n") * F.col("peer_price"))).alias("above_peers"),
    )
