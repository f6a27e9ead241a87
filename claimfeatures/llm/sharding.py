"""Shards of equal row counts that keep linked documents together.

Balanced label propagation: every document starts in an even round-robin
shard. In each round the documents behind one link vote for the shard that
already holds most of them, and the others ask to move there. Requests are
granted up to quotas that leave every shard's row count as it was: two shards
swap documents, and documents without links make room for the rest.

Only a matrix of counts between shards (at most shards squared numbers) comes
to the driver; documents stay in Spark joins.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimfeatures.llm.numbering import numbered
from claimfeatures.sources.tables import checkpointed

SHARDS = 40
MAX_ROUNDS = 6


def text_measures(documents: DataFrame) -> DataFrame:
    """doc_id, size, text_crc32 and the link that equal texts share. A null
    text has no bytes and no link."""
    text = F.col("text").cast("binary")
    return documents.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.coalesce(F.crc32(text), F.lit(0)).cast("long").alias("text_crc32"),
        F.md5(text).alias("link"),
    )


def balanced_shards(nodes: DataFrame, shards: int = SHARDS, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """``nodes`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (its place there).

    nodes: one row per document, with ``doc_id`` and a nullable ``link``; rows
        with equal links are neighbours. Other columns are kept.
    Shard sizes differ by at most one row. Only a set of neighbours
    larger than a shard is cut, into pieces of about half a shard, which find
    room more easily. Repeated rows are rows of
    their own; an empty table gives an empty result.
    """
    placed = checkpointed(_first_shards(nodes, shards))
    for _ in range(max_rounds):
        asked = _requests(placed).persist()
        flows = {(r["shard"], r["target"]): r["count"] for r in asked.groupBy("shard", "target").count().collect()}
        granted, refills = quotas(flows, shards)
        if granted:
            placed = checkpointed(_moved(asked, granted, refills))
        asked.unpersist()
        if not granted:
            break
    return numbered(placed, ["shard"], F.col("_node"), ["_node"], "slot").drop("_node", "_link")


def _first_shards(nodes: DataFrame, shards: int) -> DataFrame:
    """Numbers all rows and deals them out in turn."""
    rows = checkpointed(nodes.withColumn("_node", F.monotonically_increasing_id()))
    dealt = numbered(rows.withColumn("_all", F.lit(0)), ["_all"], F.col("_node"), ["_node"], "_number").drop("_all")
    most = max(1, rows.count() // shards)
    sizes = rows.filter("link is not null").groupBy("link").agg(F.count(F.lit(1)).alias("_size")).filter("_size > 1")
    # Documents that share a link with nobody have no link to keep.
    pieces = F.when(F.col("_size") > most, F.pmod(F.xxhash64("_node"), F.ceil(2 * F.col("_size") / most))).otherwise(0)
    return dealt.join(sizes, "link", "left").select(
        *nodes.columns,
        "_node",
        F.when(F.col("_size").isNotNull(), F.xxhash64("link", pieces)).alias("_link"),
        F.pmod("_number", F.lit(shards)).cast("int").alias("shard"),
    )


def _requests(placed: DataFrame) -> DataFrame:
    """``placed`` with ``target``: the shard a document asks for, its own shard
    if it is content there, or -1 if it has no neighbours and may go anywhere."""
    held = placed.filter("_link is not null").groupBy("_link", "shard").agg(F.count(F.lit(1)).alias("_n"))
    # Ties go to a shard that depends on the link, so they spread evenly.
    vote = F.max(F.struct("_n", F.xxhash64("_link", "shard").alias("tie"), "shard"))["shard"]
    votes = held.groupBy(F.col("_link").alias("_by")).agg(vote.alias("_vote"))
    # Unlinked documents meet no vote; a key of their own spreads them over the tasks.
    spread = placed.withColumn("_by", F.coalesce("_link", F.xxhash64("_node", F.lit("unlinked"))))
    target = F.when(F.col("_link").isNotNull(), F.col("_vote")).otherwise(F.lit(-1))
    return spread.join(votes, "_by", "left").withColumn("target", target).drop("_by", "_vote")


def quotas(flows: dict[tuple[int, int], int], shards: int) -> tuple[dict, list]:
    """How many of the requests between each two shards are granted, and which
    unlinked documents make room.

    Returns ``{(from, to): rows}`` and ``[(from, first, end, to)]``: unlinked
    documents numbered first to end - 1 of a shard go to another. Every shard
    keeps its row count.
    """
    free = {s: flows.get((s, -1), 0) for s in range(shards)}
    wanted = {k: n for k, n in flows.items() if k[1] not in (-1, k[0])}
    granted: dict[tuple[int, int], int] = {}
    balance: dict[int, int] = defaultdict(int)
    for (a, b), n in sorted(wanted.items()):
        swaps = min(n, wanted.get((b, a), 0))
        room = min(n - swaps, free[b])
        free[b] -= room
        if swaps + room:
            granted[a, b] = swaps + room
            balance[b] += swaps + room
            balance[a] -= swaps + room
    refills = []
    short = [[s, -n] for s, n in sorted(balance.items()) if n < 0]
    for s, n in sorted(balance.items()):
        first = 0
        while n > 0:
            step = min(n, short[-1][1])
            refills.append((s, first, first + step, short[-1][0]))
            first, n, short[-1][1] = first + step, n - step, short[-1][1] - step
            if not short[-1][1]:
                short.pop()
    return granted, refills


def _moved(asked: DataFrame, granted: dict, refills: list) -> DataFrame:
    """Applies the granted moves. Neighbours are numbered together, so a quota
    that grants only some requests moves whole sets first."""
    spark = asked.sparkSession
    moves = [(a, b, 0, n, b) for (a, b), n in granted.items()] + [(a, -1, i, j, b) for a, i, j, b in refills]
    rules = spark.createDataFrame(moves, "shard int, target int, _first long, _end long, _to int")
    key = F.coalesce("_link", "_node")
    ranked = numbered(asked.withColumn("_key", key), ["shard", "target"], F.col("_key"), ["_key", "_node"], "_rank")
    fits = (
        (ranked["shard"] == rules["shard"])
        & (ranked["target"] == rules["target"])
        & (ranked["_rank"] >= rules["_first"])
        & (ranked["_rank"] < rules["_end"])
    )
    # At most a few rules for each two shards: small by construction.
    kept = [ranked[c] for c in asked.columns if c not in ("shard", "target")]
    return ranked.join(F.broadcast(rules), fits, "left").select(*kept, F.coalesce("_to", ranked["shard"]).alias("shard"))


def shard_documents(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Balanced shards of a table of documents, equal texts linked."""
    placed = balanced_shards(text_measures(documents), shards)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
