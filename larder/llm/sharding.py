"""Balanced label propagation: linked documents move to the same shard while shards stay even.

Every document starts in a random shard. In each round, each group of linked
documents counts in which shards its members are, and all members ask to move
to the most frequent one that is not crowded. Quotas bound how many may enter a shard in a round.
At the end, what a shard holds beyond its exact size leaves it for the free
places of others, documents without links first, as they cut nothing.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators.ranking import positions
from larder.sources.tables import ensure_checkpoint_dir, load

SHARDS = 40
ROUNDS = 8
SLACK = 1.05  # how far a shard may outgrow its even size between rounds


def propagate(members: DataFrame, shards: int = SHARDS, rounds: int = ROUNDS) -> DataFrame:
    """Assign a ``shard`` to each row (id, link): rows with the same link are linked, null links none.

    Groups that would fill more than a quarter of a shard are cut into that
    size at random, so that a huge group spreads over many shards by whole parts.
    Returns id, link and shard; sizes are near even, not exact.
    """
    ensure_checkpoint_dir(members.sparkSession)
    even = max(1.0, members.count() / shards)
    sizes = members.filter("link is not null").groupBy("link").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    part = F.pmod(F.xxhash64("id", F.lit(1)), F.ceil(F.col("size") / F.greatest(F.lit(1.0), F.lit(even / 4))).cast("long"))
    dealt = members.join(sizes, "link", "left").select(
        "id", F.when(F.col("size").isNotNull(), F.xxhash64("link", part)).alias("link"),
        F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard")).checkpoint()
    alone, now = dealt.filter("link is null"), dealt.filter("link is not null")  # only linked rows ever move here
    settled = _sizes(alone)
    for round_ in range(rounds):
        held = settled + _sizes(now)
        crowded = F.col("shard").isin([shard for shard, n in held.items() if n > SLACK * even])
        votes = now.groupBy("link", "shard").agg(F.count(F.lit(1)).alias("votes"))
        wish = votes.groupBy("link").agg(
            F.max(F.struct(~crowded, "votes", F.xxhash64("link", "shard").alias("tie"), "shard")).alias("best"),
            F.sum("votes").alias("size")).select("link", F.col("best.shard").alias("to"),
                                                 (F.col("size") - F.col("best.votes")).alias("entering"))
        asked = {row["to"]: row["n"] for row in wish.groupBy("to").agg(F.sum("entering").alias("n")).collect()}
        if not sum(asked.values()):
            break
        leaving = sum(asked.values()) / shards
        quota = F.create_map(*[F.lit(x) for shard in range(shards) for x in (shard, min(1.0, max(
            0.0, (SLACK * even - held.get(shard, 0) + leaving) / max(1, asked.get(shard, 0)))))])
        draw = F.pmod(F.xxhash64("link", F.lit(round_)), F.lit(1_000_000)) / 1_000_000
        moves = wish.filter(draw < F.element_at(quota, F.col("to"))).select("link", "to")
        now = now.join(moves, "link", "left").select("id", "link", F.coalesce("to", "shard").alias("shard")).checkpoint()
    return now.unionByName(alone)


def _sizes(assigned: DataFrame) -> Counter[int]:
    """The number of rows of each shard."""
    return Counter({row["shard"]: row["count"] for row in assigned.groupBy("shard").count().collect()})


def even_out(assigned: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Make the shards' row counts differ by one at most, and number the rows of each shard.

    Returns id, shard and slot, which counts from 0 without gaps. Of a shard
    that is too large, the rows without a link leave first.
    """
    placed = positions(assigned, [F.col("link").isNull(), F.col("link"), F.col("id")], ["shard"], "place").checkpoint()
    held = _sizes(placed)
    total = sum(held.values())
    largest_first = sorted(range(shards), key=lambda s: (-held.get(s, 0), s))
    size = {s: total // shards + (rank < total % shards) for rank, s in enumerate(largest_first)}
    leavers, free, before, gaps = 0, 0, [], []
    for shard in range(shards):
        before.append(leavers)
        leavers += max(0, held.get(shard, 0) - size[shard])
        if (room := size[shard] - held.get(shard, 0)) > 0:
            gaps.append((free, free + room, shard, held.get(shard, 0)))
            free += room
    quota = F.create_map(*[F.lit(x) for s in range(shards) for x in (s, size[s])])
    offset = F.create_map(*[F.lit(x) for s in range(shards) for x in (s, before[s])])
    slot = F.col("place") - 1
    number = F.when(slot >= quota[F.col("shard")], slot - quota[F.col("shard")] + offset[F.col("shard")])
    target = F.struct("shard", slot.cast("long").alias("slot"))
    for low, high, shard, taken in gaps:
        here = (F.col("number") >= low) & (F.col("number") < high)
        target = F.when(here, F.struct(F.lit(shard).alias("shard"), (F.col("number") - low + taken).cast("long").alias("slot"))).otherwise(target)
    return placed.withColumn("number", number).select("id", target.alias("to")).select("id", "to.*")


def shard_documents(spark: SparkSession, tables_dir: str, shards: int = SHARDS) -> DataFrame:
    """Deal all of ``documents`` into ``shards`` shards whose row counts differ by one at most.

    Documents with equal texts are linked. Returns doc_id, size (UTF-8 bytes of
    the text plus 16), text_crc32, law, shard, slot and grown_shard (null: the
    shards do not grow one by one). A null text counts as empty.
    """
    ensure_checkpoint_dir(spark)
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = load(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("link"), F.monotonically_increasing_id().alias("id")).checkpoint()
    placed = even_out(propagate(rows.select("id", "link"), shards), shards)
    return rows.join(placed, "id").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
