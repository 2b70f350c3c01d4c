"""Connected components of a table of links, by joins and aggregations alone."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.sources.tables import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Give each ``node`` of the undirected links (a, b) its ``component``, the smallest node it can reach.

    Each round moves links towards the smallest neighbour, first from the larger
    side, then from the smaller one, until every component is a star around its
    smallest node. The number of rounds grows with the logarithm of the size of
    a component. No neighbour list is ever gathered, and each round's links are
    written to the shared folder.
    """
    ensure_checkpoint_dir(links.sparkSession)
    a, b = F.col("a"), F.col("b")

    def settled(frame: DataFrame) -> tuple[DataFrame, tuple]:
        frame = frame.filter(a != b).distinct().checkpoint()
        return frame, tuple(frame.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b") % 1_000_003)).first())

    stars, seen = settled(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")))
    while True:
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.filter(b > a).join(nearest, "a").select(b.alias("a"), F.col("low").alias("b")).filter(a != b).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.explode(F.array(
            F.struct(F.greatest(b, "low").alias("a"), F.col("low").alias("b")),
            F.struct(a.alias("a"), F.col("low").alias("b")))).alias("link")).select("link.*")
        stars, now = settled(small)
        if now == seen:
            break
        seen = now
    return stars.select(a.alias("node"), b.alias("component")).union(stars.select(b, b)).distinct()


def components_of_buckets(members: DataFrame, links: Callable[[DataFrame], DataFrame], distance: Column | None = None,
                          farthest: int = 0, rest: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """The connected components of all links between any two members of one bucket.

    ``members`` has a bucket, a node and what ``distance`` compares, a cheap estimate on
    the columns of ``x`` and ``y``; pairs beyond ``farthest`` are no links. ``links``, the costly
    test, keeps the linked ones of the pairs (a, b), and sees as few of them as it can:

    1. Each member is compared with the busiest one of its bucket, the one that shares
       its buckets with most others. Copies of one original resemble it more than each other,
       and it is the busiest, so this connects most of a large group.
    2. All pairs follow whose components no link connects yet, so no link within ``farthest`` is missed.

    ``rest`` may do the second step in a cheaper way: it gets the members left, each with its ``component``
    and the ``centre`` of its bucket, and returns the links (a, b) between different components.
    """
    apart = F.lit(0) if distance is None else distance

    def pairs(x: DataFrame, y: DataFrame, wanted: Column) -> DataFrame:
        return x.alias("x").join(y.alias("y"), (F.col("x.bucket") == F.col("y.bucket")) & wanted & (apart <= farthest)).select(
            F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct().checkpoint()

    sizes = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("size"))
    busy = members.select("bucket", "node").join(sizes, "bucket").groupBy("node").agg(F.sum("size").alias("met"))
    centres = members.join(busy, "node").groupBy("bucket").agg(
        F.max_by(F.struct(*members.columns), F.struct("met", "node")).alias("centre")).select("centre.*").checkpoint()
    groups = connected_components(links(pairs(members, centres, F.col("x.node") != F.col("y.node"))))
    grouped = members.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    # Two members alone have been compared: one of them is the centre.
    mixed = (grouped.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count(F.lit(1)).alias("size"))
             .filter("low < high and size > 2").select("bucket"))
    unsettled = (grouped.join(mixed, "bucket", "left_semi")
                 .join(centres.select("bucket", F.col("node").alias("centre")), "bucket").checkpoint())
    more = rest(unsettled) if rest else links(pairs(
        unsettled, unsettled, (F.col("x.node") < F.col("y.node")) & (F.col("x.component") != F.col("y.component"))))
    return connected_components(more.union(groups.select("node", "component")))
