"""Flow-graph jobs: zones as nodes, trips between them as weighted edges.

Trips are first reduced to one weighted edge per year and zone pair with a
partially aggregated ``groupBy``; the graph of a year therefore has at most
(zone ids)^2 edges, whatever the number of trips. Ranking and community
detection then run on those edges only, as joins and aggregates whose rounds
are written to the shared folder.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneflow.operators.counts import pair_counts
from zoneflow.operators.dims import with_borough, zone_count, zone_names
from zoneflow.plans.common import load_trips
from zoneflow.session import materialize

DAMPING = 0.85
# Largest relative error of a rank.
RANK_ERROR = 1e-7
# Steps of the ranking between two written tables.
STEPS_PER_TABLE = 4
# Rounds of merging between two written tables of members.
MERGES_PER_TABLE = 8
# Node that stands for a jump to any zone; below every zone id.
JUMP = -2**63


def flow_edges(spark: SparkSession, root: str, trips: DataFrame | None = None) -> DataFrame:
    """``year, src, dst, w``: trips per year from zone ``src`` to zone ``dst`` (both known)."""
    trips = load_trips(spark, root, trips).where(F.col("pu_id").isNotNull() & F.col("do_id").isNotNull())
    return pair_counts(trips, ["year", F.col("pu_id").alias("src"), F.col("do_id").alias("dst")], "w")


def _transitions(edges: DataFrame, damping: float) -> DataFrame:
    """``year, src, dst, p``: the chance to go from ``src`` to ``dst`` in one step.

    A zone leads along its trips with the chance ``damping`` and else to
    :data:`JUMP`, a zone without outgoing trips always to :data:`JUMP`, and
    :data:`JUMP` to every zone alike. Every node also has an entry to itself.
    """
    ends = edges.select("year", F.inline(F.array(
        F.struct(F.col("src").alias("node"), F.col("w").alias("out")),
        F.struct(F.col("dst").alias("node"), F.lit(0).cast("long").alias("out")))))
    nodes = materialize(ends.groupBy("year", "node").agg(F.sum("out").alias("out")), "rank-nodes")
    counts = nodes.groupBy("year").agg(F.count(F.lit(1)).alias("n"))
    jump = F.lit(JUMP)
    along = (edges.join(nodes.withColumnRenamed("node", "src"), ["year", "src"])
             .select("year", "src", "dst", (damping * F.col("w") / F.col("out")).alias("p")))
    away = nodes.select("year", F.col("node").alias("src"), jump.alias("dst"),
                        F.when(F.col("out") > 0, F.lit(1 - damping)).otherwise(F.lit(1.0)).alias("p"))
    back = nodes.join(counts, "year").select("year", jump.alias("src"), F.col("node").alias("dst"),
                                             (1 / F.col("n")).alias("p"))
    every = away.select("year", F.explode(F.array("src", "dst")).alias("src")).distinct()
    stay = every.select("year", "src", F.col("src").alias("dst"), F.lit(0.0).alias("p"))
    return (along.unionByName(away).unionByName(back).unionByName(stay)
            .groupBy("year", "src", "dst").agg(F.sum("p").alias("p")))


def rank_zones(edges: DataFrame, damping: float = DAMPING, error: float = RANK_ERROR) -> DataFrame:
    """PageRank of every node of each year's graph ``year, src, dst, w``, weighted by ``w``.

    The ranks are where a walk over :func:`_transitions` settles; each step is
    one join and one aggregate. With ``change`` the summed difference a step
    makes in a year of n zones, no rank is off by more than
    ``2 * change / (1 - damping)``, and none is below ``(1 - damping) / n``,
    so the steps end once every year's ranks are within ``error`` of their
    value. An ``error`` too small for double precision raises
    ``ArithmeticError``. No edges give no rows.
    """
    moves = materialize(_transitions(edges, damping), "rank-transitions")
    from_jump = moves.where((F.col("src") == JUMP) & (F.col("dst") != JUMP))
    ranks = (from_jump.select("year", F.col("dst").alias("node"), F.col("p").alias("rank"))
             .unionByName(from_jump.select("year", F.lit(JUMP).alias("node"), F.lit(1 - damping).alias("rank"))
                          .distinct()))
    reached = math.inf
    while True:
        for _ in range(STEPS_PER_TABLE):
            ranks = (moves.join(ranks.select("year", F.col("node").alias("src"), "rank"), ["year", "src"])
                     .groupBy("year", F.col("dst").alias("node"))
                     .agg(F.sum(F.col("rank") * F.col("p")).alias("rank"),
                          F.max(F.when(F.col("src") == F.col("dst"), F.col("rank"))).alias("before")))
        ranks = materialize(ranks, "ranks")
        change = F.sum(F.abs(F.col("rank") - F.col("before"))) * F.count(F.lit(1))
        largest = ranks.groupBy("year").agg((2 * change / (1 - damping) ** 2).alias("off")).agg(F.max("off")).first()[0]
        if largest is None or largest <= error:
            break
        if largest >= reached:
            raise ArithmeticError(f"ranks settle at a relative error of {largest:.1e}, not {error:.1e}")
        reached = largest
    zones = ranks.where(F.col("node") != JUMP)
    totals = zones.groupBy("year").agg(F.sum("rank").alias("total"))
    return zones.join(totals, "year").select(F.col("year").cast("int").alias("year"),
                                             F.col("node").alias("location_id"),
                                             (F.col("rank") / F.col("total")).alias("rank"))


def zone_flow_pagerank(spark: SparkSession, root: str, trips: DataFrame | None = None) -> DataFrame:
    """PageRank of zones in each year's trip-flow graph, weighted by trip counts."""
    return rank_zones(materialize(flow_edges(spark, root, trips), "rank-edges"))


def _pairs_to_merge(links: DataFrame) -> DataFrame:
    """``year, old, new``: communities that pick each other, the larger id to join the smaller.

    ``links`` holds ``year, a, b, w, two_m`` in both directions, flows within
    a community as ``a = b``.
    """
    sizes = links.groupBy("year", "a").agg(F.sum("w").alias("size_a"))
    by_chance = F.col("size_a") * F.col("size_b")
    gain = F.col("w") * F.col("two_m") - by_chance
    better = (links.where("a <> b").join(sizes, ["year", "a"])
              .join(sizes.select("year", F.col("a").alias("b"), F.col("size_a").alias("size_b")), ["year", "b"])
              .where(gain > 0))
    pick = F.struct((gain / F.sqrt(by_chance)).alias("score"), (-F.least("a", "b")).alias("low"),
                    (-F.greatest("a", "b")).alias("high"))
    picks = better.groupBy("year", "a").agg(F.max(pick).alias("pick"))
    return (picks.groupBy("year", (-F.col("pick.high")).alias("old"), (-F.col("pick.low")).alias("new"))
            .agg(F.count(F.lit(1)).alias("votes")).where("votes = 2").drop("votes"))


def _renamed(table: DataFrame, column: str, merges: DataFrame) -> DataFrame:
    """``table`` with the communities in ``column`` replaced by those they joined."""
    return (table.join(merges.withColumnRenamed("old", column), ["year", column], "left")
            .withColumn(column, F.coalesce("new", column)).drop("new"))


def communities(edges: DataFrame) -> DataFrame:
    """Communities of nodes with strong mutual flows, per year of ``year, src, dst, w``.

    Flows count in both directions; flows within one node are left out. Every
    node starts as its own community. In each round a community picks, among
    those whose merger with it raises modularity, the one with the largest
    gain for the sizes of the two (ties: the smallest ids). Pairs that pick
    each other merge, and the graph shrinks to the merged communities. The best
    pair of all always merges, so the rounds go on exactly until no merger of
    two communities raises modularity.

    Returns ``year, location_id, community`` (its smallest member) and ``community_size``.
    """
    both = F.inline(F.array(F.struct(F.col("src").alias("a"), F.col("dst").alias("b")),
                            F.struct(F.col("dst").alias("a"), F.col("src").alias("b"))))
    flows = edges.where("src <> dst").select("year", "w", both)
    totals = flows.groupBy("year").agg(F.sum("w").cast("double").alias("two_m"))
    links = materialize(flows.groupBy("year", "a", "b").agg(F.sum("w").cast("double").alias("w"))
                        .join(totals, "year"), "community-links")
    ends = F.explode(F.array("src", "dst")).alias("location_id")
    members = materialize(edges.select("year", ends).distinct()
                          .withColumn("community", F.col("location_id")), "community-members")
    for turn in itertools.count(1):
        merges = materialize(_pairs_to_merge(links), "community-merges")
        if merges.isEmpty():
            break
        links = materialize(_renamed(_renamed(links, "a", merges), "b", merges)
                            .groupBy("year", "a", "b", "two_m").agg(F.sum("w").alias("w")), "community-links")
        members = _renamed(members, "community", merges)
        if turn % MERGES_PER_TABLE == 0:
            members = materialize(members, "community-members")
    sizes = members.groupBy("year", "community").agg(F.count(F.lit(1)).alias("community_size"))
    return members.join(sizes, ["year", "community"]).select("year", "location_id", "community", "community_size")


def zone_flow_communities(spark: SparkSession, root: str, trips: DataFrame | None = None) -> DataFrame:
    """Groups of zones with strong mutual trip flows, per year (see :func:`communities`)."""
    return communities(materialize(flow_edges(spark, root, trips), "community-flows"))


def split_quality(edges: DataFrame, members: DataFrame, name: str) -> DataFrame:
    """Per year: the number of ``communities``, ``inside_share`` of the trips, its ``expected_share`` and
    the modularity ``name`` of splitting the nodes by ``members`` (year, location_id, community)."""
    of = lambda end: members.select("year", F.col("location_id").alias(end), F.col("community").alias(f"{end}_community"))
    flows = (edges.join(of("src"), ["year", "src"]).join(of("dst"), ["year", "dst"])
             .groupBy("year", "src_community", "dst_community").agg(F.sum("w").alias("w")))
    ends = flows.select("year", F.inline(F.array(
        F.struct(F.col("src_community").alias("community"), "w", (F.col("src_community") == F.col("dst_community")).alias("inside")),
        F.struct(F.col("dst_community").alias("community"), "w", F.lit(False).alias("inside")))))
    sizes = ends.groupBy("year", "community").agg(F.sum("w").alias("w"), F.sum(F.when(F.col("inside"), F.col("w")).otherwise(0)).alias("inside"))
    both_ways = F.sum("w").cast("double")
    return sizes.groupBy("year").agg(
        F.count(F.lit(1)).cast("int").alias("communities"), (2 * F.sum("inside") / both_ways).alias("inside_share"),
        (F.sum(F.pow(F.col("w").cast("double"), F.lit(2))) / (both_ways * both_ways)).alias("expected_share"),
    ).withColumn(name, F.col("inside_share") - F.col("expected_share"))


def zone_flow_communities_modularity(spark: SparkSession, root: str, trips: DataFrame | None = None) -> DataFrame:
    """How much more trips stay inside the flow communities than chance would have it, per year.

    ``borough_modularity`` is the same measure for the split of the zones by borough; zones
    without one form a group.
    """
    edges = materialize(flow_edges(spark, root, trips), "community-flows")
    found = communities(edges).select("year", "location_id", "community")
    zones = edges.select("year", F.explode(F.array("src", "dst")).alias("location_id")).distinct()
    split = zones.join(found, ["year", "location_id"], "left").withColumn("community", F.coalesce("community", "location_id"))
    boroughs = with_borough(zones, zone_names(spark, root), "location_id", "borough", bound=zone_count(spark, root))
    # A null borough is a group of its own, apart from any that is an empty text.
    boroughs = boroughs.select("year", "location_id", F.coalesce(F.concat(F.lit("+"), "borough"), F.lit("")).alias("community"))
    totals = edges.groupBy("year").agg(F.sum("w").alias("trips"))
    by_borough = split_quality(edges, boroughs, "borough_modularity").select("year", "borough_modularity")
    return totals.join(split_quality(edges, split, "modularity"), "year").join(by_borough, "year")
