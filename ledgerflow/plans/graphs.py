"""Graph jobs over the coin-transfer graph: connected components, PageRank
and time-respecting multi-hop reachability.

Each is an iterative DataFrame algorithm: one distributed join-and-aggregate
per round, a small convergence count per round, and a reliable checkpoint
each round so lineage stays short and a lost executor replays one round.
Hub accounts meet Spark's map-side combine in every aggregation and AQE's
skew-join splitting in every join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.ledger import exact_amount
from ..operators.batching import ordered_positions
from .context import EXCHANGE, FEE_COLLECTOR, Ledger, ensure_checkpoint_dir


def connected_components(edges: DataFrame, nodes: DataFrame, max_rounds: int = 200) -> DataFrame:
    """Label every node with the smallest node id of its component.

    Rounds alternate min-label propagation over undirected edges with
    pointer jumping (a node adopts its label's label), which shortens long
    chains; the loop stops when no label changes.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = both.distinct().checkpoint()
    labels = nodes.select(F.col("node"), F.col("node").alias("label")).checkpoint()
    for r in range(1, max_rounds + 1):
        offers = both.join(labels.withColumnRenamed("node", "src"), "src").select(
            F.col("dst").alias("node"), "label")
        best = labels.unionByName(offers).groupBy("node").agg(F.min("label").alias("label"))
        best = best.checkpoint()  # the join with itself below can't be planned from the aggregate
        onward = best.select(F.col("node").alias("label"), F.col("label").alias("next"))
        jumped = best.join(onward, "label", "left").select("node", F.least("label", F.coalesce("next", "label")).alias("label"))
        jumped = jumped.checkpoint()
        changed = jumped.join(labels.withColumnRenamed("label", "old"), "node") \
            .where(F.col("label") != F.col("old")).limit(1).count()
        labels = jumped
        if changed == 0:
            return labels
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")


def transfer_graph_components(spark: SparkSession, root: str,
                              exclude: Sequence[str] = (FEE_COLLECTOR,)) -> DataFrame:
    """Accounts connected by coin transfers (ignoring direction), each with
    its component's smallest address and the component size."""
    ct = Ledger(spark, root).coin_transfer
    excluded = list(exclude)

    def ok(c: str) -> F.Column:
        return F.col(c).isNotNull() & ~F.col(c).isin(excluded)

    edges = ct.where(ok("sender") & ok("recipient")).select(
        F.col("sender").alias("src"), F.col("recipient").alias("dst")).distinct()
    nodes = ct.select(F.explode(F.array("sender", "recipient")).alias("node")) \
        .where(F.col("node").isNotNull() & ~F.col("node").isin(excluded)).distinct()
    labels = connected_components(edges, nodes)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(F.col("node").alias("address"),
                                              F.col("label").alias("component"), "size")


def pagerank(edges: DataFrame, nodes: DataFrame, damping: float = 0.85,
             tol: float = 1e-10, max_rounds: int = 1000) -> DataFrame:
    """Weighted PageRank with dangling mass spread evenly; ranks sum to 1.

    `edges` has (src, dst, w); `nodes` has (node).  Stops when the total
    absolute change of a round is below `tol`.  The rounds move every edge and
    node, so they run on numbers that stand for the nodes.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    numbers = nodes.select("node", F.monotonically_increasing_id().alias("id")).checkpoint()  # fixed from here on
    n = numbers.count()
    out = edges.groupBy("src").agg(F.sum("w").alias("out"))
    norm = edges.join(out, "src").where(F.col("out") > 0).select(
        "src", "dst", (F.col("w") / F.col("out")).alias("p"))
    for end in ("src", "dst"):
        norm = norm.join(numbers.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("id", end)
    norm = norm.select("src", "dst", "p").checkpoint()
    has_out = out.where(F.col("out") > 0).select(F.col("src").alias("node"), F.lit(True).alias("has_out"))
    base = numbers.join(has_out, "node", "left").select(F.col("id").alias("node"), F.coalesce("has_out", F.lit(False)).alias("has_out"))
    ranks = base.withColumn("rank", F.lit(1.0 / n)).checkpoint()
    dangling_sum = F.coalesce(F.sum(F.when(~F.col("has_out"), F.col("rank"))), F.lit(0.0))
    dangling = ranks.agg(dangling_sum).first()[0]
    for r in range(1, max_rounds + 1):
        flow = norm.join(ranks.select(F.col("node").alias("src"), "rank"), "src") \
            .groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("rank") * F.col("p")).alias("inflow"))
        new = ranks.join(flow, "node", "left").select(
            "node", "has_out", F.col("rank").alias("old"),
            (F.lit((1 - damping) / n) + F.lit(damping) * (F.coalesce("inflow", F.lit(0.0)) + F.lit(dangling / n)))
            .alias("rank"))
        new = new.checkpoint()
        # One pass over the round's ranks gives both the change and the
        # dangling mass the next round spreads.
        change, dangling = new.agg(F.sum(F.abs(F.col("rank") - F.col("old"))), dangling_sum).first()
        ranks = new.drop("old")
        if change < tol:
            return ranks.withColumnRenamed("node", "id").join(numbers, "id").select("node", "rank")
    raise RuntimeError(f"ranks did not settle in {max_rounds} rounds")


def fund_flow_rank(spark: SparkSession, root: str, denom: str = "nhash") -> DataFrame:
    """PageRank of accounts over the directed, amount-weighted transfer
    graph of one denom; position 1 is the highest rank, ties by address."""
    ct = Ledger(spark, root).coin_transfer.where(F.col("denom") == denom)
    ensure_checkpoint_dir(spark)
    # Stored, as nodes and edges are read several times and the transfers are nested in events.
    moved = ct.groupBy("sender", "recipient").agg(
        F.sum(F.coalesce(exact_amount("amount"), F.lit(0)).cast("double")).alias("w")).checkpoint()
    nodes = moved.select(F.explode(F.array("sender", "recipient")).alias("node")).where(
        F.col("node").isNotNull()).distinct()
    edges = moved.where("sender <> recipient").select(F.col("sender").alias("src"), F.col("recipient").alias("dst"), "w")
    ranks = pagerank(edges, nodes).select(F.col("node").alias("address"), "rank")
    # Equal ranks differ in their last digits by the order of summing.
    return ordered_positions(ranks, [F.round("rank", 12).desc(), F.col("address").asc()], "position")


def multi_hop_trace(spark: SparkSession, root: str, source: str = EXCHANGE, denom: str = "nhash",
                    max_hops: int = 4) -> DataFrame:
    """Accounts reachable from `source` by chains of transfers in `denom`
    with strictly increasing heights: fewest hops, and the smallest final
    height among chains of that length.

    Each round extends every frontier account's earliest arrival height by
    one transfer, keeping only the earliest arrival per account, which is
    all a later hop can use.
    """
    ensure_checkpoint_dir(spark)
    ct = Ledger(spark, root).coin_transfer.where(
        (F.col("denom") == denom) & F.col("sender").isNotNull() & F.col("recipient").isNotNull())
    moves = ct.select(F.col("sender").alias("address"), F.col("recipient").alias("to"), "block_height").checkpoint()
    frontier = moves.where(F.col("address") == source).groupBy(F.col("to").alias("address")).agg(
        F.min("block_height").alias("arrived"))
    found = frontier.select("address", F.lit(1).alias("hops"), F.col("arrived").alias("first_height"))
    for hop in range(2, max_hops + 1):
        frontier = frontier.checkpoint()
        nxt = moves.join(frontier, "address").where(F.col("block_height") > F.col("arrived")) \
            .groupBy(F.col("to").alias("address")).agg(F.min("block_height").alias("arrived"))
        new = nxt.join(found.select("address"), "address", "left_anti")
        found = found.unionByName(new.select("address", F.lit(hop).alias("hops"),
                                             F.col("arrived").alias("first_height"))).checkpoint()
        frontier = nxt
    return found.where(F.col("address") != source).select("address", F.col("hops").cast("int").alias("hops"),
                                                          "first_height")
