"""Graph analytics over account networks: PageRank of the mention graph and
connected components of the reply graph.

Both are iterative DataFrame jobs.  Each round is a join of the edge list
with the current node values followed by an aggregation; every few rounds
the node table is checkpointed to the shared checkpoint folder, which cuts
the lineage (plans stay small) and means a lost executor costs at most the
rounds since the last checkpoint.  Adaptive
execution picks the join by measured size and splits hot partitions, such as a
bot with a very large number of edges.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buzzscope.session import saved, work_dir

CHECKPOINT_EVERY = 10


def pagerank(
    edges: DataFrame,
    nodes: DataFrame | None = None,
    damping: float = 0.85,
    tol: float = 2e-5,
) -> DataFrame:
    """Stationary PageRank of a weighted directed graph.

    ``edges`` has (src, dst, w); nodes are every src and dst plus the
    ``node`` column of ``nodes`` when given.  Rank flows along out-edges in
    proportion to weight; the rank of nodes without out-edges is spread
    evenly over all nodes.  Returns (node, rank), ranks summing to 1.

    With a uniform teleport, the ranks are proportional to the solution of
    x = (1 - damping)/N + damping * P x, where P leaves the rank of nodes
    without out-edges behind.  That iteration needs no global sum per round
    (each round is one join and one aggregation, referencing the previous
    round once); the ranks are x divided by its sum, taken once at the end.
    Every few rounds the ranks are checkpointed (each round's plan then
    refers to the one before it once) and compared with the previous
    checkpoint; it stops when the largest relative change per round is below
    ``tol``, leaving a relative error below tol * damping / (1 - damping)."""
    spark = edges.sparkSession
    work_dir(spark)
    edges = edges.groupBy("src", "dst").agg(F.sum("w").alias("w"))
    out_weight = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    links = edges.join(out_weight, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p"))
    links = links.checkpoint()
    all_nodes = edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node")))
    if nodes is not None:
        all_nodes = all_nodes.union(nodes.select("node"))
    node_table = all_nodes.distinct().checkpoint()
    n = node_table.count()
    if n == 0:
        return spark.createDataFrame([], "node string, rank double")
    base = F.lit((1 - damping) / n)
    ranks = node_table.select("node", base.alias("x")).checkpoint()
    settled = ranks
    for i in itertools.count(1):
        contrib = (
            links.join(ranks.select(F.col("node").alias("src"), "x"), "src")
            .groupBy("dst")
            .agg(F.sum(F.col("x") * F.col("p")).alias("c"))
        )
        ranks = node_table.join(contrib.withColumnRenamed("dst", "node"), "node", "left").select(
            "node", (base + F.lit(damping) * F.coalesce("c", F.lit(0.0))).alias("x")
        )
        if i % CHECKPOINT_EVERY == 0:
            ranks = ranks.checkpoint()
            compared = ranks.join(settled.withColumnRenamed("x", "previous"), "node")
            change = compared.agg(F.max(F.abs(F.col("x") - F.col("previous")) / F.col("x"))).first()[0]
            settled = ranks
            if change is not None and change < tol * CHECKPOINT_EVERY:
                break
    total = ranks.agg(F.sum("x")).first()[0]
    return ranks.select("node", (F.col("x") / F.lit(total)).alias("rank"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Connected components of an undirected graph given as (a, b) pairs.

    Returns (node, component, size); a component is named by its least node.
    Every node of an edge is returned, also one linked only with itself;
    pairs with a null end are left out.

    Two steps alternate until the edges form stars around the least nodes:
    first every node hands its larger neighbours to its least neighbour, then
    its smaller ones.  The number of steps grows with the logarithm of the
    longest chain.  Each step is an aggregation with map-side combine and a
    join with one row per node on one side, so a node with very many edges is
    split by adaptive execution instead of being gathered in one task."""
    pairs = edges.select("a", "b").where(F.col("a").isNotNull() & F.col("b").isNotNull())
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    high, low = F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    links = saved(pairs.where(F.col("a") != F.col("b")).select(high, low).distinct(), "components")
    state = _fingerprint(links)
    while True:
        links = saved(_hand_down_smaller(_hand_down_larger(links)), "components")
        before, state = state, _fingerprint(links)
        if before == state:
            break
    labels = nodes.join(links.select(F.col("high").alias("node"), "low"), "node", "left").select(
        "node", F.coalesce("low", "node").alias("component")
    )
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select("node", "component", "size")


def _hand_down_larger(links: DataFrame) -> DataFrame:
    """Link the larger neighbours of every node to its least neighbour (or to
    the node itself where it is the least)."""
    both = links.select(F.col("high").alias("node"), F.col("low").alias("other")).union(
        links.select(F.col("low").alias("node"), F.col("high").alias("other"))
    )
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    return (
        links.select(F.col("low").alias("node"), "high")
        .join(least, "node")
        .select("high", F.least("node", "least").alias("low"))
        .distinct()
    )


def _hand_down_smaller(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the least of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(least, "high").where(F.col("low") != F.col("least"))
    return (
        moved.select(F.col("low").alias("high"), F.col("least").alias("low"))
        .union(least.select("high", F.col("least").alias("low")))
        .distinct()
    )


def _fingerprint(links: DataFrame) -> tuple:
    """Count and content sum of the edges; equal sums mean equal edges."""
    row = links.agg(
        F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)")), F.bit_xor(F.xxhash64("low", "high"))
    ).first()
    return tuple(row)
