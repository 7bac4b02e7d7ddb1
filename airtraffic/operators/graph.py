"""The airport route network: connected groups, PageRank and hop distance.

The expensive part is deriving the graph from the flights rows: one aggregation
to distinct directed edges. The graph itself has one node per airport, so it stays
small however many flights are stored; the iterative algorithms below still run
as DataFrame joins and aggregations, never on the driver. Each iteration cuts the
lineage with a reliable ``checkpoint()`` into the cluster's checkpoint folder, so
a lost executor costs at most one iteration.
"""

from __future__ import annotations

from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import checkpoint_root

ORIGIN = "airport_origin_code_iata"
DEST = "airport_destination_code_iata"


def _known(c: str):
    return F.col(c).isNotNull() & (F.col(c) != "")


def route_nodes(flights: DataFrame) -> DataFrame:
    """Every airport code seen as origin or destination (NULL and '' left out)."""
    codes = flights.select(F.explode(F.array(ORIGIN, DEST)).alias("airport_iata"))
    return codes.where(_known("airport_iata")).distinct()


def route_edges(flights: DataFrame) -> DataFrame:
    """Distinct directed edges (src, dst) from rows with two different known codes."""
    return (
        flights.where(_known(ORIGIN) & _known(DEST) & (F.col(ORIGIN) != F.col(DEST)))
        .select(F.col(ORIGIN).alias("src"), F.col(DEST).alias("dst"))
        .distinct()
    )


@contextmanager
def fixed_plans(spark):
    """Pause adaptive execution inside an iterative loop, restoring the setting after.

    Each round is a few small stages of fixed shape; re-planning the remaining
    rounds after every stage would cost more than it saves.
    """
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        yield
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)


def _cut(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Undirected connected groups: each node gets the smallest code of its group.

    Min-label propagation, each round followed by a pointer jump (a node takes its
    label's label), which shortens long chains geometrically.
    """
    und = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    und = _cut(und.distinct())
    labels = _cut(nodes.select(F.col("airport_iata").alias("node"), F.col("airport_iata").alias("label")))
    with fixed_plans(nodes.sparkSession):
        labels = _propagate(und, labels)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("airport_iata"), F.col("label").alias("component"), "component_size"
    )


def _propagate(und: DataFrame, labels: DataFrame) -> DataFrame:
    done = False
    while not done:
        from_nbrs = und.join(labels, und.src == labels.node).select(F.col("dst").alias("node"), "label")
        prop = labels.unionByName(from_nbrs).groupBy("node").agg(F.min("label").alias("label"))
        parent = prop.select(F.col("node").alias("p_node"), F.col("label").alias("p_label"))
        hop = prop.join(parent, prop.label == parent.p_node, "left")
        jumped = hop.select("node", F.least("label", F.coalesce("p_label", "label")).alias("label"))
        new = _cut(jumped)
        changed = new.join(labels.withColumnRenamed("label", "old"), "node").where(F.col("label") != F.col("old"))
        done = changed.isEmpty()
        labels = new
    return labels


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-13,
    check_every: int = 5,
    partitions: int | None = None,
) -> DataFrame:
    """PageRank of the directed graph with dangling nodes spread over all nodes.

    r(v) = (1-d)/N + d * (sum of r(u)/out(u) over edges u->v + sum of r(u)/N over
    dangling u); ranks are positive and sum to 1. Teleport and dangling mass add
    the same amount to every node, so r is proportional to the solution x of the
    plain recurrence x = (1-d)/N + d * A x. That recurrence is iterated (each step
    reads the previous vector once, so plans grow linearly), and x is scaled to
    sum 1 at the end.

    The weighted edges and the node list are stored once by ``checkpoint()``;
    an iteration is a join of the vector with the edges, one shuffle grouping
    contributions by destination, and a join back onto the node list. The lineage
    is cut and convergence (L1 change below ``tol``) checked every
    ``check_every`` iterations, with adaptive execution paused (:func:`fixed_plans`).
    """
    spark = nodes.sparkSession
    n = nodes.count()
    if n == 0:
        return nodes.select("airport_iata", F.lit(None).cast("double").alias("rank")).limit(0)
    p = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    outdeg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("out"))
    wedges = _cut(
        edges.join(outdeg, "src").select("src", "dst", (F.lit(1.0) / F.col("out")).alias("w")).repartition(p, "src")
    )
    base = _cut(nodes.select(F.col("airport_iata").alias("node")).repartition(p, "node"))
    x = base.select("node", F.lit(1.0 / n).alias("x"))
    teleport = F.lit((1.0 - damping) / n)
    with fixed_plans(spark):
        delta = None
        while delta is None or delta >= tol:
            last = delta
            prev = x
            for _ in range(check_every):
                contrib = (
                    x.select(F.col("node").alias("src"), "x")
                    .join(wedges, "src")
                    .groupBy("dst")
                    .agg(F.sum(F.col("x") * F.col("w")).alias("c"))
                    .select(F.col("dst").alias("node"), "c")
                )
                x = base.join(contrib, "node", "left").select(
                    "node", (teleport + F.lit(damping) * F.coalesce("c", F.lit(0.0))).alias("x")
                )
            x = _cut(x)
            delta = x.join(prev.select("node", F.col("x").alias("old")), "node").agg(
                F.sum(F.abs(F.col("x") - F.col("old")))
            ).first()[0]
            if last is not None and last <= delta and delta >= tol:
                raise ArithmeticError(f"ranks stopped converging at a change of {delta}")
    total = x.agg(F.sum("x")).first()[0]
    return x.select(F.col("node").alias("airport_iata"), (F.col("x") / F.lit(total)).alias("rank"))


def busiest_origin(flights: DataFrame) -> DataFrame:
    """One row: the origin code with the most rows, ties to the smallest code."""
    counts = flights.where(_known(ORIGIN)).groupBy(ORIGIN).count()
    return counts.orderBy(F.desc("count"), F.asc(ORIGIN)).limit(1).select(F.col(ORIGIN).alias("node"))


def hop_distance(source: DataFrame, edges: DataFrame) -> DataFrame:
    """Fewest directed edges from the source to every reachable node (source = 0).

    Breadth-first: each round joins the frontier with the edges and keeps nodes
    not reached before.
    """
    reached = _cut(source.select("node", F.lit(0).alias("hops")))
    frontier = reached.select("node")
    with fixed_plans(edges.sparkSession):
        for i in count(1):
            nxt = (
                edges.join(frontier.withColumnRenamed("node", "src"), "src")
                .select(F.col("dst").alias("node"))
                .distinct()
                .join(reached, "node", "left_anti")
            )
            nxt = _cut(nxt)
            if nxt.isEmpty():
                break
            reached = _cut(reached.unionByName(nxt.select("node", F.lit(i).alias("hops"))))
            frontier = nxt
    return reached.select(F.col("node").alias("airport_iata"), F.col("hops").cast("int"))
