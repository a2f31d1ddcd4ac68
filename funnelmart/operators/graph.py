"""Iterative graph operators. Each iteration ends in a written table, so lineage stays short."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from funnelmart.operators.joins import join_skewed
from funnelmart.runtime import IterationCheckpointer, cached, materialize


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node around it."""
    smallest = links.groupBy(F.col("high").alias("low")).agg(
        F.min("low").alias("smallest")
    )
    return join_skewed(links, smallest, ["low"], "left").select(
        "high", F.coalesce("smallest", "low").alias("low")
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy("high").agg(F.min("low").alias("smallest"))
    moved = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    return join_skewed(links, smallest, ["high"]).select(
        moved.alias("high"), F.col("smallest").alias("low")
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Whether every node that links to a smaller one has no other link."""
    ends = links.unpivot([], ["high", "low"], "end", "node")
    nodes = ends.groupBy("node").agg(
        F.count("*").alias("degree"), F.bool_or(F.col("end") == "high").alias("is_leaf")
    )
    return nodes.filter(F.col("is_leaf") & (F.col("degree") > 1)).isEmpty()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Give each ``node`` its ``component``, the smallest node that ``(source, target)`` edges lead to.

    Alternating large and small stars (Kiveris et al., 2014) take a logarithmic number of
    iterations even on long chains, and never add edges.
    """
    state = IterationCheckpointer("components")
    directed = edges.select(
        F.greatest("source", "target").alias("high"),
        F.least("source", "target").alias("low"),
    )
    links = state.save(directed.filter(F.col("high") != F.col("low")).distinct())
    while not _is_star_forest(links):
        links = state.save(_small_star(_large_star(links).distinct()).distinct())
    centres = links.select(F.col("high").alias("node"), "low")
    return (
        nodes.join(centres, "node", "left")
        .withColumn("component", F.coalesce("low", "node"))
        .drop("low")
    )


def _build_salted_edges(edges: DataFrame, damping: float, lane_size: int) -> DataFrame:
    """Edges with the ``share`` of a score that they carry. A hub's edges are spread over several lanes."""
    lanes = F.ceil(F.count("*") / lane_size).alias("lanes")
    senders = edges.groupBy("source").agg(F.sum("weight").alias("total"), lanes)
    hubs = senders.filter(F.col("lanes") > 1).select(
        F.col("source").alias("target"), F.col("lanes").alias("hub_lanes")
    )
    return join_skewed(
        join_skewed(edges, senders, ["source"]), hubs, ["target"], "left"
    ).select(
        "source",
        F.pmod(F.xxhash64("target"), "lanes").alias("lane"),
        "target",
        F.coalesce("hub_lanes", F.lit(1)).alias("target_lanes"),
        (damping * F.col("weight") / F.col("total")).alias("share"),
    )


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    lane_size: int = 50_000,
) -> DataFrame:
    """The ``score`` of each ``node`` over ``(source, target, weight)`` edges; scores sum to 1.

    A node without outgoing edges passes its score to all nodes alike. So a score is what flows in
    along edges plus a base that is the same for all and follows from the sum being 1. Flows are
    counted in multiples of the base, which lets every iteration run the same compiled code. The
    edges are partitioned once, and each iteration moves the flows to them.
    """
    if not 0 <= damping < 1:
        raise ValueError("the damping must be at least 0 and below 1")
    n_nodes = nodes.count()
    edges = materialize(edges, "edges")
    base = 1 / max(n_nodes, 1)
    if iterations < 1 or edges.isEmpty():
        return nodes.select("node", F.lit(base).alias("score"))

    state = IterationCheckpointer("pagerank")
    lane = ["source", "lane"]
    inflow = F.coalesce("inflow", F.lit(0.0))
    received = F.sum(F.col("share") * (inflow + 1)).alias("inflow")
    every_lane = F.explode(F.sequence(F.lit(0), F.col("target_lanes") - 1)).alias(
        "lane"
    )
    with cached(
        _build_salted_edges(edges, damping, lane_size)
        .repartition(*lane)
        .sortWithinPartitions(*lane)
    ) as links:
        sending = links.withColumn("inflow", F.lit(0.0))
        for _ in range(iterations):
            flowed = Observation()
            by_target = sending.groupBy("target", "target_lanes").agg(received)
            flows = by_target.observe(flowed, F.sum("inflow").alias("all"))
            saved = state.save(
                flows.select(F.col("target").alias("source"), every_lane, "inflow")
            )
            old_base, base = base, (1 - base * flowed.get["all"]) / n_nodes
            inflows = saved.withColumn("inflow", F.col("inflow") * (old_base / base))
            sending = links.join(inflows, lane, "left")
    scored = nodes.join(
        inflows.filter(F.col("lane") == 0).withColumnRenamed("source", "node"),
        "node",
        "left",
    )
    return scored.select("node", ((inflow + 1) * base).alias("score"))


def ancestry(parents: DataFrame) -> DataFrame:
    """Follow each unique ``node``'s ``parent`` upward and add its ``lineage`` and ``status``.

    The lineage lists the node and the nodes above it, nearest first, each once. The status is
    ``rooted``, ``orphan`` if a parent has no row, or ``cycle``. Each iteration doubles the distance
    covered, so a depth of a thousand takes ten.
    """
    state = IterationCheckpointer("ancestry")
    known = parents.select(F.col("node").alias("parent"), F.lit(True).alias("known"))
    first_status = F.when(F.col("parent").isNull(), "rooted").when(
        F.col("known").isNull(), "orphan"
    )
    walks = state.save(
        parents.join(known, "parent", "left").select(
            "node",
            "parent",
            F.array("node").alias("lineage"),
            F.when(F.col("known"), F.col("parent")).alias("ahead"),
            first_status.alias("status"),
        )
    )
    while not walks.filter(F.col("status").isNull()).isEmpty():
        lineage = F.coalesce(
            F.array_union("own.lineage", "above.lineage"), "own.lineage"
        )
        status = F.coalesce(
            "own.status",
            "above.status",
            F.when(F.array_contains(lineage, F.col("above.ahead")), "cycle"),
        )
        longer = walks.alias("own").join(
            walks.alias("above"), F.col("own.ahead") == F.col("above.node"), "left"
        )
        walks = state.save(
            longer.select(
                "own.node",
                "own.parent",
                lineage.alias("lineage"),
                F.when(status.isNull(), F.col("above.ahead")).alias("ahead"),
                status.alias("status"),
            )
        )
    return walks.drop("ahead")
