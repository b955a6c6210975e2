"""PageRank over a table of edges (`source`, `target`)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, zeroifnull

from tallyline.operators.joins import Lookup, RepeatedJoin
from tallyline.workspace import checkpoint


def page_rank(
    nodes: DataFrame, edges: DataFrame, n_iterations: int, damping: float
) -> DataFrame:
    """Add a PageRank `score` to each row of `nodes` (`node`, ...) after `n_iterations` iterations.

    Edges must be distinct and connect nodes in `nodes`. Scores start uniform and always sum to 1:
    mass not propagated along an edge, including that of dangling nodes, is redistributed evenly.
    Both inputs are read on every iteration, so they should be checkpointed.
    """
    n_nodes = max(nodes.count(), 1)
    out_degrees = Lookup(
        edges.groupBy(col("source").alias("node")).agg(count("*").alias("n_out"))
    )
    in_edges = edges.withColumnRenamed("target", "node")
    # Only nodes with outgoing edges matter until the final iteration. Add a zero-weight
    # self-loop to each, so that it is not dropped when it has no incoming edges.
    weighted_edges = checkpoint(
        out_degrees.attach(in_edges, "node")
        .withColumn("weight", lit(damping))
        .unionByName(
            out_degrees.rows.withColumns({"source": col("node"), "weight": lit(0.0)})
        )
    )
    incoming_score = expr("sum(weight * share)")
    outgoing_mass = expr("zeroifnull(sum(score))")

    def compute_contribs(scores: DataFrame) -> tuple[Lookup, float]:
        """Return each node's per-edge contribution and the base score added to every node."""
        contribs = scores.selectExpr(
            "node AS source", "score", "score / n_out AS share"
        )
        lookup = Lookup(contribs, sent=outgoing_mass)
        return lookup, (1 - damping * lookup.totals["sent"]) / n_nodes

    contribs, base_score = compute_contribs(
        out_degrees.rows.withColumn("score", lit(1 / n_nodes))
    )
    with RepeatedJoin(weighted_edges, "source") as join_edges:
        for _ in range(n_iterations - 1):
            by_target = join_edges(contribs).groupBy("node", "n_out")
            contribs, base_score = compute_contribs(
                by_target.agg((incoming_score + base_score).alias("score"))
            )
    by_target = contribs.attach(in_edges, "source").groupBy("node")
    return nodes.join(
        by_target.agg(F.sum("share").alias("score")), "node", "left"
    ).withColumn("score", damping * zeroifnull("score") + base_score)
