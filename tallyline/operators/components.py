"""Connected components of an edge list (`source`, `target`), using randomized contraction.

Each iteration labels every node with the minimum of itself and its neighbors under some ordering,
then merges nodes with the same label. A random ordering shrinks any graph, including a long chain,
by a constant factor, so the number of iterations is logarithmic in the graph size (Bögeholz,
Brand and Todor 2020). Each ordering is used for two iterations, enough to collapse a star of any
size. The first ordering is by node id.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    min_by,
    when,
    xxhash64,
)

from tallyline.operators.joins import Lookup, lookup_join
from tallyline.workspace import materialize_to_parquet


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (`node`, `component`) for every node with an edge, ignoring edge direction.

    Each component is identified by one of its nodes. `edges` should be checkpointed.
    """
    mappings = []
    while not mappings or not edges.isEmpty():
        representatives = _choose_representatives(edges, seed=len(mappings) // 2)
        mappings.append(representatives.rows)
        edges = _contract_edges(edges, representatives)

    components = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = components.toDF("component", "final")
        components = lookup_join(mapping, final_labels, "component", "left").select(
            "node", coalesce("final", "component").alias("component")
        )
    return components


def _choose_representatives(edges: DataFrame, seed: int) -> Lookup:
    def sort_key(node_col: str) -> Column:
        return xxhash64(node_col, lit(seed)) if seed else col(node_col)

    label = when(sort_key("source") <= sort_key("target"), col("source")).otherwise(
        col("target")
    )
    return Lookup(
        edges.select(
            explode(array("source", "target")).alias("node"), label.alias("winner")
        )
        .groupBy("node")
        .agg(min_by("winner", sort_key("winner")).alias("component"))
    )


def _contract_edges(edges: DataFrame, representatives: Lookup) -> DataFrame:
    relabeled = representatives.renamed("source", "a").attach(edges, "source")
    relabeled = (
        representatives.renamed("target", "b")
        .attach(relabeled, "target")
        .filter("a != b")
    )
    return materialize_to_parquet(
        relabeled.selectExpr(
            "least(a, b) AS source", "greatest(a, b) AS target"
        ).distinct()
    )
