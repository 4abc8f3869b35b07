"""Distributed connected components, computed without collecting the graph to the driver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    when,
)

from topicloom.operators import scaling
from topicloom.sources.scratch import Staging


def connected_components(edges: DataFrame, staging: Staging) -> DataFrame:
    """Reduce edges ``(high, low)``, with ``high > low``, to star graphs with the same schema.

    In the result, every node except the smallest in its component appears once as ``high``, with
    that smallest node as ``low``. Each iteration hooks every node to its smallest neighbour,
    shortcuts to that neighbour's parent, and moves all other edges to their endpoints' parents.
    Path lengths halve in each iteration; see Liu and Tarjan, "Simple concurrent labeling algorithms
    for connected components" (2019). The result is backed by a table in ``staging``.
    """
    high, low = col("high"), col("low")
    high_parent = col("high_parent")
    low_parent = coalesce("low_parent", low)
    is_parent_edge = low == high_parent
    updated_cols = [
        when(is_parent_edge, high)
        .otherwise(greatest(high_parent, low_parent))
        .alias("high"),
        least(high_parent, low_parent).alias("low"),
        (~is_parent_edge | (low_parent != low)).alias("changed"),
    ]
    previous_edges = None
    n_edges = edges.count()
    changed = True
    while changed:
        parents = edges.groupBy("high").agg(F.min("low"))
        for join_key, other_key in (("high", "low"), ("low", "high")):
            parent_lookup = parents.toDF(join_key, f"{join_key}_parent")
            # The edge count is an upper bound on the size of the parent lookup.
            if n_edges <= scaling.BROADCAST_ROWS:
                edges = edges.join(broadcast(parent_lookup), join_key, "left")
            else:
                edges = scaling.join_salted(
                    edges, parent_lookup, [join_key], other_key, "left"
                )
        edges = staging.table(edges.select(updated_cols).filter(high != low).distinct())
        staging.free(previous_edges)
        previous_edges = edges
        n_edges, changed = edges.agg(count("*"), count_if("changed")).first()
    return edges.drop("changed")
