"""Connected components for graphs of any size, computed using only joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from shoptrail.operators.keys import join_lookup
from shoptrail.sources.scratch import materialize

# With a fixed seed, a star graph of any size collapses in two passes; reseeding would only halve it on each pass.
PASSES_PER_ROUND = 3


def _distinct_edges(pairs: DataFrame) -> DataFrame:
    edges = pairs.filter(col("a") != col("b"))
    return edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each `node` to a `component`: the node with the lowest seeded hash among itself and its neighbours."""

    def hash_priority(node_col: str) -> Column:
        return struct(
            xxhash64(lit(seed), node_col).alias("draw"), col(node_col).alias("holder")
        )

    endpoints = edges.select(
        explode(array("a", "b")).alias("node"),
        least(hash_priority("a"), hash_priority("b")).alias("best"),
    )
    return endpoints.groupBy("node").agg(F.min("best")["holder"].alias("component"))


def relabel(df: DataFrame, column: str, mappings: Sequence[DataFrame]) -> DataFrame:
    """Apply each `node` to `component` mapping to `column` in order, leaving unmapped values unchanged."""
    for mapping in mappings:
        lookup = mapping.select(
            col("node").alias(column), col("component").alias("merged_into")
        )
        joined = join_lookup(df, lookup, [column], "left")
        df = joined.withColumn(column, coalesce("merged_into", column)).drop(
            "merged_into"
        )
    return df


def connected_components(pairs: DataFrame) -> DataFrame:
    """Label each `node` linked to another by the edges (`a`, `b`) with its `component`, identified by a member node.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into a representative,
    which shrinks both path and star graphs by a constant factor, so the number of passes is logarithmic.
    Each pass is materialized to shared storage, and iteration continues until no edges remain.
    """
    edges = materialize(_distinct_edges(pairs), "links")
    mappings = []
    while not edges.isEmpty():
        representatives = materialize(
            _choose_representatives(edges, len(mappings) // PASSES_PER_ROUND), "leaders"
        )
        edges = materialize(
            _distinct_edges(
                relabel(relabel(edges, "a", [representatives]), "b", [representatives])
            ),
            "links",
        )
        mappings.append(representatives)
    if not mappings:
        return edges.toDF("node", "component").limit(0)

    components = mappings.pop()
    for representatives in reversed(mappings):
        components = relabel(representatives, "component", [components])
    return materialize(components, "components") if mappings else components
