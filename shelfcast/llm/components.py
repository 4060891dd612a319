"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond", 2014. Each edge points from a ``node`` to a
smaller ``parent``. Both steps preserve connectivity, and each component converges to a star around its minimum
node in a number of iterations logarithmic in its size.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    least,
    when,
)

from shelfcast.llm.joins import salt
from shelfcast.operators.reshape import union_by_name
from shelfcast.sources.workspace import materialize, materialize_with_count


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each connected ``node`` in a two-column undirected edge list to its component's minimum node, ``root``."""
    directed_df = edges_df.select(
        greatest(*edges_df.columns).alias("node"),
        least(*edges_df.columns).alias("parent"),
    )
    edges_df = materialize(directed_df.filter(col("node") != col("parent")).distinct())
    while True:
        # Salt the edges to mitigate skew: a single root can be the parent of a third of all nodes.
        salted_df = edges_df.withColumn("salt", salt(edges_df, "node"))
        unconverged_df, unconverged_count = materialize_with_count(
            _find_unconverged_nodes(salted_df)
        )
        if not unconverged_count:
            nodes = explode(array("node", "parent")).alias("node")
            return edges_df.select(nodes, col("parent").alias("root")).distinct()
        edges_df = materialize(_small_star(_large_star(salted_df, unconverged_df)))


def _find_unconverged_nodes(salted_df: DataFrame) -> DataFrame:
    """Return nodes with multiple parents, or a parent and children, with their minimum parent and child salts."""
    return (
        union_by_name(
            [
                salted_df.select("node", "parent"),
                salted_df.select(col("parent").alias("node"), "salt"),
            ]
        )
        .groupBy("node")
        .agg(
            F.min("parent").alias("lowest"),
            F.max("parent").alias("highest"),
            collect_set("salt").alias("salts"),
        )
        .filter("lowest < highest OR (lowest IS NOT NULL AND size(salts) > 0)")
    )


def _large_star(salted_df: DataFrame, unconverged_df: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's minimum parent, if there is one."""
    lookup_df = unconverged_df.select(
        col("node").alias("parent"), explode("salts").alias("salt"), "lowest"
    )
    joined_df = salted_df.join(lookup_df, ["parent", "salt"], "left")
    return joined_df.select(
        "node", coalesce("lowest", "parent").alias("parent")
    ).distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its minimum parent."""
    with_min_parent_df = edges_df.withColumn(
        "lowest", F.min("parent").over(Window.partitionBy("node"))
    )
    node = when(col("parent") == col("lowest"), col("node")).otherwise(col("parent"))
    return with_min_parent_df.select(node.alias("node"), col("lowest").alias("parent"))
