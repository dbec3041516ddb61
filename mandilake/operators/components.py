"""Connected components by distributed union-find, using only DataFrame operations.

Each pass attaches every root to its smallest neighbour (union), flattens the trees by pointer jumping (find) and
rewrites the edges to connect the remaining roots. Both loops take a logarithmic number of iterations. A high-degree
node costs a partially aggregated minimum and a skew join that adaptive execution splits, so its edges are never
collected in a single task.
"""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from mandilake.operators.reshape import prepare_for_skew_join, union_by_name
from mandilake.sources.scratch import materialize, stored_result
from mandilake.sources.tables import create_empty_df

LINKS_PER_TASK = 250_000


@stored_result
def find_roots(links: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``links`` holds the edges as ``bigint`` columns ``(a, b)``. Root nodes have no row in the result.
    """
    edges = materialize(_canonicalize_edges(links))
    forests, total_partitions = [], 0
    while num_partitions := ceil(edges.count() / LINKS_PER_TASK):
        parents = edges.groupBy(col("a").alias("node")).agg(F.min("b").alias("root"))
        forest = _compress_paths(
            materialize(parents.coalesce(num_partitions)), num_partitions
        )
        root_edges = with_root(with_root(edges, forest, "a", "a"), forest, "b", "b")
        edges = materialize(_canonicalize_edges(root_edges).coalesce(num_partitions))
        forests.append(forest)
        total_partitions += num_partitions
    if not forests:
        return create_empty_df(links.sparkSession, "node long, root long")
    return (
        forests[0]
        if len(forests) == 1
        else _compress_paths(union_by_name(forests), total_partitions)
    )


def with_root(
    df: DataFrame, roots: DataFrame, node_col: str = "node", name: str = "root"
) -> DataFrame:
    """Look up the root of each node in ``node_col`` and add it as the column ``name``."""
    lookup = roots.select(col("node").alias(node_col), col("root").alias("_root"))
    return (
        df.join(lookup, node_col, "left")
        .withColumn(name, coalesce("_root", node_col))
        .drop("_root")
    )


def with_component_minimum(
    nodes: DataFrame, roots: DataFrame, value_col: str, name: str
) -> DataFrame:
    """Add the minimum of ``value_col`` over each node's connected component as the column ``name``."""
    rooted = materialize(with_root(nodes, roots))
    return rooted.join(
        prepare_for_skew_join(rooted.groupBy("root").agg(F.min(value_col).alias(name))),
        "root",
    ).drop("root")


def _canonicalize_edges(links: DataFrame) -> DataFrame:
    return (
        links.filter("a != b")
        .select(greatest("a", "b").alias("a"), least("a", "b").alias("b"))
        .distinct()
    )


def _compress_paths(forest: DataFrame, num_partitions: int) -> DataFrame:
    while True:
        compressed = with_root(
            forest.withColumnRenamed("root", "parent"), forest, "parent"
        )
        compressed = materialize(compressed.coalesce(num_partitions))
        forest = compressed.select("node", "root")
        if compressed.filter("root != parent").isEmpty():
            return forest
