"""Distributed connected components for graphs that are too large for one machine.

Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
and Beyond" (2014), which flatten even long chains in few iterations and never add edges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    stack,
    when,
)

from holdfast.llm.grouping import salted_join, add_salt, collect_salt_bitmask
from holdfast.llm.tables import written
from holdfast.session import broadcast_if_small, new_work_dir
from holdfast.sources.folders import Folder


def connected_components(links_df: DataFrame) -> DataFrame:
    """Map each node to its component's root (smallest node). Input and output are `(node, other)`.

    Roots and isolated nodes have no row of their own. Each iteration is checkpointed to the shared
    work directory and replaces the previous checkpoint.
    """
    spark, iteration = links_df.sparkSession, 0
    checkpoint_dir = Folder(spark, new_work_dir(spark, "components"))
    edges_df = _select_distinct_edges(
        links_df, greatest("node", "other"), least("node", "other")
    )
    edges_df = written(edges_df, checkpoint_dir.path(str(iteration)))
    while not _is_star_forest(edges_df):
        iteration += 1
        edges_df = written(
            _small_star(_large_star(edges_df)), checkpoint_dir.path(str(iteration))
        )
        checkpoint_dir.remove(str(iteration - 1))
    return edges_df


def merge_components(components_df: DataFrame, merges_df: DataFrame) -> DataFrame:
    """Merge existing components according to `merges_df`, the connected components of their roots.

    This allows new links to be processed incrementally, without iterating over converged edges.
    """
    root_mapping_df = broadcast_if_small(merges_df.toDF("other", "smallest"))
    remapped_df = components_df.join(root_mapping_df, "other", "left").select(
        "node", coalesce("smallest", "other")
    )
    return written(
        merges_df.union(remapped_df),
        new_work_dir(components_df.sparkSession, "components"),
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    larger_df = _with_min_neighbour(_symmetrize_edges(edges_df)).filter(
        col("other") > col("node")
    )
    return larger_df.select(
        col("other").alias("node"), least("node", "least").alias("other")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source = when(col("other") == col("least"), col("node")).otherwise(col("other"))
    return _select_distinct_edges(_with_min_neighbour(edges_df), source, col("least"))


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbour."""
    nodes_df = (
        _symmetrize_edges(edges_df)
        .groupBy("node")
        .agg(F.min("other").alias("least"), count("*").alias("degree"))
    )
    return nodes_df.filter((col("least") < col("node")) & (col("degree") > 1)).isEmpty()


def _with_min_neighbour(edges_df: DataFrame) -> DataFrame:
    salted_df = add_salt(edges_df, "other")
    nodes_df = salted_df.groupBy("node").agg(
        F.min("other").alias("least"), collect_salt_bitmask()
    )
    return salted_join(salted_df, nodes_df, "node")


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.select(
        stack(lit(2), "node", "other", "other", "node").alias("node", "other")
    )


def _select_distinct_edges(df: DataFrame, larger: Column, smaller: Column) -> DataFrame:
    edges_df = df.select(larger.alias("node"), smaller.alias("other"))
    return edges_df.filter(col("node") != col("other")).distinct()
