"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014).
The edge count never grows, and long chains shrink geometrically. Between steps, each task also
contracts the edges in its own partition into stars, which sparsifies dense clusters early.
"""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, inline, least, struct, when

from tillworks.operators.joins import with_group_aggregates
from tillworks.runtime import checkpoint, ship_package, staging

# Number of Arrow batches a task processes at a time, which bounds its memory use.
_BATCHES_PER_CHUNK = 50


def connected_components(links: DataFrame) -> DataFrame:
    """Label each `node` in a two-column edge list with its `component`, the lowest reachable node.

    Edges are undirected and may be duplicated. Nodes that have only self-loops are omitted.
    """
    ship_package(links.sparkSession)
    src, dst = links.columns
    edges = _contract_local_components(links.where(col(src) != col(dst)))
    with staging(links.sparkSession) as materialise:
        edges = materialise(_contract_local_components(edges.distinct()))
        while not _is_star_forest(edges):
            edges = materialise(
                _contract_local_components(_small_star(materialise(_large_star(edges))))
            )
        nodes = explode(array("high", "low")).alias("node")
        return checkpoint(edges.select(nodes, col("low").alias("component")).distinct())


def local_connected_components(edges: np.ndarray, n_nodes: int) -> np.ndarray:
    """Compute connected components in memory, from one row of two zero-based node ids per edge."""
    root = np.arange(n_nodes)
    while len(edges := edges[edges[:, 0] != edges[:, 1]]):
        np.minimum.at(root, edges.max(axis=1), edges.min(axis=1))
        while (root[root] != root).any():
            root = root[root]
        edges = root[edges]
    return root


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    directions = [("high", "low"), ("low", "high")]
    pairs = [
        struct(col(a).alias("node"), col(b).alias("neighbour")) for a, b in directions
    ]
    return edges.select(inline(array(*pairs)))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a lower neighbour has no other neighbour."""
    min_neighbour = F.min("neighbour")
    max_neighbour = F.max("neighbour")
    not_converged = (min_neighbour < col("node")) & (min_neighbour < max_neighbour)
    nodes = (
        _symmetrise_edges(edges).groupBy("node").agg(not_converged.alias("unsettled"))
    )
    return nodes.where("unsettled").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher neighbours to the lowest node in its neighbourhood."""
    with_min_neighbour = with_group_aggregates(
        _symmetrise_edges(edges),
        ["node"],
        spread_by="neighbour",
        lowest=("min", "neighbour"),
    )
    return with_min_neighbour.where(col("neighbour") > col("node")).select(
        col("neighbour").alias("high"), least("node", "lowest").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the lowest of them."""
    with_min_neighbour = with_group_aggregates(
        edges, ["high"], spread_by="low", lowest=("min", "low")
    )
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return with_min_neighbour.select(
        new_high.alias("high"), col("lowest").alias("low")
    ).distinct()


def _contract_local_components(links: DataFrame) -> DataFrame:
    """Contract each chunk of edges into stars (leaf `high`, root `low`), preserving connectivity."""
    # Sorting keeps the chunks, and therefore the output, deterministic across task retries.
    edges = links.toDF("high", "low").sortWithinPartitions("low", "high")

    def contract_to_stars(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for chunk in batched(batches, _BATCHES_PER_CHUNK):
            nodes, endpoints = np.unique(
                pd.concat(chunk).to_numpy().ravel(), return_inverse=True
            )
            root = local_connected_components(endpoints.reshape(-1, 2), len(nodes))
            is_leaf = root != np.arange(len(nodes))
            yield pd.DataFrame({"high": nodes[is_leaf], "low": nodes[root[is_leaf]]})

    return edges.mapInPandas(contract_to_stars, edges.schema)
