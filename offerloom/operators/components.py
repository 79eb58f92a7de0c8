"""Connected components by randomised contraction.

In each pass, every task finds the local components of the edges in its partition and labels each
with the node that has the lowest random rank. Each component is then contracted to a single node.
Every pass eliminates a constant fraction of the nodes (Bögeholz, Brand and Todor, "In-database
connected component analysis"), so even long chains converge in a logarithmic number of passes.
"""

from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, xxhash64

from offerloom.operators.keyed import first_per_key, lookup
from offerloom.schemas import LONG, build_schema
from offerloom.sources.scratch import materialize, release

# Number of Arrow batches (10,000 edges each by default) that a task merges at a time.
BATCHES_PER_CHUNK = 50


def connected_components(
    edges: DataFrame, batches_per_chunk: int = BATCHES_PER_CHUNK
) -> DataFrame:
    """Assign a ``component`` label to each ``node`` connected to another by an edge (``a``, ``b``).

    The label is an arbitrary node in the component.
    """
    edges = edges.where(col("a") != col("b")).select("a", "b")
    mappings = []
    for seed in count():
        mappings.append(materialize(_merge_neighbours(edges, seed, batches_per_chunk)))
        prev_edges = edges
        edges = materialize(_contract_edges(edges, mappings[-1]))
        release(prev_edges)
        if edges.isEmpty():
            break

    labels = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = labels.select(
            col("node").alias("component"), col("component").alias("final")
        )
        labels = lookup(mapping, final_labels, ["component"], "left").select(
            "node", coalesce("final", "component").alias("component")
        )
    return labels


def _merge_neighbours(edges: DataFrame, seed: int, batches_per_chunk: int) -> DataFrame:
    """Map each node to the lowest-ranked connected node found by any task."""

    def merge_chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        while chunk := list(islice(batches, batches_per_chunk)):
            chunk_edges = pd.concat(chunk)
            nodes = np.concatenate([chunk_edges["a"], chunk_edges["b"]])
            ranks = np.concatenate([chunk_edges["a_rank"], chunk_edges["b_rank"]])
            ranked_nodes = pd.DataFrame({"node": nodes, "rank": ranks}).drop_duplicates(
                "node"
            )
            ranked_nodes = ranked_nodes.sort_values("rank", ignore_index=True)
            a, b = np.split(pd.Index(ranked_nodes["node"]).get_indexer(nodes), 2)
            parent = np.arange(len(ranked_nodes))
            while (parent[a] != parent[b]).any():
                endpoint_roots = parent[a], parent[b]
                np.minimum.at(
                    parent, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots)
                )
                while (parent[parent] != parent).any():
                    parent = parent[parent]
            roots = ranked_nodes.iloc[parent].reset_index(drop=True)
            yield ranked_nodes.assign(component=roots["node"], rank=roots["rank"])

    symmetric_edges = edges.unionByName(
        edges.select(col("b").alias("a"), col("a").alias("b"))
    )
    node_type = edges.schema["a"].dataType
    # Rebalancing co-locates each node's edges but splits high-degree nodes across tasks.
    candidate_labels = (
        symmetric_edges.hint("rebalance", "a")
        .sortWithinPartitions("a")
        .withColumns(
            {f"{endpoint}_rank": xxhash64(lit(seed), endpoint) for endpoint in "ab"}
        )
        .mapInPandas(
            merge_chunks, build_schema(node=node_type, rank=LONG, component=node_type)
        )
    )
    return first_per_key(candidate_labels, ["node"], ["rank", "component"]).drop("rank")


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Return the distinct edges between the components in ``mapping``, dropping self-loops."""
    for endpoint in "ab":
        joined = lookup(edges, mapping.withColumnRenamed("node", endpoint), [endpoint])
        edges = joined.withColumn(endpoint, col("component")).select("a", "b")
    cross_component_edges = edges.where(col("a") != col("b"))
    return cross_component_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()
