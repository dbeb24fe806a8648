"""Connected components of a graph represented as an edge list."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinstrata.sources.scratch import materialize

_MIN_LINKS_PER_TASK = 100_000


def connected_components(links: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by one of the component's nodes.

    ``links`` is an edge list with columns ``a`` and ``b`` and must not contain self-loops.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration draws a new pseudo-random
    order and maps every node to the minimum of itself and its neighbours. This shrinks any graph by a
    constant fraction, so even a long chain converges in a logarithmic number of iterations. High-degree
    nodes need no special handling: representatives are chosen with partial aggregation, and adaptive query
    execution (AQE) splits the skewed joins.

    Nodes connected within an Arrow batch are treated as neighbours, which avoids a long tail of
    iterations over the few remaining edges.
    """
    links = materialize(links.select("a", "b"))
    mappings = []
    while link_count := links.count():
        # Coalesce small partitions so that adjacent edges are more likely to share a batch.
        coalesced = links.coalesce(link_count // _MIN_LINKS_PER_TASK + 1)
        mappings.append(
            materialize(_choose_representatives(coalesced, seed=len(mappings)))
        )
        links = materialize(_contract(links, mappings[-1]))

    components = links.select(
        F.col("a").alias("node"), F.col("b").alias("component")
    ).limit(0)
    for mapping in reversed(mappings):
        parent_mapping = components.toDF("component", "merged_into")
        components = mapping.join(parent_mapping, "component", "left").select(
            "node", F.coalesce("merged_into", "component").alias("component")
        )
    return components


def _choose_representatives(links: DataFrame, seed: int) -> DataFrame:
    node_type = links.schema["a"].dataType.simpleString()
    return (
        links.withColumns(
            {
                f"{endpoint}_place": F.xxhash64(F.lit(seed), endpoint)
                for endpoint in "ab"
            }
        )
        .mapInArrow(
            _find_local_representatives,
            f"node {node_type}, place bigint, component {node_type}",
        )
        .groupBy("node")
        .agg(F.min(F.struct("place", "component"))["component"].alias("component"))
    )


def _find_local_representatives(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Map each node to the node with the lowest hash (``place``) in its batch-local component."""
    for batch in batches:
        endpoints = pa.concat_tables(
            pa.table({"place": batch[f"{name}_place"], "node": batch[name]})
            for name in "ab"
        )
        nodes = (
            endpoints.group_by(["place", "node"], use_threads=False)
            .aggregate([])
            .sort_by("place")
        )
        a, b = (pc.index_in(batch[name], nodes["node"]).to_numpy() for name in "ab")
        parent = np.arange(len(nodes))
        while (parent[a] != parent[b]).any():
            np.minimum.at(
                parent,
                np.maximum(parent[a], parent[b]),
                np.minimum(parent[a], parent[b]),
            )
            while (parent != parent[parent]).any():
                parent = parent[parent]
        roots = nodes.take(parent)
        yield from pa.table(
            {"node": nodes["node"], "place": roots["place"], "component": roots["node"]}
        ).to_batches()


def _contract(links: DataFrame, choice: DataFrame) -> DataFrame:
    return (
        links.join(choice.toDF("a", "new_a"), "a")
        .join(choice.toDF("b", "new_b"), "b")
        .filter(F.col("new_a") != F.col("new_b"))
        .select(
            F.least("new_a", "new_b").alias("a"),
            F.greatest("new_a", "new_b").alias("b"),
        )
        .distinct()
    )
