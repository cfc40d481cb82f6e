"""Connected components by iterative graph contraction."""

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from assaylake.distributed.skew import skew_join
from assaylake.runtime import (
    materialize,
    materialize_unless_scan,
    register_pickle_by_value,
)

register_pickle_by_value(__name__)

EDGES_PER_CHUNK = 1_000_000


def connected_components(
    edges: DataFrame, chunk_size: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Return the ``component`` of each ``node`` in a two-column table of undirected ``edges``, ignoring self-loops.

    A component is identified by one of its nodes. Each task contracts its edges in bounded chunks, to one root per
    local component. A node that appears in several chunks links its roots, and those links form the much smaller
    graph for the next iteration. Roots are chosen by a hash that is reseeded every iteration, so even a long chain
    converges in a logarithmic number of iterations. Edges are never grouped by node, so high-degree nodes cause no
    skew. The partition count shrinks with the graph, since underfilled chunks would contract poorly.
    """
    edges = materialize_unless_scan(edges.toDF("a", "b").filter(col("a") != col("b")))
    node_type = edges.schema["a"].dataType.simpleString()
    levels, num_edges = [], edges.count()
    for seed in count():
        # Sort so that a retried task builds the same chunks and finds the same roots.
        sorted_edges = (
            edges.distinct()
            .coalesce(math.ceil(num_edges / chunk_size) or 1)
            .sortWithinPartitions("b", "a")
        )
        hashed_edges = sorted_edges.withColumns(
            {f"lot_{endpoint}": xxhash64(endpoint, lit(seed)) for endpoint in "ab"}
        )
        roots = hashed_edges.mapInArrow(
            lambda batches: _contract_chunks(batches, chunk_size),
            f"node {node_type}, root {node_type}",
        )
        roots = materialize(
            roots.withColumn(
                "component", F.min("root").over(Window.partitionBy("node"))
            )
        )
        is_min_root = col("root") == col("component")
        levels.append(roots.filter(is_min_root).select("node", "component").distinct())
        edges = roots.filter(~is_min_root).select("root", "component").toDF("a", "b")
        if not (num_edges := edges.count()):
            break

    components = levels.pop()
    for level in reversed(levels):
        merged = skew_join(
            level, components.toDF("component", "merged"), ["component"], "left"
        )
        components = merged.select(
            "node", coalesce("merged", "component").alias("component")
        )
    return components


def merge_roots(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return ``roots``, each node's lowest reachable node index, updated for new edges from ``src`` to ``dst``."""
    while (roots_differ := roots[src] != roots[dst]).any():
        src = roots[src][roots_differ]
        dst = roots[dst][roots_differ]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    return roots


def _contract_chunks(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.RecordBatch]:
    chunk, num_rows = [], 0
    for batch in batches:
        chunk.append(batch)
        num_rows += batch.num_rows
        if num_rows >= chunk_size:
            yield _contract_edges(pa.Table.from_batches(chunk))
            chunk, num_rows = [], 0
    if chunk:
        yield _contract_edges(pa.Table.from_batches(chunk))


def _contract_edges(edges: pa.Table) -> pa.RecordBatch:
    """Map each node in ``edges`` to its root, the node with the lowest hash in its local component."""
    endpoints = pa.concat_arrays(
        [*edges["a"].chunks, *edges["b"].chunks]
    ).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    node_hashes = np.empty(len(endpoints.dictionary), np.int64)
    node_hashes[codes] = np.concatenate(
        [edges["lot_a"].to_numpy(), edges["lot_b"].to_numpy()]
    )
    hash_order = np.argsort(node_hashes)
    src, dst = np.split(np.argsort(hash_order)[codes], 2)

    roots = merge_roots(np.arange(len(node_hashes)), src, dst)
    nodes = endpoints.dictionary.take(hash_order)
    return pa.record_batch({"node": nodes, "root": nodes.take(roots)})
