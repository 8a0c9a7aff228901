"""Connected components of a graph of any size and diameter."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from gridbook.operators.relational import join_null_safe
from gridbook.sources.scratch import materialize, materialize_in_scope
from gridbook.sources.sizing import max_group_rows

# Pickle this module's helpers by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(links: DataFrame) -> DataFrame:
    """Return each `node` in the two-column edge list `links` with its `component`, the lowest id it is connected to.

    Each iteration merges edges within partitions, in bounded chunks, and labels each local component with a
    pseudo-random member. Only nodes in multiple local components produce edges for the next iteration, so the graph
    shrinks geometrically regardless of its diameter. The final iteration runs once the edges fit in one chunk.
    """
    return materialize_in_scope(links.sparkSession, partial(_contract_graph, links))


def merge_roots(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return a copy of `roots` (each index's lowest connected index) updated with the edges from `src` to `dst`."""
    roots = roots.copy()
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _contract_graph(links: DataFrame) -> DataFrame:
    links = materialize(links.toDF("a", "b"))
    parent_mappings = []
    while links.count() > max_group_rows(links.sparkSession):
        # Rebalancing co-locates a node's edges but splits those of a high-degree node across tasks.
        groups = materialize(
            _merge_within_partitions(
                links.hint("rebalance", "a"),
                partial(xxhash64, lit(len(parent_mappings))),
            )
        )
        parents = groups.groupBy("node").agg(F.min("group").alias("parent"))
        parent_mappings.append(parents)
        boundary_nodes = groups.join(parents, "node").where(
            col("group") != col("parent")
        )
        links = materialize(
            boundary_nodes.select(
                col("parent").alias("a"), col("group").alias("b")
            ).distinct()
        )

    roots = _merge_within_partitions(links.coalesce(1), col)
    if not parent_mappings:
        return roots.toDF("node", "component")
    for parents in reversed(parent_mappings):
        with_roots = parents.join(roots.toDF("parent", "root"), "parent", "left")
        roots = materialize(
            with_roots.select("node", coalesce("root", "parent").alias("parent"))
        )
    component_ids = roots.groupBy("parent").agg(F.min("node").alias("component"))
    return join_null_safe(roots, component_ids, ["parent"]).select("node", "component")


def _merge_within_partitions(
    links: DataFrame, priority_fn: Callable[[str], Column]
) -> DataFrame:
    merge = partial(_merge_chunks, chunk_rows=max_group_rows(links.sparkSession))
    node_type = links.dtypes[0][1]
    return links.withColumns(
        {"lot_a": priority_fn("a"), "lot_b": priority_fn("b")}
    ).mapInPandas(merge, f"node {node_type}, group {node_type}")


def _merge_chunks(
    batches: Iterable[pd.DataFrame], chunk_rows: int
) -> Iterator[pd.DataFrame]:
    chunk: list[pd.DataFrame] = []
    for batch in batches:
        chunk.append(batch)
        if sum(map(len, chunk)) >= chunk_rows:
            yield _merge_local_components(pd.concat(chunk))
            chunk = []
    if chunk:
        yield _merge_local_components(pd.concat(chunk))


def _merge_local_components(links: pd.DataFrame) -> pd.DataFrame:
    """Label each node with the member of its local component that has the lowest priority value."""
    endpoints = np.concatenate([links["a"], links["b"]])
    priorities = np.concatenate([links["lot_a"], links["lot_b"]])
    nodes = pd.Index(pd.unique(endpoints[np.argsort(priorities)]))
    roots = merge_roots(
        np.arange(len(nodes)), *np.split(nodes.get_indexer(endpoints), 2)
    )
    return pd.DataFrame({"node": nodes, "group": nodes[roots]})
