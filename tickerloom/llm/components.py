"""Connected components using Boruvka-style hooking and contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, least

from tickerloom.llm.staging import Workspace
from tickerloom.operators.joins import lookup_join


def connected_components(
    pairs: DataFrame, workspace: Workspace, roots: DataFrame | None = None
) -> DataFrame:
    """Map each ``node`` of the ``a``-``b`` edges to ``root``, the smallest node in its component.

    Root nodes have no row. Pass an earlier result as ``roots`` to extend it; ``pairs`` must then
    connect its root nodes.

    Each iteration merges every component into its smallest neighbour and drops intra-component
    edges, so the iteration count is logarithmic in component size. Each step is materialized.
    A node's neighbours are aggregated or salted, never collected.
    """
    edges = workspace.store(
        _cross_component_edges(pairs.selectExpr("a", "b", "a AS node", "b AS root"))
    )
    roots = edges.select("node", "root").limit(0) if roots is None else roots
    while edges.count():
        new_parents = edges.groupBy("node").agg(F.min("root").alias("root"))
        roots = _compress_paths(workspace.store(roots.union(new_parents)), workspace)
        remapped = _replace_with_parents(
            _replace_with_parents(edges, "node", roots), "root", roots
        )
        edges, previous = workspace.store(_cross_component_edges(remapped)), edges
        workspace.discard(previous)
    return roots


def _cross_component_edges(edges: DataFrame) -> DataFrame:
    endpoints = {"node": greatest("node", "root"), "root": least("node", "root")}
    return edges.filter("node != root").withColumns(endpoints)


def _replace_with_parents(df: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its parent, if it has one."""
    joined = lookup_join(df, parents.toDF(column, "parent"), column)
    return joined.withColumn(column, coalesce("parent", column)).select(*df.columns)


def _compress_paths(parents: DataFrame, workspace: Workspace) -> DataFrame:
    """Halve tree depth by pointer jumping until every node points directly to its root."""
    while lookup_join(parents, parents.toDF("root", "parent"), "root", "inner").count():
        parents, previous = (
            workspace.store(_replace_with_parents(parents, "root", parents)),
            parents,
        )
        workspace.discard(previous)
    return parents
