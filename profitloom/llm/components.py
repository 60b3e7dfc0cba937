"""Connected components by hooking and pointer jumping.

A node's edges are only ever aggregated to their minimum or used in skew-safe joins, so a component is never collected
into a single task, whatever its size. Every iteration is staged to shared storage.
"""

from pyspark.sql import DataFrame

from profitloom.functions.sql import named_columns, explode_rows
from profitloom.skew import join_lookup
from profitloom.sources.scratch import stage


def components(links: DataFrame) -> DataFrame:
    """Given ``(node, other)`` edges, map each non-root ``node`` to its ``root``, the smallest node of its component."""
    edges = stage(
        links.selectExpr(
            "greatest(node, other) AS node", "least(node, other) AS root"
        ).filter("node > root")
    )
    while not _is_star_forest(edges):
        parents = edges.groupBy("node").agg(*named_columns(parent="min(root)"))
        ancestors = join_lookup(
            parents,
            parents.selectExpr("node AS parent", "parent AS grandparent"),
            ["parent"],
            "left",
        )
        hook_columns = named_columns(
            node="IF(root = parent, node, root)", root="ifnull(grandparent, parent)"
        )
        edges = stage(
            join_lookup(edges, ancestors, ["node"]).select(*hook_columns).distinct()
        )
    return edges


def find_forest_roots(links: DataFrame) -> DataFrame:
    """Return the ``root`` of each ``node`` in a forest: acyclic edges with at most one ``other`` per ``node``.

    A forest needs no hooking, so each iteration is a single join that doubles the distance every pointer covers.
    """
    edges = stage(links.selectExpr("node", "other AS root", "true AS may_go_on"))
    while not edges.filter("may_go_on").isEmpty():
        joined = join_lookup(
            edges.drop("may_go_on"),
            edges.toDF("root", "above", "may_go_on"),
            ["root"],
            "left",
        )
        edges = stage(
            joined.select(
                "node",
                *named_columns(
                    root="ifnull(above, root)", may_go_on="ifnull(may_go_on, false)"
                )
            )
        )
    return edges.drop("may_go_on")


def merge_components(roots: DataFrame, new_links: DataFrame) -> DataFrame:
    """Return the ``root`` of each non-root ``node`` after merging the components that ``new_links`` connects.

    Only the edges between existing roots are iterated over, regardless of component size.
    """
    half_resolved = with_roots(new_links, roots).selectExpr(
        "other AS node", "root AS other"
    )
    merged_roots = components(
        with_roots(half_resolved, roots).selectExpr("root AS node", "other")
    )
    remapped = join_lookup(
        roots, merged_roots.toDF("root", "new_root"), ["root"], "left"
    )
    return remapped.selectExpr("node", "ifnull(new_root, root) AS root").union(
        merged_roots
    )


def with_roots(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Add the ``root`` of each ``node``. A node missing from ``roots`` is its own root."""
    return join_lookup(nodes, roots, ["node"], "left").selectExpr(
        *nodes.columns, "ifnull(root, node) AS root"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.select(
        explode_rows(
            {"end": "node", "is_leaf": "true"}, {"end": "root", "is_leaf": "false"}
        )
    )
    return (
        not endpoints.groupBy("end")
        .agg(*named_columns(unsettled="bool_or(is_leaf) AND count(*) > 1"))
        .filter("unsettled")
        .count()
    )
