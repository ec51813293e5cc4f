"""Connected and strongly connected components of a graph with integer nodes.

Both algorithms rank nodes by a hash that is reseeded on every iteration. This keeps the iteration
count low even on long chains of ascending keys. For a given seed, the hash of a 64-bit integer is
one-to-one, so ranks never tie. Both run until convergence; there is no iteration limit.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.adjacency import Adjacency
from ledgerloom.operators.skew import join_lookup
from ledgerloom.operators.staging import StagedFrame
from ledgerloom.operators.union import union_all

# Most payment graphs are traversed in fewer steps than this, and each shortcut costs two joins.
_STEPS_BEFORE_SHORTCUTS = 8
_LABEL_COLUMNS = ("ancestor", "descendant")


def add_reverse_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions, with `forward` flagging the original."""
    attribute_cols = [name for name in edges.columns if name not in ("src", "dst")]
    directions_sql = "inline(array(struct(src, dst, true forward), struct(dst src, src dst, false forward)))"
    return edges.selectExpr(directions_sql, *attribute_cols)


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign each `node` in `edges` a `label` that identifies its connected component.

    Uses randomised contraction (Boegeholz, Brand and Todor, "In-database connected component
    analysis", 2020): each node is replaced by the minimum-rank node among itself and its
    neighbours. The graph shrinks by a constant factor per iteration, so the first iteration
    dominates the total cost.
    """
    graph = StagedFrame(_to_undirected(edges))
    contractions = []
    for seed in count():
        rank_sql = f"xxhash64({seed}, dst)"
        min_endpoint_sql = f"if({rank_sql} < xxhash64({seed}, src), dst, src)"
        labels = StagedFrame(
            add_reverse_edges(graph.rows)
            .selectExpr("src AS node", f"{min_endpoint_sql} AS dst")
            .groupBy("node")
            .agg(F.expr(f"min_by(dst, {rank_sql}) AS label"))
        )
        contractions.append(labels)
        contracted = join_node_attributes(graph.rows, labels).selectExpr(
            "src_label src", "dst_label dst"
        )
        graph = graph.advance(_to_undirected(contracted.filter("src != dst")))
        if not graph.count:
            break
    graph.discard()

    coarse_level = contractions.pop()
    result = coarse_level.rows
    for fine_level in reversed(contractions):
        final_labels = result.selectExpr("node AS label", "label AS final")
        joined = join_lookup(
            fine_level.rows,
            final_labels,
            "label",
            table_rows=coarse_level.count,
            how="left",
        )
        result = joined.selectExpr("node", "coalesce(final, label) AS label")
        coarse_level = fine_level
    return result


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Assign each `node` a `label` that identifies its strongly connected component.

    A node that is not on a cycle either gets a unique label or is omitted.

    Label propagation finds each node's minimum-rank ancestor and descendant. If they are equal,
    that value labels the node's component. Nodes that differ in either cannot share a component,
    so the edges between them are pruned too, and the next iteration runs on the remaining graph.
    """
    graph = StagedFrame(edges.select("src", "dst").filter("src != dst").distinct())
    result = edges.selectExpr("src AS node", "src AS label").limit(0)
    for seed in count():
        if not graph.count:
            break
        min_labels = _propagate_min_labels(graph, seed)
        resolved_nodes = min_labels.rows.filter("ancestor = descendant").selectExpr(
            "node", "ancestor AS label"
        )
        result = result.unionByName(resolved_nodes)
        unresolved_edges = join_node_attributes(graph.rows, min_labels).filter(
            "src_ancestor = dst_ancestor AND src_descendant = dst_descendant"
            " AND src_ancestor != src_descendant"
        )
        graph = graph.advance(unresolved_edges.select("src", "dst"))
    graph.discard()
    return result


def add_component_stats(node_labels: DataFrame) -> DataFrame:
    """Return each `node` with its component's minimum node ID (`lowest`) and `size`."""
    members = StagedFrame(node_labels.select("node", "label")).rows
    component_stats = StagedFrame(
        members.groupBy("label").agg(
            F.min("node").alias("lowest"), F.count("*").alias("size")
        )
    )
    joined = join_lookup(
        members, component_stats.rows, "label", table_rows=component_stats.count
    )
    return joined.select("node", "lowest", "size")


def _to_undirected(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "least(src, dst) AS src", "greatest(src, dst) AS dst"
    ).distinct()


def join_node_attributes(edges: DataFrame, nodes: StagedFrame) -> DataFrame:
    """Join the attributes of both endpoints onto each edge as `src_<name>` and `dst_<name>`."""
    joined = edges
    for endpoint in ("src", "dst"):
        prefixed_cols = (
            endpoint if name == "node" else f"{endpoint}_{name}"
            for name in nodes.rows.columns
        )
        lookup = nodes.rows.toDF(*prefixed_cols)
        joined = join_lookup(
            joined, lookup, endpoint, table_rows=nodes.count, keys_from=edges
        )
    return joined


def _propagate_min_labels(graph: StagedFrame, seed: int) -> StagedFrame:
    """Find each `node`'s minimum-rank `ancestor` and `descendant`, including the node itself.

    Nodes that lack incoming or outgoing edges cannot be on a cycle and are filtered out up front.
    """
    state = StagedFrame(
        add_reverse_edges(graph.rows)
        .groupBy("src")
        .agg(F.expr("min(forward) != max(forward) AS passes_on"))
        .filter("passes_on")
        .selectExpr(
            "src AS node", "src AS ancestor", "src AS descendant", "true AS changed"
        )
    )
    if not state.count:
        return state
    with Adjacency(add_reverse_edges(graph.rows), 2 * graph.count) as adjacency:
        for step in count(1):
            candidates = adjacency.follow(state.rows.filter("changed")).selectExpr(
                "dst AS node",
                "if(forward, ancestor, NULL) AS ancestor",
                "if(forward, NULL, descendant) AS descendant",
            )
            if step > _STEPS_BEFORE_SHORTCUTS:
                candidates = union_all(
                    [
                        candidates,
                        *(
                            _get_shortcut_candidates(state, name)
                            for name in _LABEL_COLUMNS
                        ),
                    ]
                )
            updated = _update_min_labels(state.rows, candidates, seed)
            state = state.advance(updated, changes=F.count_if("changed"))
            if not state.metrics["changes"]:
                break
    return state


def _update_min_labels(nodes: DataFrame, candidates: DataFrame, seed: int) -> DataFrame:
    """Pick each node's minimum-rank ancestor and descendant from current and candidate labels."""
    current_labels = nodes.selectExpr(
        "node", *_LABEL_COLUMNS, *(f"{name} AS old_{name}" for name in _LABEL_COLUMNS)
    )
    min_label_aggs = (
        F.expr(
            f"min_by({name}, xxhash64({seed}, {name})) FILTER (WHERE {name} IS NOT NULL) AS {name}"
        )
        for name in _LABEL_COLUMNS
    )
    changed_sql = "ancestor != old_ancestor OR descendant != old_descendant AS changed"
    return (
        union_all([current_labels, candidates])
        .groupBy("node")
        .agg(
            *min_label_aggs,
            *(F.expr(f"max(old_{name}) AS old_{name}") for name in _LABEL_COLUMNS),
        )
        .filter("old_ancestor IS NOT NULL")
        .selectExpr("node", *_LABEL_COLUMNS, changed_sql)
    )


def _get_shortcut_candidates(state: StagedFrame, label_col: str) -> DataFrame:
    """Return each node's ancestor's ancestor, or descendant's descendant (pointer jumping)."""
    next_hop = state.rows.selectExpr(f"node AS {label_col}", f"{label_col} AS beyond")
    joined = join_lookup(
        state.rows.select("node", label_col),
        next_hop,
        label_col,
        table_rows=state.count,
    )
    return joined.selectExpr("node", f"beyond AS {label_col}")
