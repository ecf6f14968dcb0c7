"""Connected components of an undirected graph."""

from pyspark.sql import DataFrame

from airtally.functions.sql import aggregate, explode_records, project
from airtally.operators.lineage import checkpoint, checkpoint_with_count


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge list (``a``, ``b``) with a representative node of its ``component``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each node maps to the lowest-hashing
    node among itself and its neighbours, and these representatives are the next iteration's nodes. The
    graph shrinks by a constant factor each time, so even long chains take O(log n) iterations.
    """
    edges, n_edges = checkpoint(edges), None
    mappings = []
    while n_edges != 0:
        mappings.append(checkpoint(_choose_representatives(edges, seed=len(mappings))))
        edges, n_edges = checkpoint_with_count(_contract_edges(mappings[-1], edges))
    labels_df = mappings.pop()
    for mapping_df in reversed(mappings):
        parent_labels_df = project(labels_df, component="node", merged="component")
        joined_df = mapping_df.join(parent_labels_df, "component", "left")
        labels_df = project(joined_df, "node", component="coalesce(merged, component)")
    return labels_df


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    endpoints_df = project(
        edges,
        explode_records([{"node": "a"}, {"node": "b"}]),
        choice=f"IF(xxhash64(a, {seed}) < xxhash64(b, {seed}), a, b)",
    )
    return aggregate(
        endpoints_df, "node", component=f"min_by(choice, xxhash64(choice, {seed}))"
    )


def _contract_edges(mapping_df: DataFrame, edges: DataFrame) -> DataFrame:
    joined_df = edges.join(project(mapping_df, a="node", x="component"), "a").join(
        project(mapping_df, b="node", y="component"), "b"
    )
    return project(
        joined_df.filter("x <> y"), a="least(x, y)", b="greatest(x, y)"
    ).distinct()
