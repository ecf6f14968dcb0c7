"""Connected components of a document graph, each identified by its minimum document id."""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame

from airtally.functions.sql import aggregate, project
from airtally.operators.components import connected_components
from airtally.operators.lineage import checkpoint, checkpoint_with_count
from airtally.operators.lookup import join_summary

EDGES_PER_BLOCK = 250_000


def find_document_components(
    edges: DataFrame, edges_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Map each ``doc_id`` in the edges ``a``-``b`` to ``component_id``, the minimum id in its component.

    Duplicates mostly form star graphs, so each block of edges is first contracted locally. The
    distributed connected components step then only has to merge components that span blocks.
    """
    edges, n_edges = checkpoint_with_count(edges.select("a", "b"))
    n_blocks = max(1, math.ceil(n_edges / edges_per_block))
    contract = partial(_contract_blocks, edges_per_block)
    block_components = checkpoint(
        edges.coalesce(n_blocks).mapInArrow(
            contract, "doc_id BIGINT, component_id BIGINT"
        )
    )
    return (
        block_components if n_blocks == 1 else _merge_block_components(block_components)
    )


def _merge_block_components(block_components: DataFrame) -> DataFrame:
    min_roots = checkpoint(
        aggregate(block_components, "doc_id", node="min(component_id)")
    )
    cross_block_edges = project(
        block_components.join(min_roots, "doc_id"), a="node", b="component_id"
    ).filter("a <> b")
    merged = checkpoint(connected_components(cross_block_edges.distinct()))
    component_ids = join_summary(
        merged, aggregate(merged, "component", smallest="min(node)"), ["component"]
    )
    labelled = min_roots.join(component_ids, "node", "left")
    return checkpoint(
        project(labelled, "doc_id", component_id="coalesce(smallest, node)")
    )


def _contract_blocks(
    size: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    edges = (edge for batch in batches for edge in zip(*batch.to_pydict().values()))
    while roots := _union_find_roots(islice(edges, size)):
        yield pa.record_batch(
            {"doc_id": list(roots), "component_id": list(roots.values())}
        )


def _union_find_roots(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = parents[parent]
            node = parent
        return node

    for a, b in edges:
        min_root, max_root = sorted((find_root(a), find_root(b)))
        parents[max_root] = min_root
    return {node: find_root(node) for node in parents}
