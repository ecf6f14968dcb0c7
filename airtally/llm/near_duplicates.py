"""Near-duplicate detection using circulant MinHash LSH and exact Jaccard verification.

Buckets are never expanded into all pairs, and their size is not capped:

1. Documents with identical shingle sets are deduplicated using partial aggregation.
2. Each member of a bucket is compared with the bucket's anchor, its most central member.
3. If a bucket's members still span several components, an exact prefix filter on their rarest
   shingles (Xiao et al., 2008) generates the remaining candidate pairs, which are then verified.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from airtally.functions.sql import aggregate, derive, project
from airtally.llm.bloom import bloom_filter_join
from airtally.llm.frames import apply_preserving_columns
from airtally.llm.kernels import to_utf8_bytes, with_kernel_columns
from airtally.llm.link_groups import find_document_components
from airtally.llm.minhash import CirculantMinHash, SimilarityConfig
from airtally.operators.lineage import Measured, checkpoint
from airtally.operators.lookup import join_summary

# An anchor with more candidates than this is sharded across several tasks.
CANDIDATES_PER_SHARD = 64


def group_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the minimum id in a connected component of near-duplicates, and only that
    document is kept. A null or empty text has no shingles and matches nothing. Texts are never
    truncated. Rows that share an id are one document, which can match on any of its texts. A row with
    a null id matches nothing, has a null component and is kept. Other columns are ignored, and empty
    input produces empty output.
    """
    texts = documents.select(
        documents["doc_id"].cast("bigint").alias("doc_id"),
        to_utf8_bytes("text").alias("text"),
    )
    minhash = CirculantMinHash(similarity)
    sketches = checkpoint(
        with_kernel_columns(texts, minhash.sketch, minhash.SCHEMA).drop("text")
    )

    duplicate_edges, unique_sketches = _deduplicate_shingle_sets(
        sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    )
    members = _get_bucket_members(unique_sketches)
    candidate_ids = Measured.of(
        project(members, doc_id="explode(array(doc_id, anchor))").distinct()
    )
    texts = checkpoint(
        bloom_filter_join(texts, candidate_ids, "doc_id", "semi").distinct()
    )

    edges = checkpoint(_verify_candidate_pairs(members, texts, similarity))
    unresolved = Measured.of(
        _find_unresolved_documents(members, find_document_components(edges))
    )
    if unresolved.n_rows:
        candidates = _generate_candidate_pairs(
            texts.join(unresolved.join_side, "doc_id"), similarity
        )
        edges = edges.union(_verify_candidate_pairs(candidates, texts, similarity))

    with_components = sketches.join(
        find_document_components(edges.union(duplicate_edges)), "doc_id", "left"
    )
    return project(
        with_components,
        "doc_id",
        "n_shingles",
        component_id="coalesce(component_id, doc_id)",
        kept="coalesce(component_id = doc_id, true)",
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the documents kept by ``group_near_duplicates``, with all columns unchanged.

    Rows with the same id and text are deduplicated deterministically.
    """

    def deduplicate(df: DataFrame) -> DataFrame:
        components = group_near_duplicates(df, similarity).filter("doc_id IS NOT NULL")
        doc_stats = aggregate(
            components, "doc_id", kept="bool_and(kept)", n_rows="count(*)"
        )
        affected_ids = Measured.of(doc_stats.filter("NOT kept OR n_rows > 1"))
        repeated_ids = Measured.of(affected_ids.rows.filter("kept"))
        unaffected_rows = bloom_filter_join(df, affected_ids, "doc_id", "anti")
        if not repeated_ids.n_rows:
            return unaffected_rows
        ranked = derive(
            derive(
                bloom_filter_join(df, repeated_ids, "doc_id", "semi"),
                content="xxhash64(to_json(struct(*)))",
            ),
            copy="row_number() OVER (PARTITION BY doc_id, text ORDER BY content)",
        )
        return unaffected_rows.unionByName(ranked.filter("copy = 1").select(df.columns))

    return apply_preserving_columns(documents, deduplicate)


def _deduplicate_shingle_sets(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return edges linking each duplicate to the minimum id with the same set, and the remaining sketches."""
    id_ranges = aggregate(
        sketches, "set_digest", original="min(doc_id)", last="max(doc_id)"
    )
    paired = join_summary(sketches, id_ranges.filter("original < last"), ["set_digest"])
    duplicates = checkpoint(
        paired.filter("doc_id <> original").select("original", "doc_id", "set_digest")
    )
    unique_sketches = sketches.join(duplicates, ["doc_id", "set_digest"], "anti")
    return project(duplicates, a="original", b="doc_id"), unique_sketches


def _get_bucket_members(sketches: DataFrame) -> DataFrame:
    """Return the non-anchor members of each shared bucket, with its ``anchor`` and size (``crowd``).

    The anchor is the member whose shared buckets have the largest total size over all bands. Among
    edited copies that is the one closest to the source, which matches the most members.
    """
    entries = project(sketches, "doc_id", bucket="explode(buckets)")
    bucket_sizes = aggregate(entries, "bucket", crowd="count(*)").filter("crowd > 1")
    members = join_summary(entries, bucket_sizes, ["bucket"])
    members = checkpoint(
        derive(members, company="sum(crowd) OVER (PARTITION BY doc_id)")
    )
    anchors = aggregate(members, "bucket", anchor="max(struct(company, doc_id)).doc_id")
    return checkpoint(
        join_summary(members, anchors, ["bucket"])
        .filter("doc_id <> anchor")
        .drop("company")
    )


def _find_unresolved_documents(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members that share a bucket with a non-anchor member from another component."""
    labelled = members.filter("crowd > 2").join(components, "doc_id", "left")
    labelled = project(
        labelled, "bucket", "doc_id", component_id="coalesce(component_id, doc_id)"
    )
    buckets = aggregate(
        labelled, "bucket", mixed="min(component_id) < max(component_id)"
    )
    unresolved = join_summary(labelled, buckets.filter("mixed"), ["bucket"])
    return unresolved.select("doc_id", "component_id").distinct()


def _generate_candidate_pairs(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Generate cross-component candidate pairs, including every such pair that meets the threshold.

    Only documents outside a shingle's largest component probe for matches, which avoids a self-join
    within a large cluster of duplicates.
    """
    prefix_index = checkpoint(_select_prefix_shingles(texts, similarity))
    component_stats = aggregate(
        prefix_index, "shingle", "component_id", n="count(*)", size="min(size)"
    )
    shingle_stats = aggregate(
        component_stats,
        "shingle",
        largest="max(struct(n, component_id)).component_id",
        least_size="min(size)",
        crowd="sum(n)",
        n_groups="count(*)",
    )
    cross_component_entries = join_summary(
        prefix_index, shingle_stats.filter("n_groups > 1"), ["shingle"]
    )
    probes = project(
        cross_component_entries.filter(
            "component_id <> largest AND reach >= least_size"
        ),
        "shingle",
        "largest",
        "crowd",
        anchor="doc_id",
        own="struct(component_id, size, reach)",
    )
    return (
        checkpoint(probes)
        .join(prefix_index, "shingle")
        .filter(
            "(component_id = largest OR component_id > own.component_id)"
            " AND size <= own.reach AND own.size <= reach"
        )
    )


def _select_prefix_shingles(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each document's prefix: the shingles that could be the rarest one shared with a match.

    Given the rarest shared shingle, the overlap is at most ``rest``, the number of the document's
    shingles from that one to the most frequent. This gives ``reach``, an upper bound on the match's size.
    """

    def hash_shingles(batch: list[bytes]) -> list[tuple]:
        return [(similarity.hashes(text).view(np.int64),) for text in batch]

    shingle_sets = with_kernel_columns(
        derive(texts, version="xxhash64(text)"), hash_shingles, "shingles ARRAY<BIGINT>"
    )
    with_sizes = derive(shingle_sets.drop("text"), size="bigint(size(shingles))")
    entries = derive(with_sizes, shingle="explode(shingles)").drop("shingles")
    frequencies = aggregate(entries, "shingle", frequency="count(*)").filter(
        "frequency > 1"
    )
    ranked = derive(
        join_summary(entries, frequencies, ["shingle"]),
        rest="bigint(row_number() OVER (PARTITION BY doc_id, version ORDER BY frequency DESC, shingle))",
    )
    percent = similarity.percent
    return project(
        ranked.filter(f"100 * rest >= {percent} * size"),
        "shingle",
        "doc_id",
        "component_id",
        "size",
        reach=f"rest * {100 + percent} DIV {percent} - size",
    )


def _verify_candidate_pairs(
    candidates: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return an edge for each ``anchor``-``doc_id`` pair whose exact Jaccard similarity meets the threshold."""
    pairs = aggregate(
        candidates,
        "anchor",
        "doc_id",
        shards=f"ceil(max(crowd) / {CANDIDATES_PER_SHARD})",
    )
    sharded = derive(pairs, shard="pmod(xxhash64(doc_id), shards)")
    shard_members = project(
        sharded, "anchor", "shard", doc_id="explode(array(anchor, doc_id))"
    ).distinct()
    sorted_texts = (
        shard_members.join(texts.hint("merge"), "doc_id")
        .selectExpr(
            "anchor", "shard", "doc_id", "text", "doc_id <> anchor AS is_partner"
        )
        .repartition("anchor", "shard")
        .sortWithinPartitions("anchor", "shard", "is_partner")
    )
    return sorted_texts.mapInArrow(
        partial(_compare_with_anchors, similarity), "a BIGINT, b BIGINT"
    )


def _compare_with_anchors(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare each shard's candidates with its anchor, retaining only the anchor's shingle sets in memory."""
    current_shard, anchor_sets = None, []
    for batch in batches:
        edges = []
        for anchor, shard, doc_id, text, is_candidate in zip(
            *batch.to_pydict().values()
        ):
            if (anchor, shard) != current_shard:
                current_shard, anchor_sets = (anchor, shard), []
            shingles = similarity.shingles(text)
            if not is_candidate:
                anchor_sets.append(shingles)
            elif any(
                similarity.holds(shingles, anchor_set) for anchor_set in anchor_sets
            ):
                edges.append({"a": anchor, "b": doc_id})
        if edges:
            yield pa.RecordBatch.from_pylist(edges)
