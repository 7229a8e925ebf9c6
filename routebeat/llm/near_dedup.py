"""Near-duplicate detection using MinHash LSH with odd sketches.

1. Compute a MinHash summary per text, and collapse identical shingle sets into one node keyed by the minimum id.
2. Treat nodes that share an LSH band as candidate pairs, filter them by odd sketch distance, and cluster the rest.
3. Verify each cluster with exact Jaccard similarity, and compute connected components over the confirmed edges.

Buckets and clusters have no size limit; `linking` splits large ones. A text is shuffled only to its cluster, not
to every bucket or candidate pair. When boilerplate puts many dissimilar texts in one bucket or cluster,
`rare_shingles` regroups them without losing any edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from routebeat.functions import named
from routebeat.llm.batches import map_chunks
from routebeat.llm.frames import TEXT_BYTES, pack_rows, unpack_rows
from routebeat.llm.hot_keys import with_group_totals
from routebeat.llm.linking import Regroup, link_within_groups
from routebeat.llm.rare_shingles import rare_shingle_groups
from routebeat.llm.sketches import SUMMARY_TYPE, SimilaritySettings, Sketcher
from routebeat.operators.graphs import connected_components
from routebeat.operators.unions import union_all
from routebeat.workspace import materialize

BLOCK_NODES = 512
# When sizing blocks of texts, a node with more shingles than this is weighted proportionally higher.
NODE_SHINGLES = 384


def _find_candidate_clusters(
    nodes: DataFrame, sketcher: Sketcher, block_nodes: int, regroup: Regroup
) -> DataFrame:
    buckets = nodes.selectExpr("explode(bands) AS group", "node", "1L AS weight")
    sketches = nodes.selectExpr("node", "sketch AS payload")
    return connected_components(
        link_within_groups(buckets, sketches, sketcher.verify, block_nodes, regroup)
    )


def _verify_clusters(
    texts: DataFrame,
    nodes: DataFrame,
    clusters: DataFrame,
    similarity: SimilaritySettings,
    block_nodes: int,
    regroup: Regroup,
) -> DataFrame:
    weights = nodes.groupBy("node").agg(
        *named(weight=f"greatest(max(n_shingles), {NODE_SHINGLES})")
    )
    members = materialize(
        texts.join(
            clusters.toDF("node", "group").join(weights, "node"), "node"
        ).distinct()
    )
    payloads = members.select("node", "payload")
    block_weight = block_nodes * NODE_SHINGLES
    edges = link_within_groups(
        members.drop("payload"), payloads, similarity.confirm, block_weight, regroup
    )
    return connected_components(edges)


def label_near_duplicates(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the minimum id in its connected component) and `kept` per row.

    Texts with no words never match. Rows that share an id are treated as one document, which matches whatever any
    of them matches. A row with a null id only matches an identical shingle set; otherwise it is kept with a null
    component. `block_nodes` limits how many nodes a task compares at once and does not affect the result.
    """
    sketcher = Sketcher(similarity)
    summary = map_chunks(sketcher.summarize, TEXT_BYTES, SUMMARY_TYPE).alias("summary")
    summaries = materialize(
        docs.select(*named(doc_id="bigint(doc_id)"), summary).select(
            "doc_id", "summary.*"
        )
    )
    nodes = materialize(
        summaries.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("set_digest")
        .agg(
            *named(
                node="min(doc_id)",
                n_shingles="max(n_shingles)",
                bands="first(bands)",
                sketch="first(sketch)",
            )
        )
    )
    texts = docs.select(*named(node="bigint(doc_id)", payload=TEXT_BYTES))

    def regroup(skewed_nodes: DataFrame) -> DataFrame:
        return rare_shingle_groups(
            texts.join(skewed_nodes, "node", "left_semi"), similarity
        )

    clusters = _find_candidate_clusters(nodes, sketcher, block_nodes, regroup)
    components = _verify_clusters(
        texts, nodes, clusters, similarity, block_nodes, regroup
    )

    # Add each matched shingle set's component id as an extra row, so min(doc_id) propagates it to the set's rows.
    component_rows = nodes.join(components, "node").selectExpr(
        "set_digest", "component AS doc_id"
    )
    combined = union_all(
        [
            summaries.select("set_digest", "doc_id", "n_shingles"),
            materialize(component_rows),
        ]
    )
    with_min_id = with_group_totals(
        combined, "set_digest", first_id="min(doc_id)"
    ).filter("n_shingles IS NOT NULL")
    labels = with_min_id.select(
        "doc_id",
        "n_shingles",
        *named(component_id="if(n_shingles > 0, first_id, doc_id)"),
    )
    return labels.select("*", *named(kept="doc_id <=> component_id"))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return the original rows of the lowest-id document in each component, plus all rows with a null id."""
    duplicate_ids = materialize(
        label_near_duplicates(docs, similarity).filter("NOT kept").select("doc_id")
    )
    return unpack_rows(
        pack_rows(docs, doc_id="doc_id").join(duplicate_ids, "doc_id", "left_anti")
    )
