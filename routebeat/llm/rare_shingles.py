"""Regroup texts by their rarest shingles, to split large candidate groups that mostly share boilerplate.

Implements prefix filtering (Chaudhuri, Ganti and Kaushik, 2006). At threshold t, a near-duplicate lacks at most
(1 - t) * n of a text's n shingles. So under a global shingle order, the prefixes of length floor((1 - t) * n) + 1
of any two near-duplicates overlap. Ordering by ascending frequency favours distinctive shingles over boilerplate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from routebeat.functions import named
from routebeat.llm.batches import map_chunks
from routebeat.llm.hot_keys import with_group_totals
from routebeat.llm.sketches import SimilaritySettings, Sketcher
from routebeat.operators.ordering import over
from routebeat.session import get_shuffle_partitions
from routebeat.workspace import materialize


def rare_shingle_groups(texts: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Return (group, node) rows such that every near-duplicate pair shares a group.

    `texts` has columns `node` and `payload` (UTF-8 text). A node may have several texts; duplicate rows are ignored.
    Texts with no shingles, or with only unique shingles in their prefix, get no group. Identical groups are merged.
    """
    partitioned = texts.distinct().repartition(
        get_shuffle_partitions(texts.sparkSession), "node"
    )
    hashes = map_chunks(
        Sketcher(similarity).shingle_lists, "payload", "array<bigint>"
    ).alias("shingles")
    shingle_sets = partitioned.select(
        "node", *named(text_hash="xxhash64(node, payload)"), hashes
    )
    prefix_len = f"size(shingles) * {100 - similarity.percent}L div 100 + 1"
    shingles = materialize(
        shingle_sets.select(
            "node", "text_hash", *named(n_kept=prefix_len, shingle="explode(shingles)")
        )
    )
    rank_expr = f"row_number() {over(['node', 'text_hash'], ['group_size', 'shingle'])}"
    ranked = with_group_totals(shingles, "shingle").select("*", *named(place=rank_expr))
    prefixes = materialize(
        ranked.filter("place <= n_kept AND group_size > 1").select(
            "node", "text_hash", "shingle"
        )
    )
    groups = with_group_totals(prefixes, "shingle", group="bit_xor(text_hash)")
    return groups.filter("group_size > 1").select("group", "node").distinct()
