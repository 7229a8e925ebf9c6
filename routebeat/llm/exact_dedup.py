"""Exact deduplication of texts that are identical after collapsing each run of whitespace to one space.

Texts are compared by SHA-256 digest. For hot digests, the id to keep is broadcast, so their duplicates are resolved
map-side; only the remaining digests, none of them hot, are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from routebeat.functions import literal, named
from routebeat.llm.frames import TEXT, pack_rows, unpack_rows
from routebeat.llm.hot_keys import find_heavy_hitters, with_group_totals
from routebeat.operators.ordering import top_per_group
from routebeat.workspace import materialize

# In Spark regexes this class is ASCII-only: space, plus the five characters from tab to carriage return.
WHITE_SPACE_PATTERN = r"\s+"
DIGEST = (
    f"unhex(sha2(regexp_replace({TEXT}, {literal(WHITE_SPACE_PATTERN)}, ' '), 256))"
)


def _compute_digests(docs: DataFrame) -> DataFrame:
    return materialize(docs.select("doc_id", *named(digest=DIGEST)))


def label_exact_duplicates(docs: DataFrame, counters: int | None = None) -> DataFrame:
    """Return doc_id, `keep_id` (the smallest id with the same text), group_size, kept and text_sha256 for every row.

    Text is never shuffled. Null and empty texts are duplicates of each other. Repeated rows each count toward the
    group size, and each is `kept` if its id equals `keep_id`. `counters` is the size of the Misra-Gries summary; it
    only affects whether a digest is broadcast or shuffled.
    """
    groups = with_group_totals(
        _compute_digests(docs), "digest", counters, keep_id="min(doc_id)"
    )
    label_cols = named(kept="doc_id <=> keep_id", text_sha256="lower(hex(digest))")
    return groups.select("doc_id", "keep_id", "group_size", *label_cols)


def drop_exact_duplicates(docs: DataFrame, counters: int | None = None) -> DataFrame:
    """Keep exactly one unchanged row per text: the one with the smallest id, even if that row is repeated."""
    hot_digests = find_heavy_hitters(
        _compute_digests(docs), "digest", counters, keep_id="min(doc_id)"
    )
    joined = pack_rows(docs, doc_id="doc_id", digest=DIGEST).join(
        hot_digests, "digest", "left"
    )
    candidates = joined.filter("group_size IS NULL OR doc_id <=> keep_id").select(
        "row", "doc_id", "digest"
    )
    return unpack_rows(top_per_group(candidates, ["digest"], ["doc_id NULLS LAST"], 1))
