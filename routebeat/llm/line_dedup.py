"""Line-level deduplication: shared lines, such as menus and licences, are kept only in the first document with them.

Lines are split on line feeds, and compared after trimming whitespace and lowercasing ASCII letters. Duplicate
detection shuffles only hashes and positions. It produces a bitmap per document, which can be stored, inspected and
applied to the texts later.

A keep bitmap has one bit per line, packed into 64-bit words, and is compressed by omitting all-ones words. The
remaining words are stored as a sorted array of structs, each with its index `word` and its `bits`.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame

from routebeat.functions import literal, named
from routebeat.llm.frames import TEXT, WHITE_SPACE, pack_rows, unpack_rows
from routebeat.llm.hot_keys import find_heavy_hitters
from routebeat.operators.ordering import over
from routebeat.workspace import materialize

MIN_LINE_CHARS = 10
LINE_FEED = literal("\n")
LINES = f"split({TEXT}, {LINE_FEED})"
# The join key includes the text hash, so a bitmap is never applied to a different text with the same id.
DOCUMENT_KEY = {"doc_id": "doc_id", "text_hash": f"xxhash64({TEXT})"}
READING_ORDER = ["doc_id NULLS LAST", "line_no"]
CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"

# `lower` is much faster, but would also change non-ASCII letters.
_ASCII_LOWER = (
    f"translate(line, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
)
_LINE_KEY = f"if(octet_length(line) = length(line), lower(line), {_ASCII_LOWER})"

# For each stored word, keep all lines in the gap since the previous word, then filter its own 64 lines by its bits.
_GAP_START = "64 * coalesce(get(keep_bitmap, at - 1).word + 1, 0)"
_KEPT_LINES = f"""concat(
    flatten(transform(keep_bitmap, (entry, at) -> concat(
        slice(lines, {_GAP_START} + 1, 64 * entry.word - {_GAP_START}),
        filter(slice(lines, 64 * entry.word + 1, 64), (line, bit) -> getbit(entry.bits, bit) = 1)))),
    slice(lines, 64 * (element_at(keep_bitmap, -1).word + 1) + 1, size(lines)))"""


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    return (
        docs.select(*named(**DOCUMENT_KEY, lines=LINES))
        .selectExpr(*DOCUMENT_KEY, "posexplode_outer(lines) AS (line_no, line)")
        .select(
            *DOCUMENT_KEY,
            "line_no",
            *named(line=f"btrim(line, {literal(WHITE_SPACE)})"),
        )
        .filter(f"length(line) >= {min_chars}")
        .select(
            *DOCUMENT_KEY,
            "line_no",
            *named(line_hash=f"unhex(left(sha2({_LINE_KEY}, 256), 32))"),
        )
    )


def _find_duplicate_lines(lines: DataFrame, counters: int | None) -> DataFrame:
    """Return lines that also occur in an earlier document. Hot keys use a broadcast join and skip the sort."""
    hot_keys = find_heavy_hitters(lines, "line_hash", counters, first_id="min(doc_id)")
    non_hot_lines = lines.join(hot_keys, "line_hash", "left_anti").repartitionByRange(
        "line_hash"
    )
    first_id = f"first(doc_id) {over(['line_hash'], READING_ORDER, CUMULATIVE_FRAME)}"
    windowed = non_hot_lines.select("*", *named(first_id=first_id))
    return windowed.unionByName(
        lines.join(hot_keys, "line_hash").drop("group_size")
    ).filter("NOT doc_id <=> first_id")


def build_keep_bitmaps(
    docs: DataFrame, min_chars: int = MIN_LINE_CHARS, counters: int | None = None
) -> DataFrame:
    """Return doc_id, text_hash and keep_bitmap for each document with lines to drop.

    Lines shorter than `min_chars` code points are always kept, as are all repeats of a line within the first
    document that contains it. Rows with the same id, including null, are treated as one document.
    """
    duplicates = _find_duplicate_lines(
        materialize(_hash_lines(docs, min_chars)), counters
    )
    return (
        duplicates.select(*DOCUMENT_KEY, "line_no")
        .repartition(*DOCUMENT_KEY)
        .groupBy(*DOCUMENT_KEY, *named(word="shiftright(line_no, 6)"))
        .agg(*named(bits="~bit_or(shiftleft(1L, line_no % 64))"))
        .groupBy(*DOCUMENT_KEY)
        .agg(*named(keep_bitmap="sort_array(collect_list(struct(word, bits)))"))
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Filter the lines of each `text` by its bitmap, and add n_lines (the original count) and n_dropped.

    Text without a bitmap is unchanged, including null text, which counts as one line. Dropping all lines leaves "".
    """
    packed = pack_rows(docs, **DOCUMENT_KEY)
    joined = packed.join(
        bitmaps,
        [packed[name].eqNullSafe(bitmaps[name]) for name in DOCUMENT_KEY],
        "left",
    )
    with_lines = joined.select("row", "row.text", "keep_bitmap").select(
        "*", *named(lines=LINES)
    )
    filtered = with_lines.select(
        "*", *named(kept=f"if(keep_bitmap IS NULL, lines, {_KEPT_LINES})")
    )
    output_exprs = {
        "text": f"if(keep_bitmap IS NULL, text, array_join(kept, {LINE_FEED}))",
        "n_lines": "bigint(size(lines))",
        "n_dropped": "bigint(size(lines) - size(kept))",
    }
    return unpack_rows(filtered.select("row", *named(**output_exprs)), *output_exprs)
