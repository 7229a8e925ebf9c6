"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003), as column expressions.

Each n-gram of `gram` tokens gets a rolling hash. The minimum of each sliding window of `window` hashes is selected
(the rightmost on a tie), along with its position. Two texts that share a passage of `gram + window - 1` tokens are
therefore guaranteed to share a hash, whose positions locate the match. Fingerprinting requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from routebeat.functions import literal, named
from routebeat.llm.frames import pack_rows, unpack_rows
from routebeat.llm.hot_keys import with_group_totals
from routebeat.workspace import materialize

# Appending to an array copies it, so the rolling hash restarts after each block of this many n-grams.
GRAMS_PER_ROLLING_BLOCK = 16


def _let(name: str, value: str, body: str) -> str:
    """Bind `name` to `value` in the SQL expression `body`, evaluating it once however often a lambda uses it."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _rotate_left(value: str, shift: int) -> str:
    return f"(shiftleft({value}, {shift}) | shiftrightunsigned({value}, {64 - shift}))"


@dataclass(frozen=True)
class Winnowing:
    """Fingerprinting parameters. Tokens are the matches of `token_pattern` in the lowercased text.

    The default pattern matches words. Use `\\S` for character tokens, which suit scripts without spaces.
    """

    gram: int = 5
    window: int = 12
    token_pattern: str = r"\S+"

    def __post_init__(self) -> None:
        if not (1 <= self.gram < 64 and self.window >= 1):
            raise ValueError(
                "A gram has 1 to 63 tokens, and a window at least one gram"
            )

    @property
    def guarantee(self) -> int:
        """The guarantee threshold: shared passages of at least this many tokens are always detected."""
        return self.gram + self.window - 1

    def fingerprint(self, text: str) -> str:
        """Return SQL for the fingerprint of `text`: structs of 0-based token `position` and `hash`, in text order.

        The result is empty if the text is null or has no tokens. A text shorter than `gram` tokens counts as one
        n-gram, and fewer than `window` n-grams count as one window.
        """
        matches = f"regexp_extract_all(lower(coalesce({text}, '')), {literal(self.token_pattern)}, 0)"
        selected_hashes = f"transform({self._minima()}, at -> named_struct('position', at, 'hash', hashes[at]))"
        body = f"if(size(tokens) = 0, array(), {_let('hashes', self._gram_hashes(), selected_hashes)})"
        return _let("tokens", f"transform({matches}, token -> xxhash64(token))", body)

    def _gram_hashes(self) -> str:
        """Return SQL for a cyclic polynomial hash over `tokens`: each step rotates, removes one token and adds one."""
        seed = f"aggregate(slice(tokens, start + 1, {self.gram}), 0L, (bits, token) -> {_rotate_left('bits', 1)} ^ token)"
        outgoing = _rotate_left("tokens[start + size(rolled) - 1]", self.gram)
        step = f"array_append(rolled, {_rotate_left('element_at(rolled, -1)', 1)} ^ {outgoing} ^ entering)"
        incoming = (
            f"slice(tokens, start + {self.gram + 1}, {GRAMS_PER_ROLLING_BLOCK - 1})"
        )
        block = f"aggregate({incoming}, array({seed}), (rolled, entering) -> {step})"
        block_starts = f"sequence(0, greatest(size(tokens) - {self.gram}, 0), {GRAMS_PER_ROLLING_BLOCK})"
        return f"flatten(transform({block_starts}, start -> {block}))"

    def _minima(self) -> str:
        """Return SQL for the positions of the window minima in `hashes`. Each pass merges two windows to double the width."""
        positions = "sequence(0, size(hashes) - 1)"
        width = 1
        while width < self.window:
            shift = min(width, self.window - width)
            argmin = (
                "(early, late) -> if(get(hashes, late) <= hashes[early], late, early)"
            )
            positions = _let(
                "best",
                positions,
                f"zip_with(best, slice(best, {shift + 1}, size(best)), {argmin})",
            )
            width += shift
        return f"array_distinct(slice({positions}, 1, greatest(size(hashes) - {self.window - 1}, 1)))"


def jaccard_similarity(left: str, right: str) -> str:
    """Return SQL for the Jaccard similarity (0 to 1) of two fingerprints' hash sets. Two empty fingerprints score 1."""
    intersection_size, union_size = (
        f"size({set_op}({left}.hash, {right}.hash))"
        for set_op in ("array_intersect", "array_union")
    )
    return f"coalesce(try_divide({intersection_size}, {union_size}), 1D)"


def format_fingerprint(fingerprint: str) -> str:
    """Return SQL that formats a fingerprint as comma-separated `position:hash` pairs, with hexadecimal hashes."""
    return f"array_join(transform({fingerprint}, print -> concat(print.position, ':', hex(print.hash))), ',')"


def compare_texts(
    df: DataFrame, other_columns: Sequence[str] = (), method: Winnowing = Winnowing()
) -> DataFrame:
    """Add the `fingerprint` of `text` and, for each X in `other_columns`, `X_fingerprint` and the similarity `near_X`."""
    source_columns = {"fingerprint": "text"} | {
        f"{name}_fingerprint": name for name in other_columns
    }
    similarities = {
        f"near_{name}": jaccard_similarity("fingerprint", f"{name}_fingerprint")
        for name in other_columns
    }
    fingerprinted = pack_rows(
        df, **{name: method.fingerprint(text) for name, text in source_columns.items()}
    )
    return unpack_rows(
        fingerprinted.select("*", *named(**similarities)),
        *source_columns,
        *similarities,
    )


def find_shared_passages(docs: DataFrame, method: Winnowing = Winnowing()) -> DataFrame:
    """Find passages duplicated from earlier documents: doc_id, position, and the n-gram's first_id and first_position.

    Each occurrence is matched only to the first, so a passage in a million documents yields a million rows per
    hash. Rows with a null doc_id are dropped.
    """
    fingerprints = materialize(
        docs.filter("doc_id IS NOT NULL").selectExpr(
            "doc_id", f"inline({method.fingerprint('text')})"
        )
    )
    occurrences = with_group_totals(
        fingerprints, "hash", first="min(struct(doc_id, position))"
    )
    first_occurrence = named(first_id="first.doc_id", first_position="first.position")
    return occurrences.filter("doc_id > first.doc_id").select(
        "doc_id", "position", *first_occurrence
    )
