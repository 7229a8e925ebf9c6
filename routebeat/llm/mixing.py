"""Mix sources to target weights using Poisson resampling.

A source's sampling rate is the average number of copies per document needed to reach its target share. Each
document's copy count is drawn from a Poisson distribution with that mean. The draw is seeded by a hash of the
document, so it needs no coordination and is deterministic across runs, retries and partitionings.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routebeat.functions import named
from routebeat.llm.frames import SIZE, TEXT, pack_rows, unpack_rows
from routebeat.operators.joins import lookup_join
from routebeat.session import get_shuffle_partitions
from routebeat.sources.tables import local_table
from routebeat.workspace import materialize

# Wrap the source in a struct to make the join key null-safe.
SOURCE_KEY = "named_struct('name', string(source))"


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    smoothing: float = 0.5,
    epochs: float = 1.0,
    size: str = SIZE,
) -> DataFrame:
    """Return source_size, target_share and the sampling `rate` needed to reach that share for each `source`.

    Shares are `weights` normalized over the sources present; unlisted sources get zero. Without weights, shares are
    proportional to source size raised to the power `smoothing`, which upsamples small sources. The mix is `epochs`
    times the size of the corpus. `size` is a SQL expression: bytes by default, or "1" to mix by document count.
    Documents with a null source are treated as a separate source.
    """
    if not all(
        0 <= value < math.inf
        for value in (epochs, smoothing, *(weights or {}).values())
    ):
        raise ValueError(
            "Weights, smoothing and epochs must be finite and not negative"
        )
    doc_sizes = docs.select(*named(source="string(source)", size=size))
    sources = doc_sizes.groupBy("source").agg(
        *named(source_size="coalesce(sum(size), 0)")
    )
    if weights is None:
        weighted = sources.select(
            "*", *named(weight=f"pow(source_size, {float(smoothing)}D)")
        )
    else:
        weight_rows = [
            {"name": name, "weight": float(weight)} for name, weight in weights.items()
        ]
        weights_df = local_table(
            docs.sparkSession, "name string, weight double", weight_rows
        )
        weighted = sources.join(
            F.broadcast(weights_df), F.expr("source <=> name"), "left"
        )
    weighted = materialize(weighted)
    total_size, total_weight = weighted.selectExpr(
        "coalesce(sum(source_size), 0)", "coalesce(sum(weight), 0)"
    ).first()
    share = f"coalesce(try_divide(weight, {total_weight}D), 0D)"
    rate = f"coalesce(try_divide({share} * {float(epochs * total_size)}D, source_size), 0D)"
    return weighted.select(
        "source", "source_size", *named(target_share=share, rate=f"round({rate}, 12)")
    )


def _hash_to_uniform(hash_expr: str) -> str:
    """Build a SQL expression that maps a 64-bit hash to the open interval (0, 1), preserving order."""
    return f"((shiftright({hash_expr}, 12) + 0.5D) / {2**52}D + 0.5D)"


def poisson_quantile(rate: str, probability: str) -> str:
    """Build a SQL expression for the smallest count at which the Poisson CDF reaches `probability`.

    Terms are computed in log space because the first ones underflow at high rates. The sum extends far enough into
    the tail that the remainder is below double precision.
    """
    return f"""aggregate(
        sequence(1, int({rate} + 10 * sqrt({rate})) + 12),
        named_struct('count', 0, 'log_term', -{rate}, 'reached', exp(-{rate})),
        (sofar, n) -> if(sofar.reached >= {probability}, sofar, named_struct(
            'count', n,
            'log_term', sofar.log_term + ln({rate} / n),
            'reached', sofar.reached + exp(sofar.log_term + ln({rate} / n)))),
        sofar -> sofar.count)"""


def replicate(
    docs: DataFrame, rates: DataFrame, seed: int = 0, numbered: bool = True
) -> DataFrame:
    """Replicate each document by its sampled count, in a global random order within and across partitions.

    If `numbered`, add a zero-based `copy_no` and the `shuffle_key` used for sorting. The keys are uniform, so range
    boundaries are known without sampling the corpus. Duplicate rows get the same count, and sources without a rate
    are dropped. Spark broadcasts the rates table if it is small; otherwise each source is spread over
    several tasks.
    """
    packed = pack_rows(
        docs, source_key=SOURCE_KEY, draw=f"xxhash64({seed}L, doc_id, {TEXT})"
    )
    joined = lookup_join(
        packed,
        rates.select(*named(source_key=SOURCE_KEY), "rate"),
        ["source_key"],
        spread_by="draw",
    )
    n_copies = poisson_quantile("rate", _hash_to_uniform("draw"))
    copies = joined.selectExpr(
        "row", "draw", f"posexplode(array_repeat(true, {n_copies})) AS (copy_no, _)"
    )
    keyed = copies.select(
        "row", "copy_no", *named(shuffle_key="xxhash64(draw, copy_no)")
    )
    n_partitions = get_shuffle_partitions(docs.sparkSession)
    shuffled = keyed.repartitionById(
        n_partitions, F.expr(f"int({_hash_to_uniform('shuffle_key')} * {n_partitions})")
    )
    return unpack_rows(
        shuffled.sortWithinPartitions("shuffle_key"),
        *(["copy_no", "shuffle_key"] if numbered else []),
    )
