"""Window operations for groups that may be too large for a single window partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from routebeat.functions import literal, named
from routebeat.operators.joins import lookup_join
from routebeat.period import Period
from routebeat.session import get_shuffle_partitions
from routebeat.workspace import materialize

PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
# Groups with more rows than this are split across tasks.
MAX_GROUP_ROWS = 100_000


def over(
    partition_by: Sequence[str], order_by: Sequence[str] = (), frame: str = ""
) -> str:
    """Build the `OVER` clause of a window function."""
    order_clause = f"ORDER BY {', '.join(order_by)}" if order_by else ""
    return f"OVER (PARTITION BY {', '.join(partition_by)} {order_clause} {frame})"


def top_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], limit: int
) -> DataFrame:
    """Return each group's top `limit` rows by the SQL sort expressions `order_by`, numbered from 1 in `rank_no`.

    For small limits, Spark applies the limit to each input partition before the shuffle. Above its threshold,
    the limit is first applied per salt bucket, so that no task sorts an entire group.
    """
    spark = df.sparkSession

    def take_top_n(candidates: DataFrame, partition_by: Sequence[str]) -> DataFrame:
        ranked_df = candidates.selectExpr(
            "*", f"row_number() {over(partition_by, order_by)} AS rank_no"
        )
        return ranked_df.filter(f"rank_no <= {limit}")

    if limit > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        salt = (
            f"pmod(xxhash64({', '.join(df.columns)}), {get_shuffle_partitions(spark)})"
        )
        df = take_top_n(df, [*group_by, salt]).drop("rank_no")
    return take_top_n(df, group_by)


def _partition_by_range(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Range-partition rows and add the partition ID as `_slice`. Materialized because range bounds are sampled."""
    partitioned_df = df.repartitionByRange(*group_by, *order_by)
    return materialize(partitioned_df.selectExpr("*", "spark_partition_id() AS _slice"))


def _find_large_groups(df: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Return the keys of groups that have too many rows for a single task."""
    group_sizes = df.groupBy(*group_by).count()
    return materialize(
        group_sizes.filter(f"count > {MAX_GROUP_ROWS}").select(*group_by)
    )


def _rank_by_range_partition(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], alias: str
) -> DataFrame:
    """Compute `with_rank` for groups of any size.

    Ties are counted first, the distinct values are ranked within range partitions, and each partition's ranks
    are offset by the group's row count in the preceding partitions.
    """
    keys = [*group_by, *order_by]
    slice_key = [*group_by, "_slice"]
    value_counts = _partition_by_range(
        df.groupBy(*keys).agg(*named(_ties="count(*)")), group_by, order_by
    )
    offsets = (
        value_counts.groupBy(*slice_key)
        .agg(*named(_size="sum(_ties)"))
        .select(
            *slice_key,
            *named(
                _offset=f"coalesce(sum(_size) {over(group_by, ['_slice'], PRECEDING_ROWS_FRAME)}, 0)"
            ),
        )
    )
    rank_expr = f"int(1 + _offset + coalesce(sum(_ties) {over(slice_key, order_by, PRECEDING_ROWS_FRAME)}, 0))"
    return lookup_join(
        df,
        value_counts.join(offsets, slice_key).selectExpr(
            *keys, f"{rank_expr} AS {alias}"
        ),
        keys,
    )


def with_rank(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], alias: str
) -> DataFrame:
    """Add the column `alias` with each row's SQL `rank` within its group, ordered by the `order_by` columns.

    Regular groups need one shuffle; only those too large for a task are range-partitioned. Rows with a null in
    `group_by` or `order_by` count towards the ranks (nulls first) but are excluded from the result.
    """

    def rank_with_window(input_df: DataFrame) -> DataFrame:
        keys_not_null = " AND ".join(
            f"{column} IS NOT NULL" for column in (*group_by, *order_by)
        )
        return input_df.selectExpr(
            "*", f"rank() {over(group_by, order_by)} AS {alias}"
        ).filter(keys_not_null)

    large_groups = _find_large_groups(df, group_by)
    if large_groups.isEmpty():
        return rank_with_window(df)
    large_ranked_df = _rank_by_range_partition(
        df.join(large_groups, list(group_by), "left_semi"), group_by, order_by, alias
    )
    return rank_with_window(
        df.join(large_groups, list(group_by), "left_anti")
    ).unionByName(large_ranked_df)


def _lead_by_range_partition(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    alias: str,
) -> DataFrame:
    """Compute `with_lead` over range partitions; a group's last row in one takes its first value from the next."""
    slice_key = [*group_by, "_slice"]
    partitioned_df = _partition_by_range(df, group_by, order_by)
    boundary_values = (
        partitioned_df.groupBy(*slice_key)
        .agg(*named(_first=f"min_by({value_col}, struct({', '.join(order_by)}))"))
        .select(
            *slice_key, *named(_beyond=f"lead(_first) {over(group_by, ['_slice'])}")
        )
    )
    lead_expr = (
        f"coalesce(lead({value_col}) {over(slice_key, order_by)}, _beyond) AS {alias}"
    )
    return partitioned_df.join(boundary_values, slice_key).selectExpr(
        *df.columns, lead_expr
    )


def with_lead(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    alias: str,
) -> DataFrame:
    """Add the column `alias` with the `lead` of `value_col` within each group, ordered by the `order_by` columns.

    Regular groups need one shuffle; only those too large for a task are range-partitioned. All columns involved
    must be non-null. Rows of a group that tie on `order_by` must be exact duplicates, and are deduplicated.
    """
    large_groups = _find_large_groups(df, group_by)
    has_large_groups = not large_groups.isEmpty()
    over_clause = over(group_by, order_by)
    sort_key = f"struct({', '.join(order_by)})"
    is_duplicate = f"lead({sort_key}) {over_clause} <=> {sort_key}"
    lead_df = (
        (df.join(large_groups, list(group_by), "left_anti") if has_large_groups else df)
        .repartition(get_shuffle_partitions(df.sparkSession), *group_by)
        .selectExpr(
            *df.columns,
            f"lead({value_col}) {over_clause} AS {alias}",
            f"{is_duplicate} AS _is_copy",
        )
        .filter("NOT _is_copy")
        .drop("_is_copy")
    )
    if not has_large_groups:
        return lead_df
    large_group_rows = df.join(large_groups, list(group_by), "left_semi").distinct()
    return lead_df.unionByName(
        _lead_by_range_partition(large_group_rows, group_by, order_by, value_col, alias)
    )


def find_date_gaps(
    entities: DataFrame, covered_dates: DataFrame, window: Period
) -> DataFrame:
    """Return each entity's maximal ranges of missing dates in the date window: gap_start, gap_end and n_days.

    `entities` has only the key columns; `covered_dates` has those and `data`, with one row per covered day. The
    size of a window partition is therefore bounded by the number of days in the period.
    """
    keys = entities.columns
    end_sentinels = entities.selectExpr(
        "*", f"date_add({literal(window.end)}, 1) AS data"
    )
    return (
        covered_dates.select(*keys, "data")
        .unionByName(end_sentinels)
        .select(
            *keys,
            *named(
                gap_start=f"coalesce(date_add(lag(data) {over(keys, ['data'])}, 1), {literal(window.start)})",
                gap_end="date_sub(data, 1)",
            ),
        )
        .filter("gap_start <= gap_end")
        .selectExpr("*", "datediff(gap_end, gap_start) + 1 AS n_days")
    )
