"""Join strategies for skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from routebeat.session import get_shuffle_partitions

SALT_BUCKETS = 8
# The partition ID column added by `grouped_join`.
TASK_COLUMN = "_task"
# Tasks that process entire groups are less balanced and do the work of several stages, so use more of them.
TASKS_PER_PARTITION = 4


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread_by: str | None = None,
) -> DataFrame:
    """Join `rows`, whose keys may be skewed, to a `lookup` that has only a few rows per key.

    No broadcast is forced; Spark broadcasts the lookup if it estimates it to be small enough. Otherwise, adding
    the salt to the join keys gives each side its own shuffle. That is the only plan shape in which adaptive query
    execution (AQE) splits a skewed partition; a join directly on an aggregate stays skewed.

    If `spread_by` names columns of `rows`, their hash is used to salt every key across several tasks, at the
    cost of replicating the lookup once per salt bucket. This suits low-cardinality keys, such as `feed_id`.
    """
    n_buckets = SALT_BUCKETS if spread_by else 1
    salted_df = rows.selectExpr(
        "*", f"int(pmod(xxhash64({spread_by or keys[0]}), {n_buckets})) AS _salt"
    )
    replicated_lookup = lookup.selectExpr(
        "*", f"explode(sequence(0, {n_buckets - 1})) AS _salt"
    )
    return salted_df.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def shuffled_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread_by: str | None = None,
) -> DataFrame:
    """Run `lookup_join` as a sort-merge join, for lookups that grow with the timetables (e.g. one row per trip).

    Spark estimates a lookup's size from its compressed files and ignores rows added by `explode`, including the
    salted replicas. Without the hint, it could broadcast tables that are a hundred times larger than estimated.
    """
    return lookup_join(rows, lookup.hint("merge"), keys, how, spread_by)


def _num_join_tasks(rows: DataFrame) -> int:
    return TASKS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)


def find_oversized_groups(sizes: DataFrame, group_col: str, size_expr: str) -> list:
    """Return the groups that are too large for `grouped_join`, given a materialized table of group sizes.

    These groups exceed the average size per task, so the result is bounded by the task count at any data volume.
    """
    total = sizes.selectExpr(f"coalesce(sum({size_expr}), 0)").first()[0]
    return [
        row[group_col]
        for row in sizes.filter(
            f"{size_expr} > {total // _num_join_tasks(sizes)}"
        ).collect()
    ]


def grouped_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], group_col: str
) -> DataFrame:
    """Inner-join after co-partitioning both sides by `group_col`, one of the `keys`. No group may be oversized.

    The result includes `TASK_COLUMN`. Aggregations and windows that add it to their keys need no shuffle, so
    the join's fan-out stays within each task. A plain `repartition` by the group is not enough, because
    Spark shuffles again for a join with additional keys.
    """
    n_tasks = _num_join_tasks(rows)

    def partition_by_group(df: DataFrame) -> DataFrame:
        with_task_id = df.selectExpr(
            "*", f"int(pmod(xxhash64({group_col}), {n_tasks})) AS {TASK_COLUMN}"
        )
        return with_task_id.repartitionById(n_tasks, TASK_COLUMN)

    return partition_by_group(rows).join(
        partition_by_group(lookup).hint("merge"), [TASK_COLUMN, *keys]
    )
