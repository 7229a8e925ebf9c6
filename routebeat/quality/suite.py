"""Data quality checks for every model, and a runner that evaluates any list of checks in a single pass."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from routebeat.functions import literal, named
from routebeat.operators.unions import union_all


@dataclass(frozen=True)
class Check:
    """A check that a column is `unique`, `not_null`, or references the same column of `parent` (`relationships`).

    Values are compared within groups defined by the `scope` column, such as per feed.
    """

    model: str
    column: str
    kind: str
    scope: str | None = "feed_id"
    parent: str | None = None


def _primary_key_checks(
    model: str, column: str, scope: str | None = "feed_id"
) -> list[Check]:
    return [Check(model, column, "unique", scope), *_not_null_checks(model, column)]


def _not_null_checks(model: str, *columns: str) -> list[Check]:
    return [Check(model, column, "not_null", None) for column in columns]


def _relationship_check(
    model: str, column: str, parent: str, scope: str | None = "feed_id"
) -> Check:
    return Check(model, column, "relationships", scope, parent)


MODEL_CHECKS = (
    *_primary_key_checks("stg_stops", "stop_id"),
    *_primary_key_checks("stg_routes", "route_id"),
    *_primary_key_checks("stg_trips", "trip_id"),
    *_not_null_checks("stg_trips", "route_id"),
    *_primary_key_checks("stg_stop_times", "stop_time_id"),
    *_not_null_checks("stg_stop_times", "trip_id", "stop_id", "stop_sequence"),
    *_primary_key_checks("stg_calendar", "service_id"),
    *_primary_key_checks("stg_frequencies", "frequency_id"),
    *_not_null_checks("stg_frequencies", "trip_id", "headway_secs"),
    *_primary_key_checks("stg_weather", "clima_sk", None),
    *_not_null_checks("stg_weather", "data"),
    *_primary_key_checks("stg_population", "regiao_codigo", None),
    *_primary_key_checks("pattern_supply", "trip_id"),
    *_not_null_checks("pattern_supply", "route_id", "service_id"),
    _relationship_check("pattern_supply", "trip_id", "stg_trips"),
    _relationship_check("pattern_supply", "route_id", "stg_routes"),
    _relationship_check("pattern_supply", "service_id", "stg_calendar"),
    *_primary_key_checks("service_dates", "servico_data_sk"),
    *_not_null_checks("service_dates", "service_id", "data"),
    _relationship_check("service_dates", "service_id", "stg_calendar"),
    *_primary_key_checks("int_weather_day", "data", "estacao"),
    _relationship_check("int_weather_day", "data", "stg_weather", "estacao"),
    *_primary_key_checks("dim_population", "regiao_codigo", None),
    _relationship_check("dim_population", "regiao_codigo", "stg_population", None),
    *_primary_key_checks("int_route_day", "viagem_dia_sk"),
    *_not_null_checks("int_route_day", "route_id", "data"),
    _relationship_check("int_route_day", "route_id", "stg_routes"),
    *_primary_key_checks("dim_time", "data", None),
    *_primary_key_checks("dim_route", "route_id"),
    *_primary_key_checks("dim_stop", "stop_id"),
    *_primary_key_checks("dim_weather", "data", "estacao"),
    *_primary_key_checks("fct_route_day", "viagem_dia_sk"),
    *_not_null_checks("fct_route_day", "route_id", "data", "n_viagens"),
    _relationship_check("fct_route_day", "route_id", "dim_route"),
    _relationship_check("fct_route_day", "data", "dim_time", None),
    _relationship_check("fct_route_day", "data", "dim_weather", "estacao"),
    *_primary_key_checks("mart_supply_route", "route_id"),
    _relationship_check("mart_supply_route", "route_id", "dim_route"),
    *_primary_key_checks("mart_supply_daily", "data"),
    _relationship_check("mart_supply_daily", "data", "dim_time", None),
)


def _check_value_expr(check_no: int, check: Check, in_parent: bool) -> str:
    """Build SQL for a row's check input: `not_null` checks use only null values, the others only non-null ones."""
    predicate = f"{check.column} IS {'' if check.kind == 'not_null' else 'NOT '}NULL"
    return f"""if({predicate}, named_struct(
        'check_no', {check_no}, 'scope', string({check.scope or "NULL"}),
        'value', string({check.column}), 'in_parent', {in_parent}
    ), NULL)"""


def run_checks(
    get_model: Callable[[str], DataFrame], checks: Sequence[Check]
) -> DataFrame:
    """Return one row per check with its failure count: duplicated values, null rows, or orphan rows.

    Each model is computed once, however many checks use it. The checked values are unioned and all checks are
    evaluated in one aggregation, which avoids joins that a hot key could skew.
    """
    exprs_by_model = defaultdict(list)
    for check_no, check in enumerate(checks):
        exprs_by_model[check.model].append(
            _check_value_expr(check_no, check, in_parent=False)
        )
        if check.parent:
            exprs_by_model[check.parent].append(
                _check_value_expr(check_no, check, in_parent=True)
            )
    values_df = union_all(
        get_model(name).selectExpr(f"inline(array({', '.join(exprs)}))")
        for name, exprs in exprs_by_model.items()
    )

    def check_field_expr(field: str) -> str:
        return f"nullif({literal([getattr(check, field) or '' for check in checks])}[check_no], '')"

    counts_df = (
        values_df.filter("check_no IS NOT NULL")
        .groupBy("check_no", "scope", "value")
        .agg(*named(n_rows="count_if(NOT in_parent)", has_parent="bool_or(in_parent)"))
        .groupBy("check_no")
        .agg(
            *named(
                repeated="count_if(n_rows > 1)",
                unmatched="sum(if(has_parent, 0, n_rows))",
            )
        )
    )
    check_ids_df = values_df.sparkSession.range(
        len(checks), numPartitions=1
    ).selectExpr("int(id) AS check_no")
    return check_ids_df.join(counts_df, "check_no", "left").select(
        *named(
            model_name=check_field_expr("model"),
            column_name=check_field_expr("column"),
            check_kind=check_field_expr("kind"),
            parent_model=check_field_expr("parent"),
            failures=f"coalesce(if({check_field_expr('kind')} = 'unique', repeated, unmatched), 0)",
        )
    )
