"""Parse statistics API payloads: JSON arrays with a header object followed by one object per town."""

from __future__ import annotations

from pyspark.sql import DataFrame

from routebeat.functions import named, stripped
from routebeat.functions.cells import matches
from routebeat.operators.joins import lookup_join

# API fields: level, town code, town name, value and unit.
TOWN_SCHEMA = "struct<NN: string, D1C: string, D1N: string, V: string, MN: string>"
STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)

VALID_PAYLOAD_SORT_KEY = "if(status = 'ok', struct(fetched_at, payload_id), NULL)"


def _parse_population(value: str) -> str:
    """Build SQL to parse an integer; the API's suppressed-value markers, such as `...` or `X`, become null."""
    return f"CASE WHEN {matches(stripped(value), '[+-]?[0-9]+')} THEN try_cast({stripped(value)} AS bigint) END"


def _parse(payloads_df: DataFrame) -> DataFrame:
    # `from_json` accepts a single object as an array and ignores text after the closing bracket. Wrapping the body
    # as the first of two elements in an outer array makes it parse only if it is exactly one array. The second
    # element is a sentinel holding the body's hash, so a body can't close the outer array and forge the sentinel.
    wrapped_json = """concat('[', body, ',[{"NN":"', sha2(body, 256), '"}]]')"""
    has_valid_sentinel = (
        "size(nested) = 2 AND get(get(nested, 1), 0).NN = sha2(body, 256)"
    )
    return (
        payloads_df.selectExpr(
            "*",
            f"from_json({wrapped_json}, 'array<array<{TOWN_SCHEMA}>>', {STRICT_JSON_OPTIONS}) AS nested",
        )
        .selectExpr("*", f"if({has_valid_sentinel}, get(nested, 0), NULL) AS elements")
        .selectExpr(
            "payload_id",
            "uf",
            "fetched_at",
            """CASE
                WHEN elements IS NULL OR exists(elements, element -> element IS NULL) THEN 'unreadable'
                WHEN size(elements) < 2 THEN 'no_rows'
                ELSE 'ok'
            END AS status""",
            "slice(elements, 2, size(elements)) AS towns",
        )
    )


def check_payloads(payloads_df: DataFrame) -> DataFrame:
    """Return each payload's status and counts, flagging the latest valid payload per state as `in_force`."""
    parsed_df = _parse(payloads_df)
    latest_df = parsed_df.groupBy("uf").agg(
        *named(in_force_id=f"max({VALID_PAYLOAD_SORT_KEY}).payload_id")
    )
    counts_df = parsed_df.select(
        "payload_id",
        "uf",
        "status",
        *named(
            n_regions="if(status = 'ok', bigint(size(towns)), NULL)",
            n_missing=(
                f"if(status = 'ok', bigint(size(filter(towns, town -> {_parse_population('town.V')} IS NULL))), NULL)"
            ),
        ),
    )
    joined_df = lookup_join(counts_df, latest_df, ["uf"], "left")
    return joined_df.selectExpr(
        *counts_df.columns, "payload_id <=> in_force_id AS in_force"
    )


def get_rejected_payloads(payloads_df: DataFrame) -> DataFrame:
    """Return the invalid payloads with their rejection reason."""
    return _parse(payloads_df).filter("status != 'ok'").drop("towns")


def parse_towns(payloads_df: DataFrame) -> DataFrame:
    """Return one typed row per town in each state's latest valid payload, without deduplicating."""
    latest_df = (
        _parse(payloads_df)
        .groupBy("uf")
        .agg(*named(towns=f"max_by(towns, {VALID_PAYLOAD_SORT_KEY})"))
    )
    return latest_df.selectExpr("uf", "explode(towns) AS town").select(
        "uf",
        *named(
            nivel="town.NN",
            regiao_codigo="town.D1C",
            regiao_nome="town.D1N",
            valor=_parse_population("town.V"),
            unidade="town.MN",
        ),
    )
