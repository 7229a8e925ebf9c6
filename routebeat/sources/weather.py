"""Parse downloaded weather station files using column expressions.

A station file has a few `KEY:;value` metadata lines, a header starting with `Data;`, and one line per reading.
It covers one station for at most a year, so each file is held as one row with an array of lines. Column names,
order, case and accents vary, so measurement columns are located from each file's header.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from routebeat.functions import folded, iso_date, literal, named, number, stripped
from routebeat.operators.joins import lookup_join
from routebeat.period import Period
from routebeat.sources.zips import list_members, unpack_files

# Sentinel values for missing measurements in station files.
MISSING_VALUE_MARKERS = ("", "-9999", "-9999.0", "null")

HEADER_COLUMNS = (
    "encoding",
    "estacao",
    "uf",
    "hour_column",
    "rain_column",
    "temp_column",
)


def _find_column_position(*keywords: str) -> str:
    """Build SQL for the 1-based position of the first header name that contains all the keywords."""
    predicate = " AND ".join(f"contains(name, '{keyword}')" for keyword in keywords)
    return (
        f"int(nullif(array_position(transform(names, name -> {predicate}), true), 0))"
    )


def _metadata_value(key: str) -> str:
    """Build SQL for the last value of `key` in the metadata lines, or null if that value is empty."""
    return f"nullif(try_element_at(filter(settings, entry -> entry.key = '{key}'), -1).value, '')"


def parse_station_files(downloads_df: DataFrame) -> DataFrame:
    """Return one row per station file, zipped or not, with its status, header metadata and data `lines`.

    `status` is the first that applies of unreadable, no_header, missing_columns and ok.
    """
    files_df = unpack_files(downloads_df, ".csv").selectExpr(
        "*", "is_valid_utf8(string(content)) AS is_utf8"
    )
    decoded_text = "if(is_utf8, string(content), decode(content, 'ISO-8859-1'))"
    # Readings start with a digit, so checking that first skips accent removal for nearly all lines.
    is_header = f"left(line, 1) NOT BETWEEN '0' AND '9' AND startswith({folded('line')}, 'DATA;')"
    key = rf"""regexp_replace({folded("substring_index(line, ';', 1)")}, r'[\s:]+\z', '')"""
    value = stripped("substr(line, instr(line, ';') + 1)")
    metadata_lines = (
        "filter(slice(lines, 1, header_no - 1), line -> contains(line, ';'))"
    )
    parsed_df = (
        files_df.selectExpr("*", rf"split({decoded_text}, r'\r\n|\r|\n') AS lines")
        .selectExpr(
            "*",
            f"array_position(transform(lines, line -> {is_header}), true) AS found_at",
        )
        .selectExpr("*", "int(nullif(found_at, 0)) AS header_no")
        .selectExpr(
            "*",
            f"split({folded('get(lines, header_no - 1)')}, ';') AS names",
            f"transform({metadata_lines}, line -> named_struct('key', {key}, 'value', {value})) AS settings",
        )
        .select(
            "*",
            *named(
                encoding="if(is_utf8, 'utf-8', 'latin-1')",
                estacao=f"coalesce({_metadata_value('CODIGO (WMO)')}, {_metadata_value('CODIGO')}, '')",
                uf=f"coalesce({_metadata_value('UF')}, '')",
                hour_column=_find_column_position("HORA"),
                rain_column=_find_column_position("PRECIPITA"),
                temp_column=(
                    f"coalesce({_find_column_position('TEMPERATURA DO AR', 'BULBO SECO')}, {_find_column_position('TEMPERATURA DO AR')})"
                ),
            ),
        )
    )
    return parsed_df.selectExpr(
        "file_id",
        "file_name",
        "fetched_at",
        "member",
        """CASE
            WHEN content IS NULL THEN 'unreadable'
            WHEN header_no IS NULL THEN 'no_header'
            WHEN rain_column IS NULL OR temp_column IS NULL THEN 'missing_columns'
            ELSE 'ok'
        END AS status""",
        *(
            f"if(header_no IS NULL, NULL, {column}) AS {column}"
            for column in HEADER_COLUMNS
        ),
        "slice(lines, header_no + 1, size(lines)) AS lines",
    )


def get_rejected_files(files_df: DataFrame) -> DataFrame:
    """Return the invalid station files with their rejection reason."""
    return files_df.filter("status != 'ok'").select(
        "file_id", "file_name", "member", "status"
    )


def get_latest_downloads(files_df: DataFrame) -> DataFrame:
    """For each file name, return the valid station files from the latest download that has any."""
    valid_df = files_df.filter("status = 'ok'")
    latest_df = valid_df.groupBy("file_name").agg(
        *named(file_id="max(struct(fetched_at, file_id)).file_id")
    )
    return lookup_join(valid_df, latest_df.select("file_id"), ["file_id"], "left_semi")


def parse_readings(files_df: DataFrame, period: Period) -> DataFrame:
    """Parse valid station files into typed readings within `period`, without deduplicating."""

    def get_field(position: str) -> str:
        return f"get(fields, {position} - 1)"

    def parse_measurement(column: str) -> str:
        value = number(f"replace({column}, ',', '.')")
        return f"if(array_contains({literal(MISSING_VALUE_MARKERS)}, {column}), NULL, {value})"

    # ISO dates sort lexicographically, so lines outside the period can be filtered out before parsing.
    fields_df = (
        files_df.selectExpr("*", "explode(if(status = 'ok', lines, NULL)) AS line")
        .selectExpr(
            "*",
            "split(line, ';') AS fields",
            "replace(substring_index(line, ';', 1), '/', '-') AS day",
        )
        .filter(f"day BETWEEN '{period.start}' AND '{period.end}'")
        .select(
            "*",
            *named(
                rain=stripped(get_field("rain_column")),
                temperature=stripped(get_field("temp_column")),
            ),
        )
    )
    return fields_df.select(
        "file_id",
        *named(
            data=iso_date("day"), hora_utc=f"nullif({get_field('hour_column')}, '')"
        ),
        "estacao",
        "uf",
        *named(
            precipitacao_mm=parse_measurement("rain"),
            temperatura_c=parse_measurement("temperature"),
            received_at="fetched_at",
        ),
    ).filter("data IS NOT NULL")


def get_required_stations(feeds_df: DataFrame) -> DataFrame:
    """Return the distinct station codes referenced by the feeds."""
    return feeds_df.select("estacao").filter("estacao != ''").distinct()


def find_station_members(downloads_df: DataFrame, stations_df: DataFrame) -> DataFrame:
    """For each zip and station, return the first CSV member whose name contains the station code.

    To avoid a cross join, member names are exploded into all substrings of each station code length,
    which are then equi-joined to the codes.
    """
    zips_df = downloads_df.filter("file_name ILIKE '%.zip'").select(
        "file_id", "content"
    )
    code_lengths = stations_df.selectExpr("collect_set(length(estacao))").scalar()
    substrings = "transform(sequence(1, length(member_name) - width + 1), at -> substr(member_name, at, width))"
    candidates_df = (
        list_members(zips_df)
        .filter("member_name ILIKE '%.csv'")
        .withColumn("widths", code_lengths)
        .selectExpr("*", "explode(widths) AS width")
        .filter("width <= length(member_name)")
        .selectExpr("*", f"explode(array_distinct({substrings})) AS estacao")
    )
    return (
        lookup_join(
            candidates_df, stations_df, ["estacao"], "left_semi", spread_by="file_id"
        )
        .groupBy("file_id", "estacao")
        .agg(
            *named(
                found="min(struct(member_no, member_name, n_bytes, sha256))",
                n_matches="int(count(*))",
            )
        )
        .select(
            "file_id",
            "estacao",
            "found.member_name",
            "found.n_bytes",
            "found.sha256",
            "n_matches",
        )
    )
