"""WARC 1.1 (ISO 28500) support: column expressions to format and parse record headers, and file I/O."""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from routebeat.functions import literal, named
from routebeat.operators.tasks import expand_rows

LINE_END = "\r\n"
# Terminates both a header block and a whole record.
BLANK_LINE = LINE_END * 2
END = f"binary({literal(BLANK_LINE)})"
# The base32 alphabets of Spark's `conv` and of RFC 4648.
CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
BASE_32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
GZIP_MAGIC = b"\x1f\x8b"


def payload_digest(payload: str) -> str:
    """Return SQL for the base32-encoded SHA-1 of `payload`, the conventional WARC digest format."""
    groups = ", ".join(
        f"lpad(conv(substr(digits, {start}, 10), 16, 32), 8, '0')"
        for start in range(1, 40, 10)
    )
    converted = f"transform(array(sha1({payload})), digits -> concat({groups}))[0]"
    return f"translate({converted}, '{CONV_DIGITS}', '{BASE_32_DIGITS}')"


def format_header_block(start_line: str, fields: Mapping[str, str]) -> str:
    """Return SQL for a header block: the start line, one line per non-null field, and a blank line."""
    lines = ", ".join(
        f"concat({literal(name + ': ')}, {value})" for name, value in fields.items()
    )
    return f"concat(concat_ws({literal(LINE_END)}, {literal(start_line)}, {lines}), {literal(BLANK_LINE)})"


def field(header_block: str, name: str) -> str:
    """Return SQL that extracts a header value by case-insensitive name, or null if it is missing or empty."""
    pattern = rf"(?i)\r\n{re.escape(name)}:[ \t]*([^\r]*)"
    return f"nullif(regexp_extract({header_block}, {literal(pattern)}, 1), '')"


def _header_length(data: str) -> str:
    """Return SQL for the number of bytes up to and including the first blank line, or 0 if there is none."""
    return f"coalesce(nullif(instr(decode({data}, 'ISO-8859-1'), {literal(BLANK_LINE)}), 0) + 3, 0)"


def extract_warc_fields(head: str) -> str:
    """Return SQL that extracts the leading WARC header block of a binary expression as text."""
    return f"substring_index(make_valid_utf8(string({head})), {literal(BLANK_LINE)}, 1)"


def split_records(records: DataFrame) -> DataFrame:
    """Split each `record` into `head`, `payload` and `tail`, which concatenate back to the original bytes.

    `head` holds the WARC headers and, for an HTTP message, the HTTP headers. Data that is not a record is treated
    entirely as payload. Null records are dropped.
    """
    content_type = field(
        extract_warc_fields("substring(record, 1, fields_end)"), "Content-Type"
    )
    http_header_length = f"if({content_type} ILIKE 'application/http%', {_header_length('substring(record, fields_end + 1)')}, 0)"
    tail_length = (
        f"if(substring(record, -4) = {END}, least(4, length(record) - head_end), 0)"
    )
    return (
        records.filter("record IS NOT NULL")
        .select("record", *named(fields_end=_header_length("record")))
        .select("record", *named(head_end=f"fields_end + {http_header_length}"))
        .select("*", *named(payload_end=f"length(record) - {tail_length}"))
        .selectExpr(
            "substring(record, 1, head_end) AS head",
            "substring(record, head_end + 1, payload_end - head_end) AS payload",
            "substring(record, payload_end + 1) AS tail",
        )
    )


def _parse_records(content: bytes) -> Iterator[tuple[bytes]]:
    stream = (
        gzip.open(io.BytesIO(content))
        if content.startswith(GZIP_MAGIC)
        else io.BytesIO(content)
    )
    while header := stream.readline():
        while not header.endswith(BLANK_LINE.encode()) and (line := stream.readline()):
            header += line
        length_match = re.search(rb"(?i)\r\nContent-Length:[ \t]*(\d+)", header)
        body = (
            stream.read(int(length_match[1]) + len(BLANK_LINE))
            if length_match and header.startswith(b"WARC/")
            else None
        )
        if body is None or body[int(length_match[1]) :] != BLANK_LINE.encode():
            raise ValueError(f"Malformed or cut-off WARC record: {header[:200]!r}")
        yield (header + body,)


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files (each under 2 GB) as `path` and `record`. Malformed records raise an error."""
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return expand_rows(
        files, ["content"], _parse_records, "record binary", batch_rows=256
    )


def write_warc_files(records: DataFrame, path: str) -> None:
    """Write each partition's `record`s, byte for byte, as one gzipped WARC file in the new folder `path`."""
    without_terminator = (
        f"string(substring(record, 1, length(record) - {len(BLANK_LINE)}))"
    )
    records.selectExpr(without_terminator).write.text(
        path, compression="gzip", lineSep=BLANK_LINE
    )
