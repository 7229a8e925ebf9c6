"""A content-addressed archive of WARC records with deduplicated payloads.

An archive is a folder of three tables. `payloads` holds the payload bytes keyed by `address`, their SHA-256. `heads`
holds each record's exact header bytes and payload address. `manifest` records the bucket count of `payloads`;
bucketing lets records be reassembled by a join that shuffles only `heads`. The manifest is written last as a commit
marker, so an interrupted write can be retried and a complete archive is never overwritten.

Addresses are verified on both write and read: payloads with the same address are compared byte for byte before
deduplication, and each payload is rehashed when it is read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from routebeat.functions import literal, named
from routebeat.llm import warc
from routebeat.llm.hot_keys import with_group_totals
from routebeat.session import SHUFFLE_PARTITIONS
from routebeat.sinks import files
from routebeat.sinks.tables import table_path, write_table
from routebeat.sources.tables import local_table
from routebeat.workspace import materialize

CONTENT_ADDRESS_EXPR = "unhex(sha2(payload, 256))"
PAYLOAD_SCHEMA = "address binary, n_records bigint, payload binary"
HEAD_COLUMNS = ("address", "n_records", "head", "holds_payload", "tail")
# A payload with more records than this is a hot key, and its join is salted across several tasks.
RECORDS_PER_TASK = 256

PAGE_CONTENT_TYPE = "text/html; charset=utf-8"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Extension fields, which WARC allows: a record's page id, and the page id of the record a revisit refers to.
PAGE_FIELD = "Page-ID"
REFERRED_PAGE_FIELD = "Refers-To-Page-ID"
# Characters not allowed in a URL inside a header line: control characters and space.
UNSAFE_URL_CHARS = literal(r"[\x00-\x20\x7F]")


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary table name, since bucketing needs the catalog. Drop the table on exit, keeping its files."""
    table_name = f"payloads_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _write_archive(heads: DataFrame, payloads: DataFrame, folder: str) -> None:
    spark = heads.sparkSession
    if files.exists(spark, table_path(folder, "manifest")):
        raise FileExistsError(f"There already is an archive in {folder}")
    n_buckets = int(spark.conf.get(SHUFFLE_PARTITIONS))
    deduplicated = (
        payloads.groupBy(*named(address=CONTENT_ADDRESS_EXPR))
        .agg(*named(n_records="count(*)", versions="collect_set(payload)"))
        .selectExpr(
            "address",
            "n_records",
            "if(size(versions) = 1, versions[0], raise_error('Payloads collide')) AS payload",
        )
    )
    with _temporary_table(spark) as table_name:
        path = files.qualify_path(spark, table_path(folder, "payloads"))
        writer = deduplicated.write.bucketBy(n_buckets, "address")
        writer.saveAsTable(
            table_name, "parquet", "overwrite", path=path, compression="zstd"
        )
    write_table(heads.select(*HEAD_COLUMNS), folder, "heads")
    write_table(
        local_table(spark, "n_buckets int", [{"n_buckets": n_buckets}]),
        folder,
        "manifest",
    )


def archive_records(records: DataFrame, folder: str) -> None:
    """Create an archive from WARC `record`s, such as those from `warc.read_warc_files`. Duplicate records are kept."""
    parts = warc.split_records(records)
    heads = materialize(
        parts.select(
            "head", "tail", *named(address=CONTENT_ADDRESS_EXPR, holds_payload="true")
        )
    )
    _write_archive(
        with_group_totals(heads, "address").withColumnRenamed(
            "group_size", "n_records"
        ),
        parts,
        folder,
    )


def _record_id(page_id: str) -> str:
    """Return SQL for a name-based UUID of page id and payload, so a revisit can reference its response without a lookup."""
    digest = f"md5(concat(hex(address), coalesce(string({page_id}), '')))"
    return f"regexp_replace({digest}, '(.{{8}})(.{{4}}).(.{{3}}).(.{{3}})(.{{12}})', '<urn:uuid:$1-$2-3$3-8$4-$5>')"


def archive_pages(
    pages: DataFrame, folder: str, fetched_at: datetime | None = None
) -> None:
    """Create an archive with one WARC record per (page_id, url, html) row, dated `fetched_at` (default: now).

    The payload is the UTF-8 html, or empty if html is null. Among identical payloads, every row with the smallest
    page_id becomes a response record and the rest become revisits of it. Control characters and spaces in URLs are
    percent-encoded, and a null URL becomes `about:blank`. The page id field is omitted when page_id is null.
    """
    encoded_chars = f"transform(split(url, ''), c -> if(c RLIKE {UNSAFE_URL_CHARS}, concat('%', hex(binary(c))), c))"
    target_uri = f"CASE WHEN url RLIKE {UNSAFE_URL_CHARS} THEN array_join({encoded_chars}, '') ELSE coalesce(url, 'about:blank') END"
    captures = pages.select(
        "page_id", *named(target=target_uri, payload="binary(coalesce(html, ''))")
    )
    digests = named(
        address=CONTENT_ADDRESS_EXPR,
        n_bytes="length(payload)",
        digest=warc.payload_digest("payload"),
    )
    metadata = materialize(captures.select("page_id", "target", *digests))
    http_header = warc.format_header_block(
        "HTTP/1.1 200 OK",
        {"Content-Type": literal(PAGE_CONTENT_TYPE), "Content-Length": "n_bytes"},
    )
    fields = {
        "WARC-Type": "if(holds_payload, 'response', 'revisit')",
        "WARC-Record-ID": _record_id("page_id"),
        "WARC-Date": literal(
            f"{(fetched_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
        ),
        "WARC-Target-URI": "target",
        "WARC-Payload-Digest": "concat('sha1:', digest)",
        "WARC-Profile": f"if(holds_payload, NULL, '{REVISIT_PROFILE}')",
        "WARC-Refers-To": f"if(holds_payload, NULL, {_record_id('first_id')})",
        PAGE_FIELD: "page_id",
        REFERRED_PAGE_FIELD: "if(holds_payload, NULL, first_id)",
        "Content-Type": "'application/http; msgtype=response'",
        "Content-Length": "octet_length(http) + if(holds_payload, bigint(n_bytes), 0)",
    }
    heads = (
        with_group_totals(metadata, "address", first_id="min(page_id)")
        .select(
            "*",
            *named(
                n_records="group_size",
                holds_payload="page_id <=> first_id",
                http=http_header,
            ),
        )
        .select(
            "*",
            *named(
                head=f"binary(concat({warc.format_header_block('WARC/1.1', fields)}, http))",
                tail=warc.END,
            ),
        )
    )
    _write_archive(heads, captures, folder)


def _read_payloads(spark: SparkSession, folder: str) -> DataFrame:
    n_buckets = spark.read.parquet(table_path(folder, "manifest")).first().n_buckets
    path = files.qualify_path(spark, table_path(folder, "payloads"))
    with _temporary_table(spark) as table_name:
        layout = (
            f"CLUSTERED BY (address) INTO {n_buckets} BUCKETS LOCATION {literal(path)}"
        )
        spark.sql(
            f"CREATE TABLE {table_name} ({PAYLOAD_SCHEMA}) USING parquet {layout}"
        )
        return spark.table(table_name)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read each archived `record` byte for byte, with its WARC `fields` as text and its full `payload`.

    Revisits created by `archive_pages` get the payload they refer to. A missing or corrupt payload raises an error.
    """
    heads = spark.read.parquet(table_path(folder, "heads"))
    payloads = _read_payloads(spark, folder)
    is_hot = f"n_records > {RECORDS_PER_TASK}"
    n_salts = f"ceil(n_records / {RECORDS_PER_TASK})"
    hot_heads = heads.filter(is_hot).selectExpr(
        "*", f"pmod(xxhash64(head), {n_salts}) AS salt"
    )
    salts = f"explode(sequence(0, {n_salts} - 1)) AS salt"
    hot_payloads = payloads.filter(is_hot).selectExpr("address", "payload", salts)
    unsalted = heads.filter(f"NOT {is_hot}").join(
        payloads.drop("n_records"), "address", "left"
    )
    joined = unsalted.unionByName(
        hot_heads.join(hot_payloads, ["address", "salt"], "left").drop("salt")
    )
    verified = f"if({CONTENT_ADDRESS_EXPR} = address, payload, raise_error(concat('Payload ', hex(address), ' is lost or damaged')))"
    record = "concat(head, if(holds_payload, payload, X''), tail)"
    parts = joined.select("head", "holds_payload", "tail", *named(payload=verified))
    return parts.select(
        *named(record=record, fields=warc.extract_warc_fields("head")), "payload"
    )
