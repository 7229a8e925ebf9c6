"""Tests for the content-addressed archive and WARC files. All pages and records here are synthetic."""

import base64
import gzip
import hashlib
from collections import Counter
from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest

from routebeat.llm import queries, warc, web_archive
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_df,
    get_query_plan,
    with_conflicting_columns,
)
from tests.support.tables import assert_rows, read_rows

SCHEMA = "page_id bigint, url string, html string"


def expected_records(pages):
    first_ids = {}
    for page_id, html in sorted(
        ((pid, html or "") for pid, _, html in pages),
        key=lambda p: (p[0] is None, p[0]),
    ):
        first_id = first_ids.setdefault(html, page_id)
        digest = hashlib.sha1(html.encode()).digest()
        type_and_ref = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        yield page_id, len(html.encode()), base64.b32encode(
            digest
        ).decode(), *type_and_ref


def parse_record(record):
    header, _, rest = record.partition(b"\r\n\r\n")
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    assert (
        version == "WARC/1.1" and rest[int(fields["Content-Length"]) :] == b"\r\n\r\n"
    )
    return fields, rest[:-4]


def test_sample_pages_round_trip(spark, sample_dir):
    pages = [tuple(row.values()) for row in read_rows(sample_dir, "pages")]
    assert_rows(
        queries.archived_pages(spark, sample_dir).drop("record_crc32"),
        expected_records(pages),
    )


@pytest.mark.parametrize("n_copies", [0, 2 * web_archive.RECORDS_PER_TASK])
def test_handles_edge_case_pages_and_payload_skew(
    spark, tmp_path, many_partitions, n_copies
):
    bodies = [
        *EDGE_CASE_TEXTS * 2,
        "\r\n\r\nWARC/1.1\r\nPage-ID: 7\r\n\r\n",
        "long " * 400_000,
        *["hot"] * n_copies,
    ]
    pages = [
        (-i, [None, "http://example.org/a b\r\nWARC-Type: x"][i % 2], html)
        for i, html in enumerate(bodies)
    ]
    pages += [pages[-1], pages[0], (None, None, "x"), (None, None, "only here")]
    with_conflicting_columns(create_df(spark, pages, SCHEMA)).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    result_df = queries.archived_pages(spark, str(tmp_path), f"{tmp_path}/archive")
    assert_rows(result_df.drop("record_crc32"), expected_records(pages))
    assert pq.read_table(f"{tmp_path}/archive/payloads.parquet").num_rows == len(
        {html or "" for *_, html in pages}
    )
    assert "Bucketed: true" in get_query_plan(result_df)


def test_empty_archive_is_readable_and_cannot_be_overwritten(spark, tmp_path):
    web_archive.archive_pages(create_df(spark, [], SCHEMA), str(tmp_path))
    assert web_archive.read_archive(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileExistsError):
        web_archive.archive_pages(create_df(spark, [], SCHEMA), str(tmp_path))


def test_revisit_references_response_and_omits_payload(spark, tmp_path):
    pages = create_df(
        spark,
        [(2, "http://example.org/é b\n", "<p>é</p>"), (1, None, "<p>é</p>")],
        SCHEMA,
    )
    web_archive.archive_pages(
        pages, str(tmp_path), datetime(2026, 1, 2, 3, 4, 5, tzinfo=UTC)
    )
    records = [
        parse_record(row.record)
        for row in web_archive.read_archive(spark, str(tmp_path))
        .orderBy("record")
        .collect()
    ]
    (response, message), (revisit, header) = records
    assert message == header + "<p>é</p>".encode() and header.endswith(
        b"Content-Length: 9\r\n\r\n"
    )
    assert (
        revisit["WARC-Refers-To"]
        == response["WARC-Record-ID"]
        != revisit["WARC-Record-ID"]
    )
    assert (response["WARC-Target-URI"], revisit["WARC-Target-URI"]) == (
        "about:blank",
        "http://example.org/é%20b%0A",
    )
    assert response["WARC-Date"] == "2026-01-02T03:04:05Z"


def test_external_warc_records_round_trip_byte_for_byte(spark, tmp_path):
    def build_record(fields, block):
        return b"WARC/1.0\r\n%s\r\ncontent-length:  %d\r\n\r\n%s\r\n\r\n" % (
            fields,
            len(block),
            block,
        )

    body = bytes(range(256)) + b"\r\n\r\nWARC/1.0\r\n"
    http_fields = b"content-type:application/http\r\nX-Odd: \xff"
    records = [
        build_record(http_fields, b"HTTP/1.1 200 OK\r\nServer: %d\r\n\r\n" % i + body)
        for i in (1, 2, 2)
    ]
    records += [
        build_record(b"WARC-Type: resource", body),
        build_record(b"WARC-Type: warcinfo", b""),
        build_record(http_fields, b"cut off"),
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(records[:2]))
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, records[2:])))
    web_archive.archive_records(
        warc.read_warc_files(spark, f"{tmp_path}/*.warc*"), f"{tmp_path}/archive"
    )
    assert sorted(
        pq.read_table(f"{tmp_path}/archive/payloads.parquet")["payload"].to_pylist()
    ) == [b"", body]
    warc.write_warc_files(
        web_archive.read_archive(spark, f"{tmp_path}/archive"), f"{tmp_path}/out"
    )
    assert Counter(
        row.record for row in warc.read_warc_files(spark, f"{tmp_path}/out").collect()
    ) == Counter(records)


def test_corrupt_payload_raises(spark, tmp_path):
    web_archive.archive_pages(
        create_df(spark, [(1, None, "sound")], SCHEMA), str(tmp_path)
    )
    for path in tmp_path.glob("payloads.parquet/*.parquet"):
        table = pq.read_table(path)
        pq.write_table(
            table.set_column(2, "payload", [[b"other"] * table.num_rows]), path
        )
        path.with_name(f".{path.name}.crc").unlink()
    with pytest.raises(Exception, match="lost or damaged"):
        web_archive.read_archive(spark, str(tmp_path)).select("record").collect()
