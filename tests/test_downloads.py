"""Tests for reading archives and station files against brute-force reference implementations."""

import hashlib
from datetime import datetime

from routebeat.sources import queries
from tests.support import by_hand
from tests.support.tables import assert_rows, read_rows, write_inputs


def fingerprint(content):
    return len(content), hashlib.sha256(content).hexdigest()


def test_archive_members(spark, data_dir):
    expected = []
    for archive in by_hand.archives(data_dir):
        files = enumerate((archive["members"] or {}).items(), start=1)
        member_rows = [
            (i, name, *fingerprint(content)) for i, (name, content) in files
        ] or [(0, None, None, None)]
        expected += [
            (archive["archive_id"], i, archive["feed_id"], *details)
            for i, *details in member_rows
        ]
    assert_rows(queries.archive_members(spark, data_dir), expected)


def test_extracts_station_files_from_zip_archives(spark, data_dir, tmp_path):
    stations = {feed["estacao"] for feed in read_rows(data_dir, "feeds")} - {None, ""}
    expected = []
    for download in read_rows(data_dir, "weather_files"):
        members = (
            by_hand.unzip(download["content"])
            if download["file_name"].lower().endswith(".zip")
            else None
        )
        for station in stations:
            if names := [
                name
                for name in members or {}
                if station in name and name.lower().endswith(".csv")
            ]:
                expected.append(
                    (
                        download["file_id"],
                        station,
                        names[0],
                        *fingerprint(members[names[0]]),
                        len(names),
                    )
                )
    assert_rows(queries.extract_station_files(spark, data_dir, str(tmp_path)), expected)
    missing = {row["estacao"] for row in read_rows(tmp_path, "missing_stations")}
    assert missing == stations - {row[1] for row in expected}


def test_weather_file_headers(spark, data_dir):
    assert_rows(
        queries.weather_file_headers(spark, data_dir), by_hand.station_files(data_dir)
    )


def test_payload_cannot_escape_json_array_wrapper(spark, tmp_path):
    bodies = [
        '[{},{"V":"1"}]',
        '[{},{"V":"1"}],[]] junk',
        '[{},{"V":"1"}],[{"NN":""}]]',
        '[{},{"V":"1"}] junk',
    ]
    payloads = [
        (payload_id, "SP", datetime(2026, 5, 1), body)
        for payload_id, body in enumerate(bodies)
    ]
    result_df = queries.population_payload_check(
        spark, write_inputs(tmp_path, population_payloads=payloads)
    )
    assert_rows(
        result_df.select("payload_id", "status"),
        enumerate(["ok", "unreadable", "unreadable", "unreadable"]),
    )
