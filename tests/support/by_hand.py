"""Pure-Python reference parsers for archives and station files, covering logic that SQL cannot express."""

import functools
import io
import re
import unicodedata
import zipfile
from datetime import date

from routebeat import DEFAULT_WINDOW
from routebeat.sources.schemas import REQUIRED_COLUMNS, TIMETABLE_COLUMNS
from tests.support.tables import read_rows

CSV_CELL = re.compile(r'(?:"((?:[^"]|"")*)"|([^,\r\n]*))(,|\r?\n)')
NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def unzip(content):
    """Return a ZIP archive's file contents by name, in directory order, or None if it is unreadable."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        return {
            name: archive.read(name)
            for name in archive.namelist()
            if not name.endswith("/")
        }
    except Exception:
        return None


def _parse_csv_records(text):
    record = []
    for cell in CSV_CELL.finditer(text + "\n"):
        record.append((cell[2] or (cell[1] or "").replace('""', '"')) or None)
        if cell[3] != ",":
            if len(record) > 1 or cell[0] != cell[3]:
                yield record
            record = []


def _read_table(members, table):
    """Parse a GTFS table and return (status, missing columns, rows)."""
    if members is None:
        return "bad_archive", None, None
    if f"{table}.txt" not in members:
        return "missing_file", None, None
    try:
        header, *records = _parse_csv_records(
            members[f"{table}.txt"].decode("utf-8-sig")
        )
    except ValueError:
        return "bad_text", None, None
    if any(len(record) > len(header) for record in records):
        return "bad_text", None, None
    if missing := sorted(set(REQUIRED_COLUMNS[table]) - set(header)):
        return "missing_columns", ",".join(missing), None
    return "ok", None, [dict(zip(header, record)) for record in records]


@functools.cache
def archives(data_dir):
    """Return all archives, oldest first, with their `members`, parsed `tables` and `valid` flag."""
    archive_rows = sorted(
        read_rows(data_dir, "feed_archives"),
        key=lambda row: (row["fetched_at"], row["archive_id"]),
    )
    for archive in archive_rows:
        archive["members"] = unzip(archive["content"])
        archive["tables"] = {
            table: _read_table(archive["members"], table) for table in TIMETABLE_COLUMNS
        }
        archive["valid"] = all(
            status == "ok" for status, _, _ in archive["tables"].values()
        )
    return archive_rows


def editions(data_dir):
    """Return the latest valid archive for each feed."""
    return {
        archive["feed_id"]: archive
        for archive in archives(data_dir)
        if archive["valid"]
    }


def edition_tables(data_dir):
    """Return the raw timetable tables from each feed's latest valid archive."""
    return {
        f"gtfs_{table}": [
            {"feed_id": feed_id, **{column: row.get(column) for column in columns}}
            for feed_id, archive in editions(data_dir).items()
            for row in archive["tables"][table][2]
        ]
        for table, columns in TIMETABLE_COLUMNS.items()
    }


def merged_tables(data_dir):
    """Return the timetable tables in `data_dir`, replacing each feed's rows from its latest valid archive, if any."""
    replaced_feeds = editions(data_dir)
    return {
        name: rows
        + [
            row
            for row in read_rows(data_dir, name)
            if row["feed_id"] not in replaced_feeds
        ]
        for name, rows in edition_tables(data_dir).items()
    }


def _normalize_text(text):
    decomposed = unicodedata.normalize("NFKD", text)
    return (
        "".join(char for char in decomposed if not unicodedata.combining(char))
        .upper()
        .strip()
    )


def _parse_station_file(content):
    if content is None:
        return {"status": "unreadable"}
    encoding = (
        "utf-8" if content.decode("utf-8", "ignore").encode() == content else "latin-1"
    )
    lines = re.split(r"\r\n?|\n", content.decode(encoding))
    metadata = {}
    while lines and not _normalize_text(lines[0]).startswith("DATA;"):
        key, _, value = lines.pop(0).partition(";")
        metadata[_normalize_text(key).rstrip(": ")] = value.strip()
    if not lines:
        return {"status": "no_header"}

    def find_column(*keywords):
        names = enumerate(_normalize_text(lines[0]).split(";"), start=1)
        return next(
            (
                index
                for index, name in names
                if all(keyword in name for keyword in keywords)
            ),
            None,
        )

    rain_col = find_column("PRECIPITA")
    temp_col = find_column("TEMPERATURA DO AR", "BULBO SECO") or find_column(
        "TEMPERATURA DO AR"
    )
    return {
        "status": "ok" if rain_col and temp_col else "missing_columns",
        "encoding": encoding,
        "estacao": metadata.get("CODIGO (WMO)") or metadata.get("CODIGO", ""),
        "uf": metadata.get("UF", ""),
        "hour_column": find_column("HORA"),
        "rain_column": rain_col,
        "temp_column": temp_col,
        "lines": lines[1:],
    }


@functools.cache
def station_files(data_dir):
    """Return all station files, zipped or standalone, with their parsed header metadata."""
    defaults = dict.fromkeys(
        ["encoding", "estacao", "uf", "hour_column", "rain_column", "temp_column"]
    )
    parsed_files = []
    for download in read_rows(data_dir, "weather_files"):
        contents = {"": download["content"]}
        if download["file_name"].lower().endswith(".zip"):
            members = unzip(download["content"])
            csv_files = {
                name: content
                for name, content in (members or {}).items()
                if name.lower().endswith(".csv")
            }
            contents = {"": None} if members is None else csv_files
        parsed_files += [
            {**download, **defaults, "member": name, **_parse_station_file(content)}
            for name, content in contents.items()
        ]
    return parsed_files


def _parse_measure(field):
    text = (field or "").strip()
    number = text.replace(",", ".")
    return (
        float(number)
        if NUMBER.fullmatch(number) and text not in ("-9999", "-9999.0")
        else None
    )


def parse_readings(files):
    """Parse the readings within the default date window, skipping invalid station files."""
    days = map(
        date.fromordinal,
        range(DEFAULT_WINDOW.start.toordinal(), DEFAULT_WINDOW.end.toordinal() + 1),
    )
    window_dates = {str(day): day for day in days}
    readings = []
    for file in files:
        for line in file["lines"] if file["status"] == "ok" else []:
            fields = dict(enumerate(line.split(";"), start=1))
            if day := window_dates.get(fields[1].replace("/", "-")):
                reading = {
                    "data": day,
                    "hora_utc": fields.get(file["hour_column"]) or None,
                    "precipitacao_mm": _parse_measure(fields.get(file["rain_column"])),
                    "temperatura_c": _parse_measure(fields.get(file["temp_column"])),
                    "received_at": file["fetched_at"],
                }
                readings.append(
                    {
                        **reading,
                        **{
                            column: file[column]
                            for column in ("file_id", "estacao", "uf")
                        },
                    }
                )
    return readings


def ingested_readings(data_dir):
    """Return the readings from the latest valid download of each file name."""
    valid_files = [file for file in station_files(data_dir) if file["status"] == "ok"]
    sorted_files = sorted(
        valid_files, key=lambda file: (file["fetched_at"], file["file_id"])
    )
    latest_ids = {file["file_name"]: file["file_id"] for file in sorted_files}
    return parse_readings(
        file for file in valid_files if latest_ids[file["file_name"]] == file["file_id"]
    )
