"""Read zip archives from a binary `content` column. Python is only used to unpack them, on the executors."""

from __future__ import annotations

import hashlib
import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Iterator
from typing import BinaryIO

from pyspark.sql import DataFrame

from routebeat.operators.tasks import expand_rows

# Exceptions `zipfile` raises for truncated, corrupt or encrypted archives, or unsupported compression methods.
ZIP_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)
READ_CHUNK_BYTES = 1 << 20


def read_to_end(stream: BinaryIO) -> None:
    """Read an open zip member to EOF, which triggers its CRC check."""
    while stream.read(READ_CHUNK_BYTES):
        pass


def open_valid_zip(content: bytes | None) -> zipfile.ZipFile | None:
    """Open an archive, or return None if it is unreadable or any member fails its CRC check."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content or b""))
        for member in archive.infolist():
            with archive.open(member) as stream:
                read_to_end(stream)
    except ZIP_ERRORS:
        return None
    return archive


def _describe_members(content: bytes | None) -> Iterator[tuple]:
    archive = open_valid_zip(content)
    members = (
        [member for member in archive.infolist() if not member.is_dir()]
        if archive
        else []
    )
    if not members:
        yield 0, None, None, None
    for member_no, member in enumerate(members, start=1):
        with archive.open(member) as stream:
            yield member_no, member.filename, member.file_size, hashlib.file_digest(
                stream, "sha256"
            ).hexdigest()


def list_members(archives_df: DataFrame) -> DataFrame:
    """Return one row per file in each zip, in archive order, with member_no, member_name, n_bytes and sha256.

    A corrupt or empty archive yields a single row with member_no 0. All columns except `content` are preserved.
    """
    schema = "member_no int, member_name string, n_bytes bigint, sha256 string"
    return expand_rows(archives_df, ["content"], _describe_members, schema)


def unpack_files(downloads_df: DataFrame, suffix: str) -> DataFrame:
    """Expand each `*.zip` download into its members ending in `suffix`, matching both names case-insensitively.

    Other downloads pass through with an empty `member`. Corrupt zips do too, but with null `content`.
    """

    def unpack(is_zip: bool, content: bytes | None) -> Iterator[tuple]:
        archive = open_valid_zip(content) if is_zip else None
        if archive is None:
            yield "", None if is_zip else content
            return
        for member in archive.infolist():
            if member.filename.lower().endswith(suffix):
                yield member.filename, archive.read(member)

    flagged_df = downloads_df.selectExpr("*", "file_name ILIKE '%.zip' AS is_zip")
    return expand_rows(
        flagged_df,
        ["is_zip", "content"],
        unpack,
        "member string, content binary",
        batch_rows=32,
    )
