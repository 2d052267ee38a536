"""Open extracts on executors. Implemented in plain Python because Spark has no ZIP reader."""

import csv
import lzma
import struct
import zipfile
import zlib
from codecs import BOM_UTF8
from typing import BinaryIO

BLOCK_BYTES = 1 << 20

# ZIP magic bytes: local file header, end of central directory (empty archive), and split archive marker.
_ZIP_SIGNATURES = (b"PK\x03\x04", b"PK\x05\x06", b"PK\x07\x08")

# Exceptions that `zipfile` raises for truncated, corrupt or encrypted archives and unsupported compression.
CORRUPT_ARCHIVE_ERRORS = (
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


def open_csv(source: BinaryIO) -> tuple[BinaryIO | None, str | None]:
    """Return a seekable file's CSV byte stream and archive member name (None for a plain CSV).

    Archives are detected by their magic bytes, and the first ``*.csv`` member is used as the extract.
    Returns (None, None) for an archive with no CSV member.
    """
    source.seek(0)
    is_archive = source.read(4) in _ZIP_SIGNATURES
    source.seek(0)
    if not is_archive:
        return source, None
    archive = zipfile.ZipFile(source)
    for member in archive.infolist():
        if member.filename.lower().endswith(".csv"):
            return archive.open(member), member.filename
    return None, None


def read_headers(stream: BinaryIO) -> list[str]:
    """Consume the first non-empty line and return its untrimmed fields, or [] for an empty file."""
    for line in iter(stream.readline, b""):
        text = line.removeprefix(BOM_UTF8).rstrip(b"\r\n").decode(errors="replace")
        if text:
            try:
                return next(csv.reader([text]))
            except csv.Error:
                return [text]
    return []
