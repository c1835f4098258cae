"""ZIP extraction, which runs in Python tasks because Spark has no ZIP codec.

Tasks only decompress members into small blocks of complete lines; Spark decodes and splits them.
Memory use does not depend on archive size. This module imports nothing from the package, because
it is serialized with the task and shipped to the executors.
"""

import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs

# Spark reads Parquet 4,096 rows at a time, so larger blocks would quickly exhaust executor memory.
BLOCK_BYTES = 4 * 1024
BLOCKS_PER_BATCH = 1024

# Each row is either a block (``text`` is set) or an archive's final status (``outcome`` is set).
OUTPUT_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "file_size": pa.int64(),
        "modified_at": pa.timestamp("us", "UTC"),
        "category": pa.string(),
        "member_no": pa.int32(),
        "member_name": pa.string(),
        "lines_before": pa.int64(),
        "text": pa.binary(),
        "outcome": pa.string(),
        "member_bytes": pa.int64(),
        "line_count": pa.int64(),
        "ignored_members": pa.int32(),
        "error_text": pa.string(),
    }
)

# Exceptions raised when reading a corrupt, encrypted or unsupported archive. OSError is excluded
# on purpose: a storage failure does not mean the archive is corrupt, so it fails the task and
# Spark retries.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def unzip_batches(
    batches: Iterator[pa.RecordBatch], *, all_members: bool, with_text: bool
) -> Iterator[pa.RecordBatch]:
    """Extract each input archive into text blocks (if ``with_text``) and one status row."""
    rows = []
    for batch in batches:
        for index in range(batch.num_rows):
            (archive,) = batch.slice(index, 1).to_pylist()
            metadata = {
                name: archive[name] for name in OUTPUT_SCHEMA.names if name in archive
            }
            for row in _unzip(archive, all_members):
                if with_text or "outcome" in row:
                    rows.append(metadata | row)
                if len(rows) == BLOCKS_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(rows, OUTPUT_SCHEMA)
                    rows = []
    if rows:
        yield pa.RecordBatch.from_pylist(rows, OUTPUT_SCHEMA)


def _unzip(archive: dict, all_members: bool) -> Iterator[dict]:
    with _open(archive) as stream:
        try:
            yield from _read_members(zipfile.ZipFile(stream), all_members)
        except _CORRUPT_ARCHIVE_ERRORS as error:
            yield {
                "outcome": "broken",
                "error_text": f"{type(error).__name__}: {error}",
            }


def _open(archive: dict) -> BinaryIO:
    if "file_bytes" in archive:
        return io.BytesIO(archive["file_bytes"])
    filesystem, root = fs.FileSystem.from_uri(archive["folder_uri"])
    stream = filesystem.open_input_file(f"{root}/{archive['file_path']}")
    return _StoredFile(stream, BLOCK_BYTES * BLOCKS_PER_BATCH)


class _StoredFile(io.BufferedReader):
    """A buffered reader that converts Arrow's invalid seek errors to OSError.

    ``zipfile`` seeks before the start of very small archives and expects an OSError when it does.
    """

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        try:
            return super().seek(offset, whence)
        except pa.ArrowInvalid as error:
            # Both an OSError and a ValueError, so it counts as corruption unless zipfile handles it.
            raise io.UnsupportedOperation(error) from error


def _read_members(archive: zipfile.ZipFile, all_members: bool) -> Iterator[dict]:
    members = [
        entry for entry in archive.infolist() if not entry.filename.endswith("/")
    ]
    if not members:
        yield {"outcome": "no_member"}
        return
    selected_members = members if all_members else members[:1]
    line_count = 0
    for member_no, member in enumerate(selected_members, 1):
        line_offset = 0
        for block in _read_blocks(archive, member):
            yield {
                "member_no": member_no,
                "member_name": member.filename,
                "lines_before": line_offset,
                "text": block,
            }
            line_offset += block.count(b"\n") + 1
        line_count += line_offset
    yield {
        "outcome": "ok",
        "member_name": selected_members[0].filename,
        "member_bytes": sum(member.file_size for member in selected_members),
        "line_count": line_count,
        "ignored_members": len(members) - len(selected_members),
    }


def _read_blocks(archive: zipfile.ZipFile, member: zipfile.ZipInfo) -> Iterator[bytes]:
    """Yield blocks of complete lines joined by LF.

    ISO-8859-1 round-trips every byte, so only the line endings change.
    """
    try:
        with io.TextIOWrapper(
            archive.open(member), "iso-8859-1", newline=None
        ) as reader:
            while block := reader.read(BLOCK_BYTES) + reader.readline():
                yield block.removesuffix("\n").encode("iso-8859-1")
    except OSError as error:
        # Unlike the other codecs, bzip2 reports corrupt data as an OSError.
        if member.compress_type == zipfile.ZIP_BZIP2:
            raise zipfile.BadZipFile(error) from error
        raise
