"""Members and text lines of zip archives that lie in a table as binary values.

Archives are spread over the executors, and each is opened where it lies. Text members are
read line by line, so a task holds one archive and one batch of lines.
"""

from __future__ import annotations

import io
import lzma
import zipfile
import zlib
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame

MEMBERS = "archive_name string, member string, readable boolean, bytes bigint, n_lines bigint"
LINES = "archive_name string, uploaded_at timestamp, member string, line_no bigint, value string"
BATCH = 10_000
#: What damaged, encrypted or unknown archives and members raise.
BROKEN = (zipfile.BadZipFile, zlib.error, lzma.LZMAError, EOFError, ValueError, RuntimeError, OSError)


def opened(payload: bytes | None) -> zipfile.ZipFile | None:
    """The archive, or None if it cannot be opened."""
    try:
        return zipfile.ZipFile(io.BytesIO(payload or b""))
    except BROKEN:
        return None


def count_lines(bundle: zipfile.ZipFile, info: zipfile.ZipInfo) -> int | None:
    """The number of lines of a member, or None if it cannot be read to its end."""
    try:
        with bundle.open(info) as lines:
            return sum(1 for _ in lines)
    except BROKEN:
        return None


def archive_members(archives: DataFrame) -> DataFrame:
    """One row per member of each archive, with its size and number of lines.

    A member that is damaged has ``readable`` false and no size, and so has the single row
    of an archive that cannot be opened, which names no member.
    """
    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for name, payload in zip(batch["archive_name"].to_pylist(), batch["payload"]):
                bundle = opened(payload.as_py())
                if bundle is None:
                    rows.append((name, None, False, None, None))
                    continue
                for info in bundle.infolist():
                    n = count_lines(bundle, info)
                    rows.append((name, info.filename, n is not None, None if n is None else info.file_size, n))
            types = (pa.string(), pa.string(), pa.bool_(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [[]] * 5, types)],
                                             ["archive_name", "member", "readable", "bytes", "n_lines"])

    return archives.select("archive_name", "payload").mapInArrow(members, MEMBERS)


def archive_lines(archives: DataFrame, *endings: str) -> DataFrame:
    """The UTF-8 lines, numbered from 1, of all members whose path ends in one of ``endings``.

    Archives that cannot be opened have none, nor have members that are damaged anywhere;
    :func:`archive_members` lists both.
    """
    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, at, payload in zip(batch["archive_name"], batch["uploaded_at"], batch["payload"]):
                bundle = opened(payload.as_py())
                for info in bundle.infolist() if bundle else []:
                    # Damage may show only at the end, so the member is read through first.
                    if not info.filename.endswith(endings) or not count_lines(bundle, info):
                        continue
                    with bundle.open(info) as member:
                        numbered = enumerate(member, 1)
                        while some := list(islice(numbered, BATCH)):
                            yield pa.RecordBatch.from_arrays(
                                [pa.array([name.as_py()] * len(some), pa.string()),
                                 pa.array([at.as_py()] * len(some), at.type),
                                 pa.array([info.filename] * len(some), pa.string()),
                                 pa.array([n for n, _ in some], pa.int64()),
                                 pa.array([x.removesuffix(b"\n").decode("utf-8", "replace") for _, x in some], pa.string())],
                                ["archive_name", "uploaded_at", "member", "line_no", "value"])

    return archives.select("archive_name", "uploaded_at", "payload").mapInArrow(lines, LINES)
