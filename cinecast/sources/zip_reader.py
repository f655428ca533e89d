"""Reading zip archives inside Spark tasks.

``contents`` runs in Python workers through ``mapInPandas``: each input row is one archive, so
one task opens one archive at a time and streams its members line by line, emitting bounded
Arrow batches. Only the standard library and pandas are used here, and the module is shipped
to workers by value, so workers need no copy of the package."""

from __future__ import annotations

import hashlib
import io
import lzma
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd

BATCH_LINES = 50_000
COLUMNS = ["archive_id", "member", "line_no", "line", "error", "digest", "size", "members"]
#: What damaged, encrypted or unsupported archives and members raise.
DAMAGE = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    OSError,
    EOFError,
    ValueError,
    NotImplementedError,
    RuntimeError,
)


def _split_lines(stream) -> Iterator[str]:
    """Lines ending at LF, CRLF or a lone CR, without their endings; no final empty piece."""
    text = io.TextIOWrapper(stream, encoding="utf-8", errors="replace", newline="")
    for raw in text:
        if raw.endswith("\r\n"):
            yield raw[:-2]
        elif raw.endswith("\n") or raw.endswith("\r"):
            yield raw[:-1]
        else:
            yield raw


def _damage(archive: zipfile.ZipFile, info: zipfile.ZipInfo) -> str | None:
    """Why a member cannot be read to its end with the right checksum, or None."""
    try:
        with archive.open(info) as stream:
            while stream.read(1 << 20):
                pass
    except DAMAGE as error:
        return f"{type(error).__name__}: {error}"
    return None


def _rows(archive_id: int, payload: bytes, suffixes: tuple[str, ...] | None) -> Iterator[tuple]:
    about = (hashlib.sha256(payload).hexdigest(), len(payload))
    try:
        archive = zipfile.ZipFile(io.BytesIO(payload))
        files = [i for i in archive.infolist() if not i.is_dir()]
    except DAMAGE as error:
        yield archive_id, None, 0, None, f"{type(error).__name__}: {error}", *about, None
        return
    yield archive_id, None, 0, None, None, *about, [i.filename for i in files]
    for info in files:
        if suffixes is None or not info.filename.endswith(suffixes):
            continue
        # A member is read to its end first, so a damaged one gives no lines at all.
        error = _damage(archive, info)
        if error:
            yield archive_id, info.filename, 0, None, error, None, None, None
            continue
        with archive.open(info) as stream:
            for number, line in enumerate(_split_lines(stream), start=1):
                yield archive_id, info.filename, number, line, None, None, None, None


def contents(batches: Iterator[pd.DataFrame], suffixes: tuple[str, ...] | None) -> Iterator[pd.DataFrame]:
    """archive_id, payload -> one row per archive, per damaged member and per line.

    The archive's row has no member and gives its digest, size and member names, or the error
    for which its directory cannot be read. Lines come from members whose path ends with one
    of ``suffixes``; None reads directories only."""
    rows = []
    for batch in batches:
        for archive_id, payload in zip(batch["archive_id"], batch["payload"], strict=True):
            for row in _rows(archive_id, payload, suffixes):
                rows.append(row)
                if len(rows) >= BATCH_LINES:
                    yield pd.DataFrame(rows, columns=COLUMNS)
                    rows = []
    if rows:
        yield pd.DataFrame(rows, columns=COLUMNS)
