"""Executor-side functions for listing, reading, copying and writing files by name.

Each task function maps Arrow batches to Arrow batches with bounded memory usage.
"""

from __future__ import annotations

import hashlib
import posixpath
import re
import sys
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import cloudpickle

from watchbook.sources import storage

# Pickle this module by value so it ships with the tasks, like the storage helpers.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterable[pa.RecordBatch]
# Returns the last safe split offset in a buffer and the number of records before it.
BoundaryFinder = Callable[[bytes], tuple[int, int]]

CHUNK_BYTES = 8 * 2**20
# A single Spark value must be smaller than 2 GiB.
LARGEST_VALUE = 2**31 - 4 * CHUNK_BYTES

# Matches an opening quote at the start of a field, the contents, and an optional closing quote.
_QUOTED_FIELD = re.compile(rb'"(?<![^,\r\n]")[^"]*(?:""[^"]*)*"?')

_ENTRY = pa.schema(
    {
        "lake_id": pa.int64(),
        "folder": pa.string(),
        "file_name": pa.string(),
        "modified_at": pa.timestamp("us"),
        "file_size": pa.int64(),
        "uri": pa.string(),
    }
)
_PIECE = pa.schema(
    {
        "piece": pa.int32(),
        "records_before": pa.int64(),
        "bytes_before": pa.int64(),
        "file_md5": pa.string(),
        "content": pa.binary(),
    }
)


class _SourceReadError(Exception):
    """A read failure. Reported in the output, unlike a write failure, which must fail the job."""


def _rows(batches: Batches) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _chunks(uri: str, size: int = CHUNK_BYTES) -> Iterator[bytes]:
    try:
        with storage.open_file(uri) as source:
            size = min(size, source.size())
            yield from iter(lambda: source.read(size), b"")
    except OSError as error:
        raise _SourceReadError(uri) from error


def list_entries(
    lakes: Batches, only: Collection[str] | None
) -> Iterator[pa.RecordBatch]:
    """List files under each ``root`` recursively, limited to the subfolders in ``only`` if given.

    Each folder also produces a row with a null ``file_name``.
    """
    for lake in _rows(lakes):
        pending = [""]
        while pending:
            folder_row = {"lake_id": lake["lake_id"], "folder": pending.pop()}
            folder = storage.join(lake["root"], folder_row["folder"])
            entries = [folder_row]
            for name, file_info in storage.list_folder(folder).items():
                if file_info.type == fs.FileType.Directory:
                    path = posixpath.join(folder_row["folder"], name)
                    pending += [path] if only is None or path in only else []
                elif not storage.is_temp_file(name):
                    metadata = {
                        "modified_at": file_info.mtime,
                        "file_size": file_info.size or 0,
                    }
                    entries.append(
                        {
                            **folder_row,
                            **metadata,
                            "file_name": name,
                            "uri": f"{folder}/{name}",
                        }
                    )
            yield pa.RecordBatch.from_pylist(entries, _ENTRY)


def whole_records(content: bytes) -> tuple[int, int]:
    """Return the offset after the last unquoted line ending, and the record count.

    A trailing CR is excluded because it may be the first half of a CRLF.
    """
    if b'"' in content:
        content = _QUOTED_FIELD.sub(lambda match: bytes(len(match[0])), content)
    content = content.removesuffix(b"\r")
    n_records = content.count(b"\n") + content.count(b"\r") - content.count(b"\r\n")
    return max(content.rfind(b"\n"), content.rfind(b"\r")) + 1, n_records


def whole_lines(content: bytes) -> tuple[int, int]:
    """Return the offset after the last LF and the line count, treating quotes as plain text."""
    return content.rfind(b"\n") + 1, content.count(b"\n")


def _pieces(
    uri: str, piece_bytes: int, boundary: BoundaryFinder | None
) -> Iterator[dict]:
    digest = hashlib.md5(usedforsecurity=False)
    buffer = bytearray()
    offsets = {"piece": 0, "records_before": 0, "bytes_before": 0}
    try:
        for chunk in _chunks(uri, piece_bytes):
            end, n_records = boundary(buffer) if boundary else (0, 0)
            if n_records > 1:
                yield {**offsets, "content": bytes(buffer[:end])}
                buffer[:end] = b"\n"
                offsets["piece"] += 1
                offsets["records_before"] += n_records - 1
                offsets["bytes_before"] += end - 1
            digest.update(chunk)
            buffer += chunk
            if len(buffer) > LARGEST_VALUE:
                raise ValueError(
                    f"{uri} has over {LARGEST_VALUE} bytes that must be read as one"
                )
    except _SourceReadError:
        yield {**offsets, "content": None}
    else:
        yield {**offsets, "content": bytes(buffer), "file_md5": digest.hexdigest()}


def read_pieces(
    listing: Batches, piece_bytes: int, boundary: BoundaryFinder | None
) -> Iterator[pa.RecordBatch]:
    """Stream each listed file in chunks, split at the offsets returned by ``boundary``."""
    for batch in listing:
        schema = pa.unify_schemas([batch.schema, _PIECE])
        chunks = []
        n_bytes = 0
        for file in batch.to_pylist():
            for chunk in _pieces(file["uri"], piece_bytes, boundary):
                chunks.append(file | chunk)
                if (n_bytes := n_bytes + len(chunk["content"] or b"")) >= CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(chunks, schema)
                    chunks, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(chunks, schema)


def copy_files(listing: Batches, destination: str) -> Iterator[pa.RecordBatch]:
    """Copy each listed file to ``destination`` and add an ``md5`` column (null if unreadable)."""

    def copy_file(file: dict) -> str | None:
        digest = hashlib.md5(usedforsecurity=False)
        target = storage.join(destination, file["folder"], file["file_name"])
        try:
            with storage.create_file(target) as sink:
                for chunk in _chunks(file["uri"]):
                    sink.write(chunk)
                    digest.update(chunk)
        except _SourceReadError:
            return None
        return digest.hexdigest()

    for batch in listing:
        yield batch.append_column(
            "md5", pa.array(map(copy_file, batch.to_pylist()), pa.string())
        )


def save_files(entries: Batches, root: str) -> Iterator[pa.RecordBatch]:
    """Write each row's ``content`` under ``root``; a null ``file_name`` creates only the folder."""
    for batch in entries:
        for entry in batch.to_pylist():
            folder = storage.join(root, entry["folder"])
            if entry["file_name"] is None:
                storage.make_folder(folder)
            else:
                with storage.create_file(
                    storage.join(folder, entry["file_name"])
                ) as sink:
                    sink.write(entry["content"])
        yield batch.drop_columns("content")


def join_lines(lines: Batches) -> Iterator[pa.RecordBatch]:
    """Concatenate ``line`` into one block per run of consecutive rows whose other columns match.

    Null lines do not count toward ``n_rows``.
    """
    n_lines = 0
    for batch in filter(len, lines):
        keys, line = batch.drop_columns("line"), batch["line"].cast(pa.binary())
        run_ends = [pc.run_end_encode(column).run_ends for column in keys.columns]
        offsets = np.unique(np.concatenate([[0], *run_ends]))
        blocks = pc.binary_join(
            pa.ListArray.from_arrays(offsets, line.fill_null(b"")), b""
        )
        n_rows = np.add.reduceat(
            np.asarray(line.is_valid()), offsets[:-1], dtype=np.int64
        )
        block_columns = {
            "position": n_lines + offsets[:-1],
            "n_rows": n_rows,
            "block": blocks,
        }
        block_keys = keys.take(offsets[:-1])
        yield pa.record_batch(
            dict(zip(block_keys.schema.names, block_keys.columns)) | block_columns
        )
        n_lines += len(batch)


def write_day_files(
    blocks: Batches, root: str, headers: Mapping[str, Sequence[str]]
) -> Iterator[pa.RecordBatch]:
    """Write one CSV per ``folder`` and ``file_date``. Blocks must already be grouped by both."""
    write_stats = []
    for (folder, day), group in groupby(
        _rows(blocks), key=itemgetter("folder", "file_date")
    ):
        file_stats = {"folder": folder, "file_date": day, "n_rows": 0}
        with storage.create_file(storage.join(root, folder, f"{day}.csv")) as sink:
            sink.write(",".join(headers[posixpath.basename(folder)]).encode() + b"\r\n")
            for block in filter(itemgetter("n_rows"), group):
                sink.write(block["block"])
                file_stats["n_rows"] += block["n_rows"]
            write_stats.append({**file_stats, "size_bytes": sink.tell()})
    if write_stats:
        yield pa.RecordBatch.from_pylist(write_stats)


def write_lines(lines: Batches, write: Callable[[Batches], Batches]) -> Batches:
    """Concatenate sorted lines into blocks and pass them to ``write``.

    All lines of an output file must be in the same partition.
    """
    return write(join_lines(lines))
