"""File system helpers for local disks, HDFS and object stores, built on PyArrow.

Spark's writers choose their own file names and its readers skip hidden and zero-byte files, but
file names are part of the lake format. The driver and executors use these helpers for such files.
"""

from __future__ import annotations

import os
import posixpath
import re
import sys
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from typing import TYPE_CHECKING
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

if TYPE_CHECKING:
    from pyspark.sql import SparkSession

# Pickle this module by value into task closures, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

_filesystem_cache: dict[str, tuple[fs.FileSystem, str]] = {}


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, so Spark and Arrow resolve it identically."""
    path = str(path).rstrip("/")
    scheme, authority, *_ = urlsplit(path)
    if authority or scheme == "file":
        return path
    default_fs = spark.sql("SET fs.defaultFS").first()["value"]
    if not scheme and default_fs.startswith("file:"):
        return f"file://{os.path.abspath(path)}"
    absolute_path = path.removeprefix(f"{urlsplit(default_fs).scheme}:")
    if not absolute_path.startswith("/"):
        raise ValueError(
            f"{path!r} is neither a full URI nor an absolute path on {default_fs}"
        )
    return f"{default_fs.rstrip('/')}/{absolute_path.lstrip('/')}"


def resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified URI to a file system and path. The path is not URL-decoded."""
    scheme, _, path = uri.partition(":")
    authority = ""
    if path.startswith("//"):
        authority, slash, path = path[2:].partition("/")
        path = slash + path
    if scheme == "file":
        return fs.LocalFileSystem(), path
    fs_uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}"
    if fs_uri not in _filesystem_cache:
        _filesystem_cache[fs_uri] = fs.FileSystem.from_uri(fs_uri)
    filesystem, base_path = _filesystem_cache[fs_uri]
    return filesystem, base_path.rstrip("/") + path


def join(root: str, *parts: str) -> str:
    """Join ``parts`` onto ``root``, skipping empty parts and rejecting ``..`` path traversal."""
    if any(".." in part.split("/") for part in parts):
        raise ValueError(f"{parts} leads out of {root}")
    return "/".join([root, *filter(None, parts)])


def _get_file_type(uri: str) -> fs.FileType:
    filesystem, path = resolve_uri(uri)
    return filesystem.get_file_info(path).type


def exists(uri: str) -> bool:
    """Return whether a file or folder exists at ``uri``."""
    return _get_file_type(uri) != fs.FileType.NotFound


def is_folder(uri: str) -> bool:
    """Return whether ``uri`` is an existing folder."""
    return _get_file_type(uri) == fs.FileType.Directory


def make_folder(uri: str) -> None:
    """Create a folder and its parents if they do not exist."""
    filesystem, path = resolve_uri(uri)
    filesystem.create_dir(path, recursive=True)


def list_folder(uri: str, recursive: bool = False) -> dict[str, fs.FileInfo]:
    """Return entries by relative path, including hidden ones. Empty if the folder is missing."""
    if not is_folder(uri):
        return {}
    filesystem, path = resolve_uri(uri)
    entries = filesystem.get_file_info(fs.FileSelector(path, recursive=recursive))
    return {posixpath.relpath(entry.path, path): entry for entry in entries}


def get_size_bytes(uri: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    filesystem, path = resolve_uri(uri)
    entries = [
        filesystem.get_file_info(path),
        *list_folder(uri, recursive=True).values(),
    ]
    return sum(entry.size for entry in entries if entry.is_file)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for reading raw bytes, without decompression."""
    filesystem, path = resolve_uri(uri)
    return filesystem.open_input_file(path)


def is_temp_file(name: str) -> bool:
    """Return whether ``name`` is an uncommitted temporary file from :func:`create_file`."""
    return re.fullmatch(r"\.[0-9a-f]{32}\.draft", name) is not None


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically, using a temporary file that is renamed on success.

    Readers see either the old or the new contents, so failed or retried tasks are safe.
    """
    filesystem, path = resolve_uri(uri)
    folder = posixpath.dirname(path)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.draft"
    filesystem.create_dir(folder, recursive=True)
    try:
        with filesystem.open_output_stream(temp_path, compression=None) as sink:
            yield sink
    except BaseException:
        with suppress(OSError):
            filesystem.delete_file(temp_path)
        raise
    filesystem.move(temp_path, path)


def touch(uri: str) -> None:
    """Write an empty file, such as a step's completion marker."""
    with create_file(uri):
        pass
