"""File operations on shared storage, for use on the driver and on executors."""

from __future__ import annotations

import os
import posixpath
import re
import uuid
from functools import lru_cache

from pyarrow import fs
from pyspark.sql import SparkSession

_URI_PATTERN = re.compile(
    r"(?P<scheme>[a-z][a-z0-9]*):(?://(?P<authority>[^/]*))?(?P<path>/.*|)", re.DOTALL
)

# Map Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify ``path`` with Spark's default filesystem, so that Spark and Arrow resolve it to the same file."""
    if _URI_PATTERN.fullmatch(path):
        return path
    default_filesystem = spark.sparkContext._jsc.hadoopConfiguration().get(
        "fs.defaultFS"
    )
    if default_filesystem.startswith("file:"):
        return "file:" + os.path.abspath(path)
    if not path.startswith("/"):
        raise ValueError(f"a path on {default_filesystem} must be absolute: {path}")
    return default_filesystem.rstrip("/") + path


def resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the filesystem for a qualified URI and the path within it. The path is not percent-decoded."""
    parts = _URI_PATTERN.fullmatch(uri)
    if parts is None:
        return fs.LocalFileSystem(), os.path.abspath(uri)
    if parts["scheme"] == "file":
        return fs.LocalFileSystem(), parts["path"]
    filesystem, root = _get_filesystem(
        _ARROW_SCHEMES.get(parts["scheme"], parts["scheme"]), parts["authority"] or ""
    )
    return filesystem, root.rstrip("/") + parts["path"]


@lru_cache(maxsize=16)
def _get_filesystem(scheme: str, authority: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(f"{scheme}://{authority}/")


def is_file(uri: str) -> bool:
    filesystem, path = resolve_uri(uri)
    return filesystem.get_file_info(path).is_file


def read_file(uri: str) -> bytes:
    filesystem, path = resolve_uri(uri)
    with filesystem.open_input_file(path) as stream:
        return stream.read()


def write_file(uri: str, content: bytes) -> None:
    """Write to a hidden temporary file and rename it, so that readers never see a partial file."""
    filesystem, path = resolve_uri(uri)
    parent_dir = posixpath.dirname(path)
    filesystem.create_dir(parent_dir, recursive=True)
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.draft"
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    filesystem.move(temp_path, path)


def create_file(spark: SparkSession, uri: str, content: bytes) -> None:
    """Like :func:`write_file`, but raise FileExistsError if the file exists or another job creates it concurrently.

    Requires a filesystem that supports atomic rename without overwrite, such as a local disk or HDFS.
    """
    temp_uri = f"{posixpath.dirname(uri)}/.{uuid.uuid4().hex}.claim"
    write_file(temp_uri, content)
    filesystem, temp_path = resolve_uri(temp_uri)
    try:
        if isinstance(filesystem, fs.LocalFileSystem):
            os.link(temp_path, resolve_uri(uri)[1])
        else:
            source, target = map(spark._jvm.org.apache.hadoop.fs.Path, (temp_uri, uri))
            if not target.getFileSystem(
                spark.sparkContext._jsc.hadoopConfiguration()
            ).rename(source, target):
                raise FileExistsError(uri)
    finally:
        if is_file(temp_uri):
            filesystem.delete_file(temp_path)


def move_file(uri: str, new_uri: str) -> None:
    (filesystem, path), (_, new_path) = resolve_uri(uri), resolve_uri(new_uri)
    filesystem.create_dir(posixpath.dirname(new_path), recursive=True)
    filesystem.move(path, new_path)


def list_directory(uri: str) -> list[tuple[str, bool]]:
    """Return ``(relative_path, is_dir)`` for each entry in a directory, or an empty list if it does not exist."""
    filesystem, path = resolve_uri(uri)
    entries = filesystem.get_file_info(fs.FileSelector(path, allow_not_found=True))
    prefix_length = len(path.rstrip("/")) + 1
    return [
        (entry.path[prefix_length:], entry.type == fs.FileType.Directory)
        for entry in entries
    ]


def list_file_sizes(uri: str) -> list[tuple[str, int]]:
    """Return ``(relative_path, size_bytes)`` for each file under a directory, recursively."""
    filesystem, path = resolve_uri(uri)
    entries = filesystem.get_file_info(fs.FileSelector(path, recursive=True))
    return [
        (posixpath.relpath(entry.path, path), entry.size)
        for entry in entries
        if entry.is_file
    ]
