"""Sources of image bytes, looked up by location: a directory, a table of files, or an HTTP response log."""

from __future__ import annotations

import errno
import posixpath
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflens import storage
from shelflens.functions.catalog import is_remote
from shelflens.operators.joins import prefilter
from shelflens.runtime import map_batches, get_task_count
from shelflens.sources.threads import map_rows

MAX_ATTEMPTS = 3
SUCCESS_CONDITION = "status BETWEEN 200 AND 299"
DIGEST_EXPR = "struct(bigint(length(content)) AS n_bytes, sha2(content, 256) AS sha256)"

_PARALLEL_READS = 8
_UNREADABLE_ERRNOS = {
    errno.ENOENT,
    errno.ENOTDIR,
    errno.ENAMETOOLONG,
    errno.EACCES,
    errno.ELOOP,
}


class ByteSource(Protocol):
    def read(
        self, locations: DataFrame, keep: str = "content", at_most: int | None = None
    ) -> DataFrame:
        """Return ``(image_url, content)`` for each distinct ``image_url`` given, with null content if unavailable.

        ``keep`` is a SQL expression over ``content``, such as a digest, that replaces the raw bytes
        before any shuffle. ``at_most`` is an upper bound on the number of locations, if known, and
        avoids shuffling a table for a small lookup. The result has enough partitions for parallel
        decoding.
        """

    def only(self, predicate: Callable[[Column], Column]) -> ByteSource:
        """Return a source for callers that only read locations matching ``predicate``. Tables filter at scan time."""
        return self


@dataclass(frozen=True)
class EmptySource(ByteSource):
    """A source that returns null content for every location."""

    def read(
        self, locations: DataFrame, keep: str = "content", at_most: int | None = None
    ) -> DataFrame:
        null_content = locations.selectExpr("image_url", "binary(NULL) AS content")
        return null_content.selectExpr(
            "image_url", f"if(content IS NULL, NULL, {keep}) AS content"
        )


@dataclass(frozen=True)
class RoutedSource(ByteSource):
    """Routes ``http://`` and ``https://`` locations to ``remote`` and all others to ``local``."""

    remote: ByteSource
    local: ByteSource

    def read(
        self, locations: DataFrame, keep: str = "content", at_most: int | None = None
    ) -> DataFrame:
        downloaded = self.remote.read(locations.filter(is_remote()), keep, at_most)
        return downloaded.unionByName(
            self.local.read(locations.filter(~is_remote()), keep, at_most)
        )

    def only(self, predicate: Callable[[Column], Column]) -> ByteSource:
        return RoutedSource(self.remote.only(predicate), self.local.only(predicate))


@dataclass(frozen=True)
class FileTable(ByteSource):
    """Image files stored in a table of ``(file_path, content)``."""

    files: DataFrame

    def read(
        self, locations: DataFrame, keep: str = "content", at_most: int | None = None
    ) -> DataFrame:
        readable = self.files.filter("content IS NOT NULL").selectExpr(
            "file_path AS image_url", f"{keep} AS content"
        )
        candidates = prefilter(readable, locations, "image_url", at_most)
        return repartition_locations(locations).join(candidates, "image_url", "left")

    def only(self, predicate: Callable[[Column], Column]) -> ByteSource:
        return FileTable(self.files.filter(predicate(F.col("file_path"))))


@dataclass(frozen=True)
class ResponseLog(ByteSource):
    """Logged HTTP responses, as ``(image_url, attempt, status, body)``. Uses each URL's first successful attempt."""

    replies: DataFrame
    max_attempts: int = MAX_ATTEMPTS

    def read(
        self, locations: DataFrame, keep: str = "content", at_most: int | None = None
    ) -> DataFrame:
        bodies = (
            prefilter(self.replies, locations, "image_url", at_most)
            .filter(
                f"attempt BETWEEN 1 AND {self.max_attempts} AND {SUCCESS_CONDITION}"
            )
            .selectExpr("image_url", "attempt", "coalesce(body, X'') AS content")
            .groupBy("image_url")
            .agg(F.expr(f"min_by({keep}, attempt) AS content"))
        )
        return repartition_locations(locations).join(bodies, "image_url", "left")

    def only(self, predicate: Callable[[Column], Column]) -> ByteSource:
        return replace(self, replies=self.replies.filter(predicate(F.col("image_url"))))


@dataclass(frozen=True)
class ImageFolder(ByteSource):
    """Files on shared storage, addressed by a path relative to ``root`` or by their full path.

    Locations come from catalog data, so path traversal outside ``root`` is blocked. Paths are not
    normalized: one with an empty, ``.`` or ``..`` segment is treated as missing. Tasks open files
    directly, without listing directories. ``path_of`` maps a location to its path if the two differ.
    """

    root: str
    path_of: Callable[[str], str] = str

    def read(
        self, locations: DataFrame, keep: str = "content", at_most: int | None = None
    ) -> DataFrame:
        read_batches = partial(
            _read_batches,
            storage.qualify_path(locations.sparkSession, self.root),
            self.path_of,
        )
        files = map_batches(
            repartition_locations(locations),
            read_batches,
            "image_url string, content binary",
        )
        return files.selectExpr(
            "image_url", f"if(content IS NULL, NULL, {keep}) AS content"
        )

    def list_files(self, spark: SparkSession, parallel_levels: int = 2) -> DataFrame:
        """Recursively list the ``file_path`` of every file, including empty and hidden ones.

        Subdirectories in the first ``parallel_levels`` levels are distributed across tasks. Listing a
        single directory cannot be parallelized, so prefer an inventory if one holds millions of files.
        """
        root = storage.qualify_path(spark, self.root)
        entries = spark.range(1, numPartitions=1).selectExpr(
            "'' AS file_path", "true AS is_folder"
        )
        for level in range(parallel_levels + 1):
            if level:
                entries = entries.repartition(get_task_count(spark), "file_path")
            expand = partial(_expand_directories, root, level == parallel_levels)
            entries = map_batches(
                entries, expand, "file_path string, is_folder boolean"
            )
        return entries.filter("NOT is_folder").select("file_path")


def distinct_locations(listings: DataFrame) -> DataFrame:
    return listings.select("image_url").filter("image_url IS NOT NULL").distinct()


def repartition_locations(locations: DataFrame) -> DataFrame:
    """Repartition by a copy of ``image_url`` to force a shuffle.

    Spark skips the repartition if the data is already hash-partitioned on the column, as after
    ``distinct``. It then coalesces partitions by the size of the location strings, which does not
    reflect the cost of processing the images.
    """
    copied = locations.selectExpr("concat(image_url, '') AS image_url")
    return copied.repartition(get_task_count(locations.sparkSession), "image_url")


def _read_batches(
    root: str, path_of: Callable[[str], str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def add_content(row: dict) -> dict:
        return row | {
            "content": _read_file_under_root(
                root.removesuffix("/") + "/", path_of(row["image_url"])
            )
        }

    return map_rows(
        add_content,
        batches,
        pa.schema({"image_url": pa.string(), "content": pa.binary()}),
        _PARALLEL_READS,
    )


def _read_file_under_root(root: str, location: str) -> bytes | None:
    """Read a file, or return None if it is missing or unreadable. Storage errors propagate so the task is retried."""
    path = location.removeprefix(root.removeprefix("file:"))
    if "\0" in path or not {"", ".", ".."}.isdisjoint(path.split("/")):
        return None
    try:
        return storage.read_file(root + path) if storage.is_file(root + path) else None
    except OSError as error:
        if error.errno in _UNREADABLE_ERRNOS:
            return None
        raise


def _expand_directories(
    root: str, to_the_bottom: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pass files through and replace each directory with its entries, recursively if ``to_the_bottom`` is set."""
    for batch in batches:
        is_folder = batch["is_folder"].to_numpy(zero_copy_only=False)
        yield batch.filter(~is_folder)
        pending_dirs = batch["file_path"].filter(is_folder).to_pylist()
        while pending_dirs:
            directory = pending_dirs.pop()
            rows = [
                {"file_path": posixpath.join(directory, name), "is_folder": is_dir}
                for name, is_dir in storage.list_directory(
                    posixpath.join(root, directory)
                )
            ]
            if to_the_bottom:
                pending_dirs += [row["file_path"] for row in rows if row["is_folder"]]
            yield pa.RecordBatch.from_pylist(rows, batch.schema)
