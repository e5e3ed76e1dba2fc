"""Intermediate tables in the cluster's shared storage, which truncate lineage and survive executor loss."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from shelflens.runtime import scratch_path

_SHUFFLE_CLEANUP_CONFIG_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_BUCKETS = 100_000


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to scratch Parquet and read it back. Unlike a checkpoint, this is compact and columnar."""
    return Workspace(rows.sparkSession, purpose).store(rows)


class Workspace:
    """Scratch directory for one step's intermediate tables. Deleted on exit when used as a context manager."""

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        self._spark = spark
        self._folder = scratch_path(spark, purpose)

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *_) -> None:
        sc = self._spark.sparkContext
        hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(self._folder)
        hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )

    def new_path(self) -> str:
        return f"{self._folder}/{uuid.uuid4().hex}"

    def store(self, rows: DataFrame) -> DataFrame:
        path = self.new_path()
        with _writer_with_shuffle_cleanup(rows) as writer:
            writer.save(path)
        return self._spark.read.schema(rows.schema).parquet(path)


def write_bucketed(rows: DataFrame, path: str, key: str, n_buckets: int) -> DataFrame:
    """Write a table bucketed by ``key``, so that later joins on that key do not shuffle it."""
    spark = rows.sparkSession
    with _temp_table_name(spark) as table_name, _writer_with_shuffle_cleanup(
        rows
    ) as writer:
        writer.bucketBy(min(n_buckets, _MAX_BUCKETS), key).option(
            "path", path
        ).saveAsTable(table_name)
        return spark.table(table_name)


def read_bucketed(
    spark: SparkSession, path: str, schema: str, key: str, n_buckets: int
) -> DataFrame:
    """Read a table written by :func:`write_bucketed`, from any session."""
    escaped_path = path.replace("\\", "\\\\").replace("'", "\\'")
    with _temp_table_name(spark) as table_name:
        bucket_clause = (
            f"CLUSTERED BY ({key}) INTO {min(n_buckets, _MAX_BUCKETS)} BUCKETS"
        )
        spark.sql(
            f"CREATE TABLE {table_name} ({schema}) USING parquet {bucket_clause} LOCATION '{escaped_path}'"
        )
        return spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark only tracks bucketing in its catalog. Dropping an external table leaves its files and readers intact.
    """
    table_name = f"shelflens_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


@contextmanager
def _writer_with_shuffle_cleanup(rows: DataFrame) -> Iterator[DataFrameWriter]:
    """Yield a Parquet writer with eager shuffle cleanup enabled, as shuffle files are not needed after the write."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONFIG_KEY)
    conf.set(_SHUFFLE_CLEANUP_CONFIG_KEY, "true")
    try:
        yield rows.write.format("parquet").option("compression", "zstd").option(
            "parquet.writer.version", "v2"
        )
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONFIG_KEY, previous_value)
