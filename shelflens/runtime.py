"""Utilities for Spark session setup, shared scratch storage and shipping this package to executors."""

from __future__ import annotations

import tempfile
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from importlib import resources
from pathlib import Path

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Small Arrow batches let Python process one batch of images while the JVM decodes the next.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_contexts_with_package: weakref.WeakSet = weakref.WeakSet()
_java_classes_by_context: weakref.WeakKeyDictionary = weakref.WeakKeyDictionary()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The jobs also run in any other Spark Classic session."""
    builder = SparkSession.builder.appName("shelflens").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def _app_checkpoint_dir(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``, setting it up if needed."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if configured_dir is None and not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="shelflens-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new unique path in the shared checkpoint directory."""
    return f"{_app_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage, so that it is computed once and survives executor loss."""
    _app_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_bucketed(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Write ``df`` to shared storage bucketed by ``keys``, so that grouping by them needs no further shuffle.

    Spark only supports bucketing for tables. The table is external, so its files remain after it is dropped.
    """
    if not keys:
        return materialize(df)
    spark = df.sparkSession
    table_name = f"shelflens_{uuid.uuid4().hex}"
    num_buckets = get_task_count(spark)
    writer = (
        df.repartition(num_buckets, *keys)
        .write.bucketBy(num_buckets, *keys)
        .sortBy(*keys)
    )
    writer.saveAsTable(table_name, "parquet", path=scratch_path(spark, "buckets"))
    bucketed_df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


def get_task_count(spark: SparkSession) -> int:
    """Return the task count for a CPU-bound stage, which adaptive query execution cannot infer from data size.

    This is the number of shuffle partitions, but at least one per core. In local mode, it is the
    number of cores unless shuffle partitions are set explicitly.
    """
    cores = spark.sparkContext.defaultParallelism
    if (
        _is_local(spark)
        and spark.conf.get("spark.sql.shuffle.partitions", None) is None
    ):
        return cores
    return max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))


def ensure_parallelism(scan_df: DataFrame, unique_key: str) -> DataFrame:
    """Repartition a scan that has too few splits to utilize the cluster. Large scans are not shuffled."""
    cores = scan_df.sparkSession.sparkContext.defaultParallelism
    return (
        scan_df
        if 2 * scan_df.rdd.getNumPartitions() > cores
        else scan_df.repartition(cores, unique_key)
    )


def write_archive(suffix: str, members: Mapping[str, bytes]) -> str:
    """Write a zip archive under the ``SparkFiles`` root, where Spark can serve it to executors, and return its URI."""
    path = Path(
        SparkFiles.getRootDirectory(),
        "archives",
        f"shelflens-{uuid.uuid4().hex}{suffix}",
    )
    path.parent.mkdir(exist_ok=True)
    with zipfile.ZipFile(path, "w") as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return path.as_uri()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python tasks, whether or not the executors have it installed."""
    sc = spark.sparkContext
    if sc not in _contexts_with_package:
        package_dir = Path(__file__).parent
        sources = {
            file.relative_to(package_dir.parent).as_posix(): file.read_bytes()
            for file in package_dir.rglob("*.py")
        }
        sc.addPyFile(write_archive(".zip", sources))
        _contexts_with_package.add(sc)


def create_java_object(spark: SparkSession, package: str, class_name: str):
    """Instantiate the class in ``<class_name>.java``, compiling it and shipping it to the executors on first use."""
    class_cache = _java_classes_by_context.setdefault(spark.sparkContext, {})
    if class_name not in class_cache:
        compiler = spark._jvm.org.codehaus.janino.SimpleCompiler()
        compiler.cook(
            resources.files(package).joinpath(f"{class_name}.java").read_text()
        )
        class_files = {
            name.replace(".", "/") + ".class": bytes(code)
            for name, code in compiler.getBytecodes().items()
        }
        spark.sql(f"ADD JAR {write_archive('.jar', class_files)}")
        class_cache[class_name] = compiler.getClassLoader().loadClass(
            f"shelflens.{class_name}"
        )
    return class_cache[class_name].newInstance()


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, first shipping this package to the executors so that it can be imported."""
    ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)
