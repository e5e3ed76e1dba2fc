"""Loaders for common job inputs in the data directory."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflens.operators.enrich import ENRICHMENT_COLUMNS, EnrichmentSpec
from shelflens.operators.labels import build_label_dimension
from shelflens.sources.label_files import class_map_entries, synset_entries
from shelflens.sources.models import DenseModel, read_models
from shelflens.sources.picture_bytes import FileTable, ResponseLog, RoutedSource
from shelflens.sources.tables import read_table

DEFAULT_MODEL_NAME = "base"
DEFAULT_CLASS_MAP = "class_map.pbtxt"


def build_image_source(spark: SparkSession, data_dir: str) -> RoutedSource:
    """Build a source that resolves URLs from the response log and local paths from the file table."""
    return RoutedSource(
        remote=ResponseLog(read_table(spark, data_dir, "image_replies")),
        local=FileTable(read_table(spark, data_dir, "image_files")),
    )


def load_model(
    spark: SparkSession, data_dir: str, name: str = DEFAULT_MODEL_NAME
) -> DenseModel:
    models = read_models(
        read_table(spark, data_dir, "model_units").filter(F.col("model_name") == name)
    )
    if name not in models:
        raise ValueError(f"there is no model named {name}")
    return models[name]


def load_labels(
    spark: SparkSession, data_dir: str, class_map: str = DEFAULT_CLASS_MAP
) -> DataFrame:
    """Build the validated label dimension from the class map and synset lines in ``data_dir``."""
    class_lines = read_table(spark, data_dir, "class_map_lines").filter(
        F.col("file_name") == class_map
    )
    return build_label_dimension(
        class_map_entries(class_lines),
        synset_entries(read_table(spark, data_dir, "synset_lines")),
    )


def load_enrichment(
    spark: SparkSession,
    data_dir: str,
    parts: Collection[str] = tuple(ENRICHMENT_COLUMNS),
) -> EnrichmentSpec:
    """Build an enrichment spec with the default model and, if ``parts`` requires them, the default labels."""
    labels = load_labels(spark, data_dir) if "label" in parts else None
    return EnrichmentSpec(parts, load_model(spark, data_dir), labels)
