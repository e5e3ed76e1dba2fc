"""Schemas and I/O helpers for the Parquet tables in a data directory, each stored as ``<name>.parquet``."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from shelflens import storage

_LISTING_SCHEMA = (
    "id bigint, image_url string, product_id bigint, product_name string, product_url string, "
    "category_name string, catalog_name string, updated_at timestamp"
)
LISTING_COLUMNS = tuple(field.split()[0] for field in _LISTING_SCHEMA.split(", "))

SCHEMAS = {
    "product_images": _LISTING_SCHEMA,
    "catalog_changes": f"change_id bigint, op string, {_LISTING_SCHEMA}, received_at timestamp",
    "image_files": "file_path string, modified_at timestamp, content binary",
    "image_replies": (
        "image_url string, attempt int, requested_at timestamp, status int, content_type string, "
        "elapsed_ms int, body binary"
    ),
    "enriched_images": (
        f"save_id bigint, {_LISTING_SCHEMA}, palette string, features string, image_labels string, saved_at timestamp"
    ),
    "tag_reviews": "review_id bigint, save_id bigint, reviewer string, is_correct boolean, reviewed_at timestamp",
    "search_photos": "photo_id bigint, catalog_name string, uploaded_at timestamp, content binary",
    "model_units": "model_name string, layer string, unit_no int, bias float, weights array<float>",
    "model_files": (
        "model_name string, content binary, input_name string, input_height int, input_width int, "
        "input_mean array<float>, input_divisor float, features_output string, scores_output string"
    ),
    "synset_lines": "line_no bigint, line_text string",
    "class_map_lines": "file_name string, line_no bigint, line_text string",
    "color_swatches": "swatch_id bigint, swatch_name string, red int, green int, blue int",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_table_stream(
    spark: SparkSession, path: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files using the schema of table ``name``. Files are read regardless of their age."""
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFileAge", "36500d")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def replace_parquet(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the plain Parquet table at ``path`` with ``df`` and return the table read back from storage.

    The new files are fully written to a staging directory before they replace the old ones. The old
    files are not deleted but moved to a ``_replaced-*`` subdirectory, which Parquet readers skip.
    """
    path = storage.qualify_path(df.sparkSession, path)
    run_id = uuid.uuid4().hex
    df.write.parquet(f"{path}/_written-{run_id}")
    for source, target in (
        (path, f"{path}/_replaced-{run_id}"),
        (f"{path}/_written-{run_id}", path),
    ):
        for name, is_dir in storage.list_directory(source):
            if name.startswith("part-") and name.endswith(".parquet") and not is_dir:
                storage.move_file(f"{source}/{name}", f"{target}/{name}")
    return df.sparkSession.read.schema(df.schema).parquet(path)
