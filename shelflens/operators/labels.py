"""The label dimension table, which maps a model's class ids to human-readable tags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflens.operators.joins import row_hash
from shelflens.operators.ranking import get_latest_rows
from shelflens.runtime import materialize, get_task_count
from shelflens.sources.label_files import class_map_entries, read_lines, synset_entries

MAX_BROADCAST_CLASSES = 200_000

_MAX_REPORTED_CLASSES = 20
_MAX_SALTS = 256


class LabelError(ValueError):
    """Raised when the label files do not provide a label for every class."""


def get_latest_classes(class_entries: DataFrame) -> DataFrame:
    """Deduplicate class map entries by file and class id, keeping the last entry."""
    return get_latest_rows(
        class_entries.filter("class_id IS NOT NULL"),
        ["file_name", "class_id"],
        ["line_no"],
    )


def get_latest_synsets(synsets: DataFrame) -> DataFrame:
    """Deduplicate synsets by uid, keeping the last line."""
    return get_latest_rows(synsets, ["uid"], ["line_no"])


def find_unmatched_classes(class_entries: DataFrame, synsets: DataFrame) -> DataFrame:
    """Return the latest class map entries whose uid has no matching synset."""
    unmatched_df = get_latest_classes(class_entries).join(
        synsets.select("uid"), "uid", "left_anti"
    )
    return unmatched_df.select("file_name", "class_id", "uid", "line_no")


def build_label_dimension(class_entries: DataFrame, synsets: DataFrame) -> DataFrame:
    """Build the ``(class_id, uid, label)`` dimension from the entries of one class map and one synset file.

    The dimension is materialized and validated eagerly, so that a job fails with a :class:`LabelError`
    before it fetches or writes anything.
    """
    joined_df = get_latest_classes(class_entries).join(
        get_latest_synsets(synsets).drop("line_no"), "uid", "left"
    )
    dimension_df = materialize(joined_df.select("class_id", "uid", "label"))
    unlabeled_first = dimension_df.orderBy(F.isnotnull("label"), "class_id").take(
        _MAX_REPORTED_CLASSES
    )
    if not unlabeled_first:
        raise LabelError("the class map is missing or has no classes")
    if missing := [
        f"uid {row.uid} of class {row.class_id}"
        for row in unlabeled_first
        if row.label is None
    ]:
        raise LabelError("no label for " + ", ".join(missing))
    return dimension_df


def read_label_dimension(
    spark: SparkSession, class_map_path: str, synset_path: str
) -> DataFrame:
    """Read a class map and a synset file into a validated label dimension."""
    return build_label_dimension(
        class_map_entries(read_lines(spark, class_map_path)),
        synset_entries(read_lines(spark, synset_path)),
    )


def with_tags(
    df: DataFrame,
    dimension_df: DataFrame,
    class_id_col: str = "class_id",
    tag_col: str = "tag",
    max_broadcast_rows: int = MAX_BROADCAST_CLASSES,
) -> DataFrame:
    """Add each row's class label: an empty string if the class has no label, null if the class is null.

    A dimension too large to broadcast is replicated across several salts, and all rows are salted.
    Hot keys cannot be counted up front, as ``df`` may be a stream or cost a forward pass per row.
    """
    labels_df = dimension_df.selectExpr("class_id AS _class_id", "label AS _label")
    join_condition = F.expr(f"{class_id_col} = _class_id")
    if dimension_df.count() <= max_broadcast_rows:
        labels_df = F.broadcast(labels_df)
    else:
        n_salts = min(get_task_count(df.sparkSession), _MAX_SALTS)
        labels_df = labels_df.withColumn(
            "_salt", F.expr(f"explode(sequence(0L, {n_salts - 1}))")
        )
        join_condition &= F.expr(f"pmod({row_hash(df)}, {n_salts}) = _salt")
    return (
        df.join(labels_df, join_condition, "left")
        .withColumn(
            tag_col, F.expr(f"if({class_id_col} IS NULL, NULL, coalesce(_label, ''))")
        )
        .drop("_class_id", "_label", "_salt")
    )
