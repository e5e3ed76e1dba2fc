"""Parsers for the two text files that map a model's class ids to labels.

The *class map* pairs class ids with synset uids in protobuf text blocks::

    entry {
      target_class: 7
      target_class_string: "n00000042"
    }

The *synset file* has one ``uid<TAB>label`` line per uid. Both are parsed from numbered lines, so
they can come from files or from a table.
"""

from __future__ import annotations

import posixpath
import re
from functools import reduce
from itertools import starmap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflens import storage
from shelflens.runtime import materialize

# The field names of a class map entry.
_CLASS_FIELD = "target_class:"
_UID_FIELD = "target_class_string:"


def read_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """Read UTF-8 files as ``(file_name, line_no, line_text)``. Raise if a file is missing or hidden from Spark.

    A file may be read in multiple splits. Each split's line number offset is computed from the
    per-split line counts, so the window never runs over the lines themselves.
    """

    def read_splits(file_no: int, path: str) -> DataFrame:
        uri = storage.qualify_path(spark, path)
        name = posixpath.basename(path)
        if not storage.is_file(uri):
            raise FileNotFoundError(f"label file does not exist: {path}")
        if name.startswith(("_", ".")):
            raise ValueError(
                f"Spark reads no file whose name starts with _ or a dot: {path}"
            )
        escaped_uri = re.sub(r"([\\*?\[\]{}])", r"\\\1", uri)
        split = F.struct(
            F.lit(file_no).alias("file_no"),
            F.col("_metadata.file_block_start").alias("start"),
        )
        return spark.read.text(escaped_uri, lineSep="\n").select(
            F.lit(name).alias("file_name"),
            split.alias("split"),
            F.monotonically_increasing_id().alias("id"),
            "value",
        )

    lines = materialize(
        reduce(DataFrame.unionByName, starmap(read_splits, enumerate(paths)))
    )
    preceding_count = "sum(count(*)) OVER (PARTITION BY split.file_no ORDER BY split.start) - count(*)"
    offsets = lines.groupBy("split").agg(
        F.expr(f"{preceding_count} + 1 - min(id) AS shift")
    )
    return lines.join(offsets, "split").selectExpr(
        "file_name", "id + shift AS line_no", "value AS line_text"
    )


def synset_entries(lines: DataFrame) -> DataFrame:
    """Parse ``(line_no, uid, label)`` from each line that has a uid and a tab. Extra fields are ignored."""
    fields = lines.selectExpr(
        "line_no", r"split(regexp_replace(line_text, r'\r\z', ''), r'\t') AS fields"
    )
    entries = fields.selectExpr(
        "line_no", "get(fields, 0) AS uid", "get(fields, 1) AS label"
    )
    return entries.filter("uid != '' AND label IS NOT NULL")


def class_map_entries(lines: DataFrame, section_lines: int = 4096) -> DataFrame:
    """Parse ``(file_name, line_no, class_id, uid)`` from each uid line, using the closest preceding class line.

    ``class_id`` is null if no class precedes the line or the closest one is not a 32-bit integer, and
    ``uid`` is null if it is not quoted. Indentation, carriage returns and other lines are ignored.

    The class is forward-filled in two passes to avoid one large window partition per file. The first
    pass fills within each section. The second fills across sections, using only each section's last
    line and the lines before its first class.
    """
    trimmed = lines.selectExpr(
        "file_name",
        "line_no",
        r"regexp_replace(line_text, r'\A[ \t\r]+|[ \t\r]+\z', '') AS field",
    )
    class_id = rf"try_cast(regexp_extract(field, r'\A{_CLASS_FIELD}\s*([-+]?[0-9]+)\z', 1) AS int)"
    fields = trimmed.filter(
        f"startswith(field, '{_CLASS_FIELD}') OR startswith(field, '{_UID_FIELD}')"
    ).selectExpr(
        "*",
        f"if(startswith(field, '{_CLASS_FIELD}'), array({class_id}), NULL) AS class",
        f"line_no div {section_lines} AS section",
    )
    window_spec = "PARTITION BY file_name, section ORDER BY line_no"
    filled_class = F.expr(
        f"last_value(class) IGNORE NULLS OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"
    )
    return (
        fields.withColumns(
            {
                "class": filled_class,
                "is_last": F.expr(f"lead(line_no) OVER ({window_spec}) IS NULL"),
            }
        )
        .withColumn("section", F.expr("if(class IS NULL OR is_last, NULL, section)"))
        .withColumn("class", filled_class)
        .filter(f"startswith(field, '{_UID_FIELD}')")
        .selectExpr(
            "file_name",
            "line_no",
            "class[0] AS class_id",
            """get(regexp_extract_all(field, '"([^"]*)"', 1), 0) AS uid""",
        )
    )
