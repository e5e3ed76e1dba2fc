"""Serialization and validation of the three JSON string columns that store enrichments in a database.

========================  ==============================================================
``palette``               ``[[r, g, b], ...]``, integers from 0 to 255; may be empty
``features``              ``[0.25, ...]``, finite, of the model's length, not all zero
``image_labels``          ``{"score": "0.5", "tag": "mug, cup"}``, score from 0 to 1
========================  ==============================================================

The ``parse_*`` expressions return null for invalid input, never a partial value. They bind the
parsed value with ``transform(array(value), ...)[0]`` so that the JSON is parsed only once.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

JSON_COLUMNS = ("palette", "features", "image_labels")
IS_COMPLETE = " AND ".join(f"{name} IS NOT NULL" for name in JSON_COLUMNS)
FEATURE_COUNT_CONFIG_KEY = "spark.shelflens.featureCount"

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_CHANNEL_PATTERN = rf"{_WHITESPACE_PATTERN}(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]?|-?0){_WHITESPACE_PATTERN}"
_COLOR_PATTERN = rf"{_WHITESPACE_PATTERN}\[{_CHANNEL_PATTERN},{_CHANNEL_PATTERN},{_CHANNEL_PATTERN}\]{_WHITESPACE_PATTERN}"
_PALETTE_PATTERN = rf"\A{_WHITESPACE_PATTERN}\[(?:{_COLOR_PATTERN}(?:,{_COLOR_PATTERN})*+|{_WHITESPACE_PATTERN})\]{_WHITESPACE_PATTERN}\z"
_DECIMAL_PATTERN = r"\A[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?\z"


def get_feature_count(spark: SparkSession) -> int:
    """Return the expected feature vector length for the model in use from the session config (default 128)."""
    return int(spark.conf.get(FEATURE_COUNT_CONFIG_KEY, "128"))


def palette_to_json(palette: str = "palette") -> Column:
    return F.to_json(palette)


def features_to_json(features: str = "features") -> Column:
    """Serialize features to JSON, casting to double first so that consumers parsing doubles get the exact values."""
    return F.expr(f"to_json(CAST({features} AS array<double>))")


def label_to_json(score_col: str = "score", tag_col: str = "tag") -> Column:
    """Serialize a label to JSON. The score is written as a string, as downstream consumers expect."""
    return F.expr(
        f"if({score_col} IS NULL, NULL, to_json(named_struct('score', string({score_col}), 'tag', {tag_col})))"
    )


def parse_palette(json_col: str = "palette") -> Column:
    """Parse a palette as ``array<array<int>>``; null if invalid."""
    return F.expr(
        f"if({json_col} RLIKE r'{_PALETTE_PATTERN}', from_json({json_col}, 'array<array<int>>'), NULL)"
    )


def parse_features(
    length: int, json_col: str = "features", number_type: str = "double"
) -> Column:
    """Parse a feature vector of the given length as an array of ``number_type``; null if invalid after the cast."""
    ends_with_array = rf"trim(TRAILING ' \t\r\n' FROM {json_col}) = concat(substring_index({json_col}, ']', 1), ']')"
    parsed = f"if({ends_with_array}, from_json({json_col}, 'array<double>', {_STRICT_JSON_OPTIONS}), NULL)"
    is_valid = (
        f"size(v) = {length} AND NOT contains({json_col}, 'null') "
        "AND greatest(array_max(v), -array_min(v)) NOT IN (0D, double('inf'))"
    )
    return F.expr(
        f"transform(array(CAST({parsed} AS array<{number_type}>)), v -> if({is_valid}, v, NULL))[0]"
    )


def parse_label(json_col: str = "image_labels") -> Column:
    """Parse a label as ``struct<score: double, tag: string>``; null if invalid. The score may be quoted or unquoted."""
    score = "get(items, 0).score"
    tag = "get(items, 0).tag"
    is_valid = (
        f"size(items) = 2 AND get(items, 1).score = string(xxhash64({json_col})) AND schema_of_variant({tag}) = 'STRING' "
        f"AND {score} RLIKE r'{_DECIMAL_PATTERN}' AND try_cast({score} AS double) >= 0 AND try_cast({score} AS double) <= 1"
    )
    label = f"named_struct('score', double({score}), 'tag', string({tag}))"
    items = _parse_with_sentinel(json_col, "struct<score: string, tag: variant>")
    return F.expr(
        f"transform(array({items}), items -> if({is_valid}, {label}, NULL))[0]"
    )


def is_valid_palette(json_col: str = "palette") -> Column:
    """Check whether :func:`parse_palette` accepts the string."""
    return F.col(json_col).rlike(_PALETTE_PATTERN)


def is_valid_json(json_col: str) -> Column:
    """Check whether the string is exactly one standard JSON value."""
    is_single_value = (
        f"size(items) = 2 AND contains(get(items, 1), string(xxhash64({json_col})))"
    )
    return F.expr(
        f"exists(array({_parse_with_sentinel(json_col, 'string')}), items -> ({is_single_value}) IS TRUE)"
    )


def _parse_with_sentinel(json_col: str, item_type: str) -> str:
    """Return SQL that parses ``[<input>, <sentinel>]``.

    ``from_json`` ignores anything after the first value. The input is a single complete value only if
    the sentinel is parsed as the second item. The sentinel holds the input's own hash, so it cannot be forged.
    """
    wrapped = f"""concat('[', {json_col}, ',{{"score":"', string(xxhash64({json_col})), '"}}]')"""
    return f"from_json({wrapped}, 'array<{item_type}>', {_STRICT_JSON_OPTIONS})"


def explode_non_null(value: Column) -> Column:
    """Select ``value`` and drop the rows where it is null. A filter would evaluate the expression twice."""
    return F.explode(F.array_compact(F.array(value)))


def encode_json_columns(
    df: DataFrame, only: Collection[str] | None = None
) -> DataFrame:
    """Serialize ``palette``, ``features`` and the ``score``/``tag`` pair to JSON: all present, or those in ``only``."""
    selected_columns = set(df.columns if only is None else only)
    encoders = {"palette": palette_to_json, "features": features_to_json}
    encoded_df = df.withColumns(
        {
            name: encode()
            for name, encode in encoders.items()
            if name in selected_columns
        }
    )
    if {"score", "tag"} <= selected_columns:
        return encoded_df.withColumn("image_labels", label_to_json()).drop(
            "score", "tag"
        )
    return encoded_df


def parse_json_columns(df: DataFrame) -> DataFrame:
    """Parse the JSON columns into ``palette``, ``features``, ``score`` and ``tag``; invalid values become null.

    Features are cast to float, and are also null if the cast makes any element infinite or all of them zero.
    """
    features = parse_features(get_feature_count(df.sparkSession), number_type="float")
    return _replace_json_columns(df, parse_palette(), features, parse_label())


def decode_json_columns(df: DataFrame) -> DataFrame:
    """Deserialize the JSON columns without validation. This is the exact inverse of :func:`encode_json_columns`."""
    label = F.from_json("image_labels", "score string, tag string").cast(
        "struct<score: double, tag: string>"
    )
    palette = F.from_json("palette", "array<array<int>>")
    features = F.from_json("features", "array<float>")
    return _replace_json_columns(df, palette, features, label)


def _replace_json_columns(
    df: DataFrame, palette: Column, features: Column, label: Column
) -> DataFrame:
    parsed_columns = {
        "palette": palette.alias("palette"),
        "features": features.alias("features"),
        "image_labels": F.inline_outer(F.array(label)),
    }
    return df.select(*(parsed_columns.get(name, name) for name in df.columns))
