"""Small test corpora and helpers. All texts are synthetic."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = (
    "ba de fi go hu ka le mi no pu ra se ti vo wu xa ye zi an er on st ch".split()
)

# Column names that operators use internally. Operators must still work when the input has columns with these names.
CONFLICTING_COLUMNS = "count kept score size name rank salt block content words tokens weight features host".split()


def prose(seed: int, n_words: int) -> str:
    rng = np.random.default_rng(seed)
    syllables = rng.choice(SYLLABLES, (n_words, 4))
    lengths = rng.integers(1, 5, n_words)
    words = ["".join(row[:length]) for row, length in zip(syllables.tolist(), lengths)]
    return " ".join(
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, n_words, 9)
    )


LONG_TEXT = prose(99, 60_000)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\v\f"),
    (4, "One"),
    (5, "ÉÀ İK\u212a no\u00a0break \x00 \x1c 😀 one ONE"),
    (6, prose(6, 80)),
    (6, prose(6, 80)),
    (7, "a lesser text"),
    (7, "the greatest text"),
    (None, "a row without an id"),
    (-(2**63), prose(6, 80)),
    (2**63 - 1, LONG_TEXT),
]


def make_docs_df(spark: SparkSession, rows) -> DataFrame:
    ids, texts = zip(*rows) if (rows := list(rows)) else ((), ())
    return spark.createDataFrame(
        pa.table(
            {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
        )
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("clash")))


def texts_by_id(rows) -> dict[int, str]:
    """Map each non-null ``doc_id`` to its lexicographically greatest text, treating null text as empty."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
