"""Skew-resistant joins and size-checked broadcasts."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from shelflens.runtime import get_task_count

ROWS_PER_SALT = 10_000
MAX_HOT_KEYS = 10_000
MAX_PREFILTER_KEYS = 2_000_000
SIEVE_WORDS = 2**19


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    rows_per_salt: int = ROWS_PER_SALT,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Inner or left join ``df`` with a ``lookup_df`` that has only a few rows per key, salting hot keys.

    Rows with the most frequent keys, including null, are distributed across several salts, and their
    lookup rows are replicated once per salt. All other keys join as usual, so ``lookup_df`` barely
    grows. At most :data:`MAX_HOT_KEYS` (key hash, salt count) pairs are broadcast. ``counts`` may supply
    the row ``count`` per key. Without it, ``df`` is read twice (once for the join key only), so it
    should be a plain scan or materialized.

    ``lookup_df`` itself is never broadcast. Spark would estimate its size from its input, and a list of
    URLs says nothing about the size of the vectors computed from them.
    """
    max_salts = 8 * get_task_count(df.sparkSession)
    hot_keys = F.broadcast(
        (df.selectExpr(key, "1 AS count") if counts is None else counts)
        .groupBy(F.expr(f"xxhash64({key}) AS _key_hash"))
        .agg(F.expr(f"ceil(sum(count) / {rows_per_salt}) AS _salts"))
        .filter("_salts > 1")
        .orderBy(F.desc("_salts"), "_key_hash")
        .limit(MAX_HOT_KEYS)
    )
    n_salts_expr = f"int(least(coalesce(_salts, 1), {max_salts}))"

    def add_salt(side_df: DataFrame, salt_expr: str) -> DataFrame:
        joined_df = side_df.join(
            hot_keys, F.expr(f"xxhash64({key}) = _key_hash"), "left"
        )
        return joined_df.selectExpr(
            *(f"`{name}`" for name in side_df.columns), f"{salt_expr} AS _salt"
        )

    salted_df = add_salt(
        df, f"if(_salts IS NULL, 0, int(pmod({row_hash(df)}, {n_salts_expr})))"
    )
    replicated_df = add_salt(lookup_df, f"explode(sequence(0, {n_salts_expr} - 1))")
    return salted_df.join(replicated_df.hint("merge"), [key, "_salt"], how).drop(
        "_salt"
    )


def row_hash(df: DataFrame) -> str:
    """Return SQL that hashes a row's atomic columns. Unlike a random salt, it is stable across task retries."""
    atomic_cols = (
        f"`{field.name}`"
        for field in df.schema
        if isinstance(field.dataType, AtomicType)
    )
    return f"xxhash64({', '.join(atomic_cols)})"


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, key: str, max_broadcast_rows: int
) -> DataFrame:
    """Left join a materialized ``lookup_df``, using a broadcast join if it is small enough, else a salted join."""
    if lookup_df.count() <= max_broadcast_rows:
        return df.join(F.broadcast(lookup_df), key, "left")
    return salted_join(df, lookup_df, key, "left")


def prefilter(
    df: DataFrame, wanted: DataFrame, key: str, at_most: int | None
) -> DataFrame:
    """Drop rows whose key is definitely not in ``wanted`` before any shuffle.

    ``at_most`` is an upper bound on the row count of ``wanted``, and ``key`` may list several columns.
    This is only an optimization; the caller must still do the exact join. It broadcasts 8-byte key
    hashes, and is a no-op if ``at_most`` is unknown or above :data:`MAX_PREFILTER_KEYS`.
    """
    if at_most is None or at_most > MAX_PREFILTER_KEYS:
        return df
    key_hashes = F.broadcast(wanted.selectExpr(f"xxhash64({key}) AS _key_hash"))
    return df.join(key_hashes, F.expr(f"xxhash64({key}) = _key_hash"), "left_semi")


def bitmap_prefilter(df: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Like :func:`prefilter`, but use a single-hash Bloom filter to support any number of keys.

    Each key sets one bit in a broadcast bitmap of :data:`SIEVE_WORDS` words. There are no false negatives.
    The false positive rate grows as the bitmap fills, initially by 3% per million keys.
    """
    word_expr = f"pmod(xxhash64({key}), {SIEVE_WORDS})"
    mask_expr = f"shiftleft(1L, int(shiftrightunsigned(xxhash64({key}), 58)))"
    bitmap_df = wanted.groupBy(F.expr(f"{word_expr} AS _word")).agg(
        F.expr(f"bit_or({mask_expr}) AS _bits")
    )
    return df.join(
        F.broadcast(bitmap_df),
        F.expr(f"{word_expr} = _word AND (_bits & {mask_expr}) != 0"),
        "left_semi",
    )


def collect_bounded(df: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect ``df`` as an Arrow table, or return None if it has more than ``max_rows`` rows."""
    table = df.limit(max_rows + 1).toArrow()
    return table if table.num_rows <= max_rows else None
