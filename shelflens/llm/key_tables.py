"""Bulk aggregation and lookup for numeric tables that are keyed by 64-bit hashes and too large to broadcast.

Tables are range-partitioned into shards of equal key width. Each task pre-aggregates its keys and
sends one row of arrays to each shard, so hot keys do not cause skew.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelflens.functions.arrays import group_values
from shelflens.llm.words import find_run_starts

ColumnArrays = dict[str, np.ndarray]

_KEYS_PER_STORED_ROW = 1024


@dataclass(frozen=True)
class DistinctKeys:
    """Sorted distinct ``keys``, with the inverse indices (``places``) that map each input key into them."""

    keys: np.ndarray
    places: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> DistinctKeys:
        order, keys = _sort_hashes(keys)
        starts = find_run_starts(keys)
        inverse = np.empty(len(keys), np.int32)
        inverse[order] = np.arange(len(starts), dtype=np.int32).repeat(
            np.diff(starts, append=len(keys))
        )
        return cls(keys[starts], inverse)

    def sums(self, columns: Mapping[str, np.ndarray]) -> ColumnArrays:
        return {
            name: np.bincount(self.places, values).astype(values.dtype)
            for name, values in columns.items()
        }


def _sort_hashes(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort indices and the sorted keys.

    The high bits almost always determine the order, so the indices can be packed into the low bits.
    """
    index_mask = (1 << len(keys).bit_length()) - 1
    order = np.sort(keys & ~index_mask | np.arange(len(keys))) & index_mask
    sorted_keys = keys[order]
    if (sorted_keys[1:] < sorted_keys[:-1]).any():
        order = order[np.argsort(sorted_keys, kind="stable")]
        sorted_keys = keys[order]
    return order, sorted_keys


def partition_by_shard(
    keys: np.ndarray, columns: Mapping[str, np.ndarray], shards: int
) -> pa.Table:
    """Range-partition the sorted ``keys`` into one ``(shard, key, ...)`` row of arrays per non-empty shard."""
    shard_ids = ((keys >> 32) + (1 << 31)) * shards >> 32
    starts = find_run_starts(shard_ids)
    return _to_list_table(
        {"key": keys, **columns},
        np.diff(starts, append=len(keys)),
        shard=shard_ids[starts],
    )


def sum_by_key(
    sharded: DataFrame,
    finalize: Callable[[ColumnArrays], ColumnArrays],
    value_schema: str,
) -> DataFrame:
    """Build a table by summing the output of :func:`partition_by_shard` per key and applying ``finalize``."""

    def aggregate_shard(rows):
        columns = flatten_columns(rows)
        distinct = DistinctKeys.of(columns.pop("key"))
        lengths = np.diff(
            np.arange(0, len(distinct.keys), _KEYS_PER_STORED_ROW),
            append=len(distinct.keys),
        )
        shard = pa.repeat(rows["shard"][0], len(lengths))
        return _to_list_table(
            {"key": distinct.keys, **finalize(distinct.sums(columns))},
            lengths,
            shard=shard,
        )

    return sharded.groupBy("shard").applyInArrow(
        aggregate_shard, table_schema(value_schema)
    )


def table_schema(value_schema: str) -> str:
    return f"shard bigint, key array<bigint>, {value_schema}"


def lookup_keys(requests: DataFrame, table: DataFrame, num_salts: int) -> DataFrame:
    """Replace ``key`` in ``(sender, shard, key)`` rows with the table's values, using zero for missing keys.

    When requests far outnumber the table's keys, set ``num_salts`` above 1 to split each shard's requests
    across tasks. The table is replicated once per salt (the ``lane`` column).
    """
    value_fields = [
        field for field in table.schema if field.name not in ("shard", "key")
    ]

    def lookup_shard(request_rows, table_rows):
        columns = flatten_columns(
            table_rows.take(pc.sort_indices(pc.list_element(table_rows["key"], 0)))
        )
        keys = columns.pop("key")
        requested_keys = flatten_columns(request_rows)["key"]
        indices = np.searchsorted(keys, requested_keys)
        indices[np.append(keys, 0)[indices] != requested_keys] = len(keys)
        values = {
            name: np.append(column, column.dtype.type(0))[indices]
            for name, column in columns.items()
        }
        lengths = pc.list_value_length(request_rows["key"]).to_numpy()
        return _to_list_table(
            values, lengths, sender=request_rows["sender"], shard=request_rows["shard"]
        )

    group_cols = ["shard"]
    if num_salts > 1:
        group_cols.append("lane")
        requests = requests.withColumn(
            "lane", F.expr(f"pmod(xxhash64(sender), {num_salts})")
        )
        table = table.withColumn(
            "lane", F.expr(f"explode(sequence(0L, {num_salts - 1}))")
        )
    schema = StructType(
        [*requests.drop("key", "lane").schema, *value_fields]
    ).toNullable()
    return (
        requests.groupBy(*group_cols)
        .cogroup(table.groupBy(*group_cols))
        .applyInArrow(lookup_shard, schema)
    )


def flatten_columns(table: pa.Table) -> ColumnArrays:
    """Flatten each list column into a single NumPy array."""
    names = (field.name for field in table.schema if pa.types.is_list(field.type))
    return {
        name: table[name].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        for name in names
    }


def _to_list_table(
    columns: Mapping[str, np.ndarray], lengths: np.ndarray, **id_cols
) -> pa.Table:
    return pa.table(
        {
            **id_cols,
            **{
                name: group_values(pa.array(values), lengths)
                for name, values in columns.items()
            },
        }
    )
