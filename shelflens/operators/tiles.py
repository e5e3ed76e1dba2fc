"""Pairwise comparison of the rows in each group, using tiles of bounded size.

A group that fits in one block is a single tile. Larger groups are hash-partitioned into blocks by row
id, and each pair of blocks becomes a tile. This spreads a skewed group across many tasks, and no task
holds more than two blocks at a time. Row pairs exist only as matrix entries inside a tile, which
returns just the relevant matches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelflens.operators.joins import collect_bounded, salted_join
from shelflens.runtime import materialize, ship_package, get_task_count

MAX_BROADCAST_GROUPS = 1_000_000
MAX_TASKS = 100_000

_TILES_PER_TASK = 32
_TILE_COLUMNS = ["_left_block", "_right_block"]


@dataclass(frozen=True)
class Tiling:
    """The left and right block counts of each large group. Unlisted groups have one block per side."""

    keys: Sequence[str]
    large_groups: DataFrame | None = None
    is_broadcast: bool = True
    n_tiles: int = 0
    most_right_blocks: int = 1

    @classmethod
    def of(
        cls,
        left: DataFrame,
        right: DataFrame,
        keys: Sequence[str],
        block_rows: int,
        max_broadcast_groups: int = MAX_BROADCAST_GROUPS,
    ) -> Tiling:
        """Build a tiling from the group sizes of both sides. Both are read again later and should be materialized."""
        group_expr = f"{_group_hash(keys)} AS _group"
        row_counts = left.selectExpr(
            group_expr, "1 AS on_left", f"{int(left is right)} AS on_right"
        )
        if left is not right:
            row_counts = row_counts.union(right.selectExpr(group_expr, "0", "1"))
        return cls._of_blocks(
            _count_blocks(row_counts, block_rows), keys, max_broadcast_groups
        )

    @classmethod
    def of_stored(
        cls,
        left: DataFrame,
        right_sizes: DataFrame | None,
        keys: Sequence[str],
        block_rows: int,
    ) -> Tiling:
        """Like :meth:`of`, but use precomputed sizes instead of scanning the right side.

        A group's size is the sum of its ``n_rows`` in ``right_sizes``. Unlisted groups are assumed to fit in one block.
        """
        group_expr = f"{_group_hash(keys)} AS _group"
        row_counts = left.selectExpr(group_expr, "1 AS on_left", "0 AS on_right")
        if right_sizes is not None:
            row_counts = row_counts.union(
                right_sizes.selectExpr(group_expr, "0", "n_rows")
            )
        block_counts = _count_blocks(row_counts, block_rows).withColumn(
            "_right_blocks", F.expr("greatest(_right_blocks, 1)")
        )
        return cls._of_blocks(block_counts, keys, MAX_BROADCAST_GROUPS)

    @classmethod
    def _of_blocks(
        cls, block_counts: DataFrame, keys: Sequence[str], max_broadcast_groups: int
    ) -> Tiling:
        large_groups = block_counts.filter("_left_blocks > 1 OR _right_blocks > 1")
        collected = collect_bounded(large_groups, max_broadcast_groups)
        if collected is None:
            large_groups = materialize(large_groups)
            stats = large_groups.selectExpr(
                "sum(_left_blocks * _right_blocks)", "max(_right_blocks)"
            ).first()
            return cls(keys, large_groups, False, *stats)
        if collected.num_rows == 0:
            return cls(keys)
        n_tiles = pc.sum(
            pc.multiply(collected["_left_blocks"], collected["_right_blocks"])
        ).as_py()
        return cls(
            keys,
            large_groups.sparkSession.createDataFrame(collected),
            True,
            n_tiles,
            pc.max(collected["_right_blocks"]).as_py(),
        )

    def split(self, df: DataFrame, min_blocks: int) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows whose group has fewer than ``min_blocks`` right blocks and all other rows."""
        return self._split(df, f"coalesce(_right_blocks, 1) >= {min_blocks}")

    def between(
        self,
        left: DataFrame,
        left_id: str,
        right: DataFrame,
        right_id: str,
        compare: Callable[[pa.Table, pa.Table], pa.Table],
        schema: StructType,
    ) -> DataFrame:
        """Call ``compare(left_block, right_block)`` per tile, covering each left-right row pair in a group once."""
        left_tiles = self._tile(
            left,
            f"{_assigned_block_expr(left_id, 'left')} AS _left_block",
            f"{_explode_blocks_expr('right')} AS _right_block",
        )
        right_tiles = self._tile(
            right,
            f"{_explode_blocks_expr('left')} AS _left_block",
            f"{_assigned_block_expr(right_id, 'right')} AS _right_block",
        )
        # toDF assigns new expression IDs. Otherwise Spark prunes the columns shared by both sides of a cogroup.
        tiles = self._group(left_tiles).cogroup(
            self._group(right_tiles.toDF(*right_tiles.columns))
        )
        return tiles.applyInArrow(
            lambda left_block, right_block: compare(left_block, right_block), schema
        )

    def between_stored(
        self,
        left: DataFrame,
        left_id: str,
        right: DataFrame,
        right_id: str,
        compare: Callable[[pa.Table, pa.Table], pa.Table],
        schema: StructType,
    ) -> DataFrame:
        """Like :meth:`between`, for a ``right`` table bucketed by the keys. Only its multi-tile groups are shuffled."""
        ship_package(left.sparkSession)
        is_large = "greatest(_left_blocks, _right_blocks, 1) > 1"
        (left, tiled_left), (right, tiled_right) = self._split(
            left, is_large
        ), self._split(right, is_large)
        groups = left.groupBy(*self.keys).cogroup(
            right.toDF(*right.columns).groupBy(*self.keys)
        )
        untiled_result = groups.applyInArrow(
            lambda left_block, right_block: compare(left_block, right_block), schema
        )
        if self.n_tiles == 0:
            return untiled_result
        return untiled_result.union(
            self.between(tiled_left, left_id, tiled_right, right_id, compare, schema)
        )

    def within(
        self,
        df: DataFrame,
        row_id: str,
        compare: Callable[[pa.Table, pa.Table], Iterable[pa.Table]],
        schema: StructType,
    ) -> DataFrame:
        """Call ``compare`` once per unordered pair of blocks in a group, including each block with itself.

        ``compare`` yields its result in chunks, which are streamed to the output.
        """
        tiles = self._tile(
            df,
            f"{_assigned_block_expr(row_id, 'left')} AS _own",
            f"{_explode_blocks_expr('left')} AS _partner",
        )
        tiles = tiles.selectExpr(
            "* EXCEPT (_partner)",
            "least(_own, _partner) AS _left_block",
            "greatest(_own, _partner) AS _right_block",
        )

        def compare_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            left = right = tile = pa.Table.from_batches(batches)
            if tile["_left_block"][0] != tile["_right_block"][0]:
                is_left = pc.equal(tile["_own"], tile["_left_block"])
                left = tile.filter(is_left)
                right = tile.filter(pc.invert(is_left))
            for chunk in compare(left, right):
                yield from chunk.to_batches()

        return self._group(tiles).applyInArrow(compare_blocks, schema)

    def diagonal(
        self,
        df: DataFrame,
        row_id: str,
        compare: Callable[[pa.Table, pa.Table], pa.Table],
        schema: StructType,
    ) -> DataFrame:
        """Call ``compare`` only on each block paired with itself, so the cost is linear in the group size."""
        block_expr = _assigned_block_expr(row_id, "left")
        tiles = self._tile(
            df, f"{block_expr} AS _left_block", f"{block_expr} AS _right_block"
        )
        return self._group(tiles).applyInArrow(
            lambda block: compare(block, block), schema
        )

    def _split(self, df: DataFrame, is_large: str) -> tuple[DataFrame, DataFrame]:
        flagged = self._tile(df, f"{is_large} AS _crowded")
        return flagged.filter("NOT _crowded").drop("_crowded"), flagged.filter(
            "_crowded"
        ).drop("_crowded")

    def _tile(self, df: DataFrame, *block_exprs: str) -> DataFrame:
        hashed = df.selectExpr("*", f"{_group_hash(self.keys)} AS _group")
        if self.large_groups is None:
            with_block_counts = df.selectExpr(
                "*", "1L AS _left_blocks", "1L AS _right_blocks"
            )
        elif self.is_broadcast:
            with_block_counts = hashed.join(
                F.broadcast(self.large_groups), "_group", "left"
            )
        else:
            with_block_counts = salted_join(hashed, self.large_groups, "_group", "left")
        return with_block_counts.selectExpr(*df.columns, *block_exprs)

    def _group(self, tiles: DataFrame) -> GroupedData:
        """Group rows by tile. Full tiles are compute-heavy for their size, so partitions scale with the tile count."""
        ship_package(tiles.sparkSession)
        default_tasks = get_task_count(tiles.sparkSession)
        n_tasks = max(
            default_tasks,
            min(self.n_tiles, 4 * default_tasks),
            min(self.n_tiles // _TILES_PER_TASK, MAX_TASKS),
        )
        return tiles.repartition(n_tasks, *self.keys, *_TILE_COLUMNS).groupBy(
            *self.keys, *_TILE_COLUMNS
        )


def _group_hash(keys: Sequence[str]) -> str:
    """Return a SQL hash of the group keys. Collisions only add extra blocks, since tiles use the actual keys."""
    return f"xxhash64({', '.join(['0', *keys])})"


def _count_blocks(row_counts: DataFrame, block_rows: int) -> DataFrame:
    agg_exprs = (
        F.expr(f"ceil(sum(on_{side}) / {block_rows}) AS _{side}_blocks")
        for side in ("left", "right")
    )
    return row_counts.groupBy("_group").agg(*agg_exprs)


def _assigned_block_expr(row_id: str, side: str) -> str:
    return f"pmod(xxhash64({row_id}), coalesce(_{side}_blocks, 1))"


def _explode_blocks_expr(side: str) -> str:
    count_expr = f"coalesce(_{side}_blocks, 1)"
    return f"explode(slice(sequence(0L, {count_expr}), 1, int({count_expr})))"
