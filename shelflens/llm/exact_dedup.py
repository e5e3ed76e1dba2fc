"""Exact deduplication by deterministic block naming (Karp, Miller and Rosenberg, 1972), using the DataFrame API.

Texts are split into fixed-size blocks, which are sorted so that equal blocks get the same integer id
(the ``name`` column). Adjacent ids are then paired and each pair is assigned an id in the same way, level
by level, until each text has a single id. Ids come from comparing content rather than hashes, so collisions
are impossible. The texts are shuffled once; each subsequent level shuffles half as many integers.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelflens.llm.corpus import ROWS_PER_SALT, select_id_and_text, deduplicate_by_id
from shelflens.llm.scratch import materialize
from shelflens.operators.joins import MAX_HOT_KEYS, salted_join
from shelflens.runtime import get_task_count

_MAX_LEVELS = 32


def find_exact_duplicates(
    docs: DataFrame, block_bytes: int = 1024, rows_per_salt: int = ROWS_PER_SALT
) -> DataFrame:
    """Return ``(doc_id, keep_id, group_size, kept)`` per document, keeping the largest ``doc_id`` among duplicates.

    Texts are compared byte for byte without truncation, and null is treated as an empty string. Rows with
    a null id are dropped, and duplicate ids are deduplicated by keeping the lexicographically greatest
    text. Other columns are ignored, and empty input returns an empty result.
    """
    text_ids = assign_text_ids(docs, block_bytes, rows_per_salt)
    groups = text_ids.groupBy("identity").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    members = salted_join(text_ids, groups, "identity", rows_per_salt=rows_per_salt)
    return members.selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id = keep_id AS kept"
    )


def assign_text_ids(
    docs: DataFrame, block_bytes: int = 1024, rows_per_salt: int = ROWS_PER_SALT
) -> DataFrame:
    """Return ``(doc_id, identity)``. Within one call, documents share an integer identity iff their texts are equal."""
    if block_bytes < 1:
        raise ValueError(f"a block needs at least one byte, not {block_bytes}")
    blocks = _split_into_blocks(
        deduplicate_by_id(select_id_and_text(docs)), block_bytes
    )
    hot_blocks = materialize(_find_hot_blocks(blocks, rows_per_salt), "frequent-blocks")
    any_salted = not hot_blocks.isEmpty()
    salted = blocks.join(
        F.broadcast(hot_blocks), F.xxhash64("content") == F.col("content_hash"), "left"
    )

    levels = [_assign_content_ids(salted.fillna(1, ["salts"]), any_salted)]
    max_parts = levels[0].agg(F.max("parts")).first()[0] or 1
    for _ in range((max_parts - 1).bit_length()):
        levels.append(_assign_content_ids(_pair_adjacent_ids(levels[-1]), any_salted))

    # Equal texts have the same number of blocks, so they reduce to a single id at the same level.
    final_ids = (
        content_ids.filter("parts = 1").selectExpr(
            "doc_id", f"name * {_MAX_LEVELS} + {level} AS identity"
        )
        for level, content_ids in enumerate(levels)
    )
    return materialize(reduce(DataFrame.unionByName, final_ids), "identities")


def _split_into_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Return ``(doc_id, parts, place, content)`` for each block. An empty text produces one empty block."""
    return (
        docs.selectExpr("doc_id", "binary(text) AS bytes")
        .withColumn(
            "parts", F.expr(f"int(greatest(1, ceil(length(bytes) / {block_bytes})))")
        )
        .withColumn(
            "place",
            F.expr(
                f"explode(sequence(0, int(greatest(0, length(bytes) - 1) div {block_bytes})))"
            ),
        )
        .selectExpr(
            "doc_id",
            "parts",
            "place",
            f"substr(bytes, place * {block_bytes} + 1, {block_bytes}) AS content",
        )
    )


def _find_hot_blocks(blocks: DataFrame, rows_per_salt: int) -> DataFrame:
    """Return the salt count for each hot block. The hash is used only for load balancing, never for equality."""
    max_salts = 8 * get_task_count(blocks.sparkSession)
    return (
        blocks.groupBy(F.xxhash64("content").alias("content_hash"))
        .count()
        .filter(F.col("count") > rows_per_salt)
        .orderBy(F.desc("count"), "content_hash")
        .limit(MAX_HOT_KEYS)
        .selectExpr(
            "content_hash",
            f"int(least(ceil(count / {rows_per_salt}), {max_salts})) AS salts",
        )
    )


def _assign_content_ids(blocks: DataFrame, any_salted: bool) -> DataFrame:
    """Replace ``content`` with the id ``name``, the sorted position where its run of equal values starts.

    That position is independent of input row order, so task retries produce the same ids. Salted
    content has one run per salt; only the first row of each run is shuffled to pick a canonical id.
    """
    base_cols = ("doc_id", "parts", "place", "salts")
    runs = (
        blocks.withColumn("salt", F.expr("pmod(xxhash64(doc_id, place), salts)"))
        .repartition("content", "salt")
        .sortWithinPartitions("content", "salt")
        .withColumn("rank", F.monotonically_increasing_id())
        .withColumn("name", F.min("rank").over(Window.partitionBy("content", "salt")))
    )
    ids = materialize(
        runs.selectExpr(
            *base_cols,
            "name",
            "if(salts > 1 AND rank = name, content, NULL) AS content",
        ),
        "names",
    )
    if not any_salted:
        return ids.drop("content")
    canonical_id = F.min("name").over(Window.partitionBy("content")).alias("agreed")
    id_mapping = materialize(
        ids.filter("content IS NOT NULL").select("name", canonical_id), "aliases"
    )
    remapped = (
        ids.filter("salts > 1")
        .join(id_mapping, "name")
        .selectExpr(*base_cols, "agreed AS name")
    )
    return ids.filter("salts = 1").drop("content").unionByName(remapped)


def _pair_adjacent_ids(content_ids: DataFrame) -> DataFrame:
    """Pair adjacent ids to form the next level's content.

    A pair is no more frequent than its rarer element, so it uses the smaller salt count.
    """
    return (
        content_ids.filter("parts > 1")
        .groupBy(
            "doc_id",
            F.expr("int((parts + 1) div 2) AS pairs"),
            F.expr("int(place div 2) AS pair"),
        )
        .agg(
            F.expr(
                "array(max(if(place % 2 = 0, name, -1)), max(if(place % 2 = 1, name, -1))) AS content"
            ),
            F.min("salts").alias("salts"),
        )
        .withColumnsRenamed({"pairs": "parts", "pair": "place"})
    )
