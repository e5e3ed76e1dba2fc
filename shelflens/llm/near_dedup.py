"""Near-duplicate detection with bottom-k MinHash sketches.

1. Sketch every text in a single scan, and deduplicate documents with identical shingle sets.
2. Apply prefix filtering: order sketch values by document frequency and index each document under
   its rarest values only, just enough that any match must appear in one of those posting lists.
3. Form candidate groups from documents that overlap in the posting lists, each keyed by a member's
   id (the ``home`` column). Only the candidates' texts are shuffled. A task filters a block of
   candidates by union sketches and verifies the remaining pairs on their full shingle sets.
4. Hash-partition each oversized group (one that spans several blocks) twice, which connects a cluster
   of true duplicates in linear time. Resolve the pairs left unconnected with exact bounds and comparisons.
5. Compute the connected components of the resulting edges.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelflens.llm.corpus import ROWS_PER_SALT, select_id_and_text, deduplicate_by_id
from shelflens.llm.scratch import Workspace, materialize
from shelflens.llm.sketches import POSTINGS_SCHEMA, SKETCH_SCHEMA, ShingleSimilarity
from shelflens.operators.graphs import connected_components
from shelflens.operators.joins import join_lookup, salted_join, prefilter
from shelflens.runtime import map_batches

MAX_BROADCAST_HOT_SHINGLES = 500_000

# Pairwise overlaps are only counted in posting lists up to this size. Longer lists become candidate groups directly.
_MAX_SHORT_LIST_SIZE = 16
# Each value indexed beyond the minimal prefix raises the overlap required of a match by one.
_EXTRA_SKETCH_VALUES = 7
# Unconnected pairs in an oversized group are too similar for sketches to filter out. They go straight to
# exact verification, which allows larger blocks.
_WIDENING_FACTOR = 8


def find_near_duplicates(
    docs: DataFrame,
    similarity: ShingleSimilarity = ShingleSimilarity(),
    block_docs: int = 128,
    block_words: int = 400_000,
) -> DataFrame:
    """Cluster near-duplicates and return ``(doc_id, n_shingles, component_id, kept)`` for each document.

    ``component_id`` is the smallest id in the document's connected component. Matches are transitive,
    and the similarity threshold is inclusive. A task compares about ``block_docs`` documents or
    ``block_words`` words at a time; neither setting affects the result.

    Texts are never truncated. A text that is null or has no words matches nothing. Rows with a null
    id are dropped, and duplicate ids are deduplicated by keeping the maximum text. Other columns are
    ignored, and empty input produces an empty result.
    """
    docs = deduplicate_by_id(select_id_and_text(docs))
    with Workspace(docs.sparkSession, "near-copy-search") as workspace:
        sketches = workspace.store(map_batches(docs, similarity.sketch, SKETCH_SCHEMA))
        first_aggs = (F.first(name).alias(name) for name in ("size", "sketch"))
        shingle_sets = workspace.store(
            sketches.filter("size > 0")
            .groupBy("digest")
            .agg(
                F.min("doc_id").alias("doc_id"),
                F.max("n_words").alias("n_words"),
                *first_aggs,
            )
        )
        components = _NearDuplicateSearch(
            docs, shingle_sets, similarity, workspace, block_docs, block_words
        ).components()

        min_ids = components.groupBy("component").agg(F.min("doc_id").alias("smallest"))
        labelled = salted_join(
            components, min_ids, "component", rows_per_salt=ROWS_PER_SALT
        )
        by_digest = shingle_sets.join(labelled, "doc_id", "left").selectExpr(
            "digest", "coalesce(smallest, doc_id) AS smallest"
        )
        members = salted_join(
            sketches.select("doc_id", "size", "digest"),
            by_digest,
            "digest",
            "left",
            ROWS_PER_SALT,
        )
        result = members.selectExpr(
            "doc_id", "size AS n_shingles", "coalesce(smallest, doc_id) AS component_id"
        )
        return materialize(
            result.withColumn("kept", F.expr("doc_id = component_id")), "near-copies"
        )


class _NearDuplicateSearch:
    """Similarity self-join over distinct ``shingle_sets``, each identified by its smallest document id."""

    def __init__(
        self,
        docs: DataFrame,
        shingle_sets: DataFrame,
        similarity: ShingleSimilarity,
        workspace: Workspace,
        block_docs: int,
        block_words: int,
    ) -> None:
        self._docs = docs
        self._sets = shingle_sets
        self._resemblance = similarity
        self._store = workspace.store
        self._part, self._whole = similarity.share.as_integer_ratio()
        self._block_docs = block_docs
        self._block_words = block_words

    def components(self) -> DataFrame:
        """Return ``(doc_id, component)`` for each shingle set that matches at least one other."""
        members = self._store(
            self._neighborhoods().join(
                self._sets.select("doc_id", "size", "n_words"), "doc_id"
            )
        )
        n_blocks = self._blocks_for(F.lit(True), self._block_docs).alias("blocks")
        oversized_groups = members.groupBy("home").agg(n_blocks).filter("blocks > 1")
        members = join_lookup(
            members, self._store(oversized_groups), "home", MAX_BROADCAST_HOT_SHINGLES
        )

        tile_ids_sql = "array(pmod(xxhash64(1, doc_id), blocks), blocks + pmod(xxhash64(2, doc_id), blocks))"
        tile = F.expr(f"explode(if(blocks IS NULL, array(0L), {tile_ids_sql}))")
        tiles = (
            self._with_texts(members)
            .withColumn("tile", tile)
            .withColumn("component", F.col("doc_id"))
        )
        edges = self._link(tiles, estimate=True)
        components = self._close(edges)

        oversized_members = members.filter("blocks > 1").join(
            components, "doc_id", "left"
        )
        extra_edges = self._settle(
            self._store(
                oversized_members.withColumn(
                    "component", F.coalesce("component", "doc_id")
                )
            )
        )
        return (
            components
            if extra_edges is None or extra_edges.isEmpty()
            else self._close(edges.union(extra_edges))
        )

    def _postings(self) -> DataFrame:
        """Build the inverted index, excluding values that occur in only one sketch.

        A match shares at least ``common`` of a document's values, so the rarest shared value cannot be
        among its ``common - 1`` most frequent. The remaining values form the prefix, flagged ``decisive``.
        """
        numerator = self._part
        denominator = self._whole
        k = self._resemblance.sketch_size
        values = self._sets.select("doc_id", "size", F.explode("sketch").alias("value"))
        counts = self._store(values.groupBy("value").count().filter("count > 1"))

        min_set_overlap = f"({numerator} * size + {denominator - 1}) div {denominator}"
        min_sketch_overlap = f"greatest({self._resemblance.least_common}, {k} - ({denominator - numerator} * size) div {numerator})"
        doc_window = Window.partitionBy("doc_id")
        is_long = F.col("count") > _MAX_SHORT_LIST_SIZE
        return self._store(
            salted_join(
                values,
                counts,
                "value",
                rows_per_salt=ROWS_PER_SALT,
                counts=counts.filter(is_long),
            )
            .withColumn(
                "common", F.expr(f"least({min_set_overlap}, {min_sketch_overlap})")
            )
            .withColumn(
                "rank",
                F.row_number().over(doc_window.orderBy(F.desc("count"), "value")),
            )
            .filter(f"rank >= common - {_EXTRA_SKETCH_VALUES}")
            .withColumn(
                "needed",
                F.least("common", F.lit(_EXTRA_SKETCH_VALUES + 1))
                - F.count_if(is_long).over(doc_window),
            )
            .select(
                "value",
                "doc_id",
                "size",
                "needed",
                is_long.alias("is_long"),
                F.expr("rank >= common AS decisive"),
            )
        )

    def _neighborhoods(self) -> DataFrame:
        """Return candidate groups as ``(home, doc_id)``, such that any two matching sets share a group."""
        postings = self._postings()
        short_postings = postings.filter("NOT is_long")
        short_candidates = (
            short_postings.alias("a")
            .join(short_postings.alias("b"), "value")
            .filter("a.doc_id < b.doc_id")
            .filter(
                f"{self._whole} * least(a.size, b.size) >= {self._part} * greatest(a.size, b.size)"
            )
            .selectExpr(
                "a.doc_id AS head",
                "b.doc_id AS other",
                "greatest(a.needed, b.needed) AS needed",
            )
            .groupBy("head", "other", "needed")
            .count()
            .filter("count >= needed")
            .selectExpr("head", "explode(array(head, other)) AS doc_id")
        )
        long_postings = postings.filter("is_long AND decisive").select(
            "value", "doc_id"
        )
        heads = (
            long_postings.groupBy("value")
            .agg(F.min("doc_id").alias("head"), F.count("*").alias("count"))
            .filter("count > 1")
        )
        long_candidates = salted_join(
            long_postings, heads, "value", rows_per_salt=ROWS_PER_SALT, counts=heads
        ).select("head", "doc_id")

        # Lists covering the same duplicates can have different heads (minimum ids). Merge them by re-keying
        # each list to the smallest head among the lists that contain its own head.
        candidates = self._store(short_candidates.union(long_candidates).distinct())
        group_keys = (
            candidates.groupBy("doc_id")
            .agg(F.min("head").alias("home"))
            .withColumnRenamed("doc_id", "head")
        )
        return (
            salted_join(candidates, group_keys, "head", rows_per_salt=ROWS_PER_SALT)
            .select("home", "doc_id")
            .distinct()
        )

    def _settle(self, oversized_members: DataFrame) -> DataFrame | None:
        """Find edges between different components of each oversized group, or return None if none are possible.

        The smaller set of a matching pair (the ``anchor``) must have a ``reach`` of at least its own
        size, and so must the larger set's ``reach`` be at least the anchor's size. At least one of the
        two lies outside the group's largest component (the ``core``). The ``heat`` column separates the
        cases: 0 if the anchor is outside the core, and 1 if only its partner is.
        """
        largest_components = self._store(
            oversized_members.groupBy("home", "component")
            .count()
            .groupBy("home")
            .agg(
                F.expr("max_by(component, (count, component)) AS core"),
                F.count("*").alias("parts"),
            )
            .filter("parts > 1")
        )
        if largest_components.isEmpty():
            return None
        unresolved = join_lookup(
            oversized_members, largest_components, "home", MAX_BROADCAST_HOT_SHINGLES
        ).filter("core IS NOT NULL")
        candidates = self._store(
            self._with_reach(unresolved)
            .selectExpr(
                "*",
                "inline(array((0, true), (0, false), (1, true), (1, false))) AS (heat, anchor)",
            )
            .filter(
                "if(anchor, reach >= size AND heat = int(component = core), heat = 0 OR component != core)"
            )
            .withColumn("home", F.concat_ws("/", "home", "heat"))
            .select("home", "doc_id", "component", "size", "reach", "n_words", "anchor")
        )
        size_bounds = (
            F.expr("min(if(anchor, size, NULL)) AS least"),
            F.expr("max(if(anchor, NULL, reach)) AS farthest"),
        )
        candidates = self._store(
            self._with_totals(candidates, *size_bounds).filter(
                "if(anchor, size <= farthest, reach >= least)"
            )
        )
        if candidates.isEmpty():
            return None

        sides = {"anchor_blocks": F.col("anchor"), "partner_blocks": ~F.col("anchor")}
        block_counts = (
            self._blocks_for(side, _WIDENING_FACTOR * self._block_docs).alias(name)
            for name, side in sides.items()
        )
        tiles = (
            self._with_texts(self._with_totals(candidates, *block_counts))
            .withColumn(
                "own",
                F.expr(
                    "pmod(xxhash64(doc_id), if(anchor, anchor_blocks, partner_blocks))"
                ),
            )
            .withColumn(
                "other",
                F.expr(
                    "explode(sequence(0, if(anchor, partner_blocks, anchor_blocks) - 1))"
                ),
            )
            .withColumn(
                "tile",
                F.expr(
                    "if(anchor, own * partner_blocks + other, other * partner_blocks + own)"
                ),
            )
        )
        return self._link(tiles, estimate=False)

    def _with_reach(self, members: DataFrame) -> DataFrame:
        """Add ``reach``, an upper bound on the size of a matching set from another component of the group.

        Shingles exclusive to one component cannot contribute to the overlap. Such shingles are what
        distinguishes templated pages or heavily edited copies, so the bound prunes those documents
        without any pairwise comparison.
        """
        tiles = self._with_texts(members).withColumn(
            "tile", F.expr("pmod(xxhash64(doc_id), blocks)")
        )
        postings = self._per_tile(tiles, self._resemblance.holders, POSTINGS_SCHEMA)
        exclusive_shingles = (
            postings.groupBy("home", "shingle")
            .agg(F.expr("min(lowest) = max(highest) AS alone"))
            .filter("alone")
        )
        exclusive_counts = (
            postings.filter("lowest = highest")
            .join(exclusive_shingles, ["home", "shingle"], "left_semi")
            .select("home", F.explode("doc_ids").alias("doc_id"))
            .groupBy("home", "doc_id")
            .count()
        )
        max_match_size = f"((size - coalesce(count, 0)) * {self._part + self._whole}) div {self._part} - size"
        return members.join(exclusive_counts, ["home", "doc_id"], "left").withColumn(
            "reach", F.expr(max_match_size)
        )

    def _link(self, tiles: DataFrame, estimate: bool) -> DataFrame:
        return self._per_tile(
            tiles,
            partial(self._resemblance.link_block, estimate=estimate),
            "a bigint, b bigint",
        )

    def _per_tile(
        self, tiles: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        grouped = tiles.select("home", "tile", "doc_id", "component", "text").groupBy(
            "home", "tile"
        )
        return self._store(grouped.applyInArrow(lambda block: func(block), schema))

    def _close(self, edges: DataFrame) -> DataFrame:
        return self._store(
            connected_components(edges).withColumnRenamed("node", "doc_id")
        )

    def _with_texts(self, members: DataFrame) -> DataFrame:
        return members.join(
            prefilter(self._docs, members, "doc_id", members.count()), "doc_id"
        )

    def _with_totals(self, df: DataFrame, *agg_exprs: Column) -> DataFrame:
        return join_lookup(
            df,
            self._store(df.groupBy("home").agg(*agg_exprs)),
            "home",
            MAX_BROADCAST_HOT_SHINGLES,
        )

    def _blocks_for(self, condition: Column, block_docs: int) -> Column:
        """Return an aggregate for the number of blocks needed by the rows matching ``condition``.

        Each document is weighted by its word count, clamped between ``1 / block_docs`` of a block and half a block.
        """
        min_words = max(1, self._block_words // block_docs)
        max_words = self._block_words // 2
        clamped_words = F.greatest(
            F.least("n_words", F.lit(max_words)), F.lit(min_words)
        )
        return F.ceil(F.sum(F.when(condition, clamped_words)) / self._block_words)
