"""Streaming aggregations that monitor host errors and tag counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelflens.functions.catalog import host, period_start
from shelflens.functions.stored_json import parse_label
from shelflens.operators.joins import prefilter
from shelflens.operators.saved import get_current_rows
from shelflens.runtime import materialize
from shelflens.sources.picture_bytes import SUCCESS_CONDITION
from shelflens.sources.stored_table import KeyedTable
from shelflens.streaming.repeats import deduplicate_stream
from shelflens.streaming.sinks import write_each_batch


class HostErrorMonitor:
    """Counts requests and errors per image host and UTC hour, setting ``alert`` when both error thresholds are met.

    Each response is counted once, in its event-time hour, however late it arrives. There is therefore
    no watermark and state is unbounded: use the RocksDB state store, as ``build_session`` does.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        min_errors: int = 3,
        min_error_rate: float = 0.5,
    ) -> None:
        self.table = KeyedTable(spark, path, ["host", "hour_start"])
        self._alert = f"n_errors >= {min_errors} AND n_errors >= {min_error_rate} * n_requests AS alert"

    def read(self) -> DataFrame:
        return self.table.read()

    def follow(
        self, responses: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        requests = responses.select(
            "image_url", "attempt", "requested_at", "status", "elapsed_ms"
        )
        stats = (
            deduplicate_stream(requests, ["image_url", "attempt"])
            .groupBy(host(), period_start("requested_at", 3600).alias("hour_start"))
            .agg(
                F.expr("count(*) AS n_requests"),
                F.expr(f"count_if(({SUCCESS_CONDITION}) IS NOT TRUE) AS n_errors"),
                F.expr("count_if(status = 429) AS n_throttled"),
                F.expr("max(elapsed_ms) AS max_elapsed_ms"),
            )
        )
        return write_each_batch(
            stats.selectExpr("*", self._alert),
            self.table,
            self.table.upsert,
            interval,
            "update",
        )


class TagCountMonitor:
    """Counts listings per catalog and tag, using only the latest saved row of each listing.

    The ``ledger`` table stores each listing's current contribution. A micro-batch adds the contributions
    of newer rows and retracts those they supersede, so the counts never need a full recomputation.
    """

    def __init__(
        self, spark: SparkSession, path: str, confidence_threshold: float = 0.5
    ) -> None:
        self.counts = KeyedTable(
            spark, f"{path}/counts", ["catalog_name", "tag"], live="n_listings > 0"
        )
        self.ledger = KeyedTable(spark, f"{path}/ledger", ["id"])
        self.confident_score = confidence_threshold

    def read(self) -> DataFrame:
        return self.counts.read()

    def follow(self, saved: DataFrame, interval: str | None = None) -> StreamingQuery:
        labels = saved.select("id", "save_id", "catalog_name", "image_labels")
        return write_each_batch(labels, self.ledger, self.apply, interval)

    def apply(self, saved: DataFrame, step: int) -> None:
        """Apply one micro-batch. The ledger is written last, so a replay after a failure finds the same updates."""
        updates = self._winners(saved)
        deltas = (
            updates.selectExpr("stack(2, vote, 1L, held_vote, -1L) AS (vote, sign)")
            .filter("vote.tag IS NOT NULL")
            .select("vote.*", "sign")
            .selectExpr(
                "catalog_name",
                "tag",
                "sign",
                "sign AS n_listings",
                "if(confident, sign, 0) AS n_confident",
            )
        )
        if self.counts.exists():
            existing_counts = prefilter(
                self.counts.read(near=deltas),
                deltas,
                "catalog_name, tag",
                deltas.count(),
            )
            deltas = deltas.unionByName(existing_counts, allowMissingColumns=True)
        sums = (
            F.expr(f"sum({name}) AS {name}") for name in ("n_listings", "n_confident")
        )
        totals = deltas.groupBy("catalog_name", "tag").agg(
            *sums, F.expr("count(sign) > 0 AS touched")
        )
        self.counts.upsert(totals.filter("touched").drop("touched"), step)
        self.ledger.upsert(updates.select("id", "save_id", "vote"), step)

    def _winners(self, saved: DataFrame) -> DataFrame:
        """Return rows newer than the ledger, with their new (``vote``) and previous (``held_vote``) contributions."""
        contribution = f"struct(catalog_name, label.tag, label.score >= {self.confident_score}D AS confident) AS vote"
        labeled = get_current_rows(saved, "catalog_name", "image_labels").withColumn(
            "label", parse_label()
        )
        incoming = labeled.selectExpr("id", "save_id", contribution)
        if not self.ledger.exists():
            return materialize(
                incoming.withColumn(
                    "held_vote", F.lit(None).cast(incoming.schema["vote"].dataType)
                )
            )
        existing = get_current_rows(
            prefilter(self.ledger.history(near=saved), saved, "id", saved.count()),
            "vote",
        )
        joined = incoming.join(
            existing.toDF("id", "held_save_id", "held_vote"), "id", "left"
        )
        return materialize(
            joined.filter("held_save_id IS NULL OR save_id > held_save_id")
        )
