"""Streaming tests with out-of-order input, a restart after each batch and a simulated crash just before a commit."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest

from shelflens.operators.changes import EnrichedCatalog
from shelflens.plans.inputs import load_enrichment, load_model, build_image_source
from shelflens.sources.tables import read_table_stream, read_table
from shelflens.streaming.arrivals import UploadMatcher
from shelflens.streaming.enrichment import (
    PhotoSearchStream,
    enrich_changes,
    enrich_uploads,
)
from shelflens.streaming.monitors import HostErrorMonitor, TagCountMonitor
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.plain import is_remote, select_fields, reference_data, parse_label


@pytest.fixture
def plain(tangled_dir):
    return reference_data(tangled_dir)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def deliver(spark, tangled_dir, tmp_path):
    def run_batches(table_names: list[str], start_query) -> None:
        tables = {
            name: pq.read_table(f"{tangled_dir}/{name}.parquet") for name in table_names
        }
        for batch_index in range(3):
            for name, table in tables.items():
                (tmp_path / name).mkdir(exist_ok=True)
                shuffled_indices = random.Random(0).sample(
                    range(len(table)), len(table)
                )
                pq.write_table(
                    table.take(shuffled_indices[batch_index::3]),
                    tmp_path / name / f"{batch_index}.parquet",
                )
            start_query(
                *(
                    read_table_stream(spark, str(tmp_path / name), name)
                    for name in table_names
                )
            ).awaitTermination()
            if batch_index == 1:
                delete_batch_commit(tmp_path, batch_id=1)

    return run_batches


def delete_batch_commit(base_dir, batch_id: int) -> None:
    (commits_dir,) = base_dir.rglob("_checkpoint/commits")
    (commits_dir / str(batch_id)).unlink()
    (commits_dir / f".{batch_id}.crc").unlink(missing_ok=True)


def host(url: str) -> str | None:
    return (urlsplit(url).hostname or "") if "://" in url else None


def test_enrich_changes(spark, tangled_dir, plain, deliver, output):
    catalog = EnrichedCatalog(
        spark,
        output,
        build_image_source(spark, tangled_dir),
        load_enrichment(spark, tangled_dir),
    )
    deliver(["catalog_changes"], lambda changes_df: enrich_changes(changes_df, catalog))
    passthrough_columns = catalog.read().drop(*catalog.enrichment.columns).columns
    expected = [
        plain.enriched_listing(row, *passthrough_columns)
        for row in plain.live_versions(with_catalog=False)
    ]
    assert_same_rows(collect_rows(catalog.read()), expected)


def test_enrich_uploads(spark, tangled_dir, plain, deliver, output):
    enrichment = load_enrichment(spark, tangled_dir)
    deliver(
        ["image_files"], lambda files_df: enrich_uploads(files_df, enrichment, output)
    )
    files = plain.table("image_files")
    expected = [
        select_fields(file, "file_path", "modified_at")
        | plain.enriched(file["content"])
        for file in files
    ]
    assert_same_rows(collect_rows(spark.read.parquet(output)), expected)


def test_photo_search_stream(spark, tangled_dir, plain, deliver, output):
    enriched_df = read_table(spark, tangled_dir, "enriched_images")
    search_stream = PhotoSearchStream(
        spark, output, enriched_df, load_model(spark, tangled_dir)
    )
    deliver(["search_photos"], search_stream.follow)
    expected = []
    for photo in plain.table("search_photos"):
        outcome = "bad_photo" if plain.picture(photo["content"]) is None else "no_match"
        result = {"outcome": outcome, "image_url": None, "cosine": None}
        for image, cosine in plain.photo_matches(photo)[:1]:
            result = {
                "outcome": "found",
                "image_url": image["image_url"],
                "cosine": cosine,
            }
        expected.append(select_fields(photo, "photo_id") | result)
    assert {row["outcome"] for row in expected} == {"bad_photo", "no_match", "found"}
    assert_same_rows(collect_rows(search_stream.read()), expected)


def test_match_uploads(spark, plain, deliver, output):
    matcher = UploadMatcher(spark, output)
    deliver(["catalog_changes", "image_files"], matcher.follow)
    expected = [
        select_fields(change, "change_id", "id")
        | {
            "file_path": file["file_path"],
            "ready_at": max(change["updated_at"], file["modified_at"]),
        }
        for change in {
            change["change_id"]: change for change in plain.table("catalog_changes")
        }.values()
        for file in plain.table("image_files")
        if change["op"] != "delete" and change["image_url"] == file["file_path"]
        if abs(change["updated_at"] - file["modified_at"]) <= timedelta(hours=24)
    ]
    assert expected
    assert_same_rows(collect_rows(matcher.read()), expected)

    uploaded_paths = [file["file_path"] for file in plain.table("image_files")]
    referenced_paths = {
        change["image_url"]
        for change in plain.table("catalog_changes")
        if change["op"] != "delete"
    }
    pending_paths = {
        path
        for path in referenced_paths - {None, *uploaded_paths}
        if not is_remote(path)
    }
    assert {row.file_path for row in matcher.waiting.read().collect()} == pending_paths
    assert matcher.files.history().count() == len(uploaded_paths)


def test_host_errors(spark, plain, deliver, output):
    monitor = HostErrorMonitor(spark, output)
    deliver(["image_replies"], monitor.follow)
    responses_by_host_hour = defaultdict(list)
    for response in {
        (row["image_url"], row["attempt"]): row for row in plain.table("image_replies")
    }.values():
        responses_by_host_hour[
            host(response["image_url"]),
            response["requested_at"].replace(minute=0, second=0, microsecond=0),
        ].append(response)
    expected = []
    for (hostname, hour), responses in responses_by_host_hour.items():
        error_count = sum(
            response["status"] not in range(200, 300) for response in responses
        )
        expected.append(
            {
                "host": hostname,
                "hour_start": hour,
                "n_requests": len(responses),
                "n_errors": error_count,
                "n_throttled": sum(response["status"] == 429 for response in responses),
                "max_elapsed_ms": max(
                    {response["elapsed_ms"] for response in responses} - {None},
                    default=None,
                ),
                "alert": error_count >= 3 and 2 * error_count >= len(responses),
            }
        )
    assert_same_rows(collect_rows(monitor.read()), expected)


def expected_tag_counts(plain) -> list[dict]:
    listing_counts = Counter()
    confident_counts = Counter()
    for row in plain.last_saved("id").values():
        if label := parse_label(row["image_labels"]):
            listing_counts[row["catalog_name"], label["tag"]] += 1
            confident_counts[row["catalog_name"], label["tag"]] += label["score"] >= 0.5
    return [
        {
            "catalog_name": catalog_name,
            "tag": tag,
            "n_listings": count,
            "n_confident": confident_counts[catalog_name, tag],
        }
        for (catalog_name, tag), count in listing_counts.items()
    ]


def test_tag_counts(spark, plain, deliver, output):
    monitor = TagCountMonitor(spark, output)
    deliver(["enriched_images"], monitor.follow)
    assert_same_rows(collect_rows(monitor.read()), expected_tag_counts(plain))


def test_tag_counts_recover_from_crash_between_writes(
    spark, tangled_dir, plain, output, monkeypatch
):
    enriched_df = read_table(spark, tangled_dir, "enriched_images")
    monitor = TagCountMonitor(spark, output)
    monitor.apply(enriched_df.filter("save_id % 2 = 0"), step=0)
    with monkeypatch.context() as patch:
        patch.setattr(monitor.ledger, "upsert", lambda *_: None)
        monitor.apply(enriched_df, step=1)
    monitor.apply(enriched_df, step=1)
    monitor.apply(enriched_df, step=2)
    assert_same_rows(collect_rows(monitor.read()), expected_tag_counts(plain))
