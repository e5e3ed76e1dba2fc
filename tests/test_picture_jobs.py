"""Compare the image processing jobs with a reference implementation that decodes and scores each image individually."""

from collections import defaultdict
from statistics import fmean

import pytest

from shelflens.plans import audits, pictures
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.plain import category, median_cut, select_fields, reference_data


@pytest.fixture
def plain(data_dir):
    return reference_data(data_dir)


def expected_listing_rows(plain, compute_fields) -> list[dict]:
    fields_by_url = {
        url: compute_fields(plain.content(url)) for url in {*plain.locations, None}
    }
    return [
        select_fields(row, "id", "image_url") | fields_by_url[row["image_url"]]
        for row in plain.table("product_images")
    ]


def test_decode_images(spark, data_dir, plain):
    columns = ["width", "height", "sum_r", "sum_g", "sum_b", "sum_alpha", "probe"]
    expected = []
    for url in plain.locations:
        if (content := plain.content(url)) is not None:
            image = plain.picture(content)
            values = [None] * len(columns)
            if image is not None:
                height, width, _ = image.shape
                sample_pixel = image[height // 3, width // 4, :3].tolist()
                values = [width, height, *image.sum(axis=(0, 1)).tolist(), sample_pixel]
            expected.append(
                {
                    "image_url": url,
                    "decoded": image is not None,
                    **dict(zip(columns, values)),
                }
            )
    assert_same_rows(collect_rows(pictures.decode_images(spark, data_dir)), expected)


def test_add_palette(spark, data_dir, plain):
    expected = expected_listing_rows(
        plain, lambda content: select_fields(plain.enriched(content), "palette")
    )
    assert_same_rows(collect_rows(pictures.add_palette(spark, data_dir)), expected)


def test_add_palette_sampled(spark, data_dir, plain):
    expected = expected_listing_rows(
        plain, lambda content: {"palette": median_cut(plain.picture(content), 3, 10)}
    )
    assert_same_rows(
        collect_rows(pictures.add_palette_sampled(spark, data_dir)), expected
    )


def test_add_features(spark, data_dir, plain):
    expected = expected_listing_rows(
        plain, lambda content: select_fields(plain.enriched(content), "features")
    )
    assert_same_rows(
        collect_rows(pictures.add_features(spark, data_dir)), expected, tolerance=0
    )


def test_add_class_scores(spark, data_dir, plain):
    expected = [
        {"image_url": url, "scores": plain.scores(plain.content(url))}
        for url in plain.locations
    ]
    assert_same_rows(collect_rows(pictures.add_class_scores(spark, data_dir)), expected)


def test_add_top_label(spark, data_dir, plain):
    expected = expected_listing_rows(plain, lambda content: plain.best(content)[0])
    assert_same_rows(collect_rows(pictures.add_top_label(spark, data_dir)), expected)


def test_top_k_labels(spark, data_dir, plain):
    listings = expected_listing_rows(
        plain, lambda content: {"best": plain.best(content, k=5)}
    )
    expected = [
        {"id": listing["id"], "rank": rank, **label}
        for listing in listings
        for rank, label in enumerate(listing["best"], start=1)
        if label["score"] is not None
    ]
    assert_same_rows(collect_rows(pictures.top_k_labels(spark, data_dir)), expected)


def test_apply_model(spark, data_dir, plain):
    expected = [
        {
            "file_path": file["file_path"],
            "model_name": model,
            "features": plain.features(file["content"], model),
        }
        | select_fields(plain.best(file["content"], model)[0], "class_id", "score")
        for file in plain.table("image_files")
        for model in ("base", "wide")
    ]
    assert_same_rows(collect_rows(pictures.apply_model(spark, data_dir)), expected)


def test_compare_model_labels(spark, data_dir, plain):
    listings = expected_listing_rows(
        plain,
        lambda content: {
            "best": [plain.best(content, name)[0] for name in ("base", "wide")]
        },
    )
    labels_by_category = defaultdict(list)
    for row, listing in zip(plain.table("product_images"), listings):
        if listing["best"][0]["score"] is not None:
            labels_by_category[category(row)].append(listing["best"])
    expected = [
        {
            "category": category_name,
            "n_listings": len(pairs),
            "n_class_changed": sum(
                base["class_id"] != wide["class_id"] for base, wide in pairs
            ),
            "n_tag_changed": sum(base["tag"] != wide["tag"] for base, wide in pairs),
            "mean_base_score": fmean(base["score"] for base, _ in pairs),
            "mean_wide_score": fmean(wide["score"] for _, wide in pairs),
        }
        for category_name, pairs in labels_by_category.items()
    ]
    assert_same_rows(
        collect_rows(pictures.compare_model_labels(spark, data_dir)), expected
    )


def test_image_format_report(spark, data_dir, plain):
    signatures = {
        b"\xff\xd8\xff": "jpeg",
        b"\x89PNG": "png",
        b"GIF8": "gif",
        b"BM": "bmp",
        b"": "other",
    }
    groups = defaultdict(list)
    for catalog_name, url in {
        (row["catalog_name"], row["image_url"]) for row in plain.table("product_images")
    }:
        if url is not None:
            content = plain.content(url)
            matching_formats = (
                name
                for prefix, name in signatures.items()
                if content is not None and content.startswith(prefix)
            )
            groups[catalog_name, next(matching_formats, "missing")].append(content)
    expected = []
    for (catalog_name, image_format), contents in groups.items():
        pixel_counts = [
            image.size // 4
            for image in map(plain.picture, contents)
            if image is not None
        ]
        expected.append(
            {
                "catalog_name": catalog_name,
                "format": image_format,
                "n_locations": len(contents),
                "n_pictures": len(pixel_counts),
                "total_bytes": sum(len(content or b"") for content in contents),
                "min_pixels": min(pixel_counts, default=None),
                "max_pixels": max(pixel_counts, default=None),
            }
        )
    assert_same_rows(
        collect_rows(audits.image_format_report(spark, data_dir)), expected
    )
