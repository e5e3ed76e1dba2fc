"""Tests for reading files and downloading URLs. Hosts are stubbed with functions, so no socket is opened."""

import hashlib
import http.client
import io
import json
import time
import urllib.request
import uuid

import pyarrow as pa
import pytest

from shelflens.plans.fetching import check_local_images
from shelflens.sources.picture_bytes import ImageFolder
from shelflens.sources.tables import read_table

FILES = {
    "a b.png": b"1",
    "a%20b.png": b"22",
    "d/e/f/g/a+b.gz": b"333",
    "d/empty": b"",
    "_d/.hidden": b"4",
    "d/e/[1]*": b"5",
}


def locations(spark, urls):
    return spark.createDataFrame([(url,) for url in urls], "image_url string")


@pytest.fixture
def root(tmp_path):
    (tmp_path / "outside").write_bytes(b"not in the folder")
    for path, content in FILES.items():
        (tmp_path / "pictures" / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "pictures" / path).write_bytes(content)
    return str(tmp_path / "pictures")


def test_read_treats_paths_literally_and_blocks_path_traversal(spark, root, tmp_path):
    invalid_paths = [
        "",
        "d",
        "d/",
        "./a b.png",
        "d//empty",
        " a b.png",
        "a b.png/x",
        "x" * 5000,
        "nul\0",
        "/a b.png",
    ]
    outside_paths = ["../outside", f"{tmp_path}/outside", f"{root}/../outside"]
    expected = (
        FILES | dict.fromkeys(invalid_paths + outside_paths) | {f"{root}/a b.png": b"1"}
    )
    assert (
        dict(ImageFolder(root).read(locations(spark, expected)).collect()) == expected
    )


def test_filesystem_root_accepts_absolute_paths(spark, root):
    assert (
        ImageFolder("/").read(locations(spark, [f"{root}/a b.png"])).first().content
        == b"1"
    )


@pytest.mark.parametrize("parallel_levels", [0, 2])
def test_list_files_returns_all_files(spark, root, parallel_levels):
    assert sorted(
        path
        for (path,) in ImageFolder(root).list_files(spark, parallel_levels).collect()
    ) == sorted(FILES)


def test_check_local_images_reports_every_local_listing(spark, root):
    catalog_df = locations(
        spark, ["d/empty", "d/empty", "absent", "http://x/a b.png", None]
    )
    empty_file_row = ("d/empty", True, 0, hashlib.sha256().hexdigest())
    assert sorted(check_local_images(catalog_df, root).collect()) == [
        ("absent", False, None, None),
        empty_file_row,
        empty_file_row,
    ]
