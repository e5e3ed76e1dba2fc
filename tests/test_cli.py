"""End-to-end CLI tests, from input tables and files on disk to output tables."""

import json
import os
import subprocess
import sys
from pathlib import Path

import numpy as np
import pytest

from shelflens import cli
from tests.support import formats
from tests.support.network import build_pooling_network


@pytest.fixture
def model_arguments(tmp_path) -> list[str]:
    """Write the test images, model and label files, and return the CLI arguments for the model and labels.

    The model predicts the dominant color channel. Only two of its three classes have labels.
    """
    (tmp_path / "pictures" / "deep").mkdir(parents=True)
    (tmp_path / "pictures" / "red.png").write_bytes(formats.png([[(255, 0, 0)]]))
    (tmp_path / "pictures" / "deep" / "blue.jpg").write_bytes(
        formats.bmp([[(0, 0, 255)]])
    )
    (tmp_path / "pictures" / "empty.png").write_bytes(b"")
    (tmp_path / "model").write_bytes(
        build_pooling_network(np.eye(3), np.eye(3), ["batch", 3, 4, 4])
    )
    entries = 'target_class: 1\ntarget_class_string: "g"\ntarget_class: 2\ntarget_class_string: "b"\n'
    (tmp_path / "class-map").write_text(entries)
    (tmp_path / "synsets").write_text("g\tgreen\nb\tblue, azure\n")
    return [f"--{name}={tmp_path / name}" for name in ("model", "class-map", "synsets")]


def test_describe_returns_top_k_labels(spark, model_arguments, tmp_path):
    cli.main(
        [
            "describe",
            f"{tmp_path}/pictures",
            "-k",
            "2",
            f"--output={tmp_path}/output",
            *model_arguments,
        ]
    )
    tags = dict(
        spark.read.parquet(f"{tmp_path}/output")
        .select("file_path", "labels.tag")
        .collect()
    )
    assert tags == {
        "red.png": ["", "blue, azure"],
        "deep/blue.jpg": ["blue, azure", "green"],
        "empty.png": None,
    }


def test_run_passes_arguments_to_job(spark, tangled_dir, tmp_path):
    cli.main(
        [
            "run",
            "top_k_labels",
            "--set",
            "k=2",
            f"--data={tangled_dir}",
            f"--output={tmp_path}/output",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/output").selectExpr("max(rank)").first() == (
        2,
    )


def test_describe_labels_images_in_directory(spark, model_arguments, tmp_path):
    cli.main(
        [
            "describe",
            f"{tmp_path}/pictures",
            f"--output={tmp_path}/output",
            *model_arguments,
        ]
    )
    rows = spark.read.parquet(f"{tmp_path}/output").collect()
    tags = {row.file_path: row.labels and row.labels[0].tag for row in rows}
    assert tags == {"red.png": "", "deep/blue.jpg": "blue, azure", "empty.png": None}


def test_job_with_matrix_inversion_completes_in_subprocess(
    spark, tangled_dir, tmp_path
):
    command = [
        sys.executable,
        "-m",
        "shelflens",
        "run",
        "predict_category",
        f"--data={tangled_dir}",
        "--output=output",
    ]
    env = os.environ | {"PYTHONPATH": str(Path(cli.__file__).parent.parent)}
    subprocess.run(command, cwd=tmp_path, env=env, check=True, timeout=240)
    assert (
        spark.read.parquet(f"{tmp_path}/output").filter("predicted IS NOT NULL").count()
        > 0
    )
