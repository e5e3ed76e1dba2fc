import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays

from shelflens.operators.enrich import apply_models
from shelflens.operators.measures import top_k_classes
from shelflens.plans.inputs import load_model
from shelflens.sources import models
from shelflens.sources.models import (
    OnnxModel,
    OnnxSpec,
    model_file,
    read_models,
    broadcast_model,
    softmax,
)
from shelflens.sources.tables import read_table
from tests.support import formats
from tests.support.network import build_pooling_network

RNG = np.random.default_rng(0)
FILTERS = RNG.normal(size=(3, 5))
CLASSES = RNG.normal(size=(5, 4))


@settings(deadline=None, database=None)
@given(
    arrays(
        float,
        array_shapes(min_dims=2, max_dims=2),
        elements=st.sampled_from([0, 0.25, 0.5]),
    ),
    st.integers(1, 9),
)
def test_top_k_classes_sorts_by_score_then_id_descending(scores, k):
    expected = [
        sorted(((score, class_id) for class_id, score in enumerate(row)), reverse=True)[
            :k
        ]
        for row in scores.tolist()
    ]
    ranked = top_k_classes(scores, k).to_pylist()
    assert [
        [(entry["score"], entry["class_id"]) for entry in row] for row in ranked
    ] == expected


@pytest.mark.parametrize(
    "shape, spec",
    [
        (["batch", 3, 6, 6], OnnxSpec()),
        (
            [1, 3, "height", "width"],
            OnnxSpec(size=6, scores_output="logits", scores_are_logits=True),
        ),
        (["batch", 3, 6, 6], OnnxSpec(offset=(124, 116, 104), scale=(58, 57, 57))),
    ],
)
def test_onnx_inference_follows_spec(shape, spec):
    images = RNG.integers(0, 256, (40, 6, 6, 4), np.uint8)
    features, scores = OnnxModel(
        build_pooling_network(FILTERS, CLASSES, shape), spec
    ).predict(list(images))
    pixels = (images[..., :3] - np.array(spec.offset, float)) / spec.scale
    expected = np.maximum(pixels @ FILTERS, 0).mean(axis=(1, 2))
    assert np.allclose(features, expected, atol=1e-5) and np.allclose(
        scores, softmax(expected @ CLASSES), atol=1e-5
    )


def test_file_backed_models_match_in_memory_models(spark, tangled_dir, tmp_path):
    dense_model = load_model(spark, tangled_dir)
    onnx_bytes = build_pooling_network(FILTERS, CLASSES, ["batch", 3, 8, 8])
    (tmp_path / "dense.npz").write_bytes(dense_model.to_bytes())
    (tmp_path / "network.onnx").write_bytes(onnx_bytes)
    models_by_name = {
        "dense": dense_model,
        "network": OnnxModel(onnx_bytes),
        "dense file": str(tmp_path / "dense.npz"),
        "network file": str(tmp_path / "network.onnx"),
    }
    contents = [formats.png(RNG.integers(0, 256, (9, 30, 3))), b"no picture"]
    rows = apply_models(
        spark.createDataFrame(enumerate(contents), "file int, content binary"),
        models_by_name,
    ).collect()
    results = {(row.file, row.model_name): row[2:] for row in rows}
    assert (
        results[0, "dense"] == results[0, "dense file"]
        and len(results[0, "dense"][0]) == 128
    )
    assert (
        results[0, "network"] == results[0, "network file"]
        and len(results[0, "network"][0]) == 5
    )
    assert [results[1, name] for name in models_by_name] == [(None, None, None)] * 4


def test_invalid_models_fail_fast(spark, tangled_dir, tmp_path, monkeypatch):
    with pytest.raises(FileNotFoundError):
        model_file(spark, str(tmp_path / "absent.onnx"))
    (tmp_path / "network").write_bytes(
        build_pooling_network(FILTERS, CLASSES, ["batch", 3, 8, 8])
    )
    (tmp_path / "notes").write_text("no network")
    for name, spec in (
        ("network", OnnxSpec(scores_output="absent")),
        ("notes", OnnxSpec()),
    ):
        with pytest.raises(ValueError, match="cannot run the model"):
            model_file(spark, str(tmp_path / name), spec)
    with pytest.raises(ValueError, match="no model named"):
        load_model(spark, tangled_dir, "absent")
    with pytest.raises(ValueError, match="each unit"):
        read_models(
            read_table(spark, tangled_dir, "model_units").filter("unit_no != 5")
        )
    monkeypatch.setattr(models, "MAX_BROADCAST_MODEL_BYTES", 1000)
    with pytest.raises(ValueError, match="too large"):
        broadcast_model(spark, load_model(spark, tangled_dir))
