"""Image models that map a batch of images to feature vectors and class scores."""

from __future__ import annotations

import io
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field
from functools import cached_property, lru_cache
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from shelflens import storage
from shelflens.functions.arrays import to_matrix
from shelflens.functions.pictures import resize_bilinear, sample_grid
from shelflens.operators.joins import collect_bounded

MAX_MODEL_UNITS = 100_000
MAX_BROADCAST_MODEL_BYTES = 512 * 2**20

_MODEL_CACHE_SIZE = 8


class Model(Protocol):
    """Any picklable object with these members can be used as a model."""

    @property
    def nbytes(self) -> int:
        """Approximate serialized size in bytes when sent to an executor."""

    def predict(self, images: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return ``(features, scores)``, each with one row per ``height x width x 4`` RGBA image."""


@dataclass(frozen=True, eq=False)
class DenseModel:
    """Two dense layers over a square grid of pixels: ReLU features, then softmax scores."""

    feature_weights: np.ndarray
    feature_biases: np.ndarray
    score_weights: np.ndarray
    score_biases: np.ndarray

    @property
    def nbytes(self) -> int:
        return self.feature_weights.nbytes + self.score_weights.nbytes

    def predict(self, images: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        grid_size = round((self.feature_weights.shape[1] / 3) ** 0.5)
        inputs = np.stack(
            [sample_grid(image, grid_size, grid_size) for image in images]
        ).reshape(len(images), -1)
        features = np.maximum(
            inputs / 256 @ self.feature_weights.T + self.feature_biases, 0
        )
        return features, self.scores(features)

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Apply only the output layer. Classes with identical weights and biases get exactly equal scores."""
        return softmax(features @ self.score_weights.T + self.score_biases)[
            :, self._first_equal_class
        ]

    @cached_property
    def _first_equal_class(self) -> list[int]:
        first_class_ids: dict[bytes, int] = {}
        units = np.column_stack([self.score_weights, self.score_biases])
        return [
            first_class_ids.setdefault(unit.tobytes(), class_id)
            for class_id, unit in enumerate(units)
        ]

    def to_bytes(self) -> bytes:
        """Serialize the model in ``.npz`` format."""
        buffer = io.BytesIO()
        np.savez(buffer, **asdict(self))
        return buffer.getvalue()


@dataclass(frozen=True)
class OnnxSpec:
    """Input preprocessing settings and output names for an ONNX model.

    A channel value ``v`` is normalized to ``(v - offset) / scale``. The input size and channel order
    are read from the model; ``size`` is used when its height or width is dynamic.
    """

    features_output: str = "features"
    scores_output: str = "scores"
    scores_are_logits: bool = False
    offset: float | tuple[float, ...] = 128.0
    scale: float | tuple[float, ...] = 128.0
    size: int = 299
    resize: Callable[[np.ndarray, int, int], np.ndarray] = resize_bilinear


@dataclass(frozen=True, eq=False)
class OnnxModel:
    """A pretrained model run by ONNX Runtime, single-threaded because Spark already parallelizes across cores."""

    graph: bytes
    spec: OnnxSpec = OnnxSpec()

    @property
    def nbytes(self) -> int:
        return len(self.graph)

    def __reduce__(self):
        return OnnxModel, (self.graph, self.spec)

    @cached_property
    def _session(self):
        import onnxruntime

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        return onnxruntime.InferenceSession(
            self.graph, options, providers=["CPUExecutionProvider"]
        )

    def predict(self, images: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        has_fixed_batch_size = self._session.get_inputs()[0].shape[0] == 1
        batch_size = 1 if has_fixed_batch_size else 32
        outputs = [
            self._run(images[start : start + batch_size])
            for start in range(0, len(images), batch_size)
        ]
        features, scores = (
            np.concatenate(parts).reshape(len(images), -1) for parts in zip(*outputs)
        )
        return features, (
            softmax(scores.astype(np.float64))
            if self.spec.scores_are_logits
            else scores
        )

    def _run(self, images: Sequence[np.ndarray]) -> list[np.ndarray]:
        spec = self.spec
        model_input = self._session.get_inputs()[0]
        channels_first = model_input.shape[1] == 3
        spatial_dims = (
            model_input.shape[2:] if channels_first else model_input.shape[1:3]
        )
        height, width = (
            dim if isinstance(dim, int) else spec.size for dim in spatial_dims
        )
        pixels = np.stack(
            [spec.resize(image, height, width) for image in images], dtype=np.float32
        )
        pixels = (pixels - np.float32(spec.offset)) / np.float32(spec.scale)
        input_tensor = pixels.transpose(0, 3, 1, 2) if channels_first else pixels
        return self._session.run(
            [spec.features_output, spec.scores_output], {model_input.name: input_tensor}
        )


@dataclass(frozen=True)
class ModelFile:
    """An ``.npz`` or ONNX model on shared storage.

    Each Python worker loads the file once per instance and caches it, including across streaming
    micro-batches. A new instance for the same path reloads the file.
    """

    uri: str
    spec: OnnxSpec = OnnxSpec()
    identity: uuid.UUID = field(default_factory=uuid.uuid4, init=False, repr=False)
    nbytes = 0

    def predict(self, images: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        return _load_model_file(self).predict(images)


@lru_cache(maxsize=_MODEL_CACHE_SIZE)
def _load_model_file(file: ModelFile) -> Model:
    content = storage.read_file(file.uri)
    return (
        DenseModel(**np.load(io.BytesIO(content)))
        if file.uri.endswith(".npz")
        else OnnxModel(content, file.spec)
    )


def model_file(
    spark: SparkSession, path: str, spec: OnnxSpec = OnnxSpec()
) -> ModelFile:
    """Return the model at ``path``, validated on a blank image so that a broken model fails before the job starts."""
    uri = storage.qualify_path(spark, path)
    if not storage.is_file(uri):
        raise FileNotFoundError(f"model file does not exist: {path}")
    model = ModelFile(uri, spec)
    try:
        model.predict([np.zeros((1, 1, 4), np.uint8)])
    except Exception as error:
        raise ValueError(f"cannot run the model in {path}: {error}") from error
    return model


def read_models(units: DataFrame) -> dict[str, DenseModel]:
    """Load models by name from a table with one row per unit: ``(model_name, layer, unit_no, bias, weights)``."""
    table = collect_bounded(units, MAX_MODEL_UNITS)
    if table is None:
        raise ValueError(
            f"more than {MAX_MODEL_UNITS} model units; pass a model of this size as a file"
        )
    table = table.sort_by("unit_no")

    def load_layer(model_name: str, layer_name: str) -> tuple[np.ndarray, np.ndarray]:
        rows: pa.Table = table.filter(
            pc.and_(
                pc.equal(table["model_name"], model_name),
                pc.equal(table["layer"], layer_name),
            )
        )
        if rows.num_rows == 0 or rows["unit_no"].to_pylist() != list(
            range(rows.num_rows)
        ):
            raise ValueError(
                f"layer {layer_name} of model {model_name} must have each unit from 0 once"
            )
        return to_matrix(rows["weights"]), rows["bias"].to_numpy()

    model_names = sorted(pc.unique(table["model_name"]).to_pylist())
    return {
        name: DenseModel(*load_layer(name, "features"), *load_layer(name, "scores"))
        for name in model_names
    }


def broadcast_model(spark: SparkSession, model: Model) -> Broadcast:
    """Broadcast a model so that each Python worker loads it once and reuses it across tasks."""
    if model.nbytes > MAX_BROADCAST_MODEL_BYTES:
        raise ValueError(
            f"a model of {model.nbytes} bytes is too large to broadcast; pass it with model_file()"
        )
    return spark.sparkContext.broadcast(model)


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
