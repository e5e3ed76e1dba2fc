"""A minimal convolutional network, serialized to ONNX protobuf by hand because ``onnx`` is not a dependency."""

from __future__ import annotations

import numpy as np


def build_pooling_network(
    filters: np.ndarray, class_weights: np.ndarray, input_shape: list[int | str]
) -> bytes:
    """Build a serialized ONNX model with global average pooling.

    ``features`` is the mean of ``relu(pixel @ filters)`` over an image; ``logits`` is ``features @ class_weights``.
    """
    nodes = [
        ("Conv", ["pixels", "filters"], "filtered"),
        ("Relu", ["filtered"], "active"),
        ("GlobalAveragePool", ["active"], "features"),
        ("Flatten", ["features"], "flat"),
        ("MatMul", ["flat", "classes"], "logits"),
        ("Softmax", ["logits"], "scores"),
    ]
    weights = {"filters": filters.T[:, :, None, None], "classes": class_weights}
    shape = [(1, [(2 if isinstance(dim, str) else 1, dim)]) for dim in input_shape]
    graph = [
        *(
            (1, [*((1, name) for name in inputs), (2, output), (4, op_type)])
            for op_type, inputs, output in nodes
        ),
        (2, "pooling"),
        *(
            (
                5,
                [
                    *((1, dim) for dim in tensor.shape),
                    (2, 1),
                    (8, name),
                    (9, tensor.astype("<f4").tobytes()),
                ],
            )
            for name, tensor in weights.items()
        ),
        (11, [(1, "pixels"), (2, [(1, [(1, 1), (2, shape)])])]),
        *(
            (12, [(1, name), (2, [(1, [(1, 1)])])])
            for name in ("features", "logits", "scores")
        ),
    ]
    return _encode_message([(1, 8), (7, graph), (8, [(2, 13)])])


def _encode_message(fields: list[tuple]) -> bytes:
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += _encode_varint(field_number << 3) + _encode_varint(value)
        else:
            payload = {list: _encode_message, str: str.encode, bytes: bytes}[
                type(value)
            ](value)
            encoded += (
                _encode_varint(field_number << 3 | 2)
                + _encode_varint(len(payload))
                + payload
            )
    return encoded


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
