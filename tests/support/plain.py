"""Row-by-row reference implementations that compute the expected job output for a data directory."""

from __future__ import annotations

import json
import math
from collections import Counter
from functools import cache, cached_property

import numpy as np
import pyarrow.parquet as pq

from shelflens.plans.sql import with_shared_views
from tests.support import formats
from tests.support.compare import run_sql


def median_cut(
    image: np.ndarray | None, color_count: int = 6, pixel_step: int = 1
) -> list[list[int]]:
    if image is None:
        return []
    counts = Counter(
        (r, g, b)
        for r, g, b, alpha in image.reshape(-1, 4)[::pixel_step].tolist()
        if alpha >= 128
    )
    boxes = [list(counts)] if counts else []

    def count_pixels(box) -> int:
        return sum(counts[color] for color in box)

    for _ in range(color_count - 1):
        splittable_boxes = [
            box
            for box in boxes
            if len({(r // 8, g // 8, b // 8) for r, g, b in box}) > 1
        ]
        if not splittable_boxes:
            break
        box = max(splittable_boxes, key=count_pixels)
        levels = [[color[axis] // 8 for color in box] for axis in range(3)]
        axis = max(range(3), key=lambda axis: max(levels[axis]) - min(levels[axis]))
        median = min(
            i
            for i in range(32)
            if 2 * count_pixels(c for c in box if c[axis] // 8 <= i)
            >= count_pixels(box)
        )
        split_level = min(median, max(levels[axis]) - 1)
        boxes.append([color for color in box if color[axis] // 8 > split_level])
        box[:] = [color for color in box if color[axis] // 8 <= split_level]
    return [
        [
            sum(color[axis] * counts[color] for color in box) // count_pixels(box)
            for axis in range(3)
        ]
        for box in sorted(boxes, key=lambda box: -count_pixels(box))
    ]


def parse_strict_json(text: str):
    """Parse ``text``, raising ValueError if it is not standard JSON."""

    def reject_constant(constant: str):
        raise ValueError(constant)

    return json.loads(text, parse_constant=reject_constant)


def parse_palette(text: str | None) -> list | None:
    colors = _parse_json_as(text, list)
    if colors is None or not all(
        type(color) is list and len(color) == 3 for color in colors
    ):
        return None
    return (
        colors
        if all(
            type(value) is int and 0 <= value <= 255
            for color in colors
            for value in color
        )
        else None
    )


def parse_features(text: str | None, n_features: int = 128) -> list | None:
    values = _parse_json_as(text, list)
    if values is None or not all(
        type(value) in (int, float) and math.isfinite(value) for value in values
    ):
        return None
    return (
        [float(value) for value in values]
        if len(values) == n_features and any(values)
        else None
    )


def parse_label(text: str | None) -> dict | None:
    label = _parse_json_as(text, dict)
    if (
        label is None
        or type(label.get("tag")) is not str
        or type(label.get("score")) not in (str, int, float)
    ):
        return None
    try:
        score = float(label["score"])
    except ValueError:
        return None
    return {"score": score, "tag": label["tag"]} if 0 <= score <= 1 else None


def _parse_json_as(text: str | None, expected_type: type):
    try:
        value = parse_strict_json(text or "")
    except ValueError:
        return None
    return value if type(value) is expected_type else None


def category(row: dict) -> str | None:
    return (row["category_name"] or "").strip(" ").lower() or None


def is_remote(location: str) -> bool:
    return location.startswith(("http://", "https://"))


def l2_normalize(vectors) -> np.ndarray:
    vectors = np.asarray(vectors, float)
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def select_fields(row: dict, *names: str) -> dict:
    return {name: row[name] for name in names}


class ReferenceData:
    def __init__(self, data_dir: str) -> None:
        self.data_dir = data_dir
        self.table = cache(
            lambda name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        )
        self.picture = cache(formats.decode)
        self.enriched = cache(self._enriched)
        self._layer = cache(self._read_layer)

    def content(self, location: str | None) -> bytes | None:
        return self._contents.get(location)

    @cached_property
    def _contents(self) -> dict[str, bytes | None]:
        content_by_location = {
            row["file_path"]: row["content"] for row in self.table("image_files")
        }
        for response in sorted(
            self.table("image_replies"), key=lambda response: -response["attempt"]
        ):
            if (
                is_remote(response["image_url"])
                and response["attempt"] <= 3
                and response["status"] in range(200, 300)
            ):
                content_by_location[response["image_url"]] = response["body"] or b""
        return content_by_location

    @cached_property
    def locations(self) -> set[str]:
        return {row["image_url"] for row in self.table("product_images")} - {None}

    @cached_property
    def tags(self) -> dict[int, str]:
        sql = with_shared_views(
            "SELECT class_id, label FROM labeled_classes WHERE file_name = 'class_map.pbtxt'"
        )
        return {
            row["class_id"]: row["label"]
            for row in run_sql(sql, self.data_dir).to_pylist()
        }

    def _read_layer(self, model: str, layer: str) -> tuple[np.ndarray, np.ndarray]:
        units = [
            unit
            for unit in self.table("model_units")
            if (unit["model_name"], unit["layer"]) == (model, layer)
        ]
        units.sort(key=lambda unit: unit["unit_no"])
        return np.array([unit["weights"] for unit in units]), np.array(
            [unit["bias"] for unit in units]
        )

    def features(
        self, content: bytes | None, model: str = "base"
    ) -> list[float] | None:
        image = self.picture(content)
        if image is None:
            return None
        height, width, _ = image.shape
        inputs = [
            image[(2 * i + 1) * height // 32, (2 * j + 1) * width // 32, :3]
            for i, j in np.ndindex(16, 16)
        ]
        weights, biases = self._layer(model, "features")
        return np.maximum(weights @ (np.ravel(inputs) / 256) + biases, 0).tolist()

    def scores(self, content: bytes | None, model: str = "base") -> list[float] | None:
        features = self.features(content, model)
        if features is None:
            return None
        weights, biases = self._layer(model, "scores")
        exp_logits = np.exp(weights @ features + biases)
        return (exp_logits / exp_logits.sum()).tolist()

    def best(
        self, content: bytes | None, model: str = "base", k: int = 1
    ) -> list[dict]:
        """Return the top ``k`` classes by score, or a single row of nulls if the image is missing or undecodable."""
        scores = self.scores(content, model)
        if scores is None:
            return [{"class_id": None, "score": None, "tag": None}]
        top_k = sorted(
            ((score, class_id) for class_id, score in enumerate(scores)), reverse=True
        )[:k]
        return [
            {"class_id": class_id, "score": score, "tag": self.tags.get(class_id, "")}
            for score, class_id in top_k
        ]

    def _enriched(self, content: bytes | None) -> dict:
        values = {
            "palette": median_cut(self.picture(content)),
            "features": self.features(content),
        }
        return values | select_fields(self.best(content)[0], "score", "tag")

    def enriched_listing(self, row: dict, *passthrough_columns: str) -> dict:
        return select_fields(row, *passthrough_columns) | self.enriched(
            self.content(row["image_url"])
        )

    def reason(self, location: str | None) -> str | None:
        if location is None:
            return "no_location"
        if self.content(location) is None:
            return "download_failed" if is_remote(location) else "file_missing"
        return "undecodable" if self.picture(self.content(location)) is None else None

    def last_saved(self, key: str) -> dict:
        return {
            row[key]: row
            for row in sorted(
                self.table("enriched_images"), key=lambda row: row["save_id"]
            )
        }

    @cached_property
    def stored_images(self) -> list[dict]:
        """Return the latest saved row for each location, sorted by location."""
        images = self.last_saved("image_url")
        return [images[location] for location in sorted(images.keys() - {None})]

    @cached_property
    def vectors(self) -> tuple[list[dict], np.ndarray]:
        """Return the stored images that have valid features, along with their feature matrix."""
        parsed_rows = [
            (row, parse_features(row["features"])) for row in self.stored_images
        ]
        valid_rows = [(row, features) for row, features in parsed_rows if features]
        return [row for row, _ in valid_rows], np.array(
            [features for _, features in valid_rows]
        )

    def pending_listings(self) -> list[dict]:
        """Return the listings whose latest saved row is missing, incomplete or for a different location."""
        completed_keys = {
            (row["id"], row["image_url"])
            for row in self.last_saved("id").values()
            if None not in (row["palette"], row["features"], row["image_labels"])
        }
        return [
            row
            for row in self.table("product_images")
            if (row["id"], row["image_url"]) not in completed_keys
        ]

    def live_versions(self, with_catalog: bool) -> list[dict]:
        listings = self.table("product_images") if with_catalog else []
        versions = [
            {**row, "change_id": -math.inf, "op": "insert"} for row in listings
        ] + self.table("catalog_changes")
        latest = {
            row["id"]: row
            for row in sorted(
                versions, key=lambda row: (row["updated_at"], row["change_id"])
            )
        }
        return [row for row in latest.values() if row["op"] != "delete"]

    def photo_matches(self, photo: dict) -> list[tuple[dict, float]]:
        """Return every image in the searched catalog with its cosine similarity to the photo, most similar first."""
        features = self.features(photo["content"])
        if features is None or not any(features):
            return []
        images, vectors = self.vectors
        scored_images = zip(
            images, (l2_normalize(vectors) @ l2_normalize(features)).tolist()
        )
        matches = [
            match
            for match in scored_images
            if photo["catalog_name"] in (None, match[0]["catalog_name"])
        ]
        return sorted(matches, key=lambda match: -round(match[1], 9))


reference_data = cache(ReferenceData)
