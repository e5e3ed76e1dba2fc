"""Builders for small test data directories. All rows, including the malformed JSON, are synthetic."""

from __future__ import annotations

import json
import random
import shutil
from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from shelflens.sources.tables import SCHEMAS
from tests.support import formats

FIXED_TABLES = (
    "model_units",
    "model_files",
    "synset_lines",
    "class_map_lines",
    "color_swatches",
)
NEW_YEAR = datetime(2026, 1, 1, tzinfo=UTC)


def write_data_dir(folder: Path, sample_dir: Path, **tables: list[dict]) -> str:
    """Write the given tables to a data directory and return its path.

    Omitted tables are written empty, except the model, label and swatch tables, which are copied from the sample data.
    """
    for name in SCHEMAS:
        sample_path = sample_dir / f"{name}.parquet"
        target_path = folder / f"{name}.parquet"
        if name in FIXED_TABLES and name not in tables:
            shutil.copyfile(sample_path, target_path)
        else:
            pq.write_table(
                pa.Table.from_pylist(tables.get(name, []), pq.read_schema(sample_path)),
                target_path,
            )
    return str(folder)


class AdversarialTables:
    """Generates tables from low-cardinality values so that ties, duplicates, nulls and hot keys are common."""

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.numbers = np.random.default_rng(seed)
        hosts = [
            "https://a.example",
            "http://A.example:8080",
            "https://b.example",
            "https://",
            "HTTP://c.example",
        ]
        names = [
            "x.png",
            "x y.png",
            "x%20y.png",
            "x+y.png",
            "_x.png",
            ".x",
            "￮",
            "\U0001f600",
            "é",
            "z[1]*.gif",
        ]
        self.urls = [f"{host}/{name}" for host in hosts for name in names]
        self.paths = [
            f"{folder}{name}"
            for folder in ("", "media/", "media/a b/", "_tmp/c/d/")
            for name in names
        ]
        self.locations = [
            *self.urls,
            *self.paths,
            "",
            " ",
            "media",
            "media//x.png",
            "./x.png",
            "/x.png",
            None,
            None,
        ]
        self.contents = [
            *(self._picture() for _ in range(30)),
            None,
            b"",
            b"<html>",
            b"BM",
            self._picture()[:-9],
        ]
        bases = (
            self.numbers.integers(0, 64, (14, 128))
            * (self.numbers.random((14, 128)) < 0.4)
            / 16
        )
        self.vectors = [
            *bases,
            *(2 * bases[:3]),
            *(bases[:6] + self.numbers.integers(0, 3, (6, 128)) / 16),
            -bases[0],
        ]

    def tables(self) -> dict[str, list[dict]]:
        choice = self.random.choice
        changes = [self._change(change_id) for change_id in range(400)]
        responses = [
            self._reply(url, attempt)
            for url in [*self.urls, "no-host"]
            for attempt in self._attempts()
        ]
        reviews = [self._review(review_id) for review_id in range(300)]
        return {
            "product_images": [
                self._listing(listing_id) for listing_id in [*range(-5, 300), 2**62]
            ],
            "catalog_changes": self._with_repeats(changes),
            "image_files": [
                {
                    "file_path": path,
                    "modified_at": self._in_january(),
                    "content": choice(self.contents),
                }
                for path in [*self.paths[3:], "unused.png", "media/unused.png"]
            ],
            "image_replies": self._with_repeats(responses),
            "enriched_images": [
                self._saved(save_id) for save_id in self.random.sample(range(600), 600)
            ],
            "tag_reviews": self._with_repeats(reviews),
            "search_photos": [
                {
                    "photo_id": photo_id,
                    "catalog_name": choice(["big", "Big", "nowhere", None]),
                    "uploaded_at": self._in_january(),
                    "content": choice(self.contents),
                }
                for photo_id in range(40)
            ],
        }

    def _picture(self) -> bytes:
        colors = self.numbers.choice(
            [0, 7, 8, 127, 128, 255], (self.random.randint(1, 9), 4)
        )
        pixels = colors[
            self.numbers.integers(len(colors), size=self.numbers.integers(1, 20, 2))
        ]
        return self.random.choice(
            [formats.png(pixels, color_type=6), formats.bmp(pixels[:, :, :3])]
        )

    def _hot(self, hot_key, other_keys):
        return (
            hot_key if self.random.random() < 1 / 3 else self.random.choice(other_keys)
        )

    def _with_repeats(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.random.choices(rows, k=len(rows) // 3)
        return self.random.sample(rows, len(rows))

    def _in_january(self) -> datetime:
        days, minutes, micros = (
            self.random.choice(values)
            for values in ([0, 1, 2, 7], [0, 1, 2, 3, 59], [0, 0, 1])
        )
        return NEW_YEAR + timedelta(days=days, minutes=minutes, microseconds=micros)

    def _in_last_year(self) -> datetime:
        month_start = datetime(
            2025, self.random.choice([2, 3, 7, 10, 11]), 1, tzinfo=UTC
        )
        return month_start - timedelta(microseconds=self.random.randrange(2))

    def _listing(self, listing_id: int) -> dict:
        return {
            "id": listing_id,
            "image_url": self._hot(self.urls[0], self.locations),
            "product_id": self._hot(7, [None, -1, *range(150)]),
            "product_name": self.random.choice(
                [None, "", " padded ", "two\nlines \U0001f600", "long " * 9000]
            ),
            "product_url": self.random.choice([None, "https://shop.example/p"]),
            "category_name": self._hot(
                "Mugs",
                [None, "", "  ", " MUGS ", "mugs\t", "Décor", "DÉCOR", "it's", "茶器"],
            ),
            "catalog_name": self._hot("big", ["big", "Big", "", "small"]),
            "updated_at": self._in_last_year(),
        }

    def _change(self, change_id: int) -> dict:
        op = self.random.choice(["insert", "update", "update", "delete"])
        listing_id = self._hot(3, range(250, 330))
        row = (
            {"id": listing_id}
            if op == "delete" and change_id % 4
            else self._listing(listing_id)
        )
        updated_at = self._in_last_year() if change_id % 5 == 0 else self._in_january()
        return row | {
            "change_id": change_id,
            "op": op,
            "updated_at": updated_at,
            "received_at": self._in_january(),
        }

    def _attempts(self) -> list[int]:
        return self.random.sample(range(1, 5), self.random.randint(0, 4))

    def _reply(self, url: str, attempt: int) -> dict:
        return {
            "image_url": url,
            "attempt": attempt,
            "requested_at": self._in_january(),
            "status": self.random.choice(
                [200, 200, 200, 299, 199, 300, 404, 429, None]
            ),
            "elapsed_ms": (
                None
                if "b.example" in url
                else self.random.choice([None, 0, 5, 5, *range(100, 120)])
            ),
            "body": self.random.choice(self.contents),
        }

    def _saved(self, save_id: int) -> dict:
        choice = self.random.choice
        colors = self.numbers.choice(
            [0, 128, 255], (choice([0, 1, 1, 2, 3, 6, 9]), 3)
        ).tolist()
        score = choice([0, 0.25, 0.5, 1, round(self.random.random(), 3)])
        tag = choice(
            [
                "",
                " , ",
                "Mug, mug ,CUP",
                "mug",
                'say "hi" \\',
                "é\U0001f600",
                *"abcdefghijkl",
            ]
        )
        valid_values = {
            "palette": colors,
            "features": choice(self.vectors).tolist(),
            "image_labels": {"tag": tag, "score": choice([score, str(score)])},
        }
        invalid_json = {
            "palette": [
                "[[256, 0, 0]]",
                "[[1, 2]]",
                "[[-1, 2, 3]]",
                '[["1", 2, 3]]',
                "[null]",
                "[[1.5, 2, 3]]",
            ],
            "features": [
                json.dumps([value] * 128) for value in (0, None, "1", float("nan"), [1])
            ]
            + ["[]", "[1]"],
            "image_labels": [
                '{"score": "0.5"}',
                '{"score": 2, "tag": ""}',
                '{"score": "0.5", "tag": 7}',
                "{}",
            ],
        }
        row = self._listing(self.random.randrange(100, 420)) | {
            "save_id": save_id,
            "saved_at": self._in_last_year(),
        }
        for column, value in valid_values.items():
            text = json.dumps(
                value, indent=choice([None, 1]), ensure_ascii=choice([True, False])
            )
            invalid_values = [
                None,
                None,
                None,
                "",
                "null",
                text[:-1],
                text + " x",
                text + text,
                *invalid_json[column],
            ]
            row[column] = choice(invalid_values) if self.random.random() < 0.2 else text
        return row

    def _review(self, review_id: int) -> dict:
        is_correct = self.random.choice([True, False, None])
        save_id = self._hot(5, range(650))
        return {
            "review_id": review_id,
            "save_id": save_id,
            "is_correct": is_correct,
            "reviewed_at": NEW_YEAR,
        }
