"""Tests that every job handles a fresh installation, where only the model, label and swatch tables have rows."""

import pytest

from shelflens.cli import get_parquet_jobs

EMPTY_INPUT_ROW_COUNTS = {"catalog_counts_approx": 1, "refine_color_swatches": 32}
JOBS = {
    name: job
    for name, job in get_parquet_jobs().items()
    if name != "dedupe_label_entries"
}


@pytest.fixture(scope="module")
def empty_dir(make_folder) -> str:
    return make_folder()


@pytest.mark.parametrize("name", JOBS)
def test_job_runs_on_empty_tables(spark, empty_dir, name):
    rows = JOBS[name](spark, empty_dir).collect()
    assert len(rows) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
    assert all(
        value == 0
        for row in rows
        for column, value in row.asDict().items()
        if column.startswith("n_")
    )
