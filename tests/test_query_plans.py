"""Tests for the physical plan properties that the expensive jobs need in order to scale."""

import re

import pytest

from shelflens.plans import audits, feature_space, pictures, tags
from shelflens.sources.tables import read_table


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def as_for_large_tables(settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )


def get_scanned_columns(plan: str, table: str) -> set[str]:
    scans = [line for line in plan.splitlines() if f"/{table}.parquet" in line]
    return {
        name
        for scan in scans
        for name in re.findall(r"(\w+):", scan.partition("ReadSchema: ")[2])
    }


def test_no_shuffle_between_image_decoding_and_python_udf(spark, tangled_dir):
    plan = get_executed_plan(pictures.compare_model_labels(spark, tangled_dir))
    assert plan.count("MapInArrow") == 1 and "EvalPython" not in plan
    assert (
        "Exchange"
        not in plan[plan.index("MapInArrow") : plan.index("shelflens_decode_picture")]
    )
    assert plan.count("shelflens_decode_picture") == len(["remote", "local"])


def test_scans_use_column_pruning_and_predicate_pushdown(spark, tangled_dir):
    plan = get_executed_plan(pictures.add_palette(spark, tangled_dir))
    assert get_scanned_columns(plan, "product_images") == {"id", "image_url"}
    assert get_scanned_columns(plan, "image_replies") == {
        "image_url",
        "attempt",
        "status",
        "body",
    }
    assert "GreaterThanOrEqual(status,200)" in plan
    assert "body" not in get_scanned_columns(
        get_executed_plan(audits.host_fetch_report(spark, tangled_dir)), "image_replies"
    )
    plan = get_executed_plan(tags.product_tags(spark, tangled_dir))
    assert get_scanned_columns(plan, "enriched_images") == {
        "save_id",
        "id",
        "image_url",
        "product_id",
        "image_labels",
    }


def test_partial_window_group_limit_reduces_placeholder_image_rows_before_shuffle(
    spark, tangled_dir
):
    assert re.search(
        r"WindowGroupLimit \[image_url.*Partial",
        get_executed_plan(tags.product_tags(spark, tangled_dir)),
    )


@pytest.mark.parametrize(
    "job", [feature_space.feature_statistics, feature_space.feature_drift]
)
def test_vectors_are_parsed_once(spark, tangled_dir, job):
    assert (
        get_executed_plan(job(spark, tangled_dir)).count(
            "from_json(ArrayType(DoubleType"
        )
        == 1
    )
