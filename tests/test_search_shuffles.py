"""Tests that the nearest-neighbor self-join shuffles as little data as possible."""

import pytest

from shelflens.functions.metrics import PaletteDistance
from shelflens.operators.cells import ColorBoxPartitioner
from shelflens.operators.neighbors import Nearest
from shelflens.operators.pruning import find_self_neighbors
from shelflens.runtime import materialize
from tests.support.compare import assert_same_rows, collect_rows
from tests.test_large_groups import make_similar_images_df
from tests.test_query_plans import get_executed_plan

NEAREST = Nearest(3, "id", "id", ["group"], "kind", PaletteDistance(block_rows=50))


def make_palette_df(spark, groups: list[str | None]):
    kinds = [("a", "b", None)[i % 3] for i in range(len(groups))]
    return make_similar_images_df(spark, len(groups), group=groups, kind=kinds).drop(
        "unit"
    )


@pytest.mark.parametrize("crowd", [0, 200], ids=["alone", "beside a large group"])
def test_small_groups_with_nulls_and_duplicates_are_shuffled_once(spark, crowd):
    df = make_palette_df(spark, ["single"] + ["small", None] * 20 + ["large"] * crowd)
    df = materialize(df.union(df.filter("id % 10 = 1")))
    matches_df = find_self_neighbors(df, NEAREST, ColorBoxPartitioner(min_cell_rows=4))
    _, upstream_plan = get_executed_plan(matches_df).split("FlatMapGroupsInArrow")
    assert upstream_plan.partition("Scan ExistingRDD")[0].count("Exchange") == 1
    assert_same_rows(
        collect_rows(matches_df), collect_rows(NEAREST.search_few_candidates(df, df))
    )


def get_shuffled_columns(node) -> list[dict[str, str]]:
    """Return the column names and types of each shuffle in a plan."""
    children = node.children()
    child_schemas = [
        schema
        for i in range(children.size())
        for schema in get_shuffled_columns(children.apply(i))
    ]
    if node.nodeName() != "Exchange":
        return child_schemas
    return [
        {
            field.name(): field.dataType().simpleString()
            for field in node.schema().fields()
        },
        *child_schemas,
    ]


def test_shuffles_use_flattened_palettes_and_omit_query_columns_from_matches(spark):
    df = make_palette_df(spark, ["small"] * 20 + [None] * 200)
    matches_df = find_self_neighbors(df, NEAREST, ColorBoxPartitioner(min_cell_rows=4))
    shuffle_schemas = get_shuffled_columns(
        matches_df._jdf.queryExecution().executedPlan().executedPlan()
    )
    assert {schema["palette"] for schema in shuffle_schemas if "palette" in schema} == {
        "array<smallint>"
    }
    match_schemas = [schema for schema in shuffle_schemas if "match_id" in schema]
    assert match_schemas and all(
        schema["_question"] == "binary" and "group" not in schema
        for schema in match_schemas
    )
    assert_same_rows(
        collect_rows(matches_df),
        collect_rows(NEAREST.search_few_candidates(df, df)),
        tolerance=0,
    )


def test_flattened_palette_cell_encodes_boxes_and_counts_colors_not_channels(spark):
    df = spark.sql(
        "SELECT 'shop' AS group, array(array(0, 85, 86), array(255, 171, 170)) AS palette"
    )
    flattened_df = df.selectExpr("group", f"{NEAREST.metric.narrowed()} AS palette")
    _, summaries_df = ColorBoxPartitioner(min_cell_rows=1).divide(flattened_df, NEAREST)
    assert collect_rows(summaries_df) == [
        {"group": "shop", "cell": 2**1 + 2**25, "n_rows": 1, "most_colors": 2}
    ]


def test_empty_input_returns_no_neighbors(spark):
    assert find_self_neighbors(
        make_palette_df(spark, ["small"]).filter("id < 0"),
        NEAREST,
        ColorBoxPartitioner(),
    ).isEmpty()
