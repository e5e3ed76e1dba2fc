from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from shelflens.llm.corpus import DOCUMENT_COLUMNS, SCHEMAS
from tests.llm.support import (
    EDGE_CASE_ROWS,
    prose,
    texts_by_id,
    with_conflicting_columns,
)


def write_corpus(data_dir, rows, labels: dict[int, int]) -> str:
    ids, texts, sources = zip(*rows)
    documents = dict(
        zip(
            DOCUMENT_COLUMNS,
            (ids, texts, ["en"] * len(ids), sources, [*map(len, texts)]),
        )
    )
    pq.write_table(pa.table(documents), data_dir / "documents.parquet")
    label_columns = {
        "doc_id": pa.array(labels.keys(), pa.int64()),
        "quality": pa.array(labels.values(), pa.int32()),
    }
    pq.write_table(pa.table(label_columns), data_dir / "labels.parquet")
    return str(data_dir)


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean = [
        (i, prose(i, 100), "hot" if i < 100 else f"source{i % 3}") for i in range(160)
    ]
    # Inject deliberately corrupted prose, exact duplicates and near duplicates.
    corrupted = [
        (200 + i, prose(200 + i, 100).upper().replace(" ", "!! "), "hot")
        for i in range(20)
    ]
    duplicates = [(-1 - doc_id, text, source) for doc_id, text, source in clean[:10]]
    near_duplicates = [
        (300 + doc_id, text + " More.", source) for doc_id, text, source in clean[5:15]
    ]
    labels = {doc_id: int(doc_id < 200) for doc_id, _, _ in (clean + corrupted)[::2]}
    data_dir = write_corpus(
        tmp_path, clean + corrupted + duplicates + near_duplicates, labels
    )

    chunks = corpus_pipeline.run(spark, data_dir, f"{data_dir}/stages").collect()
    *filtered, mixed = (
        pq.read_table(f"{data_dir}/stages/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    )
    for table, expected in zip(
        filtered,
        (clean + duplicates + near_duplicates, clean + near_duplicates, clean),
        strict=True,
    ):
        assert sorted(
            zip(*table.select(["doc_id", "text", "source"]).to_pydict().values())
        ) == sorted(expected)
    source_counts = Counter(mixed["source"].to_pylist())
    assert 20 < source_counts.pop("hot") < 60 and min(source_counts.values()) >= 19
    assert sorted(chunk.doc_id for chunk in chunks) == sorted(
        set(mixed["doc_id"].to_pylist())
    )


@pytest.mark.parametrize(
    "stage, dropped",
    list(zip(dict(corpus_pipeline.STAGES).values(), [(), (1, -(2**63)), (6,), (), ()])),
)
def test_stages_handle_edge_case_rows_and_empty_input(spark, tmp_path, stage, dropped):
    data_dir = write_corpus(tmp_path, [(0, "no labels at all", "web")], {})
    docs_df = with_conflicting_columns(
        spark.createDataFrame(
            [(*row, None, None, None) for row in EDGE_CASE_ROWS], SCHEMAS["documents"]
        )
    )
    result_df = stage(spark, docs_df, data_dir)
    if stage is corpus_pipeline.pack_sequences:
        result_df = result_df.filter("piece = 0")
    else:
        assert tuple(result_df.columns) == DOCUMENT_COLUMNS
    assert sorted(row.doc_id for row in result_df.collect()) == [
        doc_id for doc_id in texts_by_id(EDGE_CASE_ROWS) if doc_id not in dropped
    ]
    assert stage(spark, docs_df.limit(0), data_dir).collect() == []
