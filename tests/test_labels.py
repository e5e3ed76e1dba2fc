"""Tests for label file parsing, including malformed lines typical of manual edits. All entries are synthetic."""

import pytest

from shelflens.operators.labels import (
    LabelError,
    build_label_dimension,
    read_label_dimension,
    find_unmatched_classes,
    with_tags,
)
from shelflens.sources.label_files import class_map_entries, read_lines, synset_entries

SYNSETS = 'n1\told\nn2\t mug, "cup" é\r\n\n\r\nno tab\n\tno uid\nn3\t\nn1\tnew\textra\nn4\ta\rb\r\r\nunused\tx'


def class_map(*entries: tuple) -> str:
    blocks = (
        f'entry {{\n  target_class: {class_id}\n  target_class_string: "{uid}"\n}}\n'
        for class_id, uid in entries
    )
    return "".join(blocks)


@pytest.fixture
def write(tmp_path):
    def write_file(name: str, text: str) -> str:
        (tmp_path / name).write_bytes(text.encode())
        return str(tmp_path / name)

    return write_file


def test_parses_synset_lines(spark, write):
    assert sorted(
        synset_entries(read_lines(spark, write("syn [1] %20.txt", SYNSETS))).collect()
    ) == [
        (1, "n1", "old"),
        (2, "n2", ' mug, "cup" é'),
        (7, "n3", ""),
        (8, "n1", "new"),
        (9, "n4", "a\rb\r"),
        (10, "unused", "x"),
    ]


def test_parses_class_map_lines(spark, write):
    lines = [
        'target_class_string: "before any class"',
        "\t target_class:7 \r",
        "# target_class: 8",
        "TARGET_CLASS: 9",
        '    target_class_string: "a" "b"\r',
        "target_class_string: unquoted",
        "target_class: 2147483648",
        'target_class_string: ""',
        "target_class: -3",
        'target_class_string: "half',
        "target_class: 4.0",
        'target_class_string: "c"',
        "target_class: 5",
    ]
    paths = write("one", "\n".join(lines)), write("two", 'target_class_string: "d"\n')
    assert sorted(class_map_entries(read_lines(spark, *paths)).collect()) == [
        ("one", 1, None, "before any class"),
        ("one", 5, 7, "a"),
        ("one", 6, 7, None),
        ("one", 8, None, ""),
        ("one", 10, -3, None),
        ("one", 12, None, "c"),
        ("two", 1, None, "d"),
    ]


def test_later_entries_override_earlier_entries(spark, write):
    class_map_path = write(
        "map", class_map((1, "gone"), (2, "n3"), (1, "n1"), (3, "n1"), ("x", "gone"))
    )
    dimension_df = read_label_dimension(
        spark, class_map_path, write("synsets", SYNSETS)
    )
    assert sorted(dimension_df.collect()) == [
        (1, "n1", "new"),
        (2, "n3", ""),
        (3, "n1", "new"),
    ]


def test_entries_are_independent_of_input_splits(spark, write, settings):
    long_entry = "target_class: 7\n" + 'target_class_string: "n1"\n' * 30
    path = write(
        "map",
        class_map(*((class_id, f"n{class_id}") for class_id in range(20)))
        + long_entry
        + SYNSETS,
    )
    expected = [
        sorted(parse(read_lines(spark, path)).collect())
        for parse in (class_map_entries, synset_entries)
    ]
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "100",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    assert spark.read.text(path).rdd.getNumPartitions() > 10
    lines_df = read_lines(spark, path)
    assert [
        sorted(df.collect())
        for df in (class_map_entries(lines_df, 3), synset_entries(lines_df))
    ] == expected


def test_rejects_file_that_spark_would_skip(spark, write):
    with pytest.raises(ValueError, match="_s.txt"):
        read_lines(spark, write("_s.txt", SYNSETS))


def test_class_without_label_raises(spark, write):
    classes_df = class_map_entries(
        read_lines(spark, write("map", class_map((1, "n1"), (2, "N2"))))
    )
    synsets_df = synset_entries(read_lines(spark, write("synsets", SYNSETS)))
    assert find_unmatched_classes(classes_df, synsets_df).collect() == [
        ("map", 2, "N2", 7)
    ]
    with pytest.raises(LabelError, match="uid N2 of class 2"):
        build_label_dimension(classes_df, synsets_df)


@pytest.mark.parametrize("text", ["", "# no entries\n"])
def test_empty_class_map_raises(spark, write, text):
    with pytest.raises(LabelError, match="no classes"):
        read_label_dimension(spark, write("map", text), write("synsets", SYNSETS))


def test_missing_file_raises(spark, write, tmp_path):
    existing_path = write("map", class_map((1, "n1")))
    missing_path = str(tmp_path / "absent")
    for paths in ((existing_path, missing_path), (missing_path, existing_path)):
        with pytest.raises(FileNotFoundError, match="absent"):
            read_label_dimension(spark, *paths)


@pytest.mark.parametrize("max_broadcast_rows", [1, 100])
def test_unknown_classes_get_empty_tag(spark, write, max_broadcast_rows):
    classes_df = class_map_entries(
        read_lines(spark, write("map", class_map((1, "n1"), (2, "n3"))))
    )
    dimension_df = build_label_dimension(
        classes_df, synset_entries(read_lines(spark, write("s", SYNSETS)))
    )
    input_df = spark.createDataFrame([(0,), (1,), (2,), (None,)], "class_id int")
    tagged_df = with_tags(input_df, dimension_df, max_broadcast_rows=max_broadcast_rows)
    assert dict(tagged_df.collect()) == {0: "", 1: "new", 2: "", None: None}
