"""Enrich product-image catalogs and run reports on the results.

Arguments can be kept in a file, one per line, and passed as @FILE, which keeps passwords off the command line.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from shelflens import plans
from shelflens.operators.enrich import ENRICHMENT_COLUMNS
from shelflens.operators.labels import read_label_dimension
from shelflens.operators.measures import Palette
from shelflens.plans.catalog_runs import CatalogJob
from shelflens.plans.pictures import describe_folder
from shelflens.runtime import build_session
from shelflens.sources.database import SAVE_MODES, Database
from shelflens.sources.downloads import Downloader, FetchPolicy
from shelflens.sources.models import Model, OnnxSpec, model_file
from shelflens.sources.picture_bytes import EmptySource, ImageFolder


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    arguments.command(arguments)


def get_parquet_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the batch jobs that run on a directory of Parquet tables, keyed by name."""
    module_names = [
        module.name
        for module in pkgutil.iter_modules(plans.__path__)
        if module.name != "inputs"
    ]
    modules = [
        importlib.import_module(f"{plans.__name__}.{name}") for name in module_names
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _enrich(arguments: argparse.Namespace) -> None:
    spark = build_session()
    policy = FetchPolicy(
        arguments.user_agent,
        arguments.timeout,
        requests_per_second=arguments.requests_per_second,
    )
    jdbc_options = dict(option.split("=", 1) for option in arguments.jdbc_option)
    job = CatalogJob(
        catalog_db=Database(arguments.catalog_db, jdbc_options, arguments.connections),
        query_file=arguments.query_file,
        target_db=Database(
            arguments.target_db or arguments.catalog_db,
            jdbc_options,
            arguments.connections,
        ),
        target_table=arguments.target_table,
        mode=arguments.mode,
        split_column=arguments.split_column or None,
        split_bounds=arguments.split_bounds,
        remote=Downloader(policy),
        local=(
            ImageFolder(arguments.picture_root)
            if arguments.picture_root
            else EmptySource()
        ),
        parts=arguments.parts,
        palette=Palette(arguments.colors, arguments.pixel_step),
        model=_model(spark, arguments),
        class_map_file=arguments.class_map,
        synset_file=arguments.synsets,
        strict=arguments.strict,
    )
    job.run(spark)


def _describe(arguments: argparse.Namespace) -> None:
    spark = build_session()
    labels = read_label_dimension(spark, arguments.class_map, arguments.synsets)
    result_df = describe_folder(
        spark, arguments.picture_root, _model(spark, arguments), labels, k=arguments.k
    )
    _show_or_write(result_df, arguments.output)


def _run(arguments: argparse.Namespace) -> None:
    _show_or_write(
        get_parquet_jobs()[arguments.job](
            build_session(), arguments.data, **dict(arguments.set)
        ),
        arguments.output,
    )


def _job_argument(text: str) -> tuple[str, object]:
    """Parse ``NAME=VALUE``, decoding the value as JSON and falling back to a plain string."""
    name, value = text.split("=", 1)
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value


def _list_jobs(_: argparse.Namespace) -> None:
    summaries = {
        name: inspect.getdoc(job).splitlines()[0]
        for name, job in get_parquet_jobs().items()
    }
    print(
        "\n".join(f"{name:32}{summary}" for name, summary in sorted(summaries.items()))
    )


def _show_or_write(df: DataFrame, output_path: str | None) -> None:
    if output_path is None:
        df.show(truncate=40)
    else:
        df.write.parquet(output_path)


def _model(spark: SparkSession, arguments: argparse.Namespace) -> Model | None:
    if arguments.model is None:
        return None
    spec = OnnxSpec(
        features_output=arguments.features_output,
        scores_output=arguments.scores_output,
        scores_are_logits=arguments.logits,
        offset=tuple(arguments.pixel_offset),
        scale=tuple(arguments.pixel_scale),
        size=arguments.input_size,
    )
    return model_file(spark, arguments.model, spec)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shelflens", description=__doc__, fromfile_prefix_chars="@"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    output_help = (
        "new folder for the result as Parquet; without it the first rows are shown"
    )

    enrich_parser = subparsers.add_parser(
        "enrich", help="enrich a catalog from a database into a database table"
    )
    enrich_parser.set_defaults(command=_enrich)
    _add_database_arguments(enrich_parser)
    _add_image_arguments(enrich_parser)
    _add_model_arguments(enrich_parser, required=False)

    describe_parser = subparsers.add_parser(
        "describe", help="vectorize and label a folder of picture files"
    )
    describe_parser.set_defaults(command=_describe)
    describe_parser.add_argument(
        "picture_root", help="folder of pictures, at any depth"
    )
    describe_parser.add_argument(
        "-k", type=int, default=1, help="labels per file, best first"
    )
    describe_parser.add_argument("--output", help=output_help)
    _add_model_arguments(describe_parser, required=True)

    run_parser = subparsers.add_parser(
        "run", help="run one job on a folder of Parquet tables"
    )
    run_parser.set_defaults(command=_run)
    run_parser.add_argument(
        "job",
        choices=sorted(get_parquet_jobs()),
        metavar="JOB",
        help="see the jobs command",
    )
    run_parser.add_argument(
        "--data", required=True, help="folder with one NAME.parquet per table"
    )
    run_parser.add_argument(
        "--set",
        type=_job_argument,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="as in k=3",
    )
    run_parser.add_argument("--output", help=output_help)

    subparsers.add_parser("jobs", help="list the jobs that run accepts").set_defaults(
        command=_list_jobs
    )
    return parser


def _add_database_arguments(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument_group("databases").add_argument
    add("--catalog-db", required=True, help="connection string, with or without jdbc:")
    add(
        "--query-file",
        required=True,
        help="file with the SQL query; it must select image_url",
    )
    add(
        "--split-column",
        default="id",
        help="integer column to read in parallel by; empty for a single read",
    )
    add(
        "--split-bounds",
        type=int,
        nargs=2,
        metavar=("LOWEST", "HIGHEST"),
        help="saves two queries to find the ranges",
    )
    add(
        "--target-db",
        help="connection string of the target, if it is not the catalog's database",
    )
    add("--target-table", required=True)
    add("--mode", choices=SAVE_MODES, default="append")
    add(
        "--connections",
        type=int,
        default=Database.max_connections,
        help="parallel connections to each database",
    )
    add(
        "--jdbc-option",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="may be given several times",
    )


def _add_image_arguments(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument_group("pictures").add_argument
    add(
        "--parts",
        nargs="+",
        choices=list(ENRICHMENT_COLUMNS),
        default=list(ENRICHMENT_COLUMNS),
        help="what to add; all three by default",
    )
    add(
        "--strict",
        action="store_true",
        help="fail, writing nothing, if a listing has no picture",
    )
    add(
        "--picture-root",
        help="folder of the pictures whose location is a path; without it no file is read",
    )
    add("--user-agent", default=FetchPolicy.user_agent)
    add(
        "--timeout",
        type=float,
        default=FetchPolicy.timeout_seconds,
        help="seconds to wait for a host",
    )
    add(
        "--requests-per-second",
        type=float,
        help="limit for each host, over the whole cluster",
    )
    add("--colors", type=int, default=Palette.color_count, help="colors per palette")
    add(
        "--pixel-step",
        type=int,
        default=Palette.pixel_step,
        help="take every n-th pixel for the palette",
    )


def _add_model_arguments(parser: argparse.ArgumentParser, required: bool) -> None:
    add = parser.add_argument_group("model and labels").add_argument
    add("--model", required=required, help="an ONNX or .npz file on shared storage")
    add(
        "--class-map",
        required=required,
        help="file that pairs class ids with synset uids",
    )
    add("--synsets", required=required, help="file of uid<TAB>label lines")
    add(
        "--features-output",
        default=OnnxSpec.features_output,
        help="ONNX output that holds the features",
    )
    add(
        "--scores-output",
        default=OnnxSpec.scores_output,
        help="ONNX output that holds the class scores",
    )
    add("--logits", action="store_true", help="the ONNX scores still need a softmax")
    add(
        "--pixel-offset",
        type=float,
        nargs="+",
        default=[OnnxSpec.offset],
        help="one value, or one per channel",
    )
    add(
        "--pixel-scale",
        type=float,
        nargs="+",
        default=[OnnxSpec.scale],
        help="one value, or one per channel",
    )
    add(
        "--input-size",
        type=int,
        default=OnnxSpec.size,
        help="picture side if the ONNX network leaves it open",
    )
