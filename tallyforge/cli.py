"""The command line: list and run jobs, train or score the model of a recipe, and keep a vector index."""

from __future__ import annotations

import argparse
import inspect
import os
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import SparkSession

from tallyforge import catalog
from tallyforge.learning.recipe import Model, Recipe
from tallyforge.learning.training import train, train_from_csv
from tallyforge.operators.schema import MissingColumnsError, require_columns
from tallyforge.operators.vector_index import VectorIndex
from tallyforge.session import build_session, build_local_session
from tallyforge.sources.csv_files import CsvLayout
from tallyforge.sources.store import publish_tables


def _session(arguments: argparse.Namespace) -> SparkSession:
    if arguments.local:
        return build_local_session(os.cpu_count())
    return build_session(f"tallyforge {arguments.command} {arguments.name}")


def _build_csv_layout(recipe: Recipe, arguments: argparse.Namespace) -> CsvLayout:
    renames = {**recipe.csv.renames, **dict(arguments.rename)}
    column_names = arguments.columns or recipe.csv.names
    return replace(
        recipe.csv, renames=renames, names=column_names, multi_line=arguments.multi_line
    )


def _list_command(arguments: argparse.Namespace) -> None:
    for name, job in sorted(catalog.get_jobs().items()):
        print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")
    print("\nRecipes:", ", ".join(sorted(catalog.get_recipes())))


def _run_command(arguments: argparse.Namespace) -> None:
    spark = _session(arguments)
    job = catalog.get_jobs()[arguments.name]
    job_kwargs = (
        {"output_dir": arguments.output_dir}
        if "output_dir" in inspect.signature(job).parameters
        else {}
    )
    result_df = job(spark, arguments.data_dir, **job_kwargs)
    print(
        f"{publish_tables(spark, f'{arguments.output_dir}/results', {arguments.name: result_df})}/{arguments.name}"
    )


def _train_command(arguments: argparse.Namespace) -> None:
    spark = _session(arguments)
    recipe = catalog.get_recipes()[arguments.name]
    if arguments.csv:
        result = train_from_csv(
            recipe,
            spark,
            arguments.csv,
            arguments.model_dir,
            _build_csv_layout(recipe, arguments),
        )
    else:
        result = train(
            recipe, recipe.source(spark, arguments.data_dir), arguments.model_dir
        )
    result.reports["leaderboard"].show(truncate=False)
    print(f"Kept the {result.winner.candidate} model in {arguments.model_dir}")


def _score_command(arguments: argparse.Namespace) -> None:
    spark = _session(arguments)
    recipe = catalog.get_recipes()[arguments.name]
    model = Model.load(spark, recipe, arguments.model_dir)
    model.score_csv(
        spark,
        arguments.csv,
        arguments.destination,
        _build_csv_layout(recipe, arguments),
    )
    print(arguments.destination)


def _index_command(arguments: argparse.Namespace) -> None:
    spark = _session(arguments)
    vectors_df = spark.read.parquet(arguments.vectors)
    require_columns(vectors_df, ["id", "vector"])
    if arguments.name == "build":
        index = VectorIndex.build(vectors_df, arguments.index_dir)
        print(index.tune(vectors_df, arguments.count, arguments.recall, skip_self=True))
        return
    index = VectorIndex.load(spark, arguments.index_dir)
    if arguments.name == "add":
        index.add(vectors_df)
    elif arguments.name == "tune":
        print(index.tune(vectors_df, arguments.count, arguments.recall))
    else:
        index.search(vectors_df, arguments.count).hits.write.parquet(
            arguments.destination
        )
        print(arguments.destination)


def _add_index_commands(parser: argparse.ArgumentParser) -> None:
    parser.set_defaults(act=_index_command)
    actions = parser.add_subparsers(dest="name", required=True)
    build = actions.add_parser(
        "build",
        help="index the vectors, replacing an earlier index, and tune it on them",
    )
    add = actions.add_parser("add", help="add vectors with new ids")
    tune = actions.add_parser(
        "tune", help="choose how many cells to visit, from typical queries"
    )
    search = actions.add_parser(
        "search", help="find the stored vectors nearest to each query"
    )
    for action in (build, add, tune, search):
        action.add_argument(
            "--index-dir", required=True, help="where the index is kept"
        )
        action.add_argument(
            "--vectors",
            required=True,
            help="a Parquet table with the columns id and vector",
        )
    for action in (build, tune, search):
        action.add_argument(
            "--count", type=int, default=5, help="the number of hits for each query"
        )
    for action in (build, tune):
        action.add_argument(
            "--recall",
            type=float,
            default=0.95,
            help="the share of hits that must be the true ones",
        )
    search.add_argument(
        "--destination", required=True, help="a new folder for the hits"
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyforge", description=__doc__)
    parser.add_argument(
        "--local", action="store_true", help="use settings suited to a single machine"
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="show the jobs and recipes").set_defaults(
        act=_list_command
    )

    run_parser = commands.add_parser(
        "run", help="run a job and store its result as Parquet"
    )
    run_parser.add_argument("name", metavar="JOB", choices=catalog.get_jobs())
    run_parser.add_argument(
        "--data-dir", required=True, help="the folder of input tables"
    )
    run_parser.add_argument(
        "--output-dir",
        required=True,
        help="where the job keeps its result, models and tables",
    )
    run_parser.set_defaults(act=_run_command)

    train_parser = commands.add_parser(
        "train", help="train a recipe's model, replacing an earlier one"
    )
    source_group = train_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--data-dir", help="the folder of input tables")
    source_group.add_argument(
        "--csv", help="a CSV file or folder with the recipe's columns"
    )
    train_parser.set_defaults(act=_train_command)

    score_parser = commands.add_parser(
        "score", help="add a saved model's predictions to a CSV upload"
    )
    score_parser.add_argument(
        "--csv", required=True, help="a CSV file or folder with the recipe's inputs"
    )
    score_parser.add_argument(
        "--destination", required=True, help="a new folder for the scored CSV"
    )
    score_parser.set_defaults(act=_score_command)

    _add_index_commands(
        commands.add_parser(
            "index", help="build, extend or search a stored vector index"
        )
    )

    for command in (train_parser, score_parser):
        command.add_argument("name", metavar="RECIPE", choices=catalog.get_recipes())
        command.add_argument(
            "--model-dir",
            required=True,
            help="where the model and its reports are kept",
        )
        command.add_argument(
            "--columns",
            nargs="+",
            metavar="NAME",
            help="the columns of a CSV without a header",
        )
        command.add_argument(
            "--rename",
            nargs=2,
            action="append",
            default=[],
            metavar=("OLD", "NEW"),
            help="rename a CSV column",
        )
        command.add_argument(
            "--multi-line",
            action=argparse.BooleanOptionalAction,
            help="whether CSV fields span lines; saves a scan",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Exit with an error message instead of a stack trace if a model or column is missing."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    try:
        arguments.act(arguments)
    except (FileNotFoundError, MissingColumnsError) as error:
        parser.exit(1, f"{error}\n")
