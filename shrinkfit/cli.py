"""Command-line interface: `python -m shrinkfit <command>`."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from shrinkfit.plans import analysis, selection, training
from shrinkfit.queries import (
    diagnostics,
    experiments,
    exploration,
    inputs,
    maintenance,
    models,
    penalties,
    recommendations,
    splits,
    steps,
    streams,
)
from shrinkfit.session import build_session
from shrinkfit.settings import FACTORS, NARROW_GRIDS, WIDE_GRIDS
from shrinkfit.sources.outputs import OutputFolder
from shrinkfit.sources.tables import read_table

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    exploration,
    splits,
    models,
    penalties,
    diagnostics,
    experiments,
    recommendations,
    maintenance,
    streams,
    steps,
)
_GRIDS = {"narrow": NARROW_GRIDS, "wide": WIDE_GRIDS}


def available_queries() -> dict[str, Query]:
    """Return the public functions in `shrinkfit.queries` with the signature `(spark, folder)`, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "folder"]
    }


def query_sql(query: Query) -> str | None:
    """Return the reference DuckDB SQL for a query, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "list":
        for name, query in available_queries().items():
            print(f"{name:30} {inspect.getdoc(query)}")
        return
    arguments.run(build_session(arguments.master), arguments).show(
        arguments.show, truncate=False
    )


def _analyse(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    grids = _GRIDS[arguments.grids]
    if arguments.archives:
        return analysis.analyse_archives(
            spark, arguments.archives, arguments.output, grids
        )
    return analysis.analyse_tables(
        *inputs.read_ratings_and_movies(spark, arguments.tables),
        arguments.output,
        grids,
    )


def _select(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    return selection.select_method(
        *inputs.read_ratings_and_movies(spark, arguments.tables), arguments.output
    )


def _train(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    factors = [
        factor.with_penalty(penalty)
        for factor, penalty in zip(FACTORS, arguments.penalties)
    ]
    ratings, movies = inputs.read_ratings_and_movies(spark, arguments.tables)
    return training.train_model(ratings, movies, arguments.output, factors).describe()


def _predict(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    requests, movies = (
        read_table(spark, arguments.tables, name)
        for name in ("score_requests", "movies")
    )
    if arguments.winner:
        return selection.predict_with_winner(
            requests, movies, arguments.winner, arguments.output
        )
    return training.predict_requests(
        requests, movies, arguments.model, arguments.output
    )


def _query(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    result = available_queries()[arguments.name](spark, arguments.tables)
    return (
        OutputFolder(spark, arguments.output).publish(arguments.name, result)
        if arguments.output
        else result
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shrinkfit",
        description="Fit, tune and use additive rating models on Spark.",
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="N",
        help="how many result rows to print",
    )
    commands = parser.add_subparsers(dest="command", required=True)
    tables_help = (
        "the folder that holds ratings.parquet, movies.parquet and the other tables"
    )

    commands.add_parser("list", help="describe all queries")

    analyse_parser = commands.add_parser(
        "analyse", help="split, tune, refit and validate; resumes after a stop"
    )
    source_group = analyse_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--tables", help=tables_help)
    source_group.add_argument(
        "--archives", help="a folder of zip files that hold ratings.dat and movies.dat"
    )
    analyse_parser.add_argument(
        "--output",
        required=True,
        help="the folder for the splits, curves, model and results",
    )
    analyse_parser.add_argument(
        "--grids",
        choices=_GRIDS,
        default="narrow",
        help="which candidate penalties to try",
    )
    analyse_parser.set_defaults(run=_analyse)

    select_parser = commands.add_parser(
        "select",
        help="compare methods, then refit and save the best; resumes after a stop",
    )
    select_parser.add_argument("--tables", required=True, help=tables_help)
    select_parser.add_argument(
        "--output",
        required=True,
        help="the folder for the splits, the comparison and the winner",
    )
    select_parser.set_defaults(run=_select)

    train_parser = commands.add_parser(
        "train", help="fit the model to all valid ratings and save it"
    )
    train_parser.add_argument("--tables", required=True, help=tables_help)
    train_parser.add_argument(
        "--output", required=True, help="the folder for the model"
    )
    train_parser.add_argument(
        "--penalties",
        type=float,
        nargs=len(FACTORS),
        default=[factor.penalty for factor in FACTORS],
        metavar=tuple(factor.name.upper() for factor in FACTORS),
    )
    train_parser.set_defaults(run=_train)

    predict_parser = commands.add_parser(
        "predict", help="score score_requests.parquet with a saved model"
    )
    predict_parser.add_argument("--tables", required=True, help=tables_help)
    model_group = predict_parser.add_mutually_exclusive_group(required=True)
    model_group.add_argument(
        "--model", help="the output folder of 'train' or 'analyse'"
    )
    model_group.add_argument("--winner", help="the output folder of 'select'")
    predict_parser.add_argument(
        "--output", required=True, help="the folder for the predictions"
    )
    predict_parser.set_defaults(run=_predict)

    query_parser = commands.add_parser("query", help="run any query that 'list' shows")
    query_parser.add_argument("name", choices=available_queries(), metavar="NAME")
    query_parser.add_argument("--tables", required=True, help=tables_help)
    query_parser.add_argument(
        "--output", help="a folder in which to publish the result"
    )
    query_parser.set_defaults(run=_query)
    return parser
