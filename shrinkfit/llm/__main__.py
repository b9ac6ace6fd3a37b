"""Command-line interface: `python -m shrinkfit.llm <command> --tables <folder> --output <folder>`."""

import argparse

from pyspark.sql import SparkSession

from shrinkfit.llm import queries
from shrinkfit.llm.context_trees import train_language_models
from shrinkfit.session import build_session
from shrinkfit.sources.outputs import OutputFolder
from shrinkfit.sources.tables import read_table

QUERIES = {
    query.__name__: query
    for query in (
        queries.substring_dedup,
        queries.jaccard_join,
        queries.suffix_dedup,
        queries.fingerprints,
        queries.toxicity,
        queries.source_mix,
        queries.language_id,
        queries.url_filter,
        queries.bpe_round_trip,
        queries.embedding_dedup,
        queries.spelling_variants,
        queries.decontamination,
        queries.hard_negatives,
    )
}


def train_languages(spark: SparkSession, tables: str, output: OutputFolder) -> None:
    """Train language ID models on the documents' language labels and save them for filtering other corpora."""
    train_language_models(read_table(spark, tables, "documents")).save(output)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="shrinkfit.llm", description="Run one corpus operator on a whole table."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    for job in (*QUERIES.values(), train_languages):
        job_parser = commands.add_parser(job.__name__, help=job.__doc__)
        job_parser.add_argument(
            "--tables",
            required=True,
            help="the folder of documents.parquet and the other tables",
        )
        job_parser.add_argument(
            "--output", required=True, help="the folder in which to publish the result"
        )
    arguments = parser.parse_args(argv)
    spark = build_session()
    output = OutputFolder(spark, arguments.output)
    if arguments.command in QUERIES:
        output.publish(
            arguments.command, QUERIES[arguments.command](spark, arguments.tables)
        )
    else:
        train_languages(spark, arguments.tables, output)


if __name__ == "__main__":
    main()
