"""Command-line interface with one subcommand per batch or streaming job."""

import json
import logging
import os
import sys
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from inspect import getdoc

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from topicloom.errors import TopicloomError
from topicloom.operators.scaling import create_local_dataframe
from topicloom.options import add_options
from topicloom.plans import (
    clustering,
    documents,
    embedding,
    imports,
    ingest,
    refresh,
    topics,
    updates,
)
from topicloom.plans.outcome import Outcome
from topicloom.queries.catalogue import all_queries
from topicloom.queries.inputs import Archive
from topicloom.session import build_session
from topicloom.settings import MODEL_VERSION, K
from topicloom.sources.database import DatabaseTables
from topicloom.sources.store import Store
from topicloom.sources.tables import InputSource, ParquetSource
from topicloom.streaming import crawls, posts, questions, serving
from topicloom.streaming import topics as topic_streams

# Read database credentials from the environment to keep them out of process listings.
LOGIN_VARIABLES = {"user": "TOPICLOOM_DB_USER", "password": "TOPICLOOM_DB_PASSWORD"}


def ask(
    store: Store, text: str, model_version: str = MODEL_VERSION, k: int = K
) -> None:
    """Show the nearest topic for a question, with its keywords and latest posts."""
    question_df = create_local_dataframe(store.spark, query_id=[1], text=[text])
    answer_df = topics.answer_questions(store, question_df, model_version, k).rows
    answer_df.drop("query_id").orderBy("rank").show(truncate=False)


def import_posts(store: Store, export: str, file_format: str = "parquet") -> Outcome:
    """Import posts from another installation's file export, applying ``--column`` renames."""
    return imports.import_posts_export(
        store, export, store.inputs.column_names, file_format
    )


def list_superseded(store: Store, keep_releases: int = 10) -> None:
    """Print directories not referenced by the latest releases, for a retention tool to delete."""
    for directory in store.superseded(keep_releases):
        print(directory)


# Each handler receives the store; its remaining parameters are exposed as CLI options.
COMMANDS: dict[str, Callable] = {
    "init": imports.start_empty,
    "import-tables": imports.import_stored_tables,
    "import-posts": import_posts,
    "import-vectors": imports.import_vectors,
    "import-models": imports.import_models,
    "ingest-listings": ingest.ingest_listings,
    "ingest-runs": ingest.ingest_runs,
    "upsert-posts": ingest.upsert_posts,
    "backfill": ingest.backfill_clean_text,
    "embed": embedding.embed_posts,
    "embed-again": embedding.upsert_embeddings,
    "embed-word-vectors": embedding.embed_with_word_vectors,
    "cluster": clustering.cluster_embeddings,
    "cluster-tfidf": clustering.cluster_tfidf,
    "recluster": clustering.recluster,
    "assign": clustering.assign_new_posts,
    "record-run": clustering.record_run,
    "publish-run": clustering.publish_run,
    "centroids": topics.publish_centroids,
    "keywords": topics.extract_keywords,
    "map": topics.map_topics,
    "classify": topics.train_classifier,
    "mixtures": topics.learn_topic_mixtures,
    "documents": documents.fit_and_answer_documents,
    "refresh": refresh.refresh_topics,
    "refresh-from-crawls": refresh.refresh_from_crawls,
    "update": updates.update_changed_posts,
    "answer": topics.answer_questions,
    "ask": ask,
    "stream-refresh": posts.refresh,
    "stream-upsert-posts": posts.upsert_posts,
    "stream-answers": questions.answer_questions,
    "stream-topic-demand": questions.topic_demand,
    "stream-assign-topics": topic_streams.assign_topics,
    "stream-centroids": topic_streams.centroids,
    "stream-online-clusters": topic_streams.online_clusters,
    "stream-crawl-health": crawls.crawl_health,
    "serve": serving.serve,
    "superseded": list_superseded,
}


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = ArgumentParser(
        prog="topicloom", description="Topic discovery for forum archives."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(name: str, description: str, target: Callable) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=_first_line(description),
            description=description,
            formatter_class=RawDescriptionHelpFormatter,
        )
        _add_location_arguments(subparser, store_required=name in COMMANDS)
        subparser.set_defaults(arguments=add_options(subparser, target))
        return subparser

    for name, handler in COMMANDS.items():
        add_command(name, getdoc(handler), handler)
    queries = all_queries()
    query_help = "".join(
        f"\n  {name}: {_first_line(getdoc(queries[name]))}" for name in queries
    )
    query_parser = add_command(
        "query", f"Run a ready-made query, changing no table.\n{query_help}", Archive
    )
    query_parser.add_argument("name", choices=queries, metavar="NAME")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code. Job reports go to stdout as one line of JSON."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("topicloom").setLevel(logging.INFO)
    try:
        result_df = _run(options)
    except TopicloomError as error:
        print(f"topicloom: {error}", file=sys.stderr)
        return 1
    if result_df is not None and options.result:
        result_df.write.parquet(options.result)
    elif options.command in ("query", "answer"):
        result_df.show()
    return 0


def _first_line(text: str) -> str:
    return text.partition("\n")[0]


def _add_location_arguments(parser: ArgumentParser, store_required: bool) -> None:
    locations = parser.add_argument_group("locations")
    inputs = locations.add_mutually_exclusive_group()
    inputs.add_argument("--input", help="folder with the input tables as NAME.parquet")
    inputs.add_argument(
        "--database", metavar="URL", help="JDBC URL of the input tables"
    )
    pair_kwargs = {"nargs": 2, "action": "append", "default": []}
    locations.add_argument(
        "--table",
        metavar=("NAME", "PLACE"),
        help="a table's own path or database name",
        **pair_kwargs,
    )
    locations.add_argument(
        "--column",
        metavar=("THEIRS", "OURS"),
        help="an input column to rename",
        **pair_kwargs,
    )
    locations.add_argument(
        "--store", required=store_required, help="folder that jobs publish into"
    )
    locations.add_argument("--result", help="new folder to write the resulting rows to")


def open_inputs(spark: SparkSession, options: Namespace) -> InputSource:
    """Return the Parquet or JDBC input source specified by the CLI options."""
    table_locations = dict(options.table)
    column_mapping = dict(options.column)
    if options.database is None:
        return ParquetSource(
            spark,
            options.input,
            table_locations,
            strict=True,
            column_names=column_mapping,
        )
    credentials = {
        key: os.environ[name]
        for key, name in LOGIN_VARIABLES.items()
        if name in os.environ
    }
    return DatabaseTables(
        spark, options.database, credentials, table_locations, column_mapping
    )


def _run(options: Namespace) -> DataFrame | None:
    spark = build_session(f"topicloom {options.command}")
    inputs = open_inputs(spark, options)
    if options.command == "query":
        tables = Store(inputs, options.store).latest() if options.store else inputs
        return all_queries()[options.name](
            spark, Archive(tables, **options.arguments(options))
        )
    store = Store(inputs, options.store)
    result = COMMANDS[options.command](store, **options.arguments(options))
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    if isinstance(result, Outcome):
        print(json.dumps(result.report))
        return result.rows
    return None
