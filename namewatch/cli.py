"""Command-line interface for running the main job on input files and built-in queries on a directory of tables."""

import argparse
import logging
import warnings
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession

from namewatch.functions import wording
from namewatch.jobs.feed_run import FeedRun, RunStopped
from namewatch.operators.ranking import DEFAULT_TOP_K, validate_top_k
from namewatch.operators.subscriptions import get_valid_subscriptions
from namewatch.plans.lineage import temporary_results, new_work_dir
from namewatch.queries.catalog import Query, all_queries, get_query_options
from namewatch.session import build_session
from namewatch.sources.download import WEB_SCHEMES, download_feeds
from namewatch.sources.files import read_dictionary_folders, read_subscription_files
from namewatch.sources.tables import SCHEMAS


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    return options.command(options)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="namewatch", description="Entity analytics over feeds of posts."
    )
    subparsers = parser.add_subparsers(required=True)

    run_parser = subparsers.add_parser(
        "run", help="rank the entities in the subscribed feeds and print a report"
    )
    run_parser.add_argument(
        "--subscription-file",
        nargs="+",
        default=["subscriptions.json"],
        help="JSON files, or folders of them (default: subscriptions.json)",
    )
    run_parser.add_argument(
        "--entities-dir",
        default="dictionary",
        help="folder of dictionary files (default: %(default)s)",
    )
    run_parser.add_argument(
        "--top-k",
        type=_parse_top_k,
        default=DEFAULT_TOP_K,
        help="entities to list (default: %(default)s)",
    )
    run_parser.add_argument(
        "--whole-ranking",
        action="store_true",
        help="list every entity instead of the top ones",
    )
    run_parser.add_argument(
        "--fetches",
        help="Parquet log of landed feeds; without it, the feeds are downloaded",
    )
    run_parser.add_argument(
        "--schemes",
        nargs="+",
        default=WEB_SCHEMES,
        help="url schemes that may be downloaded",
    )
    run_parser.add_argument(
        "--output", help="folder for the full ranking, the diagnostics and the report"
    )
    run_parser.set_defaults(command=_run_command)

    query_parser = subparsers.add_parser(
        "query", help="run a ready-made query or job on a folder of tables"
    )
    query_subparsers = query_parser.add_subparsers(
        required=True, metavar="name", help="see the command 'list'"
    )
    for name, query in all_queries().items():
        _add_query_options(
            query_subparsers.add_parser(name, description=query.__doc__), query
        )

    subparsers.add_parser("list", help="describe the ready-made queries").set_defaults(
        command=_list_command
    )
    return parser


def _add_query_options(parser: argparse.ArgumentParser, query: Query) -> None:
    parser.add_argument("--data-dir", required=True, help="folder of input tables")
    parser.add_argument(
        "--output",
        help="new Parquet folder for the result; without it, some rows are shown",
    )
    for name, default in get_query_options(query).items():
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            type=int if isinstance(default, int) else str,
            nargs="*" if isinstance(default, tuple) else None,
            default=default,
            help=(
                "default: a fresh folder" if default is None else "default: %(default)s"
            ),
        )
    parser.set_defaults(command=_query_command, query=query)


def _parse_top_k(text: str) -> int:
    try:
        validate_top_k(int(text))
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error
    return int(text)


def _run_command(options: argparse.Namespace) -> int:
    spark = build_session()
    files = read_subscription_files(spark, *options.subscription_file)
    dictionary_files = read_dictionary_folders(spark, [options.entities_dir])
    output_dir = options.output or new_work_dir(spark, "run")
    with temporary_results(spark), warnings.catch_warnings(
        action="ignore", category=RunStopped
    ):
        run = FeedRun(
            files,
            _load_fetches(spark, files, options),
            dictionary_files,
            options.entities_dir,
            output_dir,
        )

        def write_outputs() -> tuple[DataFrame, DataFrame, DataFrame]:
            saved_ranking = run.write_ranking()
            return (
                saved_ranking,
                run.write_report(saved_ranking, options.top_k),
                run.write_type_report(saved_ranking),
            )

        ranking, report, type_counts = run.publish(
            write_outputs, log_all=not options.output
        )

    statistics = run.statistic_lines()
    if statistics:
        print(wording.STATISTICS_HEADING, *statistics, "", sep="\n")
    if run.error:
        return 1
    print(wording.TYPES_HEADING, *_format_type_counts(type_counts), "", sep="\n")
    print(wording.TOP_ENTITIES_HEADING)
    entity_lines = (
        ranking.orderBy("rank")
        if options.whole_ranking
        else report.offset(len(statistics))
    )
    for row in entity_lines.toLocalIterator():
        print(row.line)
    return 0


def _load_fetches(
    spark: SparkSession, subscription_files: DataFrame, options: argparse.Namespace
) -> DataFrame:
    if options.fetches:
        return spark.read.schema(SCHEMAS["feed_fetches"]).parquet(options.fetches)
    return download_feeds(
        get_valid_subscriptions(subscription_files), schemes=options.schemes
    )


def _format_type_counts(type_counts: DataFrame) -> Iterator[str]:
    total_row, *type_rows = sorted(type_counts.collect())
    yield wording.TYPES_TOTAL % total_row.n
    yield wording.TYPES_SUBHEADING
    yield from (wording.TYPE_COUNT % (row.entity_type, row.n) for row in type_rows)


def _query_command(options: argparse.Namespace) -> int:
    logging.getLogger("namewatch").setLevel(logging.INFO)
    spark = build_session()
    query_kwargs = {
        name: getattr(options, name) for name in get_query_options(options.query)
    }
    with temporary_results(spark), warnings.catch_warnings(
        action="error", category=RunStopped
    ):
        try:
            result = options.query(spark, options.data_dir, **query_kwargs)
        except RunStopped:
            return 1
        if options.output:
            result.write.parquet(options.output)
        else:
            result.show(truncate=False)
    return 0


def _list_command(_: argparse.Namespace) -> int:
    for name, query in all_queries().items():
        print(f"{name}: {query.__doc__}")
    return 0
