"""Command-line interface for running reports, deliveries, purges, streams, retries and queries."""

import argparse
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickertrail.dataset import Dataset
from tickertrail.jobs.daily_report import RULES, editions_folder, run_daily_report
from tickertrail.jobs.delivery import files_folder, run_delivery
from tickertrail.jobs.purge import AccountStores
from tickertrail.plans.posts import parse_posts
from tickertrail.queries import get_all_queries
from tickertrail.session import create_session_builder
from tickertrail.sources.database import JDBC_URL_CONF_KEY, Database
from tickertrail.sources.inputs import FILES_PER_BATCH, read_input
from tickertrail.sources.report import get_current_report_dir
from tickertrail.sources.responses import decode_responses, explode_candles
from tickertrail.streaming import drain, posts, prices

# Maps each streaming job name to its function and input names, in argument order.
_STREAMING_JOBS = {
    "posts": (posts.ingest_posts, ["posts"]),
    "first-mentions": (posts.track_first_mentions, ["posts"]),
    "mention-counts": (posts.count_mentions, ["posts"]),
    "campaigns": (posts.track_campaigns, ["posts"]),
    "returns": (prices.track_returns, ["candles", "picks"]),
    "quotes": (prices.track_quotes, ["quote_responses"]),
    "hourly-bars": (prices.track_hourly_bars, ["candles"]),
    "next-candle": (prices.match_next_candle, ["posts", "candles"]),
    "queue": (drain.drain_queue, ["ticker_queue", "fetched_candles"]),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected subcommand."""
    arguments = _build_parser().parse_args(argv)
    arguments.run(arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tickertrail", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    commands.add_parser("list", help="describe the queries").set_defaults(
        run=_list_queries
    )

    report = commands.add_parser(
        "report", help="refresh the tables and publish the report"
    )
    _add_run_options(report)
    report.add_argument("--table", help="catalog table to replace with the results")
    report.set_defaults(run=_run_report)

    deliver = commands.add_parser(
        "deliver", help="refresh the tables and hand over the results"
    )
    _add_run_options(deliver)
    deliver.add_argument(
        "--database", metavar="URL", help=f"by default {JDBC_URL_CONF_KEY}, if set"
    )
    deliver.add_argument(
        "--table", default="results", help="database table to drop and reload"
    )
    deliver.set_defaults(run=_run_delivery)

    purge = commands.add_parser(
        "purge", help="erase untracked accounts from the stores"
    )
    purge.add_argument("--data", required=True, help="folder with the landed inputs")
    purge.add_argument(
        "--output", required=True, help="folder of the stores; filled if it is new"
    )
    purge.set_defaults(run=_run_purge)

    query = commands.add_parser("query", help="run one query")
    query.add_argument("name", choices=get_all_queries(), metavar="NAME")
    query.add_argument("--data", required=True, help="folder with the landed inputs")
    query.add_argument(
        "--output", help="new folder for the result; by default a preview is shown"
    )
    query.set_defaults(run=_run_query)

    stream = commands.add_parser("stream", help="start or resume a streaming job")
    stream.add_argument("name", choices=_STREAMING_JOBS)
    stream.add_argument("--data", required=True, help="folder with the landed inputs")
    stream.add_argument(
        "--output", required=True, help="folder for this job's tables and progress"
    )
    stream.add_argument(
        "--every", help='keep running at this interval, such as "1 minute"'
    )
    stream.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)
    stream.set_defaults(run=_run_stream)

    retry = commands.add_parser(
        "retry", help="price skipped queue rows whose prices have landed"
    )
    retry.add_argument("--data", required=True, help="folder with the landed inputs")
    retry.add_argument(
        "--output", required=True, help="folder of a stopped queue stream"
    )
    retry.set_defaults(run=_run_retry)
    return parser


def _add_run_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--pages", required=True, help="landed timeline pages")
    parser.add_argument(
        "--responses", required=True, help="landed price-history responses"
    )
    parser.add_argument(
        "--output", required=True, help="folder for everything that is written"
    )
    account_group = parser.add_mutually_exclusive_group()
    account_group.add_argument(
        "--account", metavar="NAME", help="the one account to report on"
    )
    account_group.add_argument(
        "--accounts", help="list of the accounts to report on; by default all"
    )
    parser.add_argument(
        "--rules", choices=RULES, default="current", help="how picks are dated"
    )


def _resolve_accounts(
    spark: SparkSession, arguments: argparse.Namespace
) -> DataFrame | str | None:
    if arguments.accounts:
        return read_input(spark, "tracked_accounts", arguments.accounts)
    return arguments.account


def _list_queries(_: argparse.Namespace) -> None:
    for name, query in sorted(get_all_queries().items()):
        print(f"{name}: {query.__doc__}")


def _run_report(arguments: argparse.Namespace) -> None:
    spark = create_session_builder().getOrCreate()
    accounts = _resolve_accounts(spark, arguments)
    paths = arguments.pages, arguments.responses, arguments.output
    run_daily_report(spark, *paths, accounts, arguments.rules, arguments.table)
    print(
        f"Published {get_current_report_dir(spark, editions_folder(arguments.output))}"
    )


def _run_delivery(arguments: argparse.Namespace) -> None:
    spark = create_session_builder().getOrCreate()
    jdbc_url = arguments.database or spark.conf.get(JDBC_URL_CONF_KEY, None)
    database = Database(spark, jdbc_url) if jdbc_url else None
    accounts = _resolve_accounts(spark, arguments)
    paths = arguments.pages, arguments.responses, arguments.output
    delivery = run_delivery(
        spark, *paths, database, arguments.table, accounts, arguments.rules
    )
    print(
        f"Delivered {delivery.files.count()} results to {files_folder(arguments.output)}"
    )
    if database:
        print(
            f"Loaded the table {arguments.table}; {delivery.set_aside.count()} were set aside"
        )


def _run_purge(arguments: argparse.Namespace) -> None:
    dataset = Dataset(create_session_builder().getOrCreate(), arguments.data)
    stores = AccountStores(dataset.spark, arguments.output)
    if not stores.is_loaded():
        stores.load(dataset.read("posts"), dataset.candles)
    outcomes_df, folders_to_delete = stores.purge(
        dataset.read("tracked_accounts"), dataset.candles
    )
    outcomes_df.groupBy("action").count().orderBy("action").show()
    if folders_to_delete:
        sys.exit(
            "\n".join(
                ["To finish, delete these folders of earlier runs:", *folders_to_delete]
            )
        )


def _run_query(arguments: argparse.Namespace) -> None:
    result_df = get_all_queries()[arguments.name](
        create_session_builder().getOrCreate(), arguments.data
    )
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show(truncate=False)


def _run_stream(arguments: argparse.Namespace) -> None:
    dataset = Dataset(create_session_builder().getOrCreate(), arguments.data)

    def open_input(name: str) -> DataFrame:
        if name == "picks":
            return dataset.picks
        if name == "fetched_candles":
            return explode_candles(decode_responses(open_input("quote_responses")))
        stream_df = dataset.stream(name, arguments.files_per_batch)
        return parse_posts(stream_df) if name == "posts" else stream_df

    job, input_names = _STREAMING_JOBS[arguments.name]
    job(*map(open_input, input_names), arguments.output, arguments.every)


def _run_retry(arguments: argparse.Namespace) -> None:
    dataset = Dataset(create_session_builder().getOrCreate(), arguments.data)
    candles_df = explode_candles(decode_responses(dataset.stream("quote_responses")))
    print(
        f"Priced {drain.retry_skipped(candles_df, arguments.output).count()} skipped rows"
    )
    unpriced_df = drain.DrainTables(dataset.spark, arguments.output).unpriced()
    unpriced_df.groupBy("reason").count().orderBy("reason").show(truncate=False)
