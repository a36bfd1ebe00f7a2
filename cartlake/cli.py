"""Build the marketplace's tables from its live sources, or run a query over its archive."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from cartlake.catalog import queries
from cartlake.plans.archiving import update_archive
from cartlake.plans.corrections import replay_repairs, roll_back_delivery
from cartlake.plans.daily import TASKS, DailyJob
from cartlake.plans.erasure import erase_customers
from cartlake.plans.reporting import REPORTS, build_reports, stored_silver
from cartlake.plans.stream import FLOWS, StreamBranch
from cartlake.quality.loads import column_totals, file_totals
from cartlake.session import build_session
from cartlake.sources.archive import Archive
from cartlake.sources.base import FileSource, TopicSource
from cartlake.sources.inbox import InboxFolder
from cartlake.sources.landing import LandingFolder
from cartlake.sources.topic import KafkaTopic, TopicSettings

MAX_DISPLAY_ROWS = 40
_TOTALS_FUNCTIONS = {"file": file_totals, "column": column_totals}


def _build_file_source(spark: SparkSession, options: argparse.Namespace) -> FileSource:
    if options.from_archive:
        return Archive(spark, options.from_archive)
    headers = (
        json.loads(Path(options.headers).read_text(encoding="utf-8"))
        if options.headers
        else {}
    )
    return LandingFolder(
        spark,
        options.landing,
        not options.single_line,
        options.max_files_per_batch,
        headers,
    )


def _build_topic_source(
    spark: SparkSession, options: argparse.Namespace
) -> TopicSource | None:
    if options.topic_settings:
        return KafkaTopic(spark, TopicSettings.from_file(options.topic_settings))
    return Archive(spark, options.from_archive) if options.from_archive else None


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=False)


def _output_result(result_df: DataFrame, save_path: str | None) -> None:
    if save_path:
        result_df.write.parquet(save_path)
        result_df = result_df.sparkSession.read.parquet(save_path)
    _show(result_df)


def _run_daily(options: argparse.Namespace) -> None:
    spark = build_session(options.master)
    job = DailyJob(
        spark, options.output, options.keep, options.strict, options.database
    )
    job.run(
        _build_file_source(spark, options),
        _build_topic_source(spark, options),
        options.tasks,
    )
    _show(job.row_counts())


def _run_batch(options: argparse.Namespace) -> None:
    spark = build_session(options.master)
    branch = DailyJob(spark, options.output, database=options.database).batch
    branch.run(_build_file_source(spark, options))
    _show(branch.row_counts())


def _stream(options: argparse.Namespace) -> None:
    spark = build_session(options.master)
    branch = DailyJob(
        spark, options.output, options.keep, options.strict, options.database
    ).stream
    sources = (
        None if options.pause_files else _build_file_source(spark, options)
    ), _build_topic_source(spark, options)
    if options.silver_only:
        for dataset, row_count in branch.update_silver(*sources).items():
            print(f"{dataset}: {row_count} new rows")
    else:
        (branch.refresh if options.refresh else branch.update)(*sources)
        _show(branch.row_counts())
    _show(branch.rule_totals())


def _get_stream_branch(options: argparse.Namespace) -> StreamBranch:
    return DailyJob(
        build_session(options.master), options.output, database=options.database
    ).stream


def _run_replay(options: argparse.Namespace) -> None:
    branch = _get_stream_branch(options)
    _output_result(
        replay_repairs(branch, branch.spark.read.parquet(options.repairs)), options.save
    )


def _run_withdraw(options: argparse.Namespace) -> None:
    _output_result(
        roll_back_delivery(_get_stream_branch(options), options.day), options.save
    )


def _run_erase(options: argparse.Namespace) -> None:
    branch = _get_stream_branch(options)
    _output_result(
        erase_customers(branch, branch.spark.read.parquet(options.requests)),
        options.save,
    )


def _run_report(options: argparse.Namespace) -> None:
    _show(
        build_reports(
            build_session(options.master),
            f"{options.tables}/stream",
            options.output,
            options.reports,
        )
    )


def _run_archive(options: argparse.Namespace) -> None:
    spark = build_session(options.master)
    inbox = InboxFolder(spark, options.inbox) if options.inbox else None
    new_row_counts = update_archive(
        Archive(spark, options.archive),
        _build_file_source(spark, options),
        _build_topic_source(spark, options),
        inbox,
    )
    for table, row_count in new_row_counts.items():
        print(f"{table}: {row_count} new rows")


def _run_totals(options: argparse.Namespace) -> None:
    branch = DailyJob(build_session(options.master), options.output).branches[
        options.branch
    ]
    _output_result(
        _TOTALS_FUNCTIONS[options.by](branch.bronze, branch.bronze_datasets),
        options.save,
    )


def _run_publish(options: argparse.Namespace) -> None:
    for name, branch in DailyJob(
        build_session(options.master), options.output
    ).branches.items():
        if branch.is_built():
            branch.publish_gold_views(options.database, f"{name}_")


def _list_obsolete_paths(options: argparse.Namespace) -> None:
    for path in DailyJob(
        build_session(options.master), options.output
    ).obsolete_paths():
        print(path)


def _run_sql(options: argparse.Namespace) -> None:
    spark = build_session(options.master)
    for name, branch in DailyJob(spark, options.output).branches.items():
        branch.register_views(f"{name}_")
    _output_result(spark.sql(options.statement), options.save)


def _run_query(options: argparse.Namespace) -> None:
    query = queries()[options.name]
    query_params = inspect.signature(query).parameters
    if options.output and "output_dir" not in query_params:
        raise SystemExit(
            f"{options.name} keeps no tables; use --save to store its result"
        )
    if options.tables and "silver" not in query_params:
        raise SystemExit(
            f"{options.name} does not start from silver; leave out --tables"
        )
    if not (options.archive or options.tables):
        raise SystemExit("give --archive, --tables or both")
    spark = build_session(options.master)
    query_kwargs = {"output_dir": options.output} if options.output else {}
    if options.tables:
        query_kwargs["silver"] = stored_silver(spark, f"{options.tables}/stream")
    _output_result(query(spark, options.archive, **query_kwargs), options.save)


def _list_queries(options: argparse.Namespace) -> None:
    if options.name:
        print(inspect.getdoc(queries()[options.name]))
        return
    for name, query in queries().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output", required=True, help="folder of the tables and read positions"
    )

    database_parser = argparse.ArgumentParser(add_help=False, parents=[output_parser])
    database_parser.add_argument(
        "--database",
        help="keep the tables named in catalog databases that begin with this name",
    )

    file_source_parser = argparse.ArgumentParser(add_help=False)
    source_group = file_source_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--landing", help="folder in which the CSV exports land")
    source_group.add_argument(
        "--from-archive",
        help="archive that stands in for the landing folder and the topic",
    )
    file_source_parser.add_argument(
        "--headers",
        help="JSON file with the header of each dataset whose layout is fixed",
    )
    file_source_parser.add_argument(
        "--single-line",
        action="store_true",
        help="no value holds a line break, so files can be split",
    )

    stream_source_parser = argparse.ArgumentParser(add_help=False)
    stream_source_parser.add_argument(
        "--topic-settings", help="JSON file with brokers, topic and credentials"
    )
    stream_source_parser.add_argument(
        "--max-files-per-batch",
        type=int,
        help="record progress after so many landed files",
    )

    silver_parser = argparse.ArgumentParser(
        add_help=False, parents=[stream_source_parser]
    )
    silver_parser.add_argument(
        "--keep",
        choices=FLOWS,
        default="latest",
        help="which version of each key silver holds",
    )
    silver_parser.add_argument(
        "--strict", action="store_true", help="stop at a row that breaks a fail rule"
    )

    save_parser = argparse.ArgumentParser(add_help=False)
    save_parser.add_argument(
        "--save", help="new folder to write the whole result to as Parquet"
    )

    parser = argparse.ArgumentParser(prog="cartlake", description=__doc__)
    parser.add_argument(
        "--master",
        help="Spark master, such as 'local[*]'; leave out under spark-submit",
    )
    add_command = parser.add_subparsers(required=True).add_parser

    daily_parser = add_command(
        "daily",
        parents=[file_source_parser, database_parser, silver_parser],
        help="run the batch branch and refresh the stream",
    )
    daily_parser.add_argument(
        "--tasks", nargs="+", choices=TASKS, default=TASKS, help="run only these tasks"
    )
    daily_parser.set_defaults(run=_run_daily)

    batch_parser = add_command(
        "batch",
        parents=[file_source_parser, database_parser],
        help="run the batch branch",
    )
    batch_parser.set_defaults(run=_run_batch, max_files_per_batch=None)

    stream_parser = add_command(
        "stream",
        parents=[file_source_parser, database_parser, silver_parser],
        help="take new input through the streaming branch",
    )
    mode_group = stream_parser.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--refresh",
        action="store_true",
        help="rebuild every table from the start of its sources",
    )
    mode_group.add_argument(
        "--silver-only",
        action="store_true",
        help="leave gold, whose rebuild reads all of silver",
    )
    mode_group.add_argument(
        "--pause-files",
        action="store_true",
        help="take only the topic; files wait for a later run",
    )
    stream_parser.set_defaults(run=_stream)

    replay_parser = add_command(
        "replay",
        parents=[database_parser, save_parser],
        help="feed repaired rows from quarantine into silver",
    )
    replay_parser.add_argument(
        "--repairs", required=True, help="Parquet table of the repairs"
    )
    replay_parser.set_defaults(run=_run_replay)

    withdraw_parser = add_command(
        "withdraw",
        parents=[database_parser, save_parser],
        help="take a faulty delivery out of silver and gold",
    )
    withdraw_parser.add_argument(
        "--day",
        required=True,
        type=date.fromisoformat,
        help="UTC day on which its files landed",
    )
    withdraw_parser.set_defaults(run=_run_withdraw)

    erase_parser = add_command(
        "erase",
        parents=[database_parser, save_parser],
        help="erase people's accounts from the streaming branch",
    )
    erase_parser.add_argument(
        "--requests", required=True, help="Parquet table with their customer_unique_id"
    )
    erase_parser.set_defaults(run=_run_erase)

    report_parser = add_command(
        "report", help="build and store reports from stored silver"
    )
    report_parser.add_argument(
        "--tables", required=True, help="output folder of the daily or stream command"
    )
    report_parser.add_argument("--output", required=True, help="folder of the reports")
    report_parser.add_argument(
        "--reports",
        nargs="+",
        choices=REPORTS,
        default=REPORTS,
        help="build only these",
    )
    report_parser.set_defaults(run=_run_report)

    archive_parser = add_command(
        "archive",
        parents=[file_source_parser, stream_source_parser],
        help="append new input to the archive that queries read",
    )
    archive_parser.add_argument(
        "--archive", required=True, help="folder of the archived Parquet tables"
    )
    archive_parser.add_argument(
        "--inbox", help="folder into which files are uploaded by hand"
    )
    archive_parser.set_defaults(run=_run_archive)

    sql_parser = add_command(
        "sql",
        parents=[output_parser, save_parser],
        help="run SQL over stored tables, such as stream_silver_orders",
    )
    sql_parser.add_argument("statement")
    sql_parser.set_defaults(run=_run_sql)

    totals_parser = add_command(
        "totals",
        parents=[output_parser, save_parser],
        help="count what bronze holds, to compare with the sender",
    )
    totals_parser.add_argument("--branch", choices=["batch", "stream"], default="batch")
    totals_parser.add_argument("--by", choices=_TOTALS_FUNCTIONS, default="file")
    totals_parser.set_defaults(run=_run_totals)

    publish_parser = add_command(
        "publish",
        parents=[output_parser],
        help="point catalog views at the current gold tables",
    )
    publish_parser.add_argument(
        "--database", required=True, help="existing database of the session's catalog"
    )
    publish_parser.set_defaults(run=_run_publish)

    obsolete_parser = add_command(
        "obsolete",
        parents=[output_parser],
        help="print the folders that a retention job may delete",
    )
    obsolete_parser.set_defaults(run=_list_obsolete_paths)

    query_parser = add_command(
        "query", parents=[save_parser], help="run one query over an archive"
    )
    query_parser.add_argument(
        "name",
        choices=queries(),
        metavar="NAME",
        help="one of those that 'list' prints",
    )
    query_parser.add_argument("--archive", help="folder of the archived Parquet tables")
    query_parser.add_argument(
        "--tables",
        help="output folder of a job, whose stored silver a report or model then reads",
    )
    query_parser.add_argument(
        "--output", help="folder in which the query keeps its own tables between runs"
    )
    query_parser.set_defaults(run=_run_query)

    list_parser = add_command("list", help="name the queries, or describe one in full")
    list_parser.add_argument("name", nargs="?", choices=queries(), metavar="NAME")
    list_parser.set_defaults(run=_list_queries)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested subcommand and print a preview of its output."""
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("cartlake").setLevel(logging.INFO)
    options = _build_parser().parse_args(argv)
    options.run(options)
