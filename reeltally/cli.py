"""Run the jobs from a shell or through ``spark-submit``."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, to_json

from reeltally.plans import activity, dashboard, exports, refresh
from reeltally.plans.catalog import discover_jobs, get_job_options
from reeltally.session import build_session
from reeltally.sources.extracts import UpstreamExports, load_extracts
from reeltally.sources.inputs import OneGame, nan_to_null, read_normal_play, read_table
from reeltally.sources.mart import Mart
from reeltally.sources.reports import write_csv, write_json
from reeltally.sources.schemas import GAME_SOURCES
from reeltally.sources.scratch import scratch_scope
from reeltally.sources.sql_restore import MalformedScriptError, restore
from reeltally.sources.sql_script import PRESETS
from reeltally.sources.versions import VersionedFolder, replace_table
from reeltally.streaming import players, summaries
from reeltally.streaming.base import FILES_PER_BATCH, read_parquet_stream

DATA_HELP = "folder of the source tables, or catalog:<database>"
WRITERS = {"parquet": replace_table, "csv": write_csv, "json": write_json}
LIVE_TABLES = {
    "daily_metrics": summaries.LiveDailyMetrics,
    "cohort_matrix": summaries.LiveCohortMatrix,
    "entry_retention": summaries.LiveEntryRetention,
    "source_match": summaries.LiveSourceMatch,
    "player_daily": players.LivePlayerDaily,
    "churn": players.LiveChurn,
    "play_spells": players.LivePlaySpells,
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "jobs":
        for name, job in discover_jobs().items():
            print(f"{name:28} {inspect.getdoc(job).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        with scratch_scope():
            result = args.handler(build_session(args.master), args)
            if result is not None:
                result.show(args.rows, truncate=60)
    except (
        FileNotFoundError,
        MalformedScriptError,
        dashboard.InvalidRequestError,
    ) as error:
        raise SystemExit(f"reeltally: {error}") from error


def _run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job = discover_jobs()[args.job]
    supported_options = get_job_options(job)
    options = {
        name: value
        for name in supported_options
        if (value := getattr(args, name)) is not None
    }
    if args.date_from or args.date_to:
        if "date_from" not in supported_options:
            raise SystemExit(f"reeltally: {args.job} takes no period")
        options |= {"date_from": args.date_from, "date_to": args.date_to}
    location = args.data if args.game_id is None else OneGame(args.data, args.game_id)
    result = job(spark, location, **options)
    if args.output_dir and "output_dir" not in supported_options:
        return WRITERS[args.format](result, f"{args.output_dir}/{args.job}")
    return result


def _run_upsert(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    play_df = read_normal_play(spark, args.data)
    extract_df = (
        play_df.filter(col("date") >= args.date_from) if args.date_from else play_df
    )
    return (
        activity.upsert_daily_metrics(extract_df, args.store).groupBy("action").count()
    )


def _run_refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    registry_df = read_table(spark, args.data, GAME_SOURCES)
    if args.extracts:
        sources = load_extracts(spark, args.extracts, registry_df).transform(
            nan_to_null
        )
    elif args.exports:
        sources = UpstreamExports(registry_df)
    else:
        sources = refresh.read_registered_sources(spark, args.data)
    mart = Mart(spark, args.mart)
    if args.since:
        return refresh.refresh_changed_games(mart, sources, args.since).filter(
            "refreshed"
        )
    if args.stale:
        return refresh.refresh_stale_games(mart, sources).filter("refreshed")
    refresh.refresh(mart, sources)
    return mart.row_counts()


def _run_export(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    tables = Mart(spark, args.mart).tables(*PRESETS.get(args.preset, ()))
    counts_df = exports.export_script(spark, tables, args.output)
    print(
        f"Run the files of {VersionedFolder(spark, args.output).current()} in name order."
    )
    return counts_df.orderBy("table_order")


def _run_restore(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return restore(Mart(spark, args.mart), {folder: folder for folder in args.scripts})


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    parameters = (args.game, args.domain, args.date_from, args.date_to, args.max_day)
    response_df = dashboard.ask(Mart(spark, args.mart), args.endpoint, *parameters)
    json_df = response_df.select(to_json(struct("*"), {"ignoreNullFields": "false"}))
    for (line,) in json_df.toLocalIterator():
        print(line)


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    live_table = LIVE_TABLES[args.table](spark, args.store)
    input_streams = [
        read_parquet_stream(
            spark, f"{args.feeds}/{table.name}", table, args.files_per_batch
        )
        for table in live_table.feeds
    ]
    live_table.start(*input_streams, every=args.every).awaitTermination()
    if args.compact:
        live_table.stored.compact()
    return live_table.read()


def _list_superseded_versions(spark: SparkSession, args: argparse.Namespace) -> None:
    for folder in VersionedFolder(spark, args.path).superseded():
        print(folder)


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reeltally", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not set one"
    )
    parser.add_argument("--rows", type=int, default=20, help="result rows to show")
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, handler, help_text: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(handler=handler)
        return subparser

    add_command("jobs", None, "list the jobs")

    run_parser = add_command("run", _run_job, "run one job")
    run_parser.add_argument("job", choices=discover_jobs(), metavar="JOB")
    run_parser.add_argument("--data", required=True, help=DATA_HELP)
    run_parser.add_argument(
        "--output", dest="output_dir", help="folder under which to keep the result"
    )
    run_parser.add_argument("--game", dest="game_id", help="read only this game's rows")
    for option in ("--date-from", "--date-to"):
        run_parser.add_argument(
            option, type=date.fromisoformat, help="for jobs that take a period"
        )
    run_parser.add_argument(
        "--format",
        choices=WRITERS,
        default="parquet",
        help="for jobs without outputs of their own",
    )

    upsert_parser = add_command(
        "upsert", _run_upsert, "apply a newer wide extract to stored daily metrics"
    )
    upsert_parser.add_argument("--data", required=True, help=DATA_HELP)
    upsert_parser.add_argument(
        "--store", required=True, help="folder of the daily metrics"
    )
    upsert_parser.add_argument(
        "--date-from", type=date.fromisoformat, help="leave earlier dates alone"
    )

    refresh_parser = add_command(
        "refresh", _run_refresh, "rebuild the dashboard's summary tables"
    )
    refresh_parser.add_argument("--data", required=True, help=DATA_HELP)
    refresh_parser.add_argument(
        "--mart", required=True, help="folder of the summary tables"
    )
    source_group = refresh_parser.add_mutually_exclusive_group()
    source_group.add_argument(
        "--extracts", help="take rows from the per-game extracts in this folder"
    )
    source_group.add_argument(
        "--exports", action="store_true", help="take rows from each source_path"
    )
    scope_group = refresh_parser.add_mutually_exclusive_group()
    scope_group.add_argument(
        "--since", type=_parse_timestamp, help="only games with rows loaded since (UTC)"
    )
    scope_group.add_argument(
        "--stale", action="store_true", help="only games changed since their build"
    )

    export_parser = add_command(
        "export", _run_export, "publish the summary tables as a SQL script"
    )
    export_parser.add_argument("--mart", required=True)
    export_parser.add_argument("--output", required=True)
    export_parser.add_argument(
        "--preset", choices=PRESETS, help="only these tables instead of all"
    )

    restore_parser = add_command(
        "restore", _run_restore, "recover the summary tables from published SQL scripts"
    )
    restore_parser.add_argument(
        "scripts", nargs="+", help="folders of a full script and any later ones"
    )
    restore_parser.add_argument("--mart", required=True)

    ask_parser = add_command(
        "ask", _run_query, "answer one dashboard call as JSON lines"
    )
    ask_parser.add_argument("endpoint", choices=dashboard.READS)
    ask_parser.add_argument("--mart", required=True)
    for option in ("--game", "--domain", "--date-from", "--date-to", "--max-day"):
        ask_parser.add_argument(option)

    stream_parser = add_command("stream", _run_stream, "bring a live table up to date")
    stream_parser.add_argument("table", choices=LIVE_TABLES)
    stream_parser.add_argument(
        "--feeds", required=True, help="folder with a landing folder per table"
    )
    stream_parser.add_argument(
        "--store", required=True, help="folder of the table and its checkpoint"
    )
    stream_parser.add_argument(
        "--every", help='keep running at this interval, such as "5 minutes"'
    )
    stream_parser.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)
    stream_parser.add_argument(
        "--compact", action="store_true", help="fold the stored batches afterwards"
    )

    superseded_parser = add_command(
        "superseded",
        _list_superseded_versions,
        "list an output's versions that may be expired",
    )
    superseded_parser.add_argument("path")
    return parser
