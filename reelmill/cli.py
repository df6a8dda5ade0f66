"""Command-line interface with one subcommand per job, for use by a scheduler.

The exit status is 2 for invalid arguments or a missing table, and 3 for a failed data quality check (not retryable).
"""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.functions.text import VIDEO_SITE
from reelmill.functions.times import utc_now
from reelmill.operators.quality import QualityError, raise_on_failure
from reelmill.plans import (
    analysis,
    backlog,
    daily,
    export,
    extraction,
    models,
    raw_layer,
    refresh,
    upkeep,
)
from reelmill.reports import discover_reports, load_lake_inputs
from reelmill.session import build_session
from reelmill.sources.files import parse_proposal_lines, read_csv_lines
from reelmill.sources.tables import SCHEMAS, MissingTableError, load, read_table
from reelmill.sources.video_site import PUBLISHED_SINCE
from reelmill.storage.lake import LAYERS, Lake
from reelmill.storage.scratch import scratch_scope
from reelmill.streaming import posts, readings, responses
from reelmill.streaming.landing import read_landed

Arguments = argparse.Namespace

EXIT_CODES = {MissingTableError: 2, QualityError: 3}

# Maps each stream name to its input schema name and streaming job.
STREAMS = {
    "append-posts": ("post_lines", posts.append_posts),
    "monthly-posts": ("posts_creator", posts.count_monthly_posts),
    "merge-readings": ("post_readings", readings.merge_readings),
    "top-videos": ("post_readings", readings.rank_videos),
    "milestones": ("post_readings", readings.record_milestones),
    "refresh-posts": ("api_responses", responses.refresh_as_landed),
    "fetch-health": ("api_responses", responses.count_fetches),
}


def _build_lake(spark: SparkSession, args: Arguments) -> Lake:
    return Lake(
        spark, args.lake, {layer: args.namespace_prefix + layer for layer in LAYERS}
    )


def _require_initialised_lake(spark: SparkSession, args: Arguments) -> Lake:
    """Return the lake, or raise if it has no raw layer, so a mistyped path isn't mistaken for a day without data."""
    lake = _build_lake(spark, args)
    if not all(
        lake.holds(spec.layer, spec.name) for spec in raw_layer.RAW_TABLES.values()
    ):
        raise MissingTableError(
            f"the lake {lake.root} has no raw layer; run init first"
        )
    return lake


def _read_responses(spark: SparkSession, args: Arguments) -> DataFrame:
    responses_df = read_table(spark, args.responses, "api_responses")
    return (
        responses_df.where(F.col("run_date") == args.run_date)
        if args.run_date
        else responses_df
    )


def _show(
    title: str, df: DataFrame, args: Arguments, order_by: Sequence[str] = ()
) -> None:
    print(title)
    (df.orderBy(*order_by) if order_by else df).show(args.rows, truncate=40)


def _show_models(lake: Lake, checks: models.CheckRun, args: Arguments) -> None:
    for mart, order_by in models.DISPLAY_ORDER.items():
        _show(mart, lake.read("mart", mart), args, order_by)
    raise_on_failure(checks.report)


def _load_export(spark: SparkSession, args: Arguments) -> None:
    """Load a file export and resolve its pages to user ids."""
    lake = _build_lake(spark, args)
    export.load_export(
        lake,
        args.pages,
        args.posts,
        read_table(spark, args.responses, "wiki_responses"),
        args.site,
    )
    for table in ("creators_scrape_wiki", "posts_creator", "users_yt"):
        lake.read("export", table).printSchema()
        _show(table, lake.read("export", table), args)


def _analyze(spark: SparkSession, args: Arguments) -> None:
    """Analyse the creators in the loaded export and write the results."""
    for name, df in analysis.analyze_creators(
        _build_lake(spark, args), args.dedupe_users
    ).items():
        _show(name, df, args, analysis.DISPLAY_ORDER.get(name, ()))


def _init(spark: SparkSession, args: Arguments) -> None:
    """Create any missing raw tables and add creators to the watchlist."""
    lake = _build_lake(spark, args)
    if args.start_from:
        missing_tables = {
            name: spec
            for name, spec in raw_layer.RAW_TABLES.items()
            if not lake.holds(spec.layer, spec.name)
        }
        raw_layer.import_tables(
            lake,
            {
                spec: load(spark, args.start_from, name)
                for name, spec in missing_tables.items()
            },
        )
    raw_layer.create_raw_layer(lake)
    sources = (
        [parse_proposal_lines(read_csv_lines(spark, args.csv))] if args.csv else []
    )
    sources += (
        [raw_layer.create_proposals_df(spark, args.creator)] if args.creator else []
    )
    for proposals in sources:
        raw_layer.add_to_watchlist(lake, proposals, utc_now())
        _show(
            "rejected",
            proposals.where(~raw_layer.is_valid_proposal()).drop("line_id"),
            args,
        )
    _show("watchlist", lake.table(raw_layer.WATCHLIST).read(), args, ["handle"])


def _preview(spark: SparkSession, args: Arguments) -> None:
    """Show sample videos for the creators listed in CSV files without storing anything."""
    proposals = parse_proposal_lines(read_csv_lines(spark, args.csv))
    samples = extraction.preview(proposals, _read_responses(spark, args), args.since)
    _show("preview", samples, args, ["run_date", "handle", "sample_no"])


def _daily(spark: SparkSession, args: Arguments) -> None:
    """Load landed API responses, rebuild the models and run data quality checks."""
    lake = _require_initialised_lake(spark, args)
    watchlist = lake.table(raw_layer.WATCHLIST).read()
    checks = daily.daily_refresh(
        lake, watchlist, _read_responses(spark, args), args.since
    )
    rejected = (
        lake.read("audit", "creator_candidates").where("refused").drop("last_seen")
    )
    _show("refused creators", rejected, args, ["handle"])
    _show("text lengths", upkeep.check_lengths(lake, load_lake_inputs(lake)), args)
    _show_models(lake, checks, args)


def _backfill(spark: SparkSession, args: Arguments) -> None:
    """Refresh the creators and backfill posts for every missing run, one run at a time."""
    lake = _require_initialised_lake(spark, args)
    watchlist = lake.table(raw_layer.WATCHLIST).read()
    responses_df = _read_responses(spark, args)
    refresh.refresh_creators(lake, watchlist, responses_df)
    _show(
        "loaded runs",
        refresh.load_runs(lake, watchlist, responses_df, args.since),
        args,
        ["run_date"],
    )


def _merge_readings(spark: SparkSession, args: Arguments) -> None:
    """Quarantine invalid readings, upsert the valid ones, and update the top-tags mart if it exists."""
    lake = _require_initialised_lake(spark, args)
    accepted, quarantined = backlog.validate_readings(
        lake, read_table(spark, args.readings, "post_readings")
    )
    if lake.holds(backlog.TOP_TAGS.layer, backlog.TOP_TAGS.name):
        backlog.upsert_readings_and_top_tags(lake, accepted)
    else:
        backlog.upsert_readings(lake, accepted)
    _show("quarantined", quarantined, args)


def _toggle_creators(spark: SparkSession, args: Arguments) -> None:
    """Activate or deactivate the given creators, and deactivate those no longer found on the video site."""
    responses_df = (
        read_table(spark, args.responses, "api_responses") if args.responses else None
    )
    watchlist = upkeep.update_creator_status(
        _require_initialised_lake(spark, args), responses_df, args.off, args.on
    )
    _show("switched off", watchlist.where("NOT active"), args, ["handle"])


def _archive(spark: SparkSession, args: Arguments) -> None:
    """Archive unfollowed creators and their posts, then rebuild the marts."""
    lake = _require_initialised_lake(spark, args)
    _show(
        "archived",
        upkeep.archive_unfollowed(lake, lake.table(raw_layer.WATCHLIST).read()),
        args,
        ["handle"],
    )


def _publish(spark: SparkSession, args: Arguments) -> None:
    """Copy the lake's export and raw tables to managed catalog tables in the given file format."""
    lake = _build_lake(spark, args)
    if not (tables := load_lake_inputs(lake)):
        raise MissingTableError(f"the lake {lake.root} has no export or raw table")
    _show(
        "published",
        upkeep.publish_copies(lake, tables, args.format),
        args,
        ["table_name", "column_name"],
    )


def _rebuild_models(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the models from the raw layer and run data quality checks."""
    lake = _require_initialised_lake(spark, args)
    _show_models(lake, daily.rebuild_models(lake), args)


def _run_stream(spark: SparkSession, args: Arguments) -> None:
    """Start or resume a streaming query over a landing directory of Parquet files."""
    table, job = STREAMS[args.name]
    job(
        _build_lake(spark, args),
        read_landed(spark, args.inbox, SCHEMAS[table]),
        every=args.every,
    ).awaitTermination()


def _list_superseded(spark: SparkSession, args: Arguments) -> None:
    """List the files and directories of superseded table versions that can be expired."""
    for path in _build_lake(spark, args).superseded():
        print(path)


def _run_report(spark: SparkSession, args: Arguments) -> None:
    """Run a report on a directory of input tables, a lake's tables, or both, without modifying either."""
    if not args.lake and not args.data:
        raise MissingTableError("a report needs --data, --lake or both")
    with nullcontext() if args.keep_scratch else scratch_scope():
        report_df = discover_reports()[args.name](
            spark,
            (
                load_lake_inputs(_build_lake(spark, args), args.data)
                if args.lake
                else args.data
            ),
        )
        if args.output:
            report_df.write.parquet(args.output)
        else:
            _show(args.name, report_df, args)


def _build_lake_options(required: bool) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument("--lake", required=required, help="root folder of the tables")
    parser.add_argument(
        "--namespace-prefix",
        default="",
        help="put before every layer's namespace, such as dev_",
    )
    return parser


def _build_parser() -> argparse.ArgumentParser:
    lake_options = _build_lake_options(required=True)
    response_options = argparse.ArgumentParser(add_help=False)
    response_options.add_argument(
        "--responses", required=True, help="the video site's responses, as Parquet"
    )
    response_options.add_argument(
        "--run-date", type=date.fromisoformat, help="use only this run"
    )
    response_options.add_argument(
        "--since", default=PUBLISHED_SINCE, help="earliest publication time to load"
    )

    parser = argparse.ArgumentParser(prog="reelmill", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str,
        job: Callable[[SparkSession, Arguments], None],
        *parents: argparse.ArgumentParser,
    ):
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__, parents=parents
        )
        subparser.add_argument(
            "--rows", type=int, default=20, help="rows to print of each result"
        )
        subparser.set_defaults(job=job)
        return subparser

    subparser = add_command("export", _load_export, lake_options)
    subparser.add_argument(
        "--pages", required=True, help="JSON-lines files of page names"
    )
    subparser.add_argument("--posts", required=True, help="JSON-lines files of posts")
    subparser.add_argument(
        "--responses", required=True, help="the encyclopedia's responses, as Parquet"
    )
    subparser.add_argument(
        "--site", default=VIDEO_SITE, help="host name of the video site"
    )

    subparser = add_command("analyze", _analyze, lake_options)
    subparser.add_argument(
        "--dedupe-users", action="store_true", help="count an id on several pages once"
    )

    subparser = add_command("init", _init, lake_options)
    subparser.add_argument(
        "--start-from", help="folder of input tables to fill absent raw tables from"
    )
    subparser.add_argument("--csv", help="files with the header handle,name")
    subparser.add_argument(
        "--creator",
        nargs=2,
        action="append",
        metavar=("HANDLE", "NAME"),
        help="may be repeated",
    )

    add_command("preview", _preview, response_options).add_argument(
        "--csv", required=True, help="files with the header handle,name"
    )
    add_command("daily", _daily, lake_options, response_options)
    add_command("catch-up", _backfill, lake_options, response_options)
    add_command("readings", _merge_readings, lake_options).add_argument(
        "--readings", required=True, help="readings, as Parquet"
    )
    add_command("models", _rebuild_models, lake_options)
    add_command("superseded", _list_superseded, lake_options)
    add_command("archive", _archive, lake_options)
    add_command("publish", _publish, lake_options).add_argument(
        "--format", default="parquet", help="such as parquet or orc"
    )

    subparser = add_command("switch", _toggle_creators, lake_options)
    subparser.add_argument("--off", nargs="+", default=[], metavar="HANDLE")
    subparser.add_argument("--on", nargs="+", default=[], metavar="HANDLE")
    subparser.add_argument("--responses", help="the video site's responses, as Parquet")

    subparser = add_command("stream", _run_stream, lake_options)
    subparser.add_argument("name", choices=STREAMS)
    subparser.add_argument("--inbox", required=True, help="the landing folder")
    subparser.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )

    subparser = add_command("report", _run_report, _build_lake_options(required=False))
    subparser.add_argument(
        "name",
        choices=sorted(discover_reports()),
        metavar="name",
        help="one of: %(choices)s",
    )
    subparser.add_argument(
        "--data",
        help="folder of input tables; with --lake, of those that the lake lacks",
    )
    subparser.add_argument(
        "--output", help="new folder to write the result to, in place of printing it"
    )
    subparser.add_argument(
        "--keep-scratch",
        action="store_true",
        help="leave the table copies that the report made",
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("reelmill").setLevel(logging.INFO)
    with nullcontext(spark) if spark else build_session() as session:
        try:
            args.job(session, args)
        except (MissingTableError, QualityError) as error:
            print(error, file=sys.stderr)
            return EXIT_CODES[type(error)]
    return 0
