"""Command-line interface for the attendance jobs."""

import argparse
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from turnout import schemas
from turnout.cluster import filesystem
from turnout.cluster.scratch import materialise
from turnout.functions.file_names import EXPORT_PREFIX
from turnout.operators import views, yoy
from turnout.operators.catalog import workbooks_only
from turnout.operators.lookups import mappings_in_force
from turnout.plans import club_publishing, dashboard, model_suggestions
from turnout.plans.curation import Review
from turnout.plans.ingest import ingest
from turnout.plans.workspace import Workspace, with_raw_titles
from turnout.queries.inputs import RUN_DATE_SETTING
from turnout.queries.registry import JOBS
from turnout.session import build_session, local_session
from turnout.sources import club_files
from turnout.sources.stored import StoredTable
from turnout.sources.tables import read_table, write_table
from turnout.sources.uploads import read_upload_folder

EXIT_CLUBS_REJECTED = 3


def _cmd_ingest(spark: SparkSession, args: argparse.Namespace) -> int:
    review = None
    if args.review:
        replies = read_table(spark, args.review, "suggestion_replies")
        review = Review(replies, read_table(spark, args.review, "review_decisions"))
    workspace = Workspace(spark, args.workspace)
    uploads = read_upload_folder(spark, args.uploads, args.club_id)
    if workbooks_only(uploads).isEmpty():
        raise SystemExit(f"No club has a workbook in {args.uploads}; see --club-id")
    result = ingest(
        workspace, uploads, args.run_date, args.full_refresh, review, args.prefix
    )
    error_count = result.faults.count()
    print(
        f"Workbooks taken in: {result.files.count()}. Misnamed or unusable: {error_count}."
    )
    return EXIT_CLUBS_REJECTED if error_count else 0


def _cmd_import_lookups(spark: SparkSession, args: argparse.Namespace) -> int:
    workspace = Workspace(spark, args.workspace)
    for lookup, path in (
        (workspace.mappings, args.mappings),
        (workspace.types, args.types),
    ):
        if not filesystem.exists(spark, path):
            raise FileNotFoundError(path)
        lookup.take_over(path, args.club_id)
    return 0


def _cmd_club_files(spark: SparkSession, args: argparse.Namespace) -> int:
    workspace = Workspace(spark, args.workspace)
    clubs = args.club_id
    history = with_raw_titles(workspace.history.read())
    lookups = workspace.lookups()
    if clubs is None:
        clubs = history.select("club_id").union(
            lookups.known_titles().select("club_id")
        )
    club_publishing.publish_club_files(history, lookups, args.clubs, clubs)
    return 0


def _cmd_resume(spark: SparkSession, args: argparse.Namespace) -> int:
    folder = args.clubs
    uploads = read_upload_folder(spark, args.uploads)
    mappings = mappings_in_force(club_files.MAPPINGS.read_lines(spark, folder, uploads))
    ledger = StoredTable(spark, f"{folder}/ledger", schemas.LEDGER)
    club_publishing.ingest_from_published(
        folder, uploads, mappings, ledger, args.run_date
    )
    rejected_files = spark.read.parquet(f"{folder}/reports/refused_files")
    return 0 if rejected_files.isEmpty() else EXIT_CLUBS_REJECTED


def _cmd_suggest(spark: SparkSession, args: argparse.Namespace) -> int:
    model = model_suggestions.get_configured_model(spark)
    replies = model_suggestions.suggest_for_open_titles(
        Workspace(spark, args.workspace), model
    )
    saved_replies = write_table(
        replies, f"{args.workspace}/review/suggestion_replies.parquet"
    )
    print(f"Suggestions to decide on: {saved_replies.count()}.")
    return 0


def _cmd_dashboard(spark: SparkSession, args: argparse.Namespace) -> int:
    workspace = Workspace(spark, args.workspace)
    folder = f"{args.workspace}/dashboard"
    sessions = materialise(workspace.read_summary())
    types = workspace.types.read()
    report_titles = types
    if args.report_titles:
        report_titles = spark.read.schema(schemas.REPORT_TITLES).parquet(
            args.report_titles
        )
    if args.categories is not None or args.dates:
        date_range = args.dates or (None, None)
        club_views = views.build_club_views(
            sessions, args.categories, date_range, args.months
        )
        dashboard.publish_views(
            sessions, types, report_titles, club_views, f"{folder}/filtered"
        )
    kpis = dashboard.refresh_dashboard(sessions, types, report_titles, folder)
    dashboard.write_yoy_report(sessions, types, report_titles, folder, args.months)
    print(f"Clubs in {folder}: {kpis.count()}.")
    return 0


def _cmd_job(spark: SparkSession, args: argparse.Namespace) -> int:
    if args.run_date:
        spark.conf.set(RUN_DATE_SETTING, args.run_date.isoformat())
    result = JOBS[args.name](spark, args.tables)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=40)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="turnout", description="Attendance jobs on Spark."
    )
    parser.add_argument(
        "--cores", type=int, help="run on this machine, with so many cores"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    command = commands.add_parser("ingest", help="take in new workbooks and publish")
    command.add_argument(
        "uploads", help="folder with one subfolder of workbooks per club id"
    )
    command.add_argument("workspace", help="output folder, which also holds the state")
    command.add_argument(
        "--club-id", type=int, help="the folder is this one club's own"
    )
    command.add_argument(
        "--full-refresh", action="store_true", help="rebuild from all workbooks"
    )
    command.add_argument("--run-date", type=date.fromisoformat, default=date.today())
    command.add_argument(
        "--prefix", default=EXPORT_PREFIX, help="file name before _<mon>_<yy>"
    )
    command.add_argument(
        "--review", help="folder with suggestion_replies and review_decisions"
    )
    command.set_defaults(run=_cmd_ingest)

    command = commands.add_parser(
        "import-lookups", help="take over one club's own lookup files"
    )
    command.add_argument("workspace")
    command.add_argument("club_id", type=int)
    command.add_argument(
        "mappings", help="CSV with raw_session_name,parsed_session_name"
    )
    command.add_argument("types", help="CSV with session_name,category")
    command.set_defaults(run=_cmd_import_lookups)

    command = commands.add_parser("club-files", help="write each club's own four files")
    command.add_argument("workspace")
    command.add_argument("clubs", help="folder that gets one subfolder per club id")
    command.add_argument("--club-id", type=int, help="only this club")
    command.set_defaults(run=_cmd_club_files)

    command = commands.add_parser(
        "carry-on", help="merge new workbooks into clubs' own files"
    )
    command.add_argument("uploads")
    command.add_argument(
        "clubs", help="folder with <club id>/detail.csv and mappings.csv"
    )
    command.add_argument("--run-date", type=date.fromisoformat, default=date.today())
    command.set_defaults(run=_cmd_resume)

    command = commands.add_parser(
        "suggest", help="propose names and categories for open titles"
    )
    command.add_argument("workspace")
    command.set_defaults(run=_cmd_suggest)

    command = commands.add_parser(
        "dashboard", help="rebuild the dashboard tables and the report"
    )
    command.add_argument("workspace")
    command.add_argument(
        "--report-titles", help="Parquet table of picks (default: all titles)"
    )
    window_sizes = range(yoy.SHORTEST_WINDOW, yoy.LONGEST_WINDOW + 1)
    command.add_argument(
        "--months", type=int, choices=window_sizes, default=yoy.DEFAULT_WINDOW
    )
    command.add_argument(
        "--categories", nargs="*", help="also write a view of only these"
    )
    command.add_argument(
        "--dates", nargs=2, type=date.fromisoformat, help="or of this range"
    )
    command.set_defaults(run=_cmd_dashboard)

    command = commands.add_parser(
        "job", help="run one ready-made job over a folder of tables"
    )
    command.add_argument(
        "name", choices=sorted(JOBS), metavar="name", help="one of: %(choices)s"
    )
    command.add_argument("tables")
    command.add_argument("--run-date", type=date.fromisoformat, help="default: today")
    command.add_argument(
        "--save", help="new folder for the result (default: show its first rows)"
    )
    command.set_defaults(run=_cmd_job)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the requested command and return its exit code."""
    args = _build_parser().parse_args(argv)
    spark = local_session(args.cores) if args.cores else build_session()
    return args.run(spark, args)
