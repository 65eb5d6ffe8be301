"""The command line: one subcommand per job, for a scheduler to call.

No job reads the clock. The run time or date is always an argument, so a retry does the same work.
"""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from forgepulse import schemas
from forgepulse.analytics import activity, lake_health, names
from forgepulse.functions import hours
from forgepulse.layout import Layout
from forgepulse.operators.periods import Period
from forgepulse.operators.sampling import stratified_sample
from forgepulse.plans import (
    cleaning,
    compaction,
    corrections,
    count_files,
    dashboards,
    event_table,
    landing,
    reports,
    restore,
    summaries,
    watch_counts,
)
from forgepulse.queries.catalogue import QUERIES
from forgepulse.session import build_session
from forgepulse.sources import archive, lake, scratch
from forgepulse.sources.counts import read_counts
from forgepulse.streaming import closed_hours, counts, events

STREAMS = {
    "archive": events.ingest_archive,
    "late-events": events.route_late_events,
    "event-table": events.append_new_events,
    "watch-table": counts.merge_watch_counts,
    "hourly-watches": counts.watches_by_event_hour,
    "closed-hours": closed_hours.emit_closed_hours,
    "live-panels": counts.live_panels,
    "trending": counts.trending_repos,
}


def restore_snapshot(
    spark: SparkSession, layout: Layout, args: argparse.Namespace
) -> None:
    """Set up a new deployment from a snapshot folder."""
    for part in args.parts:
        restore.RESTORE_FUNCTIONS[part](spark, args.snapshot, layout)


def hourly(spark: SparkSession, layout: Layout, args: argparse.Namespace) -> None:
    """Ingest the hour that is due, count its watches and merge them into the main table."""
    watch_counts.run_hourly(spark, layout, args.run_time, args.missing_ok)


def backfill(spark: SparkSession, layout: Layout, args: argparse.Namespace) -> None:
    """Do the hourly job for all waiting hours of a range that are not merged yet."""
    watch_counts.backfill(spark, layout, args.first, args.last, args.hours_per_commit)


def redeliver(spark: SparkSession, layout: Layout, args: argparse.Namespace) -> None:
    """Replace hours by their corrected files, in lake, quarantine, counts and main table."""
    corrections.process_redelivery(spark, layout, args.corrected)


def replay_quarantine(
    spark: SparkSession, layout: Layout, args: argparse.Namespace
) -> None:
    """Land repairs of quarantined lines in their hours, and correct the counts."""
    offers = spark.read.schema(schemas.REDELIVERED_LINE).parquet(args.repairs)
    print("repaired hours:", *corrections.replay_quarantine(offers, layout))


def rebuild_counts(
    spark: SparkSession, layout: Layout, args: argparse.Namespace
) -> None:
    """Fill the main count table from the whole lake."""
    watch_counts.rebuild(spark, layout)


def validate_counts(
    spark: SparkSession, layout: Layout, args: argparse.Namespace
) -> int:
    """Check published count files for missing and repeated names."""
    main_counts = watch_counts.get_main_table(spark, layout).create_if_absent().read()
    verdicts = count_files.validate_count_files(
        read_counts(spark, layout.counts, args.hours), main_counts, layout
    )
    return _report_violations(verdicts.filter(~verdicts["is_valid"]))


def merge_counts(spark: SparkSession, layout: Layout, args: argparse.Namespace) -> None:
    """Stage one published count file and merge it into the main table."""
    rows = read_counts(spark, layout.counts, [args.hour])
    count_files.merge_file(rows, args.hour + hours.COUNTS_SUFFIX, layout).groupBy(
        "action"
    ).count().show()


def accumulate_counts(
    spark: SparkSession, layout: Layout, args: argparse.Namespace
) -> None:
    """Add published count files to the running totals, each once."""
    count_files.accumulate(
        read_counts(spark, layout.counts, args.hours),
        _read_initial_counts(spark, args),
        layout,
    )


def log_count_changes(
    spark: SparkSession, layout: Layout, args: argparse.Namespace
) -> None:
    """Store what merging the published count files changes, hour by hour."""
    count_files.write_change_log(
        read_counts(spark, layout.counts), _read_initial_counts(spark, args), layout
    )


def _read_initial_counts(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return spark.read.schema(schemas.WATCH_COUNT).parquet(*args.opening)


def land(spark: SparkSession, layout: Layout, args: argparse.Namespace) -> int:
    """Land hour files in the lake."""
    if not args.strict:
        landing.land_archive(spark, layout, args.hours)
        return 0
    verdicts = landing.land_valid_files(
        archive.read_lines(spark, layout.archive, args.hours), layout
    )
    return _report_violations(verdicts.filter(verdicts["status"] == "failed"))


def flatten(spark: SparkSession, layout: Layout, args: argparse.Namespace) -> int:
    """Flatten every readable file of the lake and report the damaged ones."""
    verdicts = cleaning.flatten_readable_files(spark, layout)
    return _report_violations(verdicts.filter(verdicts["status"] == "unreadable"))


def load_events(spark: SparkSession, layout: Layout, args: argparse.Namespace) -> None:
    """Flatten landed files and append their new events to the event table."""
    print(f"appended {event_table.load_lake(spark, layout, args.hours).count()} events")


def resume_load(spark: SparkSession, layout: Layout, args: argparse.Namespace) -> None:
    """Finish a stopped load of the event table."""
    event_table.resume_load(spark, layout).groupBy("state").sum("appended").show()


def dedupe_events(
    spark: SparkSession, layout: Layout, args: argparse.Namespace
) -> None:
    """Rewrite the event table with one row per event."""
    event_table.deduplicate_event_table(spark, layout)


def compact_events(
    spark: SparkSession, layout: Layout, args: argparse.Namespace
) -> None:
    """Merge the small files of some dates of the event table, or of all."""
    period = (
        Period(args.start or date.min, args.end or date.max)
        if args.start or args.end
        else None
    )
    compaction.compact_events(spark, layout, period, args.target_bytes)


def reload_day(spark: SparkSession, layout: Layout, args: argparse.Namespace) -> None:
    """Replace one day of the event table from the lake."""
    event_table.reload_day(spark, layout, args.day)


def reconcile(spark: SparkSession, layout: Layout, args: argparse.Namespace) -> int:
    """Store the events on which lake and event table disagree."""
    compared = event_table.reconcile(
        lake.read_lake(spark, layout.lake), _events(spark, layout), layout
    )
    return _report_violations(compared.filter(compared["status"] != "equal"))


def missing_hours(spark: SparkSession, layout: Layout, args: argparse.Namespace) -> int:
    """Show the ranges of hours that need a backfill."""
    return _report_violations(
        lake_health.find_missing_hours(
            lake.read_lake(spark, layout.lake), _events(spark, layout)
        )
    )


def schema_drift(spark: SparkSession, layout: Layout, args: argparse.Namespace) -> None:
    """Store the keys and JSON kinds found in the hour files, and show the undeclared ones."""
    drift = lake_health.detect_schema_drift(
        archive.read_lines(spark, layout.archive, args.hours)
    )
    stored = summaries.store_report(drift, layout, "archive_schema_drift")
    stored.filter(~stored["declared"]).show(truncate=False)


def compact(spark: SparkSession, layout: Layout, args: argparse.Namespace) -> None:
    """Rewrite the lake by event date and hour."""
    compaction.compact_lake(spark, layout)


def refresh_summary(
    spark: SparkSession, layout: Layout, args: argparse.Namespace
) -> None:
    """Bring the stored daily summary up to date with the lake."""
    stored = _events(spark, layout)
    landed = lake.read_lake(spark, layout.lake, args.hours)
    if args.rebuild:
        summaries.rebuild_daily_summary(stored, layout)
    summaries.refresh_daily_summary(
        stored, landed, layout, cleaning.resolve_hour_keys(spark, layout, args.hours)
    )


def ingest_and_serve(
    spark: SparkSession, layout: Layout, args: argparse.Namespace
) -> None:
    """Land the archive, load the lake, and print the month's daily counts per type."""
    served = dashboards.ingest_and_serve(spark, layout, Period.requested(args.today))
    print(served.orderBy("event_date", "event_type").toPandas().to_string(index=False))


def activity_page(
    spark: SparkSession, layout: Layout, args: argparse.Namespace
) -> None:
    """Print the panels of the activity page, from its stored answer if that still holds."""
    _print_panels(
        dashboards.ActivityDashboard(spark, layout).panels(
            args.today, args.start, args.end, args.event_type
        )
    )


def summary_page(spark: SparkSession, layout: Layout, args: argparse.Namespace) -> None:
    """Print the panels that the stored daily summary can serve without the events."""
    summary = summaries.get_daily_summary_table(spark, layout).read()
    period = Period.requested(args.today, args.start, args.end)
    _print_panels(activity.build_summary_panels(summary, period, args.event_type))


def rankings(spark: SparkSession, layout: Layout, args: argparse.Namespace) -> None:
    """Print a period's top accounts and repositories as precompute-rankings stored them."""
    _print_panels(
        summaries.read_rankings(
            spark, layout, Period.requested(args.today, args.start, args.end)
        )
    )


def prepare_pages(
    spark: SparkSession, layout: Layout, args: argparse.Namespace
) -> None:
    """Store the activity page's answer to every request in a log, where it is missing or outdated."""
    requests = spark.read.schema(schemas.DASHBOARD_REQUEST).parquet(args.requests)
    dashboards.ActivityDashboard(spark, layout).serve(requests)


def _print_panels(panels: DataFrame) -> None:
    for panel, rows in dashboards.to_chart_data(panels).items():
        print(f"{panel}\n{rows.to_string(index=False)}\n")


def popularity_page(
    spark: SparkSession, layout: Layout, args: argparse.Namespace
) -> None:
    """Print the most watched repositories with their links."""
    page = dashboards.get_popularity_page(spark, layout, args.base_url)
    print(f"table created {page.table_created}")
    print(page.display_table().to_string(index=False) if page.has_data else "no data")


def stream(spark: SparkSession, layout: Layout, args: argparse.Namespace) -> None:
    """Run a streaming job over the hours that have arrived or changed since its last run."""
    batch_size = {"per_batch": args.per_batch} if args.per_batch else {}
    STREAMS[args.name](spark, layout, **batch_size)


def report(spark: SparkSession, layout: Layout, args: argparse.Namespace) -> None:
    """Compute a report and store it as the table of the same name."""
    reports.refresh(spark, layout, args.name, args.today).show()


def current_names(
    spark: SparkSession, layout: Layout, args: argparse.Namespace
) -> None:
    """Store the main count table with every name replaced by its repository's current one."""
    renamed = names.remap_counts_to_current_names(
        watch_counts.get_main_table(spark, layout).read(), _events(spark, layout)
    )
    summaries.store_report(renamed, layout, f"{layout.watch_table}_current_names")


def sample(spark: SparkSession, layout: Layout, args: argparse.Namespace) -> None:
    """Store a repeatable sample of the distinct events that keeps the mix of types."""
    rows = _events(spark, layout).select(*schemas.EVENT_COLUMNS)
    summaries.store_report(
        stratified_sample(rows, "event_type", args.fraction, args.seed),
        layout,
        "event_sample",
    )


def precompute_rankings(
    spark: SparkSession, layout: Layout, args: argparse.Namespace
) -> None:
    """Store the top accounts and repositories of every period in a log of dashboard requests."""
    requests = spark.read.schema(schemas.DASHBOARD_REQUEST).parquet(args.requests)
    summaries.precompute_rankings(requests, _events(spark, layout), layout)


def old_versions(spark: SparkSession, layout: Layout, args: argparse.Namespace) -> None:
    """Print the paths that only superseded table versions need, for a retention job to remove."""
    for table in [
        *reports.get_stored_tables(spark, layout).values(),
        *reports.get_state_tables(spark, layout),
    ]:
        for folder in table.superseded(args.keep):
            print(folder)


def sql(spark: SparkSession, layout: Layout, args: argparse.Namespace) -> None:
    """Run a Spark SQL query over the lake and the stored tables."""
    parameters = dict(parameter.split("=", 1) for parameter in args.parameter)
    _write_or_show(
        reports.run_read_only_query(spark, layout, args.statement, parameters),
        args.output,
    )


def _events(spark: SparkSession, layout: Layout) -> DataFrame:
    return event_table.get_event_table(spark, layout).read()


def _report_violations(faults: DataFrame) -> int:
    """Show the first faults, and give the exit code that tells a scheduler whether there are any."""
    if faults.isEmpty():
        return 0
    faults.show(truncate=False)
    return 1


def _write_or_show(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="forgepulse", description=__doc__)
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="override a Spark setting",
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    day = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    moment = {
        "type": datetime.fromisoformat,
        "metavar": "TIME",
        "required": True,
        "help": "ISO-8601, UTC by default",
    }
    some_hours = {"nargs": "+", "metavar": "YYYY-MM-DD-H", "help": "only these hours"}
    opening = {
        "nargs": "+",
        "default": [],
        "metavar": "PARQUET",
        "help": "names and counts to start from",
    }
    output = {
        "help": "a new folder for the whole result; without it the first rows are shown"
    }

    def job(run: Callable[..., int | None], **options: dict) -> argparse.ArgumentParser:
        command = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        for name, option in options.items():
            command.add_argument(f"--{name.replace('_', '-')}", **option)
        places = command.add_argument_group("folders and table names")
        places.add_argument(
            "--root", required=True, help="holds every folder that is not given below"
        )
        for field in fields(Layout):
            places.add_argument(f"--{field.name.replace('_', '-')}")
        return command

    for plain in (rebuild_counts, flatten, compact, resume_load, dedupe_events):
        job(plain)
    for audit in (reconcile, missing_hours):
        job(audit)
    parts = {
        "nargs": "+",
        "choices": restore.RESTORE_FUNCTIONS,
        "default": list(restore.RESTORE_FUNCTIONS),
    }
    job(restore_snapshot, parts=parts).add_argument("snapshot")
    job(
        hourly,
        run_time=moment,
        missing_ok={"action": "store_true", "help": "succeed if the file has not come"},
    )
    job(
        backfill,
        first=moment,
        last=moment,
        hours_per_commit={"type": int, "default": 24},
    )
    job(validate_counts, hours=some_hours)
    job(merge_counts, hour={"required": True, "metavar": "YYYY-MM-DD-H"})
    job(accumulate_counts, hours=some_hours, opening=opening)
    job(log_count_changes, opening=opening)
    job(schema_drift, hours=some_hours)
    job(
        land,
        hours=some_hours,
        strict={"action": "store_true", "help": "let one bad line fail its hour"},
    )
    job(load_events, hours=some_hours)
    job(reload_day, day={**day, "required": True})
    job(
        refresh_summary,
        hours=some_hours,
        rebuild={"action": "store_true", "help": "after a repair of the events"},
    )
    job(ingest_and_serve, today={**day, "required": True})
    for page in (activity_page, summary_page):
        job(page, today={**day, "required": True}, start=day, end=day, event_type={})
    job(rankings, today={**day, "required": True}, start=day, end=day)
    job(
        compact_events,
        start=day,
        end=day,
        target_bytes={"type": int, "default": compaction.TARGET_FILE_BYTES},
    )
    job(redeliver).add_argument("corrected", help="a folder of corrected hour files")
    job(replay_quarantine).add_argument(
        "repairs", help="Parquet rows of line_id, file_name, line, replaces_line_id"
    )
    job(popularity_page, base_url={"required": True})
    per_batch = {"type": int, "help": "hours in a batch, or dates for live-panels"}
    job(stream, per_batch=per_batch).add_argument("name", choices=STREAMS)
    job(report, today=day).add_argument("name", choices=reports.REPORT_NAMES)
    job(current_names)
    job(
        sample,
        fraction={"type": float, "default": 0.1},
        seed={"type": int, "default": 0},
    )
    for from_log in (precompute_rankings, prepare_pages):
        job(from_log, requests={"required": True, "metavar": "PARQUET"})
    job(
        old_versions,
        keep={
            "type": int,
            "default": 24,
            "help": "versions to spare for running readers",
        },
    )
    parameter = {
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "the value of a :NAME marker",
    }
    job(sql, output=output, parameter=parameter).add_argument("statement")

    commands.add_parser(
        "queries", help="List the queries that can be run on a snapshot folder."
    )
    query = commands.add_parser("query", help="Run a query on a snapshot folder.")
    query.add_argument("name", choices=QUERIES, metavar="NAME")
    query.add_argument("snapshot")
    query.add_argument("--output", **output)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code."""
    args = _build_parser().parse_args(argv)
    if args.command == "queries":
        print("\n".join(f"{name}: {query.__doc__}" for name, query in QUERIES.items()))
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("forgepulse").setLevel(logging.INFO)
    spark = spark or build_session(dict(setting.split("=", 1) for setting in args.conf))
    with scratch.job():
        if args.command == "query":
            _write_or_show(QUERIES[args.name](spark, args.snapshot), args.output)
            return 0
        overrides = {
            field.name: value
            for field in fields(Layout)
            if (value := getattr(args, field.name))
        }
        return args.run(spark, Layout.under(args.root, **overrides), args) or 0
