"""Load JSON feeds into typed tables, and report on businesses and their reviews."""

import argparse
import dataclasses
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from starsieve.jobs.dashboard import Dashboard
from starsieve.jobs.launches import LoadJob, LoadConfigError, run_configured_loads
from starsieve.jobs.upkeep import compact_reviews_by_month
from starsieve.operators.versions import get_latest_reviews
from starsieve.plans.catalog import all_plans
from starsieve.quality.drafting import (
    dotted_path,
    infer_schema,
    profile_fields,
    flag_omitted_fields,
)
from starsieve.rules import RULE_SETS
from starsieve.schema import SchemaError
from starsieve.sources.files import read_schema, scan_json_lines
from starsieve.sources.tables import SnapshotTable, TableError, open_table
from starsieve.sources.topics import open_topic
from starsieve.streaming import monitors
from starsieve.streaming.runner import StreamRun
from starsieve.streaming.sessions import ReviewerSessions

_TABLE_HELP = "a path, or catalog:<name>"
_TOPIC_HELP = "a folder, or kafka://<host:port>/<name>"
_CHECKPOINT_HELP = "the shared folder that keeps the stream's progress"
_INTERVAL_HELP = "keep the stream running, with a batch every '10 seconds' or the like"

_STREAMING_MONITORS = {
    "business-totals": monitors.BusinessTotals,
    "daily-trend": monitors.DailyTrend,
    "load-health": monitors.LoadHealth,
    "rating-bursts": monitors.RatingBursts,
    "sessions": ReviewerSessions,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 1 on a schema, table or load config error."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("starsieve").setLevel(logging.INFO)
    try:
        arguments.run(arguments)
    except (LoadConfigError, SchemaError, TableError) as error:
        print(f"starsieve: {error}", file=sys.stderr)
        return 1
    return 0


def _run_load(arguments: argparse.Namespace) -> None:
    """Load files or a topic into a typed table and an error table, or publish files to a topic."""
    settings = {
        field.name: getattr(arguments, field.name)
        for field in dataclasses.fields(LoadJob)
    }
    LoadJob(**settings).run(_get_spark_session())


def _run_config(arguments: argparse.Namespace) -> None:
    """Run the load jobs defined in a configuration file."""
    results = run_configured_loads(
        _get_spark_session(), arguments.config_path
    ).collect()
    for job_name, status, n_typed, n_errors in results:
        print(f"{job_name}: {status}; {n_typed} typed rows, {n_errors} error rows")
    rejected_jobs = [row["launch"] for row in results if row["status"] == "refused"]
    if rejected_jobs:
        raise LoadConfigError(f"refused {', '.join(rejected_jobs)}")


def _run_monitor(arguments: argparse.Namespace) -> None:
    """Run a streaming monitor that updates a result table from the review topic."""
    spark = _get_spark_session()
    schema = read_schema(spark, arguments.schema_path)
    rules = RULE_SETS[arguments.rules]
    validated_stream = monitors.checked_deliveries(
        open_topic(spark, arguments.topic), schema, rules
    )
    monitor = _STREAMING_MONITORS[arguments.result](spark, arguments.output)
    stream_run = StreamRun(arguments.checkpoint, arguments.interval)
    monitor.follow(validated_stream, stream_run).awaitTermination()


def _run_compaction(arguments: argparse.Namespace) -> None:
    """Compact the loaded reviews into a table partitioned by month."""
    spark = _get_spark_session()
    reviews = open_table(spark, arguments.reviews).read()
    selected_reviews = get_latest_reviews(reviews) if arguments.latest_only else reviews
    compact_reviews_by_month(selected_reviews, SnapshotTable(spark, arguments.output))


def _refresh_dashboard(arguments: argparse.Namespace) -> None:
    """Refresh the dashboard's tables from the loaded businesses and reviews."""
    spark = _get_spark_session()
    tables = (
        open_table(spark, name).read()
        for name in (arguments.businesses, arguments.reviews)
    )
    Dashboard(spark, arguments.output).refresh(*tables)


def _print_draft_schema(arguments: argparse.Namespace) -> None:
    """Print a draft schema inferred from JSON-lines files, and warn about omitted fields."""
    lines = scan_json_lines(_get_spark_session(), arguments.input_path)
    field_profile = profile_fields(lines)
    draft_schema = infer_schema(lines, field_profile)
    print(draft_schema.to_json(indent=2))
    omitted_fields = (
        flag_omitted_fields(field_profile, draft_schema)
        .filter("left_out")
        .select(dotted_path(), "n_values")
    )
    for path, n_values in omitted_fields.toLocalIterator():
        print(
            f"starsieve: left out {path!r}, which has {n_values} values",
            file=sys.stderr,
        )


def _list_plans(arguments: argparse.Namespace) -> None:
    """List the built-in jobs and reports."""
    for name, plan in all_plans().items():
        print(f"{name}: {plan.__doc__}")


def _run_plan(arguments: argparse.Namespace) -> None:
    """Run a built-in job or report on a dataset folder."""
    result = all_plans()[arguments.name](_get_spark_session(), arguments.data_dir)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(truncate=60)


def _get_spark_session() -> SparkSession:
    return SparkSession.builder.appName("starsieve").getOrCreate()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starsieve", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None]
    ) -> Callable:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser.add_argument

    add_argument = add_command("load", _run_load)
    add_argument("--schema-path", required=True, help="the schema document")
    add_argument("--table", required=True, help=f"the typed table: {_TABLE_HELP}")
    add_argument("--error-table", required=True, help=f"the error table: {_TABLE_HELP}")
    add_argument("--input-path", help="the JSON-lines files to load or to publish")
    add_argument(
        "--publish-topic",
        help=f"publish the files here instead of loading them: {_TOPIC_HELP}",
    )
    add_argument("--read-topic", help=f"load this topic: {_TOPIC_HELP}")
    add_argument(
        "--watch-folder", help="load each file that arrives in this folder, once"
    )
    add_argument("--checkpoint", help=_CHECKPOINT_HELP)
    add_argument("--interval", help=_INTERVAL_HELP)
    add_argument(
        "--rules", choices=RULE_SETS, help="default: batch for files, stream for topics"
    )
    add_argument(
        "--error-detail",
        action="store_true",
        help="also store each reject's cause and input",
    )
    add_argument("--load-id", help="a name that makes a load of files safe to repeat")

    add_command("run-config", _run_config)("config_path", help="the JSON configuration")

    add_argument = add_command("live", _run_monitor)
    add_argument("result", choices=_STREAMING_MONITORS)
    add_argument("--topic", required=True, help=_TOPIC_HELP)
    add_argument("--schema-path", required=True, help="the review schema document")
    add_argument("--output", required=True, help="the folder of the result table")
    add_argument("--checkpoint", required=True, help=_CHECKPOINT_HELP)
    add_argument("--interval", help=_INTERVAL_HELP)
    add_argument("--rules", choices=RULE_SETS, default="stream")

    add_argument = add_command("compact", _run_compaction)
    add_argument("--reviews", required=True, help=_TABLE_HELP)
    add_argument("--output", required=True, help="the folder of the new table")
    add_argument(
        "--latest-only", action="store_true", help="keep one version of each review"
    )

    add_argument = add_command("dashboard", _refresh_dashboard)
    add_argument("--businesses", required=True, help=_TABLE_HELP)
    add_argument("--reviews", required=True, help=_TABLE_HELP)
    add_argument("--output", required=True, help="the folder of the panel tables")

    add_command("draft-schema", _print_draft_schema)(
        "input_path", help="the JSON-lines files"
    )

    add_command("plans", _list_plans)

    add_argument = add_command("plan", _run_plan)
    add_argument(
        "name", choices=all_plans(), metavar="name", help="see the command 'plans'"
    )
    add_argument("data_dir", help="the dataset folder")
    add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing it",
    )
    return parser
