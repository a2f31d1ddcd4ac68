"""Load, maintain and query a clickstream warehouse."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Iterable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession

from funnelmart.errors import DataQualityError, DeliveryError
from funnelmart.functions.times import Period
from funnelmart.jobs import audit, corrections, ingest, maintenance, publish, runs
from funnelmart.jobs.rules import Rules
from funnelmart.plans.dashboard import DEFAULT_PERIOD, Selection
from funnelmart.plans.staging import PropertyPolicy
from funnelmart.queries.index import MODELS, REPORTS
from funnelmart.runtime import cleanup_scratch
from funnelmart.schemas import RAW_CATEGORY_TREE, RAW_EVENTS, REJECTED_LINES
from funnelmart.session import build_session
from funnelmart.sources.delivery import CATEGORY_TREE
from funnelmart.sources.jdbc import Database
from funnelmart.sources.warehouse import Warehouse
from funnelmart.streaming import live, loading
from funnelmart.streaming.inbox import Inbox

STREAMS = {
    "events": loading.stream_events,
    "properties": loading.stream_properties,
    "event-log": loading.stream_event_log,
    "unique-events": loading.stream_unique_events,
    "parent-funnel": live.stream_parent_funnel,
    "view-counts": live.stream_view_counts,
    "sessions": live.stream_sessions,
    "cart-outcomes": live.stream_cart_outcomes,
}

Arguments = argparse.Namespace


def _parse_settings(lines: Iterable[str]) -> dict[str, str]:
    return dict(line.split("=", 1) for line in lines if line.strip())


def _build_rules(args: Arguments) -> Rules:
    return Rules(args.strict, PropertyPolicy(args.property_policy), args.multiline)


def _report_checks(reports: Iterable[runs.RunReport]) -> int:
    """Print the runs' checks; the code is 1 if any failed."""
    checks = [check for report in reports for check in report.checks]
    for check in checks:
        verdict = "passed" if check.passed else "FAILED"
        print(
            f"{check.ingestion_date} {check.check_name} {verdict}: {check.observed}, expected {check.expected}"
        )
    return int(not all(check.passed for check in checks))


def _full(warehouse: Warehouse, args: Arguments) -> int:
    """Load a whole delivery as one batch, build the marts and run the checks."""
    return _report_checks(
        [
            runs.run_full(
                warehouse, args.source, args.date, args.skip_static, _build_rules(args)
            )
        ]
    )


def _daily(warehouse: Warehouse, args: Arguments) -> int:
    """Load each file's next chunk, update what it touches and run the checks."""
    return _report_checks(
        [
            runs.run_daily(
                warehouse,
                args.source,
                args.date,
                args.chunk_size,
                args.reset,
                _build_rules(args),
            )
        ]
    )


def _backfill(warehouse: Warehouse, args: Arguments) -> int:
    """Rebuild staging and marts by replaying raw batches."""
    return _report_checks(
        runs.backfill(warehouse, args.first, args.last, _build_rules(args))
    )


def _validate(warehouse: Warehouse, args: Arguments) -> int:
    """Quarantine a delivery's bad records without loading anything."""
    ingest.validate_files(warehouse, args.source, args.date, rules=_build_rules(args))
    rejected = warehouse[REJECTED_LINES].read(ingestion_date=[args.date])
    rejected.groupBy("file_name", "bad_column").count().show()
    return int(not rejected.isEmpty())


def _correct(warehouse: Warehouse, args: Arguments) -> int:
    """Replace event batches with corrected ones and restate the facts."""
    corrected = warehouse.spark.read.schema(RAW_EVENTS.schema).parquet(args.events)
    changes = corrections.correct_event_batches(
        warehouse, corrected, args.withdraw, _build_rules(args)
    )
    changes.groupBy("change").count().show()
    return 0


def _retract(warehouse: Warehouse, args: Arguments) -> int:
    """Undo a batch, and restore what it overwrote or hid."""
    corrections.retract_batch(warehouse, args.date, _build_rules(args))
    return 0


def _erase(warehouse: Warehouse, args: Arguments) -> int:
    """Remove visitors from all tables and restate their days."""
    maintenance.erase_visitors(warehouse, warehouse.spark.read.parquet(args.requests))
    return 0


def _audit(warehouse: Warehouse, args: Arguments) -> int:
    """Compare staging and marts with what the raw layer implies."""
    summary = audit.audit(warehouse, _build_rules(args))
    summary.show()
    return int(not summary.filter("NOT passed").isEmpty())


def _compact(warehouse: Warehouse, args: Arguments) -> int:
    """Merge the small pieces that streams and upserts have left."""
    maintenance.compact(warehouse)
    return 0


def _tree(warehouse: Warehouse, args: Arguments) -> int:
    """Load a delivery's category tree alone and apply it to all items."""
    edition = ingest.validate_files(
        warehouse, args.source, args.date, [CATEGORY_TREE], _build_rules(args)
    )[RAW_CATEGORY_TREE]
    corrections.load_tree_edition(warehouse, edition, _build_rules(args))
    print(f"{corrections.reparent_items(warehouse).count()} items moved")
    return 0


def _stream(warehouse: Warehouse, args: Arguments) -> int:
    """Keep tables current from arriving Parquet files."""
    STREAMS[args.name](warehouse, Inbox(args.inbox, args.files_per_batch, args.poll))
    return 0


def _dashboard(warehouse: Warehouse, args: Arguments) -> int:
    """Write the data of every dashboard panel."""
    selection = Selection(
        Period(args.first, args.last),
        args.event_types or None,
        args.parents or None,
        args.exact,
    )
    publish.refresh_dashboard(warehouse, selection, args.output)
    return 0


def _validate_query_options(query: Callable, **options) -> dict:
    """The ``options`` that were given. Giving one that the query does not take is an error."""
    given = {name: value for name, value in options.items() if value is not None}
    if unknown := given.keys() - inspect.signature(query).parameters.keys():
        raise SystemExit(f"{query.__name__} takes no --{min(unknown)}")
    return given


def _report(warehouse: Warehouse, args: Arguments) -> int:
    """Write one report on the stored tables."""
    query = REPORTS[args.name]
    options = _validate_query_options(
        query, period=args.period and Period(*args.period)
    )
    query(warehouse.spark, warehouse.root, **options).write.parquet(args.output)
    return 0


def _train(warehouse: Warehouse, args: Arguments) -> int:
    """Train a model on the stored tables, and write it with its results."""
    query = MODELS[args.name]
    query(
        warehouse.spark,
        warehouse.root,
        args.output,
        **_validate_query_options(query, holdout=args.holdout),
    )
    return 0


def _publish(warehouse: Warehouse, args: Arguments) -> int:
    """Copy the dashboard's marts to a relational database."""
    lines = args.options_file.read_text().splitlines() if args.options_file else []
    database = Database(args.url, _parse_settings(lines), args.connections)
    for table, n_rows in publish.publish_marts(
        warehouse, database, args.prefix
    ).items():
        print(f"{table}: {n_rows} rows")
    return 0


def _sql(warehouse: Warehouse, args: Arguments) -> int:
    """Run Spark SQL over the tables, named like dm.fact_daily_events."""
    warehouse.register(
        [
            spec
            for spec in maintenance.EVERY_TABLE
            if spec.name in args.statement.lower()
        ]
    )
    warehouse.spark.sql(args.statement).show(args.rows, truncate=False)
    return 0


def build_parser() -> argparse.ArgumentParser:
    """The parser, with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="funnelmart", description=__doc__)
    parser.add_argument(
        "--warehouse", required=True, help="the folder that holds the tables"
    )
    parser.add_argument(
        "--cores", type=int, help="run on this many local cores instead of a cluster"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subcommands = parser.add_subparsers(required=True, metavar="JOB")
    day = date.fromisoformat

    delivery = argparse.ArgumentParser(add_help=False)
    delivery.add_argument("source", help="the folder with the CSV files")
    today = argparse.ArgumentParser(add_help=False)
    today.add_argument(
        "--date",
        type=day,
        default=date.today(),
        help="the batch date; today by default",
    )
    rules = argparse.ArgumentParser(add_help=False)
    rules.add_argument(
        "--strict", action="store_true", help="fail on rows that would be quarantined"
    )
    rules.add_argument(
        "--multiline", action="store_true", help="let quoted CSV fields span lines"
    )
    policies = [policy.value for policy in PropertyPolicy]
    rules.add_argument(
        "--property-policy", choices=policies, default=PropertyPolicy.LAST_BATCH.value
    )

    def command(job, *shared: argparse.ArgumentParser):
        subparser = subcommands.add_parser(
            job.__name__.lstrip("_"), help=job.__doc__, parents=shared
        )
        subparser.set_defaults(job=job)
        return subparser.add_argument

    option = command(_full, delivery, today, rules)
    option(
        "--skip-static", action="store_true", help="leave the category tree as it is"
    )

    option = command(_daily, delivery, rules)
    option("--date", type=day, required=True, help="the batch date")
    option(
        "--chunk-size",
        type=int,
        default=ingest.DEFAULT_CHUNK_SIZE,
        help="lines to take of each file",
    )
    option("--reset", action="store_true", help="read every file from its start again")

    option = command(_backfill, rules)
    option("--first", type=day, default=date.min, help="the first batch date to replay")
    option("--last", type=day, default=date.max, help="the last batch date to replay")

    command(_validate, delivery, today, rules)
    command(_tree, delivery, today, rules)

    option = command(_correct, rules)
    option(
        "events",
        help="Parquet files of raw events; each ingestion_date in them replaces that batch",
    )
    option(
        "--withdraw",
        type=day,
        nargs="+",
        default=[],
        help="batch dates to replace with nothing",
    )

    command(_retract, rules)("date", type=day, help="the batch date")
    command(_erase)("requests", help="Parquet files with a visitorid column")
    command(_audit, rules)
    command(_compact)

    option = command(_stream)
    option("name", choices=STREAMS)
    option(
        "inbox", help="the folder into which files with the raw table's columns arrive"
    )
    option("--files-per-batch", type=int, default=Inbox.files_per_batch)
    option(
        "--poll", help="keep running and look for files this often, such as '1 minute'"
    )

    option = command(_dashboard)
    option("output", help="a new folder for the panels")
    option(
        "--first",
        type=day,
        default=DEFAULT_PERIOD.first_day,
        help="the first day shown",
    )
    option(
        "--last", type=day, default=DEFAULT_PERIOD.last_day, help="the last day shown"
    )
    option(
        "--event-types",
        nargs="*",
        default=Selection.event_types,
        help="name none to select all",
    )
    option("--parents", nargs="*", help="parent category labels; all by default")
    option(
        "--exact",
        action="store_true",
        help="match whole types and labels, not parts of them",
    )

    option = command(_report)
    option("name", choices=REPORTS, metavar="name", help="one of %(choices)s")
    option("output", help="a new folder for the Parquet files")
    option(
        "--period",
        type=day,
        nargs=2,
        metavar=("FIRST", "LAST"),
        help="for the reports that cover a range of days",
    )

    option = command(_train)
    option("name", choices=MODELS, metavar="name", help="one of %(choices)s")
    option("output", help="a new folder for the model, its results and its report")
    option(
        "--holdout",
        type=day,
        help="the first day not to learn from, for the models that are tested on later days",
    )

    option = command(_publish)
    option("url", help="the database's JDBC address")
    option(
        "--options-file",
        type=Path,
        help="Spark JDBC options such as user and password, one key=value per line",
    )
    option("--prefix", default="", help="put before each table name, such as 'dm.'")
    option("--connections", type=int, default=Database.connections)

    option = command(_sql)
    option("statement")
    option("--rows", type=int, default=100, help="how many rows to show")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one job and return the exit code: 1 if a check failed, 2 if the input was refused."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("funnelmart").setLevel(logging.INFO)
    warehouse = Warehouse(
        spark or build_session(args.cores, _parse_settings(args.conf)), args.warehouse
    )
    try:
        return args.job(warehouse, args)
    except (DataQualityError, DeliveryError, FileNotFoundError) as refusal:
        print(f"funnelmart: {refusal}", file=sys.stderr)
        return 2
    finally:
        if spark is None:
            cleanup_scratch(warehouse.spark)
