"""Command-line interface. Each command is a standalone run that a scheduler can launch and retry on failure."""

import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from wardhouse.catalog import JOBS, WAREHOUSE_REPORTS
from wardhouse.errors import WardhouseError
from wardhouse.plans.load import PUBLISHED_TABLES, load_warehouse
from wardhouse.plans.policy import LoadPolicy
from wardhouse.plans.refresh import refresh_warehouse
from wardhouse.plans.state import LoadState
from wardhouse.quality.restore import build_restore_report
from wardhouse.quality.warehouse import verify_warehouse
from wardhouse.reports import summaries
from wardhouse.runtime.session import build_session
from wardhouse.schema.production import CHANGE_FEED
from wardhouse.schema.star import get_star_tables
from wardhouse.sources.dump import ingest_dump, read_dump_files
from wardhouse.sources.extract import (
    read_feed,
    read_verified_extract,
    stream_table,
    verify_schemas,
)
from wardhouse.sources.namespaces import (
    STAR_SCHEMA,
    register_delivery,
    register_snapshot,
)
from wardhouse.sources.store import Store
from wardhouse.streaming.warehouse import stream_warehouse_refresh


def load(options: Namespace) -> None:
    """Load or reload the warehouse from a full extract."""
    store = _open_store(options.warehouse)
    policy = LoadPolicy(business_keys=options.business_keys)
    load_warehouse(
        store,
        read_verified_extract(store.spark, options.delivery),
        options.date,
        policy=policy,
    )


def refresh(options: Namespace) -> None:
    """Apply the changes received since the last successful load."""
    store = _open_store(options.warehouse)
    verify_schemas(store.spark, options.delivery, [CHANGE_FEED])
    refresh_warehouse(store, read_feed(store.spark, options.delivery), options.through)


def stream(options: Namespace) -> None:
    """Apply change feed files as they arrive."""
    store = _open_store(options.warehouse)
    feed_df = stream_table(
        store.spark, options.delivery, CHANGE_FEED, options.files_per_batch
    )
    stream_warehouse_refresh(store, feed_df, options.every).awaitTermination()


def summarize(options: Namespace) -> None:
    """Build or update the summary tables."""
    store = _open_store(options.warehouse)
    summaries.update_monthly_summary(store)
    summaries.update_patient_sketches(store)
    summaries.update_pair_summary(store)


def verify(options: Namespace) -> None:
    """Validate all warehouse constraints."""
    star = _open_store(options.warehouse).latest()
    verify_warehouse(star, get_star_tables(LoadState.of(star).business_keys))
    print("All constraints hold")


def report(options: Namespace) -> None:
    """Run a report against the warehouse."""
    _write_or_show(
        WAREHOUSE_REPORTS[options.report](_open_store(options.warehouse).latest()),
        options,
    )


def sql(options: Namespace) -> None:
    """Run a Spark SQL query over warehouse tables (NAME or star_schema.NAME) and source tables (production.NAME)."""
    star = _open_store(options.warehouse).latest()
    query_text = options.query.lower()
    star.create_views()
    if STAR_SCHEMA in query_text:
        register_snapshot(
            star,
            (
                table
                for table in PUBLISHED_TABLES
                if table.name in star and table.name in query_text
            ),
        )
    if options.production:
        register_delivery(star.spark, options.production)
    _write_or_show(star.spark.sql(options.query), options)


def restore(options: Namespace) -> None:
    """Restore the production tables from a directory of SQL dump files."""
    store = _open_store(options.target)
    _write_or_show(
        build_restore_report(
            ingest_dump(
                store, read_dump_files(store.spark, options.dump), enforce_keys=True
            )
        ),
        options,
    )


def run(options: Namespace) -> None:
    """Run a built-in job on an input directory."""
    _write_or_show(JOBS[options.job](build_session(), options.delivery), options)


def jobs(options: Namespace) -> None:
    """List the built-in jobs."""
    for name, job in JOBS.items():
        print(f"{name:34} {job.__doc__}")


_ARGUMENTS = {
    "delivery": {"help": "folder with a <table>.parquet for each table"},
    "warehouse": {"help": "root folder of the warehouse"},
    "dump": {"help": "folder of SQL text files"},
    "target": {"help": "root folder for the restored tables"},
    "query": {"help": "the SQL text"},
    "job": {
        "choices": JOBS,
        "metavar": "job",
        "help": "a name that the jobs command lists",
    },
    "report": {
        "choices": WAREHOUSE_REPORTS,
        "metavar": "report",
        "help": "one of: %(choices)s",
    },
    "--date": {
        "type": date.fromisoformat,
        "default": date.today(),
        "help": "day of the extract; today by default",
    },
    "--through": {
        "type": date.fromisoformat,
        "help": "last load day to apply; the feed's last by default",
    },
    "--every": {
        "help": "keep running at this interval, such as '10 minutes', instead of stopping when caught up"
    },
    "--files-per-batch": {"type": int, "help": "the most files to take in one batch"},
    "--business-keys": {
        "action": "store_true",
        "help": "identify patients by record number and specialties by code",
    },
    "--production": {
        "metavar": "DELIVERY",
        "help": "the delivery whose tables the query names as production.NAME",
    },
    "--output": {
        "help": "new folder for the whole result as Parquet; without it the first rows are printed"
    },
}

_COMMANDS: dict[Callable[[Namespace], None], tuple[str, ...]] = {
    load: ("delivery", "warehouse", "--date", "--business-keys"),
    refresh: ("delivery", "warehouse", "--through"),
    stream: ("delivery", "warehouse", "--every", "--files-per-batch"),
    summarize: ("warehouse",),
    verify: ("warehouse",),
    report: ("report", "warehouse", "--output"),
    sql: ("query", "warehouse", "--production", "--output"),
    restore: ("dump", "target", "--output"),
    run: ("job", "delivery", "--output"),
    jobs: (),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, or 1 if it raises a ``WardhouseError``."""
    parser = ArgumentParser(
        prog="wardhouse", description="A hospital encounter warehouse on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, arg_names in _COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for name in arg_names:
            subparser.add_argument(name, **_ARGUMENTS[name])

    options = parser.parse_args(argv)
    try:
        options.command(options)
    except WardhouseError as error:
        print(f"wardhouse: {error}", file=sys.stderr)
        return 1
    return 0


def _open_store(root: str) -> Store:
    return Store(build_session(), root)


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(truncate=False)
