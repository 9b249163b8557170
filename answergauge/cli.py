"""Command-line interface for answergauge.

The exit code is 0 on success, 1 if the data failed a check, and 2 if the job could not run.
"""

import argparse
import inspect
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial
from importlib import import_module

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from answergauge.errors import ConfigurationError, JobError
from answergauge.incremental.batches import apply_deliveries
from answergauge.incremental.stored import KEYED_MODELS, read_models
from answergauge.incremental.tables import (
    INCREMENTAL_TABLE_METADATA_KEY,
    CurrentMart,
    Maintained,
)
from answergauge.jobs import backfill, build, extracts, load, retention, serve, validate
from answergauge.jobs.audit import STAGES, Audit
from answergauge.jobs.recompute import recompute_marts
from answergauge.jobs.refresh import Refresh
from answergauge.plans.deliveries import (
    DIMENSIONS,
    build_next_snapshot,
    drop_future_events,
)
from answergauge.plans.enrichment import busy_parents
from answergauge.plans.marts import MARTS
from answergauge.plans.models import HistoryModels, Models, WindowModels
from answergauge.quality import checks, profile
from answergauge.quality.rules import CHECKS
from answergauge.reports.answers import Selection, north_star, risk_queue
from answergauge.scratch import checkpoint
from answergauge.session import get_spark
from answergauge.sources.csv_records import CsvFiles
from answergauge.sources.receipts import read_receipt, write_receipt
from answergauge.sources.store import Store
from answergauge.sources.tables import Tables, read_deliveries, read_snapshot
from answergauge.streaming import alerts
from answergauge.streaming.feeds import read_feed
from answergauge.streaming.latency import HourlyLatency
from answergauge.streaming.sinks import start_table_stream

MAX_DISPLAY_ROWS = 50
QUERY_PACKAGES = (
    "plans",
    "reports",
    "quality",
    "jobs",
    "incremental",
    "streaming",
    "learning",
)

INCREMENTAL_TABLES: dict[str, Callable[[Store], Maintained]] = {
    **KEYED_MODELS,
    **{name: partial(CurrentMart, name=name) for name in MARTS},
    "hourly_latency": HourlyLatency,
}

OPTIONS = {
    "--data": {"help": "folder with the raw_*.parquet and incoming_*.parquet tables"},
    "--files": {"help": "folder of CSV exports, named or grouped by source"},
    "--feeds": {
        "help": "folder with one subfolder per source, in which Parquet files land"
    },
    "--output": {"help": "folder that the job publishes into"},
    "--marts": {"help": "folder with the published marts; never changed"},
    "--store": {"help": "folder that a job has published into"},
    "--models": {
        "action": "append",
        "help": "folder with stored models; repeat it if they lie in several",
    },
    "--keep-models": {
        "action": "store_true",
        "help": "from now on also store the models behind the marts",
    },
    "--cutoff": {
        "type": datetime.fromisoformat,
        "help": "comments from before this time expire; UTC by default",
    },
    "--receipt": {"help": "path of the JSON receipt"},
    "--save": {"help": "new folder for the whole result as Parquet"},
    "--table": {"choices": list(INCREMENTAL_TABLES)},
    "--name": {"help": "leave out to list the names"},
    "--statement": {
        "help": "a query that names models, such as enrich_events or quality_weekly"
    },
    "--list": {
        "choices": CHECKS,
        "metavar": "CHECK",
        "help": "also show this check's violations",
    },
    "--anchor-date": {
        "type": date.fromisoformat,
        "help": "last day reported; default: of the latest event",
    },
    "--week": {
        "type": date.fromisoformat,
        "action": "append",
        "help": "Monday of an anchor week",
    },
    "--stage": {"choices": STAGES, "action": "append", "help": "run only this stage"},
    "--accept": {
        "action": "store_true",
        "help": "first keep the last audit's receipts as the right ones",
    },
    "--with-deliveries": {
        "action": "store_true",
        "help": "add the incoming tables to the snapshot",
    },
    "--every": {"help": "keep running at this interval, such as '5 minutes'"},
    "--files-per-batch": {
        "type": int,
        "help": "most files of each source in one micro-batch",
    },
    "--database": {
        "help": "catalog database in which readers find the published marts by name"
    },
    "--tier": {"action": "append", "help": "keep this confidence tier; default: all"},
    "--plan": {"action": "append", "help": "keep this plan; default: all"},
    "--country": {"action": "append", "help": "keep this country; default: all"},
    "--keep": {
        "type": int,
        "default": 3,
        "help": "number of latest releases that must stay readable",
    },
}


def run_load(spark: SparkSession, args: Namespace) -> bool:
    """Load a directory of CSV exports into typed tables, quarantining malformed records."""
    csv_files = CsvFiles.in_folder(spark, args.files)
    store = Store(spark, args.output)
    load.load_files(csv_files, store)
    _show(
        load.summarize_file_loads(csv_files.listing, store).orderBy(
            "rejected_count", ascending=False
        )
    )
    return _is_empty(csv_files.skipped, "skipped files")


def run_build(spark: SparkSession, args: Namespace) -> bool:
    """Build and check the models, then publish the marts unless a check reports an error."""
    store = build.mart_store(spark, args.output, args.database, args.keep_models)
    build_result = build.refresh(
        read_snapshot(spark, args.data), store, args.anchor_date
    )
    _show(build.build_summary(build_result, store))
    return not build_result.is_blocked


def run_build_from_files(spark: SparkSession, args: Namespace) -> bool:
    """Load a directory of CSV exports into OUTPUT/raw, then build, check and publish OUTPUT/marts."""
    csv_files = CsvFiles.in_folder(spark, args.files)
    if not _is_empty(csv_files.skipped, "skipped files"):
        return False
    build_result = build.refresh_from_files(
        csv_files, args.output, args.anchor_date, args.database
    )
    _show(north_star(build_result.models.marts["quality_weekly"]))
    return not build_result.is_blocked


def run_refresh(spark: SparkSession, args: Namespace) -> bool:
    """Validate new and quarantined deliveries, merge valid ones into OUTPUT/staged, check and publish OUTPUT/marts."""
    job = Refresh(spark, args.output, args.database, keep_models=args.keep_models)
    job.start(read_snapshot(spark, args.data))
    job.run(read_deliveries(spark, args.data))
    _show(job.report().orderBy("run_no", ascending=False))
    return not job.is_blocked


def run_check(spark: SparkSession, args: Namespace) -> bool:
    """Run all data quality checks on a fresh build or the marts in MARTS. Only errors fail the command."""
    stored_marts = (
        validate.read_stored_marts(Store(spark, args.marts)) if args.marts else {}
    )
    models = HistoryModels.prepare(
        _load_current_snapshot(spark, args), args.anchor_date
    )
    models.store_marts(Store(spark), stored_marts)
    results = checks.run_checks(models.for_checks())
    _show(checks.results_to_dataframe(spark, results))
    if args.list:
        _show(
            checks.find_violations(
                args.list, models.for_checks(), [*models.busy, *models.much_rated]
            )
        )
    return all(result.status != "error" for result in results)


def run_check_stored(spark: SparkSession, args: Namespace) -> bool:
    """Run all data quality checks on the eight stored models without rebuilding. Only errors fail the command."""
    models = read_models([Store(spark, path) for path in args.models])
    results = checks.check_stored(models, read_snapshot(spark, args.data))
    _show(checks.results_to_dataframe(spark, results))
    return all(result.status != "error" for result in results)


def run_profile(spark: SparkSession, args: Namespace) -> bool:
    """Profile the raw tables and write the results to a JSON receipt."""
    models = HistoryModels.prepare(read_snapshot(spark, args.data), needs_window=False)
    write_receipt(profile.source_profile(models), args.receipt)
    return True


def run_drift(spark: SparkSession, args: Namespace) -> bool:
    """Fail if the current data profile has drifted from the stored receipt."""
    stored_profile = read_receipt(spark, args.receipt, profile.RECEIPT_LEVELS)
    snapshot = read_snapshot(spark, args.data)
    if args.with_deliveries:
        snapshot = build_next_snapshot(snapshot, read_deliveries(spark, args.data))
    current_profile = profile.source_profile(
        HistoryModels.prepare(snapshot, needs_window=False)
    )
    return _is_empty(validate.detect_receipt_drift(stored_profile, current_profile))


def run_validate(spark: SparkSession, args: Namespace) -> bool:
    """Recompute the published marts independently and write a receipt if the results match."""
    published_marts = validate.read_marts(Store(spark, args.marts))
    expected_marts = recompute_marts(read_snapshot(spark, args.data), args.anchor_date)
    return _is_empty(
        validate.validate_marts(
            published_marts, expected_marts, args.receipt
        ).differences
    )


def run_reconcile(spark: SparkSession, args: Namespace) -> bool:
    """Fail if the published marts differ from a fresh build."""
    published_marts = validate.read_marts(Store(spark, args.marts))
    rebuilt_marts = WindowModels(_load_current_snapshot(spark, args)).marts
    return _is_empty(
        _write_and_reload(validate.reconcile(published_marts, rebuilt_marts), args.save)
    )


def run_audit(spark: SparkSession, args: Namespace) -> bool:
    """Profile, build and validate the data, then verify that the baseline receipts are up to date."""
    audit = Audit(spark, args.data, args.output)
    if args.accept:
        audit.accept_receipts()
    report_df = audit.run(
        [stage for stage in STAGES if stage in (args.stage or STAGES)]
    )
    _show(report_df)
    return report_df.where("status = 'failed'").isEmpty()


def run_extracts(spark: SparkSession, args: Namespace) -> bool:
    """Publish business reports and dashboard extracts from the published marts."""
    return _show(
        extracts.publish_extracts(Store(spark, args.marts), Store(spark, args.output))
    )


def run_risk_queue(spark: SparkSession, args: Namespace) -> bool:
    """Rank workspaces for outreach, optionally filtered by confidence tier, plan and country."""
    if bool(args.marts) == bool(args.database):
        raise ConfigurationError("pass either --marts or --database")
    mart = "workspace_health"
    health_df = (
        Store(spark, args.marts).read(mart)
        if args.marts
        else serve.read_served_mart(spark, args.database, mart)
    )
    queue_df = risk_queue(
        health_df, {"chosen": Selection(args.tier, args.plan, args.country)}
    )
    return _show(
        _write_and_reload(queue_df.drop("selection"), args.save).orderBy("position")
    )


def run_backfill(spark: SparkSession, args: Namespace) -> bool:
    """Backfill workspace risk scores for past anchor weeks. Defaults to all weeks with enough history."""
    return _show(
        backfill.backfill_risk(
            Models.of(spark, args.data), Store(spark, args.output), args.week
        )
    )


def run_update(spark: SparkSession, args: Namespace) -> bool:
    """Incrementally update a stored table with unprocessed daily deliveries."""
    table = INCREMENTAL_TABLES[args.table](Store(spark, args.output))
    apply_deliveries(
        table, read_snapshot(spark, args.data), read_deliveries(spark, args.data)
    )
    return True


def run_stream(spark: SparkSession, args: Namespace) -> bool:
    """Stream incoming event and feedback files into a stored table."""
    table = INCREMENTAL_TABLES[args.table](Store(spark, args.output))
    static_sources = [source for source in table.sources if source in DIMENSIONS]
    streams = {
        source: read_feed(
            spark, f"{args.feeds}/{source}", f"raw_{source}", args.files_per_batch
        )
        for source in table.sources
        if source not in static_sources
    }
    if not streams:
        raise ConfigurationError(
            f"{args.table} is not fed by a stream; use the update command"
        )
    if static_sources and not args.data:
        raise ConfigurationError(
            f"{args.table} needs --data for its {' and '.join(static_sources)}"
        )
    dimensions = {
        source: read_snapshot(spark, args.data)[source] for source in static_sources
    }
    start_table_stream(table, streams, dimensions, args.every).awaitTermination()
    return True


def run_stream_warnings(spark: SparkSession, args: Namespace) -> bool:
    """Stream incoming event delivery files and log data quality warnings."""
    models = Models.of(spark, args.data)
    events_dir = f"{args.feeds}/events"
    deliveries_df = read_feed(
        spark, events_dir, "incoming_events", args.files_per_batch
    )
    hot_keys = busy_parents(spark.read.schema(deliveries_df.schema).parquet(events_dir))
    warnings = alerts.source_warnings(
        deliveries_df, models.users, models.workspaces, hot_keys
    )
    alerts.log_warnings(warnings, args.output, args.every).awaitTermination()
    return True


def run_query(spark: SparkSession, args: Namespace) -> bool:
    """Run a named query against a data directory, or list the available queries."""
    queries = discover_queries()
    if args.name is None:
        print(
            "\n".join(
                f"{name}: {inspect.getdoc(query)}" for name, query in queries.items()
            )
        )
        return True
    if args.name not in queries or not args.data:
        raise ConfigurationError(
            "pass --data, and a --name that this command lists when given none"
        )
    query = queries[args.name]
    options = {"output": args.output} if args.output else {}
    if options and "output" not in inspect.signature(query).parameters:
        raise ConfigurationError(
            f"{args.name} publishes nothing; keep its result with --save"
        )
    return _show(_write_and_reload(query(spark, args.data, **options), args.save))


def run_sql(spark: SparkSession, args: Namespace) -> bool:
    """Run Spark SQL against published marts and a data directory's staged and enriched models."""
    if args.data:
        Models.of(spark, args.data).register_views()
    if args.marts:
        for name, mart_df in validate.read_marts(Store(spark, args.marts)).items():
            mart_df.createOrReplaceTempView(name)
    return _show(_write_and_reload(spark.sql(args.statement), args.save))


def run_show(spark: SparkSession, args: Namespace) -> bool:
    """Show a published table, or list the available tables."""
    store = Store(spark, args.store)
    incremental_name = store.notes.get(INCREMENTAL_TABLE_METADATA_KEY)
    if args.name is None:
        print("\n".join(sorted({*store.names(), incremental_name} - {None})))
        return True
    df = (
        INCREMENTAL_TABLES[incremental_name](store).read()
        if args.name == incremental_name
        else store.read(args.name)
    )
    return _show(_write_and_reload(df, args.save))


def run_expose(spark: SparkSession, args: Namespace) -> bool:
    """Register stored marts in a catalog database and keep them in sync with future releases."""
    store = Store(spark, args.marts)
    store.expose(args.database, list(validate.read_stored_marts(store)))
    store.publish()
    return True


def run_register(spark: SparkSession, args: Namespace) -> bool:
    """Register the current release of the three marts in a catalog database without writing to their store."""
    serve.register_marts(Store(spark, args.marts), args.database)
    return _show(serve.summarize_served_metrics(spark, args.database))


def run_erase_comments(spark: SparkSession, args: Namespace) -> bool:
    """Erase expired comments and deleted users' comments from stored raw feedback. Fail if older copies remain."""
    users_df = build_next_snapshot(
        read_snapshot(spark, args.data), read_deliveries(spark, args.data)
    )["users"]
    remaining_copies = retention.enforce_retention(
        Store(spark, args.store), users_df, args.cutoff
    )
    print("\n".join(remaining_copies))
    return not remaining_copies


def run_superseded(spark: SparkSession, args: Namespace) -> bool:
    """List store directories referenced only by old releases, without deleting them."""
    print("\n".join(Store(spark, args.store).superseded_folders(args.keep)))
    return True


_TRIGGER_OPTIONS = ["--every", "--files-per-batch"]

# Command name -> (handler, required options, optional options).
COMMANDS = {
    "load": (run_load, ["--files", "--output"], []),
    "build": (
        run_build,
        ["--data", "--output"],
        ["--anchor-date", "--database", "--keep-models"],
    ),
    "build-from-files": (
        run_build_from_files,
        ["--files", "--output"],
        ["--anchor-date", "--database"],
    ),
    "refresh": (run_refresh, ["--data", "--output", "--database"], ["--keep-models"]),
    "check": (
        run_check,
        ["--data"],
        ["--marts", "--with-deliveries", "--list", "--anchor-date"],
    ),
    "check-stored": (run_check_stored, ["--data", "--models"], []),
    "profile": (run_profile, ["--data", "--receipt"], []),
    "drift": (run_drift, ["--data", "--receipt"], ["--with-deliveries"]),
    "validate": (run_validate, ["--data", "--marts", "--receipt"], ["--anchor-date"]),
    "reconcile": (
        run_reconcile,
        ["--data", "--marts"],
        ["--with-deliveries", "--save"],
    ),
    "audit": (run_audit, ["--data", "--output"], ["--stage", "--accept"]),
    "extracts": (run_extracts, ["--marts", "--output"], []),
    "risk-queue": (
        run_risk_queue,
        [],
        ["--marts", "--database", "--tier", "--plan", "--country", "--save"],
    ),
    "backfill": (run_backfill, ["--data", "--output"], ["--week"]),
    "update": (run_update, ["--table", "--data", "--output"], []),
    "stream": (
        run_stream,
        ["--table", "--feeds", "--output"],
        ["--data", *_TRIGGER_OPTIONS],
    ),
    "stream-warnings": (
        run_stream_warnings,
        ["--feeds", "--data", "--output"],
        _TRIGGER_OPTIONS,
    ),
    "query": (run_query, [], ["--name", "--data", "--output", "--save"]),
    "sql": (run_sql, ["--statement"], ["--data", "--marts", "--save"]),
    "show": (run_show, ["--store"], ["--name", "--save"]),
    "expose": (run_expose, ["--marts", "--database"], []),
    "register": (run_register, ["--marts", "--database"], []),
    "erase-comments": (run_erase_comments, ["--store", "--data", "--cutoff"], []),
    "superseded": (run_superseded, ["--store"], ["--keep"]),
}


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in each package's ``queries`` module, keyed by name."""
    modules = [
        import_module(f"answergauge.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and name[0] != "_"
    }


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code."""
    parser = argparse.ArgumentParser(prog="answergauge", description=__doc__)
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a setting of the session",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, required, optional) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in (*required, *optional):
            subparser.add_argument(
                option, required=option in required, **OPTIONS[option]
            )
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("answergauge").setLevel(logging.INFO)
    try:
        spark_conf = {
            name: value
            for name, _, value in (setting.partition("=") for setting in args.conf)
        }
        return 0 if args.run(spark or get_spark(spark_conf), args) else 1
    except (JobError, AnalysisException) as error:
        print(f"answergauge: {error}", file=sys.stderr)
        return 2


def _load_current_snapshot(spark: SparkSession, args: Namespace) -> Tables:
    snapshot = read_snapshot(spark, args.data)
    return (
        build_next_snapshot(
            snapshot, drop_future_events(read_deliveries(spark, args.data))
        )
        if args.with_deliveries
        else snapshot
    )


def _write_and_reload(df: DataFrame, path: str | None) -> DataFrame:
    if path is None:
        return df
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _show(df: DataFrame) -> bool:
    df.show(MAX_DISPLAY_ROWS, truncate=60)
    return True


def _is_empty(findings_df: DataFrame, label: str = "differences") -> bool:
    findings_df = checkpoint(findings_df)
    if count := findings_df.count():
        _show(findings_df)
    print(f"{count} {label}")
    return count == 0
