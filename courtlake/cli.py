"""Operate a box-score warehouse: python -m courtlake WAREHOUSE COMMAND [options]."""

import argparse
import inspect
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame

from courtlake.bronze.documents import HeaderFix
from courtlake.bronze.retrieval import read_payload
from courtlake.functions.dates import strict_date
from courtlake.gold import building, refreshing
from courtlake.models import queries as model_queries
from courtlake.operators.counting import count_table_rows
from courtlake.plans import compaction, runs
from courtlake.plans.warehouse import Warehouse
from courtlake.quality import queries as quality_queries
from courtlake.quality import reconciliation
from courtlake.quality.operations import count_rejects_by_fault
from courtlake.reports import queries as report_queries
from courtlake.reports import summary
from courtlake.schemas import REJECTS, SNAPSHOTS
from courtlake.session import build_session
from courtlake.silver import loading, migrations
from courtlake.sources.recordings import read_responses

MAX_DISPLAY_ROWS = 50

REPORTS = {
    name: function
    for module in (report_queries, quality_queries, model_queries)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command. Its result is written to ``--output`` or, without that, previewed."""
    parser = _build_parser()
    options = parser.parse_args(arguments)
    if options.run is replay and options.first > options.last:
        parser.error("the first date lies after the last")
    warehouse = Warehouse(build_session(), options.warehouse)
    if options.run in (init, bootstrap, run_season):
        loading.create_tables(warehouse.silver)
    elif not warehouse.exists():
        parser.error(f"there is no warehouse at {warehouse.root}; start with init")

    try:
        result = options.run(warehouse, options)
    except runs.UnknownSeason as mistake:
        parser.error(str(mistake))
    if result is None:
        return
    if options.output:
        result.write.save(options.output, format=options.format)
    elif options.run is sql:
        result.show(MAX_DISPLAY_ROWS, truncate=False)
    else:
        order = ["sort_key"] if "sort_key" in result.columns else result.columns[:3]
        result.orderBy(order).show(MAX_DISPLAY_ROWS, truncate=False)


def init(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Create the stored tables that are absent, or start from an existing data folder."""
    if options.adopt:
        warehouse.adopt(options.adopt)


def bootstrap(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Take all recorded daily responses through every layer."""
    return runs.bootstrap(warehouse, _load_responses(warehouse, options))


def run_date(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Land, load and reconcile one date, and bring gold up to date."""
    outcomes = runs.run_daily_pipeline(
        warehouse, options.date, _load_responses(warehouse, options)
    )
    if outcomes.isEmpty():
        raise SystemExit(f"no league has a response or snapshot of {options.date}")
    return outcomes


def run_season(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Split whole-season responses into days, and process all of them."""
    return runs.run_season_pipeline(warehouse, _load_responses(warehouse, options))


def replay(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Process a date range again, if need be with new responses or repaired headers."""
    header_fix = HeaderFix(dict(options.rename_header), options.upper_case_headers)
    responses = _load_responses(warehouse, options)
    return runs.replay_dates(
        warehouse, options.first, options.last, responses, header_fix
    )


def rebuild(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Process every day that has a team snapshot, without landing anything."""
    return runs.rebuild_warehouse(warehouse, options.season)


def verify_rebuild(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Rebuild one season apart, and list the rows that differ from the stored tables."""
    return runs.verify_rebuild(warehouse, options.season)


def repair(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Reload the days that fail reconciliation, if need be with new responses."""
    return runs.repair(warehouse, _load_responses(warehouse, options))


def load_new(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Load the days with snapshots that no good run has seen; resumes a stopped load."""
    listing = warehouse.list_snapshots()
    return loading.load_new_snapshots(
        warehouse.silver, warehouse.read(SNAPSHOTS), listing
    )


def snapshot(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Print the payload at a location from the manifest, byte for byte."""
    try:
        sys.stdout.buffer.write(
            read_payload(warehouse.bronze.current(), options.location).encode()
        )
    except LookupError as missing:
        raise SystemExit(missing) from None


def faults(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Count the quarantined rows of one date, or of all, by the header that is at fault."""
    return count_rejects_by_fault(warehouse.read(REJECTS), options.date)


def refresh_gold(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Rewrite the dates of gold that loads have changed since it was last written."""
    refreshing.refresh(warehouse.gold, warehouse.silver.current())


def build_gold(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Rebuild the gold tables in full from the stored tables."""
    building.rebuild(warehouse.gold, warehouse.silver.current())
    return count_table_rows(building.register_views(warehouse.gold))


def reconcile(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Write the reconciliation reports of one date, or of all."""
    return reconciliation.reconcile_and_report(
        warehouse.reports, warehouse, options.date
    )


def publish(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Write each league's season summary."""
    return summary.publish_summaries(warehouse.reports, warehouse.silver.current())


def report(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Run a report, quality check or model by name."""
    query = REPORTS[options.name]
    if options.date is None:
        return query(warehouse.spark, warehouse)
    if not inspect.signature(query).parameters.keys() & {"day", "cutoff"}:
        raise SystemExit(f"{options.name} takes no date")
    return query(warehouse.spark, warehouse, options.date)


def sql(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Run a Spark SQL statement over the gold tables."""
    for table in building.GOLD_TABLES:
        building.read_or_compute(warehouse, table).createOrReplaceTempView(table.name)
    return warehouse.spark.sql(options.statement)


def upgrade(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Add the neutral-site flag to the game table and restore those games."""
    migrations.add_neutral_flag(warehouse.silver, options.season)


def downgrade(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Drop the neutral-site flag from the game table."""
    migrations.drop_neutral_flag(warehouse.silver)


def compact(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Rewrite the named tables of a layer, or all of its tables, into a single folder each."""
    store = getattr(warehouse, options.layer)
    names = options.table or sorted(
        store.current().layouts.keys() & compaction.TABLES.keys()
    )
    if not names:
        raise SystemExit(f"{store.root} has no tables to compact")
    return compaction.compact(store, [compaction.TABLES[name] for name in names])


def _load_responses(
    warehouse: Warehouse, options: argparse.Namespace
) -> DataFrame | None:
    return (
        read_responses(warehouse.spark, options.responses)
        if options.responses
        else None
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="courtlake", description=__doc__)
    parser.add_argument(
        "warehouse", help="folder of the warehouse, on any Hadoop file system"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run) -> argparse.ArgumentParser:
        added = commands.add_parser(run.__name__.replace("_", "-"), help=run.__doc__)
        added.set_defaults(run=run, output=None)
        if inspect.signature(run).return_annotation is DataFrame:
            added.add_argument("--output", help="new folder for the whole result")
            added.add_argument("--format", default="json", choices=["json", "parquet"])
        return added

    responses = {
        "metavar": "FOLDER",
        "help": "responses to land first, as a table or JSON files",
    }
    command(init).add_argument(
        "--adopt", metavar="FOLDER", help="data folder to start from"
    )
    command(bootstrap).add_argument("--responses", required=True, **responses)
    daily = command(run_date)
    daily.add_argument("date", type=strict_date)
    daily.add_argument("--responses", **responses)
    command(run_season).add_argument("--responses", required=True, **responses)
    backfill = command(replay)
    backfill.add_argument("first", type=strict_date)
    backfill.add_argument("last", type=strict_date)
    backfill.add_argument("--responses", **responses)
    backfill.add_argument("--upper-case-headers", action="store_true")
    backfill.add_argument(
        "--rename-header", nargs=2, action="append", default=[], metavar=("OLD", "NEW")
    )
    command(rebuild).add_argument("--season")
    command(verify_rebuild).add_argument("--season", required=True)
    command(repair).add_argument("--responses", **responses)
    command(snapshot).add_argument("location")
    for run in (reconcile, faults):
        command(run).add_argument("date", nargs="?", type=strict_date)
    tidy = command(compact)
    tidy.add_argument(
        "--layer", default="silver", choices=["bronze", "silver", "gold", "reports"]
    )
    tidy.add_argument(
        "--table", action="append", choices=compaction.TABLES, metavar="NAME"
    )
    named = command(report)
    named.add_argument("name", choices=REPORTS)
    named.add_argument(
        "date", nargs="?", type=strict_date, help="the report's day or cutoff"
    )
    command(sql).add_argument("statement")
    command(upgrade).add_argument(
        "--season", required=True, help="season of the restored games"
    )
    for run in (downgrade, load_new, build_gold, refresh_gold, publish):
        command(run)
    return parser
