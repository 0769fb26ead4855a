"""Command line for the catalog jobs and the named queries."""

import argparse
import inspect
import json
import logging
import posixpath
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import SparkSession

from shelfwright.errors import CatalogError
from shelfwright.options import DEFAULT_OPTIONS, MappingOptions
from shelfwright.plans.backfill import backfill, build_run_report
from shelfwright.plans.exchange import export_catalog, upsert_records
from shelfwright.plans.refresh import Safeguards, read_categories, refresh_from_files
from shelfwright.plans.reload import reload_quarantine
from shelfwright.plans.rollback import roll_back
from shelfwright.registry import get_all_queries
from shelfwright.session import build_session
from shelfwright.sources.catalog_store import CatalogStore
from shelfwright.sources.files import Folder
from shelfwright.sources.json_lines import read_payloads
from shelfwright.sources.store import Version

Command = Callable[[SparkSession, argparse.Namespace], None]


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command. Returns 1 if the job declined to run, in which case the catalog is unchanged."""
    args = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("shelfwright").setLevel(logging.INFO)
    try:
        args.run(build_session(f"shelfwright {args.command}"), args)
    except CatalogError as error:
        print(f"shelfwright: {error}", file=sys.stderr)
        return 1
    return 0


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create or refresh the catalog from a complete product feed in CSV files."""
    safeguards = Safeguards(
        args.allow_bad_rows, args.max_delisted_share, args.allow_no_files
    )
    options = replace(
        _mapping_options(spark, args), keep_manual_fields=args.keep_manual_fields
    )
    _print_version(
        refresh_from_files(
            spark,
            args.products,
            args.categories,
            args.catalog,
            options,
            safeguards,
            args.feed_date,
        )
    )


def _reload(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the rows that the last refresh set aside and that are good under repaired categories."""
    options = replace(
        _mapping_options(spark, args), keep_manual_fields=args.keep_manual_fields
    )
    _print_version(
        reload_quarantine(
            read_categories(spark, args.categories),
            CatalogStore(spark, args.catalog),
            options,
        )
    )


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load each feed of a Parquet archive that is newer than the catalog, as one version per feed."""
    store = CatalogStore(spark, args.catalog)
    history = spark.read.parquet(args.history)
    categories = read_categories(spark, args.categories)
    runs = backfill(
        history, categories, store, _mapping_options(spark, args), args.allow_bad_rows
    )
    build_run_report(runs, store).orderBy("feed_date").show(len(runs))


def _upsert(spark: SparkSession, args: argparse.Namespace) -> None:
    """Insert or replace the products stated in JSON lines, delisting nothing."""
    _print_version(
        upsert_records(
            read_payloads(spark, args.records), CatalogStore(spark, args.catalog)
        )
    )


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the current catalog to a new folder as JSON lines."""
    store = CatalogStore(spark, args.catalog)
    export_catalog(store.stored_rows(store.current()), args.output)


def _adopt(spark: SparkSession, args: argparse.Namespace) -> None:
    """Make an existing catalog the current version: Parquet files where they lie, or a copy of a named table."""
    store = CatalogStore(spark, args.catalog)
    _print_version(
        store.adopt_table(args.table) if args.named else store.adopt(args.table)
    )


def _expose(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the catalog as an SQL view that follows every commit, for readers that do not use this library."""
    CatalogStore(spark, args.catalog).expose_as(args.view)


def _versions(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the catalog's versions, newest first."""
    for version in CatalogStore(spark, args.catalog).history():
        _print_version(version)


def _rollback(spark: SparkSession, args: argparse.Namespace) -> None:
    """Make an earlier version current again."""
    store = CatalogStore(spark, args.catalog)
    _print_version(
        roll_back(store, args.feed_date)
        if args.feed_date
        else store.restore(store.version(args.version))
    )


def _housekeep(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact a store, and list the folders that its newest versions do not need. Deletes nothing."""
    store = CatalogStore(spark, args.catalog)
    store.compact()
    for folder in store.unneeded_folders(args.keep_versions):
        print(folder)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query on a folder of input tables."""
    result = get_all_queries()[args.name](spark, args.tables)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


def _print_version(version: Version) -> None:
    folders = {name: table.folders for name, table in version.tables.items()}
    print(json.dumps({"version": version.number, **version.notes, "tables": folders}))


def _mapping_options(spark: SparkSession, args: argparse.Namespace) -> MappingOptions:
    options = DEFAULT_OPTIONS
    if args.config:
        folder, name = posixpath.split(args.config)
        options = MappingOptions.from_ini(Folder(spark, folder or ".").read_text(name))
    return replace(options, available_time=args.available_time)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shelfwright", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)

    def add(run: Command, **locations: str) -> argparse.ArgumentParser:
        command = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        for name, meaning in locations.items():
            command.add_argument(
                f"--{name}", required=True, metavar="PATH", help=meaning
            )
        return command

    catalog = "folder of the catalog store"
    categories = "category CSV file, folder or pattern"
    refresh = add(
        _refresh,
        products="product CSV file, folder or pattern",
        categories=categories,
        catalog=catalog,
    )
    refresh.add_argument(
        "--feed-date",
        type=date.fromisoformat,
        help="date under which the version can be found",
    )
    refresh.add_argument(
        "--max-delisted-share",
        type=float,
        default=1.0,
        help="refuse a feed that delists more",
    )
    refresh.add_argument(
        "--allow-no-files",
        action="store_true",
        help="take an empty folder for an empty feed",
    )
    catch_up = add(
        _backfill,
        history="Parquet archive of feeds",
        categories=categories,
        catalog=catalog,
    )
    reload = add(_reload, categories=categories, catalog=catalog)
    for command in (refresh, catch_up, reload):
        command.add_argument(
            "--config",
            metavar="PATH",
            help="INI file that chooses tags, attributes and materials",
        )
        command.add_argument(
            "--available-time",
            action="store_true",
            help="copy date_published to availableTime",
        )
    for command in (refresh, reload):
        command.add_argument(
            "--keep-manual-fields",
            action="store_true",
            help="keep what no feed supplies",
        )
    for command in (refresh, catch_up):
        command.add_argument(
            "--allow-bad-rows",
            action="store_true",
            help="quarantine bad rows instead of failing",
        )

    add(_upsert, records="file or folder of JSON lines", catalog=catalog)
    add(_export, catalog=catalog, output="folder to create")
    adopt = add(_adopt, table="existing Parquet catalog", catalog=catalog)
    adopt.add_argument(
        "--named",
        action="store_true",
        help="--table is a name such as shop.products, not a path",
    )
    add(_expose, catalog=catalog).add_argument(
        "--view", required=True, help="such as shop.catalog"
    )
    add(_versions, catalog=catalog)
    add(_housekeep, catalog=catalog).add_argument(
        "--keep-versions", type=int, default=7, help="7 by default"
    )
    target = add(_rollback, catalog=catalog).add_mutually_exclusive_group(required=True)
    target.add_argument("--version", type=int, help="number of the version to restore")
    target.add_argument(
        "--feed-date", type=date.fromisoformat, help="last feed whose effect is kept"
    )

    queries = get_all_queries()
    query = add(_query, tables="folder of input tables")
    query.add_argument("name", choices=queries, metavar="NAME")
    query.add_argument(
        "--output",
        metavar="PATH",
        help="Parquet folder to create; by default some rows are shown",
    )
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name}: {inspect.getdoc(run).splitlines()[0]}"
        for name, run in queries.items()
    )
    return parser
