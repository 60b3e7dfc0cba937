"""Command-line interface with one subcommand per job. Jobs read from ``--data`` and write under ``--books``."""

import argparse
import logging
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame

from profitloom.plans import (
    close,
    history,
    ingest,
    loader,
    migration,
    packages,
    reports,
)
from profitloom.plans.landing import Landing
from profitloom.queries.catalog import QUERIES
from profitloom.session import build_session
from profitloom.sources.folders import FolderStore
from profitloom.sources.scratch import stage, temporary_stages
from profitloom.sources.tables import Tables
from profitloom.streaming.arrivals import ArrivalTracker
from profitloom.streaming.delays import DelayMonitor
from profitloom.streaming.exposure import UnsettledExposure
from profitloom.streaming.history import start_history_stream
from profitloom.streaming.overdue import OverdueAlerts
from profitloom.streaming.sink import await_all
from profitloom.streaming.totals import ControlTotals

log = logging.getLogger(__name__)

_LANDING_STREAMS = {
    "arrivals": ArrivalTracker,
    "delays": DelayMonitor,
    "overdue": OverdueAlerts,
}
_STREAMING_TABLES = _LANDING_STREAMS | {
    "totals": ControlTotals,
    "exposure": UnsettledExposure,
}


class Commands:
    """Subcommand handlers. Each returns an exit code, or None on success."""

    def __init__(self, options: argparse.Namespace):
        self.options = options
        self.spark = build_session()
        self.tables = Tables(self.spark, options.data)

    def close(self) -> int:
        """Close one month for every shop. Exits with 1 if any shop could not be closed."""
        options = self.options
        outcomes_df = stage(
            close.monthly_close(
                self._landing(),
                self._books(),
                options.target_period,
                options.force,
                self._extras(),
            )
        )
        _show_counts(outcomes_df, "outcome")
        failed_df = outcomes_df.filter("exit_code != 0").select(
            "shop_id", "period", "outcome", "failed_file", "load_outcome"
        )
        if failed_df.isEmpty():
            return 0
        failed_df.orderBy("shop_id").show(truncate=False)
        return 1

    def backfill(self) -> None:
        """Close every outstanding month. Rerun to resume after an interruption."""
        close.backfill(
            self._landing(), self._books(), self.options.months_per_wave, self._extras()
        )

    def ingest(self) -> None:
        """Load all workbooks into typed tables and quarantine the unusable ones."""
        store = ingest.open_ingest_store(self.spark, self._folder("ingested"))
        _show_counts(ingest.ingest(Landing(self.tables), store), "outcome")

    def history(self) -> None:
        """Record all landed months in the history, without writing packages."""
        job = history.rebuild if self.options.rebuild else history.upsert
        job(Landing(self.tables), self._books().history)

    def migrate(self) -> None:
        """Migrate the history tables to a portable store by month, and quarantine incompatible months."""
        target = migration.PortableHistory(self.spark, self._folder("portable"))
        _show_counts(migration.migrate(self.tables, target), "outcome")

    def packages(self) -> None:
        """Write a package for every month that passes validation, without updating the history or manifest."""
        packages.write_packages(self._landing(), self._books().packages, self._extras())

    def load(self) -> None:
        """Validate packages and write a normalised document for each."""
        document_store = FolderStore(self.spark, self._folder("documents"))
        _show_counts(
            loader.load_packages(self._package_files(), document_store), "outcome"
        )

    def report(self) -> None:
        """Write a Markdown report with charts for each package."""
        reports_df = reports.write_reports(
            self._package_files(), FolderStore(self.spark, self._folder("reports"))
        )
        _show_counts(reports_df, "verdict")

    def watch(self) -> None:
        """Stream the input and keep a table up to date."""
        tables = self.tables
        table_name = self.options.table
        interval = self.options.every
        root = self._folder(table_name)
        if table_name in _LANDING_STREAMS:
            await_all(
                _LANDING_STREAMS[table_name](self.spark, root).follow(
                    tables.stream("landed_files"), interval
                )
            )
        elif table_name == "totals":
            await_all(
                *ControlTotals(self.spark, root).follow(
                    tables.stream("sku_rows"), tables, interval
                )
            )
        elif table_name == "exposure":
            await_all(
                UnsettledExposure(self.spark, root).follow(
                    tables.stream("quality_rows"), Landing(tables), interval
                )
            )
        else:
            await_all(
                start_history_stream(
                    tables.stream("landed_files"),
                    tables,
                    self._books().history,
                    interval,
                )
            )

    def compact(self) -> None:
        """Compact each changed month of every table into one batch, and print the folders that are no longer needed."""
        books = self._books()
        stream_stores = [
            table_cls(self.spark, self._folder(name)).store
            for name, table_cls in _STREAMING_TABLES.items()
        ]
        stream_stores.append(DelayMonitor(self.spark, self._folder("delays")).late)
        for store in (
            books.history,
            books.manifest.store,
            books.packages.index,
            books.report_inputs.index,
            *stream_stores,
        ):
            store.compact()
            for folder in store.unused_folders():
                print(folder)

    def query(self) -> None:
        """Run one query and show its first rows, or write all of them as Parquet."""
        result_df = QUERIES[self.options.name](self.spark, self.options.data)
        if self.options.out:
            result_df.write.parquet(self.options.out)
        else:
            result_df.show(truncate=60)

    def _folder(self, name: str) -> str:
        return f"{self.options.books}/{name}"

    def _books(self) -> "close.Books":
        return close.Books(self.spark, self.options.books, earlier=self.tables)

    def _landing(self) -> Landing:
        return Landing(self.tables, read_notes=self.options.read_notes)

    def _package_files(self) -> DataFrame:
        return (
            self.tables.package_files
            if self.options.archived
            else self._books().packages.chunks()
        )

    def _extras(self) -> "packages.Extras":
        path = self.options.context
        if path and not path.is_file():
            log.warning("There is no file %s; each shop keeps its own note.", path)
        return packages.Extras(
            context=(
                path.read_bytes().decode("utf-8") if path and path.is_file() else None
            ),
            sku_history=(
                self._books().history.read(history.SKUS)
                if self.options.with_history
                else None
            ),
        )


def _show_counts(df: DataFrame, column: str) -> None:
    df.groupBy(column).count().orderBy(column).show(truncate=False)


def _validate_period(text: str) -> str:
    try:
        close.parse_period(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error
    return text


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="profitloom", description="Month-end profitability analysis on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, needs_books: bool = True) -> argparse.ArgumentParser:
        summary = getattr(Commands, name).__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument(
            "--data", required=True, help="folder of the input tables"
        )
        if needs_books:
            subparser.add_argument(
                "--books", required=True, help="folder that the jobs write to"
            )
        return subparser

    def add_packaging_command(name: str) -> argparse.ArgumentParser:
        subparser = add_command(name)
        subparser.add_argument(
            "--context",
            type=Path,
            help="a note for all packages, in place of the shops' own",
        )
        subparser.add_argument(
            "--read-notes",
            action="store_true",
            help="take missing figures from the Summary's notes",
        )
        subparser.add_argument(
            "--with-history",
            action="store_true",
            help="add trends and the trailing rules to packages",
        )
        return subparser

    close_parser = add_packaging_command("close")
    close_parser.add_argument(
        "--target-period",
        type=_validate_period,
        metavar="YYYY-MM",
        help="default: each shop's latest month",
    )
    close_parser.add_argument(
        "--force",
        action="store_true",
        help="also close months that are already complete",
    )
    backfill_parser = add_packaging_command("backfill")
    backfill_parser.add_argument(
        "--months-per-wave",
        type=int,
        default=12,
        help="months between manifest updates",
    )
    add_packaging_command("packages")
    add_command("ingest")
    add_command("migrate")
    add_command("history").add_argument(
        "--rebuild", action="store_true", help="start from an empty history"
    )
    for name in ("load", "report"):
        add_command(name).add_argument(
            "--archived",
            action="store_true",
            help="read package_files instead of the books",
        )
    watch_parser = add_command("watch")
    watch_parser.add_argument("table", choices=[*_STREAMING_TABLES, "history"])
    watch_parser.add_argument(
        "--every",
        help='an interval such as "5 minutes"; default: stop when the input is done',
    )
    add_command("compact")
    query_parser = add_command("query", needs_books=False)
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="name", help=", ".join(QUERIES)
    )
    query_parser.add_argument("--out", help="a new folder for the result")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(
        level=logging.WARNING, format="%(asctime)s %(levelname)s %(name)s: %(message)s"
    )
    commands = Commands(options)
    with temporary_stages(commands.spark):
        return getattr(commands, options.command)() or 0
