"""Atomic commits across multiple tables.

Spark writes every change to a new folder, ``<root>/<table>/write=<id>``. Readers only follow the
latest commit file in ``<root>/_releases``, which lists each table's folders and is written last.
A job that fails midway therefore has no visible effect, and no file is ever overwritten or deleted.
"""

import json
import uuid
from collections import defaultdict
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import date
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from courtlake.functions.dates import in_dates, not_in_dates, utc_now
from courtlake.schemas import Table
from courtlake.session import run_concurrently
from courtlake.sources import files
from courtlake.sources.scratch import new_scratch_path
from courtlake.sources.tables import (
    DataFolder,
    cluster_for_write,
    empty_table,
    scan_folders,
    write_folder,
)

# Maps each of a table's folders to the dates it was written for, or None if unknown.
Version = dict[str, list[str] | None]


class ConcurrentWriteError(RuntimeError):
    """Another job committed first. Nothing was changed, so the job can be retried."""


class SchemaMismatchError(RuntimeError):
    """The stored table's schema differs from the requested one and needs a migration."""


@dataclass
class TablePart:
    """One folder of a table, with the dates it covers (if known) and those superseded by later writes.

    An ``adopted`` part references a data folder outside the store.
    """

    folder: str
    days: list[str] | None = None
    superseded: list[str] = field(default_factory=list)
    adopted: bool = False

    def live_among(self, days: Collection[date]) -> set[str]:
        """Return the subset of ``days`` for which this part may contain current rows."""
        candidates = {day.isoformat() for day in days}.difference(self.superseded)
        return candidates if self.days is None else candidates.intersection(self.days)


@dataclass
class StoreSnapshot:
    """A point-in-time view of a store's tables, with metadata such as a schema version."""

    spark: SparkSession
    root: str
    layouts: dict[str, str] = field(default_factory=dict)
    parts: dict[str, list[TablePart]] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    def read(self, table: Table) -> DataFrame:
        """Read the table, returning an empty DataFrame if it was never written."""
        return self._scan(table, self._parts_of(table))

    def read_days(self, table: Table, days: Collection[date]) -> DataFrame:
        """Read the rows for ``days``. Folders with only other dates are pruned before file listing."""
        parts = [part for part in self._parts_of(table) if part.live_among(days)]
        return self._scan(table, parts).filter(in_dates(table.day, days))

    def read_adopted(self, table: Table) -> DataFrame:
        """Read only the current rows that are still stored in an adopted (external) folder."""
        return self._scan(
            table, [part for part in self._parts_of(table) if part.adopted]
        )

    def holds(self, table: Table) -> bool:
        return bool(self._parts_of(table))

    def version(self, table: Table) -> Version:
        """Return a table version that another store can save and pass to ``days_changed_since``."""
        return {part.folder: part.days for part in self._parts_of(table)}

    def days_changed_since(self, table: Table, previous: Version) -> list[date] | None:
        """Return the dates that may have changed since ``previous``, or None if any date may have."""
        current = self.version(table)
        changed_days = [
            (previous | current)[folder] for folder in previous.keys() ^ current.keys()
        ]
        if None in changed_days:
            return None
        return sorted(
            {date.fromisoformat(day) for days in changed_days for day in days}
        )

    def _parts_of(self, table: Table) -> list[TablePart]:
        if self.layouts.get(table.name, table.ddl) != table.ddl:
            raise SchemaMismatchError(
                f"{table.name} is stored as ({self.layouts[table.name]})"
            )
        return self.parts.get(table.name, [])

    def _scan(self, table: Table, parts: list[TablePart]) -> DataFrame:
        base = f"{self.root}/{table.name}"
        scans, path_groups = [], defaultdict(list)
        for part in parts:
            if part.adopted:
                scans.append(
                    (DataFolder(self.spark, part.folder).read(table), part.superseded)
                )
            else:
                path_groups[tuple(part.superseded)].append(f"{base}/{part.folder}")
        scans += [
            (scan_folders(self.spark, table, base, paths), stale)
            for stale, paths in path_groups.items()
        ]
        live_scans = [
            rows.filter(not_in_dates(table.day, stale)) if stale else rows
            for rows, stale in scans
        ]
        return (
            reduce(DataFrame.union, live_scans)
            if live_scans
            else empty_table(self.spark, table)
        )


class Transaction(StoreSnapshot):
    """A pending commit. It reads its own writes, which are invisible to others until committed."""

    def create(self, table: Table) -> None:
        """Create an empty table if it does not exist."""
        self.layouts.setdefault(table.name, table.ddl)

    def adopt(self, table: Table, data_folder: str) -> None:
        """Shallow-clone a table from a data folder. Rows are copied only when they change."""
        if self.holds(table):
            raise FileExistsError(f"{self.root} already holds rows of {table.name}")
        self._record(
            table,
            [TablePart(files.qualify_path(self.spark, data_folder), adopted=True)],
        )

    def replace(self, table: Table, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, replacing its stored schema with that of ``table``."""
        self._record(table, [self._write(table, rows)])

    def append(
        self,
        table: Table,
        rows: DataFrame,
        write_id: str | None = None,
        days: Collection[date] | None = None,
    ) -> None:
        """Append rows. If ``days`` lists the dates they cover, reads of other dates skip them."""
        new_part = self._write(table, rows, write_id)
        if days is not None:
            new_part.days = sorted(day.isoformat() for day in days)
        self._record(table, [*self._parts_of(table), new_part])

    def append_days(
        self, table: Table, days: Collection[date], rows: DataFrame
    ) -> None:
        """Append rows clustered by date. All rows must fall within ``days``."""
        self.append(table, cluster_for_write(table, rows), days=days)

    def replace_days(
        self,
        table: Table,
        days: Collection[date],
        rows: DataFrame,
        *,
        cluster: bool = True,
    ) -> None:
        """Overwrite the date partitions in ``days`` with ``rows``. Dates without rows become empty.

        With ``cluster=False``, rows are written in input order, which avoids a shuffle.
        """
        if not days:
            return
        existing_parts = self._parts_of(table)
        self.append(
            table, cluster_for_write(table, rows) if cluster else rows, days=days
        )
        for part in existing_parts:
            part.superseded = sorted([*part.superseded, *part.live_among(days)])
        live_parts = [
            part for part in self._parts_of(table) if part.superseded != part.days
        ]
        self._record(table, live_parts)

    def _write(
        self, table: Table, rows: DataFrame, write_id: str | None = None
    ) -> TablePart:
        folder = f"write={write_id or new_write_id()}"
        write_folder(table, rows, f"{self.root}/{table.name}/{folder}")
        return TablePart(folder)

    def _record(self, table: Table, parts: list[TablePart]) -> None:
        self.layouts[table.name] = table.ddl
        self.parts[table.name] = parts


@dataclass(frozen=True)
class TableStore:
    """A folder of tables whose changes are committed atomically. Assumes one writer at a time."""

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> "TableStore":
        """Create an empty store under the session's checkpoint directory."""
        return cls(spark, new_scratch_path(spark, label))

    def current(self) -> StoreSnapshot:
        """Return the latest committed snapshot, which gives consistent reads across tables."""
        return StoreSnapshot(self.spark, self.root, **self._content(self._newest()))

    def read(self, table: Table) -> DataFrame:
        return self.current().read(table)

    def holds(self, table: Table) -> bool:
        return self.current().holds(table)

    def adopt(self, data_folder: str, tables: Collection[Table]) -> "TableStore":
        """Shallow-clone ``tables`` from a data folder, which must not be modified afterwards."""
        with self.change() as txn:
            for table in tables:
                txn.adopt(table, data_folder)
        return self

    def compact(self, tables: Collection[Table]) -> None:
        """Compact each table into a single folder.

        Empty tables are left with no folders, and hash-bucketed lookup tables are deduplicated.
        """

        def compact_table(table: Table) -> None:
            rows = txn.read(table)
            if rows.isEmpty():
                txn.parts.pop(table.name, None)
                return
            clustered = cluster_for_write(
                table, rows.distinct() if table.hashed else rows
            )
            txn.replace(table, clustered.coalesce(len(rows.inputFiles())))

        with self.change() as txn:
            run_concurrently(
                self.spark, [partial(compact_table, table) for table in tables]
            )

    @contextmanager
    def change(self) -> Iterator[Transaction]:
        """Open a transaction and commit it on exit, unless the block raises."""
        number = self._newest()
        txn = Transaction(self.spark, self.root, **self._content(number))
        yield txn
        metadata = {"layouts": txn.layouts, "parts": txn.parts, "notes": txn.notes}
        text = json.dumps(metadata, default=asdict, sort_keys=True)
        if not files.create_once(self.spark, self._release_file(number + 1), text):
            raise ConcurrentWriteError(
                f"release {number + 1} of {self.root} already exists"
            )

    def _release_file(self, number: int) -> str:
        return f"{self.root}/_releases/{number:010d}.json"

    def _newest(self) -> int:
        """Find the latest commit number by exponential search. Numbers start at 1 and have no gaps."""
        latest, step = 0, 1
        while step:
            if files.exists(self.spark, self._release_file(latest + step)):
                latest, step = latest + step, step * 2
            else:
                step //= 2
        return latest

    def _content(self, number: int) -> dict:
        if number == 0:
            return {}
        metadata = json.loads(files.read_text(self.spark, self._release_file(number)))
        parts = {
            name: [TablePart(**part) for part in entries]
            for name, entries in metadata["parts"].items()
        }
        return {**metadata, "parts": parts}


def new_write_id() -> str:
    """Generate a unique, time-sortable ID for a write folder."""
    return f"{utc_now():%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
