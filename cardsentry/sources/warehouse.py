"""Versioned Parquet tables under a single root directory.

Data is stored in ``<table>/period=<month>/version=<version>``. Each job writes new versions alongside the existing
ones and then commits a snapshot referencing them (see ``listings``), so a failed job leaves all its tables unchanged.

Updates are merge-on-read, because rewriting a month for a single late row would cost terabytes: they append the new
rows and write tombstones (the keys of deleted rows) under ``<table>/_removed``. Tombstoned and replaced rows stay in
the files until a physical delete or ``compact`` cleans up the unreferenced directories. Those jobs only remove
directories written by the same run; ``obsolete`` lists the rest for the warehouse owner to remove.

Each table supports only one writer at a time.
"""

from collections import Counter
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    lit,
    substring_index,
    when,
)
from pyspark.sql.types import StructType

from cardsentry.errors import MissingDataError, ReconciliationError
from cardsentry.functions.clock import month_label, timestamp_ntz_literal
from cardsentry.functions.keys import null_safe_join_condition, with_key_prefix
from cardsentry.functions.numbers import fingerprint, row_hash
from cardsentry.operators.joins import (
    is_cheap_to_broadcast,
    join_on_keys,
    semi_join_groups,
    find_unmatched_keys,
)
from cardsentry.operators.slices import Slices
from cardsentry.schemas import TEXT, build_schema
from cardsentry.session import enable_concurrent_writers, run_concurrently
from cardsentry.sources.files import Folder, remove_obsolete_versions, version_name
from cardsentry.sources.listings import TableSnapshot, SnapshotLog
from cardsentry.sources.scratch import SCRATCH_FOLDER_GLOB, own_folder
from cardsentry.sources.small import collect_bounded, create_local_df

UNDATED = "all"
# Period value for global tombstones, which apply to every month.
ALL_MONTHS = "every"
# Number of months across all four-digit years.
MAX_PERIODS = 12 * 10_000

_PARTITIONS = ("period", "version")
_PARTITION_GLOB = "period=*/version=*"
_REMOVED = "_removed"
# Spark's staging directory for uncommitted output files.
_TEMPORARY_DIR = "_temporary"
_KEEP_FROM = "keep_from"
# Keep row groups small, since every open file buffers one.
_WRITE_OPTIONS = {"compression": "zstd", "parquet.block.size": 16 * 1024 * 1024}

# The months to select, or None for all months.
Periods = Collection[str] | None
RowFilter = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Table:
    """A table definition. Updates tombstone rows by ``key``; ``time_column`` determines the month partition."""

    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    time_column: str | None = "transaction_dt"
    # Whether the key is unique among live rows. Only lets lookups skip hot key detection; never affects results.
    is_unique: bool = False
    # Columns with many rows per value. Only selects the join strategy for lookups on them; never affects results.
    group: tuple[str, ...] = ()

    def known_slices(self, columns: Sequence[str]) -> Slices | None:
        """Return slices with no split points if ``columns`` cannot have hot keys, or None if sampling is needed."""
        return (
            Slices(tuple(columns), ())
            if self.is_unique and set(self.key) <= set(columns)
            else None
        )

    def period(self) -> Column:
        """Return the expression for the ``period`` partition column."""
        return (
            month_label(self.time_column) if self.time_column else lit(UNDATED)
        ).alias("period")

    @property
    def key_schema(self) -> StructType:
        """The schema of the key columns."""
        return StructType([self.schema[name] for name in self.key])


@dataclass(frozen=True)
class Change:
    """Rows to insert into and delete from a table. A delete applies to all stored rows with the same key and month.

    Keys passed without the table's time column are tombstoned in every month, which avoids looking up their rows.
    """

    table: Table
    added: DataFrame
    removed: DataFrame | None = None


class Warehouse:
    """Reads, writes and maintains the tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Folder(spark, root)
        self._listings = SnapshotLog(self.root)

    def is_complete(self, table: Table) -> bool:
        """Return whether the table has a committed snapshot."""
        return self._listings.current(table.name) is not None

    def has_committed(self, label: str) -> bool:
        """Return whether an update with this label has been committed."""
        return self._listings.has_committed(label)

    def folders(self, table: Table, periods: Periods = None) -> list[str]:
        """Return the partition directories that hold committed rows, relative to the table directory."""
        return _prune_partitions(self._listing(table).rows, periods)

    def properties(self, table: Table) -> Mapping[str, object]:
        """Return the table properties from the current snapshot."""
        return self._listing(table).properties

    def is_retained(self, table: Table) -> Column:
        """Return a predicate matching rows within the retention period set by ``expire``."""
        keep_from = self.properties(table).get(_KEEP_FROM)
        return (
            col(table.time_column) >= timestamp_ntz_literal(keep_from)
            if keep_from
            else lit(True)
        )

    def read(
        self,
        table: Table,
        matching: DataFrame | None = None,
        periods: Periods = None,
        derived: Mapping[str, Column] | None = None,
        n_matching: int | None = None,
    ) -> DataFrame:
        """Read the table's live rows, optionally filtered to ``periods`` or to the keys in ``matching``.

        ``matching`` must be materialized and unique on the join keys: the columns it shares with the table or with
        the ``derived`` columns, which are added before the join. Its other columns are included in the result.
        Pass ``n_matching`` to avoid counting its rows.
        """

        def scan(parts: Sequence[str]) -> DataFrame:
            scanned_df = self._scan(self.root / table.name, table.schema, parts)
            return scanned_df.withColumns(derived) if derived else scanned_df

        snapshot = self._published(table)
        data_parts = _prune_partitions(snapshot.rows, periods)
        tombstone_parts = _prune_partitions(
            snapshot.retired, periods and [*periods, ALL_MONTHS]
        )
        intact_parts = (
            _parts_without_deletes(data_parts, tombstone_parts)
            if tombstone_parts and matching is None
            else []
        )
        rows = scan(
            sorted(set(data_parts) - set(intact_parts)) if intact_parts else data_parts
        )
        if matching is not None:
            join_keys = [name for name in matching.columns if name in rows.columns]
            how = "left_semi" if join_keys == matching.columns else "inner"
            if how == "left_semi" and tuple(join_keys) == table.group:
                rows = semi_join_groups(rows, matching, join_keys)
            else:
                rows = join_on_keys(
                    rows,
                    matching,
                    join_keys,
                    how,
                    hot=table.known_slices(join_keys),
                    n_stored=n_matching,
                )
        if monthly_tombstones := [
            part for part in tombstone_parts if _period_of(part) != ALL_MONTHS
        ]:
            rows = _apply_tombstones(
                table, rows, self._retired_keys(table, monthly_tombstones)
            )
        if global_tombstones := _prune_partitions(tombstone_parts, [ALL_MONTHS]):
            rows = _apply_tombstones(
                table, rows, self._retired_keys(table, global_tombstones).drop("period")
            )
        return (rows.unionByName(scan(intact_parts)) if intact_parts else rows).drop(
            *_PARTITIONS
        )

    def count_file_rows(self, table: Table) -> int:
        """Count all rows in the table's data files, including tombstoned, replaced and uncommitted rows."""
        folder = self.root / table.name
        return self._scan(folder, table.schema, folder.list(_PARTITION_GLOB)).count()

    def obsolete(self, table: Table) -> list[Folder]:
        """Return the table's unreferenced directories: replaced versions and orphaned output of interrupted jobs."""
        snapshot = self._published(table)
        folder = self.root / table.name
        return [
            base_dir / part
            for base_dir, referenced in (
                (folder, snapshot.rows),
                (folder / _REMOVED, snapshot.retired),
            )
            for part in sorted(
                {*base_dir.list(_PARTITION_GLOB), *base_dir.list(_TEMPORARY_DIR)}
                - set(referenced)
            )
        ]

    def abandoned(self) -> list[Folder]:
        """Return the staging directories orphaned when a process was killed during ``replace_routed``."""
        return [self.root / name for name in self.root.list(SCRATCH_FOLDER_GLOB)]

    def create(self, table: Table) -> None:
        """Create an empty table if it does not exist."""
        if not self.is_complete(table):
            self._publish({table: TableSnapshot()})

    def replace(
        self,
        table: Table,
        rows: DataFrame,
        properties: Mapping[str, object] | None = None,
    ) -> DataFrame:
        """Create or replace a table, together with its ``properties``, and return its stored rows."""
        self._publish(
            {
                table: TableSnapshot(
                    rows=self._add_rows(table, rows), properties=properties or {}
                )
            }
        )
        return self.read(table)

    def replace_routed(self, rows: DataFrame, routes: Mapping[Table, Column]) -> None:
        """Replace several tables in one pass and one commit, routing each row by the first condition it matches.

        The tables must share a time column. Each table's files also contain the other tables' extra columns as nulls.
        """
        target_table = coalesce(
            *(when(condition, table.name) for table, condition in routes.items())
        )
        column_names = dict.fromkeys(
            name for table in routes for name in table.schema.names
        )
        tables_by_column = {
            name: [table.name for table in routes if name in table.schema.names]
            for name in column_names
        }
        columns = [
            (
                col(name)
                if len(tables) == len(routes)
                else when(target_table.isin(tables), col(name)).alias(name)
            )
            for name, tables in tables_by_column.items()
        ]
        with own_folder(self.spark, self.root.path) as path:
            staging_dir = Folder(self.spark, path)
            snapshots = {}
            routed_df = rows.select(
                *columns, target_table.alias("table"), next(iter(routes)).period()
            )
            self._write(routed_df, staging_dir, ("table", "period"))
            for table in routes:
                staged_table_dir, version = (
                    staging_dir / f"table={table.name}",
                    self._next_version(table),
                )
                parts = {
                    month: f"{month}/version={version}"
                    for month in staged_table_dir.list("period=*")
                }
                for month, part in parts.items():
                    (staged_table_dir / month).move_to(self.root / table.name / part)
                snapshots[table] = TableSnapshot(rows=list(parts.values()))
        self._publish(snapshots)

    def replace_period(self, table: Table, period: str, rows: DataFrame) -> DataFrame:
        """Overwrite one month partition with the ``rows`` that belong to it, leaving other months' files untouched."""
        new_parts = self._add_rows(
            table, rows.where((table.period() == period) & self.is_retained(table))
        )
        self._publish(
            {table: _replace_partitions(self._listing(table), [period], new_parts)}
        )
        return self.read(table, periods=[period])

    def commit(self, changes: Iterable[Change], label: str | None = None) -> None:
        """Atomically apply ``changes``, one per table, creating any tables that do not exist."""
        changes = list(changes)

        def write_inserts(change: Change) -> list[str]:
            return self._add_rows(
                change.table, change.added.where(self.is_retained(change.table))
            )

        def write_tombstones(change: Change) -> list[str]:
            if change.removed is None:
                return []
            has_period = change.table.time_column in (None, *change.removed.columns)
            period = (
                change.table.period() if has_period else lit(ALL_MONTHS).alias("period")
            )
            tombstones_df = change.removed.select(*change.table.key, period).distinct()
            return self._add_version(
                change.table, tombstones_df, self.root / change.table.name / _REMOVED
            )

        written = run_concurrently(
            self.spark,
            [
                partial(fn, change)
                for change in changes
                for fn in (write_inserts, write_tombstones)
            ],
        )
        snapshots = {}
        for change, data_parts, tombstone_parts in zip(
            changes, written[::2], written[1::2]
        ):
            old = self._listing(change.table)
            snapshots[change.table] = replace(
                old,
                rows=[*old.rows, *data_parts],
                retired=[*old.retired, *tombstone_parts],
            )
        self._publish(snapshots, label)

    def delete_where(self, table: Table, condition: Column) -> None:
        """Physically delete the rows matching ``condition``, rewriting only the affected months."""
        self._delete(
            table,
            lambda rows: rows.where(condition),
            lambda rows: rows.where(~condition.eqNullSafe(True)),
        )

    def delete_matching(self, table: Table, matching: DataFrame) -> None:
        """Physically delete rows that match a row of ``matching``, including tombstoned and uncommitted ones."""
        self._delete(
            table,
            doomed=lambda rows: join_on_keys(
                rows, matching, matching.columns, "left_semi"
            ),
            spared=lambda rows: join_on_keys(
                rows, matching, matching.columns, "left_anti"
            ),
        )

    def expire(self, table: Table, keep_from: date) -> None:
        """Physically delete rows before ``keep_from`` and filter such rows from writes until the table is replaced.

        Earlier months are dropped by partition name. Only the month containing the cutoff is read.
        """
        snapshot, cutoff_month = (
            self._published(table),
            f"{keep_from.year:04d}_{keep_from.month:02d}",
        )
        is_recent = col(table.time_column) >= timestamp_ntz_literal(keep_from)
        periods = {
            period for period in map(_period_of, snapshot.rows) if period < cutoff_month
        }
        retained_parts = []
        cutoff_month_df = self._scan(
            self.root / table.name,
            table.schema,
            _prune_partitions(snapshot.rows, [cutoff_month]),
        )
        if not cutoff_month_df.where(~is_recent).isEmpty():
            periods.add(cutoff_month)
            retained_parts = self._add_rows(
                table, self.read(table, periods=[cutoff_month]).where(is_recent)
            )
        retention_cutoff = max(
            keep_from.isoformat(), snapshot.properties.get(_KEEP_FROM, "")
        )
        snapshot = replace(
            snapshot, properties={**snapshot.properties, _KEEP_FROM: retention_cutoff}
        )
        self._publish({table: _replace_partitions(snapshot, periods, retained_parts)})
        remove_obsolete_versions(self.obsolete(table))

    def compact(self, table: Table) -> None:
        """Merge each month's versions into one and apply tombstones, so plain Parquet readers see only live rows.

        The compacted data is read back and committed only if its fingerprint matches that of the original rows.
        """
        snapshot = self._listing(table)
        folder = self.root / table.name
        part_counts = Counter(map(_period_of, [*snapshot.rows, *snapshot.retired]))
        if periods := {
            period for period, count in part_counts.items() if count > 1
        } | _global_delete_periods(snapshot):
            # Hash during the scan so that reconciliation passes only keys and hashes through the tombstone join.
            hash_columns = {"_row_hash": row_hash(table.schema.names)}
            live_df = self.read(table, periods=periods, derived=hash_columns)
            compacted_parts = self._add_rows(table, live_df)
            before, after = (
                rows.agg(*fingerprint(list(hash_columns))).first()
                for rows in (
                    live_df,
                    self._scan(folder, table.schema, compacted_parts).withColumns(
                        hash_columns
                    ),
                )
            )
            if before != after:
                raise ReconciliationError(
                    f"compacting would change {table.name} from {before} to {after}"
                )
            self._publish(
                {table: _replace_partitions(snapshot, periods, compacted_parts)}
            )
        remove_obsolete_versions(self.obsolete(table))

    def _listing(self, table: Table) -> TableSnapshot:
        return self._listings.current(table.name) or TableSnapshot()

    def _published(self, table: Table) -> TableSnapshot:
        if snapshot := self._listings.current(table.name):
            return snapshot
        raise MissingDataError(
            f"table {table.name} was never published in {self.root.path}"
        )

    def _publish(
        self, snapshots: Mapping[Table, TableSnapshot], label: str | None = None
    ) -> None:
        versioned = {
            table.name: replace(new, number=self._listing(table).number + 1)
            for table, new in snapshots.items()
        }
        self._listings.commit(versioned, label)

    def _next_version(self, table: Table) -> str:
        return version_name(self._listing(table).number + 1)

    def _add_rows(self, table: Table, rows: DataFrame) -> list[str]:
        return self._add_version(
            table,
            rows.select(*table.schema.names, table.period()),
            self.root / table.name,
        )

    def _add_version(self, table: Table, rows: DataFrame, folder: Folder) -> list[str]:
        """Write rows with a ``period`` column as a new, uncommitted version and return its partition directories."""
        version = self._next_version(table)
        self._write(rows.withColumn("version", lit(version)), folder, _PARTITIONS)
        return folder.list(f"period=*/version={version}")

    def _write(
        self, rows: DataFrame, folder: Folder, partition_by: Sequence[str]
    ) -> None:
        enable_concurrent_writers(self.spark)
        rows.write.options(**_WRITE_OPTIONS).partitionBy(*partition_by).parquet(
            folder.path, "append"
        )

    def _scan(
        self, folder: Folder, schema: StructType, parts: Sequence[str]
    ) -> DataFrame:
        read_schema = build_schema(*schema, period=TEXT, version=TEXT)
        if not parts:
            return create_local_df(self.spark, [], read_schema)
        reader = self.spark.read.schema(read_schema).option("basePath", folder.path)
        return reader.parquet(*((folder / part).path for part in parts))

    def _retired_keys(self, table: Table, parts: Sequence[str]) -> DataFrame:
        return self._scan(self.root / table.name / _REMOVED, table.key_schema, parts)

    def _delete(self, table: Table, doomed: RowFilter, spared: RowFilter) -> None:
        snapshot = self._listing(table)
        affected_df = (
            doomed(self._scan(self.root / table.name, table.schema, snapshot.rows))
            .select("period")
            .distinct()
        )
        if periods := [
            period for [period] in collect_bounded(affected_df, MAX_PERIODS, "months")
        ]:
            retained_parts = self._add_rows(
                table, spared(self.read(table, periods=periods))
            )
            self._publish(
                {table: _replace_partitions(snapshot, periods, retained_parts)}
            )
        self._forget_deleted_keys(table)
        remove_obsolete_versions(self.obsolete(table))

    def _forget_deleted_keys(self, table: Table) -> None:
        """Rewrite the global tombstones, dropping keys that no longer appear in any of the snapshot's data files."""
        snapshot = self._listing(table)
        folder = self.root / table.name
        if not (global_tombstones := _prune_partitions(snapshot.retired, [ALL_MONTHS])):
            return
        stored_keys_df = (
            self._scan(folder, table.key_schema, snapshot.rows)
            .select(*table.key)
            .distinct()
        )
        tombstones_df = self._retired_keys(table, global_tombstones).join(
            with_key_prefix(stored_keys_df),
            null_safe_join_condition(table.key),
            "left_semi",
        )
        # Preserve each tombstone's original commit number so that it does not delete rows inserted later.
        suffix = self._next_version(table).partition("-")[2]
        version = concat_ws("-", _commit_number(), lit(suffix))
        self._write(
            tombstones_df.withColumn("version", version), folder / _REMOVED, _PARTITIONS
        )
        monthly_tombstones = [
            part for part in snapshot.retired if _period_of(part) != ALL_MONTHS
        ]
        rewritten_tombstones = (folder / _REMOVED).list(
            f"period={ALL_MONTHS}/version=*-{suffix}"
        )
        self._publish(
            {
                table: replace(
                    snapshot, retired=[*monthly_tombstones, *rewritten_tombstones]
                )
            }
        )


def distinct_periods(rows: DataFrame, time_column: str) -> list[str]:
    """Return the distinct months in ``rows``, for partition pruning in lookups."""
    months_df = rows.select(month_label(time_column)).distinct()
    return [period for [period] in collect_bounded(months_df, MAX_PERIODS, "months")]


def _apply_tombstones(
    table: Table, rows: DataFrame, tombstones_df: DataFrame
) -> DataFrame:
    """Filter out ``rows`` tombstoned by a later commit, matching on key and, if the tombstones have it, ``period``."""
    # A bare commit number sorts before every version of that commit, so a commit never deletes its own rows.
    deletes_df = tombstones_df.withColumn("retired_in", _commit_number()).drop(
        "version"
    )
    join_keys = tombstones_df.drop("version").columns
    predates_delete = expr("version < retired_in")
    if table.key != table.group or is_cheap_to_broadcast(deletes_df):
        return join_on_keys(
            rows, deletes_df, join_keys, "left_anti", condition=predates_delete
        )
    live_keys_df = find_unmatched_keys(
        rows.select(*join_keys, "version"), deletes_df, join_keys, predates_delete
    )
    return semi_join_groups(rows, live_keys_df, live_keys_df.columns)


def _period_of(part: str) -> str:
    return part.partition("/")[0].removeprefix("period=")


def _prune_partitions(parts: Iterable[str], periods: Periods) -> list[str]:
    return [part for part in parts if periods is None or _period_of(part) in periods]


def _parts_without_deletes(
    parts: Iterable[str], tombstone_parts: Iterable[str]
) -> list[str]:
    """Return the ``parts`` whose month has no tombstones from a later commit."""
    last_delete = {
        _period_of(part): _commit_of(part) for part in sorted(tombstone_parts)
    }
    last_global_delete = last_delete.get(ALL_MONTHS, "")
    return [
        part
        for part in parts
        if _commit_of(part)
        >= max(last_delete.get(_period_of(part), ""), last_global_delete)
    ]


def _global_delete_periods(snapshot: TableSnapshot) -> set[str]:
    """Return ``ALL_MONTHS`` and the months that global tombstones may affect, or an empty set if there are none."""
    global_tombstones = _prune_partitions(snapshot.retired, [ALL_MONTHS])
    return set(
        map(
            _period_of,
            {*snapshot.rows, *global_tombstones}
            - set(_parts_without_deletes(snapshot.rows, global_tombstones)),
        )
    )


def _commit_of(part: str) -> str:
    return part.rpartition("=")[2].partition("-")[0]


def _commit_number() -> Column:
    return substring_index("version", "-", 1)


def _replace_partitions(
    snapshot: TableSnapshot, periods: Collection[str], parts: Sequence[str]
) -> TableSnapshot:
    """Return a copy of the snapshot with all data and tombstones for ``periods`` replaced by ``parts``."""
    data_parts, tombstone_parts = (
        [part for part in referenced if _period_of(part) not in periods]
        for referenced in (snapshot.rows, snapshot.retired)
    )
    return replace(snapshot, rows=[*data_parts, *parts], retired=tombstone_parts)
