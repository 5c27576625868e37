"""Warehouse tables, stored as plain Parquet so any tool can read them, and partitioned by month or day."""

import datetime as dt
import json
import logging
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat_ws,
    lit,
    pmod,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

from wattledger.errors import TableExistsError
from wattledger.functions.clock import truncate_to_month, utc_date
from wattledger.functions.columns import in_date_range
from wattledger.operators.joins import lookup
from wattledger.schemas import DATE, INT, TIMESTAMP, schema
from wattledger.sources.folders import Location
from wattledger.sources.scratch import Scratch

log = logging.getLogger(__name__)

WriteMode = Literal["replace", "append", "fail"]
WRITE_MODES = ("replace", "append", "fail")

DEFAULT_BUCKETS = 4

# Duplicate rows compress extremely well. Without this limit, a single input split could hold a billion rows.
_ROWS_PER_FILE = 4_000_000

# Spark's directory name for a null partition value.
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"

# Markers in a staging directory: partitions to truncate, staging complete, and commit complete.
_EMPTIED_MARKER = "_emptied"
_READY = "_READY"
_INSTALLED = "_INSTALLED"


class Partition(NamedTuple):
    """A table partition, identified by its start date (``None`` for null dates) and optional market bucket."""

    start: dt.date | None
    bucket: int | None = None


@dataclass(frozen=True)
class TableSpec:
    """The name, schema and storage layout of a table.

    Attributes:
        name: The table's directory name within the warehouse.
        schema: The table schema, also used when reading an empty or missing table.
        dated_by: The date or timestamp column to partition by, or ``None`` for an unpartitioned table.
        grain: The partition granularity, which is also the name of the partition column.
        order: The sort columns within each file.
        bucketed: Whether to subpartition by market hash, so updating one market avoids rewriting most others.
        derived: Whether each partition is computed entirely from other tables. A rerun then repairs an
            interrupted rewrite, so rows are written directly, without staging.
    """

    name: str
    schema: StructType
    dated_by: str | None = None
    grain: Literal["month", "day"] = "month"
    order: tuple[str, ...] = ()
    bucketed: bool = False
    derived: bool = False


def resolve_bucket_count(
    warehouse_root: Location, requested_count: int | None = None
) -> int:
    """Return the warehouse's number of market hash buckets. The first call sets it permanently.

    More buckets make updates to a few markets cheaper, but produce more files when all markets change.
    """
    stored_counts = _list_partition_values(warehouse_root, "_buckets")
    count = (
        int(stored_counts[0]) if stored_counts else requested_count or DEFAULT_BUCKETS
    )
    if count < 1 or requested_count not in (None, count):
        raise ValueError(
            f"cannot use {requested_count} buckets: their number must be positive, and stays as first used"
        )
    if not stored_counts:
        (warehouse_root / f"_buckets={count}").touch()
    return count


class Table:
    """A Parquet table in a warehouse. Concurrent writers are not supported."""

    def __init__(self, spec: TableSpec, warehouse_root: Location) -> None:
        self.spec = spec
        self.location = warehouse_root / spec.name
        self._drafts = warehouse_root / "_drafts" / spec.name
        self._root = warehouse_root
        self._spark = warehouse_root.spark
        self._folder_columns = {spec.grain: DATE} if spec.dated_by else {}
        if spec.bucketed:
            self._folder_columns["bucket"] = INT

    def read(
        self, start_date: dt.date | None = None, end_date: dt.date | None = None
    ) -> DataFrame:
        """Read rows from ``start_date`` to ``end_date`` (all rows by default), pruning other partitions.

        Partitions with an interrupted rewrite are read from its staging directory, if there is one.
        """
        df = self._scan(self.location)
        for staging_dir in self._pending_drafts():
            staged_partitions = self._partitions_in(staging_dir) | self._partitions_in(
                staging_dir / _EMPTIED_MARKER
            )
            df = self._scan(
                self.location, self.partitions() - staged_partitions
            ).unionByName(self._scan(staging_dir))
        if start_date or end_date:
            first_partition = (
                start_date.replace(day=1)
                if start_date and self.spec.grain == "month"
                else start_date
            )
            df = df.filter(
                in_date_range(self.spec.grain, first_partition, end_date)
                & in_date_range(self.row_date(), start_date, end_date)
            )
        return df.select(*self.spec.schema.names)

    def write(
        self, rows: DataFrame, mode: WriteMode = "replace", regroup: bool = True
    ) -> int:
        """Overwrite the table, append to it, or create it and fail if it exists. Return the written row count.

        With ``regroup=False``, the shuffle by date is skipped and each task writes a file to every partition
        it has rows for. Use this when tasks are bounded in size and each covers only a few partitions.
        """
        if mode not in WRITE_MODES:
            raise ValueError(f"write mode must be one of {WRITE_MODES}, not {mode!r}")
        if mode == "fail" and self.location.exists():
            raise TableExistsError(f"table {self.spec.name} already exists")
        self.recover()
        row_count, _ = self._write_counted(
            rows, self.location, "overwrite" if mode == "replace" else "append", regroup
        )
        if not row_count:
            self.declare_columns()
        log.info("%s: wrote %d rows (%s)", self.spec.name, row_count, mode)
        return row_count

    def declare_columns(self) -> None:
        """Write an empty file if the table has no partitions yet, so external readers can infer its schema."""
        if self.spec.dated_by and not any(
            "=" in name for name in self.location.names()
        ):
            self._clear([Partition(None, 0 if self.spec.bucketed else None)])

    def partitions(self, since: dt.date | None = None) -> set[Partition]:
        """List the existing partitions, optionally only those starting on or after ``since``."""
        start_dates = {
            start
            for start in self._starts_in(self.location)
            if not since or (start and start >= since)
        }
        return self._partitions_in(self.location, start_dates)

    def partitions_of(self, rows: DataFrame, by_bucket: bool = False) -> set[Partition]:
        """Return the partitions that ``rows`` map to. ``by_bucket`` includes buckets even for unbucketed tables.

        The collected result is bounded by the number of dates and buckets, regardless of data volume.
        """
        partition_cols = (
            [self.spec.grain, "bucket"] if by_bucket else self._folder_columns
        )
        return {
            Partition(*row)
            for row in rows.select(*map(self._folder_value, partition_cols))
            .distinct()
            .collect()
        }

    def row_date(self) -> Column:
        """Return the date expression that determines a row's partition."""
        date_col = self.spec.dated_by
        return (
            utc_date(date_col)
            if self.spec.schema[date_col].dataType == TIMESTAMP
            else col(date_col)
        )

    def row_bucket(self) -> Column:
        """Return the hash bucket of a row's market, even if the table is unbucketed."""
        return self._folder_value("bucket")

    def read_partitions(self, partitions: Collection[Partition]) -> DataFrame:
        """Read the given partitions. Intended for writers, as it first recovers any interrupted rewrite.

        Files in other partitions are not listed, so the cost does not grow with the table's history.
        """
        self.recover()
        if self.spec.bucketed or all(bucket is None for _, bucket in partitions):
            return self._scan(self.location, self._stored(partitions)).select(
                *self.spec.schema.names
            )
        df = self.read_partitions({Partition(start) for start, _ in partitions})
        partition_keys_sql = ", ".join(
            f"'{start or ''} {bucket}'" for start, bucket in partitions
        )
        start = coalesce(self._folder_value(self.spec.grain).cast("string"), lit(""))
        keyed_df = df.withColumn(
            "_place", concat_ws(" ", start, self._folder_value("bucket"))
        )
        return keyed_df.filter(f"_place IN ({partition_keys_sql})").drop("_place")

    def rewrite_partitions(
        self, rows: DataFrame, partitions: Collection[Partition], regroup: bool = True
    ) -> int:
        """Overwrite ``partitions`` with ``rows``, leaving all other partitions untouched.

        Spark deletes a partition just before moving its replacement in, so a crash in between would
        lose data. The new data is therefore written to a staging directory first, from which
        :meth:`recover` can complete the commit. Staging also lets ``rows`` read from this table. New
        partitions and derived tables are not at risk of data loss and are written directly.
        """
        if not partitions:
            return 0
        self.recover()
        existing_partitions = self._stored(partitions)
        if self.spec.derived or not existing_partitions:
            row_count, written_partitions = self._write_counted(
                rows, self.location, "overwrite", regroup, dynamic=True
            )
            self._clear(existing_partitions - written_partitions)
        else:
            staging = Scratch(self._spark, self._drafts)
            row_count, _ = self._write_counted(
                rows, staging.folder, "errorifexists", regroup
            )
            for empty_partition in existing_partitions - self._partitions_in(
                staging.folder
            ):
                (
                    staging.folder / _EMPTIED_MARKER / self._folder(empty_partition)
                ).touch()
            (staging.folder / _READY).touch()
            self._install(staging.folder)
            staging.discard()
        log.info(
            "%s: rewrote %d partitions with %d rows",
            self.spec.name,
            len(partitions),
            row_count,
        )
        return row_count

    def replace_matching(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        scope: DataFrame | None = None,
        landing_in: set[Partition] | None = None,
        regroup: bool = True,
    ) -> int:
        """Upsert by deleting existing rows whose ``keys`` match ``scope`` (default: ``rows``) and inserting ``rows``.

        The operation is idempotent and only rewrites partitions with inserts or deletes. Keys in
        ``scope`` should be unique. To save a scan, pass ``landing_in`` with the target partitions of
        ``rows`` and of any dates in the keys.
        """
        scope = rows.select(*keys).distinct() if scope is None else scope.select(*keys)
        has_date_key = self.spec.dated_by in keys
        partitions = (
            self.partitions_of(scope if has_date_key else rows)
            if landing_in is None
            else landing_in
        )
        if not has_date_key:
            self.recover()
            # Partitions with inserts are rewritten anyway, so only scan the others for rows to delete.
            if other_partitions := self.partitions() - partitions:
                matched_df = lookup(
                    self.read_partitions(other_partitions), scope, keys, "left_semi"
                )
                partitions = partitions | self.partitions_of(matched_df)
        retained_df = lookup(self.read_partitions(partitions), scope, keys, "left_anti")
        return self.rewrite_partitions(
            retained_df.unionByName(rows.select(*self.spec.schema.names)),
            partitions,
            regroup,
        )

    def recover(self) -> None:
        """Commit any rewrite that a previous run fully staged but did not finish committing."""
        for staging_dir in self._pending_drafts():
            log.warning(
                "%s: finishing the interrupted rewrite in %s",
                self.spec.name,
                staging_dir.path,
            )
            self._install(staging_dir)

    def _pending_drafts(self) -> list[Location]:
        """List staged, uncommitted rewrites. There is at most one, since every write runs recovery first."""
        staging_dirs = (self._drafts / name for name in self._drafts.names())
        return [
            path
            for path in staging_dirs
            if (path / _READY).exists() and not (path / _INSTALLED).exists()
        ]

    def _install(self, staging_dir: Location) -> None:
        self._save(self._scan(staging_dir), self.location, "overwrite", dynamic=True)
        self._clear(self._partitions_in(staging_dir / _EMPTIED_MARKER))
        (staging_dir / _INSTALLED).touch()

    def _clear(self, partitions: Collection[Partition]) -> None:
        for partition in partitions:
            target = self.location / self._folder(partition)
            self._empty(self.spec.schema).write.mode("overwrite").parquet(target.path)

    def _write_counted(
        self,
        rows: DataFrame,
        target: Location,
        mode: str,
        regroup: bool,
        dynamic: bool = False,
    ) -> tuple[int, set[Partition]]:
        """Write ``rows`` and return the row count and, for a ``dynamic`` overwrite, the partitions written."""
        rows = rows.select(
            *(col(field.name).cast(field.dataType) for field in self.spec.schema)
        )
        partitions_agg = (
            collect_set(struct(*self._folder_columns)) if dynamic else array()
        )
        rows = rows.select(
            "*",
            *(self._folder_value(name).alias(name) for name in self._folder_columns),
        )
        # Rebalancing splits skewed dates across tasks and coalesces small ones into a few files. In a
        # large table each file then holds a single date, so readers can skip files using Parquet statistics.
        if regroup and self.spec.dated_by:
            dated_df = rows.withColumn("_date", self.row_date())
            rows = dated_df.hint(
                "rebalance", "_date", *list(self._folder_columns)[1:]
            ).drop("_date")
        elif regroup:
            rows = rows.hint("rebalance")
        observation = Observation()
        observed_df = rows.observe(
            observation,
            F.count("*").alias("rows"),
            to_json(partitions_agg).alias("filled"),
        )
        self._save(observed_df, target, mode, dynamic)
        partition_values = json.loads(observation.get["filled"])
        partitions = {
            Partition(
                _parse_partition_date(entry.get(self.spec.grain)), entry.get("bucket")
            )
            for entry in partition_values
        }
        return observation.get["rows"], partitions

    def _save(
        self, rows: DataFrame, target: Location, mode: str, dynamic: bool
    ) -> None:
        if sort_cols := [*self._folder_columns, *self.spec.order]:
            rows = rows.sortWithinPartitions(*sort_cols)
        options = {
            "partitionOverwriteMode": "dynamic" if dynamic else "static",
            "maxRecordsPerFile": _ROWS_PER_FILE,
        }
        writer = (
            rows.write.mode(mode).options(**options).partitionBy(*self._folder_columns)
        )
        writer.parquet(target.path, compression="zstd")

    def _scan(
        self, source: Location, partitions: Collection[Partition] | None = None
    ) -> DataFrame:
        read_schema = schema(self.spec.schema, **self._folder_columns)
        reader = self._spark.read.schema(read_schema)
        if partitions is None:
            return (
                reader.parquet(source.path)
                if source.exists()
                else self._empty(read_schema)
            )
        paths = sorted(
            (source / self._folder(partition)).path for partition in partitions
        )
        return (
            reader.option("basePath", source.path).parquet(*paths)
            if paths
            else self._empty(read_schema)
        )

    def _empty(self, table_schema: StructType) -> DataFrame:
        # limit(0) tells the optimizer that the relation is empty, so it can eliminate joins against it.
        return self._spark.createDataFrame([], table_schema).limit(0)

    def _stored(self, partitions: Collection[Partition]) -> set[Partition]:
        start_dates = self._starts_in(self.location) & {
            partition.start for partition in partitions
        }
        return self._partitions_in(self.location, start_dates).intersection(partitions)

    def _starts_in(self, directory: Location) -> set[dt.date | None]:
        return set(
            map(
                _parse_partition_date,
                _list_partition_values(directory, self.spec.grain),
            )
        )

    def _partitions_in(
        self, directory: Location, start_dates: set[dt.date | None] | None = None
    ) -> set[Partition]:
        date_partitions = set(
            map(
                Partition,
                self._starts_in(directory) if start_dates is None else start_dates,
            )
        )
        if not self.spec.bucketed:
            return date_partitions
        return {
            Partition(date_partition.start, int(bucket))
            for date_partition in date_partitions
            for bucket in _list_partition_values(
                directory / self._folder(date_partition), "bucket"
            )
        }

    def _folder(self, partition: Partition) -> str:
        date_dir = f"{self.spec.grain}={partition.start or _NULL_PARTITION_VALUE}"
        return (
            date_dir
            if partition.bucket is None
            else f"{date_dir}/bucket={partition.bucket}"
        )

    def _folder_value(self, name: str) -> Column:
        if name == "bucket":
            return pmod(F.hash(col("market_id").cast("long")), lit(self._buckets))
        return (
            truncate_to_month(self.row_date()) if name == "month" else self.row_date()
        )

    @cached_property
    def _buckets(self) -> int:
        return resolve_bucket_count(self._root)


def _list_partition_values(directory: Location, column: str) -> list[str]:
    return [
        name.removeprefix(f"{column}=")
        for name in directory.names()
        if name.startswith(f"{column}=")
    ]


def _parse_partition_date(value: str | None) -> dt.date | None:
    return (
        None if value in (None, _NULL_PARTITION_VALUE) else dt.date.fromisoformat(value)
    )
