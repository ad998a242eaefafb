"""Versioned warehouse tables with atomic commits.

Overwriting in place deletes a table before the new data exists, and can't be done while reading
from it. Each write therefore goes to a new folder and then commits a small JSON manifest listing
the folders that make up the table::

    <root>/<table>/data-<id>/[partition=<name>/]part-*
    <root>/<table>/_versions/0000000002.json

An interrupted write leaves the previous version current. This module never deletes data:
:meth:`Table.superseded` lists what a retention policy may remove. Concurrent writes to the same
table are not supported.
"""

import json
import logging
import uuid
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, expr

from billwright.cluster.filesystem import Folder
from billwright.cluster.partitioning import sort_with_skew_handling
from billwright.cluster.session import run_concurrently, with_small_splits
from billwright.functions.ordering import ascending
from billwright.schemas import Schema, to_ddl, require_columns
from billwright.sources import csv_tables

log = logging.getLogger(__name__)

BUCKETS_SETTING = "spark.billwright.buckets"

_PARTITION = "partition"
_UNPARTITIONED = ""
_LOOKUP_PAGE_ROWS = 4_000

_WRITE_OPTIONS = {
    # Uncompressed CSV is many times its source's size. Higher gzip levels aren't worth the time.
    "csv": csv_tables.WRITE_OPTIONS
    | {"compression": "gzip", "zlib.compress.level": "THREE"},
    "parquet": {"compression": "zstd"},
}


@dataclass(frozen=True)
class Dataset:
    """The schema and storage layout of a table.

    Attributes:
        order_by: Columns to sort by across files, nulls last. Parquet statistics then let a lookup
            on the leading columns skip nearly all files, regardless of skew.
        partition_by: SQL expression for each row's path-safe partition value. Partitions can be
            read and overwritten independently.
        bucket_by: Column to hash-partition by, as an alternative to ``partition_by``. The bucket
            count is set when the table is first written or replaced.
        gather: Whether to rebalance rows by partition before writing, to produce fewer files.
        bloom_filters: Additional columns that get Bloom filters for point lookups.
        derive: Computes the derived columns. A sorted write applies it after the sort, so Spark
            prunes those columns from the shuffle.
    """

    name: str
    schema: Schema
    format: str = "parquet"
    order_by: tuple[str, ...] = ()
    partition_by: str | None = None
    bucket_by: str | None = None
    gather: bool = True
    bloom_filters: tuple[str, ...] = ()
    derive: Callable[[DataFrame], DataFrame] | None = None


@dataclass(frozen=True)
class _Version:
    number: int
    tag: str | None
    format: str
    columns: list[str]
    folders: list[str]
    partition_by: str | None = None


class Table:
    """A versioned table that stores a dataset in a warehouse.

    Each write takes an optional ``tag`` identifying its run or batch. A write is skipped if its
    tag matches the table's current tag, so retrying an interrupted run never duplicates rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        dataset: Dataset,
        on_publish: Callable[["Table"], None] | None = None,
    ) -> None:
        self.spark = spark
        self.dataset = dataset
        self.path = f"{root}/{dataset.name}"
        self._versions = Folder(spark, f"{self.path}/_versions")
        self._on_publish, self._last_seen = on_publish, 0

    def version(self) -> str:
        """Return an identifier for the current version, used to tag downstream tables."""
        return f"{self.dataset.name}-{self._current().number}"

    def has_tag(self, tag: str | None) -> bool:
        """Return whether ``tag`` is the current tag. Untagged incremental writes preserve it."""
        return tag is not None and self._current().tag == tag

    def derived_tag(self, run_id: str) -> str:
        """Return the tag for output that a run derives from the current version."""
        return f"{run_id} from {self.version()}"

    def is_derived_from(self, source: "Table") -> bool:
        """Return whether this table was derived from the current version of ``source``."""
        return (self._current().tag or "").endswith(source.derived_tag(""))

    def has_layout(self) -> bool:
        """Return whether the table is published with the dataset's format and columns."""
        current = self._current()
        return current.number > 0 and self._fits(current)

    def stored_format(self) -> str:
        """Return the file format of the last committed write."""
        return self._current().format

    def folders(self) -> list[str]:
        """Return the current version's data paths, for external readers."""
        return [f"{self.path}/{folder}" for folder in self._current().folders]

    def partitions(self) -> list[str]:
        """Return the names of the non-empty partitions."""
        return sorted(
            {_parse_partition_value(folder) for folder in self._current().folders}
        )

    def superseded(self) -> list[str]:
        """Return the unreferenced folders left by earlier or uncommitted writes."""
        active_folders = {
            folder.partition("/")[0] for folder in self._current().folders
        }
        all_folders = Folder(self.spark, self.path).names("data-*")
        return [
            f"{self.path}/{name}" for name in all_folders if name not in active_folders
        ]

    def require_published(self) -> None:
        """Raise ``FileNotFoundError`` if no write has been committed."""
        if not self._current().number:
            raise FileNotFoundError(f"{self.path} has not been published")

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the table, or the given partitions, with the declared types."""
        self.require_published()
        return self.read_or_empty(partitions)

    def read_or_empty(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Like :meth:`read`, but return an empty DataFrame if the table was never written."""
        version = self._current()
        paths = [
            f"{self.path}/{folder}"
            for folder in version.folders
            if partitions is None or _parse_partition_value(folder) in partitions
        ]
        reader = self.spark.read.schema(
            csv_tables.build_stored_ddl(version.columns, self.dataset.schema)
        )
        if version.format == "csv":
            reader = reader.options(**csv_tables.READ_BACK_OPTIONS)
        columns = [name for name in version.columns if name in self.dataset.schema]
        return (
            reader.load(paths, version.format).select(*columns)
            if paths
            else self._no_rows()
        )

    def partition_name(self) -> Column:
        """Return an expression for each row's partition name."""
        return expr(self._current().partition_by or self.dataset.partition_by).cast(
            "string"
        )

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition names for the rows in ``df``."""
        if not (self.dataset.partition_by or self._current().partition_by):
            return [_UNPARTITIONED]
        partitions_df = df.select(self.partition_name()).distinct()
        return sorted(name for (name,) in partitions_df.collect())

    def replace(
        self,
        df: DataFrame,
        tag: str | None = None,
        arranged: bool = False,
        row_count: int = 0,
        tally: Observation | None = None,
    ) -> None:
        """Overwrite the whole table with ``df``.

        Set ``arranged`` if ``df`` already consists of long sorted runs in the dataset's order, to
        write it without a shuffle. Where runs overlap, lookups skip Parquet pages instead of files.
        If given, ``row_count`` is used to choose enough sort tasks to avoid spilling.
        Unless the write is skipped, ``tally`` records the number of rows written as ``rows``.
        """
        if not self.has_tag(tag):
            partition_by = self._new_partitioning()
            self._commit(
                self._current(), df, tag, [], partition_by, arranged, row_count, tally
            )

    def replace_in_runs(
        self, df: DataFrame, tag: str | None = None, tally: Observation | None = None
    ) -> None:
        """Like :meth:`replace`, but sort within Spark partitions to avoid a shuffle."""
        sorted_df = df.sortWithinPartitions(*ascending(self.dataset.order_by))
        self.replace(sorted_df, tag, arranged=True, tally=tally)

    def replace_partitions(
        self, df: DataFrame, partitions: Collection[str], tag: str | None = None
    ) -> None:
        """Overwrite the given partitions with ``df``; any that receive no rows are emptied."""
        if self.has_tag(tag):
            return
        current = self._current()
        if not self._fits(current):
            raise ValueError(
                f"{self.path} is stored in another layout and must be replaced whole"
            )
        retained_folders = [
            folder
            for folder in current.folders
            if _parse_partition_value(folder) not in partitions
        ]
        partition_by = current.partition_by or self.dataset.partition_by
        self._commit(current, df, tag or current.tag, retained_folders, partition_by)

    def append(self, df: DataFrame, tag: str | None = None) -> None:
        """Append ``df`` to the table."""
        self.replace_partitions(df, (), tag)

    def upsert(
        self,
        df: DataFrame,
        keys: list[str],
        tag: str | None = None,
        merge_fn: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Upsert ``df`` on ``keys``, rewriting only the affected partitions.

        If given, ``merge_fn`` receives the matching existing rows, and its result is written
        instead of ``df``. Keys must be non-null and determine the partition. ``df`` is evaluated
        several times.
        """
        if self.has_tag(tag):
            return
        partitions = self.partitions_of(df)
        existing = self.read_or_empty(partitions)
        upsert_keys = df.select(*keys).distinct()
        if merge_fn is not None:
            df = merge_fn(existing.join(upsert_keys, keys, "left_semi"))
        unchanged = existing.join(upsert_keys, keys, "left_anti")
        self.replace_partitions(
            unchanged.unionByName(df.select(*existing.columns)), partitions, tag
        )

    def rewrite(self, df: DataFrame) -> None:
        """Like :meth:`replace`, but preserve the tag. Use for the same data in a new layout."""
        current = self._current()
        self._commit(current, df, current.tag, [], self._new_partitioning())

    def compact(self) -> None:
        """Compact appended data into one folder. The table's stream must not be running."""
        self.rewrite(self.read())

    def _current(self) -> _Version:
        # Version numbers are consecutive, so exponential search avoids a directory listing.
        number, step = self._last_seen, 1
        while self._versions.has(_format_version_filename(number + step)):
            number, step = number + step, 2 * step
        while step := step // 2:
            number += step * self._versions.has(_format_version_filename(number + step))
        self._last_seen = number
        if number:
            return _Version(
                **json.loads(self._versions.read_text(_format_version_filename(number)))
            )
        dataset = self.dataset
        return _Version(
            0, None, dataset.format, list(dataset.schema), [], self._new_partitioning()
        )

    def _fits(self, version: _Version) -> bool:
        return (version.format, version.columns) == (
            self.dataset.format,
            list(self.dataset.schema),
        )

    def _new_partitioning(self) -> str | None:
        if self.dataset.bucket_by is None:
            return self.dataset.partition_by
        cores = self.spark.sparkContext.defaultParallelism
        num_buckets = int(self.spark.conf.get(BUCKETS_SETTING, str(max(2 * cores, 16))))
        return f"pmod(xxhash64({self.dataset.bucket_by}), {num_buckets})"

    def _commit(
        self,
        base_version: _Version,
        df: DataFrame,
        tag: str | None,
        retained_folders: list[str],
        partition_by: str | None,
        arranged: bool = False,
        row_count: int = 0,
        tally: Observation | None = None,
    ) -> None:
        dataset = self.dataset
        columns = list(self.dataset.schema)
        df = require_columns(df, columns, dataset.name).select(*columns)
        folders = retained_folders + self._write(
            df, partition_by, arranged, row_count, tally
        )
        version = _Version(
            base_version.number + 1, tag, dataset.format, columns, folders, partition_by
        )
        self._versions.create_text(
            _format_version_filename(version.number), json.dumps(asdict(version))
        )
        log.info("Published version %d of %s", version.number, self.path)
        if self._on_publish is not None:
            self._on_publish(self)

    def _write(
        self,
        df: DataFrame,
        partition_by: str | None,
        arranged: bool,
        row_count: int,
        tally: Observation | None,
    ) -> list[str]:
        dataset = self.dataset
        folder_name = f"data-{uuid.uuid4().hex}"
        if partition_by is not None:
            df = df.withColumn(_PARTITION, expr(partition_by))
        df = df if arranged else self._lay_out(df, partition_by, row_count)
        if tally is not None:
            # Observe after sorting: a sort reads its input twice and would double the count.
            df = df.observe(tally, count("*").alias("rows"))
        writer = df.write.format(dataset.format).options(
            **_WRITE_OPTIONS.get(dataset.format, {})
        )
        if arranged and dataset.order_by:
            writer = writer.option("parquet.page.row.count.limit", _LOOKUP_PAGE_ROWS)
        for column in dataset.bloom_filters:
            writer = writer.option(f"parquet.bloom.filter.enabled#{column}", "true")
        if partition_by is None:
            writer.save(f"{self.path}/{folder_name}")
            return [folder_name]
        writer.partitionBy(_PARTITION).save(f"{self.path}/{folder_name}")
        partition_folders = Folder(self.spark, f"{self.path}/{folder_name}").names(
            f"{_PARTITION}=*"
        )
        return [f"{folder_name}/{partition}" for partition in partition_folders]

    def _lay_out(
        self, df: DataFrame, partition_by: str | None, row_count: int
    ) -> DataFrame:
        dataset = self.dataset
        partition_cols = [] if partition_by is None else [col(_PARTITION)]
        if dataset.order_by:
            df = sort_with_skew_handling(
                df, [*partition_cols, *ascending(dataset.order_by)], row_count
            )
            return dataset.derive(df) if dataset.derive else df
        return (
            df.hint("rebalance", _PARTITION)
            if partition_cols and dataset.gather
            else df
        )

    def _no_rows(self) -> DataFrame:
        return self.spark.createDataFrame([], to_ddl(self.dataset.schema)).limit(0)


@dataclass(frozen=True)
class Warehouse:
    """The root folder for published tables, with an optional callback run after each commit."""

    spark: SparkSession
    root: str
    on_publish: Callable[[Table], None] | None = None

    def __getitem__(self, dataset: Dataset) -> Table:
        return Table(self.spark, self.root, dataset, self.on_publish)

    def with_small_splits(self) -> "Warehouse":
        """Return a copy that reads with small input splits, for jobs that shuffle every row."""
        return Warehouse(with_small_splits(self.spark), self.root, self.on_publish)

    def publish(
        self,
        *tables: tuple[Dataset, DataFrame],
        tag: str | None = None,
        arranged: bool = False,
    ) -> None:
        """Overwrite several tables concurrently."""
        writes = (
            partial(self[dataset].replace, df, tag, arranged) for dataset, df in tables
        )
        run_concurrently(self.spark, *writes)


def _format_version_filename(number: int) -> str:
    return f"{number:010d}.json"


def _parse_partition_value(folder: str) -> str:
    return folder.partition(f"/{_PARTITION}=")[2] or _UNPARTITIONED
