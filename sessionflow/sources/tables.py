"""Incrementally loaded tables with atomic commits and no dependency on a table format.

Each load is written in place to its own directory, and readers only see directories with a commit
marker. A failed load is therefore never visible and can be retried without cleanup.
Existing files are never rewritten or renamed. A table supports one writer at a time.
"""

from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, pmod, struct
from pyspark.sql.types import LongType, StringType, StructField, StructType

from sessionflow.sources.storage import Folder, materialize
from sessionflow.sources.text_files import to_json_lines

STEP, LOAD = "step", "load"

# Salt buckets per table partition. Spark then coalesces or splits them further by size.
MIN_WRITERS = 8


def create_empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with ``schema`` that the optimizer recognizes as empty."""
    return (
        spark.range(0)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def build_partition_filter(rows: DataFrame, partition_col: str) -> Column:
    """Build a partition pruning filter from the distinct ``partition_col`` values in ``rows``.

    The values are inlined in the query plan, so use a low-cardinality calendar column, such as
    a date or an hour.
    """
    partition_values = rows.select(partition_col).distinct().collect()
    return col(partition_col).isin([value for (value,) in partition_values])


def write_partitioned(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> None:
    """Write a new Parquet table with a few files per partition, and more for large partitions.

    Without rebalancing, each task would write a small file to every partition it has any rows for.
    """
    if partition_by:
        salted = rows.withColumn(
            "_writer", pmod(F.hash(*rows.columns), lit(MIN_WRITERS))
        )
        rows = salted.hint("rebalance", *partition_by, "_writer").drop("_writer")
    rows.write.partitionBy(*partition_by).parquet(path)


def publish_table(rows: DataFrame, folder: Folder) -> DataFrame:
    """Write ``rows`` to an unused ``folder`` and read them back. ``_SUCCESS`` marks completion."""
    rows.write.mode("append").parquet(folder.require_unused().path)
    return folder.spark.read.schema(rows.schema).parquet(folder.path)


@dataclass(frozen=True)
class MicroBatchLog:
    """A Parquet table with one idempotent append per micro-batch: ``step=<n>/attempt=<n>``."""

    folder: Folder
    schema: StructType
    partition_by: Sequence[str] = ()

    def append(self, batch_id: int, rows: DataFrame) -> bool:
        """Write ``rows`` for ``batch_id``. Return False if an earlier attempt already committed."""
        attempts = self._attempts(batch_id)
        if attempts.finished():
            return False
        attempt_dir = (
            self.folder / f"{STEP}={batch_id}/attempt={len(attempts.matches())}"
        )
        with attempt_dir.finishing():
            write_partitioned(
                rows.select(*self.schema.names), attempt_dir.path, self.partition_by
            )
        return True

    def read(self) -> DataFrame:
        """Read all committed micro-batches."""
        return self._with_step("*").drop(STEP)

    def before(self, batch_id: int) -> DataFrame:
        """Read the micro-batches before ``batch_id``. The result is stable across its retries."""
        return self._with_step("*").filter(col(STEP) < batch_id).drop(STEP)

    def at(self, batch_id: int) -> DataFrame:
        """Read only micro-batch ``batch_id``."""
        return self._with_step(batch_id).drop(STEP)

    def stream_at(self, batch_id: int) -> DataFrame:
        """Read the committed micro-batch ``batch_id`` as a stream."""
        (path,) = self._attempts(batch_id).finished()
        return self.folder.spark.readStream.schema(self.schema).parquet(path)

    def latest(self, keys: Sequence[str]) -> DataFrame:
        """Return the latest record for each key, by micro-batch ID."""
        return _get_latest_records(self._with_step("*"), keys, STEP)

    def _attempts(self, batch_id: int | str) -> Folder:
        return self.folder / f"{STEP}={batch_id}/attempt=*"

    def _with_step(self, batch_id: int | str) -> DataFrame:
        read_schema = StructType([*self.schema, StructField(STEP, LongType())])
        return _read_folders(
            self.folder, self._attempts(batch_id).finished(), read_schema
        )


@dataclass(frozen=True)
class IncrementalTable:
    """A partitioned table built from named loads: ``load=<number>_<name>/<partition>=<value>``.

    A load can include side tables, such as a list of its source files. These are committed
    together with its rows and are hidden from readers of the main table.
    """

    folder: Folder
    schema: StructType
    partition: str
    subpartitions: Sequence[str] = ()

    def has_load(self, name: str) -> bool:
        """Return whether a load with this name has been committed."""
        return any(
            _parse_load_label(load_path).split("_", 1)[1] == name
            for load_path in _list_completed_loads(self.folder)
        )

    def append(self, name: str, rows: DataFrame, **side_tables: DataFrame) -> None:
        """Commit ``rows`` and ``side_tables`` as the next load."""
        self._publish(name, rows, (), side_tables)

    def read(self) -> DataFrame:
        """Read all committed loads."""
        return _read_folders(self.folder, self._partition_folders(), self.schema)

    def side_table(
        self, name: str, schema: StructType, *, newest: bool = False
    ) -> DataFrame:
        """Read side table ``name`` from all loads or, with ``newest``, the latest that has it."""
        paths = self._in_loads(f"side_{name}")
        if not paths:
            return create_empty_table(self.folder.spark, schema)
        return self.folder.spark.read.schema(schema).parquet(
            *paths[-1 if newest else 0 :]
        )

    def _partition_folders(self) -> list[str]:
        return self._in_loads(f"{self.partition}=*")

    def _in_loads(self, pattern: str) -> list[str]:
        completed_loads = set(_list_completed_loads(self.folder))
        matched_paths = (self.folder / f"{LOAD}=*/{pattern}").matches()
        return [
            path for path in matched_paths if path.rsplit("/", 1)[0] in completed_loads
        ]

    def _publish(
        self,
        name: str,
        rows: DataFrame,
        overwritten_partitions: Collection[str],
        side_tables: dict[str, DataFrame],
    ) -> None:
        with _next_load_folder(self.folder, name).finishing() as load_dir:
            partition_by = [self.partition, *self.subpartitions]
            write_partitioned(
                rows.select(*self.schema.names), load_dir.path, partition_by
            )
            for value in overwritten_partitions:
                (load_dir / f"{self.partition}={value}").create()
            for side_name, side_df in side_tables.items():
                side_df.hint("rebalance").write.parquet(
                    (load_dir / f"side_{side_name}").path
                )


class PartitionOverwriteTable(IncrementalTable):
    """An incremental table that reads each partition from the latest load that wrote it.

    Older versions remain in storage, so the table must be read with :meth:`read`.
    """

    def replace(
        self,
        name: str,
        rows: DataFrame,
        partitions: Collection[str],
        **side_tables: DataFrame,
    ) -> None:
        """Overwrite the partitions present in ``rows`` and those listed in ``partitions``.

        A listed partition with no new rows becomes empty. All other partitions are unchanged.
        """
        self._publish(name, rows, self._current().keys() & set(partitions), side_tables)

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current rows, optionally limited to ``partitions`` (given as string values)."""
        current_paths = self._current()
        selected_partitions = (
            current_paths.keys()
            if partitions is None
            else current_paths.keys() & set(partitions)
        )
        return _read_folders(
            self.folder,
            [current_paths[value] for value in sorted(selected_partitions)],
            self.schema,
        )

    def superseded(self) -> list[str]:
        """List the superseded partition directories that a retention job can delete."""
        return sorted(set(self._partition_folders()) - set(self._current().values()))

    def _current(self) -> dict[str, str]:
        return {path.rsplit("=", 1)[1]: path for path in self._partition_folders()}


@dataclass(frozen=True)
class SnapshotTable:
    """A Parquet table that is fully replaced by each load."""

    folder: Folder
    schema: StructType

    @contextmanager
    def replacing(self, name: str) -> Iterator[Callable[[DataFrame], None]]:
        """Yield a function that appends rows to a new snapshot, which is committed on success."""
        with _next_load_folder(self.folder, name).finishing() as load_dir:
            yield lambda rows: rows.select(self.schema.names).write.parquet(
                load_dir.path, "append"
            )

    def read(self) -> DataFrame:
        """Read the latest committed snapshot."""
        return _read_folders(
            self.folder, _list_completed_loads(self.folder)[-1:], self.schema
        )


@dataclass(frozen=True)
class JsonLinesUpsertTable:
    """A JSON Lines table to which each run writes only new or changed records.

    If ``keys`` is set, a record supersedes earlier records with the same key. Superseded records
    remain in their files, so the table must be read with :meth:`read`.
    """

    folder: Folder
    schema: StructType
    keys: Sequence[str] = ()

    def is_foreign(self) -> bool:
        """Return whether the directory contains output from a plain, non-merging writer."""
        return (self.folder / "{part-*,_spark_metadata}").has_match()

    def merge(self, records: DataFrame) -> None:
        """Upsert ``records``. Merging the same records again is a no-op."""
        if self.is_foreign():
            raise FileExistsError(
                f"{self.folder.path} holds the output of a run without merging"
            )
        new_records = materialize(
            records.select(*self.schema.names).exceptAll(self.read())
        )
        if not new_records.isEmpty():
            with _next_load_folder(self.folder, "run").finishing() as load_dir:
                to_json_lines(new_records).write.text(load_dir.path)

    def read(self) -> DataFrame:
        """Read the current records."""
        read_schema = StructType([*self.schema, StructField(LOAD, StringType())])
        records = _read_folders(
            self.folder, _list_completed_loads(self.folder), read_schema, "json"
        )
        return (
            _get_latest_records(records, self.keys, LOAD)
            if self.keys
            else records.drop(LOAD)
        )


def _list_completed_loads(table_dir: Folder) -> list[str]:
    return (table_dir / f"{LOAD}=*").finished()


def _parse_load_label(load_path: str) -> str:
    return load_path.rsplit(f"/{LOAD}=", 1)[1]


def _next_load_folder(table_dir: Folder, name: str) -> Folder:
    """Return the next load directory, numbered after all existing loads, committed or not."""
    load_numbers = (
        int(_parse_load_label(load_path).split("_")[0])
        for load_path in (table_dir / f"{LOAD}=*").matches()
    )
    return table_dir / f"{LOAD}={max(load_numbers, default=0) + 1:09d}_{name}"


def _read_folders(
    table_dir: Folder,
    paths: list[str],
    schema: StructType,
    file_format: str = "parquet",
) -> DataFrame:
    if not paths:
        return create_empty_table(table_dir.spark, schema)
    rows = table_dir.spark.read.load(
        paths, file_format, schema, basePath=table_dir.path, mode="FAILFAST"
    )
    return rows.select(*schema.names)


def _get_latest_records(
    rows: DataFrame, keys: Sequence[str], version_col: str
) -> DataFrame:
    latest_values = max_by(
        struct(*rows.drop(*keys, version_col).columns), version_col
    ).alias("newest")
    latest_records = rows.groupBy(*keys).agg(latest_values).select(*keys, "newest.*")
    return latest_records.select(*rows.drop(version_col).columns)
