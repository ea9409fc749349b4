"""Crash-safe writes to a plain partitioned Parquet directory.

Spark's commit protocol moves files one by one, so a crash can leave a partial append or lose a
partition that was being rewritten from its own rows. These changes are therefore fully staged
under ``_changes`` and marked as pending before the table is modified. The next writer completes
any pending change. A table supports one writer at a time; any Parquet reader can read it.
"""

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from weekpulse.sources.files import Files
from weekpulse.sources.literals import literal_table
from weekpulse.workspace import cached

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_MAX_CONCURRENT_MOVES = 16

Layout = Callable[[DataFrame, str], DataFrame]


def balanced_files(rows: DataFrame, column: str) -> DataFrame:
    """Rebalance rows so Spark splits large partitions across tasks. Suits tables of any size."""
    return rows.hint("rebalance", column)


def one_file_each(rows: DataFrame, column: str) -> DataFrame:
    """Repartition to one file per partition. Suits bounded data, such as a day of hourly counts."""
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism, column)


class PartitionedTable:
    """A Parquet table partitioned by a date, number or simple string.

    A missing directory is treated as an empty table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        column: str,
        layout: Layout = balanced_files,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.column = column
        self._layout = layout
        self._files = Files(spark, path)
        self._staged = f"{path}/_changes/staged"
        self._pending = f"{path}/_changes/pending"
        self._done = f"{path}/_changes/done"

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing the others' files."""
        partition_dirs = self.folders(partitions)
        if not partition_dirs:
            return literal_table(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*partition_dirs).select(self.schema.names)

    def folders(self, partitions: Iterable | None = None) -> list[str]:
        """Return the paths of existing partitions, optionally filtered to ``partitions``."""
        names = [name for name in self._files.names(self.path) if "=" in name]
        if partitions is not None:
            requested_names = {self._folder_name(value) for value in partitions}
            names = [name for name in names if name in requested_names]
        return [f"{self.path}/{name}" for name in names]

    def partitions_of(self, rows: DataFrame) -> set:
        """Return the distinct partition values in ``rows``."""
        return {row[0] for row in rows.select(self.column).distinct().collect()}

    def replace(self, rows: DataFrame, partitions: Iterable = ()) -> None:
        """Overwrite the partitions present in ``rows`` and truncate the rest of ``partitions``.

        Use this for rows sourced from outside the table, where a rerun repairs a partial write.
        """
        self.recover()
        self._before_adding(rows)
        self._overwrite(rows, self._left_empty(rows, partitions), self._layout)

    def append(self, rows: DataFrame, change_id: str | None = None) -> bool:
        """Append all rows or none. Skip and return False if ``change_id`` was already applied."""
        self.recover()
        if change_id and self.has_applied(change_id):
            return False
        self._before_adding(rows)
        with self._files.own_folder(self._staged) as staging_dir:
            output_df = self._layout(rows.select(self.schema.names), self.column)
            output_df.write.partitionBy(self.column).parquet(f"{staging_dir}/rows")
            self._commit(
                {"kind": "append", "rows": f"{staging_dir}/rows"},
                change_id,
                self._layout,
            )
        return True

    def rewrite(
        self,
        rows: DataFrame,
        partitions: Iterable = (),
        change_id: str | None = None,
        layout: Layout | None = None,
    ) -> None:
        """Overwrite partitions like :meth:`replace`, using rows derived from those partitions.

        Call :meth:`recover` before reading those partitions.
        """
        with self._files.own_folder(self._staged) as staging_dir:
            staged_path = f"{staging_dir}/rows"
            rows = self._stage(rows, staged_path)
            self._before_adding(rows)
            dirs_to_truncate = self._left_empty(rows, partitions)
            change = {
                "kind": "rewrite",
                "rows": staged_path,
                "emptied": dirs_to_truncate,
            }
            self._commit(change, change_id, layout or self._layout)

    def upsert(self, rows: DataFrame, key_cols: Sequence[str]) -> None:
        """Insert rows, replacing existing rows with the same key in the same partition."""
        self.recover()
        with cached(rows.select(self.schema.names)) as updates_df:
            partitions = self.partitions_of(updates_df)
            if self.folders(partitions):
                existing_df = self.read(partitions)
                join_condition = [
                    existing_df[name].eqNullSafe(updates_df[name]) for name in key_cols
                ]
                self.rewrite(
                    existing_df.join(
                        updates_df, join_condition, "left_anti"
                    ).unionByName(updates_df)
                )
            elif partitions:
                self.append(updates_df)

    def has_applied(self, change_id: str) -> bool:
        return self._files.exists(f"{self._done}/{change_id}")

    def recover(self) -> None:
        """Apply any change left pending by an interrupted writer."""
        for change_id in self._files.names(self._pending):
            change = self._files.read_json(f"{self._pending}/{change_id}")
            self._apply(change, change_id, self._layout)

    def _before_adding(self, rows: DataFrame) -> None:
        """Hook for subclasses to inspect rows before they are written to the table."""

    def _commit(self, change: dict, change_id: str | None, layout: Layout) -> None:
        change_id = change_id or uuid4().hex
        self._files.write_json(f"{self._pending}/{change_id}", change)
        self._apply(change, change_id, layout)

    def _apply(self, change: dict, change_id: str, layout: Layout) -> None:
        if change["kind"] == "append":
            self._move_in(change["rows"])
        else:
            self._overwrite(
                self._read_staged(change["rows"]), change["emptied"], layout
            )
        self._files.make_folder(self._done)
        self._files.move(f"{self._pending}/{change_id}", f"{self._done}/{change_id}")

    def _move_in(self, staged_path: str) -> None:
        existing_dirs, moves = set(self.folders()), {}
        for partition in self._files.names(staged_path):
            source, target = f"{staged_path}/{partition}", f"{self.path}/{partition}"
            if target in existing_dirs:
                names = self._files.names(source)
                moves |= {f"{source}/{name}": f"{target}/{name}" for name in names}
            else:
                moves[source] = target
        # Run moves in parallel because object stores implement each one as a copy.
        with ThreadPoolExecutor(_MAX_CONCURRENT_MOVES) as pool:
            list(pool.map(self._files.move, moves, moves.values()))

    def _overwrite(
        self, rows: DataFrame, dirs_to_truncate: list[str], layout: Layout
    ) -> None:
        (
            layout(rows.select(self.schema.names), self.column)
            .write.option("partitionOverwriteMode", "dynamic")
            .parquet(self.path, mode="overwrite", partitionBy=self.column)
        )
        for name in dirs_to_truncate:
            rows.limit(0).drop(self.column).write.parquet(
                f"{self.path}/{name}", mode="overwrite"
            )

    def _left_empty(self, rows: DataFrame, partitions: Iterable) -> list[str]:
        """Return the directory names of the given partitions that exist but receive no rows."""
        requested_names = {self._folder_name(value) for value in partitions}
        dirs_to_truncate = requested_names.intersection(self._files.names(self.path))
        if dirs_to_truncate:
            dirs_to_truncate -= {
                self._folder_name(value) for value in self.partitions_of(rows)
            }
        return sorted(dirs_to_truncate)

    def _stage(self, rows: DataFrame, staged_path: str) -> DataFrame:
        rows.select(self.schema.names).write.parquet(staged_path)
        return self._read_staged(staged_path)

    def _read_staged(self, staged_path: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(staged_path)

    def _folder_name(self, value: object) -> str:
        return f"{self.column}={NULL_PARTITION if value is None else value}"
