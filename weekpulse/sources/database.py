"""JDBC access to a SQL database.

Rows are always transferred between the database and the executors. The Spark driver's own
connections only execute statements, such as those that swap in staged rows.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import closing, contextmanager
from functools import partial
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from weekpulse.workspace import checkpoint


def column_list(names: Iterable[str]) -> str:
    """Format column names as a quoted, comma-separated SQL list."""
    return ", ".join(f'"{name}"' for name in names)


class Database:
    """JDBC client for PostgreSQL, or for embedded Derby in single-process sessions.

    ``properties`` are JDBC connection properties, such as ``user`` and ``password``.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        max_connections: int = 4,
    ):
        self.spark = spark
        self.url = url
        self.is_derby = url.startswith("jdbc:derby:")
        self.text_type = "VARCHAR(1024)" if self.is_derby else "TEXT"
        self.instant_type = "TIMESTAMP" if self.is_derby else "TIMESTAMP WITH TIME ZONE"
        self._properties = dict(properties or {})
        self._max_connections = max_connections

    def read_table(self, table: str, split_by: str | None = None) -> DataFrame:
        """Read a table, range-partitioned on the date or numeric column ``split_by`` if given."""
        reader = self._reader().option("dbtable", table)
        if split_by:
            bound_queries = (
                f'SELECT {agg}("{split_by}") AS bound FROM {table}'
                for agg in ("MIN", "MAX")
            )
            bounds = [
                row[0]
                for row in self.read_query(" UNION ALL ".join(bound_queries)).collect()
            ]
            if None not in bounds:
                reader = reader.options(
                    partitionColumn=split_by,
                    lowerBound=str(min(bounds)),
                    upperBound=str(max(bounds)),
                    numPartitions=self._max_connections,
                )
        return reader.load()

    def read_query(self, statement: str) -> DataFrame:
        """Push a ``SELECT`` down to the database and return its result."""
        return self._reader().option("query", statement).load()

    def append(self, df: DataFrame, table: str) -> None:
        """Insert rows, creating the table if needed. Task retries can insert duplicates."""
        df.write.option("numPartitions", self._max_connections).jdbc(
            self.url, table, mode="append", properties=self._properties
        )

    def has_table(self, table: str) -> bool:
        """Return whether a table with this unquoted name exists in the connection's schema."""
        stored_name = table.upper() if self.is_derby else table.lower()
        with closing(self._connect()) as connection:
            result_set = connection.getMetaData().getTables(
                None, connection.getSchema(), stored_name, None
            )
            with closing(result_set):
                return result_set.next()

    @contextmanager
    def transaction(self) -> Iterator[Callable[..., int]]:
        """Yield a function that executes a statement and returns the affected row count.

        Additional arguments are bound as strings to the statement's ``?`` placeholders. The
        transaction commits when the block exits and rolls back on error.
        """
        with self.connected() as transaction, transaction() as execute:
            yield execute

    @contextmanager
    def connected(self) -> Iterator[Callable]:
        """Yield a function like :meth:`transaction` whose calls all share one connection."""
        with closing(self._connect()) as connection:
            connection.setAutoCommit(False)
            yield partial(_transaction, connection)

    @contextmanager
    def staged(self, df: DataFrame, indexed_by: str | None = None) -> Iterator[str]:
        """Write rows to a staging table and yield a subquery over it for a ``FROM`` clause.

        A task may commit its rows and still be retried after executor loss. Row IDs are therefore
        assigned and checkpointed first, so ``DISTINCT`` removes duplicates caused by retries but
        preserves duplicates in the input and distinct strings that the database compares as equal.
        """
        table = f"staging_{uuid4().hex}"
        numbered_df = checkpoint(
            df.withColumn("row_no", F.monotonically_increasing_id())
        )
        columns = ", ".join(
            (
                f'CAST("{field.name}" AS {self.text_type}) AS "{field.name}"'
                if isinstance(field.dataType, StringType)
                else f'"{field.name}"'
            )
            for field in numbered_df.schema
        )
        try:
            self.append(numbered_df, table)
            if indexed_by:
                with self.transaction() as execute:
                    execute(f'CREATE INDEX {table}_index ON {table} ("{indexed_by}")')
            yield f"(SELECT DISTINCT {columns} FROM {table}) AS staged"
        finally:
            if self.has_table(table):
                with self.transaction() as execute:
                    execute(f"DROP TABLE {table}")

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format("jdbc").options(
            **{"url": self.url, "fetchsize": 10_000, **self._properties}
        )

    def _connect(self) -> JavaObject:
        java = self.spark.sparkContext._jvm.java
        properties = java.util.Properties()
        for key, value in self._properties.items():
            properties.setProperty(key, value)
        return java.sql.DriverManager.getConnection(self.url, properties)


@contextmanager
def _transaction(connection: JavaObject) -> Iterator[Callable[..., int]]:
    try:
        yield partial(_execute, connection)
        connection.commit()
    except BaseException:
        connection.rollback()
        raise


def _execute(connection: JavaObject, statement: str, *parameters: object) -> int:
    with closing(connection.prepareStatement(statement)) as prepared:
        for position, value in enumerate(parameters, 1):
            prepared.setString(position, str(value))
        return prepared.executeUpdate()
