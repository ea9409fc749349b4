"""Materialize intermediate tables in the shared directory while keeping disk usage low."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from weekpulse.sources.files import Files
from weekpulse.workspace import save_table, get_shared_dir, with_settings

Save = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def materialize(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Write ``df`` as a table and have Spark clean up its upstream shuffle files immediately."""
    with with_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return save_table(df, name, path)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Save]:
    """Yield a :func:`materialize` wrapper whose tables are deleted when the block succeeds."""
    shared_dir = get_shared_dir(spark)
    table_ids = count()
    with Files(spark, shared_dir).own_folder(shared_dir) as scratch_dir:
        yield lambda df: materialize(df, "scratch", f"{scratch_dir}/{next(table_ids)}")
