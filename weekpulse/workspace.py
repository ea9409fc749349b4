"""Helpers for sharing intermediate results and Python task code with executors.

Results that must survive executor loss are written to the shared directory configured in
``spark.checkpoint.dir``.
"""

import sys
import tempfile
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from itertools import cycle
from uuid import uuid4

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

SHARED_DIR_CONF_KEY = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONF_KEY, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_DIR_CONF_KEY} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="weekpulse-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, truncating the lineage."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def save_table(rows: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Write ``rows`` as a new Parquet table and read it back.

    ``path`` defaults to a unique path in the shared directory. Fails if the path already exists.
    """
    spark = rows.sparkSession
    path = path or make_unique_path(spark, name)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def revolving_table(spark: SparkSession, name: str) -> Callable[[DataFrame], DataFrame]:
    """Return a :func:`save_table` variant for loops that alternately overwrites two paths."""
    paths = cycle([make_unique_path(spark, name), make_unique_path(spark, name)])

    def save(rows: DataFrame) -> DataFrame:
        path = next(paths)
        rows.write.parquet(path, mode="overwrite")
        return spark.read.schema(rows.schema).parquet(path)

    return save


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the block and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            spark.conf.set(key, value)


def register_pickle_by_value(module_name: str) -> None:
    """Register a module for pickling by value, so its functions are serialized with each task.

    This avoids having to install the package on executors.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
