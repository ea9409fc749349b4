"""Build the manifest of expected hourly files for a set of days."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekpulse.days import Days, as_days
from weekpulse.functions.file_keys import file_key
from weekpulse.schemas import DATE, build_schema
from weekpulse.sources.literals import literal_table

KEY_PLACEHOLDER = "{file_key}"


def hourly_manifest(spark: SparkSession, days: Days, url_template: str) -> DataFrame:
    """Return one row per day and hour, with the file key and URL.

    ``url_template`` must contain the ``{file_key}`` placeholder.
    """
    if KEY_PLACEHOLDER not in url_template:
        raise ValueError(f"the source address must contain {KEY_PLACEHOLDER}")
    return (
        literal_table(spark, [(day,) for day in as_days(days)], build_schema(date=DATE))
        .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
        .withColumn("file_key", file_key(F.col("date"), F.col("hour")))
        .withColumn(
            "url", F.replace(F.lit(url_template), F.lit(KEY_PLACEHOLDER), "file_key")
        )
    )


def mark_pending(manifest: DataFrame, objects: DataFrame) -> DataFrame:
    """Add ``pending`` and ``n_bytes``. A file counts as landed if any object has its exact key."""
    return manifest.join(
        objects.withColumn("landed", F.lit(True)), "file_key", "left"
    ).select(*manifest.columns, F.col("landed").isNull().alias("pending"), "n_bytes")
