"""Corpus table readers and the row conventions shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekpulse.sources.tables import table_path

WHITE_SPACE = r"\x20\x09-\x0D"
IDENTITY_COLUMNS = ["id", "variant"]

_MAX_ID = 2**63 - 1


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read document texts with their ``doc_id``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the 0/1 ``quality`` and ``toxic`` labels, which cover a subset of the documents."""
    return spark.read.parquet(table_path(data_dir, "labels"))


def embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table, with columns ``vec_id`` and ``embedding``."""
    return spark.read.parquet(table_path(data_dir, "embeddings"))


def text_or_empty(text: Column | str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def identity(*extra_cols: str) -> list[Column]:
    """Return two non-null key columns that identify and order documents.

    Documents sort by ``doc_id`` (nulls last), then by a hash of the text and ``extra_cols``. Rows
    that share an id are the same document only if those values also match.
    """
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_ID)).alias("id"),
        F.xxhash64(F.coalesce("text", F.lit("")), *extra_cols).alias("variant"),
    ]


def nest_rows(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the :func:`identity` columns and nest the input in ``row`` to avoid name clashes."""
    return docs.select(*identity(*extra_cols), F.struct("*").alias("row"))


def unnest_with_text(nested_docs: DataFrame, text: Column) -> DataFrame:
    """Reverse :func:`nest_rows`, replacing the text and updating ``n_chars`` if present."""
    docs = nested_docs.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )
    if "n_chars" not in docs.columns:
        return docs
    n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
    return docs.withColumn("n_chars", F.coalesce(n_chars, "n_chars"))
