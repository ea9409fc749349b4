"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. Results are checkpointed to Parquet between
stages, so losing an executor requires recomputing at most part of one stage.
"""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from weekpulse.llm import classifiers, corpus, mixing, near_duplicates, quality, repeats
from weekpulse.llm.queries import QUALITY, SOURCE_WEIGHTS, packing_manifest
from weekpulse.llm.scratch import materialize, scratch_tables

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def in_small_batches(stage: Stage) -> Stage:
    """Wrap a stage to limit Arrow batches sent to Python workers to 2 MB instead of 64 MB.

    Executors retain the buffers of every stage they have run. The setting is not restored
    afterwards, because a stage is evaluated lazily when its caller writes the result.
    """

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "2m")
        return stage(spark, docs, sf_dir)

    return run_stage


@in_small_batches
def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the labels in ``sf_dir``."""
    model = quality.fit_quality_model(docs, QUALITY.training_labels(spark, sf_dir))
    return classifiers.filter_by_score(docs, model, QUALITY.threshold)


@in_small_batches
def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (80% five-word shingle similarity)."""
    return near_duplicates.drop_near_duplicates(docs, threshold=0.8)


@in_small_batches
def remove_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 100 bytes, keeping the first occurrence."""
    return repeats.remove_repeats(docs, window=100)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share. Repeated documents keep their id."""
    return mixing.mix_sources(
        docs, mixing.cyclic_weights(docs, SOURCE_WEIGHTS)
    ).documents()


@in_small_batches
def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks into 2048-token sequences."""
    return packing_manifest(docs)


STAGES = [
    ("quality classifier", keep_quality),
    ("MinHash near-dedup", drop_near_duplicates),
    ("suffix-array dedup", remove_repeats),
    ("mixing sources", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packing manifest."""
    docs = corpus.documents(spark, sf_dir)
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    with scratch_tables(spark) as checkpoint:
        for stage in upstream_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir), "packed")
