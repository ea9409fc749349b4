"""Queries that run each operator on the tables in a data directory and summarise the result."""

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekpulse.llm import (
    classifiers,
    corpus,
    licenses,
    mixing,
    near_duplicates,
    packing,
    quality,
    repeats,
    sharding,
    tokens,
    toxicity,
    vector_search,
)


@dataclass(frozen=True)
class Task:
    """A binary classification task: label column, held-out fold and decision threshold."""

    label: str
    n_folds: int
    held_out_fold: int
    threshold: float

    def is_held_out(self, id_col: str = "doc_id") -> Column:
        checksum = F.crc32(F.col(id_col).cast("string").cast("binary"))
        return (checksum % self.n_folds).eqNullSafe(self.held_out_fold)

    def training_labels(self, spark: SparkSession, data_dir: str) -> DataFrame:
        train_labels = corpus.labels(spark, data_dir).filter(~self.is_held_out())
        return train_labels.select("doc_id", F.col(self.label).alias("label"))

    def verdicts(self, docs: DataFrame, model: classifiers.Classifier) -> DataFrame:
        return classifiers.score_documents(docs.select("doc_id", "text"), model).select(
            "row.doc_id",
            self.is_held_out("row.doc_id").alias("held_out"),
            "score",
            (F.col("score") >= self.threshold).cast("int").alias("predicted"),
        )


TOXICITY = Task("toxic", n_folds=3, held_out_fold=1, threshold=0.7)
QUALITY = Task("quality", n_folds=5, held_out_fold=0, threshold=0.3)
SOURCE_WEIGHTS = (5, 2, 1)
SEQUENCE_TOKENS, END_OF_DOCUMENT_ID = 2048, 1


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic."""
    docs = corpus.documents(spark, data_dir)
    model = toxicity.fit_toxicity_model(docs, TOXICITY.training_labels(spark, data_dir))
    return TOXICITY.verdicts(docs, model)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality."""
    docs = corpus.documents(spark, data_dir)
    model = quality.fit_quality_model(docs, QUALITY.training_labels(spark, data_dir))
    return QUALITY.verdicts(docs, model)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is a multiple of 50."""
    vectors = corpus.embeddings(spark, data_dir)
    queries = vectors.filter(F.col("vec_id") % 50 == 0)
    return vector_search.nearest_neighbours(
        vector_search.build_index(vectors), queries, k=5
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at an 85% similarity threshold on five-word shingles."""
    return near_duplicates.near_duplicate_groups(
        corpus.documents(spark, data_dir), threshold=0.85
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics for exact substring deduplication with a 100-byte window."""
    n_bytes = F.coalesce(F.octet_length("row.text"), F.lit(0)).cast("long")
    return repeats.find_repeats(corpus.documents(spark, data_dir), window=100).select(
        "row.doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack tokenized documents into 2048-token sequences and return each piece's position."""
    return packing_manifest(corpus.documents(spark, data_dir))


def packing_manifest(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return packed pieces with token id checksums. The directory defaults to ``TOKENIZER_DIR``."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
    pieces = tokens.tokenize_into_pieces(
        docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    ).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return packing.pack_pieces(pieces, SEQUENCE_TOKENS)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document word usage in a source mixture the same size as the corpus."""
    docs = corpus.documents(spark, data_dir)
    return mixing.mix_sources(docs, mixing.cyclic_weights(docs, SOURCE_WEIGHTS)).usage()


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's exact core notice matches, all matched labels and best match score."""
    core_phrases = [notice.phrase for notice in licenses.CORE_NOTICES]
    core_matches = F.filter(
        "matches", lambda match: (match.edits == 0) & match.phrase.isin(core_phrases)
    )
    similarities = F.transform(
        "matches", lambda match: 1 - match.edits / F.length(match.phrase)
    )

    def format_labels(labels_col: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels_col)), ",")

    return (
        licenses.scan_notices(corpus.documents(spark, data_dir))
        .withColumn("base", core_matches)
        .select(
            "doc_id",
            "n_words",
            F.size("base").cast("long").alias("n_base"),
            F.array_min("base.word").alias("first_word"),
            F.array_max("base.word").alias("last_word"),
            format_labels("base.label").alias("base_labels"),
            format_labels("matches.label").alias("labels"),
            F.coalesce(F.array_max(similarities), F.lit(0.0)).alias("score"),
        )
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 16 shards balanced by byte size."""
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32")
    sharded = sharding.assign_shards(
        corpus.documents(spark, data_dir), 16, ["doc_id", checksum]
    )
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
