"""Detect repositories whose activity is split across multiple spellings of their name."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekpulse.functions.aggregates import top_by_count
from weekpulse.operators.events import filter_not_null


def repo_name_variants(silver_df: DataFrame) -> DataFrame:
    """Find repository names that differ only in case, surrounding spaces or Unicode form.

    Each row includes ``usual_name``, the spelling with the most events, and the variant's ``share``
    of the repository's events. Matching is accent-sensitive. All other analyses compare names
    exactly; join to this table first to aggregate by repository instead.
    """
    name_counts_df = (
        filter_not_null(silver_df, "repo_name")
        .groupBy("repo_name")
        .agg(F.count("*").alias("n_events"))
        .withColumn("loose_name", F.collate(F.trim("repo_name"), "UNICODE_CI"))
    )
    variant_groups_df = (
        name_counts_df.groupBy("loose_name")
        .agg(
            top_by_count("repo_name", "n_events").alias("usual_name"),
            F.count("*").alias("n_spellings"),
            F.sum("n_events").alias("total"),
        )
        .filter(F.col("n_spellings") > 1)
    )
    return name_counts_df.join(variant_groups_df, "loose_name").select(
        "repo_name",
        "usual_name",
        "n_events",
        (F.col("n_events") / F.col("total")).alias("share"),
    )
