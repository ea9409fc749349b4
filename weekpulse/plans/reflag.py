"""Reprocess historical events for accounts later identified as bots."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekpulse.days import batch_days
from weekpulse.functions import utc
from weekpulse.operators.events import (
    COUNT_KEY,
    automated_actors,
    flag_automated,
    without_bots,
)
from weekpulse.plans.aggregate import recount_days
from weekpulse.schemas import HOURLY_COUNTS_SCHEMA
from weekpulse.sources.lake import counts_table, silver_table
from weekpulse.workspace import checkpoint

log = logging.getLogger(__name__)


def reflag_bots(
    reviews: DataFrame, silver: str, gold: str, days_per_step: int = 92
) -> DataFrame:
    """Backfill the bot flag in silver and gold for accounts that any review marks as automated.

    Only partitions where a flag changes are rewritten, in batches of ``days_per_step``. Gold is
    updated first: until silver is also updated, a rerun finds the same events to flag and can
    complete an interrupted run.

    Returns gold with ``n_reflagged``, the number of events this run reclassified into each count.
    """
    spark = reviews.sparkSession
    table = silver_table(spark, silver)
    table.recover()
    reflagged_counts = checkpoint(
        without_bots(table.read())
        .join(automated_actors(reviews), "actor_id", "left_semi")
        .withColumn("hour_ts", utc.hour_start("created_at"))
        .groupBy(*COUNT_KEY, F.col("date").alias("stored_under"))
        .agg(F.count("*").alias("n_reflagged"), utc.utc_date("hour_ts").alias("date"))
    )
    if affected := reflagged_counts.select("stored_under", "date").distinct().collect():
        days = sorted({row.date for row in affected if row.date})
        recount_days(flag_automated(table.read([*days, None]), reviews), days, gold)
        for batch in batch_days(
            list({row.stored_under for row in affected}), days_per_step
        ):
            table.rewrite(flag_automated(table.read(batch), reviews))
        log.info("reflag: days to load again: %s", ", ".join(map(str, days)))

    return (
        counts_table(spark, gold)
        .read()
        .unionByName(
            reflagged_counts.withColumn("is_bot", F.lit(True)), allowMissingColumns=True
        )
        .fillna(0)
        .groupBy(*COUNT_KEY, "date")
        .agg(
            F.sum("event_count").alias("event_count"),
            F.sum("n_reflagged").alias("n_reflagged"),
        )
        .filter(F.col("hour_ts").isNotNull())
        .select(*HOURLY_COUNTS_SCHEMA.names, "n_reflagged")
    )
