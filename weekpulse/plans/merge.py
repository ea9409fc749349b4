"""Merge: insert newly landed events into silver, deduplicating by event id."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekpulse.operators.dedup import first_per_key
from weekpulse.operators.events import filter_not_null
from weekpulse.operators.raw import flatten_events
from weekpulse.operators.sieve import apply_bloom_filter
from weekpulse.sources.lake import silver_table
from weekpulse.workspace import cached, save_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MergeReport:
    inserted: DataFrame
    n_inserted: int
    n_skipped: int


def merge_new_events(lines: DataFrame, silver: str) -> MergeReport:
    """Insert the first occurrence of each event id that is not yet in any silver partition.

    Duplicates and events with a null id are skipped, and existing rows are never updated. The
    insert is atomic, so a rerun after an interruption sees either all of the new ids or none.
    """
    table = silver_table(lines.sparkSession, silver)
    table.recover()
    events = flatten_events(lines, "line_id")
    with cached(first_per_key(events, "id", order_by="line_id")) as incoming:
        n_events = incoming.agg(F.sum("n_copies")).first()[0] or 0
        # Apply a Bloom filter during the silver scan to keep only ids likely to be in this batch.
        existing_ids = apply_bloom_filter(
            filter_not_null(table.read(), "id").select("id"), incoming, "id"
        ).distinct()
        new_events = save_table(
            filter_not_null(incoming, "id").join(existing_ids, "id", "left_anti"),
            "new-events",
        )
    table.append(new_events)

    counts_by_day = dict(new_events.groupBy("date").count().collect())
    n_inserted = sum(counts_by_day.values())
    log.info("merge: %d events inserted, %d skipped", n_inserted, n_events - n_inserted)
    inserted = table.read(counts_by_day).join(new_events, "id", "left_semi")
    return MergeReport(inserted, n_inserted, n_events - n_inserted)
