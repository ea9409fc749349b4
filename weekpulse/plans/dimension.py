"""Merge proposed event types (offers) into the lake's event type dimension."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from weekpulse.operators.constraints import require_not_null, require_unique
from weekpulse.operators.event_types import (
    REQUIRED_COLUMNS,
    missing_from,
    rejected_offers,
    standing_offers,
)
from weekpulse.schemas import LONG, STRING, build_schema
from weekpulse.sources.files import Files
from weekpulse.sources.literals import literal_table
from weekpulse.workspace import checkpoint

log = logging.getLogger(__name__)

DIMENSION_SCHEMA = build_schema(
    event_type=STRING, category=STRING, label=STRING, offer_id=LONG
)


@dataclass(frozen=True)
class OfferReport:
    dimension: DataFrame
    rejected: DataFrame


def merge_offers(offers: DataFrame, dimension_path: str) -> OfferReport:
    """Insert the earliest valid offer for each new event type into the Parquet dimension table.

    Existing rows are never updated. ``offer_id`` identifies a row's source offer, if any.
    """
    rejected = rejected_offers(offers)
    log.info(
        "dimension: %d offers rejected for lack of a type or category", rejected.count()
    )
    return OfferReport(
        add_event_types(standing_offers(offers), dimension_path), rejected
    )


def add_event_types(event_types: DataFrame, dimension_path: str) -> DataFrame:
    """Append new event types and return the dimension, enforcing unique and not-null constraints."""
    spark = event_types.sparkSession
    reader = spark.read.schema(DIMENSION_SCHEMA)
    table_exists = Files(spark, dimension_path).exists(dimension_path)
    existing = (
        reader.parquet(dimension_path)
        if table_exists
        else literal_table(spark, [], DIMENSION_SCHEMA)
    )
    new_types = checkpoint(missing_from(existing, event_types))
    require_unique(
        existing.unionByName(new_types, allowMissingColumns=True), "event_type"
    )
    if not (table_exists and new_types.isEmpty()):
        require_not_null(new_types, REQUIRED_COLUMNS).write.parquet(
            dimension_path, mode="append"
        )
    return reader.parquet(dimension_path)
