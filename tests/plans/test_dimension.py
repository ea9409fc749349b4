import pytest

from tests.support import collect_sorted_rows
from weekpulse.plans.dimension import merge_offers
from weekpulse.schemas import EVENT_TYPE_OFFERS_SCHEMA, EVENT_TYPES_SCHEMA
from weekpulse.sources.literals import literal_table

UPDATED_ROW = ("PushEvent", "mechanical", None)
UPSERT_ROWS = [
    (1, "NewEvent", None, "No category"),
    (2, None, "mechanical", "No type"),
    (4, "NewEvent", "human-social", "Later"),
    (3, "NewEvent", "mechanical", None),
    (5, "PushEvent", "human-social", "Stored already"),
    (6, "PushEvent ", "mechanical", "Padded"),
]


def test_merge_inserts_earliest_valid_offer_per_new_event_type(spark, tmp_path):
    path = str(tmp_path / "dimension")
    offers_df = literal_table(spark, UPSERT_ROWS, EVENT_TYPE_OFFERS_SCHEMA)
    literal_table(spark, [UPDATED_ROW], EVENT_TYPES_SCHEMA).write.parquet(path)
    for _ in range(2):
        report = merge_offers(offers_df, path)
        assert collect_sorted_rows(report.rejected, "offer_id") == [(1,), (2,)]
        assert collect_sorted_rows(report.dimension) == [
            ("NewEvent", "mechanical", None, 3),
            (*UPDATED_ROW, None),
            ("PushEvent ", "mechanical", "Padded", 6),
        ]
