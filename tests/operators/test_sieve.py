from tests.support import get_query_plan, collect_sorted_rows
from weekpulse.operators.sieve import apply_bloom_filter


def test_bloom_filter_uses_broadcast_and_keeps_all_matches_with_few_false_positives(
    spark,
):
    history_df = spark.range(200_000).selectExpr("CAST(id AS STRING) AS id")
    keys_df = spark.range(0, 200_000, 100).selectExpr("CAST(id AS STRING) AS id")
    filtered_df = apply_bloom_filter(history_df, keys_df, "id")
    assert "BroadcastHashJoin LeftSemi" in get_query_plan(filtered_df)
    assert (
        set(collect_sorted_rows(filtered_df)) >= set(collect_sorted_rows(keys_df))
        and filtered_df.count() < 2010
    )
