import zlib
from collections import defaultdict

import pytest

from tests.llm.corpora import (
    make_corpus_df,
    read_document_texts,
    edge_case_rows,
    generate_text,
)
from tests.support import get_query_plan, collect_sorted_rows
from weekpulse.llm import queries
from weekpulse.llm.sharding import assign_shards, write_shards


def assert_balanced_and_contiguous(
    assignments, n_shards: int, rel_tolerance: float
) -> None:
    sizes_by_shard = defaultdict(list)
    for shard, slot, size in collect_sorted_rows(assignments, "shard", "slot", "size"):
        assert 0 <= shard < n_shards and slot == len(sizes_by_shard[shard])
        sizes_by_shard[shard].append(size)
    target_size = sum(map(sum, sizes_by_shard.values())) / n_shards
    abs_tolerance = max(rel_tolerance * target_size, *map(max, sizes_by_shard.values()))
    totals = [sum(sizes_by_shard[shard]) for shard in range(n_shards)]
    assert totals == pytest.approx([target_size] * n_shards, abs=abs_tolerance)


def test_colocates_small_groups_and_splits_hot_key(spark):
    rows = [(i, generate_text(10 + i % 50, i % 1000)) for i in range(3000)]
    duplicates = [(3000 + i, generate_text(40, 5000)) for i in range(1500)]
    assignments = assign_shards(
        make_corpus_df(spark, rows + duplicates), 8, ["text"], ranges_per_shard=32
    )
    assignments = assignments.toArrow()
    assert_balanced_and_contiguous(assignments, 8, 2 / 32)
    texts = [text for text, _ in set(collect_sorted_rows(assignments, "text", "shard"))]
    assert {text for text in texts if texts.count(text) > 1} == {duplicates[0][1]}


def test_write_shards_preserves_columns_and_edge_case_rows(spark, tmp_path):
    docs_df = make_corpus_df(
        spark, [(i, generate_text(2000, i)) for i in range(100)] + edge_case_rows()
    )
    write_shards(docs_df, 3, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_balanced_and_contiguous(written_df, 3, 0)
    assert collect_sorted_rows(
        written_df, "doc_id", "text", "key"
    ) == collect_sorted_rows(docs_df, "doc_id", "text", "key")
    assert collect_sorted_rows(written_df.filter("doc_id IN (900, 901)"), "size") == [
        (1,),
        (1,),
    ]


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(1, "same")] * 5, [(1, ""), (2, "")]]
)
def test_assigns_all_rows_with_fewer_documents_than_shards(spark, rows):
    assignments = collect_sorted_rows(
        assign_shards(make_corpus_df(spark, rows), 16), "shard", "slot"
    )
    assert len(set(assignments)) == len(rows)


def test_query_balances_bytes_without_python_udfs(spark, folders):
    assignments = queries.balanced_shards(spark, folders["sf0.1"])
    assert "Python" not in get_query_plan(assignments)
    assignments = assignments.toArrow()
    assert_balanced_and_contiguous(assignments, 16, 2 / 128)
    texts = [
        (doc_id, text.encode())
        for doc_id, text in read_document_texts(folders["sf0.1"])
    ]
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes", None)
        for doc_id, text in texts
    ]
    assert (
        collect_sorted_rows(
            assignments, "doc_id", "size", "text_crc32", "law", "grown_shard"
        )
        == expected
    )
