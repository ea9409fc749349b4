"""End-to-end tests for the corpus pipeline, using synthetic low-quality documents."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.brute_force import split_words
from tests.llm.corpora import (
    make_corpus_df,
    apply_random_edits,
    edge_case_rows,
    generate_text,
)
from tests.support import collect_sorted_rows
from weekpulse.llm import corpus

PASSAGE = generate_text(70, 1)
CLEAN = [(i, generate_text(150, i)) for i in range(2, 60)]
JUNK = [
    (100 + i, generate_text(100, 100 + i).upper().replace(" ", "!! "))
    for i in range(40)
]
DUPLICATES = [(200, CLEAN[0][1]), (201, apply_random_edits(CLEAN[1][1], 1, 0))]
SHARED_PASSAGE_DOCS = [
    (300 + i, f"{generate_text(100, 300 + i)}\n{PASSAGE}\n{generate_text(50, 400 + i)}")
    for i in range(3)
]


def write_tables(spark, data_dir, rows: list[tuple], labels: list[tuple]) -> str:
    rows_with_source = [
        (doc_id, text, "abc"[(doc_id or 0) % 3]) for doc_id, text in rows
    ]
    make_corpus_df(spark, rows_with_source).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    labels_df = spark.createDataFrame(labels, "doc_id long, quality int")
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    labels = [(i, 1) for i, _ in CLEAN[:40]] + [(i, 0) for i, _ in JUNK[:20]]
    data_dir = write_tables(
        spark,
        tmp_path,
        CLEAN + JUNK + DUPLICATES + SHARED_PASSAGE_DOCS + edge_case_rows(),
        labels,
    )
    input_df = docs_df = corpus.documents(spark, data_dir)
    stage_inputs = []
    for stage_index, (_, stage) in enumerate(corpus_pipeline.STAGES):
        assert docs_df.dtypes == input_df.dtypes
        stage_inputs.append(collect_sorted_rows(docs_df, "doc_id", "text"))
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/stage-{stage_index}")
        docs_df = spark.read.parquet(f"{data_dir}/stage-{stage_index}")
    _, filtered, deduped, trimmed, mixed = stage_inputs

    assert set(CLEAN + DUPLICATES + SHARED_PASSAGE_DOCS) <= set(filtered) and set(
        JUNK
    ).isdisjoint(filtered)
    assert Counter(deduped) == Counter(set(filtered) - set(DUPLICATES))
    assert set(CLEAN) <= set(trimmed) and len(trimmed) == len(deduped)
    assert [doc_id for doc_id, text in trimmed if PASSAGE[:100] in (text or "")] == [
        300
    ]
    n_words_before, n_words_after = (
        sum(len(split_words(text)) for _, text in rows) for rows in (trimmed, mixed)
    )
    assert (
        n_words_after == pytest.approx(n_words_before, abs=2)
        and max(Counter(mixed).values()) == 3
    )
    assert collect_sorted_rows(docs_df.filter("start = 0"), "doc_id") == [
        row[:1] for row in mixed
    ]


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).count() == 0
    )
