"""Classifier tests. All insults, group names and low-quality text are synthetic."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import make_corpus_df, edge_case_rows, generate_text
from tests.support import get_query_plan, collect_sorted_rows, sql_rows
from weekpulse.llm import classifiers, queries
from weekpulse.llm.classifiers import (
    Examples,
    SampleLimits,
    SparseRows,
    training_sample,
)
from weekpulse.llm.quality import (
    FtrlSettings,
    fit_quality_model,
    fit_ftrl,
    ngram_features,
)
from weekpulse.llm.toxicity import (
    FactorizationMachineSettings,
    fit_factorization_machine,
    fit_toxicity_model,
    term_counts,
)


def make_labels_df(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, "doc_id long, label int").withColumn(
        "text", F.lit("extra")
    )


@pytest.mark.parametrize(
    ("query", "task", "min_recall"),
    [
        (queries.toxicity_scores, queries.TOXICITY, 0.9),
        (queries.quality_scores, queries.QUALITY, 1.0),
    ],
    ids=["toxicity", "quality"],
)
def test_held_out_documents_are_classified_correctly(
    spark, folders, query, task, min_recall
):
    true_labels = dict(
        sql_rows(folders["sf0.1"], f"SELECT doc_id, {task.label} FROM labels")
    )
    actual = collect_sorted_rows(query(spark, folders["sf0.1"]))
    correct_by_label = {0: [], 1: []}
    assert [row[:1] for row in actual] == sql_rows(
        folders["sf0.1"], "SELECT doc_id FROM documents"
    )
    for doc_id, held_out, score, predicted in actual:
        assert held_out == (
            zlib.crc32(str(doc_id).encode()) % task.n_folds == task.held_out_fold
        )
        assert 0 <= score <= 1 and predicted == (score >= task.threshold)
        if held_out and doc_id in true_labels:
            correct_by_label[true_labels[doc_id]].append(
                predicted == true_labels[doc_id]
            )
    assert (
        np.mean(correct_by_label[1]) >= min_recall
        and np.mean(correct_by_label[0]) >= 0.99
    )

    training_ids = {
        row[0]
        for row in collect_sorted_rows(task.training_labels(spark, folders["sf0.1"]))
    }
    assert training_ids == true_labels.keys() - {
        doc_id for doc_id, held_out, *_ in actual if held_out
    }


def test_factorization_machine_learns_interactions_that_linear_weights_cannot():
    rng = random.Random(0)
    toxic_pairs = {("blorp", "gnomes"), ("snarg", "pixies")}
    pairs = [
        (insult, group)
        for insult, _ in sorted(toxic_pairs)
        for _, group in sorted(toxic_pairs)
    ] * 200
    rng.shuffle(pairs)
    texts = [
        f"{insult} {generate_text(8, seed)} {group}"
        for seed, (insult, group) in enumerate(pairs)
    ]
    labels = np.array([pair in toxic_pairs for pair in pairs], float)
    examples = Examples(term_counts(pa.array(texts[:600])), labels[:600], np.ones(600))

    def evaluate_accuracy(settings: FactorizationMachineSettings) -> float:
        scores = fit_factorization_machine(examples, settings).probabilities(
            pa.array(texts[600:])
        )
        return np.mean((scores >= 0.5) == labels[600:])

    assert evaluate_accuracy(FactorizationMachineSettings()) > 0.95
    assert evaluate_accuracy(FactorizationMachineSettings(factor_rate=0)) < 0.65


def test_margin_is_sum_of_bias_linear_and_pairwise_terms():
    counts = term_counts(pa.array([generate_text(12, seed % 3) for seed in range(6)]))
    model = fit_factorization_machine(
        Examples(counts, np.arange(6) % 3 // 2, np.ones(6)),
        FactorizationMachineSettings(),
    )
    row = model.lexicon.inputs(counts).take(np.array([0]))
    vectors = model.factors[row.features] * row.values[:, None]
    interactions = np.triu(vectors @ vectors.T, 1).sum()
    expected = model.bias + model.weights[row.features] @ row.values + interactions
    assert model.margins(row)[0] == pytest.approx(expected, rel=1e-4)


def test_single_ftrl_update_matches_expected_weights_and_l1_sparsity():
    row = SparseRows(np.array([0, 2]), np.array([3, 4]), np.array([2.0, 0.1]))
    settings = FtrlSettings(alpha=0.5, beta=1, l1=0.1, l2=2, passes=1)
    model = fit_ftrl(Examples(row, np.ones(1), np.ones(1)), settings)
    assert model.weights.nonzero()[0].tolist() == [3]
    assert (model.weights[3], model.bias) == pytest.approx((0.9 / 6, 0.4 / 5))


@pytest.mark.parametrize("fit", [fit_quality_model, fit_toxicity_model])
def test_edge_case_rows_and_labels_produce_valid_scores(spark, fit):
    separable_rows = [
        (i, generate_text(30, i) + " zork!! zork!! zork!!" * 9 * (i % 2))
        for i in range(60)
    ]
    docs = make_corpus_df(spark, separable_rows + edge_case_rows())
    edge_case_labels = [
        (900, 0),
        (903, 0),
        (904, 0),
        (904, None),
        (905, 7),
        (None, 1),
        (999, 1),
    ]
    model = fit(
        docs, make_labels_df(spark, [(i, i % 2) for i in range(50)] + edge_case_labels)
    )

    scores = collect_sorted_rows(
        classifiers.score_documents(docs, model).select("row.doc_id", "score")
    )
    scores_by_id = dict(scores)
    assert len(scores) == docs.count() and all(0 <= score <= 1 for _, score in scores)
    assert scores_by_id[900] == scores_by_id[901] == scores_by_id[902]
    filtered_docs = classifiers.filter_by_score(docs, model, 0.7)
    assert (
        filtered_docs.dtypes == docs.dtypes
        and get_query_plan(filtered_docs).count("ArrowEvalPython (") == 1
    )
    assert collect_sorted_rows(filtered_docs, "doc_id", "score") == [
        (i, "extra") for i in range(1, 60, 2)
    ]


@pytest.mark.parametrize("fit", [fit_quality_model, fit_toxicity_model])
def test_empty_input_produces_no_rows_and_neutral_scores(spark, fit):
    docs = make_corpus_df(spark, [])
    model = fit(docs, make_labels_df(spark, []))
    assert classifiers.score_documents(docs, model).count() == 0
    assert model.probabilities(pa.array(["any text", ""])).tolist() == [0.5, 0.5]


@pytest.mark.parametrize("bound", [SampleLimits(n_rows=20), SampleLimits(n_bytes=2000)])
def test_training_sample_respects_limits_and_keeps_minority_class(spark, bound):
    docs = make_corpus_df(spark, [(i, f"{i:0100}") for i in range(100)] * 2)
    labels = make_labels_df(spark, [(i, int(i < 3)) for i in range(100)] + [(3, 1)])
    sample = training_sample(docs, labels, ngram_features, bound)
    assert sorted(sample.labels) == [0] * 10 + [1] * 4
