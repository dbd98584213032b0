"""Tests for the toxicity and quality classifiers on held-out data. Insults are made-up words."""

import random
import zlib
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.brute_force import area_under_roc
from tests.builders import arrow, create_df, append_input_rows
from tests.compare import assert_results_equal, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)
from tickerloom.llm.learning import SparseRows, sample_labelled_examples
from tickerloom.llm.quality_classifier import (
    FactorisationMachine,
    score_quality,
    train_quality_model,
)
from tickerloom.llm.queries import (
    document_quality_scores,
    document_toxicity,
    read_corpus_table,
)
from tickerloom.llm.toxicity import fit_ordinal, score_toxicity, train_toxicity

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
INSULTS = ["grobnak", "Snivvet!", "“flurgo”", "WAZZOCH,you", "plonkish"]
INSULT_COUNTS_BY_GRADE = [0, 1, 3, 5]


def graded_text(number):
    words = (
        random_text(number, 60).split()
        + INSULTS[-INSULT_COUNTS_BY_GRADE[number % 4] or 5 :]
    )
    random.Random(number).shuffle(words)
    return " ".join(words)


def to_sparse_rows(matrix):
    n_rows, n_cols = matrix.shape
    return SparseRows(
        np.arange(n_rows + 1) * n_cols, np.tile(range(n_cols), n_rows), matrix.ravel()
    )


@pytest.fixture(scope="module")
def graded(spark):
    return documents(spark, [(doc_id, graded_text(doc_id)) for doc_id in range(600)])


def test_fit_ordinal_recovers_true_parameters():
    rng = np.random.default_rng(0)
    weights = [1.5, -1.0, 0.0]
    thresholds = [-1.0, 0.5, 2.5]
    features = rng.normal(size=(20_000, 3))
    grades = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    fitted = fit_ordinal(to_sparse_rows(features), grades, 3, penalty=0)
    assert np.concatenate(fitted) == pytest.approx(weights + thresholds, abs=0.12)


def test_toxicity_model_predicts_held_out_grades(spark, graded):
    model = train_toxicity(
        graded, create_df(spark, LABELS_SCHEMA, [(n, 1, n % 4) for n in range(400)])
    )
    scored = score_toxicity(graded.where("doc_id >= 400"), model).collect()
    assert (np.diff(model.thresholds) > 0).all()
    for row in scored:
        assert round(row.severity) == row.doc_id % 4 and row.toxic == (
            row.doc_id % 4 > 0
        )
        assert np.dot(row.grade_probabilities, range(4)) == pytest.approx(row.severity)
        assert sum(row.grade_probabilities[1:]) == pytest.approx(row.p_toxic)


def test_toxicity_model_grades_binary_labels_by_markers_and_scores_edge_cases(
    spark, graded
):
    binary_labels = [(n, 1, min(n % 4, 1)) for n in range(400)] + [
        (1, 1, 0),
        (None, 1, 1),
        (400, 1, None),
    ]
    docs = with_conflicting_columns(graded.union(graded))
    model = train_toxicity(
        docs,
        with_conflicting_columns(create_df(spark, LABELS_SCHEMA, binary_labels)),
        marker_steps=(3, 6),
    )
    texts = [
        *map(graded_text, range(500, 504)),
        f"{random_text(0, 300_000)} plonkish",
        *EDGE_CASE_TEXTS,
    ]
    scored = score_toxicity(
        with_conflicting_columns(documents(spark, enumerate(texts))), model
    )
    grades = [
        round(row.severity)
        for row in scored.orderBy("doc_id").select("severity").collect()
    ]
    assert grades == [0, 1, 2, 3, 1, *[0] * len(EDGE_CASE_TEXTS)]


def test_toxicity_job_detects_held_out_toxic_documents(spark, data_root, tmp_path):
    append_input_rows(
        tmp_path, "documents", pq.read_table(data_root / "sf0.1/documents.parquet")
    )
    labels = read_corpus_table(spark, str(data_root / "sf0.1"), "labels")
    data_dir = append_input_rows(
        tmp_path, "labels", labels.where("doc_id % 4 != 0").toArrow()
    )
    ground_truth = labels.where("doc_id % 4 = 0").selectExpr(
        "doc_id", "toxic = 1 AS truth"
    )
    eval_pdf = (
        document_toxicity(spark, data_dir).join(ground_truth, "doc_id").toPandas()
    )
    assert (
        eval_pdf[eval_pdf.truth].toxic.mean() >= 0.85
        and eval_pdf[~eval_pdf.truth].toxic.mean() <= 0.01
    )


def test_factorisation_machine_matches_explicit_pairwise_sum():
    rng = np.random.default_rng(1)
    features, weights, factors = (
        rng.normal(size=shape) for shape in ((5, 7), 7, (3, 7))
    )
    interactions = sum(
        factors[:, i] @ factors[:, j] * features[:, i] * features[:, j]
        for i, j in combinations(range(7), 2)
    )
    log_odds = FactorisationMachine(np.array([0.3]), weights, factors).log_odds(
        to_sparse_rows(features)
    )
    assert log_odds == pytest.approx(0.3 + features @ weights + interactions)


def test_quality_model_learns_nonlinear_word_metadata_interactions(spark):
    topics = ["code", "verse"]
    records = [
        (n, f"{topics[n % 2]} {random_text(n, 3)}", f"site{n // 2 % 2}")
        for n in range(900)
    ]
    docs = documents(spark, records).withColumn(
        "quality", F.expr("int(doc_id % 4 IN (0, 3))")
    )
    model = train_quality_model(docs, docs.where("doc_id < 700"), metadata=["source"])
    held_out_scores = score_quality(docs.where("doc_id >= 700"), model)
    assert held_out_scores.where("round(score) != quality").isEmpty()


def test_quality_job_is_accurate_without_label_or_metadata_leakage(
    spark, small_dir, tmp_path
):
    scores = document_quality_scores(spark, small_dir).cache()
    labels = read_corpus_table(spark, small_dir, "labels")
    eval_pdf = scores.where("held_out").join(labels, "doc_id").toPandas()
    assert all(zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in eval_pdf.doc_id)
    assert (eval_pdf.predicted == eval_pdf.quality).mean() >= 0.95
    assert area_under_roc(2 * eval_pdf.quality - 1, eval_pdf.score) >= 0.98

    held_out_ids = set(eval_pdf.doc_id)
    flipped_labels = [
        (n, 1 - quality if n in held_out_ids else quality, 0)
        for n, quality, _ in labels.collect()
    ]
    append_input_rows(tmp_path, "labels", arrow(LABELS_SCHEMA, flipped_labels))
    docs = read_corpus_table(spark, small_dir, "documents")
    masked_docs = docs.withColumns(
        {"lang": F.lit("xx"), "source": F.lit("other")}
    ).toArrow()
    assert_results_equal(
        document_quality_scores(
            spark, append_input_rows(tmp_path, "documents", masked_docs)
        ),
        scores,
    )
    scores.unpersist()


def test_quality_model_trains_on_and_scores_edge_cases(spark):
    texts = [*EDGE_CASE_TEXTS, random_text(0, 300_000)]
    docs = with_conflicting_columns(
        documents(spark, [*enumerate(texts), (0, None), (None, "", None)])
    )
    labels = create_df(
        spark, LABELS_SCHEMA, [(n, [1, 0, None, 7][n % 4], 0) for n in range(20)] * 2
    )
    scored = score_quality(
        docs, train_quality_model(docs, labels, metadata=["n_chars", "source"])
    )
    assert rows(scored.groupBy(F.col("score").between(0, 1)).count()) == [
        (True, len(texts) + 2)
    ]


def test_training_sample_respects_limit_with_duplicate_ids(spark):
    examples = spark.range(3000).selectExpr("id % 300 AS doc_id", "id AS example")
    assert (
        sample_labelled_examples(
            examples, examples.selectExpr("doc_id", "1 AS label"), 20
        ).count()
        == 20
    )


def test_classifiers_handle_empty_labels_and_documents(spark):
    docs = documents(spark, [(1, "some text")])
    empty_docs = documents(spark, [])
    labels = create_df(spark, LABELS_SCHEMA, [])
    toxicity_model = train_toxicity(docs, labels)
    quality_model = train_quality_model(docs, labels)
    assert rows(score_toxicity(docs, toxicity_model).select("toxic", "severity")) == [
        (False, 0)
    ]
    assert rows(score_quality(docs, quality_model).select("score")) == [(0.5,)]
    assert score_toxicity(empty_docs, toxicity_model).collect() == []
    assert score_quality(empty_docs, quality_model).collect() == []
