"""The quality classifier on held-out documents, and its densities against plain formulas."""

from __future__ import annotations

import numpy as np

from claimstar.llm import quality_classifier as qc
from claimstar.llm.common import read_documents


def test_held_out_documents_are_told_apart(spark, data_root):
    tables = str(data_root / "sf0.01")
    labels = {row.doc_id: row.quality for row in spark.read.parquet(f"{tables}/labels.parquet").collect()}
    scored = qc.document_quality_scores(spark, tables).collect()
    assert len(scored) == read_documents(spark, tables).count() and all(0 <= row.score <= 1 for row in scored)
    tested = [(labels[row.doc_id], row.predicted) for row in scored if row.held_out and row.doc_id in labels]
    assert len(tested) > 50 and np.mean([label == predicted for label, predicted in tested]) > 0.95


def test_scores_equal_those_of_plain_normal_densities(spark):
    chance = np.random.default_rng(3)
    size = len(qc.STATISTICS)
    x = {0: chance.normal(0, 1, (60, size)), 1: chance.normal(0.5, 2, (140, size))}
    rows = [(label, row.tolist()) for label, values in x.items() for row in values]
    rows += [(None, [9.0] * size), (2, [9.0] * size)]
    model = qc.train(spark.createDataFrame(rows, "label int, x array<double>").repartition(4))
    logs = []
    for label, share in ((0, 61 / 202), (1, 141 / 202)):
        covariance = np.cov(x[label].T, bias=True)
        shrunk = 0.9 * covariance + 0.1 * np.diag(np.diag(covariance)) + np.eye(size) * 1.1e-3
        away = x[1] - x[label].mean(axis=0)
        distances = np.einsum("ij,jk,ik->i", away, np.linalg.inv(shrunk), away)
        logs.append(np.log(share) - np.linalg.slogdet(shrunk)[1] / 2 - distances / 2)
    assert np.allclose(model.score(x[1]), 1 / (1 + np.exp(logs[0] - logs[1])))


def test_odd_texts_and_missing_labels(spark, odd):
    measured = qc.document_statistics(odd)
    nothing = qc.train(measured.selectExpr("null label", "x"))
    assert {row.score for row in qc.score_quality(measured, nothing).collect()} == {0.5}
    only_good = qc.train(measured.selectExpr("1 label", "x"))
    assert {round(row.score, 6) for row in qc.score_quality(measured, only_good).collect()} == {round(10 / 11, 6)}
    assert qc.document_statistics(odd.limit(0)).count() == 0
    assert (qc.statistics(None) == qc.statistics("")).all() and np.isfinite(qc.statistics("퟿" * 9 + "\n\n")).all()
