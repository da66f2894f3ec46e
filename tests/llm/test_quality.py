from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from nightledger.llm import queries
from nightledger.llm.boosting import fit_forest
from nightledger.llm.quality import QualityModel
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_documents,
    split_words,
)
from tests.support import assert_same_rows

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
LABEL_SCHEMA = "doc_id bigint, quality int"
BOUNDARY_ROWS = [
    (20, generate_text(1, 9)),
    (21, generate_text(1, 10)),
    (22, f"a b c d e {generate_text(4, 40)} a b c d e"),
    (23, f"a b c d e {generate_text(4, 39)} a b c d e"),
    (24, "#*$%&|<> a a a a a a"),
]


def brute_force_metrics(doc_id: int | None, text: str | None) -> tuple:
    words = split_words(text)
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_forest_respects_monotonic_constraints():
    rng = np.random.default_rng(0)
    features = rng.random((3_000, 3))
    signal = (
        features[:, 0]
        + 0.3 * np.sin(20 * features[:, 0])
        - features[:, 1]
        + np.cos(6 * features[:, 2]) / 2
    )
    labels = (signal + rng.normal(0, 0.2, len(signal)) > 0).astype(int)

    def compute_score_deltas(forest, feature_index: int) -> np.ndarray:
        grid = np.repeat(features[:100], 60, axis=0)
        grid[:, feature_index] = np.tile(np.linspace(0, 1, 60), 100)
        return np.diff(forest.probability(grid).reshape(100, 60))

    unconstrained, constrained = (
        fit_forest(features, labels, np.array(signs))
        for signs in ([0, 0, 0], [1, -1, 0])
    )
    assert compute_score_deltas(unconstrained, 0).min() < -0.01
    assert (
        compute_score_deltas(constrained, 0).min()
        >= 0
        >= compute_score_deltas(constrained, 1).max()
    )
    assert (
        compute_score_deltas(constrained, 2).min()
        < 0
        < compute_score_deltas(constrained, 2).max()
    )
    assert ((constrained.probability(features) > 0.5) == labels).mean() > 0.8


@pytest.mark.usefixtures("side_by_side")
@pytest.mark.parametrize(
    "labels",
    [[], [(11, 0), (9, None), (None, 1), (999, 1)]],
    ids=["no labels", "one class"],
)
def test_falls_back_to_base_rules_with_fewer_than_two_classes(spark, labels):
    rows = [*EDGE_CASE_ROWS, *BOUNDARY_ROWS]
    docs = documents(spark, rows)
    expected = [brute_force_metrics(*row) for row in rows]
    model = QualityModel.fit(docs, documents(spark, labels, LABEL_SCHEMA))
    assert_same_rows(
        model.judge(docs).select(*BASE_COLUMNS, "kept"),
        [(*row, not row[-1]) for row in expected],
    )
    assert model.filter(docs).columns == docs.columns
    assert_same_rows(
        model.filter(docs).select("doc_id"),
        [row[:1] for row in expected if not row[-1]],
    )


@pytest.mark.usefixtures("side_by_side")
def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert (
        QualityModel.fit(docs, documents(spark, [(1, 1)], LABEL_SCHEMA))
        .judge(docs)
        .collect()
        == []
    )


@pytest.mark.usefixtures("side_by_side")
def test_model_rejects_held_out_low_quality_docs_that_pass_base_rules(spark, sample):
    docs = queries.read_table(spark, sample)
    labels = queries.read_table(spark, sample, "labels")
    scored_df = QualityModel.fit(
        docs, labels.where("doc_id % 2 = 0"), sample_size=180
    ).judge(docs)
    held_out = (
        scored_df.where("NOT base_failed")
        .join(labels.where("doc_id % 2 = 1"), "doc_id")
        .collect()
    )
    assert sum(row.quality == 0 for row in held_out) > 10
    assert np.mean([row.kept == row.quality for row in held_out]) > 0.98


@pytest.mark.usefixtures("side_by_side")
def test_query_metrics_match_brute_force(spark, sample):
    scored_df = queries.score_document_quality(spark, sample)
    assert_same_rows(
        scored_df.select(BASE_COLUMNS),
        [brute_force_metrics(*row) for row in read_documents(sample)],
    )
    assert scored_df.where("kept AND base_failed").isEmpty()
