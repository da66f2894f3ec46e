from __future__ import annotations

import math
from collections import Counter

import pytest

from nightledger.llm import queries
from nightledger.llm.backoff import score_documents
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    lowercase_ascii,
    generate_text,
    read_documents,
    split_words,
)
from tests.support import get_physical_plan

pytestmark = pytest.mark.usefixtures("side_by_side")

SMALL_VOCABULARY_ROWS = [
    (doc_id, generate_text(doc_id, doc_id % 90, "ta ne")) for doc_id in range(400)
]


def count_ngrams(text: str | None, order: int) -> Counter:
    words = split_words(lowercase_ascii(text))
    spans = (
        (start, stop)
        for stop in range(1, len(words) + 1)
        for start in range(max(stop - order, 0), stop + 1)
    )
    return Counter(tuple(words[start:stop]) for start, stop in spans)


def brute_force_scores(
    rows: list[tuple], training: list[tuple] | None, order: int
) -> list[tuple]:
    corpus_counts, scores = Counter(), []
    for _, text in rows if training is None else training:
        corpus_counts.update(count_ngrams(text, order))
    for doc_id, text in rows:
        words, doc_counts = split_words(lowercase_ascii(text)), (
            count_ngrams(text, order) if training is None else Counter()
        )

        def get_count(ngram: tuple, doc_counts: Counter = doc_counts) -> int:
            return corpus_counts[ngram] - doc_counts[ngram]

        def score_ngram(ngram: tuple) -> float:
            if not ngram:
                return 1 / max(get_count(()), 1)
            return (
                get_count(ngram) / get_count(ngram[:-1])
                if get_count(ngram)
                else 0.4 * score_ngram(ngram[1:])
            )

        ngrams = [
            tuple(words[max(stop - order, 0) : stop])
            for stop in range(1, len(words) + 1)
        ]
        log10_score = sum(math.log10(score_ngram(ngram)) for ngram in ngrams)
        oov_count = sum(not get_count(ngram[-1:]) for ngram in ngrams)
        match_count = sum(
            len(ngram) == order and get_count(ngram) > 0 for ngram in ngrams
        )
        scores.append(
            (
                doc_id,
                len(words),
                oov_count,
                match_count,
                log10_score,
                10 ** (-log10_score / len(words)) if words else None,
            )
        )
    return scores


def assert_same_scores(scores_df, expected: list[tuple]) -> None:
    def sort_rows(rows: list[tuple]) -> list[tuple]:
        return sorted(map(tuple, rows), key=lambda row: (str(row[0]), *row[1:5]))

    for actual_row, expected_row in zip(
        sort_rows(scores_df.collect()), sort_rows(expected), strict=True
    ):
        assert actual_row[:4] == expected_row[:4]
        assert actual_row[4:] == (
            pytest.approx(expected_row[4:], rel=1e-9) if expected_row[1] else (0, None)
        )


@pytest.mark.parametrize(
    ("rows", "training", "order"),
    [
        (EDGE_CASE_ROWS, None, 3),
        (SMALL_VOCABULARY_ROWS, None, 5),
        (SMALL_VOCABULARY_ROWS, None, 1),
        (EDGE_CASE_ROWS, SMALL_VOCABULARY_ROWS, 3),
        (SMALL_VOCABULARY_ROWS[:3], EDGE_CASE_ROWS, 2),
        (SMALL_VOCABULARY_ROWS[:9], [], 3),
        ([(1, None), (2, " ")], None, 3),
        ([], None, 3),
    ],
    ids=[
        "odd",
        "order five",
        "order one",
        "training",
        "large training",
        "empty training",
        "no words",
        "empty",
    ],
)
def test_scores_match_brute_force(finely_divided, rows, training, order):
    training_df = None if training is None else documents(finely_divided, training)
    scores_df = score_documents(documents(finely_divided, rows), training_df, order)
    assert_same_scores(scores_df, brute_force_scores(rows, training, order))


def test_query_matches_brute_force_and_shuffles_texts_once(spark, sample):
    scores_df = queries.compute_backoff_scores(spark, sample)
    assert_same_scores(scores_df, brute_force_scores(read_documents(sample), None, 3))
    assert "ReusedExchange" in get_physical_plan(
        scores_df
    ) and "Broadcast" not in get_physical_plan(scores_df)
