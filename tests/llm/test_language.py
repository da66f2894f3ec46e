from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from nightledger.llm import queries
from nightledger.llm.language import LanguageModel
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_same_rows

pytestmark = pytest.mark.usefixtures("side_by_side")

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string"
# Two synthetic languages.
SYLLABLES = {"aa": "ta ne ko ri su", "bb": "ßä ört ül ne gh"}
TRAINING_ROWS = [
    (seed, generate_text(seed, 30, SYLLABLES[lang]), lang)
    for lang in SYLLABLES
    for seed in range(20)
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(50, "unlabelled", None), (51, None, "cc"), (52, "", "cc")]
    return LanguageModel.fit(
        documents(
            spark, [*TRAINING_ROWS, *TRAINING_ROWS[:3], *invalid_rows], DOCUMENT_SCHEMA
        ),
        order=3,
    )


def reference_code_length(training_texts: list[str], text: str, order: int) -> float:
    def iter_byte_contexts(document: str):
        padded = b"\xff" * order + document.encode()
        for i in range(order, len(padded)):
            yield padded[i], [padded[i - length : i] for length in range(order, -1, -1)]

    counts_by_context = defaultdict(Counter)
    bits = 0.0
    for byte, contexts in (
        pair for example in training_texts for pair in iter_byte_contexts(example)
    ):
        for context in contexts:
            counts_by_context[context][byte] += 1
    for byte, contexts in iter_byte_contexts(text):
        excluded = set()
        for byte_counts in (
            counts_by_context[context]
            for context in contexts
            if context in counts_by_context
        ):
            total = len(byte_counts) + sum(
                count for symbol, count in byte_counts.items() if symbol not in excluded
            )
            bits -= math.log2(byte_counts.get(byte, len(byte_counts)) / total)
            if byte in byte_counts:
                break
            excluded |= set(byte_counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def test_code_lengths_match_reference_ppm_coder(model):
    texts = [
        "",
        "t",
        generate_text(77, 40, SYLLABLES["aa"]),
        generate_text(78, 40, "ta ül zz 漢"),
        "\x00\n",
    ]
    training_sets = [
        [text for _, text, lang in TRAINING_ROWS if lang == target_lang]
        for target_lang in SYLLABLES
    ]
    expected = [
        [
            reference_code_length(training_texts, text, 3)
            for training_texts in training_sets
        ]
        for text in texts
    ]
    assert list(model.trees) == list(SYLLABLES)
    assert model.code_lengths(pa.array(texts)) == pytest.approx(np.array(expected))


@pytest.mark.parametrize("context", [b"tan", b"xxa", b"xxx", b"\xff\xff\xff"])
def test_next_byte_probabilities_sum_to_one(model, context):
    ngrams = (int.from_bytes(context) << 8) + np.arange(256, dtype=np.uint64)
    assert np.exp2(-model.trees["aa"].code_lengths(ngrams)).sum() == pytest.approx(1)


def test_texts_without_letters_are_undetermined(spark, model):
    predictions = model.identify(documents(spark, EDGE_CASE_ROWS)).collect()
    expected = [
        (doc_id, not any(map(str.isalpha, text or "")))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(
        [(row.doc_id, row.lang_pred == "und") for row in predictions], expected
    )
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.5 <= row.score <= 1
        for row in predictions
    )


def test_filter_uses_text_and_ignores_labels(spark, model):
    aa_text, bb_text = (
        generate_text(90, 30, syllables) for syllables in SYLLABLES.values()
    )
    rows = [
        (1, aa_text, "bb"),
        (2, bb_text, None),
        (3, "совсем другой язык", "aa"),
        (4, "123", "aa"),
        (5, None, "aa"),
    ]
    docs_df = documents(spark, rows, DOCUMENT_SCHEMA)
    assert_same_rows(model.filter(docs_df), docs_df.where("doc_id <= 2"))
    assert_same_rows(model.filter(docs_df, ["bb"]).select("doc_id"), [(2,)])


def test_ties_are_broken_alphabetically(spark):
    docs_df = documents(
        spark, [(1, "same text", "zz"), (2, "same text", "yy")], DOCUMENT_SCHEMA
    )
    assert_same_rows(
        LanguageModel.fit(docs_df).identify(docs_df).select("lang_pred", "score"),
        [("yy", 0.5)] * 2,
    )


def test_total_training_byte_limit_is_split_across_languages(spark):
    docs_df = documents(spark, TRAINING_ROWS, DOCUMENT_SCHEMA)
    texts = pa.array([generate_text(91, 40, "ta ne ül gh")])
    with_defaults, with_language_limit, with_total_limit = (
        LanguageModel.fit(docs_df, **limits).code_lengths(texts).tolist()
        for limits in ({}, {"sample_bytes": 600}, {"total_bytes": 1200})
    )
    assert with_language_limit == with_total_limit != with_defaults


def test_handles_empty_training_set(spark):
    empty_df = documents(spark, [], DOCUMENT_SCHEMA)
    docs_df = documents(spark, [(1, "text")])
    model = LanguageModel.fit(empty_df)
    assert model.identify(empty_df).collect() == []
    assert_same_rows(model.identify(docs_df), [(1, "und", 0.0, None)])
    assert model.filter(docs_df).count() == 1


def test_holdout_accuracy_exceeds_threshold(spark, sample):
    predictions = (
        queries.detect_document_languages(spark, sample)
        .join(queries.read_table(spark, sample), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in predictions
    )
    assert (
        np.mean([row.lang_pred == row.lang for row in predictions if row.held_out])
        > 0.98
    )


def test_holdout_labels_do_not_leak_into_training(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("held_out")
    lang_expr = f"if({queries.HOLDOUT_CONDITION}, 'secret', lang) AS lang"
    documents(spark, TRAINING_ROWS, DOCUMENT_SCHEMA).selectExpr(
        "doc_id", "text", lang_expr
    ).write.parquet(f"{data_dir}/documents.parquet")
    assert {
        row.lang_pred
        for row in queries.detect_document_languages(spark, str(data_dir)).collect()
    } == set(SYLLABLES)
