from __future__ import annotations

import pytest

import corpus_pipeline
from nightledger.llm.queries import read_table
from nightledger.storage.scratch import materialize_to_parquet
from tests.llm.corpora import EDGE_CASE_ROWS, documents, reference_token_ids

pytestmark = pytest.mark.usefixtures("side_by_side")

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string"


def test_each_stage_filters_its_target_defect(spark, sample):
    source_df = read_table(spark, sample).select("doc_id", "text", "lang")
    clean_df = source_df.join(
        read_table(spark, sample, "labels").where("quality = 1"), "doc_id", "left_semi"
    )
    text = (
        clean_df.where("length(text) BETWEEN 2000 AND 4000")
        .orderBy("doc_id")
        .first()
        .text
    )
    base_text = " ".join(reversed(text.split(" ")))
    # One synthetic defective document per stage, all derived from the same clean text.
    defects = {
        "quality_rules": (-1, base_text.replace(" ", "$$$ "), "en"),
        "language_id": (
            -2,
            base_text.translate(
                {code: code + 0x3CF for code in range(ord("a"), ord("z") + 1)}
            ),
            None,
        ),
        "exact_dedup": (-9, base_text, "en"),
        "ngram_jaccard_join": (-4, f"{base_text} one more", None),
    }
    docs = source_df.union(
        documents(
            spark, [(-5, base_text, None), *defects.values()], DOCUMENT_SCHEMA
        ).select(source_df.columns)
    )
    remaining_ids = {row.doc_id for row in docs.collect()}
    for name, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        docs = materialize_to_parquet(stage(spark, docs, sample))
        removed_ids, remaining_ids = (
            remaining_ids - (output_ids := {row.doc_id for row in docs.collect()}),
            output_ids,
        )
        assert docs.columns == source_df.columns
        assert [doc_id for doc_id in removed_ids if doc_id < 0] == [
            defects[name][0]
        ], name
        assert len(removed_ids) < (
            3 if name == "language_id" else 0.25 * len(remaining_ids)
        )
    pieces = corpus_pipeline.pack_sequences(spark, docs, sample).collect()
    assert {row.doc_id for row in pieces} == remaining_ids
    assert sum(row.length for row in pieces) == sum(
        map(len, reference_token_ids(row.text for row in docs.collect()))
    )


@pytest.mark.parametrize(
    ("rows", "survivors"),
    [(EDGE_CASE_ROWS, [9, 11, 11]), ([], [])],
    ids=["odd", "empty"],
)
def test_pipeline_handles_edge_case_and_empty_tables(
    spark, tmp_path_factory, rows, survivors
):
    folder = tmp_path_factory.mktemp("corpus")
    labelled_rows = [(doc_id, text, "aa" if doc_id else None) for doc_id, text in rows]
    documents(spark, labelled_rows, DOCUMENT_SCHEMA).write.parquet(
        f"{folder}/documents.parquet"
    )
    documents(spark, [(9, None)], "doc_id bigint, quality int").write.parquet(
        f"{folder}/labels.parquet"
    )
    first_pieces_df = corpus_pipeline.run(spark, str(folder)).where("piece = 0")
    assert sorted(row.doc_id for row in first_pieces_df.collect()) == survivors
