"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the input table directory. All stages but the last only filter ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nightledger.llm.exact_copies import drop_exact_copies
from nightledger.llm.jaccard import drop_near_copies
from nightledger.llm.language import LanguageModel
from nightledger.llm.packing import pack_documents
from nightledger.llm.quality import QualityModel
from nightledger.llm.queries import TRAINING_TOKENIZER, read_table
from nightledger.llm.tokenizing import DocumentTokenizer, get_tokenizer_path
from nightledger.storage.scratch import scratch_path, scratch_scope


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null or empty texts and those rejected by the heuristic rules or the tree model trained on ``labels``."""
    return QualityModel.fit(docs, read_table(spark, sf_dir, "labels")).filter(docs)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep texts confidently classified as one of the languages in the ``lang`` column. A null ``lang`` is allowed."""
    return LanguageModel.fit(docs).filter(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that are identical ignoring ASCII case, keeping the row with the largest id."""
    return drop_exact_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id per near-duplicate cluster (Jaccard threshold 0.8 on five-word shingles)."""
    return drop_near_copies(docs, shingle_words=5, threshold=0.8)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return every document chunk with its token ids and its position in a 2,048-token sequence."""
    return pack_documents(
        docs, DocumentTokenizer(get_tokenizer_path(TRAINING_TOKENIZER))
    )


PIPELINE_STAGES = [
    ("quality_rules", keep_good_quality),
    ("language_id", keep_known_languages),
    ("exact_dedup", remove_exact_copies),
    ("ngram_jaccard_join", remove_near_copies),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each result as Parquet in the shared scratch directory."""
    docs = read_table(spark, sf_dir)
    for name, stage in PIPELINE_STAGES:
        path = scratch_path(spark, name)
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
