"""Queries that run each operator with production settings on the full ``documents`` table in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nightledger.llm.backoff import score_documents
from nightledger.llm.bpe import BytePairCodec, encode_and_decode
from nightledger.llm.exact_copies import find_exact_duplicates
from nightledger.llm.jaccard import cluster_near_duplicates
from nightledger.llm.language import LanguageModel
from nightledger.llm.licenses import LicenseModel, summarise_scan
from nightledger.llm.packing import pack_documents
from nightledger.llm.quality import QualityModel
from nightledger.llm.sharding import ShardedCorpus, compute_equal_capacities
from nightledger.llm.token_store import TokenStore
from nightledger.llm.tokenizing import DocumentTokenizer, get_tokenizer_path
from nightledger.storage.scratch import scratch_path

TRAINING_TOKENIZER = "byte_bpe_50k.json"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
HOLDOUT_CONDITION = "crc32(CAST(CAST(doc_id AS STRING) AS BINARY)) % 5 <=> 0"


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def reshard_evenly(corpus: ShardedCorpus, num_shards: int = 40) -> DataFrame:
    """Rebalance into ``num_shards`` near-equal shards with minimal data movement and return each document's location."""
    capacities = compute_equal_capacities(corpus.sizes().total(), num_shards)
    resharded, _ = corpus.reshard(capacities, scratch_path(corpus.spark, "shards"))
    return resharded.read().selectExpr(
        "document.doc_id",
        "size",
        "crc32(CAST(coalesce(document.text, '') AS BINARY)) AS text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
    )


def detect_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A 20% holdout set, flagged ``held_out``, is excluded from training."""
    docs = read_table(spark, data_dir)
    predictions = LanguageModel.fit(docs.where(f"NOT ({HOLDOUT_CONDITION})")).identify(
        docs
    )
    return predictions.selectExpr(
        "doc_id",
        f"{HOLDOUT_CONDITION} AS held_out",
        "lang_pred",
        "score",
        "bits_per_byte",
    )


def detect_document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's declared license, if any, with the byte offsets of its notice."""
    docs = read_table(spark, data_dir)
    return summarise_scan(LicenseModel.fit(docs).scan(docs))


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of its token IDs and decoded bytes."""
    codec = BytePairCodec.from_file(
        get_tokenizer_path(MULTILINGUAL_RANKS, tokenizer_dir)
    )
    return encode_and_decode(read_table(spark, data_dir), codec).selectExpr(
        "doc_id",
        "length(token_ids) DIV 4 AS n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def score_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the heuristic rules and a model trained on ``labels``."""
    docs = read_table(spark, data_dir)
    predictions = QualityModel.fit(docs, read_table(spark, data_dir, "labels")).judge(
        docs
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return predictions.select("doc_id", *count_columns, "base_failed", "kept", "score")


def find_near_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using a Jaccard threshold of 0.85 on four-word shingles."""
    clusters = cluster_near_duplicates(
        read_table(spark, data_dir), shingle_words=4, threshold=0.85
    )
    return clusters.select("doc_id", "n_shingles", "component_id")


def pack_training_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token training sequences and return each piece's sequence ID and offset."""
    tokenizer = DocumentTokenizer(get_tokenizer_path(TRAINING_TOKENIZER, tokenizer_dir))
    return pack_documents(
        read_table(spark, data_dir), tokenizer, payload="crc32(token_ids) AS ids_crc32"
    )


def compute_backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document using the trigram counts of all other documents (leave-one-out)."""
    return score_documents(read_table(spark, data_dir))


def find_exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and identify the document to keep in each group."""
    return find_exact_duplicates(read_table(spark, data_dir)).drop("text_key")


def token_store_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write a new token store and read back each document's offset, token count and checksum."""
    store = TokenStore(spark, scratch_path(spark, "tokens"))
    store.write(
        read_table(spark, data_dir),
        DocumentTokenizer(get_tokenizer_path(TRAINING_TOKENIZER, tokenizer_dir)),
    )
    return store.read().selectExpr(
        "doc_id", "start", "n_tokens", "crc32(token_ids) AS ids_crc32"
    )
