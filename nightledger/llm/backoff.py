"""Language model scoring with stupid backoff (Brants et al., 2007), using corpus-wide n-gram counts.

A word's score is the relative frequency of its longest observed n-gram, multiplied by ``backoff`` for each
longer, unobserved one. An out-of-vocabulary word scores ``backoff`` times the score of a word with count 1.

No model is held in memory or broadcast. The n-grams are exploded, joined to hash-partitioned count
tables and aggregated per document (see :mod:`nightledger.llm.corpus_counts`). Counts are not pruned.
N-grams are keyed by hashes sized for a collision rate of about one in 16 million lookups.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from nightledger.llm.corpus_counts import (
    Batches,
    join_counts,
    join_leave_one_out_counts,
    tally,
)
from nightledger.llm.golomb import KeySpace
from nightledger.llm.ragged import (
    count_per_segment,
    flatten_bytes,
    get_segment_ids,
    get_segment_positions,
    reduce_segments,
    find_run_bounds,
)
from nightledger.llm.words import extend_hashes, find_words, lower_ascii

_EXTRA_HASH_BITS = 24
# Reserved keys: one holds the total word count, the other marks positions with too few preceding words.
_ALL_WORDS, _NO_NGRAM = 0, 1
_SCORE_COLUMNS = "doc_id bigint, n_words bigint, n_unseen bigint, n_full_matches bigint, log10_score double"


def score_documents(
    docs: DataFrame,
    training: DataFrame | None = None,
    order: int = 3,
    backoff: float = 0.4,
) -> DataFrame:
    """Score each document's full text using counts from ``training``, or leave-one-out counts from ``docs`` if omitted.

    Text is split on ASCII whitespace and A-Z is lowercased. A document's first words use the shorter
    n-grams available to them, without penalty. Each output row has doc_id, n_words, n_unseen
    (out-of-vocabulary words), n_full_matches (words whose n-gram of full ``order`` was observed),
    log10_score (summed over words) and the per-word perplexity.

    Text that is null or has no words scores 0, with null perplexity. Null IDs pass through, duplicate
    rows contribute to each other's counts, other columns are ignored, and empty input gives an empty result.
    """
    if order < 1 or not 0 < backoff <= 1:
        raise ValueError(
            "the order must be at least 1, and the backoff above 0 and at most 1"
        )
    corpora = [Batches.of(corpus) for corpus in (docs, training) if corpus is not None]
    num_batches = sum(corpus.count for corpus in corpora)
    text_bytes = sum(corpus.text_bytes for corpus in corpora)
    key_space = KeySpace.sized(
        order * text_bytes // 10,
        senders=num_batches,
        owners=2 * num_batches,
        spare_bits=_EXTRA_HASH_BITS,
    )
    scorer = _Scorer(key_space, order, backoff, leaves_one_out=training is None)
    exploded = [corpus.explode(key_space, scorer.count_ngrams) for corpus in corpora]
    joined = (
        join_leave_one_out_counts(*exploded, key_space)
        if training is None
        else join_counts(*exploded, key_space)
    )
    scores = corpora[0].regroup(joined, scorer.score, _SCORE_COLUMNS)
    return scores.selectExpr(
        "*", "power(10, try_divide(-log10_score, n_words)) AS perplexity"
    )


@dataclass(frozen=True)
class _Scorer:
    """Counts n-grams and scores texts per batch. With ``leaves_one_out``, corpus counts include the batch's own."""

    space: KeySpace
    order: int
    backoff: float
    leaves_one_out: bool

    def count_ngrams(self, texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        return _count_ngrams_with_total(self._ngrams(texts)[0])

    def score(self, batch: pa.Table, counts: np.ndarray) -> pa.Table:
        ngrams, bounds = self._ngrams(batch["text"])
        keys, batch_counts = _count_ngrams_with_total(ngrams)
        doc_indices = get_segment_ids(bounds)
        positions = get_segment_positions(bounds)
        if self.leaves_one_out:
            counts += batch_counts
        total_words = counts[:1] - self.leaves_one_out * np.diff(bounds)[doc_indices]
        ngram_counts = self._times_seen(ngrams[0], doc_indices, keys, counts)
        num_unseen = count_per_segment(ngram_counts == 0, bounds)
        scores = np.where(ngram_counts > 0, ngram_counts, self.backoff) / np.maximum(
            total_words, 1
        )
        for context_len in range(1, self.order):
            context_counts = np.roll(ngram_counts, 1)
            ngram_counts = self._times_seen(
                ngrams[context_len], doc_indices, keys, counts
            ) * (positions >= context_len)
            scores[positions >= context_len] *= self.backoff
            np.divide(
                ngram_counts,
                np.maximum(context_counts, ngram_counts),
                out=scores,
                where=ngram_counts > 0,
            )
        return pa.table(
            {
                "doc_id": batch["doc_id"],
                "n_words": np.diff(bounds),
                "n_unseen": num_unseen,
                "n_full_matches": count_per_segment(ngram_counts > 0, bounds),
                "log10_score": reduce_segments(np.add, np.log10(scores), bounds),
            }
        )

    def _ngrams(self, texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return n-gram keys and each text's word bounds. Row ``n - 1`` holds the n-gram ending at each word."""
        data, byte_bounds = flatten_bytes(texts)
        words = find_words(lower_ascii(data), byte_bounds)
        positions = get_segment_positions(words.bounds)
        hashes = words.hashes
        keys = np.empty((self.order, len(hashes)), np.int64)
        for context_len, row in enumerate(keys):
            hashes = (
                extend_hashes(np.roll(hashes, 1), words.hashes)
                if context_len
                else hashes
            )
            np.maximum(self.space.keys_of(hashes), _NO_NGRAM + 1, out=row)
            row[positions < context_len] = _NO_NGRAM
        return keys, words.bounds

    def _times_seen(
        self,
        ngrams: np.ndarray,
        doc_indices: np.ndarray,
        keys: np.ndarray,
        counts: np.ndarray,
    ) -> np.ndarray:
        """Look up each word's n-gram count, excluding same-document occurrences in leave-one-out mode."""
        sort_order = np.argsort(ngrams)
        # Sorting the packed (key index, word index) pairs puts each key's occurrences in text order.
        pairs = np.sort(np.searchsorted(keys, ngrams[sort_order]) << 32 | sort_order)
        key_indices = pairs >> 32
        word_indices = pairs & 0xFFFFFFFF
        in_doc_counts = np.diff(find_run_bounds(key_indices, doc_indices[word_indices]))
        ngram_counts = np.empty(len(ngrams), np.int64)
        ngram_counts[word_indices] = counts[key_indices] - np.repeat(
            in_doc_counts * self.leaves_one_out, in_doc_counts
        )
        return ngram_counts


def _count_ngrams_with_total(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = tally(ngrams)
    return (
        (np.append(_ALL_WORDS, keys), np.append(ngrams.shape[1], counts))
        if ngrams.size
        else (keys, counts)
    )
