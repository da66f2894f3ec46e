"""Language identification using prediction by partial matching (PPM).

Each language has a tree of byte contexts, up to ``order`` bytes long, with next-byte counts. A byte
is encoded in its longest known context. If it was never observed in that context, the model encodes
an escape and backs off to the next shorter one, excluding the bytes already ruled out (method C with
full exclusion; Moffat, 1990). Counts are not updated during encoding, so a text's code length is an
exact sum over its bytes. The predicted language is the one with the shortest code length.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from nightledger.llm.documents import DOC_ID, TEXT_BYTES, sliced_udf
from nightledger.llm.ragged import (
    iter_bounded_slices,
    flatten_bytes,
    lookup_sorted,
    reduce_segments,
    find_run_bounds,
)
from nightledger.llm.words import sliding_uint64_view
from nightledger.operators.frames import aggregate

UNDETERMINED = "und"
MAX_LANGUAGES = 500

# Padding prepended to each text as its initial context. This byte never occurs in valid UTF-8.
_START_BYTE = 0xFF
_BITS_PER_BYTE = np.uint64(8)
_SLICE_BYTES = 2 << 20


@dataclass(frozen=True)
class _ContextLevel:
    """Statistics for contexts of one length. Each n-gram is a context plus its next byte, as a big-endian integer.

    For each context, ``total`` is the total next-byte count and ``kinds`` is the number of distinct next bytes.
    ``ruled_out`` is the exclusion count: the total count of those same bytes in the next shorter context.
    """

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    total: np.ndarray
    kinds: np.ndarray
    ruled_out: np.ndarray


class ContextTree:
    """Static PPM model for one language, with every level built from the counts of its highest-order n-grams."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int) -> None:
        self._levels: list[_ContextLevel] = []
        for length in range(order + 1):
            level_ngrams, inverse = np.unique(
                _last_bytes(ngrams, length + 1), return_inverse=True
            )
            level_counts = np.bincount(inverse, counts)
            run_bounds = find_run_bounds(level_ngrams >> _BITS_PER_BYTE)
            if self._levels:
                parent = self._levels[-1]
                parent_counts = parent.counts[
                    lookup_sorted(parent.grams, _last_bytes(level_ngrams, length))
                ]
            else:
                parent_counts = np.ones(len(level_ngrams))
            total, excluded = (
                reduce_segments(np.add, values, run_bounds)
                for values in (level_counts, parent_counts)
            )
            contexts = level_ngrams[run_bounds[:-1]] >> _BITS_PER_BYTE
            self._levels.append(
                _ContextLevel(
                    level_ngrams,
                    level_counts,
                    contexts,
                    total,
                    np.diff(run_bounds),
                    excluded,
                )
            )

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length, in bits, of each n-gram's last byte given its context."""
        probability = np.ones(len(ngrams))
        excluded = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for length, level in reversed(list(enumerate(self._levels))):
            suffixes = _last_bytes(ngrams[pending], length + 1)
            context_idx = lookup_sorted(level.contexts, suffixes >> _BITS_PER_BYTE)
            matched = np.flatnonzero(context_idx >= 0)
            rows = pending[matched]
            context_idx = context_idx[matched]
            ngram_idx = lookup_sorted(level.grams, suffixes[matched])
            escape_counts = level.kinds[context_idx]
            weight = np.where(ngram_idx >= 0, level.counts[ngram_idx], escape_counts)
            probability[rows] *= weight / (
                level.total[context_idx] - excluded[rows] + escape_counts
            )
            excluded[rows] = level.ruled_out[context_idx]
            pending = np.delete(pending, matched[ngram_idx >= 0])
        probability[pending] /= 256 - excluded[pending]
        return -np.log2(probability)


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier with one context tree per language, sorted by language name."""

    trees: dict[str, ContextTree]
    order: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        order: int = 4,
        sample_bytes: int = 4 << 20,
        total_bytes: int = 32 << 20,
    ) -> LanguageModel:
        """Train on deduplicated (text, lang) rows, skipping rows that are missing either value.

        For each language, whole texts are sampled by hash until they reach ``sample_bytes`` or an equal
        share of ``total_bytes``, which therefore bounds the size of the model sent to tasks. Supports
        at most :data:`MAX_LANGUAGES` languages.
        """
        if not 0 <= order <= 6:
            raise ValueError("the order must be between 0 and 6")

        def count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for language in batch["lang"].unique():
                    texts = batch["text"].filter(pc.equal(batch["lang"], language))
                    for row_slice in iter_bounded_slices(texts, _SLICE_BYTES):
                        ngrams, counts = np.unique(
                            _extract_ngrams(texts[row_slice], order)[0].view(np.int64),
                            return_counts=True,
                        )
                        yield pa.record_batch(
                            {
                                "lang": pa.repeat(language, len(ngrams)),
                                "gram": ngrams,
                                "n": counts,
                            }
                        )

        training_df = _sample_training_texts(docs, sample_bytes, total_bytes)
        partial_counts = training_df.mapInArrow(
            count_ngrams, "lang string, gram long, n long"
        )
        counts = aggregate(
            partial_counts.where(f"gram & 255 != {_START_BYTE}"),
            ["lang", "gram"],
            "sum(n) AS n",
        ).toArrow()
        trees = {}
        for language in sorted(counts["lang"].unique().to_pylist()):
            lang_counts = counts.filter(pc.equal(counts["lang"], language))
            trees[language] = ContextTree(
                lang_counts["gram"].to_numpy().view(np.uint64),
                lang_counts["n"].to_numpy(),
                order,
            )
        return cls(trees, order)

    def identify(self, docs: DataFrame) -> DataFrame:
        """Return (doc_id, lang_pred, score, bits_per_byte) for each row, based only on its full text.

        ``score`` is the predicted language's posterior probability under a uniform prior; ties are broken
        by language name. Null texts and texts without letters get ``und`` with score 0, as do all texts
        if the model has no languages. Null IDs and duplicate rows pass through, other columns are ignored,
        and empty input produces an empty result.
        """
        predictions = docs.select(
            expr(DOC_ID), self._guess(docs.sparkSession).alias("guess")
        )
        return predictions.select("doc_id", "guess.*")

    def filter(
        self,
        docs: DataFrame,
        languages: Collection[str] | None = None,
        min_score: float = 0.65,
        max_bits_per_byte: float = 8.0,
    ) -> DataFrame:
        """Return rows confidently classified as one of ``languages`` (default: any trained language).

        All columns are preserved. Texts that even the best-matching tree cannot compress are dropped.
        If the model has no languages, it cannot classify anything and returns all rows.
        """
        if not self.trees:
            return docs
        prediction = self._guess(docs.sparkSession)
        is_allowed = prediction["lang_pred"].isin(
            list(self.trees if languages is None else languages)
        )
        return docs.where(
            is_allowed
            & (prediction["score"] >= min_score)
            & (prediction["bits_per_byte"] <= max_bits_per_byte)
        )

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the code length, in bits, of each text (row) under each language (column)."""
        ngrams, bounds = _extract_ngrams(texts, self.order)
        encoded = pa.array(ngrams).dictionary_encode()
        unique_ngrams = encoded.dictionary.to_numpy()
        indices = encoded.indices.to_numpy()
        sorted_idx = np.argsort(unique_ngrams)
        sorted_idx = sorted_idx[
            _last_bytes(unique_ngrams[sorted_idx], 1) != _START_BYTE
        ]
        lengths = np.zeros((len(texts), len(self.trees)))
        bits = np.zeros(len(unique_ngrams))
        for column, tree in enumerate(self.trees.values()):
            bits[sorted_idx] = tree.code_lengths(unique_ngrams[sorted_idx])
            lengths[:, column] = reduce_segments(np.add, bits.take(indices), bounds)
        return lengths

    def _guess(self, spark: SparkSession) -> Column:
        schema = "lang_pred string, score double, bits_per_byte double"
        return sliced_udf(spark, self._identify_texts, schema, _SLICE_BYTES)(
            expr(TEXT_BYTES)
        )

    def _identify_texts(self, texts: pa.Array) -> pa.Array:
        has_letter = pc.match_substring_regex(
            texts.cast(pa.binary()).view(pa.string()), r"\p{L}"
        )
        is_classifiable = has_letter.to_numpy(zero_copy_only=False) & bool(self.trees)
        lengths = self.code_lengths(texts) if self.trees else np.zeros((len(texts), 1))
        min_lengths = lengths.min(axis=1)
        predicted_idx = np.where(
            is_classifiable, lengths.argmin(axis=1), len(self.trees)
        )
        predictions = {
            "lang_pred": pa.array([*self.trees, UNDETERMINED]).take(predicted_idx),
            "score": is_classifiable
            / np.exp2(min_lengths[:, None] - lengths).sum(axis=1),
            "bits_per_byte": pa.array(
                min_lengths / np.maximum(pc.binary_length(texts).to_numpy(), 1),
                mask=~is_classifiable,
            ),
        }
        return pa.record_batch(predictions).to_struct_array()


def _sample_training_texts(
    docs: DataFrame, sample_bytes: int, total_bytes: int
) -> DataFrame:
    labelled_df = docs.selectExpr(
        "CAST(lang AS STRING) AS lang", f"{TEXT_BYTES} AS text"
    )
    labelled_df = labelled_df.where("lang IS NOT NULL AND length(text) > 0")
    lang_sizes = (
        aggregate(labelled_df, ["lang"], "sum(length(text)) AS bytes")
        .limit(MAX_LANGUAGES + 1)
        .toArrow()
    )
    if len(lang_sizes) > MAX_LANGUAGES:
        raise ValueError(f"lang has over {MAX_LANGUAGES} different values")
    sample_bytes = min(sample_bytes, total_bytes // max(len(lang_sizes), 1))
    # Pre-filter to about twice the target sample size before shuffling any text.
    sampled_df = labelled_df.join(
        broadcast(docs.sparkSession.createDataFrame(lang_sizes)), "lang"
    ).where(f"pmod(xxhash64(text), bytes) < {2 * sample_bytes} + length(text)")
    offset_expr = "sum(length(text)) OVER (PARTITION BY lang ORDER BY crc32(text), text) - length(text) AS earlier"
    return (
        sampled_df.select("lang", "text")
        .distinct()
        .selectExpr("*", offset_expr)
        .where(f"earlier < {sample_bytes}")
    )


def _extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams of ``order + 1`` bytes and per-text bounds. The bounds include n-grams that end in padding."""
    data, bounds = flatten_bytes(texts)
    padded = np.insert(data, np.repeat(bounds, order), _START_BYTE)
    bounds = bounds + order * np.arange(len(bounds))
    ngrams = sliding_uint64_view(padded)[: bounds[-1]].byteswap()
    ngrams >>= np.uint64(8 * (7 - order))
    return ngrams, bounds


def _last_bytes(ngrams: np.ndarray, num_bytes: int) -> np.ndarray:
    return ngrams & np.uint64((1 << 8 * num_bytes) - 1)
