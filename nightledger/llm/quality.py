"""Quality filtering using two heuristic rules and gradient-boosted trees over document-level statistics.

Words are delimited by ASCII whitespace. A text fails the heuristic rules if it has fewer than ten
words, or if more than 20% of its words fall in five-word windows that repeat within the text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr, xxhash64

from nightledger.llm.boosting import BoostingSettings, Forest, fit_forest
from nightledger.llm.documents import DOC_ID, TEXT_BYTES, sliced_udf, select_texts
from nightledger.llm.ragged import (
    count_per_segment,
    flatten_bytes,
    get_segment_ids,
    get_segment_positions,
    reduce_segments,
    find_run_bounds,
)
from nightledger.llm.words import (
    Words,
    extend_hashes,
    find_words,
    in_range,
    is_not_space,
    compute_window_hashes,
)

MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEATED_PERCENT = 20

_BYTES = np.arange(256, dtype=np.uint8)
# Masks for the byte classes to count. UTF-8 continuation bytes start with the bits 10.
_BYTE_CLASSES = {
    "word_chars": is_not_space(_BYTES) & (_BYTES >> 6 != 0b10),
    "n_symbols": np.isin(_BYTES, list(b"#*$%&|<>")),
    "n_capitals": in_range(_BYTES, "A", "Z"),
    "n_digits": in_range(_BYTES, "0", "9"),
    "n_exclamations": _BYTES == ord("!"),
    "n_stops": np.isin(_BYTES, list(b".,;:?")),
}
COUNT_NAMES = (
    "n_words",
    *_BYTE_CLASSES,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_doubled_words",
    "n_short_words",
)
# Ratio features as (numerator, denominator, monotonic constraint): -1 for a non-increasing score, 0 for unconstrained.
FEATURES = (
    ("n_symbols", "word_chars", -1),
    ("n_capitals", "word_chars", -1),
    ("n_exclamations", "word_chars", -1),
    ("n_digits", "word_chars", -1),
    ("n_repeat_words", "n_words", -1),
    ("n_doubled_words", "n_words", -1),
    ("n_dup_lines", "n_lines", -1),
    ("word_chars", "n_words", 0),
    ("n_short_words", "n_words", 0),
    ("n_stops", "n_words", 0),
    ("n_words", "n_lines", 0),
)
_COUNT_COLUMNS = ", ".join(f"{name} bigint" for name in COUNT_NAMES)
_SLICE_BYTES = 1 << 19


@dataclass(frozen=True)
class QualityModel:
    """Quality classifier that keeps texts that pass the heuristic rules and score at least ``least_score``."""

    forest: Forest
    least_score: float = 0.5

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        sample_size: int = 20_000,
        settings: BoostingSettings = BoostingSettings(),
    ) -> QualityModel:
        """Train on up to ``sample_size`` documents, sampled by hash, that have a label (doc_id, quality 0 or 1).

        Null labels are skipped. If either class has no examples, only the heuristic rules reject documents.
        """
        valid_labels = labels.where("quality IS NOT NULL").selectExpr(
            DOC_ID, "CAST(quality != 0 AS INT) AS label"
        )
        matched_labels = valid_labels.join(
            docs.selectExpr(DOC_ID), "doc_id", "left_semi"
        )
        sampled_labels = matched_labels.orderBy(xxhash64("doc_id"), "label").limit(
            sample_size
        )
        counts_udf = sliced_udf(
            docs.sparkSession, _compute_counts_struct, _COUNT_COLUMNS, _SLICE_BYTES
        )
        training_df = (
            select_texts(docs)
            .join(broadcast(sampled_labels), "doc_id")
            .select("label", counts_udf("text").alias("counts"))
        )
        sample = (
            training_df.orderBy(xxhash64("counts"), "label")
            .limit(sample_size)
            .toArrow()
            .flatten()
        )
        features = compute_features(
            {name: sample[f"counts.{name}"].to_numpy() for name in COUNT_NAMES}
        )
        monotonic_constraints = np.array([constraint for *_, constraint in FEATURES])
        return cls(
            fit_forest(
                features, sample["label"].to_numpy(), monotonic_constraints, settings
            )
        )

    def judge(self, docs: DataFrame) -> DataFrame:
        """Return doc_id, the :data:`COUNT_NAMES` columns, base_failed, score and kept for each row of ``docs``.

        Null or empty texts have no words and therefore fail. Null IDs and duplicate rows pass through,
        other columns are ignored, and empty input produces an empty result.
        """
        predictions = docs.select(
            expr(DOC_ID), self._verdict(docs.sparkSession).alias("verdict")
        )
        return predictions.select("doc_id", "verdict.*")

    def filter(self, docs: DataFrame) -> DataFrame:
        """Return the rows that :meth:`judge` marks as kept, preserving all columns. Requires no shuffle."""
        return docs.where(self._verdict(docs.sparkSession)["kept"])

    def _verdict(self, spark: SparkSession) -> Column:
        schema = f"{_COUNT_COLUMNS}, base_failed boolean, score double, kept boolean"
        return sliced_udf(spark, self._judge_texts, schema, _SLICE_BYTES)(
            expr(TEXT_BYTES)
        )

    def _judge_texts(self, texts: pa.Array) -> pa.Array:
        counts = compute_text_counts(texts)
        too_repetitive = (
            100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"]
        )
        failed = (counts["n_words"] < MIN_WORDS) | too_repetitive
        score = self.forest.probability(compute_features(counts))
        predictions = {
            "base_failed": failed,
            "score": score,
            "kept": ~failed & (score >= self.least_score),
        }
        return pa.record_batch(counts | predictions).to_struct_array()


def compute_features(counts: dict[str, np.ndarray]) -> np.ndarray:
    return np.column_stack(
        [
            counts[numerator] / np.maximum(counts[denominator], 1)
            for numerator, denominator, _ in FEATURES
        ]
    )


def compute_text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the counts listed in :data:`COUNT_NAMES` for each text."""
    data, bounds = flatten_bytes(texts)
    words = find_words(data, bounds)
    text_arrays = np.split(data, bounds[1:])[:-1]
    class_masks = np.column_stack(list(_BYTE_CLASSES.values())).astype(np.int64)
    class_counts = np.array(
        [np.bincount(text, minlength=256) @ class_masks for text in text_arrays]
    )
    line_counts, dup_line_counts = np.array(
        [_count_lines(text.tobytes()) for text in text_arrays]
    ).T
    positions = get_segment_positions(words.bounds)
    return {
        "n_words": np.diff(words.bounds),
        **dict(zip(_BYTE_CLASSES, class_counts.T)),
        "n_lines": line_counts,
        "n_dup_lines": dup_line_counts,
        "n_repeat_words": count_per_segment(
            _mark_repeated_windows(words, positions), words.bounds
        ),
        "n_doubled_words": count_per_segment(
            (words.hashes == np.roll(words.hashes, 1)) & (positions > 0), words.bounds
        ),
        "n_short_words": reduce_segments(
            np.add, words.lengths <= 3, words.bounds, np.int64
        ),
    }


def _compute_counts_struct(texts: pa.Array) -> pa.Array:
    return pa.record_batch(compute_text_counts(texts)).to_struct_array()


def _count_lines(text: bytes) -> tuple[int, int]:
    """Return the number of non-blank lines and how many of them duplicate an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines), len(lines) - len(set(lines))


def _mark_repeated_windows(words: Words, positions: np.ndarray) -> np.ndarray:
    ends = np.flatnonzero(positions >= REPEAT_WINDOW - 1)
    doc_idx = get_segment_ids(words.bounds)[ends]
    window_hashes = extend_hashes(
        compute_window_hashes(words.hashes, REPEAT_WINDOW)[ends],
        doc_idx.view(np.uint64),
    )
    order = np.argsort(window_hashes)
    occurrences = np.diff(find_run_bounds(window_hashes[order], doc_idx[order]))
    repeated_ends = ends[order[np.repeat(occurrences > 1, occurrences)]]
    in_repeated_window = np.zeros(len(positions), bool)
    for offset in range(REPEAT_WINDOW):
        in_repeated_window[repeated_ends - offset] = True
    return in_repeated_window
