"""License detection using a paragraph classifier, with predictions confirmed by template matching.

Each paragraph is represented as a sparse set of word unigrams and bigrams. A multinomial logistic
regression assigns it to a license family or to ``unknown`` (ordinary prose and other licenses).
The model is trained on augmented templates and paragraphs sampled from the corpus. Its temperature
and the bias of ``unknown`` are then calibrated on a holdout set.

A prediction is confirmed if the paragraph contains most of the n-grams in one of its family's templates,
both by count and weighted by inverse family frequency. Boilerplate or a license name alone is not enough.
"""

from __future__ import annotations

import itertools
import random
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, xxhash64

from nightledger.llm.documents import DOC_ID, TEXT_BYTES, sliced_udf
from nightledger.llm.license_templates import FAMILIES, HARD_NEGATIVES, Family
from nightledger.llm.ragged import (
    lengths_to_bounds,
    flatten_bytes,
    get_segment_ids,
    reduce_segments,
    find_run_bounds,
)
from nightledger.llm.words import extend_hashes, find_words, in_range, lower_ascii

UNKNOWN = "unknown"

_NOTICE_TYPE = "struct<start bigint, end bigint, family string, probability double, similarity double, confirmed boolean>"
_SLICE_BYTES = 1 << 19
_MAX_EXAMPLE_LENGTH = 4_000
_EXAMPLES_PER_CLASS = 240
_TRAINING_STEPS = 120


@dataclass(frozen=True)
class _SparseBinaryMatrix:
    """Binary matrix in CSR format: ``columns`` holds the nonzero column indices and ``bounds`` the row offsets."""

    columns: np.ndarray
    bounds: np.ndarray

    def __matmul__(self, dense: np.ndarray) -> np.ndarray:
        return reduce_segments(np.add, dense[self.columns], self.bounds)

    def transposed(self, num_columns: int) -> _SparseBinaryMatrix:
        rows = get_segment_ids(self.bounds)[np.argsort(self.columns)]
        return _SparseBinaryMatrix(
            rows, lengths_to_bounds(np.bincount(self.columns, minlength=num_columns))
        )

    def where(self, row_mask: np.ndarray) -> _SparseBinaryMatrix:
        lengths = np.diff(self.bounds)
        return _SparseBinaryMatrix(
            self.columns[np.repeat(row_mask, lengths)],
            lengths_to_bounds(lengths[row_mask]),
        )


class _TemplateIndex:
    """Index from n-grams to the templates that contain them. Its vocabulary defines the classifier's features."""

    def __init__(self, families: Sequence[Family]) -> None:
        self.texts = [family.templates() for family in families]
        flattened = _flatten_paragraphs(list(itertools.chain(*self.texts)))
        self.vocabulary = pa.array(
            np.union1d(
                _ngrams(*flattened)[0],
                _ngrams(*_flatten_paragraphs(HARD_NEGATIVES.templates()))[0],
            )
        )
        features = self.features(*flattened)
        self._family = get_segment_ids(lengths_to_bounds(list(map(len, self.texts))))
        incidence = np.zeros((len(self.vocabulary), len(self._family)), np.float32)
        incidence[features.columns, get_segment_ids(features.bounds)] = 1
        family_counts = np.maximum.reduceat(
            incidence, find_run_bounds(self._family)[:-1], axis=1
        ).sum(axis=1, keepdims=True)
        weights = np.stack(
            [incidence, incidence / np.maximum(family_counts, 1)], axis=1
        )
        self._shares = weights / weights.sum(axis=0)

    def features(self, data: np.ndarray, bounds: np.ndarray) -> _SparseBinaryMatrix:
        hashes, rows = _ngrams(data, bounds)
        columns = (
            pc.index_in(hashes, value_set=self.vocabulary).fill_null(-1).to_numpy()
        )
        matched = np.flatnonzero(columns >= 0)
        flat_idx = np.sort(rows[matched] * len(self.vocabulary) + columns[matched])
        rows, columns = np.divmod(
            flat_idx[find_run_bounds(flat_idx)[:-1]], len(self.vocabulary)
        )
        return _SparseBinaryMatrix(
            columns, np.searchsorted(rows, np.arange(len(bounds)))
        )

    def similarity(
        self, features: _SparseBinaryMatrix, family_ids: np.ndarray | None = None
    ) -> np.ndarray:
        """Return each row's highest n-gram coverage of any template, within its family if ``family_ids`` is given."""
        scores = np.zeros(len(features.bounds) - 1)
        for row, columns in enumerate(
            np.split(features.columns, features.bounds[1:])[:-1]
        ):
            coverage = self._shares[columns].sum(axis=0).min(axis=0)
            scores[row] = (
                coverage.max()
                if family_ids is None
                else coverage[self._family == family_ids[row]].max()
            )
        return scores.round(4)


@dataclass(frozen=True)
class LicenseModel:
    """License classifier. ``weights`` and ``bias`` have one column per family and a final column for ``unknown``."""

    families: list[str]
    templates: _TemplateIndex
    weights: np.ndarray
    bias: np.ndarray
    least_similarity: float = 0.7

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        families: Mapping[str, Family] = FAMILIES,
        sample_paragraphs: int = 2_000,
        seed: int = 0,
    ) -> LicenseModel:
        """Train on the templates and up to ``sample_paragraphs`` paragraphs sampled by hash from ``docs``."""
        templates = _TemplateIndex(list(families.values()))
        rng = random.Random(seed)
        sample = _sample_paragraphs(docs, sample_paragraphs)
        negatives = list(
            itertools.compress(
                sample,
                templates.similarity(templates.features(*_flatten_paragraphs(sample)))
                < 0.5,
            )
        )
        examples = [(text, len(families)) for text in ["", *negatives]] + [
            (_augment_template(text, negatives, rng), label)
            for label, texts in enumerate(
                [*templates.texts, HARD_NEGATIVES.templates()]
            )
            for text in itertools.islice(itertools.cycle(texts), _EXAMPLES_PER_CLASS)
        ]
        rng.shuffle(examples)
        features = templates.features(
            *_flatten_paragraphs([text for text, _ in examples])
        )
        labels = np.array([label for _, label in examples])
        is_holdout = np.arange(len(examples)) % 4 == 0
        shape = (len(templates.vocabulary), len(families) + 1)
        weights, bias = _fit_regression(
            features.where(~is_holdout), labels[~is_holdout], shape
        )
        scale, shift = _calibrate(
            features.where(is_holdout) @ weights + bias, labels[is_holdout]
        )
        return cls(list(families), templates, scale * weights, scale * bias + shift)

    def probabilities(self, paragraphs: Sequence[str]) -> np.ndarray:
        """Return class probabilities for each paragraph: one column per family, followed by ``unknown``."""
        return _softmax(
            self.templates.features(*_flatten_paragraphs(paragraphs)) @ self.weights
            + self.bias
        )

    def scan(self, docs: DataFrame) -> DataFrame:
        """Return (doc_id, notices) for each row, listing every line of its text classified as a license family.

        A notice is (start, end, family, probability, similarity, confirmed), with offsets in UTF-8 bytes.
        Null or empty texts have no notices. Null IDs and duplicate rows pass through, other columns are
        ignored, and empty input produces an empty result.
        """
        notices_udf = sliced_udf(
            docs.sparkSession, self._notices, f"array<{_NOTICE_TYPE}>", _SLICE_BYTES
        )
        return docs.select(expr(DOC_ID), notices_udf(expr(TEXT_BYTES)).alias("notices"))

    def _notices(self, texts: pa.Array) -> pa.Array:
        data, bounds = flatten_bytes(texts)
        line_bounds = np.union1d(bounds, np.flatnonzero(data == ord("\n")) + 1)
        features = self.templates.features(data, line_bounds)
        probabilities = _softmax(features @ self.weights + self.bias)
        is_notice = probabilities.argmax(axis=1) < len(self.families)
        family_ids = probabilities[is_notice].argmax(axis=1)
        starts = line_bounds[:-1][is_notice]
        ends = line_bounds[1:][is_notice]
        similarity = self.templates.similarity(features.where(is_notice), family_ids)
        notice_bounds = np.searchsorted(starts, bounds)
        text_starts = bounds[get_segment_ids(notice_bounds)]
        notices = {
            "start": starts - text_starts,
            "end": ends - (data[ends - 1] == ord("\n")) - text_starts,
            "family": pa.array(self.families).take(family_ids),
            "probability": probabilities[is_notice].max(axis=1),
            "similarity": similarity,
            "confirmed": similarity >= self.least_similarity,
        }
        return pa.ListArray.from_arrays(
            pa.array(notice_bounds, pa.int32()),
            pa.record_batch(notices).to_struct_array(),
        )


def summarise_scan(scan_df: DataFrame) -> DataFrame:
    """Return each document's most probable confirmed ``license`` (or ``unknown``) and all its confirmed ``families``."""
    confirmed_df = scan_df.selectExpr(
        "*", "filter(notices, notice -> notice.confirmed) AS found"
    )
    candidates_expr = "transform(found, each -> struct(each.probability, each.family, each.similarity, each.start, each.end))"
    return confirmed_df.selectExpr(
        "*", f"array_max({candidates_expr}) AS best"
    ).selectExpr(
        "doc_id",
        f"coalesce(best.family, '{UNKNOWN}') AS license",
        "best.probability",
        "best.similarity",
        "best.start AS notice_start",
        "best.end AS notice_end",
        "array_join(array_sort(array_distinct(found.family)), ',') AS families",
        "size(found) AS n_confirmed",
        "size(notices) - size(found) AS n_unconfirmed",
    )


def _flatten_paragraphs(paragraphs: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    return flatten_bytes(pa.array(paragraphs, pa.string()))


def _ngrams(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return unigram and bigram hashes and their paragraph indices. Words are letters only, so version numbers are ignored."""
    lowercased = lower_ascii(data)
    words = find_words(
        lowercased, bounds, in_range(lowercased, "a", "z") | (lowercased >= 0x80)
    )
    rows = get_segment_ids(words.bounds)
    same_paragraph = rows[1:] == rows[:-1]
    bigrams = extend_hashes(words.hashes[:-1], words.hashes[1:])[same_paragraph]
    return np.concatenate([words.hashes, bigrams]), np.concatenate(
        [rows, rows[1:][same_paragraph]]
    )


def _sample_paragraphs(docs: DataFrame, sample_size: int) -> list[str]:
    sampled_df = docs.where(
        f"pmod(xxhash64(text), {docs.count() // sample_size + 1}) = 0"
    )
    lines = sampled_df.selectExpr(
        "explode(split(make_valid_utf8(CAST(text AS STRING)), '\\n')) AS line"
    )
    valid_lines = lines.where(
        f"length(line) BETWEEN 1 AND {_MAX_EXAMPLE_LENGTH}"
    ).distinct()
    return [row.line for row in valid_lines.orderBy(xxhash64("line")).take(sample_size)]


def _augment_template(
    template: str, paragraphs: Sequence[str], rng: random.Random
) -> str:
    """Simulate a real-world notice by randomly dropping words and sometimes embedding the template in a paragraph."""
    words = [word for word in template.split() if rng.random() > 0.03]
    context_words = (
        rng.choice(paragraphs).split() if paragraphs and rng.random() < 0.4 else []
    )
    insert_idx = rng.randint(0, len(context_words))
    return " ".join([*context_words[:insert_idx], *words, *context_words[insert_idx:]])


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _fit_regression(
    features: _SparseBinaryMatrix, labels: np.ndarray, shape: tuple[int, int]
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and bias with full-batch Adam, minimising cross-entropy plus a small L2 penalty."""
    features_t = features.transposed(shape[0])
    targets = np.eye(shape[1])[labels]
    parameters, first_moment, second_moment = np.zeros((3, shape[0] + 1, shape[1]))
    for step in range(1, _TRAINING_STEPS + 1):
        errors = _softmax(features @ parameters + parameters[-1]) - targets
        gradient = np.vstack(
            [features_t @ errors + 0.1 * parameters[:-1], errors.sum(axis=0)]
        ) / len(labels)
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        parameters -= (
            0.3
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-4)
        )
    return parameters[:-1], parameters[-1]


def _calibrate(logits: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    """Grid-search for the logit scale and last-class shift that maximise the likelihood of ``labels``."""

    def loss(calibration: tuple[float, np.ndarray]) -> float:
        return -np.log(
            _softmax(calibration[0] * logits + calibration[1])[
                np.arange(len(labels)), labels
            ]
        ).sum()

    shifts = np.outer(np.linspace(-3, 3, 13), np.eye(logits.shape[1])[-1])
    return min(itertools.product(np.geomspace(0.5, 2, 13), shifts), key=loss)
