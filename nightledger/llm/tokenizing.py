"""Batch tokenization that encodes each distinct word only once.

Token ids are *packed* into one binary value per text, as little-endian unsigned 32-bit integers.
Unpack a value with ``numpy.frombuffer(value, "<u4")``.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from nightledger.llm.ragged import to_binary_array, lengths_to_bounds, flatten_bytes

ID_TYPE = np.dtype("<u4")
# Tokenizers require valid UTF-8, so replace invalid byte sequences with U+FFFD.
VALID_TEXT = "CAST(make_valid_utf8(coalesce(CAST(text AS STRING), '')) AS BINARY)"
SLICE_BYTES = 8 << 20

# Lookup table of leading bytes that can never start a whitespace character.
_BEGINS_NON_SPACE = (np.arange(256) > ord(" ")) & ~np.isin(
    np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3]
)
_WORDS_PER_PHRASE = 64


def get_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


class WordCache:
    """Caches up to ``max_bytes`` of words and their ids for a byte-level encoder with the GPT-2 split pattern.

    With that pattern, a space followed by a non-space always starts a new match, regardless of context.
    Texts are split there, and only cache misses are concatenated and passed to ``encode_phrases``.
    ``token_lengths`` holds each token's byte length, used to map the resulting ids back to their words.
    """

    def __init__(
        self,
        encode_phrases: Callable[[list[str]], np.ndarray],
        token_lengths: np.ndarray,
        max_bytes: int = 80 << 20,
    ) -> None:
        self._encode_phrases = encode_phrases
        self._token_lengths = token_lengths
        self._most_bytes = max_bytes
        self._known: list[tuple[pa.Array, pa.Array]] = []

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text."""
        data, bounds = flatten_bytes(texts)
        is_boundary = _mark_word_starts(data, bounds)
        is_boundary[bounds] = True
        word_bounds = np.flatnonzero(is_boundary)
        words = to_binary_array(data, word_bounds).dictionary_encode()
        ids, id_bounds = flatten_bytes(
            self._ids_of(words.dictionary).take(words.indices)
        )
        return to_binary_array(ids, id_bounds[np.searchsorted(word_bounds, bounds)])

    def _ids_of(self, words: pa.Array) -> pa.Array:
        while (
            sum(keys.nbytes + ids.nbytes for keys, ids in self._known)
            > self._most_bytes
        ):
            self._known.pop()
        cached_words = pa.chunked_array([keys for keys, _ in self._known], pa.binary())
        word_indices = (
            pc.index_in(cached_words, value_set=words).fill_null(-1).to_numpy()
        )
        hit_positions = []
        cached_ids = []
        is_new = np.ones(len(words), bool)
        for _, ids in self._known:
            chunk_indices = word_indices[: len(ids)]
            word_indices = word_indices[len(ids) :]
            hits = np.flatnonzero(chunk_indices >= 0)
            hit_positions.append(chunk_indices[hits])
            cached_ids.append(ids.take(hits))
            is_new[hit_positions[-1]] = False
        new_words = words.filter(is_new)
        new_ids = self._encode_words(new_words)
        if len(new_words):
            self._known.append((new_words, new_ids))
        order = np.argsort(np.concatenate([*hit_positions, np.flatnonzero(is_new)]))
        return pa.concat_arrays([*cached_ids, new_ids]).take(order)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        data, bounds = flatten_bytes(words)
        is_phrase_start = ~_mark_word_starts(data, bounds)[bounds]
        is_phrase_start[::_WORDS_PER_PHRASE] = True
        ids = self._encode_phrases(
            to_binary_array(data, bounds[is_phrase_start]).cast(pa.string()).to_pylist()
        )
        return to_binary_array(
            ids, np.searchsorted(lengths_to_bounds(self._token_lengths[ids]), bounds)
        )


def _mark_word_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return a mask of length ``len(data) + 1`` marking spaces followed by a non-space in the same text."""
    starts = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    starts[spaces] = _BEGINS_NON_SPACE[data[spaces + 1]]
    starts[bounds - 1] = False
    return starts


class DocumentTokenizer:
    """Tokenizer that loads a ``tokenizers`` definition file and appends ``end_id`` to each document.

    Special-token strings are encoded as ordinary text, so documents cannot inject special tokens.
    """

    def __init__(self, path: str | Path, end_id: int = 0) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        self.end_id = end_id

    @property
    def largest_id(self) -> int:
        return max(
            self.end_id, *Tokenizer.from_str(self._definition).get_vocab().values()
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text, including the end id. Nulls are treated as empty."""
        if self._cache:
            ids = self._cache.encode(texts)
        else:
            id_lists = self._id_lists(texts.cast(pa.string()).fill_null("").to_pylist())
            ids = pa.array(
                [np.array(id_list, ID_TYPE).tobytes() for id_list in id_lists],
                pa.binary(),
            )
        return pc.binary_join_element_wise(
            ids, np.array(self.end_id, ID_TYPE).tobytes(), b""
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable parallelism by default because Spark gives each task one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _cache(self) -> WordCache | None:
        if not _is_plain_byte_level(json.loads(self._definition)):
            return None
        vocabulary = self._tokenizer.get_vocab()
        lengths = np.zeros(max(vocabulary.values()) + 1, np.int32)
        lengths[list(vocabulary.values())] = list(map(len, vocabulary))
        return WordCache(
            lambda phrases: np.fromiter(
                chain.from_iterable(self._id_lists(phrases)), ID_TYPE
            ),
            lengths,
        )

    def _id_lists(self, texts: list[str]) -> Iterator[list[int]]:
        for start in range(0, len(texts), 64):
            encodings = self._tokenizer.encode_batch_fast(
                texts[start : start + 64], add_special_tokens=False
            )
            yield from (encoding.ids for encoding in encodings)


def _is_plain_byte_level(definition: dict) -> bool:
    """Check that a tokenizer only splits by the GPT-2 pattern and merges bytes, as :class:`WordCache` requires."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer["add_prefix_space"] or definition["normalizer"])
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and all(token["special"] for token in definition["added_tokens"])
    )
