"""A blocked Bloom filter stored as a table, so it can scale beyond a single machine.

Each value hashes to one block of four 64-bit words and sets two bits per word. The filter is built
with a grouped ``bit_or`` and probed with an equi-join on the block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from nightledger.operators.frames import aggregate
from nightledger.schemas import COUNT, build_schema

_WORD_COLUMNS = ("word_0", "word_1", "word_2", "word_3")
# 2.5 bytes per value, including the block index, for a false positive rate of about 0.15%.
_VALUES_PER_BLOCK = 16
# About 60 MB in memory.
_MAX_BROADCAST_BLOCKS = 1 << 20
_ALL_BITS_SET = " AND ".join(
    f"(stored_{word} & {word}) <=> {word}" for word in _WORD_COLUMNS
)

# Maximum number of lookup values for which bloom_prefilter maintains its false positive rate.
PREFILTER_CAPACITY = _MAX_BROADCAST_BLOCKS * _VALUES_PER_BLOCK
BLOOM_SCHEMA = build_schema(
    blocks=COUNT, block=COUNT, **dict.fromkeys(_WORD_COLUMNS, COUNT)
)


def build_bloom_filter(
    df: DataFrame, column: str, capacity: int | None = None
) -> DataFrame:
    """Build a filter from the non-null values of ``column``, sized for ``capacity`` values (default: the row count)."""
    capacity = df.count() if capacity is None else capacity
    return _merge_bit_masks(
        _compute_bit_masks(df.select(column), column, capacity // _VALUES_PER_BLOCK + 1)
    )


def extend_bloom_filter(bloom: DataFrame, df: DataFrame, column: str) -> DataFrame:
    """Add values to the filter. Exceeding its capacity increases false positives but never causes false negatives."""
    return _merge_bit_masks(
        bloom.unionByName(
            _compute_bit_masks(df.select(column), column, _get_block_count(bloom)).drop(
                column
            )
        )
    )


def might_contain(
    bloom: DataFrame, df: DataFrame, column: str, output_col: str
) -> DataFrame:
    """Probe each distinct non-null value of ``column``. ``output_col`` is false only if it is definitely absent."""
    probes = _compute_bit_masks(
        df.select(column).distinct(), column, _get_block_count(bloom)
    )
    return probes.join(_alias_stored_words(bloom), "block", "left").selectExpr(
        column, f"{_ALL_BITS_SET} AS {output_col}"
    )


def bloom_prefilter(
    df: DataFrame, lookup_df: DataFrame, column: str, lookup_count: int
) -> DataFrame:
    """Filter ``df``, without shuffling it, to rows whose ``column`` may appear in ``lookup_df``.

    The result can include false positives. The filter is sized for ``lookup_count`` values, capped at
    16 million because it is broadcast. Beyond that, the false positive rate rises.
    """
    num_blocks = min(lookup_count // _VALUES_PER_BLOCK + 1, _MAX_BROADCAST_BLOCKS)
    bloom = _alias_stored_words(
        _merge_bit_masks(
            _compute_bit_masks(lookup_df.select(column), column, num_blocks)
        )
    )
    return (
        _compute_bit_masks(df, column, num_blocks)
        .join(bloom.hint("broadcast"), "block")
        .where(_ALL_BITS_SET)
        .select(df.columns)
    )


def _alias_stored_words(bloom: DataFrame) -> DataFrame:
    return bloom.selectExpr(
        "block", *(f"{word} AS stored_{word}" for word in _WORD_COLUMNS)
    )


def _get_block_count(bloom: DataFrame) -> int:
    first_row = bloom.first()
    return first_row.blocks if first_row else 1


def _compute_bit_masks(df: DataFrame, column: str, num_blocks: int) -> DataFrame:
    def bit_mask_expr(index: int) -> str:
        return f"shiftleft(1L, int(shiftrightunsigned(bits, {6 * index}) & 63))"

    hashed_df = df.where(f"{column} IS NOT NULL").selectExpr(
        "*", f"xxhash64('bits', {column}) AS bits"
    )
    return hashed_df.selectExpr(
        *df.columns,
        f"{num_blocks}L AS blocks",
        f"pmod(xxhash64({column}), {num_blocks}L) AS block",
        *(
            f"{bit_mask_expr(2 * index)} | {bit_mask_expr(2 * index + 1)} AS {word}"
            for index, word in enumerate(_WORD_COLUMNS)
        ),
    )


def _merge_bit_masks(bit_masks: DataFrame) -> DataFrame:
    return aggregate(
        bit_masks,
        ["blocks", "block"],
        *(f"bit_or({word}) AS {word}" for word in _WORD_COLUMNS),
    )
