"""A blocked Bloom filter (Putze, Sanders and Singler, 2007), stored as a DataFrame with one row per block."""

import math
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.functions.sql import aggregate, derive
from airtally.operators.lineage import Measured, checkpoint

BITS_PER_KEY = 16
MAX_FILTER_BYTES = 64 * 1024 * 1024

# Each block holds eight 64-bit words, and a key sets one bit in each word.
_WORD_COLUMNS = tuple(f"_word_{i}" for i in range(8))
_BLOCK_BYTES = 8 * len(_WORD_COLUMNS)


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A Bloom filter that stores each key's bits in one block, so a probe is a single broadcast lookup."""

    blocks: DataFrame
    n_blocks: int

    @classmethod
    def of(
        cls,
        keys: DataFrame,
        key_column: str,
        n_keys: int,
        max_bytes: int = MAX_FILTER_BYTES,
    ) -> "BlockedBloomFilter":
        """Build a filter of at most ``max_bytes``. Exceeding its capacity only raises the false positive rate."""
        n_blocks = max(
            1, math.ceil(min(n_keys * BITS_PER_KEY / 8, max_bytes) / _BLOCK_BYTES)
        )
        word_aggs = {
            word: f"bit_or({_bit_mask_expr(key_column, word)})"
            for word in _WORD_COLUMNS
        }
        return cls(
            checkpoint(
                aggregate(
                    _with_block_index(keys, key_column, n_blocks), "_block", **word_aggs
                )
            ),
            n_blocks,
        )

    def probe(self, df: DataFrame, key_column: str, output_column: str) -> DataFrame:
        """Add ``output_column``: false if the key is null or definitely absent, otherwise true."""
        joined_df = _with_block_index(df, key_column, self.n_blocks).join(
            F.broadcast(self.blocks), "_block", "left"
        )
        all_bits_set = " AND ".join(
            f"({word} & {_bit_mask_expr(key_column, word)}) <> 0"
            for word in _WORD_COLUMNS
        )
        probed_df = derive(
            joined_df,
            **{
                output_column: f"{key_column} IS NOT NULL AND coalesce({all_bits_set}, false)"
            },
        )
        return probed_df.drop("_block", *_WORD_COLUMNS)


def bloom_filter_join(
    df: DataFrame,
    lookup_table: Measured,
    on: str,
    how: Literal["semi", "anti", "left"],
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Join to a lookup table of any size using a Bloom pre-filter. Intended for joins where few rows match.

    Only the table's Bloom filter is broadcast. Rows that pass it go on to the exact hash join, which
    removes the false positives. The remaining rows are never shuffled.
    """
    probed_df = BlockedBloomFilter.of(
        lookup_table.rows, on, lookup_table.n_rows, max_filter_bytes
    ).probe(df, on, "_maybe")
    joined_df = probed_df.filter("_maybe").join(lookup_table.join_side, on, how)
    if how != "semi":
        joined_df = probed_df.filter("NOT _maybe").unionByName(
            joined_df, allowMissingColumns=True
        )
    return joined_df.drop("_maybe")


def _with_block_index(df: DataFrame, key_column: str, n_blocks: int) -> DataFrame:
    return derive(
        df, _block=f"pmod(xxhash64({_key_as_string(key_column)}), {n_blocks})"
    )


def _bit_mask_expr(key_column: str, word: str) -> str:
    return f"shiftleft(1L, int(shiftright(xxhash64({_key_as_string(key_column)}, 1), {6 * _WORD_COLUMNS.index(word)}) & 63))"


def _key_as_string(key_column: str) -> str:
    """Cast the key to a string so that equal integers of different widths have the same hash."""
    return f"string({key_column})"
