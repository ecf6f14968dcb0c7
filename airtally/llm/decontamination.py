"""Benchmark decontamination: detect benchmark passages in documents to prevent test set leakage."""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.functions.sql import derive
from airtally.llm import spans
from airtally.llm.frames import apply_preserving_columns
from airtally.llm.kernels import to_utf8_bytes, with_kernel_columns
from airtally.llm.wu_manber import WuManber
from airtally.operators.lineage import Measured, checkpoint

WINDOW_WORDS = 10

# Amount of benchmark text that is indexed and sent to each task per pass.
BLOCK_BYTES = 8 * 1024 * 1024

# Lowercases A-Z and maps non-alphanumeric ASCII characters to spaces.
_WORD_TRANSLATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
).lower()
_UNKNOWN_WORD_ID = 0


def find_benchmark_passages(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    window_words: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Annotate each document with its n-gram overlap with the benchmark items (``item_id``, ``text``).

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter.
    Matching ignores ASCII case and punctuation. Adds or replaces the columns ``n_words``, ``passages``
    (word spans covered by matching windows, end exclusive), ``n_hit`` (the number of words in those
    spans), ``item_ids`` (distinct, sorted as strings) and ``contaminated``.

    Each row is searched in full and independently, so ids may be null or duplicated, and documents
    are never shuffled. Null text in either input is treated as empty, as is a null item id. An empty
    benchmark matches nothing. A benchmark larger than ``block_bytes`` takes one pass per block.
    """
    annotated_df = derive(
        documents_df,
        passages="CAST(array() AS ARRAY<STRUCT<start: INT, end: INT>>)",
        item_ids="CAST(array() AS ARRAY<STRING>)",
    )
    for block_index, items in enumerate(
        _iter_benchmark_blocks(benchmark_df, block_bytes)
    ):
        index = WindowIndex(items, window_words)
        searched_df = with_kernel_columns(
            checkpoint(annotated_df) if block_index else annotated_df,
            index.search,
            index.SCHEMA,
        )
        annotated_df = derive(
            searched_df,
            passages=spans.merge_spans("concat(passages, _passages)"),
            item_ids="array_sort(array_union(item_ids, _item_ids))",
        ).drop("_passages", "_item_ids")
    return derive(
        annotated_df,
        n_hit="aggregate(passages, 0L, (total, passage) -> total + passage.end - passage.start)",
        contaminated="size(item_ids) > 0",
    )


def drop_contaminated(
    documents_df: DataFrame, benchmark_df: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop documents flagged by ``find_benchmark_passages`` and return the rest unchanged."""
    return apply_preserving_columns(
        documents_df,
        lambda df: find_benchmark_passages(df, benchmark_df, window_words).filter(
            "NOT contaminated"
        ),
    )


class WindowIndex:
    """A search index over the word windows of benchmark items.

    Each window length has its own Wu-Manber tables, so short items do not limit the shifts of longer ones.
    """

    SCHEMA = "n_words BIGINT, _passages ARRAY<STRUCT<start: INT, end: INT>>, _item_ids ARRAY<STRING>"

    def __init__(self, items: Iterable[tuple[str, bytes]], window_words: int):
        self._numbers: dict[bytes, int] = {}
        self._item_ids: list[str] = []
        windows_by_length = defaultdict(list)
        for item_id, text in items:
            word_ids = [
                self._numbers.setdefault(word, len(self._numbers) + 1)
                for word in _split_words(text)
            ]
            if length := min(window_words, len(word_ids)):
                windows = np.lib.stride_tricks.sliding_window_view(
                    np.array(word_ids, np.int32), length
                )
                windows_by_length[length].append(
                    (windows, np.full(len(windows), len(self._item_ids), np.int32))
                )
                self._item_ids.append(item_id)
        self._windows = [
            _FixedLengthWindows(*map(np.concatenate, zip(*parts)))
            for parts in windows_by_length.values()
        ]

    def search(self, texts: list[bytes]) -> list[tuple]:
        """Return the word count, matched word spans and matching item ids for each text."""
        # Append an unknown word as a sentinel so that no window matches across two texts.
        encoded_texts = [
            np.fromiter(
                map(
                    self._numbers.get,
                    [*_split_words(text), b""],
                    repeat(_UNKNOWN_WORD_ID),
                ),
                np.int32,
            )
            for text in texts
        ]
        offsets = np.cumsum([0, *map(len, encoded_texts)])
        word_ids = np.concatenate(encoded_texts)

        match_mask = np.zeros(len(word_ids), bool)
        matched_items = [set() for _ in texts]
        for windows in self._windows:
            for starts, window_indices in windows.searcher.find(word_ids):
                for offset in range(windows.searcher.length):
                    match_mask[starts + offset] = True
                text_indices = np.searchsorted(offsets, starts, "right") - 1
                for text_index, window_index in set(
                    zip(text_indices.tolist(), window_indices.tolist())
                ):
                    matched_items[text_index].update(windows.items_of(window_index))

        passages = [[] for _ in texts]
        matched_spans = np.flatnonzero(np.diff(match_mask, prepend=False)).reshape(
            -1, 2
        )
        for span, text_index in zip(
            matched_spans, np.searchsorted(offsets, matched_spans[:, 0], "right") - 1
        ):
            passages[text_index].append(tuple((span - offsets[text_index]).tolist()))
        return [
            (
                len(encoded_text) - 1,
                text_passages,
                [self._item_ids[item_index] for item_index in item_indices],
            )
            for encoded_text, text_passages, item_indices in zip(
                encoded_texts, passages, matched_items
            )
        ]


class _FixedLengthWindows:
    """Distinct windows of a single length, each mapped to the items that contain it."""

    def __init__(self, windows: np.ndarray, item_indices: np.ndarray):
        distinct_windows, window_indices, counts = np.unique(
            windows, axis=0, return_inverse=True, return_counts=True
        )
        self.searcher = WuManber(distinct_windows)
        self._items = item_indices[np.argsort(window_indices.ravel())]
        self._offsets = np.concatenate(([0], np.cumsum(counts)))

    def items_of(self, window_index: int) -> list[int]:
        return self._items[
            self._offsets[window_index] : self._offsets[window_index + 1]
        ].tolist()


def _split_words(text: bytes) -> list[bytes]:
    return bytes(text).translate(_WORD_TRANSLATION_TABLE).split()


def _iter_benchmark_blocks(benchmark_df: DataFrame, block_bytes: int) -> Iterator[list]:
    """Yield the distinct items, hash-partitioned into one or more blocks of about ``block_bytes``."""
    item_id = F.expr("coalesce(string(item_id), '') AS item_id")
    items = Measured.of(
        benchmark_df.select(item_id, to_utf8_bytes("text").alias("text")).distinct(),
        "length(text) + 16",
    )
    n_blocks = max(1, math.ceil(items.n_bytes / block_bytes))
    for block_index in range(n_blocks):
        yield items.rows.filter(
            f"pmod(xxhash64(item_id, text), {n_blocks}) = {block_index}"
        ).collect()
