"""A byte-level BPE vocabulary that encodes pre-tokens (pieces) to token ids and decodes ids to bytes."""

import base64
import heapq
import os
from collections.abc import Mapping
from functools import cached_property
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# Pieces up to this size are batched, with one vectorised pass per merge. Longer pieces each use a heap.
_SHORT_PIECE_BYTES = 48
_NO_MERGE = np.iinfo(np.int32).max


class Vocabulary:
    """BPE tokens indexed by rank. A token's rank is its id, and the lowest-rank merge is applied first."""

    def __init__(self, name: str, ranks: Mapping[bytes, int]):
        self.name = name
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(tokens_by_id.get, range(max(tokens_by_id) + 1)), pa.binary()
        )
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        merges = {
            ranks[token[:split]] * len(self._tokens) + ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(list(merges), dtype="int64")
        self._merged_ids = np.array([*merges.values(), _NO_MERGE])

    @classmethod
    def load(cls, name: str, directory: str | None = None) -> "Vocabulary":
        """Load the local file ``<name>.tiktoken`` from ``directory``, defaulting to ``$TOKENIZER_DIR``."""
        lines = (
            Path(directory or os.environ["TOKENIZER_DIR"], f"{name}.tiktoken")
            .read_bytes()
            .splitlines()
        )
        entries = (line.split() for line in lines if line)
        return cls(
            name, {base64.b64decode(token): int(rank) for token, rank in entries}
        )

    def encode(self, pieces: pa.BinaryArray) -> pa.ListArray:
        """Return the token ids of each piece. Pieces must be non-empty."""
        sizes = pc.binary_length(pieces).to_numpy()
        exact_ids = pc.index_in(pieces, self._tokens).fill_null(-1).to_numpy()
        short_indices = np.flatnonzero((exact_ids < 0) & (sizes <= _SHORT_PIECE_BYTES))
        parts = [(np.flatnonzero(exact_ids >= 0), exact_ids[exact_ids >= 0])]
        parts += self._merge_side_by_side(short_indices, pieces.take(short_indices))
        for piece_index in np.flatnonzero(
            (exact_ids < 0) & (sizes > _SHORT_PIECE_BYTES)
        ):
            ids = self._merge_with_heap(pieces[piece_index].as_py())
            parts.append((np.full(len(ids), piece_index), ids))
        piece_indices, ids = map(np.concatenate, zip(*parts))
        offsets = np.concatenate(
            ([0], np.cumsum(np.bincount(piece_indices, minlength=len(pieces))))
        )
        return pa.ListArray.from_arrays(
            offsets, ids[np.argsort(piece_indices, kind="stable")].astype(np.int32)
        )

    def decode(self, id_lists: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of token ids to bytes. A null list, or one with a null or unknown id, yields null."""
        ids = id_lists.values
        in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._tokens)))
        tokens = pa.ListArray.from_arrays(
            id_lists.offsets, self._tokens.take(pc.if_else(in_range, ids, None))
        )
        return pc.if_else(id_lists.is_valid(), pc.binary_join(tokens, b""), None)

    def _merge_side_by_side(
        self, piece_indices: np.ndarray, pieces: pa.BinaryArray
    ) -> list[tuple]:
        """Apply every piece's lowest-rank merge in each vectorised pass, emitting pieces with no merges left."""
        sizes = pc.binary_length(pieces).to_numpy()
        ids = self._byte_ids[
            np.frombuffer(pieces.buffers()[2] or b"", np.uint8, sizes.sum())
        ]
        finished = []
        while len(piece_indices):
            ends = np.cumsum(sizes)
            merged_ids = self._merged_ids[
                self._pairs.get_indexer(ids * len(self._tokens) + np.roll(ids, -1))
            ]
            merged_ids[ends - 1] = _NO_MERGE
            merge_positions = (
                np.minimum.reduceat(
                    merged_ids << 32 | np.arange(len(ids)), ends - sizes
                )
                & 0xFFFFFFFF
            )
            can_merge = merged_ids[merge_positions] != _NO_MERGE
            active_mask = np.repeat(can_merge, sizes)
            finished.append(
                (
                    np.repeat(piece_indices[~can_merge], sizes[~can_merge]),
                    ids[~active_mask],
                )
            )
            merge_positions = merge_positions[can_merge]
            ids[merge_positions] = merged_ids[merge_positions]
            active_mask[merge_positions + 1] = False
            ids = ids[active_mask]
            piece_indices = piece_indices[can_merge]
            sizes = sizes[can_merge] - 1
        return finished

    def _merge_with_heap(self, piece: bytes) -> np.ndarray:
        size = len(piece)
        token_ends = list(range(1, size + 1))
        prev_starts = list(range(-1, size))
        heap = []

        def push_candidate(start: int) -> None:
            if start >= 0 and (middle := token_ends[start]) < size:
                if (
                    rank := self._ranks.get(piece[start : token_ends[middle]])
                ) is not None:
                    heapq.heappush(heap, (rank, start, middle, token_ends[middle]))

        for start in range(size):
            push_candidate(start)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if token_ends[start] == middle and token_ends[middle] == end:
                token_ends[start], token_ends[middle], prev_starts[end] = (
                    end,
                    None,
                    start,
                )
                push_candidate(prev_starts[start])
                push_candidate(start)
        return np.array(
            [
                self._ranks[piece[start:end]]
                for start, end in enumerate(token_ends)
                if end
            ]
        )

    @cached_property
    def _ranks(self) -> dict[bytes, int]:
        return {token: rank for rank, token in enumerate(self._tokens.to_pylist())}
