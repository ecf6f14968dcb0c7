"""Split text into pre-tokens for BPE encoding, either whole or in chunks."""

import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import regex

from airtally.llm.vocabulary import Vocabulary

# Split pattern used by the public byte-level vocabularies. It covers any input and has no lookbehind.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and numbers added after Unicode 16, which tiktoken treats as symbols when splitting.
_POST_UNICODE_16_CHARS = (
    "\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2"
    "\ua7f1\uab6c-\uab6d\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7"
    "\U00010ed9-\U00010eee\U00011b0a\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f"
    "\U00012475-\U0001247f\U00012550-\U00012686\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3"
    "\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda\U00018d09-\U00018d20"
    "\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128\U0001b168"
    "\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96\U0001dfcd-\U0001dfff"
    "\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2\U0001e6e4-\U0001e6e5\U0001e6e7-\U0001e6ed"
    "\U0001e6f0-\U0001e6f4\U0001e6fe-\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead"
    "\U000323b0-\U00033479\U0003d000-\U0003fc3f"
)

# A match never depends on a character this far past its end.
_LOOKAHEAD_CHARS = 3
_SPLITTER = regex.compile(SPLIT_PATTERN)
_POST_UNICODE_16_PATTERN = re.compile(
    f"[{_POST_UNICODE_16_CHARS[0]}-{_POST_UNICODE_16_CHARS[-1]}](?<=[{_POST_UNICODE_16_CHARS}])"
)


def find_pretoken_ends(text: str) -> np.ndarray:
    """Return the end offset of each pre-token, in code points."""
    pretokens = _SPLITTER.findall(_mask_post_unicode_16_chars(text), concurrent=False)
    return np.cumsum(np.fromiter(map(len, pretokens), np.int64))


def find_chunk_boundaries(chunk: str) -> np.ndarray:
    """Return the boundaries that later text cannot change, assuming the chunk starts on a boundary."""
    ends = find_pretoken_ends(chunk)
    return np.concatenate(([0], ends[ends <= len(chunk) - _LOOKAHEAD_CHARS]))


def merge_chunk_boundaries(
    text: str, chunk_boundaries: Iterable[np.ndarray]
) -> np.ndarray:
    """Compute ``find_pretoken_ends(text)`` from ordered per-chunk boundaries, given as offsets into the text.

    A chunk may start inside a pre-token, so its first boundaries can be wrong. Once it shares a boundary
    with the preceding text, the rest are correct. If the overlap has no shared boundary, pre-tokens
    are matched one at a time until they realign with a chunk.
    """
    text = _mask_post_unicode_16_chars(text)
    ends, position = [np.empty(0, np.int64)], 0
    for boundaries in (*chunk_boundaries, np.array([len(text)])):
        while position < boundaries[-1]:
            index = np.searchsorted(boundaries, position)
            is_aligned = boundaries[index] == position
            ends.append(
                boundaries[index + 1 :]
                if is_aligned
                else [_SPLITTER.match(text, position).end()]
            )
            position = int(ends[-1][-1])
    return np.concatenate(ends)


class Pretokens:
    """Pre-tokens for a batch of texts, dictionary-encoded so that BPE runs once per distinct value."""

    def __init__(self, texts: list[str], pretoken_ends: list[np.ndarray]):
        data = "".join(texts).encode()
        is_first_byte = np.frombuffer(data + b" ", np.uint8) & 0xC0 != 0x80
        text_starts = np.cumsum([0, *map(len, texts)])
        boundaries = np.concatenate(
            [[0], *(start + ends for start, ends in zip(text_starts, pretoken_ends))]
        )
        offsets = np.flatnonzero(is_first_byte)[boundaries].astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        self._pieces = pa.Array.from_buffers(
            pa.binary(), len(offsets) - 1, buffers
        ).dictionary_encode()
        self._first_pieces = np.cumsum([0, *map(len, pretoken_ends)])

    @classmethod
    def of(cls, utf8_texts: list[bytes]) -> "Pretokens":
        """Pre-tokenize complete UTF-8 texts. Invalid bytes become replacement characters."""
        texts = [text.decode(errors="replace") for text in utf8_texts]
        return cls(texts, [find_pretoken_ends(text) for text in texts])

    def encode(self, vocabulary: Vocabulary) -> pa.ListArray:
        """Return the token ids of each text."""
        piece_ids = vocabulary.encode(self._pieces.dictionary).take(
            self._pieces.indices
        )
        return pa.ListArray.from_arrays(
            piece_ids.offsets.take(self._first_pieces), piece_ids.values
        )


def _mask_post_unicode_16_chars(text: str) -> str:
    """Mask post-Unicode 16 letters and numbers so that newer ``regex`` tables give the same boundaries."""
    return text if text.isascii() else _POST_UNICODE_16_PATTERN.sub("#", text)
