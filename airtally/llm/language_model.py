"""A naive Bayes language identification model over hashed byte trigrams."""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from airtally.functions.sql import aggregate, array, literal, project
from airtally.llm.frames import hash_fraction
from airtally.llm.kernels import limit_arrow_batch_size, to_utf8_bytes

EXAMPLES_PER_LANGUAGE = 20_000

# The model is sent to every task and takes 256 KiB per language.
MAX_LANGUAGES = 512

_HASH_BITS = 16
_POOLED_SMOOTHING_WEIGHT = 0.01

# Lowercases ASCII letters and maps all other ASCII characters to spaces.
_LETTER_TRANSLATION_TABLE = bytes(
    b if b > 127 or chr(b).isalpha() else 32 for b in range(256)
).lower()


@dataclass(frozen=True)
class TextModel:
    """The log probability of each hashed trigram (rows) in each of the ``languages`` (columns)."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    def log_likelihoods(self, text: bytes) -> np.ndarray | None:
        """Return the full text's log-likelihood per language, or None if it has no letters.

        Scores are shifted so that the maximum is 0. Each byte is part of three trigrams, so the sum
        is divided by three to count it once.
        """
        trigrams, counts = np.unique(_hash_trigrams(text), return_counts=True)
        if not len(trigrams):
            return None
        scores = counts @ self.log_probabilities[trigrams] / 3
        return scores - scores.max()


def train_text_model(
    documents: DataFrame, examples_per_language: int = EXAMPLES_PER_LANGUAGE
) -> TextModel:
    """Train the model on a hash-based sample of about ``examples_per_language`` full texts per ``lang``.

    Rows without a language or a text contribute no trigrams. If no row has a language, the model's
    only language is ``und``.
    """
    labelled = project(documents, "doc_id", "text", lang="lower(trim(lang))").filter(
        "lang <> ''"
    )
    doc_counts = dict(
        aggregate(labelled, "lang", n="count(*)")
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
    if not doc_counts:
        return TextModel(("und",), np.zeros((1 << _HASH_BITS, 1), np.float32))

    indexed = project(
        labelled,
        "*",
        language=f"int(array_position({array(map(literal, doc_counts))}, lang)) - 1",
    )
    sample_fractions = array(
        literal(examples_per_language / n) for n in doc_counts.values()
    )
    sample = indexed.filter(f"{hash_fraction('doc_id')} < {sample_fractions}[language]")
    texts = limit_arrow_batch_size(sample).select("language", to_utf8_bytes("text"))
    partial_counts = texts.mapInArrow(
        _count_trigrams, "language BIGINT, trigram BIGINT, n BIGINT"
    )
    totals = aggregate(partial_counts, "language", "trigram", n="sum(n)").toArrow()

    counts = np.zeros((1 << _HASH_BITS, len(doc_counts)))
    counts[totals["trigram"].to_numpy(), totals["language"].to_numpy()] = totals[
        "n"
    ].to_numpy()
    frequencies = counts / np.maximum(counts.sum(axis=0), 1)
    # Smooth towards the pooled distribution so that a trigram unseen in training favours no language.
    pooled = frequencies.mean(axis=1, keepdims=True) + 1e-9
    smoothed = (
        1 - _POOLED_SMOOTHING_WEIGHT
    ) * frequencies + _POOLED_SMOOTHING_WEIGHT * pooled
    return TextModel(tuple(doc_counts), np.log(smoothed).astype(np.float32))


def _count_trigrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts_by_language = defaultdict(lambda: np.zeros(1 << _HASH_BITS, np.int64))
    for batch in batches:
        for language, text in zip(*batch.to_pydict().values()):
            np.add.at(counts_by_language[language], _hash_trigrams(text), 1)
    for language, counts in counts_by_language.items():
        trigrams = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "language": np.full(len(trigrams), language),
                "trigram": trigrams,
                "n": counts[trigrams],
            }
        )


def _hash_trigrams(text: bytes) -> np.ndarray:
    words = text.translate(_LETTER_TRANSLATION_TABLE).split()
    byte_values = np.frombuffer(b" ".join([b"", *words, b""]), np.uint8).astype(
        np.uint32
    )
    packed = byte_values[:-2] << 16 | byte_values[1:-1] << 8 | byte_values[2:]
    return packed * np.uint32(0x9E3779B1) >> (32 - _HASH_BITS)
