"""Quality filtering with fixed base rules, then an interpretable decision list learned from labels."""

import string
from collections import Counter
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.functions.sql import aggregate, derive, project
from airtally.llm.decision_list import DecisionList, learn_decision_list
from airtally.llm.frames import sample_distinct_keys, apply_preserving_columns
from airtally.llm.kernels import with_kernel_columns

MAX_EXAMPLES = 20_000

BASE_FAILURE_CONDITION = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"

# Features that learned rules can set thresholds on.
FEATURES = {
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "punctuation_share": "n_punctuation / greatest(word_chars, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "digit_share": "n_digits / greatest(word_chars, 1)",
    "repeated_word_share": "n_repeat_words / greatest(n_words, 1)",
    "repeated_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "distinct_word_share": "n_distinct_words / greatest(n_words, 1)",
    "mean_word_length": "word_chars / greatest(n_words, 1)",
    "words_per_line": "n_words / greatest(n_lines, 1)",
    "words": "double(n_words)",
}

_SYMBOLS = b"#*$%&|<>"
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


class TextStatistics(NamedTuple):
    """Counts for a single text. Words are split on ASCII whitespace, and blank lines are ignored.

    ``n_dup_lines`` counts lines that duplicate an earlier line. ``n_repeat_words`` counts words covered
    by a repeated word trigram. Capital, digit and punctuation counts are ASCII-only.
    """

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    n_lines: int
    n_distinct_words: int
    n_capitals: int
    n_digits: int
    n_punctuation: int


def with_statistics(documents: DataFrame) -> DataFrame:
    """Add ``TextStatistics`` columns computed over each full text, and the ``base_failed`` flag."""
    schema = ", ".join(f"{name} BIGINT" for name in TextStatistics._fields)
    stats_df = with_kernel_columns(
        documents,
        lambda texts: [_compute_text_statistics(text) for text in texts],
        schema,
    )
    return derive(stats_df, base_failed=BASE_FAILURE_CONDITION)


def learn_quality_rules(
    documents: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> DecisionList:
    """Learn rules that reject documents with quality 0 in ``labels`` (``doc_id``, ``quality``).

    Training uses at most ``max_examples`` labelled documents, minus any that fail the base rules.
    Null ids and labels are ignored, and conflicting labels resolve to the lowest value.
    No rules are learned unless both classes are present.
    """
    labels = labels.select("doc_id", "quality").dropna()
    sampled_df = labels.join(
        F.broadcast(sample_distinct_keys(labels, "doc_id", max_examples)), "doc_id"
    )
    targets_df = aggregate(sampled_df, "doc_id", rejected="min(int(quality)) = 0")
    labelled_df = with_statistics(
        documents.select("doc_id", "text").join(F.broadcast(targets_df), "doc_id")
    )
    features_df = project(
        labelled_df.filter("NOT base_failed"), "doc_id", "rejected", **FEATURES
    ).distinct()
    table = (
        features_df.orderBy(F.hash("doc_id"), *features_df.columns)
        .limit(max_examples)
        .toArrow()
    )
    examples = {name: table[name].to_numpy() for name in FEATURES}
    return learn_decision_list(examples, table["rejected"].to_numpy())


def evaluate_quality(documents: DataFrame, rules: DecisionList) -> DataFrame:
    """Add text statistics, ``base_failed``, ``rule`` (the rejecting learned rule, if any) and ``kept``.

    Each row is evaluated independently on its full text, so ids may be null or duplicated and there is
    no shuffle. Null or empty text has all-zero counts and fails the base rules. Existing columns with
    the same names are overwritten. Empty input returns an empty result.
    """
    evaluated_df = derive(
        with_statistics(documents),
        rule=f"IF(base_failed, NULL, {rules.first_match(FEATURES)})",
    )
    return derive(evaluated_df, kept="NOT base_failed AND rule IS NULL")


def drop_low_quality(documents: DataFrame, rules: DecisionList) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with their original columns unchanged."""
    return apply_preserving_columns(
        documents, lambda df: evaluate_quality(df, rules).filter("kept")
    )


def _compute_text_statistics(text: bytes) -> TextStatistics:
    def count_bytes(byte_values: bytes) -> int:
        return len(text) - len(text.translate(None, byte_values))

    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return TextStatistics(
        n_words=len(words),
        word_chars=len(text)
        - count_bytes(string.whitespace.encode() + _CONTINUATION_BYTES),
        n_symbols=count_bytes(_SYMBOLS),
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=_count_repeated_words(words),
        n_lines=len(lines),
        n_distinct_words=len(set(words)),
        n_capitals=count_bytes(string.ascii_uppercase.encode()),
        n_digits=count_bytes(string.digits.encode()),
        n_punctuation=count_bytes(string.punctuation.encode()),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    trigrams = list(map(b" ".join, zip(words, words[1:], words[2:])))
    trigram_counts = Counter(trigrams)
    if len(trigram_counts) == len(trigrams):
        return 0
    is_repeated = (
        np.fromiter(map(trigram_counts.get, trigrams), np.int64, len(trigrams)) > 1
    )
    return int(np.count_nonzero(np.convolve(is_repeated, np.ones(3))))
