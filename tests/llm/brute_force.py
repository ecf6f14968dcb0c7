"""Brute-force reference implementations of the corpus operators, written for clarity over speed."""

import base64
import hashlib
import os
import re
from collections import Counter
from functools import cache
from itertools import combinations
from pathlib import Path

import tiktoken

from airtally.llm.pretokens import SPLIT_PATTERN


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def word_ngrams(words: list[str], n: int) -> list[tuple]:
    n = min(n, len(words))
    return [tuple(words[i : i + n]) for i in range(len(words) - n + 1)] if words else []


def find_near_duplicates(
    texts: dict[int, str | None], shingle_size: int, threshold_pct: int
) -> list[tuple]:
    """Compare all pairs and return each document's id, shingle count, component id and keep flag."""
    shingles = {
        i: set(word_ngrams(split_on_whitespace(ascii_lower(text)), shingle_size))
        for i, text in texts.items()
    }
    components = {i: {i} for i in texts}
    for a, b in combinations(shingles, 2):
        min_size, max_size = sorted((len(shingles[a]), len(shingles[b])))
        if (
            components[a] is not components[b]
            and 100 * min_size >= threshold_pct * max_size > 0
        ):
            n_shared = len(shingles[a] & shingles[b])
            if 100 * n_shared >= threshold_pct * (min_size + max_size - n_shared):
                components |= dict.fromkeys(
                    merged := components[a] | components[b], merged
                )
    return sorted(
        (i, len(shingles[i]), min(components[i]), i == min(components[i]))
        for i in texts
    )


def compute_benchmark_overlap(
    texts: dict[int, str | None], items: list[tuple], ngram_size: int = 10
) -> list[tuple]:
    """Return each document's id, word count, matched word count and sorted matching benchmark item ids."""

    def split_words(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    item_ids_by_ngram = {}
    for item_id, text in items:
        for ngram in word_ngrams(split_words(text), ngram_size):
            item_ids_by_ngram.setdefault(ngram, set()).add(
                "" if item_id is None else str(item_id)
            )
    rows = []
    for doc_id, text in texts.items():
        words = split_words(text)
        matched_positions = set()
        matched_item_ids = set()
        for length in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + length])
                ):
                    matched_positions.update(range(start, start + length))
                    matched_item_ids |= item_ids
        rows.append(
            (doc_id, len(words), len(matched_positions), sorted(matched_item_ids))
        )
    return sorted(rows)


def compute_base_statistics(text: str | None) -> tuple:
    """Return word, word-character, symbol, repeated-line and repeated-word counts, and the base reject flag."""
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            i + k
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for k in range(3)
        }
    )
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        n_repeated,
        len(words) < 50 or 100 * n_repeated > 50 * len(words),
    )


@cache
def tokenizer(name: str) -> tiktoken.Encoding:
    lines = (
        Path(os.environ["TOKENIZER_DIR"], f"{name}.tiktoken").read_bytes().splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def base_secrets(text: str | None) -> list[tuple]:
    """Return secret spans as ``(kind, start, end)``, ordered by start offset and then kind."""
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *m.span())
        for m in re.finditer(assignment_pattern, text or "", re.I | re.A)
        if len(m[2]) >= 6
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text or "")
        if len(m[0]) >= 20
    ]
    spans += [
        ("hex", *m.span())
        for m in re.finditer("[0-9a-f]+", text or "")
        if len(m[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def base_personal_data(text: str | None) -> list[tuple]:
    """Return PII spans as ``(kind, start, end)``, ordered by kind and then start offset."""

    def extract_digits(value: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_valid_card(value: str) -> bool:
        luhn_sum = sum(
            sum(divmod(d * (1 + i % 2), 10))
            for i, d in enumerate(reversed(extract_digits(value)))
        )
        return 16 <= len(extract_digits(value)) <= 19 and luhn_sum % 10 == 0

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: all(float(octet) <= 255 for octet in value.split(".")),
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def summarize_spans(spans: list[tuple], kinds: tuple[str, ...]) -> tuple:
    """Return the span count for each kind, followed by the SHA-256 digest of the span list."""
    counts = Counter(kind for kind, _, _ in spans)
    return *(counts[kind] for kind in kinds), sha256(
        ",".join(":".join(map(str, span)) for span in spans)
    )
