"""Personal data (PII) detection by weak supervision. Rows are processed only by built-in Spark functions.

Regex, gazetteer and context labelers vote on candidate spans. Spark counts the vote patterns over
the whole corpus, expectation-maximisation estimates each labeler's reliability from those counts, and
a logistic classifier trained on the resulting soft labels makes the final decision as a SQL expression.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from airtally.functions.sql import aggregate, array, derive, derive_once, let, literal
from airtally.llm import spans
from airtally.llm.frames import apply_preserving_columns
from airtally.llm.label_model import fit_classifier, fit_label_model
from airtally.llm.personal_kinds import PERSONAL_DATA_KINDS, LABELERS, PersonalDataKind
from airtally.operators.lineage import checkpoint

REDACTION_MARKER = "[PERSONAL]"

# Classifier features in addition to the span's kind and the labeler votes.
SPAN_FEATURES = {
    "after_label": r"span.before RLIKE '[:=] *\\z'",
    "starts_line": r"span.start = 0 OR endswith(span.before, '\n')",
    "inside_word": r"span.before RLIKE '[\\p{L}/_]\\z'",
}


@dataclass(frozen=True)
class SpanClassifier:
    """Logistic weights for kinds, votes and span features, plus the estimated labeler ``reliabilities``."""

    weights: tuple[float, ...]
    reliabilities: dict[str, float]

    def accepts(self, span: str) -> str:
        """Build the SQL predicate for accepting a span. A span with no positive vote is never accepted."""
        kind_weights = self.weights[: len(PERSONAL_DATA_KINDS)]
        signal_weights = self.weights[len(PERSONAL_DATA_KINDS) :]
        terms = [
            f"{literal(weight)} * {span}.signals[{i}]"
            for i, weight in enumerate(signal_weights)
        ]
        score = " + ".join(
            [f"{array(map(literal, kind_weights))}[{span}.kind]", *terms]
        )
        return f"array_contains(slice({span}.signals, 1, {len(LABELERS)}), 1) AND {score} > 0"


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and ``personal_data`` spans, using a classifier fitted on the input.

    A span has ``kind``, ``start``, ``end`` and ``is_base``. Spans are ordered by kind, then start, and
    spans of different kinds may overlap. Texts are read once, in full. A null or empty text has no
    spans. Ids may be null or duplicated, other columns are ignored, and empty input produces empty output.
    """
    with_votes = checkpoint(
        _with_candidates(documents.select("doc_id", "text")).drop("text")
    )
    return _classify_candidates(with_votes, _fit_from_votes(with_votes))


def fit_span_classifier(documents: DataFrame) -> SpanClassifier:
    """Fit the classifier on the labeler votes in all texts. Fall back to the prior if there are no candidates."""
    return _fit_from_votes(_with_candidates(documents.select("text")))


def redact_personal_data(
    documents: DataFrame, classifier: SpanClassifier, marker: str = REDACTION_MARKER
) -> DataFrame:
    """Replace personal data in ``text`` with ``marker``, keeping all rows and columns. Null texts stay null."""

    def redact(df: DataFrame) -> DataFrame:
        classified = _classify_candidates(_with_candidates(df), classifier)
        return derive(
            classified, text=spans.redact_spans("text", "personal_data", marker)
        )

    return apply_preserving_columns(documents, redact)


def _with_candidates(documents: DataFrame) -> DataFrame:
    spans_by_kind = array(
        _candidate_spans_expr(kind_index, kind)
        for kind_index, kind in enumerate(PERSONAL_DATA_KINDS)
    )
    candidates = let("has_digit", "text RLIKE '[0-9]'", f"flatten({spans_by_kind})")
    return derive_once(documents, "candidates", candidates)


def _candidate_spans_expr(kind_index: int, kind: PersonalDataKind) -> str:
    """Build SQL for a kind's candidate spans. ``signals`` holds the labeler votes, then the span features."""
    signals = [
        f"coalesce(2 * int({kind.opinions[labeler]}) - 1, 0)" for labeler in LABELERS
    ]
    signals += [f"int({feature})" for feature in SPAN_FEATURES.values()]
    return (
        f"transform({spans.find_match_spans('text', kind.pattern, kind.only_if)}, span ->"
        f" struct({kind_index} AS kind, span.start AS start, span.end AS end, {array(signals)} AS signals))"
    )


def _fit_from_votes(with_votes: DataFrame) -> SpanClassifier:
    """Fit the label model and the span classifier from vote pattern counts.

    Each kind has fewer than a thousand possible patterns, so the counts are small enough to collect.
    """
    candidates = with_votes.selectExpr("inline(candidates)")
    patterns = sorted(aggregate(candidates, "kind", "signals", n="count(*)").collect())
    one_hot_kinds = np.eye(len(PERSONAL_DATA_KINDS))[
        [pattern.kind for pattern in patterns]
    ]
    signals = np.array([pattern.signals for pattern in patterns]).reshape(
        -1, len(LABELERS) + len(SPAN_FEATURES)
    )
    counts = np.array([pattern.n for pattern in patterns], float)
    votes = signals[:, : len(LABELERS)]

    label_model = fit_label_model(one_hot_kinds, votes, counts)
    prior = np.concatenate((label_model.log_odds, np.zeros(len(SPAN_FEATURES))))
    weights = fit_classifier(
        np.hstack((one_hot_kinds, signals)),
        label_model.posterior(one_hot_kinds, votes),
        counts,
        prior,
    )
    return SpanClassifier(
        tuple(weights.tolist()), dict(zip(LABELERS, label_model.accuracies.tolist()))
    )


def _classify_candidates(
    with_votes: DataFrame, classifier: SpanClassifier
) -> DataFrame:
    is_base = f"{array(str(kind.base) for kind in PERSONAL_DATA_KINDS)}[span.kind] AND span.signals[0] = 1"
    accepted = (
        f"filter(candidates, span -> ({is_base}) OR ({classifier.accepts('span')}))"
    )
    span_struct = (
        f"struct({array(literal(kind.name) for kind in PERSONAL_DATA_KINDS)}[span.kind] AS kind,"
        f" span.start AS start, span.end AS end, {is_base} AS is_base)"
    )
    return derive_once(
        with_votes, "personal_data", f"transform({accepted}, span -> {span_struct})"
    ).drop("candidates")
