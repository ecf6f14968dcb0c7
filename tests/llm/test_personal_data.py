"""Tests for PII detection: base spans against a regex reference, and additional spans from weak supervision."""

from random import Random

import numpy as np
import pytest

from airtally.llm import queries
from airtally.llm.label_model import fit_classifier, fit_label_model
from airtally.llm.personal_data import (
    find_personal_data,
    fit_span_classifier,
    redact_personal_data,
)
from tests.llm import brute_force
from tests.llm.support import make_documents_df, get_physical_plan, with_extra_columns
from tests.support import collect_sorted_rows

# All names, numbers and addresses in this file are synthetic test data.
FRAGMENTS = [
    "a@b.c",
    "x_y",
    "@",
    "1.2.3.4",
    "256",
    "0001",
    "4111 1111 1111 1111",
    "4111111111111112",
]
FRAGMENTS += ["+49", "+1 (555) 010-0199", *".- ()\n😀0", "example.org"]
BASE_KINDS = ("email", "ip", "card", "phone")
BASE_SPANS = "transform(filter(personal_data, s -> s.is_base), s -> struct(s.kind, s.start, s.end))"
REDACTIONS = {
    "Write to jo@example.org or call +1 555 010 0199.": "Write to # or call #.",
    "Phone: (555) 010-0199": "Phone: #",
    "Please call 555 010 0188 today": "Please call # today",
    "Signed by Dr. Quillfeather and Maria Okonkwo.": "Signed by Dr. # and #.",
    "SSN 123-45-6789, born 03/04/1980": "SSN #, born #",
    "IBAN DE89 3704 0044 0532 0130 00 is due": "IBAN # is due",
    "The tenant lives at 12 Juniper Street.": "The tenant lives at #.",
    "Amex card 3782 822463 10005": "Amex card #",
}
NON_PII_TEXTS = [
    "Order 9876543210987650 left on 2024-03-01.",
    "Part number 555 010 0177 fits version 300.1.2.400.",
    "Meet at Victoria Station, near James Street. Then Go Home.",
    "Serial 000-12-3456 and code XX00 ABCD EFGH.",
]


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.75, 0.65])
    true_labels = np.where(rng.random((50_000, 1)) < 0.4, 1, -1)
    is_correct = rng.random((50_000, 4)) < accuracies
    has_vote = rng.random((50_000, 4)) < 0.7
    votes = true_labels * np.where(is_correct, 1, -1) * has_vote
    vote_patterns, counts = np.unique(votes, axis=0, return_counts=True)
    kind_indicators = np.ones((len(vote_patterns), 1))
    model = fit_label_model(kind_indicators, vote_patterns, counts)
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)
    assert model.prevalences == pytest.approx([0.4], abs=0.02)

    soft_labels = model.posterior(kind_indicators, vote_patterns)
    weights = fit_classifier(
        np.hstack((kind_indicators, vote_patterns)), soft_labels, counts, np.zeros(5)
    )
    classifier_preds = weights[0] + votes @ weights[1:] > 0
    majority_preds = votes.sum(axis=1) > 0
    assert (
        np.mean(classifier_preds == (true_labels[:, 0] > 0))
        > np.mean(majority_preds == (true_labels[:, 0] > 0)) + 0.02
    )


def test_sample_base_spans_match_reference_and_clean_documents_are_not_flagged(
    spark, data_dir, sample_texts
):
    result_df = queries.personal_data_findings(spark, data_dir)
    assert collect_sorted_rows(result_df.drop("spans")) == sorted(
        (
            doc_id,
            *brute_force.summarize_spans(
                brute_force.base_personal_data(text), BASE_KINDS
            ),
        )
        for doc_id, text in sample_texts.items()
    )
    flagged_rows = collect_sorted_rows(result_df.filter("spans <> ''"), "doc_id")
    assert all(
        set(sample_texts[doc_id]) & set("0123456789") for (doc_id,) in flagged_rows
    )


def test_base_spans_match_reference_on_fuzzed_texts(spark):
    rng = Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 30))) for _ in range(1500)]
    result_df = find_personal_data(
        make_documents_df(spark, enumerate(texts))
    ).selectExpr("doc_id", BASE_SPANS)
    assert collect_sorted_rows(result_df) == list(
        enumerate(map(brute_force.base_personal_data, texts))
    )


def test_weak_supervision_redacts_additional_pii_without_false_positives(spark):
    input_df = with_extra_columns(
        make_documents_df(spark, enumerate([*REDACTIONS, *NON_PII_TEXTS, None])),
        "candidates",
    )
    redacted_df = redact_personal_data(input_df, fit_span_classifier(input_df), "#")
    expected = [*REDACTIONS.values(), *NON_PII_TEXTS, None]
    assert collect_sorted_rows(redacted_df) == [
        (i, text, "extra") for i, text in enumerate(expected)
    ]
    assert "Python" not in get_physical_plan(
        redacted_df
    ) and "Exchange" not in get_physical_plan(redacted_df)


def test_handles_edge_case_rows(spark):
    n_repeats = 300_000
    rows = [(None, "a@b.c"), (1, None), (2, ""), (3, "a@b.c"), (3, "a@b.c")]
    rows += [
        (4, "1" * n_repeats),
        (5, "a" * n_repeats + " @"),
        (6, "a@b" + ".c" * n_repeats),
        (7, "+1" + " " * n_repeats),
    ]
    rows += [(8, "é a@b.c" * 20_000)]
    input_df = with_extra_columns(
        make_documents_df(spark, rows),
        "personal_data",
        "candidates",
        "span",
        "has_digit",
    )
    email_spans = [("email", 0, 5)]
    assert collect_sorted_rows(
        find_personal_data(input_df).selectExpr("doc_id", BASE_SPANS)
    ) == [
        *[(None, email_spans), (1, []), (2, []), (3, email_spans), (3, email_spans)],
        *[(4, []), (5, []), (6, [("email", 0, 3 + 2 * n_repeats)]), (7, [])],
        (8, [("email", 7 * i + 2, 7 * i + 7) for i in range(20_000)]),
    ]


def test_handles_empty_input(spark):
    assert collect_sorted_rows(find_personal_data(make_documents_df(spark, []))) == []
