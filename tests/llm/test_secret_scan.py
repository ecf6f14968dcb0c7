"""Tests for secret detection against a regex reference, and for incremental scanning with the ledger."""

from random import Random

import pytest
from pyspark.sql import functions as F

from airtally.llm import queries
from airtally.llm.commits import Commits
from airtally.llm.secret_scan import BASE_RULES, SecretLedger, SecretRule
from tests.llm import brute_force
from tests.llm.support import (
    make_documents_df,
    get_physical_plan,
    generate_text,
    table,
    with_extra_columns,
)
from tests.support import collect_sorted_rows, settings, shuffled_bytes

# All credentials in this file are fake test values.
HEX = "0123456789abcdef01234567"
FAKE_ACCESS_KEY = "AKIA" + "MADEUP00" * 2
FRAGMENTS = [
    "Password",
    "passwd",
    "SECRET",
    "token",
    "api_key",
    "apiKey",
    "ſecret",
    HEX,
    HEX[1:],
    FAKE_ACCESS_KEY,
]
FRAGMENTS += [FAKE_ACCESS_KEY[:-1], *"\"' :=\n😀é_", " = ", "abcde", "x/y+z="]


@pytest.fixture
def ledger(spark, tmp_path) -> SecretLedger:
    return SecretLedger(spark, str(tmp_path / "ledger"))


def test_secret_spans_match_reference_on_sample_documents(
    spark, data_dir, sample_texts
):
    result_df = queries.secret_findings(spark, data_dir)
    assert collect_sorted_rows(result_df.drop("spans")) == sorted(
        (
            doc_id,
            *brute_force.summarize_spans(
                brute_force.base_secrets(text), ("assign", "access", "hex")
            ),
        )
        for doc_id, text in sample_texts.items()
    )
    assert result_df.filter(
        "sha2(spans, 256) <> base_sha256"
    ).isEmpty() and "Python" not in get_physical_plan(result_df)


@pytest.mark.parametrize("broadcast_limit", [-1, 10**7])
def test_secret_spans_match_reference_on_fuzzed_texts(spark, ledger, broadcast_limit):
    rng = Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 40))) for _ in range(500)]
    texts += ["secret: token: abcdefgh", "token='abcde", "token='abcdef"]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        actual = collect_sorted_rows(
            ledger.scan(make_documents_df(spark, enumerate(texts))), "doc_id", "secrets"
        )
    assert actual == list(enumerate(map(brute_force.base_secrets, texts)))


def test_redacts_known_secret_formats_and_merges_overlapping_spans(spark, ledger):
    private_key = (
        "-----BEGIN RSA PRIVATE KEY-----\nmade-up\n-----END RSA PRIVATE KEY-----"
    )
    cases = {
        f'😀 token = "{HEX}" and {FAKE_ACCESS_KEY}': '😀 #" and #',
        f"{private_key}\nrest": "#\nrest",
        "see https://user:madeup@host.example/x": "see https://#@host.example/x",
        "Bearer eyJmadeup00.eyJmadeup00.madeup0000 ok": "# ok",
        f"ghp_{'X' * 36}.": "#.",
        "a token of thanks: none": "a token of thanks: none",
    }
    assert collect_sorted_rows(
        ledger.redact(make_documents_df(spark, enumerate(cases)), "#")
    ) == list(enumerate(cases.values()))


def test_scans_only_new_blob_and_rule_version_pairs(spark, ledger):
    history = [
        ("a.env", 1, HEX),
        ("a.env", 2, "removed"),
        ("copy.env", 1, HEX),
        ("b.txt", 1, "pin 1234"),
    ]
    versions_df = table(spark, history, "path STRING, revision INT, text STRING")
    assert ledger.update(versions_df.filter("path = 'a.env'")) == 2
    assert ledger.update(versions_df) == 1
    assert ledger.update(versions_df) == 0

    def scan_with_rules(*rules: SecretRule) -> list[tuple]:
        scanned_df = SecretLedger(spark, ledger.folder, rules).scan(versions_df)
        return collect_sorted_rows(
            scanned_df.selectExpr("path", "revision", "inline(secrets)")
        )

    pin_rule = SecretRule("pin", "pin [0-9]+")
    updated_pin_rule = SecretRule("pin", "(?<=pin )[0-9]+")
    base_findings = [("a.env", 1, "hex", 0, 24), ("copy.env", 1, "hex", 0, 24)]
    assert scan_with_rules(*BASE_RULES, pin_rule) == sorted(
        [*base_findings, ("b.txt", 1, "pin", 0, 8)]
    )
    last_batch_df = Commits.open(spark, ledger.folder).read(
        "scans", "rule_versions ARRAY<STRING>", True
    )
    assert collect_sorted_rows(last_batch_df) == [([pin_rule.version],)] * 3
    assert scan_with_rules(updated_pin_rule) == [("b.txt", 1, "pin", 4, 8)]


def test_update_does_not_shuffle_new_or_already_scanned_texts(spark, ledger):
    texts = [generate_text(2000, seed) for seed in range(200)]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        for corpus in (texts[:150], texts + texts[-1:] * 100):
            with shuffled_bytes(spark) as shuffle_write_bytes:
                ledger.update(make_documents_df(spark, enumerate(corpus)))
            assert sum(shuffle_write_bytes) < sum(map(len, corpus)) / 10
    scanned_df = Commits.open(spark, ledger.folder).read("scans", "blob_id BINARY")
    assert scanned_df.count() == scanned_df.distinct().count() == len(texts)


def test_reads_input_twice_on_first_scan_and_once_when_already_scanned(spark, ledger):
    read_count = spark.sparkContext.accumulator(0)

    @F.udf("STRING")
    def read_text(doc_id):
        read_count.add(1)
        return f"{doc_id % 15} {HEX}"

    versions_df = spark.range(20).select("id", read_text("id").alias("text"))
    for expected_reads in (40, 60):
        assert (
            collect_sorted_rows(ledger.scan(versions_df).selectExpr("size(secrets)"))
            == [(1,)] * 20
        )
        assert read_count.value == expected_reads


def test_handles_edge_case_rows(spark, ledger):
    many_secrets_text = f"é {HEX} " * 30_000
    rows = [
        (None, HEX),
        (1, None),
        (2, ""),
        (3, HEX),
        (3, HEX),
        (4, many_secrets_text),
        (5, "a" * 1_000_000),
    ]
    input_df = with_extra_columns(
        make_documents_df(spark, rows), "secrets", "blob_id", "found", "rule_versions"
    )
    expected = [(doc_id, brute_force.base_secrets(text)) for doc_id, text in rows]
    assert collect_sorted_rows(ledger.scan(input_df), "doc_id", "secrets") == expected
    redacted_texts = ["#", None, "", "#", "#", "é # " * 30_000, "#"]
    assert collect_sorted_rows(ledger.redact(input_df, "#")) == [
        (doc_id, text, *["extra"] * 4)
        for (doc_id, _), text in zip(rows, redacted_texts)
    ]


def test_handles_empty_input(spark, ledger):
    assert collect_sorted_rows(ledger.scan(make_documents_df(spark, []))) == []
