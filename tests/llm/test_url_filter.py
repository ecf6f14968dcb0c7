"""Tests for URL rules, URL canonicalisation, and Bloom pre-filtering of blocklist lookups."""

import pytest

from airtally.llm import urls
from airtally.llm.__main__ import main
from airtally.llm.bloom import BlockedBloomFilter
from airtally.llm.url_filter import UrlRule, evaluate_urls
from tests.llm.support import get_physical_plan, table, with_extra_columns
from tests.support import collect_sorted_rows, settings

RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)


def make_pages_df(spark, page_urls):
    return table(spark, enumerate(page_urls), "page_id BIGINT, url STRING")


def test_longest_matching_rule_takes_precedence_over_blocklist(spark):
    cases = {
        "http://A.Example.NET/en/1?x#y": (
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/1": ("example.net", "/EN/1", "net/", "block"),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "http://example.net?to=/en/": ("example.net", "", None, "allow"),
        "http://example.com/de/": ("example.com", "/de/", "example.com/de/", "block"),
        "http://example.com:81/de/": ("example.com:81", "/de/", None, "allow"),
        "x://É.org/a://b.net/\n": ("É.org", "/a://b.net/\n", None, "allow"),
        "https://bad.org/fr/1": ("bad.org", "/fr/1", "org/fr/", "allow"),
        "https://www.bad.org/en/1/#top": ("www.bad.org", "/en/1/", None, "block"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    blocklist_df = make_pages_df(
        spark,
        ["http://bad.org/fr/1", "http://bad.org/en/1", "http://bad.org/en/1", None, ""],
    )
    verdicts_df = evaluate_urls(
        with_extra_columns(
            make_pages_df(spark, cases), "host", "listed", "rule", "_block"
        ),
        blocklist_df,
        RULES,
    )
    actual = collect_sorted_rows(
        verdicts_df, "page_id", "host", "path", "rule", "verdict"
    )
    assert actual == [(i, *expected) for i, expected in enumerate(cases.values())]


def test_urls_are_canonicalised(spark):
    cases = {
        "HTTPS://me@WWW.Example.org.:443//a/./b/?z=1&utm_source=x&a=2&#top": "example.org/a/b?a=2&z=1",
        "http://example.org:8080/A?referrer=1": "example.org:8080/A?referrer=1",
        "http://example.org/?ref=x": "example.org",
        "file:///a": None,
    }
    canonical_df = make_pages_df(spark, cases).selectExpr(
        "url", urls.canonicalise_url("url")
    )
    assert dict(canonical_df.collect()) == cases


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(120_000).selectExpr("id", "string(id) AS key")
    bloom = BlockedBloomFilter.of(keys_df.filter("id < 20000"), "key", 20_000)
    candidates_df = bloom.probe(keys_df, "key", "maybe").filter("maybe")
    n_true_positives, n_false_positives = candidates_df.selectExpr(
        "count_if(id < 20000)", "count_if(id >= 20000)"
    ).first()
    assert (
        n_true_positives == 20_000
        and n_false_positives < 400
        and bloom.blocks.count() <= 625
    )


@pytest.mark.parametrize("max_filter_bytes", [64, 2**20])
def test_bloom_false_positives_do_not_block_urls(spark, max_filter_bytes):
    pages_df = spark.range(9000).selectExpr(
        "id AS page_id", "'http://a.org/' || greatest(id, 3000) AS url"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        verdicts_df = evaluate_urls(
            pages_df,
            pages_df.filter("page_id % 3 = 0"),
            max_filter_bytes=max_filter_bytes,
        )
        actual = collect_sorted_rows(verdicts_df, "page_id", "verdict")
        plan = get_physical_plan(verdicts_df)
    assert actual == [
        (i, "allow" if max(i, 3000) % 3 else "block") for i in range(9000)
    ]
    assert "ShuffledHashJoin" in plan and "Python" not in plan


def test_frequent_blocklisted_url_triggers_aqe_skew_join(spark):
    pages_df = spark.range(0, 30_000, numPartitions=8).selectExpr(
        "id AS page_id", "'http://a.org/' || IF(id % 3 = 0, 0, id) AS url"
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 1000,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1000,
    }
    with settings(spark, skew_join_conf):
        verdicts_df = evaluate_urls(pages_df, pages_df.filter("page_id < 3"))
        assert sum(row.listed for row in verdicts_df.collect()) == 10_002
    assert "skew=true" in get_physical_plan(verdicts_df)


def test_handles_null_and_duplicate_ids_long_urls_and_empty_tables(spark):
    long_url = "http://a.org/" + "x/" * 200_000
    pages_df = table(
        spark,
        [(None, long_url), *[(1, "http://b.org")] * 2],
        "page_id BIGINT, url STRING",
    )
    expected = [(None, "block"), (1, "allow"), (1, "allow")]
    assert (
        collect_sorted_rows(
            evaluate_urls(pages_df, make_pages_df(spark, [long_url])),
            "page_id",
            "verdict",
        )
        == expected
    )
    conflicting_rules = [UrlRule("allow", "b.org"), UrlRule("block", "b.org")]
    expected = [(None, "allow"), (1, "block"), (1, "block")]
    assert (
        collect_sorted_rows(
            evaluate_urls(pages_df, make_pages_df(spark, []), conflicting_rules),
            "page_id",
            "verdict",
        )
        == expected
    )
    assert (
        collect_sorted_rows(evaluate_urls(make_pages_df(spark, []), pages_df, RULES))
        == []
    )


def test_cli_evaluates_pages_against_blocklist(spark, tmp_path):
    make_pages_df(spark, ["http://a.org/1", "http://a.org/2"]).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    make_pages_df(spark, ["https://a.org/2/"]).write.parquet(
        str(tmp_path / "blocked_urls.parquet")
    )
    main(["url_verdicts", "--data", str(tmp_path), "--save", str(tmp_path / "out")])
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out")), "page_id", "listed"
    ) == [(0, False), (1, True)]
