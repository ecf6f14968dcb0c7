"""Entry points for the corpus operators. Each takes ``(spark, data_dir)`` and returns a DataFrame.

The data directory contains the Parquet tables ``documents``, ``pages``, ``labels`` and ``benchmark``.
Large values, such as token id arrays, are returned as digests so that runs are cheap to compare.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from airtally.functions.sql import derive, literal, project
from airtally.llm import bpe, spans
from airtally.llm.decontamination import find_benchmark_passages
from airtally.llm.language import identify_languages
from airtally.llm.language_model import train_text_model
from airtally.llm.main_text import (
    extract_main_text,
    label_pages_from_markup,
    train_extractor,
    with_marked_text,
)
from airtally.llm.minhash import SimilarityConfig
from airtally.llm.near_duplicates import group_near_duplicates
from airtally.llm.personal_data import find_personal_data
from airtally.llm.personal_kinds import PERSONAL_DATA_KINDS
from airtally.llm.quality import evaluate_quality, learn_quality_rules
from airtally.llm.secret_scan import BASE_RULES, SecretLedger
from airtally.llm.token_counts import TokenRollup, count_tokens
from airtally.llm.url_filter import UrlRule, evaluate_urls
from airtally.llm.vocabulary import Vocabulary
from airtally.session import new_scratch_path
from airtally.sources import files
from airtally.sources.tables import Tables

VOCABULARY = "byte_bpe_multi_50k"
COUNTED_VOCABULARIES = ("byte_bpe_50k", VOCABULARY)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using an 85% similarity threshold on three-word shingles."""
    documents = Tables(spark, data_dir).as_stored("documents")
    return group_near_duplicates(
        documents, SimilarityConfig(shingle_words=3, percent=85)
    )


def token_totals(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Sync the rollup with the documents and return token totals by source, language and tokenizer."""
    tables = Tables(spark, data_dir)
    counts_df = count_tokens(
        tables.as_stored("documents"), list(map(Vocabulary.load, COUNTED_VOCABULARIES))
    )
    rollup = TokenRollup(spark, state_dir or new_scratch_path(spark, "token-rollup"))
    rollup.sync(files.fingerprint(spark, tables.path("documents")), counts_df)
    return rollup.totals()


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarise the matching items."""
    tables = Tables(spark, data_dir)
    return project(
        find_benchmark_passages(
            tables.as_stored("documents"), tables.as_stored("benchmark")
        ),
        "doc_id",
        "n_words",
        "n_hit",
        n_items="bigint(size(item_ids))",
        items_sha256="sha2(array_join(item_ids, ','), 256)",
        contaminated="contaminated",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the base and learned rules."""
    tables = Tables(spark, data_dir)
    documents = tables.as_stored("documents")
    evaluated_df = evaluate_quality(
        documents, learn_quality_rules(documents, tables.as_stored("labels"))
    )
    stat_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated_df.select("doc_id", *stat_columns, "base_failed", "kept", "rule")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    documents = Tables(spark, data_dir).as_stored("documents")
    return project(
        bpe.encode(documents, Vocabulary.load(VOCABULARY), round_trip=True),
        "doc_id",
        "n_tokens",
        ids_sha256="sha2(array_join(CAST(token_ids AS ARRAY<STRING>), ','), 256)",
        decoded_sha256="sha2(decoded, 256)",
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, rules: Sequence[UrlRule] = ()
) -> DataFrame:
    """Evaluate each page's URL against ``rules`` and the ``blocked_urls`` table."""
    tables = Tables(spark, data_dir)
    return evaluate_urls(
        tables.as_stored("pages"), tables.as_stored("blocked_urls"), rules
    )


def secret_findings(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Return the secret spans in each document. With an existing ledger, only new texts are scanned."""
    ledger = SecretLedger(spark, state_dir or new_scratch_path(spark, "secret-ledger"))
    findings_df = ledger.scan(
        Tables(spark, data_dir).as_stored("documents").select("doc_id", "text")
    )
    kinds = [rule.kind for rule in BASE_RULES]
    return _build_span_report(
        findings_df,
        "secrets",
        f"span.kind IN ({', '.join(map(literal, kinds))})",
        kinds,
    )


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the personal data (PII) spans in each document."""
    findings_df = find_personal_data(Tables(spark, data_dir).as_stored("documents"))
    return _build_span_report(
        findings_df,
        "personal_data",
        "span.is_base",
        [kind.name for kind in PERSONAL_DATA_KINDS if kind.base],
    )


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each page's language using a text model trained on the documents' labels."""
    tables = Tables(spark, data_dir)
    pages = derive(with_marked_text(tables.as_stored("pages")), text="main_text")
    return identify_languages(pages, train_text_model(tables.as_stored("documents")))


def page_texts(
    spark: SparkSession, data_dir: str, labelled: DataFrame | None = None
) -> DataFrame:
    """Extract each page's main text, training on pages with article markup and any ``labelled`` pages."""
    pages = Tables(spark, data_dir).as_stored("pages")
    training_df = (
        label_pages_from_markup(pages)
        if labelled is None
        else label_pages_from_markup(pages).unionByName(labelled)
    )
    return extract_main_text(pages, train_extractor(training_df)).select(
        "page_id", "url", "text", "n_chars"
    )


def _build_span_report(
    findings_df: DataFrame, column: str, base_predicate: str, base_kinds: list[str]
) -> DataFrame:
    return project(
        derive(findings_df, base=f"filter({column}, span -> {base_predicate})"),
        "doc_id",
        **{
            f"n_{kind}": f"bigint(size(filter(base, span -> span.kind = '{kind}')))"
            for kind in base_kinds
        },
        base_sha256=f"sha2({spans.listed('base')}, 256)",
        spans=spans.listed(column),
    )
