"""Corpus pipeline: filter, deduplicate, decontaminate, redact and tokenize raw documents.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All stages
but the last preserve the input columns, regardless of their names. Texts are never truncated, and
empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from airtally.functions.sql import derive, literal
from airtally.llm import bpe
from airtally.llm.decontamination import drop_contaminated
from airtally.llm.near_duplicates import drop_near_duplicates
from airtally.llm.quality import drop_low_quality, learn_quality_rules
from airtally.llm.queries import VOCABULARY
from airtally.llm.secret_scan import REDACTION_MARKER, SecretLedger
from airtally.llm.vocabulary import Vocabulary
from airtally.session import new_scratch_path
from airtally.sources.destination import Destination
from airtally.sources.tables import Tables


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base quality rules or the rules learned from the labels in ``sf_dir``.

    Null and empty texts are dropped. Each row is evaluated independently, regardless of its id.
    """
    tables = Tables(spark, sf_dir)
    rules = learn_quality_rules(
        tables.as_stored("documents"), tables.as_stored("labels")
    )
    return drop_low_quality(docs, rules)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (Jaccard similarity >= 80% on five-word shingles).

    Rows with no words or a null id match nothing and are kept. Exact duplicate rows are kept once.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full.

    Null and empty texts are kept. Each row is checked independently, regardless of its id.
    """
    return drop_contaminated(docs, Tables(spark, sf_dir).as_stored("benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with the redaction marker and recompute ``n_chars`` for redacted documents.

    All rows are kept, including duplicates, and null texts remain null.
    """
    redacted_df = SecretLedger(spark, new_scratch_path(spark, "secret-ledger")).redact(
        docs
    )
    if "n_chars" not in docs.columns:
        return redacted_df
    return derive(
        redacted_df,
        n_chars=f"IF(contains(text, {literal(REDACTION_MARKER)}), length(text), n_chars)",
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every row, including duplicates, as ``token_ids``. Null and empty texts produce no tokens."""
    return bpe.encode(docs, Vocabulary.load(VOCABULARY))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact_secrets),
    ("bpe_encoding", tokenize),
]


def run(
    spark: SparkSession, sf_dir: str, destination: Destination | None = None
) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each stage writes Parquet that the next one reads."""
    destination = destination or Destination.fresh(spark, "corpus")
    docs = Tables(spark, sf_dir).as_stored("documents")
    for name, stage in STAGES:
        docs = destination.write_parquet(stage(spark, docs, sf_dir), name)
    return docs
