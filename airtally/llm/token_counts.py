"""Token totals by source, language and tokenizer, maintained incrementally with signed deltas."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.functions.sql import aggregate, derive, literal, explode_records, project
from airtally.llm.commits import Commits
from airtally.llm.kernels import with_kernel_columns
from airtally.llm.pretokens import Pretokens
from airtally.llm.vocabulary import Vocabulary
from airtally.operators.lineage import checkpoint

GROUP_KEYS = ("source", "lang", "tokenizer")

_TOTALS_SCHEMA = (
    "source STRING, lang STRING, tokenizer STRING, n_documents BIGINT, n_tokens BIGINT"
)
_ENTRIES_SCHEMA = f"doc_id BIGINT, {_TOTALS_SCHEMA}"


def count_tokens(documents: DataFrame, vocabularies: Sequence[Vocabulary]) -> DataFrame:
    """Return ``doc_id``, ``source``, ``lang``, ``tokenizer`` and ``n_tokens`` per row and vocabulary.

    Texts are counted in full and pre-tokenized once for all vocabularies. Null text has zero tokens.
    Nulls and duplicates in the other columns pass through, and extra columns are ignored.
    """

    def count_batch(texts: list[bytes]) -> list[tuple]:
        pretokens = Pretokens.of(texts)
        counts = [
            pc.list_value_length(pretokens.encode(vocabulary)).to_pylist()
            for vocabulary in vocabularies
        ]
        return [(doc_counts,) for doc_counts in zip(*counts)]

    explode_expr = explode_records(
        {"tokenizer": literal(vocabulary.name), "n_tokens": f"counts[{index}]"}
        for index, vocabulary in enumerate(vocabularies)
    )
    counts_df = with_kernel_columns(documents, count_batch, "counts ARRAY<BIGINT>")
    return counts_df.selectExpr("doc_id", "source", "lang", explode_expr)


@dataclass(frozen=True)
class TokenRollup:
    """Token totals and their underlying ledger of signed deltas, persisted in a shared directory.

    Each batch appends its net deltas to the ledger and adds them to the latest totals, without recounting
    any text. Both are committed atomically. Commits are idempotent by batch id, so it is safe to rerun
    an interrupted job or replay a streaming batch.

    All rows are counted, including duplicates, and null counts are treated as zero. A null source or
    language forms its own group. Groups with no documents are dropped, and an empty batch leaves the
    totals unchanged.
    """

    spark: SparkSession
    folder: str

    def totals(self) -> DataFrame:
        """Return ``n_documents`` and ``n_tokens`` by ``source``, ``lang`` and ``tokenizer``."""
        return Commits.open(self.spark, self.folder).read(
            "totals", _TOTALS_SCHEMA, latest_only=True
        )

    def apply(
        self,
        batch_id: str,
        counts: DataFrame | None = None,
        deleted: DataFrame | None = None,
    ) -> bool:
        """Commit a batch of deletes and upserts. Return False if the batch was already committed.

        Documents whose ``doc_id`` is in ``deleted`` are removed first; unknown ids are ignored.
        ``counts``, in the format returned by ``count_tokens``, is then upserted by ``doc_id`` and
        ``tokenizer``. Rows with a null id are always inserted.
        """

        def build_deltas(ledger: DataFrame) -> list[DataFrame]:
            upserts_df = (
                ledger.limit(0)
                if counts is None
                else checkpoint(_to_ledger_entries(counts))
            )
            deletes_df = ledger.limit(0) if deleted is None else deleted
            deletes_df = checkpoint(project(deletes_df, doc_id="bigint(doc_id)"))
            min_id, max_id = (
                upserts_df.select("doc_id")
                .union(deletes_df)
                .agg(F.min("doc_id"), F.max("doc_id"))
                .first()
            )
            in_range_df = ledger.filter(F.col("doc_id").between(min_id, max_id))
            replaced_df = in_range_df.join(
                upserts_df, ["doc_id", "tokenizer"], "semi"
            ).join(deletes_df, "doc_id", "anti")
            return [
                upserts_df,
                _negate_entries(replaced_df),
                _negate_entries(in_range_df.join(deletes_df, "doc_id", "semi")),
            ]

        return self._commit(batch_id, build_deltas)

    def sync(self, batch_id: str, counts: DataFrame) -> bool:
        """Commit the inserts, updates and deletes needed to match ``counts``, a full corpus snapshot."""
        return self._commit(
            batch_id,
            lambda ledger: [_to_ledger_entries(counts), _negate_entries(ledger)],
        )

    def _commit(
        self, batch_id: str, build_deltas: Callable[[DataFrame], list[DataFrame]]
    ) -> bool:
        commits = Commits.open(self.spark, self.folder)
        if str(batch_id) in commits.batches:
            return False
        deltas_df = reduce(
            DataFrame.unionByName,
            build_deltas(commits.read("entries", _ENTRIES_SCHEMA)),
        )
        draft = commits.draft()
        entries_df = draft.write(
            "entries",
            _compute_net_totals(deltas_df, "doc_id", *GROUP_KEYS).sortWithinPartitions(
                "doc_id"
            ),
        )
        previous_totals_df = commits.read("totals", _TOTALS_SCHEMA, latest_only=True)
        draft.write(
            "totals",
            _compute_net_totals(
                previous_totals_df.unionByName(entries_df.drop("doc_id")), *GROUP_KEYS
            ),
        )
        draft.commit(str(batch_id))
        return True


def _to_ledger_entries(counts: DataFrame) -> DataFrame:
    return project(
        counts,
        doc_id="bigint(doc_id)",
        **{name: f"string({name})" for name in GROUP_KEYS},
        n_documents="1L",
        n_tokens="coalesce(bigint(n_tokens), 0)",
    )


def _negate_entries(entries: DataFrame) -> DataFrame:
    return derive(entries, n_documents="-n_documents", n_tokens="-n_tokens")


def _compute_net_totals(entries: DataFrame, *keys: str) -> DataFrame:
    totals_df = aggregate(
        entries, *keys, n_documents="sum(n_documents)", n_tokens="sum(n_tokens)"
    )
    return totals_df.filter("n_documents <> 0 OR n_tokens <> 0")
