"""Incremental credential scanning, using a ledger to skip previously scanned texts.

Rows are processed with built-in Spark functions only.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from airtally.functions.sql import (
    aggregate,
    array,
    derive,
    derive_once,
    literal,
    project,
)
from airtally.llm import spans
from airtally.llm.bloom import BlockedBloomFilter, bloom_filter_join
from airtally.llm.commits import Commits
from airtally.llm.frames import apply_preserving_columns
from airtally.operators.lineage import Measured, checkpoint, checkpoint_with_metrics

REDACTION_MARKER = "[REDACTED]"


@dataclass(frozen=True)
class SecretRule:
    """A Java regex that detects one kind of secret.

    Texts that do not contain the literal ``clue`` are skipped. A match that does not contain the
    ``required`` pattern is discarded, and the search resumes after it.
    """

    kind: str
    pattern: str
    clue: str = ""
    required: str = ""

    @property
    def version(self) -> str:
        """An identifier that changes whenever the rule definition changes."""
        return f"{self.kind}-{hashlib.sha256(repr(self).encode()).hexdigest()[:12]}"


_ASSIGNMENT_PATTERN = (
    r"""(?i)(?=[psta])(?:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?+"""
)

BASE_RULES = (
    SecretRule(
        "assign",
        _ASSIGNMENT_PATTERN + "[A-Z0-9+/_.=-]++",
        required=rf"\A{_ASSIGNMENT_PATTERN}.{{6}}",
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}+", "AKIA"),
    SecretRule("hex", r"[0-9a-f]{24,}+"),
)

# The base rules, followed by rules for published key and token formats.
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[^-]++|-(?!----))*+-----END [A-Z ]{0,20}PRIVATE KEY-----",
        "PRIVATE KEY",
    ),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}+", ".eyJ"),
    SecretRule("bearer", r"Bearer [\w.~+/-]{20,}+=*+", "Bearer "),
    SecretRule("url_login", r"(?<=://)[^\s/:@]++:[^\s/@]++(?=@)", "://"),
    SecretRule(
        "service_token", r"\b(?:gh[pousr]|[sr]k_live|npm)_[A-Za-z0-9]{24,}+", "_"
    ),
)

_LEDGER_SCHEMA = (
    "blob_id BINARY, rule_versions ARRAY<STRING>, n_findings INT,"
    " findings ARRAY<STRUCT<rule_version: STRING, start: INT, end: INT>>"
)


@dataclass(frozen=True)
class SecretLedger:
    """Findings per blob and rule version, persisted in a shared directory. No text is stored.

    A blob is a text identified by its SHA-256, so all paths and historical versions with the same content
    share one scan. New or modified rules run on existing blobs without rerunning the other rules.
    """

    spark: SparkSession
    folder: str
    rules: Sequence[SecretRule] = RULES

    def scan(self, versions: DataFrame) -> DataFrame:
        """Return the input rows with ``text`` replaced by ``blob_id`` and ``secrets``.

        Secrets have ``kind``, ``start`` and ``end`` fields and are sorted by start, then rule. The texts
        are read once for hashing, and a second time if any need scanning.

        Every row gets the findings for its full text, even if ids, paths or revisions are null or
        duplicated. Null text is treated as empty and has no findings. Existing ``secrets`` or ``blob_id``
        columns are overwritten. Empty input returns an empty result.
        """
        metadata_df = checkpoint(_with_blob_id(versions).drop("text", "secrets"))
        self._update(versions, metadata_df)
        joined_df = metadata_df.join(self._findings().join_side, "blob_id", "left")
        return derive(joined_df, secrets="coalesce(secrets, array())")

    def redact(self, documents: DataFrame, marker: str = REDACTION_MARKER) -> DataFrame:
        """Replace each secret with ``marker``, preserving all rows and columns. Null texts stay null."""

        def replace_secrets(df: DataFrame) -> DataFrame:
            self.update(df)
            joined_df = bloom_filter_join(
                _with_blob_id(df), self._findings(), "blob_id", "left"
            )
            return derive(joined_df, text=spans.redact_spans("text", "secrets", marker))

        return apply_preserving_columns(documents, replace_secrets)

    def update(self, versions: DataFrame) -> int:
        """Scan the (blob, rule version) pairs missing from the ledger and return the scanned blob count."""
        return self._update(versions, _with_blob_id(versions))

    def _update(self, versions: DataFrame, blob_ids: DataFrame) -> int:
        commits = Commits.open(self.spark, self.folder)
        status_df, metrics = checkpoint_with_metrics(
            self._census(blob_ids, commits),
            n_due="count_if(is_due)",
            n_familiar="count_if(is_familiar)",
        )
        if not metrics["n_due"]:
            return 0
        scanned_df = self._scan_due(
            _with_blob_id(versions.select("text")), status_df, **metrics
        )
        draft = commits.draft()
        draft.write("scans", derive(scanned_df, n_findings="size(findings)"))
        draft.commit()
        return metrics["n_due"]

    @property
    def _current(self) -> dict[str, SecretRule]:
        return {rule.version: rule for rule in self.rules}

    @property
    def _rule_versions(self) -> str:
        return array(map(literal, self._current))

    def _census(self, blobs: DataFrame, commits: Commits) -> DataFrame:
        """Return each blob's scan status, with the rule versions already applied in ``seen``.

        ``is_due`` means a current rule version has not been applied yet. ``is_familiar`` means the blob
        is duplicated in the input or already in the ledger.
        """
        scans_df = commits.read("scans", _LEDGER_SCHEMA)
        history_df = aggregate(
            scans_df, "blob_id", seen="flatten(collect_list(rule_versions))"
        )
        joined_df = aggregate(blobs, "blob_id", copies="count(*)").join(
            history_df, "blob_id", "left"
        )
        return project(
            derive(joined_df, seen="coalesce(seen, array())"),
            "blob_id",
            "seen",
            is_due=f"size(array_except({self._rule_versions}, seen)) > 0",
            is_familiar="copies > 1 OR size(seen) > 0",
        )

    def _scan_due(
        self, blobs: DataFrame, status_df: DataFrame, n_due: int, n_familiar: int
    ) -> DataFrame:
        """Scan blobs with pending rules and return the applied ``rule_versions`` and their ``findings``.

        Two Bloom filters resolve most texts map-side: those that are definitely up to date are skipped,
        and those that are definitely new and unique are scanned with every rule. Only the remaining
        texts are shuffled, and they are deduplicated before the join with their scan status.
        """
        due_filter = BlockedBloomFilter.of(status_df.filter("is_due"), "blob_id", n_due)
        familiar_filter = BlockedBloomFilter.of(
            status_df.filter("is_familiar"), "blob_id", n_familiar
        )
        findings_expr = (
            f"flatten({array(map(_rule_findings_expr, self._current.values()))})"
        )

        probed_df = due_filter.probe(blobs, "blob_id", "maybe_due").filter("maybe_due")
        probed_df = familiar_filter.probe(probed_df, "blob_id", "maybe_familiar")
        map_side_rules_df = derive(
            probed_df,
            rule_versions=f"IF(maybe_familiar, array(), {self._rule_versions})",
        )
        map_side_scan_df = derive_once(map_side_rules_df, "early", findings_expr)

        shuffle_input_df = project(
            map_side_scan_df, "blob_id", "early", text="IF(maybe_familiar, text, '')"
        )
        joined_df = shuffle_input_df.dropDuplicates(["blob_id"]).join(
            status_df.filter("is_due").hint("shuffle_hash"), "blob_id"
        )
        pending_rules_df = derive(
            joined_df, rule_versions=f"array_except({self._rule_versions}, seen)"
        )
        scanned_df = derive_once(pending_rules_df, "late", findings_expr)
        return project(
            scanned_df, "blob_id", "rule_versions", findings="concat(early, late)"
        )

    def _findings(self) -> Measured:
        """Return the current rules' findings for every blob that has findings from any rule version."""
        scans_df = (
            Commits.open(self.spark, self.folder)
            .read("scans", _LEDGER_SCHEMA)
            .filter("n_findings > 0")
        )
        kinds = array(literal(rule.kind) for rule in self._current.values())
        indexed_findings = (
            "transform(flatten(collect_list(findings)), f -> struct(f.start AS start,"
            f" int(array_position({self._rule_versions}, f.rule_version)) AS rule, f.end AS end))"
        )
        to_secret = (
            f"f -> struct({kinds}[f.rule - 1] AS kind, f.start AS start, f.end AS end)"
        )
        secrets_expr = f"transform(sort_array(filter({indexed_findings}, f -> f.rule > 0)), {to_secret})"
        return Measured.of(
            aggregate(scans_df, "blob_id", secrets=secrets_expr),
            "64 + 48 * size(secrets)",
        )


def _with_blob_id(versions: DataFrame) -> DataFrame:
    return derive_once(
        versions.drop("blob_id"),
        "blob_id",
        "unhex(sha2(coalesce(string(text), ''), 256))",
    )


def _rule_findings_expr(rule: SecretRule) -> str:
    version = literal(rule.version)
    should_scan = f"array_contains(rule_versions, {version}) AND contains(text, {literal(rule.clue)})"
    matches = spans.find_match_spans("text", rule.pattern, should_scan)
    valid_matches = f"filter({matches}, m -> m.value RLIKE {literal(rule.required)})"
    return f"transform({valid_matches}, m -> struct({version} AS rule_version, m.start AS start, m.end AS end))"
