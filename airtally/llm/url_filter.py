"""Allow or block pages by URL. Rows are processed with built-in Spark functions only."""

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame

from airtally.functions.sql import derive, derive_once, literal, project
from airtally.llm import urls
from airtally.llm.bloom import MAX_FILTER_BYTES, bloom_filter_join
from airtally.operators.lineage import Measured


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the path prefix ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""

    @property
    def name(self) -> str:
        return self.host + self.path


def evaluate_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``canonical_url`` and ``listed`` per row.

    The longest matching rule applies, and block takes precedence over allow on ties. If no rule matches,
    a page is blocked when its canonical URL equals that of a ``url`` in ``blocklist``.

    The blocklist can be any size. Only its blocked Bloom filter is broadcast, and only pages that pass
    the filter reach the exact hash join, which removes false positives.

    A URL that is null or lacks ``://`` has an empty host and path, is allowed, and is ignored in the
    blocklist. Ids may be null or duplicated. Duplicate blocklist entries have no effect, and an empty
    blocklist blocks nothing. Extra columns are ignored. Empty input returns an empty result.
    """
    blocked_urls = (
        project(blocklist, canonical_url=urls.canonicalise_url("url"), listed="true")
        .dropna()
        .distinct()
    )
    blocked_urls = Measured.of(blocked_urls, "octet_length(canonical_url) + 24")
    canonical_df = derive_once(
        pages.select("page_id", "url"), "canonical_url", urls.canonicalise_url("url")
    )
    parsed_df = derive(
        bloom_filter_join(
            canonical_df, blocked_urls, "canonical_url", "left", max_filter_bytes
        ),
        host=urls.host("url"),
        path=urls.path("url"),
        listed="coalesce(listed, false)",
    )
    return project(
        derive(parsed_df, fitting=_longest_matching_rule_expr(rules)),
        "page_id",
        "host",
        "path",
        rule="fitting.name",
        verdict="coalesce(fitting.verdict, IF(listed, 'block', 'allow'))",
        canonical_url="canonical_url",
        listed="listed",
    )


def _longest_matching_rule_expr(rules: Sequence[UrlRule]) -> str:
    null_rule = "CAST(NULL AS STRUCT<name: STRING, verdict: STRING>)"
    branches = [
        f"WHEN endswith('.' || host, {literal('.' + rule.host.lower())})"
        f" AND startswith(path, {literal(rule.path)})"
        f" THEN struct({literal(rule.name)} AS name, {literal(rule.verdict)} AS verdict)"
        for rule in sorted(
            rules,
            key=lambda rule: (-len(rule.name), rule.verdict != "block", rule.name),
        )
    ]
    return f"CASE {' '.join(branches)} END" if branches else null_rule
