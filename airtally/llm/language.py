"""Language identification for web pages from their text, markup and URL.

For each language, the posterior is the product of three terms:

- the likelihood of the text;
- the likelihood of the declared language, since templates often declare the wrong one;
- a prior from the host's other pages, smoothed hierarchically towards the domain, the top-level
  domain (TLD) and finally the whole crawl.

The last two are estimated by aggregating the text-based predictions of all pages.
"""

import numpy as np
from pyspark.sql import DataFrame

from airtally.functions.sql import (
    aggregate,
    array,
    derive,
    derive_once,
    let,
    literal,
    project,
)
from airtally.llm import urls
from airtally.llm.kernels import with_kernel_columns
from airtally.llm.language_model import TextModel
from airtally.operators.lineage import Measured, checkpoint

# Pseudo-count, in pages, given to the parent level's distribution when smoothing.
SMOOTHING_PAGES = 5.0

# Prior probability that a declared language or a country-code TLD indicates the true language.
PRIOR_DECLARATION_ACCURACY = 0.8

# TLDs of countries with one main language.
COUNTRY_SUFFIXES = {
    "de": "at de",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe",
    "fr": "fr",
    "it": "it",
    "ja": "jp",
    "ko": "kr",
    "nl": "nl",
    "pl": "pl",
    "pt": "br pt",
    "ru": "ru",
    "sv": "se",
    "tr": "tr",
    "zh": "cn tw",
}

_URL_LEVELS = ("suffix", "domain", "host")
_LANG_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*+=\s*+["']?\s*+([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b(?=[^<>]*?(?:content-language|og:locale["']))"""
    r"""[^<>]*?\scontent\s*+=\s*+["']?\s*+([a-z]{2,3})(?![a-z])""",
)
_DOMAIN_PATTERN = (
    r"(?:^|\.)([^.]++\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]++))\z"
)


def identify_languages(pages: DataFrame, model: TextModel) -> DataFrame:
    """Predict ``lang`` and ``confidence`` for each row of ``page_id``, ``url``, ``html`` and ``text``.

    The result also has ``page_id``, ``url``, ``host``, and the signals ``text_lang`` and
    ``declared_lang``. Texts are not truncated. Signals that are null, empty or in an unknown language
    are ignored, and a page with no signals gets ``und`` with a null confidence. Ties are broken
    alphabetically. Ids may be null or duplicated, and every row contributes to its host's prior.
    Other columns are ignored, and empty input produces empty output.
    """
    languages = model.languages
    signals = checkpoint(_extract_language_signals(pages, model))
    sum_votes = array(f"sum(votes[{i}])" for i in range(len(languages)))
    site_votes = checkpoint(
        aggregate(signals, *_URL_LEVELS, "declared", votes=sum_votes)
    )

    votes_by_declaration = np.zeros((len(languages) + 1, len(languages)))
    for declared, votes in aggregate(site_votes, "declared", votes=sum_votes).collect():
        votes_by_declaration[declared] = votes
    global_prior = (votes_by_declaration.sum(axis=0) + 1) / (
        votes_by_declaration.sum() + len(languages)
    )

    def sum_votes_by(level: str) -> Measured:
        totals = aggregate(site_votes, level, **{f"{level}_votes": sum_votes})
        return Measured.of(totals, f"octet_length({level}) + {48 + 8 * len(languages)}")

    hosts = aggregate(
        site_votes.filter("host <> ''"), *_URL_LEVELS, host_votes=sum_votes
    )
    hosts = hosts.join(sum_votes_by("domain").join_side, "domain").join(
        sum_votes_by("suffix").join_side, "suffix"
    )
    prior = _suffix_prior(languages, global_prior)
    prior = _smoothed_shares_expr(
        "domain_votes",
        "host_votes",
        _smoothed_shares_expr("suffix_votes", "domain_votes", prior),
    )
    hosts = project(hosts, "host", "host_votes", domain_prior=prior)
    hosts = Measured.of(hosts, f"octet_length(host) + {64 + 16 * len(languages)}")

    prior = f"coalesce({_smoothed_shares_expr('host_votes', 'votes', 'domain_prior')}, {_double_array_literal(global_prior)})"
    declaration_likelihood = f"{array(map(_double_array_literal, _declaration_likelihoods(votes_by_declaration)))}[declared]"
    context_scores = f"zip_with({prior}, {declaration_likelihood}, (p, d) -> ln(p * d))"
    scores = f"transform({context_scores}, (score, i) -> score + coalesce(likelihoods[i], 0))"
    posteriors = derive_once(
        signals.join(hosts.join_side, "host", "left"),
        "posterior",
        _softmax_expr(scores),
    )
    has_signal = "likelihoods IS NOT NULL OR declared > 0 OR host <> ''"
    return project(
        posteriors,
        "page_id",
        "url",
        "host",
        lang=f"IF({has_signal}, {_argmax_language_expr(languages, 'posterior')}, 'und')",
        confidence=f"IF({has_signal}, array_max(posterior), NULL)",
        text_lang=_argmax_language_expr(languages, "likelihoods"),
        declared_lang="declared_lang",
    )


def _extract_language_signals(pages: DataFrame, model: TextModel) -> DataFrame:
    """Extract per-page language signals. ``votes`` holds the language probabilities from the text alone."""
    declarations = ", ".join(
        f"nullif(regexp_extract(html, {literal(pattern)}), '')"
        for pattern in _LANG_DECLARATION_PATTERNS
    )
    with_declared_lang = project(
        pages,
        "page_id",
        "url",
        "text",
        declared_lang=f"lower(coalesce({declarations}))",
    )
    scored = with_kernel_columns(
        with_declared_lang,
        lambda texts: [(model.log_likelihoods(text),) for text in texts],
        "likelihoods ARRAY<DOUBLE>",
    )
    return derive(
        derive_once(scored.drop("text"), "host", urls.extract_host("url")),
        domain=f"coalesce(nullif(regexp_extract(host, {literal(_DOMAIN_PATTERN)}), ''), host)",
        suffix="substring_index(host, '.', -1)",
        declared=f"coalesce(int(array_position({array(map(literal, model.languages))}, declared_lang)), 0)",
        votes=f"coalesce({_softmax_expr('likelihoods')}, array_repeat(0D, {len(model.languages)}))",
    )


def _declaration_likelihoods(votes_by_declaration: np.ndarray) -> np.ndarray:
    """Estimate P(declared | language), one row per declaration. Row 0 (no declaration) is uniform."""
    n_languages = votes_by_declaration.shape[1]
    prior = (
        PRIOR_DECLARATION_ACCURACY * np.eye(n_languages)
        + (1 - PRIOR_DECLARATION_ACCURACY) / n_languages
    )
    counts = votes_by_declaration[1:] + SMOOTHING_PAGES * prior
    return np.vstack((np.ones(n_languages), counts / counts.sum(axis=0)))


def _suffix_prior(languages: tuple[str, ...], global_prior: np.ndarray) -> str:
    branches = [
        f"WHEN suffix IN ({', '.join(map(literal, COUNTRY_SUFFIXES[language].split()))})"
        f" THEN {_double_array_literal(PRIOR_DECLARATION_ACCURACY * one_hot + (1 - PRIOR_DECLARATION_ACCURACY) * global_prior)}"
        for language, one_hot in zip(languages, np.eye(len(languages)))
        if language in COUNTRY_SUFFIXES
    ]
    return (
        f"CASE {' '.join(branches)} ELSE {_double_array_literal(global_prior)} END"
        if branches
        else _double_array_literal(global_prior)
    )


def _smoothed_shares_expr(votes: str, child_votes: str, prior: str) -> str:
    """Build SQL for a level's smoothed language distribution.

    The child level's votes are subtracted so that no page is counted twice or in its own prior.
    """
    other_votes = (
        f"zip_with({votes}, {child_votes}, (whole, part) -> greatest(whole - part, 0))"
    )
    return _normalise_weights_expr(
        f"zip_with({other_votes}, {prior}, (n, p) -> n + {SMOOTHING_PAGES}D * p)"
    )


def _softmax_expr(scores: str) -> str:
    return _normalise_weights_expr(
        let("s", scores, let("top", "array_max(s)", "transform(s, x -> exp(x - top))"))
    )


def _normalise_weights_expr(weights: str) -> str:
    total = "aggregate(w, 0D, (a, b) -> a + b)"
    return let("w", weights, let("total", total, "transform(w, x -> x / total)"))


def _argmax_language_expr(languages: tuple[str, ...], scores: str) -> str:
    return f"get({array(map(literal, languages))}, int(array_position({scores}, array_max({scores}))) - 1)"


def _double_array_literal(values: np.ndarray) -> str:
    return array(map(literal, values.tolist()))
