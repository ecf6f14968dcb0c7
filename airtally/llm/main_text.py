"""Main text extraction from web pages, using a conditional random field (CRF) to classify leaf blocks."""

import re
from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.functions.sql import derive, project
from airtally.llm.crf import ChainCrf, Node, train_crf
from airtally.llm.frames import sample_distinct_keys
from airtally.llm.html_blocks import Block, extract_leaf_blocks
from airtally.llm.html_regions import TEXT_REGIONS
from airtally.llm.kernels import with_kernel_columns

MAX_TRAINING_PAGES = 500

# Boilerplate phrases typical of notices, footers and prompts.
_BOILERPLATE_PATTERN = re.compile(
    "©|copyright|rights reserved|cookie|privacy|subscribe|newsletter|sign in|log in"
    "|advertisement|sponsored|share this|read more|comments|leave a reply"
)
_SENTENCE_END_CHARS = tuple('.!?:"”»)。！？')
_MAX_NOTICE_CHARS = 400


def extract_main_text(pages: DataFrame, model: ChainCrf) -> DataFrame:
    """Add ``text``, the blocks of ``html`` classified as main content, and its length ``n_chars``.

    Blocks are joined with newlines in page order. Each page is parsed in full and independently, so
    ids and URLs may be null or duplicated and there is no shuffle. Null or empty HTML yields an empty
    string, and malformed HTML is parsed on a best-effort basis. Existing columns with the same names
    are overwritten, and empty input produces empty output.
    """

    def extract_text(html: bytes) -> tuple[str]:
        blocks = extract_leaf_blocks(html.decode(errors="replace"))
        return (
            "\n".join(
                block.text
                for block, keep in zip(blocks, model.decode(_build_crf_nodes(blocks)))
                if keep
            ),
        )

    extracted = with_kernel_columns(
        pages,
        lambda batch: list(map(extract_text, batch)),
        "text STRING",
        column="html",
    )
    return derive(extracted, n_chars="bigint(length(text))")


def with_marked_text(pages: DataFrame) -> DataFrame:
    """Add ``main_text``, based on markup alone, and ``is_marked``, true if it is an article or main region."""

    def extract_marked_text(html: bytes) -> tuple[str, bool]:
        blocks = extract_leaf_blocks(html.decode(errors="replace"))
        region = _select_main_region(blocks)
        texts = [block.text for block in blocks if block.ancestry.region == region]
        return "\n".join(texts), region in ("main", "article")

    schema = "main_text STRING, is_marked BOOLEAN"
    return with_kernel_columns(
        pages,
        lambda batch: list(map(extract_marked_text, batch)),
        schema,
        column="html",
    )


def label_pages_from_markup(
    pages: DataFrame, max_pages: int = MAX_TRAINING_PAGES
) -> DataFrame:
    """Sample up to ``max_pages`` page ids and auto-label the pages whose markup identifies the main text."""
    sample = pages.select("page_id", "html").join(
        F.broadcast(sample_distinct_keys(pages, "page_id", max_pages)), "page_id"
    )
    return with_marked_text(sample).filter("is_marked").select("html", "main_text")


def train_extractor(
    labelled_pages: DataFrame, max_pages: int = MAX_TRAINING_PAGES
) -> ChainCrf:
    """Fit the model on at most ``max_pages`` distinct rows of ``html`` and its expected ``main_text``.

    The data is augmented with a copy of each page without landmarks and class names, so that the
    model learns to rely on text and layout when semantic markup is missing. Rows with a null are
    ignored. A model trained on no pages rejects every block.
    """
    pages = project(
        labelled_pages.select("html", "main_text").dropna(),
        "*",
        order="xxhash64(html, main_text)",
    )
    sample = pages.distinct().orderBy("order").limit(max_pages).collect()
    return train_crf(
        zip(_build_crf_nodes(blocks), _labels(blocks, page.main_text))
        for page in sample
        for blocks in (
            extract_leaf_blocks(page.html),
            extract_leaf_blocks(page.html, landmarks=False),
        )
    )


def _select_main_region(blocks: list[Block]) -> str:
    """Return the highest-priority text region. Link-only regions, such as teasers, rank last."""
    candidates = {(block.link_share < 1, block.ancestry.region) for block in blocks}
    ranked = [
        (has_prose, TEXT_REGIONS.index(region))
        for has_prose, region in candidates
        if region in TEXT_REGIONS
    ]
    return TEXT_REGIONS[max(ranked, default=(False, 0))[1]]


def _build_crf_nodes(blocks: list[Block]) -> Iterator[Node]:
    """Yield one CRF node per block, with features from its ancestors and text.

    Text features are prefixed with the block's region: a short line of links is a menu in an
    unmarked region, but content inside an article.
    """
    main_region = _select_main_region(blocks)
    prose_chars = Counter()
    for block in blocks:
        if block.ancestry.region in TEXT_REGIONS:
            prose_chars[block.container] += len(block.text) * (1 - block.link_share)
    max_prose_chars = max(prose_chars.values(), default=0) or 1
    headline_container = next(
        (block.container for block in blocks if block.tag == "h1"), None
    )

    previous = None
    for text, link_share, tag, (ancestor_features, region), container in blocks:
        if region in TEXT_REGIONS and region != main_region:
            region = f"outside {main_region}"
        is_boilerplate = (
            len(text) <= _MAX_NOTICE_CHARS
            and _BOILERPLATE_PATTERN.search(text.lower()) is not None
        )
        features = (
            *ancestor_features,
            region,
            f"{region}, tag {tag}",
            f"{region}, length {min(len(text).bit_length(), 9)}",
            f"{region}, links {round(3 * link_share)}",
            f"{region}, sentence {text.endswith(_SENTENCE_END_CHARS)}",
            f"{region}, stock phrase {is_boilerplate}",
            f"{region}, prose nearby {int(3 * prose_chars[container] / max_prose_chars)}",
            f"{region}, beside headline {container == headline_container}",
        )
        yield Node(features, (container, region) == previous)
        previous = (container, region)


def _labels(blocks: list[Block], main_text: str) -> Iterator[bool]:
    """Yield whether each block matches the next expected line. Lines that match no block are skipped."""
    block_texts = {block.text for block in blocks}
    expected_lines = [
        line for line in reversed(main_text.split("\n")) if line in block_texts
    ]
    for block in blocks:
        yield (is_match := bool(expected_lines) and expected_lines[-1] == block.text)
        if is_match:
            expected_lines.pop()
