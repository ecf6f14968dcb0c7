"""Split a web page into leaf blocks: the runs of text between its block-level tags."""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

from airtally.llm.html_regions import ROOT_ANCESTRY, Ancestry

# HTML element categories: inline, void (no end tag), and raw text (content that is neither
# parsed as markup nor rendered as text).
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark nobr picture q rp rt"
    " ruby s samp small source span strike strong sub sup time tt u var wbr".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = (
    "script",
    "style",
    "title",
    "textarea",
    "noscript",
    "noframes",
    "iframe",
    "template",
)

# Open elements that each start tag implicitly closes. Any block-level tag also closes an open paragraph.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "option": ("option",),
}

_DOCUMENT_LEVEL_TAGS = ("html", "head", "body")
_MARKUP_PATTERN = re.compile(
    rf"""<(?: (/?)(?!(?<=<)(?:{"|".join(RAW_TEXT_TAGS)})[\s>])([a-z][^\s/>]*+)
                ((?:[^>=]++ | =\s*+(?:"[^"]*+"|'[^']*+')?+)*+) (?:>|\Z)
            | ([a-z]++) .*? (?:</\4\s*+>|\Z)
            | !-- .*? (?:-->|\Z)
            | [!?/] [^>]*+ (?:>|\Z) )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Block(NamedTuple):
    """A leaf block of text. Blocks with the same ``container`` are siblings."""

    text: str
    link_share: float
    tag: str
    ancestry: Ancestry
    container: int


class _Element(NamedTuple):
    tag: str
    ancestry: Ancestry
    block_tag: str
    block_number: int
    container: int


def extract_leaf_blocks(html: str, landmarks: bool = True) -> list[Block]:
    """Return the page's non-empty blocks in order, with character references decoded and whitespace collapsed.

    Parses any input in linear time: unclosed elements end with their parent or the page, and unmatched
    end tags are ignored. If ``landmarks`` is false, semantic hints from tags and attributes are ignored.
    """
    state = _ParserState(landmarks)
    parts = _MARKUP_PATTERN.split(html.removeprefix("\ufeff"))
    state.add_text(parts[0])
    for slash, tag, attributes, text in zip(
        parts[1::5], parts[2::5], parts[3::5], parts[5::5]
    ):
        if slash:
            state.end(tag.lower())
        elif tag:
            state.start(tag.lower(), attributes)
        if text:
            state.add_text(text)
    state.end_block()
    return state.blocks


class _ParserState:
    """The stack of open elements and the blocks extracted so far."""

    def __init__(self, landmarks: bool):
        self.blocks: list[Block] = []
        self._landmarks = landmarks
        self._open = [_Element("body", ROOT_ANCESTRY, "body", 0, 0)]
        self._n_open = Counter()
        self._n_started = 0
        self._texts: list[tuple[str, _Element, bool]] = []

    def add_text(self, text: str) -> None:
        self._texts.append((text, self._open[-1], self._n_open["a"] > 0))

    def start(self, tag: str, attributes: str) -> None:
        is_inline = tag in INLINE_TAGS
        if not is_inline:
            self.end_block()
            while (
                innermost := self._open[-1].block_tag
            ) == "p" or innermost in IMPLIED_END_TAGS.get(tag, ()):
                self.end(innermost)
        if tag == "br":
            self.add_text(" ")
        if (
            tag in VOID_TAGS
            or tag in _DOCUMENT_LEVEL_TAGS
            or attributes[-2:] in ("/", " /", '"/', "'/")
        ):
            return
        parent = self._open[-1]
        ancestry = parent.ancestry.inside(tag, attributes, self._landmarks)
        self._n_started += 1
        block_context = (
            parent[2:] if is_inline else (tag, self._n_started, parent.block_number)
        )
        self._open.append(_Element(tag, ancestry, *block_context))
        self._n_open[tag] += 1

    def end(self, tag: str) -> None:
        is_inline = tag in INLINE_TAGS
        if not is_inline and (self._n_open[tag] or tag == "p"):
            self.end_block()
        while self._n_open[tag] and (
            not is_inline or self._open[-1].tag in INLINE_TAGS
        ):
            closed_tag = self._open.pop().tag
            self._n_open[closed_tag] -= 1
            if closed_tag == tag:
                break

    def end_block(self) -> None:
        if not self._texts:
            return
        text_nodes, self._texts = self._texts, []
        fragments = [_decode_char_refs(fragment) for fragment, _, _ in text_nodes]
        if text := " ".join("".join(fragments).split()):
            lengths = [len(fragment.strip()) for fragment in fragments]
            link_density = sum(
                length
                for length, (_, _, in_link) in zip(lengths, text_nodes)
                if in_link
            ) / sum(lengths)
            _, main_element, _ = text_nodes[lengths.index(max(lengths))]
            self.blocks.append(
                Block(
                    text,
                    link_density,
                    main_element.block_tag,
                    main_element.ancestry,
                    main_element.container,
                )
            )


def _decode_char_refs(text: str) -> str:
    """Decode character references, truncating overlong numeric ones to stay within Python's int digit limit."""
    return (
        unescape(_OVERLONG_CHAR_REF_PATTERN.sub(r"&#\1", text)) if "&" in text else text
    )
