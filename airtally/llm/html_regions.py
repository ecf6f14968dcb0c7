"""Classify the page region of a text node from its HTML ancestors."""

import re
from typing import NamedTuple

# Keywords in an element's tag, class, id or role that indicate its purpose.
PURPOSE_KEYWORDS = {
    "menu": "nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar skip",
    "header": "header masthead topbar banner",
    "footer": "footer foot contentinfo copyright colophon legal",
    "sidebar": "aside sidebar side widget complementary rail",
    "notice": "notice cookie cookies consent gdpr alert dialog modal popup disclaimer",
    "advert": "ad ads advert adverts advertisement advertising sponsor sponsored promo",
    "form": "form search login signup subscribe newsletter",
    "control": "button select svg video audio canvas object",
    "sharing": "share sharing social tags",
    "teasers": "related recommended popular trending teaser",
    "comments": "comment comments commentlist reply replies respond responses discussion",
    "content": "article main content post entry story body text",
}
LANDMARK_TAGS = frozenset(
    "article main nav menu header footer aside dialog form search"
    " button select svg video audio canvas object".split()
)

# Regions that can contain main content, from lowest to highest priority.
TEXT_REGIONS = ("wrapped", "plain", "content", "main", "article")

_PURPOSE_BY_KEYWORD = {
    word: purpose
    for purpose, words in PURPOSE_KEYWORDS.items()
    for word in words.split()
}
_NON_CONTENT_PURPOSES = frozenset({"comments", "teasers", "control", "hidden"})
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*+:\s*+none|visibility\s*+:\s*+hidden", re.IGNORECASE
)

# Modifier classes such as "has-sidebar" or "tag-social" do not describe the element's own purpose.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?:^|[-_])(?:has|with|no|and)[-_]|^(?:tag|category)-", re.IGNORECASE
)


class Ancestry(NamedTuple):
    """The tags and purposes of all ancestors, and the page region derived from them.

    Regions outside ``TEXT_REGIONS`` are ``furniture`` (boilerplate), which all descendants inherit, and
    margins, which a nested article overrides because some sites wrap the whole page in a form. Generic
    content inside a single margin and articles inside articles are ``wrapped``, the fallback region.
    """

    marks: frozenset[str]
    region: str

    def inside(self, tag: str, attributes: str, landmarks: bool = True) -> "Ancestry":
        """Return the ancestry for content inside the given child element."""
        if not landmarks:
            tag = "div" if tag in LANDMARK_TAGS else tag
            attributes = ""
        purposes = _parse_declared_purposes(attributes) if attributes else set()
        if tag in LANDMARK_TAGS:
            purposes.add(_PURPOSE_BY_KEYWORD[tag])
        region = self._region_inside(tag, purposes) if purposes else self.region
        return Ancestry(self.marks.union(purposes, (f"<{tag}>",)), region)

    def _region_inside(self, tag: str, purposes: set[str]) -> str:
        if self.region == "furniture" or purposes & _NON_CONTENT_PURPOSES:
            return "furniture"
        header_is_content = (
            self.region in ("main", "article") or {"content"} <= purposes & self.marks
        )
        if (
            purposes
            - {"content", "main"}
            - ({"header"} if header_is_content else set())
        ):
            if tag in ("nav", "aside", "footer", "dialog"):
                return "furniture"
            return "margin" if self.region == "plain" else "inner margin"
        if tag == "article":
            return "wrapped" if "<article>" in self.marks else "article"
        if tag == "main" or "main" in purposes:
            return "article" if self.region == "article" else "main"
        return {"plain": "content", "margin": "wrapped"}.get(self.region, self.region)


ROOT_ANCESTRY = Ancestry(frozenset(), "plain")


def _parse_declared_purposes(attributes: str) -> set[str]:
    purposes = set()
    for name, raw_value in _ATTRIBUTE_PATTERN.findall(attributes):
        name, value = name.lower(), raw_value.strip("\"'")
        if (name, value) in (("role", "main"), ("itemprop", "articleBody")):
            purposes.add("main")
        elif name in ("class", "id", "role"):
            labels = " ".join(
                label
                for label in value.split()
                if not _MODIFIER_CLASS_PATTERN.search(label)
            )
            purposes.update(
                filter(
                    None,
                    (
                        _PURPOSE_BY_KEYWORD.get(word.lower())
                        for word in _WORD_PATTERN.findall(labels)
                    ),
                )
            )
        elif (
            name == "hidden" or name == "style" and _HIDDEN_STYLE_PATTERN.search(value)
        ):
            purposes.add("hidden")
    return purposes
