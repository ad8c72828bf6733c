"""Derive region hints from an element's classes, id and role. Hints are model features, not hard rules.

The same word can refer to a page region or an article topic: compare a container with class "related"
to a section with id "related-work". Each hint therefore records the context in which its keyword appears.
"""

import re
from functools import lru_cache
from typing import NamedTuple

from harvestcast.llm.html_blocks import HEADING_TAGS

# Boilerplate regions and the keywords that sites commonly use for them.
REGION_WORDS = {
    "menu": "nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar topbar toc",
    "header": "header hdr masthead banner",
    "footer": "footer foot ftr contentinfo copyright colophon",
    "sidebar": "sidebar aside rail complementary widget related recommended share sharing social tags",
    "notice": "cookie cookies consent gdpr notice alert alertdialog dialog popup modal disclaimer",
    "advert": "ad ads advert adverts advertisement advertising advertorial sponsor sponsored promo",
    "form": "form newsletter subscribe signup login search",
    "comment": "comment comments commentlist reply replies respond responses discussion feedback",
}
# Region keywords that could also be the full title of an article section.
TITLE_WORDS = "advertising consent cookies discussion feedback form navigation responses search sharing tags".split()
# Keywords for a region's position, for its container type, and for main content.
POSITION_WORDS = (
    "main site page top bottom left right side sub user reader inline".split()
)
CONTAINER_WORDS = "area banner bar block box buttons container links list posts section slot unit wrap wrapper".split()
CONTENT_WORDS = frozenset("article body content entry main post story text".split())
TABLE_TAGS = frozenset("table caption thead tbody tfoot tr th td".split())

WORD_TO_REGION = {
    word: region for region, words in REGION_WORDS.items() for word in words.split()
}
LAYOUT_WORDS = frozenset([*POSITION_WORDS, *CONTAINER_WORDS, *CONTENT_WORDS])
# A region keyword may have a position prefix or container suffix, as in "mainnav" or "cookiebar".
REGION_NAME_PATTERN = re.compile(
    f"(?:{'|'.join(POSITION_WORDS)})?({'|'.join(WORD_TO_REGION)})(?:{'|'.join(CONTAINER_WORDS)})?"
)
# Modifier classes such as "has-sidebar" or "comments-open" describe an element without identifying its region.
QUALIFIER_PATTERN = re.compile(
    r"\b(?:has|with|without|no|tag|category)[-_]\S*|\b[a-z]++[-_](?:open|closed|enabled|free)\b"
)
NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


class RegionHint(NamedTuple):
    """A region keyword (`word`) and its context (`use`): `class`, `id`, `anchor` (heading or section id) or `table`.

    `is_alone` is true if the name contains only region and layout keywords.
    """

    word: str
    use: str
    is_alone: bool

    @property
    def region(self) -> str:
        return WORD_TO_REGION[self.word]


@lru_cache(maxsize=4096)
def read_names(
    tag: str, names: str, own_id: str, opens_with_heading: bool
) -> tuple[RegionHint | None, bool]:
    """Return an element's strongest region hint and whether its names contain a content keyword."""
    is_anchor = tag == "section" or tag in HEADING_TAGS or opens_with_heading
    candidates = [
        *((name, "class") for name in names.split()),
        (own_id, "anchor" if is_anchor else "id"),
    ]
    hints, is_content = [], False
    for name, context in candidates:
        words = [
            word.lower()
            for word in NAME_WORD_PATTERN.findall(QUALIFIER_PATTERN.sub("", name))
        ]
        is_content = is_content or not CONTENT_WORDS.isdisjoint(words)
        matches = [REGION_NAME_PATTERN.fullmatch(word) for word in words]
        is_layout_only = all(
            match or word in LAYOUT_WORDS
            for match, word in zip(matches, words, strict=True)
        )
        hints += (
            RegionHint(
                match[1], "table" if tag in TABLE_TAGS else context, is_layout_only
            )
            for match in matches
            if match
        )
    return (
        max(hints, key=lambda hint: (hint.use == "class", hint.is_alone), default=None),
        is_content,
    )
