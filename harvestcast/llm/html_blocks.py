"""Parse a web page into leaf blocks of visible text, each with its position in the element tree."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

# Void elements have no content, inline elements don't end a block, and skipped elements have their content ignored.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label link mark meta nobr "
    "picture q rp rt ruby s samp small source span strike strong sub sup time tt u var wbr".split()
)
SKIPPED_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg template "
    "textarea title video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Maps ARIA roles and microdata properties to their equivalent semantic tags.
ROLE_TAGS = {"main": "main", "article": "article", "articleBody": "article"}
# The open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# End-tag patterns for raw text elements, whose content is not parsed as markup.
RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE)
    for tag in "iframe noembed noframes noscript script style textarea title".split()
}
# Matches a comment, tag or declaration. Each may end at EOF, so unterminated markup is never rescanned.
MARKUP_PATTERN = re.compile(
    r"""<(?: !-(?=-).*?(?:--!?>|\Z)
           | (/?)([A-Za-z][^\s/>]*+) ((?:[^>=]++ | =\s*+(?:"[^"]*+"|'[^']*+')?)*+) (?:>|\Z)
           | [!?/][^>]*+(?:>|\Z) )""",
    re.DOTALL | re.VERBOSE,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
INLINE_AD_PATTERN = re.compile(
    r"(?<![a-z])(?:ads?|adsby[a-z]*|advert[a-z]*|sponsored)(?![a-z])", re.IGNORECASE
)
OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#([0-9]{20,})")


@dataclass(slots=True)
class Element:
    """A block-level element. `names` joins its class and role names; `parent` is an index into `Page.elements`."""

    tag: str
    names: str
    parent: int
    own_id: str = ""


@dataclass(slots=True)
class Block:
    text: str
    link_chars: int
    element: int


@dataclass
class Page:
    """A parsed page: block-level elements (parents first, body at index 0) and text blocks in document order."""

    elements: list[Element] = field(default_factory=lambda: [Element("body", "", 0)])
    blocks: list[Block] = field(default_factory=list)


def parse_page(html: str) -> Page:
    """Parse possibly malformed HTML, decoding character references and collapsing whitespace in each block."""
    parser = _BlockParser()
    pos = int(html.startswith("\N{BYTE ORDER MARK}"))
    while match := MARKUP_PATTERN.search(html, pos):
        if match.start() > pos:
            parser.text(html[pos : match.start()])
        (closing_slash, name, attributes), pos = match.groups(""), match.end()
        tag = name.lower()
        if closing_slash:
            parser.end_tag(tag)
        elif not tag or (tag in SKIPPED_TAGS and attributes.endswith("/")):
            continue
        elif tag in RAW_TEXT_END_PATTERNS:
            pos = RAW_TEXT_END_PATTERNS[tag].search(html, pos).start()
        else:
            parser.start_tag(tag, attributes)
    parser.text(html[pos:])
    parser.end_block()
    return parser.page


def _decode_entities(text: str) -> str:
    # Truncate to stay within Python's int conversion limit; eight digits already exceed the largest code point.
    return (
        unescape(
            OVERLONG_CHAR_REF_PATTERN.sub(lambda m: "&#0" + m[1].lstrip("0")[:8], text)
        )
        if "&" in text
        else text
    )


def _extract_element_names(attributes: dict[str, str]) -> str:
    """Join the class, role and itemprop values, plus the aria-label unless it is long enough to be a title."""
    names = [
        attributes[name] for name in ("class", "role", "itemprop") if name in attributes
    ]
    label_words = attributes.get("aria-label", "").split()
    return " ".join(names + label_words if len(label_words) <= 2 else names)


class _BlockParser:
    def __init__(self) -> None:
        self.page = Page()
        self._open: list[tuple[str, int, bool]] = [("body", 0, False)]
        self._open_tags = Counter()
        self._pieces: list[str] = []
        self._link_chars, self._in_link = 0, False

    def start_tag(self, tag: str, raw_attrs: str) -> None:
        if tag in ("html", "head", "body"):
            return
        attrs = {
            name.lower(): value.strip("\"'")
            for name, value in ATTRIBUTE_PATTERN.findall(raw_attrs)
        }
        skipped = (
            tag in SKIPPED_TAGS
            or "hidden" in attrs
            or attrs.get("aria-hidden") == "true"
        )
        skipped = skipped or bool(HIDDEN_STYLE_PATTERN.search(attrs.get("style", "")))
        if tag in INLINE_TAGS or tag in SKIPPED_TAGS:
            self._in_link = "href" in attrs if tag == "a" else self._in_link
            if (
                skipped or INLINE_AD_PATTERN.search(attrs.get("class", ""))
            ) and tag not in VOID_TAGS:
                self._push(tag, self._open[-1][1], True)
            return
        while tag != "br" and self._open[-1][0] in (
            "p",
            *IMPLIED_END_TAGS.get(tag, ()),
        ):
            self._pop()
        _, parent, parent_skipped = self._open[-1]
        if not parent_skipped:
            self.end_block()
        if tag not in VOID_TAGS:
            semantic_tag = ROLE_TAGS.get(
                attrs.get("role") or attrs.get("itemprop"), tag
            )
            self.page.elements.append(
                Element(
                    semantic_tag,
                    _extract_element_names(attrs),
                    parent,
                    attrs.get("id", ""),
                )
            )
            self._push(tag, len(self.page.elements) - 1, skipped or parent_skipped)

    def end_tag(self, tag: str) -> None:
        self._in_link = self._in_link and tag != "a"
        if self._open_tags[tag]:
            while self._pop() != tag:
                pass
        elif tag in HEADING_TAGS and self._open[-1][0] in HEADING_TAGS:
            self._pop()
        elif tag in ("p", "br") and not self._open[-1][2]:
            self.end_block()

    def text(self, data: str) -> None:
        if not self._open[-1][2]:
            self._pieces.append(_decode_entities(data))
            self._link_chars += len(data.strip()) if self._in_link else 0

    def end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.page.blocks.append(
                    Block(text, min(self._link_chars, len(text)), self._open[-1][1])
                )
            self._pieces, self._link_chars = [], 0

    def _push(self, tag: str, element_index: int, skipped: bool) -> None:
        self._open.append((tag, element_index, skipped))
        self._open_tags[tag] += 1

    def _pop(self) -> str:
        tag, _, skipped = self._open[-1]
        if not skipped:
            self.end_block()
            self._in_link = False
        self._open.pop()
        self._open_tags[tag] -= 1
        return tag
