"""Compute features for the extraction model from each block's text and ancestor elements."""

from dataclasses import dataclass

from harvestcast.llm.html_blocks import HEADING_TAGS, Element, Page
from harvestcast.llm.html_names import TITLE_WORDS, RegionHint, read_names

# Maps semantic tags to the boilerplate regions they indicate.
REGION_TAGS = {
    "nav": "menu",
    "menu": "menu",
    "header": "header",
    "footer": "footer",
    "aside": "sidebar",
    "dialog": "notice",
    "form": "form",
}
GENERIC_CONTAINER_TAGS = frozenset([*REGION_TAGS, "article", "main", "section"])
MIN_MENU_LINKS = 2
MAX_BYLINE_CHARS = 80
HINT_PREFIX = "hint="
SENTENCE_END_CHARS = tuple('.!?…。"”')

# Prior weights based on HTML semantics. Pages with a landmark use separate weights, prefixed with "*",
# because text features matter far less there. Weights for name hints are learned during training.
PRIOR_WEIGHTS = {
    **{
        f"{prefix}region={region}": -16.0
        for region in REGION_TAGS.values()
        for prefix in ("", "*")
    },
    "*inside=True": 8.0,
    "*inside=False": -8.0,
    "inside=True": 3.0,
    "inside=False": -2.0,
    "named=True": 1.5,
    "links=4": -3.0,
    "tag=h1": 3.0,
    "rival_title=True": -6.0,
    "copyright=True": -2.0,
}


@dataclass
class PageLayout:
    """Per-element layout: tag-based region, name hints, and whether it is in the main container or named as content.

    The main container is the page's landmark (an <article> or <main> element), falling back to the container
    of its title and prose, and then to its densest container.
    """

    regions: list[str | None]
    hints: list[tuple[str, ...]]
    inside: list[bool]
    named: list[bool]
    has_landmark: bool


def extract_block_features(page: Page) -> tuple[list[list[str]], list[bool]]:
    """Return each block's features and whether it is a sibling of the previous block."""
    layout = analyse_page_layout(page)
    elements = page.elements
    n_blocks = len(page.blocks)
    prefix = "*" if layout.has_landmark else ""
    has_title = any(
        in_main and element.tag == "h1"
        for element, in_main in zip(elements, layout.inside, strict=True)
    )
    features = []
    sibling_flags = []
    prev_parent = None
    for index, block in enumerate(page.blocks):
        element, text = elements[block.element], block.text
        parent = elements[element.parent]
        features.append(
            [
                f"{prefix}region={layout.regions[block.element]}",
                f"{prefix}inside={layout.inside[block.element]}",
                f"{prefix}named={layout.named[block.element]}",
                f"{prefix}tag={element.tag}",
                f"{prefix}rival_title={has_title and element.tag == 'h1' and not layout.inside[block.element]}",
                f"{prefix}parent={parent.tag}>{element.tag}",
                f"{prefix}path={elements[parent.parent].tag}>{parent.tag}>{element.tag}",
                f"{prefix}length={min(len(text).bit_length(), 10)}",
                f"{prefix}links={round(4 * block.link_chars / len(text))}",
                f"{prefix}sentence={text.endswith(SENTENCE_END_CHARS)}",
                f"{prefix}copyright={'©' in text}",
                f"{prefix}position={4 * index // n_blocks}",
                *layout.hints[block.element],
            ]
        )
        sibling_flags.append(element.parent == prev_parent)
        prev_parent = element.parent
    return features, sibling_flags


def label_blocks_from_markup(page: Page) -> list[bool] | None:
    """Label article blocks from semantic tags. Return None if there is no landmark or a name hint conflicts."""
    layout = analyse_page_layout(page)
    labels = [
        layout.inside[block.element] and not layout.regions[block.element]
        for block in page.blocks
    ]
    is_ambiguous = any(
        is_content and layout.hints[b.element]
        for b, is_content in zip(page.blocks, labels, strict=True)
    )
    return labels if layout.has_landmark and not is_ambiguous else None


def augment_page(page: Page) -> list[Page]:
    """Return two variants of the page: one without landmarks, and one with only anonymous containers."""
    without_landmarks = [
        Element("div", "", e.parent) if _landmark_kind(e) else e for e in page.elements
    ]
    anonymous = [
        Element("div" if e.tag in GENERIC_CONTAINER_TAGS else e.tag, "", e.parent)
        for e in page.elements
    ]
    return [Page(without_landmarks, page.blocks), Page(anonymous, page.blocks)]


def analyse_page_layout(page: Page) -> PageLayout:
    elements = page.elements
    starts_with_heading = {
        e.parent
        for index, e in enumerate(elements)
        if e.tag in HEADING_TAGS and e.parent == index - 1
    }
    parsed_names = [
        read_names(e.tag, e.names, e.own_id, index in starts_with_heading)
        for index, e in enumerate(elements)
    ]
    landmark_kinds = [_landmark_kind(element) for element in elements]
    title_counts = _sum_over_subtrees(page, [e.tag == "h1" for e in elements])
    main_counts = _sum_over_subtrees(page, [k == "main" for k in landmark_kinds])
    prose_totals = _sum_over_subtrees(page, _prose(page, [None] * len(elements)))
    content_types = _classify_content_types(
        page, [index for index, (hint, _) in enumerate(parsed_names) if hint]
    )

    # Suspected boilerplate is excluded from the main container search; only the model decides whether to drop it.
    regions = [None]
    suspected_regions = [None]
    hints = [()]
    for index, element in enumerate(elements[1:], 1):
        tag_region, hint = REGION_TAGS.get(element.tag), parsed_names[index][0]
        # A form or class that wraps the whole page carries no signal about its blocks.
        is_large = landmark_kinds[index] or 2 * prose_totals[index] > prose_totals[0]
        if main_counts[index] or (
            title_counts[index]
            and (tag_region or hint and hint.region) != "header"
            and is_large
        ):
            tag_region = hint = None
        may_be_topic = (
            hint and hint.use in ("anchor", "table") and content_types[index] == "prose"
        )
        regions.append(regions[element.parent] or tag_region)
        suspected_regions.append(
            suspected_regions[element.parent]
            or tag_region
            or (hint.region if hint and not may_be_topic else None)
        )
        element_hints = _hint_features(hint, content_types[index]) if hint else ()
        hints.append(
            tuple(dict.fromkeys(hints[element.parent] + element_hints))
            if element_hints
            else hints[element.parent]
        )

    content_chars = _prose(page, suspected_regions)
    content_totals = _sum_over_subtrees(page, content_chars)
    landmarks = [
        (
            kind == "article" and bool(title_counts[i]),
            kind == "article" and 3 * content_totals[i] >= content_totals[0],
            kind == "main",
            content_totals[i],
            i,
        )
        for i, kind in enumerate(landmark_kinds)
        if kind and not suspected_regions[i]
    ]
    has_landmark = bool(landmarks) and any(max(landmarks)[:3])
    main_index = (
        max(landmarks)[-1]
        if has_landmark
        else _find_title_container(page, content_chars, suspected_regions)
        or _find_densest_container(page, content_chars)
    )

    in_main = [main_index == 0]
    named_as_content = [False]
    for index, element in enumerate(elements[1:], 1):
        in_main.append(index == main_index or in_main[element.parent])
        named_as_content.append(
            named_as_content[element.parent] or parsed_names[index][1]
        )
        if (
            in_main[index]
            and element.tag in HEADING_TAGS
            and suspected_regions[index] == "header"
            and main_index
        ):
            regions[index], hints[index] = None, ()
    return PageLayout(regions, hints, in_main, named_as_content, has_landmark)


def _hint_features(hint: RegionHint, content_type: str) -> tuple[str, ...]:
    name_type = (
        "phrase"
        if not hint.is_alone
        else "title" if hint.word in TITLE_WORDS else "label"
    )
    suffixes = (
        "",
        f",{hint.word}",
        f",{content_type}",
        f",{name_type}",
        f",{name_type},{content_type}",
    )
    return tuple(f"{HINT_PREFIX}{hint.use}{suffix}" for suffix in suffixes)


def _classify_content_types(page: Page, indices: list[int]) -> dict[int, str]:
    """Classify the given elements as mostly `links`, `bylines` (short linked lines outside paragraphs) or `prose`."""
    if not indices:
        return {}
    excess_link_chars, byline_counts = [0] * len(page.elements), [0] * len(
        page.elements
    )
    for block in page.blocks:
        excess_link_chars[block.element] += 2 * block.link_chars - len(block.text)
        is_short_line = (
            page.elements[block.element].tag not in (*HEADING_TAGS, "p")
            and len(block.text) < MAX_BYLINE_CHARS
        )
        byline_counts[block.element] += is_short_line and block.link_chars > 0
    excess_link_chars, byline_counts = _sum_over_subtrees(
        page, excess_link_chars
    ), _sum_over_subtrees(page, byline_counts)
    return {
        index: (
            "links"
            if excess_link_chars[index] > 0
            else "bylines" if byline_counts[index] else "prose"
        )
        for index in indices
    }


def _landmark_kind(element: Element) -> str | None:
    return element.tag if element.tag in ("article", "main") else None


def _prose(page: Page, regions: list[str | None]) -> list[int]:
    """Count the non-link characters in each element's own blocks, excluding boilerplate regions."""
    char_counts = [0] * len(page.elements)
    for block in page.blocks:
        if not regions[block.element]:
            char_counts[block.element] += len(block.text) - block.link_chars
    return char_counts


def _sum_over_subtrees(page: Page, values: list[int]) -> list[int]:
    """Sum `values` over each element and its descendants."""
    totals = list(values)
    for index in range(len(totals) - 1, 0, -1):
        totals[page.elements[index].parent] += totals[index]
    return totals


def _find_title_container(
    page: Page, prose_chars: list[int], regions: list[str | None]
) -> int | None:
    """Find the smallest container with both a title and substantial prose, keeping an article's sections together.

    Containers that include a link list are rejected, since their title is the site name above the menu.
    """
    elements = page.elements
    child_chars = [0] * len(prose_chars)
    link_counts = [0] * len(prose_chars)
    title_lengths = [
        chars if element.tag == "h1" else 0
        for element, chars in zip(elements, prose_chars, strict=True)
    ]
    for element, chars, title_length in zip(
        elements, prose_chars, title_lengths, strict=True
    ):
        child_chars[element.parent] += chars - title_length
    for block in page.blocks:
        link_counts[block.element] += 2 * block.link_chars > len(
            block.text
        ) and regions[block.element] in (None, "menu")
    min_chars = max(child_chars) / 2
    totals = (
        _sum_over_subtrees(page, values)
        for values in (prose_chars, title_lengths, link_counts)
    )
    candidates = [
        (chars, -index)
        for index, (chars, title_length, link_blocks) in enumerate(
            zip(*totals, strict=True)
        )
        if title_length
        and chars - title_length >= min_chars
        and link_blocks < MIN_MENU_LINKS
    ]
    return -min(candidates)[1] if candidates else None


def _find_densest_container(page: Page, prose_chars: list[int]) -> int:
    """Find the container with the most prose in its children. Grandchildren count half; a title triples the score."""
    scores = [0.0] * len(prose_chars)
    title_parents = set()
    for element, chars in zip(page.elements, prose_chars, strict=True):
        scores[element.parent] += chars
        if element.parent:
            scores[page.elements[element.parent].parent] += chars / 2
        if chars and element.tag == "h1":
            title_parents.add(element.parent)
    return max(
        range(len(scores)),
        key=lambda index: scores[index] * (3 if index in title_parents else 1),
    )
