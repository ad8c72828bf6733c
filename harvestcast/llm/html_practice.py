"""Generate synthetic training pages for the extraction model: articles and boilerplate in varied layouts.

A crawl's labelled pages tend to come from only a few sites. Synthetic pages add variety, and their labels are
known by construction. They use the same names for both boilerplate and article topics, so the model has
to learn the difference. Their text is filler, since the model uses only its length and punctuation.
"""

import random
from itertools import count

from harvestcast.llm.html_names import (
    CONTENT_WORDS,
    POSITION_WORDS,
    WORD_TO_REGION,
    REGION_WORDS,
    CONTAINER_WORDS,
    TITLE_WORDS,
)

SEMANTIC_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}
MARKUP_STYLES = ("semantic", "landmark", "named", "anonymous")


def generate_synthetic_pages(n_pages: int, seed: int = 0) -> list[tuple[str, str]]:
    """Generate (html, main_text) pairs, evenly distributed across the markup styles."""
    rng = random.Random(seed)
    return [
        _SyntheticPageBuilder(rng, MARKUP_STYLES[index % len(MARKUP_STYLES)]).page()
        for index in range(n_pages)
    ]


class _SyntheticPageBuilder:
    def __init__(self, rng: random.Random, style: str) -> None:
        self._rng = rng
        self._style = style
        self._serial = count()
        self._article: list[str] = []

    def page(self) -> tuple[str, str]:
        rng, make_region = self._rng, self._part
        title = f"<h1>{self._kept(10, 70)}</h1>"
        inline_regions = (
            ()
            if self._style == "anonymous"
            else ("advert", "sidebar", "form", "notice", "menu")
        )
        body = "".join(
            self._section()
            + "".join(make_region(region, 0.12) for region in inline_regions)
            for _ in range(rng.randint(1, 3))
        )
        article_footer = (
            make_region("footer", 0.1) + make_region("comment", 0.4)
            if inline_regions
            else ""
        )
        attrs = (
            f" {rng.choice(['class', 'id'])}={rng.choice(sorted(CONTENT_WORDS))}"
            if self._style == "named"
            else ""
        )
        tag = (
            rng.choice(["article", "article", "main"])
            if self._style in ("semantic", "landmark")
            else "div"
        )
        article = (
            f"<{tag}{attrs}>{title}{self._maybe_boxed(body)}{article_footer}</{tag}>"
        )
        columns = rng.sample(
            [
                self._maybe_boxed(article + make_region("comment", 0.5)),
                make_region("sidebar", 0.5),
            ],
            2,
        )
        page_header = (
            make_region("notice", 0.3)
            + make_region("header", 0.6)
            + make_region("menu", 0.9)
            + (make_region("advert", 0.3) if inline_regions else "")
        )
        return page_header + self._maybe_boxed("".join(columns)) + make_region(
            "footer", 0.9
        ), "\n".join(self._article)

    def _section(self) -> str:
        rng = self._rng
        if rng.random() < 0.4:
            return self._maybe_boxed(self._paragraphs())
        slug = rng.choice(
            [rng.choice(TITLE_WORDS), f"{rng.choice(list(WORD_TO_REGION))}-topic"]
        )
        anchor = (
            "" if self._style == "anonymous" or rng.random() < 0.2 else f" id={slug}"
        )
        template = rng.choice(
            ["<section{}>{}</section>", "<div{}>{}</div>", "<h2{}>{}"]
        )
        if template.startswith("<section") and rng.random() < 0.4:
            return template.format(anchor, self._paragraphs())
        heading = (
            f"{'' if template.startswith('<h2') else '<h2>'}{self._kept(5, 40)}</h2>"
        )
        return template.format(anchor, heading + self._paragraphs())

    def _paragraphs(self) -> str:
        rng, add_text = self._rng, self._kept
        row_tag = (
            "<tr>"
            if self._style == "anonymous"
            else f"<tr class={rng.choice(['header', 'footer', 'alert', 'odd'])}>"
        )
        block_factories = [
            lambda: f"<p>{add_text(5, 400, '.')}</p>",
            lambda: f"<p>{add_text(5, 400)}</p>",
            lambda: f"<ul><li>{add_text(3, 60)}<li>{add_text(3, 60)}</ul>",
            lambda: f"<table>{row_tag}<th>{add_text(3, 20)}<tr><td>{add_text(3, 40)}</table>",
            lambda: f"<table>{row_tag}<td>{add_text(3, 20)}<td>{add_text(3, 40)}</table>",
            lambda: f"<blockquote><p>{add_text(20, 200, '.')}</p></blockquote>",
            lambda: f"<pre>{add_text(5, 200)}</pre>",
        ]
        if self._style in ("semantic", "landmark"):
            block_factories.append(
                lambda: f"<p><a href=/source>{add_text(10, 60)}</a></p>"
            )
            block_factories.append(
                lambda: f"<figure><figcaption>{add_text(10, 80, ' ©')}</figcaption></figure>"
            )
        return f"<p>{add_text(20, 900, '.')}</p>" + "".join(
            factory() for factory in rng.choices(block_factories, k=rng.randint(0, 2))
        )

    def _part(self, region: str, probability: float) -> str:
        rng = self._rng
        if rng.random() >= probability:
            return ""
        tag = "div"
        attrs = ""
        word = rng.choice(REGION_WORDS[region].split())
        if self._style == "semantic" and region in SEMANTIC_TAGS:
            tag = SEMANTIC_TAGS[region]
        elif self._style != "anonymous":
            name_variants = (
                word,
                word,
                f"{word}-{rng.choice(CONTAINER_WORDS)}",
                f"{rng.choice(POSITION_WORDS)}-{word}",
                f"xy-{word}",
            )
            tag = rng.choice(["div", "div", "section"])
            attrs = f" {rng.choice(['class', 'id'])}={rng.choice(name_variants)}"
        looks_like_topic = attrs.startswith(" id=xy") or (
            attrs.startswith(" id") and word in TITLE_WORDS
        )
        return f"<{tag}{attrs}>{self._contents(region, plain=not looks_like_topic and rng.random() < 0.4)}</{tag}>"

    def _contents(self, region: str, plain: bool) -> str:
        """Generate a region's inner HTML. A `plain` region is all prose, so only its name marks it as boilerplate."""
        rng, make_text = self._rng, self._text
        heading = f"<h3>{make_text(5, 25)}</h3>" * rng.randint(0, 1)
        if plain and self._style != "anonymous":
            return rng.choice(
                [make_text(10, 200, "."), f"{heading}<p>{make_text(20, 500, '.')}</p>"]
            )
        links = f"<ul>{''.join(f'<li>{self._link()}' for _ in range(rng.randint(2, 4)))}</ul>"
        comment = f"<div><div>{self._link()} {make_text(4, 20)}</div><p>{make_text(20, 400, '.')}</p></div>"
        return {
            "menu": links,
            "header": f"{self._link()}<p>{make_text(15, 60, rng.choice(['', '.']))}</p>",
            "footer": f"<p>© {make_text(15, 100, '.')}</p>{links}",
            "sidebar": heading
            + f"<p>{make_text(40, 200, '.')}</p>" * rng.randint(0, 1)
            + links,
            "comment": heading + comment * rng.randint(1, 3),
        }.get(region, f"<p>{make_text(20, 160, '.')}</p>{self._link()}")

    def _maybe_boxed(self, markup: str) -> str:
        return self._rng.choice([markup, f"<div>{markup}</div>"])

    def _link(self) -> str:
        return f"<a href=/elsewhere>{self._text(4, 30)}</a>"

    def _text(self, min_chars: int, max_chars: int, suffix: str = "") -> str:
        return (
            str(next(self._serial)).ljust(
                round(min_chars * (max_chars / min_chars) ** self._rng.random()), "x"
            )
            + suffix
        )

    def _kept(self, min_chars: int, max_chars: int, suffix: str = "") -> str:
        self._article.append(self._text(min_chars, max_chars, suffix))
        return self._article[-1]
