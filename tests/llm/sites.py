"""Generate synthetic web pages in varied layouts, each paired with its ground-truth article text."""

from tests.llm.corpus import SyntheticLanguage

# Candidate opening tags for each page region, by markup style.
STYLES = {
    "semantic": {
        "header": ["header"],
        "menu": ["nav"],
        "sidebar": ["aside"],
        "footer": ["footer"],
        "notice": ["dialog open", "div class=cookie-banner"],
        "advert": ["div class=ad", "aside class=sponsored", "ins class=adsbyexample"],
        "comments": ["section id=comments", "section class=reader-comments"],
        "story": ["article", "main", "article class='post comments-open'"],
    },
    "roles": {
        "header": ["div role=banner"],
        "menu": ["div role=navigation"],
        "sidebar": ["div role=complementary"],
        "footer": ["div role=contentinfo"],
        "notice": ["div role=dialog"],
        "advert": ["div aria-label=Advertisement"],
        "comments": ["div aria-label='Reader comments'", "div itemprop=comment"],
        "story": ["div role=main", "div role=article", "div itemprop=articleBody"],
    },
    "named": {
        "header": ["div id=header", "div class=site-head", "div id=hdr", "div id=top"],
        "menu": ["div class=menu", "div id=mainnav", "div class=topmenu"],
        "sidebar": [
            "div id=sidebar",
            "div class=side",
            "div class=right-rail",
            "div class=rightsidebar",
        ],
        "footer": [
            "div id=footer",
            "div class=foot",
            "div id=ftr",
            "div class=pagefooter",
        ],
        "notice": ["div class=cookiebar", "div id=consent"],
        "advert": [
            "div class=adbox",
            "div class=promo",
            "div class=advertorial",
            "p class=ad",
        ],
        "comments": [
            "div id=comments",
            "div class=commentsection",
            "div class=user-feedback",
        ],
        "story": [
            "div id=content",
            "div class=post-body",
            "section class=entry",
            "div class=story",
        ],
    },
    "anonymous": {
        region: ["div", "div class=c7"]
        for region in (
            "header",
            "menu",
            "sidebar",
            "footer",
            "notice",
            "comments",
            "story",
        )
    },
}


class SiteGenerator:
    def __init__(self, seed: int) -> None:
        self._language = SyntheticLanguage(seed)
        self._rng = self._language.rng

    def page(self, style: str) -> tuple[str, str]:
        """Generate a page and return its HTML and expected main text."""
        rng = self._rng
        tags = STYLES[style]
        prose = self._prose

        def render(region: str, inner_html: str, probability: float = 1) -> str:
            if region not in tags or rng.random() >= probability:
                return ""
            opening_tag = rng.choice(tags[region])
            return f"<{opening_tag}>{inner_html}</{opening_tag.split()[0]}>"

        title = self._language.text(6)
        sections = [self._section() for _ in range(rng.randint(1, 3))]
        wrapper = rng.choice(["{}", "{}", "<div>{}</div>", "<section>{}</section>"])
        advert = render("advert", prose(4, 12), 0.4)
        body = advert.join(wrapper.format(markup) for markup, _ in sections)
        article = render(
            "story",
            f"<h1>{title}</h1>" + rng.choice(["{}", "<div>{}</div>"]).format(body),
        )
        comment_divs = (
            f"<div><div>{self._link()} wrote</div><p>{prose(5, 50)}</p></div>"
            for _ in range(rng.randint(1, 6))
        )
        comments = render(
            "comments", f"<h3>{self._language.text(2)}</h3>{''.join(comment_divs)}", 0.6
        )
        sidebar = render(
            "sidebar",
            f"<h3>{self._language.text(2)}</h3><p>{prose(8, 30)}</p>{self._links()}",
            0.6,
        )
        columns = [
            rng.choice(["{}", "<div>{}</div>"]).format(article + comments),
            sidebar,
        ]
        rng.shuffle(columns)
        markup = [
            render("notice", f"<p>{prose(10, 25)}</p><button>OK</button>", 0.5),
            render("header", f"{self._link()}<p>{prose(3, 8)}</p>", 0.8),
            render("menu", self._links()),
            rng.choice(["{}", "<div>{}</div>"]).format("".join(columns)),
            render("footer", f"<p>&copy; {prose(4, 15)}</p>{self._links()}"),
        ]
        return "".join(markup), "\n".join(
            [title, *(text for _, texts in sections for text in texts)]
        )

    def _section(self) -> tuple[str, list[str]]:
        rng = self._rng
        make_short_text = lambda: self._language.text(self._rng.randint(1, 6))
        block_types = [
            ("<h2>{}</h2>", make_short_text),
            ("<ul><li>{}<li>{}<li>{}</ul>", make_short_text),
            ("<table><tr><td>{}<td>{}<tr><td>{}<td>{}</table>", make_short_text),
            ("<blockquote><p>{}</p></blockquote>", lambda: self._prose(5, 30)),
            ("<pre>{}</pre>", make_short_text),
            ("<p>{}</p>", lambda: self._prose(1, 4)),
        ]
        paragraph = ("<p>{}</p>", lambda: self._prose(15, 90))
        blocks = [
            paragraph,
            *rng.choices(
                [paragraph, *block_types],
                [6] + [1] * len(block_types),
                k=rng.randint(1, 4),
            ),
        ]
        texts = [
            make_text()
            for template, make_text in blocks
            for _ in range(template.count("{}"))
        ]
        return "".join(template for template, _ in blocks).format(*texts), texts

    def _prose(self, min_words: int, max_words: int) -> str:
        return (
            self._language.text(self._rng.randint(min_words, max_words)).capitalize()
            + "."
        )

    def _link(self) -> str:
        return f"<a href='/to'>{self._language.text(2)}</a>"

    def _links(self) -> str:
        return f"<ul>{''.join(f'<li>{self._link()}' for _ in range(self._rng.randint(2, 6)))}</ul>"
