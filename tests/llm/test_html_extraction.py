import html
import re
from itertools import product
from operator import eq

import numpy as np
import pytest
from pyspark.sql import functions as F

from harvestcast.llm.crf import LinearChainCRF, forward_backward, fit_crf
from harvestcast.llm.html_blocks import parse_page
from harvestcast.llm.html_extraction import (
    extract_main_text,
    label_by_markup,
    train_extractor,
)
from harvestcast.llm.html_features import PRIOR_WEIGHTS
from harvestcast.llm.jobs import page_texts
from tests.llm.corpus import SyntheticLanguage
from tests.llm.sites import STYLES, SiteGenerator
from tests.support import load, sample_dir

MENU = "<ul><li><a href='/'>Home</a><li><a href='/news'>News</a></ul>"
FIRST = "The harvest came early this year, and prices fell."
SECOND = "Traders expect them to recover by the winter."
ARTICLE_HTML = f"<h1>Early harvest</h1><p>{FIRST}</p><p>{SECOND}</p>"
LAYOUTS = [
    f"<header><h1>Site</h1><nav>{MENU}</nav></header><main><article>{ARTICLE_HTML}"
    "</article><p>More</p></main><footer>End</footer>",
    f"<article>{ARTICLE_HTML}"
    f"<div class='ad-slot'>Buy it now.</div><section id=comments><article><p>{FIRST * 9}</article></section>",
    f"<body class=sidebar><form><div class='page has-sidebar'><main>{ARTICLE_HTML}"
    "<form><p>Write to us.</form></main></div></form>",
    f"<div class=cookieNotice><p>We use cookies.</div>{MENU}<div id=content>{ARTICLE_HTML}"
    f"</div><div class=sidebar><p>{FIRST}</div>",
    f"<table><tr><td>{MENU}<td>{ARTICLE_HTML}<tr><td>&copy; 2020 Somebody</table>",
    f"<div>{MENU}</div><div>{ARTICLE_HTML}</div><div><div><p>A reader wrote this.</div><div><p>And so did I.</div></div>",
    "<article><header><h1>Early harvest</h1><p>By Kim</header>"
    f"<p>{FIRST}<aside>Also</aside><p>{SECOND}<footer>Tags</article>",
    f"<article><h2><a href=/x>A teaser</a></h2></article><div class=post>{ARTICLE_HTML}"
    "<p hidden>No<script>'<p>'</script></div>",
    f"<div><div><h1>The site</h1></div><nav>{MENU}</nav><div>{ARTICLE_HTML}</div><div><p>About us.</div></div>",
    f"<div role=main aria-label='The search for early beans'>{ARTICLE_HTML}<span class=ad>Buy it now.</span></div><p>{FIRST}",
]
PAGE_TEMPLATES = [
    f"<nav>{MENU}</nav><article>{{}}</article><footer>End</footer>",
    f"{MENU}<div class=post>{{}}</div>",
]
TOPIC_SECTION_TEMPLATES = [
    "<section id=discussion><h2>Discussion</h2><p>{}</p></section>",
    "<section id=discussion><p>{}</p></section>",
    "<section id=related-work><h2>Related work</h2><p>See <a href=/paper>the paper</a>. {}</p></section>",
    "<section id=binary-search><h2>Binary search</h2><p>{}</p><pre>low = 0</pre></section>",
    "<div class=section id=market-share><h2>Market share</h2><p>{}</p></div>",
    "<h2 id=social-impact>Social impact</h2><p>{}</p>",
    "<table><thead><tr class=header><th>Crop<th>Price</thead><tr class=odd><td>Basil<td>12</table>",
    "<p><a href=/report>The whole report</a></p>",
]
BOILERPLATE_SNIPPETS = [
    "<div class=ad>Buy it now.</div>",
    f"<div class='ad-leaderboard wide'><p>{SECOND}</p></div>",
    f"<div id=cookie-notice><p>{SECOND}</p></div>",
    f"<div class=related-stories><h3>Read on</h3>{MENU}</div>",
    f"<section class=newsletter><h2>Stay informed</h2><p>{SECOND}</p></section>",
    f"<section id=comments><h2>Comments</h2><p>{SECOND}</p><p>{FIRST}</p></section>",
    f"<div class=comments><div class=comment><p>{SECOND}</p></div></div>",
    f"<section id=discussion><h2>Discussion</h2><div><a href=/kim>Kim</a> wrote<p>{SECOND}</p></div></section>",
    "<section id=related-work><div class=sponsored>Buy it now.</div></section>",
]


def extract_texts(spark, model, html_pages: list) -> list[str]:
    pages_df = spark.createDataFrame([(page,) for page in html_pages], "html string")
    return [row.text for row in extract_main_text(pages_df, model).collect()]


@pytest.fixture(scope="module")
def model(spark):
    return train_extractor(
        label_by_markup(spark.read.parquet(f"{sample_dir('sf0.01')}/pages.parquet"))
    )


def test_blocks_are_decoded_trimmed_and_free_of_markup():
    page = "<title>T</title><p> a&amp;b\n <b>c</b>d&nbsp;&#x1F600;<br>e<!-- <p>f --><p>g<i hidden>h</i>&lt;p&gt;<div>i"
    assert [block.text for block in parse_page(page).blocks] == [
        "a&b cd 😀",
        "e",
        "g<p>",
        "i",
    ]


def test_viterbi_and_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    for size in [1, 2, 6] * 10:
        scores, transitions, edge_types = (
            rng.normal(size=size),
            rng.normal(size=(2, 2, 2)),
            rng.integers(0, 2, size),
        )
        paths = np.array(list(product((0, 1), repeat=size)))
        path_scores = paths @ scores + transitions[
            edge_types[1:], paths[:, :-1], paths[:, 1:]
        ].sum(axis=1)
        crf = LinearChainCRF(
            {str(i): score for i, score in enumerate(scores.tolist())},
            transitions.tolist(),
        )
        assert (
            crf.decode([[str(i)] for i in range(size)], edge_types.tolist())
            == paths[path_scores.argmax()].tolist()
        )
        marginals, pair_marginals = forward_backward(
            scores, edge_types, np.array([size]), transitions
        )
        assert marginals == pytest.approx(
            np.exp(path_scores) @ paths / np.exp(path_scores).sum()
        )
        assert pair_marginals.sum() == pytest.approx(size - 1)


def test_job_extracts_article_from_every_sample_page(spark):
    actual = {
        row.page_id: (row.text, row.n_chars)
        for row in page_texts(spark, sample_dir("sf0.1")).collect()
    }
    for page in load(sample_dir("sf0.1"), "pages"):
        parts = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )
        assert actual[page["page_id"]] == (text, len(text))


def test_extracts_article_from_unseen_layouts(spark, model):
    assert extract_texts(spark, model, LAYOUTS) == [
        f"Early harvest\n{FIRST}\n{SECOND}"
    ] * len(LAYOUTS)


@pytest.mark.parametrize("style", STYLES)
def test_extracts_full_articles_for_every_site_style(spark, model, style):
    generator = SiteGenerator(7)
    html_pages, expected = zip(
        *(generator.page(style) for _ in range(200)), strict=True
    )
    assert (
        sum(
            actual == text
            for actual, text in zip(
                extract_texts(spark, model, html_pages), expected, strict=True
            )
        )
        >= 196
    )


@pytest.mark.parametrize("frame", PAGE_TEMPLATES)
def test_keeps_article_sections_with_boilerplate_like_names(spark, model, frame):
    pages = [
        frame.format(ARTICLE_HTML + section.format(FIRST) + f"<p>{SECOND}</p>")
        for section in TOPIC_SECTION_TEMPLATES
    ]
    section_texts = [
        [block.text for block in parse_page(section.format(FIRST)).blocks]
        for section in TOPIC_SECTION_TEMPLATES
    ]
    assert extract_texts(spark, model, pages) == [
        "\n".join(["Early harvest", FIRST, SECOND, *lines, SECOND])
        for lines in section_texts
    ]


@pytest.mark.parametrize("frame", PAGE_TEMPLATES)
def test_removes_boilerplate_inside_article(spark, model, frame):
    pages = [
        frame.format(ARTICLE_HTML + snippet + suffix)
        for snippet in BOILERPLATE_SNIPPETS
        for suffix in ("", f"<p>{FIRST}</p>")
    ]
    article_text = f"Early harvest\n{FIRST}\n{SECOND}"
    assert extract_texts(spark, model, pages) == [
        article_text,
        f"{article_text}\n{FIRST}",
    ] * len(BOILERPLATE_SNIPPETS)


def test_trained_model_outperforms_prior_on_unseen_layouts(spark, model):
    generator = SiteGenerator(8)
    html_pages, expected = zip(
        *(generator.page(style) for style in STYLES for _ in range(50)), strict=True
    )
    models = model, fit_crf([], PRIOR_WEIGHTS)
    trained_correct, untrained_correct = (
        sum(map(eq, extract_texts(spark, crf, html_pages), expected)) for crf in models
    )
    assert trained_correct >= 196 and untrained_correct <= 180


def test_learns_unmarked_boilerplate_from_labelled_pages(spark):
    language, pages = SyntheticLanguage(5), []
    for _ in range(80):
        paragraphs = [
            language.text(language.rng.randint(5, 40)) + "."
            for _ in range(language.rng.randint(1, 5))
        ]
        body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
        pages.append(
            (
                f"<div>{MENU}</div><div>{body}<center>{language.text(12)}</center></div>",
                "\n".join(paragraphs),
            )
        )
    trained_model = train_extractor(
        spark.createDataFrame(
            [*pages[:40], (None, "x")], "html string, main_text string"
        )
    )
    html_pages, expected = map(list, zip(*pages[40:]))
    assert extract_texts(spark, trained_model, html_pages) == expected
    assert not set(extract_texts(spark, fit_crf([], PRIOR_WEIGHTS), html_pages)) & set(
        expected
    )


def test_handles_edge_case_pages(spark, model):
    nested_page = "<article>" + "<div>" * 20_000 + "Deep down."
    long_page = "<article>" + f"<p>{FIRST}" * 20_000
    edge_cases = [
        None,
        "",
        "<",
        "<![x <a",
        "<article></article><nav>Menu</nav>",
        "<article>&#" + "9" * 5000,
        FIRST,
        FIRST,
        nested_page,
        long_page,
    ]
    assert (
        extract_texts(
            spark,
            model,
            [
                fragment * 100_000
                for fragment in ("<a ", "<!--", "<a b='", "<script>", "</")
            ],
        )
        == [""] * 5
    )
    expected = [
        "",
        "",
        "<",
        "",
        "",
        "\ufffd",
        FIRST,
        FIRST,
        "Deep down.",
        "\n".join([FIRST] * 20_000),
    ]
    assert extract_texts(spark, model, edge_cases) == expected


def test_handles_column_name_collisions_and_empty_input(spark):
    pages_df = spark.createDataFrame([(LAYOUTS[0],)], "html string")
    pages_df = pages_df.withColumns(
        {name: F.lit("given") for name in ("text", "lot", "_record")}
    )
    untrained_model = train_extractor(label_by_markup(pages_df.limit(0)))
    row = extract_main_text(pages_df, untrained_model).first()
    assert (row.text[:5], row.lot, row["_record"]) == ("Early", "given", "given")
    assert extract_main_text(pages_df.limit(0), untrained_model).collect() == []
