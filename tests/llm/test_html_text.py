"""Tests for main-text extraction on synthetic pages, including deliberately malformed HTML."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marquee.llm.html_text import main_text
from marquee.llm.queries import page_texts
from tests.llm.corpus import get_physical_plan
from tests.support import assert_rows_equal, connect_duckdb

FIRST_PARAGRAPH = "The river rose overnight, and by morning the lower fields, the mill and the old road lay under water."
SECOND_PARAGRAPH = "Nobody was hurt, the mayor said, although three families, with their dogs, had to leave by boat at dawn."
NOISE = (
    "Well, I think, and I have said so before, that this, that, and the other thing, are all, frankly, wrong. "
    * 4
)
MENU = "".join(
    f'<li><a href="/{name}">Go to the {name} pages</a>'
    for name in ("news", "sport", "weather", "shop")
)
ARTICLE_HTML = (
    f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><p>Short.</p><p>{SECOND_PARAGRAPH}</p>"
)
ARTICLE_TEXT = f"Flood {FIRST_PARAGRAPH} Short. {SECOND_PARAGRAPH}"

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{MENU}</nav><article>{ARTICLE_HTML}</article><aside>{NOISE}</aside>",
    "named": f'<div id="sideBar"><p>{NOISE}</div><div class="post">{ARTICLE_HTML}</div><div class="page-footer">{NOISE}</div>',
    "nameless": f"<div><ul>{MENU}</ul></div><div><div>{ARTICLE_HTML}</div></div><div>All rights reserved</div>",
    "unclosed menu": f"<nav><ul>{MENU}</ul><article>{ARTICLE_HTML}</article><footer>{NOISE}</footer>",
    "cut off": ARTICLE_HTML + "<a " * 30_000,
    "bare": ARTICLE_HTML,
    "table": f"<table><tr><td><ul>{MENU}</ul><td>{ARTICLE_HTML}<tr><td>Imprint</table>",
    "line breaks": f"<div>{MENU}</div><div>Flood<br>{FIRST_PARAGRAPH}<br><br>Short.<br/>{SECOND_PARAGRAPH}</div>",
    "long comments": f'<main><article>{ARTICLE_HTML}</article><div id="comments">{f"<div><p>{NOISE}</div>" * 60}</div></main>',
    "flat comments": f'<div>{ARTICLE_HTML}</div><div class="comments">{f"<p>{NOISE}" * 60}</div>',
    "nameless comments": f"<div>{ARTICLE_HTML}</div><div><h3>60 Comments</h3>{f'<p>{NOISE}' * 60}</div>",
    "longer neighbour": f"<main><article>{ARTICLE_HTML}</article><section><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}<p>{FIRST_PARAGRAPH}</section></main>",
    "comment articles": f'<article>{ARTICLE_HTML}<article class="comment"><p>{NOISE}</article></article>',
    "inner furniture": f"""<article><h1>Flood</h1><p>{FIRST_PARAGRAPH}<span class="ad">Buy</span></p><div class="advert">{NOISE}
        </div><p>Short.</p><form><p>Join us, today<input></form><p hidden>{NOISE}<p style="display: none">x</p>
        <p>{SECOND_PARAGRAPH}</p><ul>{MENU}</ul><script>let p = "<p>a, b</p>";</script><!-- <p>c</p> --><footer>d</footer>""",
    "split": f'<div class="part"><h1>Flood</h1><p>{FIRST_PARAGRAPH}</div><div>{MENU}</div><div class="part"><p>Short.<p>{SECOND_PARAGRAPH}',
    "title beside": f"<div><h1>Flood</h1><div><p>{FIRST_PARAGRAPH}<p>Short.<p>{SECOND_PARAGRAPH}</div></div><div>{MENU}</div>",
    "sections": f"<article><header><h1>Flood</h1></header><section><p>{FIRST_PARAGRAPH}</section><p>Short.<div><p>{SECOND_PARAGRAPH}</div>",
    "wrapped paragraphs": "".join(
        f"<div><p>{text}</p></div>"
        for text in ("Flood", FIRST_PARAGRAPH, "Short.", SECOND_PARAGRAPH)
    ),
    "all in a form": f"<form><div class=has-sidebar><div>{ARTICLE_HTML}</div><div class=sidebar>{NOISE}</div></div></form>",
    "notice": f'<div class="cookie-notice"><p>{NOISE}</div><div role="dialog">{NOISE}</div><div>{ARTICLE_HTML}</div>',
    "sloppy": f"<title>a, b</title><ARTICLE><h1>Flood</h2><p><b>{FIRST_PARAGRAPH}<br><p>Short.</b></span><![x[y]]><p>{SECOND_PARAGRAPH}",
}
FUZZ_FRAGMENTS = [
    *re.findall("<[^>]*>", "".join(LAYOUTS.values())),
    "<",
    "<![",
    "&#",
    "9" * 5000,
    "a,",
]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_same_article_from_every_layout(layout):
    assert (
        main_text(
            f"<!DOCTYPE html><html><head><style>p {{}}</style></head><body>{LAYOUTS[layout]}"
        )
        == ARTICLE_TEXT
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("", ""),
        ("just text", "just text"),
        (f"<nav>{NOISE}</nav><ul>{MENU}</ul>", ""),
        (
            "<p> caf&eacute;\n\t&amp;amp; <i>t</i>ea&#33; &lt;b&gt; 1 < 2 </p>",
            "café &amp; tea! <b> 1 < 2",
        ),
        (
            f'<p>{FIRST_PARAGRAPH} See <a href="/map">the map</a>.<ul><li>One<li>Two</ul>',
            f"{FIRST_PARAGRAPH} See the map. One Two",
        ),
        (f'<div class="ad">{NOISE}</div><article><p>Hi.</p></article>', "Hi."),
        ("<article><p>first</article><article><p>other</article>", "first"),
    ],
)
def test_main_text_edge_cases(page, text):
    assert main_text(page) == text


def test_deeply_nested_and_long_pages_are_not_truncated():
    assert (
        main_text("<div><span>" * 20_000 + ARTICLE_HTML + "</b>" * 20_000)
        == ARTICLE_TEXT
    )
    assert main_text(f"<article>{ARTICLE_HTML * 5000}") == " ".join(
        [ARTICLE_TEXT] * 5000
    )


@settings(deadline=None, max_examples=300, database=None, derandomize=True)
@given(st.lists(st.sampled_from(FUZZ_FRAGMENTS)))
def test_fuzzed_html_yields_whitespace_normalised_text(fragments):
    text = main_text("".join(fragments))
    assert text == " ".join(text.split())


def test_page_texts_extracts_article_from_every_sample_page(spark, medium_data):
    def extract_article(page):
        return " ".join(
            html.unescape(
                re.sub("<[^>]+>", " ", re.search("(?s)<article>.*</article>", page)[0])
            ).split()
        )

    pages = (
        connect_duckdb(medium_data)
        .sql("SELECT page_id, url, html FROM pages")
        .fetchall()
    )
    result_df = page_texts(spark, medium_data)
    assert (
        get_physical_plan(result_df).count("ArrowEvalPython"),
        get_physical_plan(result_df).count("Exchange"),
    ) == (1, 0)
    assert_rows_equal(
        result_df,
        [
            (page_id, url, extract_article(page), len(extract_article(page)))
            for page_id, url, page in pages
        ],
    )
