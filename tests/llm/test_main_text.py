"""Tests for main text extraction and boilerplate removal. All pages here are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugelake.llm import queries
from gaugelake.llm.main_text import extract_main_text, main_text
from tests.llm.support import generate_prose, stored_rows, table
from tests.support import assert_rows_equal

FIRST = generate_prose(1, 60)
SECOND = generate_prose(2, 70)
OTHER = generate_prose(3, 80)
LINKS = "<ul><li><a href=/>Home</a><li><a href=/news>News</a></ul>"
KEYWORDS = "cheap shoes boots sandals " * 12
STORY = f"<h1>Title</h1><p>{FIRST}<p>Short.<p>{SECOND}<p>End."
TEXT = f"Title\n{FIRST}\nShort.\n{SECOND}\nEnd."


@pytest.mark.parametrize(
    "page",
    [
        f"<div>{LINKS}</div><div>Log in</div><div>{STORY}</div><div>© Someone</div>{LINKS}",
        f"<div>{KEYWORDS}</div><table><tr><td>{STORY}<td>{LINKS}</table>",
        f"<div>Welcome</div><div>{STORY}</div><div>© Someone</div>",
        f"<header>{OTHER}</header><article>{STORY}</article><aside>{OTHER}</aside><p>{OTHER}",
        f"<main><article>{STORY}</article><section id=comments><article>{OTHER * 3}</article></section>",
        f"<div class='cookie-notice'>{OTHER}</div><div class=postContent>{STORY}</div><footer>{OTHER}",
        f"<body class=has-sidebar><article>{STORY}<form>{OTHER}</form>{LINKS}<p hidden>{OTHER}</article>",
        f"<form id=page><nav>{LINKS}</nav><div id=content>{STORY}</div></form>",
        f"<article><header><h1><a href=/>Title</a></h1></header><p>{FIRST}<div class=ad>Buy</div>"
        f"<p>Short.<div class=ad>Buy</div><p>{SECOND}<script>a='</p>'</script><br><br>End.<!-- x -->",
        f"<a href=#top>Skip</a><div class='page has-sidebar'><article>{STORY}</article><aside>{OTHER}",
        f"<form><div>{STORY}</div><footer>{OTHER}</footer></form>",
        f"<article>{STORY}</article><article class=comment><p>{OTHER * 3}</article>",
        f"<article class='post comment-open'>{STORY}<article id=comment-7><p>{OTHER}</article></article>",
        f"<article>{STORY}<span class=ad>Buy</span></article>",
        f"<article>{STORY.replace('<p>', '<p id=3ad7>')}</article>",
    ],
    ids=range(15),
)
def test_extracts_article_across_layouts(page):
    assert main_text(page) == TEXT


@pytest.mark.parametrize(
    "page",
    [
        f"<header><h1>Site</h1><p>{OTHER}</header>",
        f"<p>Gone.<section id=comments><article><p>{OTHER}</article></section>",
        f"<aside><article><h1>Related</h1><p>{OTHER}</article></aside>",
    ],
    ids=range(3),
)
def test_boilerplate_only_page_returns_empty_text(page):
    assert main_text(page) == ""


def test_short_blocks_are_classified_by_context_on_flat_page():
    link = "<p><a href=/>Elsewhere</a>"
    page = f"{link}<p>Menu{link}<p>Today<h2>Title</h2><p>{FIRST}<p>Short.<p>{SECOND}<p>Print{link}"
    assert main_text(page) == f"Title\n{FIRST}\nShort.\n{SECOND}"


TEASER = "<article><h2><a href=/next>Next story</a></h2><p>Read on.</article>"


@pytest.mark.parametrize(
    "page",
    [
        f"<div>{STORY}</div>{TEASER}",
        f"{TEASER}<div>{STORY}</div>",
        f"<main><div>{STORY}</div>{TEASER}</main>",
        f"<div class=content>{STORY}</div>{LINKS}{TEASER}",
    ],
    ids=range(4),
)
def test_keeps_main_text_next_to_teaser_article(page):
    assert main_text(page) == TEXT


def test_keeps_main_text_next_to_longer_article():
    page = f"<article><p>{OTHER}<p>{OTHER}</article>{LINKS}<div>{STORY}</div>"
    assert main_text(page) == f"{OTHER}\n{OTHER}\n{TEXT}"


@pytest.mark.parametrize(
    "doubtful", ["Share this", KEYWORDS], ids=["short", "keywords"]
)
def test_ambiguous_blocks_are_classified_by_context_within_article(doubtful):
    page = f"<article>{STORY}{LINKS}<p>{doubtful}{LINKS}<p>{OTHER}{LINKS}</article>"
    assert main_text(page) == f"{TEXT}\n{OTHER}"


def test_links_do_not_split_article_without_known_stop_words():
    first = "один два три " * 20 + "раз"
    second = "четыре пять " * 10 + "два"
    article = (
        f"<div class=ad>Buy</div><h1>Title</h1>{LINKS}<p>{first}{LINKS}<p>{second}"
    )
    assert (
        main_text(f"{LINKS}<div>Log in</div><article>{article}</article>")
        == f"Title\n{first}\n{second}"
    )


def test_decodes_html_entities_and_collapses_whitespace():
    page = "<article><p> Fish &amp;amp;\n\t ch<b>ip</b>s&#33;<br>&eacute; <a href=x>see</a> </article>"
    assert main_text(page) == "Fish &amp; chips! é see"


TAGS = [
    "<p>",
    "</p>",
    "<div>",
    "</div>",
    "<article>",
    "</article>",
    "<nav>",
    "<li>",
    "<a href=x>",
    "</a>",
]
HTML_FRAGMENTS = [
    "<br>",
    "<![x",
    "<!--",
    "<",
    "&",
    "&#0;",
    "&#xD800;",
    " ",
    "word",
    FIRST,
]


@settings(deadline=None)
@given(st.lists(st.sampled_from(TAGS + HTML_FRAGMENTS)))
def test_malformed_html_returns_trimmed_lines(fragments):
    text = main_text("".join(fragments))
    assert (
        all(line and line == " ".join(line.split()) for line in text.split("\n"))
        or text == ""
    )


def test_returns_text_for_every_edge_case_page(spark):
    deeply_nested = "<div>" * 20_000 + f"<p>{FIRST}" * 500
    rows = [
        (1, None, "x"),
        (None, "", "x"),
        (2, LINKS, None),
        (3, STORY, "x"),
        (3, STORY, "x"),
        (4, deeply_nested, "x"),
    ]
    pages = table(spark, rows, "page_id long, html string, text string")
    expected = [
        (1, ""),
        (None, ""),
        (2, ""),
        (3, TEXT),
        (3, TEXT),
        (4, "\n".join([FIRST] * 500)),
    ]
    assert_rows_equal(extract_main_text(pages), expected)
    assert extract_main_text(pages.limit(0)).isEmpty()


def test_extracts_article_blocks_from_corpus_pages(spark, data_root):
    expected = []
    for page_id, url, page in stored_rows(
        data_root / "sf0.1", "pages", "page_id", "url", "html"
    ):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<b>|<br>", "", block)).split())
            for block in blocks
        )
        text = "\n".join(filter(None, lines))
        expected.append((page_id, url, text, len(text)))
    assert_rows_equal(queries.page_texts(spark, data_root / "sf0.1"), expected)
