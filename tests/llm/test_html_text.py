"""Articles of made-up pages: all of their parts, and nothing beside them."""

from __future__ import annotations

import time

import pytest

from shopfloor.llm.html_text import extract_main_text, main_text

LONG = "It rained, and then, at last, it snowed, which nobody had expected so early in the year."
BODY = f"<p>{LONG}</p>" * 4
STORY = "\n\n".join([LONG] * 4)


def test_title_and_lead_beside_the_article():
    page = f"<body><nav>Home</nav><main><h1>Snow</h1><p>The lead.</p><article>{BODY}</article></main><footer>Us</footer></body>"
    assert main_text(page) == f"Snow\n\nThe lead.\n\n{STORY}"


@pytest.mark.parametrize("part", ["div", "section"])
def test_article_in_several_parts(part):
    page = (f"<body><div id=story><{part} class=intro><h2>Start</h2><p>Short intro.</p></{part}><{part} class=text>{BODY}</{part}>"
            f"<{part} class=end><p>The end.</p></{part}><div class=links><a href=/>More stories.</a></div></div><div>Contact</div></body>")
    assert main_text(page) == f"Start\n\nShort intro.\n\n{STORY}\n\nThe end."


@pytest.mark.parametrize("name", ["reader-replies", "comments", "user-comments", "article_comments"])
def test_longer_replies_after_the_article(name):
    page = f"<body><article><p>Rain, at last.</p></article><section id={name}>{BODY * 3}</section></body>"
    assert main_text(page) == "Rain, at last."


def test_names_of_paragraphs():
    page = f"<article>{BODY}<p class='notice-period'>Three months.</p><p class='notice-box'>Cookies.</p><p class=ad>Buy.</p></article>"
    assert main_text(page) == f"{STORY}\n\nThree months."


@pytest.mark.parametrize("opening", ["<div>", "<div class=ad>", "<section>"])
def test_time_grows_with_the_nesting(opening):
    begin = time.perf_counter()
    assert main_text(opening * 20_000 + BODY) == STORY
    assert time.perf_counter() - begin < 5


def test_table_with_odd_rows(spark):
    rows = [(1, None, "a", 7), (2, "", "b", 7), (2, "", "b", 7), (None, f"<article>{BODY}</article>", None, None), (3, "plain & simple, no markup", "c", 1)]
    pages = spark.createDataFrame(rows, "page_id bigint, html string, text string, n_chars int")
    got = sorted((r.page_id or 0, r.text, r.n_chars) for r in extract_main_text(pages).collect())
    assert got == [(0, STORY, len(STORY)), (1, "", 0), (2, "", 0), (2, "", 0), (3, "plain & simple, no markup", 25)]
    assert extract_main_text(pages.limit(0)).columns == ["page_id", "text", "n_chars"] and extract_main_text(pages.limit(0)).isEmpty()
