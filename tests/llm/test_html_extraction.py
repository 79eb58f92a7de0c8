"""Tests for main-text extraction on synthetic pages with varied layouts and malformed HTML."""

import random
import time

import pytest
from pyspark.sql.functions import lit

from offerloom.llm.html_extraction import extract_main_text, extract_page_text
from tests.builders import make_df
from tests.llm.made_up import (
    assert_conflicting_columns_preserved,
    make_prose,
    with_conflicting_columns,
)

FIRST_PARAGRAPH = "The river rose overnight, and by morning the lower town was cut off. Nobody was hurt."
SECOND_PARAGRAPH = (
    "Engineers expect the water to fall by Friday, although more rain is forecast."
)
BODY = (
    f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><h2>Outlook</h2><p>{SECOND_PARAGRAPH}</p>"
)
BODY += "<ul><li>Boats</li></ul><p>End</p>"
ARTICLE = f"Flood\n{FIRST_PARAGRAPH}\nOutlook\n{SECOND_PARAGRAPH}\nBoats\nEnd"
MENU = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(9))
    + "</ul>"
)
READER_COMMENT = (
    "<p>I disagree, strongly, and here is why. It is a long story, so bear with me. "
    * 9
)


@pytest.mark.parametrize(
    "page",
    [
        f"<header><h1>Site</h1></header><nav>{MENU}</nav><article>{BODY}</article><footer>© Us.",
        f"<div>{MENU}</div><div><div>{BODY}</div></div><div>All rights reserved.</div>",
        f'<div class="a1">{MENU}</div><div class="b">{BODY}</div><div class="c"><p>Buy now!</div>',
        f"<table><tr><td>{MENU}<td>{BODY}<tr><td>Imprint</table>",
        f'<main>{BODY}<section id="comments"><h3>Replies</h3>{READER_COMMENT}</section></main>',
        f'<article>{BODY}<div class="userComment">{READER_COMMENT}</div><aside>{READER_COMMENT}</aside></article>',
        f'<form id="page"><nav>{MENU}</nav><div>{BODY}</div></form><form>Sign up, today.</form>',
        f'<div class="sidebar-layout"><div>{BODY}</div><div class="sidebar">{READER_COMMENT}</div></div>',
        f'<body class="nav-open"><div class="post has-comments tag-ads">{BODY}{MENU}</div>',
        f'<div role="dialog">{READER_COMMENT}</div><p hidden>Secret.</p><div>{BODY}<div>Ad</div></div>',
        f"<header>{MENU}<main>{BODY}</main>",
        f'<script>a="</p><p>No, no."</script><!-- <p>No. -->{BODY}',
        f"<STYLE>p{{}}</STYLE><title>T</title>{BODY}",
        BODY.replace("<h1>Flood</h1>", "<article><header><h1>Flood</h1></header>"),
        BODY.replace(
            "<h1>Flood</h1>", '<div class="post"><header><h1>Flood</h1></header>'
        ),
        f'<body class="post"><div id="main-header">Hi, all.</div><iframe src="x" />{BODY}',
        BODY.replace("</h1>", '</h1><div class="s">').replace(
            "Flood", '<a href="/7">Flood</a>'
        ),
        "<div>"
        + BODY.replace("<p>", "<section><p>").replace("</p>", "</p></section>")
        + "</div>",
        f"<div>{BODY}</div><div>"
        + "<div><b>Ann</b><p>Nice one, thanks.</p></div>" * 6
        + "</div>",
    ],
)
def test_extracts_article_across_layouts(page):
    assert extract_page_text(page) == ARTICLE


@pytest.mark.parametrize("tag", ["div", 'div class="{}"', "td", "section"])
def test_extracts_article_from_random_pages_without_semantic_markup(tag):
    rng, n_correct = random.Random(1), 0

    def wrap(*parts: str) -> str:
        start_tag = tag.format("".join(rng.choices("qxzjkw", k=5)))
        return f"<table><{start_tag}>{''.join(parts)}</{start_tag.split()[0]}></table>"

    def make_html_paragraphs(count: int, max_words: int) -> list[str]:
        return [
            f"<p>{make_prose(rng, rng.randint(1, max_words))}</p>" for _ in range(count)
        ]

    for _ in range(200):
        article = [
            f"<h1>{make_prose(rng, 5)}</h1>",
            *make_html_paragraphs(rng.randint(2, 9), 80),
        ]
        comments = wrap(
            *(
                wrap("<b>Ann</b>", text)
                for text in make_html_paragraphs(rng.randrange(7), 50)
            )
        )
        notice, sidebar, footer = (
            wrap(MENU, *make_html_paragraphs(1, 30)) for _ in range(3)
        )
        extracted = extract_page_text(
            notice + wrap(wrap(*article), comments) + sidebar + footer
        )
        n_correct += extracted.split("\n") == [
            part.split(">")[1].split("<")[0] for part in article
        ]
    assert n_correct >= 195


@pytest.mark.parametrize(
    "page, expected",
    [
        (
            "<p> a &amp;amp; b&#33;\n\t&lt;i&gt;&nbsp;&eacute;&#x1F600; </p>",
            "a &amp; b! <i> é😀",
        ),
        (
            '<p>un<b>bro</b>ken, <a href="a>b">linked</a> <img alt=">">text',
            "unbroken, linked text",
        ),
        (
            "<p><b>One.<br>Two.<p>Three.</b></i> 1 < 2<p>One.",
            "One.\nTwo.\nThree. 1 < 2\nOne.",
        ),
        (
            '<p>Read <span class="ad">Buy!</span>on.<button>Share</button><a href="cut',
            "Read on.",
        ),
        ("\ufeffPlain text, no markup", "Plain text, no markup"),
        (
            '<div class="a"><p>Same, same.</div><div class="b"><p>Same, same.',
            "Same, same.\nSame, same.",
        ),
        (f"<nav>{MENU}</nav>{MENU}<footer>Only furniture.</footer>", ""),
        (
            '<h1><a href="https://site.example/">Site</a></h1><div><p>No headline.',
            "No headline.",
        ),
        ("<p>&#" + "9" * 5000 + ";", "\ufffd"),
    ],
    ids=lambda text: text[:20],
)
def test_decodes_text_and_splits_into_blocks(page, expected):
    assert extract_page_text(page) == expected


@pytest.mark.parametrize(
    "unit",
    [
        "<div>",
        "<b>x",
        "</i>",
        "<a ",
        '<a b="',
        "<!--",
        "<",
        "<script>",
        "<div>x",
        "<li><ul>",
    ],
)
def test_parses_pathological_markup_in_linear_time(unit):
    start = time.process_time()
    extract_page_text(unit * 50_000 + "x</div>" * 20_000)
    assert time.process_time() - start < 5


def test_handles_edge_case_duplicate_and_long_pages(spark):
    pages = [None, "", BODY, BODY, f"<p>{FIRST_PARAGRAPH}" * 20_000, "<p>😀"]
    pages_df = make_df(spark, list(enumerate(pages)), "page_id long, html string")
    result = extract_main_text(
        with_conflicting_columns(pages_df).withColumn("text", lit(1))
    )
    assert_conflicting_columns_preserved(result)
    expected = ["", "", ARTICLE, ARTICLE, "\n".join([FIRST_PARAGRAPH] * 20_000), "😀"]
    actual = result.orderBy("page_id").select("text", "n_chars").collect()
    assert actual == [(text, len(text)) for text in expected]
