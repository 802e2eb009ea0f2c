"""Test main-text extraction from HTML. All pages are synthetic."""

import pytest

from tests.support.compare import assert_same_rows
from tests.support.rows import create_df
from wardworks.llm.html_extraction import extract_main_text, main_text

FIRST_PARAGRAPH = "The river rose overnight, flooding cellars, gardens and the old mill, and nobody in the lower town slept."
SECOND_PARAGRAPH = "By noon the water had gone, leaving mud, branches and a single boot on the steps of the library."
STORY = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
TEXT = f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
COMMENTS_HTML = (
    "<p>Well, well, well, I must say, as a reader of many years, that this, too, is long, windy and dull.</p>"
    * 4
)
LINKS_HTML = (
    "<ul>"
    + "<li><a href='/x'>Another story, with commas, that you may like to read next</a>"
    * 8
    + "</ul>"
)

PAGES = {
    "semantic tags": (
        f"<header>Site</header><nav>{LINKS_HTML}</nav><main><article><header><h1>Flood</h1><p>By us</p></header>{STORY}"
        f"<footer>Tags</footer></article><aside>{COMMENTS_HTML}</aside></main><footer>(c)</footer>",
        f"Flood\n{TEXT}",
    ),
    "named containers": (
        f"<body class='sidebar'><div class='page has-sidebar'><div id='cookieNotice'>{COMMENTS_HTML}</div>"
        f"<div class='post-body'>{STORY}</div><div class='comment-list'>{COMMENTS_HTML}</div></div>",
        TEXT,
    ),
    "no hints but link density": (
        f"<div>{LINKS_HTML}</div><div>{STORY}</div><div>Contact us</div>",
        TEXT,
    ),
    "table layout": (
        f"<table><tr><td>{LINKS_HTML}<td>{FIRST_PARAGRAPH}<br> <br>{SECOND_PARAGRAPH}<tr><td>Imprint</table>",
        TEXT,
    ),
    "siblings": (
        f"<h2>Flood</h2><div>{STORY}</div><div>{LINKS_HTML}</div><div>{STORY}</div>",
        f"Flood\n{TEXT}\n{TEXT}",
    ),
    "sections": (
        f"<article><section>{STORY * 9}</section><div>End</div></article>",
        f"{TEXT}\n" * 9 + "End",
    ),
    "furniture inside": (
        f"<article><p>{FIRST_PARAGRAPH}<span class='ad'>Buy!</span><div class='advert'>Buy!</div><form>Name<input></form>"
        f"<script>var t='</p>';</script><!-- x --><p hidden>No</p><p style='display: none'>No<p>{SECOND_PARAGRAPH}{LINKS_HTML}",
        TEXT,
    ),
    "a form around the page": (
        f"<form><div class='menu'>Home</div><article>{STORY}</article></form>",
        TEXT,
    ),
    "unmarked notices": (
        f"<div>We use cookies, and so on, as usual.</div><div>{STORY}</div>",
        TEXT,
    ),
    "a wrapped article": (
        f"<div><article class='comments-open'><h1>Flood</h1>{STORY}</article></div><div><p>{FIRST_PARAGRAPH}<p>{FIRST_PARAGRAPH}</div>",
        f"Flood\n{TEXT}",
    ),
    "an endless tag": (STORY + "<a " * 50_000, TEXT),
    "an endless reference": (
        f"<p>Fish &#{'9' * 5_000}; chips &am",
        "Fish \ufffd chips &am",
    ),
    "deep lists": ("<ul><li>" * 50 + "Deep", "Deep"),
    "references and space": (
        "<article><p> Fish &amp;\n\t<b>ch</b><a href=x>ips</a>&#x21;<br>&lt;p&gt;<p><b>Open<ol><li>One<li>Two</ol>End",
        "Fish & chips! <p>\nOpen\nOne\nTwo\nEnd",
    ),
    "a tie": ("<article><p>One</p></article><article><p>Two</p></article>", "One"),
    "only furniture": (
        f"<title>T</title><header><h1>Site</h1></header><div>{LINKS_HTML}</div><footer>(c)</footer>",
        "",
    ),
    "plain text": ("Just words", "Just words"),
    "broken markup": (
        f"</div></p><![bogus]><?x?><div>{STORY}</span></div></div><a href='",
        TEXT,
    ),
    "deep nesting": ("<div><span>" * 5_000 + STORY, TEXT),
}


@pytest.mark.parametrize("case", PAGES)
def test_extracts_article_without_boilerplate(case):
    html, expected = PAGES[case]
    assert main_text(html) == expected


def test_extracts_text_from_edge_case_rows(spark):
    long_row = (3, STORY * 3000, "\n".join([TEXT] * 3000))
    rows = [(1, None, ""), (None, "", ""), (2, STORY, TEXT), (2, STORY, TEXT), long_row]
    pages = create_df(
        spark,
        [(page_id, html, 0) for page_id, html, _ in rows],
        "page_id long, html string, text int",
    )
    assert_same_rows(extract_main_text(pages), rows)
