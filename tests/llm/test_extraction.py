"""Test main text extraction on synthetic HTML pages with known article content."""

import hypothesis
import pytest
from hypothesis import strategies as st

from gatherlake.llm.extraction import extract_main_text, extract_page_text
from tests.llm.support import add_conflicting_columns
from tests.support import create_df, get_physical_plan, collect_tuples

FIRST_PARAGRAPH = "The river rose, slowly at first, and by noon the fields, all of them, were under water."
LAST_PARAGRAPH = "Nobody was hurt, the mayor said, although two barns, a shed and a bridge were swept away."
ARTICLE_HTML = f"<p>{FIRST_PARAGRAPH}</p><p>Short.</p><p>{LAST_PARAGRAPH}</p>"
ARTICLE_TEXT = f"{FIRST_PARAGRAPH} Short. {LAST_PARAGRAPH}"
COMMENT_TEXT = (
    "Well, well, well, what a story, I say, really, truly, and so on, at length."
)
COMMENT_HTML = f"<p>{COMMENT_TEXT}</p>"
COMMENT_THREAD_HTML = COMMENT_HTML * 6
COMMENT_WITH_BYLINE_HTML = (
    f'<div class="q9"><div><a href="/u">ann</a> 2 days ago</div>{COMMENT_HTML}</div>'
)
PLAIN_COMMENT_HTML = f"<div><b>ann</b>{COMMENT_HTML}</div>"
TEASER_HTML = (
    f'<article><h2><a href="/other">Another story</a></h2>{COMMENT_HTML}</article>'
)
LINKS_HTML = "".join(
    f'<li><a href="/{n}">A story with a long title, no. {n}</a>' for n in range(9)
)

PAGES = {
    "semantic tags": (
        f"<title>Site</title><header><h1>Site</h1></header><nav>{LINKS_HTML}</nav><main><article>{ARTICLE_HTML}"
        f"</article><aside>{COMMENT_THREAD_HTML}</aside></main><footer>&copy; Site</footer>"
    ),
    "named boxes": (
        f'<div class="cookieNotice">{COMMENT_THREAD_HTML}</div><div id="content">{ARTICLE_HTML}</div>'
        f'<section id="comments"><article>{COMMENT_THREAD_HTML}</article></section>'
    ),
    "nameless boxes": (
        f"<div><ul>{LINKS_HTML}</ul></div><div><div>{ARTICLE_HTML}</div></div><div>Visit our shop</div>"
    ),
    "a table layout": f"<table><tr><td><ul>{LINKS_HTML}</ul><td>{FIRST_PARAGRAPH}<br>Short.<br>{LAST_PARAGRAPH}<tr><td>Imprint",
    "paragraphs that are boxes": f"<div><div>{FIRST_PARAGRAPH}</div><div>Short.</div><div>{LAST_PARAGRAPH}</div></div>Top",
    "furniture inside the article": (
        f'<article><p>{FIRST_PARAGRAPH}</p><div class="ad-slot">Buy, now</div><script>w("</p>x")</script>'
        f"<p>Short.<span hidden>x</span></p><form><p>Sign up.</p></form><style>p {{}}</style>"
        f'<!-- <p>old</p> --><p style="display: none">x</p><p>{LAST_PARAGRAPH}</p><ul>{LINKS_HTML}</ul></article>'
    ),
    "an article in parts": (
        f'<div class="part"><p>{FIRST_PARAGRAPH}</p></div><div class="promo">Buy</div><p>Short.</p>'
        f'<div class="part"><p>{LAST_PARAGRAPH}</p></div><div><ul>{LINKS_HTML}</ul></div>'
    ),
    "wrappers with misleading names": (
        f'<form><div class="has-sidebar"><div class="nav-open"><article>{ARTICLE_HTML}</article>'
        "<button>Print</button></div></div></form>"
    ),
    "a wrapper around nothing but a named box": (
        f'<div class="layout-sidebar"><div class="post">{ARTICLE_HTML}</div><div class="sidebar">'
        f"{COMMENT_THREAD_HTML}</div></div>"
    ),
    "signed comments without a name": f"<div><div>{ARTICLE_HTML}</div><div>{COMMENT_WITH_BYLINE_HTML * 12}</div></div>",
    "signed comments in the story's box": f"<div>{ARTICLE_HTML}{COMMENT_WITH_BYLINE_HTML * 4}</div>",
    "signed comments under any title": f"<article>{ARTICLE_HTML}<div><h3>Views</h3>{COMMENT_WITH_BYLINE_HTML * 4}</div>",
    "many unsigned comments": f"<div><div>{ARTICLE_HTML}</div><div>{PLAIN_COMMENT_HTML * 30}</div></div>",
    "a titled discussion": f"<div>{ARTICLE_HTML}<div><h3>1 comment</h3>{COMMENT_THREAD_HTML}</div></div>",
    "a long nested article": f"<article>{ARTICLE_HTML}<section><article>{COMMENT_THREAD_HTML}</article></section>",
    "teasers": f"<main><article>{ARTICLE_HTML}</article>{TEASER_HTML}<div>{TEASER_HTML * 9}</div></main>",
    "glued names": (
        f'<div id="maincontent">{ARTICLE_HTML}<div class="sharebar">Share</div><div class="adbox">Buy'
        f'</div><div id="usercomments">{COMMENT_THREAD_HTML}</div><div><a href="#">Back to top</a></div></div>'
    ),
    "names that only mention comments": (
        f'<div class="post-and-comments"><article class="comments-open">{ARTICLE_HTML}</article>'
        f'<div class="comments">{COMMENT_THREAD_HTML}</div></div><div>Imprint</div>'
    ),
    "open tags": f"<head><title>x</title><article><p><b>{FIRST_PARAGRAPH}<br><p>Short.</b><p>{LAST_PARAGRAPH}</i></div>",
}


@pytest.mark.parametrize("page", PAGES)
def test_extracts_only_article_text(page):
    assert extract_page_text(PAGES[page]) == ARTICLE_TEXT


def test_preserves_all_article_block_types_in_order():
    html = f"""<article><header><h1>Flood</h1><p>Share</p></header>
        <section><h2 id="related-work" class="header">Then</h2><p>{FIRST_PARAGRAPH}</p>
        <ul><li>one<li>two</ul></section>
        <section><blockquote>Oh.</blockquote><table><tr><th>a<td>b</table>
        <pre>x  = 1 <span class="comment"># why</span></pre>
        <p><a href="/m">A map</a> <a href="/p">and photos</a></p>loose</section></article>"""
    assert (
        extract_page_text(html)
        == f"Flood Then {FIRST_PARAGRAPH} one two Oh. a b x = 1 # why A map and photos loose"
    )


@pytest.mark.parametrize(
    "html, text",
    [
        (
            f"<div><div>Step</div>{COMMENT_HTML}</div>" * 3,
            " ".join([f"Step {COMMENT_TEXT}"] * 3),
        ),
        (
            f"<section><h2>Comments</h2>{COMMENT_HTML}</section>",
            f"Comments {COMMENT_TEXT}",
        ),
        (
            f"{COMMENT_WITH_BYLINE_HTML * 3}<p>{LAST_PARAGRAPH}</p>",
            " ".join([*[f"ann 2 days ago {COMMENT_TEXT}"] * 3, LAST_PARAGRAPH]),
        ),
    ],
    ids=["steps", "a chapter on comments", "quoted posts"],
)
@pytest.mark.parametrize("box", ["article", "div"])
def test_preserves_article_sections_that_resemble_comments(box, html, text):
    assert (
        extract_page_text(f"<{box}>{ARTICLE_HTML}{html}</{box}>")
        == f"{ARTICLE_TEXT} {text}"
    )


def test_preserves_nested_article_body_after_summary():
    assert ARTICLE_TEXT in extract_page_text(
        f"<article><p>In brief.</p><article>{ARTICLE_HTML}</article></article>"
    )


def test_extracts_comment_thread_when_page_has_no_article():
    html = f"<div><ul>{LINKS_HTML}</ul></div><div>{COMMENT_WITH_BYLINE_HTML * 3}</div>"
    assert extract_page_text(html) == " ".join([f"ann 2 days ago {COMMENT_TEXT}"] * 3)


def test_entities_are_decoded_once_and_inline_tags_do_not_split_words():
    html = "<p> Caf&eacute; &amp;lt; &#x1F600;&#33;\n\t un<b>believ</b>able&nbsp;1 < 2 </p>"
    assert extract_page_text(html) == "Café &lt; 😀! unbelievable 1 < 2"


def test_selects_first_container_on_tie():
    containers = [
        f"<div><div><p>{text}</p></div></div>" for text in ("First one", "Other one")
    ]
    assert extract_page_text("".join(containers)) == "First one"


MARKUP_FRAGMENTS = [
    "<p>",
    "</p>",
    "<div>",
    "</div>",
    "<a href>",
    "<li>",
    "<td>",
    "<![x[",
    "<!--",
    "<",
    "a, ",
]
MARKUP_FRAGMENTS += [COMMENT_WITH_BYLINE_HTML * 3, "<h2>2 comments</h2>", "So."]


@hypothesis.given(
    st.lists(
        st.sampled_from([*MARKUP_FRAGMENTS, "<script>", "<article>", "&#" + "9" * 5000])
    )
)
@hypothesis.settings(deadline=None, database=None)
def test_malformed_html_does_not_raise(fragments):
    text = extract_page_text("".join(fragments))
    assert text == " ".join(text.split())


def test_returns_one_row_per_page_without_shuffle(spark):
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{LINKS_HTML}</nav>", ""),
        *[("just text 😀", "just text 😀")] * 2,
        ("<div>" * 20_000 + "deep", "deep"),
        (f"<article>{ARTICLE_HTML * 5000}", " ".join([ARTICLE_TEXT] * 5000)),
    ]
    rows = [(n, html, "replaced") for n, (html, _) in enumerate(cases)]
    pages_df = add_conflicting_columns(
        create_df(spark, "page_id long, html string, text string", rows)
    )

    extracted_df = extract_main_text(pages_df)

    expected = [(n, text, len(text)) for n, (_, text) in enumerate(cases)]
    assert collect_tuples(extracted_df, "page_id", "text", "n_chars") == expected
    assert "Exchange" not in get_physical_plan(extracted_df)
    assert collect_tuples(extract_main_text(pages_df.limit(0))) == []
