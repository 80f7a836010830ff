"""Tests for main text extraction. All pages, including their reader comments, are synthetic."""

import html
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farelens.llm import queries
from farelens.llm.main_text import extract_main_text, main_text
from tests.llm.support import (
    LONG_TEXT,
    sort_rows,
    read_stored_rows,
    make_corpus_df,
    with_clashing_columns,
)

PARAGRAPHS = [
    f"Paragraph {i}, which runs on, and on, as the prose of an article does."
    for i in range(4)
]
FIRST, SECOND = (
    "".join(f"<p>{text}</p>" for text in half)
    for half in (PARAGRAPHS[:2], PARAGRAPHS[2:])
)
BODY = FIRST + SECOND
LINKS = (
    "<ul>"
    + "<li><a href='/more'>Another story, told at length, with commas, and more</a>"
    * 12
    + "</ul>"
)
COMMENT_HTML = (
    "<p>First, I think, really, that this is wrong, wrong, wrong, and also long, very long.</p>"
    * 9
)
COMMENT_THREAD_HTML = "".join(
    f"<div class=c3><a href=/u>{name}</a> 4 May{COMMENT_HTML}</div>"
    for name in ("kim", "ash")
)
HTML_FRAGMENTS = [
    *"<>&\"'=/ a\n",
    "<p>",
    "</p>",
    "<div",
    "</div>",
    "<a>",
    "</a>",
    "<!--",
    "<![x[",
    "<li>",
    "<script>",
    "&#",
]


def test_query_extracts_article_from_each_page(spark, medium):
    expected = []
    for page_id, url, page in read_stored_rows(medium, "pages"):
        blocks = re.split(
            r"</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        text = "\n".join(filter(None, lines))
        expected.append((page_id, url, text, len(text)))
    assert sort_rows(queries.extract_page_main_texts(spark, medium)) == sort_rows(
        expected
    )


@pytest.mark.parametrize(
    "page",
    [
        f"<div>{LINKS}</div><div><div>{BODY}</div><div><p>About us</p></div></div><div>All rights reserved</div>",
        f"<div class=commentary>{'<br> <BR/>'.join(PARAGRAPHS)}</div><div id=commentlist>{COMMENT_HTML}</div>",
        f"<table><tr><td>{LINKS}<td>{BODY}<td>Buy now</table>",
        f"<div><div>{FIRST}</div><div>{LINKS}</div><div>{SECOND}</div></div><div>Imprint</div>",
        f"<div class=post-body>{BODY}</div><div id=readerComments>{COMMENT_HTML}</div>",
        f"<main><article>{BODY}<section class='comments'><article>{COMMENT_HTML}</article></section></article></main>",
        f"<article><section>{FIRST}</section><aside>{COMMENT_HTML}</aside><div><div>{SECOND}</div></div>{LINKS}</article>",
        f"<header><h1>Site</h1></header><div class='page has-sidebar'><div>{BODY}</div><div class=sidebar>{COMMENT_HTML}",
        f"<form><div role=navigation>Home</div><main>{BODY}<form><label>Mail</label></form></main></form>",
        f"<body class=ads><div class=cookie-notice>{COMMENT_HTML}</div>{BODY}<p hidden>x<p style='display: none'>y",
        "<div>"
        + "".join(f"<div>{text}</div>" for text in PARAGRAPHS)
        + f"</div><div>{LINKS}</div>",
        f"<div id=content><div class=entry>{BODY}</div><div><h3>Elsewhere</h3>{LINKS}</div></div>",
        f"<div class=a1>{BODY}</div><div class=b7><div><h3>9 Comments</h3></div><div>{COMMENT_HTML}</div></div>",
        f"<article>{BODY}<section><h2>Comments (9)</h2><article>{COMMENT_HTML}</article></section></article>",
        f"<article>{FIRST}<div class=z9><span>Advertisement</span><p>Buy now, cheap.</div>{SECOND}</article>",
        f"<nav>Home</nav><article class='post comments-open tag-cookie-notice'>{BODY}</article><footer>Us</footer>",
        f"<div class='post ad-free category-social-sharing'>{BODY}</div><div class='tag sidebar'>{COMMENT_HTML}</div>",
        f"<form id=page><div class=nav><a href=/>Home</a></div><div>{BODY}</div></form>",
        f"<div class='page sidebar-left'><div>{BODY}</div><div class=sidebar>{COMMENT_HTML}</div></div>",
    ],
)
def test_extracts_article_across_layouts(page):
    assert main_text(page) == "\n".join(PARAGRAPHS)


@pytest.mark.parametrize(
    "furniture",
    [
        *(
            f"<div class={name}>Buy now.</div>"
            for name in ("adslot", "adsbynet", "topnav", "paywall", "notification")
        ),
        *(
            f"<div {attribute}>Buy now.</div>"
            for attribute in ("role=Form", "data-ad-slot=3", "aria-label=Advertisement")
        ),
        *(
            f"<{tag}>Not shown here.</{tag}>"
            for tag in ("canvas", "object", "search", "datalist", "fieldset")
        ),
        "<section id=cookie-notice><h2>Cookie notice</h2><p>We use them.</section>",
        f"<section id=reader-comments><h2>Reader comments</h2>{COMMENT_HTML}</section>",
    ],
)
def test_removes_boilerplate_inside_article(furniture):
    assert main_text(f"<article>{FIRST}{furniture}{SECOND}</article>") == "\n".join(
        PARAGRAPHS
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<article><h1>A.</h1><p><b>B<br>C<p>D<i>E</i></b> F</article><div class=ad>Buy, now, more.",
            "A.\nB C\nDE F",
        ),
        (
            "<article><header><h1>Title</h1><p>By me</header><p>Text<footer>Tags</footer></article>",
            "Title\nText",
        ),
        (
            "<p> a&nbsp;&amp;\n\t&lt;b&gt; &#233;&#xE9;&eacute; &amp;amp; 1 < 2 </p>",
            "a & <b> ééé &amp; 1 < 2",
        ),
        (
            "<title>T</title><script>a='</p>'</SCRIPT ><!-- <p>x --><p title='a>b'>c<style>p{}</style>d",
            "cd",
        ),
        (
            "<article><ul><li>a<li>b</ul><table><tr><td>c<td>d</table>e<p><a href=x>f</a></article>",
            "a\nb\nc\nd\ne\nf",
        ),
        (
            f"<div><h1>Title</h1><div class=story>{BODY}</div></div>",
            "\n".join(["Title", *PARAGRAPHS]),
        ),
        ("<article><p><a href=x>Only a link</a></article>", "Only a link"),
        (
            "<div class=post><h2 id=related-work>A</h2><h2 class=section-header>B</h2>C</div>",
            "A\nB\nC",
        ),
        (
            f"<main><article><h1>A</h1><p>B</article><section>{COMMENT_HTML}</section></main>",
            "A\nB",
        ),
        (
            "<article><pre><code>x = 1 <span class=comment># one</span></code></pre></article>",
            "x = 1 # one",
        ),
        ("<article><h1>A</h1><p>B<h2>Comments</h2><p>C</article>", "A\nB\nComments\nC"),
        (
            "<div><h1>Advertisement</h1><p>A short history.</div><div>Us</div>",
            "Advertisement\nA short history.",
        ),
        (
            f"<div class=a><h1>A</h1><p>B, in short.</div><div class=b><h3>Voices</h3>{COMMENT_THREAD_HTML}</div>",
            "A\nB, in short.",
        ),
        (
            f"<div><h1>A</h1><div>{BODY}</div><section>{COMMENT_THREAD_HTML}</section></div>",
            "\n".join(["A", *PARAGRAPHS]),
        ),
        (
            "<article><h1>A</h1><p>B.<ol><li>First<p>C.<li>Then<p>D.</ol></article>",
            "A\nB.\nFirst\nC.\nThen\nD.",
        ),
        ("<form><h2>Sign in</h2><p>Your name, please.<button>Go</button></form>", ""),
        (
            "<p>A<script><!-- write('<script>x</script>'); run() --></script>B<script src=/js/>run()</script>",
            "AB",
        ),
        (
            "<p>A<script><!-- run()</script>B<script src='x'/>C<script>never ended",
            "ABC",
        ),
        (
            "<article><p>A<section id=social-life><h2>Social life</h2><p>B</section></article>",
            "A\nSocial life\nB",
        ),
        (
            "<article><p>A<h2><span id=Social_life>Social life</span></h2><p class=address>B",
            "A\nSocial life\nB",
        ),
        ("bare text", "bare text"),
        (f"<nav>Home</nav>{LINKS}<footer>Imprint</footer>", ""),
        (f"<p>&#{'9' * 5000}; &#{'0' * 5000}65;", "� A"),
    ],
)
def test_decodes_markup_and_emits_one_line_per_block(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize(
    "article",
    [
        f"<div class=row><div>{BODY * 3}</div></div><div class=row><div><p>The end.</p></div></div>",
        f"<p>Lead.</p><section class=a>{BODY * 9}</section><section class=b><p>More.</p></section><ul><li>End.</ul>",
        f"<p>Lead.</p><table><tbody>{'<tr><td>1,5</td><td>2,5</td></tr>' * 60}</tbody></table><p>The end.</p>",
    ],
    ids=["wrapped parts", "unlike sections", "long table"],
)
def test_preserves_all_sections_under_one_headline(article):
    page = f"<div>{LINKS}</div><div><h1>Title</h1>{article}</div><div><p>About us</p></div>"
    assert main_text(page).split("\n") == [
        "Title",
        *filter(None, re.split("<[^>]*>", article)),
    ]


@settings(max_examples=1000, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=30).map("".join))
def test_arbitrary_markup_yields_trimmed_lines(page):
    text = main_text(page)
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


@pytest.mark.parametrize(
    "unit",
    ["<div>x", "<b>x</i>", "<a ", "<p a='", "<!--", "<b><p>", "<", "&", "<b><div></b>"],
)
def test_parses_deeply_nested_and_malformed_html_in_linear_time(unit):
    start_time = time.process_time()
    main_text("<i>" * 30_000 + unit * 30_000 + "</i>" * 30_000)
    assert time.process_time() - start_time < 5


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, None),
        (None, "u", ""),
        (2, "u", "<p>\U0001f600"),
        (2, "u", "<p>\U0001f600"),
        (3, "", LONG_TEXT),
    ]
    texts = ["", "", "\U0001f600", "\U0001f600", LONG_TEXT]
    expected = [(*row[:2], text, len(text)) for row, text in zip(rows, texts)]
    pages = with_clashing_columns(make_corpus_df(spark, "pages", rows)).selectExpr(
        "*", "1 AS text", "'x' AS n_chars"
    )
    assert sort_rows(extract_main_text(pages)) == sort_rows(expected)
    assert extract_main_text(make_corpus_df(spark, "pages", [])).isEmpty()
