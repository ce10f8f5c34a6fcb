"""Tests for article extraction and boilerplate removal. All inline pages are synthetic."""

from __future__ import annotations

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from plumbline.llm import jobs
from plumbline.llm.html_extraction import (
    extract_main_text,
    gaussian_smooth,
    extract_article,
    two_means_threshold,
)
from plumbline.runtime import create_local_dataframe
from tests.llm.support import LONG_TEXT, generate_text
from tests.support import brute_force
from tests.support.frames import assert_rows_equal

BLOCKS = [
    "A title",
    "Short start.",
    generate_text(1, 90),
    "So.",
    generate_text(2, 600),
    generate_text(3, 40),
    "The end.",
]
TITLE, *PARAGRAPHS = BLOCKS

LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{generate_text(n, 2)}</a></li>' for n in range(7))
    + "</ul>"
)
BOILERPLATE = generate_text(9, 35)


def wrap_in_tag(tag: str, texts: list[str] = PARAGRAPHS) -> str:
    return "".join(f"<{tag}>{text}</{tag.split()[0]}>" for text in texts)


ARTICLE = f"<h1>{TITLE}</h1>{wrap_in_tag('p')}"
START = wrap_in_tag("p", PARAGRAPHS[:3])
REST = wrap_in_tag("p", PARAGRAPHS[3:])
COMMENTS = "".join(
    f'<div><a href="/u">ann</a><p>{generate_text(n, 60)}</p></div>' for n in range(30)
)

LAYOUTS = {
    "semantic tags": f"""<header><h1>Site</h1><p>{BOILERPLATE}</p></header><nav>{LINKS}</nav><main>
        <article><header><h1>{TITLE}</h1></header>{wrap_in_tag("p")}<footer>{BOILERPLATE}</footer>
        <article><p>{BOILERPLATE}</p></article></article><aside>{BOILERPLATE}</aside></main><p>{BOILERPLATE}</p>""",
    "class names": f"""<body class="has-sidebar"><div id="cookieNotice">{BOILERPLATE}</div>
        <div class="layout with-sidebar"><div class="post">{ARTICLE}</div>
        <div class="sidebar"><p>{BOILERPLATE}</p></div><div id="comments">{COMMENTS}</div></div>""",
    "no hints at all": f"""<div>{LINKS}</div><div>{BOILERPLATE}</div><div>{ARTICLE}</div>
        <div><h3>More</h3>{LINKS}</div><div>{COMMENTS}</div><div><p>{BOILERPLATE}</p>{LINKS}</div>""",
    "layout table": f"""<table><tr><td>{LINKS}<td>{ARTICLE}<td>{BOILERPLATE}<tr><td>{BOILERPLATE}</table>""",
    "divs as paragraphs": f"""{LINKS}<div><h1>{TITLE}</h1>
        {wrap_in_tag('div class="x1"')}</div>{LINKS}""",
    "line breaks": f"""{LINKS}<div><h1>{TITLE}</h1>{"<br><br>".join(PARAGRAPHS)}</div>{BOILERPLATE}""",
    "title apart": f"""{LINKS}<div><h1>{TITLE}</h1></div><div>{wrap_in_tag("p")}</div><p>{BOILERPLATE}""",
    "title apart, and longer comments": f"""<h1>{TITLE}</h1><div>{wrap_in_tag("p")}</div>{LINKS}
        <div>{wrap_in_tag("p", [BOILERPLATE] * 40)}</div>""",
    "a row per paragraph": f"""{LINKS}<div><h1>{TITLE}</h1>
        <table>{"".join(f"<tr><td>{text}" for text in PARAGRAPHS)}</table></div>{LINKS}""",
    "sections": f"""{LINKS}<div><h1>{TITLE}</h1><section>{wrap_in_tag("p", PARAGRAPHS[:3])}</section>
        <div class="ad">{BOILERPLATE}</div><section>{wrap_in_tag("p", PARAGRAPHS[3:])}</section></div>""",
    "interruptions": f"""<article><h1>{TITLE}</h1>{wrap_in_tag("p", PARAGRAPHS[:3])}
        <div class="ad-slot">{BOILERPLATE}</div>{LINKS}<form><label>{BOILERPLATE}</label><input></form>
        <script>let a = "<p>no</p>";</script><style>p {{}}</style><!-- <p>no</p> -->
        <p hidden>no</p><p style="display: none">no</p>{wrap_in_tag("p", PARAGRAPHS[3:])}</article>""",
    "teasers": f"""<article><h2><a href="/a">Other</a></h2><p>{generate_text(5, 20)}</p></article>
        <div>{ARTICLE}</div>{LINKS}""",
    "form around everything": f"<form>{LINKS}<div>{ARTICLE}</div><button>Send</button></form>",
    "form around a lesser title": f"""<form>{LINKS}<div><h2>{TITLE}</h2>{wrap_in_tag("p")}</div>
        <footer>{BOILERPLATE}</footer></form>""",
    "form around an article": f"<form><article><h2>{TITLE}</h2>{wrap_in_tag('p')}</article></form>",
    "unnamed comments in main": f'<main>{ARTICLE}<div class="x7">{COMMENTS}</div></main>',
    "unnamed comments beside the text": f"<div>{ARTICLE}{COMMENTS}<form>{BOILERPLATE}</form></div>",
    "flat body": f"<title>Tab</title>{LINKS}{ARTICLE}{LINKS}<div>© 2031</div>",
    "unclosed and cut off": f"{LINKS}<article><h1>{TITLE}</h2><P><b>{'<p><i>'.join(PARAGRAPHS)}",
    "captioned comments": f"<main>{ARTICLE}<section><h2>Comments (30)</h2>{COMMENTS}</section>",
    "flat comments": f"{LINKS}<div>{ARTICLE}<h3>2 Responses</h3>{wrap_in_tag('p', [BOILERPLATE] * 2)}</div>",
    "comments as articles": f"<div>{ARTICLE}</div><div>{wrap_in_tag('article', [BOILERPLATE] * 9)}</div>",
    "captioned adverts": f"""<article><h1>{TITLE}</h1><p>Advertisement</p>{START}
        <div><span>Sponsored</span><p>{BOILERPLATE}</p></div><ins class="adsbygoogle">{BOILERPLATE}</ins>
        <div aria-label="Advertisement">{BOILERPLATE}</div>{REST}</article>""",
    "captions amid the text": f"""<article><h1>{TITLE}</h1><h5>3 comments</h5>{START}
        <div><h3>Related articles</h3><p>{BOILERPLATE}</div><h4>Advertisement</h4>{REST}</article>""",
    "classes that only describe": f"""<div class="page has-sidebar">
        <div class="post tag-ads comments-open"><h2>{TITLE}</h2>{wrap_in_tag("p")}</div>
        <div class="sidebar">{BOILERPLATE}</div></div><div class="comments">{COMMENTS}</div>""",
    "title in a header": f"""<header>{LINKS}</header>
        <div><div class="page-header"><h1>{TITLE}</h1></div>{wrap_in_tag("p")}</div>""",
    "lesser title apart": f"{LINKS}<div><h2>{TITLE}</h2><div>{wrap_in_tag('p')}</div></div>{LINKS}",
    "site name as top heading": f"""<div><h1><a href="/">Site</a></h1></div>
        <div><h2>{TITLE}</h2>{wrap_in_tag("p")}</div>""",
    "unlike parts under one title": f"""<div><h1>{TITLE}</h1><div class="intro">{START}</div>
        <div class="ad">{BOILERPLATE}</div><div>{REST}</div><div><p>{BOILERPLATE}</p>{LINKS}</div></div>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_from_each_layout(layout):
    assert extract_article(LAYOUTS[layout]).split("\n") == BLOCKS


def test_keeps_article_section_and_list_item_named_comments():
    page = f"""<article><h1>Comments</h1><ul><li>Comments<li>Strings</ul>
        <h2>Comments</h2><p>{BOILERPLATE}</p><h2>Strings</h2><p>{BOILERPLATE}</p></article>"""
    expected = [
        "Comments",
        "Comments",
        "Strings",
        "Comments",
        BOILERPLATE,
        "Strings",
        BOILERPLATE,
    ]
    assert extract_article(page).split("\n") == expected


@pytest.mark.parametrize(
    "entry",
    [
        '<div><h3><a href="/x">A tool</a></h3><p>{}</p></div>',
        '<div><p><a href="/x">A</a> tool</p><p>{}</p></div>',
    ],
)
def test_keeps_linked_entries_at_end_of_article(entry):
    page = f"<main>{ARTICLE}{entry.format(BOILERPLATE) * 3}</main>"
    assert extract_article(page).split("\n") == BLOCKS + ["A tool", BOILERPLATE] * 3


def test_form_only_page_has_no_article():
    assert (
        extract_article(
            f"<form><h2>Sign up</h2>{wrap_in_tag('p', [BOILERPLATE] * 2)}<input></form>"
        )
        == ""
    )


def test_normalises_entities_whitespace_and_inline_markup():
    page = """<p> A &amp;amp; B&nbsp;&#233;&#x1F600;\n\t&lt;p&gt; un<b>bro</b>ken,
        see <a href="/x">this</a><span class="ad">no</span> page. </p>"""
    assert extract_article(page) == "A &amp; B é😀 <p> unbroken, see this page."


def test_smoothing_keeps_single_link_between_paragraphs():
    page = f'<div><p>{BOILERPLATE}</p><p><a href="/x">The source</a></p><p>{BOILERPLATE}</p></div>{LINKS}'
    assert extract_article(page) == f"{BOILERPLATE}\nThe source\n{BOILERPLATE}"
    assert extract_article(page, smoothing=0) == f"{BOILERPLATE}\n{BOILERPLATE}"


def test_smoothing_has_gaussian_impulse_response():
    smoothed = gaussian_smooth(np.eye(9)[4], 1.0)
    assert smoothed.sum() == pytest.approx(1)
    assert smoothed[2:7] / smoothed[4] == pytest.approx(np.exp([-2, -0.5, 0, -0.5, -2]))


def test_threshold_separates_two_clusters():
    assert two_means_threshold(np.array([0.2, 5.0, 0.9, 4.1, 0.0, 6.0])) == 4.1


_TAGS = "p div a span li td h1 article main nav form script title svg br section pre".split()
_TAG_FRAGMENTS = [
    *(f"<{slash}{tag}>" for tag in _TAGS for slash in ("", "/")),
    "<a href=x>",
    "<p hidden>",
    "<p/>",
]
_EDGE_CASE_FRAGMENTS = [
    "<",
    "&",
    "<!--",
    "<![x",
    "<?",
    "<header>",
    "<h2>Comments</h2>",
    "Advertisement",
]


@settings(max_examples=1000)
@given(
    st.lists(
        st.sampled_from(
            [*_TAG_FRAGMENTS, *["word ", BOILERPLATE] * 8, *_EDGE_CASE_FRAGMENTS]
        )
    )
)
def test_malformed_html_yields_normalised_lines_without_raising(fragments):
    text = extract_article("".join(fragments))
    assert all(line and line == " ".join(line.split()) for line in text.splitlines())


def test_handles_edge_case_pages(spark):
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{BOILERPLATE}</nav>{LINKS}", ""),
        ("no markup", "no markup"),
        ("no markup", "no markup"),
        (f"a&#{'9' * 5000};&#{'0' * 5000}98;", "a\ufffdb"),
        ("<div><b>" * 20_000 + "deep" + "</i>" * 20_000, "deep"),
        (f"<p>{LONG_TEXT}" + "<p>again" * 20_000, LONG_TEXT + "\nagain" * 20_000),
    ]
    rows = [(page_id, page, "extra") for page_id, (page, _) in enumerate(cases)]
    pages_df = create_local_dataframe(
        spark, rows, "page_id int, html string, text string"
    )
    assert_rows_equal(
        extract_main_text(pages_df).drop("html"), enumerate(text for _, text in cases)
    )
    assert extract_main_text(pages_df.limit(0)).isEmpty()


def test_job_extracts_text_blocks_of_each_article(spark, given_dir):
    expected = []
    for page_id, url, page in brute_force.read(given_dir, "pages").itertuples(
        index=False
    ):
        html_blocks = re.split(
            "<p>|</h1>", page.partition("<article>")[2].partition("</article>")[0]
        )
        text_blocks = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in html_blocks
        )
        text = "\n".join(filter(None, text_blocks))
        expected.append((page_id, url, text, len(text)))
    assert_rows_equal(jobs.html_extraction(spark, given_dir), expected)
