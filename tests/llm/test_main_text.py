import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stridemill.llm import queries
from stridemill.llm.main_text import (
    BlockThresholds,
    extract_main_text,
    extract_content_blocks,
)
from stridemill.sources.tables import create_local_dataframe
from tests.llm.support import read_pandas_table, with_conflicting_columns
from tests.support import collect_sorted_tuples

# All page content is synthetic test data.
ENGLISH_PARAGRAPH = " ".join(
    ["The river rose in the night and the bridge was closed to all traffic."] * 4
)
GERMAN_PARAGRAPH = " ".join(
    ["Es ist nicht klar, wann die Brücke für den Verkehr wieder offen ist."] * 4
)
READER_COMMENT = " ".join(
    ["I think that this is one of the best things that I have read in years."] * 4
)
LINKS = "<ul>" + "<li><a href='/more'>More on this story</a>" * 3 + "</ul>"
KEYWORDS = "<div>" + "cheap flights hotel deals " * 6 + "</div>"


def blocks(page):
    return extract_content_blocks(page, BlockThresholds())


def test_page_without_semantic_markup_is_classified_by_text_only():
    page = (
        f"<div>{LINKS}<div>Sign in</div></div>{KEYWORDS}"
        f"<div><h2>Flood</h2><div>{ENGLISH_PARAGRAPH}</div><div>Quite so.</div><div>{GERMAN_PARAGRAPH}</div>"
        f"<div>More soon.</div></div><div><p>Imprint</p>{LINKS}</div>"
    )
    assert blocks(page) == [
        "Flood",
        ENGLISH_PARAGRAPH,
        "Quite so.",
        GERMAN_PARAGRAPH,
        "More soon.",
    ]


@pytest.mark.parametrize(
    "before, after, is_kept",
    [
        (ENGLISH_PARAGRAPH, GERMAN_PARAGRAPH, True),
        (LINKS, LINKS, False),
        (LINKS, KEYWORDS, False),
    ],
)
def test_short_block_inherits_label_from_neighbours(before, after, is_kept):
    page = f"<div>{ENGLISH_PARAGRAPH}</div><div>{before}</div><div>Yes.</div><div>No.</div><div>{after}</div>"
    assert ("Yes." in blocks(page)) == ("No." in blocks(page)) == is_kept


@pytest.mark.parametrize(
    "furniture",
    [
        "<nav>{}</nav>",
        "<header><p>{}</header>",
        "<footer><article>{}</article></footer>",
        "<aside>{}</aside>",
        "<form><label>{}</label><input></form>",
        "<div class='cookie-notice'><div><p>{}</div></div>",
        "<section id=readerComments><article><p>{}</p></article></section>",
        "<div role=complementary>{}</div>",
        "<span class=ad>{}</span>",
        "<div style='display: none'>{}</div>",
        "<script>if (a < b) write('</p>{}')</script>",
        "<style>/* {} */</style>",
        "<noscript><p>{}</p></noscript>",
        "<!-- <p>{}</p> -->",
    ],
)
@pytest.mark.parametrize("container", ["article", "div"])
def test_removes_boilerplate_even_when_it_contains_prose(furniture, container):
    boilerplate = furniture.format(READER_COMMENT)
    body = (
        f"<p>{ENGLISH_PARAGRAPH}</p>{boilerplate}<p>Short.</p><p>{GERMAN_PARAGRAPH}</p>"
    )
    page = f"<body class=sidebar>{boilerplate}<{container} class=has-sidebar>{body}</{container}>{boilerplate}"
    assert blocks(page) == [ENGLISH_PARAGRAPH, "Short.", GERMAN_PARAGRAPH]


def test_article_keeps_blocks_without_stop_words_but_drops_link_lists():
    page = (
        f"<main><header><h1><a href=/>Flood</a></h1>Share</header>{KEYWORDS}"
        f"<table><tr><td>3<td>4</table><h2>See also</h2>{LINKS}</main>"
    )
    assert blocks(page) == ["Flood", KEYWORDS[5:-7], "3", "4"]


@pytest.mark.parametrize(
    "page",
    [
        "<main><article>{title}{body}</article><section><p>{remark} {remark}</section></main>",
        "<article>{title}{body}<article><p>{remark} {remark}</article></article>",
        "<main>{title}<article>{body}</article><article><p>A teaser.</article></main>",
        "<form><div class=sidebar-left><p>{remark}<article>{title}{body}</article></div></form>",
        "<aside><article><h1>Teaser</h1>{remark}</article></aside><div>{title}{body}</div>",
    ],
)
def test_selects_main_article_regardless_of_surrounding_markup(page):
    page = page.format(
        title="<h1>Flood</h1>",
        body=f"<p>{ENGLISH_PARAGRAPH}</p>",
        remark=READER_COMMENT,
    )
    assert blocks(page) == ["Flood", ENGLISH_PARAGRAPH]


def test_falls_back_to_paragraphs_in_unknown_language():
    page = f"<nav>{READER_COMMENT}</nav><div><h1>洪水</h1><p>橋は閉鎖された。</p></div>{LINKS}"
    assert blocks(page) == ["洪水", "橋は閉鎖された。"]


def test_handles_html_entities_whitespace_and_malformed_markup():
    page = (
        "<article><P TITLE='a>b'>Fish &amp;amp; ch<b>ip</b>s,\n\t&#8364;5 &lt;b&gt; 1 < 2<br>next"
        "<![if x]><![odd]><p><b><i>un</b>closed</span></div><p>cut &copy <a href='/o"
    )
    assert blocks(page) == ["Fish &amp; chips, €5 <b> 1 < 2 next", "unclosed", "cut ©"]


def test_deeply_nested_and_long_pages_are_not_truncated():
    page = (
        "<div>" * 20_000
        + f"<p>{ENGLISH_PARAGRAPH}<p>Short." * 5000
        + "</span>" * 20_000
    )
    assert blocks(page) == [ENGLISH_PARAGRAPH, "Short."] * 5000


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <li> <td> <tr> <article> </article> <a>  </a> <b> </b> <svg> <div/> <script> "
            "</script> <!-- <![ <? < > & &# &#x110000; text".split()
            + ["<a href=x>", "&#" + "9" * 5000, ENGLISH_PARAGRAPH]
        )
    )
)
def test_extraction_handles_arbitrary_malformed_html(fragments):
    assert all(
        text == " ".join(text.split()) != "" for text in blocks("".join(fragments))
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, None),
        (2, "u", ""),
        (None, "u", LINKS),
        *[(3, "u", ENGLISH_PARAGRAPH)] * 2,
    ]
    pages = create_local_dataframe(
        spark, rows, "page_id long, url string, html string"
    ).coalesce(1)
    extracted = extract_main_text(with_conflicting_columns(pages, "blocks", "text"))
    assert collect_sorted_tuples(extracted.drop("text")) == [
        (1, None, []),
        (2, "u", []),
        *[(3, "u", [ENGLISH_PARAGRAPH])] * 2,
        (None, "u", []),
    ]
    assert extract_main_text(pages.limit(0)).count() == 0


def test_extracts_exact_article_text_from_sample_pages(spark, data_dir):
    def get_article_text(page):
        markup = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", markup)).split())

    assert collect_sorted_tuples(queries.page_texts(spark, data_dir)) == [
        (
            page.page_id,
            page.url,
            get_article_text(page.html),
            len(get_article_text(page.html)),
        )
        for page in read_pandas_table(data_dir, "pages").itertuples()
    ]
