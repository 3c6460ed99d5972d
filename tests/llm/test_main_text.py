"""Tests for main-text extraction. All pages are synthetic."""

import html
import re
import time

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallybook.llm.main_text import (
    STOP_WORDS,
    BlockThresholds,
    extract,
    extract_main_text,
)
from tallybook.llm.queries import page_main_texts
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_rows_equal

LONG_TEXT = " ".join(
    ["The river rose in the night, and by morning it was over the bank."] * 4
)
MEDIUM_TEXT = (
    "It was the third time in a year that the road to the mill had been closed."
)
KEYWORD_SPAM = " ".join(["cheap boots wellies waders pumps"] * 8)
MENU_HTML = (
    "<div><a href=/a>Home</a> | <a href=/b>Weather</a> | <a href=/c>Sport</a></div>"
)
HTML_FRAGMENTS = [
    *"<>/&;=\"' x",
    "<p>",
    "</p>",
    "<li>",
    "<tr>",
    "<nav",
    "</a>",
    "<a href",
    "<article>",
]


def wrap_in_paragraphs(*texts):
    return "".join(text if text.startswith("<") else f"<p>{text}</p>" for text in texts)


@pytest.mark.parametrize(
    "blocks, kept",
    [
        ([MENU_HTML, LONG_TEXT, KEYWORD_SPAM], [LONG_TEXT]),
        ([LONG_TEXT, "Then rain.", LONG_TEXT], [LONG_TEXT, "Then rain.", LONG_TEXT]),
        ([MENU_HTML, "Log in", LONG_TEXT, "Share", MENU_HTML], [LONG_TEXT]),
        ([LONG_TEXT, MEDIUM_TEXT, MENU_HTML], [LONG_TEXT, MEDIUM_TEXT]),
        ([LONG_TEXT, MENU_HTML, MEDIUM_TEXT, MENU_HTML], [LONG_TEXT]),
        (
            [LONG_TEXT, "Then rain.", MEDIUM_TEXT, MENU_HTML],
            [LONG_TEXT, "Then rain.", MEDIUM_TEXT],
        ),
        ([MENU_HTML, "<h2>Flood</h2>", LONG_TEXT], ["Flood", LONG_TEXT]),
        ([f"<p><a href=/x>{LONG_TEXT}</a></p>"], []),
    ],
)
def test_classifies_plain_blocks_by_features_and_neighbours(blocks, kept):
    assert extract(wrap_in_paragraphs(*blocks)) == " ".join(kept)


def reference_classification_passes(texts, is_link):
    """Yield the texts kept by a naive two-pass classifier that rescans each block's neighbours."""

    def classify_block(text):
        density = sum(word in STOP_WORDS for word in text.lower().split()) / len(
            text.split()
        )
        density_label = (
            "good"
            if len(text) >= 200 and density >= 0.15
            else "doubtful" if density >= 0.08 else "bad"
        )
        return "short" if len(text) < 70 else density_label

    labels = [
        "bad" if link else classify_block(text) for text, link in zip(texts, is_link)
    ]
    for i, (text, label) in enumerate(zip(texts, labels)):
        sides = labels[:i][::-1], labels[i + 1 :]
        nearest_definite = [
            next((other for other in side if other in ("good", "bad")), "bad")
            for side in sides
        ]
        nearest_non_short = [
            next((other for other in side if other != "short"), "bad") for side in sides
        ]
        if label == "good" or (
            "good" in nearest_definite
            and (
                label == "doubtful"
                or (label == "short" and "bad" not in nearest_non_short)
            )
        ):
            yield text


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from([LONG_TEXT, MEDIUM_TEXT, KEYWORD_SPAM, "Then rain."]),
            st.sampled_from([0, 0, 0, 1]),
        )
    )
)
def test_random_pages_match_reference_classifier(blocks):
    texts = [f"{text} {i}" for i, (text, _) in enumerate(blocks)]
    is_link = [link for _, link in blocks]
    page = "".join(
        f"<p><a href=/x>{text}</a>" if link else f"<p>{text}"
        for text, link in zip(texts, is_link)
    )
    assert extract(page) == " ".join(reference_classification_passes(texts, is_link))


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from([LONG_TEXT, KEYWORD_SPAM, "Then rain."]),
            st.sampled_from([0, 0, 0, 1]),
        )
    )
)
def test_random_divs_in_article_match_reference_classifier(blocks):
    texts, is_link = zip((LONG_TEXT, 0), *blocks)
    templates = {
        (LONG_TEXT, 0): "<p>{}</p>",
        (KEYWORD_SPAM, 0): "<div>{}</div>",
        ("Then rain.", 0): "<div>{}</div>",
    }
    page = "".join(
        templates.get(block, "<div><a href=/x>{}</a></div>").format(block[0])
        for block in zip(texts, is_link)
    )
    assert extract(f"<article>{page}</article>") == " ".join(
        reference_classification_passes(texts, is_link)
    )


def test_selects_article_using_stop_words():
    page = f"<article><p>{KEYWORD_SPAM} {KEYWORD_SPAM}</article><article><p>{LONG_TEXT}</article>"
    assert (
        extract(page)
        == LONG_TEXT
        != extract(page, BlockThresholds(stop_words=frozenset()))
    )


@pytest.mark.parametrize(
    "markup, kept",
    [
        (
            f'<section id="market-share"><h2>Share</h2><p>{LONG_TEXT}</section>',
            f" Share {LONG_TEXT}",
        ),
        (
            f'<section id="related-work"><h2>Work</h2><p>{MEDIUM_TEXT}<p>No more.</section>',
            f" Work {MEDIUM_TEXT} No more.",
        ),
        ('<h2 id="cookies">Cookies</h2><p>Bake them.', " Cookies Bake them."),
        (
            '<pre><code>x = 1 <span class="token comment"># one</span></code></pre>',
            " x = 1 # one",
        ),
        (
            f"<div>Advertisement</div><ins>Buy boots</ins><p>{MEDIUM_TEXT}<div>Advertisement</div>",
            f" {MEDIUM_TEXT}",
        ),
        (
            '<ins class="adsbygoogle">Buy boots</ins><p>It <ins>did</ins> rain.',
            " It did rain.",
        ),
        (
            "</article><article><h2>Boots</h2><p>Buy now, 50% off</article><article>More",
            "",
        ),
        (f'<ol class="commentlist"><li>{LONG_TEXT} {LONG_TEXT}</ol>', ""),
        (
            f"<section><h2>Discussion</h2><article><p>{LONG_TEXT} {LONG_TEXT}</article></section>",
            "",
        ),
        (
            f'<div class="related-posts"><p>{LONG_TEXT}</div><div class="share-on-networks"><h4>Tell a friend</h4></div>',
            "",
        ),
    ],
)
def test_keeps_sections_and_code_but_drops_ads_teasers_and_comments(markup, kept):
    assert (
        extract(
            f"{MENU_HTML}<article><h1>Flood</h1><p>{LONG_TEXT}</p>{markup}</article>"
        )
        == f"Flood {LONG_TEXT}{kept}"
    )


@pytest.mark.parametrize(
    "body",
    ["<p>{}", "<article><p>{}</article>", "<div><p>{}</div><article>Buy now</article>"],
)
def test_keeps_headline_in_main_element_header(body):
    assert (
        extract(f"<main><header><h1>Flood</h1></header>{body.format(LONG_TEXT)}</main>")
        == f"Flood {LONG_TEXT}"
    )


def test_selects_element_with_most_prose_without_semantic_markup():
    page = f"{MENU_HTML}<div>{MEDIUM_TEXT}</div><div>{wrap_in_paragraphs('Monday', LONG_TEXT, KEYWORD_SPAM, 'The end.')}</div><div>Imprint</div>"
    assert extract(page) == f"Monday {LONG_TEXT} {KEYWORD_SPAM} The end."


def test_article_keeps_short_and_non_prose_blocks_but_drops_boilerplate():
    page = f"""<body class="has-sidebar comments-open"><header>{LONG_TEXT}</header><div id=cookieNotice>{LONG_TEXT}</div>
        <main><article><header><h1>Flood</h1></header><ul><li>one<li>two</ul><div class="inline-ad">{LONG_TEXT}</div>
        <p>{KEYWORD_SPAM}<form><label>Mail</label></form><p hidden>unseen<p style="display: none">unseen</p>
        <p>See <a href=/m>the map</a> for more.<span class=share><span>Tweet</span> it</span>{MENU_HTML}
        <section id=comments><article>{LONG_TEXT}</article></section></article><aside>{LONG_TEXT}</aside></main>
        <div>{LONG_TEXT}</div><footer>{LONG_TEXT}"""
    assert extract(page) == f"Flood one two {KEYWORD_SPAM} See the map for more."


@pytest.mark.parametrize(
    "wrapper",
    [
        "<form id=page>",
        '<div class="layout sidebar-left"><div>',
        '<article class="post comments-open">',
    ],
)
def test_keeps_article_inside_boilerplate_like_wrapper(wrapper):
    boilerplate = f"<div class=sidebar>{LONG_TEXT}</div><form>{LONG_TEXT}</form><footer>{LONG_TEXT}</footer>"
    assert (
        extract(
            f"{wrapper}{MENU_HTML}<h1>Flood</h1>{wrap_in_paragraphs(LONG_TEXT)}{boilerplate}"
        )
        == f"Flood {LONG_TEXT}"
    )


@pytest.mark.parametrize(
    "start",
    [
        "<aside><h1>More</h1>",
        "<div hidden><h1>More</h1>",
        "<form>",
        "<div class=notice>",
    ],
)
def test_boilerplate_only_page_returns_empty_text(start):
    assert extract(start + wrap_in_paragraphs(LONG_TEXT)) == ""


@pytest.mark.parametrize(
    "heading", ["Comments", "3 Responses", "Kommentare (12)", "Leave a reply:"]
)
@pytest.mark.parametrize("element", ["div", "article"])
def test_detects_unmarked_comment_sections_by_heading(heading, element):
    comments = f"<section><h2>{heading}</h2><h3>Kim</h3><{element}>I agree. {LONG_TEXT} {LONG_TEXT}</{element}></section>"
    assert (
        extract(
            f"<{element}><h1>Flood</h1>{wrap_in_paragraphs(LONG_TEXT)}</{element}>{comments}"
        )
        == f"Flood {LONG_TEXT}"
    )


def test_keeps_article_sections_and_text_after_comments():
    assert (
        extract(wrap_in_paragraphs(LONG_TEXT, "<h2>Comments</h2>", LONG_TEXT))
        == f"{LONG_TEXT} Comments {LONG_TEXT}"
    )
    assert (
        extract(
            f"<div><h3>2 comments</h3></div>{MENU_HTML}{wrap_in_paragraphs(LONG_TEXT)}"
        )
        == LONG_TEXT
    )
    assert (
        extract(
            wrap_in_paragraphs(
                LONG_TEXT,
                "<h2>1 comment</h2>",
                MEDIUM_TEXT,
                "<h2>Update</h2>",
                LONG_TEXT,
            )
        )
        == f"{LONG_TEXT} Update {LONG_TEXT}"
    )


@pytest.mark.parametrize(
    "inner, text",
    [
        ("a &amp;amp; b&nbsp;&#233;&#x1F388; &lt;p&gt;", "a &amp; b é\U0001f388 <p>"),
        (
            "un<b>bro<i>ken</b> word</i><br>next\n\t line<p>block",
            "unbroken word next line block",
        ),
        (
            '<script>x = "</p><p>no"</script><STYLE>p{}</STYLE><!-- <p>no</p> -->yes',
            "yes",
        ),
        ('<img alt="a > b">1 < 2 and 3 > 2', "1 < 2 and 3 > 2"),
        ("kept</div></b></p>too<!-- never closed <p>lost", "kept too"),
        (f"&#{'9' * 5000};", "�"),
    ],
    ids=[
        "references",
        "inline",
        "raw text",
        "angle brackets",
        "stray tags",
        "huge reference",
    ],
)
def test_parses_markup_like_a_browser(inner, text):
    assert extract(f"<article>{inner}") == text


@pytest.mark.parametrize(
    "piece",
    ["<div>", "<b></i>", "<a x='", "<p><b>x", "<!--", "<", "<script", "<div><h1>"],
)
def test_pathological_markup_takes_linear_time(piece):
    start_time = time.process_time()
    extract(piece * 100_000)
    assert time.process_time() - start_time < 5


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    text = extract("".join(fragments))
    assert text == " ".join(text.split())


def test_handles_null_empty_duplicate_and_very_long_pages(spark):
    pages = [
        (1, None),
        (None, ""),
        (2, wrap_in_paragraphs(LONG_TEXT)),
        (2, wrap_in_paragraphs(LONG_TEXT)),
        (3, wrap_in_paragraphs(LONG_TEXT) * 12_000),
    ]
    df = with_conflicting_columns(
        spark.createDataFrame(pages, "page_id int, html string")
    )
    expected = [
        (1, ""),
        (None, ""),
        (2, LONG_TEXT),
        (2, LONG_TEXT),
        (3, " ".join([LONG_TEXT] * 12_000)),
    ]
    assert_rows_equal(df.select("page_id", extract_main_text("html")), expected)
    assert df.where("page_id < 0").select(extract_main_text("html")).collect() == []


def test_extracts_article_from_every_sample_page(spark, large_dir):
    expected = []
    for page in pd.read_parquet(f"{large_dir}/pages.parquet").itertuples():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page.page_id, page.url, text, len(text)))
    assert_rows_equal(page_main_texts(spark, large_dir), expected)
