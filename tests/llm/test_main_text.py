"""Test main text extraction across HTML layouts. All pages are synthetic."""

import html
import random
import re
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.corpus import index_by_id, pages, generate_text
from tests.support.builders import read_rows
from tests.support.compare import collect_rows, collect_sorted_values
from transitloom.llm import queries
from transitloom.llm.main_text import (
    extract_main_text,
    find_content_bounds,
    window_sums,
)
from transitloom.llm.markup import extract_page_lines

TITLE, FIRST, SHORT, LAST = ARTICLE = [
    "A title",
    generate_text(45, 1),
    "Indeed.",
    generate_text(30, 2),
]
BODY = f"<h1>{TITLE}</h1><p>{FIRST}</p><p>{SHORT}</p><p>{LAST}</p>"
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{generate_text(4, n)}</a>' for n in range(8))
    + "</ul>"
)
NOTE = generate_text(10, 3)
RANT = generate_text(48, 4)

LAYOUTS = {
    "bare": BODY,
    "declared": f"""<html><head><title>{NOTE}</title><style>p {{}}</style></head><body>
        <header><h1>Site</h1></header><nav>{LINKS}</nav><div>{RANT}</div>
        <main><article>{BODY}</article><aside><p>{RANT}</p></aside></main>
        <footer>{NOTE}</footer>""",
    "named boxes": f"""<body class="comments-open"><div class="page has-sidebar">
        <div id="cookieNotice">{RANT}</div><div class="post tag-ads">{BODY}</div>
        <div class="comment-list"><p>{RANT}</p><p>{RANT}</p></div></div>""",
    "nameless boxes": f"""<div>{NOTE}</div><div>{LINKS}</div><div class="x1ad">{BODY}</div>
        <div><h3>More</h3><p>{NOTE}</p></div><div><div>{NOTE}</div></div><div>{NOTE}</div>""",
    "nameless comments": f"""<div>{BODY}</div>
        <div><h2>2 Comments</h2><h3>Ann</h3><p>{RANT}</p><h3>Bo</h3><p>{RANT}</p></div>""",
    "comments in the article": f"<article>{BODY}<h3>Kommentare (1)</h3><p>{RANT}</p></article>",
    "sections": f"""<div>{NOTE}</div><section><h1>{TITLE}</h1><p>{FIRST}</p></section>
        <section><p>{SHORT}</p></section><section><p>{LAST}</p></section><div>{NOTE}</div>""",
    "table": f"<table><tr><td>{LINKS}<td>{BODY}<td>{NOTE}<tr><td>{NOTE}</table>",
    "a box per paragraph": f"{NOTE}<div>{''.join(f'<div>{p}</div>' for p in ARTICLE)}</div>{NOTE}",
    "line breaks": f"{LINKS}<div>{'<br> <br/>'.join(ARTICLE)}</div>{LINKS}{NOTE}",
    "unclosed tags": f"<nav>{LINKS}</nav><div><h1>{TITLE}</h1><p><b>{FIRST}<p>{SHORT}<p>{LAST}",
    "wrapped in a form": f"<form><div>{LINKS}</div><div>{BODY}</div></form><form>{NOTE}</form>",
    "interrupted": f"""<article><header><h1>{TITLE}</h1></header><section><p>{FIRST}</p></section>
        <div class="ad-slot"><p>{RANT}</p></div><script>write("</p><p>{RANT}")</script>{LINKS}
        <section><p>{SHORT}<button>Like</button></p></section><!-- <p>{RANT}</p> -->
        <p style="display: none">{NOTE}</p><p title="a > b">{LAST}</p>
        <section id="comments"><article><p>{RANT}</p></article></section></article>""",
    "interrupted and undeclared": f"""<div><h1>{TITLE}</h1><div class="share-bar">{NOTE}</div>
        <p>{FIRST}</p><aside>{RANT}</aside><p>{SHORT}</p><div id="ad2">{RANT}</div>
        <p>{LAST}</div>""",
    "names that only sound like furniture": f"""<article class="post comments-open">
        <h2 id="cookies">{TITLE}</h2><section id="side-effects"><p>{FIRST}</p></section>
        <pre><code><span class="token comment">{SHORT}</span></code></pre>
        <section id="social-impact"><p class="ad-hoc">{LAST}</p></section></article>""",
    "links": f"""{LINKS}<div><a>Back</a><h1><a>{TITLE}</a></h1><p><a>{FIRST[:-9]}</a>{FIRST[-9:]}
        <p>{SHORT}<p><a>{LAST}</a></div>""",
    "a misnamed wrapper": f'<div class="sidebar"><div>{LINKS}</div><main>{BODY}</main></div>{NOTE}',
}
LONG_TEXT = generate_text(900, 5).replace("\n", " ")
# Pages where the article is much shorter than the surrounding text or has very uneven sections.
UNBALANCED_LAYOUTS = {
    f"""<main><section><h1>{TITLE}</h1><p>Why?</p></section><section><p>{LONG_TEXT}</p></section>
        <section><p>{SHORT}</p></section></main><div>{NOTE}</div>""": [
        TITLE,
        "Why?",
        LONG_TEXT,
        SHORT,
    ],
    f"""<div><p>Why?</p><section><p>{LONG_TEXT}</p></section><section id="side-effects"><p>{SHORT}</p>
        </section></div><div>{NOTE}</div>""": [
        "Why?",
        LONG_TEXT,
        SHORT,
    ],
    f"<article><h1>{TITLE}</h1><p>{SHORT}</p></article><div><p>{LONG_TEXT}</p></div>": [
        TITLE,
        SHORT,
    ],
    f"<div><h1>{TITLE}</h1><p>{SHORT}</p><h2>3 comments</h2><p>{LONG_TEXT}</p></div>": [
        TITLE,
        SHORT,
    ],
    f'<div><p>{SHORT}</p></div><div class="comments"><p>{LONG_TEXT}</p></div>': [SHORT],
    f"<p>By Ann<h4><a>3 comments</a></h4>{LONG_TEXT}": [
        "By Ann",
        "3 comments",
        LONG_TEXT,
    ],
    f'<nav>{NOTE}</nav><div class="cookie-notice">{RANT}</div><article></article>': [],
}


@pytest.fixture(scope="module")
def extracted(spark) -> dict[str, str]:
    rows = [(0, layout, page) for layout, page in LAYOUTS.items()]
    rows += [(0, page, page) for page in UNBALANCED_LAYOUTS]
    return index_by_id(
        collect_rows(extract_main_text(pages(spark, rows))), "text", "url"
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(extracted, layout):
    assert extracted[layout] == "\n\n".join(ARTICLE)


@pytest.mark.parametrize("page", UNBALANCED_LAYOUTS, ids=range(len(UNBALANCED_LAYOUTS)))
def test_extraction_is_independent_of_article_and_section_length(extracted, page):
    assert extracted[page] == "\n\n".join(UNBALANCED_LAYOUTS[page])


def reference_line_block_extraction(page: str, window: int = 3) -> list[str]:
    """Extract the main text lines with a pure-Python version of the line-block algorithm."""
    lines = [
        item
        for line in extract_page_lines(page)
        for item in [line] * (1 if line.text else window)
    ]
    sums = [
        sum(line.length for line in lines[i : i + window]) for i in range(len(lines))
    ]
    runs = groupby(range(len(lines)), lambda i: sums[i] > 0)
    spans = [list(indices) for has_text, indices in runs if has_text]
    dense_spans = [
        span for span in spans if max(sums[i] for i in span) >= max(max(sums) / 2, 1)
    ]
    if not dense_spans:
        return []
    title_spans = [
        span
        for span in spans
        if span <= dense_spans[-1] and any(lines[i][2] for i in span)
    ]
    start = next(i for i in min([dense_spans[0], *title_spans[-1:]]) if lines[i].length)
    return [line.text for line in lines[start : dense_spans[-1][-1] + 1] if line.text]


def test_normalizes_entities_inline_markup_and_whitespace():
    page = "<p> Fish&nbsp;&amp;\n\tchips<br>&lt;b&gt; <a>caf&#xE9;</a><i>s</i> &amp;lt; 1 < 2"
    assert [line.text for line in extract_page_lines(page)] == [
        "Fish & chips <b> cafés &lt; 1 < 2"
    ]


def test_boilerplate_section_requires_preceding_text_and_ends_at_next_same_level_heading():
    page = f"""<div><h4>3 comments</h4><p>{FIRST}<p>{LAST}<h2>Related articles</h2><p>{RANT}
        <h2>Comments on the law</h2><p>{NOTE}</div>"""
    assert reference_line_block_extraction(page) == [
        "3 comments",
        FIRST,
        LAST,
        "Comments on the law",
        NOTE,
    ]


def test_content_span_ends_only_at_fully_blank_window(spark):
    lengths = lit([5, 0, 0, 0, 9, 100, 0, 0, 3, 0, 0, 0, 20, 0, 0, 0, 6])
    cases = [(3, 0.5), (1, 0.5), (3, 0.1), (3, 0.01)]
    bounds = [
        find_content_bounds(window_sums(lengths, window), ratio)
        for window, ratio in cases
    ]
    assert spark.range(1).select(bounds).first() == ((2, 9), (4, 6), (2, 13), (0, 17))


HTML_FRAGMENTS = """< > </ <p> </p> <div> </div> <nav> </nav> <form> </form> <h1> <main> <article> <a> <br>
    </article> <td> <li> <!-- --> <![x <![CDATA[ <? <script> <svg/> & &# &#x110000; " ' = word"""
LONG_HTML_FRAGMENTS = [
    "&#" + "9" * 5000,
    f"{FIRST}{LAST}<h2>Comments",
    "<h3>Comments</h3>",
    "</h2>",
]


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from([*HTML_FRAGMENTS.split(), *LONG_HTML_FRAGMENTS, " "]),
        max_size=40,
    )
)
def test_arbitrary_markup_yields_trimmed_lines(fragments):
    assert all(
        line.text == line.text.strip()
        for line in extract_page_lines("".join(fragments))
    )


def test_extraction_matches_reference_on_arbitrary_markup(spark):
    rng = random.Random(0)
    fragments = [*HTML_FRAGMENTS.split()[3:19], NOTE, FIRST, '<p class="ad">', "x"]
    samples = [
        *LAYOUTS.values(),
        *("".join(rng.choices(fragments, k=n % 50)) for n in range(1000)),
    ]
    actual = collect_rows(
        extract_main_text(pages(spark, [(0, page, page) for page in samples]))
    )
    expected = {
        page: "\n\n".join(reference_line_block_extraction(page)) for page in samples
    }
    assert index_by_id(actual, "text", "url") == expected


def test_text_density_finds_sample_articles_without_boilerplate_markup(sample_dir):
    for row in read_rows(sample_dir, "pages"):
        article = reference_line_block_extraction(row["html"])
        assert article != [
            line.text for line in extract_page_lines(row["html"]) if line.length
        ]
        generic_html = re.sub("(</?)(nav|footer|div[^>]*)>", r"\1div>", row["html"])
        assert reference_line_block_extraction(generic_html) == article


def test_query_extracts_every_article_element(spark, sample_dir):
    def get_article(page: str) -> str:
        content = re.search("(?s)<article>(.*)</article>", page)[1]
        blocks = (
            html.unescape(re.sub("<.*?>", "", part)).split()
            for part in content.split("<p>")
        )
        return "\n\n".join(" ".join(words) for words in blocks if words)

    expected = {
        row["page_id"]: get_article(row["html"])
        for row in read_rows(sample_dir, "pages")
    }
    assert (
        index_by_id(
            collect_rows(queries.page_main_texts(spark, sample_dir)), "text", "page_id"
        )
        == expected
    )


def test_edge_case_pages(spark):
    nested = "<div>" * 20_000 + "😀 deep"
    long = "<p>word" * 50_000
    rows = [
        (1, None, None),
        (2, "u", ""),
        (3, "u", f"<nav>{NOTE}</nav>"),
        (4, "u", long),
    ]
    actual = extract_main_text(
        pages(spark, [*rows, (None, "u", nested), (None, "u", nested)])
    )
    assert collect_sorted_values(actual, "page_id", "url", "n_chars") == [
        (None, "u", 6),
        (None, "u", 6),
        (1, None, 0),
        (2, "u", 0),
        (3, "u", 0),
        (4, "u", 6 * 50_000 - 2),
    ]
    assert extract_main_text(pages(spark, [])).isEmpty()
