"""Tests for main-text extraction on synthetic page layouts and on a corpus with `<article>` tags."""

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import generate_prose
from wardhouse.llm import queries
from wardhouse.llm.corpus import read_table
from wardhouse.llm.html_text import (
    cluster_threshold,
    extract_main_text,
    extract_article_text,
    smooth,
)
from wardhouse.session import create_local_df

TITLE = "The headline"
PARAGRAPHS = [
    generate_prose(1, 90),
    "Short one.",
    generate_prose(2, 40),
    generate_prose(3, 120),
    "End.",
]
ARTICLE = " ".join(" ".join([TITLE, *PARAGRAPHS]).split())

HEADLINE = f"<h1>{TITLE}</h1>"
MENU = "<ul>" + "".join(f'<li><a href="/{n}">Entry {n}</a>' for n in range(8)) + "</ul>"
NOTE = generate_prose(4, 20)


def render_each(template, texts=PARAGRAPHS):
    return "".join(map(template.format, texts))


BODY = render_each("<p>{}</p>")
COMMENTS = render_each(
    '<div class="k"><b>Reader</b><p>{}</p></div>',
    [generate_prose(seed, 35) for seed in range(5, 10)],
)

LAYOUTS = {
    "semantic": (
        f"<header><h1>Site</h1><p>{NOTE}</p></header><nav>{MENU}</nav><main><article><header>{HEADLINE}</header>{BODY}"
        f"<footer>{NOTE}</footer><article><p>{NOTE}</p></article></article><aside><p>{NOTE * 30}</p></aside></main>"
    ),
    "named": (
        f'<div id="cookieBanner">{NOTE}</div><div class="page has-sidebar"><div class="post">{HEADLINE}'
        + render_each(
            f'<p>{{}}<span class="ad">buy</span></p><div class="ad-slot">{NOTE}</div>'
        )
        + f'</div><div id="comments">{COMMENTS * 5}</div><form><p>{NOTE}</p><button>Send</button></form></div>'
    ),
    "nameless": f"<div>{MENU}</div><div>{NOTE}</div><div>{HEADLINE}{BODY}</div><div>{COMMENTS}</div><div>{NOTE}</div>",
    "table": f"<table><tr><td>{MENU}<td>{HEADLINE}{render_each('{}<br><br>')}<td>{NOTE}<tr><td>{NOTE}</table>",
    "flat": f"{MENU}{HEADLINE}{render_each('<p>{}')}{MENU}<div>{NOTE}</div>",
    "paragraphs as divs": f"{MENU}<div>{HEADLINE}{render_each('<div>{}</div>')}</div><div>{NOTE}</div>",
    "headline apart": f"{MENU}<div><div>{HEADLINE}</div><div>{BODY}</div></div><div>{NOTE}</div>",
    "sections": (
        f"<div>{HEADLINE}<p>{PARAGRAPHS[0]}</p><section>{render_each('<p>{}</p>', PARAGRAPHS[1:3])}</section>{MENU}"
        f"<section>{render_each('<p>{}</p>', PARAGRAPHS[3:])}</section></div><p>{NOTE}</p>"
    ),
    "all in a form": f"<form>{MENU}<div>{HEADLINE}{BODY}</div><footer>{NOTE}</footer></form>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    head = '<!DOCTYPE html><head><title>Site</title><style>p{}</style><script>x = "</p>" + y</script></head>'
    assert extract_article_text(f"{head}<body>{LAYOUTS[layout]}</body>") == ARTICLE


SPLIT_LAYOUTS = {
    "sections": "<main><section>{h1}{a}</section><section>{h2}{b}{c}</section></main>",
    "divs": "<div><div>{h1}{a}</div><div>{h2}{b}{c}</div></div>",
    "divs in the body": "<div>{h1}{a}</div><div>{h2}{b}{c}</div>",
    "unlike parts": '<div class="lead">{h1}{a}</div><aside>{a}</aside><section class="rest">{h2}{b}{c}</section>',
    "wrapped parts": "<main><section><div>{h1}{a}</div></section><section><div>{h2}{b}{c}</div></section></main>",
    "nested parts": "<div>{h1}{a}</div><div><section>{h2}{b}</section><section>{c}</section></div>",
    "loose start": "{h1}{a}<section>{h2}{b}{c}</section>",
    "loose end": "<div><div>{h1}{a}</div>{h2}{b}{c}</div>",
    "inner text": "<main><section>{h1}{a}</section><section>{h2}<div>{b}{c}</div></section></main>",
}


@pytest.mark.parametrize("lengths", [(50, 50, 50), (400, 20, 10), (20, 300, 300)])
@pytest.mark.parametrize("layout", SPLIT_LAYOUTS)
def test_merges_article_split_across_containers(layout, lengths):
    a, b, c = (generate_prose(seed, length) for seed, length in enumerate(lengths, 10))
    article = SPLIT_LAYOUTS[layout].format(
        h1=HEADLINE, h2="<h2>More</h2>", a=f"<p>{a}", b=f"<p>{b}", c=f"<p>{c}"
    )
    page = f"{MENU}{article}<div>{COMMENTS}</div><footer>{NOTE}</footer>"
    assert extract_article_text(page) == " ".join(f"{TITLE} {a} More {b} {c}".split())


@pytest.mark.parametrize(
    "part", ["<section>{}</section>", "<div>{}</div>", '<div class="text">{}</div>']
)
def test_includes_all_sections_without_headings_after_headline(part):
    texts = [generate_prose(seed, 50) for seed in range(40)]
    first, *rest = (
        render_each("<p>{}</p>", texts[start : start + 2])
        for start in range(0, len(texts), 2)
    )
    page = f"{MENU}<div>{render_each(part, [HEADLINE + first, *rest])}<div>{COMMENTS}</div></div>"
    assert extract_article_text(page) == " ".join(" ".join([TITLE, *texts]).split())


def test_excludes_comments_and_sidebars_with_headings():
    thread = render_each(
        "<div><h4>Reader</h4><p>{}</p></div>",
        [generate_prose(seed, 60) for seed in range(5)],
    )
    assert (
        extract_article_text(
            f"<div>{HEADLINE}{BODY}</div><div><h2>Opinions</h2>{thread}</div>"
        )
        == ARTICLE
    )
    assert (
        extract_article_text(
            f"<table><tr><td>{HEADLINE}{BODY}<td><h3>About us</h3><p>{NOTE}</table>"
        )
        == ARTICLE
    )


def test_decodes_entities_once_and_separates_only_block_elements():
    page = "<article><p>a<b>b</b>&amp;lt; &#233;\n\t c<!-- no --><p hidden>no<ul><li>d<li>e</ul><pre> f\n g</pre>"
    assert extract_article_text(page) == "ab&lt; é c d e f g"


def test_smoothing_keeps_short_lines_only_next_to_long_lines():
    smoothed = smooth(np.array([5, 5, 5, 5, 300, 5, 300, 5, 5, 5, 5]))
    assert np.flatnonzero(smoothed >= cluster_threshold(smoothed)).tolist() == [
        3,
        4,
        5,
        6,
        7,
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            re.findall(r"<[^<]*", LAYOUTS["semantic"] + LAYOUTS["table"])
            + [*"<>&", "<![x"]
        )
    )
)
def test_malformed_html_yields_normalized_text(fragments):
    text = extract_article_text("".join(fragments))
    assert text == " ".join(text.split())


def test_extraction_handles_edge_cases(spark):
    long_text = " ".join(generate_prose(0, 50_000).split())
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{MENU}</nav><footer>{NOTE}</footer>", ""),
        ("no tags", "no tags"),
    ]
    cases += [("<div>" * 5000 + long_text, long_text), *[("<p>&#xD800;&#0;", "��")] * 2]
    cases.append((f"<article>one</article>{MENU}<b></b><article>two</article>", "one"))
    pages = create_local_df(
        spark, [(page, "clash") for page, _ in cases], "html string, text string"
    )
    assert list(map(tuple, extract_main_text(pages).collect())) == cases
    assert extract_main_text(pages.limit(0)).collect() == []


def test_corpus_page_texts_match_article_elements(spark, corpus_dir):
    rows_by_page_id = {
        row.page_id: row for row in queries.page_texts(spark, corpus_dir).collect()
    }
    for page in read_table(spark, corpus_dir, "pages").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        expected = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        assert rows_by_page_id.pop(page.page_id)[1:] == (
            page.url,
            expected,
            len(expected),
        )
    assert not rows_by_page_id
