"""Test main-text extraction on held-out pages. All pages here are synthetic."""

import html
import re
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tellerlake.llm.crf_training import compute_marginals
from tellerlake.llm.example_pages import generate_example_pages
from tellerlake.llm.extraction import MainTextExtractor, label_by_landmarks
from tellerlake.llm.queries import main_texts
from tellerlake.llm.tables import read_corpus_table
from tellerlake.llm.tasks.dom import Page
from tellerlake.llm.tasks.page_blocks import LinearChainCRF
from tests.llm.support import create_dataframe, stored_rows, with_conflicting_columns
from tests.support import collect_sorted_rows

FIRST_PARAGRAPH = "The river rose for three days, and by Friday the lower town had moved its shops uphill."
SECOND_PARAGRAPH = "Nobody was hurt. The bridge, built in 1902, will stay closed until it has been surveyed."
READER_COMMENT = (
    "I have lived here for forty years and never saw anything like it, let me tell you. "
    * 4
)
ARTICLE_HTML = f"<h1>High water</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
TEXT = f"High water\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
NAV_LINKS_HTML = (
    "<ul><li><a href=/a>News</a></li><li><a href=/b>Local sport</a></li></ul>"
)
HTML_FRAGMENTS = "<p> </p> <li> <td> <a> </a> </div> <x-y> <![ <! &# < > x".split()
PAGE_LAYOUTS = {
    "landmarks": f"""<header><h1><a href=/>Gazette</a></h1><nav>{NAV_LINKS_HTML}</nav></header>
        <div class="cookie-banner"><p>We use cookies to improve this site.</p></div>
        <main><article>{ARTICLE_HTML}</article>
        <section id="comments"><h2>Comments</h2><article><p>{READER_COMMENT}</p></article></section></main>
        <aside><h3>About</h3><p>{READER_COMMENT}</p></aside><footer>&copy; Gazette</footer>""",
    "class names": f"""<div id="wrapper"><div class="topNav">{NAV_LINKS_HTML}</div>
        <div class="post-body">{ARTICLE_HTML}</div><div class="ad-slot">Buy boots now, half price.</div>
        <div class="comment"><p>{READER_COMMENT}</p></div><div id="site-footer">All rights.</div></div>""",
    "no names": f"<div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML}</div><div>{NAV_LINKS_HTML}<p>&copy; Gazette</p></div>",
    "nameless remarks": f"""<div class=x1>{NAV_LINKS_HTML}</div><div class=x2>{ARTICLE_HTML}</div>
        <div class=x3><div><b>Ann</b><p>{READER_COMMENT}</p></div><div><b>Bo</b><p>{READER_COMMENT}</div></div>""",
    "table": f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<tr><td>&copy; Gazette</table>",
    "clutter inside": f"""<article><h1>High water</h1><p>{FIRST_PARAGRAPH}</p>
        <div class="advert">Boots, half price, this week only.</div><p>{SECOND_PARAGRAPH}</p>
        <form><label>Your email</label><input><button>Subscribe</button></form>
        <div class="comments"><p>{READER_COMMENT}</p></div></article>""",
    "page in a form": f"<form id=page><nav>{NAV_LINKS_HTML}</nav><div id=content>{ARTICLE_HTML}</div></form>",
    "misleading names": f"""<div class="page with-sidebar no-ads"><nav>{NAV_LINKS_HTML}</nav>
        <article class="comments-open">{ARTICLE_HTML}</article><div class=sidebar>{READER_COMMENT}</div></div>""",
    "teasers as articles": f"""<div id=story>{ARTICLE_HTML}</div>
        <div>{f"<article><h3><a href=/>More</a></h3><p>{FIRST_PARAGRAPH}</p></article>" * 3}</div>""",
    "bare": f"<html><body>{ARTICLE_HTML}</body></html>",
    "bare between landmarks": f"<body><nav>{NAV_LINKS_HTML}</nav>{ARTICLE_HTML}<footer>{READER_COMMENT}</footer></body>",
}


@pytest.fixture(scope="module")
def extractor(spark, sample_dir) -> MainTextExtractor:
    pages = read_corpus_table(spark, sample_dir, "pages")
    return MainTextExtractor.fit(
        label_by_landmarks(pages).union(generate_example_pages(spark))
    )


def test_viterbi_and_marginals_match_exhaustive_enumeration():
    rng = np.random.default_rng(3)
    scores = rng.normal(size=7)
    transitions = rng.normal(size=(2, 2))
    paths = np.array(list(product((0, 1), repeat=7)))
    weights = np.exp(
        [scores @ p + sum(transitions[step] for step in pairwise(p)) for p in paths]
    )
    best_path = LinearChainCRF({}, transitions.tolist()).decode(scores.tolist())
    assert best_path == paths[weights.argmax()].tolist()
    marginals, transition_counts = compute_marginals(
        np.append(scores, 0)[None], np.arange(8)[None] < 7, transitions
    )
    assert marginals[0, :7] == pytest.approx(weights @ paths / weights.sum())
    content_pair_counts = (paths[:, 1:] & paths[:, :-1]).sum(axis=1)
    assert transition_counts[1, 1] == pytest.approx(
        weights @ content_pair_counts / weights.sum()
    )


def test_blocks_are_decoded_trimmed_and_free_of_markup():
    page = """<title>T</title><script>a="</p>"</script><style>p{}</style><!-- <p>x -->
        <p> a&amp;b &lt;i&gt;\n<b>c</b>d<br>e&#233; <p hidden>f<p>g<svg><text>h</text></svg>
        <![if x]><ul><li>i<li>j</ul>k < l<a href="""
    assert [block.text for block in Page(page).blocks] == [
        "a&b <i> cd eé",
        "g",
        "i",
        "j",
        "k < l",
    ]


@pytest.mark.parametrize(
    "head",
    [
        '<script>var s="<!--";</script>',
        '<style>p::before{content:"<!--"}</style>',
        '<meta content="<!--">',
        "<title>What <!-- means</title>",
        "<textarea><!--</textarea>",
        "<!-->",
    ],
)
def test_strips_only_actual_html_comments(head):
    for tail in ("", "<!-- finished -->", "<!-- <p>cut off</p>"):
        assert [
            block.text for block in Page(head + ARTICLE_HTML + tail).blocks
        ] == TEXT.split("\n")


@pytest.mark.parametrize("layout", PAGE_LAYOUTS)
def test_extracts_article_from_unseen_layouts(extractor, layout):
    assert extractor.model.main_text(PAGE_LAYOUTS[layout]) == TEXT


def test_exact_match_rate_on_held_out_pages(spark, extractor):
    held_out = generate_example_pages(spark, count=300, seed=1).collect()
    assert (
        sum(extractor.model.main_text(page.html) == page.text for page in held_out)
        > 0.85 * 300
    )


def test_query_extracts_articles_from_sample_pages(spark, larger_dir):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )

    pages = sorted(stored_rows(larger_dir, "pages", "page_id", "url", "html"))
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert collect_sorted_rows(main_texts(spark, larger_dir)) == expected


@pytest.mark.parametrize("max_pages", [10, 50])
def test_samples_pages_with_article_landmarks_up_to_limit(spark, max_pages):
    teaser = f"<div>{ARTICLE_HTML}</div><article><h3><a href=/>More</a></h3></article>"
    layouts = [
        f"<ARTICLE>{ARTICLE_HTML}</ARTICLE>",
        *[teaser] * 10,
        *[ARTICLE_HTML] * 9,
    ]
    rows = [
        (n, None, f"{layout}<footer>{n}</footer>")
        for n, layout in enumerate(layouts * 20)
    ]
    labelled = label_by_landmarks(create_dataframe(spark, "pages", rows), max_pages)
    assert [page.text for page in labelled.collect()] == [TEXT] * min(max_pages, 20)


def test_handles_edge_case_pages(spark, extractor):
    expected_by_html = {
        None: "",
        "": "",
        f"<nav>{NAV_LINKS_HTML}</nav><article></article><footer>&copy; Gazette</footer>": "",
        FIRST_PARAGRAPH: FIRST_PARAGRAPH,
        "<div>" * 5_000 + ARTICLE_HTML: TEXT,
        f"<article>{f'<p>{FIRST_PARAGRAPH}' * 5_000}</article>": "\n".join(
            [FIRST_PARAGRAPH] * 5_000
        ),
    }
    rows = [(None, None, page) for page in expected_by_html] * 2
    pages = with_conflicting_columns(create_dataframe(spark, "pages", rows))
    extracted = collect_sorted_rows(pages.select("html", extractor.extract()))
    assert len(extracted) == len(rows) and dict(extracted) == expected_by_html


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_handles_malformed_html(extractor, fragments):
    assert isinstance(extractor.model.main_text("".join(fragments)), str)
