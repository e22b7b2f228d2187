import random
from collections import Counter
from itertools import product

import pytest

from acoledger.llm.pages.dom import DomForest
from acoledger.llm.pages.extraction import (
    decode,
    default_extractor,
    extract_main_text,
    predict_main_texts,
)
from acoledger.llm.pages.layouts import synthetic_page
from acoledger.sources.tables import create_local_relation
from tests.llm.support import collect_multiset, generate_text, with_conflicting_columns

A, B, C, REMARK = (generate_text(seed, 45) for seed in range(4))
MENU_HTML = "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(5))
# Hand-written synthetic pages that all contain the same article.
LAYOUTS = {
    "semantic": f"""<!DOCTYPE html><title>Site</title><script>var t = "</p>";</script>
        <header><h1>The Daily</h1><p>All the news that fits</p></header><nav><ul>{MENU_HTML}</ul></nav>
        <main><article><h1>Title &amp; more</h1><p>{A}<div class="ad">Buy a sofa today</div>
        <h2>Part two</h2><p>{B}</p><form><p>Get our letter every week</p><input></form><p>{C}</p>
        </article><section id="comments"><article><p>{REMARK * 9}</p></article></section></main>
        <aside><p>{REMARK}</p></aside><footer>&copy; The Daily</footer>""",
    "class names": f"""<div id="cookieNotice">We use cookies on this site. {REMARK}</div>
        <div class="wrap has-sidebar"><ul class="menu">{MENU_HTML}</ul><div class="post">
        <h1>Title &#38; more</h1><p>{A}</p><h2>Part two</h2><p>{B}</p><p>{C}</p></div>
        <div class="comment-list"><div class="comment-body"><p>{REMARK}</p></div></div></div>""",
    "no names": f"""<div><ul>{MENU_HTML}</ul></div><div><div><h1>Title &#x26; more</h1><p>{A}</p>
        <h2>Part two</h2><p>{B}</p><p>{C}</p></div><div><h3>Read on</h3><ul>{MENU_HTML}</ul></div></div>
        <div>Copyright The Daily <a href="/">Imprint</a></div>""",
    "table": f"""<table><tr><td><ul>{MENU_HTML}</ul><td><h1>Title &amp; more</h1><p>{A}<h2>Part two</h2>
        <p>{B}<p>{C}<tr><td><a href="/">Imprint</a></table>""",
}
BODY_HTML = f"<p>{A}</p><h2>Part two</h2><p>{B}</p><p>{C}</p>"
TITLES = {
    "h1": "<h1>Title &amp; more</h1>",
    "h2": "<h2>Title &amp; more</h2>",
    "linked h1": '<h1><a href="/post">Title &amp; more</a></h1>',
}
# Articles inside elements whose class names also suggest boilerplate. The TITLE placeholder is
# replaced with each entry of TITLES.
MISLEADING_CLASS_LAYOUTS = {
    "wrapper": f"""<div class="layout has-sidebar"><article>TITLE{BODY_HTML}</article>
        <aside><p>{REMARK}</p></aside></div>""",
    "author": f'<article class="post author-ann">TITLE{BODY_HTML}</article>',
    "category": f'<article class="post category-social">TITLE{BODY_HTML}</article>',
    "category on a div": f'<div class="post category-social">TITLE{BODY_HTML}</div>',
    "paywall": f'<article>TITLE<div class="article-body paywall">{BODY_HTML}</div></article>',
    "blog theme": f"""<div class="content-sidebar-wrap"><main class="content"><article
        class="post-12 type-post comments-open tag-ads"><header class="entry-header">TITLE</header>
        <div class="entry-content">{BODY_HTML}</div></article><ol class="comment-list"><li><article
        class="comment-body"><p>{REMARK * 5}<p>{REMARK}</article></ol></main></div>""",
    "widget": f"""<div class="widget Blog"><div class="post hentry">TITLE<div class="post-body">
        {BODY_HTML}</div></div></div><div class="widget Text"><h2>About</h2><p>{REMARK}</div>""",
    "nested wrappers": f"""<div id="page" class="nav-fixed modal-closed"><section
        class="grid sidebar-left"><div class="story share-enabled">TITLE{BODY_HTML}</div><div
        class="related"><article class="post"><h2><a href="/b">Next</a></h2><p>{REMARK}</article>
        </div></section></div>""",
}
EXPECTED_ARTICLE = "\n".join(["Title & more", A, "Part two", B, C])


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p> a \n\t b&nbsp;c <b>d</b>e<p>f", ["a b c de", "f"]),
        pytest.param(
            f"&#{'0' * 5000}65;&#{'9' * 5000};", ["A\ufffd"], id="huge references"
        ),
        ("a<br>b<br> <br>c<hr>d", ["a b", "c", "d"]),
        ('<p title="a>b">1 < 2 &lt;p&gt; &amp;amp;</p></div>', ["1 < 2 <p> &amp;"]),
        ("a<!-- <p>no</p> -->b<STYLE>p{}</Style >c<script>never closed", ["abc"]),
        ("<p>a<span hidden><span>x</span>y</span>b", ["ab"]),
        ('<div style="display: none"><p>z</div>c', ["c"]),
        ('<p class="not hidden here">a</p>', ["a"]),
        ('<p title="use display:none">a<p aria-hidden=false>b', ["a", "b"]),
        ('<p>a<p STYLE="DISPLAY:NONE">b', ["a"]),
        ("<p>The <acronym title=x>UN</acronym> met</p>", ["The UN met"]),
        (
            "<p>So <math><mn>2</mn><mi>x</mi><annotation>tex</annotation></math>.",
            ["So 2x."],
        ),
        ("<p>a <svg><svg/><svg><g/></svg><text>leak</text></svg>b", ["a b"]),
        ("<script>write('<script>')</script>a", ["a"]),
    ],
)
def test_parses_html_into_text_blocks(html, blocks):
    forest = DomForest()
    forest.add_page(html)
    assert list(filter(None, forest.texts)) == blocks


def test_decode_selects_highest_scoring_rooted_subtree():
    rng = random.Random(0)
    for _ in range(100):
        parents = [0] + [rng.randrange(node) for node in range(1, 8)]
        scores = [rng.gauss(0, 1) for _ in parents]
        valid_masks = (
            mask
            for mask in product([True], *[(False, True)] * 7)
            if all(
                mask[parent] or not selected for selected, parent in zip(mask, parents)
            )
        )
        best_mask = max(
            valid_masks,
            key=lambda mask: sum(s for s, selected in zip(scores, mask) if selected),
        )
        assert decode(parents, scores) == list(best_mask)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_hand_written_layouts(layout):
    assert predict_main_texts([LAYOUTS[layout]], default_extractor()) == [
        EXPECTED_ARTICLE
    ]


@pytest.mark.parametrize("title", TITLES)
@pytest.mark.parametrize("layout", MISLEADING_CLASS_LAYOUTS)
def test_extracts_article_despite_misleading_class_names(layout, title):
    article_html = MISLEADING_CLASS_LAYOUTS[layout].replace("TITLE", TITLES[title])
    page_html = (
        f"<nav><ul>{MENU_HTML}</ul></nav>{article_html}<footer><p>{REMARK}</p></footer>"
    )
    assert predict_main_texts([article_html, page_html], default_extractor()) == [
        EXPECTED_ARTICLE,
        EXPECTED_ARTICLE,
    ]


def test_precision_and_recall_on_held_out_layouts():
    pages, expected_texts = zip(*map(synthetic_page, range(10_000, 10_400)))
    n_correct = n_predicted = n_expected = 0
    for text, expected in zip(
        predict_main_texts(pages, default_extractor()), expected_texts
    ):
        n_correct += (Counter(text.split()) & Counter(expected.split())).total()
        n_predicted = n_predicted + len(text.split())
        n_expected = n_expected + len(expected.split())
    assert n_correct >= 0.98 * max(n_predicted, n_expected)


def test_handles_edge_case_rows(spark):
    paragraphs = [generate_text(seed, 30) for seed in range(5000)]
    rows = [
        (1, None, ""),
        (2, "", ""),
        (3, f"<nav><ul>{MENU_HTML}</ul></nav><footer>Only furniture</footer>", ""),
        (None, LAYOUTS["semantic"], EXPECTED_ARTICLE),
        (None, LAYOUTS["semantic"], EXPECTED_ARTICLE),
        (4, "<article><p>" + "<p>".join(paragraphs), "\n".join(paragraphs)),
        (5, "<div>" * 20_000 + f"<article><h1>Deep</h1><p>{A}", f"Deep\n{A}"),
    ]
    schema = "page_id long, html string, text string"
    pages_df = with_conflicting_columns(create_local_relation(spark, rows, schema))
    assert collect_multiset(extract_main_text(pages_df), "page_id", "text") == Counter(
        (k, t) for k, _, t in rows
    )
    assert extract_main_text(pages_df.limit(0)).collect() == []
