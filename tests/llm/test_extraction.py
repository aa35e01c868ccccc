import html
import math
import random
import re
from itertools import combinations, product

import pytest

from monthfold.llm import queries
from monthfold.llm.extraction import (
    PRIOR_WEIGHTS,
    Page,
    extract_main_text,
    train_block_classifier,
)
from monthfold.llm.min_cut import min_cut_source_side
from tests.llm.support import index_by_id, run_corpus_sql, random_text
from tests.support import to_multiset, create_df

# All pages in this module are synthetic test data.
ONE = random_text(1, 40) + "."
TWO = random_text(2, 60) + "."
NOISE = random_text(3, 30) + "."
ARTICLE_HTML = f"<h1>Big news</h1><p>{ONE}</p><p>Short.</p><h2>More</h2><p>{TWO}</p>"
ARTICLE_TEXT = f"Big news {ONE} Short. More {TWO}"
LINKS = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(6)) + "</ul>"
)
LAYOUTS = {
    "semantic": f"<header><h1>Site</h1>{LINKS}</header><main><article>{ARTICLE_HTML}</article>"
    f"<aside><p>{NOISE}</aside></main><footer><p>{NOISE}</footer>",
    "named parts": f'<div id="topNav">{LINKS}</div><div class="cookie-bar"><p>{NOISE}</div>'
    f'<div class="post has-comments">{ARTICLE_HTML}</div><div class="sidebar"><p>{NOISE}</div>',
    "no hints": f"<div>{LINKS}</div><div><div>{ARTICLE_HTML}</div><div><h3>Popular</h3>{LINKS}</div></div>"
    "<div>We use cookies to improve this site.</div><div>© 2024 Site. All rights reserved.</div>",
    "table": f"<table><tr><td>{LINKS}<td>{ARTICLE_HTML}<tr><td>Site | <a href=/>Contact us</a></table>",
    "long comments": f'<article>{ARTICLE_HTML}<section id="comments">'
    + f"<article><p>{NOISE}</p></article>" * 30
    + "</section></article>",
    "unmarked comments": f"<div>{ARTICLE_HTML}</div><div><h3>12 Comments</h3>"
    + f"<div><b>reader</b><p>{NOISE}</p></div>" * 12
    + "</div>",
    "wrapping form": f'<form><div class="sidebar-left"><div>{LINKS}</div>'
    f"<div>{ARTICLE_HTML}</div></div></form>",
    "parts inside": "<article><header><h1>Big news</h1><p>By A. Writer</p></header>"
    f'<p>{ONE}<div class="ad">{NOISE}</div><p>Short.<form><label>Mail</label><input></form>'
    f'<h2>More</h2><p hidden>{NOISE}<p>{TWO}<p><span class="share">Share</span>{LINKS}</article>',
    "loose text": f"<div>{LINKS}</div><div><h1>Big news</h1><div>{ONE}</div><div>Short.</div>"
    f"<h2>More</h2><div>{TWO}</div></div><div><a href=/>Imprint</a></div>",
    "title apart": f"<div>{LINKS}</div><div><h1>Big news</h1><div><p>{ONE}<p>Short.<h2>More</h2>"
    f"<p>{TWO}</div></div>",
    "sections": f"<div>{LINKS}</div><div><section><h1>Big news</h1><p>{ONE}<p>Short.</section>"
    f"<section><h2>More</h2><p>{TWO}</section><h3>Comments (1)</h3><div><p>{NOISE}</div></div>",
    "flat": f"<div>{LINKS}</div>{ARTICLE_HTML}<h2>Comments</h2><h4>Ann</h4><p>{NOISE}",
    "flat with a footer": f"<div>{LINKS}</div>{ARTICLE_HTML}<div>© 2024 Site. All rights reserved.</div>",
    "named title": '<div><div class="post-header"><h1>Big news</h1></div>'
    f"<p>{ONE}<p>Short.<h2>More</h2><p>{TWO}</div>",
    "teasers": f"<main><article>{ARTICLE_HTML}</article><div>"
    + "<article><h3><a href=/x>Another story to read</a></h3><p>A few words</article>"
    * 3
    + "</div></main>",
    "long teasers": f"<main><article>{ARTICLE_HTML}</article><article><p>{NOISE}</article>"
    f"<div><p>{NOISE}</div></main>",
    "nested comments": f"<article>{ARTICLE_HTML}<section>"
    + f"<article><p>{NOISE}</p></article>" * 12
    + "</section></article>",
    "article in an article": f"<article><h1>Big news</h1><article><p>{ONE}<p>Short.<h2>More</h2>"
    f"<p>{TWO}</article></article>",
    "thread without a heading": f"<div>{ARTICLE_HTML}</div><div>"
    + f"<div><b>reader</b> 2 days ago<p>{NOISE * 5}</p><a href=#>Reply</a></div>" * 3
    + "</div>",
    "wrapper and long comments": f'<form><div>{ARTICLE_HTML}</div></form><div id="comments">{NOISE * 9}',
    "misleading class": f'<article class="comments-open">{ARTICLE_HTML}</article><aside>{NOISE * 9}',
    "anchors": "<article>"
    + ARTICLE_HTML.replace("<h2>", '<h2 id="social-history">')
    + "</article>",
    "section named like furniture": f"<article><h1>Big news</h1><p>{ONE}<p>Short.</p>"
    f'<section id="social-impact"><h2>More</h2><p>{TWO}</section></article>',
    "article named like furniture": f'<nav>{LINKS}</nav><article class="post recipe-cookies">'
    f"{ARTICLE_HTML.replace('h1', 'h2')}</article>",
    "no title in a layout": '<header><h1>Site</h1></header><div class="layout sidebar-left">'
    f"<article>{ARTICLE_HTML.replace('h1', 'h2')}</article><div class=sidebar><p>{NOISE}</div></div>",
    "comments as the only articles": f'<div>{ARTICLE_HTML}</div><div class="comment-thread">'
    + f"<article><p>{NOISE}</p></article>" * 30
    + "</div>",
    "slug with jargon": f"<article><h1>Big news</h1><p>{ONE}<p>Short.</p>"
    f'<section id="ad-hoc-queries"><h2 class="section-header">More</h2><p>{TWO}</section>',
    "body named both ways": '<article><div class="header"><h1>Big news</h1></div>'
    f'<div class="entry-content ad-free"><p>{ONE}<p>Short.<h2>More</h2><p>{TWO}</div></article>',
    "page builder": f'<div id="header"><h1>Site</h1>{LINKS}</div><div><h1>Big news</h1>'
    f'<div class="builder-widget"><p>{ONE}<p>Short.<h2>More</h2><p>{TWO}</div></div>'
    f'<div class="widget widget_text"><p>{NOISE}</div>',
    "notice before a layout": f'<div class="cookie-banner"><h3>Your choice</h3><p>{NOISE}</div>'
    f'<div class="layout sidebar-left"><div>{ARTICLE_HTML.replace("h1", "h2")}</div></div>',
    "teaser at the end": f'<article>{ARTICLE_HTML}<div class="js-newsletter-teaser"><p>{NOISE}</div>',
    "roles": f'<div>{ARTICLE_HTML}<div role="complementary"><p>{NOISE}</div></div>',
    "advert in a paragraph": ARTICLE_HTML.replace(
        "Short.", 'Short.<span class="ad"> Buy now.</span>'
    ),
}


@pytest.fixture(scope="module")
def trained(spark, sample_dir):
    return train_block_classifier(queries.read_table(spark, sample_dir, "pages"))


def main_text(page, weights=PRIOR_WEIGHTS):
    return Page(page).main_text([*weights.values()])


def test_min_cut_cost_matches_brute_force():
    rng = random.Random(0)
    for _ in range(300):
        terminals = [rng.randint(-9, 9) for _ in range(rng.randint(0, 7))]
        pairs = combinations(range(len(terminals)), 2)
        edges = [(a, b, rng.randint(0, 6)) for a, b in pairs if rng.random() < 0.5]
        costs = {
            labels: sum(abs(t) for t, side in zip(terminals, labels) if side != (t > 0))
            + sum(cost for a, b, cost in edges if labels[a] != labels[b])
            for labels in product([False, True], repeat=len(terminals))
        }
        assert costs[tuple(min_cut_source_side(terminals, edges))] == min(
            costs.values()
        )


def test_low_confidence_block_takes_label_of_neighbours():
    assert min_cut_source_side([5, -2, 5, -9], [(0, 1, 2), (1, 2, 2), (2, 3, 1)]) == [
        True
    ] * 3 + [False]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout, trained):
    page = f"<html><head><title>Site</title><script>a='</p>'</script></head><body>{LAYOUTS[layout]}"
    assert main_text(page) == ARTICLE_TEXT
    assert main_text(page, trained) == ARTICLE_TEXT


def test_keeps_sentence_with_high_link_density(trained):
    page = f"<div>{LINKS}</div><div>{ARTICLE_HTML}<p>See <a href=/>the full report of the board</a>.</div>"
    expected = f"{ARTICLE_TEXT} See the full report of the board."
    assert main_text(page) == main_text(page, trained) == expected


@pytest.mark.parametrize("comments", [1, 3])
def test_article_with_timestamp_is_not_classified_as_comment(comments):
    thread = f"<div><p>{NOISE}</p><a href=#>Reply</a></div>" * comments
    page = f"<h1>Big news</h1><div><p>Posted 2 days ago<p>{ONE}<p>{TWO}</div><div>{thread}</div>"
    assert main_text(page) == f"Big news Posted 2 days ago {ONE} {TWO}"


@pytest.mark.parametrize("tag", ["article", "div"])
@pytest.mark.parametrize(
    "part",
    [
        f"<h2>Responses</h2><p>{NOISE}</p>",
        "<ol><li>Bake the cookies for ten minutes</li><li>Let the cookies cool</li></ol>",
        f'<div class="market-share"><p>{NOISE}</p></div>',
        f'<div class="entry"><div>5 minutes ago</div><p>{NOISE}</p></div>' * 3,
    ],
    ids=["heading", "recipe", "class", "live entries"],
)
def test_keeps_article_content_with_boilerplate_keywords(tag, part, trained):
    part_text = " ".join(re.sub("<[^>]+>", " ", part).split())
    for prefix_html, prefix_text in (
        (ARTICLE_HTML, ARTICLE_TEXT),
        ("<h1>Big news</h1>", "Big news"),
    ):
        page = f"<div>{LINKS}</div><{tag}>{prefix_html}{part}</{tag}>"
        assert (
            main_text(page) == main_text(page, trained) == f"{prefix_text} {part_text}"
        )


def test_keeps_negative_scoring_block_between_content_blocks():
    figure = '<div class="share-price">Up by 4</div>'
    page = Page(f"<div><p>{ONE}</p>{figure}<p>{TWO}</p></div>")
    weights = [*PRIOR_WEIGHTS.values()]
    assert math.sumprod(weights, page.features()[1]) < 0
    assert page.main_text(weights) == f"{ONE} Up by 4 {TWO}"


def test_min_cut_breaks_ties_by_smallest_source_side():
    assert min_cut_source_side([0, 5, -2], [(1, 2, 2)]) == [False, True, False]


def test_banner_with_title_is_not_treated_as_content_wrapper():
    page = f'<div class="banner"><h1>Site</h1><p>All the news.</div><footer>{NOISE}</footer>'
    assert main_text(page) == ""


def test_parses_long_class_name_in_linear_time():
    assert (
        main_text(f'<div class="{"x" * 500_000}">{ARTICLE_HTML}</div>') == ARTICLE_TEXT
    )


def test_html_entities_are_decoded_and_inline_markup_adds_no_space():
    page = "<article><p> a&amp;b &lt;i&gt;&#233;&#x1F600;\n\t<b>x</b>y<br>z&nbsp;<!-- no --><p>next"
    assert main_text(page) == "a&b <i>é😀 xy z next"


@pytest.mark.parametrize(
    "page",
    [
        "<![bogus[x]]>",
        "&#" + "9" * 5000 + ";",
        "</div></p></b>",
        "<div>" * 20_000,
        "<b>" * 20_000,
    ],
    ids=["section", "reference", "stray ends", "deep blocks", "deep inlines"],
)
def test_extracts_content_after_malformed_html(page):
    assert main_text(f"{page}<article>{ARTICLE_HTML}</article>") == ARTICLE_TEXT


def test_fuzzed_html_yields_only_input_words():
    rng = random.Random(0)
    tags = "p div article main nav header h1 h3 a b td li form svg script span body".split()
    fragments = [f"<{slash}{tag}>" for tag in tags for slash in ("", "/")]
    fragments += [
        "<a href=/>",
        '<span class="ad">',
        "<i hidden>",
        "<br>",
        "<hr/>",
        "<div/>",
    ]
    fragments += [" word ", " Comments "] * 8
    for _ in range(3000):
        text = main_text("".join(rng.choices(fragments, k=rng.randint(0, 25))))
        assert set(text.split()) <= {"word", "Comments"}


def test_handles_edge_case_rows_and_long_pages(spark):
    paragraphs = [random_text(n, 12) for n in range(5000)]
    pages = [
        None,
        "",
        f"<nav>{LINKS}</nav>",
        ONE,
        "<article><p>" + "<p>".join(paragraphs),
    ]
    rows = [(None, page, "clash") for page in pages * 2]
    input_df = create_df(spark, "page_id bigint, html string, text string", rows)
    result_df = extract_main_text(input_df, train_block_classifier(input_df))
    assert to_multiset(result_df, "text") == to_multiset(
        [(text,) for text in ["", "", "", ONE, " ".join(paragraphs)] * 2]
    )
    assert train_block_classifier(input_df.limit(0)) == PRIOR_WEIGHTS
    assert extract_main_text(input_df.limit(0)).collect() == []


def test_page_main_text_query_extracts_every_sample_article(spark, sample_dir):
    rows = index_by_id(queries.page_main_text(spark, sample_dir), "page_id")
    for page_id, url, page in run_corpus_sql(
        sample_dir, "SELECT page_id, url, html FROM pages"
    )[1]:
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]+>", " ", article)).split())
        assert rows[page_id] == (page_id, url, text, len(text))
