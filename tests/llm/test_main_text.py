"""Test article text extraction from HTML. All pages are synthetic."""

import itertools
import random

import pytest

from hireledger.llm.html_features import PRIOR_WEIGHTS
from hireledger.llm.main_text import (
    extract_main_text,
    fit_block_classifier,
    main_text,
    find_min_cut,
)
from tests.llm.corpus import collect_by_doc_id, documents, prose
from tests.llm.pages import MARKUPS, PageGenerator

PRIOR = list(PRIOR_WEIGHTS.values())
TITLE = "Tides of the northern coast"
BODY = [" ".join(prose(count, count).split()) for count in (60, 2, 45, 80)]
ARTICLE = "\n".join([TITLE, *BODY])
HEADLINE = f"<h1>{TITLE}</h1>"
PARAGRAPHS = "".join(f"<p>{text}</p>" for text in BODY)
LINKS = (
    "<ul>"
    + "".join(
        f'<li><a href="/{name}">{name}</a>'
        for name in ("Home", "World", "Sport", "About")
    )
    + "</ul>"
)
BLURB = f"<p>{prose(40, 7)}</p>"


def comments(tag: str, class_name: str) -> str:
    return "".join(
        f'<{tag} class="{class_name}"><b>reader{n}</b> 2 days ago<p>{prose(120, n)}</p></{tag}>'
        for n in range(6)
    )


LAYOUTS = {
    "semantic": f"<header><h1>Site</h1>{BLURB}</header><nav>{LINKS}</nav><main><article><header>{HEADLINE}</header>"
    f"{PARAGRAPHS}<footer>Filed under tides.</footer></article><section id=comments><h2>Comments</h2>"
    f"{comments('article', 'c')}</section></main><aside>{BLURB}</aside><footer>&copy; Site</footer>",
    "classes": f'<div class="cookie-notice">We use cookies.</div><div class="page has-sidebar"><div id=mainMenu>{LINKS}'
    f'</div><div class=post>{HEADLINE}<div class="post-body"><p>{BODY[0]}<div class="ad-slot">{BLURB}</div>'
    f"<p>{'<p>'.join(BODY[1:])}</div><form>{BLURB}<button>Go</button></form></div>"
    f"<div class=sidebar>{BLURB}</div></div>",
    "unmarked": f"<div class=a1>{LINKS}</div><div class=a2><div class=a3>{HEADLINE}{PARAGRAPHS}</div><div class=a4>"
    f"{BLURB}{LINKS}</div></div><div class=a5><h3>6 thoughts</h3>{comments('div', 'a6')}</div>"
    "<div class=a7>&copy; Site. All rights reserved.</div>",
    "comments_inside": f"<div class=b1>{LINKS}</div><div class=b2>{HEADLINE}<div class=b3>{PARAGRAPHS}</div>"
    f"<div class=b4>{LINKS}</div><div class=b5>{comments('div', 'b6')}</div></div>",
    "bare_divs": f"<div>{LINKS}</div><div>{HEADLINE}{PARAGRAPHS.replace('p>', 'div>')}</div><div>{BLURB}{LINKS}</div>"
    f"<div>{comments('div', '')}</div><div>&copy; Site</div>",
    "table": f"<table><tr><td colspan=2>Site<tr><td>{LINKS}<td><h2>{TITLE}</h2>{'<br><br>'.join(BODY)}"
    "<tr><td colspan=2>&copy; Site</table>",
    "wrapped_in_a_form": f"<form><div class=nav>{LINKS}</div><div>{HEADLINE}{PARAGRAPHS}</div></form>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    page = f"<html><head><title>{TITLE} | Site</title><script>a='<p>x</p>'</script></head><body>{LAYOUTS[layout]}"
    assert main_text(page, PRIOR, 2.0) == ARTICLE


@pytest.mark.parametrize(
    ("markup", "least_share"), list(zip(MARKUPS, (1, 1, 0.95, 0.95)))
)
def test_exact_match_rate_on_generated_pages(markup, least_share):
    pages = [PageGenerator(markup, seed).make() for seed in range(300)]
    assert sum(
        main_text(page, PRIOR, 2.0) == article for page, article in pages
    ) >= least_share * len(pages)


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<article><p> a &amp;\n\tb&nbsp;&#x63; &lt;p&gt; <b>bo</b>ld<p>1 < 2</article>",
            "a & b c <p> bold\n1 < 2",
        ),
        (
            '<article><p title="a > b">x<!-- <p>y --><span hidden>z</span><style>p{}</style></article>',
            "x",
        ),
        (
            "<article><h1>T</h1><ul><li>a<li>b</ul><table><tr><td>1<td>2</table><pre> c\n d</pre>",
            "T\na\nb\n1\n2\nc d",
        ),
        ("Just text, without any markup.", "Just text, without any markup."),
        (f"<nav>{LINKS}</nav><article></article><footer>{BLURB}</footer>", ""),
        (f"<article>&#{'9' * 5000};<script>never closed", "�"),
    ],
    ids=["references", "invisible", "structure", "plain", "no_article", "broken"],
)
def test_decodes_entities_and_normalizes_whitespace(page, text):
    assert main_text(page, PRIOR, 2.0) == text


def test_smoothness_keeps_ambiguous_block_between_paragraphs():
    page = f'<div>{HEADLINE}<p>{BODY[0]}</p><p><a href="/map">See the map</a></p><p>{BODY[2]}</p></div>'
    assert "See the map" in main_text(page, PRIOR, 2.0)
    assert "See the map" not in main_text(page, PRIOR, 0.0)


@pytest.mark.parametrize("seed", range(40))
def test_finds_min_cut_with_smallest_source_side(seed):
    rng = random.Random(seed)
    terminals = [rng.randint(-6, 6) for _ in range(8)]
    edges = [(*rng.sample(range(8), 2), rng.randint(0, 5)) for _ in range(12)]

    def compute_cut_cost(sides):
        terminal_cost = sum(
            abs(capacity)
            for capacity, side in zip(terminals, sides)
            if side != (capacity > 0)
        )
        return terminal_cost + sum(
            capacity for u, v, capacity in edges if sides[u] != sides[v]
        ), sum(sides)

    assert tuple(find_min_cut(terminals, edges)) == min(
        itertools.product([False, True], repeat=8), key=compute_cut_cost
    )


def test_long_and_deeply_nested_pages_are_not_truncated():
    lines = [f"Line {i}." for i in range(30_000)]
    assert main_text(
        f"<nav>{LINKS}</nav><article><p>{'<p>'.join(lines)}", PRIOR, 2.0
    ) == "\n".join(lines)
    assert (
        main_text(
            "<article>" + "<div><b>" * 20_000 + "Deep." + "</i>" * 20_000, PRIOR, 2.0
        )
        == "Deep."
    )


def test_extraction_with_fitted_weights_handles_edge_cases(spark):
    html_pages = [None, "", *LAYOUTS.values(), LAYOUTS["semantic"]]
    pages_df = documents(
        spark, html_pages, ["hash", "blocks", "article"]
    ).withColumnRenamed("text", "html")
    weights = fit_block_classifier(pages_df)
    extracted_df = extract_main_text(pages_df, weights, output="article")
    assert weights != PRIOR
    assert extracted_df.columns == pages_df.columns
    assert collect_by_doc_id(extracted_df, "article") == ["", ""] + [ARTICLE] * (
        len(LAYOUTS) + 1
    )


def test_empty_input(spark):
    pages_df = documents(spark, []).withColumnRenamed("text", "html")
    assert fit_block_classifier(pages_df) == PRIOR
    assert extract_main_text(pages_df, PRIOR).collect() == []
