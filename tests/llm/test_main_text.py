"""Message passing against enumeration, and extraction from pages made up for the test."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stormgrid.llm.forest import Forest
from stormgrid.llm.main_text import (
    ContentModel,
    PageForest,
    extract_main_text,
    label_by_markup,
    train_content_model,
)
from stormgrid.llm.page_tree import parse_page
from tests.llm.corpus import to_multiset, documents, generate_text

LAYOUTS = [
    "<header><h1>{site}</h1></header><nav>{menu}</nav><div class=ad>{ad}</div>"
    "<article><h1>{title}</h1>{first}{rest}</article><footer>{legal}</footer>",
    "<div id=topNav>{menu}</div><div class='wrap has-sidebar'><div class=post-body>"
    "<h1>{title}</h1>{first}<div class=sponsored>{ad}</div>{rest}</div>"
    "<div class=sidebar>{other}</div></div><div class=cookie-notice>{legal}</div>",
    "<main><article><header><h1>{title}</h1></header><section>{first}</section><aside>{ad}</aside>"
    "<section>{rest}</section><section id=comments><article>{other}{other}</article></section>"
    "<form><label>{legal}</label></form></article>{menu}</main>",
    "<div>{menu}</div><div><div><h1>{title}</h1>{first}{rest}{menu}</div><div><p>{ad}</div></div>"
    "<div>{legal}</div>",
    "<form><div>{menu}</div><div role=main><h1>{title}</h1><div>{first}{rest}</div></div>"
    "<div class=reply>{other}</div></form>",
    "<table><tr><td>{menu}<p>{ad}<td><h1>{title}</h1>{first}{rest}<tr><td>{legal}</table>",
    "<div class=a1>{menu}</div><div class=b2><h1>{title}</h1>{in_divs}</div>"
    "<div class=c3><div class=d4><b>name</b>{other}</div></div><div class=e5>{legal}</div>",
]


def page(seed: int) -> tuple[str, str]:
    title, *lines = [
        generate_text((seed, k), 5 + 17 * k % 43) + "." for k in range(3 + seed % 4)
    ]
    html = LAYOUTS[seed % len(LAYOUTS)].format(
        site="Site name",
        menu="<ul>"
        + "".join(f"<li><a href=/{k}>{generate_text(k, 3)}</a>" for k in range(5))
        + "</ul>",
        title=title,
        first=f"<p>{lines[0]}</p>",
        rest="".join(f"<p>{line}" for line in lines[1:]),
        in_divs="".join(f"<div class=f6>{line}</div>" for line in lines),
        ad=generate_text(-seed, 9),
        legal=generate_text("legal", 12),
        other=f"<p>{generate_text('reader', 90)}.</p>",
    )
    return f"<html><head><title>{title}</title></head><body>{html}", "\n".join(
        [title, *lines]
    )


def extract_text(html: str, model: ContentModel = ContentModel()) -> str:
    forest = PageForest([parse_page(html)])
    return forest.texts(model.marginals(forest) > 0.5)[0]


def test_marginals_match_brute_force_enumeration():
    parents = np.array([0, 0, 0, 1, 1, 3, 6, 6])
    depths = np.array([0, 1, 1, 2, 2, 3, 0, 1])
    fields, couplings = np.random.default_rng(0).normal(size=(2, 8)) * 2
    states = np.array(list(product([0, 1], repeat=8)))
    matches_parent = (states == states[:, parents]) & (depths > 0)
    weights = np.exp(states @ fields + matches_parent @ couplings)
    node_probs, agreement_probs = Forest(parents, depths).marginals(fields, couplings)
    assert node_probs == pytest.approx(weights @ states / weights.sum())
    assert agreement_probs == pytest.approx(weights @ matches_parent / weights.sum())


@pytest.mark.parametrize(
    "body, text",
    [
        (
            "<p> a &amp;\n\t b&#33; &eacute;&#x1F600; </p><p> </p>c",
            "a & b! é\U0001f600\nc",
        ),
        (
            "<p><b>un</b>broken <a href=x>link</a><br>on<br> <br>new",
            "unbroken link on\nnew",
        ),
        ("<p><b>open<br><p>next</b> one", "open\nnext one"),
        (
            "a<script>'</p>'</script><style>p{}</style><!-- <p>c -->b<button>x</button>",
            "ab",
        ),
        ("<p>one <span class=ad><span>x</span>y</span> two<i hidden>z</i>", "one two"),
        ("<ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table>", "a\nb\nc\nd\ne"),
        ("1 < 2 <![x]> </span><div style='display: none'><p>z</div>", "1 < 2"),
    ],
)
def test_handles_blocks_whitespace_and_malformed_markup(body, text):
    assert extract_text(f"<nav>menu</nav><article>{body}</article><footer>end") == text


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "< > </ <! <![ <? -- p div a li svg x &# ; ' = /".split() + [" "]
        )
    )
)
def test_parses_arbitrary_markup(parts):
    assert all(
        line == line.strip(" ") for line in extract_text("".join(parts)).split("\n")
    )


def test_model_trained_on_markup_labels_generalizes_to_other_layouts(spark):
    pages_df = spark.createDataFrame(
        [page(seed)[:1] for seed in range(60)], "html string"
    )
    labeled_df = label_by_markup(pages_df)
    assert to_multiset(labeled_df) == {
        page(seed): 1 for seed in range(60) if seed % 7 in (0, 2)
    }
    model = train_content_model(labeled_df)
    for html, text in map(page, range(100, 140)):
        assert extract_text(html, model) == text


def test_labels_override_prior(spark):
    def make_link_heavy_page(seed: int) -> tuple[str, str]:
        lines = [generate_text((seed, k), 12) for k in range(4)]
        links = "".join(f"<p><a href=x>{line}</a>" for line in lines[1:])
        return f"<article><p>{lines[0]}{links}</article><footer>end", "\n".join(lines)

    labeled_df = spark.createDataFrame(
        map(make_link_heavy_page, range(50)), "html string, main_text string"
    )
    html, text = make_link_heavy_page(99)
    assert (
        extract_text(html)
        != text
        == extract_text(html, train_content_model(labeled_df))
    )


def test_handles_edge_case_pages(spark):
    long_text = generate_text("long", 200_000)
    cases = [
        (None, ""),
        ("", ""),
        ("<nav>only a menu</nav>", ""),
        ("bare words", "bare words"),
    ]
    cases += [
        (f"<article>{long_text}", long_text),
        ("<div>" * 3000 + "deep", "deep"),
        page(0),
        page(0),
    ]
    pages_df = documents(spark, [(None, html) for html, _ in cases]).selectExpr(
        "*", "text as html"
    )
    model = train_content_model(label_by_markup(pages_df))
    assert [row.text for row in extract_main_text(pages_df, model).collect()] == [
        t for _, t in cases
    ]
    empty_df = pages_df.limit(0)
    assert extract_main_text(
        empty_df, train_content_model(label_by_markup(empty_df))
    ).isEmpty()
