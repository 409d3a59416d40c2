"""Tests for main text extraction from HTML. All pages are synthetic."""

import random
import re
from itertools import product

import pytest

from loanbook.llm.extraction import (
    PRIOR_WEIGHTS,
    extract_main_text,
    train_block_classifier,
    with_main_text,
)
from loanbook.llm.mincut import solve_min_cut
from loanbook.sources.tables import create_small_df
from tests.llm.corpus import collect_by_key, generate_text

PAGES_SCHEMA = "page_id bigint, html string"
FIRST, SECOND, THIRD, OTHER = (
    generate_text(random.Random(seed), 30) + "." for seed in range(4)
)
BODY_HTML = f"<h1>Title</h1><p>{FIRST}</p><p>Yes.</p><h2>Part</h2><ul><li>one<li>two</ul><p>{SECOND}</p><p>{THIRD}</p>"
EXPECTED_TEXT = "\n".join(["Title", FIRST, "Yes.", "Part", "one", "two", SECOND, THIRD])
NAV_LINKS_HTML = "<ul><li><a href=/a>Home</a></li><li><a href=/b>About us</a></li><li><a href=/c>Contact</a></li></ul>"
LAYOUTS = {
    "semantic": (
        "<head><title>T</title><style>p{}</style><script>x='</p>'</script></head>"
        f"<header><h1>Site</h1></header><nav>{NAV_LINKS_HTML}</nav><main><article>{BODY_HTML}<footer>Filed under x</footer></article>"
        f"<section id=comments><article><p>{OTHER * 9}</p></article></section></main>"
        f"<aside><p>{OTHER}</p></aside><footer>&copy; someone</footer>"
    ),
    "named boxes": (
        f"<div class=cookie-bar><p>{OTHER}</p></div><div class='page has-sidebar'><div class=postBody>{BODY_HTML}"
        f"<div class=ad-slot>{OTHER}</div></div><div id=sidebar><p>{OTHER}</p></div></div>"
        "<form><label>Mail</label><input><button>Send</button></form>"
    ),
    "no hints": (
        f"<div class=x1>{NAV_LINKS_HTML}</div><div class=x2><p>We store small files on your device.</p></div>"
        f"<div class=x3>{BODY_HTML}</div><div class=x4><h3>More</h3>{NAV_LINKS_HTML}</div>"
        f"<div class=x5><div><b>ann</b><p>{OTHER}</p></div><div><b>bob</b><p>{OTHER}</p></div></div><div>(c) 2020</div>"
    ),
    "table": f"<table><tr><td>{NAV_LINKS_HTML}<td>{BODY_HTML}<tr><td>All rights reserved</table>",
    "page-wide form": f"<body><form><div>{NAV_LINKS_HTML}</div><div id=content>{BODY_HTML}</div></form>",
    "own header": f"<article><header><h1><a href=/x>Title</a></h1></header><div>{BODY_HTML[14:]}</div>{NAV_LINKS_HTML}</article>",
    "sections": f"<h1>Title</h1><section>{BODY_HTML[14:].replace('<h2>', '</section><section><h2>')}</section>{NAV_LINKS_HTML}",
    "flat": f"<body><div>This site uses cookies.</div>{NAV_LINKS_HTML}{BODY_HTML}<hr><p>&copy; 2020 someone</p>",
    "headed comments": f"<div>{BODY_HTML}</div><div><h3>30 comments</h3>{f'<div><b>ann</b><p>{OTHER}</p></div>' * 30}</div>",
    "comments in the article": f"<article>{BODY_HTML}<div><h2>Comments (2)</h2></div><p>{OTHER}</p><p>{OTHER}</p></article>",
    "nested articles": f"<article>{BODY_HTML}<section><article><p>{OTHER}</p><footer>ann</footer></article></section>",
    "insets": (
        f"<article>{BODY_HTML.replace('<h2>', '<div><p>Sponsored</p><p>Boots at half the price.</p></div><h2>')}"
        f"<div><p>Get our stories by mail.</p><input type=email></div><div><h3>Related stories</h3>{NAV_LINKS_HTML}</div>"
    ),
    "label above the text": f"<article><h1>Title</h1><div><div>Advertisement</div>{BODY_HTML[14:]}</div></article>",
    "header in a post": f"<div class=post><div class=post-header><h1>Title</h1></div><div>{BODY_HTML[14:]}</div></div>",
    "header in main": f"<header>{NAV_LINKS_HTML}</header><main><header><h1>Title</h1></header>{BODY_HTML[14:]}</main>",
    "byline": f"{NAV_LINKS_HTML}<div><h1>Title</h1><div class=byline>By Ann</div><div class=entry>{BODY_HTML[14:]}</div></div>",
    "wrapper without h1": (
        f"<div class='layout sidebar-right'><div class=content>{BODY_HTML.replace('h1', 'h2')}</div>"
        f"<div class=sidebar><h2>More</h2><p>{OTHER}</p></div></div>"
    ),
    "form without h1": f"<form><div>{NAV_LINKS_HTML}</div><div>{BODY_HTML.replace('h1', 'h2')}</div></form>",
    "article with a state": f"{NAV_LINKS_HTML}<article class='post comments-open'>{BODY_HTML.replace('h1', 'h2')}</article>",
    "long thread": f"<div>{BODY_HTML}</div><div>{f'<div><b>ann</b><p>{OTHER}</p></div>' * 80}</div>",
    "lead apart": f"{NAV_LINKS_HTML}<div class=hero>{BODY_HTML.replace('<p>Yes', '</div><div class=article-body><p>Yes')}</div>",
    "anchored heading": f"<article>{BODY_HTML.replace('<h2>', '<h2 id=the-search-begins>')}</article>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert extract_main_text(LAYOUTS[layout]) == EXPECTED_TEXT


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p>a &amp;amp; b&#33; &lt;i&gt;\n\t c<b>d</b> <i>e</i>&eacute;</p>",
            "a &amp; b! <i> cd eé",
        ),
        ("<p><b>open<br><p>next</b></i></div><p>cut <a hre", "open\nnext\ncut"),
        (
            "<p>seen<span hidden>no</span><!-- <p>no</p> --><p style='display: none'>no<p>too",
            "seen\ntoo",
        ),
        ("<![odd[ x ]]><p>a&#" + "9" * 5_000 + ";</p>", "a\ufffd"),
        (
            "<p>before <span class=ad>buy</span>after</p><svg><title>icon</title></svg>",
            "before after",
        ),
        ("<div>" * 20_000 + "deep", "deep"),
        ("", ""),
    ],
    ids=[
        "references",
        "broken tags",
        "hidden",
        "unparsable",
        "inline advert",
        "deep",
        "empty",
    ],
)
def test_extracts_text_from_edge_case_markup(html, text):
    assert extract_main_text(f"<nav>{NAV_LINKS_HTML}</nav><article>{html}") == text


def test_title_identifies_short_article_among_longer_comments():
    comments = f"<div><b>ann</b><p>{OTHER}</p></div>" * 5
    page = f"<div class='text has-comments'><h1>Title</h1><p>{FIRST}</p></div><div>{comments}</div>"
    assert extract_main_text(page) == f"Title\n{FIRST}"


def test_groups_individually_wrapped_paragraphs():
    wrapped = "".join(
        f"<div><div><p>{text}</p></div></div>" for text in (FIRST, SECOND, THIRD)
    )
    assert extract_main_text(
        f"{NAV_LINKS_HTML}<div><h1>Title</h1>{wrapped}</div>"
    ) == "\n".join(["Title", FIRST, SECOND, THIRD])
    assert (
        extract_main_text(
            f"{NAV_LINKS_HTML}<div><p>{FIRST}</p></div><div><p>Follow us for more.</p></div>"
        )
        == FIRST
    )


def test_keeps_article_text_containing_boilerplate_keywords():
    elements = [
        ("h1", "Comments"),
        ("p", FIRST),
        ("h2", "Related work"),
        ("p", "Bakers use cookies."),
        ("p", "© 2020"),
    ]
    page = "<article>" + "".join(f"<{tag}>{text}</{tag}>" for tag, text in elements)
    assert extract_main_text(page).split("\n") == [text for _, text in elements]


@pytest.mark.parametrize(
    "rest",
    [
        "<div>Copyright 2020 someone. All rights reserved.</div>",
        f"<div class=sidebar><h2>More</h2><p>{OTHER * 3}</p></div>",
        "<form><h2>Letters</h2><p>Get our stories by mail.</p></form>",
    ],
    ids=["notice", "sidebar", "form"],
)
def test_returns_empty_text_for_page_without_article(rest):
    assert extract_main_text(f"<div>{NAV_LINKS_HTML}</div>{rest}") == ""


def test_handles_random_malformed_html():
    rng = random.Random(3)
    tags = "article div footer form h1 h2 h3 header input li main p section textarea".split()
    fragments = [
        *(f"<{slash}{tag}>" for tag in tags for slash in ("", "/")),
        "<div class=post>",
        "<div class=sidebar>",
    ]
    fragments += ["<br>", "<a href=x>", "Comments", "Advertisement", "&copy;", FIRST]
    for _ in range(3_000):
        assert "<" not in extract_main_text(
            "".join(rng.choices(fragments, k=rng.randint(1, 20)))
        )


def test_classifies_ambiguous_block_by_adjacent_blocks():
    link = "<p><a href=/report>Read the full report here.</a></p>"
    assert "report" in extract_main_text(
        f"<article><p>{FIRST}</p>{link}<p>{SECOND}</p></article>"
    )
    assert "report" not in extract_main_text(
        f"<article><p>{FIRST}</p><p>{SECOND}</p>{NAV_LINKS_HTML}{link}{NAV_LINKS_HTML}</article>"
    )


def test_min_cut_matches_brute_force():
    rng = random.Random(1)
    for _ in range(300):
        terminals = [rng.randint(-9, 9) for _ in range(rng.randint(2, 8))]
        edges = [
            (*rng.sample(range(len(terminals)), 2), rng.randint(0, 6))
            for _ in range(rng.randint(0, 12))
        ]

        def cut_cost(labels, terminals=terminals, edges=edges):
            unary_cost = sum(
                abs(weight)
                for weight, label in zip(terminals, labels)
                if (weight > 0) != label
            )
            return unary_cost + sum(
                capacity for a, b, capacity in edges if labels[a] != labels[b]
            ), -sum(labels)

        assert cut_cost(solve_min_cut(terminals, edges)) == min(
            map(cut_cost, product((False, True), repeat=len(terminals)))
        )


def test_trained_classifier_handles_edge_case_rows(spark):
    long_html = "<article>" + f"<p>{FIRST}</p>" * 8_000
    rows = [
        *enumerate(LAYOUTS.values()),
        (20, None),
        (21, ""),
        (None, "bare text"),
        (23, long_html),
    ] * 2
    pages_df = create_small_df(spark, rows, PAGES_SCHEMA).selectExpr(
        "*", "1 AS text", "2 AS features"
    )
    weights = train_block_classifier(pages_df)
    extracted_df = with_main_text(pages_df, weights)
    actual = {
        page_id: row.text
        for page_id, row in collect_by_key(extracted_df, "page_id").items()
    }
    edge_case_texts = {
        20: "",
        21: "",
        None: "bare text",
        23: "\n".join([FIRST] * 8_000),
    }
    assert actual == dict.fromkeys(
        range(len(LAYOUTS)), EXPECTED_TEXT
    ) | edge_case_texts and extracted_df.count() == len(rows)
    assert (
        list(PRIOR_WEIGHTS.values())
        != weights
        == train_block_classifier(pages_df.repartition(5))
    )


def generate_page(rng, has_semantic_markup):
    """Return a page's HTML and expected main text. Sections use either semantic tags and classes or plain divs."""

    def wrap_section(tag, class_name, inner_html):
        return (
            f"<{tag} class={class_name}>{inner_html}</{tag}>"
            if has_semantic_markup
            else f"<div>{inner_html}</div>"
        )

    def make_paragraph(min_words, max_words):
        return f"<p>{generate_text(rng, rng.randint(min_words, max_words))}.</p>"

    blocks = [
        f"<h1>{generate_text(rng, 5)}</h1>",
        *(make_paragraph(1, 70) for _ in range(rng.randint(2, 9))),
    ]
    comments = "".join(
        wrap_section("div", "comment", f"<b>ann</b>{make_paragraph(8, 50)}")
        for _ in range(rng.randint(0, 5))
    )
    header = (
        wrap_section("header", "top", make_paragraph(3, 8))
        + wrap_section("nav", "menu", NAV_LINKS_HTML)
        + wrap_section("div", "cookie", make_paragraph(15, 30))
    )
    footer = (
        wrap_section("aside", "side", NAV_LINKS_HTML + make_paragraph(10, 30))
        + f"<form>{make_paragraph(5, 9)}</form>"
    )
    html = (
        header
        + wrap_section("article", "story", "".join(blocks))
        + wrap_section("section", "comments", comments)
        + footer
    )
    return html, "\n".join(re.sub("<.*?>", "", block) for block in blocks)


@pytest.mark.parametrize("marked_share", [0, 0.5])
def test_classifier_generalizes_to_pages_without_semantic_markup(spark, marked_share):
    rng = random.Random(2)
    cases = [generate_page(rng, rng.random() < marked_share) for _ in range(400)]
    pages_df = create_small_df(
        spark,
        [(page_id, html) for page_id, (html, _) in enumerate(cases)],
        PAGES_SCHEMA,
    )
    actual = collect_by_key(
        with_main_text(pages_df, train_block_classifier(pages_df, max_pages=100)),
        "page_id",
    )
    assert sum(
        actual[page_id].text == text for page_id, (_, text) in enumerate(cases)
    ) >= 0.97 * len(cases)


def test_handles_empty_table(spark):
    pages_df = create_small_df(spark, [], PAGES_SCHEMA)
    assert (
        train_block_classifier(pages_df) == list(PRIOR_WEIGHTS.values())
        and with_main_text(pages_df).collect() == []
    )
