"""Tests for main text extraction, using synthetic HTML pages."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from loanstrata.llm.main_text import LineBlocks, extract_main_text
from loanstrata.llm.markup import extract_page_lines
from tests.builders import to_multiset, physical_plan, table
from tests.llm.corpora import generate_words, with_conflicting_columns

PAGE_SCHEMA = "page_id bigint, html string"
_RNG = random.Random(14)
ONE, TWO, THREE = (" ".join(generate_words(_RNG, 60)) for _ in range(3))
ASIDE = " ".join(generate_words(_RNG, 25))
ARTICLE = f"Title\n{ONE}\nShort.\n{TWO}\n{THREE}\nEnd."
BODY = f"<h1>Title</h1><p>{ONE}<p>Short.</p><p>{TWO}</p><blockquote><p>{THREE}</p></blockquote><p>End."
LINKS = " | ".join(
    f'<a href="/{word}">{word}</a>' for word in generate_words(_RNG, 200)
)
LAYOUTS = {
    "semantic tags": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article>{BODY}</article>"
    f"<aside><article><p>{ONE * 9}</p></article></aside></main><footer>{ASIDE}</footer>",
    "named boxes": f'<div class="cookieBanner">{ASIDE}</div><div class="content has-sidebar">{BODY}'
    f'<div id="comments">{f"<p>{ASIDE}</p>" * 40}</div></div><div class="site-footer">{ASIDE}</div>',
    "nameless boxes": f"<div><p>{ASIDE}</p></div><div>{LINKS}</div><div>{BODY}</div><div><h3>More</h3><p>{ASIDE}</div>",
    "a misleading wrapper": f'<div class="sidebar-left"><div class="sidebar">{ASIDE}</div><article>{BODY}'
    f"<section><article><h1>Re</h1><p>{ASIDE}</article></section></article></div>",
    "a table": f"<table><tr><td><p>{LINKS}<td>{BODY}<td><p>{ASIDE}</table>",
    "a form around the page": f"<form><input name=q><div>{BODY}</div><form><label>{ASIDE}</label></form></form>",
    "furniture inside the article": "<article>"
    + BODY.replace(
        "<p>Short",
        f'<div class="ad"><p>{ASIDE}</div><p hidden>{ASIDE}<script>"</p>"</script><p>Short',
    )
    + f"</article><div>{ASIDE}</div>",
    "a box per paragraph": "<div>"
    + "".join(f"<div>{line}</div>" for line in ARTICLE.split("\n"))
    + "</div>",
    "line breaks": f"<title>Page</title><div>{LINKS}</div>"
    + ARTICLE.replace("\n", "<br>\n<BR/>"),
    "cut off": f"<!--[if IE]><p>{ASIDE}<![endif]--><![bogus]><article>{BODY}<a href='/nowh",
}


def extract_texts(spark, *pages):
    return [
        row.text
        for row in extract_main_text(table(spark, PAGE_SCHEMA, *enumerate(pages)))
        .orderBy("page_id")
        .collect()
    ]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(spark, layout):
    assert extract_texts(spark, LAYOUTS[layout]) == [ARTICLE]


@pytest.mark.parametrize("wrapper", ["main", "div", "body"])
def test_extracts_article_split_across_uneven_divs(spark, wrapper):
    sections = [
        f"<h1>Title</h1><p>{ONE}</p>",
        f"<p>{TWO * 9}</p>",
        f"<h2>Part</h2><p>{THREE}</p>",
        f"<p>{ONE}</p>",
    ]
    article = "".join(f"<div>{section}</div>" for section in sections)
    page = f"<div><p>{ASIDE}</p></div><{wrapper}>{article}</{wrapper}><div>{LINKS}</div><div><p>{ASIDE}</p></div>"
    assert extract_texts(spark, page) == [
        f"Title\n{ONE}\n{TWO * 9}\nPart\n{THREE}\n{ONE}"
    ]


def test_decodes_html_entities_and_normalizes_whitespace(spark):
    page = "<p>\n a&amp;b &lt;p&gt;\t&#233;&#x1F600;&nbsp; in<b>li</b>ne <i>word</i> 1 < 2 </p><p title='>'> &amp;lt;"
    assert extract_texts(spark, page) == ["a&b <p> é\U0001f600 inline word 1 < 2\n&lt;"]


def test_line_blocks_match_reference_implementation(spark):
    def find_expected_blocks(lengths):
        blocks = []
        for line_index, length in enumerate(lengths):
            if length and not any(lengths[max(line_index - 3, 0) : line_index]):
                blocks.append([line_index, line_index])
            if length:
                blocks[-1][1] = line_index
        block_sizes = [sum(lengths[first : last + 1]) for first, last in blocks]
        peaks = [
            max(sum(lengths[max(end - 2, 0) : end + 1]) for end in range(a, b + 1))
            for a, b in blocks
        ]
        return [
            (first + 1, last - first + 1, peak, block_size)
            for (first, last), peak, block_size in zip(
                blocks, peaks, block_sizes, strict=True
            )
            if block_size == max(block_sizes)
            or (peak >= 80 and 2 * block_size >= max(block_sizes))
        ]

    pages = [
        (_RNG.choices([0, 0, 0, 0, 20, 40, 90], k=_RNG.randint(0, 30)),)
        for _ in range(300)
    ]
    blocks_df = table(spark, "lengths array<bigint>", *pages).select(
        "lengths", LineBlocks().find(col("lengths"))
    )
    assert all(
        blocks == find_expected_blocks(lengths)
        for lengths, blocks in blocks_df.collect()
    )


@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <b> </b> <form> <h1> <li> <td> <nav> <![ <!-- < & x".split()
        )
    )
)
def test_parses_malformed_html(fragments):
    texts, lengths = extract_page_lines("".join(fragments))
    assert len(texts) == len(lengths)


def test_handles_edge_case_rows(spark):
    long_page = "<article>" + "<div><p>again</p>" * 50_000
    rows = [
        (None, None),
        (1, ""),
        (2, f"<nav>Home</nav><div>{LINKS}</div>"),
        (3, "é"),
        (3, "é"),
        (4, long_page),
    ]

    result_df = extract_main_text(
        with_conflicting_columns(table(spark, PAGE_SCHEMA, *rows)).withColumn(
            "text", lit(0)
        )
    )

    assert to_multiset(result_df, "page_id", "text", "n_chars", "row") == {
        (None, "", 0, "mine"): 1,
        (1, "", 0, "mine"): 1,
        (2, "", 0, "mine"): 1,
        (3, "é", 1, "mine"): 2,
        (4, "\n".join(["again"] * 50_000), 299_999, "mine"): 1,
    }
    assert (
        "Exchange" not in physical_plan(result_df)
        and physical_plan(result_df).count("ArrowEvalPython") == 1
    )


def test_handles_empty_input(spark):
    assert extract_texts(spark) == []
