"""Test main-text extraction on synthetic pages, with and without semantic markup."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scorebook.llm import queries
from scorebook.llm.main_text import extract_main_text, extract_page_text
from tests.llm.corpus import (
    add_conflicting_columns,
    create_df,
    sort_rows,
    get_physical_plan,
    collect_sorted,
)

PAGE_SCHEMA = pa.schema({"page_id": pa.int64(), "html": pa.string()})

FIRST_PARAGRAPH = (
    "The match was stopped in the ninth over when a flock of geese landed on the pitch, and it took the umpires "
    "the better part of an hour to persuade them that there was more to eat by the river."
)
SECOND_PARAGRAPH = (
    "When play began again the light was poor, so the captains agreed that it would be fair to share the points "
    "and to meet on the first dry day of the following week for a friendly game instead."
)
ARTICLE = f"<h1>Geese stop play</h1><p>{FIRST_PARAGRAPH}</p><p>Nobody was hurt.</p><h2>Later</h2><p>{SECOND_PARAGRAPH}</p><p>It rained.</p>"
EXPECTED = f"Geese stop play\n{FIRST_PARAGRAPH}\nNobody was hurt.\nLater\n{SECOND_PARAGRAPH}\nIt rained."
MENU = '<ul><li><a href="/">Home</a><li><a href="/news">News</a><li><a href="/club">The club</a></ul>'
COMMENT = f"<p>I was there with my aunt. {SECOND_PARAGRAPH}</p>"
KEYWORDS = "<div>cricket geese village pitch umpires weather results tables fixtures tickets photos videos</div>"

LAYOUTS = {
    "semantic": f"""<header><h1>The Gazette</h1></header><nav>{MENU}</nav><main><article>{ARTICLE}
        <footer>Filed under birds</footer></article><section id="comments"><article>{COMMENT}</article></section></main>
        <aside>{COMMENT}</aside><footer>All ours</footer>""",
    "named": f"""<div class="cookieBar">{COMMENT}</div><div class="layout has-sidebar"><div class="post-content">
        {ARTICLE}<div class="ad">{COMMENT}</div></div><div id="sidebar">{COMMENT}</div></div>""",
    "flat": f"<div>The Gazette</div>{MENU}{ARTICLE}{KEYWORDS}<div>Page 1</div><div>© The Gazette</div>",
    "nameless": f"<div>{COMMENT}</div><div>{MENU}</div><div>{ARTICLE}</div><div><div>{COMMENT}{COMMENT}</div></div>",
    "table": f"<table><tr><td>{MENU}<td>{ARTICLE}<td>Weather: wet</table><p>We use cookies. {SECOND_PARAGRAPH}",
    "within a form": f"<form><div>{MENU}</div><article>{ARTICLE}</article><p>Search</p><button>Go</button></form>",
    "comments under a heading": f"<div>{ARTICLE}</div><div><h3>2 comments</h3>{COMMENT}{COMMENT}</div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    head = '<!DOCTYPE html><head><title>Geese</title><style>p{}</style><script>let end = "</p>";</script></head>'
    assert extract_page_text(f"{head}<body>{LAYOUTS[layout]}</body>") == EXPECTED


def test_short_block_inherits_label_from_neighbours():
    assert (
        extract_page_text(
            f"<p>{FIRST_PARAGRAPH}</p><p>Short.</p><p>{SECOND_PARAGRAPH}</p>"
        )
        == f"{FIRST_PARAGRAPH}\nShort.\n{SECOND_PARAGRAPH}"
    )
    assert (
        extract_page_text(f"<p>{FIRST_PARAGRAPH}</p>{MENU}<p>Short.</p>{MENU}")
        == FIRST_PARAGRAPH
    )
    assert (
        extract_page_text(
            f"{MENU}<div><h1>Rain</h1><p>No play.</p></div><div>Page 1</div>"
        )
        == "Rain\nNo play."
    )


def test_handles_html_entities_whitespace_and_inline_markup():
    page = """<article><p title="a > b">Fish&nbsp;&amp;\n chi<b>ps</b> &lt;3 &#8364;5<!-- <p>note</p> -->
        <span hidden>secret</span><br>and <a href="/peas">peas</a><br> <br>1 < 2<p>caf&eacute;</article>"""
    assert extract_page_text(page) == "Fish & chips <3 €5 and peas\n1 < 2\ncafé"


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/=\"'&; a",
                "<p>",
                "</p>",
                "<!--",
                "<li>",
                "<td>",
                "</div>",
                "<script",
                "<article>",
                "&#",
            ]
        )
    )
)
def test_malformed_html_yields_whitespace_normalized_lines(fragments):
    assert all(
        line == " ".join(line.split())
        for line in extract_page_text("".join(fragments)).split("\n")
    )


def test_handles_edge_case_long_and_duplicate_rows(spark):
    cases = [
        (1, None, ""),
        (2, "", ""),
        (3, f"<nav>{MENU}</nav>", ""),
        (4, f"<p>{FIRST_PARAGRAPH}" * 20_000, "\n".join([FIRST_PARAGRAPH] * 20_000)),
        (
            5,
            "<div><b>" * 50_000 + FIRST_PARAGRAPH + "</i>" * 50_000 + '<a b="' * 50_000,
            FIRST_PARAGRAPH,
        ),
        (6, "<article>&#" + "9" * 9000, "\ufffd"),
        (None, ARTICLE, EXPECTED),
        (None, ARTICLE, EXPECTED),
    ]
    extracted_df = extract_main_text(
        add_conflicting_columns(create_df(spark, cases, PAGE_SCHEMA), "text")
    )
    assert collect_sorted(extracted_df, "page_id", "text") == sort_rows(
        (page_id, text) for page_id, _, text in cases
    )
    assert extract_main_text(create_df(spark, [], PAGE_SCHEMA)).collect() == []


def test_html_extraction_query_returns_text_for_every_page_without_shuffle(
    spark, data_dir
):
    extracted_df = queries.html_extraction(spark, str(data_dir / "sf0.001"))
    assert "Exchange" not in get_physical_plan(extracted_df)
    assert all(
        row.n_chars == len(row.text) > 0 and "©" not in row.text
        for row in extracted_df.collect()
    )
