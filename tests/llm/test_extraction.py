"""Test main-text extraction. All pages, including the malformed ones, are synthetic."""

import html
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerloom.llm.extraction import extract_main_text, main_text
from ledgerloom.llm.queries import main_texts
from tests.llm.support import (
    PAGES_SCHEMA,
    generate_prose,
    table,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows

PARAGRAPHS = [generate_prose(number, 60) for number in range(4)]
BODY = "".join(f"<p>{text}</p>" for text in PARAGRAPHS)
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{generate_prose(n, 3)}</a>' for n in range(30))
    + "</ul>"
)
NOISE = generate_prose("noise", 400)


def test_finds_article_among_unmarked_regions_using_only_ratios():
    teasers = "".join(
        f"<div class=t><p>{generate_prose(-n, 14)}</p></div>" for n in range(5)
    )
    page = (
        f"<div class=a>{LINKS}</div><div class=b>{generate_prose('notice', 20)}</div>"
        f"<div class=c><h1>Title</h1>{BODY}</div><div class=d>{teasers}</div><div>© Site.</div>"
    )
    assert main_text(page).split("\n") == ["Title", *PARAGRAPHS]


@pytest.mark.parametrize(
    "furniture",
    [
        f"<nav><p>{NOISE}</p></nav>",
        f"<header><h1>Site</h1><p>{NOISE}</p></header>",
        f"<aside><article><p>{NOISE}</p></article></aside>",
        f"<section id=userComments><article><p>{NOISE}</p></article></section>",
        f'<div class="cookie-notice">{NOISE}</div>',
        f"<form><label>{NOISE}</label></form>",
        f'<script>var end = "</p>{NOISE}";</script><style>p {{ margin: 0 }}</style>',
        f'<p style="display: none">{NOISE}</p><!-- {NOISE} -->',
    ],
    ids=lambda markup: markup[:12],
)
def test_removes_marked_boilerplate_regardless_of_length(furniture):
    for page in (
        f"{furniture}<div>{BODY}</div>",
        f"<article>{BODY}{furniture}</article>",
    ):
        assert main_text(page).split("\n") == PARAGRAPHS


def test_smoothing_keeps_short_blocks_within_article():
    items = [f"item {number}" for number in range(20)]
    items_html = "".join(f"<li>{item}" for item in items)
    page = f"<div><h1>Title</h1><div class=text>{BODY}<h2>More</h2><ul>{items_html}</ul></div></div>"
    assert main_text(page).split("\n") == ["Title", *PARAGRAPHS, "More", *items]


@pytest.mark.parametrize(
    "wrapped",
    [
        "<div><ul><li>one<li>two</ul></div>",
        "<div class=wide><div><table><tr><td>one<td>two</table></div></div>",
    ],
)
def test_keeps_wrapped_lists_and_tables_within_article(wrapped):
    page = f"<article>{BODY}{wrapped}<div class=share>Share</div>{BODY}</article><div>Also.</div>"
    assert main_text(page).split("\n") == [*PARAGRAPHS, "one", "two", *PARAGRAPHS]


def test_keeps_short_article_blocks_regardless_of_distance_from_paragraphs():
    names = list("abcdefghijkl")
    lists = "".join(f"<ul class={name}><li>{name}</ul>" for name in names)
    page = f"<article>{BODY}{lists}<article><p>Read next.</p></article></article>"
    assert main_text(page).split("\n") == [*PARAGRAPHS, *names]


def test_headline_distinguishes_article_from_unmarked_comments_of_similar_size():
    comments = "".join(
        f"<div class=k><p>{generate_prose(-n, 60)}</p></div>" for n in range(1, 5)
    )
    page = f"<section class=a><h1>Title</h1>{BODY}</section><section class=b>{comments}</section>"
    assert main_text(page).split("\n") == ["Title", *PARAGRAPHS]


def test_splits_layout_tables_into_regions_but_not_data_tables():
    data_table = "<table><tr><td>1<td>2</table>"
    page = f"<table><tr><td class=a>Also today.<td class=b>{BODY}{data_table}<td class=c><p>Buy.</table>"
    assert main_text(page).split("\n") == [*PARAGRAPHS, "1", "2"]


def test_keeps_only_headline_from_article_header():
    page = f"<article><header><h1>Title</h1><p>By someone.</p></header>{BODY}</article>"
    assert main_text(page).split("\n") == ["Title", *PARAGRAPHS]


def test_ignores_boilerplate_marker_on_page_wrapper():
    page = f"<form><div class=with-sidebar><h1>Title</h1>{BODY}<div class=sidebar>Also.</div>"
    assert main_text(page).split("\n") == ["Title", *PARAGRAPHS]


def test_decodes_html_entities_and_collapses_whitespace():
    page = "<p> Fish\n &amp;&nbsp;<b>ch</b>ips &#x41;&lt;b&gt;<p>Un<script>x</script>closed<br>end"
    assert main_text(page) == "Fish & chips A<b>\nUnclosed\nend"


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from('< > </ <! <![ <? &# & = " p div svg li a 9 - ] x'.split())
    )
)
def test_handles_arbitrary_markup_without_error(fragments):
    assert "\n\n" not in main_text("".join(fragments))


def test_handles_edge_case_pages(spark):
    long_text = generate_prose("long", 50_000)
    cases = [
        (1, None, None, ""),
        (2, "u", "", ""),
        (3, "u", "<footer>Only this.</footer>", ""),
        (None, "u", "Bare text.", "Bare text."),
        *[(5, "u", "<p>Twice.", "Twice.")] * 2,
        (6, "u", "<div>" * 20_000 + long_text, long_text),
        (
            7,
            "u",
            "<div class=a>Tie, a.</div><div class=b>Tie, b.</div>",
            "Tie, a.\nTie, b.",
        ),
        (8, "u", f"<p>&#{'9' * 5000};", "�"),
    ]
    result = extract_main_text(
        with_conflicting_columns(
            table(spark, [case[:3] for case in cases], PAGES_SCHEMA)
        )
    )
    assert_same_rows(result, [(page_id, url, text) for page_id, url, _, text in cases])
    assert extract_main_text(table(spark, [], PAGES_SCHEMA)).isEmpty()


def test_extracts_exact_article_text_from_sample_pages(spark, medium_dir):
    expected = []
    for page in pq.read_table(f"{medium_dir}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split()) for part in re.split("<.*?>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(main_texts(spark, medium_dir), expected)
