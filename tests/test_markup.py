"""Tests for parsing panels and table grids from HTML. All pages are synthetic, and malformed markup is deliberate."""

import os
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from platbook.catalog import JOBS
from platbook.pages.layout import panel_layouts
from platbook.pages.markup import parse_panels
from platbook.pages.panels import with_panels
from tests.support.compare import assert_same_rows
from tests.support.plain_jobs import expected_rows
from tests.support.plain_markup import panels_of
from tests.support.tables import make_capture, make_page_html, panel, write_tables

SINGLE_CELL_ROW = "<tr><td>x</td></tr>"


def read(*pages, titles=None):
    return parse_panels(pa.array(pages, pa.string()), panel_layouts, titles).to_pylist()


def get_panel_titles(html):
    return [parsed_panel["title"] for parsed_panel in read(html)[0]]


@pytest.mark.parametrize(
    ("table", "header", "rows"),
    [
        ("<tr><td><b>A</b>B &amp;&nbsp;\n C</td></tr>", None, [["A B & C"]]),
        (
            "<tr><td> </td><td>N/A</td><td>#N/A<br>N/A</td><td>007</td></tr>",
            None,
            [[None, None, None, "007"]],
        ),
        ("<tr><td>a<td>b<tr><td>c", None, [["a", "b"], ["c", None]]),
        (
            "<TR><TH>h</TH></TR><TR><TH>i</TH></TR><TR><TD>a</TD></TR><TR><TH>j</TH></TR>",
            ["h"],
            [["a"], ["j"]],
        ),
        (
            "<thead><tr><td>h</td></tr></thead><tr><th>a</th><th>b</th></tr>",
            ["h", None],
            [["a", "b"]],
        ),
        ("<thead><th>h</thead>", ["h"], []),
        (
            "<tfoot><tr><td>last</tfoot><tbody><tr><td>first</tbody>",
            None,
            [["first"], ["last"]],
        ),
        (
            "<tr><td colspan=2 rowspan='2'>a<td>b<tr><td>c",
            None,
            [["a", "a", "b"], ["a", "a", "c"]],
        ),
        (
            "<tr><td>a<td>b<td rowspan=9>c<tr><td>d",
            None,
            [["a", "b", "c"], ["d", None, "c"]],
        ),
        ("<tr><td colspan=x>a<td colspan=0>b", None, [["a", "b"]]),
        (
            '<tr style="color:red; display: none"><td>a<tr><td style="display:none">b<tr><td>c',
            None,
            [["c"]],
        ),
        ('<tr><td><span style="display:none">0044</span>44</td></tr>', None, [["44"]]),
        ("<tr><td>a<table><tr><td>b<td>c</table><td>d", None, [["a b c", "d"]]),
        (
            "<tr><td title='a>b'>1 < 2 > 0<!-- <td>no --><script>'<td>'</script></td></tr>",
            None,
            [["1 < 2 > 0"]],
        ),
        (
            "<tr><td>&lt;b&gt; &#36;5 &Eacute; &amp;amp;</td></tr>",
            None,
            [["<b> $5 É &amp;"]],
        ),
    ],
)
def test_parses_table_grid(table, header, rows):
    assert read(panel("T", table)) == [
        [{"title": "T", "header": header, "rows": rows, "bounds": None}]
    ]


@pytest.mark.parametrize(
    "html",
    [
        panel("T", SINGLE_CELL_ROW).replace("panel-info", "panel-info wide"),
        panel("T", SINGLE_CELL_ROW).replace("panel panel-info", "panel-info panel"),
        panel("T", SINGLE_CELL_ROW).replace("class=", "data-class="),
        panel("T", SINGLE_CELL_ROW).replace("h3", "h4"),
        panel("T", SINGLE_CELL_ROW)
        .replace("<div><table>", "<table>")
        .replace("</table></div>", "</table>"),
        panel("T", SINGLE_CELL_ROW).replace("<div><table>", "<hr><div><table>"),
        panel("T", SINGLE_CELL_ROW).replace("<table>", '<table style="display:none">'),
        panel("T", "<tr></tr>"),
        f"<!-- {panel('T', SINGLE_CELL_ROW)} -->",
        f"<SCRIPT>{panel('T', SINGLE_CELL_ROW)}</SCRIPT>",
        f"<script>{panel('T', SINGLE_CELL_ROW)}",
        '</div class="panel panel-info">',
        '<div class="panel panel-info"',
        "",
    ],
)
def test_no_usable_panel(html):
    assert read(html) == [[]]


def test_titles_are_decoded_but_not_trimmed():
    assert get_panel_titles(
        panel("\n Levies &amp; <b>R</b>ates ", SINGLE_CELL_ROW)
    ) == ["\n Levies & Rates "]


def test_any_element_can_be_a_panel():
    section = "<SECTION role=region CLASS='panel panel-info'>"
    html = panel("T", SINGLE_CELL_ROW).replace(
        '<div class="panel panel-info">', section
    )
    assert get_panel_titles(html) == ["T"]


def test_nested_panels_are_returned_in_document_order():
    html = panel(
        "outer", f"<tr><td>{panel('inner', SINGLE_CELL_ROW)}</td><td>y</td></tr>"
    ) + panel("after", SINGLE_CELL_ROW)
    assert get_panel_titles(html) == ["outer", "inner", "after"]
    assert read(html)[0][0]["rows"] == [["inner x", "y"]]


def test_truncated_page_does_not_affect_next_page():
    truncated_html = panel("cut", "<tr><td>a</td><td>b").removesuffix(
        "</table></div></div>\n"
    )
    first, null_result, last = read(
        truncated_html + "</t", None, "text" + panel("whole", SINGLE_CELL_ROW)
    )
    assert (first[0]["rows"], null_result, last[0]["rows"]) == (
        [["a", "b"]],
        None,
        [["x"]],
    )


def test_filters_panels_by_title():
    pages = read(
        panel("a", SINGLE_CELL_ROW) + panel("b", SINGLE_CELL_ROW),
        panel("a", SINGLE_CELL_ROW),
        titles=["b"],
    )
    assert [[parsed_panel["title"] for parsed_panel in panels] for panels in pages] == [
        ["b"],
        [],
    ]


def test_handles_extreme_spans_and_nesting_depth():
    (parsed_panel,) = read(
        panel("T", "<tr><td colspan=999999999 rowspan=999999999>" + "<b>" * 5000 + "x")
    )[0]
    assert (parsed_panel["rows"], parsed_panel["bounds"]) == (
        [["x"] * 64],
        [*range(64), 999_999_999],
    )
    assert read(
        panel("T", f"<tr><td colspan={'9' * 5000}>x") + panel("U", SINGLE_CELL_ROW)
    ) == read(panel("U", SINGLE_CELL_ROW))


@pytest.mark.parametrize(
    "job", ["extract_cells", "extract_panels", "page_layout_census", "billing_ledger"]
)
def test_wide_colspan_fills_every_spanned_column(spark, tmp_path, job):
    table = "<tr><th colspan=70>h<th><th colspan=900>i<tr><td colspan=1500>$1<td rowspan=2>$2<tr><td>c<td colspan=99>$3"
    data_dir = write_tables(
        tmp_path, parcel_pages=[make_capture(1, "wide", panel("Billing", table))]
    )
    assert_same_rows(JOBS[job](spark, data_dir), expected_rows(job, data_dir))


def test_extreme_colspan_does_not_fail_jobs(spark, tmp_path):
    def write_page_with_colspan(colspan: int) -> str:
        html = make_page_html() + panel(
            "Notes", f"<tr><th colspan={colspan}>h<tr><td>a"
        )
        return write_tables(
            tmp_path / str(colspan), parcel_pages=[make_capture(1, "absurd", html)]
        )

    data_dir = write_page_with_colspan(999_999_999)
    (layout,) = (
        JOBS["page_layout_census"](spark, data_dir).filter("title = 'Notes'").collect()
    )
    assert (layout.n_cols, layout.header_line) == (999_999_999, None)
    assert JOBS["property_fields"](spark, data_dir).first().township == "ASHBY"
    cells_df = JOBS["extract_cells"](spark, write_page_with_colspan(3_000_000)).filter(
        "title = 'Notes'"
    )
    assert cells_df.selectExpr("count(*)", "sum(col_no)").first() == (
        3_000_000,
        sum(range(3_000_000)),
    )


def test_ids_and_links_do_not_cause_layout_cache_misses():
    def parse_and_count_misses(pages: list[str]) -> tuple[int, list]:
        cached_layouts = cache(panel_layouts)
        panels = parse_panels(pa.array(pages), cached_layouts).to_pylist()
        return cached_layouts.cache_info().misses, panels

    base_html = make_page_html(owner="<a>QUILL MARA</a>")
    variants = [
        base_html.replace("<table>", f'<table id="t{n}">').replace(
            "<a>", f"<A href=/o/{n}/>"
        )
        for n in range(50)
    ]
    assert parse_and_count_misses(variants) == parse_and_count_misses([base_html] * 50)


def test_batch_looks_up_each_distinct_tag_sequence_once():
    cached_layouts = cache(panel_layouts)
    pages = [make_page_html(), make_page_html()[:900], None] * 20
    assert parse_panels(pa.array(pages), cached_layouts).to_pylist() == [
        read(html)[0] for html in pages
    ]
    assert cached_layouts.cache_info().hits == 0


def test_worker_reuses_layout_cache_across_tasks(spark, tmp_path, monkeypatch):
    def record_layout_call(tags):
        with open(tmp_path / str(os.getpid()), "a") as call_log:
            call_log.write("x")
        return [], True

    monkeypatch.setattr("platbook.pages.layout.panel_layouts", record_layout_call)
    pages_df = spark.range(60, numPartitions=60).select(
        F.lit(panel("T", SINGLE_CELL_ROW)).alias("html")
    )
    assert len(with_panels(pages_df).collect()) == 60
    assert {call_log.read_text() for call_log in tmp_path.iterdir()} == {"x"}


def test_slash_after_unquoted_attribute_does_not_close_tag():
    assert read(panel("T", '<tr><td class=a/>x<td class="a"/>y<td>z'))[0][0][
        "rows"
    ] == [["x", None, "z"]]


def test_handles_invalid_utf8_and_entities():
    oversized_entity = "&#" + "9" * 5000
    html = pa.array(
        [
            panel("T", f"<!-- --><tr><td>{oversized_entity}<td>&amp; ?")
            .encode()
            .replace(b"?", b"\xff")
        ]
    )
    (parsed_panel,) = parse_panels(html.view(pa.string()), panel_layouts).to_pylist()[0]
    assert parsed_panel["rows"] == [[oversized_entity, "& \ufffd"]]


PANEL_OPENING_HTML = '<div class="panel panel-info"><div><h3>T</h3></div><div><table>'
TAGS = [
    f"<{slash}{name}>"
    for name in "div h3 table thead tbody tfoot tr td td th B".split()
    for slash in ("", "/")
]
EDGE_CASE_MARKUP = [
    "<td colspan=2>",
    '<td rowspan="2">',
    "<tr style='display:none'>",
    '<b style="display: none">',
    "<br/>",
]
EDGE_CASE_MARKUP += [
    "<!-- <td> -->",
    "<script><td></script>",
    '<td title="<>">',
    PANEL_OPENING_HTML,
    "</table></div></div>",
]
TEXTS = ["a", "b ", "N/A", "&amp;", "&nbsp;", "\n", "É ", " > ", " < "]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(
            st.sampled_from(TAGS + EDGE_CASE_MARKUP + TEXTS), min_size=8, max_size=60
        ),
        max_size=4,
    )
)
def test_tag_soup_matches_element_tree_reference(fragment_lists):
    pages = [PANEL_OPENING_HTML + "".join(fragments) for fragments in fragment_lists]
    assert read(*pages) == [panels_of(html) for html in pages]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/!?-='\" &;#a\n",
                "td",
                "script",
                "style",
                "<!--",
                "-->",
                PANEL_OPENING_HTML,
            ]
        ),
        max_size=40,
    )
)
def test_malformed_markup_does_not_raise_or_affect_next_page(fragments):
    assert read(
        PANEL_OPENING_HTML + "".join(fragments), panel("next", SINGLE_CELL_ROW)
    )[1] == panels_of(panel("next", SINGLE_CELL_ROW))
