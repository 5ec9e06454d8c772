"""Test the properties of Spark's physical plans that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import functions as F

from platbook.catalog import JOBS
from platbook.listing.worklist import DEFAULT_TOWNSHIPS, build_township_worklist
from platbook.operators import bloom
from platbook.pages import captures
from platbook.pages.outcomes import extract_worklist_outcomes
from platbook.records.cleaning import current
from platbook.session import default_settings
from platbook.sources import tables as table_source
from platbook.sources.tables import Tables
from platbook.sources.workspace import materialize_bucketed
from tests.support.compare import assert_same_rows, collect_rows


@pytest.fixture
def plan_of(capsys):
    def get_formatted_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


@pytest.fixture
def tables(spark, sample_dir, monkeypatch) -> Tables:
    """Return the sample tables with small-table repartitioning disabled, so they are scanned like large tables."""
    monkeypatch.setattr(table_source, "SMALL_TABLE_BYTES", 0)
    return Tables(spark, sample_dir)


def get_plan_operators(plan: str) -> list[str]:
    """Return the plan's operator names in execution order."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_township_worklist_uses_predicate_pushdown_and_column_pruning(
    spark, sample_dir, plan_of
):
    plan = plan_of(JOBS["township_worklist"](spark, sample_dir))
    assert "PushedFilters: [In(township_code, [01,02,06,11])]" in plan
    assert "owner_name" not in plan


def test_small_table_is_repartitioned_evenly_without_changing_results(
    spark, awkward_dir, monkeypatch
):
    expected = collect_rows(JOBS["outcome_counts"](spark, awkward_dir))
    monkeypatch.setattr(table_source, "BYTES_PER_TASK", 1)
    sizes = [
        size
        for _, size in Tables(spark, awkward_dir)
        .pages()
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert len(sizes) == spark.sparkContext.defaultParallelism
    assert max(sizes) < 2 * sum(sizes) / len(sizes)
    assert_same_rows(JOBS["outcome_counts"](spark, awkward_dir), expected)


def test_ownership_history_reads_and_casts_only_required_columns(
    spark, tables, plan_of
):
    plan = plan_of(JOBS["ownership_history"](spark, tables.data_dir))
    assert (
        "ReadSchema: struct<record_no:bigint,parcel_number:string,year:int,owner:string>"
        in plan
    )
    assert get_plan_operators(plan).count("Exchange") == 2


def test_window_group_limit_reduces_hot_keys_before_shuffle(spark, tables, plan_of):
    latest_dfs = [
        current(tables.records()),
        captures.get_latest_per_url(tables.captures()),
    ]
    for df in [*latest_dfs, JOBS["top_owners"](spark, tables.data_dir)]:
        reversed_operators = get_plan_operators(plan_of(df))[::-1]
        assert (
            reversed_operators[reversed_operators.index("Exchange") + 1]
            == "WindowGroupLimit"
        )


@pytest.mark.parametrize(
    "job", ["property_fields", "billing_ledger", "extract_panels", "page_layout_census"]
)
def test_map_in_arrow_runs_once_before_any_shuffle(spark, tables, plan_of, job):
    operators = get_plan_operators(plan_of(JOBS[job](spark, tables.data_dir)))
    assert operators.index("MapInArrow") < operators.index("Exchange")
    assert operators.count("MapInArrow") == 1


def get_shuffled_columns(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) Exchange\nInput \[\d+\]: (.*)", plan, re.MULTILINE)


def test_extract_cells_shuffles_only_redelivered_pages(spark, tables, plan_of):
    operators = get_plan_operators(
        plan := plan_of(JOBS["extract_cells"](spark, tables.data_dir))
    )
    assert operators.count("Exchange") == 1
    assert (
        plan.index("Join type: LeftSemi")
        < re.search(r"^\(\d+\) Exchange", plan, re.MULTILINE).start()
    )


def test_extract_cells_does_not_shuffle_html_for_large_input(
    spark, tables, plan_of, as_if_large
):
    (columns,) = get_shuffled_columns(
        plan_of(JOBS["extract_cells"](spark, tables.data_dir))
    )
    assert "html" not in columns


def test_extract_cells_uses_bloom_filter_for_many_redelivered_ids(
    spark, awkward_dir, plan_of, request
):
    expected = collect_rows(JOBS["extract_cells"](spark, awkward_dir))
    request.getfixturevalue("as_if_midsized")
    cells_df = JOBS["extract_cells"](spark, awkward_dir)
    assert (
        "_bitmap" in (plan := plan_of(cells_df))
        and get_plan_operators(plan).count("Exchange") == 1
    )
    assert_same_rows(cells_df, expected)


def test_bloom_filter_prefilters_pages_without_shuffle(tables, plan_of, as_if_midsized):
    worklist_df = build_township_worklist(tables.listing(), DEFAULT_TOWNSHIPS)
    filtered_df = captures.prefilter_by_url(tables.captures(), worklist_df)
    matched_df = tables.captures().join(worklist_df, "url", "left_semi")
    assert get_shuffled_columns(plan_of(filtered_df)) == []
    assert (
        filtered_df.join(worklist_df, "url", "left_semi").count()
        == matched_df.count()
        > 0.99 * filtered_df.count()
    )


def test_large_extraction_shuffles_each_side_once_without_checkpointing(
    tables, plan_of, monkeypatch
):
    monkeypatch.setattr(captures, "BROADCAST_URLS", 0)
    monkeypatch.setattr(bloom, "broadcast_limit", lambda spark: 0)
    with default_settings(tables.spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = plan_of(
            extract_worklist_outcomes(
                build_township_worklist(tables.listing(), DEFAULT_TOWNSHIPS),
                tables.pages(),
            )
        )
    assert "ExistingRDD" not in plan
    assert ["html" in columns for columns in get_shuffled_columns(plan)] == [
        False,
        False,
    ]


def test_hot_worklist_keys_are_salted_without_materializing_page_fields(
    spark, awkward_dir, plan_of, as_if_large
):
    tables = Tables(spark, awkward_dir)
    plan = plan_of(
        extract_worklist_outcomes(
            build_township_worklist(tables.listing(), DEFAULT_TOWNSHIPS), tables.pages()
        )
    )
    assert "_salt" in plan and "MapInArrow" in plan


def test_bucketed_table_is_not_reshuffled(spark, plan_of, as_if_large):
    bucketed_df = materialize_bucketed(
        spark.range(100).selectExpr("string(id) as url", "id as fixed"), "url"
    )
    joined_df = (
        spark.range(50, 150).selectExpr("string(id) as url").join(bucketed_df, "url")
    )
    assert [
        "fixed" in columns for columns in get_shuffled_columns(plan_of(joined_df))
    ] == [False]
    assert joined_df.count() == 50 and not spark.catalog.listTables()


def test_lookup_table_is_broadcast_only_when_small(
    spark, tables, plan_of, as_if_large, monkeypatch
):
    assert "BroadcastHashJoin" in plan_of(
        JOBS["land_use_summary"](spark, tables.data_dir)
    )
    monkeypatch.setattr(table_source, "CODE_LIST_BYTES", 10)
    assert "BroadcastHashJoin" not in plan_of(
        JOBS["land_use_summary"](spark, tables.data_dir)
    )


@pytest.mark.parametrize(
    ("urls", "joins"),
    [(10, ["BroadcastHashJoin"]), (100, ["SortMergeJoin"]), (1000, [])],
)
def test_url_prefilter_selects_cheapest_join_strategy(
    tables, plan_of, as_if_large, monkeypatch, urls, joins
):
    monkeypatch.setattr(captures, "BROADCAST_URLS", 50)
    urls_df = tables.captures().select("url").distinct().sort("url").limit(urls)
    filtered_df = captures.prefilter_by_url(tables.captures(), urls_df)
    assert [
        name
        for name in get_plan_operators(plan_of(filtered_df))
        if name.endswith("Join")
    ][-1:] == joins
    assert (
        filtered_df.join(urls_df, "url").count()
        == tables.captures().join(urls_df, "url").count()
    )
