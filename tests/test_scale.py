"""Tests that query plans scale on a cluster with skewed data, where one workbook may hold a third of all rows."""

import re
from random import Random

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profitloom.operators import ordering, rankings
from profitloom.operators.comparisons import build_sku_panel
from profitloom.operators.runs import SIDES, ANCHOR_SIDE, UNDATED_SIDES
from profitloom.operators.sku_sheet import with_period, build_workbook_facts
from profitloom.plans.landing import Landing
from profitloom.queries.catalog import QUERIES
from profitloom.skew import BROADCAST_SETTING, LARGE_GROUP_SETTING, join_lookup
from profitloom.sources import scratch
from profitloom.sources.scratch import stage
from profitloom.sources.sieve import BLOOM_FILTER_SETTING, Sieve
from profitloom.sources.tables import Tables
from profitloom.sources.task_size import TASK_BYTES_SETTING
from tests.portfolio import APRIL, Portfolio, format_month_range, sale
from tests.support import collect_rows, settings


def get_query_plan(df: DataFrame, capsys, mode: str = "simple") -> str:
    df.explain(mode=mode)
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame where shop 0 has a third of the rows, and a third of those share one value."""
    return stage(
        spark.range(60_000, numPartitions=8).selectExpr(
            "IF(id % 3 = 0, 0, id % 997 + 1) AS shop",
            "id AS member",
            "CASE WHEN id % 9 = 0 THEN 7D WHEN id % 11 > 0 THEN double(hash(id) % 500) END AS value",
            "CAST(NULL AS DOUBLE) AS nothing",
        )
    )


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: ordering.with_ranks(
            df, ["shop"], "member", {"rank": "value", "no_rank": "nothing"}
        ),
        lambda df: ordering.with_row_number(
            df, ["shop"], [F.desc("value"), F.asc("member")], "number"
        ),
        lambda df: ordering.compute_quartiles(
            df, ["shop"], "member", ["value", "nothing"]
        ),
    ],
    ids=["ranks", "row numbers", "quartiles"],
)
def test_splitting_skewed_group_does_not_change_result(spark, skewed, operator):
    unsplit_result = collect_rows(operator(skewed))
    with settings(
        spark,
        {
            LARGE_GROUP_SETTING: 1000,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        },
    ):
        assert collect_rows(operator(skewed)) == unsplit_result


def test_skewed_join_key_is_split_between_aggregations_on_same_key(
    spark, skewed, capsys
):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }
    totals_df = skewed.groupBy("shop").agg(F.sum("value").alias("total"))

    def uses_skew_join(joined_df: DataFrame) -> bool:
        aggregated_df = joined_df.groupBy("shop", "member").agg(F.max("total"))
        aggregated_df.collect()
        return "skew=true" in get_query_plan(aggregated_df, capsys)

    with settings(spark, skew_join_conf):
        assert uses_skew_join(join_lookup(skewed, totals_df, ["shop"]))
        assert not uses_skew_join(
            skewed.join(totals_df, "shop")
        ), "if Spark splits this too, lookup is no longer needed"


@pytest.mark.parametrize("broadcast_rows", [1000, 0], ids=["few runs", "many runs"])
def test_duplicate_sku_rows_are_partially_aggregated_before_shuffle(
    spark, tmp_path, capsys, broadcast_rows
):
    portfolio = Portfolio()
    portfolio.workbook(1, now=[sale("CAP", 1, 10, 2)] * 500)
    tables = Tables(spark, portfolio.save(tmp_path))

    with settings(
        spark,
        {BROADCAST_SETTING: broadcast_rows, "spark.sql.autoBroadcastJoinThreshold": -1},
    ):
        panel_df = build_sku_panel(tables.read("sku_rows"), Landing(tables).runs)
        post_scan_plan = get_query_plan(panel_df, capsys).split("FileScan")[0]
        assert collect_rows(panel_df, "sku", "units", "profit") == [("CAP", 500, 1000)]
    pre_shuffle_plan = post_scan_plan.split("Exchange")[-1]
    assert "partial_sum" in pre_shuffle_plan and "date_range" in pre_shuffle_plan


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("period_selfcheck", {"units", "gross", "profit"}),
        ("sku_deltas", {"units", "gross", "profit"}),
        ("materiality_gate", {"units", "profit"}),
    ],
)
def test_sku_sheet_is_scanned_once_with_column_pruning(
    spark, sample_dir, capsys, name, columns
):
    plan = get_query_plan(QUERIES[name](spark, sample_dir), capsys, "formatted")
    scans = [
        set(re.findall(r"(\w+):", scan))
        for scan in re.findall("ReadSchema: (.*date_range.*)", plan)
    ]
    assert scans == [{"shop_id", "file_id", "date_range", "sku"} | columns]


def test_filters_are_pushed_down_to_scan(spark, sample_dir, capsys):
    def get_pushed_filters(name: str) -> str:
        return " ".join(
            re.findall(
                "PushedFilters: .*",
                get_query_plan(QUERIES[name](spark, sample_dir), capsys, "formatted"),
            )
        )

    assert "LessThan(period_start,2025-09-01)" in get_pushed_filters(
        "sku_trailing_history"
    )
    assert "EqualTo(file_name,channel_metrics.json)" in get_pushed_filters(
        "profit_waterfall"
    )
    assert "Not(EqualTo(units,0))" in get_pushed_filters("unit_economics")


@pytest.mark.parametrize(
    "name", ["top_movers", "ranked_structural_movers", "trend_top_skus"]
)
def test_top_n_queries_use_window_group_limit(spark, sample_dir, capsys, name):
    assert "WindowGroupLimit" in get_query_plan(
        QUERIES[name](spark, sample_dir), capsys
    )


@pytest.fixture(scope="module")
def many_workbooks(spark, tmp_path_factory) -> Tables:
    """Return tables for 100,000 workbooks with two SKU rows each."""
    data_dir = tmp_path_factory.mktemp("many")
    column_exprs = (
        "id DIV 2 AS file_id",
        "file_id AS shop_id",
        "string(id) AS sku",
        f"'{format_month_range(APRIL)}' AS date_range",
    )
    spark.range(200_000).selectExpr(*column_exprs).write.parquet(
        str(data_dir / "sku_rows.parquet")
    )
    for name in ("landed_files", "sheet_rows", "quality_rows"):
        Portfolio.append(data_dir, name, [])
    return Tables(spark, data_dir)


@pytest.mark.parametrize("count", [0, 3, 5000])
def test_sparse_workbook_filter_is_applied_before_date_regex(
    spark, many_workbooks, capsys, count
):
    file_ids = sorted(Random(count).sample(range(100_000), count))
    filtered_tables = many_workbooks.narrowed_to(
        stage(spark.createDataFrame([(n,) for n in file_ids], "file_id BIGINT"))
    )
    periods_df = with_period(filtered_tables.sku_rows).select("file_id", "period")
    plan_steps = re.findall(
        "regexp_extract|LeftSemi|Exchange hashpartitioning",
        get_query_plan(periods_df, capsys),
    )

    assert collect_rows(periods_df) == [
        (file_id, APRIL) for file_id in file_ids for _ in range(2)
    ]
    if count:
        assert plan_steps == ["regexp_extract", "LeftSemi"]
        assert f"(file_id,{file_ids[0]})" in get_query_plan(
            periods_df, capsys, "formatted"
        )


def test_overloaded_bloom_filter_stays_bounded_with_no_false_negatives(spark):
    df = spark.range(100_000)
    with settings(spark, {BLOOM_FILTER_SETTING: 1000}):
        filtered_df = Sieve(df.filter("id % 25 = 0"), ["id"]).sift(df)
    assert filtered_df.filter("id % 25 = 0").count() == 4000
    assert 0 < filtered_df.filter("id % 25 != 0").count() < 960


def test_sku_rows_are_read_in_small_splits_without_changing_session_conf(
    spark, many_workbooks
):
    with settings(spark, {TASK_BYTES_SETTING: "16k"}):
        original_conf = spark.conf.getAll
        sku_rows_df = many_workbooks.read("sku_rows")
        assert sku_rows_df.rdd.getNumPartitions() > 50
        assert sku_rows_df.sparkSession is spark and spark.conf.getAll == original_conf
        assert (
            SparkSession.active().conf.getAll
            == SparkSession.builder.getOrCreate().conf.getAll
            == original_conf
        )


def test_sku_panel_broadcasts_one_row_per_workbook_regardless_of_side_count(
    spark, tmp_path, capsys
):
    portfolio = Portfolio()
    for lens in ("mom", "yoy"):
        current_sales = [
            sale("CAP", 0, 0, 0, theme="Fox"),
            sale("CAP", 1, 10, 2, ad_cost=-1),
        ]
        portfolio.workbook(1, lens, now=current_sales, before=[sale("MUG", 2, 8, 1)])
    tables = Tables(spark, portfolio.save(tmp_path))
    runs_df, panel_dfs = Landing(tables).runs, []
    for broadcast_limit in (2, 0):
        with settings(spark, {BROADCAST_SETTING: broadcast_limit}):
            panel_dfs.append(
                build_sku_panel(
                    tables.sku_rows,
                    runs_df,
                    ["ad_cost"],
                    ["theme"],
                    (*SIDES, ANCHOR_SIDE, *UNDATED_SIDES),
                )
            )

    assert get_query_plan(panel_dfs[0], capsys).count("Exchange hashpartitioning") == 1
    assert collect_rows(panel_dfs[0], "theme", "twin_gross", "yoy_gross") == [
        (None, None, 8),
        ("Fox", 10, None),
    ]
    assert collect_rows(panel_dfs[0]) == collect_rows(panel_dfs[1])


@pytest.mark.parametrize(
    "sieve_words", [1000, 1], ids=["ample sieve", "overfull sieve"]
)
def test_workbook_facts_skip_shuffle_for_rows_with_unique_keys(
    spark, tmp_path, capsys, sieve_words
):
    portfolio = Portfolio()
    unique_sales = [sale(f"CAP-{n:03}", 1, 10, 2) for n in range(200)]
    portfolio.workbook(
        1,
        now=unique_sales
        + [row | {"theme": "Fox", "units": -1} for row in unique_sales[:50]],
    )
    with settings(spark, {BLOOM_FILTER_SETTING: sieve_words}):
        facts_df = build_workbook_facts(
            Tables(spark, portfolio.save(tmp_path)).sku_rows, descriptive=["theme"]
        )

    expected = [
        (f"CAP-{n:03}", *(("Fox", 20, 2, False) if n < 50 else (None, 10, 1, True)))
        for n in range(200)
    ]
    assert (
        collect_rows(facts_df, "sku", "theme", "gross", "source_rows", "active")
        == expected
    )
    plan_steps = re.findall(
        "Union|Exchange hashpartitioning|LeftSemi|LeftAnti",
        get_query_plan(facts_df, capsys),
    )
    assert plan_steps == ["Union", "Exchange hashpartitioning", "LeftSemi", "LeftAnti"]


def test_normalize_sku_sheet_sorts_only_duplicate_sku_rows(spark, awkward_dir, capsys):
    plan = get_query_plan(QUERIES["normalize_sku_sheet"](spark, awkward_dir), capsys)
    assert re.findall(r"\bSort\b|LeftSemi|LeftAnti", plan) == [
        "Sort",
        "Sort",
        "LeftSemi",
        "LeftAnti",
    ]


@pytest.mark.parametrize(
    "name", ["run_preflight", "segment_counts", "sku_margin_drivers"]
)
def test_sku_aggregations_are_not_coalesced_into_large_tasks(
    spark, tmp_path, monkeypatch, name
):
    portfolio = Portfolio()
    original_write = scratch._written
    task_counts = []
    sales = [sale(f"CAP-{n}", 1, 10 + n, 2) for n in range(500)]
    portfolio.workbook(1, now=sales, before=sales)

    def write_and_count_tasks(*args) -> DataFrame:
        staged_df = original_write(*args)
        if "sku" in staged_df.columns:
            task_counts.append(len(staged_df.inputFiles()))
        return staged_df

    monkeypatch.setattr(scratch, "_written", write_and_count_tasks)
    with settings(
        spark,
        {
            TASK_BYTES_SETTING: "1k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": 1,
        },
    ):
        with settings(
            spark, {"spark.sql.adaptive.coalescePartitions.parallelismFirst": False}
        ):
            assert QUERIES[name](spark, portfolio.save(tmp_path)).count()
    assert task_counts == [int(spark.conf.get("spark.sql.shuffle.partitions"))]
