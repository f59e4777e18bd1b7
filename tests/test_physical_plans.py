"""Tests for the physical plan properties that the jobs rely on to scale."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tests.samples import make_df, listed, make_products_df, collect_sorted
from tillworks.analytics import categories, products
from tillworks.operators.cleaning import rejected_sales
from tillworks.operators.joins import key_pruning_filter
from tillworks.operators.ordering import with_running_sums
from tillworks.queries import all_queries
from tillworks.sources.tables import Tables


@pytest.fixture
def plan_of(spark, data_dir, capsys, monkeypatch):
    """Return a function that captures a query's checkpoint plans followed by its final plan."""
    df_class = type(spark.range(0))
    checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: df.explain() or checkpoint(df)
    )

    def explain(name: str) -> str:
        all_queries()[name](spark, str(data_dir / "sf0.001")).explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def spy_on(monkeypatch):
    """Record the first argument and return value of each call to a module's function."""

    def spy(module, name: str) -> list:
        original, calls = getattr(module, name), []

        def wrapper(df, *args, **kwargs):
            calls.append((df, original(df, *args, **kwargs)))
            return calls[-1][1]

        monkeypatch.setattr(module, name, wrapper)
        return calls

    return spy


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("revenue_kpis", ["fecha_hora", "total"]),
        ("monthly_growth", ["total", "mes"]),
        ("category_sales", ["producto_id", "total"]),
        ("city_revenue", ["producto_id", "total"]),
    ],
)
def test_fact_table_is_scanned_once_with_column_pruning(plan_of, name, columns):
    [scan] = re.findall(r"FileScan parquet \[([^]]*total#[^]]*)]", plan_of(name))
    assert re.findall(r"(\w+)#", scan) == columns


@pytest.mark.parametrize("name", ["category_kpis", "city_revenue", "supplier_revenue"])
def test_revenue_shares_avoid_global_window(plan_of, name):
    assert "Window" not in plan_of(name)


def test_load_audit_cleans_raw_sales_once_without_checkpointing(plan_of):
    plan = plan_of("load_audit")
    assert plan.count("RLIKE(fecha_hora") == 1
    assert "ExistingRDD" not in plan


def test_rejected_sales_only_exchanges_row_positions(spark, data_dir, capsys):
    rejected_sales(Tables(spark, str(data_dir / "sf0.001")).raw).explain()
    assert re.findall(r"\w*Exchange", capsys.readouterr().out) == ["BroadcastExchange"]


def test_sales_are_partially_deduplicated_before_single_shuffle(plan_of):
    nodes = re.findall(r"\b(?:Exchange|Partial|Final)\b", plan_of("dedupe_first_sale"))
    assert nodes == ["Final", "Exchange", "Partial"]


def test_product_id_assignment_shuffles_products_once(plan_of):
    plan = plan_of("product_dimension")
    assert re.findall(r"Exchange (range|shufflepartitionid)", plan) == ["range"]


def test_sorted_sales_are_aggregated_to_versions_before_next_shuffle(plan_of):
    downstream_plan = plan_of("product_attribute_history").split(
        "Exchange rangepartitioning"
    )[0]
    nodes = re.findall(r"\b(?:Exchange|HashAggregate|Sort)\b", downstream_plan)
    assert nodes[-3:] == ["HashAggregate", "Sort", "Sort"]


def test_filters_after_cleaning_do_not_repeat_parsing(plan_of):
    assert plan_of("top_products").count("RLIKE(fecha_hora") == 1


@pytest.mark.usefixtures("cluster_like")
@pytest.mark.parametrize("name", ["category_kpis", "product_sales", "sales_cube"])
def test_sales_are_aggregated_before_shuffle_or_join(plan_of, name):
    downstream_plan = re.split(r"FileScan parquet \[[^]]*total#", plan_of(name))[0]
    assert (
        re.findall(r"Exchange|Join|HashAggregate", downstream_plan)[-1]
        == "HashAggregate"
    )


@pytest.mark.usefixtures("cluster_like")
def test_global_running_sum_is_balanced_across_partitions(spark, data_dir):
    fact_df = Tables(spark, str(data_dir / "sf0.001")).fact
    running_df = with_running_sums(fact_df, ["venta_id"], revenue=col("total"))
    rows = running_df.select("running_revenue", spark_partition_id()).collect()
    assert (
        max(Counter(partition_id for _, partition_id in rows).values()) < len(rows) / 5
    )


@pytest.mark.usefixtures("cluster_like")
def test_single_product_prices_are_sorted_across_partitions(spark, spy_on):
    calls = spy_on(products, "with_running_sums")
    fact_df = spark.range(1, 4001).selectExpr(
        "1L as producto_id", "id::decimal(18, 2) as precio_unit"
    )
    result_df = products.price_deviation(fact_df, make_products_df([(1, "Té")]))
    assert listed(result_df, "median_price") == [(2000.5,)]
    rows = calls[0][1].select("running_sales", spark_partition_id()).collect()
    assert (
        max(Counter(partition_id for _, partition_id in rows).values()) < len(rows) / 5
    )


@pytest.mark.usefixtures("cluster_like")
def test_only_sales_on_milestone_days_are_joined_to_products(plan_of, spy_on):
    calls = spy_on(categories, "lookup")
    plan_of("milestone_crossing_sales")
    [(sales_df, _)] = calls
    assert sales_df.select("fecha").distinct().count() < 100


def test_outlier_keys_do_not_widen_pruning_filter(spark, tmp_path):
    spark.range(300_000).write.parquet(str(tmp_path / "ids"))
    keys = [None, 5, 100_000, *range(299_000, 300_000)]
    predicate = key_pruning_filter(make_df([(key,) for key in keys], "id bigint"), "id")
    filtered_df = spark.read.parquet(str(tmp_path / "ids")).filter(predicate)
    assert collect_sorted(filtered_df) == [(key,) for key in keys[1:]]
    assert (
        "PushedFilters: [Or("
        in filtered_df._jdf.queryExecution().executedPlan().toString()
    )
