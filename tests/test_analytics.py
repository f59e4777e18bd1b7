"""Test analytics queries against hand-computed results, including row order."""

from datetime import date

import pytest

from tests.samples import (
    DIRTY_FEED,
    SUPPLIERS,
    make_fact_df,
    make_df,
    listed,
    make_products_df,
    collect_sorted,
)
from tillworks import schemas
from tillworks.analytics import (
    categories,
    products,
    revenue,
    summaries,
    suppliers,
    traffic,
)
from tillworks.operators.cleaning import clean_sales
from tillworks.operators.modelling import product_dimension, sales_fact
from tillworks.operators.totals import totals
from tillworks.runtime import checkpoint


@pytest.fixture(scope="module")
def clean():
    return checkpoint(clean_sales(make_df(DIRTY_FEED, schemas.RAW_SALES)))


@pytest.fixture(scope="module")
def catalogue(clean):
    return checkpoint(product_dimension(clean))


@pytest.fixture(scope="module")
def fact(clean, catalogue):
    return checkpoint(sales_fact(clean, catalogue))


def test_revenue_kpis(fact):
    assert listed(revenue.revenue_kpis(fact)) == [(5, 15.1, 3.02, 2.1, 4.0, 3)]
    assert listed(revenue.revenue_kpis(make_fact_df([]))) == [
        (0, None, None, None, None, 0)
    ]


def test_avg_ticket_rounds_half_up():
    sales_df = make_fact_df([("2024-01-01", 1, 1.00), ("2024-01-01", 1, 1.01)])
    assert listed(revenue.revenue_kpis(sales_df), "avg_ticket") == [(1.01,)]


def test_growth_skips_months_without_sales(fact):
    assert listed(revenue.monthly_growth(fact)) == [
        (1, 9.1, 3, None, 9.1),
        (3, 3.0, 1, -67.0, 12.1),
        (12, 3.0, 1, 0.0, 15.1),
    ]


def test_growth_is_null_after_zero_revenue_month():
    sales_df = make_fact_df(
        [("2024-01-01", 1, 5), ("2024-01-02", 1, -5), ("2024-02-01", 1, 5)]
    )
    assert listed(revenue.monthly_growth(sales_df), "mom_growth_pct") == [
        (None,),
        (None,),
    ]


def test_yoy_growth_requires_consecutive_years():
    sales_df = make_fact_df(
        [("2020-05-01", 1, 10), ("2022-05-01", 1, 20), ("2023-05-01", 1, 25)]
    )
    growth_df = revenue.monthly_growth(sales_df, by_year=True)
    assert listed(growth_df, "anio", "mom_growth_pct", "yoy_growth_pct") == [
        (2020, None, None),
        (2022, 100.0, None),
        (2023, 25.0, 25.0),
    ]


def test_weekly_revenue_aggregates_across_years_unless_grouped_by_year(fact):
    assert listed(revenue.weekly_rolling_revenue(fact)) == [
        (1, 12.1, 12.1),
        (9, 3.0, 7.55),
    ]
    assert listed(revenue.weekly_rolling_revenue(fact, weeks=2, by_year=True)) == [
        (2024, 1, 9.1, 9.1),
        (2024, 9, 3.0, 6.05),
        (2025, 1, 3.0, 3.0),
    ]


def test_rolling_average_window_uses_trading_days(fact):
    rolling_df = revenue.daily_rolling_revenue(fact)
    assert listed(rolling_df, "rolling_7d_avg", "deviation_from_avg") == [
        (9.1, 0.0),
        (6.05, -3.05),
        (5.03, -2.03),
    ]


def test_day_can_appear_in_both_top_and_bottom_k(fact):
    assert listed(revenue.best_worst_days(fact, k=2), "segment", "fecha") == [
        ("bottom_2", date(2024, 3, 3)),
        ("bottom_2", date(2024, 12, 30)),
        ("top_2", date(2024, 1, 1)),
        ("top_2", date(2024, 3, 3)),
    ]


def test_milestones_without_matching_day_are_omitted(fact):
    milestones = listed(revenue.revenue_milestones(fact), "fecha", "cumulative_pct")
    assert milestones == [(date(2024, 1, 1), 60.3), (date(2024, 12, 30), 100.0)]


def test_milestones_use_unrounded_cumulative_share():
    sales_df = make_fact_df(
        (f"2024-01-0{n}", 1, x) for n, x in enumerate([1, 23.46, 0.04, 0.99, 74.51], 1)
    )
    shares = listed(revenue.revenue_milestones(sales_df), "cumulative_pct")
    assert shares == [(1.0,), (24.5,), (25.5,), (100.0,)]


def test_hourly_traffic_shares_and_segments(fact):
    assert listed(
        traffic.hourly_traffic(fact), "hora", "txn_share_pct", "time_segment"
    ) == [
        (6, 20.0, "off_peak"),
        (7, 20.0, "morning_peak"),
        (12, 20.0, "mid_day"),
        (20, 20.0, "evening_peak"),
        (21, 20.0, "evening_peak"),
    ]


def test_weekdays_are_sorted_monday_first():
    sales_df = make_fact_df(
        [("2024-01-07", 1, 1), ("2024-01-05", 1, 1), ("2024-01-08", 1, 2)]
    )
    weekdays = listed(
        traffic.weekday_performance(sales_df), "dia_sem", "revenue_share_pct"
    )
    assert weekdays == [("Monday", 50.0), ("Friday", 25.0), ("Sunday", 25.0)]


def test_product_crossing_abc_threshold_gets_next_class(fact, catalogue):
    abc_df = products.product_abc(fact, catalogue)
    assert listed(abc_df, "producto", "cumulative_pct", "abc_class") == [
        ("Té", 40.4, "A"),
        ("Pan", 80.13, "B"),
        ("Agua", 100.0, "C"),
    ]


def test_abc_class_uses_rounded_cumulative_share():
    sales_df = make_fact_df([("2024-01-01", 1, 800.04), ("2024-01-01", 2, 199.96)])
    abc_df = products.product_abc(sales_df, make_products_df([(1, "a"), (2, "b")]))
    assert listed(abc_df, "abc_class") == [("A",), ("C",)]


@pytest.mark.usefixtures("cluster_like")
def test_ties_have_same_rank_but_distinct_cumulative_shares():
    sales_df = make_fact_df(
        [("2024-01-01", 1, 5), ("2024-01-01", 2, 5), ("2024-01-01", 3, 3)]
    )
    products_df = make_products_df([(1, "b"), (2, "a"), (3, "c")])
    ranks = listed(
        products.product_rank_in_category(sales_df, products_df),
        "producto",
        "rank_in_category",
    )
    assert ranks == [("a", 1), ("b", 1), ("c", 3)]
    shares = listed(
        products.product_abc(sales_df, products_df), "producto", "cumulative_pct"
    )
    assert shares == [("a", 38.46), ("b", 76.92), ("c", 100.0)]


def test_product_ids_with_same_name_count_shared_day_once():
    sales_df = make_fact_df(
        [("2024-01-01", 1, 2), ("2024-01-01", 2, 3), ("2024-06-01", 2, 4)]
    )
    performance_df = products.product_performance(
        sales_df, make_products_df([(1, "a"), (2, "a")])
    )
    assert listed(performance_df) == [("a", "Misc", 3, 3, 9.0, 3.0, 1.0, 4.5)]


def test_interpolated_median_is_not_rounded():
    sales_df = make_fact_df(
        ("2024-01-01", 1, price) for price in [0.96, 0.97, 1.02, 1.04, 0, -1]
    )
    deviation_df = products.price_deviation(sales_df, make_products_df([(1, "a")]))
    assert listed(deviation_df) == [(1, 1.0, 4, 0.96, 0.995, 1.04, 1, 1)]


def test_product_becomes_dormant_at_90_idle_days():
    sales_df = make_fact_df(
        [("2024-01-01", 1, 1), ("2024-01-02", 2, 1), ("2024-03-31", None, 1)]
    )
    dormant_df = products.dormant_products(
        sales_df, make_products_df([(1, "a"), (2, "b"), (3, "c")])
    )
    assert collect_sorted(dormant_df, "producto_id", "idle_days", "revenue") == [
        (1, 90, 1),
        (3, None, 0),
    ]


def test_pivot_total_includes_months_without_a_column(fact, catalogue):
    assert listed(categories.category_month_pivot(fact, catalogue)) == [
        ("Drinks", 6.1, 0, 3.0, 0, 0, 0, 0, 0, 9.1),
        ("Bakery", 3.0, 0, 0, 0, 0, 0, 0, 0, 6.0),
    ]


def test_first_month_trend_is_flat(fact, catalogue):
    trend_df = categories.category_monthly_trend(fact, catalogue)
    assert listed(trend_df, "categoria", "mom_growth_pct", "trend") == [
        ("Bakery", None, "flat"),
        ("Bakery", 0.0, "flat"),
        ("Drinks", None, "flat"),
        ("Drinks", -50.8, "decline"),
    ]


def test_milestone_uses_first_crossing_despite_later_refund():
    sale_totals = [("01", 1), ("02", 9), ("02", -8), ("03", 1), ("04", 7)]
    sales_df = make_fact_df((f"2024-01-{day}", 1, total) for day, total in sale_totals)
    crossings_df = categories.milestone_crossing_sales(
        sales_df, make_products_df([(1, "a")]), [10, 100]
    )
    assert listed(crossings_df, "mark", "sale_no", "cumulative_revenue") == [
        (10, 1, 1),
        (100, 2, 10),
    ]


def test_unmatched_products_count_in_total_revenue_but_not_category_kpis():
    sales_df = make_fact_df(
        [("2024-01-01", 1, 1), ("2024-01-01", 9, 2), ("2024-01-01", None, 4)]
    )
    assert listed(revenue.revenue_kpis(sales_df), "total_revenue") == [(7.0,)]
    kpis_df = categories.category_kpis(sales_df, make_products_df([(1, "a")]))
    assert listed(kpis_df, "revenue", "revenue_share_pct") == [(1.0, 100.0)]


def test_supplier_revenue_excludes_suppliers_without_sales(fact, catalogue):
    suppliers_df = make_df(SUPPLIERS, schemas.SUPPLIERS)
    assert listed(suppliers.supplier_revenue(fact, catalogue, suppliers_df)) == [
        ("Fuente", "Norte", 2, 3, 9.1, 60.26, 3.03),
        ("Horno", "Sur", 1, 2, 6.0, 39.74, 3.0),
    ]


def test_top_k_breaks_ties_by_label(clean):
    assert listed(summaries.top_products(clean, k=2), "producto") == [("Té",), ("Pan",)]
    assert listed(summaries.peak_hours(clean, k=2), "hora") == [(6,), (7,)]


def test_preaggregated_input_gives_same_results_as_fact_table(fact, catalogue):
    summary_df = totals(fact, "producto_id", "fecha", "mes")
    assert listed(revenue.revenue_kpis(summary_df)) == listed(
        revenue.revenue_kpis(fact)
    )
    for query in (products.product_performance, categories.category_monthly_trend):
        assert listed(query(summary_df, catalogue)) == listed(query(fact, catalogue))
