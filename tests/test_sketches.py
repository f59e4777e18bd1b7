"""Check that sketch estimates match exact results within their stated error bounds."""

import random
from collections import Counter
from datetime import date, datetime

import numpy as np
import pytest

from tests.comparison import connect
from tests.samples import generate_edge_case_tables, make_df, listed, write_tables
from tillworks.analytics import sketches
from tillworks.plans.dashboard import store_sku_sketches
from tillworks.queries import estimates
from tillworks.queries.sql_parts import MONTH_START, PRODUCT_SALES_CTE
from tillworks.sources.tables import Tables


@pytest.fixture(scope="module", params=["ordinary", "awkward"])
def folder(request, data_dir, tmp_path_factory):
    if request.param == "ordinary":
        return str(data_dir / "sf0.1")
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(), files=3
    )


def run_reference_sql(folder, sql):
    return connect(folder).execute(sql).fetchall()


def test_approx_quantiles_are_observed_values_within_rank_error(spark, folder):
    sql = f"with {PRODUCT_SALES_CTE} select categoria, {MONTH_START}, list(total::double) from sold group by all"
    groups = {
        (category, month): np.array(x)
        for category, month, x in run_reference_sql(folder, sql)
    }
    actual = listed(estimates.approx_ticket_quantiles(spark, folder))
    assert Counter(row[:2] for row in actual) == Counter(list(groups))
    for category, month, count, *quantiles in actual:
        totals = groups[category, month]
        assert count == len(totals)
        assert quantiles == sorted(quantiles)
        for probability, quantile in zip(
            sketches.QUANTILES.values(), quantiles, strict=True
        ):
            assert quantile in totals
            assert (totals < quantile).sum() <= (probability + 0.002) * count
            assert (totals <= quantile).sum() >= (probability - 0.002) * count


def test_approx_active_skus_are_within_five_percent(spark, folder):
    sql = """
        select grain,
            if(grain = 'all', null, date_trunc(replace(grain, 'all', 'day'), fecha_hora))::date,
            count(*), count(distinct producto_id)
        from fact_ventas, unnest(['day', 'month', 'year', 'all']) as grains(grain)
        where producto_id is not null group by all
    """
    expected = {
        tuple(period): sku_count
        for *period, sku_count in run_reference_sql(folder, sql)
    }
    actual = listed(estimates.approx_active_skus(spark, folder))
    assert len(actual) == len(expected)
    for *period, sku_count in actual:
        assert sku_count == pytest.approx(expected[tuple(period)], rel=0.05, abs=2)


def test_stored_sketches_support_arbitrary_date_ranges(spark, folder, warehouse):
    daily_df = store_sku_sketches(Tables(spark, folder).fact, warehouse)
    assert (
        max(len(sketch) for (sketch,) in listed(daily_df, "sketch"))
        <= 2**sketches.REGISTER_BITS
    )
    sql = """select count(producto_id), count(distinct producto_id) from fact_ventas
        where fecha_hora::date between '2023-09-02' and '2023-12-28'"""
    [(sale_count, sku_count)] = run_reference_sql(folder, sql)
    result_df = sketches.active_skus_between(
        daily_df, date(2023, 9, 2), date(2023, 12, 28)
    )
    assert listed(result_df) == [(sale_count, pytest.approx(sku_count, rel=0.05))]
    no_sales_date = date(1990, 1, 1)
    assert listed(
        sketches.active_skus_between(daily_df, no_sales_date, no_sales_date)
    ) == [(0, 0)]


def assert_frequent_names(result_df, rows):
    counts = Counter(
        (time.date().replace(day=1), name) for name, time in rows if name is not None
    )
    month_totals = Counter(month for month, _ in counts.elements())
    actual = {
        (month, name): (total, estimate)
        for month, name, total, estimate in listed(result_df)
    }
    assert {
        key for key, n in counts.items() if n >= 0.005 * month_totals[key[0]]
    } <= actual.keys()
    for (month, name), (total, estimate) in actual.items():
        assert total == month_totals[month]
        assert counts[month, name] >= 0.004 * total
        assert abs(estimate - counts[month, name]) <= 0.001 * total


def test_frequent_products_in_raw_sales_are_within_error_bounds(spark, folder):
    rows = run_reference_sql(folder, "select producto, recibido from ventas_raw")
    assert_frequent_names(estimates.approx_frequent_products(spark, folder), rows)


def test_frequent_products_when_cardinality_exceeds_sketch_capacity():
    counts = {"dominant": 30_000, "just in": 500, "just out": 399}
    names = [
        *Counter(counts).elements(),
        *map(str, range(100_000 - sum(counts.values()))),
    ]
    rows = [
        (name, datetime(2024, 1, 1))
        for name in random.Random(8).sample(names, len(names))
    ]
    raw_df = make_df(rows, "producto string, recibido timestamp_ntz").repartition(3)
    assert_frequent_names(sketches.frequent_products(raw_df), rows)
