import random
from collections import Counter
from datetime import date, datetime, timedelta
from itertools import combinations

import pytest

from tests.brute_force import components
from tests.samples import (
    make_fact_df,
    make_df,
    listed,
    make_products_df,
    collect_sorted,
)
from tillworks.analytics import bundles
from tillworks.analytics.bundles import cross_sell_groups, supplier_bundle_pairs
from tillworks.analytics.cross_sell import cross_sell_pairs

# Sales count per product and day. Each distribution is adversarial for a different optimisation.
SALES_DISTRIBUTIONS = {
    "one best seller": lambda rng, key, day: (
        9 if key == 17 else rng.choice([0, 0, 1, 2])
    ),
    "all alike": lambda rng, key, day: rng.choice([0, 1]),
    "all tied": lambda rng, key, day: 1,
    "best sellers never meet": lambda rng, key, day: (
        30 * (key == day) if key < 6 else day > 5
    ),
}


def on_day(day: int) -> datetime:
    return datetime(2024, 1, 1) + timedelta(day)


@pytest.mark.parametrize("distinct_days", [False, True])
@pytest.mark.parametrize("shape", SALES_DISTRIBUTIONS)
def test_top_pairs_match_brute_force(shape, distinct_days):
    rng = random.Random(3)
    keys = range(24)
    days = range(20)
    names = {key: f"{rng.choice('aZé')}{key}" for key in keys}
    sale_counts = {
        (key, day): SALES_DISTRIBUTIONS[shape](rng, key, day)
        for key in keys
        for day in days
    }

    def count_cooccurrences(a: int, b: int) -> int:
        per_day = [sale_counts[a, day] * sale_counts[b, day] for day in days]
        return sum(map(bool, per_day) if distinct_days else per_day)

    ranked = sorted(
        (-count_cooccurrences(a, b), *sorted((names[a], names[b])))
        for a, b in combinations(keys, 2)
    )
    fact_df = make_fact_df(
        (on_day(day), key, 1) for (key, day), n in sale_counts.items() for _ in range(n)
    )
    result_df = cross_sell_pairs(
        fact_df, make_products_df(names.items()), 7, 4, distinct_days, block_names=5
    )
    assert (
        listed(result_df)
        == [(a, b, -score) for score, a, b in ranked if -score >= 4][:7]
    )


def test_skips_second_pass_when_thousands_of_products_sell_daily(spark, monkeypatch):
    monkeypatch.delattr("tillworks.analytics.cross_sell._contenders")
    summary_df = spark.range(3000 * 12).selectExpr(
        "id div 12 as producto_id",
        "date '2024-01-01' + int(id % 12) as fecha",
        "100 + id as transactions",
    )
    products_df = make_products_df((key, f"{key:04}") for key in range(3000))
    result_df = cross_sell_pairs(summary_df, products_df, distinct_days=True)
    assert listed(result_df) == [("0000", f"{key:04}", 12) for key in range(1, 21)]


def test_pairs_count_sales_by_name_and_ignore_null_names():
    products_df = make_products_df(
        [(1, "Té"), (2, "Té", "Other"), (3, "Pan"), (4, None)]
    )
    fact_df = make_fact_df(
        ("2024-01-01", key, 1) for key in [1, 1, 2, 3, 3, 4, 9, None]
    )
    assert listed(cross_sell_pairs(fact_df, products_df, min_count=6)) == [
        ("Pan", "Té", 6)
    ]
    assert listed(cross_sell_pairs(fact_df, products_df, min_count=7)) == []


def test_counts_stay_exact_beyond_double_precision():
    large_count = 2**31 + 1
    summary_df = make_df(
        [(key, date(2024, 1, 1), large_count) for key in (1, 2)],
        "producto_id bigint, fecha date, transactions bigint",
    )
    result_df = cross_sell_pairs(summary_df, make_products_df([(1, "a"), (2, "b")]))
    assert listed(result_df) == [("a", "b", large_count * large_count)]


@pytest.fixture(scope="module")
def range_of_products():
    """Return each product's sale days (some decades apart) and supplier (skewed towards one)."""
    rng = random.Random(4)
    day_ranges = [range(0, 25), range(15, 40), range(-20000, -19975), range(40)]
    days = {
        key: set(rng.sample(rng.choice(day_ranges), rng.randint(8, 22)))
        for key in range(40)
    }
    return days, {key: rng.choice([1, 1, 1, 2, None]) for key in days}


def make_star_and_expected_pairs(days_and_suppliers):
    days, suppliers = days_and_suppliers
    sales = [(on_day(day), key, 1) for key in days for day in days[key]] * 2
    fact_df = make_fact_df([*sales, (on_day(100), None, 1)])
    trading_days = len(set().union(*days.values())) + 1
    pairs = [
        (suppliers[a], a, b, len(days[a]), len(days[b]), len(days[a] & days[b]))
        for a, b in combinations(days, 2)
        if suppliers[a]
        and suppliers[a] == suppliers[b]
        and len(days[a] & days[b]) >= 10
    ]
    pairs_with_lift = [
        (*pair, pair[5] * trading_days / (pair[3] * pair[4])) for pair in pairs
    ]
    return (
        fact_df,
        make_products_df((key, None, None, suppliers[key]) for key in days),
        sorted(pairs_with_lift),
    )


@pytest.mark.parametrize("block_products", [4, 512])
def test_bundle_pairs_are_independent_of_block_size(range_of_products, block_products):
    fact_df, products_df, pairs = make_star_and_expected_pairs(range_of_products)
    assert pairs
    assert (
        collect_sorted(
            supplier_bundle_pairs(fact_df, products_df, block_products=block_products)
        )
        == pairs
    )


@pytest.mark.parametrize("block_products", [4, 512])
def test_groups_are_connected_components_of_high_lift_pairs(
    range_of_products, block_products
):
    fact_df, products_df, pairs = make_star_and_expected_pairs(range_of_products)
    edges = [(a, b) for _, a, b, *_, lift in pairs if lift >= 1.5]
    roots = components(edges)
    degrees = Counter(key for edge in edges for key in edge)
    group_sizes = Counter(roots.values())
    assert len(group_sizes) > 1
    expected = sorted(
        (key, degrees[key], root, group_sizes[root]) for key, root in roots.items()
    )
    assert (
        collect_sorted(
            cross_sell_groups(fact_df, products_df, block_products=block_products)
        )
        == expected
    )


def test_product_clique_is_grouped_without_materialising_all_pairs(monkeypatch):
    edge_counts = []
    original_fn = bundles.connected_components
    monkeypatch.setattr(
        bundles,
        "connected_components",
        lambda df: edge_counts.append(df.count()) or original_fn(df),
    )
    clique_sales = [(on_day(day), key, 1) for key in range(1500) for day in range(10)]
    fact_df = make_fact_df(
        [*clique_sales, *[(on_day(day), None, 1) for day in range(20)]]
    )
    result_df = cross_sell_groups(
        fact_df, make_products_df((key, None) for key in range(1500))
    )
    assert collect_sorted(result_df) == [(key, 1499, 0, 1500) for key in range(1500)]
    assert edge_counts == [2 * 1500]
