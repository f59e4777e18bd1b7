"""Query tests against a small synthetic retail dataset with hand-calculated expected results."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest

from tests.samples import (
    SUPPLIERS,
    product,
    make_raw_line,
    sale,
    collect_sorted,
    write_tables,
)
from tillworks.queries import all_queries
from tillworks.sources import tables

DECEMBER = date(2023, 12, 1)
JANUARY = date(2024, 1, 1)
THIRD = datetime(2024, 1, 3)

INPUT_TABLES = {
    tables.SUPPLIERS: [*SUPPLIERS, (4, None, None, None), (5, "Fuente", "Norte", None)],
    tables.CATEGORIES: [("Drinks",), ("Bakery",)],
    tables.PRODUCTS: [
        product(1, "Té", "Drinks", 1),
        product(2, "Pan", "Bakery", 2),
        product(3, "Agua", "Drinks", 5),
        product(4, None, None, 4),
        product(5, "Sal", "Misc", 99, price=0),
        product(6, "Té", "Drinks", 1),
    ],
    tables.FACT: [
        sale(1, "2023-12-31 08:00", 1, 60),
        sale(2, "2023-12-31 08:30", 2, 15),
        sale(3, "2024-01-01 12:00", 1, 10, 2, 5),
        sale(4, "2024-01-07 08:00", 1, 10),
        sale(5, "2024-01-07 20:00", 3, 15, 1, 10),
        sale(6, "2024-01-08 12:00", 4, 5),
        sale(7, "2024-01-08 12:00", 5, 5),
        sale(8, "2024-01-08 12:00", None, -2, -1, 2),
        sale(9, "2024-01-08 12:30", 77, 4, 0),
    ],
    tables.RAW_SALES: [
        make_raw_line(1, 1, recibido=THIRD),
        make_raw_line(2, 1, categoria="Other"),
        (3, 2, "2024-01-02 09:00:00", "Té", "Snacks", "6", "1", "6", 1, THIRD),
        (4, 3, "2024-01-05 09:00:00", None, None, "1", "1", "1", 1, THIRD),
        make_raw_line(
            5, None, producto=None, total="2", recibido=datetime(2024, 1, 1, 23, 59)
        ),
        make_raw_line(6, 4, total="0"),
    ],
}

EXPECTED = {
    "load_audit": [(6, 3, 2, 4, 13, 2, 5, 4)],
    "category_revenue_drift": [("Drinks", 6, 10, -4), ("Snacks", 6, 0, 6)],
    "late_arrivals": [(JANUARY, 1, 0, 0, 0, 0, 0), (THIRD.date(), 3, 2, 10, 2, 1, 2)],
    "traffic_heatmap": [
        ("Monday", 12, 5, 22),
        ("Sunday", 8, 3, 85),
        ("Sunday", 20, 1, 15),
    ],
    # Agua and Pan tie on revenue; Agua sorts first by name and stays within the 80% threshold.
    "abc_matrix": [
        (None, "C", 1, 5),
        ("Bakery", "B", 1, 15),
        ("Drinks", "A", 2, 95),
        ("Misc", "C", 1, 5),
    ],
    "abc_class_migration": [
        (2023, "Pan", "Bakery", 15, 100, "C", None),
        (2023, "Té", "Drinks", 60, 80, "A", None),
        (2024, None, None, 5, 88.89, "B", None),
        (2024, "Agua", "Drinks", 15, 77.78, "A", None),
        (2024, "Sal", "Misc", 5, 100, "C", None),
        (2024, "Té", "Drinks", 20, 44.44, "A", "A"),
    ],
    # Fuente has two ids but counts as one supplier.
    "city_revenue": [
        (None, 1, 5, 4.35),
        ("Norte", 1, 95, 82.61),
        ("Sur", 1, 15, 13.04),
    ],
    "revenue_reconciliation": [(DECEMBER, 2, 75, 0, 0, 75), (JANUARY, 7, 47, 2, 5, 40)],
    "star_integrity_report": [
        ("calendar", 9, 0),
        ("known_category", 6, 2),
        ("known_product", 9, 2),
        ("known_supplier", 6, 1),
        ("min_quantity", 9, 2),
        ("positive_price", 6, 1),
        ("positive_total", 9, 1),
        ("total_ratio", 8, 1),
        ("unique_product", 6, 1),
    ],
    # 31 December falls one day outside the 7-day window ending on 7 January.
    "product_rolling_demand": [
        (1, date(2023, 12, 31), 1, 60, 1, 60, 1, 60),
        (1, date(2024, 1, 1), 2, 10, 3, 70, 3, 70),
        (1, date(2024, 1, 7), 1, 10, 3, 20, 4, 80),
        (2, date(2023, 12, 31), 1, 15, 1, 15, 1, 15),
        (3, date(2024, 1, 7), 1, 15, 1, 15, 1, 15),
        (4, date(2024, 1, 8), 1, 5, 1, 5, 1, 5),
        (5, date(2024, 1, 8), 1, 5, 1, 5, 1, 5),
        (77, date(2024, 1, 8), 0, 4, 0, 4, 0, 4),
    ],
    "sales_cube": [
        (0, DECEMBER, "Bakery", "Sur", 1, 1, 15, 1),
        (0, DECEMBER, "Drinks", "Norte", 1, 1, 60, 1),
        (0, JANUARY, None, None, 1, 1, 5, 1),
        (0, JANUARY, "Drinks", "Norte", 3, 4, 35, 2),
        (1, DECEMBER, "Bakery", None, 1, 1, 15, 1),
        (1, DECEMBER, "Drinks", None, 1, 1, 60, 1),
        (1, JANUARY, None, None, 1, 1, 5, 1),
        (1, JANUARY, "Drinks", None, 3, 4, 35, 2),
        (2, DECEMBER, None, "Norte", 1, 1, 60, 1),
        (2, DECEMBER, None, "Sur", 1, 1, 15, 1),
        (2, JANUARY, None, None, 1, 1, 5, 1),
        (2, JANUARY, None, "Norte", 3, 4, 35, 2),
        (3, DECEMBER, None, None, 2, 2, 75, 2),
        (3, JANUARY, None, None, 4, 5, 40, 3),
        (4, None, None, None, 1, 1, 5, 1),
        (4, None, "Bakery", "Sur", 1, 1, 15, 1),
        (4, None, "Drinks", "Norte", 4, 5, 95, 2),
        (5, None, None, None, 1, 1, 5, 1),
        (5, None, "Bakery", None, 1, 1, 15, 1),
        (5, None, "Drinks", None, 4, 5, 95, 2),
        (6, None, None, None, 1, 1, 5, 1),
        (6, None, None, "Norte", 4, 5, 95, 2),
        (6, None, None, "Sur", 1, 1, 15, 1),
        (7, None, None, None, 6, 7, 115, 4),
    ],
    "key_findings": [
        ("avg_ticket", None, 13.56),
        ("highest_avg_ticket", "Té", 26.67),
        ("peak_hours_share_pct", None, 44.44),
        ("revenue", None, 122),
        ("top_category", "Drinks", 95),
        ("top_product", "Té", 80),
        ("transactions", None, 9),
    ],
}


@pytest.fixture(scope="module")
def answers(spark, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("shop"), INPUT_TABLES)

    def run_query(name):
        return collect_sorted(all_queries()[name](spark, data_dir))

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_query, name) for name in EXPECTED}


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(answers, name):
    assert answers[name].result() == EXPECTED[name]
