from datetime import date, datetime

import pytest

from tests.samples import (
    DIRTY_FEED,
    make_df,
    listed,
    make_products_df,
    make_raw_line,
    collect_sorted,
)
from tillworks import schemas
from tillworks.operators import audits, cleaning, modelling, quality


@pytest.fixture
def raw():
    return make_df(DIRTY_FEED[::-1], schemas.RAW_SALES).repartition(3)


def clean_raw_lines(lines):
    return cleaning.clean_sales(make_df(lines, schemas.RAW_SALES))


def test_clean_sales_keeps_only_valid_first_occurrences(raw):
    clean_df = cleaning.clean_sales(raw)
    assert collect_sorted(clean_df, "venta_id", "cantidad", "total") == [
        (1, 2, 4.0),
        (2, 3, 3.0),
        (3, 1, 2.1),
        (8, 2, 3.0),
        (9, 3, 3.0),
    ]
    actual_schema = clean_df.select(*schemas.CLEAN_SALES.names).schema
    assert actual_schema.simpleString() == schemas.CLEAN_SALES.simpleString()


def test_late_december_can_be_iso_week_one(raw):
    last_sale_df = cleaning.clean_sales(raw).filter("venta_id = 9")
    date_parts = listed(last_sale_df, "fecha", "hora", "dia_sem", "mes", "semana")
    assert date_parts == [(date(2024, 12, 30), 21, "Monday", 12, 1)]


def test_rejected_sales_lists_every_dropped_row_with_raw_value_and_reason(raw):
    assert collect_sorted(
        cleaning.rejected_sales(raw), "secuencia", "total", "reason"
    ) == [
        (2, "10.00", "duplicate"),
        (5, "-5.00", "not_positive"),
        (6, "1.00", "duplicate"),
        (7, "0", "not_positive"),
        (8, "2.00", "bad_amount"),
        (9, "NaN", "bad_amount"),
    ]


@pytest.mark.usefixtures("cluster_like")
def test_duplicates_are_rejected_at_boundary_sequence_numbers():
    seq_numbers = [-(2**63), -65, -64, -1, 0, 63, 64, 127, 2**63 - 1]
    lines = [
        make_raw_line(seq_no, [7, None][n % 2]) for n, seq_no in enumerate(seq_numbers)
    ]
    rejected_df = cleaning.rejected_sales(make_df(lines, schemas.RAW_SALES))
    assert collect_sorted(rejected_df, "secuencia", "reason") == [
        (n, "duplicate") for n in seq_numbers[2:]
    ]


def test_null_sale_ids_are_deduplicated_as_one_key():
    assert listed(
        clean_raw_lines([make_raw_line(5, None), make_raw_line(3, None)]), "secuencia"
    ) == [(3,)]


def test_deduplication_is_idempotent(raw):
    deduped_df = cleaning.dedupe_first(raw, ["venta_id"])
    assert collect_sorted(
        cleaning.dedupe_first(deduped_df, ["venta_id"])
    ) == collect_sorted(deduped_df)


def test_chained_transforms_match_clean_sales(raw):
    chained_df = (
        cleaning.dedupe_first(raw, ["venta_id"])
        .transform(cleaning.coerce_types)
        .transform(cleaning.drop_null_financials)
        .transform(cleaning.keep_positive_totals)
        .transform(cleaning.add_calendar_features)
    )
    assert collect_sorted(chained_df) == collect_sorted(cleaning.clean_sales(raw))


def test_clean_sales_is_idempotent(raw):
    clean_df = cleaning.clean_sales(raw)
    assert collect_sorted(cleaning.clean_sales(clean_df)) == collect_sorted(clean_df)


@pytest.mark.usefixtures("cluster_like")
def test_product_dimension_derives_key_and_price_from_first_sale(raw):
    assert collect_sorted(modelling.product_dimension(cleaning.clean_sales(raw))) == [
        (1, "Té", "Drinks", 2.0, 1),
        (2, "Pan", "Bakery", 1.0, 2),
        (3, "Agua", "Drinks", 1.5, 1),
    ]


def test_sales_fact_join_is_null_safe_and_keeps_unmatched_rows():
    clean_df = clean_raw_lines(
        [
            make_raw_line(n, n, producto=name)
            for n, name in enumerate(["Té", None, "té"])
        ]
    )
    fact_df = modelling.sales_fact(clean_df, make_products_df([(7, "Té"), (8, None)]))
    assert fact_df.columns == schemas.FACT.names
    assert collect_sorted(fact_df, "venta_id", "producto_id") == [
        (0, 7),
        (1, 8),
        (2, None),
    ]


def test_reverting_to_earlier_supplier_starts_new_version():
    lines = [
        make_raw_line(
            day, day, fecha_hora=f"2024-01-0{day} 10:00:00", proveedor_id=supplier_id
        )
        for day, supplier_id in enumerate([1, 1, None, 2, 1], 1)
    ]
    history_df = modelling.product_attribute_history(clean_raw_lines(lines))
    assert collect_sorted(
        history_df, "version_no", "proveedor_id", "valid_to", "transactions"
    ) == [
        (1, 1, datetime(2024, 1, 4, 10), 2),
        (2, 2, datetime(2024, 1, 5, 10), 1),
        (3, 1, None, 1),
    ]


def test_duplicate_audit_flags_sale_dropped_due_to_invalid_first_occurrence(raw):
    assert collect_sorted(audits.duplicate_sales_audit(raw)) == [
        (1, 2, 1, 2, 2, False),
        (4, 2, 5, 2, 1, True),
    ]


def test_quality_report_uses_given_categories_and_period(raw):
    report_df = quality.quality_report(
        cleaning.clean_sales(raw),
        make_df([("Drinks",)], schemas.CATEGORIES),
        period=(date(2024, 3, 3), date(2024, 12, 30)),
    )
    assert report_df.count() == 11
    assert collect_sorted(report_df.filter("violations > 0")) == [
        ("date_range", 5, 3),
        ("known_category", 5, 2),
    ]


def test_total_ratio_ten_percent_tolerance_is_inclusive():
    totals = ["3.59", "3.60", "4.40", "4.41"]
    lines = [make_raw_line(n, n, total=total) for n, total in enumerate(totals)]
    lines += [make_raw_line(8, 8, cantidad="0"), make_raw_line(9, 9, cantidad="-2")]
    report_df = quality.quality_report(
        clean_raw_lines(lines), make_df([], schemas.CATEGORIES)
    )
    assert listed(report_df.filter("rule = 'total_ratio'")) == [("total_ratio", 5, 3)]


def test_check_unique_counts_duplicates_after_first_occurrence():
    keys_df = make_df([(1,), (1,), (1,), (None,), (None,), (2,)], "key bigint")
    assert listed(quality.check_unique("unique", keys_df, "key")) == [("unique", 6, 3)]
