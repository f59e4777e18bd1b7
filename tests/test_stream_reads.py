"""Check that streaming loads avoid redundant scans of each micro-batch."""

import pytest

from tests.samples import (
    RECEIVED_AT,
    ReadCounter,
    make_df,
    make_raw_line,
    collect_sorted,
    write_tables,
)
from tillworks import schemas
from tillworks.operators import cleaning
from tillworks.sources.extracts import DAILY_EXTRACT
from tillworks.sources.tables import (
    FACT,
    PRODUCTS,
    RAW_SALES,
    SUPPLIER_CHANGES,
    SUPPLIERS,
    Tables,
)
from tillworks.sources.updates import updating
from tillworks.streaming import load


def store_batch(warehouse, process_batch, rows):
    with updating(warehouse) as update:
        process_batch(update, make_df(rows, schemas.RAW_SALES))


def test_supplier_changes_scan_batch_once(spark, warehouse, tmp_path):
    table_rows = {
        RAW_SALES: [make_raw_line(n, n) for n in range(100)],
        SUPPLIER_CHANGES: [(1, 7, "Horno", "Sur", None, RECEIVED_AT)],
    }
    tables = Tables(spark, write_tables(tmp_path, table_rows))
    raw_stream, changes_stream = map(tables.stream, table_rows)
    query = load.start_star_load(raw_stream, warehouse, supplier_changes=changes_stream)
    query.awaitTermination()
    assert collect_sorted(warehouse.read(SUPPLIERS)) == [(7, "Horno", "Sur", None)]
    assert (
        0 < sum(progress.numInputRows for progress in query.recentProgress) <= 3 * 101
    )


@pytest.mark.usefixtures("cluster_like")
def test_products_and_daily_totals_share_one_sales_scan(warehouse, monkeypatch):
    counter = ReadCounter()
    original_accepted = cleaning.accepted
    monkeypatch.setattr(
        cleaning, "accepted", lambda df: original_accepted(counter.watch(df))
    )
    rows = [
        make_raw_line(n, n or None, producto=[None, "Té"][n % 2]) for n in range(10)
    ]
    store_batch(warehouse, load.load_batch, rows * 2)
    assert collect_sorted(warehouse.read(PRODUCTS), "producto_id", "producto") == [
        (1, None),
        (2, "Té"),
    ]
    daily_totals = collect_sorted(
        warehouse.read(DAILY_EXTRACT), "num_transacciones", "ingresos", "unidades"
    )
    assert daily_totals == [(9, 40.0, 20)]
    # The other two scans write the fact table and the extract.
    assert counter.rows == 3 * len(rows)


def test_large_daily_quantities_do_not_overflow_per_product(warehouse):
    # The extreme quantity is synthetic and simulates a faulty till.
    rows = [
        make_raw_line(
            n, n, fecha_hora=f"2024-01-0{n % 2 + 1} 07:00:00", cantidad="9" * 15
        )
        for n in range(10_000)
    ]
    store_batch(warehouse, load.load_batch, rows)
    assert (
        collect_sorted(warehouse.read(DAILY_EXTRACT), "unidades")
        == [(5000 * (10**15 - 1),)] * 2
    )


def test_deduplication_only_joins_ids_that_may_already_exist(warehouse, monkeypatch):
    candidate_ids = []
    original_join = load.join_matching_nulls

    def join_spy(left, right, keys, how):
        if how == "left_semi":
            candidate_ids.append(collect_sorted(right))
        return original_join(left, right, keys, how)

    monkeypatch.setattr(load, "join_matching_nulls", join_spy)
    for ids in ([None, 1, 2], [2, None, 3, 4, 4], []):
        store_batch(
            warehouse,
            load.clean_batch,
            [make_raw_line(*args) for args in enumerate(ids)],
        )
    stored_ids = collect_sorted(warehouse.read(load.CLEAN_SALES), "venta_id")
    assert stored_ids == [(None,), (1,), (2,), (3,), (4,)]
    assert candidate_ids == [[(None,)], [(None,), (2,)], []]
