"""A merge parses its feed once, and reads the merged rows once to write them."""

import re

import pytest

from tests.samples import (
    ReadCounter,
    make_df,
    make_raw_line,
    sale,
    collect_sorted,
    write_tables,
)
from tillworks import runtime, schemas
from tillworks.operators.cleaning import clean_sales
from tillworks.queries.merges import fact_upsert
from tillworks.sources.tables import FACT, RAW_SALES
from tillworks.sources.warehouse import Table


def test_merge_filters_do_not_repeat_parsing(spark, tmp_path, capsys, monkeypatch):
    original_write = runtime._written
    monkeypatch.setattr(
        runtime, "_written", lambda df, *args: df.explain() or original_write(df, *args)
    )
    rows_by_table = {
        RAW_SALES: [
            make_raw_line(1, 1),
            make_raw_line(2, 2),
            make_raw_line(3, 3, total="-1"),
            make_raw_line(4, None),
        ],
        FACT: [sale(1, "2023-12-01", 1, 2), sale(3, "2023-11-01", 1, 2)],
    }
    merged_rows = collect_sorted(
        fact_upsert(spark, write_tables(tmp_path, rows_by_table)), "venta_id", "action"
    )
    assert merged_rows == [(1, "updated"), (2, "inserted"), (3, "kept")]
    plans = capsys.readouterr().out
    assert "RLIKE" in plans
    assert not re.search("Filter .*RLIKE", plans)


@pytest.mark.parametrize("ids", [[], [None, 1, 2, None, 1, 3, 3, 4]])
def test_materializing_deduplicated_rows_does_not_change_clean_sales(ids):
    # The unparseable totals are synthetic test data.
    lines = [
        make_raw_line(n, key, total=["4", None, "4", "?"][n % 4])
        for n, key in enumerate(ids)
    ]
    raw_df = make_df(lines * 2, schemas.RAW_SALES)
    materialized_df = clean_sales(raw_df, in_place=True, park=runtime.store)
    assert collect_sorted(materialized_df) == collect_sorted(clean_sales(raw_df))


@pytest.mark.parametrize("keys", [[], [2, 41], [None, -12]])
def test_partitions_are_overwritten_or_cleared_in_a_single_scan(warehouse, keys):
    table = Table("keys", partition="key div 10")
    read_counter = ReadCounter()
    stored_df = make_df([(None,), (-11,), (1,), (21,)], "key bigint")
    warehouse.replace(table, stored_df)
    partitions = [
        *table.partitions_of(stored_df.filter("key is distinct from 21")),
        "4",
        "5",
    ]
    replacement_df = read_counter.watch(make_df([(key,) for key in keys], "key bigint"))
    expected = collect_sorted(make_df([(key,) for key in (*keys, 21)], "key bigint"))
    for attempt in (1, 2):
        warehouse.replace_partitions(table, replacement_df, partitions)
        assert collect_sorted(warehouse.read(table)) == expected
        assert read_counter.rows == attempt * len(keys)
