import pytest

from tests.samples import (
    HEADER,
    SUPPLIERS,
    listed,
    product,
    make_raw_line,
    sale,
    write_tables,
)
from tillworks.cli import main
from tillworks.sources import tables


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args) -> str:
        main(["--spark-log", "OFF", *map(str, args)])
        return capsys.readouterr().out

    yield run_cli
    spark.catalog.setCurrentDatabase("default")


def test_ingest_load_and_merge_build_queryable_star_schema(run, tmp_path):
    landing_dir, raw_dir, star_dir = (
        tmp_path / name for name in ("drops", "raw", "star")
    )
    landing_dir.mkdir()
    (landing_dir / "till.csv").write_text(
        f"{HEADER}\n1,2024-01-01 07:05:00,Pan,Bakery,1.50,2,3.00,2\n"
    )
    table_rows = {tables.SUPPLIERS: SUPPLIERS, tables.RAW_SALES: [make_raw_line(1, 2)]}
    incremental_dir = write_tables(tmp_path / "later", table_rows)

    run("ingest-csv", landing_dir, raw_dir)
    assert "07:00" in run(
        "load", raw_dir, star_dir, "--suppliers", incremental_dir, "--database", "shop"
    )
    run("merge", incremental_dir, star_dir, "--supplier-changes", "--database", "shop")
    assert "7.00" in run(
        "sql", star_dir, "select sum(ingresos_total) from v_ventas_categoria"
    )
    assert "Fuente" in run("query", "supplier_revenue", star_dir)
    exported_csv = "".join(
        file.read_text() for file in (star_dir / "resumen_diario").glob("*.csv")
    )
    assert "2024-01-01,2,7.00,3.50,4" in exported_csv
    run(
        "stream",
        "clean-sales",
        incremental_dir,
        tmp_path / "live",
        "--lines-per-batch",
        1,
    )
    assert list((tmp_path / "live" / "ventas_limpias").glob("*.parquet"))


def test_stream_star_continues_from_initial_folder_load(run, tmp_path):
    landing_dir = tmp_path / "drops"
    star_dir = tmp_path / "star"
    landing_dir.mkdir()
    (landing_dir / "till.csv").write_text(
        "1,2024-01-01 07:05:00,Pan,Bakery,1.50,2,3.00,2\n"
    )
    table_rows = {tables.SUPPLIERS: SUPPLIERS, tables.RAW_SALES: [make_raw_line(1, 2)]}
    incremental_dir = write_tables(tmp_path / "later", table_rows)

    assert "Bakery" in run("load-folder", landing_dir, incremental_dir, star_dir)
    run("stream-star", incremental_dir, star_dir, "--supplier-changes")
    assert "7.00" in run("sql", star_dir, "select sum(total) from fact_ventas")


def test_imported_star_schema_ingests_new_files_and_feeds_dashboard(
    run, spark, tmp_path
):
    existing_tables = {
        tables.FACT: [sale(1, "2023-01-01", 5, 2)],
        tables.PRODUCTS: [product(5, "Pan")],
        tables.SUPPLIERS: SUPPLIERS,
    }
    landing_dir = tmp_path / "drops"
    star_dir = tmp_path / "star"
    landing_dir.mkdir()
    (landing_dir / "till.csv").write_text(
        "2,2024-01-01 07:05:00,Pan,Bakery,1.50,2,3.00,2\n"
    )

    assert "loaded" in run("gate", landing_dir, tmp_path / "gated")
    run("import-star", write_tables(tmp_path / "old", existing_tables), star_dir)
    run("watch-csv", landing_dir, star_dir, "--load", "--files-per-batch", 1)
    assert "top_product" in run("dashboard", star_dir, tmp_path / "feeds")
    run("query", "product_sales", star_dir, "--save", tmp_path / "saved")
    assert listed(spark.read.parquet(str(tmp_path / "saved"))) == [
        ("Pan", "Misc", 5.0, 3)
    ]


def test_strict_load_exits_and_reports_invalid_row(run, tmp_path):
    source_dir = write_tables(
        tmp_path, {tables.RAW_SALES: [make_raw_line(7, 1, cantidad="two")]}
    )
    with pytest.raises(SystemExit, match="Nothing was loaded: .* secuencia 7"):
        run("load", source_dir, tmp_path / "star", "--strict")


def test_unknown_query_is_rejected(run, tmp_path):
    with pytest.raises(SystemExit):
        run("query", "no_such_query", tmp_path)
