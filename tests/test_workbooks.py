"""Tests for Excel ingestion. The hand-built workbooks, including corrupt ones, are synthetic."""

import zipfile
from datetime import datetime

from tests.samples import (
    HEADER,
    SUPPLIERS,
    make_df,
    listed,
    make_raw_line,
    collect_sorted,
    write_tables,
)
from tillworks import schemas
from tillworks.operators.cleaning import clean_sales
from tillworks.plans import ingest, load
from tillworks.queries.loading import etl_folder_run
from tillworks.sources.drops import IncomingFiles
from tillworks.sources.extracts import SALES_EXTRACT
from tillworks.sources.sales import read_sales
from tillworks.sources.tables import CSV_LINES, RAW_SALES, WORKBOOKS, Tables

MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RELATIONSHIPS_XMLNS = (
    'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
)
# Styles 1 and 2 are built-in and custom date formats; style 3 is a number with a unit suffix.
STYLES = (
    f'<styleSheet {MAIN_XMLNS}><numFmts><numFmt numFmtId="164" formatCode="dd/mm/yyyy"/>'
    '<numFmt numFmtId="165" formatCode="0&quot; unidades&quot;;[Red]0"/></numFmts><cellXfs>'
    '<xf numFmtId="0"/><xf numFmtId="22"/><xf numFmtId="164"/><xf numFmtId="165"/>'
    "</cellXfs></styleSheet>"
)


def styled_cell(value, style: int) -> str:
    return f'<c s="{style}"><v>{value}</v></c>'


def cell(value) -> str:
    if isinstance(value, str):
        return (
            value
            if value.startswith("<c")
            else f'<c t="inlineStr"><is><t>{value}</t></is></c>'
        )
    return f"<c><v>{value}</v></c>"


def row(*values, number=None) -> str:
    return (
        (f'<row r="{number}">' if number else "<row>")
        + "".join(map(cell, values))
        + "</row>"
    )


def sale_row(sale_id, time="2024-01-01 07:05:00", name="Té", number=None) -> str:
    return row(sale_id, time, name, "Drinks", 2.1, 2, 4.2, 1, number=number)


HEADER_ROW = row(*schemas.TILL_RECORD.names)


def write_workbook(path, sheets, shared_strings="", settings=""):
    sheets_xml = "".join(f'<sheet name="{name}" r:id="{name}"/>' for name in sheets)
    rels_xml = "".join(
        f'<Relationship Id="{name}" Target="tabs/{name}.xml"/>' for name in sheets
    )
    path.parent.mkdir(exist_ok=True)
    with zipfile.ZipFile(path, "w") as archive:
        workbook_xml = f"<workbook {MAIN_XMLNS} {RELATIONSHIPS_XMLNS}>{settings}<sheets>{sheets_xml}</sheets></workbook>"
        archive.writestr("xl/workbook.xml", workbook_xml)
        archive.writestr(
            "xl/_rels/workbook.xml.rels", f"<Relationships>{rels_xml}</Relationships>"
        )
        archive.writestr(
            "xl/sharedStrings.xml", f"<sst {MAIN_XMLNS}>{shared_strings}</sst>"
        )
        archive.writestr("xl/styles.xml", STYLES)
        for name, rows in sheets.items():
            worksheet_xml = f"<worksheet {MAIN_XMLNS}><sheetData>{''.join(rows)}</sheetData></worksheet>"
            archive.writestr(f"xl/tabs/{name}.xml", worksheet_xml)


def test_all_cell_types_are_converted_to_raw_strings(spark, tmp_path):
    shared_strings = "<si><r><t>Pan </t></r><r><t>&amp; sal_x000D_</t></r><rPh><t>hint</t></rPh></si>"
    sparse_row = row(
        '<c r="A9"><v>3.0</v></c>', '<c r="G9"><f>1+1</f><v>2</v></c>', '<c r="AA9"/>'
    )
    date_row = sale_row(1, styled_cell(45292.295138888891, 1), '<c t="s"><v>0</v></c>')
    rows = [HEADER_ROW, date_row, row("<c/>"), sparse_row]
    write_workbook(tmp_path / "a.xlsx", {"sales": rows}, shared_strings)
    date1904_xml = '<workbookPr date1904="1"/>'
    rows = [HEADER_ROW, sale_row(4, styled_cell(43830.5, 2)), sale_row(5, "45292")]
    inexact_float_cell = styled_cell("4.5049999999999999", 3)
    rows += [
        sale_row(6, styled_cell(1e300, 1)),
        row(7, styled_cell(9, 3), "", "", 1, 1, inexact_float_cell),
    ]
    write_workbook(tmp_path / "b.xlsx", {"sales": rows}, settings=date1904_xml)
    sales_df = read_sales(spark, str(tmp_path), "xlsx")
    assert collect_sorted(
        sales_df, "secuencia", "venta_id", "fecha_hora", "producto", "total"
    ) == [
        (1, 1, "2024-01-01 07:05:00", "Pan & sal\r", "4.2"),
        (2, 3, None, None, "2"),
        (3, 4, "2024-01-01 12:00:00", "Té", "4.2"),
        (4, 5, "45292", "Té", "4.2"),
        (5, 6, "1e+300", "Té", "4.2"),
        (6, 7, "9", None, "4.505"),
    ]


def test_columns_are_matched_by_header_and_sheet_order_is_preserved(spark, tmp_path):
    reordered_sheet = [
        row(
            "note",
            *[f" {name.upper()}" for name in reversed(schemas.TILL_RECORD.names)],
        ),
        row("checked", 1, 9, 3, 3, "Drinks", "First", "2024-01-01 07:05:00", 7),
    ]
    write_workbook(
        tmp_path / "a.xlsx",
        {"z": reordered_sheet, "a": [HEADER_ROW, sale_row(7)], "blank": []},
    )
    clean_df = clean_sales(read_sales(spark, str(tmp_path), "xlsx"))
    assert listed(clean_df, "venta_id", "producto", "total") == [(7, "First", 9.0)]


def test_invalid_rows_sheets_and_files_are_quarantined(spark, tmp_path, warehouse):
    drop_dir = tmp_path / "drops"
    sheets = {
        "sales": [HEADER_ROW, sale_row(1), sale_row("B-2", number=8)],
        "notes": [row("Hello")],
    }
    write_workbook(drop_dir / "a.xlsx", sheets)
    corrupt_sheet = [HEADER_ROW, "<row>"]
    write_workbook(
        drop_dir / "b.xlsx", {"sales": [HEADER_ROW, sale_row(3)], "torn": corrupt_sheet}
    )
    (drop_dir / "c.xlsx").write_bytes(b"not a workbook")
    (drop_dir / "~$a.xlsx").write_bytes(b"lock file")
    ingest.ingest_workbooks(str(drop_dir), warehouse)
    assert listed(Tables(spark, warehouse.location).raw, "venta_id") == [(1,)]
    quarantined_df = warehouse.read(ingest.UNUSABLE_ROWS)
    assert collect_sorted(quarantined_df, "secuencia", "hoja", "fila", "status") == [
        (2, "sales", 8, "malformed"),
        (3, "notes", 1, "no_header"),
        (4, "sales", 2, "damaged"),
        (5, None, None, "damaged"),
        (6, None, None, "damaged"),
    ]


def test_title_row_is_quarantined_and_repeated_header_is_skipped(tmp_path, warehouse):
    rows = [row("January"), HEADER_ROW, sale_row(1), HEADER_ROW, sale_row(2)]
    write_workbook(tmp_path / "drops" / "a.xlsx", {"sales": rows})
    result_df = ingest.ingest_workbooks(str(tmp_path / "drops"), warehouse)
    assert collect_sorted(result_df, "fila", "status") == [
        (1, "no_header"),
        (3, "ok"),
        (5, "ok"),
    ]


def test_mixed_format_load_overwrites_tables_and_reports_every_file(
    spark, tmp_path, warehouse
):
    drop_dir = tmp_path / "drops"
    suppliers_df = make_df(SUPPLIERS, schemas.SUPPLIERS)
    write_workbook(
        drop_dir / "_a.XLSX", {"sales": [HEADER_ROW, sale_row(1), sale_row(2, "soon")]}
    )
    write_workbook(
        drop_dir / "c.xlsx",
        {"sales": [HEADER_ROW, sale_row(3), sale_row(4, name="Sal")]},
    )
    records = [
        f"{sale_id},2024-01-02 08:00:00,Pan,Bakery,1,1,1,2" for sale_id in (1, 2, 3)
    ]
    (drop_dir / "b.csv").write_text("\n".join([HEADER, *records, "cut,off"]))
    (drop_dir / "d.xlsx").write_text("not a workbook")
    (drop_dir / "e.xlsx").touch()
    (drop_dir / "f.pdf").write_text("an invoice")

    previous_df = make_df([make_raw_line(1, 99)], schemas.RAW_SALES)
    load.load_sales(warehouse, previous_df, suppliers_df, database="mixed")
    load.load_files(str(drop_dir), suppliers_df, warehouse, database="mixed")
    assert collect_sorted(
        spark.table("mixed.fact_ventas"), "venta_id", "producto_id"
    ) == [
        (1, 1),
        (3, 2),
        (4, 3),
    ]
    assert collect_sorted(warehouse.read(SALES_EXTRACT), "producto") == [
        ("Pan",),
        ("Sal",),
        ("Té",),
    ]
    assert collect_sorted(
        warehouse.read(load.VALIDATED_SALES), "archivo", "venta_id", "reason"
    ) == [
        ("_a.XLSX", 1, None),
        ("_a.XLSX", 2, "bad_time"),
        ("b.csv", 3, None),
        ("c.xlsx", 4, None),
    ]
    assert collect_sorted(warehouse.read(ingest.FILE_OUTCOMES)) == [
        ("_a.XLSX", "read", 2, 0),
        ("b.csv", "read", 3, 1),
        ("c.xlsx", "read", 2, 0),
        ("d.xlsx", "damaged", 0, 0),
        ("e.xlsx", "empty", 0, 0),
        ("f.pdf", "unsupported", 0, 0),
    ]


def test_folder_and_table_sources_produce_same_raw_sales(
    spark, data_dir, tmp_path, warehouse
):
    tables = Tables(spark, str(data_dir / "sf0.01"))
    drop_dir = tmp_path / "drops"
    drop_dir.mkdir()
    for _, name, content in listed(tables.workbooks):
        (drop_dir / name).write_bytes(content)
    for _, name, _, text in collect_sorted(tables.csv_lines):
        with (drop_dir / name).open("ab") as file:
            file.write(f"{text}\n".encode())
    from_folder, from_tables = (
        collect_sorted(ingest.ingest_files(source, warehouse).drop("recibido"))
        for source in (
            str(drop_dir),
            IncomingFiles.in_tables(tables.csv_lines, tables.workbooks),
        )
    )
    assert from_folder == from_tables
    assert {row[-1].rpartition(".")[2] for row in from_folder} == {
        "csv",
        "xlsx",
        "XLSX",
    }


def test_loaded_sales_record_source_file_of_first_occurrence(spark, tmp_path):
    def make_workbook_bytes(*rows):
        write_workbook(tmp_path / "book.xlsx", {"sales": [HEADER_ROW, *rows]})
        return (tmp_path / "book.xlsx").read_bytes()

    table_rows = {
        RAW_SALES: [make_raw_line(1, 99, producto="Earlier")],
        CSV_LINES: [(7, "b", 1, "2,2024-01-01 07:05:00,Pan,Bakery,1,1,1,2")],
        WORKBOOKS: [
            (1, "b", make_workbook_bytes(sale_row(2), sale_row("", name="Pan"))),
            (3, "a", make_workbook_bytes(sale_row(1, name="Later copy"))),
            (2, "a", make_workbook_bytes(sale_row(1))),
        ],
    }
    sale_time = datetime(2024, 1, 1, 7, 5)
    assert collect_sorted(
        etl_folder_run(spark, write_tables(tmp_path, table_rows))
    ) == [
        (None, sale_time, 2, 2, 4.2, "Pan", "Drinks", "b"),
        (1, sale_time, 1, 2, 4.2, "Té", "Drinks", "a"),
        (2, sale_time, 2, 1, 1.0, "Pan", "Bakery", "b"),
    ]
