"""Workbooks as people save them: shared strings, blank headers, equal file names, long sheets."""

from __future__ import annotations

import io
import zipfile

import pytest

from pricesheet.sources import workbooks as wb

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_workbooks_round_trip(spark, tmp_path):
    files = spark.createDataFrame([(1, "Prices 2025.xlsx", "Offers "), (2, "Prices 2025.xlsx", "cover"), (3, "Empty.xlsx", "a<&\"'")], "sheet_id long, file_name string, sheet_name string")
    header = [(1, 0, "PIP Code"), (1, 1, None), (1, 3, "Price\t "), (2, 0, "PIP Code")]
    headers = spark.createDataFrame(header, "sheet_id long, col_no int, header string")
    million = wb.ROWS_PER_WORKBOOK
    body = [(1, 1, 0, " 12\r\n\x0b<&>_x000D_ "), (1, 5, 1, "é😀"), (1, million, 3, "1"), (1, million + 1, 3, "2"), (1, 2 * million + 7, 1, " "), (2, 3, 0, "7")]
    cells = spark.createDataFrame(body + body[:2], wb.CELL_SCHEMA)
    folder = f"file:{tmp_path}/new folder"
    uploads = wb.write_workbooks(files, headers, cells, folder)
    assert [r.first_row for r in uploads.where("sheet_id = 1").orderBy("first_row").collect()] == [0, million, 2 * million]
    assert {r.path.rsplit("/", 1)[1] for r in uploads.collect()} == {"Prices 2025.xlsx", "Empty.xlsx"}
    got_headers, got_cells = wb.read_workbooks(spark, folder, uploads, f"{tmp_path}/decoded")
    assert rows(got_cells) == sorted(body, key=repr)
    assert rows(got_headers) == sorted(header + [(1, 2, None)], key=repr)


def workbook(sheet: str, strings: str = "") -> io.BytesIO:
    """A workbook made up for the test, with one worksheet named Offers."""
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w") as zf:
        for name, xml in wb._package_parts(["Offers"]).items():
            zf.writestr(name, xml)
        zf.writestr("xl/worksheets/sheet1.xml", f"<worksheet {MAIN}><sheetData>{sheet}</sheetData></worksheet>")
        zf.writestr("xl/sharedStrings.xml", f"<sst {MAIN}>{strings}</sst>")
    return file


def test_kinds_of_cells():
    strings = "<si><t>plain</t></si><si><r><t>two </t></r><r><t>runs</t></r><rPh><t>aid</t></rPh></si>"
    sheet = (
        '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="C1" t="s"><v>1</v></c></row>'
        '<row><c><v>12.5</v></c><c t="b"><v>1</v></c><c t="e"><v>#N/A</v></c><c t="str"><f>A1</f><v>x</v></c></row>'
    )
    want = [(0, 0, "plain"), (0, 2, "two runs"), (1, 0, "12.5"), (1, 1, "True"), (1, 3, "x")]
    assert list(wb.decode_workbook(workbook(sheet, strings), "Offers")) == want


def test_a_missing_worksheet_is_an_error():
    with pytest.raises(ValueError, match="no worksheet named 'Prices'"):
        list(wb.decode_workbook(workbook(""), "Prices"))


def test_usual_rows_are_read_like_any_others():
    """Rows in the usual form skip the XML parser; a comment, a formula or a character reference needs it."""
    strings = "<si><t>a &amp; b</t></si>"
    usual = (
        '<row r="1" spans="1:3"><c r="A1" t="s"><v>0</v></c><c r="C1" s="4" t="inlineStr"><is><t xml:space="preserve"> &lt;x_x000D_ </t></is></c></row>'
        '<row r="3"><c r="B3"><v>12.5</v></c><c r="C3" t="b"><v>0</v></c><c r="D3" t="e"><v>#N/A</v></c><c r="AA3" t="str"><v>&quot;</v></c></row>'
    )
    want = [(0, 0, "a & b"), (0, 2, " <x\r "), (2, 1, "12.5"), (2, 2, "False"), (2, 26, '"')]
    assert wb._plain_cells(usual, ["a & b"]) == want
    assert list(wb.decode_workbook(workbook(usual, strings), "Offers")) == want
    for other, cell in (("<!-- <c/> -->", []), ('<c r="A4"><f>1+1</f><v>2</v></c>', [(3, 0, "2")]), ('<c r="A4" t="str"><v>&#65;</v></c>', [(3, 0, "A")])):
        rows = f'{usual}<row r="4">{other}</row>'
        assert wb._plain_cells(rows, ["a & b"]) is None
        assert list(wb.decode_workbook(workbook(rows, strings), "Offers")) == want + cell
