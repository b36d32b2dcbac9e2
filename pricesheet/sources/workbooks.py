"""Excel workbooks (.xlsx): read uploaded workbooks into header and cell tables, and write sheets
out as workbooks.

Uploads are listed in a table: which sheet, which file below the folder, which
worksheet in it. Each task opens its files where they lie, on any file system
that pyarrow knows, and streams the named worksheet's XML, so neither a file's
content nor a whole sheet is shuffled or held in memory. Every file is decoded
once, into a table that headers and cells are both read from. The first row
holds the headers; body rows are numbered from 1 below it. Shared strings, inline
strings, formula results and booleans are read as text; error cells are empty.
"""

from __future__ import annotations

import posixpath
import re
import uuid
import zipfile
from collections.abc import Iterator
from functools import cache
from itertools import chain, groupby, islice
from urllib.parse import quote
from xml.etree.ElementTree import iterparse
from xml.sax.saxutils import quoteattr, unescape

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_NS_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_NS_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_NS_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_COLUMN_LETTERS = re.compile(r"[A-Z]+")
# Characters that XML cannot hold are written as _xHHHH_; text that looks like that has its first _ written so.
_ESCAPED = re.compile(r"_x([0-9A-Fa-f]{4})_")
_TO_ESCAPE = re.compile(r"[\x00-\x08\x0b-\x1f\ufffe\uffff]|_(?=x[0-9A-Fa-f]{4}_)")

CELL_SCHEMA = "sheet_id long, row_no long, col_no int, cell string"
UPLOAD_SCHEMA = "sheet_id long, path string, sheet_name string, first_row long"
# A long sheet goes on in further workbooks well before a worksheet is full, so that several tasks write and read it.
ROWS_PER_WORKBOOK = 50_000
_BATCH = 20_000
_CHUNK = 1 << 20

# How spreadsheet programs usually write a worksheet. Rows of this form are read with these patterns, many
# times faster than through an XML parser, which reads all others.
_PLAIN_START = re.compile(rf'(?:<\?xml version="1.0" encoding="UTF-8"[^<>]*>)?\s*<worksheet xmlns="{_NS_MAIN[1:-1]}"[^!]*<sheetData>', re.I)
_PLAIN_ROW = re.compile(r"<row(?: [^<>]*[^<>/])?>|</row>")
_PLAIN_CELL = re.compile(
    r'<c r="([A-Z]+)([0-9]+)"(?: s="[0-9]+")?(?: t="([A-Za-z]+)")?>(?:<is><t(?: xml:space="preserve")?>|<v>)([^<]*)(?:</t></is>|</v>)</c>'
)


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``folder`` (a path or URI) and its path there."""
    scheme, colon, rest = folder.partition(":")
    if not colon or scheme == "file":
        return fs.LocalFileSystem(), "/" + (rest if colon else folder).strip("/")
    return fs.FileSystem.from_uri(f"{scheme}:{quote(rest.rstrip('/'))}")


@cache
def column_index(letters: str) -> int:
    """0-based column number of spreadsheet column letters (A is 0, Z is 25, AA is 26)."""
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


@cache
def column_letters(index: int) -> str:
    """Spreadsheet column letters of a 0-based column number."""
    out = ""
    index += 1
    while index:
        index, rem = divmod(index - 1, 26)
        out = chr(65 + rem) + out
    return out


def _sheet_part(zf: zipfile.ZipFile, sheet_name: str) -> str | None:
    with zf.open("xl/workbook.xml") as f:
        rid = None
        for _, el in iterparse(f):
            if el.tag == f"{_NS_MAIN}sheet" and el.get("name") == sheet_name:
                rid = el.get(f"{_NS_REL}id")
                break
    if rid is None:
        return None
    with zf.open("xl/_rels/workbook.xml.rels") as f:
        for _, el in iterparse(f):
            if el.tag == f"{_NS_PKG_REL}Relationship" and el.get("Id") == rid:
                target = el.get("Target")
                return target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
    return None


def _plain_text(el) -> str:
    """The text of a string item, its formatted runs joined; reading aids beside it are left out."""
    parts = [el, *el.findall(f"{_NS_MAIN}r")]
    text = "".join(t.text or "" for part in parts for t in part.findall(f"{_NS_MAIN}t"))
    return _unescaped(text)


def _unescaped(text: str) -> str:
    return _ESCAPED.sub(lambda m: chr(int(m[1], 16)), text) if "_x" in text else text


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in zf.namelist():
        return []
    out = []
    with zf.open("xl/sharedStrings.xml") as f:
        for _, el in iterparse(f):
            if el.tag == f"{_NS_MAIN}si":
                out.append(_plain_text(el))
                el.clear()
    return out


def _value_text(kind: str | None, value: str | None, shared: list[str]) -> str | None:
    if not value or kind == "e":
        return None
    if kind == "s":
        return shared[int(value)]
    if kind == "b":
        return "True" if value == "1" else "False"
    return value


def _cell_text(el, shared: list[str]) -> str | None:
    kind = el.get("t")
    if kind == "inlineStr":
        item = el.find(f"{_NS_MAIN}is")
        return None if item is None else _plain_text(item)
    return _value_text(kind, el.findtext(f"{_NS_MAIN}v"), shared)


def _parsed_cells(file, shared: list[str]) -> Iterator[tuple[int, int, str]]:
    """The filled cells of any worksheet part."""
    row, col, body = -1, -1, None
    for event, el in iterparse(file, ("start", "end")):
        if event == "start":
            if el.tag == f"{_NS_MAIN}row":
                row, col = int(el.get("r") or row + 2) - 1, -1
            elif el.tag == f"{_NS_MAIN}sheetData":
                body = el
        elif el.tag == f"{_NS_MAIN}c":
            letters = _COLUMN_LETTERS.match(el.get("r") or "")
            col = column_index(letters[0]) if letters else col + 1
            text = _cell_text(el, shared)
            if text:
                yield row, col, text
        elif el.tag == f"{_NS_MAIN}row":
            body.clear()


def _plain_cells(xml: str, shared: list[str]) -> list[tuple[int, int, str]] | None:
    """The filled cells of whole rows, or None if anything in them isn't of the usual form."""
    found = _PLAIN_CELL.findall(xml)
    # Every tag must belong to a row or to a cell that was found; a cell has four, an inline string two more.
    if xml.count("<") != 4 * len(found) + 2 * xml.count("<is>") + len(_PLAIN_ROW.findall(xml)) or "&#" in xml or "\r" in xml:
        return None
    cells = []
    for letters, row, kind, text in found:
        if "&" in text:
            text = unescape(text, {"&quot;": '"', "&apos;": "'"})
        text = _unescaped(text) if kind == "inlineStr" else _value_text(kind, text, shared)
        if text:
            cells.append((int(row) - 1, column_index(letters), text))
    return cells


def _plain_batches(file, shared: list[str]) -> Iterator[list[tuple[int, int, str]] | None]:
    """The filled cells of a worksheet part in batches, and None at the first rows of another form."""
    rest, started = b"", False
    while chunk := file.read(_CHUNK):
        rest += chunk
        if not started:
            start = rest.find(b"<sheetData>") + len(b"<sheetData>")
            if not _PLAIN_START.fullmatch(rest[:start].decode(errors="replace")):
                break
            rest, started = rest[start:], True
        whole, closing, after = rest.rpartition(b"</row>")
        if closing:
            cells = _plain_cells((whole + closing).decode(), shared)
            if cells is None:
                break
            yield cells
            rest = after
    else:
        if rest.lstrip().startswith(b"</sheetData>"):
            return
    yield None


def _cell_batches(file, sheet_name: str) -> Iterator[list[tuple[int, int, str]]]:
    with zipfile.ZipFile(file) as zf:
        part = _sheet_part(zf, sheet_name)
        if part is None:
            raise ValueError(f"the workbook has no worksheet named {sheet_name!r}")
        shared = _shared_strings(zf)
        given = 0
        with zf.open(part) as f:
            for cells in _plain_batches(f, shared):
                if cells is None:
                    break
                given += len(cells)
                yield cells
            else:
                return
        with zf.open(part) as f:
            others = islice(_parsed_cells(f, shared), given, None)
            while cells := list(islice(others, _BATCH)):
                yield cells


def decode_workbook(file, sheet_name: str) -> Iterator[tuple[int, int, str]]:
    """Yield ``(row, col, text)`` of the named worksheet, rows and columns 0-based, empty cells skipped.

    Rows and cells that don't say where they are follow the one before.
    """
    return chain.from_iterable(_cell_batches(file, sheet_name))


def _sheet_records(file, sheet_name: str, first_row: int) -> Iterator[tuple[list, list, list]]:
    """Row numbers, columns and texts in batches: headers without a row number; each column without a header gives a null one."""
    headed, width = set(), 0
    for cells in _cell_batches(file, sheet_name):
        if cells:
            rows, cols, texts = zip(*cells)
            width = max(width, max(cols) + 1)
            headed.update(col for row, col in zip(rows, cols) if row == 0)
            yield [first_row + row if row else None for row in rows], cols, texts
    unnamed = [col for col in range(width) if col not in headed]
    yield [None] * len(unnamed), unnamed, [None] * len(unnamed)


def _decode_batches(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = open_folder(folder)
        for upload in chain.from_iterable(batch.to_pylist() for batch in batches):
            with files.open_input_file(f"{base}/{upload['path']}") as file:
                for rows, cols, texts in _sheet_records(file, upload["sheet_name"], upload["first_row"]):
                    columns = [pa.repeat(pa.scalar(upload["sheet_id"], pa.int64()), len(rows)), pa.array(rows, pa.int64()), pa.array(cols, pa.int32()), pa.array(texts, pa.string())]
                    yield pa.RecordBatch.from_arrays(columns, ["sheet_id", "row_no", "col_no", "cell"])

    return run


def read_workbooks(spark: SparkSession, folder: str, uploads: DataFrame, decoded: str) -> tuple[DataFrame, DataFrame]:
    """Decode the workbooks that ``uploads`` lists, once, into a table at the new path ``decoded``.

    ``uploads`` has one row per workbook: ``sheet_id``, ``path`` below ``folder``,
    ``sheet_name`` and ``first_row``, the number of body rows in earlier workbooks
    when a long sheet goes on in several (else 0). A missing file or worksheet
    stops the job. Returns ``(sheet_headers, sheet_cells)``; a column without a
    header text has a null header.
    """
    # Few small rows stand for much work, so their number of tasks is set and not left to their size.
    tasks = spark.sparkContext.defaultParallelism * 4
    listed = uploads.select("sheet_id", "path", "sheet_name", "first_row").repartition(tasks)
    listed.mapInArrow(_decode_batches(folder), CELL_SCHEMA).write.parquet(decoded)
    records = spark.read.schema(CELL_SCHEMA).parquet(decoded)
    headers = records.filter(F.col("row_no").isNull()).select("sheet_id", "col_no", F.col("cell").alias("header"))
    # A column unnamed in one workbook of a sheet may be named in another.
    headers = headers.groupBy("sheet_id", "col_no").agg(F.max("header").alias("header"))
    return headers, records.filter(F.col("row_no").isNotNull())


_XML = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
_OFFICE = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_PARTS = "application/vnd.openxmlformats-officedocument.spreadsheetml"
_SHEET_START = f'{_XML}<worksheet xmlns="{_NS_MAIN[1:-1]}"><sheetData>'
_SHEET_END = "</sheetData></worksheet>"


def _package_parts(sheet_names: list[str]) -> dict[str, str]:
    """The parts of a workbook that say which worksheets it has, by their place in the archive."""
    numbered = list(enumerate(sheet_names, 1))
    relations = f'{_XML}<Relationships xmlns="{_NS_PKG_REL[1:-1]}">'
    return {
        "[Content_Types].xml": f'{_XML}<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
        '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
        f'<Override PartName="/xl/workbook.xml" ContentType="{_PARTS}.sheet.main+xml"/>'
        + "".join(f'<Override PartName="/xl/worksheets/sheet{i}.xml" ContentType="{_PARTS}.worksheet+xml"/>' for i, _ in numbered)
        + "</Types>",
        "_rels/.rels": f'{relations}<Relationship Id="rId1" Type="{_OFFICE}/officeDocument" Target="xl/workbook.xml"/></Relationships>',
        "xl/workbook.xml": f'{_XML}<workbook xmlns="{_NS_MAIN[1:-1]}" xmlns:r="{_OFFICE}"><sheets>'
        + "".join(f'<sheet name={quoteattr(name)} sheetId="{i}" r:id="rId{i}"/>' for i, name in numbered)
        + "</sheets></workbook>",
        "xl/_rels/workbook.xml.rels": relations
        + "".join(f'<Relationship Id="rId{i}" Type="{_OFFICE}/worksheet" Target="worksheets/sheet{i}.xml"/>' for i, _ in numbered)
        + "</Relationships>",
    }


def _xml_text(texts: pa.Array) -> pa.Array:
    """Texts as they stand in an XML part."""
    odd = pc.match_substring_regex(texts, r"[\x00-\x08\x0b-\x1f\x{fffe}\x{ffff}]|_x[0-9A-Fa-f]{4}_")
    if pc.any(odd).as_py():
        written = [_TO_ESCAPE.sub(lambda m: f"_x{ord(m[0]):04X}_", text) for text in texts.filter(odd).to_pylist()]
        texts = pc.replace_with_mask(texts, odd, pa.array(written, texts.type))
    for character, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
        texts = pc.replace_substring(texts, character, entity)
    return texts


def _sheet_xml(batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
    """The rows of a worksheet part from its cells (place, col_no, cell) in order. Repeated cells count once."""
    last, row = (-1, -1), -1
    for batch in batches:
        places, cols = (np.concatenate([[before], batch[name].to_numpy()]) for before, name in zip(last, ("place", "col_no")))
        last = (places[-1], cols[-1])
        first = (np.diff(places) != 0) | (np.diff(cols) != 0)
        cells = batch.filter(pc.and_(pa.array(first), pc.fill_null(pc.not_equal(batch["cell"], ""), False)))
        if not len(cells):
            continue
        places = cells["place"].to_numpy()
        opens = pa.array(np.diff(places, prepend=row) != 0)
        numbers = pc.cast(pa.array(places + 1), pa.string())
        columns = cells["col_no"].dictionary_encode()
        letters = pa.array([column_letters(col) for col in columns.dictionary.to_pylist()]).take(columns.indices)
        rows = pc.if_else(opens, pc.binary_join_element_wise('</row><row r="', numbers, '">', ""), "")
        texts = _xml_text(cells["cell"])
        xml = pc.binary_join_element_wise(rows, '<c r="', letters, numbers, '" t="inlineStr"><is><t xml:space="preserve">', texts, "</t></is></c>", "")
        written = pc.binary_join(pa.ListArray.from_arrays([0, len(xml)], xml), "")[0].as_py().encode()
        yield written if row >= 0 else written.removeprefix(b"</row>")
        row = places[-1]
    if row >= 0:
        yield b"</row>"


def write_workbook(file, sheet_name: str, batches: Iterator[pa.RecordBatch]) -> None:
    """Write cells (place, col_no, cell), in order, as the second worksheet of a workbook; the first is empty."""
    cover = "Cover" if sheet_name.strip().lower() != "cover" else "Front"
    with zipfile.ZipFile(file, "w", zipfile.ZIP_DEFLATED, compresslevel=1) as zf:
        for name, xml in _package_parts([cover, sheet_name]).items():
            zf.writestr(name, xml)
        zf.writestr("xl/worksheets/sheet1.xml", _SHEET_START + _SHEET_END)
        with zf.open("xl/worksheets/sheet2.xml", "w", force_zip64=True) as part:
            part.write(_SHEET_START.encode())
            for xml in _sheet_xml(batches):
                part.write(xml)
            part.write(_SHEET_END.encode())


def _by_workbook(batch: pa.RecordBatch) -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
    """The pieces of a sorted batch that go into one workbook each, with its sheet and part."""
    sheets, parts = batch["sheet_id"].to_numpy(), batch["part"].to_numpy()
    ends = np.flatnonzero((np.diff(sheets) != 0) | (np.diff(parts) != 0)) + 1
    for start, end in zip([0, *ends], [*ends, len(batch)]):
        if end > start:
            yield (int(sheets[start]), int(parts[start])), batch.slice(start, end - start)


def _write_batches(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = open_folder(folder)
        pieces = chain.from_iterable(map(_by_workbook, batches))
        for (sheet_id, part), group in groupby(pieces, key=lambda piece: piece[0]):
            cells = (piece for _, piece in group)
            first = next(cells)
            # Headers come first, and they carry the names.
            file_name, sheet_name = first["file_name"][0].as_py(), first["sheet_name"][0].as_py()
            path = f"{sheet_id}/{part}/{file_name}"
            files.create_dir(f"{base}/{sheet_id}/{part}")
            # A task that is run again replaces the file as a whole.
            attempt = f"{base}/{sheet_id}/{part}/{uuid.uuid4().hex}.part"
            with files.open_output_stream(attempt) as file:
                write_workbook(file, sheet_name, chain([first], cells))
            files.move(attempt, f"{base}/{path}")
            yield pa.RecordBatch.from_pylist([{"sheet_id": sheet_id, "path": path, "sheet_name": sheet_name, "first_row": part * ROWS_PER_WORKBOOK}])

    return run


def write_workbooks(sheet_files: DataFrame, sheet_headers: DataFrame, sheet_cells: DataFrame, folder: str) -> DataFrame:
    """Write each sheet as a workbook under its own file name, in a folder of its own below ``folder``.

    Headers go in the first row and body rows below, at their row numbers. Rows
    beyond ``ROWS_PER_WORKBOOK`` go on in a further workbook with the same
    headers. Records are sorted within partitions, so a workbook is streamed by
    one task. Returns the uploads as ``read_workbooks`` takes them.
    """
    part = F.floor((F.col("row_no") - 1) / ROWS_PER_WORKBOOK).cast("long")
    cells = sheet_cells.join(sheet_files.select("sheet_id"), "sheet_id", "left_semi").withColumn("part", part)
    body = cells.select("sheet_id", "part", (F.col("row_no") - F.col("part") * ROWS_PER_WORKBOOK).alias("place"), "col_no", "cell")
    parts = sheet_files.select("sheet_id", "file_name", "sheet_name").join(body.select("sheet_id", "part").distinct(), "sheet_id", "left").fillna(0, "part")
    place = F.lit(0).cast("long").alias("place")
    headers = parts.join(sheet_headers, "sheet_id", "left").select(
        "sheet_id", "part", place, F.coalesce("col_no", F.lit(0)).alias("col_no"), F.col("header").alias("cell"), "file_name", "sheet_name"
    )
    # Set, since a partition's size says little about the work of writing it.
    tasks = sheet_files.sparkSession.sparkContext.defaultParallelism * 4
    records = headers.unionByName(body, allowMissingColumns=True).repartition(tasks, "sheet_id", "part")
    placed = records.sortWithinPartitions("sheet_id", "part", "place", "col_no")
    listed = f"{folder.rstrip('/')}/uploads"
    placed.mapInArrow(_write_batches(folder), UPLOAD_SCHEMA).write.parquet(listed)
    return sheet_files.sparkSession.read.schema(UPLOAD_SCHEMA).parquet(listed)
