"""Raw export files from a landing folder: CSV (any of three encodings, comma or
tab separated) and workbooks (first sheet), every cell read as text.

The readers return one row per data line: ``source_file, row_no, header (cleaned),
cells``, the same shape as the order_export_rows table with its upload's header, so
the conforming jobs bind cells by header name per file and never by position
across files. With ``headers=True`` each file also gives a row 0 without cells, so
that files without any line are seen too. With ``headers="only"`` the header stands
in row 0 alone, which spares large files a copy of it on every line.

A CSV file is first scanned for its encoding and for places between two records,
and is then parsed in ranges of bytes, each in a task of its own. A workbook is a
zip archive, which cannot be split; it is parsed in one task, row by row.
"""

from __future__ import annotations

import codecs
import csv
import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from itertools import chain
from xml.etree import ElementTree

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import clean_headers
from ..session import ship_package

BLOCK_BYTES = 1024 * 1024
RANGE_BYTES = 32 * BLOCK_BYTES
ROWS_AT_ONCE = 10_000
ENCODINGS = ["utf-8", "gb18030", "latin-1"]
RANGE_SCHEMA = "source_file string, encoding string, delimiter string, header array<string>, begin long, end long, first_row long"
LINES_SCHEMA = "source_file string, row_no int, header array<string>, cells array<string>"


def _open(path: str):
    """Open a file named by a Spark path (file:, hdfs:, s3a: ...) for reading bytes from any place."""
    from pyarrow import fs

    filesystem, inner = fs.FileSystem.from_uri(path if "://" in path else "file://" + path.removeprefix("file:"))
    return filesystem.open_input_file(inner)


def file_encoding(blocks) -> str:
    """The first encoding that all blocks of a file decode in."""
    decoders = {name: codecs.getincrementaldecoder(name)() for name in ENCODINGS}
    for block in blocks:
        for name in list(decoders):
            try:
                decoders[name].decode(block)
            except UnicodeDecodeError:
                del decoders[name]
    for name, decoder in decoders.items():
        try:
            decoder.decode(b"", final=True)
            return name
        except UnicodeDecodeError:
            continue
    return ENCODINGS[-1]


def record_ranges(blocks, most: int = RANGE_BYTES) -> list[tuple[int, int, int]]:
    """Cut a CSV file between records: ``begin, end, first_row`` of stretches of about ``most`` bytes.

    A line feed ends a record where the quotes before it come in pairs; none of the
    encodings uses the bytes of a quote or a line feed within another character.
    Rows are numbered from the header, which is 0; empty lines are none.
    """
    cuts, at, open_quote, record, rows, before = [(0, 0)], 0, 0, 0, 0, b""
    for block in blocks:
        data = np.frombuffer(before + block, np.uint8)[len(before) :]
        within = (np.cumsum(data == ord('"')) + open_quote) % 2
        ends = np.flatnonzero((data == ord("\n")) & (within == 0))
        if len(ends):
            lengths = np.diff(ends, prepend=record - at - 1) - 1
            returns = np.where(ends > 0, data[ends - 1], before[-1] if before else 0) == ord("\r")
            rows += int(np.count_nonzero(lengths > returns))
            record = at + int(ends[-1]) + 1
            if record - cuts[-1][0] >= most:
                cuts.append((record, rows))
        open_quote, at, before = int(within[-1]), at + len(data), block[-1:]
    stops = [begin for begin, _ in cuts[1:]] + [at]
    return [(begin, end, row) for (begin, row), end in zip(cuts, stops, strict=True) if end > begin or not begin]


def _blocks(stream) -> Iterator[bytes]:
    return iter(lambda: stream.read(BLOCK_BYTES), b"")


def csv_layout(path: str) -> list[tuple]:
    """Each range of a CSV file with the file's encoding, delimiter and header."""
    with _open(path) as stream:
        encoding = file_encoding(_blocks(stream))
    encoding = "utf-8-sig" if encoding == "utf-8" else encoding
    with _open(path) as stream:
        ranges = record_ranges(_blocks(stream))
    with _open(path) as stream:
        text = io.TextIOWrapper(stream, encoding, newline="")
        first = text.readline()
        delimiter = "\t" if first.count("\t") > first.count(",") else ","
        text.seek(0)
        csv.field_size_limit(2**31 - 1)
        header = next(csv.reader(text, delimiter=delimiter), [])
    return [(path, encoding, delimiter, header, *cut) for cut in ranges]


def csv_rows(path: str, encoding: str, delimiter: str, begin: int, end: int) -> Iterator[list[str]]:
    """The records of one range of a CSV file, empty lines left out."""
    with _open(path) as stream:
        stream.seek(begin)
        text = io.TextIOWrapper(io.BytesIO(stream.read(end - begin)), encoding, newline="")
    csv.field_size_limit(2**31 - 1)
    return filter(None, csv.reader(text, delimiter=delimiter))


def _in_parts(path: str, header: list, rows: Iterator[list], first: int, once: bool) -> Iterator[pd.DataFrame]:
    """Numbered rows of one file as frames of bounded length; row 0 stands for the header, and has it alone if ``once``."""
    part = []
    for row_no, cells in enumerate(rows, first):
        part.append((path, row_no, None if once and row_no else header, cells if row_no else None))
        if len(part) == ROWS_AT_ONCE:
            yield pd.DataFrame(part, columns=["source_file", "row_no", "header", "cells"])
            part = []
    if part:
        yield pd.DataFrame(part, columns=["source_file", "row_no", "header", "cells"])


def _files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    ship_package(spark)
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).option("recursiveFileLookup", "true").load(folder)
    return files.select(F.col("path").alias("source_file"))


def _lines(found: DataFrame, headers: bool | str) -> DataFrame:
    return found if headers else found.where("row_no > 0")


def read_csv_exports(spark: SparkSession, folder: str, pattern: str = "*.csv", headers: bool | str = False) -> DataFrame:
    """Every data line of every CSV export in ``folder`` as (source_file, row_no, header, cells)."""

    def layouts(batches):
        for pdf in batches:
            for path in pdf["source_file"]:
                yield pd.DataFrame(csv_layout(path), columns=[c.split()[0] for c in RANGE_SCHEMA.split(", ")])

    def parse(batches):
        for pdf in batches:
            for r in pdf.itertuples():
                yield from _in_parts(r.source_file, r.header, csv_rows(r.source_file, r.encoding, r.delimiter, r.begin, r.end), r.first_row, headers == "only")

    # Ranges of one large file are dealt out anew, or one task would parse them all. The number of
    # tasks is given, since Spark would merge them by the size of the ranges' few columns, not of the files.
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    ranges = _files(spark, folder, pattern).mapInPandas(layouts, RANGE_SCHEMA).withColumn("header", clean_headers(F.col("header")))
    ranges = ranges.repartition(tasks, "source_file", "begin")
    return _lines(ranges.mapInPandas(parse, LINES_SCHEMA), headers)


_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{_NS}t"))


def first_sheet(zf: zipfile.ZipFile) -> str | None:
    """The archive's member with the sheet that the workbook lists first."""
    sheet = ElementTree.fromstring(zf.read("xl/workbook.xml")).find(f"{_NS}sheets/{_NS}sheet")
    if sheet is None:
        return None
    for link in ElementTree.fromstring(zf.read("xl/_rels/workbook.xml.rels")):
        if link.get("Id") == sheet.get(_REL):
            return posixpath.normpath(posixpath.join("/xl", link.get("Target"))).lstrip("/")
    return None


def workbook_rows(file) -> Iterator[list]:
    """Rows of the first sheet of an .xlsx file as lists of text (numbers as written), one at a time."""
    with zipfile.ZipFile(file) as zf:
        sheet = first_sheet(zf)
        if sheet is None:
            return
        shared = []
        if "xl/sharedStrings.xml" in zf.namelist():
            shared = [_text(si) for si in ElementTree.fromstring(zf.read("xl/sharedStrings.xml")).findall(f"{_NS}si")]
        with zf.open(sheet) as xml:
            for _, row in ElementTree.iterparse(xml):
                if row.tag != f"{_NS}row":
                    continue
                values = {}
                for cell in row.findall(f"{_NS}c"):
                    ref = _CELL_REF.match(cell.get("r", ""))
                    v, kind = cell.find(f"{_NS}v"), cell.get("t")
                    text = _text(cell) if kind == "inlineStr" else None if v is None else v.text
                    values[_column_index(ref.group(1)) if ref else len(values)] = shared[int(text)] if kind == "s" and text else text
                yield [values.get(i) for i in range(max(values, default=-1) + 1)]
                row.clear()


def read_workbook_exports(spark: SparkSession, folder: str, pattern: str = "*.xlsx", headers: bool | str = False) -> DataFrame:
    """Every data line of the first sheet of every workbook, first row as header.

    Cells are text as stored; date cells stay spreadsheet serials, which the
    order-day parser reads. The work spreads over files.
    """

    def parse(batches):
        for pdf in batches:
            for path in pdf["source_file"]:
                with _open(path) as file:
                    rows = workbook_rows(file)
                    header = next(rows, None)
                    if header is not None:
                        yield from _in_parts(path, ["" if h is None else h for h in header], chain([header], rows), 0, headers == "only")

    found = _files(spark, folder, pattern).mapInPandas(parse, LINES_SCHEMA)
    return _lines(found.withColumn("header", clean_headers(F.col("header"))), headers)


def read_exports(spark: SparkSession, folder: str, headers: bool | str = True) -> DataFrame:
    """CSV files and workbooks together, each with its row 0, and ``file_name`` without the folder."""
    found = read_csv_exports(spark, folder, headers=headers).unionByName(read_workbook_exports(spark, folder, headers=headers))
    return found.withColumn("file_name", F.regexp_extract("source_file", "[^/]*$", 0))
