"""Reading census sheets out of landed .xlsx workbooks, in parallel across files.

Spark has no workbook source, so each file is decoded on an executor inside
``mapInPandas`` with the standard library (``zipfile`` and ``xml.etree``):
the sheet is found by name through the workbook's relationships, shared
and inline strings are resolved, numeric cells become integers, and a
skipped cell is NULL, as is a number that a column cannot hold. A workbook cannot
be split, so parallelism comes from spreading files over tasks, one file per task
by default. A file that cannot be decoded, such as a damaged or encrypted one, costs
only its own rows, and the validation job flags it.
"""

from __future__ import annotations

import io
import posixpath
import re
import struct
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from itertools import accumulate
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicrate import presets
from civicrate.sources.tables import CENSUS_SCHEMA

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_CELL_REF = re.compile(r"([A-Z]{1,3})(\d*)")

# What decoding a damaged, truncated or encrypted workbook can raise.
UNREADABLE = (zipfile.BadZipFile, zlib.error, struct.error, ET.ParseError, LookupError, ValueError, TypeError,
              AttributeError, EOFError, OSError, RuntimeError)

# The four-digit release year folder in a landed workbook's path.
RELEASE_YEAR_PATTERN = r"/(\d{4})/"


def _column_index(ref: str) -> int:
    letters = _CELL_REF.match(ref).group(1)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{_MAIN}t"))


def _sheet_path(z: zipfile.ZipFile, sheet: str) -> str | None:
    book = ET.fromstring(z.read("xl/workbook.xml"))
    rid = None
    for s in book.iter(f"{_MAIN}sheet"):
        if s.get("name") == sheet:
            rid = s.get(f"{_REL}id")
            break
    if rid is None:
        return None
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for r in rels.iter(f"{_PKG_REL}Relationship"):
        if r.get("Id") == rid:
            target = r.get("Target")
            return target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
    return None


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    root = ET.fromstring(z.read("xl/sharedStrings.xml"))
    return [_text(si) for si in root.iter(f"{_MAIN}si")]


def _cell_value(c, strings: list[str]):
    kind = c.get("t")
    if kind == "inlineStr":
        return _text(c)
    v = c.find(f"{_MAIN}v")
    if v is None or v.text is None:
        return None
    if kind == "s":
        return strings[int(v.text)]
    if kind in ("str", "e"):
        return v.text if kind == "str" else None
    if kind == "b":
        return v.text == "1"
    num = float(v.text)
    return int(num) if num.is_integer() else num


def sheet_rows(content: bytes, sheet: str) -> list[list] | None:
    """All rows of a named sheet as lists positioned by column (None = skipped cell).

    Returns None when the workbook has no sheet of that name.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        path = _sheet_path(z, sheet)
        if path is None or path not in z.namelist():
            return None
        strings = _shared_strings(z)
        root = ET.fromstring(z.read(path))
    rows = []
    for row in root.iter(f"{_MAIN}row"):
        cells: dict[int, object] = {}
        for pos, c in enumerate(row.iter(f"{_MAIN}c")):
            ref = c.get("r")
            cells[_column_index(ref) if ref else pos] = _cell_value(c, strings)
        width = max(cells) + 1 if cells else 0
        rows.append([cells.get(i) for i in range(width)])
    return rows


def _typed(value, spark_type: T.DataType):
    if value is None:
        return None
    if isinstance(spark_type, T.StringType):
        return value if isinstance(value, str) else str(value)
    try:
        number = int(value if isinstance(value, (int, float)) else float(str(value).strip()))
    except (ValueError, OverflowError):
        return None
    return number if -(1 << 63) <= number < 1 << 63 else None


def _decoder(sheet: str, schema: T.StructType, header: Sequence[str] | None):
    names = [f.name for f in schema.fields]

    def frame(path: str, rows: list[list]) -> pd.DataFrame:
        head = [h if isinstance(h, str) else None for h in rows[0]]
        index = {h: i for i, h in enumerate(head) if h is not None}
        out = []
        for r in rows[1:]:
            rec = {"path": path}
            for f in schema.fields:
                i = index.get(f.name)
                rec[f.name] = _typed(r[i] if i is not None and i < len(r) else None, f.dataType)
            out.append(rec)
        result = pd.DataFrame(out, columns=["path", *names])
        for f in schema.fields:
            if not isinstance(f.dataType, T.StringType):
                result[f.name] = result[f.name].astype("Int64")
        return result

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # One output frame per workbook, so memory follows the largest sheet.
        for batch in batches:
            for path, content, length in zip(batch["path"], batch["content"], batch["length"]):
                rows = sound_rows(content, sheet) if length_matches(content, length) else None
                if rows and (header is None or rows[0] == list(header)):
                    yield frame(path, rows)

    return decode


def sound_rows(content: bytes, sheet: str) -> list[list] | None:
    """The sheet's rows, or None if the workbook is damaged or lacks the sheet."""
    try:
        return sheet_rows(bytes(content), sheet)
    except UNREADABLE:
        return None


def length_matches(content: bytes, length: int | None) -> bool:
    """Whether the file has the length that was recorded when it landed."""
    return length is not None and content is not None and int(length) == len(content)


def spread_files(workbooks: DataFrame, n_tasks: int | None = None) -> DataFrame:
    """Deal workbook rows out to tasks in turn, by default one to each.

    The files are numbered from their count in each partition, so contents are read once.
    """
    part = F.spark_partition_id()
    sizes = sorted(workbooks.groupBy(part.alias("part")).count().collect())
    starts = dict(zip((r.part for r in sizes), accumulate((r["count"] for r in sizes), initial=0)))
    total = sum(r["count"] for r in sizes)
    start = F.create_map(*(F.lit(n) for pair in starts.items() for n in pair))[part] if starts else F.lit(0)
    place = start + F.monotonically_increasing_id() % (1 << 33)
    return workbooks.select("path", "content", "length", place.alias("place")) \
        .repartitionById(n_tasks or max(1, total), F.col("place").cast("int")).drop("place")


def read_sheets(workbooks: DataFrame, sheet: str = presets.CENSUS_SHEET,
                schema: T.StructType = CENSUS_SCHEMA, require_header: bool = True,
                n_tasks: int | None = None) -> DataFrame:
    """Rows of the named sheet of every workbook, as ``path`` plus ``schema``'s columns.

    Workbooks that are damaged, whose byte length disagrees with their recorded
    length, that lack the sheet or (with ``require_header``) whose header is not exactly
    the schema's column names in order are skipped, as the validation job
    flags them.
    """
    out_schema = T.StructType([T.StructField("path", T.StringType())] + list(schema.fields))
    header = [f.name for f in schema.fields] if require_header else None
    return spread_files(workbooks, n_tasks).mapInPandas(
        _decoder(sheet, schema, header), out_schema)


def _checker(sheet: str, header: Sequence[str]):
    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for path, content, length in zip(batch["path"], batch["content"], batch["length"]):
                rows = sound_rows(content, sheet)
                has_sheet = rows is not None
                header_ok = bool(rows) and rows[0] == list(header)
                data_rows = len(rows) - 1 if rows else 0
                out.append({"path": path, "has_sheet": has_sheet, "header_ok": header_ok,
                            "data_rows": data_rows, "length_ok": length_matches(content, length)})
            yield pd.DataFrame(out, columns=["path", "has_sheet", "header_ok", "data_rows", "length_ok"])

    return check


def check_workbooks(workbooks: DataFrame, sheet: str = presets.CENSUS_SHEET,
                    header: Sequence[str] = presets.CENSUS_COLUMNS, n_tasks: int | None = None) -> DataFrame:
    """One row per workbook: release year, sheet present, header exact, data rows, length matches."""
    schema = "path string, has_sheet boolean, header_ok boolean, data_rows bigint, length_ok boolean"
    checked = spread_files(workbooks, n_tasks).mapInPandas(
        _checker(sheet, header), schema)
    return checked.select(
        "path", release_year("path").alias("release_year"), "has_sheet", "header_ok", "data_rows", "length_ok")


def release_year(path_col: str = "path"):
    """The four-digit year folder in a workbook path, as int (NULL if absent)."""
    digits = F.regexp_extract(F.col(path_col), RELEASE_YEAR_PATTERN, 1)
    return F.when(digits != "", digits.cast("int"))
