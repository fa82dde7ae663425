"""Landed ZIP archives of spreadsheet workbooks.

Spark lists and reads the landing area as binary files (``path``,
``content``). Unpacking an archive and decoding a workbook are
per-file work with no Spark equivalent, so they run in ``mapInPandas`` and
``mapInArrow``:
archives are spread over tasks first, each task unpacks its own archives,
and workbooks are decoded in parallel, one member at a time. No workbook
library is needed: an .xlsx file is a ZIP of XML parts, read here with
``zipfile`` and ``xml.etree`` streaming.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from datetime import datetime, timedelta
from xml.etree import ElementTree as ET

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstar.schemas import RAW_COLUMNS, RAW_SCHEMA
from tillstar.session import ship_package

# Unpacked members; ``error`` is set (and the content null) for one that cannot be
# unpacked. An archive that cannot be opened is one such row without a member.
MEMBER_SCHEMA = T.StructType(
    [
        T.StructField("archive", T.StringType()),
        T.StructField("member", T.StringType()),
        T.StructField("stem", T.StringType()),
        T.StructField("content", T.BinaryType()),
        T.StructField("error", T.StringType()),
    ]
)

# Decoded workbook rows; ``error`` is set (and the values null) on the one
# row reported for a member that is not a readable workbook.
DECODED_SCHEMA = T.StructType(
    [
        T.StructField("archive", T.StringType()),
        T.StructField("member", T.StringType()),
        T.StructField("row_no", T.LongType()),
        *RAW_SCHEMA.fields,
        T.StructField("error", T.StringType()),
    ]
)

WORKBOOK_SUFFIX = ".xlsx"

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
# Spreadsheet serial day numbers count from this day.
_EPOCH = datetime(1899, 12, 30)
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")


def _stem(name: str) -> str:
    base = posixpath.basename(name)
    return base.rsplit(".", 1)[0] if "." in base else base


def _reason(error: Exception) -> str:
    return f"{type(error).__name__}: {error}"


def _archive_rows(path: str, content: bytes) -> Iterator[dict]:
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as z:
            members = [info for info in z.infolist() if not info.is_dir()]
            for info in members:
                row = {"archive": path, "member": info.filename, "stem": _stem(info.filename)}
                try:
                    row["content"] = z.read(info)
                except Exception as e:  # damaged, encrypted or packed in an unknown way
                    row["error"] = _reason(e)
                yield row
    except Exception as e:  # truncated, or no archive at all
        yield {"archive": path, "error": _reason(e)}


def _expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            for row in _archive_rows(path, content):
                yield pd.DataFrame([row], columns=MEMBER_SCHEMA.fieldNames(), dtype=object)


def zip_files(landed: DataFrame) -> DataFrame:
    """Landed rows whose path ends in .zip, spread one archive per task."""
    zips = landed.where(F.col("path").endswith(".zip")).select("path", "content")
    return zips.repartition("path")


def _python_ready(df: DataFrame) -> DataFrame:
    ship_package(df.sparkSession)
    return df


def unpacked(landed: DataFrame) -> DataFrame:
    """Every member of every landed .zip, with the reason for those that cannot be
    unpacked. A damaged member or archive does not stop the others."""
    return _python_ready(zip_files(landed)).mapInPandas(_expand, MEMBER_SCHEMA)


def archive_members(landed: DataFrame) -> DataFrame:
    """One row per readable file member of every landed .zip: archive path, member
    name, member stem and the member's uncompressed bytes."""
    return unpacked(landed).where(F.col("error").isNull()).drop("error")


# -- workbook decoding ---------------------------------------------------------


def _col_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def _text_of(el) -> str:
    """Concatenated text of <t> runs, skipping phonetic hints."""
    parts = []
    for node in el.iter():
        if node.tag == _MAIN + "rPh":
            continue
        if node.tag == _MAIN + "t" and node.text:
            parts.append(node.text)
    return "".join(parts)


def _shared_strings(z: zipfile.ZipFile, path: str) -> list[str]:
    if path not in z.namelist():
        return []
    out = []
    with z.open(path) as f:
        for _, el in ET.iterparse(f):
            if el.tag == _MAIN + "si":
                out.append(_text_of(el))
                el.clear()
    return out


def _first_sheet_and_strings(z: zipfile.ZipFile) -> tuple[str, str]:
    """Paths of the first sheet in workbook order and of the shared strings."""
    workbook = ET.fromstring(z.read("xl/workbook.xml"))
    sheets = workbook.find(_MAIN + "sheets")
    if sheets is None or len(sheets) == 0:
        raise ValueError("workbook has no sheets")
    rid = sheets[0].get(_REL + "id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.iter(_PKG_REL + "Relationship")}
    strings = "xl/sharedStrings.xml"
    for r in rels.iter(_PKG_REL + "Relationship"):
        if r.get("Type", "").endswith("/sharedStrings"):
            strings = _resolve(r.get("Target"))
    if rid not in targets:
        raise ValueError("first sheet has no part")
    return _resolve(targets[rid]), strings


def _resolve(target: str) -> str:
    return target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))


def _cell_value(c, strings: list[str]):
    """A cell as ('n', float) for numbers or ('s', str) for text; None if empty."""
    t = c.get("t", "n")
    if t == "inlineStr":
        is_ = c.find(_MAIN + "is")
        return ("s", _text_of(is_)) if is_ is not None else None
    v = c.find(_MAIN + "v")
    if v is None or v.text is None:
        return None
    if t == "s":
        return ("s", strings[int(v.text)])
    if t in ("str", "e"):
        return ("s", v.text)
    if t == "b":
        return ("n", float(v.text))
    return ("n", float(v.text))


def _as_code(cell) -> str | None:
    if cell is None:
        return None
    kind, v = cell
    if kind == "n":
        return str(int(v)) if float(v).is_integer() else repr(v)
    return v


def _as_text(cell) -> str | None:
    if cell is None:
        return None
    kind, v = cell
    return _as_code(cell) if kind == "n" else v


def _as_double(cell) -> float | None:
    if cell is None:
        return None
    kind, v = cell
    if kind == "n":
        return v
    try:
        return float(v)
    except ValueError:
        return None


def _as_timestamp(cell) -> datetime | None:
    if cell is None:
        return None
    kind, v = cell
    if kind == "n":
        micros = round(v * 86400.0) * 1_000_000
        return _EPOCH + timedelta(microseconds=micros)
    try:
        return datetime.fromisoformat(v.strip())
    except ValueError:
        return None


_CONVERT = {
    "InvoiceNo": _as_code,
    "StockCode": _as_code,
    "Description": _as_text,
    "Quantity": _as_double,
    "InvoiceDate": _as_timestamp,
    "UnitPrice": _as_double,
    "CustomerID": _as_double,
    "Country": _as_text,
}


def decode_workbook(content: bytes) -> Iterator[tuple[int, dict]]:
    """(sheet row number, values) for each data row of the first sheet; the
    first row names the columns. Raises on anything that is not a workbook."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        sheet, strings_path = _first_sheet_and_strings(z)
        strings = _shared_strings(z, strings_path)
        header: dict[int, str] | None = None
        with z.open(sheet) as f:
            for _, el in ET.iterparse(f):
                if el.tag != _MAIN + "row":
                    continue
                cells: dict[int, tuple] = {}
                for pos, c in enumerate(el.findall(_MAIN + "c"), start=1):
                    ref = c.get("r")
                    m = _CELL_REF.match(ref) if ref else None
                    idx = _col_index(m.group(1)) if m else pos
                    val = _cell_value(c, strings)
                    if val is not None:
                        cells[idx] = val
                row_no = int(el.get("r")) if el.get("r") else None
                el.clear()
                if header is None:
                    header = {i: _as_text(v) for i, v in cells.items()}
                    continue
                values = {name: None for name in RAW_COLUMNS}
                for i, name in header.items():
                    if name in _CONVERT:
                        values[name] = _CONVERT[name](cells.get(i))
                yield row_no, values
        if header is None:
            raise ValueError("first sheet is empty")


# Arrow layout of DECODED_SCHEMA; a zone-less microsecond timestamp is
# Spark's timestamp_ntz.
_DECODED_ARROW = pa.schema(
    [
        ("archive", pa.string()),
        ("member", pa.string()),
        ("row_no", pa.int64()),
        ("InvoiceNo", pa.string()),
        ("StockCode", pa.string()),
        ("Description", pa.string()),
        ("Quantity", pa.float64()),
        ("InvoiceDate", pa.timestamp("us")),
        ("UnitPrice", pa.float64()),
        ("CustomerID", pa.float64()),
        ("Country", pa.string()),
        ("error", pa.string()),
    ]
)


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cols = batch.to_pydict()
        for archive, member, content, error in zip(cols["archive"], cols["member"], cols["content"], cols["error"]):
            if error is not None:
                yield pa.RecordBatch.from_pylist([{"archive": archive, "member": member, "error": error}], schema=_DECODED_ARROW)
                continue
            rows = []
            try:
                for row_no, values in decode_workbook(content):
                    rows.append({"archive": archive, "member": member, "row_no": row_no, **values, "error": None})
            except Exception as e:  # any failure means "not a readable workbook"
                rows = [{"archive": archive, "member": member, "error": _reason(e)}]
            yield pa.RecordBatch.from_pylist(rows, schema=_DECODED_ARROW)


def decode_members(members: DataFrame) -> DataFrame:
    """Decode every unpacked .xlsx member into rows, plus one error row per unreadable
    member or archive. Members are spread over tasks by name before decoding."""
    wanted = F.col("member").isNull() | F.col("member").endswith(WORKBOOK_SUFFIX)
    books = members.where(wanted).select("archive", "member", "content", "error")
    return _python_ready(books.repartition("archive", "member")).mapInArrow(_decode, DECODED_SCHEMA)


def workbook_rows(decoded: DataFrame) -> DataFrame:
    """Rows of readable workbooks: archive, member, row_no and the eight values."""
    return decoded.where(F.col("error").isNull()).select("archive", "member", "row_no", *RAW_COLUMNS)


def quarantined(decoded: DataFrame) -> DataFrame:
    """One row per member that is not a readable workbook, with the reason. The member
    is null where the whole archive cannot be opened."""
    return decoded.where(F.col("error").isNotNull()).select("archive", "member", "error")


def read_workbooks(landed: DataFrame) -> DataFrame:
    return workbook_rows(decode_members(unpacked(landed)))


def quarantine_members(landed: DataFrame) -> DataFrame:
    return quarantined(decode_members(unpacked(landed)))
