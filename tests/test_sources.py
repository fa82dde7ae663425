import datetime as dt
import io
import zipfile

from pyspark.sql import types as T

from tillstar.sources import archives

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
R_NS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def workbook(rows_xml: str, strings: list[str]) -> bytes:
    """A minimal made-up workbook: first sheet with the given rows, a second sheet."""
    sst = "".join(f"<si><t>{s}</t></si>" for s in strings)
    parts = {
        "xl/workbook.xml": f'<workbook {NS} {R_NS}><sheets><sheet name="A" sheetId="1" r:id="rId1"/>'
        f'<sheet name="B" sheetId="2" r:id="rId2"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
        f'<Relationship Id="rId1" Type="{REL}/worksheet" Target="worksheets/sheet1.xml"/>'
        f'<Relationship Id="rId2" Type="{REL}/worksheet" Target="worksheets/sheet2.xml"/>'
        f'<Relationship Id="rId3" Type="{REL}/sharedStrings" Target="sharedStrings.xml"/></Relationships>',
        "xl/sharedStrings.xml": f"<sst {NS}>{sst}</sst>",
        "xl/worksheets/sheet1.xml": f"<worksheet {NS}><sheetData>{rows_xml}</sheetData></worksheet>",
        "xl/worksheets/sheet2.xml": f'<worksheet {NS}><sheetData><row r="1"><c r="A1" t="inlineStr"><is><t>note</t></is></c></row></sheetData></worksheet>',
    }
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, text in parts.items():
            z.writestr(name, text)
    return buf.getvalue()


HEADER = "".join(f'<c r="{c}1" t="s"><v>{i}</v></c>' for i, c in enumerate("ABCDEFGH"))
STRINGS = ["InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID", "Country", "MUG, RED", "France"]
ROW2 = ('<row r="2"><c r="A2"><v>10700000</v></c><c r="B2"><v>27874</v></c><c r="C2" t="s"><v>8</v></c>'
        '<c r="D2"><v>6</v></c><c r="E2" s="1"><v>45482.7034722222</v></c><c r="F2"><v>2.19</v></c>'
        '<c r="G2"><v>1000004</v></c><c r="H2" t="s"><v>9</v></c></row>')
ROW3 = ('<row r="3"><c r="A3" t="inlineStr"><is><t>C10700001</t></is></c><c r="B3" t="inlineStr"><is><t>85123a</t></is></c>'
        '<c r="D3"><v>-1</v></c><c r="H3" t="inlineStr"><is><t>Spain </t></is></c></row>')


def landed(spark, files):
    return spark.createDataFrame(
        [(p, dt.datetime(2025, 1, 1), len(c), c) for p, c in files], "path string, modificationTime timestamp, length bigint, content binary"
    )


def test_damaged_members_and_archives_fail_alone(spark):
    # The damage is made up for the test: one changed byte, a cut archive and plain text.
    book = workbook(f'<row r="1">{HEADER}</row>{ROW2}', STRINGS)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("bad.xlsx", book)
        z.writestr("good.xlsx", book)
    content = bytearray(buf.getvalue())
    content[len("bad.xlsx") + 60] ^= 0xFF
    files = [("/in/a.zip", bytes(content)), ("/in/cut.zip", buf.getvalue()[:300]), ("/in/text.zip", b"no archive")]
    df = landed(spark, files)
    assert [(r["archive"], r["member"]) for r in archives.read_workbooks(df).collect()] == [("/in/a.zip", "good.xlsx")]
    bad = {(r["archive"], r["member"]) for r in archives.quarantine_members(df).collect()}
    assert bad == {("/in/a.zip", "bad.xlsx"), ("/in/cut.zip", None), ("/in/text.zip", None)}
    assert [r["member"] for r in archives.archive_members(df).collect()] == ["good.xlsx"]


def test_archive_members_and_workbooks(spark):
    book = workbook(f'<row r="1">{HEADER}</row>{ROW2}{ROW3}', STRINGS)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("export/a.xlsx", book)
        z.writestr("export/b.xlsx", book)
        z.writestr("export/broken.xlsx", book[:100])
        z.writestr("export/sub/", b"")
    df = landed(spark, [("landing/archives/x.zip", buf.getvalue()), ("landing/csv/y.csv", b"a\n")])
    members = archives.archive_members(df).collect()
    assert sorted((m.member, m.stem) for m in members) == [
        ("export/a.xlsx", "a"), ("export/b.xlsx", "b"), ("export/broken.xlsx", "broken")]
    assert [m.content for m in members if m.member == "export/a.xlsx"][0] == book
    rows = archives.read_workbooks(df).where("member = 'export/a.xlsx'").orderBy("row_no").collect()
    assert [r.row_no for r in rows] == [2, 3]
    first = rows[0]
    assert (first.InvoiceNo, first.StockCode, first.Description, first.Quantity) == ("10700000", "27874", "MUG, RED", 6.0)
    assert first.InvoiceDate == dt.datetime(2024, 7, 9, 16, 53, 0)
    assert (first.UnitPrice, first.CustomerID, first.Country) == (2.19, 1000004.0, "France")
    second = rows[1]
    assert (second.InvoiceNo, second.StockCode, second.Description, second.InvoiceDate) == ("C10700001", "85123a", None, None)
    assert second.Country == "Spain "
    bad = archives.quarantine_members(df).collect()
    assert [(b.member, bool(b.error)) for b in bad] == [("export/broken.xlsx", True)]


GOOD_CSV = (
    "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country\n"
    '10700002,63318,"7"" FRAME, OAK",20,2025-05-11 11:10:00,1.18,1000005.0,United Kingdom\n'
    "10700002,85277, spaced ,480,2025-05-11 11:10:00,0.92,,Ré union\n"
).encode()
BAD_CSV = (
    "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country\n"
    "10700003,77779D,LINEN,12 pcs,2025-03-02 10:16:00,3.26,1000037.0,Netherlands\n"
    "10700003,37459,TOWEL,480,2025-03-02 10:16:00,1.951,1000037.0,Netherlands\n"
).encode()


HEADER_LINE = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"
