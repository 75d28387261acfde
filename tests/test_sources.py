"""Round trips: landed tables written out as the providers' files, read back by the sources."""

from __future__ import annotations

import csv
import os
import zipfile
from xml.sax.saxutils import escape

import pytest
from pyspark.sql import functions as F

from tillrecon.plans.feeds import ledger_lines
from tillrecon.sources import workbook
from tillrecon.sources.files import HEADER_NAMES
from tillrecon.sources.landing import ingest
from tillrecon.sources.tables import FEED_TABLES, Tables

import oracle


def _table(spark, small, name, feed):
    t = Tables(spark, small).read(name)
    return t, list(HEADER_NAMES[feed].values())


def _write_delimited(pdf, root, cols, headers, sep=",", encoding="utf-8", preamble=None, trailing=False):
    for src, part in pdf.groupby("src_file"):
        path = os.path.join(root, src)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", newline="", encoding=encoding) as fh:
            w = csv.writer(fh, delimiter=sep, quoting=csv.QUOTE_MINIMAL)
            if preamble:
                w.writerow([preamble])
            w.writerow(headers + ([""] if trailing else []))
            for row in part[cols].itertuples(index=False):
                w.writerow(["" if v is None else v for v in row] + ([""] if trailing else []))


def _latin1_only(pdf, cols):
    """Rows whose texts a Latin-1 file can hold; characters such as an en dash have no Latin-1 byte."""
    def ok(v):
        try:
            str(v).encode("latin-1")
            return True
        except UnicodeEncodeError:
            return False
    return pdf[pdf[cols].apply(lambda r: all(v is None or ok(v) for v in r), axis=1)]


def _with_accented_row(pdf, cols):
    """Adds a made-up row with accented Latin-1 text to the first file, so non-ASCII bytes are read back."""
    row = pdf.iloc[0].copy()
    for c in cols:
        if row[c] is not None and isinstance(row[c], str) and not row[c][:1].isdigit():
            row[c] = "Caf\u00e9 \u00a3 \u00e0 la cr\u00e8me"
            break
    import pandas as pd

    return pd.concat([pdf, row.to_frame().T], ignore_index=True)


def _rows(df, cols):
    return oracle.normalise(df.select("src_file", "load_date", *cols).collect())


# --- workbooks ---------------------------------------------------------------------------

def _col_letter(i: int) -> str:
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def write_xlsx(path: str, sheets: list[tuple[str, list[list]]]) -> None:
    """A minimal .xlsx (inline strings) with the given sheets, for reading back in the tests."""
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("[Content_Types].xml", '<?xml version="1.0"?><Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
                   '<Default Extension="xml" ContentType="application/xml"/></Types>')
        ws = "".join(f'<sheet name="{escape(n)}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, (n, _) in enumerate(sheets))
        z.writestr("xl/workbook.xml", '<?xml version="1.0"?><workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
                   f'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><sheets>{ws}</sheets></workbook>')
        rels = "".join(f'<Relationship Id="rId{i + 1}" Target="worksheets/sheet{i + 1}.xml" Type="x"/>' for i in range(len(sheets)))
        z.writestr("xl/_rels/workbook.xml.rels", f'<?xml version="1.0"?><Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}</Relationships>')
        for i, (_, rows) in enumerate(sheets):
            body = []
            for r, row in enumerate(rows, start=1):
                cells = "".join(
                    f'<c r="{_col_letter(c)}{r}" t="inlineStr"><is><t xml:space="preserve">{escape(str(v))}</t></is></c>'
                    for c, v in enumerate(row) if v is not None
                )
                body.append(f'<row r="{r}">{cells}</row>')
            z.writestr(f"xl/worksheets/sheet{i + 1}.xml", '<?xml version="1.0"?><worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
                       f'<sheetData>{"".join(body)}</sheetData></worksheet>')


def _master_sheets(mapping) -> list[tuple[str, list[list]]]:
    pdf, sheets = mapping.toPandas().sort_values(["sheet_no", "ordinal"]), []
    for pos in range(15):
        header_row, key_text, store_text = workbook.MASTER_SHEETS.get(pos, (1, "other", "names"))
        part = pdf[pdf.sheet_no == pos]
        rows = [["Terminal master"]] * (header_row - 1) + [["#", key_text, store_text]]
        rows += [[i, k, s] for i, k, s in zip(part.ordinal, part.map_key, part.store)]
        sheets.append((part.sheet_name.iloc[0] if len(part) else f"S{pos}", rows))
    return sheets


@pytest.fixture(scope="module")
def landed(spark, small, tmp_path_factory):
    """What was written for each feed, as the providers format it, and the tables loaded from it."""
    folder, written = tmp_path_factory.mktemp("landed"), {}
    for feed, table in FEED_TABLES.items():
        t, cols = _table(spark, small, table, feed)
        names = list(HEADER_NAMES[feed])
        if feed == "ledger":
            t = ledger_lines(t)
        pdf = t.toPandas()
        if feed in ("wallet", "ledger"):
            pdf = _with_accented_row(_latin1_only(pdf, cols), cols)
            preamble = "Collection ledger summary" if feed == "ledger" else None
            _write_delimited(pdf, str(folder), cols, names, encoding="latin-1", preamble=preamble)
        elif feed in ("card_a", "card_b"):
            _write_delimited(pdf, str(folder), cols, names, sep="\t" if feed == "card_b" else ",", trailing=feed == "card_a")
        else:
            # The collection export's header is its fourth row.
            title = [["POS collection"], ["December"], []] if feed == "pos_export" else []
            for src, part in pdf.groupby("src_file"):
                write_xlsx(str(folder / src), [("Sheet1", title + [names] + [list(r) for r in part[cols].itertuples(index=False)])])
        written[feed] = spark.createDataFrame(pdf.astype(object).where(pdf.notna(), None), t.schema)
    write_xlsx(str(folder / "landing" / "master" / "map.xlsb"), _master_sheets(Tables(spark, small).master_map))
    return written, ingest(spark, str(folder / "landing"), str(folder / "tables"), root=str(folder))


@pytest.mark.parametrize("feed", FEED_TABLES)
def test_every_line_comes_back_as_written(landed, feed):
    written, tables = landed
    cols = list(HEADER_NAMES[feed].values())
    # A wrong ending, such as that of a ledger file named .xls, rejects the whole file.
    bad = tables.read("rejected_files").select(F.col("path").alias("src_file"))
    want = written[feed].join(bad, "src_file", "left_anti")
    assert want.count() > 0 and _rows(tables.feed(feed), cols) == _rows(want, cols)
    if feed in ("wallet", "ledger"):
        assert tables.feed(feed).where(F.exists(F.array(*cols), lambda c: c.contains("Caf\u00e9"))).count() > 0


def test_mapping_sheets_keep_their_order(spark, small, landed):
    columns = ["sheet_no", "sheet_name", "ordinal", "map_key", "store"]
    want = Tables(spark, small).master_map.select(*columns)
    assert oracle.normalise(landed[1].master_map.select(*columns).collect()) == oracle.normalise(want.collect())


def test_report_csv_keeps_outer_spaces_and_replaces_only_its_date(spark, tmp_path):
    from tillrecon.plans.report import REPORT_DDL
    from tillrecon.sources.sinks import read_report_csv, write_report_csv

    rows = [("Mall Rd ", *[0] * 8), ("Mall Rd", *[1] * 8)]
    df = spark.createDataFrame(rows, REPORT_DDL.replace("decimal(18,2)", "int")).selectExpr(
        "store", *[f"cast({c} as decimal(18,2)) {c}" for c in REPORT_DDL.split(", ")[1:] for c in [c.split()[0]]]
    )
    root = str(tmp_path / "reports")
    p1 = write_report_csv(df, root, "2023-12-27")
    p2 = write_report_csv(df.limit(1), root, "2023-12-28")
    write_report_csv(df, root, "2023-12-28")
    assert sorted(r.store for r in read_report_csv(spark, p1, REPORT_DDL).collect()) == ["Mall Rd", "Mall Rd "]
    assert read_report_csv(spark, p2, REPORT_DDL).count() == 2
    assert len([f for f in os.listdir(p2) if f.endswith(".csv")]) == 1
