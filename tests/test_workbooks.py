"""Round trip of made-up cells through a minimal xlsx writer and the workbook reader."""

from __future__ import annotations

import io
import zipfile
from xml.sax.saxutils import escape

import pandas as pd
from cogniframe.streaming import workbooks as stream


def letters(col: int) -> str:
    out = ""
    col += 1
    while col:
        col, rem = divmod(col - 1, 26)
        out = chr(65 + rem) + out
    return out


def make_xlsx(sheets: dict[str, dict[tuple[int, int], object]], shared: bool = False) -> bytes:
    """Writes sheets of {(row, col): value}; strings inline or shared, numbers as numbers."""
    strings: list[str] = []
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        book = "".join(f'<sheet name="{escape(n)}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, n in enumerate(sheets))
        z.writestr(
            "xl/workbook.xml",
            '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
            'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
            f"<sheets>{book}</sheets></workbook>",
        )
        rels = "".join(
            f'<Relationship Id="rId{i + 1}" Type="worksheet" Target="worksheets/sheet{i + 1}.xml"/>' for i in range(len(sheets))
        )
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}</Relationships>',
        )
        for i, cells in enumerate(sheets.values()):
            rows = {}
            for (r, c), v in sorted(cells.items()):
                ref = f"{letters(c)}{r + 1}"
                if isinstance(v, str):
                    if shared:
                        strings.append(v)
                        xml = f'<c r="{ref}" t="s"><v>{len(strings) - 1}</v></c>'
                    else:
                        xml = f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(v)}</t></is></c>'
                else:
                    xml = f'<c r="{ref}"><v>{v}</v></c>'
                rows.setdefault(r, []).append(xml)
            body = "".join(f'<row r="{r + 1}">{"".join(x)}</row>' for r, x in sorted(rows.items()))
            z.writestr(
                f"xl/worksheets/sheet{i + 1}.xml",
                f'<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>{body}</sheetData></worksheet>',
            )
        if shared:
            items = "".join(f"<si><t>{escape(s)}</t></si>" for s in strings)
            z.writestr("xl/sharedStrings.xml", f'<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">{items}</sst>')
    return buf.getvalue()


# Made-up report cells, with accents, padding, a blank column A and numbers.
SHEETS = {
    "GC1-60": {(0, 0): "Informe", (2, 0): "Tiempo ", (2, 1): 46, (2, 3): "Máximo", (3, 0): "Espacio", (3, 3): " promedio\t"},
    "S1-F067-58": {(0, 1): "Espacio", (0, 4): "Normal alto", (1, 1): "Matrices", (1, 2): 12.5, (27, 30): "far"},
    "empty": {},
}


def expected_cells():
    return sorted(
        (i, name, r, c, v if isinstance(v, str) else ("12.5" if v == 12.5 else str(v)))
        for i, (name, cells) in enumerate(SHEETS.items())
        for (r, c), v in cells.items()
    )


def test_many_small_files_share_a_batch(spark, tmp_path):
    landing, output = tmp_path / "landing", tmp_path / "output"
    landing.mkdir()
    for i in range(60):
        (landing / f"{i}.xlsx").write_bytes(make_xlsx({"S": {(0, 0): f"v{i}"}}))
    ingest = lambda: stream.start_workbook_ingest(spark, str(landing), str(output), str(tmp_path / "checkpoint")).awaitTermination()
    ingest()
    assert len(list((output / "files").glob("batch=*"))) == 1
    (landing / "late.xlsx").write_bytes(make_xlsx({"S": {(0, 0): "late"}}))
    ingest()
    assert sorted(r["value"] for r in stream.ingested_cells(spark, str(output)).collect()) == sorted([*(f"v{i}" for i in range(60)), "late"])
