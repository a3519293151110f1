"""Damaged workbooks, constant predictors and most frequent ratings. All contents are made up for these tests."""

from __future__ import annotations

import io
import zipfile

import pytest

from cogniframe.operators import impute, prepare

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'


def workbook(cells: str) -> bytes:
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("xl/workbook.xml", f'<workbook {MAIN} xmlns:r="{rel}"><sheets><sheet name="GC1-70" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships"><Relationship Id="rId1" Type="{rel}/worksheet" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet {MAIN}><sheetData><row r="1">{cells}</row></sheetData></worksheet>')
    return out.getvalue()


GOOD = '<c r="A1"><v>12</v></c><c r="B1" t="inlineStr"><is><t>memoria</t></is></c>'


def test_constant_column_has_no_spread(spark):
    rows = spark.createDataFrame([(0.1 + 0.2, float(k % 4), None if k % 3 else 2.0) for k in range(3000)], "a double, b double, c double")
    got = prepare.fit_preprocessing(rows, ["a", "b", "c"]).first()
    assert got.std_a == 0 and got.mean_a == 0.1 + 0.2 and got.std_c == 0 and got.mean_c == 2
    assert abs(got.std_b - 1.25**0.5) < 1e-12 and got.mean_b == 1.5


def test_mode_ties_go_to_the_smallest_text(spark):
    ratings = [(0, "t", g, r) for g, r in [(0, "b"), (0, "a"), (0, None), (1, None), (1, None), (2, "b"), (2, "b")] + [(2, "c")] * 3]
    rows = spark.createDataFrame(ratings, "layout int, test_name string, dc int, rating string")
    got = {(r.dc, r.rating) for r in impute.impute_by_group(rows, high_missing=0.5).where("imputed").collect()}
    assert got == {(0, "a"), (1, "b")}
