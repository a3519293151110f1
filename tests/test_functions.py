"""Text cleaning and sheet-name parsing on small made-up values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cogniframe.functions.keys import age_from_name, diagnosis_from_name
from cogniframe.functions.text import clean_text, slugify


def one_column(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_clean_text(spark):
    got = one_column(spark, ["None", "***", "NONE", "Año", "  Déficit\t", "nan", None, "Alteración leve-moderada"], clean_text)
    assert got == [None, None, "none", "ano", "deficit", None, None, "alteracion leve-moderada"]


def test_slugify_keeps_enye(spark):
    got = one_column(spark, ["Año", " Atención  dividida visual ", "Evocación (PD)", "Tiempo\t"], slugify)
    assert got == ["año", "atencion__dividida_visual", "evocacion_pd", "tiempo"]


@pytest.mark.parametrize(
    "name,dc,age",
    [
        ("gc-f06-70", 1, 70),
        ("GC1-60", 0, 60),
        ("S1-F067-58", 1, 58),
        ("F021-72", 2, 72),
        ("X1-70", None, 70),
        ("GC1-H62", 0, None),
        ("GC1-64 años", 0, None),
        ("GC2- 64 ", 0, 64),
    ],
)
def test_subject_key(spark, name, dc, age):
    df = spark.createDataFrame([(name,)], "n string")
    row = df.select(diagnosis_from_name(F.col("n")), age_from_name(F.col("n"))).first()
    assert (row[0], row[1]) == (dc, age)
