"""Renaming columns to slugs, and what filling by diagnosis adds to a score. All tables are made up."""

from __future__ import annotations

import pytest
from cogniframe.operators.columns import slug_column_names


def test_columns_are_named_by_slugs(spark):
    table = spark.createDataFrame([(1, "a", 2.0)], "`Atención Dividida` int, ` Niño (1.)` string, x double")
    got = slug_column_names(table)
    assert got.columns == ["atencion_dividida", "niño_1", "x"] and tuple(got.first()) == (1, "a", 2.0)


@pytest.mark.parametrize("names", [("Praxis", "praxis."), ("x", "(-)")])
def test_clashing_columns_are_refused(spark, names):
    with pytest.raises(ValueError, match="without a name of their own"):
        slug_column_names(spark.range(1).selectExpr(*[f"id as `{n}`" for n in names]))
