"""Current cells, headers and ratings of sheets whose cells arrive in any order."""

import datetime as dt

from cogniframe.operators import extract, impute, sheets
from cogniframe.plans import etl

OLD, NEW = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
FIRST, AGAIN = dt.datetime(2024, 3, 1), dt.datetime(2024, 3, 2)
SCHEMA = (
    "workbook string, sheet_name string, file_modified timestamp, loaded_at timestamp, "
    "sheet_idx int, row_idx int, col_idx int, value string"
)

# Made up for the test: sheet A has an old version, a reload and a repeated cell; the newest version of B is empty.
CELLS = [
    ("w", "A", NEW, AGAIN, 2, 3, 0, "tiempo"),
    ("w", "B", OLD, AGAIN, 0, 0, 0, "gone"),
    ("w", "A", NEW, FIRST, 1, 3, 0, "old text"),
    ("w", "A", OLD, AGAIN, 1, 9, 0, "old version"),
    ("w", "A", NEW, FIRST, 1, 1, 0, "Prueba"),
    ("w", "A", NEW, FIRST, 1, 1, 3, "Nivel"),
    ("w", "B", NEW, FIRST, 0, None, None, None),
    ("w", "A", NEW, FIRST, 1, 3, 3, "bajo"),
    ("w", "A", NEW, FIRST, 1, 3, 3, "bajo"),
    ("w", "A", NEW, FIRST, 1, 4, 1, "unnamed"),
    ("w", "A", NEW, FIRST, 1, 4, 2, None),
]


def shuffles(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_current_cells_keep_latest_load(spark):
    current = sheets.current_cells(spark.createDataFrame(CELLS, SCHEMA))
    got = sorted((r.sheet_name, r.row_idx, r.col_idx, r.value, r.sheet_idx, r.file_modified) for r in current.collect())
    assert got == [
        ("A", 1, 0, "Prueba", 1, NEW),
        ("A", 1, 3, "Nivel", 1, NEW),
        ("A", 3, 0, "tiempo", 2, NEW),
        ("A", 3, 3, "bajo", 1, NEW),
        ("A", 4, 1, "unnamed", 1, NEW),
    ]


def test_header_needs_one_shuffle_of_the_cells(spark):
    current = sheets.current_cells(spark.createDataFrame(CELLS, SCHEMA))
    named = sheets.promote_header(current)
    assert (shuffles(current), shuffles(named)) == (1, 2)
    got = sorted((r.row_idx, r.col_idx, r.column_name, r.value) for r in named.collect())
    assert got == [(3, 0, "Prueba", "tiempo"), (3, 3, "Nivel", "bajo"), (4, 1, None, "unnamed")]


def test_neighbouring_cells_travel_as_one_row(spark):
    cells = spark.range(0, 1000, 1, 1).selectExpr("'w' workbook", "'A' sheet_name", "int(id) row_idx", "0 col_idx", "string(id) value")
    assert sheets.sheet_pieces(cells, []).count() == 1


def test_ratings_are_not_shuffled_per_test(spark):
    current = sheets.current_cells(spark.createDataFrame(CELLS, SCHEMA)).localCheckpoint()
    accepted = spark.createDataFrame([("w", "A", 0, 1, 70), ("w", "C", 0, 1, 71)], "workbook string, sheet_name string, layout int, dc int, age int")
    layouts = spark.createDataFrame([(0, 0, 3)], "layout int, label_col int, value_col int")
    tests = spark.createDataFrame([(0, "tiempo"), (0, "persona")], "layout int, test_name string")
    found = extract.extract_observations(current, accepted, layouts, tests)
    got = sorted((r.sheet_name, r.test_name, r.value or "") for r in found.collect())
    assert got == [("A", "persona", ""), ("A", "tiempo", "bajo"), ("C", "persona", ""), ("C", "tiempo", "")]
    plan = found._jdf.queryExecution().executedPlan().toString().splitlines()
    assert not [line for line in plan if "Exchange hashpartitioning(workbook" in line and "test_name" in line]


def test_labels_are_matched_before_cells_are_shuffled(spark):
    current = spark.createDataFrame(
        # Made up for the test: the first of two labels counts, and column 3 holds labels of one layout and values of the other.
        [("w", "A", 5, 0, "Tiempo"), ("w", "A", 5, 3, "alto"), ("w", "A", 2, 3, "tiempo"), ("w", "A", 2, 0, "TIEMPO (total)"), ("w", "A", 9, 0, "Persona")]
        + [("w", "B", 1, 3, "tiempo"), ("w", "B", 1, 4, "bajo"), ("w", "B", 1, 0, "Persona")],
        "workbook string, sheet_name string, row_idx int, col_idx int, value string",
    ).localCheckpoint()
    accepted = spark.createDataFrame([("w", "A", 0, 1, 70), ("w", "B", 1, 1, 71)], "workbook string, sheet_name string, layout int, dc int, age int")
    layouts = spark.createDataFrame([(0, 0, 3), (1, 3, 4)], "layout int, label_col int, value_col int")
    tests = spark.createDataFrame([(0, "tiempo"), (0, "persona"), (1, "tiempo")], "layout int, test_name string")
    found = extract.extract_observations(current, accepted, layouts, tests)
    assert sorted((r.sheet_name, r.test_name, r.value or "") for r in found.collect()) == [("A", "persona", ""), ("A", "tiempo", "tiempo"), ("B", "tiempo", "bajo")]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert 0 < plan.index("REPARTITION_BY_COL") < plan.index("Contains(")


def test_filling_ratings_does_not_shuffle_them(spark):
    rows = [("w", str(i), 0, i % 2, "tiempo", None if i > 5 else "alto") for i in range(8)]
    ratings = spark.createDataFrame(rows, "workbook string, sheet_name string, layout int, dc int, test_name string, rating string")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        filled = impute.impute_by_group(ratings)
        assert "SortMergeJoin" not in filled._jdf.queryExecution().executedPlan().toString()
        assert {r.rating for r in filled.collect()} == {"alto"}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_report_job_finds_current_cells_once(spark, small_dir, monkeypatch):
    stored, write = [], etl.materialize
    monkeypatch.setattr(etl, "materialize", lambda df, name: stored.append(name) or write(df, name))
    assert etl.run_assessment_etl(spark, small_dir).count() > 0
    assert stored.count("current_cells") == 1
