"""Rating extraction from report sheets and rating normalisation.

Extraction is a join of label cells with the tests read from their column, on
"the label's slug contains the test name".  Labels are matched before anything
is shuffled, so that only the names of matched tests and the value cells travel,
once, to the sheet they belong to.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cogniframe.functions.text import clean_text, slugify
from cogniframe.operators.sheets import CELL, SHEET, pack_cells, sheet_pieces
from cogniframe.preset import RATING_LEVELS


def rating_level(rating) -> F.Column:
    """Ordinal level 1-4 of a canonical rating; null for anything else."""
    levels = F.create_map(*[x for k, v in RATING_LEVELS.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(levels, rating).cast("int")


def label_value_rows(current: DataFrame, accepted: DataFrame, layouts: DataFrame, offset: int) -> DataFrame:
    """One row per sheet row holding a label: the label text and the text of the cell ``offset`` columns beside it.

    ``value`` is null when the row has no cell there.
    """
    lay = layouts.select("layout", "label_col", (F.col("label_col") + F.lit(offset)).alias("value_col"))
    # Only columns that some layout reads are shuffled.
    read = lay.select(F.explode(F.array("label_col", "value_col")).alias("col_idx")).distinct()
    pieces = sheet_pieces(current.join(F.broadcast(read), "col_idx", "left_semi"), [])
    cells = pieces.join(accepted.select(*SHEET, "layout"), SHEET).select(*SHEET, "layout", F.inline(F.arrays_zip(*CELL, "value")))
    cells = cells.join(F.broadcast(lay), "layout")
    cells = cells.where((F.col("col_idx") == F.col("label_col")) | (F.col("col_idx") == F.col("value_col")))
    return (
        cells.groupBy(*SHEET, "layout", "row_idx")
        .agg(
            F.max(F.when(F.col("col_idx") == F.col("label_col"), F.col("value"))).alias("label"),
            F.max(F.when(F.col("col_idx") == F.col("value_col"), F.col("value"))).alias("value"),
        )
        .where(F.col("label").isNotNull())
    )


def _first_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per sheet, a map from each matched test to the value beside its first label."""
    for batch in batches:
        pieces = batch.column("_pieces")
        piece = pieces.flatten()
        rows = piece.field("row_idx")
        sheet = pc.list_parent_indices(pieces).take(pc.list_parent_indices(rows)).to_numpy().astype(np.int64)
        col, test, value = (piece.field(name).flatten() for name in ("col_idx", "test_name", "value"))
        # Places in the order of sheets and of rows within a sheet.
        place = (sheet << 32) + rows.flatten().to_numpy().astype(np.int64) + 2**31
        names = test.dictionary_encode()
        is_label = test.is_valid().to_numpy(zero_copy_only=False)

        def read_from(column: str) -> np.ndarray:
            return col.to_numpy() == batch.column(column).fill_null(-1).to_numpy()[sheet]

        labels = np.flatnonzero(is_label & read_from("label_col"))
        labels = labels[np.argsort(place[labels], kind="stable")]
        test_of = names.indices.take(pa.array(labels)).to_numpy().astype(np.int64)
        _, first = np.unique(sheet[labels] * (len(names.dictionary) + 1) + test_of, return_index=True)
        labels = labels[first]

        values = np.flatnonzero(~is_label & read_from("value_col"))
        values = values[np.argsort(place[values], kind="stable")]
        at = np.searchsorted(place[values], place[labels])
        found = np.append(place[values], -1)[at] == place[labels]
        beside = pa.array(np.append(values, 0)[at], mask=~found)

        offsets = pa.array(np.searchsorted(sheet[labels], np.arange(batch.num_rows + 1)), pa.int32())
        maps = pa.MapArray.from_arrays(offsets, test.take(pa.array(labels)), value.take(beside))
        kept = [*SHEET, "layout", "dc", "age"]
        yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], maps], names=[*kept, "_found"])


def extract_observations(
    current: DataFrame, accepted: DataFrame, layouts: DataFrame, layout_tests: DataFrame
) -> DataFrame:
    """Raw rating text of every test of each accepted sheet's layout.

    A test's label cells are those in the layout's label column whose slug
    contains the test name; the value is read from the value column of the
    first such row, null if that row has no value cell or no label matches.
    ``current`` holds each cell once.
    """
    tests = layout_tests.select("layout", "test_name").distinct()
    lay = layouts.select("layout", "label_col", "value_col")
    names = tests.join(lay, "layout").select("label_col", "test_name").distinct()
    slugs = current.select(*SHEET, *CELL, slugify(F.col("value")).alias("_slug"))
    labels = slugs.join(F.broadcast(names), (F.col("col_idx") == F.col("label_col")) & F.col("_slug").contains(F.col("test_name")))
    values = current.join(F.broadcast(lay.select(F.col("value_col").alias("col_idx")).distinct()), "col_idx", "left_semi")

    nothing, listed = F.lit(None).cast("string"), [*CELL, "test_name", "value"]
    pieces = pack_cells(labels.withColumn("value", nothing), SHEET, listed).unionByName(
        pack_cells(values.withColumn("test_name", nothing), SHEET, listed)
    )
    of_sheet = pieces.repartition(*SHEET).groupBy(*SHEET).agg(F.collect_list(F.struct(*listed)).alias("_pieces"))
    sheets = accepted.select(*SHEET, "layout", "dc", "age").join(F.broadcast(lay), "layout", "left").join(of_sheet, SHEET, "left")
    kinds = {f.name: f.dataType.simpleString() for f in sheets.schema}
    schema = ", ".join(f"{c} {kinds[c]}" for c in [*SHEET, "layout", "dc", "age"]) + ", _found map<string, string>"
    return sheets.mapInArrow(_first_values, schema).join(F.broadcast(tests), "layout").select(
        *SHEET, "layout", "dc", "age", "test_name", F.try_element_at("_found", "test_name").alias("value")
    )


def key_value_record(current: DataFrame, accepted: DataFrame, layouts: DataFrame) -> DataFrame:
    """Label column and the column beside it as a field-value record per sheet; the last repeat wins."""
    rows = label_value_rows(current, accepted, layouts, offset=1)
    return (
        rows.withColumn("field", slugify(F.col("label")))
        .groupBy(*SHEET, "field")
        .agg(F.max_by("value", "row_idx").alias("value"))
    )


def normalize_ratings(observations: DataFrame, rating_terms: DataFrame) -> DataFrame:
    """Cleans rating text, maps layout synonyms to canonical ratings and encodes levels.

    Unknown terms pass through as their cleaned text and are not missing.
    """
    terms = rating_terms.groupBy("layout", "term").agg(F.min("rating").alias("_canonical"))
    cleaned = observations.withColumn("_clean", clean_text(F.col("value")))
    joined = cleaned.join(
        terms, (cleaned["layout"] == terms["layout"]) & (cleaned["_clean"] == terms["term"]), "left"
    )
    rating = F.coalesce(terms["_canonical"], cleaned["_clean"])
    return joined.select(
        *[cleaned[c] for c in SHEET],
        cleaned["layout"],
        cleaned["dc"],
        cleaned["test_name"],
        rating.alias("rating"),
        rating_level(rating).alias("level"),
    )
