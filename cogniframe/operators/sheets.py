"""Sheet-level operators over the long ``cells`` table.

A sheet is ``(workbook, sheet_name)``; a version of it is one
``file_modified``; a load is one ``(file_modified, loaded_at)``.  Cells are
stored one row per non-empty cell with explicit ``row_idx`` / ``col_idx``, so a
sheet of any size is just rows that share a key.  All grouping below is by the
sheet key or finer, which spreads even a skewed workbook over many tasks.

Before cells are shuffled by sheet, neighbouring cells of one sheet are packed
into one row (``pack_cells``), so the sheet's key travels once and not with
every cell.  Any order of the cells gives the same result; scattered cells
only pack less well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cogniframe.functions.keys import age_from_name, diagnosis_from_name
from cogniframe.functions.text import slugify, trim_space

SHEET = ["workbook", "sheet_name"]
CELL = ["row_idx", "col_idx"]

REJECT_REASONS = ("empty_sheet", "no_layout", "unknown_diagnosis", "bad_age")


def sheet_loads(cells: DataFrame) -> DataFrame:
    """One row per load of a sheet version: sheet key, ``file_modified``, ``loaded_at``, ``sheet_idx``."""
    return cells.groupBy(*SHEET, "file_modified", "loaded_at").agg(F.max("sheet_idx").alias("sheet_idx"))


def sheet_index(cells: DataFrame) -> DataFrame:
    """One row per sheet with its current version.

    ``file_modified`` is the greatest version time (load order does not
    matter), ``sheet_idx`` the position in that version's latest load, and
    ``n_versions`` / ``n_loads`` count distinct versions and loads.
    """
    loads = sheet_loads(cells)
    return loads.groupBy(*SHEET).agg(
        F.max_by("sheet_idx", F.struct("file_modified", "loaded_at")).alias("sheet_idx"),
        F.max("file_modified").alias("file_modified"),
        F.count_distinct("file_modified").alias("n_versions"),
        F.count(F.lit(1)).alias("n_loads"),
        F.max_by("file_modified", F.struct("loaded_at", "file_modified")).alias("last_loaded_modified"),
    )


def pack_cells(cells: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Packs neighbouring rows with equal ``keys`` into one row with a list per value column."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows == 0:
                continue
            starts = np.zeros(batch.num_rows, dtype=bool)
            starts[0] = True
            for key in keys:
                codes = pc.dictionary_encode(batch.column(key), null_encoding="encode").indices.to_numpy()
                starts[1:] |= codes[1:] != codes[:-1]
            first = np.flatnonzero(starts)
            offsets = pa.array(np.append(first, batch.num_rows), pa.int32())
            packed = [batch.column(key).take(pa.array(first)) for key in keys]
            lists = [pa.ListArray.from_arrays(offsets, batch.column(value)) for value in values]
            yield pa.RecordBatch.from_arrays(packed + lists, names=keys + values)

    types = {f.name: f.dataType.simpleString() for f in cells.schema}
    schema = ", ".join([f"`{k}` {types[k]}" for k in keys] + [f"`{v}` array<{types[v]}>" for v in values])
    return cells.select(*keys, *values).mapInArrow(pack, schema)


def sheet_pieces(cells: DataFrame, keys: list[str]) -> DataFrame:
    """Packed cells (``row_idx``, ``col_idx`` and ``value`` lists) with ``keys``, shuffled by sheet."""
    return pack_cells(cells, [*SHEET, *keys], [*CELL, "value"]).repartition(*SHEET)


def _latest_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Filled cells of whole sheets, each place once with its latest load."""
    for batch in batches:
        loads = batch.column("_loads")
        load = loads.flatten()
        rows = load.field("row_idx")
        load_of = pc.list_parent_indices(rows)
        sheet = pc.list_parent_indices(loads).take(load_of).to_numpy()
        row, col, value = rows.flatten(), load.field("col_idx").flatten(), load.field("value").flatten()
        loaded = load.field("loaded_at").cast(pa.int64()).fill_null(-(2**63)).take(load_of).to_numpy()
        # A missing column sorts before all others.
        places = (col.cast(pa.int64()).fill_null(-(2**63)).to_numpy(), row.cast(pa.int64()).fill_null(0).to_numpy(), sheet)
        order = np.lexsort((loaded, *places))
        order = order[pc.and_(row.is_valid(), value.is_valid()).to_numpy(zero_copy_only=False)[order]]
        last = np.ones(len(order), dtype=bool)
        last[:-1] = np.any([place[order[1:]] != place[order[:-1]] for place in places], axis=0)
        kept = order[last]
        of_sheet, cell = pa.array(sheet[kept]), pa.array(kept)
        of_load = load_of.take(cell)
        # Without any load time, nothing says which value is the latest.
        timed = load.field("loaded_at").is_valid().take(of_load)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("workbook").take(of_sheet),
                batch.column("sheet_name").take(of_sheet),
                pc.if_else(timed, load.field("sheet_idx").take(of_load), None),
                batch.column("file_modified").take(of_sheet),
                row.take(cell),
                col.take(cell),
                pc.if_else(timed, value.take(cell), None),
            ],
            names=[*SHEET, "sheet_idx", "file_modified", *CELL, "value"],
        )


def current_cells(cells: DataFrame) -> DataFrame:
    """Non-empty cells of each sheet's current (greatest ``file_modified``) version.

    Reloads of the same version and exact repeats collapse to one cell per
    ``(row_idx, col_idx)``; the value of the latest load wins.  Placeholder
    rows of empty sheets are dropped.
    """
    known = cells.where(F.col("workbook").isNotNull() & F.col("sheet_name").isNotNull() & F.col("file_modified").isNotNull())
    sheets = (
        sheet_pieces(known, ["file_modified", "loaded_at", "sheet_idx"])
        .groupBy(*SHEET)
        .agg(
            F.max("file_modified").alias("file_modified"),
            F.collect_list(F.struct("file_modified", "loaded_at", "sheet_idx", *CELL, "value")).alias("_loads"),
        )
    )
    newest = F.filter("_loads", lambda load: load["file_modified"] == F.col("file_modified"))
    columns = [*SHEET, "sheet_idx", "file_modified", *CELL, "value"]
    schema = ", ".join(f"{c} {cells.schema[c].dataType.simpleString()}" for c in columns)
    return sheets.select(*SHEET, "file_modified", newest.alias("_loads")).mapInArrow(_latest_cells, schema)


def late_version_report(cells: DataFrame) -> DataFrame:
    """Sheets with several versions, and whether an older version was loaded after the newest."""
    idx = sheet_index(cells).where(F.col("n_versions") >= 2)
    return idx.select(
        *SHEET,
        "n_versions",
        "n_loads",
        F.col("file_modified").alias("current_modified"),
        "last_loaded_modified",
        (F.col("last_loaded_modified") < F.col("file_modified")).alias("out_of_order"),
    )


def sheet_catalog(sheets: DataFrame, current: DataFrame) -> DataFrame:
    """Every sheet with position, current version time, version count and current content size."""
    sizes = current.groupBy(*SHEET).agg(
        F.count_distinct("row_idx").alias("n_rows"),
        F.count(F.lit(1)).alias("n_cells"),
    )
    return sheets.join(sizes, SHEET, "left").select(
        *SHEET,
        "sheet_idx",
        "file_modified",
        "n_versions",
        F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
        F.coalesce("n_cells", F.lit(0)).alias("n_cells"),
    )


def drop_blank_rows(current: DataFrame) -> DataFrame:
    """Renumbers each sheet's non-blank rows from 0 in their original order; columns stay."""
    w = Window.partitionBy(*SHEET).orderBy("row_idx")
    return current.select(
        *SHEET,
        (F.dense_rank().over(w) - 1).cast("int").alias("row_idx"),
        "col_idx",
        "value",
    )


def promote_header(current: DataFrame) -> DataFrame:
    """Names each cell by the value in its column of the sheet's first non-blank row.

    Header cells are not returned; a sheet with a single non-blank row gives
    nothing.  ``column_name`` is null where the header row has no cell.
    """
    pieces = F.collect_list(F.arrays_zip(*CELL, "value"))
    sheets = sheet_pieces(current, []).groupBy(*SHEET).agg(F.min(F.array_min("row_idx")).alias("_header_row"), pieces.alias("_pieces"))
    in_header = F.filter(F.flatten("_pieces"), lambda c: (c["row_idx"] == F.col("_header_row")) & c["col_idx"].isNotNull())
    names = F.map_from_entries(F.transform(in_header, lambda c: F.struct(c["col_idx"], c["value"])))
    body = sheets.select(*SHEET, "_header_row", names.alias("_names"), F.explode("_pieces").alias("_piece"))
    listed = body.select(*SHEET, "_header_row", "_names", F.inline("_piece")).where(F.col("row_idx") > F.col("_header_row"))
    return listed.select(*SHEET, *CELL, F.try_element_at("_names", "col_idx").alias("column_name"), "value")


def layout_hits(current: DataFrame, layouts: DataFrame) -> DataFrame:
    """Layout of each sheet that has one (see ``detect_layout``)."""
    lay = layouts.select("layout", "label_col", "keyword")
    return (
        current.join(lay, current["col_idx"] == lay["label_col"])
        .where(slugify(F.col("value")).contains(F.col("keyword")))
        .groupBy(*SHEET)
        .agg(F.min_by("layout", "label_col").alias("layout"))
    )


def detect_layout(sheets: DataFrame, current: DataFrame, layouts: DataFrame) -> DataFrame:
    """Layout of each sheet: the first layout, by ascending label column, whose label
    column holds a cell whose slug contains the layout keyword.  Null when none does."""
    return sheets.select(*SHEET).join(layout_hits(current, layouts), SHEET, "left")


def layout_counts(layout_of_sheet: DataFrame) -> DataFrame:
    """Sheets per detected layout (null included) and their share of all sheets."""
    counts = layout_of_sheet.groupBy("layout").agg(F.count(F.lit(1)).alias("n_sheets"))
    w = Window.partitionBy()
    # The window runs over one row per layout value, a table bounded by the configuration.
    return counts.select(
        "layout",
        "n_sheets",
        (F.col("n_sheets") / F.sum("n_sheets").over(w)).alias("share"),
    )


def parse_subject_key(sheets: DataFrame) -> DataFrame:
    """Diagnosis label and age parsed from each sheet's name."""
    name = F.col("sheet_name")
    return sheets.select(*SHEET, diagnosis_from_name(name).alias("dc"), age_from_name(name).alias("age"))


def sheet_status(sheets: DataFrame, current: DataFrame, layouts: DataFrame) -> DataFrame:
    """Every current sheet with its layout, label, age, content size and reject reason.

    ``reason`` is the first of ``empty_sheet``, ``no_layout``,
    ``unknown_diagnosis``, ``bad_age`` that applies, or null for an accepted sheet.
    """
    sizes = current.groupBy(*SHEET).agg(F.count(F.lit(1)).alias("n_cells"))
    name = F.col("sheet_name")
    base = (
        sheets.select(
            *SHEET,
            "sheet_idx",
            "file_modified",
            diagnosis_from_name(name).alias("dc"),
            age_from_name(name).alias("age"),
        )
        .join(sizes, SHEET, "left")
        .join(layout_hits(current, layouts), SHEET, "left")
    )
    reason = (
        F.when(F.coalesce("n_cells", F.lit(0)) == 0, F.lit("empty_sheet"))
        .when(F.col("layout").isNull(), F.lit("no_layout"))
        .when(F.col("dc").isNull(), F.lit("unknown_diagnosis"))
        .when(F.col("age").isNull(), F.lit("bad_age"))
    )
    return base.select(
        *SHEET,
        "sheet_idx",
        "file_modified",
        F.coalesce("n_cells", F.lit(0)).alias("n_cells"),
        "layout",
        "dc",
        "age",
        reason.alias("reason"),
    )


def sheet_rejects(status: DataFrame) -> DataFrame:
    """Rejected sheets with their first reason."""
    return status.where(F.col("reason").isNotNull()).select(*SHEET, "reason")


def accepted_sheets(status: DataFrame) -> DataFrame:
    """Accepted sheets with layout, label and age."""
    return status.where(F.col("reason").isNull()).select(*SHEET, "layout", "dc", "age")


def sheet_name_anomalies(sheets: DataFrame) -> DataFrame:
    """Sheets whose names break the naming rule, with the first issue that holds."""
    keys = parse_subject_key(sheets)
    name = F.col("sheet_name")
    issue = (
        F.when(F.col("dc").isNull(), F.lit("unknown_diagnosis"))
        .when(F.col("age").isNull(), F.lit("bad_age"))
        .when(name != trim_space(name), F.lit("padded"))
        .when(name.rlike(r"\p{Ll}"), F.lit("lower_case"))
    )
    return keys.select(*SHEET, "dc", "age", issue.alias("issue")).where(F.col("issue").isNotNull())
