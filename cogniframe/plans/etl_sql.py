"""Reference SQL (DuckDB dialect) of the report job's queries.

Each constant is one self-contained query over tables registered under their
own names (``sheet_cells``, ``layouts``, ``layout_tests``, ``rating_terms``,
``domain_tests``).  The tests run them in DuckDB and compare the results with
the Spark queries of ``cogniframe.plans.etl``.
"""

from __future__ import annotations

from cogniframe.preset import DOMAINS

# Unicode white space, as Python's str.strip removes it.
_WS = r"[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _slug(x: str) -> str:
    return f"translate(lower(regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')), ' áéíóú-.()', '_aeiou')"


def _clean(x: str) -> str:
    inner = f"trim(lower(regexp_replace(strip_accents({x}), '[^\\p{{L}}\\p{{N}} _-]', '', 'g')))"
    return f"CASE WHEN {x} IS NULL OR {x} IN ('None', 'nan') THEN NULL ELSE nullif({inner}, '') END"


_LEVEL = (
    "CASE {x} WHEN 'alteracion_severa' THEN 1 WHEN 'bajo' THEN 2 "
    "WHEN 'promedio' THEN 3 WHEN 'alto' THEN 4 END"
)

_SHEETS_CTE = """
sheets AS (
    SELECT workbook, sheet_name,
           arg_max(sheet_idx, file_modified::VARCHAR || '|' || loaded_at::VARCHAR) AS sheet_idx,
           max(file_modified) AS file_modified,
           count(DISTINCT file_modified) AS n_versions
    FROM sheet_cells GROUP BY workbook, sheet_name
),
cur AS (
    SELECT c.workbook, c.sheet_name,
           arg_max(c.sheet_idx, c.loaded_at) AS sheet_idx,
           max(c.file_modified) AS file_modified,
           c.row_idx, c.col_idx,
           arg_max(c.value, c.loaded_at) AS value
    FROM sheet_cells c JOIN sheets s
      ON c.workbook = s.workbook AND c.sheet_name = s.sheet_name AND c.file_modified = s.file_modified
    WHERE c.row_idx IS NOT NULL AND c.value IS NOT NULL
    GROUP BY c.workbook, c.sheet_name, c.row_idx, c.col_idx
)"""

_STATUS_CTE = (
    _SHEETS_CTE
    + f""",
hits AS (
    SELECT c.workbook, c.sheet_name, arg_min(l.layout, l.label_col) AS layout
    FROM cur c JOIN layouts l ON c.col_idx = l.label_col
    WHERE contains({_slug('c.value')}, l.keyword)
    GROUP BY c.workbook, c.sheet_name
),
sizes AS (SELECT workbook, sheet_name, count(*) AS n_cells FROM cur GROUP BY workbook, sheet_name),
parsed AS (
    SELECT s.workbook, s.sheet_name,
           CASE WHEN upper(s.sheet_name) LIKE '%F06%' THEN 1
                WHEN upper(s.sheet_name) LIKE '%F02%' THEN 2
                WHEN upper(s.sheet_name) LIKE '%GC%' THEN 0 END AS dc,
           regexp_replace(string_split(s.sheet_name, '-')[-1], '^{_WS}+|{_WS}+$', '', 'g') AS age_text
    FROM sheets s
),
status AS (
    SELECT p.workbook, p.sheet_name, h.layout, p.dc,
           CASE WHEN regexp_full_match(p.age_text, '[+-]?[0-9]+') THEN TRY_CAST(p.age_text AS INTEGER) END AS age,
           coalesce(z.n_cells, 0) AS n_cells
    FROM parsed p
    LEFT JOIN hits h ON p.workbook = h.workbook AND p.sheet_name = h.sheet_name
    LEFT JOIN sizes z ON p.workbook = z.workbook AND p.sheet_name = z.sheet_name
),
judged AS (
    SELECT *, CASE WHEN n_cells = 0 THEN 'empty_sheet' WHEN layout IS NULL THEN 'no_layout'
                   WHEN dc IS NULL THEN 'unknown_diagnosis' WHEN age IS NULL THEN 'bad_age' END AS reason
    FROM status
),
accepted AS (SELECT workbook, sheet_name, layout, dc, age FROM judged WHERE reason IS NULL)"""
)

_OBSERVATIONS_CTE = (
    _STATUS_CTE
    + f""",
tests AS (SELECT DISTINCT layout, test_name FROM layout_tests),
rowcells AS (
    SELECT c.workbook, c.sheet_name, a.layout, c.row_idx,
           max(CASE WHEN c.col_idx = l.label_col THEN c.value END) AS label,
           max(CASE WHEN c.col_idx = l.value_col THEN c.value END) AS value
    FROM cur c JOIN accepted a ON c.workbook = a.workbook AND c.sheet_name = a.sheet_name
    JOIN layouts l ON l.layout = a.layout
    WHERE c.col_idx IN (l.label_col, l.value_col)
    GROUP BY c.workbook, c.sheet_name, a.layout, c.row_idx
),
matches AS (
    SELECT r.workbook, r.sheet_name, t.test_name, arg_min_null(r.value, r.row_idx) AS value
    FROM rowcells r JOIN tests t ON r.layout = t.layout AND contains({_slug('r.label')}, t.test_name)
    WHERE r.label IS NOT NULL
    GROUP BY r.workbook, r.sheet_name, t.test_name
),
obs AS (
    SELECT a.workbook, a.sheet_name, a.layout, a.dc, a.age, t.test_name, m.value
    FROM accepted a JOIN tests t ON a.layout = t.layout
    LEFT JOIN matches m ON a.workbook = m.workbook AND a.sheet_name = m.sheet_name AND t.test_name = m.test_name
),
ratings AS (
    SELECT o.workbook, o.sheet_name, o.layout, o.dc, o.test_name,
           coalesce(rt.rating, {_clean('o.value')}) AS rating
    FROM obs o LEFT JOIN (SELECT layout, term, min(rating) AS rating FROM rating_terms GROUP BY ALL) rt
      ON o.layout = rt.layout AND {_clean('o.value')} = rt.term
),
freq_group AS (
    SELECT layout, test_name, dc, rating, count(*) AS n FROM ratings WHERE rating IS NOT NULL GROUP BY ALL
),
mode_group AS (
    SELECT layout, test_name, dc, first(rating ORDER BY n DESC, rating) AS fill FROM freq_group GROUP BY ALL
),
freq_all AS (
    SELECT layout, test_name, rating, count(*) AS n FROM ratings WHERE rating IS NOT NULL GROUP BY ALL
),
mode_all AS (SELECT layout, test_name, first(rating ORDER BY n DESC, rating) AS fill FROM freq_all GROUP BY ALL),
rates AS (
    SELECT layout, test_name, avg(CASE WHEN rating IS NULL THEN 1.0 ELSE 0.0 END) AS rate FROM ratings GROUP BY ALL
),
imputed AS (
    SELECT r.workbook, r.sheet_name, r.layout, r.dc, r.test_name,
           CASE WHEN r.rating IS NULL AND q.rate > 0 AND q.rate < 0.30 THEN coalesce(g.fill, m.fill)
                ELSE r.rating END AS rating,
           r.rating IS NULL AS was_missing
    FROM ratings r
    JOIN rates q ON r.layout = q.layout AND r.test_name = q.test_name
    LEFT JOIN mode_group g ON r.layout = g.layout AND r.test_name = g.test_name AND r.dc = g.dc
    LEFT JOIN mode_all m ON r.layout = m.layout AND r.test_name = m.test_name
)"""
)

_DOMAIN_LIST = ", ".join(f"('{d}')" for d in DOMAINS)

_SCORES_CTE = (
    _OBSERVATIONS_CTE
    + f""",
members AS (SELECT DISTINCT domain, test_name FROM domain_tests),
per_domain AS (
    SELECT i.workbook, i.sheet_name, m.domain,
           count({_LEVEL.format(x='i.rating')}) AS n_valid,
           avg({_LEVEL.format(x='i.rating')}) AS mean_score,
           quantile_cont({_LEVEL.format(x='i.rating')}, 0.5) AS median_score
    FROM imputed i JOIN members m ON i.test_name = m.test_name
    GROUP BY ALL
),
domain_scores AS (
    SELECT a.workbook, a.sheet_name, d.domain, coalesce(p.n_valid, 0)::INTEGER AS n_valid,
           p.mean_score::DOUBLE AS mean_score, p.median_score::DOUBLE AS median_score
    FROM accepted a CROSS JOIN (VALUES {_DOMAIN_LIST}) d(domain)
    LEFT JOIN per_domain p ON a.workbook = p.workbook AND a.sheet_name = p.sheet_name AND d.domain = p.domain
)"""
)


def _wide(variant: str, column: str) -> str:
    parts = []
    for d in DOMAINS:
        parts.append(f"max(CASE WHEN s.domain = '{d}' THEN s.n_valid END)::INTEGER AS n_{d}")
        parts.append(f"max(CASE WHEN s.domain = '{d}' THEN s.{column} END) AS {d}")
    cols = ",\n           ".join(parts)
    return f"""
    SELECT '{variant}' AS variant, a.workbook, a.sheet_name, l.education_level::INTEGER AS nivel_estudio,
           a.dc::INTEGER AS dc, a.age::INTEGER AS age_num,
           {cols}
    FROM accepted a JOIN layouts l ON a.layout = l.layout
    JOIN domain_scores s ON a.workbook = s.workbook AND a.sheet_name = s.sheet_name
    GROUP BY a.workbook, a.sheet_name, l.education_level, a.dc, a.age"""


CURRENT_CELLS_SQL = (
    "WITH"
    + _SHEETS_CTE
    + "\nSELECT workbook, sheet_name, sheet_idx, file_modified, row_idx, col_idx, value FROM cur"
)

SHEET_REJECTS_SQL = "WITH" + _STATUS_CTE + "\nSELECT workbook, sheet_name, reason FROM judged WHERE reason IS NOT NULL"

DETECT_LAYOUT_SQL = "WITH" + _STATUS_CTE + "\nSELECT workbook, sheet_name, layout FROM judged"

EXTRACT_OBSERVATIONS_SQL = (
    "WITH" + _OBSERVATIONS_CTE + "\nSELECT workbook, sheet_name, layout, dc, age, test_name, value FROM obs"
)

NORMALIZE_RATINGS_SQL = (
    "WITH"
    + _OBSERVATIONS_CTE
    + f"\nSELECT workbook, sheet_name, layout, dc, test_name, rating, {_LEVEL.format(x='rating')} AS level FROM ratings"
)

IMPUTE_BY_GROUP_SQL = (
    "WITH"
    + _OBSERVATIONS_CTE
    + "\nSELECT workbook, sheet_name, layout, dc, test_name, rating, was_missing,"
    + " was_missing AND rating IS NOT NULL AS imputed FROM imputed"
)

DOMAIN_SCORES_SQL = "WITH" + _SCORES_CTE + "\nSELECT * FROM domain_scores"

SCORE_TABLES_SQL = "WITH" + _SCORES_CTE + _wide("mean", "mean_score") + "\nUNION ALL" + _wide("median", "median_score")
