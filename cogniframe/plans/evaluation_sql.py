"""Reference SQL (DuckDB dialect) of reports over logged predictions and of the domains' consistency.

Each constant is one self-contained query over tables registered under their own names.
"""

from __future__ import annotations

from cogniframe.plans.etl_sql import NORMALIZE_RATINGS_SQL
from cogniframe.preset import DOMAINS

_GOOD_PREDICTIONS = """
once AS (SELECT DISTINCT ON (experiment_id, model, repeat, subject_id) * FROM oof_predictions),
good AS (
    SELECT * FROM once
    WHERE label IN (0, 1, 2) AND prediction IN (0, 1, 2) AND fold BETWEEN 0 AND 4
      AND len(probability) = 3 AND list_count(probability) = 3
      AND list_min(probability) >= 0 AND list_max(probability) <= 1 AND abs(list_sum(probability) - 1) <= 0.01
)"""

PROBABILITY_RELIABILITY_SQL = f"""
WITH {_GOOD_PREDICTIONS},
each AS (SELECT experiment_id, model, c AS class, label, probability[c + 1] AS p FROM good, (VALUES (0), (1), (2)) AS classes(c)),
bins AS (
    SELECT experiment_id, model, class, (SELECT max(b) FROM range(10) AS t(b) WHERE b / 10 <= p) AS bin,
           count(*) AS n, avg(p) AS mean_probability, avg((label = class)::INT) AS observed_share
    FROM each GROUP BY ALL
)
SELECT *, sum(n * abs(mean_probability - observed_share)) OVER c / sum(n) OVER c AS calibration_error
FROM bins WINDOW c AS (PARTITION BY experiment_id, model, class)
"""

REVIEW_DIAGNOSES_SQL = f"""
WITH {_GOOD_PREDICTIONS},
people AS (
    SELECT experiment_id, subject_id, label, count(*) AS n, avg((prediction <> label)::INT) AS wrong_share,
           avg(probability[label + 1]) AS label_probability
    FROM good GROUP BY ALL HAVING wrong_share > 0.5
),
votes AS (SELECT experiment_id, subject_id, label, prediction, count(*) AS c FROM good WHERE prediction <> label GROUP BY ALL),
best AS (SELECT experiment_id, subject_id, label, arg_min(prediction, prediction - 10 * c) AS suggested FROM votes GROUP BY ALL)
SELECT people.*, suggested,
       row_number() OVER (PARTITION BY experiment_id
                          ORDER BY wrong_share DESC, round(label_probability, 9), subject_id, label) AS rank
FROM people JOIN best USING (experiment_id, subject_id, label)
"""

DOMAIN_CONSISTENCY_SQL = f"""
WITH ratings AS ({NORMALIZE_RATINGS_SQL}),
items AS (SELECT DISTINCT layout, domain, test_name FROM layout_tests JOIN domain_tests USING (test_name)),
sizes AS (SELECT layout, domain, count(*) AS n_tests FROM items GROUP BY ALL),
levels AS (SELECT workbook, sheet_name, layout, domain, test_name, level FROM ratings JOIN items USING (layout, test_name) WHERE level IS NOT NULL),
sheets AS (
    SELECT workbook, sheet_name, layout, domain, sum(level) AS total FROM levels JOIN sizes USING (layout, domain)
    GROUP BY workbook, sheet_name, layout, domain, n_tests HAVING count(*) = n_tests
),
totals AS (SELECT layout, domain, count(*) AS n, var_samp(total) AS w FROM sheets GROUP BY ALL),
spreads AS (
    SELECT layout, domain, test_name, var_samp(level) AS v
    FROM levels SEMI JOIN sheets USING (workbook, sheet_name, layout, domain) GROUP BY ALL
),
sums AS (SELECT layout, domain, sum(v) AS v FROM spreads GROUP BY ALL)
SELECT layout, domain, coalesce(n_tests, 0) AS n_tests, coalesce(n, 0) AS n,
       CASE WHEN n_tests > 1 AND n > 1 AND w > 0 THEN n_tests / (n_tests - 1) * (1 - v / w) END AS alpha
FROM (SELECT layout, unnest({list(DOMAINS)}) AS domain FROM layouts)
LEFT JOIN sizes USING (layout, domain) LEFT JOIN totals USING (layout, domain) LEFT JOIN sums USING (layout, domain)
"""
