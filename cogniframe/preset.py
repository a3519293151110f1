"""Vocabulary of the neuropsychological report preset.

The configuration tables (``layouts``, ``layout_tests``, ``rating_terms``,
``domain_tests``) carry most of the vocabulary as data.  What follows are the
few fixed values that the jobs need as code: the ordinal scale, the order in
which the eight domains appear in the wide score tables, readable class names
and the pairs of equivalent tests that the merged record table folds together.
"""

from __future__ import annotations

# Canonical ratings and their ordinal levels.
RATING_LEVELS: dict[str, int] = {
    "alteracion_severa": 1,
    "bajo": 2,
    "promedio": 3,
    "alto": 4,
}

# Cognitive domains in the column order of the score tables.
DOMAINS: tuple[str, ...] = (
    "orientacion",
    "atencion",
    "lenguaje",
    "memoria_verbal",
    "memoria_visual",
    "gnosias",
    "praxis",
    "ejecutivas",
)

# Diagnosis labels: 0 control, 1 mild cognitive impairment, 2 dementia.
CLASSES: tuple[int, ...] = (0, 1, 2)
CLASS_NAMES: dict[int, str] = {0: "Control", 1: "DCL", 2: "Demencia"}
# Lower-case group suffixes used in wide per-group reports.
CLASS_SLUGS: dict[int, str] = {0: "control", 1: "dcl", 2: "demencia"}
# Readable names of the education levels (the layout number).
EDUCATION_NAMES: dict[int, str] = {0: "low", 1: "high"}

# Diagnosis codes searched in an upper-cased sheet name, first match wins.
DIAGNOSIS_RULES: tuple[tuple[str, int], ...] = (("F06", 1), ("F02", 2), ("GC", 0))

# Equivalent tests of the two layouts, as (target, donor): the merged record
# table fills the target from the donor and drops the donor.
EQUIVALENT_TESTS: tuple[tuple[str, str], ...] = (
    ("atencion_sostenida_auditiva", "digitos_en_progresion"),
    ("atencion_dividida_visual", "deteccion_visual"),
    ("evocacion_diferida", "evocacion_figura_semicompleja"),
    ("constructiva", "copia_de_figura_compleja"),
    ("memoria_de_trabajo_digitos_inversos", "retencion_digitos_regresion"),
    ("comprension_abstraccion", "comprension"),
)

# Share of missing values at or above which a column is flagged, not filled.
HIGH_MISSING = 0.30

# Header (as a slug) of the value column in old-format sheets.
LEGACY_VALUE_HEADER = "percentil_o_p_directa"

# Seed of the fold assignment.
DEFAULT_SEED = 19971711

# Metric names of fold scores.
FOLD_METRICS: tuple[str, ...] = (
    "f1_macro",
    "balanced_accuracy",
    "sens_control",
    "sens_dcl",
    "sens_demencia",
    "spec_control",
    "spec_dcl",
    "spec_demencia",
)

# Model names of the evaluation.
MODELS: tuple[str, ...] = (
    "logistic_regression",
    "random_forest",
    "svm_linear",
    "svm_rbf",
    "knn",
    "gradient_boosting",
)
