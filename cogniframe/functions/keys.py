"""Parsing of subject keys encoded in sheet names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cogniframe.functions.text import trim_space
from cogniframe.preset import DIAGNOSIS_RULES


def ordered_rules(text: Column, rules: tuple[tuple[str, int], ...]) -> Column:
    """First rule whose pattern occurs in ``text`` gives the value; null if none."""
    expr = F.lit(None).cast("int")
    for pattern, value in reversed(rules):
        expr = F.when(text.contains(pattern), F.lit(value)).otherwise(expr)
    return expr


def diagnosis_from_name(name: Column) -> Column:
    """Diagnosis label from a sheet name: ``F06`` -> 1, else ``F02`` -> 2, else ``GC`` -> 0, ignoring case."""
    return ordered_rules(F.upper(name), DIAGNOSIS_RULES)


def age_text_from_name(name: Column) -> Column:
    """Trimmed text after the last ``-`` of the name (the whole name without one)."""
    return trim_space(F.substring_index(name, "-", -1))


def parse_int(text: Column) -> Column:
    """An optional sign followed by decimal digits as an int; anything else is null."""
    return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("int"))


def age_from_name(name: Column) -> Column:
    """Age encoded after the last ``-`` of a sheet name, or null when it is not an integer."""
    return parse_int(age_text_from_name(name))


def legacy_sex(name: Column) -> Column:
    """Sex in old-format names: ``M`` when the name holds ``H``, else ``F`` (case-sensitive)."""
    return F.when(name.contains("H"), F.lit("M")).otherwise(F.lit("F"))


def legacy_label(name: Column) -> Column:
    """Label in old-format names: ``NORMAL`` -> 0, ``DCL`` -> 1, else 2 (case-sensitive)."""
    return (
        F.when(name.contains("NORMAL"), F.lit(0))
        .when(name.contains("DCL"), F.lit(1))
        .otherwise(F.lit(2))
    )
