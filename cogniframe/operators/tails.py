"""Tail probabilities of Student's t and the F distribution as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    """Regularised incomplete beta function; null if an argument is null."""
    args = [F.coalesce(c.cast("double"), F.lit(0.5)) for c in (x, a, b)]
    value = F.reflect(F.lit("org.apache.commons.math3.special.Beta"), F.lit("regularizedBeta"), *args).cast("double")
    return F.when(x.isNotNull() & a.isNotNull() & b.isNotNull(), value)


def student_two_sided(t: Column, df: Column) -> Column:
    """Probability that Student's t with ``df`` degrees of freedom lies at least as far from 0 as ``t``."""
    return regularized_beta(df / (df + t * t), df / 2, F.lit(0.5))


def f_upper(f: Column, df1: Column, df2: Column) -> Column:
    """Upper tail of the F distribution with ``df1`` and ``df2`` degrees of freedom."""
    return regularized_beta(df2 / (df2 + df1 * f), df2 / 2, df1 / 2)
