"""Small relational helpers shared by the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def top_k(df: DataFrame, measure: str, k: int, tie_break) -> DataFrame:
    """The ``k`` rows with the highest ``measure``; ties broken by ``tie_break`` ascending.

    Plans as a take-ordered (each task keeps its own top k before the merge),
    so no full sort happens.
    """
    ties = [tie_break] if isinstance(tie_break, str) else list(tie_break)
    return df.orderBy(F.desc(measure), *[F.asc(c) for c in ties]).limit(k)


def restrict_to_cohort(df: DataFrame, cohort: DataFrame, key) -> DataFrame:
    """Rows of ``df`` whose key occurs in ``cohort`` (a semi join; never adds rows)."""
    return df.join(cohort, key, "left_semi")


def distinct_keys(df: DataFrame, cols) -> DataFrame:
    cols = [cols] if isinstance(cols, str) else list(cols)
    return df.select(*cols).distinct()
