"""Regular-expression helpers for parsing text lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SEPARATOR = "\u0001"


def regex_groups(text, pattern: str, groups: int) -> Column:
    """All capture groups of an anchored ``pattern`` as array<string>, or NULL when it does not match.

    The usual way, one ``regexp_extract`` per group, runs the expression once
    per group. Here a matching line is rewritten once into its groups joined
    by a control character and split. Lines that contain that character or a
    line break take the exact per-group path instead.
    """
    text = F.col(text) if isinstance(text, str) else text
    joined = _SEPARATOR.join(f"${i}" for i in range(1, groups + 1))
    fast = F.split(F.regexp_replace(text, pattern, joined), _SEPARATOR)
    exact = F.array(*[F.regexp_extract(text, pattern, i) for i in range(1, groups + 1)])
    unusual = text.contains(_SEPARATOR) | text.contains("\n") | text.contains("\r")
    return F.when(text.rlike(pattern), F.when(unusual, exact).otherwise(fast))
