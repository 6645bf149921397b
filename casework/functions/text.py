"""Case- and space-insensitive text comparison.

Coded values arrive with stray spaces and mixed case (' Robbery', 'WEAPON'). The
stored database compared text without regard to case, so every predicate, group
key and join key on coded text goes through ``fold``; outputs keep stored values
unless a job says otherwise.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def fold(col: str | Column) -> Column:
    """Trim spaces and lower-case a text column."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(c))


def folded_in(col: str | Column, values: Iterable[str]) -> Column:
    """True when the folded column equals one of ``values`` (also folded); null stays null."""
    return fold(col).isin([v.strip().lower() for v in values])
