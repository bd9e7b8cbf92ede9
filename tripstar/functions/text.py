"""Text cleaning used to group values that differ only in case or spacing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_text(column: str | Column) -> Column:
    """Trim, collapse inner runs of white space to one space, lower-case.

    White space is matched by Unicode property, so no-break and ideographic
    spaces count too; NULL stays NULL.
    """
    col = F.col(column) if isinstance(column, str) else column
    return F.lower(F.trim(F.regexp_replace(col, r"(?U)\s+", " ")))
