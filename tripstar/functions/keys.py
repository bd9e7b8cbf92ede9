"""Deterministic surrogate keys.

A key is the lower-case hex MD5 of the fields' text joined by ``-``, each
NULL field written as a fixed marker.  The formula is the one the dbt_utils
``generate_surrogate_key`` macro uses, so keys agree with warehouses built by
that tool.  The table name is not hashed, so equal ids of different tables
share a key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands for a NULL field inside a hashed key.
NULL_MARKER = "_dbt_utils_surrogate_key_null_"
SEPARATOR = "-"


def _text(column: str | Column) -> Column:
    col = F.col(column) if isinstance(column, str) else column
    return F.coalesce(col.cast("string"), F.lit(NULL_MARKER))


def surrogate_key(*columns: str | Column) -> Column:
    """Hash of one or more fields in order; NULL-safe and never NULL."""
    if len(columns) == 1:
        return F.md5(_text(columns[0]))
    return F.md5(F.concat_ws(SEPARATOR, *[_text(c) for c in columns]))
