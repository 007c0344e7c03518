"""Surrogate keys.

A surrogate key is the lower-case hex MD5 of the key values rendered as text
and joined by ``-``. A null value is written as a fixed token so that
``(1, null)`` and ``(null, 1)`` hash differently. Argument order matters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text written in place of a null key part; it must stay fixed so that keys
# computed by earlier runs keep matching.
NULL_KEY_TOKEN = "_dbt_utils_surrogate_key_null_"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def surrogate_key(*cols: Column | str) -> Column:
    """MD5 key over the given columns; dates render as YYYY-MM-DD."""
    if not cols:
        raise ValueError("surrogate_key needs at least one column")
    parts = [F.coalesce(_as_col(c).cast("string"), F.lit(NULL_KEY_TOKEN)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))
