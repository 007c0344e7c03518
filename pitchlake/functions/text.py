"""Text helpers."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def decimal_or_null(text: Column) -> Column:
    """Text read as a decimal number after trimming blanks, else null.

    Only plain decimal notation counts, so ``'n/a'``, ``''``, ``'NaN'`` and
    ``'Infinity'`` give null instead of a special float.
    """
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(_DECIMAL), trimmed.try_cast("double"))


def _nfc_trim_lower(s: str | None) -> str | None:
    if s is None:
        return None
    return unicodedata.normalize("NFC", s).strip().lower()


@pandas_udf(StringType())
def _normalize_name_udf(names: pd.Series) -> pd.Series:
    return names.map(_nfc_trim_lower, na_action="ignore")


def normalize_name(name: Column) -> Column:
    """Spelling-normalized name: Unicode NFC, trimmed, lower-cased.

    Spark has no built-in Unicode normalization, so this is an Arrow-batched
    pandas UDF. Callers should apply it to distinct names after a map-side
    aggregation, not to every raw row.
    """
    return _normalize_name_udf(name)
