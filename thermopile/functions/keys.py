"""Normalized city keys, so that spelling variants of one city meet.

A key is the name with surrounding whitespace removed, Unicode NFC-normalized
and lower-cased with the default (locale-independent) Unicode mapping. A null
or blank name has a null key.

Normalization runs in a vectorized pandas UDF because Spark SQL has no
Unicode normalization function. Jobs apply it to distinct spellings after
pre-aggregation, never to every reading, so its cost does not grow with the
number of readings.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def _nfc_lower_batch(names: pd.Series) -> pd.Series:
    keys = names.str.strip().str.normalize("NFC").str.lower()
    return keys.where(keys != "", None)


# Marked nondeterministic only so that the optimizer keeps it where it is
# written: a filter on the key (such as the not-null filter a join infers)
# would otherwise be pushed below the per-spelling aggregate and evaluate the
# Python function on every reading instead of on each distinct spelling.
_nfc_lower = F.pandas_udf(_nfc_lower_batch, StringType()).asNondeterministic()


def city_key(c: str | Column) -> Column:
    """The normalized key of a city name; null for null or blank names."""
    c = F.col(c) if isinstance(c, str) else c
    return _nfc_lower(c)
