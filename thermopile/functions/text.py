"""Text helpers built from Spark SQL string functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def chunk_number(file_name: Column) -> Column:
    """The number in a name like ``chunk_0042.txt``; null for other names."""
    return F.regexp_extract(file_name, r"^chunk_([0-9]+)\.txt\z", 1).try_cast("bigint")


def chunk_label(number: Column) -> Column:
    """``chunk_`` and the number with at least four digits."""
    return F.format_string("chunk_%04d", number)


def remove_first(c: Column, literal: str) -> Column:
    """``c`` with the first occurrence of ``literal`` removed (unchanged if absent)."""
    pos = F.instr(c, literal)
    return F.when(pos > 0, F.concat(F.substring(c, F.lit(1), pos - 1),
                                    F.substring(c, pos + F.lit(len(literal)), F.lit(1 << 30)))
                  ).otherwise(c)
