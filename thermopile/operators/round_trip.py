"""Comparing a table with a copy of it, in three strictness modes.

- ``identical``: same column names, types and order, and exactly equal values.
- ``equal``: same column names in any order; strings equal, numbers within a
  relative tolerance.
- ``equivalent``: like ``equal`` with columns aligned by position, names ignored.

Rows pair one to one and order is ignored; the result counts the rows of
either side left without a partner. Nulls equal nulls.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from thermopile.operators.pairing import largest_pairing

TOLERANCE = 1.5e-8
# Keeps 1 and other round numbers off the edges of the grid.
GRID_SHIFT = 0.3127


def _exact_unmatched(a: DataFrame, b: DataFrame) -> int:
    return a.exceptAll(b).count() + b.exceptAll(a).count()


def _cells(value: Column, rel: float, columns: int, near: bool) -> Column:
    """The cells of a logarithmic grid that hold ``value``, or with ``near`` any number within ``rel`` of it.

    Cells grow with the number of ``columns``, so that few rows lie near the
    edge of one in any column.
    """
    reach = -math.log1p(-rel) * 1.001 + 1e-12
    width = 8 * columns * reach
    at = F.log(F.abs(value)) / width + GRID_SHIFT
    special = F.when(value.isNull(), 0).when(F.isnan(value), 1).when(value == 0, 2).when(F.abs(value) == math.inf, 3)
    cell = lambda shift: F.coalesce(special, 4 + 2 * F.floor(at + shift) + (value < 0).cast("long")).cast("long")
    return F.array_distinct(F.array(cell(-reach / width), cell(reach / width))) if near else F.array(cell(0.0))


def _tolerant_unmatched(a: DataFrame, b: DataFrame, rel: float) -> int:
    """Rows left over in the largest pairing when numbers may differ by ``rel`` relative error.

    Both sides are reduced to distinct rows that know how often they occur.
    Partners agree in all other columns and lie in the same or a neighbouring
    cell of a grid over the numeric columns, whatever their size.
    """
    rows = a.count() + b.count()
    numeric = [f.name for f in a.schema.fields if isinstance(f.dataType, NumericType)]
    other = [c for c in a.columns if c not in numeric]

    def side(df: DataFrame, name: str, near: bool) -> DataFrame:
        counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(f"n_{name}"))
        cells = [_cells(F.col(c).cast("double"), rel, len(numeric), near) for c in numeric]
        combined = F.array(F.array().cast("array<bigint>"))
        for options in cells:
            combined = F.flatten(F.transform(combined, lambda done: F.transform(options, lambda c: F.array_append(done, c))))
        return counted.select(
            F.struct(F.xxhash64(F.lit(0), *df.columns), F.xxhash64(F.lit(1), *df.columns)).alias(name), f"n_{name}",
            F.struct(*df.columns).alias(f"row_{name}"), F.explode(combined).alias("cells"),
            F.xxhash64(F.lit(0), *other).alias("others"))

    pairs = side(a, "a", False).join(side(b, "b", True), ["others", "cells"])
    for c in a.columns:
        x, y = F.col("row_a")[c], F.col("row_b")[c]
        off = F.abs(x - y) if c in numeric else None
        close = (off < math.inf) & (off <= rel * F.greatest(F.abs(x), F.abs(y))) if c in numeric else F.lit(False)
        pairs = pairs.where(x.eqNullSafe(y) | F.coalesce(close, F.lit(False)))
    return rows - 2 * largest_pairing(pairs)


def compare_modes(a: DataFrame, b: DataFrame, rel: float = TOLERANCE) -> list[tuple[str, bool, int]]:
    """(mode, matches, unmatched_rows) for the three modes."""
    results = []
    same_layout = [(f.name, f.dataType) for f in a.schema.fields] == [
        (f.name, f.dataType) for f in b.schema.fields]
    if same_layout:
        unmatched = _exact_unmatched(a, b)
    else:
        unmatched = a.count() + b.count()
    results.append(("identical", same_layout and unmatched == 0, unmatched))

    same_names = sorted(a.columns) == sorted(b.columns)
    if same_names:
        unmatched = _tolerant_unmatched(a, b.select(*a.columns), rel)
    else:
        unmatched = a.count() + b.count()
    results.append(("equal", same_names and unmatched == 0, unmatched))

    same_width = len(a.columns) == len(b.columns)
    if same_width:
        unmatched = _tolerant_unmatched(a, b.toDF(*a.columns), rel)
    else:
        unmatched = a.count() + b.count()
    results.append(("equivalent", same_width and unmatched == 0, unmatched))
    return results
