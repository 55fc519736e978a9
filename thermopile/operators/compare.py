"""Table comparison: which keyed values differ between two versions of a result."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def values_differ(a: Column, b: Column, rel: float) -> Column:
    """True when one side is null and the other not, or the relative gap exceeds ``rel``."""
    gap = F.abs(a - b)
    scale = F.greatest(F.abs(a), F.abs(b))
    return (F.when(a.isNull() & b.isNull(), F.lit(False))
            .when(a.isNull() | b.isNull(), F.lit(True))
            .otherwise((gap > F.lit(rel) * scale) & (a != b)))


def keyed_differences(left: DataFrame, right: DataFrame, key: str, columns: Sequence[str],
                      rel: float = 1e-9, left_name: str = "left_value",
                      right_name: str = "right_value") -> DataFrame:
    """One row per key and column whose values differ between ``left`` and ``right``.

    Keys match null-safely; a key missing on one side has null values there.
    The sides meet in one full outer join on the key, after which each row
    is unpivoted into (column, left, right) triples.
    """
    lsel = left.select(F.col(key).alias("_k"), F.lit(True).alias("_l"),
                       *[F.col(c).cast("double").alias(f"l_{c}") for c in columns])
    rsel = right.select(F.col(key).alias("_k2"), F.lit(True).alias("_r"),
                        *[F.col(c).cast("double").alias(f"r_{c}") for c in columns])
    joined = lsel.join(rsel, lsel["_k"].eqNullSafe(rsel["_k2"]), "full_outer")
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"),
                               F.col(f"l_{c}").alias("a"), F.col(f"r_{c}").alias("b"))
                      for c in columns])
    exploded = joined.select(F.coalesce("_k", "_k2").alias(key),
                             F.col("_l").isNull().alias("_lmiss"),
                             F.col("_r").isNull().alias("_rmiss"),
                             F.explode(pairs).alias("p"))
    differ = (exploded["_lmiss"] | exploded["_rmiss"]
              | values_differ(F.col("p.a"), F.col("p.b"), rel))
    return exploded.where(differ).select(
        key, F.col("p.column_name").alias("column_name"),
        F.col("p.a").alias(left_name), F.col("p.b").alias(right_name))
