"""Rebuilding a stored dataset chunk by chunk, safely restartable.

The target has two slots, of which a pointer names the current one. A build
fills the other slot: its first chunk replaces whatever the slot holds, later
chunks are appended. Only a finished build becomes current, all at once, and
the slot of the old one is then emptied. So readers never see half a build, and
the target holds one build when the job ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermopile.operators.keyed_table import content_digest
from thermopile.session import list_names, write_marker

POINTERS, STAGED, DONE = "_current", "_staged", "_done"
FILES_PER_CHUNK = 8


def _pointers(spark: SparkSession, target: str) -> list[list[str]]:
    """Number, slot and content digest of each finished build, oldest first."""
    return [name.split("-") for name in list_names(spark, f"{target}/{POINTERS}") if not name.startswith(".")]


def current_build(spark: SparkSession, target: str, schema: str) -> DataFrame | None:
    """The rows of the last finished build, or None if there is none."""
    finished = _pointers(spark, target)
    return spark.read.schema(schema).parquet(f"{target}/slot={finished[-1][1]}") if finished else None


def _chunk_marks(spark: SparkSession, folder: str, digest: str) -> set[str]:
    """Chunks of the same content that the folder already holds."""
    return {name.removeprefix(f"{digest}.") for name in list_names(spark, f"{folder}/{DONE}") if name.startswith(f"{digest}.")}


def rebuild_by_chunk(rows: DataFrame, target: str, chunk: str, stop_after: int | None = None) -> None:
    """Make ``target`` hold exactly ``rows``, written one value of ``chunk`` after another.

    A rerun over the same rows skips the chunks that are done, or everything
    if the build is current; changed rows start a new build. Appending a chunk
    again after a crash replaces it, so no row is added twice. The rows are
    staged once by chunk, so that each append reads only its own files.
    ``stop_after`` stops after that many chunks, as a crash would.
    """
    spark = rows.sparkSession
    digest = content_digest(rows)
    finished = _pointers(spark, target)
    if finished and finished[-1][2] == digest:
        return
    old = finished[-1][1] if finished else "b"
    new = "a" if old == "b" else "b"
    slot, staged_path = f"{target}/slot={new}", f"{target}/{STAGED}"
    if "all" not in _chunk_marks(spark, staged_path, digest):
        others = [c for c in rows.columns if c != chunk]
        part = F.pmod(F.xxhash64(*others), F.lit(FILES_PER_CHUNK))
        rows.repartition(chunk, part).write.mode("overwrite").partitionBy(chunk).parquet(staged_path)
        write_marker(spark, f"{staged_path}/{DONE}/{digest}.all")
    staged = spark.read.schema(rows.schema).parquet(staged_path)
    chunks = [row[0] for row in staged.select(chunk).distinct().orderBy(chunk).collect()]
    done = _chunk_marks(spark, slot, digest)
    waiting = [value for value in chunks if str(value) not in done]
    for value in waiting[:stop_after]:
        writer = staged.where(F.col(chunk) == value).write.mode("overwrite").partitionBy(chunk)
        if value != chunks[0]:
            writer = writer.option("partitionOverwriteMode", "dynamic")
        writer.parquet(slot)
        write_marker(spark, f"{slot}/{DONE}/{digest}.{value}")
    if stop_after is not None and stop_after < len(waiting):
        return
    nothing = rows.limit(0)
    if not chunks:
        nothing.write.mode("overwrite").parquet(slot)
    write_marker(spark, f"{target}/{POINTERS}/{len(finished):09d}-{new}-{digest}")
    nothing.write.mode("overwrite").parquet(staged_path)
    nothing.write.mode("overwrite").parquet(f"{target}/slot={old}")
