"""Jobs over per-chunk partial summaries: build, store, pick current, merge, audit.

``partial_summaries`` is an archive of partials computed from other chunks.
Rows repeated exactly count once, and of the rows sharing (chunk, city) only
those with the latest ``computed_at`` are current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermopile.functions.text import chunk_label
from thermopile.operators import keyed_table, partials
from thermopile.operators.compare import keyed_differences
from thermopile.operators.summary import city_summary
from thermopile.plans.lines import CLASSIFIED_LINES_SQL
from thermopile.session import new_work_path
from thermopile.sources.tables import SCHEMAS, read_table

PARTIAL_COLUMNS = ["chunk", "city", "high", "low", "avg", "n", "n_valid", "computed_at"]

# Reference SQL (DuckDB).
CURRENT_PARTIALS_SQL = """
WITH d AS (SELECT DISTINCT * FROM partial_summaries),
cur AS (SELECT * FROM d QUALIFY computed_at = max(computed_at) OVER (PARTITION BY chunk, city))
"""

MERGE_PARTIAL_SUMMARIES_SQL = CURRENT_PARTIALS_SQL + """
SELECT city, max(high) AS high, min(low) AS low,
       sum(avg * n_valid) FILTER (WHERE n_valid > 0) / sum(n_valid) FILTER (WHERE n_valid > 0) AS avg,
       CAST(sum(n) AS BIGINT) AS n, CAST(sum(n_valid) AS BIGINT) AS n_valid
FROM cur GROUP BY city
"""

SUPERSEDED_PARTIALS_SQL = """
SELECT chunk, city, count(*) AS versions, min(computed_at) AS first_computed_at,
       max(computed_at) AS latest_computed_at
FROM (SELECT DISTINCT * FROM partial_summaries) GROUP BY chunk, city HAVING count(*) >= 2
"""

PARTIALS_WITH_CITY_TOTALS_SQL = CURRENT_PARTIALS_SQL + """
SELECT chunk, city, high, low, avg, n_valid,
       max(high) OVER w AS city_high, min(low) OVER w AS city_low,
       sum(avg * n_valid) FILTER (WHERE n_valid > 0) OVER w
         / sum(n_valid) FILTER (WHERE n_valid > 0) OVER w AS city_avg
FROM cur WINDOW w AS (PARTITION BY city)
"""

CHUNK_PARTIAL_SUMMARIES_SQL = """
SELECT chunk, city, max(t) AS high, min(t) AS low, avg(t) AS avg, sum(t) AS total,
       count(*) AS n, count(t) AS n_valid
FROM (SELECT chunk, city, CASE WHEN isnan(temp) THEN NULL ELSE temp END AS t FROM observations)
GROUP BY chunk, city
"""

COMBINED_ARCHIVE_AND_NEW_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT * FROM partial_summaries),
cur AS (SELECT city, high, low, avg, n, n_valid FROM d
        QUALIFY computed_at = max(computed_at) OVER (PARTITION BY chunk, city)),
new AS (SELECT city, max(t) AS high, min(t) AS low, avg(t) AS avg, count(*) AS n, count(t) AS n_valid
        FROM (SELECT chunk, city, CASE WHEN isnan(temp) THEN NULL ELSE temp END AS t FROM observations)
        GROUP BY chunk, city),
allp AS (SELECT * FROM cur UNION ALL SELECT * FROM new)
SELECT city, max(high) AS high, min(low) AS low,
       sum(avg * n_valid) FILTER (WHERE n_valid > 0) / sum(n_valid) FILTER (WHERE n_valid > 0) AS avg,
       CAST(sum(n) AS BIGINT) AS n, CAST(sum(n_valid) AS BIGINT) AS n_valid
FROM allp GROUP BY city
"""

UPSERT_PARTIAL_SUMMARIES_SQL = CURRENT_PARTIALS_SQL + """
SELECT chunk, city, high, low, avg, n, n_valid, computed_at FROM cur
"""


ARCHIVE_CHUNK_FILES_SQL = CLASSIFIED_LINES_SQL + r"""
, numbered AS (
  SELECT *, TRY_CAST(regexp_extract(file_name, '^chunk_([0-9]+)\.txt$', 1) AS BIGINT) AS chunk FROM lines),
arrivals AS (SELECT chunk, max(file_time) AS computed_at FROM numbered GROUP BY chunk),
new AS (
  SELECT chunk, city, max(temp) AS high, min(temp) AS low, avg(temp) AS avg, count(*) AS n, count(temp) AS n_valid
  FROM numbered WHERE status = 'valid' AND chunk IS NOT NULL GROUP BY chunk, city),
both_tables AS (
  SELECT chunk, city, high, low, avg, n, n_valid, computed_at, 0 AS is_new FROM partial_summaries
  UNION ALL SELECT new.*, computed_at, 1 FROM new JOIN arrivals USING (chunk))
SELECT chunk, 'chunk_' || CASE WHEN chunk < 10000 THEN lpad(CAST(chunk AS VARCHAR), 4, '0')
                               ELSE CAST(chunk AS VARCHAR) END AS chunk_label,
       city, high, low, avg, n, n_valid, computed_at
FROM both_tables
QUALIFY row_number() OVER (PARTITION BY chunk, city ORDER BY computed_at DESC, is_new DESC) = 1
"""


def partial_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "partial_summaries")


def chunk_partial_summaries(spark: SparkSession, data_dir: str,
                            output_path: str | None = None) -> DataFrame:
    """Mergeable per-chunk, per-city partials of the readings, stored as a Parquet table."""
    path = output_path or new_work_path(spark, "chunk_partial_summaries")
    built = partials.chunk_partials(read_table(spark, data_dir, "observations"))
    built.write.mode("overwrite").parquet(path)
    return spark.read.schema(built.schema).parquet(path)


def merge_partial_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary per city from the current stored partials, means weighted by n_valid."""
    current = partials.current_partials(partial_summaries(spark, data_dir))
    return partials.merge_partials(current)


def superseded_partials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partials that were recomputed: versions and first/latest computation time."""
    return partials.version_audit(partial_summaries(spark, data_dir))


def partials_with_city_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current partial with its city's merged high, low and weighted mean."""
    current = partials.current_partials(partial_summaries(spark, data_dir))
    return (partials.with_key_totals(current)
            .select("chunk", "city", "high", "low", "avg", "n_valid",
                    "city_high", "city_low", "city_avg"))


def combined_archive_and_new_summary(spark: SparkSession, data_dir: str,
                                     table_path: str | None = None) -> DataFrame:
    """One per-city summary over the archived partials plus partials of new readings.

    The new readings are summarized per chunk and appended to the stored
    partials table; the summary merges the table's current partials, so the
    archived chunks are never recomputed from readings.
    """
    path = table_path or new_work_path(spark, "partials_table")
    if table_path is None:
        partial_summaries(spark, data_dir).write.mode("overwrite").parquet(path)
    new = (partials.chunk_partials(read_table(spark, data_dir, "observations"))
           .withColumn("computed_at", F.localtimestamp())
           .select(*PARTIAL_COLUMNS))
    new.write.mode("append").parquet(path)
    table = spark.read.schema(SCHEMAS["partial_summaries"]).parquet(path)
    return partials.merge_partials(partials.current_partials(table))


def upsert_partial_summaries(spark: SparkSession, data_dir: str, batches: int = 4,
                             table_path: str | None = None,
                             stop_after: int | None = None) -> DataFrame:
    """Keep a stored table with the latest partial per (chunk, city) as batches arrive.

    The feed is split into ``batches`` batches in an arbitrary (hashed) order;
    each is merged into the table by :func:`keyed_table.apply_batch`. A rerun
    with the same ``table_path`` skips the batches whose rows it has applied;
    ``stop_after`` stops early, as a crash would.
    """
    path = table_path or new_work_path(spark, "upsert_partial_summaries")
    feed = partial_summaries(spark, data_dir)
    order = F.pmod(F.xxhash64("chunk", "city", "computed_at"), F.lit(batches))
    for batch_id in range(batches):
        if stop_after is not None and batch_id >= stop_after:
            break
        keyed_table.apply_batch(spark, feed.where(order == batch_id), path,
                                ["chunk", "city"], "computed_at")
    return keyed_table.read_current(spark, path, feed.schema)


def verify_merge_matches_direct(spark: SparkSession, data_dir: str, rel: float = 1e-9) -> DataFrame:
    """Differences between the direct city summary and the merge of per-chunk partials.

    Correct data and code give no rows.
    """
    readings = read_table(spark, data_dir, "observations")
    direct = city_summary(readings, with_counts=True)
    merged = partials.merge_partials(partials.chunk_partials(readings))
    return keyed_differences(direct, merged, "city", ["high", "low", "avg", "n", "n_valid"],
                             rel=rel, left_name="direct_value", right_name="merged_value")


def archive_chunk_files(spark: SparkSession, data_dir: str, archive_path: str | None = None,
                        output_path: str | None = None) -> DataFrame:
    """Add the summaries of arrived chunk files to the archive and store it anew.

    The archive is the table at ``archive_path``, such as the output of an
    earlier run, or else ``partial_summaries``. The updated archive goes to
    ``output_path``, which must be another folder. Running again on its own
    output with the same files changes nothing.
    """
    schema = SCHEMAS["partial_summaries"]
    archive = (spark.read.schema(schema).parquet(archive_path) if archive_path
               else partial_summaries(spark, data_dir))
    new = partials.partials_of_files(read_table(spark, data_dir, "measurement_lines"))
    path = output_path or new_work_path(spark, "archive_chunk_files")
    partials.archive_partials(archive, new).write.parquet(path)
    stored = spark.read.schema(schema).parquet(path)
    return stored.select("chunk", chunk_label(F.col("chunk")).alias("chunk_label"), *PARTIAL_COLUMNS[1:])
