"""thermopile: per-key statistics over very large tables of measurements, on Spark.

The library reads keyed temperature readings (raw ``city;temp`` text lines or
typed Parquet), summarizes them per key directly or by merging stored partial
summaries, cleans station tables out of stored web pages, generates and
resamples readings reproducibly, and analyses benchmark timing logs. Every job
is a composition of DataFrame operations so that Catalyst plans it and the
cluster runs it.

Layout:

- ``sources``: readers and writers (tables, chunk-file lines, CSV, HTML pages).
- ``functions``: column expressions shared by many jobs (keys, parsing, draws).
- ``operators``: reusable DataFrame -> DataFrame building blocks.
- ``plans``: the named jobs, each a function of ``(spark, data_dir)``.
- ``streaming``: Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
