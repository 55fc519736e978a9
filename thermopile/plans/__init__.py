"""The named jobs. Each is a function of ``(spark, data_dir, **parameters)``
that reads the tables under ``data_dir`` and returns a DataFrame."""
