"""Named end-to-end jobs. Each takes ``(spark, tables_dir, ...)`` where
``tables_dir`` holds the landed tables as ``<name>.parquet``, and returns a
DataFrame. Parameters default to the dashboard's settings."""
