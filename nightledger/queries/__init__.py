"""Jobs as functions of ``(spark, data_dir)`` over a captured nightly run, with DuckDB equivalents in ``*_sql``."""
