"""The jobs.  Each public job takes ``(spark, tables_dir)`` and returns a
DataFrame; jobs that publish output write it first and return it read back."""
