"""eventide: event-time analytics on Spark.

Filters timestamped integer tuples, summarises them over per-event trailing,
tumbling and hopping windows, applies a per-row arrival-order lateness rule,
raises threshold alerts written as JSON Lines, validates landed JSON text, and
answers Fibonacci requests as a distributed job -- on tables and on live
streams, all as DataFrame / Structured Streaming code.

Layout:
  sources/    explicit-schema readers (batch and stream) and data generators
  functions/  column expressions: event time, Fibonacci, JSON tuple checks
  operators/  DataFrame -> DataFrame building blocks (filters, windows, lateness)
  sinks/      JSON Lines and versioned table writers, bounded preview
  plans/      the jobs: one function per report/alert, taking (spark, tables_dir)
  streaming/  Structured Streaming jobs with checkpoints and exact restarts
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
