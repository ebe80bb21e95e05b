"""Live jobs on Structured Streaming.

``engine`` and ``steps`` apply the arrival-order lateness rule per row on
``foreachBatch`` with exact restarts; ``native`` builds the trailing window on
Spark's own watermark; ``jobs`` and ``feeds`` are the runnable streams.
"""
