"""Writers of job output: JSON Lines, Parquet tables, bounded previews."""

from eventide.sinks.files import preview, read_json_lines, write_json_lines, write_table

__all__ = ["preview", "read_json_lines", "write_json_lines", "write_table"]
