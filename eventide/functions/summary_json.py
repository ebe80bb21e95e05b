"""The one-line JSON object an alert is written as."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventide.schemas import SUMMARY_COLUMNS


def summary_json(*leading: str) -> Column:
    """``{"sumOfOperations":S,"beginningTimestamp":B,"endTimestamp":E}``, keys in
    that order, no white space; ``leading`` columns (e.g. ``source_id``) go first."""
    return F.to_json(F.struct(*[F.col(c) for c in (*leading, *SUMMARY_COLUMNS)]))
