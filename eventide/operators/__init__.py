"""DataFrame -> DataFrame building blocks of the event-time jobs."""

from eventide.operators.aggregate import summarize
from eventide.operators.event_time import with_event_time
from eventide.operators.observe import observe_stage
from eventide.operators.filters import above_threshold, complete, keep_positive, project, window_events
from eventide.operators.fixed_windows import assign_windows, fixed_summary, merge_partials, window_partials
from eventide.operators.lateness import drop_late, mark_late, with_prior_max
from eventide.operators.trailing import (
    millisecond_totals,
    repeat_by_count,
    trailing_event_summaries,
    trailing_summary,
    trailing_totals,
)

__all__ = [
    "summarize",
    "with_event_time",
    "observe_stage",
    "above_threshold",
    "complete",
    "keep_positive",
    "project",
    "window_events",
    "assign_windows",
    "fixed_summary",
    "merge_partials",
    "window_partials",
    "drop_late",
    "mark_late",
    "with_prior_max",
    "millisecond_totals",
    "repeat_by_count",
    "trailing_event_summaries",
    "trailing_summary",
    "trailing_totals",
]
