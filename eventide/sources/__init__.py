"""Readers with explicit schemas, and seeded generators of test and load data."""

from eventide.sources.tables import read_table, stream_table
from eventide.sources.generate import generate_events, request_sequence

__all__ = ["read_table", "stream_table", "generate_events", "request_sequence"]
