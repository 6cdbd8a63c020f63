"""Data sources and sinks: input tables, stored tables, reports and scratch storage."""
