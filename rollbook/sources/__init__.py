"""Data sources and sinks: the warehouse, server logs, class rosters and scratch storage."""
