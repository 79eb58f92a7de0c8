"""Data sources and sinks: input tables, versioned tables, CSV files and scratch storage."""
