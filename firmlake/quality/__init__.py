"""Data quality for delivered and loaded data: audits, validation, deduplication and profiling."""
