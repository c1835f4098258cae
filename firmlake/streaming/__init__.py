"""The lake's jobs as Structured Streaming queries that can stop and resume at any point."""
