"""Incremental (Structured Streaming) versions of the label, rollup and export jobs."""
