"""Structured Streaming jobs that incrementally update stored tables as new source files arrive.

Rows can arrive months late and must still be counted, so no job sets a watermark. Write volume
scales with the micro-batch rather than the history: aggregates are merged into a table bounded by
the number of time periods or rule keys, and row-level tables are append-only.

Every job checkpoints to ``<output>/checkpoint`` and resumes from there. It stops after processing
all available data, unless ``every`` sets a processing-time trigger interval.
"""
