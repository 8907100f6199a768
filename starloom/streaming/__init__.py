"""Structured Streaming jobs that incrementally update warehouse tables as source files arrive.

No job sets a watermark, because events can arrive weeks late and must never be dropped. Per-event state is
therefore kept in Parquet tables; Spark's state store only holds one aggregate per key.
Each job processes the available data, stops, and returns its table. Rerunning it on the same warehouse resumes it.
Rows are filtered once, at ingestion, so a stream's ``Settings`` must not change for the lifetime of its table.
"""
