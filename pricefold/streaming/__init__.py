"""Structured Streaming versions of the import, the history load and alerts.

Deliveries land as Parquet files of lines (``line_id, snapshot, file_name,
line``); a file stream picks up new files only, and its checkpoint records
which files each micro-batch consumed. Sinks either use Spark's exactly-once
file sink or write through ``foreachBatch`` with the batch id as the commit
tag, so a batch replayed after a restart finds its write committed and skips
it: a stop and restart never repeats or loses a file.
"""
