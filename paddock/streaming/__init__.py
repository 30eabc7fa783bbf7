"""Structured Streaming jobs for the live feeds: lap timing, pit stops, results and complaint reports.

Every job reads its table as a file stream, keeps its state in the checkpoint, and writes either an
append-only Parquet folder (exactly once through the file sink's log) or, through ``foreachBatch``,
a change log with one folder of changed rows per micro-batch id, so a re-run batch after a failure
rewrites its own folder instead of counting twice; the current table is the newest row per key.
"""
