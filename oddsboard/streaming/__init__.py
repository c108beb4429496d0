"""Structured Streaming jobs: quote ingest, page ingest and board refresh.

All three use a file source with a checkpoint and ``foreachBatch`` sinks that
write each micro-batch to a folder named by its batch id.  A restart replays an
uncommitted batch with the same id and the same input files, overwriting the
same folder, so the output holds every row exactly once.
"""
