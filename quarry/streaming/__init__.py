"""Structured Streaming forms of the jobs.

Each ``start_*`` function takes a streaming DataFrame, an output folder and a
checkpoint folder and returns the running ``StreamingQuery``.  Output is
written by ``foreachBatch`` in a way that is safe to repeat: a micro-batch that
is replayed after a failure rewrites exactly what it wrote before, and the
checkpoint records which input files have been consumed, so a stopped query
restarts without losing or recounting rows.
"""
