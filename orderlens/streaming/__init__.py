"""Incremental processing of arriving shop files with Structured Streaming.

* ``ingest``: clean arriving orders and lines and append them to stored tables,
  exactly once across stops and restarts (file sink plus checkpoint).
* ``state``: keep per-order and per-customer running aggregates in Spark's
  state store, log every changed key per micro-batch, and derive daily revenue,
  buyer metrics and cohort counts from the current state.
"""
