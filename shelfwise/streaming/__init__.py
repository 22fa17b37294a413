"""Continuous and incremental jobs: stream ingest, alerting, order-master merge, fact refresh.

Every job here ends in the same state as its batch counterpart over the whole
feed, whatever the batch boundaries, and survives a stop: Structured
Streaming checkpoints record source progress (and aggregation state), and the
sinks only ever write absolute values keyed by their table key, so replaying a
micro-batch after a failure rewrites the same rows.
"""
