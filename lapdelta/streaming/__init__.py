"""Structured Streaming jobs: continuous landing of laps and telemetry and live views.

Each job reads a folder of raw Parquet deliveries as a file stream and applies every
micro-batch with ``foreachBatch`` to session-partitioned tables: a batch rewrites only
the sessions it touches, and rewriting a session from its stored rows plus the batch
is idempotent, so a batch replayed after a restart changes nothing. The stream's
checkpoint folder records which files were processed.
"""
