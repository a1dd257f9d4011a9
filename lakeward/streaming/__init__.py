"""Structured Streaming counterparts of the batch loads.

Each job takes a streaming DataFrame from any source and returns a configured ``DataStreamWriter``;
the caller sets the trigger and starts the query. Checkpoints are stored alongside the output
tables. No watermarks are used, so late data is never dropped.
"""
