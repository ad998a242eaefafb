"""Streaming jobs that incrementally update warehouse tables.

Each job takes a streaming DataFrame and returns a ``DataStreamWriter``: set a trigger and start
it, or pass it to :func:`billwright.streaming.runner.run_available_now`. Billing corrections can
arrive months late and must still be processed, so no job sets a watermark.
"""
