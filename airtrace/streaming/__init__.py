"""Structured Streaming jobs: hourly snapshots from raw readings, and per-hour publishing from snapshot files.

Every sink write is keyed by hour and replaces whole hours, so a micro-batch
that is re-run after a failure (``foreachBatch`` is at-least-once) leaves the
same result, and a restart from the checkpoint neither skips nor repeats an hour.
"""
