"""Structured Streaming jobs. Each starts a query that keeps tables under an output folder up to date.

Events can arrive days late and must not be dropped. ``windows`` and ``percentiles`` keep open windows in Spark's state
store under a watermark, and apply corrections to closed ones. ``history`` stores longer-lived state in plain Parquet,
from which each micro-batch reads only what it needs. Replaying a batch after a restart is idempotent.

Jobs accept a trigger interval such as ``"30 seconds"``. Without one, a job processes the available data and stops.
"""
