"""Batch jobs. Each takes its inputs and an output directory, publishes tables there, and is safe to rerun."""
