"""Batch jobs. Each takes a ``Lake``, never derives its run date from the system clock, and is safe to rerun."""
