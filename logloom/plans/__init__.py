"""Batch jobs that write tables. The streaming jobs run several of them on each micro-batch."""
