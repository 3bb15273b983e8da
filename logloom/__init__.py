"""Enrich audit logs with project labels and load them into tables with automatic schema evolution."""

__version__ = "0.1.0"
