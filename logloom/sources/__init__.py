"""Readers for messages, failed rows, project labels and schema files."""
