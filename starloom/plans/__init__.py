"""Batch jobs for the childcare franchise's data warehouse, composed from ``starloom.operators``."""
