"""Starloom: a dimensional data warehouse on PySpark. See ``starloom.jobs`` for the available jobs."""
