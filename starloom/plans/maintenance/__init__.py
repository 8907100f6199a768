"""Table maintenance for late-arriving, duplicate or incorrect data, and for interrupted loads.

Each module provides an operation that runs against an existing warehouse, and a job that replays the source
tables through that operation, starting from an empty warehouse.
"""
