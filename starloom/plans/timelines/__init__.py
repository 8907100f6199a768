"""Intermediate datasets derived from the event logs: numbered timelines, status intervals and daily snapshots."""
