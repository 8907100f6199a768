"""Analytical reports on the warehouse."""
