"""Reusable DataFrame operators with no domain logic about schools or children. ``starloom.plans`` composes them."""
