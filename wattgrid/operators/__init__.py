"""Reusable DataFrame operators of the market jobs."""
