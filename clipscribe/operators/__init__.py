"""Workflow business rules implemented as DataFrame transformations."""
