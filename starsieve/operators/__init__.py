"""Reusable DataFrame transformations shared by the load jobs, reports and models."""
