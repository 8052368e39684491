"""Reusable DataFrame transformations shared by the queries and loads."""
