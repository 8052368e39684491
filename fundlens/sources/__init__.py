"""Readers for landed tables, raw holdings CSV files and watchlists."""
